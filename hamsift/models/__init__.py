"""Classifier training, persistence, inference and explanation on Spark."""
