"""Structured Streaming jobs for message scoring, aggregation and incremental training."""
