"""SMS and email spam classification on Spark: ingestion, features, training, scoring, reports."""

from hamsift.settings import Settings

__all__ = ["Settings"]
