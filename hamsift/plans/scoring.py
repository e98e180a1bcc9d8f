"""Jobs that apply saved linear classifiers without training."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hamsift.models import weight_tables
from hamsift.plans.inputs import read_texts, read_tokenizer
from hamsift.sources.tables import read_table
from hamsift.storage import workspace

__all__ = ["saved_model_accuracy", "score_saved_models"]

log = logging.getLogger(__name__)


def score_saved_models(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    expected: Sequence[str] = ("logistic_regression", "linear_svm"),
) -> DataFrame:
    """Score all messages with each saved model, and warn if an expected model is missing."""
    weights_df = read_table(spark, data_dir, "saved_features")
    for name in sorted(set(expected) - set(weight_tables.model_names(weights_df))):
        log.warning("the saved model %r is missing", name)
    tokenizer = read_tokenizer(spark, data_dir)
    scored_df = weight_tables.score_all(
        read_texts(spark, data_dir), weights_df, tokenizer
    )
    return (workspace(spark, work_dir) / "scored_messages").write(scored_df)


def saved_model_accuracy(
    spark: SparkSession,
    data_dir: str,
    labelled: DataFrame | Sequence[tuple[str, int]] | None = None,
) -> DataFrame:
    """Compute each saved model's accuracy on the test set, a DataFrame or (text, label) pairs."""
    if labelled is None:
        labelled = read_texts(spark, data_dir, "holdout_messages")
    weights_df = read_table(spark, data_dir, "saved_features")
    return weight_tables.evaluate_accuracy(
        labelled, weights_df, read_tokenizer(spark, data_dir)
    )
