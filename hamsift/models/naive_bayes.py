"""Multinomial naive Bayes stored as a counts table, so training and updating are aggregations.

A counts table has one row per ``left_out`` fold and ``feature_name``, with the feature's ``idf``
and its integer occurrence counts in ``ham`` and ``spam``. The intercept occurs once per message, so
it holds the row counts. Integers can be added and subtracted in any order without rounding error.
"""

from __future__ import annotations

import logging
from dataclasses import replace
from itertools import takewhile

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hamsift.functions import measures
from hamsift.models.classifier import Classifier
from hamsift.models.linear import Linear
from hamsift.models.parts import Model, Selection
from hamsift.models.training_set import TrainingSet
from hamsift.operators.corpus import usable
from hamsift.operators.features import INTERCEPT, NO_FOLD, feature_counts
from hamsift.operators.tokens import Tokenizer
from hamsift.session import run_concurrently
from hamsift.sizing import broadcast_if_small, collect_bounded
from hamsift.storage import Output, materialize, read_tables

log = logging.getLogger(__name__)

_KEY_COLUMNS = ("left_out", "feature_name", "idf")


def empty_counts(features_df: DataFrame, num_folds: int = 0) -> DataFrame:
    """Build zero counts per (``left_out``, ``feature_name``, ``idf``) and each fit's intercept."""
    fits_df = features_df.sparkSession.range(NO_FOLD, num_folds, numPartitions=1)
    intercepts_df = fits_df.selectExpr("int(id)", f"'{INTERCEPT}'", "0D")
    return (
        features_df.select(*_KEY_COLUMNS)
        .union(intercepts_df)
        .selectExpr("*", "0L AS ham", "0L AS spam")
    )


def add_rows(
    counts_df: DataFrame, analyzed_df: DataFrame, row_weight: Column | None = None
) -> DataFrame:
    """Add labeled rows to the counts of every fit that does not hold out their ``fold``.

    Each row is counted ``row_weight`` times (once by default); a weight of -1 subtracts it.
    """
    fold = F.col("fold") if "fold" in analyzed_df.columns else F.lit(0)
    row_weight = F.lit(1) if row_weight is None else row_weight
    increments_df = (
        feature_counts(
            analyzed_df, "is_spam", fold.alias("fold"), row_weight.alias("times")
        )
        .join(broadcast_if_small(counts_df.select(*_KEY_COLUMNS)), "feature_name")
        .filter("fold != left_out")
        .selectExpr(
            *_KEY_COLUMNS,
            "occurrences * times * (1 - is_spam)",
            "occurrences * times * is_spam",
        )
    )
    sums = F.sum("ham").alias("ham"), F.sum("spam").alias("spam")
    return counts_df.union(increments_df).groupBy(*_KEY_COLUMNS).agg(*sums)


def count_training_set(data: TrainingSet) -> DataFrame:
    return add_rows(empty_counts(data.features, data.folds), data.analyzed)


def _log_prob(label: str) -> Column:
    """Return the Laplace-smoothed log probability of each feature given the class.

    Each window partition holds one fit's features, so its size is bounded.
    """
    window = Window.partitionBy("left_out")
    feature_sum = F.col(label) * F.col("idf")
    return F.ln(
        (feature_sum + 1)
        / (F.sum(feature_sum).over(window) + F.count("*").over(window) - 1)
    )


def class_features(counts_df: DataFrame) -> DataFrame:
    """Return the feature sum and log probability per class and feature of the full-data fit."""
    is_intercept = F.col("feature_name") == INTERCEPT
    class_structs = [
        F.struct(
            F.lit(is_spam).alias("is_spam"),
            "feature_name",
            F.max(F.when(is_intercept, F.col(label)))
            .over(Window.partitionBy("left_out"))
            .alias("class_rows"),
            (F.col(label) * F.col("idf")).alias("feature_sum"),
            F.when(~is_intercept, _log_prob(label)).alias("log_prob"),
        )
        for is_spam, label in enumerate(("ham", "spam"))
    ]
    return (
        counts_df.filter(F.col("left_out") == NO_FOLD)
        .select(F.array(*class_structs).alias("classes"))
        .select(F.inline("classes"))
        .filter(~is_intercept)
    )


def log_odds_per_occurrence(counts_df: DataFrame) -> DataFrame:
    """Return each feature's log-odds ``weight`` per occurrence; the intercept's is the prior."""
    prior = F.ln(F.try_divide("spam", "ham"))
    weighted_log_ratio = F.col("idf") * (_log_prob("spam") - _log_prob("ham"))
    weight = F.when(F.col("feature_name") == INTERCEPT, prior).otherwise(
        weighted_log_ratio
    )
    return counts_df.select("left_out", "feature_name", weight.alias("weight"))


def _predict_labels(
    analyzed_df: DataFrame, counts_df: DataFrame, left_out: Column
) -> DataFrame:
    """Return each row's ``predicted`` label, using the fit selected by ``left_out``."""
    weights_df = log_odds_per_occurrence(counts_df).withColumn(
        "feature_count", F.expr("int(count(*) OVER (PARTITION BY left_out) - 1)")
    )
    return (
        feature_counts(analyzed_df, "message_id", "is_spam", left_out.alias("left_out"))
        .join(broadcast_if_small(materialize(weights_df)), ["left_out", "feature_name"])
        .groupBy("left_out", "feature_count", "message_id", "is_spam")
        .agg(
            measures.predict_label(F.expr("sum(occurrences * weight)")).alias(
                "predicted"
            )
        )
    )


def _training_accuracy(analyzed_df: DataFrame, counts_df: DataFrame) -> float:
    predictions_df = _predict_labels(analyzed_df, counts_df, F.lit(NO_FOLD))
    return (
        predictions_df.agg(*measures.outcome_counts())
        .select(measures.accuracy())
        .first()[0]
    )


def cross_validate(data: TrainingSet) -> DataFrame:
    """Compute out-of-fold confusion counts and F0.5 for all folds in two passes."""
    return (
        _predict_labels(data.analyzed, count_training_set(data), F.col("fold"))
        .groupBy(F.col("left_out").alias("fold"), "feature_count")
        .agg(*measures.outcome_counts())
        .withColumn("spam_f05", measures.f05())
        .withColumn("mean_f05", F.avg("spam_f05").over(Window.partitionBy()))
    )


def _build_classifier(counts_df: DataFrame, tokenizer: Tokenizer) -> Classifier:
    rows = collect_bounded(log_odds_per_occurrence(counts_df), "features")
    weights = {row.feature_name: row.weight for row in sorted(rows)}
    prior = np.array([weights.pop(INTERCEPT)], float)
    predictor = Linear(np.array([*weights.values()])[:, None], prior, "log_odds")
    model = Model((Selection(np.arange(len(weights))),), predictor)
    return Classifier("naive_bayes", tokenizer, list(weights), model)


def train(data: TrainingSet, output: Output) -> Classifier:
    """Train on all rows and save the classifier together with its counts.

    A model missing a class scores NaN, but is still saved because updates can add that class.
    """
    if not all(data.class_rows):
        log.warning(
            "naive Bayes cannot score with %d ham and %d spam rows", *data.class_rows
        )
    counts_df = count_training_set(data).filter(F.col("left_out") == NO_FOLD)
    with output.new_version() as version:
        counts_df = (version / "counts").write_table(counts_df)
        classifier, accuracy = run_concurrently(
            counts_df.sparkSession,
            lambda: _build_classifier(counts_df, data.tokenizer),
            lambda: _training_accuracy(data.analyzed, counts_df),
        )
        classifier = replace(classifier, report={"training_accuracy": accuracy})
        classifier.write_to(version)
    return classifier


def load_counts(output: Output) -> DataFrame:
    return (output.current / "counts").read_table()


def update(output: Output, updates_df: DataFrame) -> None:
    """Add labeled rows to a saved model, idempotently by ``update_id``; the feature set is fixed.

    Each version records the IDs it applied in the same commit as the updated counts.
    """
    pending_df = usable(updates_df).select("update_id", "is_spam", "message").distinct()
    id_paths = (version / "update_ids" for version in output.versions())
    paths_since_training = list(takewhile(lambda path: path.exists(), id_paths))
    if paths_since_training:
        pending_df = pending_df.join(
            read_tables(paths_since_training), "update_id", "left_anti"
        )
    tokenizer = Tokenizer.load(output.current / "tokenizer")
    analyzed_df = materialize(tokenizer.analyze(pending_df))
    if analyzed_df.isEmpty():
        return
    merged_df = add_rows(load_counts(output), analyzed_df)
    with output.new_version() as version:
        (version / "update_ids").write_table(analyzed_df.select("update_id"))
        _build_classifier(
            (version / "counts").write_table(merged_df), tokenizer
        ).write_to(version)
