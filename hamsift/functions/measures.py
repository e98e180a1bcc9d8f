"""Column expressions for classification metrics, with spam as the positive class."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NAN = float("nan")
OUTCOMES = ("tp", "fp", "fn", "tn")


def safe_divide(
    numerator: Column, denominator: Column, default: float | None = NAN
) -> Column:
    """Return ``numerator / denominator``, or ``default`` for a zero denominator or null input."""
    return F.coalesce(
        F.try_divide(numerator.cast("double"), denominator), F.lit(default)
    )


def is_finite(value: Column) -> Column:
    """Return false for infinities and NaN, which Spark treats as greater than infinity."""
    return F.abs(value) < float("inf")


def sigmoid(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))


def predict_label(score: Column, threshold: float = 0.0) -> Column:
    """Return 1 if the score exceeds the threshold, otherwise 0 (including for NaN)."""
    return (F.nanvl(score, F.lit(threshold)) > threshold).cast("int")


def outcome_counts(prediction_col: str = "predicted") -> list[Column]:
    """Build confusion matrix aggregates (``tp``, ``fp``, ``fn``, ``tn``) against ``is_spam``."""
    cells = zip(OUTCOMES, ((1, 1), (0, 1), (1, 0), (0, 0)))
    return [
        F.expr(
            f"count_if(is_spam = {label} AND {prediction_col} = {prediction}) AS {name}"
        )
        for name, (label, prediction) in cells
    ]


def precision(default: float | None = NAN) -> Column:
    return safe_divide(F.col("tp"), F.expr("tp + fp"), default)


def recall(default: float | None = NAN) -> Column:
    return safe_divide(F.col("tp"), F.expr("tp + fn"), default)


def f1(default: float | None = NAN) -> Column:
    return safe_divide(F.expr("2 * tp"), F.expr("2 * tp + fp + fn"), default)


def f05() -> Column:
    """Return the F0.5 score, which favors precision: false positives cost more than missed spam."""
    return safe_divide(F.expr("5 * tp"), F.expr("5 * tp + fn + 4 * fp"), 0.0)


def accuracy() -> Column:
    return safe_divide(F.expr("tp + tn"), F.expr("tp + fp + fn + tn"))
