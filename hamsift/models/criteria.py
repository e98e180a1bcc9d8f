"""Evaluation metrics for hyperparameter tuning, and helpers for defining custom metrics.

Metrics take labels and decision values, where a positive value predicts spam. No metric type
collects all rows onto a single node:

- ``AdditiveMetric`` is computed from per-task partial sums;
- ``make_histogram_metric`` builds one from any function of labels and decision values;
- ``DataFrameMetric`` is a Spark query over all rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from hamsift.functions.measures import NAN
from hamsift.operators.evaluation import average_precision, compute_pr_curve

# Histogram buckets have a relative width of 0.4% for magnitudes from _SMALL_DECISION up to 4,000.
_SMALL_DECISION = 0.001
_BUCKETS_PER_E = 256
_BUCKETS_PER_SIDE = 4096


@dataclass(frozen=True)
class Metric:
    name: str
    maximise: bool = field(default=True, kw_only=True)

    def best_of(self, scores: np.ndarray) -> int:
        """Return the index of the best score, taking the first on ties and ranking NaN last."""
        return int(np.fmax(scores if self.maximise else -scores, -np.inf).argmax())


@dataclass(frozen=True)
class AdditiveMetric(Metric):
    """``sums`` aggregates a batch of labels and decision values; ``finish`` scores the total."""

    sums: Callable[[np.ndarray, np.ndarray], np.ndarray]
    finish: Callable[[np.ndarray], float]

    @property
    def size(self) -> int:
        return np.size(self.sums(np.arange(2), np.zeros(2)))


@dataclass(frozen=True)
class DataFrameMetric(Metric):
    """``query`` maps ``model_name``, ``is_spam`` and ``score`` rows to (model name, metric)."""

    query: Callable[[DataFrame], DataFrame]


def _build_histogram(labels: np.ndarray, decisions: np.ndarray) -> np.ndarray:
    signed_buckets = np.ceil(np.arcsinh(decisions / _SMALL_DECISION) * _BUCKETS_PER_E)
    buckets = (
        (signed_buckets + _BUCKETS_PER_SIDE - 1)
        .clip(0, 2 * _BUCKETS_PER_SIDE - 1)
        .astype(int)
    )
    return np.bincount(2 * buckets + labels, minlength=4 * _BUCKETS_PER_SIDE)


def _evaluate_histogram(function: Callable[..., float], counts: np.ndarray) -> float:
    buckets, labels = np.divmod(np.flatnonzero(counts), 2)
    midpoints = _SMALL_DECISION * np.sinh(
        (buckets - _BUCKETS_PER_SIDE + 0.5) / _BUCKETS_PER_E
    )
    return function(labels, midpoints, counts[counts > 0])


def make_histogram_metric(
    name: str,
    function: Callable[[np.ndarray, np.ndarray, np.ndarray], float],
    maximise: bool = True,
) -> AdditiveMetric:
    """Create a metric from a function of labels, decision values and their row counts.

    Decision values are passed in ascending order, rounded to within 0.2% and never across 0.
    """
    return AdditiveMetric(
        name,
        _build_histogram,
        partial(_evaluate_histogram, function),
        maximise=maximise,
    )


def make_mean_metric(
    name: str,
    row_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    maximise: bool = False,
) -> AdditiveMetric:
    """Create a metric for the exact mean of a per-row value, such as a loss or error cost."""
    return AdditiveMetric(
        name,
        lambda labels, decisions: np.array(
            [row_fn(labels, decisions).sum(), len(labels)]
        ),
        lambda sums: sums[0] / sums[1] if sums[1] else NAN,
        maximise=maximise,
    )


def outcome_counts(labels: np.ndarray, decisions: np.ndarray) -> np.ndarray:
    """Return the confusion matrix counts in the order tp, fp, fn, tn."""
    return np.bincount(2 * ~(decisions > 0) + (labels == 0), minlength=4)


def f05(outcomes: np.ndarray) -> np.ndarray:
    """Compute spam F0.5 from tp, fp, fn and tn counts along the last axis."""
    tp, fp, fn, _ = np.moveaxis(outcomes, -1, 0)
    return 5 * tp / np.maximum(5 * tp + fn + 4 * fp, 1)


def _count_by_descending_score(
    labels: np.ndarray, decisions: np.ndarray, row_counts: np.ndarray
) -> list:
    ranks = np.unique(-decisions, return_inverse=True)[1]
    return [np.bincount(ranks, row_counts * (labels == label)) for label in (0, 1)]


def _average_precision(*histogram: np.ndarray) -> float:
    ham, spam = _count_by_descending_score(*histogram)
    return (
        spam @ (spam.cumsum() / (ham + spam).cumsum()) / spam.sum()
        if spam.any()
        else NAN
    )


def _roc_auc(*histogram: np.ndarray) -> float:
    ham, spam = _count_by_descending_score(*histogram)
    num_pairs = ham.sum() * spam.sum()
    return ham @ (spam.cumsum() - spam / 2) / num_pairs if num_pairs else NAN


SPAM_F05 = AdditiveMetric("f05", outcome_counts, f05)
METRICS: dict[str, Metric] = {
    metric.name: metric
    for metric in (
        SPAM_F05,
        make_mean_metric(
            "accuracy", lambda labels, values: (values > 0) == labels, maximise=True
        ),
        make_mean_metric(
            "log_loss",
            lambda labels, values: np.logaddexp(0, (1 - 2 * labels) * values),
        ),
        make_mean_metric(
            "hinge_loss", lambda labels, values: (1 + (1 - 2 * labels) * values).clip(0)
        ),
        DataFrameMetric(
            "average_precision", lambda df: average_precision(compute_pr_curve(df))
        ),
        make_histogram_metric("binned_average_precision", _average_precision),
        make_histogram_metric("roc_area", _roc_auc),
    )
}


def resolve_metric(metric: Metric | str) -> Metric:
    """Return a ``Metric`` instance unchanged, or look up a built-in metric by name."""
    if isinstance(metric, Metric):
        return metric
    if metric not in METRICS:
        raise ValueError(
            f"unknown measure {metric!r}; choose from {', '.join(METRICS)}"
        )
    return METRICS[metric]
