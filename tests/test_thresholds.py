"""Check data-derived split thresholds against an exhaustive search."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from hamsift import Settings
from hamsift.models import passes
from hamsift.models.cuts import build_binned_fits
from hamsift.models.forests import learn_decision_tree
from hamsift.models.passes import FitSpec, TrialGroup
from hamsift.operators.thresholds import find_best_splits
from tests.helpers import to_sorted_tuples
from tests.test_learners import matrix_of, sparse

RNG = np.random.default_rng(8)
RANKS = RNG.random(6000)
LABELS = ((RANKS > 0.8137) ^ (RNG.random(6000) < 0.03)).astype(int)
SKEWED = {
    "long tail": np.exp(30 * RANKS**8),
    "crowd and outlier": np.where(RANKS > 0.999, 1e6, 1 + RANKS / 1000),
    "mostly absent": np.where(RANKS > 0.7, 1e-9 / (1.0001 - RANKS) ** 3, 0),
}


def gini_gain(left_counts: np.ndarray, total_counts: np.ndarray) -> np.ndarray:
    """Compute Gini gain with balanced class weights from ham and spam counts on the last axis."""

    def weighted_impurity(counts: np.ndarray) -> np.ndarray:
        ham, spam = (counts / (2 * total_counts)).T
        return 2 * ham * spam / np.maximum(ham + spam, 1e-300)

    return (
        0.5
        - weighted_impurity(left_counts)
        - weighted_impurity(total_counts - left_counts)
    )


def best_gain(values: np.ndarray, labels: np.ndarray) -> float:
    dense_ranks = np.unique(values, return_inverse=True)[1]
    counts = np.column_stack(
        [np.bincount(dense_ranks, labels == label) for label in (0, 1)]
    )
    return gini_gain(counts.cumsum(0), counts.sum(0)).max()


def assert_split(
    split: tuple, values: np.ndarray, labels: np.ndarray, min_gain_ratio: float
) -> None:
    _, threshold, *counts, gain = split
    masks = (values <= threshold), (values > threshold)
    left, right = (np.bincount(labels[mask], minlength=2) for mask in masks)
    assert counts == [*left, *right] and gain == pytest.approx(
        gini_gain(left, left + right)
    )
    assert gain >= min_gain_ratio * best_gain(values, labels) - 1e-12


@pytest.mark.parametrize("tolerance", [0, 0.01])
def test_finds_best_split_on_skewed_features(spark, tolerance):
    features = SKEWED | {
        "signed": (RANKS - 0.9).round(3),
        "constant": np.ones(6000),
        "neighbouring doubles": np.where(RANKS > 0.8, np.nextafter(0.3, 1), 0.3),
    }
    features_pdf = pd.DataFrame({**features, "is_spam": LABELS}).melt(
        "is_spam", var_name="feature_name"
    )
    class_counts = np.bincount(LABELS).tolist()
    splits = to_sorted_tuples(
        find_best_splits(spark.createDataFrame(features_pdf), class_counts, tolerance)
    )
    assert [split[0] for split in splits] == sorted(features)
    for split in splits:
        assert_split(split, features[split[0]], LABELS, 1 - tolerance)


@pytest.mark.parametrize("name", SKEWED)
def test_root_split_gain_is_within_one_percent_of_optimal(spark, name):
    values = SKEWED[name]
    params = {"least_leaf": 1, "least_split": 6000}
    matrix = matrix_of(spark, values[:, None], LABELS)
    (model,) = learn_decision_tree(
        matrix, [TrialGroup(FitSpec(-1, 6000, 1), [params])], Settings(bins=8)
    )
    threshold = model.steps[-1].threshold(0, model.predictor.groves[0].bin[1])
    gain = gini_gain(np.bincount(LABELS[values <= threshold]), np.bincount(LABELS))
    assert gain >= 0.99 * best_gain(values, LABELS)


def test_bins_are_balanced_and_independent_of_partitioning(spark, monkeypatch):
    dense = np.column_stack([*SKEWED.values(), np.ceil(3 * RANKS**9), 0 * RANKS])
    trials = [TrialGroup(FitSpec(-1, *dense.shape), [])]
    ((binning,),) = (
        fit.steps
        for fit in build_binned_fits(matrix_of(spark, dense, LABELS), trials, 16)
    )
    *skewed, low_cardinality, all_zero = binning(sparse(dense)).dense().T
    for bins in skewed:
        assert np.bincount(bins)[1:].max() < 0.12 * np.count_nonzero(bins)
    assert len(set(low_cardinality)) == 3 and not all_zero.any()
    monkeypatch.setattr(passes, "_LEAST_PARTITION_ROWS", 3000)
    (repartitioned_fit,) = build_binned_fits(
        matrix_of(spark, dense, LABELS), trials, 16
    )
    assert np.array_equal(repartitioned_fit.steps[0].cuts, binning.cuts)
