"""Tests for scoring rows with large forests."""

from __future__ import annotations

import tracemalloc

import numpy as np

from hamsift.models.forests import Forest
from hamsift.models.trees import TreeEnsemble
from tests.test_row_sets import to_sparse_bins


def with_peak_bytes(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_forest_does_not_materialize_all_per_tree_scores():
    class_totals = np.random.default_rng(1).integers(1, 9, (50, 10, 2)).astype(float)
    forest = Forest(
        tuple(map(TreeEnsemble.of_roots, class_totals)),
        (np.ones(2),) * 50,
        ((0, 500), (5, 123)),
    )
    rows = to_sparse_bins(np.ones((2000, 1), int))
    spam_probs = (class_totals[..., 1] / class_totals.sum(2)).ravel()
    scores, peak = with_peak_bytes(lambda: forest.scores(rows))
    assert scores.shape == (2000, 2) and np.allclose(
        scores, [spam_probs.mean(), spam_probs[5:123].mean()]
    )
    assert peak < 500 * 2000 * 8 / 4
