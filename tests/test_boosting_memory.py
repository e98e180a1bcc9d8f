"""Tests for the memory overhead of a boosting pass, excluding its input rows."""

from __future__ import annotations

import pickle

import numpy as np
import pytest

from hamsift.models.boosting import BinnedBlock
from hamsift.models.shallow_trees import Leaf, add_tree_outputs
from tests.test_forest_scores import with_peak_bytes
from tests.test_row_sets import to_sparse_bins

RNG = np.random.default_rng(3)
BINS = RNG.integers(1, 9, (30_000, 20)) * (RNG.random((30_000, 20)) < 0.5)
BINS[:, 7] = 1


@pytest.fixture(scope="module")
def block() -> BinnedBlock:
    return BinnedBlock.joined(
        [pickle.dumps((to_sparse_bins(BINS), *np.zeros((3, len(BINS)))))]
    )


def test_histogram_does_not_allocate_a_weight_per_nonzero_entry(block):
    weights = np.arange(len(BINS), dtype=float)
    sums, peak_bytes = with_peak_bytes(lambda: block.by_cell(weights, 9))
    assert np.array_equal(
        sums[:, 1:].T, [weights @ (BINS == bin_id) for bin_id in range(1, 9)]
    )
    assert peak_bytes < 4 * np.count_nonzero(BINS)


def test_add_tree_outputs_looks_up_only_rows_that_change_leaf(block):
    tree = [Leaf(0.1), Leaf(0.2, 0, 3, 7), Leaf(0.4, 1, 5, 7)]
    margins = np.linspace(-1, 1, 30_000)
    actual, peak_bytes = with_peak_bytes(
        lambda: add_tree_outputs(margins, [tree], block.inputs)
    )
    leaf_values = np.where(BINS[:, 3] > 7, np.where(BINS[:, 5] > 7, 0.4, 0.2), 0.1)
    assert (
        np.array_equal(actual, np.linspace(-1, 1, 30_000) + leaf_values)
        and margins[0] == -1
    )
    assert peak_bytes < 1.5 * margins.nbytes
