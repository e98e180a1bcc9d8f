"""Tests for routing rows through tree branches, checked against boolean masks on synthetic bins."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from hamsift.models import branches, growing
from hamsift.models.branches import Branches
from hamsift.models.forests import learn_forest
from hamsift.models.passes import FitSpec, TrialGroup
from hamsift.models.row_sets import Paths
from hamsift.models.sparse import SparseRows
from tests.test_learners import X, Y, matrix_of
from tests.test_row_sets import to_sparse_bins, build_random_trees


@pytest.mark.parametrize("rows", [0, 1, 300])
@pytest.mark.parametrize("density", [0, 0.2, 1])
@pytest.mark.parametrize("width", [3, 64, 130])
def test_leaf_entries_match_boolean_masks(monkeypatch, rows, density, width):
    monkeypatch.setattr(branches, "_CACHED_WORDS", 50)
    rng = np.random.default_rng(rows + width)
    dense = rng.choice([1, 2, 3, 255], (rows, width)) * (
        rng.random((rows, width)) < density
    )
    paths, masks = build_random_trees(rng, dense, depth=9)
    feature_mask = rng.random((len(masks), width)) < 0.4
    reversed_bins = to_sparse_bins(dense[:, ::-1])
    descending = SparseRows(
        reversed_bins.starts,
        width - 1 - reversed_bins.columns,
        reversed_bins.values,
        width,
    )
    chunks = Branches.of(paths, feature_mask).entries(
        descending, lambda root, _: root >= 0
    )
    actual = sorted(entry for chunk in chunks for entry in zip(*chunk))
    leaf, row, feature = (
        masks[:, :, None] & feature_mask[:, None] & (dense > 0)
    ).nonzero()
    assert actual == list(zip(leaf, row, feature, dense[row, feature]))


@pytest.mark.parametrize("extreme", [False, True])
def test_sparse_rows_produce_same_forest_without_per_split_row_sets(
    spark, monkeypatch, extreme
):
    matrix = matrix_of(spark, X[:40], Y[:40])
    trials = [TrialGroup(FitSpec(-1, 40, 9), [{"trees": 5}])]
    with monkeypatch.context() as patched:
        patched.delattr(Paths, "row_sets")
        patched.setattr(growing, "_next_splits", splits_in_this_process)
        (default_model,) = learn_forest(matrix, trials, extreme=extreme)
        patched.setattr(growing, "_FOLLOWED_AT_ONCE", 200)
        patched.setattr(growing, "_LEAVES_AT_ONCE", 3)
        (chunked_model,) = learn_forest(matrix, trials, extreme=extreme)
    monkeypatch.setattr(growing, "_next_splits", splits_in_this_process)
    monkeypatch.setattr(growing, "_MOST_FOLLOWED_FEATURES", 0)
    (expected,) = learn_forest(matrix, trials, extreme=extreme)[0].predictor.groves
    assert expected.level.max() > 4
    for model in (default_model, chunked_model):
        np.testing.assert_equal(vars(model.predictor.groves[0]), vars(expected))


def splits_in_this_process(passes, levels):
    """Compute the next splits on the driver, since workers would not see monkeypatches."""
    (batch,) = passes.matrix.rows.toArrow().combine_chunks().to_batches()
    ((grove_index, histograms),) = passes.per_batch(growing._build_histograms)(
        batch, levels
    )
    cells, *sums = growing._merge_histograms(list(histograms))
    splits = growing._find_best_splits(levels[grove_index], cells, *sums)
    return pa.table({"grove": np.full(len(splits["leaf"]), grove_index), **splits})
