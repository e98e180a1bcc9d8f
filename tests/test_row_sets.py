"""Check row bitsets against boolean masks on synthetic binned features."""

from __future__ import annotations

import numpy as np
import pytest

from hamsift.models import growing, row_sets
from hamsift.models.row_sets import Paths, PathStep, members, iter_selected_entries
from hamsift.models.sparse import SparseRows


def to_sparse_bins(dense: np.ndarray) -> SparseRows:
    rows, columns = dense.nonzero()
    row_offsets = rows.searchsorted(np.arange(len(dense) + 1))
    return SparseRows(
        row_offsets, columns, dense[rows, columns].astype(np.uint8), dense.shape[1]
    )


def build_random_trees(
    rng: np.random.Generator, dense: np.ndarray, depth: int
) -> tuple[Paths, np.ndarray]:
    """Build three trees with random splits and return their paths and a row mask per open leaf."""
    paths = Paths.to_roots(3)
    masks = np.ones((3, len(dense)), bool)
    for _ in range(depth):
        unsplit_leaves, split_leaves = np.split(
            rng.permutation(len(masks)), [len(masks) // 4]
        )
        features = rng.integers(dense.shape[1], size=len(split_leaves))
        bins = rng.choice([0, 1, 2, 254], len(split_leaves))
        is_above = (dense[:, features] > bins).T
        child_steps = (
            PathStep.at(split_leaves, features, bins, side) for side in (False, True)
        )
        masks = np.vstack(
            [
                masks[unsplit_leaves],
                masks[split_leaves] & ~is_above,
                masks[split_leaves] & is_above,
            ]
        )
        open_leaves = rng.permutation(len(masks))[: 4 * len(masks) // 5]
        paths = paths.then(PathStep.straight_on(unsplit_leaves), *child_steps).only(
            open_leaves
        )
        masks = masks[open_leaves]
    return paths, masks


@pytest.mark.parametrize("rows", [0, 1, 63, 64, 65, 700])
@pytest.mark.parametrize("density", [0, 0.2, 1])
@pytest.mark.parametrize(
    "words_per_value", [1e-9, 0.1, 1e9], ids=["rows", "mixed", "features"]
)
def test_bitsets_select_same_rows_and_values_as_masks(
    monkeypatch, rows, density, words_per_value
):
    monkeypatch.setattr(row_sets, "_ENTRIES_AT_ONCE", 300)
    monkeypatch.setattr(row_sets, "_WORDS_PER_VALUE", words_per_value)
    rng = np.random.default_rng(rows)
    dense = rng.choice([1, 2, 3, 255], (rows, 12)) * (rng.random((rows, 12)) < density)
    paths, masks = build_random_trees(rng, dense, depth=9)
    bitsets = paths.row_sets(to_sparse_bins(dense))
    assert np.array_equal(members(bitsets), masks.nonzero())
    assert np.array_equal(
        paths.only(slice(2, 5)).row_sets(to_sparse_bins(dense)), bitsets[2:5]
    )

    feature_mask = rng.random((len(masks), 12)) < 0.4
    chunks = iter_selected_entries(to_sparse_bins(dense), bitsets, feature_mask)
    actual = sorted(entry for chunk in chunks for entry in zip(*chunk))
    leaf, row, feature = (
        masks[:, :, None] & feature_mask[:, None] & (dense > 0)
    ).nonzero()
    assert actual == list(zip(leaf, row, feature, dense[row, feature]))


def test_paths_keep_only_steps_leading_to_open_leaves():
    paths, masks = build_random_trees(
        np.random.default_rng(1), np.ones((5, 4), int), depth=12
    )
    assert len(masks) > 20
    assert [len(step.source) for step in paths.only(np.array([7])).steps] == [1] * 13


@pytest.mark.parametrize(("scale", "most_bytes"), [(1, 5), (-0.3, 18), (2.0**40, 18)])
def test_histogram_serialization_is_compact_and_lossless(scale, most_bytes):
    rng = np.random.default_rng(8)
    cells = rng.integers(5000, size=9000)
    counts = rng.integers(9, size=(2, 9000), dtype="u1")
    unique_cells, *sums = growing._by_cell(cells, *counts)
    batch = growing._serialize_histogram(
        0, 0, unique_cells, *(scale * cell_sums for cell_sums in sums)
    )
    merged = growing._merge_histogram_batches(iter([batch, batch]))
    assert batch.nbytes < most_bytes * len(unique_cells) and np.array_equal(
        merged.cells, np.unique(cells)
    )
    for cell_sums, input_counts in zip(merged[1:], counts, strict=True):
        assert np.array_equal(
            cell_sums, 2 * scale * np.bincount(cells, input_counts)[unique_cells]
        )
