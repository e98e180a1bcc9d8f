"""Bitsets that track which rows of a batch belong to each open leaf during tree training.

Bitsets let a split route 64 rows per operation, and only splits on the path to an open leaf are
evaluated. Tasks are stateless between tree levels, so any task can be retried safely.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np

from hamsift.models.sparse import SparseRows
from hamsift.models.trees import MAX_BINS

_ENTRIES_AT_ONCE = 1 << 19
_WORD_DTYPE = np.dtype("<u8")
# Intersecting this many bitset words costs about as much as scanning one value.
_WORDS_PER_VALUE = 6


class Entries(NamedTuple):
    """Non-zero matrix entries; ``owner`` is the index of the bitset containing the entry's row."""

    owner: np.ndarray
    row: np.ndarray
    feature: np.ndarray
    bin: np.ndarray


def _words(rows: int) -> int:
    return rows // 64 + 1


def to_bitsets(mask: np.ndarray) -> np.ndarray:
    """Pack each matrix row into a bitset of its non-zero positions."""
    bitsets = np.zeros((len(mask), _words(mask.shape[1])), _WORD_DTYPE)
    packed = np.packbits(mask, axis=1, bitorder="little")
    bitsets.view(np.uint8)[:, : packed.shape[1]] = packed
    return bitsets


def members(bitsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bitset index and row index of every set bit, skipping zero words and bytes."""
    word_idx = np.flatnonzero(bitsets != 0)
    packed = bitsets.take(word_idx).view(np.uint8)
    byte_idx = np.flatnonzero(packed != 0)
    bit_idx = np.flatnonzero(
        np.unpackbits(packed.take(byte_idx), bitorder="little").view(bool)
    )
    set_idx, word_pos = np.divmod(word_idx, bitsets.shape[1])
    first_row = word_pos.take(byte_idx >> 3) << 6 | (byte_idx & 7) << 3
    byte_pos = bit_idx >> 3
    return (
        set_idx.take(byte_idx >> 3).take(byte_pos),
        first_row.take(byte_pos) | bit_idx & 7,
    )


def _build_threshold_bitsets(inputs: SparseRows, thresholds: np.ndarray) -> np.ndarray:
    """Return a bitset of the rows that exceed each threshold. Thresholds must be ascending.

    A value that exceeds a threshold also exceeds all lower ones for the same feature. Each row's
    bit is set for the highest threshold it exceeds, then propagated to the lower thresholds.
    """
    features, bins = np.divmod(thresholds, MAX_BINS)
    used_features, starts, feature_idx = np.unique(
        features, return_index=True, return_inverse=True
    )
    # Map each bin to the highest threshold it exceeds; -1 (none) indexes a trailing scratch bitset.
    lookup = np.full((len(used_features), MAX_BINS + 1), -1, np.int32)
    lookup[feature_idx, bins + 1] = np.arange(len(thresholds))
    np.maximum.accumulate(lookup, axis=1, out=lookup)
    by_feature = inputs.T[used_features]
    n_words = _words(len(inputs))
    highest = lookup.take(by_feature.rows * lookup.shape[1] + by_feature.values).astype(
        np.intp
    )
    bitsets = np.zeros((len(thresholds) + 1, n_words), _WORD_DTYPE)
    rows = by_feature.columns
    np.add.at(
        bitsets.ravel(),
        highest * n_words + (rows >> 6),
        1 << (rows & 63).astype(_WORD_DTYPE),
    )
    ranks = np.arange(len(thresholds)) - starts[feature_idx]
    for rank in range(ranks.max(initial=0), 0, -1):
        threshold_idx = np.flatnonzero(ranks == rank)
        bitsets[threshold_idx - 1] |= bitsets[threshold_idx]
    return bitsets[:-1]


class PathStep(NamedTuple):
    """One level of many paths; each entry filters its ``source`` node's rows to one side of a split.

    A ``threshold`` is encoded as ``feature * MAX_BINS + bin``.
    """

    source: np.ndarray
    threshold: np.ndarray
    is_above: np.ndarray

    @classmethod
    def at(
        cls, source: np.ndarray, feature: np.ndarray, bin_idx: np.ndarray, above: bool
    ) -> PathStep:
        return cls(source, feature * MAX_BINS + bin_idx, np.full(len(source), above))

    @classmethod
    def straight_on(cls, source: np.ndarray) -> PathStep:
        """Return a pass-through step, which keeps all rows as no value exceeds the last bin."""
        return cls.at(source, np.zeros_like(source), MAX_BINS - 1, above=False)


class Paths(NamedTuple):
    """Root-to-leaf decision paths, with shared prefixes stored once."""

    steps: tuple[PathStep, ...]

    @classmethod
    def to_roots(cls, trees: int) -> Paths:
        return cls((PathStep.straight_on(np.zeros(trees, int)),))

    def then(self, *branches: PathStep) -> Paths:
        return Paths((*self.steps, PathStep(*map(np.concatenate, zip(*branches)))))

    def only(self, leaves: np.ndarray | slice) -> Paths:
        """Return the paths to the given leaves, pruning all other branches."""
        steps = []
        for step in reversed(self.steps):
            source, threshold, is_above = (column[leaves] for column in step)
            is_used = np.bincount(source) > 0
            reindexed = np.cumsum(is_used, dtype=np.int32)[source] - 1
            steps.append(PathStep(reindexed, threshold, is_above))
            leaves = np.flatnonzero(is_used)
        return Paths(tuple(reversed(steps)))

    def row_sets(self, inputs: SparseRows) -> np.ndarray:
        """Return a bitset of the binned rows that reach each leaf."""
        all_thresholds = np.concatenate([step.threshold for step in self.steps])
        thresholds, inverse = np.unique(all_thresholds, return_inverse=True)
        above = _build_threshold_bitsets(inputs, thresholds)
        bitsets = to_bitsets(np.ones((1, len(inputs)), bool))
        for source, _, is_above in self.steps:
            mask = above.take(inverse[: len(source)], axis=0)
            inverse = inverse[len(source) :]
            mask ^= (is_above.astype(_WORD_DTYPE) - 1)[:, None]
            bitsets = np.bitwise_and(bitsets.take(source, axis=0), mask, out=mask)
        return bitsets


def _chunk_by_cost(costs: np.ndarray) -> Iterator[slice]:
    starts = np.flatnonzero(np.diff(np.cumsum(costs) // _ENTRIES_AT_ONCE, prepend=-1))
    return starmap(slice, pairwise([*starts, len(costs)]))


def _scan_by_row(
    inputs: SparseRows,
    bitsets: np.ndarray,
    feature_mask: np.ndarray,
    selected_sets: np.ndarray,
) -> Iterator[Entries]:
    set_pos, rows = members(bitsets[selected_sets])
    for chunk in _chunk_by_cost(inputs.lengths[rows]):
        set_idx = selected_sets[set_pos[chunk]]
        block = inputs[rows[chunk]]
        matches = np.flatnonzero(
            feature_mask.take((set_idx * inputs.width).take(block.rows) + block.columns)
        )
        row_pos = block.rows.take(matches)
        yield Entries(
            set_idx[row_pos],
            rows[chunk][row_pos],
            block.columns[matches],
            block.values[matches],
        )


def _scan_by_feature(
    inputs: SparseRows,
    bitsets: np.ndarray,
    feature_mask: np.ndarray,
    selected_sets: np.ndarray,
) -> Iterator[Entries]:
    features = np.flatnonzero(feature_mask[selected_sets].any(axis=0))
    by_feature = inputs.T[features]
    bins = by_feature.dense()
    feature_bitsets, (set_pos, feature_pos) = (
        to_bitsets(bins),
        feature_mask[selected_sets][:, features].nonzero(),
    )
    for chunk in _chunk_by_cost(
        np.maximum(by_feature.lengths[feature_pos], bitsets.shape[1])
    ):
        set_idx = selected_sets[set_pos[chunk]]
        feature_idx = feature_pos[chunk]
        pair_idx, rows = members(
            bitsets.take(set_idx, axis=0) & feature_bitsets.take(feature_idx, axis=0)
        )
        values = bins.take((feature_idx * len(inputs)).take(pair_idx) + rows)
        yield Entries(
            set_idx.take(pair_idx), rows, features[feature_idx].take(pair_idx), values
        )


def iter_selected_entries(
    inputs: SparseRows, bitsets: np.ndarray, feature_mask: np.ndarray
) -> Iterator[Entries]:
    """Yield the entries for each bitset's rows and selected features, in bounded-size chunks.

    Small sets are scanned row by row. Large sets are intersected with each selected feature's row
    bitset, which is cheaper than scanning and discarding the values of unselected features.
    """
    n_rows = np.bitwise_count(bitsets).sum(axis=1)
    n_selected = np.count_nonzero(feature_mask, axis=1)
    density = len(inputs.columns) / max(len(inputs) * inputs.width, 1)
    is_large = (
        density * n_rows * (inputs.width - n_selected)
        > n_selected * bitsets.shape[1] / _WORDS_PER_VALUE
    )
    yield from _scan_by_row(inputs, bitsets, feature_mask, np.flatnonzero(~is_large))
    yield from _scan_by_feature(inputs, bitsets, feature_mask, np.flatnonzero(is_large))
