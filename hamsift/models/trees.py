"""Decision trees over binned features, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass, fields
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from hamsift.models.parts import Serializable
from hamsift.models.sparse import Inputs, SparseRows, gather

MAX_BINS = 256

_NO_SPLIT_BIN = MAX_BINS - 1
_ROUTING_BATCH_SIZE = 1 << 13


def count_cuts_below(cuts: np.ndarray, rows: SparseRows) -> np.ndarray:
    """Count the feature's sorted cut points below each value, using a vectorized binary search."""
    num_cuts = cuts.shape[1]
    offsets = rows.columns * num_cuts - 1
    counts = np.zeros(len(rows.values), np.intp)
    for bit in reversed(range(num_cuts.bit_length())):
        candidates = np.minimum(counts + (1 << bit), num_cuts)
        counts += (candidates - counts) * (
            cuts.take(offsets + candidates) < rows.values
        )
    return counts


@dataclass(frozen=True, eq=False)
class Binning(Serializable):
    """Maps values to bin indices. Bin 0 holds absent values, and ``cuts`` define the other bins.

    Each feature has a row of ascending cut points, padded with infinity.
    """

    cuts: np.ndarray

    @property
    def width(self) -> int:
        return len(self.cuts)

    @property
    def bins(self) -> int:
        return self.cuts.shape[1] + 2

    def threshold(self, feature: int, bin_index: int) -> float:
        """Return the inclusive upper bound of the given bin."""
        return float(self.cuts[feature, bin_index - 1]) if bin_index else 0.0

    def __call__(self, inputs: Inputs) -> SparseRows:
        rows = SparseRows.of(inputs)
        return rows.with_values(
            (1 + count_cuts_below(self.cuts, rows)).astype(np.uint8)
        )


class RoutingTable(NamedTuple):
    """The ``TreeEnsemble`` columns needed to route rows to their leaves."""

    level: np.ndarray
    parent: np.ndarray
    feature: np.ndarray
    bin: np.ndarray

    def leaves_of(self, inputs: SparseRows) -> np.ndarray:
        """Return the leaf index of every row as a matrix of shape (trees, rows).

        Most rows lack the feature that a root splits on, so root splits look up rows by feature.
        Only rows that have moved out of the root are tracked through subsequent levels.
        """
        num_trees = self.level.searchsorted(1)
        by_feature = inputs.T
        is_used = np.bincount(self.feature) > 0
        bins = by_feature[np.flatnonzero(is_used)].dense().ravel()
        # Pack each split condition: feature offset into bins, with the threshold in the low byte.
        packed = ((np.cumsum(is_used) - 1) * len(inputs) << 8)[self.feature] | self.bin
        conditions = np.full(len(packed), _NO_SPLIT_BIN)
        child = np.zeros(len(packed), int)
        leaves = np.repeat(np.arange(num_trees), len(inputs))
        (positions, rows, nodes), num_active = np.empty((3, len(leaves)), int), 0
        level_bounds = (
            np.flatnonzero(np.diff(self.level, append=self.level[-1] + 1)) + 1
        )
        for start, end in pairwise(level_bounds):
            parents = self.parent[start:end].astype(np.intp)
            conditions[parents], child[parents] = packed[start:end], np.arange(
                start, end
            )
            for offset in range(0, num_active, _ROUTING_BATCH_SIZE):
                batch = nodes[offset : min(offset + _ROUTING_BATCH_SIZE, num_active)]
                batch_conditions = gather(conditions, batch)
                values = gather(
                    bins, (batch_conditions >> 8) + rows[offset : offset + len(batch)]
                )
                above_threshold = (values > batch_conditions.astype(np.uint8)).nonzero()
                batch[above_threshold] = child[batch[above_threshold]]
            conditions[parents] = _NO_SPLIT_BIN

            roots = parents[parents < num_trees]
            entries = by_feature[self.feature[child[roots]]]
            root = roots[entries.rows]
            position = root * len(inputs) + entries.columns
            exits_root = (entries.values > self.bin[child[root]]) & (
                leaves[position] == root
            )
            added = slice(
                num_active, num_active := num_active + np.count_nonzero(exits_root)
            )
            positions[added], rows[added] = (
                position[exits_root],
                entries.columns[exits_root],
            )
            leaves[positions[added]] = nodes[added] = child[root[exits_root]]
        leaves[positions[:num_active]] = nodes[:num_active]
        return leaves.reshape(num_trees, len(inputs))


@dataclass(frozen=True, eq=False)
class TreeEnsemble(Serializable):
    """Decision trees stored as one row per leaf, in creation order with the roots first.

    A split moves the rows of leaf ``parent`` whose ``feature`` is above ``bin`` into a new leaf;
    the rest remain in the parent. ``received`` holds the two summed statistics of the moved rows,
    ``parent_size`` the size of the parent before the split, ``gain`` the decrease in weighted
    impurity, and ``level`` the number of the pass that made the split.
    """

    tree: np.ndarray
    level: np.ndarray
    parent: np.ndarray
    feature: np.ndarray
    bin: np.ndarray
    gain: np.ndarray
    parent_size: np.ndarray
    received: np.ndarray

    @classmethod
    def of_roots(cls, totals: np.ndarray) -> TreeEnsemble:
        root_ids = np.arange(len(totals), dtype=np.int32)
        level, bin_index, zeros = (
            np.zeros(len(totals), dtype) for dtype in ("i2", "u1", "f8")
        )
        return cls(
            root_ids, level, root_ids, 0 * root_ids, bin_index, zeros, zeros, totals
        )

    def _columns(self) -> list[np.ndarray]:
        return [getattr(self, field.name) for field in fields(self)]

    @property
    def trees(self) -> int:
        return int(self.level.searchsorted(1))

    @property
    def routes(self) -> RoutingTable:
        return RoutingTable(self.level, self.parent, self.feature, self.bin)

    def totals(self) -> np.ndarray:
        """Return the two summed statistics of the rows currently in each leaf."""
        parents = self.parent[self.trees :]
        child_sums = self.received[self.trees :]
        moved_sums = [
            np.bincount(parents, sums, len(self.tree)) for sums in child_sums.T
        ]
        return self.received - np.column_stack(moved_sums)

    def extended(self, splits: TreeEnsemble) -> TreeEnsemble:
        pairs = zip(self._columns(), splits._columns())
        return TreeEnsemble(
            *(np.concatenate([old, new.astype(old.dtype)]) for old, new in pairs)
        )

    def restricted(self, leaf_mask: np.ndarray) -> TreeEnsemble:
        """Return the ensemble pruned to ``leaf_mask``, which must include each leaf's parent."""
        new_ids = np.cumsum(leaf_mask, dtype=np.int32) - 1
        tree, level, parent, *rest = (column[leaf_mask] for column in self._columns())
        return TreeEnsemble(new_ids[tree], level, new_ids[parent], *rest)
