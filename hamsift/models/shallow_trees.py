"""Shallow decision trees used as base learners for boosting."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from hamsift.models.parts import Serializable
from hamsift.models.sparse import SparseRows, gather


class Leaf(NamedTuple):
    """A leaf split from ``parent`` where ``feature`` exceeds ``bin``; ``gain`` is the split gain."""

    value: float
    parent: int = -1
    feature: int = 0
    bin: int = 0
    gain: float = 0.0


# Leaves in creation order. All rows start in the first leaf and stay unless a split moves them.
ShallowTree = Sequence[Leaf]

_LEAF_TYPE = np.dtype(list(zip(Leaf._fields, ("f8", "i1", "i4", "u1", "f8"))))


def _route_rows(
    tree: ShallowTree, inputs: SparseRows
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each row's leaf index and the rows moved by each split."""
    by_feature = inputs.T
    leaf_ids = np.zeros(len(inputs), _LEAF_TYPE["parent"])
    moved_rows = []
    for leaf_id, leaf in enumerate(tree[1:], 1):
        entries = slice(*by_feature.starts[leaf.feature : leaf.feature + 2])
        rows = by_feature.columns[entries][
            by_feature.values[entries] > leaf.bin
        ].astype(np.intp)
        moved_rows.append(
            rows if leaf_id == 1 else rows[gather(leaf_ids, rows) == leaf.parent]
        )
        leaf_ids[moved_rows[-1]] = leaf_id
    return leaf_ids, moved_rows


def leaves_of(tree: ShallowTree, inputs: SparseRows) -> np.ndarray:
    """Return each row's leaf index. A split scans only the rows that contain its feature."""
    return _route_rows(tree, inputs)[0]


def add_tree_outputs(
    margins: np.ndarray, trees: Iterable[ShallowTree], inputs: SparseRows
) -> np.ndarray:
    """Return the margins plus each tree's output; only rows moved by a split need a lookup."""
    for tree in trees:
        prev_margins = margins
        margins = margins + tree[0].value
        for leaf, rows in zip(tree[1:], _route_rows(tree, inputs)[1]):
            margins[rows] = gather(prev_margins, rows) + leaf.value
    return margins


@dataclass(frozen=True, eq=False)
class ShallowTrees(Serializable):
    """A sequence of trees, stored as a flat ``leaves`` array with tree offsets in ``starts``."""

    leaves: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, trees: Sequence[ShallowTree]) -> ShallowTrees:
        leaves = np.array([leaf for tree in trees for leaf in tree], _LEAF_TYPE)
        return cls(leaves, np.cumsum([0, *map(len, trees)]))

    def __len__(self) -> int:
        return len(self.starts) - 1

    def __iter__(self) -> Iterator[ShallowTree]:
        for start, end in zip(self.starts, self.starts[1:]):
            yield [Leaf(*leaf) for leaf in self.leaves[start:end].tolist()]

    def first(self, n_trees: int) -> ShallowTrees:
        return ShallowTrees(
            self.leaves[: self.starts[n_trees]], self.starts[: n_trees + 1]
        )

    def margins(self, inputs: SparseRows, tree_counts: Sequence[int]) -> np.ndarray:
        """Return staged margins: for each count ``n``, a column summing the first ``n`` trees."""
        trees = list(self)
        staged = {0: np.zeros(len(inputs))}
        for n_trees in sorted(tree_counts):
            n_applied = max(staged)
            staged[n_trees] = add_tree_outputs(
                staged[n_applied], trees[n_applied:n_trees], inputs
            )
        return np.column_stack([staged[n_trees] for n_trees in tree_counts])

    def gains(self, n_features: int) -> np.ndarray:
        return np.bincount(self.leaves["feature"], self.leaves["gain"], n_features)
