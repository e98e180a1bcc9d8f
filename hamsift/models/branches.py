"""Route short sparse rows to the open leaves of growing trees using only their non-zero values.

A row stays on its branch until a split tests a feature that the row contains. Short texts match
few of the splits on their path, so each row is evaluated once per branch it enters instead of once
per split. Bitset routing costs O(rows * splits), and the number of splits grows with the row count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from hamsift.models.row_sets import Entries, Paths, to_bitsets
from hamsift.models.sparse import SparseRows, fast_divmod, gather
from hamsift.models.trees import MAX_BINS

_CACHED_WORDS = 1 << 15
# Sentinel values; real exit IDs start above these.
_IGNORED, _WANTED = 0, 1


class _FeatureMatches(NamedTuple):
    """Row values for the features a branch uses; ``visit`` identifies the (branch, row) pair."""

    visit: np.ndarray
    feature: np.ndarray
    bin: np.ndarray
    exit: np.ndarray


class Branches(NamedTuple):
    """Tree paths decomposed into branches, each starting at a root or at a split's upper child.

    A branch may end in an open ``leaf``. Each split is an exit from its branch, and earlier exits
    have higher IDs. ``exits`` holds the earliest exit per branch and feature. A value above the
    exit's ``bin`` is routed to branch ``target``, which is -1 if no open leaf is reachable there.
    Any other value falls through to the ``later`` exit. ``asked`` is a bitset of the features
    that a branch splits on or that its leaf requests.
    """

    roots: int
    leaf: np.ndarray
    exits: np.ndarray
    asked: np.ndarray
    bin: np.ndarray
    target: np.ndarray
    later: np.ndarray

    @classmethod
    def of(cls, paths: Paths, feature_mask: np.ndarray) -> Branches:
        """Build branches from paths without dead ends and a mask of requested features per leaf."""
        num_roots = num_branches = len(paths.steps[0].source)
        branch, levels = np.arange(num_roots), []
        for source, threshold, is_above in paths.steps[1:]:
            splits, target = np.full((2, len(branch)), -1)
            levels.append((branch, splits, target))
            above_idx = np.flatnonzero(is_above)
            branch = branch.take(source)
            splits[source] = threshold
            target[source[above_idx]] = branch[above_idx] = num_branches + np.arange(
                len(above_idx)
            )
            num_branches += len(above_idx)

        levels = [([0, 0], [0, 0], [-1, -1]), *reversed(levels)]
        exit_branch, splits, target = map(np.concatenate, zip(*levels))
        feature, bins = fast_divmod(splits, MAX_BINS)
        cells = exit_branch * feature_mask.shape[1] + feature
        start = _WANTED + 1
        exits = np.zeros(
            (num_branches, feature_mask.shape[1]), np.min_scalar_type(len(cells))
        )
        next_exit = np.zeros(len(cells), exits.dtype)
        leaf = np.full(num_branches, -1)
        exits[branch], leaf[branch] = feature_mask, np.arange(len(branch))
        for level_branches, _, _ in levels[1:]:
            end = start + len(level_branches)
            next_exit[start:end] = exits.take(cells[start:end])
            exits.put(cells[start:end], np.arange(start, end, dtype=exits.dtype))
            start = end
        feature_bitsets = to_bitsets(exits != _IGNORED)
        return cls(
            num_roots,
            leaf,
            exits,
            feature_bitsets,
            bins.astype(np.uint8),
            target,
            next_exit,
        )

    def _on_roots(self, inputs: SparseRows) -> _FeatureMatches:
        """Find matches on root branches by feature lookup, since every row visits every root."""
        root, feature = self.exits[: self.roots].nonzero()
        by_feature = inputs.T[feature]
        feature_metadata = root * len(inputs), feature, self.exits[root, feature]
        offsets, feature, exits = (
            column.repeat(by_feature.lengths) for column in feature_metadata
        )
        return _FeatureMatches(
            offsets + by_feature.columns, feature, by_feature.values, exits
        )

    def _on_branches(
        self, inputs: SparseRows, branch: np.ndarray, row: np.ndarray
    ) -> _FeatureMatches:
        """Intersect row and branch bitsets 64 features at a time, then decode the set bits."""
        (row_bits, starts, values), word_matches, matches = inputs.as_bits, [], []
        num_words = row_bits.shape[1]
        stride = max(_CACHED_WORDS // row_bits.shape[1], 1)
        for start in range(0, len(row), stride):
            common = row_bits.take(row[start : start + stride], axis=0)
            common &= self.asked.take(branch[start : start + stride], axis=0)
            nonzero_idx = np.flatnonzero(common != 0)
            word_matches.append(
                (nonzero_idx + start * num_words, gather(common, nonzero_idx))
            )
        nonzero_idx, common = map(np.concatenate, zip(*word_matches))
        while len(common) or not matches:
            (visit, word), low_mask = (
                fast_divmod(nonzero_idx, num_words),
                (common - 1) & ~common,
            )
            feature = word * 64 + np.bitwise_count(low_mask)
            flat_idx = gather(row, visit) * num_words + word
            entry = gather(starts, flat_idx) + np.bitwise_count(
                gather(row_bits, flat_idx) & low_mask
            )
            exits = gather(self.exits, gather(branch, visit) * inputs.width + feature)
            matches.append((visit, feature, gather(values, entry), exits))
            common &= common - 1
            (remaining,) = (common != 0).nonzero()
            nonzero_idx = gather(nonzero_idx, remaining)
            common = gather(common, remaining)
        return _FeatureMatches(*map(np.concatenate, zip(*matches)))

    def _taken(self, matches: _FeatureMatches) -> np.ndarray:
        """Return, for each value, the earliest exit whose threshold it exceeds."""
        exits = matches.exit.copy()
        (pending,) = (matches.bin <= gather(self.bin, exits)).nonzero()
        while len(pending):
            exits[pending] = next_exit = gather(self.later, gather(exits, pending))
            pending = pending.compress(
                gather(matches.bin, pending) <= gather(self.bin, next_exit)
            )
        return exits

    def entries(
        self, inputs: SparseRows, counts: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> Iterator[Entries]:
        """Yield the requested feature values of the binned rows that reach each leaf.

        A row is routed past a root branch only if ``counts(root, row)`` is true.
        """
        matches, num_visits, branch, row = (
            self._on_roots(inputs),
            self.roots * len(inputs),
            None,
            None,
        )

        def get_branch_and_row(visit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            if branch is None:
                return fast_divmod(visit, max(len(inputs), 1))
            return gather(branch, visit), gather(row, visit)

        while True:
            exits = self._taken(matches)
            earliest = np.zeros(num_visits, self.exits.dtype)
            np.maximum.at(earliest, matches.visit, exits)
            (selected,) = (
                (exits == _WANTED) & (gather(earliest, matches.visit) == _WANTED)
            ).nonzero()
            visit, feature, bins = (gather(column, selected) for column in matches[:3])
            leaf_branches, leaf_rows = get_branch_and_row(visit)
            yield Entries(gather(self.leaf, leaf_branches), leaf_rows, feature, bins)

            (exiting_visits,) = (earliest > _WANTED).nonzero()
            source, exiting_rows = get_branch_and_row(exiting_visits)
            target = gather(self.target, gather(earliest, exiting_visits))
            (active,) = (
                (target >= 0) & (branch is not None or counts(source, exiting_rows))
            ).nonzero()
            if not (num_visits := len(active)):
                return
            branch, row = gather(target, active), gather(exiting_rows, active)
            matches = self._on_branches(inputs, branch, row)
