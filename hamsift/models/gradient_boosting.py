"""Gradient-boosted trees of depth 3 that minimize log loss (Friedman 2002).

Each tree is fitted to the current gradients, using all features and its own row subsample. This
takes one aggregation per level. Only the rows that a split moves to a new leaf are re-aggregated,
and the root-level aggregation also computes the validation loss of the current ensemble.
"""

from __future__ import annotations

from collections.abc import Generator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np

from hamsift.models.boosting import (
    BinnedBlock,
    Aggregator,
    BoostingLoop,
    boost,
    quantize_for_sum,
)
from hamsift.models.cuts import build_binned_fits
from hamsift.models.parts import Model, Predictor, logistic
from hamsift.models.passes import Sums, TrainingMatrix, TrialGroup, uniform
from hamsift.models.shallow_trees import Leaf, ShallowTree, ShallowTrees, leaves_of
from hamsift.models.sparse import SparseRows, gather
from hamsift.models.stopping import EarlyStopping
from hamsift.settings import DEFAULTS, Settings

MAX_DEPTH = 3
LEARNING_RATE = 0.1
MIN_IMPROVEMENT = 1e-4
# Added to a leaf's Hessian so that a few confidently misclassified rows cannot inflate its value.
L2_REGULARIZATION = 1.0

# Above this fraction of rows, gathering the selected rows' values costs more than a full scan.
_PICKED_SHARE = 0.15


@dataclass(frozen=True, eq=False)
class BoostedTrees(Predictor):
    """Scores each setting by summing the outputs of the first ``sizes[setting]`` trees."""

    trees: ShallowTrees
    sizes: tuple[int, ...]
    score_name = "probability"

    @property
    def tree_count(self) -> int:
        return len(self.trees)

    def scores(self, inputs: SparseRows) -> np.ndarray:
        return logistic(self.trees.margins(inputs, self.sizes))

    def pick(self, setting: int) -> BoostedTrees:
        size = self.sizes[setting]
        return replace(self, trees=self.trees.first(size), sizes=(size,))

    def importances(self, width: int) -> np.ndarray:
        return self.trees.gains(width)


@dataclass(frozen=True)
class _HistogramAggregator(Aggregator):
    """Sums the negative gradient and Hessian of the loss for leaves from index ``first_new`` on.

    Returns histograms by leaf, feature and bin, then per-leaf totals and, at the root, validation
    loss. Sums for existing leaves are derived from the aggregates of the ``earlier`` tree levels.
    """

    class_weights: np.ndarray
    bins: int
    row_share: float
    tree_no: int = 0
    tree: ShallowTree = (Leaf(0.0),)
    first_new: int = 0
    earlier: int = 0

    def __call__(self, block: BinnedBlock, margins: np.ndarray) -> Sums:
        leaves = leaves_of(self.tree, block.inputs)
        rows = np.flatnonzero((leaves >= self.first_new) & ~block.validation)
        if self.row_share < 1:
            rows = rows.compress(
                uniform(self.tree_no, gather(block.draws, rows)) < self.row_share
            )
        labels, leaves = (
            gather(column, rows).astype(np.intp) for column in (block.labels, leaves)
        )
        weights = gather(self.class_weights, labels)
        probs = logistic(gather(margins, rows))
        sums = quantize_for_sum(weights * (labels - probs)), quantize_for_sum(
            weights * (probs * (1 - probs))
        )

        leaves -= self.first_new
        histograms = self._by_cell(block, rows, leaves, sums)
        if self.first_new:
            num_new_leaves = len(self.tree) - self.first_new
            return histograms, np.array(
                [np.bincount(leaves, stat, num_new_leaves) for stat in sums], float
            )

        validation_rows = np.flatnonzero(block.validation)
        labels = gather(block.labels, validation_rows).astype(np.intp)
        losses = np.logaddexp(0, (1 - 2 * labels) * gather(margins, validation_rows))
        validation = quantize_for_sum(
            gather(self.class_weights, labels) * [losses, np.ones(len(losses))]
        )
        return histograms, np.array([[stat.sum()] for stat in sums]), validation.sum(1)

    def answer(self, *totals: Sums) -> Sums:
        """Return the best split per leaf, the root sums, and the validation loss and weight.

        Each split holds its feature, bin, gain, and the gradient and Hessian sums of the new leaf.
        """
        (root_histogram, root_sums, validation), *levels = totals
        leaf_histograms = [_LeafHistogram.of(root_histogram[:, 0])]
        sums = [root_sums[:, 0]]
        for level_histograms, level_sums in levels:
            for i, child_sums in enumerate(level_sums.T):
                parent = self.tree[len(leaf_histograms)].parent
                leaf_histograms.append(_LeafHistogram.of(level_histograms[:, i]))
                leaf_histograms[parent].give_up(leaf_histograms[-1])
                sums.append(child_sums)
                sums[parent] = sums[parent] - child_sums
        splits = [
            _find_best_split(*leaf, self.bins) for leaf in zip(leaf_histograms, sums)
        ]
        return np.array(splits, float), root_sums[:, 0], validation

    def _by_cell(
        self, block: BinnedBlock, rows: np.ndarray, leaves: np.ndarray, sums: Sums
    ) -> np.ndarray:
        shape = 2, len(self.tree) - self.first_new, block.inputs.width, self.bins
        if shape[1] == 1 and len(rows) > _PICKED_SHARE * len(block.labels):
            # Pack the gradient and Hessian into a complex number to fetch both in one lookup.
            packed = np.zeros(len(block.labels), complex)
            packed.real[rows], packed.imag[rows] = sums
            totals = block.by_cell(packed, self.bins)
            return np.array([totals.real, totals.imag]).reshape(shape)
        inputs = block.inputs[rows]
        flat_indices = (leaves * inputs.width).repeat(inputs.lengths) + inputs.columns
        flat_indices = flat_indices * self.bins + inputs.values
        histograms = [
            np.bincount(flat_indices, s.repeat(inputs.lengths), np.prod(shape[1:]))
            for s in sums
        ]
        return np.array(histograms, float).reshape(shape)


def _compute_leaf_score(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + L2_REGULARIZATION)


class _LeafHistogram(NamedTuple):
    """A leaf's gradient and Hessian ``sums`` per non-empty (feature, bin), sorted by flat index."""

    numbers: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(cls, histogram: np.ndarray) -> _LeafHistogram:
        sums = histogram.reshape(2, -1)
        indices = np.flatnonzero((sums[0] != 0) | (sums[1] != 0))
        return cls(indices, sums.take(indices, axis=1))

    def give_up(self, child: _LeafHistogram) -> None:
        positions = self.numbers.searchsorted(child.numbers)
        for parent_sums, child_sums in zip(self.sums, child.sums):
            parent_sums[positions] -= child_sums


def _find_best_split(
    histogram: _LeafHistogram, total: np.ndarray, num_bins: int
) -> tuple[float, ...]:
    """Return the feature, bin, gain and new leaf's sums for the split that reduces the loss most.

    Each histogram entry is a candidate split that moves its bin and the feature's higher bins to a
    new leaf. Ties are broken by lowest threshold, then by lowest feature index.
    """
    if not len(histogram.numbers):
        return 0, 0, 0.0, *total
    features = histogram.numbers // num_bins
    prefix_sums = histogram.sums.cumsum(axis=1)
    lengths = np.bincount(features)
    right_sums = (
        prefix_sums.take(lengths.cumsum() - 1, axis=1).repeat(lengths, 1)
        - prefix_sums
        + histogram.sums
    )
    scores = _compute_leaf_score(right_sums) + _compute_leaf_score(
        total[:, None] - right_sums
    )
    tied = np.flatnonzero(scores == scores.max())
    is_first_bin = (tied == 0) | (features[tied - 1] != features[tied])
    thresholds = np.where(is_first_bin, 0, histogram.numbers[tied - 1] % num_bins)
    best = tied[thresholds.argmin()]
    return (
        features[best],
        thresholds.min(),
        scores[best] - _compute_leaf_score(total),
        *right_sums[:, best],
    )


def _grow_tree(
    measure: _HistogramAggregator, splits: np.ndarray, root_sums: np.ndarray
) -> Generator[Aggregator, Sums, ShallowTree]:
    tree, leaf_sums = [Leaf(0.0)], [root_sums]
    for level in range(1, MAX_DEPTH + 1):
        first_new = len(tree)
        for parent, (feature, bin_index, gain, *child_sums) in enumerate(
            splits.tolist()
        ):
            if gain > 1e-12:
                tree.append(Leaf(0.0, parent, int(feature), int(bin_index), gain))
                leaf_sums.append(np.array(child_sums))
                leaf_sums[parent] = leaf_sums[parent] - child_sums
        if len(tree) == first_new or level == MAX_DEPTH:
            break
        splits, *_ = yield replace(
            measure, tree=tuple(tree), first_new=first_new, earlier=level
        )
    values = (
        LEARNING_RATE * neg_gradient / (hessian + L2_REGULARIZATION)
        for neg_gradient, hessian in leaf_sums
    )
    return [leaf._replace(value=float(value)) for leaf, value in zip(tree, values)]


def _run_boosting(
    measure: _HistogramAggregator, most_trees: int, trees: list[ShallowTree]
) -> BoostingLoop:
    early_stopping = EarlyStopping(most_trees, MIN_IMPROVEMENT)
    num_existing = len(trees)
    while True:
        measure = replace(measure, tree_no=len(trees))
        splits, root_sums, (loss, weight) = yield measure
        if len(trees) > num_existing:
            early_stopping.record(loss / max(weight, 1e-12))
        if early_stopping.done:
            del trees[num_existing + early_stopping.kept_step :]
            return
        trees.append((yield from _grow_tree(measure, splits, root_sums)))


def learn_gradient_boosting(
    matrix: TrainingMatrix,
    trials: Sequence[TrialGroup],
    options: Settings = DEFAULTS,
    start: BoostedTrees | None = None,
) -> list[Model]:
    """Train ensembles of up to ``trees`` new trees for settings with the same ``row_share``.

    Boosting stops early after five trees without improvement in validation loss and keeps the best
    iteration. Classes are balanced, so margins start at zero unless warm-started from ``start``.
    """
    fits = build_binned_fits(matrix, trials, options.bins)
    initial_trees = list(start.trees) if start else []
    sizes_by_trial = [
        [setting["trees"] for setting in settings] for _, settings in trials
    ]
    boosters = []
    for fit, (_, settings), sizes in zip(fits, trials, sizes_by_trial):
        aggregator = _HistogramAggregator(
            matrix.class_weights, fit.steps[-1].bins, settings[0]["row_share"]
        )
        boosters.append(partial(_run_boosting, aggregator, max(sizes)))
    ensembles = boost(matrix, fits, boosters, initial_trees, options.max_tree_rows)
    return [
        Model(
            fit.steps,
            BoostedTrees(
                trees, tuple(min(len(initial_trees) + n, len(trees)) for n in sizes)
            ),
        )
        for fit, trees, sizes in zip(fits, ensembles, sizes_by_trial)
    ]
