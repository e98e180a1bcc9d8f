"""AdaBoost with decision stumps (Freund and Schapire 1997).

Each stump is the split with the lowest weighted error across all features and bins, using the sample
weights from the previous rounds. A single histogram of signed weights gives every split's error.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np

from hamsift.models.boosting import (
    BinnedBlock,
    Aggregator,
    BoostingLoop,
    boost,
    quantize_for_sum,
)
from hamsift.models.cuts import build_binned_fits
from hamsift.models.gradient_boosting import BoostedTrees
from hamsift.models.parts import Model
from hamsift.models.passes import Sums, TrainingMatrix, TrialGroup
from hamsift.models.shallow_trees import Leaf, ShallowTree
from hamsift.models.sparse import SparseRows
from hamsift.settings import DEFAULTS, Settings

_MIN_ERROR = 1e-10


@dataclass(frozen=True, eq=False)
class AdaBoostStumps(BoostedTrees):
    """A stump ensemble. Above the split bin, a positive weight predicts spam and a negative one ham.

    A stump's impurity decrease comes from one feature, so its absolute weight is used as its gain.
    """

    score_name = "margin"

    @property
    def splits(self) -> np.ndarray:
        """The ``feature``, ``bin`` and weight (``value``) of each stump."""
        return self.trees.leaves[1::2]

    def scores(self, inputs: SparseRows) -> np.ndarray:
        total_weights = [self.splits["gain"][:size].sum() or 1 for size in self.sizes]
        return (self.trees.margins(inputs, self.sizes) / total_weights).clip(-1, 1)


@dataclass(frozen=True)
class _BestStumpAggregator(Aggregator):
    class_weights: np.ndarray
    log_scale: float
    bins: int

    def __call__(self, block: BinnedBlock, margins: np.ndarray) -> Sums:
        """Return spam minus ham weight per feature and bin, weight per class, and the row count."""
        labels = block.labels.astype(np.intp)
        exp_loss = np.exp((0.5 - labels) * margins - self.log_scale)
        weights = quantize_for_sum(self.class_weights[labels] * exp_loss)
        signed_histogram = block.by_cell(weights * (2 * labels - 1), self.bins)
        return signed_histogram, np.bincount(labels, weights, 2), len(labels)

    def answer(self, totals: Sums) -> Sums:
        """Return the feature, bin and error of the split furthest from chance, and mean weight."""
        signed_histogram, (ham_weight, spam_weight), num_rows = totals
        right_sums = np.cumsum(signed_histogram[:, :0:-1], axis=1)[:, ::-1]
        if not right_sums.any():
            return (np.array([0, 0, 0.5, 1]),)
        errors = np.where(
            right_sums == 0,
            0.5,
            (spam_weight - right_sums) / (ham_weight + spam_weight),
        )
        best_split = np.unravel_index(np.abs(errors - 0.5).argmax(), errors.shape)
        return (
            np.array(
                [*best_split, errors[best_split], (ham_weight + spam_weight) / num_rows]
            ),
        )


def _run_boosting(
    class_weights: np.ndarray, bins: int, most_trees: int, trees: list[ShallowTree]
) -> BoostingLoop:
    log_scale = 0.0
    for _ in range(most_trees):
        ((feature, bin_idx, raw_error, mean_weight),) = yield _BestStumpAggregator(
            class_weights, log_scale, bins
        )
        error = raw_error.clip(_MIN_ERROR, 1 - _MIN_ERROR)
        stump_weight = float(np.log((1 - error) / error))
        if abs(stump_weight) < 1e-9:
            return
        trees.append(
            [
                Leaf(-stump_weight),
                Leaf(stump_weight, 0, int(feature), int(bin_idx), abs(stump_weight)),
            ]
        )
        if error != raw_error:
            return
        log_scale += np.log(mean_weight)


def learn_ada_boost(
    matrix: TrainingMatrix,
    trials: Sequence[TrialGroup],
    options: Settings = DEFAULTS,
    start: AdaBoostStumps | None = None,
) -> list[Model]:
    """Train ensembles with each trial's number of new ``trees``, warm-starting from ``start``.

    Smaller ensembles are prefixes of the largest. Boosting stops early after a zero-error tree.
    """
    fits = build_binned_fits(matrix, trials, options.bins)
    initial_trees = list(start.trees) if start else []
    sizes_by_fit = [
        [params["trees"] for params in param_grid] for _, param_grid in trials
    ]
    boosters = [
        partial(_run_boosting, matrix.class_weights, fit.steps[-1].bins, max(sizes))
        for fit, sizes in zip(fits, sizes_by_fit)
    ]
    ensembles = boost(matrix, fits, boosters, initial_trees, options.max_tree_rows)
    return [
        Model(
            fit.steps,
            AdaBoostStumps(
                trees, tuple(min(len(initial_trees) + n, len(trees)) for n in sizes)
            ),
        )
        for fit, trees, sizes in zip(fits, ensembles, sizes_by_fit)
    ]
