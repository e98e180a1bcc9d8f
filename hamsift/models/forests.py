"""Class-balanced decision trees, random forests and extra trees, split by Gini impurity.

These trees can have up to one leaf per row, so the ``max_tree_rows`` setting bounds their size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, chain

import numpy as np

from hamsift.models.cuts import build_binned_fits
from hamsift.models.growing import TreeStrategy, grow_trees
from hamsift.models.parts import Model, Predictor
from hamsift.models.passes import (
    PassRunner,
    TrainingMatrix,
    TrialGroup,
    BatchView,
    uniform,
)
from hamsift.models.sparse import SparseRows, gather
from hamsift.models.trees import TreeEnsemble
from hamsift.settings import DEFAULTS, Settings
from hamsift.storage import cached

MAX_DEPTH = 30
_GROVE_TREES = 100

# Lookup table of 4,096 Poisson(1) quantiles, used to draw each row's count in a bootstrap sample.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]),
    (np.arange(4096) + 0.5) / 4096,
).astype(np.uint8)


@dataclass(frozen=True, eq=False)
class Forest(Predictor):
    """Averages class-weighted leaf spam probabilities over a range of trees for each setting.

    Each ensemble in ``groves`` uses the ``class_weights`` of the rows it was trained on.
    """

    groves: tuple[TreeEnsemble, ...]
    class_weights: tuple[np.ndarray, ...]
    spans: tuple[tuple[int, int], ...]
    score_name = "probability"

    @property
    def tree_count(self) -> int:
        return sum(ensemble.trees for ensemble in self.groves)

    @cached_property
    def _spam_shares(self) -> list[np.ndarray]:
        weighted = (
            ensemble.totals() * weights
            for ensemble, weights in zip(self.groves, self.class_weights)
        )
        return [
            counts[:, 1] / np.maximum(counts[:, 0] + counts[:, 1], 1e-300)
            for counts in weighted
        ]

    def scores(self, inputs: SparseRows) -> np.ndarray:
        tree_scores = (
            gather(spam_probs, leaves)
            for ensemble, spam_probs in zip(self.groves, self._spam_shares)
            for leaves in ensemble.routes.leaves_of(inputs)
        )
        totals = accumulate(tree_scores, initial=np.zeros(len(inputs)))
        bounds = set(chain(*self.spans))
        prefix_sums = {
            num_trees: total
            for num_trees, total in enumerate(totals)
            if num_trees in bounds
        }
        means = [
            (prefix_sums[stop] - prefix_sums[start]) / (stop - start)
            for start, stop in self.spans
        ]
        return np.column_stack(means)

    def pick(self, setting: int) -> Forest:
        start, stop = self.spans[setting]
        selected, offset = [], 0
        for ensemble, class_weights in zip(self.groves, self.class_weights):
            in_span = (start <= offset + ensemble.tree) & (
                offset + ensemble.tree < stop
            )
            selected += (
                [(ensemble.restricted(in_span), class_weights)] if in_span.any() else []
            )
            offset += ensemble.trees
        return Forest(*zip(*selected), spans=((0, stop - start),))

    def importances(self, width: int) -> np.ndarray:
        """Return each feature's impurity decrease, normalized per tree and summed over trees."""
        total = np.zeros(width)
        for ensemble in self.groves:
            tree_gains = np.maximum(np.bincount(ensemble.tree, ensemble.gain), 1e-300)
            total += np.bincount(
                ensemble.feature, ensemble.gain / tree_gains[ensemble.tree], width
            )
        return total


@dataclass(frozen=True, kw_only=True)
class _GiniTreeStrategy(TreeStrategy):
    """Considers every feature at each split. The sums are ham and spam counts, so they are exact."""

    class_weights: np.ndarray
    trees: int = 1
    depth: int = MAX_DEPTH
    least_leaf: int | Sequence[int] = 1
    least_split: int = 2
    least_gain: float = 1e-12
    seed: int = 0
    first_tree: int = 0
    counts_alike = True

    def drawn(self, width: int) -> int:
        return width

    def sums(
        self, view: BatchView, tree: np.ndarray, row: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        spam = view["is_spam"].astype(np.uint8)[row]
        return 1 - spam, spam

    def moments(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ham, spam = sums.T
        weighted_spam = spam * self.class_weights[1]
        return weighted_spam, ham * self.class_weights[0] + weighted_spam, ham + spam

    def may_split(self, sums: np.ndarray) -> np.ndarray:
        ham, spam = sums.T
        return (ham > 0) & (spam > 0) & (ham + spam >= self.least_split)


@dataclass(frozen=True, kw_only=True)
class _RandomTreesStrategy(_GiniTreeStrategy):
    """Grows a random forest (Breiman 2001) or, if ``extreme``, extra trees (Geurts et al. 2006).

    Zero-gain splits are allowed because a subsequent split may still reduce impurity.
    """

    extreme: bool
    least_gain: float = -1.0
    counts_alike = False

    def drawn(self, width: int) -> int:
        return math.isqrt(width)

    def sums(
        self, view: BatchView, tree: np.ndarray, row: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        ham, spam = super().sums(view, tree, row)
        if self.extreme:
            return ham, spam
        draws = uniform(view["draw"][row] + (tree + self.first_tree))
        bootstrap_counts = _POISSON_LOOKUP[(draws * len(_POISSON_LOOKUP)).astype(int)]
        return ham * bootstrap_counts, spam * bootstrap_counts

    def cuts(self, node_seed: np.ndarray, feature: np.ndarray) -> np.ndarray | None:
        return uniform(node_seed, feature) if self.extreme else None


def learn_decision_tree(
    matrix: TrainingMatrix, trials: Sequence[TrialGroup], options: Settings = DEFAULTS
) -> list[Model]:
    """Train decision trees for groups of ``least_split`` settings with the same ``least_leaf``.

    Raising the minimum split size only prunes a tree, so one tree is grown per group. Trees with
    the same fit are grown as one ensemble, so counts for their shared nodes are computed once.
    """
    matrix = matrix.sample(options.max_tree_rows)
    weights = matrix.class_weights
    fits = build_binned_fits(matrix, trials, options.bins)
    trials_by_fit = {
        fit: [i for i, trial_fit in enumerate(fits) if trial_fit is fit] for fit in fits
    }
    strategies = [
        _GiniTreeStrategy(
            class_weights=weights,
            trees=len(trial_ids),
            least_leaf=[trials[i].settings[0]["least_leaf"] for i in trial_ids],
            least_split=min(
                setting["least_split"]
                for i in trial_ids
                for setting in trials[i].settings
            ),
        )
        for trial_ids in trials_by_fit.values()
    ]
    with cached(matrix.batches), PassRunner(matrix, list(trials_by_fit)) as runner:
        ensembles = grow_trees(runner, dict(enumerate(strategies)))
    ensemble_by_fit = {fit: ensembles[i] for i, fit in enumerate(trials_by_fit)}
    models = []
    for trial_id, (_, settings) in enumerate(trials):
        ensemble = ensemble_by_fit[fits[trial_id]]
        tree = ensemble.restricted(
            ensemble.tree == trials_by_fit[fits[trial_id]].index(trial_id)
        )
        pruned = tuple(
            tree.restricted(
                (tree.level == 0) | (tree.parent_size >= setting["least_split"])
            )
            for setting in settings
        )
        spans = tuple((i, i + 1) for i in range(len(pruned)))
        models.append(
            Model(fits[trial_id].steps, Forest(pruned, (weights,) * len(pruned), spans))
        )
    return models


def learn_forest(
    matrix: TrainingMatrix,
    trials: Sequence[TrialGroup],
    options: Settings = DEFAULTS,
    extreme: bool = False,
    start: Forest = Forest((), (), ()),
) -> list[Model]:
    """Train forests that extend ``start`` with each setting's number of new ``trees``.

    Smaller forests reuse the first trees of the largest one.
    """
    matrix = matrix.sample(options.max_tree_rows)
    weights = matrix.class_weights
    fits = build_binned_fits(matrix, trials, options.bins)
    common_kwargs = {"class_weights": weights, "seed": options.seed, "extreme": extreme}
    trial_ids = []
    strategies = []
    num_existing = start.tree_count
    for trial_id, (_, settings) in enumerate(trials):
        max_trees = max(setting["trees"] for setting in settings)
        for offset in range(0, max_trees, _GROVE_TREES):
            size = min(_GROVE_TREES, max_trees - offset)
            strategies.append(
                _RandomTreesStrategy(
                    trees=size, first_tree=num_existing + offset, **common_kwargs
                )
            )
            trial_ids.append(trial_id)
    with cached(matrix.batches), PassRunner(
        matrix, [fits[i] for i in trial_ids]
    ) as runner:
        ensembles = grow_trees(runner, dict(enumerate(strategies)))
    models = []
    for trial_id, (_, settings) in enumerate(trials):
        new_ensembles = tuple(
            ensembles[i] for i, owner_id in enumerate(trial_ids) if owner_id == trial_id
        )
        spans = tuple((0, num_existing + setting["trees"]) for setting in settings)
        forest = Forest(
            start.groves + new_ensembles,
            start.class_weights + (weights,) * len(new_ensembles),
            spans,
        )
        models.append(Model(fits[trial_id].steps, forest))
    return models
