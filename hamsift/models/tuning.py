"""Hyperparameter tuning by mean metric score under stratified cross-validation."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from hamsift.models.criteria import (
    SPAM_F05,
    Metric,
    AdditiveMetric,
    DataFrameMetric,
    f05,
)
from hamsift.models.learners import Learner
from hamsift.models.parts import Model, Predictor
from hamsift.models.passes import (
    FitSpec,
    PassRunner,
    Hyperparams,
    Sums,
    TrainingMatrix,
    TrialGroup,
    BatchView,
)
from hamsift.operators.features import NO_FOLD
from hamsift.settings import Settings
from hamsift.sizing import broadcast_model, collect_bounded
from hamsift.storage import cached

# (held-out fold, model) pairs.
FoldModels = Sequence[tuple[int, Model]]


def _prepare_held_out_pass(
    matrix: TrainingMatrix, models: FoldModels
) -> tuple[PassRunner, dict[int, Predictor]]:
    fits = [
        FitSpec(fold, matrix.size, matrix.width, model.steps) for fold, model in models
    ]
    return PassRunner(matrix, fits), {
        i: model.predictor for i, (_, model) in enumerate(models)
    }


def _compute_held_out_sums(
    matrix: TrainingMatrix,
    models: FoldModels,
    metric: AdditiveMetric,
    num_trials: int = 0,
) -> list[np.ndarray]:
    def sum_batch(view: BatchView, predictor: Predictor) -> Sums:
        by_trial = predictor.decisions(view.inputs).T
        return (
            np.array(
                [metric.sums(view["is_spam"], decisions) for decisions in by_trial]
            ),
        )

    runner, predictors = _prepare_held_out_pass(matrix, models)
    with runner:
        totals = runner.sum(
            sum_batch, predictors, held_out=True, values=num_trials * metric.size
        )
    return [totals[i][0] for i in predictors]


def _get_labels_and_decisions(
    view: BatchView, predictor: Predictor
) -> tuple[np.ndarray, np.ndarray]:
    return view["is_spam"], predictor.decisions(view.inputs)


def _evaluate_dataframe_metric(
    matrix: TrainingMatrix,
    models: FoldModels,
    metric: DataFrameMetric,
    offsets: np.ndarray,
) -> dict[int, float]:
    """Return the metric per trial, numbering each model's trials from its entry in ``offsets``."""
    runner, predictors = _prepare_held_out_pass(matrix, models)
    predictors_bc = broadcast_model(matrix.rows.sparkSession, predictors)
    score_batch = runner.per_batch(_get_labels_and_decisions, held_out=True)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (labels, decisions) in score_batch(batch, predictors_bc.value):
                row, trial = np.indices(decisions.shape).reshape(2, -1)
                columns = [offsets[i] + trial, labels[row], decisions.ravel()]
                yield pa.record_batch(columns, ["model_name", "is_spam", "score"])

    with runner:
        scores = matrix.map_batches(
            score_partition, "model_name bigint, is_spam int, score double"
        )
        return dict(collect_bounded(metric.query(scores), "measured trials"))


def held_out_scores(
    matrix: TrainingMatrix,
    models: FoldModels,
    trial_counts: Sequence[int],
    metric: Metric,
) -> list[np.ndarray]:
    """Evaluate each model's trials on its held-out fold, given the number of trials per model."""
    if isinstance(metric, AdditiveMetric):
        sums = _compute_held_out_sums(matrix, models, metric, sum(trial_counts))
        return [
            np.array([*map(metric.finish, model_sums)], float) for model_sums in sums
        ]
    offsets = np.cumsum([0, *trial_counts])
    scores = _evaluate_dataframe_metric(matrix, models, metric, offsets)
    return np.split(
        np.array([*map(scores.get, range(offsets[-1]))], float), offsets[1:-1]
    )


def held_out_outcomes(matrix: TrainingMatrix, models: FoldModels) -> list[np.ndarray]:
    """Return each model's held-out confusion counts (tp, fp, fn, tn), one row per trial."""
    return [
        counts.astype(np.int64)
        for counts in _compute_held_out_sums(matrix, models, SPAM_F05)
    ]


def training_accuracy(matrix: TrainingMatrix, model: Model) -> float:
    ((tp, _, _, tn),) = held_out_outcomes(matrix, [(NO_FOLD, model)])[0]
    return float((tp + tn) / matrix.size)


@dataclass(frozen=True)
class HyperparamSearch:
    """``outcomes`` and ``scores`` by trial and fold, and the best trial's models by held-out fold.

    ``all_models`` also holds the other trials' models, unless they are large. If it lacks the model
    trained on all rows, ``refit`` trains that model on first access to ``models``.
    """

    settings: Sequence[Hyperparams]
    measure: Metric
    outcomes: np.ndarray
    scores: np.ndarray
    best: int
    all_models: Mapping[int, Mapping[int, Model]]
    refit: Callable[[], Model] | None = None

    @property
    def setting(self) -> Hyperparams:
        return self.settings[self.best]

    @property
    def fold_models(self) -> Mapping[int, Model]:
        return {
            fold: m for fold, m in self.all_models[self.best].items() if fold != NO_FOLD
        }

    @cached_property
    def models(self) -> Mapping[int, Model]:
        best_models = self.all_models[self.best]
        return {NO_FOLD: self.refit(), **best_models} if self.refit else best_models

    def trials(self) -> list[dict]:
        """Return each trial's hyperparameters and mean score; empty if there were no folds."""
        name = f"mean_{self.measure.name}"
        means = self.scores.mean(1) if self.scores.size else ()
        return [
            {**params, name: float(mean)} for params, mean in zip(self.settings, means)
        ]


def search(
    matrix: TrainingMatrix,
    learner: Learner,
    param_grid: Sequence[Hyperparams],
    fits: Sequence[Sequence[FitSpec]],
    settings: Settings,
    metric: Metric = SPAM_F05,
    defer_refit: bool = False,
) -> HyperparamSearch:
    """Cross-validate each entry of ``param_grid`` on its ``fits`` and refit the best on all rows.

    The trial with the best mean score is selected, with ties going to the earliest. Costly learners
    refit only that trial. Other learners refit every trial during the cross-validation passes,
    which adds computation but halves the number of passes. With ``defer_refit``, nothing is fitted
    on all rows until that model is needed.
    """

    def fit_trials(
        requested: Iterable[tuple[int, FitSpec]],
    ) -> list[tuple[int, list[int], Model]]:
        groups: dict[tuple[FitSpec, float | None], list[int]] = {}
        # Sort by fold so that tasks prepare each fold's rows only once.
        for trial, fit in sorted(requested, key=lambda pair: pair[1].left_out):
            groups.setdefault((fit, param_grid[trial].get(learner.shared)), []).append(
                trial
            )
        trials = [
            TrialGroup(fit, [param_grid[i] for i in ids])
            for (fit, _), ids in groups.items()
        ]
        models = learner.learn(matrix, trials, settings)
        return [
            (fit.left_out, ids, m) for ((fit, _), ids), m in zip(groups.items(), models)
        ]

    pairs = [
        (trial, fit) for trial, trial_fits in enumerate(fits) for fit in trial_fits
    ]
    refit_separately = defer_refit or (learner.costly and len(param_grid) > 1)
    refits = {
        trial: fit
        for trial, fit in pairs
        if refit_separately and fit.left_out == NO_FOLD
    }
    fitted = fit_trials(pair for pair in pairs if pair not in refits.items())

    cv_fitted = [entry for entry in fitted if entry[0] != NO_FOLD]
    outcomes = np.zeros(
        (len(param_grid), len({fold for fold, _, _ in cv_fitted}), 4), np.int64
    )
    scores, best = np.zeros(outcomes.shape[:2]), 0
    if cv_fitted:
        models = [(fold, model) for fold, _, model in cv_fitted]
        counts = held_out_outcomes(matrix, models)
        if metric == SPAM_F05:
            cv_scores = map(f05, counts)
        else:
            cv_scores = held_out_scores(matrix, models, list(map(len, counts)), metric)
        for (fold, ids, _), fold_counts, fold_scores in zip(
            cv_fitted, counts, cv_scores
        ):
            outcomes[ids, fold], scores[ids, fold] = fold_counts, fold_scores
        best = metric.best_of(scores.mean(1))

    def refit() -> Model:
        with cached(matrix.batches):
            ((_, _, model),) = fit_trials([(best, refits[best])])
        return model.pick(0)

    if refit_separately and not defer_refit:
        fitted += fit_trials([(best, refits[best])])
    all_models = {
        trial: {
            fold: model.pick(ids.index(trial))
            for fold, ids, model in fitted
            if trial in ids
        }
        for trial in (range(len(param_grid)) if learner.small else [best])
    }
    refit_fn = refit if defer_refit else None
    return HyperparamSearch(
        param_grid, metric, outcomes, scores, best, all_models, refit_fn
    )
