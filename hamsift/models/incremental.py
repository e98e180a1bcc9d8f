"""Incremental training of a saved classifier on newly labelled rows, with its features frozen."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame

from hamsift.models.classifier import Classifier, MemberScores
from hamsift.models.learners import LEARNERS
from hamsift.models.linear import Linear, LinearProblem, continue_linear
from hamsift.models.parts import Model
from hamsift.models.passes import (
    FitSpec,
    ThreadSafeCache,
    Hyperparams,
    TrainingMatrix,
    TrialGroup,
)
from hamsift.models.trainer import ENSEMBLES
from hamsift.models.training_set import TrainingSet
from hamsift.models.tuning import training_accuracy
from hamsift.operators.features import NO_FOLD
from hamsift.session import map_concurrently
from hamsift.settings import DEFAULTS, Settings
from hamsift.storage import cached

log = logging.getLogger(__name__)

ADDED_TREES = 100
# A single decision tree cannot be extended, only replaced by one trained on the new rows alone.
EXTENSIBLE = (*(name for name in LEARNERS if name != "decision_tree"), *ENSEMBLES)


class IncrementalBatch:
    """Newly labelled rows, vectorized once for all classifiers sharing a tokenizer and features."""

    def __init__(self, rows: DataFrame) -> None:
        self._rows, self._once = rows, ThreadSafeCache()

    def counted(
        self, classifier: Classifier, settings: Settings
    ) -> tuple[tuple[int, int], TrainingMatrix | None]:
        """Return the ham and spam counts and the training matrix (None if a class is missing)."""
        tokenizer = classifier.tokenizer
        feature_names = classifier.feature_names

        def vectorize() -> tuple[tuple[int, int], TrainingMatrix | None]:
            data = TrainingSet(self._rows, tokenizer, settings)
            return data.class_rows, (
                data.matrix_of(feature_names) if all(data.class_rows) else None
            )

        return self._once((tokenizer, settings, *feature_names), vectorize)


def _warm_start_linear(
    model: Model, params: Hyperparams, matrix: TrainingMatrix
) -> Model:
    predictor = model.predictor
    fit = FitSpec(NO_FOLD, matrix.size, len(predictor.coefficients), model.steps)
    if "alpha" in params:
        return continue_linear(
            matrix, LinearProblem(fit, [params["alpha"]], start=predictor)
        )
    # Landmark weights are large and cancel out, so shrinking them would destroy the existing fit.
    alpha = 1 / (params["cost"] * matrix.size)
    return continue_linear(
        matrix, LinearProblem(fit, [alpha], start=predictor, anchored=True)
    )


def _update_model(
    name: str,
    model: Model,
    saved_params: Hyperparams,
    overrides: Hyperparams,
    matrix: TrainingMatrix,
    settings: Settings,
) -> Model:
    learner = LEARNERS[name]
    merged_params = {**saved_params, "trees": ADDED_TREES, **overrides}
    params = {
        key: merged_params.get(key, default) for key, default in learner.default.items()
    }
    if isinstance(model.predictor, Linear):
        return _warm_start_linear(model, params, matrix)
    trials = [
        TrialGroup(
            FitSpec(NO_FOLD, matrix.size, model.steps[-1].width, model.steps), [params]
        )
    ]
    (extended,) = learner.learn(matrix, trials, settings, start=model.predictor)
    return extended.pick(0)


def train_further(
    classifier: Classifier,
    rows: DataFrame | IncrementalBatch,
    settings: Settings = DEFAULTS,
    **overrides: float,
) -> Classifier:
    """Return the classifier updated with usable new ``rows``, without reading historical data.

    The tokenizer, features, IDF, feature selection, bins and landmarks stay frozen. Linear and
    kernel models warm-start from their weights. Forests and boosted models keep every tree and add
    new ones. Voting and stacking ensembles update their members and combine them as before. If a
    class is missing, the classifier is unchanged. For naive Bayes see ``naive_bayes.update``.

    ``overrides`` may set ``alpha``, ``cost`` or ``row_share`` for this update, or the number of
    ``trees`` to add.
    """
    name, model = classifier.name, classifier.model
    if name not in EXTENSIBLE:
        raise ValueError(
            f"{name} cannot be trained further; choose from {', '.join(EXTENSIBLE)}"
        )
    if (
        overrides.keys() - {"alpha", "cost", "row_share", "trees"}
        or min([1, *overrides.values()]) <= 0
    ):
        raise ValueError(
            f"only alpha, cost, row_share and trees can change, to over 0: {overrides}"
        )
    batch = rows if isinstance(rows, IncrementalBatch) else IncrementalBatch(rows)
    class_counts, matrix = batch.counted(classifier, settings)
    if matrix is None:
        log.warning("%s stays as it is: got %d ham and %d spam", name, *class_counts)
        return classifier

    spark = matrix.rows.sparkSession
    with cached(matrix.batches):
        if name in ENSEMBLES:
            names = classifier.setting["members"].split(",")
            member_specs = zip(
                names, model.steps[0].members, classifier.report["member_settings"]
            )
            members = map_concurrently(
                spark,
                lambda spec: _update_model(*spec, overrides, matrix, settings),
                member_specs,
            )
            model = replace(model, steps=(MemberScores(tuple(members)),))
        else:
            model = _update_model(
                name, model, classifier.setting, overrides, matrix, settings
            )
        accuracy = training_accuracy(matrix, model)
    log.info("%s: accuracy on the %d new rows %.3f", name, matrix.size, accuracy)
    report = {**classifier.report, "training_accuracy": accuracy}
    return replace(classifier, model=model, report=report)
