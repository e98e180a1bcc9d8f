"""Tests for SGD training, learning rate schedules and tuning with built-in or custom metrics."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hamsift import Settings
from hamsift.ml.evaluation import MeasureEvaluator
from hamsift.models import stochastic
from hamsift.models.classifier import Classifier
from hamsift.models.criteria import (
    METRICS,
    DataFrameMetric,
    make_histogram_metric,
    make_mean_metric,
)
from hamsift.models.learners import LEARNERS
from hamsift.models.linear import HINGE, LOG, LinearProblem, fit_linear
from hamsift.models.parts import Steps
from hamsift.models.passes import FitSpec, TrialGroup
from hamsift.models.stochastic import (
    SCHEDULES,
    SgdRun,
    ScheduleState,
    run_sgd_epoch,
    learn_stochastic,
)
from hamsift.models.tuning import search
from hamsift.plans.training import train_linear_svm, tune_step_schedules
from hamsift.storage import materialize
from tests.helpers import balanced_accuracy
from tests.test_learners import WEIGHTS, FULL_DATA_FIT, X, Y, matrix_of, sparse


@pytest.fixture(scope="module")
def matrix(spark):
    return matrix_of(spark, X, Y)


def average_precision(labels: np.ndarray, scores: np.ndarray) -> float:
    return np.mean(
        [labels[scores >= threshold].mean() for threshold in scores[labels == 1]]
    )


@pytest.mark.parametrize("loss", [LOG, HINGE])
def test_learning_rate_schedules_match_reference_formulas(monkeypatch, loss):
    monkeypatch.setattr(stochastic, "BATCH_ROWS", 1)
    schedule_state = ScheduleState(
        np.array(SCHEDULES), np.full(4, 0.5), np.full(4, 0.08), np.full(4, 2)
    )
    actual = run_sgd_epoch(
        np.full((10, 4), 0.1), schedule_state, loss, sparse(X), WEIGHTS * (2 * Y - 1)
    )
    for i, schedule in enumerate(SCHEDULES):
        weights, intercept = np.full(9, 0.1), 0.1
        for t, (row, sign, sample_weight) in enumerate(
            zip(X, 2 * Y - 1, WEIGHTS), start=2 * len(X) + 1
        ):
            learning_rate = {
                "invscaling": 0.08 / t**0.5,
                "optimal": 1 / (0.5 * (t + 2)),
            }.get(schedule, 0.08)
            margin = sign * (row @ weights + intercept)
            neg_gradient = (
                sample_weight
                * sign
                * (1 / (1 + np.exp(margin)) if loss == LOG else margin < 1)
            )
            weights += learning_rate * (neg_gradient * row - 0.5 * weights)
            intercept += learning_rate * neg_gradient / 16
        assert actual[:, i] == pytest.approx([*weights, intercept])


@pytest.mark.parametrize(
    ("schedule", "steps"),
    [("constant", [1e-5] * 7), ("adaptive", [1e-5] * 7 + [2e-6] * 5 + [4e-7] * 5)],
)
def test_five_epoch_plateau_stops_training_or_reduces_learning_rate(schedule, steps):
    run = SgdRun({"schedule": schedule, "alpha": 0.1, "eta0": 1e-5}, 0, 100)
    learning_rates = {}
    while not run.done:
        learning_rates[run.epochs] = run.eta0
        run.tell(max(3 - run.epochs, 1), run.state + 1)
    assert [learning_rates[epoch] for epoch in range(run.epochs)] == pytest.approx(
        steps
    )
    assert run.kept == 2


@pytest.mark.parametrize(("loss", "partitions"), [(LOG, 2), (LOG, 5), (HINGE, 3)])
def test_averaged_sgd_objective_is_within_one_percent_of_full_batch(
    spark, loss, partitions
):
    dense = np.tile(X, (25, 1))
    labels = np.tile(Y, 25)
    matrix = matrix_of(spark, dense, labels)
    fit = FitSpec(-1, *dense.shape)
    matrix = replace(
        matrix, rows=materialize(matrix.rows.repartition(partitions, "draw"))
    )

    def compute_objective(predictor) -> float:
        margins = (2 * Y - 1) * predictor.decisions(X)[:, 0]
        losses = (
            np.logaddexp(0, -margins) if loss == LOG else np.maximum(1 - margins, 0)
        )
        return (
            np.average(losses, weights=WEIGHTS)
            + 0.001 * (predictor.coefficients**2).sum()
        )

    trials = [TrialGroup(fit, [{"schedule": "optimal", "alpha": 0.002, "eta0": 0}])]
    (sgd_model,) = learn_stochastic(
        matrix, trials, Settings(max_epochs=8), loss, stop_early=False
    )
    (full_batch_fit,) = fit_linear(
        matrix, [LinearProblem(fit, [0.002])], loss, tolerance=1e-5
    )
    assert compute_objective(sgd_model.predictor) <= 1.01 * compute_objective(
        full_batch_fit.model.predictor
    )


def test_linear_solver_setting_enables_sgd_in_training_jobs(spark, data_dir, work):
    settings = Settings(
        linear_solver="sgd", measure="hinge_loss", trials=4, max_epochs=6
    )
    scored_pdf = (
        train_linear_svm(spark, data_dir, work.folder.path, settings)
        .toArrow()
        .to_pandas()
    )
    classifier = Classifier.load(work / "models" / "linear_svm")
    best_trial = min(
        classifier.report["trials"], key=lambda trial: trial["mean_hinge_loss"]
    )
    assert (
        classifier.setting.items() <= best_trial.items()
        and balanced_accuracy(scored_pdf) > 0.85
    )


def misclassification_cost(labels: np.ndarray, scores: np.ndarray) -> np.ndarray:
    return np.where(labels == 0, 9.0 * (scores > 0), scores <= 0)


CUSTOM_METRICS = [
    make_mean_metric(
        "cost", lambda y, scores: np.where(y == 0, 9.0 * (scores > 0), scores <= 0)
    ),
    make_histogram_metric(
        "cost",
        lambda y, scores, counts: np.average(
            misclassification_cost(y, scores), weights=counts
        ),
        maximise=False,
    ),
    DataFrameMetric(
        "cost",
        lambda df: df.groupBy("model_name").agg(
            F.expr("avg(if(is_spam = 0, 9 * int(score > 0), int(score <= 0)))")
        ),
        maximise=False,
    ),
]


@pytest.mark.parametrize("measure", CUSTOM_METRICS, ids=["mean", "histogram", "table"])
def test_hyperparameter_search_uses_custom_metric(matrix, measure):
    param_grid = [{"trees": num_trees} for num_trees in (1, 9, 4, 9)]
    fits = [FULL_DATA_FIT, *(FitSpec(fold, 400, 9) for fold in range(3))]
    learner = replace(LEARNERS["ada_boost"], small=True)
    result = search(matrix, learner, param_grid, [fits] * 4, Settings(), measure)
    costs = np.zeros((4, 3))
    for trial, fold in np.ndindex(costs.shape):
        model = result.all_models[trial][fold]
        scores = model.predictor.decisions(Steps(model.steps)(sparse(X[fold::3])))[:, 0]
        costs[trial, fold] = misclassification_cost(Y[fold::3], scores).mean()
    assert (
        np.allclose(result.scores, costs) and result.best == costs.mean(1).argmin() == 1
    )


@pytest.mark.parametrize("name", METRICS)
def test_builtin_metrics_match_reference_formulas(spark, name):
    rng = np.random.default_rng(2)
    labels = (rng.random(3000) < 0.2).astype(int)
    scores = np.where(rng.random(3000) < 0.1, 0, rng.normal(2 * labels - 1, 1.5))
    tp = labels @ (scores > 0)
    predicted_positives = (scores > 0).sum()
    margins = (2 * labels - 1) * scores
    expected = {
        "f05": 1.25 * tp / (predicted_positives + 0.25 * labels.sum()),
        "accuracy": np.mean((scores > 0) == labels),
        "log_loss": np.log(1 + np.exp(-margins)).mean(),
        "hinge_loss": np.maximum(0, 1 - margins).mean(),
        "average_precision": average_precision(labels, scores),
        "roc_area": (
            np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1
        )
        / 2,
    }[name.removeprefix("binned_")]
    scored_pdf = pd.DataFrame(
        {"is_spam": [*labels, -1, 1], "rawPrediction": [*scores, 5, np.nan]}
    )
    scored_df = spark.createDataFrame(scored_pdf).repartition(3)
    evaluator = MeasureEvaluator(measure=name)
    is_binned = name in ("binned_average_precision", "roc_area")
    assert evaluator.evaluate(scored_df) == pytest.approx(
        expected, abs=1e-3 if is_binned else 1e-12
    )
    assert evaluator.isLargerBetter() != name.endswith("loss")
    assert np.isnan(evaluator.evaluate(scored_df.limit(0)))


def test_best_trial_selection_ignores_nan_scores():
    scores = np.array([np.nan, 0.2, 0.7, 0.2])
    assert [METRICS[name].best_of(scores) for name in ("roc_area", "log_loss")] == [
        2,
        1,
    ]


@pytest.mark.parametrize("loss", [LOG, HINGE])
def test_joint_epoch_with_per_model_row_order_matches_separate_runs(monkeypatch, loss):
    monkeypatch.setattr(stochastic, "_BATCHES_AT_ONCE", 5)
    rng = np.random.default_rng(3)
    signed_weights = WEIGHTS * (2 * Y - 1)
    schedule_state = ScheduleState(
        np.array(SCHEDULES), np.full(4, 0.5), np.full(4, 0.08), np.arange(4)
    )
    states = rng.normal(size=(10, 4))
    row_orders = np.column_stack([rng.permutation(len(X))[:550] for _ in SCHEDULES])
    actual = run_sgd_epoch(
        states, schedule_state, loss, sparse(X), signed_weights, row_orders
    )
    for i, order in enumerate(row_orders.T):
        model_schedule = ScheduleState(*(values[[i]] for values in schedule_state))
        expected = run_sgd_epoch(
            states[:, [i]],
            model_schedule,
            loss,
            sparse(X[order]),
            signed_weights[order],
        )
        assert actual[:, [i]] == pytest.approx(expected, rel=1e-9)
