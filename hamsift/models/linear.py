"""Linear models with log or hinge loss and L2 regularization.

An epoch is one Spark pass that sums the gradient over all rows, followed by an L-BFGS step (Nocedal
1980). All trials and folds share the same passes, those passes also compute validation metrics, and
training can warm-start from saved weights. ``pyspark.ml`` supports none of these three.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle
from typing import NamedTuple

import numpy as np

from hamsift.models.families import group_into_families
from hamsift.models.parts import Model, Predictor, logistic
from hamsift.models.passes import (
    FitSpec,
    PassRunner,
    Sums,
    TrainingMatrix,
    TrialGroup,
    BatchView,
)
from hamsift.models.sparse import Inputs
from hamsift.models.stopping import EarlyStopping
from hamsift.settings import Settings

LOG, HINGE = "log", "hinge"
MAX_EPOCHS = 1000
MIN_IMPROVEMENT = 0.001

_TOLERANCE = 5e-4
_LBFGS_HISTORY_SIZE = 10
_MAX_RETRIES = 3
_NEGLIGIBLE_LOSS = 0.01
# Approximate second derivative of the loss in a fitted model; only used to scale the steps.
_CURVATURE = 0.1


@dataclass(frozen=True, eq=False)
class Linear(Predictor):
    """Linear predictor with one coefficient column and intercept per hyperparameter setting."""

    coefficients: np.ndarray
    intercepts: np.ndarray
    score_name: str

    @staticmethod
    def score_under(loss: str) -> str:
        return "probability" if loss == LOG else "margin"

    def decisions(self, inputs: Inputs) -> np.ndarray:
        if isinstance(inputs, np.ndarray):
            # Compute row by row, since a matrix product may round identical rows differently.
            return (
                np.vecdot(inputs[:, None], self.coefficients.T.copy()) + self.intercepts
            )
        return inputs @ self.coefficients + self.intercepts

    def scores(self, inputs: Inputs) -> np.ndarray:
        margins = self.decisions(inputs)
        return logistic(margins) if self.score_name == "probability" else margins

    def pick(self, setting: int) -> Linear:
        indices = [setting]
        return Linear(
            self.coefficients[:, indices], self.intercepts[indices], self.score_name
        )


@dataclass(frozen=True)
class LinearProblem:
    """Linear models to fit on the same inputs, one per regularization strength in ``alphas``.

    With a ``basis``, the coefficients are ``basis @ w`` and the penalty applies to ``w``. If
    ``anchored``, the penalty applies to their difference from ``start``.
    """

    fit: FitSpec
    alphas: Sequence[float]
    basis: np.ndarray | None = None
    start: Linear | None = None
    anchored: bool = False

    def state_at(self, offset: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (coefficients with intercept, penalized weights) at ``offset`` from the start."""
        origin = (
            np.append(self.start.coefficients, self.start.intercepts)
            if self.start
            else 0.0
        )
        state = origin + offset
        penalized = (state - origin * self.anchored)[:-1]
        if self.basis is not None:
            # Use einsum to avoid BLAS threading overhead on such small products.
            state = np.append(np.einsum("ij,j", self.basis, penalized), state[-1])
        return state, penalized


class Epoch(NamedTuple):
    train_accuracy: float
    validation_accuracy: float
    validation_loss: float
    improved: bool


class LinearSolution(NamedTuple):
    """The fitted models for a problem and the per-epoch training history of each."""

    model: Model
    traces: list[list[Epoch]]


class _Lbfgs:
    """L-BFGS minimizer for a convex function that the caller evaluates at each ``trial`` point."""

    def __init__(self, size: int) -> None:
        self.point = self.trial = np.zeros(size)
        self.value = np.inf
        self._gradient = np.zeros(size)
        self._pairs: deque[tuple[np.ndarray, np.ndarray, float]] = deque(
            maxlen=_LBFGS_HISTORY_SIZE
        )
        self._radius = 0.3

    def tell(self, value: float, gradient: np.ndarray) -> bool:
        """Record the trial result and propose the next point; return True if it was accepted."""
        step = self.trial - self.point
        grad_diff = gradient - self._gradient
        step_norm = np.linalg.norm(step)
        curvature = step @ grad_diff
        if curvature > 1e-10 * step_norm**2:
            self._pairs.append((step, grad_diff, curvature))
        accepted = value <= self.value
        if accepted:
            self.point, self.value, self._gradient = self.trial, value, gradient
        self._radius = (
            max(self._radius, 2 * step_norm) if accepted else max(step_norm / 3, 1e-12)
        )
        direction = self._direction()
        self.trial = self.point - direction / max(
            1, np.linalg.norm(direction) / self._radius
        )
        return accepted

    def _direction(self) -> np.ndarray:
        direction, coeffs = self._gradient.copy(), []
        for step, grad_diff, curvature in reversed(self._pairs):
            coeffs.append(step @ direction / curvature)
            direction -= coeffs[-1] * grad_diff
        if self._pairs:
            _, grad_diff, curvature = self._pairs[-1]
            direction *= curvature / (grad_diff @ grad_diff)
        for (step, grad_diff, curvature), coeff in zip(self._pairs, reversed(coeffs)):
            direction += (coeff - grad_diff @ direction / curvature) * step
        return direction


class _TrainingRun:
    """Training state of one model. Uses centered, scaled coordinates to converge faster."""

    def __init__(
        self,
        problem: LinearProblem,
        alpha: float,
        moments: Sums,
        tolerance: float,
        validates: bool,
    ) -> None:
        row_count, sums, square_sums = moments
        self.problem = problem
        self.alpha = alpha
        self.validates = validates
        self.mean = sums / max(row_count, 1)
        variance = np.maximum(square_sums / max(row_count, 1) - self.mean**2, 0)
        self.scale = np.append(_CURVATURE * variance + alpha, _CURVATURE) ** -0.5
        self.search = _Lbfgs(len(self.scale))
        self.validation = EarlyStopping(MAX_EPOCHS, MIN_IMPROVEMENT)
        self.objective = EarlyStopping(MAX_EPOCHS, tolerance, patience=3)
        self._propose()
        self.kept = self.state = self.trial
        self.measured: tuple[float, ...] = ()
        self.failures = 0
        self.trace: list[Epoch] = []

    def _propose(self) -> None:
        """Set ``trial`` to the coefficients to evaluate next, followed by the intercept."""
        offset = self.search.trial * self.scale
        offset[-1] -= self.mean @ offset[:-1]
        self.trial, self.penalised = self.problem.state_at(offset)

    def tell(
        self, loss: float, gradient: np.ndarray, metrics: tuple[float, ...]
    ) -> None:
        weights = self.penalised
        grad = gradient[:-1]
        is_initial = not self.measured
        if self.problem.basis is not None:
            grad = np.einsum("i,ij", grad, self.problem.basis)
        grad = np.append(
            grad + self.alpha * weights - self.mean * gradient[-1], gradient[-1]
        )
        if self.search.tell(
            loss + self.alpha / 2 * weights @ weights, grad * self.scale
        ):
            self.state, self.measured, self.failures = self.trial, metrics, 0
        else:
            self.failures += 1
        self._propose()
        if is_initial:
            return
        # An overshooting step leaves the model unchanged, but does not yet indicate convergence.
        if not 0 < self.failures < _MAX_RETRIES:
            self.objective.record(np.log(self.search.value + _NEGLIGIBLE_LOSS))
        improved = not self.validates or self.validation.record(self.measured[-1])
        self.trace.append(Epoch(*self.measured, improved))
        if improved:
            self.kept = self.state

    @property
    def done(self) -> bool:
        return self.validation.done or self.objective.done


@dataclass(frozen=True)
class _GradientAggregator:
    """Computes gradient and metric sums for problems in a family, concatenated by problem."""

    loss: str
    class_weights: np.ndarray
    validates: bool

    def __call__(self, view: BatchView, states: Mapping[int, np.ndarray]) -> Sums:
        labels = view["is_spam"]
        is_val = view["validation"] & self.validates
        weights = self.class_weights[labels] * ~is_val
        signs = (2.0 * labels - 1)[:, None]
        metric_weights = np.array([weights, ~is_val, is_val, is_val])
        grad_weights = -signs * weights[:, None]

        def compute_margin_gradients(
            rows: np.ndarray | slice, margins: np.ndarray
        ) -> np.ndarray:
            signed_margins = margins * signs[rows]
            return (
                1 - logistic(signed_margins) if self.loss == LOG else signed_margins < 1
            ) * grad_weights[rows]

        products = view.inputs.products(states, compute_margin_gradients)
        sums = []
        for margins, gradient in map(products.get, states):
            if self.loss == LOG:
                losses = -np.log(logistic(margins * signs))
            else:
                losses = np.maximum(1 - margins * signs, 0)
            correct = ((margins > 0) == labels[:, None]).astype(float)
            metric_sums = [
                w @ metric
                for w, metric in zip(metric_weights, (losses, correct, correct, losses))
            ]
            sums += gradient, metric_sums, metric_weights.sum(1)
        return sums

    def at_start(self, view: BatchView, problems: Mapping[int, LinearProblem]) -> Sums:
        """Return three input moments, then the sums at the initial state shared by all alphas."""
        moments = view.inputs.moments(
            {idx: problem.basis for idx, problem in problems.items()}
        )
        states = {
            idx: problem.state_at(np.zeros(len(moments[idx][0]) + 1))[0][:, None]
            for idx, problem in problems.items()
        }
        sums = _split_sums_by_problem(problems, self(view, states))
        return [
            part for idx in problems for part in (len(view), *moments[idx], *sums[idx])
        ]


def _split_sums_by_problem(numbers: Collection[int], sums: Sums) -> dict[int, Sums]:
    size = len(sums) // len(numbers)
    return {idx: sums[pos * size : (pos + 1) * size] for pos, idx in enumerate(numbers)}


def _update_runs(runs: Sequence[_TrainingRun], sums: Sums) -> None:
    """Update each run from its column of the sums; a single column is shared by all runs."""
    gradient, metric_sums, weight_sums = sums
    if not np.isfinite(metric_sums).all():
        raise ValueError("the loss is not finite; check the starting weights and idf")
    weight_sums = np.maximum(weight_sums, 1e-12)
    for run, (run_gradient, means) in zip(
        runs, cycle(zip(gradient.T, metric_sums.T / weight_sums))
    ):
        run.tell(means[0], run_gradient / weight_sums[0], tuple(means[1:].tolist()))


def fit_linear(
    matrix: TrainingMatrix,
    problems: Sequence[LinearProblem],
    loss: str,
    tolerance: float,
    balanced: bool = True,
    stop_early: bool = False,
    batch_bytes: int = 0,
) -> list[LinearSolution]:
    """Minimize mean loss plus ``alpha / 2`` times the squared coefficient norm for all problems.

    A model converges when its relative objective improvement over three epochs is below
    ``tolerance``. With ``stop_early``, validation rows are held out, training also stops when
    validation loss plateaus for five epochs, and the best state is kept. See ``add_up`` for
    ``batch_bytes``.
    """
    class_weights = matrix.class_weights if balanced else np.ones(2)
    aggregator = _GradientAggregator(loss, class_weights, stop_early)
    families = group_into_families([problem.fit for problem in problems])

    def run_pass(
        work: Callable, arguments: Mapping[int, object], values: int = 0
    ) -> dict[int, Sums]:
        args_by_family = {
            family: family_args
            for family, members in enumerate(families.values())
            if (
                family_args := {
                    idx: arguments[idx] for idx in members if idx in arguments
                }
            )
        }
        sums_by_problem: dict[int, Sums] = {}
        for family, sums in runner.sum(
            work, args_by_family, values=values, batch_bytes=batch_bytes
        ).items():
            sums_by_problem |= _split_sums_by_problem(args_by_family[family], sums)
        return sums_by_problem

    with PassRunner(matrix, list(families)) as runner:
        initial_sums = run_pass(aggregator.at_start, dict(enumerate(problems)))
        runs = []
        for idx, problem in enumerate(problems):
            moments, sums = initial_sums[idx][:3], initial_sums[idx][3:]
            problem_runs = [
                _TrainingRun(problem, alpha, moments, tolerance, stop_early)
                for alpha in problem.alphas
            ]
            _update_runs(problem_runs, sums)
            runs.append(problem_runs)
        while active := _get_active_runs(runs):
            states = {
                idx: np.column_stack([run.trial for run in active[idx]])
                for idx in active
            }
            totals = run_pass(aggregator, states, sum(map(np.size, states.values())))
            for idx, sums in totals.items():
                _update_runs(active[idx], sums)

    solutions = []
    for problem, problem_runs in zip(problems, runs):
        best_states = np.column_stack([run.kept for run in problem_runs])
        predictor = Linear(best_states[:-1], best_states[-1], Linear.score_under(loss))
        solutions.append(
            LinearSolution(
                Model(problem.fit.steps, predictor), [run.trace for run in problem_runs]
            )
        )
    return solutions


def _get_active_runs(
    runs: Sequence[Sequence[_TrainingRun]],
) -> dict[int, list[_TrainingRun]]:
    active = ([run for run in problem_runs if not run.done] for problem_runs in runs)
    return {
        idx: problem_runs for idx, problem_runs in enumerate(active) if problem_runs
    }


def learn_linear(
    matrix: TrainingMatrix, trials: Sequence[TrialGroup], options: Settings, loss: str
) -> list[Model]:
    """Train a model for each ``alpha``, with balanced class weights and early stopping."""
    problems = [
        LinearProblem(fit, [setting["alpha"] for setting in settings])
        for fit, settings in trials
    ]
    solutions = fit_linear(matrix, problems, loss, _TOLERANCE, stop_early=True)
    return [solution.model for solution in solutions]


def continue_linear(matrix: TrainingMatrix, problem: LinearProblem) -> Model:
    """Warm-start from ``problem.start`` on new rows, using the loss it was trained with."""
    loss = LOG if problem.start.score_name == "probability" else HINGE
    return fit_linear(matrix, [problem], loss, _TOLERANCE, stop_early=True)[0].model
