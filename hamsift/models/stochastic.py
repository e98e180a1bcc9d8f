"""Linear models trained by stochastic gradient descent with model averaging (McDonald et al. 2010).

Each epoch is one Spark pass. Every partition runs SGD over its rows in random order, starting from
the current weights, and the results are averaged, weighted by row count. Each row counts as one
step, and all gradients in a mini-batch are evaluated at the same weights. The pass also computes
the validation loss of the starting weights, and is shared by all trials and folds.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from hamsift.models.linear import MIN_IMPROVEMENT, LOG, Linear
from hamsift.models.parts import Model, logistic
from hamsift.models.passes import (
    PassRunner,
    Hyperparams,
    Sums,
    TrainingMatrix,
    TrialGroup,
    BatchView,
    uniform,
)
from hamsift.models.sparse import SparseRows
from hamsift.models.stopping import EarlyStopping
from hamsift.settings import DEFAULTS, Settings

CONSTANT = "constant"
INVSCALING = "invscaling"
OPTIMAL = "optimal"
ADAPTIVE = "adaptive"
SCHEDULES = CONSTANT, INVSCALING, OPTIMAL, ADAPTIVE
BATCH_ROWS = 32

# Every row updates the intercept but only a few features, so the intercept uses a smaller step.
_INTERCEPT_STEP_SCALE = 1 / 16
_SLOWDOWN, _LEAST_STEP = 5, 1e-6
# Dense mini-batches are faster when more than this many models share the same row order.
_FEW_MODELS = 4
_BATCHES_AT_ONCE = 32


class ScheduleState(NamedTuple):
    """Per-model schedule, regularization strength, current ``eta0`` and completed epoch count."""

    schedule: np.ndarray
    alpha: np.ndarray
    eta0: np.ndarray
    epochs: np.ndarray

    def step_sizes(self, t: np.ndarray) -> np.ndarray:
        """Return the learning rates at 1-based step ``t``. The optimal schedule starts near 1."""
        rates = self.eta0 / np.where(self.schedule == INVSCALING, np.sqrt(t), 1)
        return np.where(self.schedule == OPTIMAL, 1 / (self.alpha * t + 1), rates)


def _compute_losses(loss: str, margins: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, -margins) if loss == LOG else np.maximum(1 - margins, 0)


class _SharedBatch(NamedTuple):
    """A mini-batch shared by all models, stored as a dense matrix over its active ``features``."""

    features: np.ndarray
    values: np.ndarray
    pulls: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return self.values @ weights.take(self.features, axis=0)

    def add_to(self, weights: np.ndarray, updates: np.ndarray) -> None:
        weights[self.features] = (
            weights.take(self.features, axis=0) + self.values.T @ updates
        )


class _PerModelBatch(NamedTuple):
    """A mini-batch of per-model rows; ``places`` indexes ``pulls``, ``cells`` indexes the weights."""

    places: np.ndarray
    cells: np.ndarray
    values: np.ndarray
    pulls: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        sums = np.bincount(
            self.places, weights.take(self.cells) * self.values, self.pulls.size
        )
        return sums.reshape(self.pulls.shape)

    def add_to(self, weights: np.ndarray, updates: np.ndarray) -> None:
        np.add.at(
            weights.reshape(-1), self.cells, updates.take(self.places) * self.values
        )


def _iter_shared_batches(
    inputs: SparseRows, signed_weights: np.ndarray
) -> Iterator[_SharedBatch]:
    index_map = np.empty(inputs.width, np.intp)
    for start in range(0, len(inputs), BATCH_ROWS):
        end = min(start + BATCH_ROWS, len(inputs))
        entries = slice(inputs.starts[start], inputs.starts[end])
        columns = inputs.columns[entries]
        # Deduplicate features: exactly one entry per feature reads back the index it wrote.
        index_map[columns] = indices = np.arange(len(columns))
        features = columns.compress(index_map[columns] == indices)
        index_map[features] = indices[: len(features)]
        values = np.zeros((end - start, len(features)))
        values[inputs.rows[entries] - start, index_map[columns]] = inputs.values[
            entries
        ]
        yield _SharedBatch(features, values, signed_weights[start:end, None])


def _iter_per_model_batches(
    inputs: SparseRows, signed_weights: np.ndarray, row_orders: np.ndarray
) -> Iterator[_PerModelBatch]:
    n_models = row_orders.shape[1]
    chunk_size = _BATCHES_AT_ONCE * BATCH_ROWS
    for offset in range(0, len(row_orders), chunk_size):
        rows = row_orders[offset : offset + chunk_size]
        chunk = inputs[rows.ravel()]
        indices = np.arange(rows.size)
        sample_idx = (indices % (BATCH_ROWS * n_models)).repeat(chunk.lengths)
        coef_idx = chunk.columns * np.intp(n_models) + (indices % n_models).repeat(
            chunk.lengths
        )
        for start in range(0, len(rows), BATCH_ROWS):
            batch_rows = rows[start : start + BATCH_ROWS]
            entries = slice(
                chunk.starts[start * n_models],
                chunk.starts[start * n_models + batch_rows.size],
            )
            yield _PerModelBatch(
                sample_idx[entries],
                coef_idx[entries],
                chunk.values[entries],
                signed_weights[batch_rows],
            )


def run_sgd_epoch(
    states: np.ndarray,
    schedule: ScheduleState,
    loss: str,
    inputs: SparseRows,
    signed_weights: np.ndarray,
    row_orders: np.ndarray | None = None,
) -> np.ndarray:
    """Run one SGD epoch and return the updated coefficients and intercept, one column per model.

    ``signed_weights`` are the sample weights, negated for ham. Rows are processed in input order
    unless ``row_orders`` gives a column of row indices for each model. Weight decay is applied to a
    scale factor instead of every coefficient, so a mini-batch updates only its active features.
    """
    if row_orders is None:
        n_rows = len(inputs)
        batches = _iter_shared_batches(inputs, signed_weights)
    else:
        n_rows = len(row_orders)
        batches = _iter_per_model_batches(inputs, signed_weights, row_orders)
    starts = np.arange(0, n_rows, BATCH_ROWS)
    ends = np.minimum(starts + BATCH_ROWS, n_rows)
    learning_rates = schedule.step_sizes(
        schedule.epochs * n_rows + (starts + 1 + ends)[:, None] / 2
    )
    decays = (1 - learning_rates * schedule.alpha).clip(0) ** (ends - starts)[:, None]
    weights = states[:-1].copy()
    intercepts = states[-1].copy()
    scale = np.ones(states.shape[1])
    for batch, learning_rate, decay in zip(batches, learning_rates, decays):
        margins = (batch.times(weights) * scale + intercepts) * np.sign(batch.pulls)
        updates = (
            (logistic(-margins) if loss == LOG else margins < 1)
            * batch.pulls
            * learning_rate
        )
        scale *= decay
        if scale.min() < 1e-9:
            weights = weights * scale
            scale = np.ones_like(scale)
        batch.add_to(weights, updates / scale)
        intercepts += _INTERCEPT_STEP_SCALE * updates.sum(0)
    return np.vstack([weights * scale, intercepts])


@dataclass(frozen=True)
class _SgdEpoch:
    loss: str
    class_weights: np.ndarray
    validates: bool

    def __call__(
        self, view: BatchView, start: tuple[np.ndarray, ScheduleState]
    ) -> Sums:
        (states, schedule), labels = start, view["is_spam"]
        inputs = SparseRows.of(view.inputs)
        is_val = view["validation"] & self.validates
        val_rows = np.flatnonzero(is_val)
        train_rows = np.flatnonzero(~is_val)
        signs = 2.0 * labels - 1
        margins = (inputs[val_rows] @ states[:-1] + states[-1]) * signs[val_rows, None]
        signed_weights = signs * self.class_weights[labels]
        next_states = np.empty_like(states)
        # Seed the row order with each model's own epoch so that trials stay independent.
        row_orders = {
            epoch: train_rows[uniform(epoch, view["draw"][train_rows]).argsort()]
            for epoch in set(schedule.epochs)
        }
        is_per_model = (schedule.epochs == schedule.epochs[:, None]).sum(
            1
        ) <= _FEW_MODELS

        def update_models(
            mask: np.ndarray, *epoch_args: SparseRows | np.ndarray
        ) -> None:
            selected_schedule = ScheduleState(*(values[mask] for values in schedule))
            next_states[:, mask] = run_sgd_epoch(
                states[:, mask], selected_schedule, self.loss, *epoch_args
            )

        for epoch in set(schedule.epochs[~is_per_model]):
            update_models(
                schedule.epochs == epoch,
                inputs[row_orders[epoch]],
                signed_weights[row_orders[epoch]],
            )
        if is_per_model.any():
            per_model_orders = np.column_stack(
                [row_orders[epoch] for epoch in schedule.epochs[is_per_model]]
            )
            update_models(is_per_model, inputs, signed_weights, per_model_orders)
        return (
            next_states * len(train_rows),
            len(train_rows),
            _compute_losses(self.loss, margins).sum(0),
            len(val_rows),
        )


class SgdRun:
    """Tracks one model's current ``state``, best state so far (``kept``) and current ``eta0``."""

    def __init__(self, setting: Hyperparams, width: int, max_epochs: int) -> None:
        self.schedule, self.alpha, self.eta0 = (
            setting[name] for name in ScheduleState._fields[:3]
        )
        if self.schedule not in SCHEDULES:
            raise ValueError(
                f"unknown schedule {self.schedule!r}; choose from {SCHEDULES}"
            )
        self.kept = self.state = np.zeros(width + 1)
        self.epochs = 0
        self.stopping = EarlyStopping(max_epochs, MIN_IMPROVEMENT)
        self.done = False

    def tell(self, validation_loss: float | None, next_state: np.ndarray) -> None:
        """Record the current state's validation loss, if any, then advance, retry or stop."""
        stopping = self.stopping
        if stopping.steps < self.epochs:
            if stopping.record(
                -self.epochs if validation_loss is None else validation_loss
            ):
                self.kept = self.state
            epochs_since_best = stopping.steps - stopping.kept_step
            is_stalled = (
                epochs_since_best > 0 and epochs_since_best % stopping.patience == 0
            )
            can_reduce_lr = self.schedule == ADAPTIVE and self.eta0 > _LEAST_STEP
            self.done = self.epochs >= stopping.most_steps or (
                is_stalled and not can_reduce_lr
            )
            if is_stalled and can_reduce_lr:
                # next_state was computed with the old learning rate, so rerun the epoch.
                self.eta0 /= _SLOWDOWN
                return
        if not self.done:
            self.state, self.epochs = next_state, self.epochs + 1


def _stack_run_states(runs: Sequence[SgdRun]) -> tuple[np.ndarray, ScheduleState]:
    schedule = ScheduleState(
        *(
            np.array([getattr(run, name) for run in runs])
            for name in ScheduleState._fields
        )
    )
    return np.column_stack([run.state for run in runs]), schedule


def learn_stochastic(
    matrix: TrainingMatrix,
    trials: Sequence[TrialGroup],
    options: Settings = DEFAULTS,
    loss: str = LOG,
    stop_early: bool = True,
) -> list[Model]:
    """Train class-balanced SGD models for each trial's ``schedule``, ``alpha`` and ``eta0``.

    The learning rate at step t is eta0 for constant, eta0 / sqrt(t) for invscaling, and
    1 / (alpha (t + t0)) with t0 = 1 / alpha for optimal. Training stops after five consecutive
    epochs without improvement in validation loss and keeps the best state. The adaptive schedule
    instead divides eta0 by 5 until it is negligible. Training is capped at ``options.max_epochs``.
    """
    run_groups = [
        [SgdRun(params, fit.width, options.max_epochs) for params in candidates]
        for fit, candidates in trials
    ]
    epoch = _SgdEpoch(loss, matrix.class_weights, stop_early)
    with PassRunner(matrix, [fit for fit, _ in trials]) as runner:
        while any(
            active_runs := [
                [run for run in runs if not run.done] for runs in run_groups
            ]
        ):
            start_states = {
                fit_idx: _stack_run_states(runs)
                for fit_idx, runs in enumerate(active_runs)
                if runs
            }
            n_values = sum(states.size for states, _ in start_states.values())
            totals = runner.sum(
                epoch, start_states, values=n_values, whole_partitions=True
            )
            for fit_idx, (state_sums, n_train, loss_sums, n_val) in totals.items():
                for run, state, loss_sum in zip(
                    active_runs[fit_idx], state_sums.T / max(n_train, 1), loss_sums
                ):
                    run.tell(loss_sum / n_val if n_val else None, state)
    models = []
    for (fit, _), runs in zip(trials, run_groups):
        best_states = np.column_stack([run.kept for run in runs])
        score_name = Linear.score_under(loss)
        models.append(
            Model(fit.steps, Linear(best_states[:-1], best_states[-1], score_name))
        )
    return models
