"""Matrix products and moments of the input features, as needed to train linear models.

Kernel features and SVD components are dense and have hundreds of columns, so computing them costs
more than evaluating the model. Fits that differ only in their last step are grouped into a family,
which shares the earlier steps and processes rows in blocks sized for the CPU cache. This avoids
materializing a fit's dense inputs for a whole batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise, starmap

import numpy as np

from hamsift.models.parts import Kernel, LeadingComponents, Projection, Step
from hamsift.models.passes import FitSpec
from hamsift.models.sparse import Inputs, SparseRows

_BLOCK_ROWS, _CACHED_ROWS = 1024, 64
# Cost of comparing one sparse value with the landmarks, in cells of a dense matrix product.
_MATRIX_CELLS_PER_VALUE = 10

# Maps row indices and their margins to the gradient of the loss with respect to those margins.
LossGradientFn = Callable[[np.ndarray | slice, np.ndarray], np.ndarray]
ProductsByFit = dict[int, tuple[np.ndarray, np.ndarray]]


class FitFamily:
    """One batch of inputs for a group of fits, each identified by its index."""

    def moments(self, bases: Mapping[int, np.ndarray | None]) -> ProductsByFit:
        """Return the sum and sum of squares of each fit's inputs, in its basis if it has one."""
        raise NotImplementedError

    def products(
        self, states: Mapping[int, np.ndarray], grad_fn: LossGradientFn
    ) -> ProductsByFit:
        """Return the margins and loss gradient for each column of coefficients and intercept."""
        raise NotImplementedError


@dataclass(frozen=True, eq=False)
class _SingleFitFamily(FitFamily):
    number: int
    inputs: Inputs

    def moments(self, bases: Mapping[int, np.ndarray | None]) -> ProductsByFit:
        basis = bases[self.number]
        ones = np.ones(len(self.inputs))
        inputs = self.inputs if basis is None else self.inputs @ basis
        return {self.number: (inputs.T @ ones, inputs.T**2 @ ones)}

    def products(
        self, states: Mapping[int, np.ndarray], grad_fn: LossGradientFn
    ) -> ProductsByFit:
        inputs, state = self.inputs, states[self.number]
        # Sorting the sparse entries does not pay off for a single column.
        use_matvec = state.shape[1] == 1 and isinstance(inputs, SparseRows)
        products = (
            (inputs @ state[:-1, 0])[:, None] if use_matvec else inputs @ state[:-1]
        )
        margins = products + state[-1]
        row_grads = grad_fn(slice(None), margins)
        gradient = (
            inputs.weighted_sum(row_grads[:, 0])[:, None]
            if use_matvec
            else inputs.T @ row_grads
        )
        return {self.number: (margins, np.vstack([gradient, row_grads.sum(0)]))}


def _transform_in_blocks(
    inputs: Inputs, step: Step, block_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and transformed rows in blocks. Empty input yields one empty block."""
    is_sparse = isinstance(inputs, SparseRows)
    # Sort by length because sparse rows of equal length are multiplied together.
    order = (
        inputs.lengths.argsort(kind="stable") if is_sparse else np.arange(len(inputs))
    )
    for start in range(0, len(order) or 1, _BLOCK_ROWS):
        rows = order[start : start + _BLOCK_ROWS]
        values = step(inputs[rows])
        for offset in range(0, len(rows) or 1, block_size):
            yield rows[offset : offset + block_size], values[
                offset : offset + block_size
            ]


def _get_cached_power(cache: dict[int, np.ndarray], exponent: int) -> np.ndarray:
    if exponent not in cache:
        half = exponent // 2
        cache[exponent] = _get_cached_power(cache, exponent - half) * _get_cached_power(
            cache, half
        )
    return cache[exponent]


@dataclass(frozen=True, eq=False)
class _KernelFamily(FitFamily):
    compare: Step
    kernels: Mapping[int, Kernel]
    inputs: Inputs

    def _values(self, fit_ids: Sequence[int], block_size: int) -> Iterator[tuple]:
        """Yield (fit index, row indices, kernel values), computing powers incrementally."""
        kernels = [self.kernels[fit_id] for fit_id in fit_ids]
        powers = kernels[0].as_powers(kernels)
        for rows, pairwise_values in _transform_in_blocks(
            self.inputs, self.compare, block_size
        ):
            if powers is None:
                yield from (
                    (fit_id, rows, kernel(pairwise_values))
                    for fit_id, kernel in zip(fit_ids, kernels)
                )
                continue
            cache = {1: powers[0](pairwise_values)}
            prev_exponent = 0
            values = None
            for exponent, fit_id in sorted(zip(powers[1], fit_ids)):
                if exponent > prev_exponent:
                    factor = _get_cached_power(cache, exponent - prev_exponent)
                    prev_exponent, values = exponent, (
                        values * factor if prev_exponent else factor
                    )
                yield fit_id, rows, values

    def moments(self, bases: Mapping[int, np.ndarray | None]) -> ProductsByFit:
        # Accumulating the Gram matrix takes half the work of projecting every row onto the basis.
        # Center the values first so the sums of squares are not lost to rounding error.
        centers = {}
        sums = dict.fromkeys(bases, 0.0)
        grams = dict.fromkeys(bases, 0.0)
        for fit_id, _, values in self._values(list(bases), _BLOCK_ROWS):
            if fit_id not in centers:
                centers[fit_id] = values.sum(0) / max(len(values), 1)
            centered = values - centers[fit_id]
            sums[fit_id] += centered.sum(0)
            grams[fit_id] += centered.T @ centered
        results = {}
        for fit_id, basis in bases.items():
            basis = np.eye(len(centers[fit_id])) if basis is None else basis
            center = centers[fit_id] @ basis
            centered_sum = sums[fit_id] @ basis
            total = len(self.inputs) * center + centered_sum
            results[fit_id] = total, (grams[fit_id] @ basis * basis).sum(0) + center * (
                total + centered_sum
            )
        return results

    def _goes_by_pairs(self, states: Mapping[int, np.ndarray]) -> bool:
        """Return whether there is a single quadratic-kernel model over many short sparse rows."""
        (fit_id, state), *others = states.items()
        return (
            not others
            and state.shape[1] == 1
            and self.kernels[fit_id].is_square
            and isinstance(self.compare, Projection)
            and isinstance(self.inputs, SparseRows)
            and len(self.inputs.columns) * _MATRIX_CELLS_PER_VALUE
            > self.inputs.width**2
            and self.inputs.has_few_pairs
        )

    def _by_pairs(
        self, state: np.ndarray, grad_fn: LossGradientFn
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute margins and gradient via a quadratic form, avoiding row-landmark comparisons."""
        landmarks = self.compare.directions
        form_matrix = landmarks * state[:-1, 0] @ landmarks.T
        margins = self.inputs.quadratic_form(form_matrix)[:, None] + state[-1]
        row_grads = grad_fn(slice(None), margins)[:, 0]
        active_rows = np.flatnonzero(row_grads)
        gradient = (
            self.inputs[active_rows].pair_sums(row_grads[active_rows])
            @ landmarks
            * landmarks
        ).sum(0)
        return margins, np.append(gradient, row_grads.sum())[:, None]

    def products(
        self, states: Mapping[int, np.ndarray], grad_fn: LossGradientFn
    ) -> ProductsByFit:
        if self._goes_by_pairs(states):
            return {
                fit_id: self._by_pairs(state, grad_fn)
                for fit_id, state in states.items()
            }
        results = {
            fit_id: (
                np.empty((len(self.inputs), state.shape[1])),
                np.zeros(state.shape),
            )
            for fit_id, state in states.items()
        }
        for fit_id, rows, values in self._values(list(states), _CACHED_ROWS):
            state, (margins, gradient) = states[fit_id], results[fit_id]
            margins[rows] = block_margins = values @ state[:-1] + state[-1]
            gradient[:-1] += values.T @ grad_fn(rows, block_margins)
        for margins, gradient in results.values():
            gradient[-1] = grad_fn(slice(None), margins).sum(0)
        return results


@dataclass(frozen=True, eq=False)
class _ComponentFamily(FitFamily):
    """Linear models of SVD components, which are linear in the features up to row normalization."""

    projection: Projection
    leading: Mapping[int, LeadingComponents]
    inputs: Inputs

    def _scaled(self, sizes: Sequence[int]) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield row indices, components and L2 normalization factors for each component count."""
        ends, size_indices = np.unique(sizes, return_inverse=True)
        truncated = Projection(
            np.ascontiguousarray(self.projection.directions[:, : ends[-1]])
        )
        starts = np.append(0, ends[:-1])
        for rows, values in _transform_in_blocks(self.inputs, truncated, _CACHED_ROWS):
            norms = np.sqrt(np.add.reduceat(values * values, starts, axis=1).cumsum(1))
            scales = np.divide(1, norms, out=np.zeros_like(norms), where=norms > 0)
            yield rows, values, scales[:, size_indices]

    def _sizes(self, fit_ids: Iterable[int]) -> list[int]:
        return [
            min(self.leading[fit_id].size, self.projection.directions.shape[1])
            for fit_id in fit_ids
        ]

    def moments(self, bases: Mapping[int, np.ndarray | None]) -> ProductsByFit:
        sizes = self._sizes(bases)
        sums = 0.0
        sum_squares = 0.0
        results = {}
        for _, values, scales in self._scaled(sizes):
            sums += scales.T @ values
            sum_squares += scales.T**2 @ values**2
        for i, ((fit_id, basis), size) in enumerate(zip(bases.items(), sizes)):
            if basis is None:
                results[fit_id] = sums[i, :size], sum_squares[i, :size]
            else:
                results |= _SingleFitFamily(
                    fit_id, self.leading[fit_id](self.projection(self.inputs))
                ).moments(bases)
        return results

    def products(
        self, states: Mapping[int, np.ndarray], grad_fn: LossGradientFn
    ) -> ProductsByFit:
        sizes = self._sizes(states)
        column_counts = [state.shape[1] for state in states.values()]
        scales = np.empty((len(self.inputs), sum(column_counts)))
        for rows, _, block_scales in self._scaled(sizes):
            scales[rows] = block_scales.repeat(column_counts, axis=1)
        spans = list(
            zip(states, sizes, starmap(slice, pairwise(np.cumsum([0, *column_counts]))))
        )
        directions = self.projection.directions[:, : max(sizes)]
        stacked = np.zeros((max(sizes) + 1, sum(column_counts)))
        for fit_id, size, cols in spans:
            stacked[:size, cols], stacked[-1, cols] = (
                states[fit_id][:-1],
                states[fit_id][-1],
            )
        margins = self.inputs @ (directions @ stacked[:-1]) * scales + stacked[-1]
        row_grads = grad_fn(slice(None), margins)
        gradient = directions.T @ (self.inputs.T @ (row_grads * scales))
        intercept_grad = row_grads.sum(0)
        return {
            fit_id: (
                margins[:, cols],
                np.vstack([gradient[:size, cols], intercept_grad[cols]]),
            )
            for fit_id, size, cols in spans
        }


def _get_family_type(fit: FitSpec) -> type[FitFamily] | None:
    match fit.steps[-2:]:
        case (_, Kernel()):
            return _KernelFamily
        case (Projection(), LeadingComponents()):
            return _ComponentFamily
    return None


def group_into_families(fits: Sequence[FitSpec]) -> dict[FitSpec, list[int]]:
    """Map each family's shared fit, whose last step builds the ``FitFamily``, to member indices."""
    fit_ids_by_key: dict[object, list[int]] = {}
    for fit_id, fit in enumerate(fits):
        key = (
            (fit.left_out, type(fit.steps[-1]), *map(id, fit.steps[:-1]))
            if _get_family_type(fit)
            else fit_id
        )
        fit_ids_by_key.setdefault(key, []).append(fit_id)

    def build_shared_fit(fit_ids: list[int]) -> FitSpec:
        fit = fits[fit_ids[0]]
        if (family_type := _get_family_type(fit)) is None:
            return fit.then(partial(_SingleFitFamily, fit_ids[0]))
        last_steps = {fit_id: fits[fit_id].steps[-1] for fit_id in fit_ids}
        return replace(fit, steps=fit.steps[:-2]).then(
            partial(family_type, fit.steps[-2], last_steps)
        )

    return {build_shared_fit(fit_ids): fit_ids for fit_ids in fit_ids_by_key.values()}
