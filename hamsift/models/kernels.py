"""Support vector machines with Gaussian and polynomial kernels.

An exact SVM needs the kernel value of every pair of rows. Here the decision function is spanned by
a fixed number of ``landmarks`` instead (the Nystroem method, Williams and Seeger 2001), which makes
it a linear model over row-to-landmark kernel values. Every training row contributes to the loss.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial

import numpy as np
import pyarrow as pa

from hamsift.functions.vectors import normalize_rows
from hamsift.models.linear import HINGE, LinearProblem, fit_linear
from hamsift.models.parts import Kernel, Model, Serializable, Projection, Step, Steps
from hamsift.models.passes import (
    PassRunner,
    Hyperparams,
    Sums,
    TrainingMatrix,
    TrialGroup,
    BatchView,
    add_up,
    uniform,
)
from hamsift.models.sparse import Inputs, SparseRows
from hamsift.settings import DEFAULTS, Settings

# A single short text has too few words to be a good landmark, so each is the mean of several.
_ROWS_PER_LANDMARK = 16
_TOLERANCE = 0.01
# Cap the exponent, since it multiplies the rounding error of the base.
_MAX_EXPONENT = 128
# A quadratic kernel is cheap per row, but needs two landmark matrix products per batch.
_SQUARE_BATCH_BYTES = 12 << 20


@dataclass(frozen=True, eq=False)
class SquaredDistances(Serializable):
    """Computes each row's squared distances to the columns of ``landmarks``."""

    landmarks: np.ndarray

    @cached_property
    def _squared_lengths(self) -> np.ndarray:
        return (self.landmarks**2).sum(0)

    def __call__(self, inputs: Inputs) -> np.ndarray:
        distances = inputs @ self.landmarks
        distances *= -2
        distances += (inputs**2 @ np.ones(inputs.shape[1]))[:, None]
        distances += self._squared_lengths
        return distances


@dataclass(frozen=True, eq=False)
class GaussianKernel(Kernel):
    gamma: float

    def __call__(self, squared_distances: np.ndarray) -> np.ndarray:
        exponents = squared_distances * -self.gamma
        return np.exp(exponents, out=exponents)

    @staticmethod
    def as_powers(kernels: Sequence[GaussianKernel]) -> tuple[Step, list[int]] | None:
        """Express the kernels as small powers of one base, if possible, to compute ``exp`` once."""
        gammas = [Fraction(str(kernel.gamma)) for kernel in kernels]
        numerators, denominators = zip(*(gamma.as_integer_ratio() for gamma in gammas))
        base_gamma = Fraction(math.gcd(*numerators), math.lcm(*denominators))
        if min(gammas) <= 0 or max(gammas) > _MAX_EXPONENT * base_gamma:
            return None
        return GaussianKernel(float(base_gamma)), [
            int(gamma / base_gamma) for gamma in gammas
        ]


@dataclass(frozen=True, eq=False)
class PolynomialKernel(Kernel):
    """Raises dot products to ``degree`` >= 2; repeated multiplication is much faster than pow."""

    degree: int

    @property
    def is_square(self) -> bool:
        return self.degree == 2

    def __call__(self, dot_products: np.ndarray) -> np.ndarray:
        result = dot_products * dot_products
        for _ in range(self.degree - 2):
            result *= dot_products
        return result

    @staticmethod
    def as_powers(kernels: Sequence[PolynomialKernel]) -> tuple[Step, list[int]]:
        return Steps(()), [max(kernel.degree, 2) for kernel in kernels]


def _compute_landmark_sums(
    count: int, groups: np.ndarray, view: BatchView, _: None
) -> Sums:
    """Bucket each class into ``groups``; sum the first ``count``, plus all values and squares."""
    entries = SparseRows.of(view.inputs)
    labels = view["is_spam"]
    landmark_ids = 2 * (uniform(view["draw"]) * groups[labels]).astype(int) + labels
    sampled_idx = np.flatnonzero(landmark_ids < count)
    sampled = entries[sampled_idx]
    cells = landmark_ids[sampled_idx][sampled.rows] * sampled.width + sampled.columns
    sums = np.bincount(cells, sampled.values, count * sampled.width)
    return (
        sums.reshape(count, -1),
        entries.values.sum(),
        entries.values @ entries.values,
    )


def _compute_whitening_bases(
    numbers: pa.RecordBatch, kernels: Sequence[tuple[Step, np.ndarray]]
) -> Iterator[tuple[int, Sums]]:
    """For each kernel index, yield the basis in which its penalty is a plain L2 penalty."""
    for idx in numbers["id"].to_pylist():
        kernel, landmark_pairwise = kernels[idx]
        eigenvalues, eigenvectors = np.linalg.eigh(kernel(landmark_pairwise))
        above_cutoff = eigenvalues > 1e-10 * max(eigenvalues[-1], 1e-10)
        yield idx, (eigenvectors[:, above_cutoff] / np.sqrt(eigenvalues[above_cutoff]),)


def _fit_kernel_models(
    matrix: TrainingMatrix,
    trials: Sequence[TrialGroup],
    count: int,
    make_pairwise: Callable[[np.ndarray, float], Step],
    make_kernel: Callable[[Hyperparams], Step],
) -> list[Model]:
    """Fit SVMs whose kernel is applied after the ``make_pairwise(landmarks, variance)`` step."""
    fits = list(dict.fromkeys(fit for fit, _ in trials))
    groups = np.maximum(np.divide(matrix.class_rows, _ROWS_PER_LANDMARK), count // 2)
    result_size = count * sum(fit.width for fit in fits)
    with PassRunner(matrix, fits) as passes:
        totals = passes.sum(
            partial(_compute_landmark_sums, count, groups), values=result_size
        )

    pairwise = {}
    for idx, fit in enumerate(fits):
        landmark_sums, total, sum_sq = totals[idx]
        num_values = max(fit.rows, 1) * fit.width
        landmarks = normalize_rows(landmark_sums) * np.sqrt(sum_sq / max(fit.rows, 1))
        step = make_pairwise(
            landmarks.T.copy(), sum_sq / num_values - (total / num_values) ** 2
        )
        pairwise[fit] = fit.then(step, count), step(landmarks)

    kernels = [
        (make_kernel(param_sets[0]), pairwise[fit][1]) for fit, param_sets in trials
    ]
    kernel_ids_df = matrix.rows.sparkSession.range(len(trials))
    bases = add_up(kernel_ids_df, 1, _compute_whitening_bases, kernels)
    problems = []
    for idx, (fit, param_sets) in enumerate(trials):
        alphas = [1 / (params["cost"] * max(fit.rows, 1)) for params in param_sets]
        problems.append(
            LinearProblem(pairwise[fit][0].then(kernels[idx][0]), alphas, *bases[idx])
        )
    batch_bytes = (
        _SQUARE_BATCH_BYTES if all(kernel.is_square for kernel, _ in kernels) else 0
    )
    solutions = fit_linear(matrix, problems, HINGE, _TOLERANCE, batch_bytes=batch_bytes)
    return [solution.model for solution in solutions]


def learn_gaussian_svm(
    matrix: TrainingMatrix, trials: Sequence[TrialGroup], options: Settings = DEFAULTS
) -> list[Model]:
    """Fit Gaussian (RBF) SVMs; the trials in a group share ``gamma`` and vary ``cost``."""
    return _fit_kernel_models(
        matrix,
        trials,
        options.landmarks,
        lambda landmarks, _: SquaredDistances(landmarks),
        lambda params: GaussianKernel(params["gamma"]),
    )


def learn_polynomial_svm(
    matrix: TrainingMatrix, trials: Sequence[TrialGroup], options: Settings = DEFAULTS
) -> list[Model]:
    """Fit polynomial SVMs; the trials in a group share ``degree`` and vary ``cost``.

    Dot products are divided by the number of features times the variance of all feature values.
    """
    return _fit_kernel_models(
        matrix,
        trials,
        options.landmarks,
        lambda landmarks, variance: Projection(
            landmarks / (len(landmarks) * variance or 1)
        ),
        lambda params: PolynomialKernel(params["degree"]),
    )
