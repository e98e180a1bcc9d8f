"""Tests comparing a fit family's shared matrix products with fully materialized per-fit inputs."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest

from hamsift.models.families import group_into_families
from hamsift.models.kernels import GaussianKernel, PolynomialKernel, SquaredDistances
from hamsift.models.parts import LeadingComponents, Projection, Steps
from hamsift.models.passes import FitSpec
from tests.test_learners import X, sparse

LANDMARKS = np.random.default_rng(1).random((9, 200))


def make_fits(shared_step, final_steps) -> list[FitSpec]:
    return [
        FitSpec(-1, *X.shape, (shared_step, final_step)) for final_step in final_steps
    ]


def assert_same_products(fits: list[FitSpec], inputs) -> None:
    ((family_fit, members),), rng = group_into_families(
        fits
    ).items(), np.random.default_rng(2)
    family = Steps(family_fit.steps)(inputs)
    features_by_fit = [Steps(fit.steps)(inputs) for fit in fits]
    states = {
        i: rng.normal(size=(features_by_fit[i].shape[1] + 1, 1 + i)) for i in members
    }
    bases = {
        i: rng.normal(size=(features_by_fit[i].shape[1], 3)) if i else None
        for i in members
    }
    row_weights = rng.normal(size=(len(inputs), 1))
    products = family.products(
        states, lambda rows, margins: np.tanh(margins) * row_weights[rows]
    )
    moments = family.moments(bases)
    for i, features in enumerate(features_by_fit):
        design_matrix = np.column_stack([features, np.ones(len(features))])
        margins, projected = design_matrix @ states[i], (
            features @ bases[i] if i else features
        )
        gradient = design_matrix.T @ (np.tanh(margins) * row_weights)
        expected_values = margins, gradient, projected.sum(0), (projected**2).sum(0)
        for actual, expected in zip(
            (*products[i], *moments[i]), expected_values, strict=True
        ):
            np.testing.assert_allclose(
                actual, expected, rtol=1e-9, atol=1e-9, strict=True
            )


def peak_bytes(fits: list[FitSpec], inputs, num_features: int) -> int:
    (family_fit,) = group_into_families(fits)
    tracemalloc.start()
    try:
        Steps(family_fit.steps)(inputs).products(
            {0: np.ones((num_features + 1, 1))}, lambda _, margins: margins
        )
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.fixture(params=["sparse", "dense", "empty"])
def inputs(request):
    dense = np.tile(X, (0 if request.param == "empty" else 2, 1))
    return dense if request.param == "dense" else sparse(dense)


def test_polynomial_kernels_share_dot_products_across_degrees(inputs):
    assert_same_products(
        make_fits(Projection(LANDMARKS), map(PolynomialKernel, (5, 2, 3, 3))), inputs
    )


def test_kernel_values_are_not_materialized_for_full_batch():
    batch = sparse(np.tile(X, (40, 1)))
    fits = make_fits(Projection(LANDMARKS), [PolynomialKernel(3)])
    assert peak_bytes(fits, batch, 200) < len(batch) * 200 * 8 / 4


@pytest.mark.parametrize(
    "gammas", [(0.97, 0.01, 0.3, 0.32, 1), (0.3,), (0.5, 2**-0.5), (0, 0.5)]
)
def test_gaussian_kernels_share_distances_across_gammas(inputs, gammas):
    assert_same_products(
        make_fits(SquaredDistances(LANDMARKS), map(GaussianKernel, gammas)), inputs
    )


def test_gaussian_kernels_on_gamma_grid_are_powers_of_one_base_kernel():
    base, exponents = GaussianKernel.as_powers(
        [GaussianKernel(0.06), GaussianKernel(0.58), GaussianKernel(1.0)]
    )
    assert base.gamma == 0.02 and exponents == [3, 29, 50]


def test_projection_is_shared_across_component_counts(inputs):
    component_steps = map(LeadingComponents, (30, 1, 150, 30))
    assert_same_products(
        make_fits(Projection(LANDMARKS - 0.5), component_steps), inputs
    )


def test_components_are_not_materialized_for_full_batch():
    fits = make_fits(Projection(LANDMARKS), [LeadingComponents(200)])
    batch = sparse(np.tile(X, (40, 1)))
    assert peak_bytes(fits, batch, 200) < len(batch) * 200 * 8 / 4


@pytest.mark.parametrize("density", [0, 0.02, 0.9])
def test_sparse_gram_matrix_matches_dense(density):
    rng = np.random.default_rng(3)
    dense = rng.random((2000, 150)) * (rng.random((2000, 150)) < density)
    assert np.allclose(sparse(dense).gram(), dense.T @ dense)


def test_single_linear_model_does_not_materialize_transpose():
    (family_fit,), rows, state = (
        group_into_families([FitSpec(-1, *X.shape)]),
        sparse(X),
        np.arange(10.0)[:, None],
    )
    margins, gradient = Steps(family_fit.steps)(rows).products(
        {0: state}, lambda _, x: x
    )[0]
    assert np.allclose(margins, X @ state[:-1] + 9) and "T" not in vars(rows)
    assert np.allclose(gradient, np.vstack([X.T @ margins, margins.sum(0)]))


def test_quadratic_kernel_skips_landmark_projection_for_very_sparse_rows(monkeypatch):
    rng = np.random.default_rng(2)
    dense = rng.random((500, 80)) * (rng.random((500, 80)) < 0.04)
    landmarks = rng.random((80, 12))
    state = rng.normal(size=(13, 1))
    design_matrix = np.column_stack([(dense @ landmarks) ** 2, np.ones(500)])
    (family_fit,) = group_into_families(
        [FitSpec(-1, 500, 12, (Projection(landmarks), PolynomialKernel(2)))]
    )
    monkeypatch.delattr(Projection, "__call__")
    family = family_fit.steps[-1](sparse(dense))
    margins, gradient = family.products({0: state}, lambda _, x: np.sin(x).clip(0))[0]
    assert np.allclose(margins, design_matrix @ state)
    assert np.allclose(
        gradient, design_matrix.T @ np.sin(design_matrix @ state).clip(0)
    )
