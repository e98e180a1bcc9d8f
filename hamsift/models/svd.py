"""Truncated SVD of the uncentred feature matrix.

Subspace iteration (Halko, Martinsson and Tropp 2011) refines all singular vectors in each pass, so
it needs only a few passes, whereas a Lanczos method needs one per matrix-vector product.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from hamsift.models.passes import FitSpec, PassRunner, Sums, TrainingMatrix, BatchView
from hamsift.storage import cached

_OVERSAMPLES = 100
_MAX_PASSES = 50
_CONVERGENCE_TOLERANCE = 1e-3


class Components(NamedTuple):
    """Singular values in descending order, and one column of ``loadings`` for each."""

    singular_values: np.ndarray
    loadings: np.ndarray


def _multiply_gram(view: BatchView, directions: np.ndarray | None) -> Sums:
    inputs = view.inputs
    return (inputs.gram() if directions is None else inputs.T @ (inputs @ directions),)


def compute_truncated_svd(
    matrix: TrainingMatrix, fit: FitSpec, k: int, seed: int
) -> Components:
    """Return the top ``k`` components, capped at the rank; each one's largest loading is positive."""
    k = min(k, fit.rows)
    if not k:
        return Components(np.empty(0), np.empty((fit.width, 0)))
    subspace_dim = k + max(k // 2, _OVERSAMPLES)
    # If the subspace would cover much of the feature space, compute the exact result in one pass.
    subspace = None
    if 2 * subspace_dim < fit.width:
        subspace = np.random.default_rng(seed).standard_normal(
            (fit.width, subspace_dim)
        )
    sigma = np.zeros(k)
    with cached(matrix.batches), PassRunner(matrix, [fit]) as runner:
        for _ in range(_MAX_PASSES):
            basis = None if subspace is None else np.linalg.qr(subspace).Q
            (subspace,) = runner.sum(
                _multiply_gram, {0: basis}, values=fit.width * subspace_dim
            )[0]
            gram = subspace if basis is None else basis.T @ subspace
            eigenvalues = np.linalg.eigvalsh(gram)
            prev_sigma, sigma = sigma, np.sqrt(np.maximum(eigenvalues[::-1][:k], 0))
            if basis is None or np.allclose(
                prev_sigma, sigma, _CONVERGENCE_TOLERANCE, 1e-6 * sigma[0]
            ):
                break
    rank = int(np.sum(sigma > 1e-6 * sigma[0]))
    rotation = np.linalg.eigh(gram).eigenvectors
    loadings = (
        rotation[:, ::-1][:, :rank]
        if basis is None
        else basis @ rotation[:, ::-1][:, :rank]
    )
    signs = np.sign(loadings[np.abs(loadings).argmax(0), np.arange(rank)])
    return Components(sigma[:rank], np.ascontiguousarray(loadings * signs))
