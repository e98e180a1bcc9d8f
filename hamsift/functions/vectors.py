"""Vector operations on embeddings stored as numeric arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from hamsift.functions.measures import is_finite, safe_divide


def dot(left: Column, right: Column) -> Column:
    products = F.zip_with(left, right, lambda a, b: a.cast("double") * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def length(vector: Column) -> Column:
    return F.sqrt(dot(vector, vector))


def cosine(left: Column, right: Column) -> Column:
    """Return the cosine similarity in double precision, or 0 if either vector is all zeros."""
    return safe_divide(dot(left, right), length(left) * length(right), 0.0)


def is_valid_vector(vector: Column, dim: int) -> Column:
    """Return whether the vector has exactly ``dim`` elements, all finite."""
    all_finite = F.forall(vector, lambda value: is_finite(value))
    return F.coalesce((F.size(vector) == dim) & all_finite, F.lit(False))


def is_nonzero_vector(vector: Column, dim: int) -> Column:
    return is_valid_vector(vector, dim) & F.exists(vector, lambda value: value != 0)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def to_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(float).reshape(len(vectors), dim)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
