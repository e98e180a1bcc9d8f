"""A compressed sparse row (CSR) matrix, laid out like the Arrow list columns Spark tasks receive."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_GATHERED_VALUES = 1 << 15
_PAIRED_VALUES = 1 << 11
# Scatter-adding one product costs about as much as adding this many in a dense row.
_VALUES_PER_PAIR = 8


def _lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)])


def gather(array: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Apply ``array.take`` to indices known to be valid; bounds checking doubles the runtime."""
    return array.take(indices, mode="wrap")


def fast_divmod(dividends: np.ndarray, divisor: int) -> tuple[np.ndarray, np.ndarray]:
    """Compute integer ``np.divmod``, avoiding NumPy's modulo, which is far slower than division."""
    quotients = dividends // divisor
    return quotients, dividends - quotients * divisor


@dataclass(frozen=True, eq=False)
class SparseRows:
    """A CSR matrix; row ``i`` spans ``starts[i]:starts[i + 1]`` of ``columns`` and ``values``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def from_arrow(
        cls, columns: pa.ListArray, values: pa.ListArray, width: int
    ) -> SparseRows:
        lengths = columns.value_lengths().to_numpy()
        flat_columns = columns.flatten().to_numpy().astype(np.intp)
        return cls(
            _lengths_to_offsets(lengths),
            flat_columns,
            values.flatten().to_numpy(),
            width,
        )

    @classmethod
    def from_features(cls, features: pa.ListArray, vocabulary: pa.Array) -> SparseRows:
        """Build a count matrix over ``vocabulary`` from lists of ``name`` and ``occurrences``."""
        names, counts = features.flatten().flatten()
        columns = (
            pc.index_in(names, vocabulary).fill_null(-1).to_numpy().astype(np.intp)
        )
        starts = _lengths_to_offsets(features.value_lengths().to_numpy())
        return cls._without_unknown(
            starts, columns, counts.to_numpy().astype(float), len(vocabulary)
        )

    @classmethod
    def _without_unknown(
        cls, starts: np.ndarray, columns: np.ndarray, values: np.ndarray, width: int
    ) -> SparseRows:
        valid_idx = np.flatnonzero(columns >= 0)
        return cls(
            valid_idx.searchsorted(starts), columns[valid_idx], values[valid_idx], width
        )

    @classmethod
    def of(cls, inputs: Inputs) -> SparseRows:
        """Convert a dense matrix, storing zeros explicitly; return sparse input unchanged."""
        if isinstance(inputs, SparseRows):
            return inputs
        n_rows, width = inputs.shape
        columns = np.tile(np.arange(width), n_rows)
        return cls(np.arange(n_rows + 1) * width, columns, inputs.ravel(), width)

    @classmethod
    def stacked(cls, blocks: Sequence[SparseRows]) -> SparseRows:
        parts = zip(*((block.lengths, block.columns, block.values) for block in blocks))
        lengths, columns, values = map(np.concatenate, parts)
        return cls(
            _lengths_to_offsets(lengths),
            columns.astype(np.intp),
            values,
            blocks[0].width,
        )

    def __len__(self) -> int:
        return len(self.starts) - 1

    @property
    def shape(self) -> tuple[int, int]:
        return len(self), self.width

    @cached_property
    def lengths(self) -> np.ndarray:
        return self.starts[1:] - self.starts[:-1]

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of each stored entry."""
        return np.repeat(np.arange(len(self)), self.lengths)

    @cached_property
    def T(self) -> SparseRows:
        order = np.argsort(
            self.columns.astype(np.min_scalar_type(self.width)), kind="stable"
        )
        starts = _lengths_to_offsets(np.bincount(self.columns, minlength=self.width))
        return SparseRows(starts, self.rows[order], self.values[order], len(self))

    @cached_property
    def as_bits(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bitmap encoding: per-row column bitsets, per-word value offsets, and the values."""
        words = np.zeros((len(self), self.width // 64 + 1), np.uint64)
        bit_idx = self.rows * (64 * words.shape[1]) + self.columns
        np.add.at(words.ravel(), bit_idx >> 6, 1 << (bit_idx & 63).astype(np.uint64))
        starts = _lengths_to_offsets(np.bitwise_count(words).astype(np.intp))
        return words, starts, gather(self.values, bit_idx.argsort(kind="stable"))

    def __getitem__(self, rows: np.ndarray) -> SparseRows:
        """Select rows by index."""
        lengths = self.lengths[rows]
        starts = _lengths_to_offsets(lengths)
        entries = np.repeat(self.starts[rows] - starts[:-1], lengths)
        entries += np.arange(starts[-1])
        columns = gather(self.columns, entries)
        values = gather(self.values, entries)
        return SparseRows(starts, columns, values, self.width)

    def __pow__(self, exponent: int) -> SparseRows:
        return self.with_values(self.values**exponent)

    def __matmul__(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply by a dense array, batching rows by length; each row's result is independent."""
        if matrix.ndim == 1:
            return self.row_sums(self.values * matrix[self.columns])
        matrix = np.ascontiguousarray(matrix)
        product = np.zeros((len(self), 1, matrix.shape[1]))
        for rows, columns, values in self._equally_long(
            _GATHERED_VALUES // (matrix.shape[1] or 1)
        ):
            product[rows] = values[:, None] @ matrix.take(columns, axis=0)
        return product[:, 0]

    @property
    def has_few_pairs(self) -> bool:
        """Whether per-row sparse outer products are cheaper than multiplying by dense rows."""
        return (
            self.lengths @ self.lengths * _VALUES_PER_PAIR
            <= len(self.columns) * self.width
        )

    def gram(self) -> np.ndarray:
        """Return the Gram matrix ``X.T @ X``, using sparse outer products when cheaper."""
        return (
            self.pair_sums(np.ones(len(self)))
            if self.has_few_pairs
            else self.T @ self.dense()
        )

    def pair_sums(self, row_weights: np.ndarray) -> np.ndarray:
        """Return the weighted Gram matrix ``X.T @ diag(row_weights) @ X``."""
        total = np.zeros(self.width**2)
        for rows, flat_idx, values in self._pairs():
            weighted = values * row_weights[rows, None]
            np.add.at(
                total,
                flat_idx.ravel(),
                (weighted[:, :, None] * values[:, None]).ravel(),
            )
        return total.reshape(self.width, self.width)

    def quadratic_form(self, matrix: np.ndarray) -> np.ndarray:
        """Compute ``row @ matrix @ row`` for every row."""
        result = np.zeros(len(self))
        for rows, flat_idx, values in self._pairs():
            result[rows] = np.vecdot(
                np.einsum("rij,rj->ri", matrix.take(flat_idx), values), values
            )
        return result

    def _pairs(self) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield row indices, flat column-pair indices and values per batch of equal-length rows."""
        for rows, columns, values in self._equally_long(_PAIRED_VALUES):
            yield rows, columns[:, :, None] * np.intp(self.width) + columns[
                :, None
            ], values

    def _equally_long(self, max_entries: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield row indices and 2-D column and value arrays per batch of equal-length rows."""
        order = np.argsort(self.lengths)
        sorted_rows = self[order]
        groups = np.unique(sorted_rows.lengths, return_index=True, return_counts=True)
        for length, offset, count in np.transpose(groups).tolist():
            batch_size = max(max_entries // (length or 1), 1)
            for start, end in pairwise(
                [*range(offset, offset + count, batch_size), offset + count]
            ):
                entries = slice(sorted_rows.starts[start], sorted_rows.starts[end])
                columns = sorted_rows.columns[entries].reshape(end - start, length)
                yield order[start:end], columns, sorted_rows.values[entries].reshape(
                    columns.shape
                )

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, entry_values, len(self)).astype(float, copy=False)

    def weighted_sum(self, row_weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the rows."""
        weighted = self.values * row_weights.take(self.rows)
        return np.bincount(self.columns, weighted, self.width).astype(float, copy=False)

    def with_values(self, values: np.ndarray) -> SparseRows:
        return SparseRows(self.starts, self.columns, values, self.width)

    def only_columns(self, columns: np.ndarray) -> SparseRows:
        index_map = np.full(self.width, -1)
        index_map[columns] = np.arange(len(columns))
        return self._without_unknown(
            self.starts, index_map[self.columns], self.values, len(columns)
        )

    def narrowed(self, with_transpose: bool = False) -> SparseRows:
        """Downcast column indices for compact transfer or storage, optionally precomputing ``T``.

        The precomputed transpose has each column's entries sorted by value.
        """
        columns = self.columns.astype(np.min_scalar_type(self.width))
        compact = SparseRows(self.starts, columns, self.values, self.width)
        if with_transpose:
            order = np.lexsort((self.values, columns))
            starts = _lengths_to_offsets(
                np.bincount(self.columns, minlength=self.width)
            )
            transposed = SparseRows(
                starts, self.rows[order], self.values[order], len(self)
            )
            vars(compact)["T"] = transposed.narrowed()
        return compact

    def dense(self) -> np.ndarray:
        matrix = np.zeros(self.shape, self.values.dtype)
        matrix[self.rows, self.columns] = self.values
        return matrix


Inputs = SparseRows | np.ndarray
