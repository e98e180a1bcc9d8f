"""Vector compression by product quantisation (Jégou, Douze and Schmid 2011).

Vectors are split into subvectors, and each is replaced by the index of the nearest centroid in its
subspace's codebook. The codebooks are trained on all rows with Lloyd's algorithm, using the activity
test of Kaukoranta, Fränti and Nevalainen (2000). Each subvector's assignment and distance persist
across iterations. If its centroid is unchanged, no other unchanged centroid can have become the
nearest, so only centroids that moved are compared. Otherwise the whole codebook is scanned.

All arithmetic is on integers, so the codes match an exhaustive search on any cluster. An iteration
is one pass that writes the new row state to shared storage; only per-centroid sums are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hamsift.functions.measures import is_finite
from hamsift.functions.vectors import to_list_array
from hamsift.llm.batches import pieces, prepare_workers
from hamsift.sizing import MAX_LOOKUP_ROWS, broadcast_model
from hamsift.storage import Output, stage, successive_tables

_ROW_BATCH_SIZE = 1024
# Between iterations, row state is packed as binary, which the JVM copies without deserialising.
_STATE_SCHEMA = "components binary, code binary, distances binary, sums array<long>"
_ENCODED_SCHEMA = "code binary, error long"


@dataclass(frozen=True, eq=False)
class Codebooks:
    """Fixed-point centroids, indexed by subspace, code and component, in units of ``1 / scale``."""

    entries: np.ndarray
    scale: int

    def save(self, output: Output) -> None:
        """Save as a new version of the output. Codes cannot be decoded without their codebooks."""
        components = self.entries.ravel().tolist()
        output.write_json(
            {"scale": self.scale, "shape": self.entries.shape, "entries": components}
        )

    @classmethod
    def load(cls, output: Output) -> Codebooks:
        saved = output.read_json()
        return cls(
            np.array(saved["entries"], np.int64).reshape(saved["shape"]), saved["scale"]
        )

    def decoded(self, code: Column) -> Column:
        """Reconstruct a vector from its code, using the midpoint of each quantisation step."""
        midpoints = (self.entries + 0.5) / self.scale
        codebooks = F.from_json(
            F.lit(str(midpoints.tolist())), "array<array<array<double>>>"
        )

        def lookup_centroid(codebook: Column, subspace: Column) -> Column:
            return codebook[
                F.conv(F.hex(F.substring(code, subspace + 1, 1)), 16, 10).cast("int")
            ]

        return F.flatten(F.transform(codebooks, lookup_centroid))


class CompressionResult(NamedTuple):
    codes: DataFrame
    codebooks: Codebooks


def nearest(
    subvectors: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each subvector's nearest centroid index (lowest on ties) and exact squared distance."""
    max_diff = int(np.abs(subvectors).max(initial=0)) + int(np.abs(entries).max())
    # Doubles multiply far faster than integers, and are exact while all sums stay below 2 ** 53.
    dtype = np.float64 if max_diff**2 * entries.shape[1] < 2**53 else np.int64
    cross_weights = -2 * entries.T.astype(dtype)
    squared_norms = (entries**2).sum(1).astype(dtype)
    assignments = np.empty(len(subvectors), np.intp)
    for offset in range(0, len(subvectors), _ROW_BATCH_SIZE):
        batch = slice(offset, offset + _ROW_BATCH_SIZE)
        assignments[batch] = (
            subvectors[batch].astype(dtype) @ cross_weights + squared_norms
        ).argmin(1)
    return assignments, ((subvectors - entries[assignments]) ** 2).sum(1)


def update_assignments(
    subvectors: np.ndarray,
    entries: np.ndarray,
    moved: np.ndarray,
    numbers: np.ndarray,
    distances: np.ndarray,
) -> None:
    """Update assignments (``numbers``) and ``distances`` in place, given the ``moved`` mask."""
    stale = np.flatnonzero(moved[numbers])
    stable = np.flatnonzero(~moved[numbers])
    numbers[stale], distances[stale] = nearest(subvectors[stale], entries)
    if moved.any():
        moved_idx, new_dist = nearest(subvectors[stable], entries[moved])
        candidates = np.flatnonzero(moved)[moved_idx]
        old_dist = distances[stable]
        is_better = (new_dist < old_dist) | (
            (new_dist == old_dist) & (candidates < numbers[stable])
        )
        numbers[stable[is_better]], distances[stable[is_better]] = (
            candidates[is_better],
            new_dist[is_better],
        )


def _pack_matrix(matrix: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(matrix.tobytes())]
    rows = pa.Array.from_buffers(pa.binary(matrix[0].nbytes), len(matrix), buffers)
    return rows.cast(pa.binary())


def _unpack_matrix(rows: pa.Array, kind: np.dtype | type) -> np.ndarray:
    return np.frombuffer(bytearray().join(rows.to_pylist()), kind).reshape(
        len(rows), -1
    )


@dataclass(frozen=True, eq=False)
class _IterationState:
    """The centroids (``entries``), their ``moved`` mask, and the component dtype (``stored``)."""

    entries: np.ndarray
    moved: np.ndarray
    scale: int
    stored: np.dtype

    def assigned(
        self, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return components, assignments and distances per subvector, from vectors or row state."""
        shape = len(batch), len(self.entries)
        if "embedding" in batch.schema.names:
            components = _to_fixed_point(
                batch["embedding"].flatten().to_numpy(), self.scale
            )
            assignments = np.zeros(shape, np.uint8)
            distances = np.zeros(shape, np.int64)
        else:
            components = _unpack_matrix(batch["components"], self.stored).astype(
                np.int64
            )
            assignments = _unpack_matrix(batch["code"], np.uint8)
            distances = _unpack_matrix(batch["distances"], np.int64)
        components = components.reshape(*shape, -1)
        for i, (centroids, moved) in enumerate(zip(self.entries, self.moved)):
            update_assignments(
                components[:, i], centroids, moved, assignments[:, i], distances[:, i]
            )
        return components, assignments, distances

    def next_state(self, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        """Yield the updated row state, then one row of per-centroid component sums and counts."""
        num_subspaces, num_centroids, sub_dim = self.entries.shape
        sums = np.zeros((num_subspaces * num_centroids, sub_dim + 1), np.int64)
        for batch in pieces(batches):
            components, assignments, distances = self.assigned(batch)
            centroid_ids = (
                assignments + np.arange(num_subspaces) * num_centroids
            ).ravel()
            order = np.argsort(centroid_ids)
            used_ids, offsets, counts = np.unique(
                centroid_ids[order], return_index=True, return_counts=True
            )
            sums[used_ids, :-1] += np.add.reduceat(
                components.reshape(-1, sub_dim)[order], offsets
            )
            sums[used_ids, -1] += counts
            state = components.astype(self.stored), assignments, distances
            yield [batch["row"], *map(_pack_matrix, state), pa.nulls(len(batch))]
        if sums.any():
            yield [*[pa.nulls(1)] * 4, to_list_array(sums.reshape(1, -1))]

    def codes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in pieces(batches):
            _, assignments, distances = self.assigned(batch)
            yield [batch["row"], _pack_matrix(assignments), distances.sum(1)]

    def following(self, state_df: DataFrame) -> _IterationState:
        """Return the next state, moving each non-empty cluster's centroid to its floored mean."""
        sums_table = (
            state_df.select(F.posexplode("sums")).groupBy("pos").sum("col").toArrow()
        )
        sums = (
            sums_table.sort_by("pos")[1].to_numpy().reshape(*self.entries.shape[:2], -1)
        )
        totals, counts = sums[..., :-1], sums[..., -1:]
        centroids = np.where(counts > 0, totals // np.maximum(counts, 1), self.entries)
        return _IterationState(
            centroids, (centroids != self.entries).any(2), self.scale, self.stored
        )


def _to_fixed_point(components: np.ndarray, scale: int) -> np.ndarray:
    return np.floor(components.astype(np.float64) * scale).astype(np.int64)


def _run_iteration(rows: DataFrame, state: _IterationState, is_last: bool) -> DataFrame:
    state_bc = broadcast_model(rows.sparkSession, state)
    added_fields = StructType.fromDDL(_ENCODED_SCHEMA if is_last else _STATE_SCHEMA)
    schema = StructType([*rows.select("row").schema.toNullable(), *added_fields])
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in (state_bc.value.codes if is_last else state_bc.value.next_state)(
            batches
        ):
            yield from pa.table(columns, schema=arrow_schema).to_batches()

    return rows.mapInArrow(process_partition, schema)


def _filter_finite_rows(vectors: DataFrame, carried: Sequence[str]) -> DataFrame:
    df = vectors.select(F.struct("vec_id", *carried).alias("row"), "embedding")
    return df.where(F.forall("embedding", lambda component: is_finite(component)))


def _select_result(rows: DataFrame) -> DataFrame:
    return rows.select("row.*", "code", "error")


def _with_null_codes(rows: DataFrame) -> DataFrame:
    return _select_result(
        rows.selectExpr("row", "binary(NULL) AS code", "bigint(NULL) AS error")
    )


def _max_abs_component() -> Column:
    return F.greatest(-F.array_min("embedding"), F.array_max("embedding")).cast(
        "double"
    )


def _max_safe_magnitude(length: int) -> float:
    """Return the integer component magnitude below which squared distances fit in 64 bits."""
    return (2**63 / length) ** 0.5 / 2


def _build_initial_state(
    vectors: DataFrame, num_subspaces: int, entries: int, scale: int
) -> _IterationState | None:
    """Seed the centroids from the lowest-id vectors of the most common valid length, if any."""
    stats = (
        vectors.groupBy(F.size("embedding").alias("length"))
        .agg(F.count("*").alias("n_rows"), F.max(_max_abs_component()).alias("extreme"))
        .where(f"length > 0 AND length % {num_subspaces} = 0")
        .orderBy(F.desc("n_rows"), "length")
        .first()
    )
    if stats is None:
        return None
    max_magnitude = stats.extreme * scale + 1
    if max_magnitude >= _max_safe_magnitude(stats.length):
        raise ValueError(
            f"at a scale of {scale}, distances do not fit in 64 bits; lower it"
        )
    if stats.length * entries > MAX_LOOKUP_ROWS:
        raise ValueError("the codebooks are too large to broadcast; use fewer entries")
    valid_df = vectors.where(F.size("embedding") == stats.length)
    seeds = (
        valid_df.orderBy(F.asc_nulls_last("row.vec_id"), "embedding")
        .limit(entries)
        .collect()
    )
    seed_vectors = _to_fixed_point(np.array([seed.embedding for seed in seeds]), scale)
    centroids = (
        seed_vectors.reshape(len(seeds), num_subspaces, -1).swapaxes(0, 1).copy()
    )
    storage_dtype = np.min_scalar_type(-int(max_magnitude) - 1)
    return _IterationState(
        centroids, np.ones(centroids.shape[:2], bool), scale, storage_dtype
    )


def compress_vectors(
    vectors: DataFrame,
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
    scale: int = 1024,
    carried: Sequence[str] = (),
) -> CompressionResult:
    """Return trained codebooks and each row's ``vec_id``, ``carried``, ``code`` and ``error``.

    Each component of ``embedding`` is multiplied by ``scale`` and rounded down, and each vector is
    split into ``parts`` subvectors. Codebooks are seeded from the ``entries`` vectors with the
    lowest ids, or from all vectors if there are fewer. The code has one byte per subvector, and the
    error is the sum of their squared distances. Ties go to the lower centroid index.

    Rows whose vector is null or has a null, NaN or infinite component are dropped. The expected
    length is the most common one divisible by ``parts``, the shorter on a tie; empty vectors and
    those of any other length get a null code and error. Rows are not deduplicated, and null ids
    sort last. Other columns are ignored, and empty input gives empty output.
    Raises ``ValueError`` if components are large enough for the error to overflow 64 bits.
    """
    if parts < 1 or not 1 <= entries <= 256 or rounds < 0 or scale < 1:
        raise ValueError(
            "need at least 1 part, 1 to 256 entries, 0 or more rounds and a scale"
        )
    prepare_workers(vectors.sparkSession)
    finite_df = _filter_finite_rows(vectors, carried)
    state = _build_initial_state(finite_df, parts, entries, scale)
    if state is None:
        return CompressionResult(
            _with_null_codes(finite_df),
            Codebooks(np.zeros((parts, 0, 0), np.int64), scale),
        )

    is_encodable = F.size("embedding") == parts * state.entries.shape[2]
    train_df = finite_df.where(is_encodable)
    with successive_tables(vectors.sparkSession) as checkpoint:
        for _ in range(rounds):
            state_df = checkpoint(_run_iteration(train_df, state, is_last=False))
            train_df, state = state_df.where("code IS NOT NULL").drop(
                "sums"
            ), state.following(state_df)
            if not state.moved.any():
                break
        encoded_df = stage(_run_iteration(train_df, state, is_last=True))
    codes_df = _select_result(encoded_df).unionByName(
        _with_null_codes(finite_df.where(~is_encodable))
    )
    return CompressionResult(codes_df, Codebooks(state.entries, scale))


def encode_vectors(
    vectors: DataFrame, codebooks: Codebooks, carried: Sequence[str] = ()
) -> DataFrame:
    """Encode new vectors without retraining the codebooks, so existing codes stay valid.

    Nothing is shuffled or persisted. Columns, ties, duplicates and invalid vectors are handled as
    in ``compress_vectors``. A vector whose length does not match the codebooks, or whose error
    could overflow 64 bits, gets a null code and error.
    """
    finite_df, (num_subspaces, num_centroids, sub_dim) = (
        _filter_finite_rows(vectors, carried),
        codebooks.entries.shape,
    )
    if not num_centroids:
        return _with_null_codes(finite_df)
    prepare_workers(vectors.sparkSession)
    in_range = _max_abs_component() * codebooks.scale + 1 < _max_safe_magnitude(
        num_subspaces * sub_dim
    )
    is_encodable = (F.size("embedding") == num_subspaces * sub_dim) & in_range
    all_moved = np.ones((num_subspaces, num_centroids), bool)
    full_scan_state = _IterationState(
        codebooks.entries, all_moved, codebooks.scale, codebooks.entries.dtype
    )
    encoded_df = _run_iteration(
        finite_df.where(is_encodable), full_scan_state, is_last=True
    )
    return _select_result(encoded_df).unionByName(
        _with_null_codes(finite_df.where(~is_encodable))
    )
