"""Aggregation passes over the training data, shared by many fits.

Tuning fits every trial on every fold and on the full dataset. Fitting them separately would scan
the data thousands of times. Instead, each pass is one Spark job in which every task computes the
partial sums of all fits for its partition and emits only those model-sized sums.
"""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hamsift.models.parts import Step, Steps
from hamsift.models.sparse import Inputs, SparseRows
from hamsift.operators.features import NO_FOLD
from hamsift.session import settle_worker, ship_package
from hamsift.sizing import broadcast_model
from hamsift.storage import materialize

Sums = Sequence[np.ndarray]
Hyperparams = Mapping[str, float | str]
Batches = Iterator[pa.RecordBatch]

_LEAST_PARTITION_ROWS = 1_000
_MOST_PARTITION_ROWS = 250_000
# Maximum number of partial sums merged at once; above this, use tree aggregation.
FAN_IN = 64
_MAX_COLLECTED_VALUES = 1 << 24
_CHUNK_VALUES = 1 << 16
# Sums are serialized as raw buffers, which the JVM copies without per-element conversion.
_PARTIALS_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("key", "part", "chunk")]
    + [("shape", pa.list_(pa.int64())), ("values", pa.binary())]
)


def repartition_for_training(rows: DataFrame, row_count: int) -> tuple[DataFrame, int]:
    """Repartition and materialize rows for repeated passes; return them and the partition count.

    Rows are partitioned and sorted by ``draw``, so results do not depend on the input layout.
    If an executor is lost, its partitions are reloaded from the checkpoint.
    """
    ship_package(rows.sparkSession)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    active_cores = min(cores, math.ceil(row_count / _LEAST_PARTITION_ROWS)) or 1
    # Use full waves of tasks so cores do not sit idle during the last wave of every pass.
    partitions = max(
        2, active_cores * math.ceil(row_count / _MOST_PARTITION_ROWS / active_cores)
    )
    partitioned_df = rows.repartition(partitions, "draw").sortWithinPartitions("draw")
    return materialize(partitioned_df), partitions


def _serialize_batches(batches: Batches) -> Batches:
    settle_worker()
    options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
    for batch in batches:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        yield pa.record_batch({"batch": [sink.getvalue().to_pybytes()]})


def _deserialize_batches(serialized: Batches) -> Batches:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for batch in serialized:
        for payload in batch["batch"]:
            yield from pa.ipc.open_stream(payload.as_py(), options=options)


def joined(batches: Batches, min_bytes: float) -> Batches:
    """Concatenate batches until each has at least ``min_bytes``; the last may be smaller."""
    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(b.nbytes for b in pending) >= min_bytes:
            yield pa.concat_batches(pending) if len(pending) > 1 else batch
            pending = []
    if pending:
        pending = [pa.concat_batches(pending)]
        yield from pending


def _build_partials_batch(
    totals: Mapping[tuple[int, int], np.ndarray],
) -> pa.RecordBatch:
    metadata, chunks = [], []
    for (key, part), total in totals.items():
        flat = total.ravel()
        for offset in range(0, max(flat.size, 1), _CHUNK_VALUES):
            metadata.append((key, part, offset, list(total.shape)))
            chunks.append(flat[offset : offset + _CHUNK_VALUES].tobytes())
    return pa.record_batch([*map(list, zip(*metadata)), chunks], _PARTIALS_SCHEMA)


def _values(partials: pa.Table) -> Iterator[np.ndarray]:
    return (np.frombuffer(chunk.as_buffer()) for chunk in partials["values"])


def add_up(
    rows: DataFrame | TrainingMatrix,
    partitions: int,
    work: Callable[[pa.RecordBatch, Any], Iterable[tuple[int, Sums]]],
    argument: Any,
    values: int = 0,
    combine: np.ufunc = np.add,
    whole_partitions: bool = False,
    exact: bool = False,
    batch_bytes: int = 0,
) -> dict[int, list[np.ndarray]]:
    """Apply ``work`` to each batch and aggregate the resulting arrays by key, in one pass.

    ``values`` estimates how many numbers a task returns. Numerous or large partial sums are merged
    through shuffles to bound the amount collected to the driver. With ``whole_partitions``, each
    partition is one batch; use it for rows from ``repartition_for_training``, which bounds the
    partition size. ``exact`` sums are order-independent, so they are always merged before
    collection when there is more than one wave of tasks. Batches are concatenated until they reach
    ``batch_bytes`` to amortize high per-batch overhead.
    """
    if isinstance(rows, TrainingMatrix):
        spark = rows.rows.sparkSession
        map_batches = rows.map_batches
    else:
        spark = rows.sparkSession
        map_batches = rows.mapInArrow
    broadcast_arg = broadcast_model(spark, argument)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        settle_worker()
        totals: dict[tuple[int, int], np.ndarray] = {}
        for batch in joined(batches, math.inf if whole_partitions else batch_bytes):
            for key, sums in work(batch, broadcast_arg.value):
                for part, value in enumerate(sums):
                    acc = totals.get((key, part))
                    total = value if acc is None else combine(acc, value)
                    totals[key, part] = np.asarray(total, float)
        if totals:
            yield _build_partials_batch(totals)

    def merge_partials(group: pa.Table) -> pa.Table:
        metadata = group.select(_PARTIALS_SCHEMA.names[:-1]).slice(0, 1)
        return metadata.append_column(
            "values", [[reduce(combine, _values(group)).tobytes()]]
        )

    schema = from_arrow_schema(_PARTIALS_SCHEMA)
    partials_df = map_batches(aggregate_partition, schema)
    max_partitions = (
        min(FAN_IN, spark.sparkContext.defaultParallelism) if exact else FAN_IN
    )
    while partitions > max_partitions or (
        partitions > 1 and partitions * values > _MAX_COLLECTED_VALUES
    ):
        partitions = math.ceil(partitions / FAN_IN)
        salted_df = partials_df.withColumn("salt", F.spark_partition_id() % partitions)
        partials_df = salted_df.groupBy("key", "part", "chunk", "salt").applyInArrow(
            merge_partials, schema
        )
    collected = partials_df.toArrow()
    broadcast_arg.destroy()
    return _assemble_partials(collected, combine)


def _assemble_partials(
    partials: pa.Table, combine: np.ufunc
) -> dict[int, list[np.ndarray]]:
    arrays: dict[tuple, dict[int, np.ndarray]] = {}
    metadata = zip(
        *(partials[name].to_pylist() for name in _PARTIALS_SCHEMA.names[:-1])
    )
    for (key, part, offset, shape), values in zip(metadata, _values(partials)):
        chunks = arrays.setdefault((key, part, tuple(shape)), {})
        chunks[offset] = combine(chunks[offset], values) if offset in chunks else values
    totals: dict[int, list[np.ndarray]] = {}
    for (key, _, shape), chunks in sorted(arrays.items()):
        flat = np.concatenate([chunks[offset] for offset in sorted(chunks)])
        totals.setdefault(key, []).append(flat.reshape(shape))
    return totals


@dataclass(frozen=True, eq=False)
class FitSpec:
    """A fit on the ``rows`` outside one fold; ``steps`` map their counts to ``width`` features."""

    left_out: int
    rows: int
    width: int
    steps: tuple[Step, ...] = ()

    def then(self, step: Step, width: int | None = None) -> FitSpec:
        return replace(self, steps=(*self.steps, step), width=width or self.width)


class TrialGroup(NamedTuple):
    """Hyperparameter settings to evaluate on one fit."""

    fit: FitSpec
    settings: Sequence[Hyperparams]


class ThreadSafeCache:
    """Computes the value for each key once, even under concurrent access."""

    def __init__(self) -> None:
        self._locks: dict[Hashable, threading.Lock] = {}
        self._values: dict[Hashable, Any] = {}

    def __call__(self, key: Hashable, compute: Callable[[], Any]) -> Any:
        with self._locks.setdefault(key, threading.Lock()):
            if key not in self._values:
                self._values[key] = compute()
            return self._values[key]


@dataclass(frozen=True)
class TrainingMatrix:
    """Labeled sparse rows with ``width`` features, partitioned for repeated passes.

    A row has ``message_id``, ``is_spam``, ``fold``, ``validation``, a random ``draw``, and its
    features as ``columns`` and ``counts``. Results shared by learners are cached in ``derived``.
    """

    rows: DataFrame
    partitions: int
    width: int
    class_rows: tuple[int, int]
    derived: ThreadSafeCache = field(
        default_factory=ThreadSafeCache, init=False, repr=False, compare=False
    )

    @property
    def batches(self) -> DataFrame:
        """Rows serialized as one binary value per Arrow batch, to avoid converting on each pass."""

        def materialize_batches() -> DataFrame:
            return materialize(self.rows.mapInArrow(_serialize_batches, "batch binary"))

        return self.derived("batches", materialize_batches)

    def map_batches(self, work: Callable[[Batches], Batches], schema: Any) -> DataFrame:
        """Apply ``work`` like ``rows.mapInArrow``, but read from the materialized ``batches``."""
        return self.batches.mapInArrow(
            lambda serialized: work(_deserialize_batches(serialized)), schema
        )

    @property
    def size(self) -> int:
        return sum(self.class_rows)

    @property
    def class_weights(self) -> np.ndarray:
        return self.size / (2 * np.maximum(self.class_rows, 1))

    def sample(self, max_rows: int) -> TrainingMatrix:
        """Sample ``max_rows`` rows deterministically by ID, or return all if within the limit."""
        if self.size <= max_rows:
            return self
        return self.derived(("sample", max_rows), lambda: self._drawn(max_rows))

    def _drawn(self, max_rows: int) -> TrainingMatrix:
        # Pre-filter with slight oversampling so the final sort sees few more rows than it keeps.
        fraction = min((1.1 * max_rows + 1000) / self.size, 1)
        sample_key = F.pmod(F.xxhash64("draw"), F.lit(2**53))
        sampled_df = (
            self.rows.where(sample_key < fraction * 2**53)
            .orderBy(sample_key, "message_id")
            .limit(max_rows)
        )
        rows, partitions = repartition_for_training(sampled_df, max_rows)
        ham_count, spam_count = rows.selectExpr(
            "count_if(is_spam = 0)", "count_if(is_spam = 1)"
        ).first()
        return TrainingMatrix(rows, partitions, self.width, (ham_count, spam_count))


class BatchView:
    """The batch rows used by one fit, with features in ``inputs`` and other columns by name."""

    def __init__(
        self, batch: pa.RecordBatch, positions: np.ndarray, inputs: Inputs
    ) -> None:
        self.batch = batch
        self.positions = positions
        self.inputs = inputs
        self._columns: dict[str, np.ndarray] = {}

    def __len__(self) -> int:
        return len(self.positions)

    def __getitem__(self, column: str) -> np.ndarray:
        if column not in self._columns:
            values = self.batch[column].to_numpy(zero_copy_only=False)
            self._columns[column] = values[self.positions]
        return self._columns[column]


def _count_shared_steps(fits: Sequence[FitSpec]) -> int:
    is_shared = [
        len(set(map(id, steps))) == 1 for steps in zip(*(fit.steps for fit in fits))
    ]
    return [*is_shared, False].index(False)


def iter_views(
    batch: pa.RecordBatch, width: int, fits: Sequence[FitSpec], held_out: bool = False
) -> Iterator[BatchView]:
    """Yield each fit's training or ``held_out`` rows; a full-data fit always gets all rows.

    Leading steps that a fit shares with all other fits, or with the previous one, are computed once.
    """
    num_shared = (
        _count_shared_steps(fits) if len({fit.left_out for fit in fits}) > 1 else 0
    )
    counts = SparseRows.from_arrow(batch["columns"], batch["counts"], width)
    shared_inputs = Steps(fits[0].steps[:num_shared])(counts)
    folds = batch["fold"].to_numpy()
    for previous, fit in pairwise([None, *fits]):
        if previous is None or fit.left_out != previous.left_out:
            use_held_out = held_out and fit.left_out != NO_FOLD
            positions = np.flatnonzero((folds == fit.left_out) == use_held_out)
            step_outputs = [shared_inputs[positions]]
        else:
            del step_outputs[1 + _count_shared_steps([previous, fit]) - num_shared :]
        for step in fit.steps[num_shared + len(step_outputs) - 1 :]:
            step_outputs.append(step(step_outputs[-1]))
        yield BatchView(batch, positions, step_outputs[-1])


class PassRunner:
    """Runs passes for a fixed list of fits, whose steps are broadcast only once."""

    def __init__(self, matrix: TrainingMatrix, fits: Sequence[FitSpec]) -> None:
        self.matrix, self.fits = matrix, list(fits)
        self._shared_fits = broadcast_model(matrix.rows.sparkSession, self.fits)

    def __enter__(self) -> PassRunner:
        return self

    def __exit__(self, *_: object) -> None:
        self._shared_fits.destroy()

    def per_batch(
        self, work: Callable[[BatchView, Any], Any], held_out: bool = False
    ) -> Callable:
        """Return a task function that runs ``work`` on a batch for each fit with an argument."""
        broadcast_fits = self._shared_fits
        width = self.matrix.width

        def process_batch(
            batch: pa.RecordBatch, arguments: Mapping[int, Any]
        ) -> Iterator[tuple[int, Any]]:
            views = iter_views(
                batch, width, [broadcast_fits.value[idx] for idx in arguments], held_out
            )
            for (idx, argument), view in zip(arguments.items(), views):
                yield idx, work(view, argument)

        return process_batch

    def sum(
        self,
        work: Callable[[BatchView, Any], Sums],
        arguments: Mapping[int, Any] | None = None,
        held_out: bool = False,
        **options: Any,
    ) -> dict[int, list[np.ndarray]]:
        """Sum the results of ``work`` over all rows by fit index; see ``add_up`` for options."""
        arguments = arguments or dict.fromkeys(range(len(self.fits)))
        batch_fn = self.per_batch(work, held_out)
        return add_up(
            self.matrix, self.matrix.partitions, batch_fn, arguments, **options
        )


def uniform(*keys: np.ndarray | int) -> np.ndarray:
    """Hash keys to pseudo-random numbers in [0, 1), so task retries are deterministic."""
    state = np.zeros(1, np.uint64)
    for key in keys:
        # The increment and multipliers of the SplitMix64 generator.
        state = (state ^ np.asarray(key).astype(np.uint64)) + np.uint64(
            0x9E3779B97F4A7C15
        )
        state *= np.uint64(0xBF58476D1CE4E5B9)
        state ^= state >> np.uint64(29)
        state *= np.uint64(0x94D049BB133111EB)
    return (state >> np.uint64(11)).view(np.int64) * 2.0**-53
