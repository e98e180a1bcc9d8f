"""Sinks with exactly-once semantics across restarts, and helpers to start their queries."""

from __future__ import annotations

import math
import threading
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hamsift.sizing import broadcast_if_small
from hamsift.storage import Location, Output, read_tables, spark_settings

_STATE_STORE = "spark.sql.streaming.stateStore"
# When duplicates can arrive arbitrarily late, state never expires, so keep it on disk, not on heap.
_STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    # Use one state store per join partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
    # Merge session windows within each partition before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
_query_start_lock = threading.Lock()


class Sink(Protocol):
    """A table maintained by a streaming query."""

    output: Output

    def writer(self) -> DataStreamWriter: ...

    def read(self) -> DataFrame: ...


def checkpoint_location(output: Output) -> Location:
    return output.folder / "checkpoint"


def checkpointed_writer(df: DataFrame, output: Output) -> DataStreamWriter:
    return df.writeStream.option("checkpointLocation", checkpoint_location(output).path)


def batch_output(output: Output, batch_id: int) -> Output:
    """Return the output for a micro-batch; on replay, the new version supersedes the old one."""
    return output / "batches" / f"{batch_id:012d}"


def last_committed_batch(output: Output, max_batch_id: float = math.inf) -> int | None:
    """Return the latest committed micro-batch ID up to ``max_batch_id``, or None."""
    batch_ids = map(int, reversed((output.folder / "batches").names()))
    candidates = (batch_id for batch_id in batch_ids if batch_id <= max_batch_id)
    return next(
        (
            batch_id
            for batch_id in candidates
            if batch_output(output, batch_id).finished
        ),
        None,
    )


@dataclass(frozen=True)
class AppendTable:
    """A Parquet sink that appends each row of a stream exactly once."""

    rows: DataFrame
    output: Output
    partition_by: Sequence[str] = ()

    @property
    def _path(self) -> str:
        return (self.output.folder / "rows").path

    def writer(self) -> DataStreamWriter:
        writer = (
            checkpointed_writer(self.rows, self.output)
            .format("parquet")
            .option("path", self._path)
        )
        return writer.partitionBy(*self.partition_by)

    def read(self) -> DataFrame:
        df = self.rows.sparkSession.read.schema(self.rows.schema).parquet(self._path)
        return df.select(*self.rows.columns)


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per ``key``, maintained from a stream of changed rows.

    Each micro-batch writes only its changed rows, and readers take the latest row for each key.
    Every ``batches_per_snapshot`` batches, the changes are compacted into a snapshot if they have
    reached half the size of the previous one. This bounds write amplification by a constant factor.
    """

    rows: DataFrame
    output: Output
    key: Sequence[str]
    batches_per_snapshot: int = 32

    @property
    def _snapshots(self) -> Output:
        return self.output / "snapshots"

    def _parts(self, batch_id: int) -> tuple[list[Location], list[Location]]:
        """Return the latest snapshot as of a batch, if any, and the changes written since."""
        snapshot_id = last_committed_batch(self._snapshots, batch_id)
        snapshot = (
            []
            if snapshot_id is None
            else [batch_output(self._snapshots, snapshot_id).current]
        )
        delta_ids = range(0 if snapshot_id is None else snapshot_id + 1, batch_id + 1)
        return snapshot, [
            batch_output(self.output, delta_id).current for delta_id in delta_ids
        ]

    def _after(self, batch_id: int, keys: DataFrame | None = None) -> DataFrame:
        snapshot, deltas = self._parts(batch_id)
        versions = read_tables(snapshot + deltas)
        if keys is not None:
            versions = versions.join(keys, list(self.key), "left_semi")
        value_columns = [
            name for name in versions.columns if name not in (*self.key, "batch_id")
        ]
        latest = F.max(F.struct("batch_id", *value_columns)).alias("newest")
        latest_by_key = (
            versions.groupBy(*self.key).agg(latest).select(*self.key, "newest.*")
        )
        return latest_by_key.select(*versions.columns)

    def before(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Return the stored rows for the keys in ``df`` as of the start of a batch.

        The table is scanned but not shuffled, unless there are too many keys to broadcast.
        """
        if not batch_id:
            return df.limit(0)
        keys = broadcast_if_small(df.select(*self.key))
        return self._after(batch_id - 1, keys).drop("batch_id")

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        delta = updates.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        batch_output(self.output, batch_id).write(delta)
        if batch_id and batch_id % self.batches_per_snapshot == 0:
            snapshot_bytes, delta_bytes = (
                sum(map(Location.size, part)) for part in self._parts(batch_id)
            )
            if 2 * delta_bytes >= snapshot_bytes:
                batch_output(self._snapshots, batch_id).write(self._after(batch_id))

    def writer(self) -> DataStreamWriter:
        return (
            checkpointed_writer(self.rows, self.output)
            .outputMode("update")
            .foreachBatch(self.upsert)
        )

    def _empty(self) -> DataFrame:
        return self.rows.sparkSession.createDataFrame([], self.rows.schema)

    def read(self) -> DataFrame:
        batch_id = last_committed_batch(self.output)
        return (
            self._empty()
            if batch_id is None
            else self._after(batch_id).drop("batch_id")
        )


@dataclass(frozen=True, kw_only=True)
class CountTable(UpsertTable):
    """Running ``counts`` by key over an append-only stream, plus columns ``derived`` from them.

    Spark does not support update-mode aggregation after a stream-stream join, so each batch adds
    its counts to the table's previous totals.
    """

    counts: Sequence[Column]
    derived: Mapping[str, Column]

    def _counted(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.key).agg(*self.counts)

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        counts = self._counted(batch_df).withColumn("is_new", F.lit(True))
        sums = [F.sum(name).alias(name) for name in counts.columns[len(self.key) : -1]]
        if batch_id:
            counts = counts.unionByName(
                self._after(batch_id - 1), allowMissingColumns=True
            )
        totals = counts.groupBy(*self.key).agg(*sums, F.max("is_new").alias("is_new"))
        self.upsert(
            totals.filter("is_new").drop("is_new").withColumns(self.derived), batch_id
        )

    def writer(self) -> DataStreamWriter:
        return checkpointed_writer(self.rows, self.output).foreachBatch(self._add)

    def _empty(self) -> DataFrame:
        return self._counted(super()._empty()).withColumns(self.derived)


def start(
    spark: SparkSession,
    writers: Iterable[DataStreamWriter],
    state_partitions: int | None = None,
) -> list[StreamingQuery]:
    """Start the queries. They copy the session settings at startup, so overrides are temporary."""
    with _query_start_lock:
        overrides = {
            name: spark.conf.get(name, value) for name, value in _STATE_SETTINGS.items()
        }
        if state_partitions:
            overrides["spark.sql.shuffle.partitions"] = str(state_partitions)
        with spark_settings(spark, overrides):
            return [writer.start() for writer in writers]
