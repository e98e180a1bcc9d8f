"""Parquet file stream sources and utilities for replaying a stored table as a stream."""

from __future__ import annotations

import math
import time
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hamsift.session import settle_worker, ship_package
from hamsift.sources.tables import SCHEMAS, read_table, table_location
from hamsift.storage import Location, Output

_FILE_BYTES = 64 << 20
_MIN_PARTITION_BYTES = 128 << 10
_BATCH_BYTES_PER_CORE = 1 << 30
# By default, Spark ignores files over a week older than the newest one, which can skip backfills.
_UNLIMITED_FILE_AGE = "1000000d"


def watch_folder(
    spark: SparkSession,
    path: str,
    table: str,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory using the named table's schema.

    Each file is read once, regardless of age. Micro-batches can be limited by file count or bytes.
    """
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFileAge", _UNLIMITED_FILE_AGE
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.parquet(str(path))


def estimate_state_partitions(table: Location) -> int:
    """Estimate the state partition count, capped at one per core as each batch commits them all."""
    cores = table.spark.sparkContext.defaultParallelism
    return max(2, min(cores, table.size() // _MIN_PARTITION_BYTES))


def _set_sequential_mtimes(directory: Location) -> None:
    parts = [name for name in directory.names() if name.startswith("part-")]
    newest_first = sorted(parts, key=lambda name: -int(name.split("-")[1]))
    now = int(time.time())
    for age, name in enumerate(newest_first):
        (directory / name).set_date(now - age)


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    staging: Output,
    min_batches: int = 3,
    order: Sequence[str] = (),
) -> DataFrame:
    """Stream all rows of a stored table, unchanged, in several micro-batches of bounded size.

    A file stream cannot split a file across batches, so a table with too few files is first
    repartitioned into ``staging``, once. The table is also staged if ``order`` columns are given:
    it is range-partitioned on them and the files get sequential modification times, because the
    stream reads the oldest file first.
    """
    source = table_location(spark, data_dir, table)
    min_files = min_batches * estimate_state_partitions(source)
    if order or source.file_count() <= min_files:
        if not staging.finished:
            df = read_table(spark, data_dir, table)
            n_files = max(min_files, math.ceil(source.size() / _FILE_BYTES))
            staged_df = (
                df.repartitionByRange(n_files, *order)
                if order
                else df.repartition(n_files)
            )
            with staging.new_version() as version:
                version.write_table(staged_df)
                if order:
                    _set_sequential_mtimes(version)
        source = staging.current
    # Allow half a file of headroom so that small size differences do not create an extra batch.
    target_bytes = math.ceil(
        source.size() * (1 / min_batches + 0.5 / source.file_count())
    )
    max_bytes = spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
    return watch_folder(
        spark, source.path, table, bytes_per_batch=min(target_bytes, max_bytes)
    )


def deduplicate_within_batches(
    df: DataFrame, key: Sequence[str], latest_by: Sequence[str] = ()
) -> DataFrame:
    """Keep one row per key in each Arrow batch: the latest by ``latest_by``, or any row if unset.

    Stateful operators shuffle all rows with the same key to one task. Deduplicating first reduces
    skew from hot keys without dropping any row that such an operator would keep.
    """
    ship_package(df.sparkSession)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        settle_worker()
        for batch in batches:
            if latest_by:
                batch = batch.sort_by([(name, "ascending") for name in latest_by])
            keys = pa.table(batch.select(key)).append_column(
                "at", [np.arange(len(batch))]
            )
            last_indices = keys.group_by(key, use_threads=False).aggregate(
                [("at", "max")]
            )
            yield batch.take(last_indices["at_max"].to_numpy())

    return df.mapInArrow(deduplicate_batches, df.schema)
