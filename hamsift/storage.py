"""Versioned job outputs on the cluster's shared file system.

Jobs never overwrite or delete an output. Each write goes to a new version directory and becomes
visible only once its commit marker exists. Readers see the previous version until then, and partial
writes from interrupted runs are ignored. No renames are needed, which suits object stores.
"""

from __future__ import annotations

import json
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from itertools import count
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_COMMIT_MARKER = "_FINISHED"
_SCHEMA_FILE = "_schema.json"
_VERSION_PREFIX = "version-"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_cache_ref_counts: Counter[int] = Counter()
_cache_lock = threading.Lock()
_staging_folder: ContextVar[Location | None] = ContextVar(
    "staging_folder", default=None
)


@dataclass(frozen=True)
class Location:
    """A file or directory on any file system that Spark can access."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _resolve(self) -> tuple[Any, Any]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        filesystem, path = self._resolve()
        return filesystem.exists(path)

    def names(self) -> list[str]:
        """Return the sorted names in this directory, or an empty list if it does not exist."""
        filesystem, path = self._resolve()
        if not filesystem.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in filesystem.listStatus(path)
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        filesystem, path = self._resolve()
        return filesystem.getContentSummary(path).getLength()

    def file_count(self) -> int:
        filesystem, path = self._resolve()
        return filesystem.getContentSummary(path).getFileCount()

    def set_date(self, unix_seconds: int) -> None:
        """Set a file's modification time, raising if the file system does not support it."""
        filesystem, path = self._resolve()
        filesystem.setTimes(path, 1000 * unix_seconds, -1)
        if filesystem.getFileStatus(path).getModificationTime() != 1000 * unix_seconds:
            raise OSError(f"the file system of {self.path} does not let files be dated")

    def uri(self) -> str:
        filesystem, path = self._resolve()
        return filesystem.makeQualified(path).toString()

    def write_bytes(self, content: bytes) -> None:
        filesystem, path = self._resolve()
        stream = filesystem.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_bytes(self) -> bytes:
        filesystem, path = self._resolve()
        stream = filesystem.open(path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, value: Any) -> None:
        self.write_bytes(json.dumps(value, indent=2, ensure_ascii=False).encode())

    def read_json(self) -> Any:
        return json.loads(self.read_bytes())

    def write_table(
        self, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write the rows as Parquet with a schema sidecar file and return the written table."""
        rows.write.partitionBy(*partition_by).parquet(self.path)
        (self / _SCHEMA_FILE).write_json(rows.schema.jsonValue())
        return self.read_table()

    def read_table(self) -> DataFrame:
        return read_tables([self])


def read_tables(locations: Sequence[Location]) -> DataFrame:
    """Read directories written by ``write_table`` as a single table; they must share a schema."""
    schema = StructType.fromJson((locations[0] / _SCHEMA_FILE).read_json())
    df = (
        locations[0]
        .spark.read.schema(schema)
        .parquet(*(location.path for location in locations))
    )
    return df.select(*schema.names)


@dataclass(frozen=True)
class Output:
    """A named job output: a directory of versions, of which the latest committed one is current."""

    folder: Location

    def __truediv__(self, name: str) -> Output:
        return Output(self.folder / name)

    def _attempts(self) -> list[str]:
        return [
            name for name in self.folder.names() if name.startswith(_VERSION_PREFIX)
        ]

    def versions(self) -> Iterator[Location]:
        """Return the committed versions, newest first."""
        attempts = (self.folder / name for name in reversed(self._attempts()))
        return (attempt for attempt in attempts if (attempt / _COMMIT_MARKER).exists())

    @property
    def finished(self) -> bool:
        return next(self.versions(), None) is not None

    @property
    def current(self) -> Location:
        for version in self.versions():
            return version
        raise FileNotFoundError(f"no finished output in {self.folder.path}")

    @contextmanager
    def new_version(self) -> Iterator[Location]:
        """Yield a new version directory and commit it if the block exits without an error."""
        attempts = self._attempts()
        version_number = int(attempts[-1].split("-")[1]) + 1 if attempts else 1
        version = (
            self.folder
            / f"{_VERSION_PREFIX}{version_number:08d}-{uuid.uuid4().hex[:8]}"
        )
        yield version
        (version / _COMMIT_MARKER).write_bytes(b"")

    def write(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        with self.new_version() as version:
            return version.write_table(rows, partition_by)

    def read(self) -> DataFrame:
        return self.current.read_table()

    def read_or_write(
        self, build: Callable[[], DataFrame], partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Return the committed table, building and writing it only if there is none."""
        return self.read() if self.finished else self.write(build(), partition_by)

    def write_json(self, value: Any) -> None:
        with self.new_version() as version:
            (version / "value.json").write_json(value)

    def read_json(self) -> Any:
        return (self.current / "value.json").read_json()

    def write_text(self, lines: DataFrame) -> None:
        """Write a single-column table as text files whose names follow its sort order."""
        with self.new_version() as version:
            lines.write.text(version.path)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="hamsift-"))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_location(spark: SparkSession) -> Location:
    """Return a unique location under the cluster's shared checkpoint directory."""
    return Location(spark, _shared_root(spark)) / f"hamsift-{uuid.uuid4().hex}"


def workspace(spark: SparkSession, work_dir: str | None = None) -> Output:
    """Return the root of a job's outputs: ``work_dir``, or a new shared scratch directory."""
    return Output(
        Location(spark, str(work_dir)) if work_dir else new_scratch_location(spark)
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the rows to shared storage so that they survive executor loss."""
    _shared_root(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Persist a DataFrame with reference counting, until the last block that uses it exits."""
    with _cache_lock:
        if not _cache_ref_counts[id(rows)]:
            rows.persist()
        _cache_ref_counts[id(rows)] += 1
    try:
        yield
    finally:
        with _cache_lock:
            _cache_ref_counts[id(rows)] -= 1
            if not _cache_ref_counts[id(rows)]:
                del _cache_ref_counts[id(rows)]
                rows.unpersist()


def stage(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but write Parquet so that later scans benefit from column pruning.

    The table is deleted when the innermost ``staging`` block exits, or kept if there is none.
    """
    staging_dir = _staging_folder.get()
    return (
        staging_dir / uuid.uuid4().hex
        if staging_dir
        else new_scratch_location(rows.sparkSession)
    ).write_table(rows)


@contextmanager
def staging(spark: SparkSession) -> Iterator[None]:
    """Delete the tables written by ``stage`` in this block when it exits, even on error.

    The tables are stored in a directory dedicated to this block. Results may depend on them, so
    write or collect those inside the block. Work directories and tables staged by jobs in other
    threads are not affected.
    """
    staging_dir = new_scratch_location(spark)
    token = _staging_folder.set(staging_dir)
    try:
        yield
    finally:
        _staging_folder.reset(token)
        _delete_scratch(staging_dir)


@contextmanager
def spark_settings(spark: SparkSession, wanted: Mapping[str, str]) -> Iterator[None]:
    """Override session settings and restore them when the block exits."""
    original_settings = {name: spark.conf.get(name, None) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``stage`` whose tables are deleted when the block exits.

    The tables are stored in a directory dedicated to this block. Within the block, Spark cleans up
    each query's shuffle files when it completes, so a multi-step job only needs enough disk space
    for its largest step.
    """
    scratch_dir = new_scratch_location(spark)
    try:
        with spark_settings(spark, {_SHUFFLE_CLEANUP: "true"}):
            yield lambda rows: (scratch_dir / uuid.uuid4().hex).write_table(rows)
    finally:
        _delete_scratch(scratch_dir)


@contextmanager
def successive_tables(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Like ``temporary_tables``, for loop state: delete each table once the next is written."""
    scratch_dir = new_scratch_location(spark)
    iterations = count(1)

    def write_next_table(rows: DataFrame) -> DataFrame:
        iteration = next(iterations)
        table = (scratch_dir / str(iteration)).write_table(rows)
        _delete_scratch(scratch_dir / str(iteration - 1))
        return table

    try:
        yield write_next_table
    finally:
        _delete_scratch(scratch_dir)


def _delete_scratch(scratch_dir: Location) -> None:
    filesystem, path = scratch_dir._resolve()
    filesystem.delete(path, True)
