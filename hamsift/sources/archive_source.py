"""A Spark data source that streams entries from archive files of any size.

    register(spark)
    spark.read.format("archives").load("hdfs:///fetched")

It emits one row per email and per SMS line, so no row or task ever holds a whole archive.
Partitions are planned from file sizes alone: small archives share a partition, and a large zip
archive is split into byte ranges, each covering the members that start in it. A ``.tar.bz2``
archive has no central directory and is streamed by a single task. Files are opened with Arrow, so
they must be local, on HDFS or in an object store that Arrow supports.

Options:
    ``splitBytes``: target compressed bytes per task.
    ``tasks``: desired minimum number of tasks.
    ``manifest``: a Parquet table of ``archive_id``, ``path`` and ``length``, used instead of
        listing a directory.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from hamsift.session import ship_package
from hamsift.sources.unpacking import (
    ENTRY_SCHEMA,
    SPLITTABLE_SUFFIX,
    FULL_BYTE_RANGE,
    StorageReadError,
    read_entry_rows,
    to_record_batches,
)

_LEAST_SPLIT_BYTES = 64 << 10
_MOST_SPLIT_BYTES = 32 << 20
_BUFFER_BYTES = 1 << 20


class Split(NamedTuple):
    archive_id: int
    path: str
    span: range


@dataclass
class ArchivePartition(InputPartition):
    splits: list[Split] = field(default_factory=list)
    size: int = 0


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve an absolute Spark-style path to an Arrow file system and the path within it."""
    if path.startswith("/"):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe="/:@"))


class _StoredFile(io.RawIOBase):
    """A file wrapper that raises ``StorageReadError`` on read failures.

    This fails the task, so Spark retries it instead of reporting the archive as corrupt.
    """

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self._file.seek(offset, whence)

    def readinto(self, buffer: memoryview) -> int:
        try:
            return self._file.readinto(buffer)
        except OSError as error:
            raise StorageReadError(str(error)) from error


def _list_files(directory: str) -> Iterator[tuple[int, str, int]]:
    """Recursively yield the ID, path and size of each non-hidden file under a directory."""
    filesystem, root = resolve_filesystem(directory.rstrip("/"))
    files = [filesystem.get_file_info(root)]
    if not files[0].is_file:
        files = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
    for file in sorted(files, key=lambda info: info.path):
        relative_path = file.path.removeprefix(root)
        if file.is_file and "/." not in relative_path and "/_" not in relative_path:
            digest = hashlib.blake2b(file.path.encode(), digest_size=8).digest()
            yield int.from_bytes(digest, signed=True), directory.rstrip(
                "/"
            ) + relative_path, file.size


class ArchiveReader(DataSourceReader):
    def __init__(self, options: Mapping[str, str]) -> None:
        self.options = options

    def _files(self) -> list[tuple[int, str, int]]:
        if "manifest" not in self.options:
            return list(_list_files(self.options["path"]))
        filesystem, path = resolve_filesystem(self.options["manifest"])
        manifest = pq.read_table(
            path, columns=["archive_id", "path", "length"], filesystem=filesystem
        )
        return list(zip(*manifest.to_pydict().values()))

    def partitions(self) -> list[ArchivePartition]:
        files = self._files()
        partitions = [ArchivePartition()]
        bytes_per_task = sum(length for *_, length in files) // int(
            self.options.get("tasks", 1)
        )
        default_split_bytes = min(
            max(bytes_per_task, _LEAST_SPLIT_BYTES), _MOST_SPLIT_BYTES
        )
        split_bytes = int(self.options.get("splitBytes", default_split_bytes))
        for archive_id, path, length in files:
            offsets = (
                range(split_bytes, length, split_bytes)
                if path.endswith(SPLITTABLE_SUFFIX)
                else ()
            )
            for start, end in pairwise(
                [FULL_BYTE_RANGE.start, *offsets, FULL_BYTE_RANGE.stop]
            ):
                size = min(end, length) - max(start, 0)
                if partitions[-1].splits and partitions[-1].size + size > split_bytes:
                    partitions.append(ArchivePartition())
                partitions[-1].splits.append(Split(archive_id, path, range(start, end)))
                partitions[-1].size += size
        return partitions

    def read(self, partition: ArchivePartition) -> Iterator[pa.RecordBatch]:
        def iter_rows() -> Iterator[tuple]:
            for archive_id, path, span in partition.splits:
                filesystem, fs_path = resolve_filesystem(path)
                with filesystem.open_input_file(fs_path) as file:
                    stream = io.BufferedReader(_StoredFile(file), _BUFFER_BYTES)
                    yield from read_entry_rows(
                        archive_id, path.rpartition("/")[2], stream, span
                    )

        return to_record_batches(iter_rows())


class ArchiveSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "archives"

    def schema(self) -> StructType:
        return from_arrow_schema(ENTRY_SCHEMA)

    def reader(self, schema: StructType) -> ArchiveReader:
        return ArchiveReader(self.options)


def register(spark: SparkSession) -> None:
    """Register the ``archives`` data source with the session."""
    ship_package(spark)
    spark.dataSource.register(ArchiveSource)
