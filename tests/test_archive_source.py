"""Tests for the archive data source. All test data is synthetic, some deliberately corrupted."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from hamsift.sources import archive_source
from hamsift.sources.archive_source import ArchiveReader
from hamsift.sources.unpacking import StorageReadError, read_entry_rows
from tests.helpers import stored
from tests.test_ingest import SMS_ARCHIVE, MAIL_ARCHIVE, make_sms_archive

MULTI_MEMBER_ZIP = make_sms_archive(
    **{f"part{i}": b"ham\tline %d\n" % i * 40 for i in range(30)}
)


def write_archives(tmp_path, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (tmp_path / "corpus_archives" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "corpus_archives" / name).write_bytes(content)
    return str(tmp_path / "corpus_archives")


def test_zip_is_split_across_tasks_and_each_line_is_read_once(spark, tmp_path):
    archive_source.register(spark)
    archive_dir = write_archives(
        tmp_path, {"a b%20.zip": MULTI_MEMBER_ZIP, "_notes.zip": SMS_ARCHIVE}
    )
    entries_df = (
        spark.read.format("archives")
        .option("splitBytes", len(MULTI_MEMBER_ZIP) // 5)
        .load(archive_dir)
    )
    rows = entries_df.withColumn("task", F.spark_partition_id()).collect()
    assert len({row.task for row in rows}) >= 4
    assert sorted((row.member_no, row.line_no, row.payload) for row in rows) == [
        (i, line_no, b"ham\tline %d\n" % i)
        for i in range(30)
        for line_no in range(1, 41)
    ]


def test_small_archives_share_a_partition_and_tars_are_never_split(tmp_path):
    archive_dir = write_archives(
        tmp_path, {f"{i}.tar.bz2": MAIL_ARCHIVE for i in range(10)}
    )

    def count_splits(split_bytes: int) -> list[int]:
        partitions = ArchiveReader(
            {"path": archive_dir, "splitBytes": split_bytes}
        ).partitions()
        return [len(partition.splits) for partition in partitions]

    assert (
        count_splits(4 * len(MAIL_ARCHIVE)) == [4, 4, 2]
        and count_splits(len(MAIL_ARCHIVE) // 4) == [1] * 10
    )


def test_storage_error_is_not_treated_as_corrupt_archive():
    class FailingStream:
        def readinto(self, _):
            raise OSError("connection reset")

    with pytest.raises(StorageReadError):
        list(
            read_entry_rows(1, "a.tar.bz2", archive_source._StoredFile(FailingStream()))
        )
