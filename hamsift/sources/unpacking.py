"""Streaming extraction of entries from a single compressed archive within a task."""

from __future__ import annotations

import bz2
import io
import sys
import tarfile
import zipfile
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa

Entry = tuple[int, str, int, bytes | None]

ENTRY_SCHEMA = pa.schema(
    [
        ("archive_id", pa.int64()),
        ("archive_name", pa.string()),
        ("member_no", pa.int32()),
        ("member_name", pa.string()),
        ("line_no", pa.int32()),
        ("payload", pa.binary()),
        ("reason", pa.string()),
    ]
)
# Only zip archives support random access.
SPLITTABLE_SUFFIX = ".zip"
FULL_BYTE_RANGE = range(-sys.maxsize, sys.maxsize)

_BATCH_BYTES = 16 << 20
_BATCH_ROWS = 50_000


class StorageReadError(Exception):
    """Reading from storage failed; this does not imply that the archive is corrupt."""


def _read_mail_entries(packed: BinaryIO, _: range) -> Iterator[Entry]:
    with bz2.open(packed) as stream:
        with tarfile.open(
            fileobj=stream, mode="r|", encoding="utf-8", errors="replace"
        ) as archive:
            for member_no, member in enumerate(iter(archive.next, None)):
                content = (
                    archive.extractfile(member).read() if member.isfile() else None
                )
                yield member_no, member.name, 0, content
                archive.members.clear()
        # The tar reader stops silently at a truncated header and does not read the final checksum.
        if 0 < stream.seek(0, io.SEEK_END) - archive.offset < tarfile.BLOCKSIZE:
            raise EOFError("the archive ends inside a header")


def _read_sms_entries(packed: BinaryIO, span: range) -> Iterator[Entry]:
    with zipfile.ZipFile(packed) as archive:
        for member_no, member in enumerate(archive.infolist()):
            if member.header_offset in span:
                with archive.open(member) as lines:
                    for line_no, line in enumerate(lines, start=1):
                        yield member_no, member.filename, line_no, line


_READERS = {".tar.bz2": _read_mail_entries, SPLITTABLE_SUFFIX: _read_sms_entries}


def read_entry_rows(
    archive_id: int,
    name: str,
    packed: BinaryIO,
    span: range = FULL_BYTE_RANGE,
    error_payload: bytes | None = None,
) -> Iterator[tuple]:
    """Yield rows for the members that start in the byte range ``span``.

    If the archive is corrupt or its format is unknown, reading stops with a final row that contains
    the reason and ``error_payload``.
    """
    reader = next(
        (read_fn for suffix, read_fn in _READERS.items() if name.endswith(suffix)), None
    )
    if reader is None:
        yield archive_id, name, None, None, None, error_payload, "unknown_format"
        return
    try:
        for entry in reader(packed, span):
            yield archive_id, name, *entry, None
    except (StorageReadError, MemoryError):
        raise
    except Exception:
        # Each decompressor raises its own exception types; all of them mean a corrupt archive.
        yield archive_id, name, None, None, None, error_payload, "broken_archive"


def to_record_batches(rows: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    """Yield entries in size-bounded batches, to avoid holding a decompressed archive in memory."""
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += len(row[-2] or b"")
        if batch_bytes >= _BATCH_BYTES or len(batch) >= _BATCH_ROWS:
            yield pa.RecordBatch.from_struct_array(
                pa.array(batch, pa.struct(ENTRY_SCHEMA))
            )
            batch, batch_bytes = [], 0
    if batch:
        yield pa.RecordBatch.from_struct_array(pa.array(batch, pa.struct(ENTRY_SCHEMA)))
