"""Size-limited chunking of text batches for NumPy processing, and related array utilities."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from hamsift.session import settle_worker, ship_package

Batch = TypeVar("Batch", pa.RecordBatch, pa.Array)

CHUNK_BYTES = 2 << 20
SPACE = ord(" ")

_BATCH_BYTES = 7 * CHUNK_BYTES // 2
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit(""))).alias(column)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), sanitize_text())


def select_id_and_bytes(docs: DataFrame) -> DataFrame:
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return docs.select(F.col("doc_id").cast("long"), text_bytes.alias("text"))


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to executors and cap the Arrow batch size, unless a limit is already set.

    Several copies of each text batch are held off-heap, and workers retain the memory they allocate.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(_BATCH_BYTES))


def pieces(batches: Iterable[Batch]) -> Iterator[Batch]:
    """Split batches into chunks of at most ``CHUNK_BYTES``. An oversized row gets its own chunk."""
    settle_worker()
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > CHUNK_BYTES:
            yield from pieces((batch[: len(batch) // 2], batch[len(batch) // 2 :]))
        elif len(batch):
            yield batch


def map_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], list], schema: str
) -> DataFrame:
    """Apply ``func`` to each chunk. It must return the output columns in ``schema`` order."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in pieces(batches):
            if columns := func(chunk):
                yield from pa.table(columns, schema=arrow_schema).to_batches()

    return df.mapInArrow(process_partition, schema)


def flat_map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call ``func`` with each row's values to produce zero or more output rows."""

    def process_chunk(chunk: pa.RecordBatch) -> list:
        input_rows = zip(*(column.to_pylist() for column in chunk.columns))
        return list(
            zip(*(output_row for row in input_rows for output_row in func(*row)))
        )

    return map_chunks(df, process_chunk, schema)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def hash_strings(strings: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, strings), np.uint64, len(strings))


def mixed(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@cache
def _case_fold_table() -> np.ndarray:
    table = np.full(sys.maxunicode + 1, SPACE, np.uint32)
    for character in map(chr, range(len(table))):
        if unicodedata.category(character)[0] in "LMN":
            table[ord(character)] = ord(character.casefold()[0])
    return table


def fold_text(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Case-fold text and collapse word separators into single spaces.

    Return the normalized code points and a mask of the retained input positions. Any character that
    is not a letter, mark or number is a separator.
    """
    codes = _case_fold_table().take(code_points(text))
    is_word_char = codes != SPACE
    keep_mask = is_word_char.copy()
    keep_mask[1:] |= is_word_char[:-1]
    return codes[keep_mask], keep_mask


def hash_char_ngrams(codes: np.ndarray, ngram_size: int, num_bits: int) -> np.ndarray:
    """Hash each n-gram of ``ngram_size`` code points to ``num_bits`` bits."""
    hashes = np.zeros(max(len(codes) - ngram_size + 1, 0), np.uint32)
    for offset in range(ngram_size):
        hashes += codes[offset : offset + len(hashes)]
        hashes *= np.uint32(0x9E3779B1)
    return hashes >> (32 - num_bits)
