"""Detect documents that share a passage, with passage length measured in words.

A byte threshold misses passages of short words that a word threshold would catch. This report
complements ``suffix_dedup`` by listing such documents; it removes nothing. Like that operator, it
compares only suffixes at minimisers, which occur at the same positions in identical passages, but
it needs just one comparison of their leading words.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hamsift.llm.batches import hash_strings, select_id_and_text, map_chunks, mixed
from hamsift.operators.joins import row_count, salted_join
from hamsift.storage import stage, temporary_tables


def _rolling_reduce(
    values: np.ndarray, window_size: int, combine: Callable
) -> np.ndarray:
    """Reduce each sliding window to one value by combining two overlapping smaller windows."""
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _sample_prefixes(surely: int, possibly: int, piece: pa.RecordBatch) -> list:
    word_lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(piece["text"]))
    words = word_lists.flatten().dictionary_encode()
    row_idx = pc.list_parent_indices(word_lists).to_numpy()
    if len(words) < surely:
        return []
    hashes = hash_strings(words.dictionary.cast(pa.binary()).to_pylist())[
        words.indices.to_numpy()
    ]
    prefix_hashes = _rolling_reduce(
        hashes, possibly, lambda left, right: mixed(left) + right
    )
    minimisers = _rolling_reduce(prefix_hashes, surely - possibly + 1, np.minimum)
    valid_idx = np.flatnonzero(row_idx[: len(minimisers)] == row_idx[surely - 1 :])
    minimisers = minimisers[valid_idx].view(np.int64)
    row_idx = row_idx[valid_idx]
    is_new = (np.diff(row_idx, prepend=-1) != 0) | (
        minimisers != np.roll(minimisers, 1)
    )
    return [piece["doc_id"].take(row_idx[is_new]), minimisers[is_new]]


def find_docs_with_shared_passages(
    docs: DataFrame, surely: int = 51, possibly: int = 36
) -> DataFrame:
    """Return the distinct ``doc_id`` values of documents that share a passage with another.

    Passages of at least ``surely`` words are always detected, and those shorter than ``possibly``
    never are; the closer the two thresholds, the more suffixes are compared. Words are split on
    ASCII whitespace and compared as 64-bit hashes. Null and empty texts never match, duplicate rows
    count as one document, and rows with a null id are skipped. Long texts are not truncated, other
    columns are ignored, and empty input produces empty output.
    """
    if not 1 <= possibly <= surely:
        raise ValueError("need 1 <= possibly <= surely")
    texts = select_id_and_text(docs).filter("doc_id IS NOT NULL")
    sample_fn = partial(_sample_prefixes, surely, possibly)
    with temporary_tables(docs.sparkSession) as persist:
        prefixes = persist(map_chunks(texts, sample_fn, "doc_id long, prefix long"))
        is_shared = (F.min("doc_id") < F.max("doc_id")).alias("is_shared")
        shared_prefixes = persist(
            prefixes.groupBy("prefix").agg(row_count(), is_shared).filter("is_shared")
        )
        return stage(
            salted_join(prefixes, shared_prefixes, ["prefix"])
            .select("doc_id")
            .distinct()
        )
