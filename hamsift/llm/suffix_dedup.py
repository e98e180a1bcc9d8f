"""Exact substring deduplication using distributed prefix doubling.

Ranking the suffix at every byte would shuffle many times the corpus size in each doubling round.
Instead, texts are split into phrases at minimisers, which occur at the same positions in identical
strings, and only suffixes that start at a phrase boundary are ranked, giving a sparse suffix array.

1. Spark sorts the pairs (current rank, rank 1, 2, 4, ... phrases ahead) and reranks them. A suffix
   is dropped once its rank is unique or its prefix exceeds the length threshold.
2. Every threshold-length window has a core of complete phrases, identified by the ranks of its two
   overlapping halves. Windows are equal if their cores and flanks (the bytes on either side) match.
3. Flanks are compared once per run of windows that share a core. If a run as a whole has no
   duplicate, which happens at the boundary of a repeat, they are compared window by window.

The result is byte-exact. Phrases and flanks are compared as 64-bit hashes; a false positive would
require a hash collision between two otherwise identical windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hamsift.llm.batches import (
    hash_strings,
    select_id_and_bytes,
    map_chunks,
    flat_map_rows,
    lengths_to_offsets,
    concat_ranges,
)
from hamsift.llm.phrases import PhraseParser, WindowRuns
from hamsift.llm.tables import join_to_texts
from hamsift.operators.joins import row_count, salted_join
from hamsift.storage import stage, temporary_tables

PersistFn = Callable[[DataFrame], DataFrame]

_PAIRS_SCHEMA = "doc_id long, head long, tail long, length int, starts array<int>"
_RUN_KEY = ("head", "tail", "flanks", "windows", "lead", "core", "phrases")
_RUNS_SCHEMA = (
    "array<struct<head long, tail long, flanks long, windows int, lead int, core int, phrases int, "
    "start int, copies int>>"
)
_SPANS_SCHEMA = "array<struct<start int, end int>>"


class _PrefixRanks(NamedTuple):
    """Ranks of the tied (non-unique) prefixes in a batch of documents, sorted by ``place``."""

    place: np.ndarray
    length: np.ndarray
    rank: np.ndarray

    @staticmethod
    def place_of(
        row_idx: np.ndarray | int, level: np.ndarray, start: np.ndarray
    ) -> np.ndarray:
        return (np.int64(row_idx) << 40) | (np.int64(level) << 32) | start

    @classmethod
    def of(cls, tied_prefixes: pa.ListArray) -> _PrefixRanks:
        level, rank, length, starts = tied_prefixes.flatten().flatten()
        entry_idx = starts.value_parent_indices().to_numpy()
        row_idx = tied_prefixes.value_parent_indices().to_numpy()[entry_idx]
        keys = cls.place_of(
            row_idx, level.to_numpy()[entry_idx], starts.flatten().to_numpy()
        )
        keys, first_idx = np.unique(keys, return_index=True)
        return cls(
            keys,
            length.to_numpy()[entry_idx[first_idx]],
            rank.to_numpy()[entry_idx[first_idx]],
        )

    def at(self, row_idx: int, level: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Look up the ranks of the given prefixes, returning -1 for unique ones."""
        keys = self.place_of(row_idx, level, start)
        idx = np.searchsorted(self.place, keys).clip(max=len(self.place) - 1)
        return np.where(self.place[idx] == keys, self.rank[idx], -1)


def _group_by_pair(*columns: np.ndarray) -> list:
    """Group by document and pair, collecting the start offsets into a list."""
    keys = ["doc_id", "head", "tail", "length"]
    table = pa.table(list(columns), names=[*keys, "start"])
    grouped = table.group_by(keys, use_threads=False).aggregate([("start", "list")])
    return grouped.select([*keys, "start_list"]).columns


def _initial_pairs(phrasing: PhraseParser, piece: pa.RecordBatch) -> list:
    """Build the initial (hash, length) pair for each phrase."""
    parts = []
    for doc_id, text in zip(piece["doc_id"].to_pylist(), piece["text"].to_pylist()):
        boundaries = phrasing.cuts(text)
        hashes = hash_strings(
            [text[a:b] for a, b in pairwise(boundaries.tolist())]
        ).view(np.int64)
        parts.append(
            (np.full(len(hashes), doc_id), hashes, np.diff(boundaries), boundaries[:-1])
        )
    doc_ids, hashes, lengths, starts = map(np.concatenate, zip(*parts))
    return _group_by_pair(doc_ids, hashes, lengths, lengths, starts)


def _prefix_doubling_pairs(offset: int, longest: int, piece: pa.RecordBatch) -> list:
    """Pair each tied prefix with the one ``offset`` phrases ahead, if all in between are tied."""
    keys, length, rank = _PrefixRanks.of(piece["tied"])
    pair_length = length[:-offset] + length[offset:]
    is_adjacent = keys[:-offset] + length[:-offset] == keys[offset:]
    idx = np.flatnonzero(is_adjacent & (pair_length <= longest))
    doc_ids = piece["doc_id"].to_numpy()[keys[idx] >> 40]
    return _group_by_pair(
        doc_ids, rank[idx], rank[idx + offset], pair_length[idx], keys[idx] & 0xFFFFFFFF
    )


def _rerank_prefixes(
    pairs: DataFrame, level: int, min_tied_bytes: int, persist: PersistFn
) -> DataFrame:
    """Assign new ranks to the prefixes that are still tied and group them by document."""
    with temporary_tables(pairs.sparkSession) as persist_temp:
        pairs = persist_temp(pairs)
        ranks = persist_temp(
            pairs.groupBy("head", "tail")
            .agg(F.sum(F.size("starts")).alias("occurrences"), row_count())
            .filter("occurrences > 1")
            .orderBy("head", "tail")
            .select(
                "head", "tail", "n_rows", F.monotonically_increasing_id().alias("rank")
            )
        )
        entry = F.struct(F.lit(level).alias("level"), "rank", "length", "starts")
        tied_bytes = F.sum(F.col("length").cast("long") * F.size("starts"))
        return persist(
            salted_join(pairs, ranks, ["head", "tail"])
            .repartition("doc_id")
            .groupBy("doc_id")
            .agg(F.collect_list(entry).alias("tied"), tied_bytes.alias("tied_bytes"))
            .filter(F.col("tied_bytes") >= min_tied_bytes)
            .drop("tied_bytes")
        )


def _find_tied_prefixes(
    texts: DataFrame, phrasing: PhraseParser, persist: PersistFn
) -> DataFrame:
    """Return the ranks from all doubling rounds for documents that may contain a duplicate core."""
    levels = []
    pairs = map_chunks(texts, partial(_initial_pairs, phrasing), _PAIRS_SCHEMA)
    for level in count():
        levels.append(_rerank_prefixes(pairs, level, phrasing.shortest_core, persist))
        if levels[-1].isEmpty():
            break
        pairs = map_chunks(
            levels[-1],
            partial(_prefix_doubling_pairs, 2**level, phrasing.length),
            _PAIRS_SCHEMA,
        )
    by_document = reduce(DataFrame.union, levels).groupBy("doc_id")
    return by_document.agg(F.flatten(F.collect_list("tied")).alias("tied"))


def _merged(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Merge adjacent or overlapping spans. The input must be in ascending order."""
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return list(zip(starts[is_gap[:-1]].tolist(), ends[is_gap[1:]].tolist()))


def _find_tied_runs(phrasing: PhraseParser, piece: pa.RecordBatch) -> list:
    """Return each document's distinct runs with both core halves tied, and all their windows."""
    ranks = _PrefixRanks.of(piece["tied"])
    parts = []
    candidate_spans = []
    for row_idx, text in enumerate(piece["text"].to_pylist()):
        runs, level, tail_start = phrasing.runs(text)
        head, tail = ranks.at(
            row_idx, level, np.array([runs.start + runs.lead, tail_start])
        )
        tied_idx = np.flatnonzero(np.minimum(head, tail) >= 0)
        runs = WindowRuns(*(values[tied_idx] for values in runs))
        run_keys = head[tied_idx], tail[tied_idx], phrasing.flank_hashes(text, runs)
        parts.append(
            (np.full(len(tied_idx), row_idx), *run_keys, *runs[1:], runs.start)
        )
        candidate_spans.append(_merged(runs.start, runs.start + runs.windows))
    distinct_runs = (
        pa.table(
            list(map(np.concatenate, zip(*parts))), names=["row", *_RUN_KEY, "start"]
        )
        .group_by(["row", *_RUN_KEY], use_threads=False)
        .aggregate([("start", "min"), ("start", "count")])
        .rename_columns({"start_min": "start", "start_count": "copies"})
        .sort_by("row")
    )
    offsets = np.searchsorted(
        distinct_runs["row"].to_numpy(), np.arange(len(piece) + 1)
    )
    fields = [*_RUN_KEY, "start", "copies"]
    entries = pa.StructArray.from_arrays(
        [distinct_runs[name].to_numpy() for name in fields], fields
    )
    return [
        piece["doc_id"],
        piece["text"],
        pa.ListArray.from_arrays(offsets, entries),
        candidate_spans,
    ]


def _enumerate_windows(phrasing: PhraseParser, piece: pa.RecordBatch) -> list:
    """Expand each document's boundary runs (``edges``) into one row per window."""
    *runs, core_id, copies = (
        field.to_numpy() for field in piece["edges"].flatten().flatten()
    )
    runs, counts = WindowRuns(*runs), piece["edges"].value_lengths().to_numpy()
    hashes = [
        phrasing.window_hashes(
            text, WindowRuns(*(values[start:end] for values in runs))
        )
        for text, (start, end) in zip(
            piece["text"].to_pylist(), pairwise(lengths_to_offsets(counts))
        )
    ]
    run_columns = piece["doc_id"].to_numpy().repeat(counts), core_id, copies
    window_columns = [values.repeat(runs.windows) for values in run_columns]
    return [
        *window_columns,
        concat_ranges(runs.start, runs.windows),
        np.concatenate(hashes),
    ]


def _find_unique_windows(
    candidates: DataFrame, phrasing: PhraseParser, persist: PersistFn
) -> DataFrame:
    """Return, per document, the start offsets of windows that have a tied core but are unique."""
    distinct_runs = persist(
        candidates.select("doc_id", F.inline("runs"))
        .groupBy(*_RUN_KEY)
        .agg(
            F.sum("copies").alias("copies"),
            F.min("doc_id").alias("doc_id"),
            F.min_by("start", "doc_id").alias("start"),
        )
    )
    unresolved_cores = persist(
        distinct_runs.groupBy("head", "tail")
        .agg(F.min("copies").alias("fewest"), row_count())
        .filter("fewest = 1")
        .withColumn("core_id", F.monotonically_increasing_id())
    )
    boundary_runs = (
        salted_join(
            distinct_runs, unresolved_cores, ["head", "tail"], spread_by="doc_id"
        )
        .groupBy("doc_id")
        .agg(
            F.collect_list(F.struct(*WindowRuns._fields, "core_id", "copies")).alias(
                "edges"
            )
        )
    )
    windows = map_chunks(
        candidates.select("doc_id", "text").join(boundary_runs, "doc_id"),
        partial(_enumerate_windows, phrasing),
        "doc_id long, core_id long, copies long, start int, flanks long",
    )
    # The aggregation preserves a unique window's position, which avoids a join back.
    position_aggs = F.min("doc_id").alias("doc_id"), F.min("start").alias("start")
    return (
        windows.groupBy("core_id", "flanks")
        .agg(F.sum("copies").alias("copies"), *position_aggs)
        .filter("copies = 1")
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list("start").alias("lone"))
    )


def _repeated_spans(
    length: int, doc_id: int, suspected: list, lone: list
) -> Iterator[tuple]:
    # Each unique window in `lone` ends one range of duplicate windows and starts the next.
    lone = np.array(lone or [], np.int64)
    starts = np.sort(np.append(lone + 1, [span["start"] for span in suspected]))
    ends = np.sort(np.append(lone, [span["end"] for span in suspected]))
    if spans := _merged(starts[starts < ends], ends[starts < ends] - 1 + length):
        yield doc_id, spans


def _remove_spans(text: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(text))
    segments = F.zip_with(starts, ends, lambda a, b: F.substring(text, a + 1, b - a))
    return F.array_join(segments.cast("array<string>"), "").cast("binary")


def remove_duplicate_substrings(docs: DataFrame, min_length: int = 400) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for each row.

    A byte is removed if it lies in a substring of ``min_length`` UTF-8 bytes that also occurs at
    another position in the same or any other document, even if the occurrences overlap. All
    occurrences are removed. Spans are maximal and end-exclusive; they may split a character, so
    ``kept`` is binary. Null text is treated as empty. Duplicate rows count as one document and get
    identical results. Rows with a null id are not compared and keep their text. Long texts are not
    truncated, other columns are ignored, and empty input produces empty output.
    """
    phrasing = PhraseParser(min_length)
    spark = docs.sparkSession
    texts = select_id_and_bytes(docs)
    eligible_texts = texts.filter(
        F.col("doc_id").isNotNull() & (F.length("text") >= min_length)
    )
    with temporary_tables(spark) as persist:
        with temporary_tables(spark) as persist_ranks:
            tied_prefixes = _find_tied_prefixes(eligible_texts, phrasing, persist_ranks)
            ranked = eligible_texts.join(tied_prefixes, "doc_id").dropDuplicates(
                ["doc_id"]
            )
            schema = f"doc_id long, text binary, runs {_RUNS_SCHEMA}, suspected {_SPANS_SCHEMA}"
            runs = map_chunks(ranked, partial(_find_tied_runs, phrasing), schema)
            candidates = persist(runs.filter(F.size("runs") > 0))
        candidate_spans = candidates.select("doc_id", "suspected")
        joined = candidate_spans.join(
            _find_unique_windows(candidates, phrasing, persist), "doc_id", "left"
        )
        spans_fn = partial(_repeated_spans, min_length)
        duplicate_spans = stage(
            flat_map_rows(joined, spans_fn, f"doc_id long, spans {_SPANS_SCHEMA}")
        )
    text, spans = F.col("text"), F.col("spans")
    return join_to_texts(texts, duplicate_spans, "left").select(
        "doc_id",
        F.length(text).cast("long").alias("n_bytes"),
        F.coalesce(spans, F.array()).alias("spans"),
        F.when(spans.isNull(), text)
        .otherwise(_remove_spans(text, spans))
        .alias("kept"),
    )
