"""Find benchmark passages in documents within a maximum edit distance, using the q-gram lemma.

A passage of n characters that occurs with at most k edits shares at least n + 1 - (k + 1) q of its
q-grams with the text, on k + 1 neighbouring diagonals (Rasmussen, Stoye and Myers, 2006). Shared
q-grams are counted in overlapping bands of diagonals. Banded alignment runs only on the bands that
reach this threshold. The filter has no false negatives.

The benchmark is indexed in blocks of bounded size, and overlapping passages share index entries.
Each block is broadcast for a single scan of the documents, which requires no shuffle.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hamsift.llm.batches import (
    SPACE,
    fold_text,
    hash_char_ngrams,
    select_id_and_text,
    map_chunks,
    flat_map_rows,
    lengths_to_offsets,
    concat_ranges,
    sanitize_text,
)
from hamsift.llm.tables import exclude_ids
from hamsift.sizing import small_table
from hamsift.storage import stage

log = logging.getLogger(__name__)

Segment = tuple[
    int | None, np.ndarray
]  # (item id, slice of the item's normalized text)

# Maximum benchmark characters per block. A full block's index takes about 55 MB.
BLOCK_CHARACTERS = 2_000_000

_STRETCH_PASSAGES = 256
_HITS_AT_ONCE = 1 << 18
_ALIGNMENT_BATCH_SIZE = 4096
_LEAKS_SCHEMA = "doc_id long, item_id long, edits int, start long, end long"


@dataclass(frozen=True)
class LeakRule:
    """Matching criteria for benchmark leaks. Case, punctuation and spacing are ignored.

    An item is split into overlapping passages of ``passage`` characters; a shorter item is a single
    passage. It has leaked if any passage occurs with at most ``error_rate`` edits per character and
    fewer than one edit per ``gram`` characters, beyond which the q-gram lemma gives no guarantee.
    Passages start ``stride`` apart, close enough that every verbatim excerpt of passage length is
    within the edit budget of one. An excerpt that is one stride longer is detected even if it also
    contains the full budget of edits.

    Items shorter than ``min_length`` characters must match exactly. Items shorter than ``gram``
    characters would match by chance, so they are skipped; ``unchecked_items`` lists them.
    """

    passage: int = 80
    error_rate: float = 0.08
    gram: int = 10
    min_length: int = 30

    def __post_init__(self) -> None:
        if (
            not 1 <= self.gram <= self.min_length <= self.passage
            or not 0 <= self.error_rate < 0.5
        ):
            raise ValueError(
                "need 1 <= gram <= min_length <= passage and 0 <= error_rate < 0.5"
            )

    def budget(self, length: int) -> int:
        if length < self.min_length:
            return 0
        return min(int(round(self.error_rate * length, 9)), length // self.gram - 1)

    @property
    def stride(self) -> int:
        return min(2 * self.budget(self.passage) + 1, self.passage)

    def passage_starts(self, length: int) -> list[int]:
        last_start = max(length - self.passage, 0)
        return [*range(0, last_start, self.stride), last_start]

    def stretches(self, text: str) -> Iterator[np.ndarray]:
        """Yield bounded-size segments of the normalized text, overlapping so no passage is split."""
        codes = fold_text(text)[0]
        if len(codes) and codes[-1] == SPACE:
            codes = codes[:-1]
        starts = self.passage_starts(len(codes)) if len(codes) >= self.gram else []
        for i in range(0, len(starts), _STRETCH_PASSAGES):
            starts_in_segment = starts[i : i + _STRETCH_PASSAGES]
            yield codes[starts_in_segment[0] : starts_in_segment[-1] + self.passage]


class QGramIndex:
    """An inverted index from q-gram hashes to entries. Collisions only add false positives.

    Each q-gram is hashed to a slot, and a bitmap marks the occupied slots. Counting the set bits
    before a slot gives its rank among the occupied ones, so an empty slot takes only two bits.
    """

    def __init__(self, hashes: np.ndarray) -> None:
        """Build the index from ascending 32-bit hashes, where entry ``i`` has ``hashes[i]``."""
        word_bits = (len(hashes) - 1).bit_length()
        self._shift = 32 - 5 - word_bits
        slots, first_entries = np.unique(hashes >> self._shift, return_index=True)
        self._offsets = np.append(first_entries, len(hashes)).astype(np.int32)
        self._marks = np.zeros(2**word_bits, np.uint32)
        np.bitwise_or.at(self._marks, slots >> 5, np.uint32(1) << (slots & 31))
        self._marks_so_far = np.cumsum(np.bitwise_count(self._marks), dtype=np.int32)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of the matching hashes, with each one's first entry and entry count."""
        slots = hashes >> self._shift
        shifted_bits = self._marks.take(slots >> 5) >> (slots & 31)
        hit_idx = np.flatnonzero(shifted_bits & 1 == 1)
        ranks = self._marks_so_far[slots[hit_idx] >> 5] - np.bitwise_count(
            shifted_bits[hit_idx]
        )
        return (
            hit_idx,
            self._offsets[ranks],
            self._offsets[ranks + 1] - self._offsets[ranks],
        )


class PassageIndex:
    """An index of q-gram positions in a benchmark block and the passages that contain them."""

    def __init__(self, segments: Sequence[Segment], rule: LeakRule) -> None:
        item_ids, texts = zip(*segments)
        self.gram = rule.gram
        self.codes = np.concatenate(texts)
        sizes = np.array([len(codes) for codes in texts])
        offsets = lengths_to_offsets(sizes)[:-1]
        starts = list(map(rule.passage_starts, sizes.tolist()))
        segment_ids = np.repeat(np.arange(len(texts)), list(map(len, starts)))
        self.item_ids = [item_ids[i] for i in segment_ids.tolist()]
        self.starts = offsets[segment_ids] + np.concatenate(starts)
        self.lengths = np.minimum(sizes, rule.passage)[segment_ids]
        self.budgets = np.array(
            [rule.budget(length) for length in self.lengths.tolist()]
        )
        self.bounds = self.lengths + 1 - (self.budgets + 1) * rule.gram
        self.bin, self.longest = int(self.budgets.max()) + 1, int(self.lengths.max())

        positions = concat_ranges(offsets, sizes - self.gram + 1)
        hashes = hash_char_ngrams(self.codes, self.gram, 32)[positions]
        order = np.argsort(hashes)
        self.table = QGramIndex(hashes[order])
        self.places = positions[order].astype(np.int32)
        first_passage = np.searchsorted(
            self.starts + self.lengths, positions + self.gram
        )
        stop_passage = np.searchsorted(self.starts, positions, "right")
        self.first_holder = first_passage[order].astype(np.int32)
        self.holders = (stop_passage - first_passage)[order].astype(
            np.min_scalar_type(rule.passage)
        )

    def dense_bands(self, hashes: np.ndarray, offset: int = 0) -> Iterator[np.ndarray]:
        """Yield batches of (passage, lowest diagonal) for bands that meet the q-gram threshold.

        A band spans two bins of k + 1 diagonals and overlaps the next band by one bin.
        """
        max_length, (hit_idx, first_entries, counts) = self.longest, self.table.find(
            hashes
        )
        if counts.sum() > _HITS_AT_ONCE and len(hashes) > 8 * max_length:
            mid = len(hashes) // 2
            yield from self.dense_bands(hashes[: mid + 2 * max_length], offset)
            yield from self.dense_bands(hashes[mid:], offset + mid)
            return
        entries = concat_ranges(first_entries, counts)
        passage_ids = concat_ranges(self.first_holder[entries], self.holders[entries])
        shifts = np.repeat(
            np.repeat(hit_idx, counts) - self.places[entries], self.holders[entries]
        )
        diagonal_bins = (shifts + self.starts[passage_ids] + max_length) // self.bin
        bins, hits = np.unique(
            np.int64(passage_ids) << 32 | diagonal_bins, return_counts=True
        )
        hits[:-1] += np.where(np.diff(bins) == 1, hits[1:], 0)
        bins = bins[hits >= self.bounds[bins >> 32]]
        bands = np.column_stack(
            [bins >> 32, (bins & 0xFFFFFFFF) * self.bin - max_length + offset]
        )
        for start in range(0, len(bands), _ALIGNMENT_BATCH_SIZE):
            yield bands[start : start + _ALIGNMENT_BATCH_SIZE]

    def align(
        self, codes: np.ndarray, passage_ids: np.ndarray, diagonals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's banded edit distance and the end offset of its best alignment.

        All bands are computed together, one row of the edit matrix at a time. ``codes`` must begin
        and end with a zero sentinel, which matches nothing.
        """
        steps = np.arange(3 * self.bin, dtype=np.int32)
        band_starts = diagonals - self.bin
        lengths = self.lengths[passage_ids]
        patterns = self.codes.take(
            self.starts[passage_ids, None] + np.arange(self.longest), mode="clip"
        )
        text = codes.take(
            band_starts[:, None] + np.arange(self.longest + len(steps)), mode="clip"
        )
        costs = np.zeros((len(passage_ids), len(steps)), np.int32)
        for row in range(lengths.max()):
            next_costs = costs + (
                text[:, row : row + len(steps)] != patterns[:, row, None]
            )
            np.minimum(next_costs[:, :-1], costs[:, 1:] + 1, out=next_costs[:, :-1])
            next_costs = np.minimum.accumulate(next_costs - steps, axis=1) + steps
            costs = np.where(row < lengths[:, None], next_costs, costs)
        return costs.min(axis=1), band_starts + costs.argmin(axis=1) + lengths

    def matches(self, codes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield (passage, edit distance, end offset) for each match within the edit budget."""
        for bands in self.dense_bands(hash_char_ngrams(codes, self.gram, 32)):
            passage_ids, diagonals = bands.T
            edits, ends = self.align(codes, passage_ids, diagonals)
            is_match = edits <= self.budgets[passage_ids]
            yield from zip(
                passage_ids[is_match].tolist(),
                edits[is_match].tolist(),
                ends[is_match].tolist(),
            )

    def leaks(
        self, texts: Sequence[str]
    ) -> Iterator[tuple[int, int | None, int, int, int]]:
        """Yield (text index, item id, min edits, start, end), spanning all matched passages."""
        padding = np.zeros(3 * self.bin, np.uint32)
        parts = [part for text in texts for part in (padding, fold_text(text)[0])]
        starts = lengths_to_offsets([len(part) for part in parts])[1::2]
        leaks_by_row: dict[int, dict[int | None, tuple[int, int, int]]] = {}
        for passage_id, edits, end in self.matches(np.concatenate([*parts, padding])):
            start = end - self.lengths[passage_id]
            item_id = self.item_ids[passage_id]
            items = leaks_by_row.setdefault(np.searchsorted(starts, end) - 1, {})
            min_edits, first, last = items.get(item_id, (edits, start, end))
            items[item_id] = min(min_edits, edits), min(first, start), max(last, end)
        for row, items in leaks_by_row.items():
            source_offsets = np.flatnonzero(fold_text(texts[row])[1])
            for item_id, (edits, start, end) in items.items():
                first, last = source_offsets.take(
                    np.array([start, end - 1]) - starts[row], mode="clip"
                )
                yield row, item_id, edits, first, last + 1


def _select_benchmark_items(benchmark: DataFrame) -> DataFrame:
    return benchmark.select(F.col("item_id").cast("long"), sanitize_text())


def unchecked_items(benchmark: DataFrame, rule: LeakRule = LeakRule()) -> DataFrame:
    """Return ``item_id`` and ``text`` of items too short to search for, treating null as empty."""

    def emit_if_too_short(item_id: int, text: str) -> list[tuple]:
        return [(item_id, text)] if next(rule.stretches(text), None) is None else []

    return flat_map_rows(
        _select_benchmark_items(benchmark),
        emit_if_too_short,
        "item_id long, text string",
    )


def _iter_segments(benchmark: DataFrame, rule: LeakRule) -> Iterator[Segment]:
    num_skipped = 0
    for item_id, text in _select_benchmark_items(benchmark).toLocalIterator():
        segments = [(item_id, codes) for codes in rule.stretches(text)]
        num_skipped += not segments
        yield from segments
    if num_skipped:
        log.warning(
            "%d benchmark items are too short to find; see unchecked_items", num_skipped
        )


def _iter_blocks(segments: Iterable[Segment]) -> Iterator[list[Segment]]:
    block, size = [], 0
    for item_id, codes in segments:
        if block and size + len(codes) > BLOCK_CHARACTERS:
            yield block
            block, size = [], 0
        block.append((item_id, codes))
        size += len(codes)
    if block:
        yield block


def _scan_chunk(index: Broadcast, piece: pa.RecordBatch) -> list:
    doc_ids = piece["doc_id"].to_pylist()
    leaks = index.value.leaks(piece["text"].to_pylist())
    return list(zip(*((doc_ids[row], *leak) for row, *leak in leaks)))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return one row per ``doc_id`` and leaked ``item_id``, with ``edits``, ``start`` and ``end``.

    ``benchmark`` must have ``item_id`` and ``text``. ``edits`` is the edit distance of the closest
    passage. The span covers all matching passages, in code points of the original text, and is
    accurate to within the edit budget. Null and empty texts never match on either side. Duplicate
    rows produce one result, and null ids are reported like any other. Long texts are not truncated,
    other columns are ignored, and empty input produces empty output.
    """
    spark = docs.sparkSession
    texts = select_id_and_text(docs)
    leak_dfs = [small_table(spark, [], _LEAKS_SCHEMA)]
    for block in _iter_blocks(_iter_segments(benchmark, rule)):
        index = spark.sparkContext.broadcast(PassageIndex(block, rule))
        leak_dfs.append(
            stage(map_chunks(texts, partial(_scan_chunk, index), _LEAKS_SCHEMA))
        )
        index.destroy()
    agg_exprs = (
        F.min("edits").alias("edits"),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
    )
    return (
        reduce(DataFrame.union, leak_dfs).groupBy("doc_id", "item_id").agg(*agg_exprs)
    )


def remove_contaminated_docs(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the documents flagged by ``find_leaks``, preserving all columns.

    Rows with a null id cannot be identified, so they are always kept.
    """
    return exclude_ids(docs, find_leaks(docs, benchmark, rule))
