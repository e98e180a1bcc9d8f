"""Word shingling, partitioning of shingles into segments, and exact Jaccard comparison.

If two sets have a Jaccard similarity of at least t, their symmetric difference is at most
(1 - t) / t times the size of the smaller set. Partition the shingle universe into segments and
assign each a probe depth of 0, 1 or 2, with a sum above that bound. Then in some segment the sets
differ by less than its depth: they are either equal there or differ by a single shingle deletion
(Deng, Li, Wen and Feng, 2015).
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from hamsift.llm.batches import hash_strings, mixed

_BAND_RATIO = Fraction(3, 2)
_COLUMN_BATCH_SIZE = 2048


class Band(NamedTuple):
    """Partitioning parameters for one shingle set within a size band."""

    band: int
    segments: int
    needed: int  # total probe depth required to guarantee that every match is found


def allocate_probe_depths(
    exact_costs: np.ndarray, near_costs: np.ndarray, total_depth: int
) -> np.ndarray:
    """Greedily allocate ``total_depth`` to the segments where it adds the fewest candidates.

    Depth 1 costs a segment's ``exact_costs``; depth 2 additionally costs its ``near_costs``.
    """
    marginal_costs = np.column_stack(
        [exact_costs, np.maximum(exact_costs, near_costs)]
    ).ravel()
    cheapest = np.argsort(marginal_costs, kind="stable")[:total_depth]
    return np.bincount(cheapest // 2, minlength=len(exact_costs))


class Shingling:
    """Builds sets of ``words``-word shingles, which match at Jaccard similarity >= ``threshold``."""

    def __init__(self, words: int, threshold: float) -> None:
        self.words = words
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        if words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must lie in (0, 1]"
            )
        ratio = max(_BAND_RATIO, 1 / self.threshold)
        self._tops = [1]
        while self._tops[-1] < 2**31:
            self._tops.append(math.ceil(self._tops[-1] * ratio))

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(zip(*(words[i:] for i in range(min(self.words, len(words))))))

    def hashes(self, text: bytes) -> np.ndarray:
        """Return the distinct 64-bit shingle hashes in ascending order."""
        word_hashes = hash_strings(text.lower().split())
        if not len(word_hashes):
            return word_hashes
        hashes = np.zeros(max(len(word_hashes) - self.words + 1, 1), np.uint64)
        for i in range(min(self.words, len(word_hashes))):
            hashes *= np.uint64(0x9E3779B97F4A7C15)
            hashes += word_hashes[i : i + len(hashes)]
        hashes.sort()
        return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]

    def _reach(self, size: int) -> int:
        """Return the maximum symmetric difference of matching sets, given the smaller set's size."""
        return size * self.threshold.denominator // self.threshold.numerator - size

    def bands(self, size: int) -> list[Band]:
        """Return a set's one or two size bands. A pair is compared in the smaller set's band.

        Each band has slightly more segments than its largest sets require, so even those sets can
        skip their empty and high-frequency segments.
        """
        min_match_size = -(
            -size * self.threshold.numerator // self.threshold.denominator
        )
        min_band = bisect_left(self._tops, min_match_size)
        max_band = bisect_left(self._tops, size)
        return [
            Band(
                band,
                self._reach(max_size) * 9 // 8 + 2,
                self._reach(min(size, max_size)) + 1,
            )
            for band, max_size in enumerate(
                self._tops[min_band : max_band + 1], min_band
            )
            if size
        ]

    @staticmethod
    def segments_of(hashes: np.ndarray, band: Band) -> np.ndarray:
        return ((hashes >> 32) * np.uint64(band.segments) >> 32).astype(np.int32)

    def segment_keys(self, hashes: np.ndarray, band: Band) -> np.ndarray:
        """Return one key per segment. Keys are sums, so deleting a shingle subtracts its hash."""
        base = (band.band + 1) << 32
        keys = mixed(np.arange(base, base + band.segments, dtype=np.uint64))
        np.add.at(keys, self.segments_of(hashes, band), hashes)
        return keys.view(np.int64)

    def _reaches(
        self, overlap: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray | bool:
        return (
            overlap * self.threshold.denominator
            >= (total_size - overlap) * self.threshold.numerator
        )

    def linked(self, text: bytes, other: bytes) -> bool:
        """Return whether two non-blank texts meet the threshold, comparing unhashed shingles."""
        left = self.shingles(text)
        right = self.shingles(other)
        return self._reaches(len(left & right), len(left) + len(right))

    def link_matrix(
        self, texts: Sequence[bytes], rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        """Evaluate ``linked`` between the texts at ``rows`` and ``columns``, excluding self-pairs."""
        vocabulary: dict[tuple[bytes, ...], int] = {}
        ids_by_text = [
            [vocabulary.setdefault(s, len(vocabulary)) for s in self.shingles(t)]
            for t in texts
        ]
        sizes = np.array([len(ids) for ids in ids_by_text])
        shingle_ids = np.concatenate(ids_by_text)
        is_shared = np.bincount(shingle_ids) > 1
        text_idx = np.repeat(np.arange(len(texts)), sizes)[is_shared[shingle_ids]]
        shingle_ids = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
        overlap = np.zeros((len(rows), len(columns)), np.int64)
        n_shared = is_shared.sum()
        for start in range(0, n_shared, _COLUMN_BATCH_SIZE):
            incidence = np.zeros(
                (len(texts), min(_COLUMN_BATCH_SIZE, n_shared - start)), np.float32
            )
            in_batch = (shingle_ids >= start) & (
                shingle_ids < start + _COLUMN_BATCH_SIZE
            )
            incidence[text_idx[in_batch], shingle_ids[in_batch] - start] = 1
            overlap += (incidence[rows] @ incidence[columns].T).astype(np.int64)
        is_distinct_pair = rows[:, None] != columns
        return is_distinct_pair & self._reaches(
            overlap, sizes[rows, None] + sizes[columns]
        )
