"""Content-defined chunking of text into phrases at minimisers, so equal strings split identically.

In each span of ``width`` consecutive short n-grams, the leftmost one with the minimum hash marks a
cut point. Every span inside a window, from the first to the last, selects its cut point using only
that window's bytes. The phrases between the first and last cut points form the window's core, and
the bytes before and after the core are its flanks.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

_POSITION_MASK = np.uint64(0xFFFFFFFF)


class WindowRuns(NamedTuple):
    """Runs of consecutive windows that share the same core."""

    start: np.ndarray  # byte offset of the first window
    windows: np.ndarray
    lead: np.ndarray  # byte offset of the core, relative to start
    core: np.ndarray  # core length in bytes
    phrases: np.ndarray  # number of phrases in the core


@dataclass(frozen=True)
class PhraseParser:
    """Split text into phrases for windows of ``length`` bytes; texts must be at least that long."""

    length: int

    def __post_init__(self) -> None:
        if self.length < 2:
            raise ValueError("a repeat must be at least 2 bytes long")

    @property
    def width(self) -> int:
        return max(self.length // 3, 1)

    @property
    def gram(self) -> int:
        return min(self.width, 8)

    @property
    def shortest_core(self) -> int:
        return self.length - self.gram - 2 * (self.width - 1)

    def _minimisers(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the cut points and the start offset of the first span that selects each one."""
        ngrams = np.ndarray(
            len(text) - self.gram + 1, "<u8", text + bytes(8), strides=(1,)
        )
        keys = ngrams & np.uint64(2 ** (8 * self.gram) - 1)
        keys *= np.uint64(0x9E3779B97F4A7C15)
        keys &= ~_POSITION_MASK
        keys |= np.arange(len(keys), dtype=np.uint64)
        span_width = 1
        while span_width < self.width:
            step = min(span_width, self.width - span_width)
            keys = np.minimum(keys[:-step], keys[step:])
            span_width = span_width + step
        span_starts = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1])
        return (keys[span_starts] & _POSITION_MASK).astype(np.int64), span_starts

    def cuts(self, text: bytes) -> np.ndarray:
        return self._minimisers(text)[0]

    def runs(self, text: bytes) -> tuple[WindowRuns, np.ndarray, np.ndarray]:
        """Return all window runs, with each core's level and the start offset of its second half.

        The halves are the first and last ``2 ** level`` phrases; together they cover the core.
        """
        cuts, span_starts = self._minimisers(text)
        n_windows = len(text) - self.length + 1
        last_span_offset = self.length - self.gram - self.width + 1
        starts = np.union1d(span_starts, span_starts - last_span_offset)
        starts = starts[(starts >= 0) & (starts < n_windows)]
        first = np.searchsorted(span_starts, starts, "right") - 1
        last = np.searchsorted(span_starts, starts + last_span_offset, "right") - 1
        run_lengths = np.diff(starts, append=n_windows)
        runs = WindowRuns(
            starts,
            run_lengths,
            cuts[first] - starts,
            cuts[last] - cuts[first],
            last - first,
        )
        level = np.frexp(runs.phrases)[1] - 1
        return runs, level, cuts[last - 2**level]

    def _flanks(self, text: bytes, runs: WindowRuns) -> tuple[list[bytes], list[int]]:
        """Return each run's flanks and a hash seed encoding its core's phrase count and offset."""
        core_start = runs.start + runs.lead
        end = runs.start + runs.windows - 1 + self.length
        bounds = (
            offsets.tolist()
            for offsets in (runs.start, core_start, core_start + runs.core, end)
        )
        seeds = np.int64(runs.phrases) << 32 | runs.lead
        return [text[a:b] + text[c:d] for a, b, c, d in zip(*bounds)], seeds.tolist()

    def flank_hashes(self, text: bytes, runs: WindowRuns) -> np.ndarray:
        """Hash each run's flanks, seeded with its core's phrase count and offset."""
        hashes = map(xxh3_64_intdigest, *self._flanks(text, runs))
        return np.fromiter(hashes, np.uint64).view(np.int64)

    def window_hashes(self, text: bytes, runs: WindowRuns) -> np.ndarray:
        """Compute the flank hash of each individual window in the runs."""
        sizes = (self.length - runs.core).tolist()
        hashes = [
            xxh3_64_intdigest(flanks[offset : offset + size], seed - offset)
            for flanks, seed, size in zip(*self._flanks(text, runs), sizes)
            for offset in range(len(flanks) - size + 1)
        ]
        return np.fromiter(hashes, np.uint64).view(np.int64)
