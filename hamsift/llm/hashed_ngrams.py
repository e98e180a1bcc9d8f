"""Compute the CRC-32 of every word n-gram in a batch of texts without materializing the n-grams.

CRC-32 is linear: the checksum of ``a + b`` is the checksum of ``b`` XOR the checksum of ``a``
shifted by ``len(b)`` zero bytes. Only the distinct words are therefore hashed, and each n-gram's
checksum is derived from that of its (n - 1)-gram prefix with four table lookups.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa

from hamsift.llm.batches import SPACE, lengths_to_offsets

# Words consist of digits, letters and any non-ASCII bytes; A to Z are lowercased.
_WORD_BYTES = (string.digits + string.ascii_letters).encode() + bytes(
    range(0x80, 0x100)
)
_CASE_FOLD_TABLE = bytes(
    byte if byte in _WORD_BYTES else SPACE for byte in range(256)
).lower()
# Maximum shift in bytes covered by the lookup tables. Longer words are rare and hashed directly.
_MAX_CRC_SHIFT = 63


@cache
def _crc_shift_tables() -> np.ndarray:
    """Build CRC shift tables, indexed by checksum byte position, then shift length and byte value."""
    tables = np.empty((4, _MAX_CRC_SHIFT + 1, 256), np.uint32)
    for byte_pos, length in np.ndindex(tables.shape[:2]):
        shifted = [
            zlib.crc32(bytes(length), byte << 8 * byte_pos) for byte in range(256)
        ]
        tables[byte_pos, length] = np.array(shifted, np.uint32) ^ np.uint32(shifted[0])
    return tables.reshape(4, -1)


def _shift_checksums(checksums: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
    row_offsets = np.minimum(lengths, _MAX_CRC_SHIFT) << 8
    crc_bytes = checksums.astype("<u4").view(np.uint8)
    shifted = np.zeros(len(checksums), np.uint32)
    for byte_pos, table in enumerate(_crc_shift_tables()):
        shifted ^= table.take(row_offsets + crc_bytes[byte_pos::4].astype(np.intp))
    return shifted


class WordBatch:
    """The words of a batch of UTF-8 texts; text ``i`` spans words ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        normalized = b" ".join([b"", *texts, b""]).translate(_CASE_FOLD_TABLE)
        in_word = np.frombuffer(normalized, np.uint8) != SPACE
        starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
        self.offsets = starts.searchsorted(
            lengths_to_offsets([len(text) + 1 for text in texts])
        )
        self._lengths = ends - starts
        buffers = lengths_to_offsets(self._lengths), normalized.translate(None, b" ")
        words = pa.Array.from_buffers(
            pa.large_binary(), len(starts), [None, *map(pa.py_buffer, buffers)]
        ).dictionary_encode()
        self._distinct = words.dictionary.to_pylist()
        self._numbers = words.indices.to_numpy()

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def _checksums(self, prefix: bytes) -> np.ndarray:
        seeds = [zlib.crc32(prefix)] * len(self._distinct)
        return np.fromiter(map(zlib.crc32, self._distinct, seeds), np.uint32).take(
            self._numbers
        )

    def buckets(self, max_n: int, num_buckets: int) -> Iterator[np.ndarray]:
        """For n from 1 to ``max_n``, yield the hash bucket of the n-gram ending at each word.

        The words of an n-gram are joined by single spaces. Positions too early in a text to end an
        n-gram get the out-of-range sentinel ``num_buckets``.
        """
        checksums = self._checksums(b"")
        suffix_checksums = self._checksums(b" ")
        long_word_idx = np.flatnonzero(self._lengths >= _MAX_CRC_SHIFT).tolist()
        for n in range(1, max_n + 1):
            if n > 1:
                prefix_checksums = np.roll(checksums, 1)
                checksums = (
                    _shift_checksums(prefix_checksums, self._lengths + 1)
                    ^ suffix_checksums
                )
                for i in long_word_idx:
                    word = self._distinct[self._numbers[i]]
                    checksums[i] = zlib.crc32(b" " + word, int(prefix_checksums[i]))
            bucket_ids = checksums - checksums // np.uint32(num_buckets) * np.uint32(
                num_buckets
            )
            incomplete_idx = (self.offsets[:, None] + np.arange(n - 1)).ravel()
            bucket_ids[incomplete_idx[incomplete_idx < len(bucket_ids)]] = num_buckets
            yield bucket_ids
