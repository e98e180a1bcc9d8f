"""Dictionary-encoded tokens for an Arrow batch of texts.

Stemming already requires Python. Splitting and counting there as well, processing each distinct raw
token only once, takes about half as long as Java regexes and interpreted array functions.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Multiplier for Fibonacci hashing.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenBatch:
    """Tokens for ``size`` texts. Token ``i`` is ``names[codes[i]]`` and is in row ``rows[i]``."""

    names: list[str]
    codes: np.ndarray
    rows: np.ndarray
    size: int

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        split_fn: Callable[[str], list[str]],
        normalize_fn: Callable[[str], str | None],
    ) -> TokenBatch:
        """Tokenize with ``split_fn``, then apply ``normalize_fn``, dropping tokens mapped to None."""
        token_to_id: dict[str | None, int] = {None: 0}
        get_token_id = cache(
            lambda raw_token: token_to_id.setdefault(
                normalize_fn(raw_token), len(token_to_id)
            )
        )
        token_ids, lengths = array("q"), []
        for text in texts.to_numpy(zero_copy_only=False):
            raw_tokens = split_fn(text or "")
            token_ids.fromlist(list(map(get_token_id, raw_tokens)))
            lengths.append(len(raw_tokens))
        # Assign codes in sorted vocabulary order so results do not depend on other rows in the batch.
        vocab = sorted(token_to_id.keys() - {None})
        id_to_code = np.full(len(token_to_id), -1)
        id_to_code[[token_to_id[token] for token in vocab]] = np.arange(len(vocab))
        codes = id_to_code[np.array(token_ids, int)]
        rows = np.repeat(np.arange(len(texts)), lengths)
        valid_indices = np.flatnonzero(codes >= 0)
        return cls(vocab, codes[valid_indices], rows[valid_indices], len(texts))

    @classmethod
    def of_runs(
        cls,
        texts: pa.Array,
        split_fn: Callable[[str], list[str]],
        normalize_fn: Callable[[str], str | None],
    ) -> TokenBatch:
        """Tokenize each distinct space-delimited segment once.

        Equivalent to ``of``, provided that a space is always a token boundary.
        """
        segments = pc.split_pattern(texts.fill_null(""), " ")
        encoded = segments.flatten().dictionary_encode()
        segment_batch = cls.of(encoded.dictionary, split_fn, normalize_fn)
        segment_ids = encoded.indices.to_numpy()
        token_counts = np.bincount(segment_batch.rows, minlength=segment_batch.size)
        lengths = token_counts[segment_ids]
        indices = np.arange(lengths.sum()) + (
            token_counts.cumsum()[segment_ids] - lengths.cumsum()
        ).repeat(lengths)
        rows = (
            np.arange(len(texts))
            .repeat(segments.value_lengths().to_numpy())
            .repeat(lengths)
        )
        return cls(segment_batch.names, segment_batch.codes[indices], rows, len(texts))

    @classmethod
    def of_lines(cls, lines: pa.Array) -> TokenBatch:
        """Deserialize a batch from the output of ``TokenBatch.lines``."""
        parts = pc.split_pattern(lines, " ")
        is_token = np.ones(len(parts.values), bool)
        is_token[parts.offsets.to_numpy()[:-1]] = False
        encoded = parts.values.filter(is_token).dictionary_encode()
        sort_order = pc.sort_indices(encoded.dictionary)
        codes = sort_order.to_numpy().argsort()[encoded.indices.to_numpy()]
        rows = np.arange(len(lines)).repeat(parts.value_lengths().to_numpy() - 1)
        vocab = (
            encoded.dictionary.take(sort_order).to_numpy(zero_copy_only=False).tolist()
        )
        return cls(vocab, codes, rows, len(lines))

    def lines(self) -> pa.Array:
        """Serialize each row as a string of space-prefixed tokens. Tokens must not contain spaces."""
        return pc.binary_join(
            self.lists(pa.array([" " + token for token in self.names], pa.string())), ""
        )

    def only(self, vocab_mask: np.ndarray) -> TokenBatch:
        """Filter tokens with a boolean mask over the vocabulary."""
        indices = np.flatnonzero(vocab_mask[self.codes])
        return TokenBatch(
            self.names, self.codes[indices], self.rows[indices], self.size
        )

    def of_texts(self, row_mask: np.ndarray) -> TokenBatch:
        """Filter tokens with a boolean mask over the rows."""
        indices = np.flatnonzero(row_mask[self.rows])
        return TokenBatch(
            self.names, self.codes[indices], self.rows[indices], self.size
        )

    def _by_text(self, rows: np.ndarray, values: pa.Array) -> pa.ListArray:
        offsets = rows.searchsorted(np.arange(self.size + 1))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), values)

    def lists(self, vocab_values: pa.Array | None = None) -> pa.ListArray:
        """Return each row's tokens in order, mapped to ``vocab_values`` if provided."""
        values = (
            pa.array(self.names, pa.string()) if vocab_values is None else vocab_values
        )
        return self._by_text(self.rows, values.take(self.codes))

    def term_counts(
        self,
        prefix: str = "",
        extra_counts: Mapping[str, np.ndarray | int] | None = None,
    ) -> pa.ListArray:
        """Count each row's unigrams and bigrams, as structs of ``name`` and ``occurrences``.

        ``extra_counts`` maps additional feature names to per-row counts; these are not prefixed.
        """
        extra_counts = extra_counts or {}
        heads = pa.array(
            [*(prefix + token for token in self.names), *extra_counts], pa.string()
        )
        tails = pa.array(["", *(" " + token for token in self.names)])
        shape = max(self.size, 1), max(len(heads), 1), len(tails)
        unigram_keys = np.ravel_multi_index((self.rows, self.codes, 0), shape)
        keys = [
            unigram_keys,
            (unigram_keys[:-1] + self.codes[1:] + 1)[self.rows[:-1] == self.rows[1:]],
        ]
        for head_idx, counts in enumerate(extra_counts.values(), start=len(self.names)):
            keys.append(
                np.ravel_multi_index((np.arange(self.size), head_idx, 0), shape).repeat(
                    counts
                )
            )
        unique_keys, occurrences = np.unique(np.concatenate(keys), return_counts=True)
        rows, head_idx, tail_idx = np.unravel_index(unique_keys, shape)
        terms = pc.binary_join_element_wise(
            heads.take(head_idx), tails.take(tail_idx), ""
        )
        term_freqs = pa.StructArray.from_arrays(
            [terms, occurrences], ["name", "occurrences"]
        )
        return self._by_text(rows, term_freqs)

    def terms(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row and both codes of each unigram and bigram. A unigram's second code is -1."""
        bigram_starts = np.flatnonzero(self.rows[:-1] == self.rows[1:])
        second_codes = np.append(
            np.full(len(self.codes), -1), self.codes[bigram_starts + 1]
        )
        rows, first_codes = (
            np.append(values, values[bigram_starts])
            for values in (self.rows, self.codes)
        )
        return rows, first_codes, second_codes

    def term_slots(self, num_buckets: int) -> np.ndarray:
        """Hash each of the ``terms`` to a bucket index that is stable across batches."""
        token_hashes = np.array(
            [*(zlib.crc32(token.encode()) for token in self.names), 0], np.uint64
        )
        _, first_codes, second_codes = self.terms()
        term_hashes = (
            token_hashes[first_codes] * _GOLDEN_RATIO_64 + token_hashes[second_codes]
        ) * _GOLDEN_RATIO_64 >> 32
        return term_hashes.astype(np.intp) % num_buckets

    def term_texts(self, bucket_mask: np.ndarray, prefix: str = "") -> pa.StructArray:
        """Return ``name`` and document frequency (``occurrences``) for terms in selected buckets."""
        indices = np.flatnonzero(bucket_mask[self.term_slots(len(bucket_mask))])
        rows, first_codes, second_codes = (values[indices] for values in self.terms())
        shape = len(self.names) + 1, len(self.names) + 1, max(self.size, 1)
        keys = np.sort(
            np.ravel_multi_index((first_codes, second_codes + 1, rows), shape)
        )
        unique_keys = keys[np.diff(keys, prepend=-1) > 0]
        term_keys, doc_freqs = np.unique(unique_keys // shape[2], return_counts=True)
        head_idx, tail_idx = np.divmod(term_keys, shape[1])
        terms = [
            prefix
            + self.names[first]
            + (f" {self.names[second - 1]}" if second else "")
            for first, second in zip(head_idx.tolist(), tail_idx.tolist())
        ]
        arrays = pa.array(terms, pa.string()), doc_freqs
        return pa.StructArray.from_arrays(arrays, ["name", "occurrences"])
