"""Byte-level BPE encoding and decoding in batched NumPy merge rounds.

The distinct words of a batch are stored in one flat symbol array. The rank of each adjacent pair is
found by binary search over the sorted pair keys. Each round merges the lowest-ranked pairs of every
word; only pairs next to a merge are looked up again, and finished words are removed from the array.
Words are first split between bytes that no merge joins, so very long words need few rounds.
No shuffle is required, and only the vocabulary is broadcast.
"""

from __future__ import annotations

import json
import os
import re
from base64 import b64decode
from collections.abc import Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hamsift.llm.batches import (
    code_points,
    select_id_and_text,
    map_chunks,
    lengths_to_offsets,
    concat_ranges,
)
from hamsift.llm.word_breaks import word_starts
from hamsift.sizing import MAX_LOOKUP_ROWS

DEFAULT_FILE = "byte_bpe_50k.json"

_NO_MERGE = np.iinfo(np.int32).max


def byte_characters() -> list[str]:
    """Return the character that represents each byte in a vocabulary file."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    substitutes = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(substitutes)) for byte in range(256)
    ]


def _find_last_merge(token: str, ranks: dict[str, int]) -> list[str]:
    """Return the unique pair that produces the token, found by running BPE on its symbols."""
    parts = list(token)
    while len(parts) > 2:
        pair_ranks = [
            ranks.get(left + right, _NO_MERGE) for left, right in pairwise(parts)
        ]
        idx = pair_ranks.index(min(pair_ranks))
        parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
        if parts[idx] not in ranks:
            raise ValueError(f"no merges lead to the token of rank {ranks[token]}")
    return parts


def _config_from_ranks(lines: Sequence[bytes]) -> dict:
    """Build a tokenizer config from lines that each contain a base64 token and its rank."""
    characters = byte_characters()
    ranks = {
        "".join(characters[byte] for byte in b64decode(token)): int(rank)
        for token, rank in map(bytes.split, filter(None, lines))
    }
    merges = [
        _find_last_merge(token, ranks)
        for token in sorted(ranks, key=ranks.get)
        if len(token) > 1
    ]
    model = {"type": "BPE", "vocab": ranks, "merges": merges}
    return {"model": model, "pre_tokenizer": {"type": "ByteLevel"}}


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_flags = ("lstrip", "rstrip", "single_word")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in options)
        or any(
            token.get(flag)
            for token in config.get("added_tokens", ())
            for flag in token_flags
        )
    ):
        raise ValueError("only plain byte-level BPE is supported")
    if max(len(model["vocab"]), len(model["merges"])) > MAX_LOOKUP_ROWS:
        raise ValueError("the vocabulary is too large to broadcast")


class BytePairTokenizer:
    """A byte-level BPE tokenizer, configured in the JSON format of the tokenizers library."""

    def __init__(self, config: dict) -> None:
        _check_supported(config)
        vocabulary = config["model"]["vocab"]
        characters = byte_characters()
        self._byte_ids = np.array(
            [vocabulary[character] for character in characters], np.int32
        )
        self._special = {
            entry["content"]: entry["id"] for entry in config.get("added_tokens", ())
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._splitter = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        triples = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges]
        left, right, self._merged = np.array(triples, np.int64).reshape(-1, 3).T
        order = np.argsort(left << 32 | right)
        self._keys = np.append((left << 32 | right)[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, _NO_MERGE).astype(np.int32)

        char_to_byte = {
            character: bytes([byte]) for byte, character in enumerate(characters)
        }
        tokens = [b""] * (max([*vocabulary.values(), *self._special.values()]) + 1)
        for token, token_id in vocabulary.items():
            tokens[token_id] = b"".join(
                char_to_byte.get(c) or c.encode() for c in token
            )
        for token, token_id in self._special.items():
            tokens[token_id] = token.encode()
        self._tokens = pa.array(tokens, pa.large_binary())

        boundary_bytes = [
            (token[0], token[-1]) if token else (0, 0) for token in tokens
        ]
        self._first_byte, self._last_byte = np.array(boundary_bytes, np.uint8).T
        self._joinable = np.zeros((256, 256), bool)
        self._joinable[self._last_byte[left], self._first_byte[right]] = True

        # Batched merging matches sequential merging only if merges are in dependency order.
        merge_rank = np.full(len(tokens), -1)
        merge_rank[self._merged] = np.arange(len(merges))
        if (
            np.maximum(merge_rank[left], merge_rank[right]) >= np.arange(len(merges))
        ).any():
            raise ValueError("a merge must come after the merges that make its parts")

    @classmethod
    def from_file(cls, path: str | None = None) -> BytePairTokenizer:
        """Load a tokenizer from a local file, by default ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``.

        A ``.tiktoken`` rank file specifies neither special tokens nor a pre-tokenization pattern,
        so it is loaded with no special tokens and the standard byte-level BPE pattern.
        """
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        if file.suffix == ".tiktoken":
            return cls(_config_from_ranks(file.read_bytes().splitlines()))
        return cls(json.loads(file.read_bytes()))

    def _pair_ranks(
        self, symbols: np.ndarray, word_ids: np.ndarray, idx: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of each symbol at ``idx`` paired with the next one in its word."""
        next_idx = np.minimum(idx + 1, len(symbols) - 1)
        keys = np.int64(symbols[idx]) << 32 | symbols[next_idx]
        key_idx = np.searchsorted(self._keys, keys)
        can_merge = (
            (self._keys[key_idx] == keys)
            & (next_idx > idx)
            & (word_ids[next_idx] == word_ids[idx])
        )
        return np.where(can_merge, self._ranks[key_idx], _NO_MERGE)

    def _merge(
        self, symbols: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges and return the merged symbols and word ids. ``word_ids`` must be sorted."""
        ranks = self._pair_ranks(symbols, word_ids, np.arange(len(symbols)))
        finished = [(symbols[:0], word_ids[:0])]
        while len(symbols):
            starts = np.flatnonzero(np.diff(word_ids, prepend=-1))
            sizes = np.diff(starts, append=len(word_ids))
            min_ranks = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
            active = min_ranks != _NO_MERGE
            finished.append((symbols[~active], word_ids[~active]))

            # Pairs overlap in a run of identical symbols, so merge every other pair.
            idx = np.flatnonzero(active & (ranks == min_ranks))
            run_start = np.maximum.accumulate(
                np.where(np.diff(idx, prepend=-2) > 1, idx, 0)
            )
            idx = idx[(idx - run_start) % 2 == 0]
            symbols[idx], ranks[idx], active[idx + 1] = (
                self._merged[ranks[idx]],
                -1,
                False,
            )

            remaining = np.flatnonzero(active)
            symbols = symbols[remaining]
            word_ids = word_ids[remaining]
            ranks = ranks[remaining]
            idx = np.flatnonzero(ranks < 0)
            changed = np.concatenate([idx, idx[idx > 0] - 1])
            ranks[changed] = self._pair_ranks(symbols, word_ids, changed)
        symbols, word_ids = map(np.concatenate, zip(*finished))
        order = np.argsort(word_ids, kind="stable")
        return symbols[order], word_ids[order]

    def _fragment_starts(self, symbols: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Return a mask of the symbols that can never merge with the preceding symbol."""
        is_start = np.diff(word_ids, prepend=-1) > 0
        left_bytes = self._last_byte[symbols[:-1]]
        right_bytes = self._first_byte[symbols[1:]]
        is_start[1:] |= ~self._joinable[left_bytes, right_bytes]
        return is_start

    def _words(self, texts: Sequence[str]) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize the texts, returning all words as bytes and each text's word offsets."""
        parts = [part for text in texts for part in self._splitter.split(text)]
        joined = "".join(parts)
        part_starts = lengths_to_offsets([len(part) for part in parts])
        is_start = word_starts(code_points(joined), part_starts)
        for part, start in zip(parts, part_starts.tolist()):
            if part in self._special:
                is_start[start + 1 : start + len(part)] = False
        data = joined.encode()
        starts = np.flatnonzero(is_start)
        char_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
        offsets = np.append(char_offsets[starts], len(data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
        return words, np.searchsorted(
            starts, lengths_to_offsets([len(text) for text in texts])
        )

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Encode each text as token ids. Special tokens are recognized but never added."""
        words, text_offsets = self._words(texts)
        dict_array = words.dictionary_encode()
        unique_words = dict_array.dictionary.to_pylist()
        occurrences = dict_array.indices.to_numpy()
        sizes = np.fromiter(map(len, unique_words), np.int64, len(unique_words))
        symbols = self._byte_ids[np.frombuffer(b"".join(unique_words), np.uint8)]
        word_ids = np.repeat(np.arange(len(unique_words), dtype=np.int32), sizes)
        for token, token_id in self._special.items():
            idx = np.flatnonzero(
                word_ids == dict_array.dictionary.index(token.encode()).as_py()
            )
            symbols[idx] = token_id
            symbols = np.delete(symbols, idx[1:])
            word_ids = np.delete(word_ids, idx[1:])

        is_start = self._fragment_starts(symbols, word_ids)
        symbols, fragment_ids = self._merge(
            symbols, np.cumsum(is_start, dtype=np.int32) - 1
        )
        counts = np.bincount(
            word_ids[is_start][fragment_ids], minlength=len(unique_words)
        )
        ids = symbols[
            concat_ranges(lengths_to_offsets(counts)[occurrences], counts[occurrences])
        ]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(counts[occurrences])[text_offsets], ids
        )

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each id list to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        _, offsets, data = self._tokens.take(valid_ids).fill_null(b"").buffers()
        list_offsets = lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        text_offsets = np.frombuffer(offsets, np.int64)[list_offsets].tolist()
        return [
            str(memoryview(data)[a:b], "utf-8", "replace")
            for a, b in pairwise(text_offsets)
        ]


def encode_documents(
    docs: DataFrame, tokenizer: BytePairTokenizer, round_trip: bool = False
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for every row, including duplicates and null ids.

    Null or empty text produces no tokens. ``round_trip`` also decodes the ids into a ``decoded``
    column in the same pass. When overlapping pairs tie in rank, the leftmost is merged. Long texts
    are not truncated, other columns are ignored, and empty input produces empty output.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_batch(batch: pa.RecordBatch) -> list:
        ids = tokenizer_bc.value.encode(batch["text"].to_pylist())
        return [
            batch["doc_id"],
            ids,
            *([tokenizer_bc.value.decode(ids)] if round_trip else []),
        ]

    schema = "doc_id long, token_ids array<int>" + (
        ", decoded string" if round_trip else ""
    )
    return map_chunks(select_id_and_text(docs), encode_batch, schema)


def decode_documents(encoded_df: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Decode ``token_ids``, returning ``doc_id`` and ``text`` for every row, including duplicates.

    A null list is treated as empty. Long lists are not truncated, other columns are ignored, and
    empty input produces empty output.
    """
    tokenizer_bc = encoded_df.sparkSession.sparkContext.broadcast(tokenizer)
    return map_chunks(
        encoded_df.select("doc_id", "token_ids"),
        lambda batch: [batch["doc_id"], tokenizer_bc.value.decode(batch["token_ids"])],
        "doc_id long, text string",
    )
