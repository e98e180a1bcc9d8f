"""Count BPE tokens, with a fast path for whole tokens.

Most pre-tokens in natural text are a single vocabulary token. Vocabulary membership alone is not
sufficient, though, because the merges may encode a token's string as other pieces. Every vocabulary
string is therefore encoded once up front, and those that yield one token are recorded as whole
tokens. Matching pre-tokens count as 1 via a hash lookup. Only the rest go through BPE merging, once
per distinct value. There is no shuffle, and only the vocabulary is broadcast.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from abc import ABC, abstractmethod
from base64 import b64decode
from collections.abc import Callable, Iterable, Sequence
from functools import partial
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hamsift.llm.batches import select_id_and_text, map_chunks, lengths_to_offsets
from hamsift.llm.bpe import byte_characters
from hamsift.llm.piece_models import SentencePieceModel, parse_sentencepiece_model
from hamsift.llm.pretokens import (
    PreTokens,
    get_pre_tokenizer,
    marked_words,
    verbatim_words,
)
from hamsift.sizing import broadcast_model

Pair = tuple[int, int]
Token = TypeVar("Token", str, bytes)

DEFAULT_FILE = "word_bpe_49k.json"

# Per-worker token count cache limits: max entries and max bytes per word (about 40 MB in total).
_REMEMBERED_WORDS, _REMEMBERED_BYTES = 1 << 19, 32
_GONE, _RAW_BYTE = -1, -2


class TokenCounts(NamedTuple):
    """Per-text counts of tokens, pre-tokens, and pre-tokens that needed no merging."""

    n_tokens: np.ndarray
    n_pretokens: np.ndarray
    n_whole: np.ndarray


def _check_supported(config: dict) -> None:
    model = config["model"]
    added_tokens = config.get("added_tokens", ())
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    unsupported_flags = (
        "lstrip",
        "rstrip",
        "single_word",
        *(["normalized"] * bool(config.get("normalizer"))),
    )
    if (
        model.get("type") != "BPE"
        or any(model.get(option) for option in unsupported_options)
        or any(token.get(flag) for token in added_tokens for flag in unsupported_flags)
    ):
        raise ValueError("only BPE on bytes, with or without word ends, is supported")


def _build_merge_pairs(ids: dict[Token, int]) -> dict[Pair, Token]:
    """Map pairs of token ids to their concatenation, wherever that is also in the vocabulary."""
    return {
        (ids[token[:i]], ids[token[i:]]): token
        for token in ids
        for i in range(1, len(token))
        if token[:i] in ids and token[i:] in ids
    }


class WholeTokenCounter(ABC):
    """Base class for BPE token counters; ``whole_tokens`` are verified to need no merging.

    ``ranks`` maps a symbol pair to its merge priority, and ``merged`` to the resulting symbol.
    """

    def __init__(
        self,
        vocabulary: Iterable[bytes],
        ranks: dict[Pair, float],
        merged: dict[Pair, int],
        cut: Callable[[Sequence[str]], PreTokens],
        special: Iterable[str] = (),
    ) -> None:
        self._ranks = ranks
        self._merged = merged
        self._cut = cut
        longest_first = sorted(special, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._remembered: dict[bytes, int] = {}
        whole_tokens = [
            word for word in vocabulary if word and self.merged_size(word) == 1
        ]
        self.whole_tokens = pa.array(whole_tokens, pa.large_binary())

    @staticmethod
    def from_file(path: str | None = None) -> WholeTokenCounter:
        """Load a counter from a local ``.json``, ``.model`` or ``.tiktoken`` file.

        Defaults to ``DEFAULT_FILE`` in the ``$TOKENIZER_DIR`` directory.
        """
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        if file.suffix == ".model":
            return SentencePieceCounter(parse_sentencepiece_model(file.read_bytes()))
        if file.suffix == ".tiktoken":
            lines = map(bytes.split, filter(None, file.read_bytes().splitlines()))
            return TiktokenCounter(
                {b64decode(token): int(rank) for token, rank in lines}
            )
        return TokenCounter(json.loads(file.read_bytes()))

    @abstractmethod
    def _symbols(self, word: bytes) -> list[int]:
        """Return a pre-token's symbol ids before any merges."""

    def merged_size(self, word: bytes) -> int:
        """Return a pre-token's token count after all merges (lowest rank first, then leftmost).

        A priority queue of pairs keeps this O(n log n) for very long words.
        """
        symbols = [*self._symbols(word), _GONE]
        n_tokens = len(symbols) - 1
        get_rank = self._ranks.get
        prev_idx = list(range(-1, n_tokens))
        next_idx = list(range(1, n_tokens + 1))
        pair_ranks = enumerate(map(get_rank, pairwise(symbols)))
        heap = sorted((rank, i) for i, rank in pair_ranks if rank is not None)
        while heap:
            rank, i = heapq.heappop(heap)
            if get_rank(pair := (symbols[i], symbols[next_idx[i]])) != rank:
                continue
            symbols[i], symbols[next_idx[i]], n_tokens = (
                self._merged[pair],
                _GONE,
                n_tokens - 1,
            )
            next_idx[i] = next_idx[next_idx[i]]
            prev_idx[next_idx[i]] = i
            for left, right in ((prev_idx[i], i), (i, next_idx[i])):
                if (rank := get_rank((symbols[left], symbols[right]))) is not None:
                    heapq.heappush(heap, (rank, left))
        return n_tokens

    def _newly_merged(self, word: bytes) -> int:
        n_tokens = self.merged_size(word)
        if len(self._remembered) >= _REMEMBERED_WORDS:
            self._remembered.clear()
        if len(word) <= _REMEMBERED_BYTES:
            self._remembered[word] = n_tokens
        return n_tokens

    def count(self, texts: Sequence[str]) -> TokenCounts:
        """Count tokens per text. Special tokens in the text count as one each; none are added."""
        segments = [self._special.split(text) for text in texts]
        n_segments = np.array(list(map(len, segments)), np.int64)
        words, offsets = self._cut(
            [segment for text_segments in segments for segment in text_segments]
        )
        encoded = words.dictionary_encode()
        text_offsets = offsets[lengths_to_offsets(n_segments)]

        is_whole = pc.is_in(encoded.dictionary, self.whole_tokens).to_numpy(
            zero_copy_only=False
        )
        counts = is_whole.astype(np.int64)
        words_to_merge = encoded.dictionary.filter(~is_whole).to_pylist()
        counts[~is_whole] = [
            self._remembered.get(word) or self._newly_merged(word)
            for word in words_to_merge
        ]

        def sum_per_text(word_values: np.ndarray) -> np.ndarray:
            return np.diff(
                lengths_to_offsets(word_values.take(encoded.indices.to_numpy()))[
                    text_offsets
                ]
            )

        return TokenCounts(
            sum_per_text(counts) + n_segments - 1,
            np.diff(text_offsets),
            sum_per_text(is_whole),
        )


class TokenCounter(WholeTokenCounter):
    """Token counter for byte-level BPE in the Hugging Face tokenizers JSON format."""

    def __init__(self, config: dict) -> None:
        _check_supported(config)
        model, chars = config["model"], byte_characters()
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self._inner_ids = [vocabulary[char] for char in chars]
        self._final_ids = [vocabulary[char + suffix] for char in chars]
        merges = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        ]
        pairs = [(vocabulary[a], vocabulary[b]) for a, b in merges]
        char_to_byte = {char: byte for byte, char in enumerate(chars)}
        stems = (
            token.removesuffix(suffix) for token in vocabulary if token.endswith(suffix)
        )
        super().__init__(
            (
                bytes(map(char_to_byte.get, stem))
                for stem in stems
                if char_to_byte.keys() >= set(stem)
            ),
            ranks={pair: rank for rank, pair in enumerate(pairs)},
            merged={pair: vocabulary[a + b] for pair, (a, b) in zip(pairs, merges)},
            cut=get_pre_tokenizer(config),
            special=(token["content"] for token in config.get("added_tokens", ())),
        )

    def _symbols(self, word: bytes) -> list[int]:
        return [
            *(self._inner_ids[byte] for byte in word[:-1]),
            self._final_ids[word[-1]],
        ]


class SentencePieceCounter(WholeTokenCounter):
    """Token counter for SentencePiece BPE.

    Any two pieces whose concatenation is also a piece are merged, highest score first. Unknown
    characters use byte fallback. Control token strings are treated as plain text.
    """

    def __init__(self, model: SentencePieceModel) -> None:
        self._ids = ids = {piece: i for i, piece in enumerate(model.scores)}
        merge_pairs = _build_merge_pairs(ids)
        super().__init__(
            map(str.encode, ids),
            ranks={pair: -model.scores[piece] for pair, piece in merge_pairs.items()},
            merged={pair: ids[piece] for pair, piece in merge_pairs.items()},
            cut=partial(marked_words, leading_space=model.leading_space),
        )

    def _symbols(self, word: bytes) -> list[int]:
        symbols = []
        for char in word.decode():
            in_vocabulary = char in self._ids
            symbols += (
                [self._ids[char]] if in_vocabulary else [_RAW_BYTE] * len(char.encode())
            )
        return symbols


class TiktokenCounter(WholeTokenCounter):
    """Token counter for tiktoken rank files.

    Any two tokens whose concatenation is also a token are merged, lowest rank first. tiktoken looks
    up each pre-token before merging, so every vocabulary entry is a whole token. Rank files define
    neither special tokens nor a pre-tokenizer pattern; the standard byte-level BPE pattern is used.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._byte_ids = [ranks[bytes([byte])] for byte in range(256)]
        merged = {
            pair: ranks[token] for pair, token in _build_merge_pairs(ranks).items()
        }
        super().__init__((), ranks=merged, merged=merged, cut=verbatim_words)
        self.whole_tokens = pa.array(list(ranks), pa.large_binary())

    def _symbols(self, word: bytes) -> list[int]:
        return [self._byte_ids[byte] for byte in word]


def count_tokens(docs: DataFrame, counter: WholeTokenCounter) -> DataFrame:
    """Return ``doc_id``, the UTF-8 size ``n_bytes`` and the ``TokenCounts`` fields for each row.

    ``n_tokens`` matches the tokenizer's own library without added tokens, truncation or padding.
    Null and empty texts have zero tokens. If overlapping pairs tie in rank, the leftmost is merged.
    Duplicate rows and rows with a null id are counted like any other. Long texts are not truncated,
    other columns are ignored, and empty input produces empty output.
    """
    broadcast_counter = broadcast_model(docs.sparkSession, counter)

    def count_batch(batch: pa.RecordBatch) -> list:
        texts = batch["text"]
        return [
            batch["doc_id"],
            pc.binary_length(texts),
            *broadcast_counter.value.count(texts.to_pylist()),
        ]

    schema = ", ".join(
        f"{name} long" for name in ("doc_id", "n_bytes", *TokenCounts._fields)
    )
    return map_chunks(select_id_and_text(docs), count_batch, schema)
