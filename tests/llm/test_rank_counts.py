from __future__ import annotations

import os
import random
from base64 import b64decode
from pathlib import Path

import pytest
from tiktoken import Encoding

from hamsift.llm import queries
from hamsift.llm.token_counts import TiktokenCounter
from tests.helpers import stored
from tests.llm.corpus import EDGE_CASE_TEXTS, to_multiset
from tests.llm.test_bpe import TEXT_FRAGMENTS, WORD_PATTERN


def tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def build_reference_encoding(ranks: dict[bytes, int]) -> Encoding:
    return Encoding(
        "ranks", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def load_ranks(path: Path) -> dict[bytes, int]:
    lines = map(bytes.split, path.read_bytes().splitlines())
    return {b64decode(token): int(rank) for token, rank in lines}


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_counts_match_tiktoken(name):
    ranks = load_ranks(tokenizer_path(name))
    rng = random.Random(4)
    tokens = [token.decode(errors="ignore") for token in ranks]
    random_texts = [
        "".join(rng.choices(pool, k=30))
        for pool in (tokens, TEXT_FRAGMENTS)
        for _ in range(300)
    ]
    texts = [
        *tokens,
        *random_texts,
        *(text or "" for text in EDGE_CASE_TEXTS),
        "a" * 5001,
    ]
    actual = TiktokenCounter.from_file(str(tokenizer_path(name))).count(texts).n_tokens
    assert actual.tolist() == list(
        map(len, map(build_reference_encoding(ranks).encode_ordinary, texts))
    )


def test_token_unreachable_by_merges_only_matches_entire_pretoken():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"abc": 256}
    texts = ["abc", "abcd"]
    encoding = build_reference_encoding(ranks)
    expected = [len(encoding.encode_ordinary(text)) for text in texts]
    assert TiktokenCounter(ranks).count(texts).n_tokens.tolist() == expected == [1, 4]


def test_job_matches_tiktoken_on_full_table(spark, tiny_dir):
    path = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    encode = build_reference_encoding(load_ranks(path)).encode_ordinary
    expected = [
        (row["doc_id"], len(encode(row["text"])))
        for row in stored(tiny_dir, "documents")
    ]
    actual_df = queries.token_counts(spark, tiny_dir, str(path))
    assert to_multiset(actual_df.select("doc_id", "n_tokens")) == to_multiset(expected)
