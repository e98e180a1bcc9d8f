from __future__ import annotations

import os
import random
import string
from base64 import b64decode
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tiktoken import Encoding
from tokenizers import Tokenizer

from hamsift.llm.bpe import (
    DEFAULT_FILE,
    BytePairTokenizer,
    decode_documents,
    encode_documents,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, to_multiset, documents, random_text

TEXT_FRAGMENTS = [
    *"'strevmld SA1½!.\n\t\x1c\x85 é中😀",
    "  ",
    "'ll",
    "'re",
    "<|endoftext|>",
    "<|",
    "aaa",
]
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


@pytest.fixture(scope="module")
def coder():
    return BytePairTokenizer.from_file()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)))


@settings(max_examples=300, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), max_size=8
    )
)
def test_token_ids_match_tokenizers_library(coder, library, texts):
    ids = coder.encode(texts)
    assert ids.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert coder.decode(ids) == texts


def test_character_classes_match_tokenizers_library(coder, library):
    characters = map(chr, [*range(0xD800), *range(0xE000, 0x34000)])
    texts = ["".join(f"{character}'s " for character in characters)]
    assert coder.encode(texts).to_pylist() == [library.encode(texts[0]).ids]


@settings(deadline=None)
@given(ids=st.lists(st.integers(0, 300) | st.integers(50_000, 50_300)))
def test_decoding_arbitrary_ids_matches_tokenizers_library(coder, library, ids):
    decoded = coder.decode(pa.array([ids, None, [None, -1]], pa.list_(pa.int32())))
    assert decoded == [library.decode(ids, skip_special_tokens=False), "", ""]


def test_round_trip_preserves_edge_case_and_long_texts(spark, coder, library):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 400_000),
        "a" * 50_001,
        random_text(rng, 600).replace(" ", ""),
    ]
    rows = [*enumerate(texts), (5, texts[5]), (None, "no id")]
    encoded = encode_documents(documents(spark, rows), coder, round_trip=True).toArrow()
    expected = to_multiset((doc_id, text or "") for doc_id, text in rows)
    assert (
        to_multiset(decode_documents(spark.createDataFrame(encoded), coder)) == expected
    )
    assert (
        to_multiset(zip(encoded["doc_id"].to_pylist(), encoded["decoded"].to_pylist()))
        == expected
    )
    for row in encoded.to_pylist():
        assert row["token_ids"] == library.encode(row["decoded"]).ids


def test_long_word_needs_few_merge_rounds(coder, library, monkeypatch):
    word = "".join(random.Random(2).choices(string.ascii_letters, k=300_000))
    rounds = []
    pair_ranks = coder._pair_ranks
    monkeypatch.setattr(
        BytePairTokenizer,
        "_pair_ranks",
        lambda _, *args: rounds.append(1) or pair_ranks(*args),
    )
    assert coder.encode([word]).to_pylist() == [library.encode(word).ids]
    assert len(rounds) < 100


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_rank_file_encoding_matches_tiktoken(name):
    path = Path(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(3)
    lines = map(bytes.split, path.read_bytes().splitlines())
    ranks = {b64decode(token): int(rank) for token, rank in lines}
    reference = Encoding(
        name, pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    tokens = [token.decode(errors="ignore") for token in ranks]
    samples = [
        "".join(rng.choices(pool, k=30))
        for pool in (tokens, TEXT_FRAGMENTS)
        for _ in range(500)
    ]
    tokenizer = BytePairTokenizer.from_file(str(path))
    texts = [*tokens, *samples]
    ids = tokenizer.encode(texts)
    assert ids.to_pylist() == list(map(reference.encode_ordinary, texts))
    assert tokenizer.decode(ids) == texts


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairTokenizer.from_file(
            str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        )
