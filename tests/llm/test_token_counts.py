from __future__ import annotations

import json
import os
import random
import string
import unicodedata
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hamsift.llm import queries, token_counts
from hamsift.llm.bpe import byte_characters
from hamsift.llm.pretokens import lowered_words
from hamsift.llm.token_counts import DEFAULT_FILE, TokenCounter, count_tokens
from tests.helpers import stored
from tests.llm.corpus import EDGE_CASE_TEXTS, to_multiset, documents, random_text

COMBINING_MARKS = "\N{COMBINING ACUTE ACCENT}\N{COMBINING DOT BELOW}"
TEXT_FRAGMENTS = [
    *"'strevmld SA1½!.\n\t\x1c\x85\xa0éİΣ中😀",
    *COMBINING_MARKS,
    "'ll",
    "'RE",
    "<|endoftext|>",
    "<|",
]


def tokenizer_path(name: str = DEFAULT_FILE) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def reference_token_count(tokenizer: Tokenizer, text: str | None) -> int:
    return len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counter():
    return TokenCounter.from_file()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path())


@pytest.fixture(scope="module", params=[DEFAULT_FILE, "byte_bpe_50k.json"])
def both(request):
    path = tokenizer_path(request.param)
    return TokenCounter.from_file(path), Tokenizer.from_file(path)


@settings(max_examples=200, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), max_size=8
    )
)
def test_token_counts_match_hf_tokenizers(both, texts):
    counter, tokenizer = both
    assert counter.count(texts).n_tokens.tolist() == [
        reference_token_count(tokenizer, text) for text in texts
    ]


def test_unicode_normalization_and_pretokenization_match_hf_tokenizers(library):
    characters = list(
        map(chr, [*range(0xD800), *range(0xE000, 0x20000), *range(0x2B700, 0x34000)])
    )
    text = "".join(f"a{char}'s " for char in characters)
    highest_class_mark = "\N{COMBINING GREEK YPOGEGRAMMENI}"
    lowest_class_mark = "\N{COMBINING TILDE OVERLAY}"
    text += "".join(
        f"x{highest_class_mark}{char}{lowest_class_mark} "
        for char in characters
        if unicodedata.combining(char)
    )
    text += " ".join(
        unicodedata.normalize("NFD", char) for char in characters[:0x1F000]
    )
    pretokens = library.pre_tokenizer.pre_tokenize_str(
        library.normalizer.normalize_str(text)
    )
    alphabet = byte_characters()
    words = lowered_words([text]).words.to_pylist()
    assert ["".join(alphabet[byte] for byte in word) for word in words] == [
        pretoken for pretoken, _ in pretokens
    ]


def test_whole_tokens_exclude_vocab_entries_unreachable_by_merges():
    config = json.loads(Path(tokenizer_path()).read_bytes())
    base_vocab = {
        token: token_id
        for token, token_id in config["model"]["vocab"].items()
        if token_id < 512
    }
    merges = [["b", "c</w>"], ["a", "b"], ["ab", "c</w>"]]
    vocab = base_vocab | {
        a + b: token_id for token_id, (a, b) in enumerate(merges, 512)
    }
    config["model"] |= {"vocab": vocab, "merges": merges}
    counter = TokenCounter(config | {"added_tokens": []})
    assert {b"abc", b"bc"} & set(counter.whole_tokens.to_pylist()) == {b"bc"}
    assert [count.item() for count in counter.count(["ABC bc"])] == [3, 2, 1]


def test_merges_only_multi_token_words_and_caches_results(counter, monkeypatch):
    merged_words = []
    original_merged_size = counter.merged_size
    monkeypatch.setattr(
        TokenCounter,
        "merged_size",
        lambda _, word: merged_words.append(word) or original_merged_size(word),
    )
    counts = counter.count(["The house of Qwxzv, the qwxzv house", "qwxzv"])
    assert merged_words == [b"qwxzv"]
    assert (counts.n_pretokens.tolist(), counts.n_whole.tolist()) == ([8, 1], [6, 0])


def test_merge_cache_is_bounded(counter, library, monkeypatch):
    monkeypatch.setattr(token_counts, "_REMEMBERED_WORDS", 50)
    text = random_text(random.Random(1), 2000) + " " + "zq" * 100
    assert counter.count([text]).n_tokens.tolist() == [
        reference_token_count(library, text)
    ]
    assert len(counter._remembered) <= 50 and max(map(len, counter._remembered)) <= 32


def test_handles_edge_case_duplicate_and_long_texts(spark, counter, library):
    rng = random.Random(2)
    huge_word = "".join(rng.choices(string.ascii_letters, k=200_000))
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 9000) * 50,
        huge_word,
        "a" * 50_001,
        "<|startoftext|>" * 3,
    ]
    rows = [*enumerate(texts), (5, texts[5]), (None, "no id")]
    actual_df = count_tokens(documents(spark, rows), counter).select(
        "doc_id", "n_bytes", "n_tokens"
    )
    expected = [
        (doc_id, len((text or "").encode()), reference_token_count(library, text))
        for doc_id, text in rows
    ]
    assert to_multiset(actual_df) == to_multiset(expected)


def test_job_matches_hf_tokenizers_on_full_table(spark, data_dir, library):
    expected_counts = [
        (
            row["doc_id"],
            len(row["text"].encode()),
            reference_token_count(library, row["text"]),
        )
        for row in stored(data_dir, "documents")
    ]
    actual_df = queries.token_counts(spark, data_dir).drop("n_pretokens", "n_whole")
    assert to_multiset(actual_df) == to_multiset(
        (*row, row[2] > 2048) for row in expected_counts
    )
    max_tokens = max(n_tokens for _, _, n_tokens in expected_counts)
    assert (
        queries.token_counts(spark, data_dir, limit=max_tokens)
        .filter("over_limit")
        .isEmpty()
    )


@pytest.mark.parametrize(
    "change", [{"normalizer": {"type": "NFKC"}}, {"model": {"type": "Unigram"}}]
)
def test_rejects_unsupported_tokenizer_config(change):
    with pytest.raises(ValueError, match="supported"):
        TokenCounter(json.loads(Path(tokenizer_path()).read_bytes()) | change)
