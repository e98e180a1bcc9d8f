from __future__ import annotations

import os
import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from hamsift.llm import queries
from hamsift.llm.piece_models import SentencePieceModel, parse_sentencepiece_model
from hamsift.llm.token_counts import SentencePieceCounter
from tests.helpers import stored
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text

TEXT_FRAGMENTS = [
    *"the ▁A1.\n\t\r\0\xa0é中😀�",
    "  ",
    " " * 17,
    "<s>",
    "</s>",
    "<unk>",
    "<0x41>",
]


@pytest.fixture(scope="module")
def file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def counter(file):
    return SentencePieceCounter.from_file(str(file))


@pytest.fixture(scope="module")
def size_of(file):
    reference = SentencePieceProcessor(model_file=str(file))
    return lambda text: len(reference.encode(text or ""))


@settings(max_examples=300, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), max_size=8
    )
)
def test_token_counts_match_sentencepiece_library(counter, size_of, texts):
    assert counter.count(texts).n_tokens.tolist() == list(map(size_of, texts))


def test_handles_edge_cases_long_words_and_space_runs_with_tied_scores(
    counter, size_of
):
    long_word = random_text(random.Random(1), 20_000).replace(" ", "")
    texts = [
        *EDGE_CASE_TEXTS[1:],
        long_word,
        *(f"a{' ' * size}b" for size in range(70)),
        " " * 5000,
    ]
    assert counter.count(texts).n_tokens.tolist() == list(map(size_of, texts))


def test_whole_tokens_exclude_pieces_unreachable_by_merges():
    scores = {"bc": -1, "ab": -2, "cd": -3, "abcd": -4} | dict.fromkeys("abcd▁", -9)
    counter = SentencePieceCounter(SentencePieceModel(scores, leading_space=False))
    assert b"abcd" not in counter.whole_tokens.to_pylist()
    counts = counter.count(["abcd", "ab", "ab é"])
    assert [column.tolist() for column in counts] == [[3, 1, 4], [1, 1, 2], [0, 1, 1]]


def test_rejects_truncated_files_and_unsupported_models(file):
    content = file.read_bytes()
    with pytest.raises(ValueError, match="no whole"):
        parse_sentencepiece_model(content[:-1])
    with pytest.raises(ValueError, match="supported"):
        parse_sentencepiece_model(b"")
    multiword_piece = b"\n\x07\n\x05" + "a▁b".encode()
    with pytest.raises(ValueError, match="supported"):
        parse_sentencepiece_model(content + multiword_piece)


def test_job_counts_document_tokens_using_fast_path_for_some_pretokens(
    spark, tiny_dir, file, size_of
):
    actual = queries.token_counts(spark, tiny_dir, str(file)).collect()
    expected = {
        row["doc_id"]: size_of(row["text"]) for row in stored(tiny_dir, "documents")
    }
    assert {row.doc_id: row.n_tokens for row in actual} == expected
    assert (
        0 < sum(row.n_whole for row in actual) < sum(row.n_pretokens for row in actual)
    )
