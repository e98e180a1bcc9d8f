"""Tests for optimized tokenization, checked against a naive implementation on synthetic texts."""

from __future__ import annotations

from dataclasses import replace
from random import Random

import pyarrow as pa
import pytest

from hamsift.functions.text import Splitter
from hamsift.operators.tokens import get_word_rules_factory

RNG = Random(3)
TEXTS = [
    None,
    "",
    *("".join(RNG.choices("aBΣİ𐀀三112$_.' \n  ", k=30)) for _ in range(500)),
]


@pytest.mark.parametrize(
    "splitter", [Splitter(), Splitter("$ "), Splitter(separators=r"\.")]
)
@pytest.mark.parametrize("count", [0, 1, len(TEXTS)])
def test_batch_tokenization_matches_per_text_tokenization(splitter, count):
    rules = get_word_rules_factory(splitter)({"ab"})
    texts = TEXTS[:count]
    words_per_text = (rules.lowered_pieces(text or "") for text in texts)
    expected = [list(filter(None, map(rules.token, words))) for words in words_per_text]
    assert rules.tokens(pa.array(texts, pa.string())).lists().to_pylist() == expected


def test_each_distinct_space_delimited_chunk_is_split_once_per_batch():
    calls = []

    def split_spy(text: str) -> list[str]:
        calls.append(text)
        return text.split()

    rules = replace(get_word_rules_factory(Splitter())(()), pieces=split_spy)
    assert len(rules.tokens(pa.array(["win cash", "cash win"] * 50)).codes) == 200
    assert sorted(calls) == ["cash", "win"]
