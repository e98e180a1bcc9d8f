"""Tests for stemming, tokenization, detectors and HTML stripping. All texts are synthetic."""

from __future__ import annotations

import unicodedata
from collections import Counter
from itertools import groupby, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hamsift import Settings, sizing
from hamsift.functions.detectors import (
    Detector,
    any_of,
    count_matches,
    currency_detector,
    number_detector,
    standard_detectors,
)
from hamsift.functions.markup import strip_markup
from hamsift.functions.stemming import stem
from hamsift.functions.text import Splitter, word_count
from hamsift.operators.tokens import Tokenizer, WordRules
from hamsift.plans.inputs import read_texts, read_tokenizer
from hamsift.sizing import small_table
from tests.helpers import assert_same_rows

DETECTORS = standard_detectors()

# word:stem pairs. Examples from Porter's paper run through all steps, then cases for the extensions.
STEMS = """
caresses:caress ponies:poni caress:caress cats:cat feed:feed agreed:agre plastered:plaster
bled:bled motoring:motor sing:sing conflated:conflat troubled:troubl sized:size hopping:hop
tanned:tan falling:fall hissing:hiss fizzed:fizz failing:fail filing:file happy:happi
relational:relat conditional:condit rational:ration digitizer:digit vietnamization:vietnam
operator:oper feudalism:feudal decisiveness:decis hopefulness:hope triplicate:triplic
formative:form electrical:electr revival:reviv allowance:allow replacement:replac adoption:adopt
probate:probat rate:rate cease:ceas controll:control roll:roll generalizations:gener
is:is ties:tie died:die cried:cri skies:sky dying:die news:news innings:inning aged:age
enjoy:enjoy spy:spi possibly:possibl hopefully:hope geology:geolog conditionally:condit
cafés:café b4s:b4
"""


@pytest.mark.parametrize("pair", STEMS.split())
def test_stem(pair):
    word, expected = pair.split(":")
    assert stem(word) == expected


def reference_pieces(text: str) -> list[str]:
    runs = groupby(
        text, lambda char: unicodedata.category(char)[0] in "LN" or char in "_$£€"
    )
    return ["".join(run) for is_token, run in runs if is_token]


def reference_tokens(text: str, stop_words: set[str]) -> list[str]:
    def is_word(token: str) -> bool:
        special_chars = [
            char
            for char in token
            if char in "_$£€" or unicodedata.category(char) == "Nd"
        ]
        return not special_chars or (
            len(special_chars) == 1 < len(token) and special_chars[0] in "0123456789"
        )

    return [
        stem(t)
        for t in reference_pieces(text.lower())
        if is_word(t) and t not in stop_words
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.text("abysΣİ 47١²½_$'.\n\u0301𝐀") | st.text(), max_size=6))
def test_batch_tokens_and_term_counts_match_per_text_reference(texts):
    batch = WordRules(Splitter().in_python(), {"ab"}).tokens(
        pa.array(texts, pa.string())
    )
    expected = [reference_tokens(text, {"ab"}) for text in texts]
    assert batch.lists().to_pylist() == expected
    for term_counts, tokens in zip(
        batch.term_counts().to_pylist(), expected, strict=True
    ):
        expected_counts = Counter([*tokens, *map(" ".join, pairwise(tokens))])
        assert {
            term["name"]: term["occurrences"] for term in term_counts
        } == expected_counts


def evaluate_per_text(spark, texts, column_fn) -> list:
    df = small_table(spark, zip(texts), "text string").select(column_fn(F.col("text")))
    return [value for (value,) in df.collect()]


def test_standard_detectors(spark):
    currencies = "$ $100 100€ £½ $三".split()
    numbers = "123 ½½½ ١٢٣ 三百五 𝟏𝟐𝟑".split()
    non_matches = ["", *"$5€ $$ $abc 12 12a4 _123 𝐀123 123𝐀 𝟏𝟐".split()]
    texts = [*currencies, *numbers, *non_matches, "$1,$1.123-456"]
    counts = evaluate_per_text(
        spark, texts, lambda text: count_matches(text, DETECTORS, Splitter())
    )
    assert counts == [
        *[[1, 0, 1]] * len(currencies),
        *[[0, 1, 1]] * len(numbers),
        *[[0, 0, 0]] * len(non_matches),
        [2, 2, 4],
    ]


def test_custom_detectors_survive_save_and_load(spark, tokenizer, work):
    uppercase_detector = Detector("[SHOUT]", [r"\p{Lu}{3,}"])
    combined_detector = any_of(
        "[LOUD]",
        uppercase_detector,
        number_detector("long", 5),
        Detector("w", ["W.*N"]),
    )
    Tokenizer(
        tokenizer.dropped_words, Splitter("¥"), [uppercase_detector, combined_detector]
    ).save(work.folder)
    df = small_table(spark, [("WIN NOW, Win ¥ABC 1234 12345 W N",)], "message string")
    (row,) = Tokenizer.load(work.folder).analyze(df).collect()
    assert row.matches == [2, 3]
    assert dict(row.features)["Custom TF-IDF__[LOUD]"] == 3


def test_custom_separators_apply_to_tokens_and_detectors(spark, odd_dir):
    tokenizer = read_tokenizer(spark, odd_dir, Settings(separators=r"[\s_]+"))
    df = small_table(
        spark, [(" cheap_pills e-mail 123_456 789-000",)], "message string"
    )
    (row,) = tokenizer.analyze(tokenizer.with_tokens(df)).collect()
    assert (row.tokens, row.matches) == (["cheap", "pill"], [0, 2, 2])


@pytest.mark.parametrize(
    "make",
    [
        lambda: number_detector(""),
        lambda: number_detector("n", 0),
        lambda: currency_detector("c", ""),
        lambda: any_of("none"),
        lambda: Detector("bare", "[0-9]+"),
    ],
)
def test_invalid_detectors_are_rejected(make):
    with pytest.raises(ValueError):
        make()


def test_word_count_matches_python_whitespace_split(spark):
    texts = [f"a{chr(code_point)}b" for code_point in range(0x3100)]
    assert evaluate_per_text(spark, texts, word_count) == [
        len(text.split()) for text in texts
    ]


def test_stop_word_join_fallback_matches_broadcast_result(
    spark, odd_dir, tokenizer, monkeypatch
):
    texts_df = read_texts(spark, odd_dir)
    expected = tokenizer.with_tokens(texts_df).toArrow()
    monkeypatch.setattr(sizing, "MAX_LOOKUP_ROWS", 2)
    joined_df = read_tokenizer(spark, odd_dir).with_tokens(texts_df)
    assert "Join" in joined_df._jdf.queryExecution().optimizedPlan().toString()
    assert_same_rows(joined_df, expected)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("a<br>b", "ab"),
        ("<!DOCTYPE html><?xml x?><TITLE>Hi</TITLE><p> one\n<p>two", "Hi one\ntwo"),
        ('<SCRIPT type="x">if (a<b) "</p>"</script >a<style>p{}</STYLE>b', "ab"),
        ("<scripts>a</scripts><script src='x'/>b", "ab"),
        ("""<a title="a > b" alt='>' rel=it's>c</a>""", "c"),
        ("1 < 2 <3 a<", "1 < 2 <3 a<"),
        ("a<!-- <b>x</b> -->b<!-->c<![CDATA[ > ]]>d", "abcd"),
        ("&pound;&#xE9;&#8364;&#128;&nbsp;&copy 1", "£é€€\xa0© 1"),
        ("&amp;lt; &nosuch; &", "&lt; &nosuch; &"),
        (
            "&am<b>p;&#1;&#0;&#xD800;&#" + "9" * 5000 + ";",
            "&amp;\x01\ufffd\ufffd\ufffd",
        ),
        ("a<script>never closed", "a"),
        ("<p></p>", ""),
    ],
    ids=lambda value: value[:20],
)
def test_strip_markup(page, text):
    assert strip_markup(page) == text
