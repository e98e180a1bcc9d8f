"""Tests for user-defined tokenizers and detectors."""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from itertools import groupby, pairwise

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from hamsift import Settings
from hamsift.functions import rules
from hamsift.functions.detectors import Detector, any_of, count_matches, number_detector
from hamsift.functions.extra_rules import LETTER_RUNS, LUHN, passes_luhn
from hamsift.functions.text import Splitter
from hamsift.models.classifier import Classifier
from hamsift.operators.tokens import Tokenizer
from hamsift.plans.own_parts import train_with_own_text_rules
from hamsift.sizing import small_table
from tests.helpers import balanced_accuracy, stored, to_sorted_tuples


@pytest.fixture(autouse=True)
def own_registry(monkeypatch):
    monkeypatch.setattr(rules, "_registered", dict(rules._registered))


def texts(spark, *messages):
    return small_table(spark, enumerate(messages), "message_id bigint, message string")


def reference_counts(text: str) -> tuple[Counter, list[int]]:
    """Return the expected term counts and the match counts for the two checksum detectors."""
    normalized = unicodedata.normalize("NFKC", text).lower()
    runs = groupby(normalized, lambda char: unicodedata.category(char)[0])
    tokens = ["".join(run) for category, run in runs if category == "L"]
    luhn_count = currency_count = 0
    for token in re.findall(r"[\w$£€]+", text):
        if re.fullmatch("[0-9]{3,}", token):
            weighted_digits = (
                int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(token))
            )
            luhn_count += (
                sum(sum(divmod(value, 10)) for value in weighted_digits) % 10 == 0
            )
        shape = "".join("0" if char.isnumeric() else char for char in token)
        currency_count += bool(re.fullmatch("[$£€]0*|0+[$£€]", shape))
    return Counter([*tokens, *map(" ".join, pairwise(tokens))]), [
        luhn_count,
        luhn_count + currency_count,
    ]


def test_luhn_check_requires_at_least_three_ascii_digits():
    # The long number is a well-known test card number, not a real one.
    assert all(map(passes_luhn, ["125", "000", "4111111111111111"]))
    assert not any(map(passes_luhn, ["123", "18", "١٢٥", "12a5", "4111111111111112"]))


def test_token_matching_multiple_detector_components_is_counted_once(spark):
    rules.column_rule("palindrome")(
        lambda token: (token == F.reverse(token)) & (token != "a")
    )
    rules.arrow_rule("capitals")(lambda tokens: pc.utf8_is_upper(tokens))
    custom_detectors = [
        Detector(f"[{name}]", rules=[name]) for name in (LUHN, "palindrome", "capitals")
    ]
    detectors = [
        *custom_detectors,
        any_of("[ANY]", *custom_detectors, number_detector("[LONG]", 4)),
    ]
    messages_df = texts(spark, "000 125,125 1234 ABBA Otto WIN a", "", "level")
    counts_df = messages_df.select(
        "message_id", count_matches(F.col("message"), detectors, Splitter())
    )
    assert to_sorted_tuples(counts_df) == [
        (0, [3, 2, 2, 6]),
        (1, [0, 0, 0, 0]),
        (2, [0, 1, 0, 1]),
    ]


def test_python_rule_runs_once_per_distinct_token_in_batch(spark):
    calls = spark.sparkContext.accumulator(0)
    rules.piece_rule("counted")(lambda token: calls.add(1) or token == "win")
    detectors = [Detector(name, rules=["counted"]) for name in ("[ONE]", "[OTHER]")]
    messages_df = texts(spark, *["win now, win big"] * 500).coalesce(1)
    counts_df = messages_df.select(
        count_matches(F.col("message"), detectors, Splitter())
    )
    assert to_sorted_tuples(counts_df) == [([2, 2],)] * 500 and calls.value == 3


def test_column_rule_does_not_use_python_udf(spark):
    rules.column_rule("long")(lambda token: F.length(token) > 4)
    matches = count_matches(
        F.expr("string(id)"), [Detector("[LONG]", rules=["long"])], Splitter()
    )
    counts_df = spark.range(9999, 10_001).select(matches)
    assert to_sorted_tuples(counts_df) == [([0],), ([1],)]
    assert "Python" not in counts_df._jdf.queryExecution().executedPlan().toString()


def test_custom_tokens_are_preserved_and_do_not_collide_with_bigrams(spark):
    rules.tokenizer_rule("fields")(lambda text: text.split(","))
    terms_df = Tokenizer.from_rule(spark, "fields").with_terms(
        texts(spark, "A,b,,A b", None)
    )
    term_counts = dict(terms_df.select(F.inline("terms")).collect())
    assert term_counts == {"A": 1, "b": 1, "A b": 1, "A␣b": 1, "b A␣b": 1}


def test_tuned_model_retains_custom_rules_and_raises_if_unregistered(
    spark, data_dir, work
):
    job_args = work.folder.path, Settings(trials=2), "linear_svm"
    scored = train_with_own_text_rules(spark, data_dir, *job_args).toArrow()
    assert balanced_accuracy(scored.to_pandas()) > 0.85
    classifier = Classifier.load(work / "models_with_own_rules" / "linear_svm")
    valid, invalid = to_sorted_tuples(
        classifier.score(texts(spark, "call 125", "call 123"))
    )
    assert valid[-1] > invalid[-1]
    for name in (LUHN, LETTER_RUNS):
        rule = rules._registered.pop(name)
        with pytest.raises(rules.MissingRuleError, match=name):
            train_with_own_text_rules(spark, data_dir, *job_args)
        rules._registered[name] = rule


@pytest.mark.parametrize(
    "make",
    [
        lambda: Detector("", rules=[LUHN]),
        lambda: Detector("[BARE]", rules=LUHN),
        lambda: rules.piece_rule(""),
        lambda: rules.piece_rule(LUHN)(str.isdigit),
    ],
)
def test_rejects_invalid_detectors_and_empty_or_duplicate_rule_names(make):
    with pytest.raises(ValueError):
        make()
