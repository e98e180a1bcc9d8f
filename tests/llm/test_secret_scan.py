"""All keys and passwords in this file are synthetic test data."""

from __future__ import annotations

import random
import string

import numpy as np
import pytest

from hamsift.llm import randomness
from hamsift.llm.randomness import ENCODINGS, infer_encoding
from hamsift.llm.secret_scan import (
    find_secrets,
    find_pattern_spans,
    calibrate_thresholds,
)
from hamsift.sizing import small_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text

BASE62 = string.digits + string.ascii_letters


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        ('😀 API_KEY\' : "madeup-value"', [("assign", 2, 26)]),
        ("token=elevenchars token=twelve.chars", [("assign", 18, 36)]),
        ("token=token = madeupmadeup", []),
        ("toKen=madeupmadeup secret\t=madeupmadeup", []),
        ("AKIAMADEUPMADEUP0 xAKIAMADEUPMADEUP00z", [("access", 19, 37)]),
        ("0123456789abcde g0123456789abcdefF", [("hex", 17, 33)]),
        ("passwd:0123456789abcdef", [("assign", 0, 23), ("hex", 7, 23)]),
    ],
)
def test_patterns_match_expected_spans(text, spans):
    assert [span[:3] for span in find_pattern_spans(text)] == spans


def test_matches_are_scored_on_secret_value_and_retained_regardless_of_score(spark):
    rng = random.Random(7)
    keys = ["".join(rng.choices(BASE62, k=32)) for _ in range(100)]
    access_key = "".join(rng.choices(string.ascii_uppercase + "234567", k=16))
    placeholders = ["password=changemechangemechangeme", "AKIA" + "X" * 16, "0" * 32]
    untestable = ["token=............", "token=made/up_value"]
    texts = [
        *(f"api_key: {key}==" for key in keys),
        f"AKIA{access_key}",
        *placeholders,
        *untestable,
    ]
    result = sorted(find_secrets(documents(spark, enumerate(texts))).collect())
    p_values = [span.p for _, (span,) in result]
    expected = [
        randomness.randomness_p_value(key, infer_encoding(key))
        for key in (*keys, access_key)
    ]
    assert p_values[:101] == expected and sum(p > 0.001 for p in expected) >= 99
    assert max(p_values[101:104]) < 0.001 and p_values[104:] == [None, None]


@pytest.mark.parametrize("encoding", ENCODINGS, ids=lambda encoding: encoding.name)
def test_random_tokens_get_roughly_uniform_p_values(encoding):
    rng = random.Random(1)
    tokens = ("".join(rng.choices(encoding.alphabet, k=40)) for _ in range(2000))
    p_values = np.array(
        [randomness.randomness_p_value(token, encoding) for token in tokens]
    )
    assert (p_values < 0.001).mean() < 0.01 and 0.42 < (p_values < 0.5).mean() < 0.58


def test_each_randomness_test_detects_its_target_pattern():
    encoding = infer_encoding("aZ0")
    ascending = encoding.alphabet
    alternating = "aAbBcCdDeEfFgGhHiIjJkKlLmMnN"
    assert randomness.uniformity_p_value("abc" * 12, encoding.alphabet) < 1e-9
    assert randomness.uniformity_p_value(ascending, encoding.alphabet) > 0.99
    assert (
        randomness.serial_correlation_p_value([encoding.values[c] for c in ascending])
        < 1e-9
    )
    assert randomness.runs([encoding.values[c] for c in alternating]) < 1e-6
    assert infer_encoding("a/b_c") is None


def test_calibration_raises_threshold_or_drops_band_when_decoys_pass(spark):
    rows = [("long", i, 0.4, 0.0) for i in range(10)]
    rows += [("short", i, 0.4, 0.02 if i < 3 else 0.0) for i in range(10)]
    rows += [("hopeless", i, 0.4, 0.4) for i in range(10)]
    rows += [("hopeless", 99, 0.4, 0.0)] * 1000
    p_values_df = small_table(
        spark, rows, "band string, token long, p double, decoy_p double"
    )
    assert calibrate_thresholds(p_values_df, 0.05) == {"long": 0.001, "short": 0.03}


def test_detects_keys_among_identifiers_within_false_discovery_rate(spark):
    rng, rows = random.Random(2), []
    for i in range(2400):
        context = random_text(rng, 40)
        length = rng.randint(20, 60)
        if i % 6:
            token = "".join(word.capitalize() for word in random_text(rng, 30).split())[
                :length
            ]
        else:
            token = "".join(rng.choices(BASE62, k=length))
        rows.append((i, f"{context} {token}."))
    flagged_ids = [
        row.doc_id
        for row in find_secrets(documents(spark, rows)).collect()
        if row.spans
    ]
    true_positives = sum(doc_id % 6 == 0 for doc_id in flagged_ids)
    assert true_positives > 0.9 * 400 and 1 - true_positives / len(flagged_ids) < 0.08


def test_handles_edge_case_rows_and_sorts_spans_by_offset(spark):
    rng = random.Random(3)
    key = "".join(rng.choices(BASE62, k=44))
    long_text = random_text(rng, 400_000)
    text = f"{key}== secret=0123456789abcdef"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, text),
        (50, text),
        (None, text),
        (51, f"{long_text} {text}"),
    ]
    result = find_secrets(documents(spark, rows)).collect()
    assert len(result) == len(rows)
    for doc_id, spans in result:
        offset = len(long_text) + 1 if doc_id == 51 else 0
        expected = [("random", 0, 46), ("assign", 47, 70), ("hex", 54, 70)]
        actual = [(span.kind, span.start - offset, span.end - offset) for span in spans]
        assert actual == (expected if doc_id in (50, 51, None) else [])
