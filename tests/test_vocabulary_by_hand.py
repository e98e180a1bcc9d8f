"""Check jobs on a saved model's vocabulary and embeddings against hand-computed values."""

from __future__ import annotations

from math import nan

import pytest

from hamsift.plans import embeddings
from tests.helpers import to_sorted_tuples, write_tables

# Token IDs in code point order: [NUMBER] 0, call 1, prize 2, win 3; then [UNK] 4 and these special tokens.
SEP, PAD, CLS = 5, 6, 7
SAVED_FEATURES = [
    ("linear_svm", "TF-IDF__win prize", 1.0, 2.0),
    ("linear_svm", "TF-IDF__call", 1.0, 0.0),
    ("linear_svm", "Custom TF-IDF__[NUMBER]", 1.0, 1.0),
    ("linear_svm", "TF-IDF__lunch", 1.0, None),
    ("linear_svm", "intercept", None, -1.0),
    ("logistic_regression", "TF-IDF__today", 1.0, 1.0),
]


def vector(*leading_values: float) -> list[float]:
    return [*leading_values, *[0.0] * (128 - len(leading_values))]


def test_token_cosine_pairs_ignores_magnitude_and_skips_invalid_vectors(
    spark, tmp_path
):
    vectors = [
        ("b", vector(1, 0)),
        ("B", vector(9, 0)),
        ("c", vector(12, 5)),
        ("d", vector(3, 4)),
        ("opposite", vector(-1, 0)),
        ("zero", vector()),
        ("broken", vector(1, nan)),
        ("short", [1.0, 0.0]),
        ("missing", None),
    ]
    actual_df = embeddings.token_cosine_pairs(
        spark, write_tables(tmp_path, token_vectors=vectors)
    )
    expected = [
        ("B", "b", 1),
        ("B", "c", 12 / 13),
        ("b", "c", 12 / 13),
        ("c", "d", 56 / 65),
    ]
    assert to_sorted_tuples(actual_df) == list(map(pytest.approx, expected))


def test_top_features_are_selected_before_filtering_missing_embeddings(spark, tmp_path):
    # In each class, seven bigrams and one token without an embedding leave two top-feature slots.
    weights = {f"pair {i}": 9.0 * (-1) ** i for i in range(14)} | {
        "lost": -8.0,
        "gone": 8.0,
    }
    weights |= {
        "home": -2.0,
        "lunch": -1.0,
        "mum": -1.0,
        "win": 3.0,
        "cash": 2.0,
        "free": 1.0,
    }
    feature_rows = [
        ("linear_svm", f"TF-IDF__{name}", 1.0, weight)
        for name, weight in weights.items()
    ]
    feature_rows += [
        ("linear_svm", "intercept", None, -50.0),
        ("linear_svm", "TF-IDF__odd", 1.0, nan),
    ]
    vectors = {
        "home": vector(2, 0),
        "lunch": vector(3, 4),
        "win": vector(0, -1),
        "cash": vector(),
    }
    vectors |= dict.fromkeys(["mum", "free", "odd"], vector(1, 1))
    input_dir = write_tables(
        tmp_path, saved_features=feature_rows, token_vectors=vectors.items()
    )
    expected = [
        ("Ham", "home", "Ham", "lunch", 0.6),
        ("Ham", "home", "Spam", "cash", 0),
        ("Ham", "home", "Spam", "win", 0),
        ("Ham", "lunch", "Spam", "cash", 0),
        ("Ham", "lunch", "Spam", "win", -0.8),
        ("Spam", "win", "Spam", "cash", 0),
    ]
    actual_df = embeddings.top_feature_similarity(spark, input_dir)
    assert to_sorted_tuples(actual_df) == list(map(pytest.approx, expected))
