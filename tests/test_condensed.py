"""Tests that features from stored token strings match those computed directly from synthetic text."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hamsift.operators import condensed
from hamsift.operators.features import NO_FOLD, feature_counts, fit_features
from hamsift.sizing import small_table

TEXTS = [
    None,
    "",
    "zebra",
    *["café prize"] * 3,
    *["win cash win cash $500", "lunch", "?"] * 998,
]


@pytest.fixture
def rows(spark):
    df = small_table(spark, enumerate(TEXTS), "message_id bigint, message string")
    return df.withColumn("fold", F.expr("int(message_id % 2)")).repartition(
        3, "message_id"
    )


def test_condensed_tokens_preserve_all_features(rows, tokenizer):
    restored_df = condensed.with_features(tokenizer.condense(rows), tokenizer)
    assert sorted(restored_df.collect()) == sorted(tokenizer.analyze(rows).collect())


@pytest.mark.parametrize("slots", [1, 1 << 18])
def test_preaggregation_prunes_rare_terms_and_keeps_counts_exact(
    rows, tokenizer, monkeypatch, slots
):
    monkeypatch.setattr(condensed, "_SLOTS", slots)
    preaggregated_df = condensed.preaggregate_features(
        tokenizer.condense(rows), tokenizer, 2
    )
    feature_names = {
        row.feature_name for row in feature_counts(preaggregated_df).collect()
    }
    assert ("TF-IDF__zebra" in feature_names) == (slots == 1)
    fit_args = {NO_FOLD: 3000, 0: 1500, 1: 1500}, "[CURRENCY]"
    actual = sorted(fit_features(preaggregated_df, *fit_args, pooled=True).collect())
    assert actual == sorted(fit_features(tokenizer.analyze(rows), *fit_args).collect())
    assert (NO_FOLD, "TF-IDF__café prize", 3) in [row[:3] for row in actual]
