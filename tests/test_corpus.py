"""Tests for splitting, ranking and updating labelled messages."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import accumulate

import pytest
from hamsift.operators import ordering
from hamsift.operators.corpus import require_message_columns
from hamsift.operators.ordering import (
    key_ranges,
    find_kth_keys,
    with_row_number,
    running_totals,
)
from hamsift.operators.splits import stratified_fold, stratified_subset
from hamsift.sizing import small_table
from hamsift.sources.tables import read_table
from tests.helpers import to_sorted_tuples


@pytest.mark.parametrize("bucket_bits", [8, 16])
def test_kth_keys_match_full_sort_for_skewed_and_extreme_keys(
    spark, monkeypatch, bucket_bits
):
    monkeypatch.setattr(ordering, "_BUCKET_BITS", bucket_bits)
    dense_keys = range(10**12, 10**12 + 9000, 3)
    sparse_keys = (3**n for n in range(39))
    keys = sorted({-(2**63), 2**63 - 1, *dense_keys, *sparse_keys})
    keys_df = small_table(spark, ((0, key) for key in keys), "group int, key bigint")
    ranks = [1, 2, 20, 1500, 1501, len(keys) - 1, len(keys)]
    actual = find_kth_keys(keys_df, key_ranges(keys_df), {0: ranks})
    assert actual == {(0, rank): keys[rank - 1] for rank in ranks}


def test_row_numbers_are_consecutive_across_range_partitions(spark, as_on_a_cluster):
    df = spark.range(1000).selectExpr("id * 7919 % 1000 * 3 AS key")
    assert to_sorted_tuples(with_row_number(df, ["key"], "no")) == [
        (3 * i, i) for i in range(1000)
    ]


def test_running_totals_continue_across_range_partitions(spark, as_on_a_cluster):
    df = spark.range(900).selectExpr(
        "if(id < 800, 'hot', 'cold') AS g", "id", "id % 7 AS n"
    )
    actual = to_sorted_tuples(
        running_totals(df, "g", "id", ["n"]).select("id", "n", "n_total")
    )
    expected = []
    for ids in (range(799, -1, -1), range(899, 799, -1)):
        sums = list(accumulate(key % 7 for key in ids))
        expected += [
            (key, running_total, sums[-1]) for key, running_total in zip(ids, sums)
        ]
    assert actual == sorted(expected)


def expected_class_counts(ham: int, spam: int, num_splits: int) -> tuple[int, int]:
    subset_size = math.ceil((ham + spam) / num_splits)
    subset_spam = (2 * subset_size * spam + ham + spam) // (2 * (ham + spam) or 1)
    return subset_size - subset_spam, subset_spam


@pytest.mark.parametrize(
    ("ham", "spam"), [(0, 0), (1, 0), (1, 1), (5, 45), (9000, 1001)]
)
def test_stratified_subsets_have_exact_sizes(spark, ham, spam):
    df = spark.range(ham + spam).selectExpr(
        "id AS message_id", f"int(id < {spam}) AS is_spam"
    )
    subset = stratified_subset(df, {"test": 0.2, "validation": 0.1}, seed=42)
    sizes = Counter(to_sorted_tuples(df.select(subset.alias("subset"), "is_spam")))
    test_counts = expected_class_counts(ham, spam, 5)
    assert (sizes["test", 0], sizes["test", 1]) == test_counts
    validation_counts = expected_class_counts(
        ham - test_counts[0], spam - test_counts[1], 10
    )
    assert (sizes["validation", 0], sizes["validation", 1]) == validation_counts


def test_split_depends_only_on_seed_and_is_uniform_over_ids(spark):
    df = spark.range(10_000).selectExpr(
        "id AS message_id", "int(id % 5 = 0) AS is_spam"
    )

    def get_test_ids(input_df, seed: int) -> list[int]:
        test_df = input_df.filter(
            stratified_subset(input_df, {"test": 0.2}, seed) == "test"
        )
        return [message_id for message_id, _ in to_sorted_tuples(test_df)]

    ids = get_test_ids(df, 42)
    assert ids == get_test_ids(df.repartition(5), 42) != get_test_ids(df, 43)
    assert all(
        150 < count < 250 for count in Counter(key // 1000 for key in ids).values()
    )


def test_small_classes_leave_their_last_folds_empty(spark):
    df = spark.range(10).selectExpr("id AS message_id", "int(id >= 8) AS is_spam")
    folds = to_sorted_tuples(df.withColumn("fold", stratified_fold(df, 3)))
    assert [fold for _, _, fold in folds] == [0, 0, 0, 1, 1, 1, 2, 2, 0, 1]


def test_schema_validation_reports_missing_and_mistyped_columns(spark):
    df = spark.range(1).selectExpr("'x' AS message", "true AS is_spam")
    expected_error = "kind must be string, but is missing; is_spam must be int"
    with pytest.raises(ValueError, match=expected_error):
        require_message_columns(df, "rows")
