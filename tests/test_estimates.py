"""Tests that approximate aggregations stay within their documented error bounds."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from hamsift.operators.estimates import frequent_terms
from hamsift.operators.evaluation import estimate_average_precision
from hamsift.plans import profiling
from hamsift.sizing import small_table
from tests.helpers import run_duckdb_query, to_sorted_tuples


@pytest.fixture(params=["odd_dir", "data_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def texts_by_group(folder: str) -> dict[tuple, list[str]]:
    groups = defaultdict(list)
    for row in run_duckdb_query(folder, "usable_messages").to_pylist():
        groups[row["kind"], row["is_spam"]].append(row["message"])
    return groups


def test_size_quantiles(spark, folder):
    groups = texts_by_group(folder)
    rows = to_sorted_tuples(profiling.size_quantiles_approx(spark, folder))
    assert len(rows) == 5 * len(groups)
    for kind, label, percentile, count, size in rows:
        sizes = np.array([len(text.split()) for text in groups[kind, label]])
        assert count == len(sizes) and size in sizes
        assert (
            np.mean(sizes < size) - 0.005
            <= percentile / 100
            <= np.mean(sizes <= size) + 0.005
        )


def test_duplicate_share(spark, folder):
    groups = texts_by_group(folder)
    rows = to_sorted_tuples(profiling.duplicate_share_approx(spark, folder))
    assert len(rows) == len(groups)
    for kind, label, count, distinct_count, duplicate_rate in rows:
        assert distinct_count == pytest.approx(len(set(groups[kind, label])), rel=0.05)
        assert (count, duplicate_rate) == (
            len(groups[kind, label]),
            1 - distinct_count / count,
        )


def assert_frequent(estimates: dict[str, int], exact: Counter, num_rows: int) -> None:
    assert {term for term, count in exact.items() if count >= 0.001 * num_rows} <= set(
        estimates
    )
    for term, estimate in estimates.items():
        assert (
            exact[term] >= 0.0008 * num_rows
            and 0 <= exact[term] - estimate <= 0.0002 * num_rows
        )


def test_frequent_terms_when_tasks_prune_rare_terms(spark):
    terms = [str(number) for number in np.random.default_rng(1).zipf(1.2, 150_000)]
    df = small_table(spark, zip(terms), "name string").repartition(3)
    terms_df = df.selectExpr("array(struct(name)) AS terms")
    assert_frequent(
        dict(to_sorted_tuples(frequent_terms(terms_df, len(terms)))),
        Counter(terms),
        len(terms),
    )


def test_average_precision_with_many_saturated_and_tied_scores(spark):
    rng = np.random.default_rng(2)
    labels = (rng.random(60_000) < 0.4).astype(int)
    margins = rng.normal(labels, 1)
    scores = {"crowded": 1 / (1 + np.exp(-30 * margins)), "tied": margins.round(1)}
    rows = [
        (name, *row)
        for name in scores
        for row in zip(labels.tolist(), scores[name].tolist())
    ]
    scores_df = small_table(spark, rows, "model_name string, is_spam int, score double")
    for name, count, spam_count, estimate in to_sorted_tuples(
        estimate_average_precision(scores_df)
    ):
        all_scores = np.sort(scores[name])
        spam_scores = np.sort(scores[name][labels == 1])
        precisions = (spam_count - spam_scores.searchsorted(spam_scores)) / (
            count - all_scores.searchsorted(spam_scores)
        )
        exact = precisions.mean()
        assert (count, spam_count) == (len(all_scores), len(spam_scores))
        assert estimate == pytest.approx(exact, abs=0.001)
