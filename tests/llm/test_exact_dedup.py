from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from hamsift.llm import exact_dedup
from hamsift.llm.exact_dedup import (
    aggregate_duplicates,
    find_duplicate_groups,
    remove_exact_duplicates,
)
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, to_multiset, documents, random_text

LONG_TEXT = random_text(random.Random(1), 200_000)
TEXTS = [
    *("a b c", "a  b c", "a b  c", "abc", "A b c", "a b c", "abd", "é é", "éé "),
    *(LONG_TEXT, LONG_TEXT + "\n", LONG_TEXT + "x"),
    *EDGE_CASE_TEXTS,
    *["one hot text" + " " * (i % 3) for i in range(900)],
]
ROWS = [*enumerate(TEXTS), (1, "a  b c"), (6, "abd")]


@pytest.mark.parametrize(
    "digest", [exact_dedup.sha256, lambda content: F.length(content) % 2]
)
def test_groups_by_content_despite_hash_collisions(spark, digest):
    groups_df = find_duplicate_groups(documents(spark, ROWS), salts=3, digest=digest)
    assert to_multiset(groups_df.drop("digest")) == to_multiset(
        corpus.reference_exact_dedup(ROWS)
    )


def test_null_id_rows_are_not_deduplicated(spark):
    groups_df = find_duplicate_groups(
        documents(spark, [(None, "x y"), (None, "x y"), (4, "xy"), (5, "x y")])
    )
    digest = hashlib.sha256(b"xy").hexdigest()
    assert to_multiset(groups_df) == to_multiset(
        [(None, None, 1, True, digest)] * 2
        + [(4, 5, 2, False, digest), (5, 5, 2, True, digest)]
    )


def test_every_stage_partially_aggregates_by_content_before_shuffle(spark):
    df = spark.range(9).selectExpr(
        "id AS claim", "id % 2 AS digest", "id % 3 AS content"
    )
    plan = aggregate_duplicates(df)._jdf.queryExecution().executedPlan().toString()
    plan_nodes = [
        line for line in plan.splitlines() if "Aggregate" in line or "Exchange" in line
    ]
    assert all("content" in node for node in plan_nodes)
    assert ["partial_" in node for node in plan_nodes] == [False, False, True] * 2


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = documents(spark, ROWS)
    deduped_df = remove_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert to_multiset(deduped_df.select("doc_id")) == to_multiset(
        {row[1:2] for row in corpus.reference_exact_dedup(ROWS)}
    )
