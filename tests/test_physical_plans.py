"""Physical plan and data skew checks for scaling to a large corpus."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hamsift.models.weight_tables import score_all, to_classifier
from hamsift.operators import similarity
from hamsift.operators.corpus import flag_duplicates
from hamsift.operators.evaluation import compute_pr_curve
from hamsift.operators.features import compute_tfidf
from hamsift.operators.grouping import propagate_labels
from hamsift.operators.joins import row_count, salted_join
from hamsift.sources import tables
from hamsift.sources.tables import read_repartitioned, read_table
from tests.helpers import assert_same_rows


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def largest_task_share(df: DataFrame) -> float:
    partition_ids = (
        df.select("*", F.spark_partition_id().alias("task")).toArrow().to_pandas().task
    )
    return partition_ids.value_counts(normalize=True).max()


@pytest.fixture
def large_messages(spark, data_dir, monkeypatch) -> DataFrame:
    """Read the messages table as if it had enough row groups for every core."""
    monkeypatch.setattr(tables, "_ROW_GROUP_BYTES", 1)
    return read_repartitioned(spark, data_dir, "messages")


def test_classifier_scores_without_shuffle(spark, data_dir, large_messages, tokenizer):
    svm = to_classifier(
        read_table(spark, data_dir, "saved_features"), "linear_svm", tokenizer
    )
    plan = get_physical_plan(
        svm.score(large_messages).where("predicted = 1").select("message_id")
    )
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    assert "PushedFilters: [IsNotNull(message)]" in plan
    assert "ReadSchema: struct<message_id:bigint,message:string>" in plan


def test_score_all_uses_broadcast_join_for_weights(
    spark, data_dir, large_messages, tokenizer
):
    weights_df = read_table(spark, data_dir, "saved_features")
    plan = get_physical_plan(score_all(large_messages, weights_df, tokenizer))
    assert re.findall(r"\w+Join", plan) == ["BroadcastHashJoin"]
    assert plan.count("ArrowEvalPython") == 1


def test_flag_duplicates_avoids_skew_on_identical_texts(spark, as_on_a_cluster):
    duplicates_df = spark.range(8000).selectExpr(
        "id message_id", "'a' message", "'sms' kind", "1 is_spam"
    )
    assert largest_task_share(flag_duplicates(duplicates_df)) < 0.2


def test_pr_curve_avoids_skew_on_single_model(spark, as_on_a_cluster):
    scored_df = spark.range(8000).selectExpr(
        "'only' model_name", "id % 2 is_spam", "id / 8000 score"
    )
    assert largest_task_share(compute_pr_curve(scored_df)) < 0.2


def test_tfidf_is_computed_without_shuffle(spark, data_dir, large_messages, tokenizer):
    features_df = read_table(spark, data_dir, "saved_features").where("idf IS NOT NULL")
    assert "Exchange" not in get_physical_plan(
        compute_tfidf(tokenizer.analyze(large_messages), features_df)
    )


def test_embeddings_are_not_replicated_per_cell(spark, data_dir, monkeypatch):
    monkeypatch.setattr(similarity, "_FEW_POINTS", 16)
    pairs_df = similarity.find_similar_pairs(
        read_table(spark, data_dir, "message_vectors"), 64, 0.9, 0.001
    )
    cell_plan_lines = [
        line for line in get_physical_plan(pairs_df).splitlines() if "cell#" in line
    ]
    assert cell_plan_lines and not any("embedding" in line for line in cell_plan_lines)


def test_label_propagation_avoids_skew_on_identical_embeddings(spark, as_on_a_cluster):
    columns = (
        "id AS vector_id",
        "if(id = 0, 1, NULL) AS is_spam",
        "array(1F) AS embedding",
    )
    duplicates_df = spark.range(20_000).selectExpr(*columns)
    assert largest_task_share(propagate_labels(duplicates_df, 1)) < 0.25


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_and_matches_plain_join(
    spark, as_on_a_cluster, how
):
    skewed_df = spark.range(9000).selectExpr(
        "id", "if(id < 6000, -1, nullif(id % 50, 0)) AS key"
    )
    lookup_df = skewed_df.where("key != 7").groupBy("key").agg(row_count())
    joined_df = salted_join(skewed_df, lookup_df, ["key"], how, spread_by="id")
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
    assert largest_task_share(joined_df) < 1 / 3
