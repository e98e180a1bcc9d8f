"""Exact deduplication using salted aggregation to handle skew.

Duplicates are aggregated in three stages: within each input partition, within each salt of their
digest, and finally across salts. Every stage groups by the full content, so the digest only affects
partitioning and never determines equality. However many duplicates a text has, a task receives one
row for it per partition with that salt, and then one row per salt.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hamsift.llm.batches import select_id_and_text
from hamsift.llm.tables import exclude_ids
from hamsift.operators.joins import row_count, salted_join
from hamsift.storage import stage, temporary_tables

NUM_SALTS = 512


def sha256(content: Column) -> Column:
    return F.sha2(content, 256)


def aggregate_duplicates(df: DataFrame, salts: int = NUM_SALTS) -> DataFrame:
    """Return the minimum ``claim`` and the row count for each ``digest`` and ``content``.

    All rows of a partition share a salt, so the partial aggregation before the first shuffle
    deduplicates the whole partition.
    """
    per_salt_df = (
        df.withColumn("salt", F.spark_partition_id() % salts)
        .groupBy("digest", "salt", "content")
        .agg(F.min("claim").alias("claim"), row_count())
    )
    return per_salt_df.groupBy("digest", "content").agg(
        F.min("claim").alias("claim"), F.sum("n_rows").alias("n_rows")
    )


def find_duplicate_groups(
    docs: DataFrame, salts: int = NUM_SALTS, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for every row.

    Texts are duplicates if they are equal ignoring ASCII whitespace; null, empty and blank texts
    form one group. Each group keeps its longest original text, with ties broken by smallest id.
    Repeated rows count toward the group size and get the same result. A row with a null id forms
    its own group and is kept. Long texts are not truncated, other columns are ignored, and empty
    input produces empty output.
    """
    content = F.regexp_replace("text", r"[\x20\x09-\x0D]+", "")
    sort_key = F.struct((-F.length("text")).alias("brevity"), "doc_id")

    def select_dedup_columns(df: DataFrame) -> DataFrame:
        normalized_df = df.select(
            "doc_id", sort_key.alias("claim"), content.alias("content")
        )
        return normalized_df.withColumn("digest", digest(F.col("content")))

    texts = select_id_and_text(docs)
    with temporary_tables(docs.sparkSession) as materialize:
        # A text with a unique digest has no duplicates, so avoid shuffling its content three times.
        digests_df = materialize(select_dedup_columns(texts).select("doc_id", "digest"))
        duplicate_digests_df = materialize(
            digests_df.groupBy("digest").agg(row_count()).filter("n_rows > 1")
        )
        counts_df = stage(
            salted_join(digests_df, duplicate_digests_df, ["digest"], "left")
        )
        is_candidate = F.col("n_rows").isNotNull() & F.col("doc_id").isNotNull()
        candidate_ids_df = materialize(counts_df.filter(is_candidate).select("doc_id"))
        candidates_df = materialize(
            select_dedup_columns(texts.join(candidate_ids_df, "doc_id", "left_semi"))
        )
        groups_df = materialize(aggregate_duplicates(candidates_df, salts))
        joined_df = salted_join(
            candidates_df.drop("claim"), groups_df, ["digest"], also_equal=["content"]
        )
        keep_id = F.col("claim.doc_id").alias("keep_id")
        assignments_df = stage(joined_df.select("doc_id", keep_id, "n_rows", "digest"))

    singletons_df = counts_df.filter(~is_candidate).select(
        "doc_id", "doc_id", F.lit(1), "digest"
    )
    return assignments_df.union(singletons_df).select(
        "doc_id",
        "keep_id",
        F.col("n_rows").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "digest",
    )


def remove_exact_duplicates(docs: DataFrame, salts: int = NUM_SALTS) -> DataFrame:
    """Return one copy of each row kept by ``find_duplicate_groups``, preserving all columns."""
    retained_df = exclude_ids(
        docs, find_duplicate_groups(docs, salts).filter("NOT kept")
    )
    # Only rows with a duplicate id need their text shuffled for comparison.
    duplicate_ids_df = stage(
        docs.groupBy("doc_id").agg(row_count()).filter("n_rows > 1")
    )
    if duplicate_ids_df.isEmpty():
        return retained_df
    same_id = retained_df["doc_id"].eqNullSafe(duplicate_ids_df["doc_id"])
    deduped_df = retained_df.join(
        duplicate_ids_df, same_id, "left_semi"
    ).dropDuplicates(["doc_id", "text"])
    return retained_df.join(duplicate_ids_df, same_id, "left_anti").union(deduped_df)
