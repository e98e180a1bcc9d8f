"""Validation, deduplication, class weighting and upserts for tables of labelled messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hamsift.sizing import small_table

CONTENT_TYPES = {"message": "string", "kind": "string", "is_spam": "int"}
CONTENT_COLUMNS = tuple(CONTENT_TYPES)

_NUM_SALTS = 4096
_COPIES_PER_ROW = 10_000


def require_message_columns(df: DataFrame, description: str) -> None:
    actual_types = dict(df.dtypes)
    errors = [
        f"{name} must be {expected_type}, but is {actual_types.get(name, 'missing')}"
        for name, expected_type in CONTENT_TYPES.items()
        if actual_types.get(name) != expected_type
    ]
    if errors:
        raise ValueError(f"{description}: {'; '.join(errors)}")


def as_message_table(
    spark: SparkSession, messages: DataFrame | Sequence[str | tuple[str, int]]
) -> DataFrame:
    """Convert a DataFrame, texts or labelled texts to ``message_id``, ``message`` and ``is_spam``.

    List items get sequential ids from 0. A missing id or label column is filled with nulls.
    """
    schema = "message_id bigint, message string, is_spam int"
    if isinstance(messages, DataFrame):
        empty_df = small_table(spark, [], schema)
        input_df = messages.select(
            "message", *{"message_id", "is_spam"} & set(messages.columns)
        )
        return empty_df.unionByName(input_df, allowMissingColumns=True)
    pairs = (
        item if isinstance(item, (tuple, list)) else (item, None) for item in messages
    )
    return small_table(spark, ((i, *pair) for i, pair in enumerate(pairs)), schema)


def has_label() -> Column:
    return F.col("is_spam").isNotNull() & F.col("is_spam").isin(0, 1)


def is_usable() -> Column:
    return F.col("message").isNotNull() & has_label()


def drop_null_messages(df: DataFrame) -> DataFrame:
    return df.filter(F.col("message").isNotNull())


def usable(df: DataFrame) -> DataFrame:
    """Return the rows that are valid for training, including empty and blank messages."""
    return df.filter(is_usable())


def get_unusable_rows(df: DataFrame) -> DataFrame:
    """Return the rows with a null message or invalid label, each with a rejection ``reason``."""
    reason = F.when(F.col("message").isNull(), "null_message").otherwise("bad_label")
    return df.filter(~is_usable()).withColumn("reason", reason)


def input_summary(df: DataFrame) -> DataFrame:
    """Return one row of data quality counts and whether the table can be used for training."""
    return df.agg(
        F.count("*").alias("total_rows"),
        F.count_if(F.col("message").isNull()).alias("null_messages"),
        F.count_if(F.col("message") == "").alias("empty_messages"),
        F.count_if(~has_label()).alias("bad_labels"),
        F.count_if(is_usable() & (F.col("is_spam") == 0)).alias("usable_ham"),
        F.count_if(is_usable() & (F.col("is_spam") == 1)).alias("usable_spam"),
    ).selectExpr(
        "*",
        "total_rows > 0 AND usable_ham + usable_spam = total_rows AS is_clean",
        "usable_ham > 0 AND usable_spam > 0 AS is_trainable",
    )


def deduplicate(df: DataFrame) -> DataFrame:
    """Deduplicate usable rows on text, kind and label; keep the lowest id and count ``copies``."""
    return (
        usable(df)
        .groupBy(*CONTENT_COLUMNS)
        .agg(F.min("message_id").alias("message_id"), F.count("*").alias("copies"))
        .select("message_id", *CONTENT_COLUMNS, "copies")
    )


def with_content_ids(df: DataFrame, keep_duplicates: bool = False) -> DataFrame:
    """Return the usable rows with a content hash as ``message_id``, optionally keeping duplicates.

    Duplicates are counted and then numbered in chunks, so a large spam campaign cannot skew a task.
    """
    counts = usable(df).groupBy(*CONTENT_COLUMNS).count()
    copy_no = F.lit(0).cast("bigint")
    if keep_duplicates:
        starts = F.explode(
            F.sequence(copy_no, F.col("count") - 1, F.lit(_COPIES_PER_ROW))
        )
        counts = counts.withColumn("start", starts).repartition(
            *CONTENT_COLUMNS, "start"
        )
        end = F.least(F.col("start") + _COPIES_PER_ROW, F.col("count"))
        copy_no = F.explode(F.sequence("start", end - 1))
    numbered = counts.withColumn("copy_no", copy_no)
    return numbered.select(
        F.xxhash64(*CONTENT_COLUMNS, "copy_no").alias("message_id"), *CONTENT_COLUMNS
    )


def flag_duplicates(df: DataFrame) -> DataFrame:
    """Flag duplicates by mapping each row to the lowest id with the same content.

    Texts are shuffled as SHA-256 digests. Groups are salted to avoid skew from spam campaigns: the
    lowest id is computed from one pre-aggregated row per salt and joined back on content and salt.
    """
    content = F.struct(
        F.unhex(F.sha2("message", 256)).alias("digest"), "kind", "is_spam"
    )
    salt = F.pmod(F.xxhash64("message_id"), F.lit(_NUM_SALTS))
    salted = df.select("message_id", content.alias("content"), salt.alias("salt"))
    first_ids = (
        salted.groupBy("content", "salt")
        .agg(F.min("message_id").alias("first_id"))
        .withColumn("first_id", F.min("first_id").over(Window.partitionBy("content")))
    )
    return salted.join(first_ids, ["content", "salt"]).selectExpr(
        "message_id", "first_id", "message_id != first_id AS is_duplicate"
    )


def balanced_class_weights(df: DataFrame) -> DataFrame:
    """Return one row per class present, with an inverse-frequency ``weight`` to balance them."""
    counts = df.selectExpr(
        "count_if(is_spam = 0) AS ham", "count_if(is_spam = 1) AS spam"
    )
    return (
        counts.selectExpr(
            "stack(2, 0, ham, 1, spam) AS (is_spam, class_rows)",
            "ham + spam AS all_rows",
            "sign(ham) + sign(spam) AS classes",
        )
        .filter("class_rows > 0")
        .selectExpr(
            "is_spam",
            "class_rows",
            "class_rows / all_rows AS class_share",
            "all_rows / (classes * class_rows) AS weight",
        )
    )


def with_balanced_weights(df: DataFrame) -> DataFrame:
    class_weights = balanced_class_weights(df).select("is_spam", "weight")
    return df.join(F.broadcast(class_weights), "is_spam").select(*df.columns, "weight")


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest usable update for each message, breaking ties by highest update id."""
    latest = F.max(F.struct("labelled_at", "update_id", *CONTENT_COLUMNS)).alias(
        "latest"
    )
    return (
        usable(updates)
        .groupBy("message_id")
        .agg(latest)
        .select("message_id", "latest.*")
    )


def with_update_metadata(messages: DataFrame) -> DataFrame:
    """Add the ``outcome`` and ``last_update`` columns that ``merge_updates`` maintains."""
    return messages.selectExpr(
        "message_id",
        *CONTENT_COLUMNS,
        "'kept' AS outcome",
        "CAST(NULL AS struct<labelled_at: timestamp, update_id: bigint>) AS last_update",
    )


def merge_updates(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the updates that are newer than the target row, so arrival order does not matter."""
    latest_updates = get_latest_updates(updates).select(
        "message_id",
        F.struct(
            *CONTENT_COLUMNS, F.struct("labelled_at", "update_id").alias("last_update")
        ).alias("new"),
    )
    is_newer = F.expr(
        "new IS NOT NULL AND (last_update IS NULL OR new.last_update > last_update)"
    )
    outcome = (
        F.when(F.col("outcome").isNull(), "inserted")
        .when(is_newer & (F.col("outcome") == "kept"), "updated")
        .otherwise(F.col("outcome"))
    )
    latest_values = {
        name: F.when(is_newer, F.col(f"new.{name}")).otherwise(F.col(name))
        for name in (*CONTENT_COLUMNS, "last_update")
    }
    merged = target.join(latest_updates, "message_id", "full")
    return merged.withColumns({**latest_values, "outcome": outcome}).drop("new")
