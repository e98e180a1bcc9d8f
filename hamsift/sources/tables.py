"""Schemas and readers for the input tables, each a ``<name>.parquet`` file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hamsift.storage import Location

MESSAGE_SCHEMA = "message_id bigint, message string, kind string, is_spam int"

SCHEMAS = {
    "messages": MESSAGE_SCHEMA,
    "holdout_messages": MESSAGE_SCHEMA,
    "message_updates": f"update_id bigint, {MESSAGE_SCHEMA}, labelled_at timestamp",
    "incoming_messages": (
        "delivery_id bigint, message string, kind string, sent_at timestamp, received_at timestamp"
    ),
    "mail_files": (
        "file_id bigint, archive_name string, member_no int, member_name string, payload binary"
    ),
    "sms_lines": (
        "line_id bigint, archive_name string, member_name string, line_no int, raw_line binary"
    ),
    "corpus_archives": "archive_id bigint, archive_name string, payload binary",
    "model_outputs": (
        "message_id bigint, model_name string, predicted int, probability double, margin double, "
        "logits array<float>, scored_at timestamp"
    ),
    "message_vectors": "vector_id bigint, is_spam int, embedding array<float>",
    "saved_features": "model_name string, feature_name string, idf double, weight double",
    "token_vectors": "token string, embedding array<float>",
    "word_lists": "list_name string, lang string, word string",
    "pages": "page_id bigint, url string, html string",
    "events": "event_id bigint, ts timestamp, event_type string, value double",
}

# Typical size of a Parquet row group, the smallest unit that a scan task reads.
_ROW_GROUP_BYTES = 128 << 20
_MIN_TASK_BYTES = 64 << 10


def table_location(spark: SparkSession, data_dir: str, name: str) -> Location:
    return Location(spark, str(data_dir)) / f"{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(
        table_location(spark, data_dir, name).path
    )


def spread(rows: DataFrame, source: Location) -> DataFrame:
    """Repartition rows read from ``source`` ahead of expensive per-row work, such as tokenising.

    If the source has too few row groups to use every core, the rows are hash-partitioned by their
    first column. Larger sources are returned unchanged to avoid a shuffle.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    size = source.size()
    if size >= cores * _ROW_GROUP_BYTES // 2:
        return rows
    return rows.repartition(min(cores, 1 + size // _MIN_TASK_BYTES), rows.columns[0])


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spread(
        read_table(spark, data_dir, name), table_location(spark, data_dir, name)
    )
