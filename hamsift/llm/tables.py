"""Read and filter corpus tables, each stored as a Parquet file or directory ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hamsift.sources.tables import spread, table_location
from hamsift.storage import stage


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_location(spark, data_dir, name).path)


def read_texts(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a text table, repartitioning it if it is small and has fewer files than cores."""
    df = read(spark, data_dir, name)
    location = table_location(spark, data_dir, name)
    if location.file_count() >= spark.sparkContext.defaultParallelism:
        return df
    return spread(df, location)


def join_to_texts(
    texts: DataFrame, attributes: DataFrame, how: str, join_key: str = "doc_id"
) -> DataFrame:
    """Join per-document attributes to the texts, using the same plan for any corpus size.

    The attributes grow with the corpus, so they are never broadcast. A shuffle hash join avoids
    sorting the texts.
    """
    return texts.join(attributes.hint("shuffle_hash"), join_key, how)


def exclude_ids(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose id is not in ``excluded``.

    The ids are staged first so Spark knows their size and avoids shuffling text if they are few.
    """
    ids = stage(excluded.select("doc_id"))
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], "left_anti")
