"""Line-level deduplication of boilerplate, such as menus and licence notices, in pure Spark SQL.

Lines are shuffled as hashes and positions. Each text is joined once, with the positions to drop.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hamsift.llm.batches import select_id_and_text
from hamsift.llm.tables import join_to_texts
from hamsift.operators.joins import row_count, salted_join
from hamsift.storage import stage, temporary_tables

_HASH_BYTES = 16


def _line_hashes(texts: DataFrame, min_length: int) -> DataFrame:
    lines = texts.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("position", "line")
    )
    stripped = F.btrim("line", F.lit(string.whitespace))
    normalised = F.translate(stripped, string.ascii_uppercase, string.ascii_lowercase)
    line_hash = F.substring(F.unhex(F.sha2(normalised, 256)), 1, _HASH_BYTES)
    return lines.filter(F.length(stripped) >= min_length).select(
        "doc_id", "position", line_hash.alias("line_hash")
    )


def _drop_positions(lines: Column, positions: Column) -> Column:
    """Drop the lines at the sorted ``positions`` in linear time by slicing between them."""
    lower_bounds = F.array_prepend(positions, -1)
    upper_bounds = F.array_append(positions, F.size(lines))
    return F.flatten(
        F.zip_with(
            lower_bounds, upper_bounds, lambda a, b: F.slice(lines, a + 2, b - a - 1)
        )
    )


def drop_common_lines(
    docs: DataFrame, min_documents: int = 5, min_length: int = 40
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, ``n_lines`` and ``dropped`` positions.

    Line comparison ignores ASCII case and leading or trailing ASCII whitespace. A line of at least
    ``min_length`` characters that appears in at least ``min_documents`` documents is kept only in
    the document with the largest id, which retains every occurrence. A null or empty text counts as
    one empty line. Duplicate rows count as one document and get identical results. Rows with a null
    id are not counted and keep all their lines. Long texts are not truncated, other columns are
    ignored, and empty input produces empty output.
    """
    texts = select_id_and_text(docs)
    with temporary_tables(docs.sparkSession) as persist:
        lines = persist(_line_hashes(texts.filter("doc_id IS NOT NULL"), min_length))
        line_stats = lines.groupBy("line_hash").agg(
            F.count_distinct("doc_id").alias("n_documents"),
            F.max("doc_id").alias("keeper"),
            row_count(),
        )
        common_lines = persist(line_stats.filter(F.col("n_documents") >= min_documents))
        dropped_positions = stage(
            salted_join(lines, common_lines, ["line_hash"])
            .filter("doc_id != keeper")
            .groupBy("doc_id")
            .agg(F.sort_array(F.collect_set("position")).alias("dropped"))
        )

    split_texts = join_to_texts(texts, dropped_positions, "left").select(
        "doc_id",
        F.split("text", "\n").alias("lines"),
        F.coalesce("dropped", F.array()).alias("dropped"),
    )
    return split_texts.select(
        "doc_id",
        F.concat_ws("\n", _drop_positions(F.col("lines"), F.col("dropped"))).alias(
            "text"
        ),
        F.size("lines").cast("long").alias("n_lines"),
        "dropped",
    )
