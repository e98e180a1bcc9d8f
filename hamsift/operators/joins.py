"""A salted join for skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Only this many of the most frequent keys are salted; any other key has under 0.1% of the rows.
MAX_HOT_KEYS = 1000
ROWS_PER_SALT = 200
MAX_SALTS = 8192


def row_count() -> Column:
    """Return the row count aggregate that ``salted_join`` uses to detect hot keys."""
    return F.count("*").alias("n_rows")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str | None = None,
    also_equal: Sequence[str] = (),
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join ``lookup`` to ``df``, salting hot keys to distribute their rows across tasks.

    ``sizes`` (default: ``lookup``) is a materialized table with each key's row count in ``n_rows``.
    Rows with a hot key are salted by hashing ``spread_by`` (default: the first column), and the
    matching lookup rows are replicated for every salt. Only the hot keys are broadcast. The result
    is the same as an unsalted join.
    """
    salts_needed = F.least(F.ceil(F.max("n_rows") / ROWS_PER_SALT), F.lit(MAX_SALTS))
    hot_keys = (
        (lookup if sizes is None else sizes)
        .filter(F.col("n_rows") > ROWS_PER_SALT)
        .select(*keys, "n_rows")
        .orderBy(F.desc("n_rows"), *keys)
        .limit(MAX_HOT_KEYS)
        .groupBy(*keys)
        .agg(salts_needed.alias("_salts"))
    )
    num_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = side.join(F.broadcast(hot_keys), list(keys), "left")
        return with_salt_counts.withColumn("_salt", salt).drop("_salts")

    salted_df = add_salt(df, F.pmod(F.xxhash64(spread_by or df.columns[0]), num_salts))
    replicated_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted_df.join(replicated_lookup, [*keys, "_salt", *also_equal], how).drop(
        "_salt"
    )
