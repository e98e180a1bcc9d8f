"""Name, stopword and English word lists used for tokenising and language detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NAMES, STOPWORDS, ENGLISH = LIST_NAMES = ("names", "stopwords", "english")


def prepare_lists(word_lists: DataFrame) -> DataFrame:
    """Count the ``entries`` for each list and lower-cased word, across all languages."""
    return (
        word_lists.filter(F.col("list_name").isin(*LIST_NAMES))
        .groupBy("list_name", F.lower("word").alias("word"))
        .agg(F.count("*").alias("entries"))
    )


def select_words(word_lists: DataFrame, *list_names: str) -> DataFrame:
    """Return the distinct lower-cased ``word`` values of the named lists."""
    selected = word_lists.filter(F.col("list_name").isin(*list_names))
    return selected.select(F.lower("word").alias("word")).distinct()


def find_missing_lists(word_lists: DataFrame) -> list[str]:
    sizes = word_lists.agg(
        *(F.count_if(F.col("list_name") == name) for name in LIST_NAMES)
    ).first()
    return [name for name, size in zip(LIST_NAMES, sizes) if not size]
