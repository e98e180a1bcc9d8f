"""Corpus profiling: languages, letter frequencies and message sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hamsift.functions.text import split_on_whitespace, word_count
from hamsift.operators.corpus import usable, deduplicate
from hamsift.operators.ordering import top_n_per_group
from hamsift.sizing import broadcast_if_small

# A message is likely English if more than this percentage of its words are English.
ENGLISH_PERCENT = 67


def flag_english(
    messages_df: DataFrame, english_df: DataFrame, keys: Sequence[str] = ("message_id",)
) -> DataFrame:
    """Flag English messages by the share of alphabetic words in deduplicated ``english_df``."""
    lookup_df = broadcast_if_small(english_df.withColumn("known", F.lit(True)))
    raw_tokens = F.explode_outer(split_on_whitespace(F.lower("message")))
    return (
        messages_df.select(*keys, raw_tokens.alias("run"))
        .withColumn("word", F.when(F.col("run").rlike(r"\A\p{L}++\z"), F.col("run")))
        .join(lookup_df, "word", "left")
        .groupBy(*keys)
        .agg(
            F.count("word").cast("int").alias("letter_words"),
            F.count("known").cast("int").alias("english_words"),
        )
        .selectExpr(
            "*",
            f"100L * english_words > {ENGLISH_PERCENT}L * letter_words AS is_english",
        )
    )


def profile_kinds(messages_df: DataFrame, english_df: DataFrame) -> DataFrame:
    """Profile class balance, duplicates, language and size per kind, analyzing duplicates once."""
    deduped_df = deduplicate(messages_df).withColumn(
        "size", word_count(F.col("message"))
    )
    flagged_df = flag_english(
        deduped_df, english_df, ("message_id", "kind", "is_spam", "copies", "size")
    )
    metrics = (
        "sum(copies) AS total_rows",
        "sum(copies * (1 - is_spam)) AS ham_rows",
        "sum(copies * is_spam) AS spam_rows",
        "sum((copies - 1) * (1 - is_spam)) AS ham_duplicates",
        "sum((copies - 1) * is_spam) AS spam_duplicates",
        "count(*) AS unique_rows",
        "sum(if(is_english, copies, 0)) AS english_rows",
        "sum(if(is_english, 0, copies)) AS other_rows",
        "sum(copies * size) / sum(copies) AS mean_words",
        "max(size) AS max_words",
    )
    return flagged_df.groupBy("kind").agg(*map(F.expr, metrics))


def top_letters(messages_df: DataFrame, n: int = 50) -> DataFrame:
    """Return the top ``n`` letters per kind. Characters are classified only after aggregation."""
    letter_counts_df = (
        messages_df.select("kind", F.explode(F.split("message", "")).alias("character"))
        .groupBy("kind", "character")
        .count()
        .groupBy("kind", F.lower("character").alias("letter"))
        .agg(
            F.sum(F.when(F.col("character").rlike(r"\p{L}"), F.col("count"))).alias(
                "occurrences"
            )
        )
        .filter("occurrences > 0")
    )
    top_df = top_n_per_group(
        letter_counts_df, ["kind"], [F.desc("occurrences"), "letter"], n
    )
    return top_df.select("kind", "place", "letter", "occurrences")


def message_sizes(messages_df: DataFrame) -> DataFrame:
    return usable(messages_df).select(
        "kind", "is_spam", word_count(F.col("message")).alias("size")
    )


def build_size_histogram(messages_df: DataFrame) -> DataFrame:
    """Build a histogram of message sizes per kind and class.

    Uses the Sturges or Freedman-Diaconis rule, whichever gives more bins. The windows process one
    row per distinct size, so exact quartiles scale to any number of messages.
    """
    window = Window.partitionBy("kind", "is_spam")
    # The bit length of n - 1 is ceil(log2(n)), without floating-point error.
    sturges = "length(bin(n - 1)) + 1"
    freedman_diaconis = (
        "ceil(try_divide(span * cbrt(n), 2 * (quartiles[1] - quartiles[0])))"
    )
    return (
        message_sizes(messages_df)
        .groupBy("kind", "is_spam", "size")
        .count()
        .withColumns(
            {
                "n": F.sum("count").over(window),
                "low": F.min("size").over(window),
                "span": F.max("size").over(window) - F.min("size").over(window),
                "quartiles": F.percentile("size", [0.25, 0.75], F.col("count")).over(
                    window
                ),
            }
        )
        .selectExpr("*", f"greatest({sturges}, {freedman_diaconis}) AS bins")
        .selectExpr(
            "*", "if(span = 0, 0, least((size - low) * bins DIV span, bins - 1)) AS bin"
        )
        .groupBy(
            "kind",
            "is_spam",
            F.expr("int(bin) AS bin_no"),
            F.expr("if(span = 0, low - 0.5D, low + bin * span / bins) AS bin_start"),
            F.expr(
                "if(span = 0, low + 0.5D, low + (bin + 1) * span / bins) AS bin_end"
            ),
        )
        .agg(F.sum("count").alias("bin_rows"))
    )
