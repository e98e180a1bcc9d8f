"""Jobs that profile a corpus using exact statistics or cheaper approximations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hamsift.operators import estimates, profiling
from hamsift.plans.inputs import read_texts, read_tokenizer, read_training_texts
from hamsift.session import map_concurrently
from hamsift.sources.tables import read_table
from hamsift.sources.word_lists import ENGLISH, select_words
from hamsift.storage import materialize, workspace

__all__ = [
    "corpus_profile",
    "duplicate_share_approx",
    "english_flags",
    "frequent_terms_approx",
    "letter_top50",
    "size_histogram",
    "size_quantiles_approx",
    "vocabulary_size_approx",
]


def _read_english_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_words(read_table(spark, data_dir, "word_lists"), ENGLISH)


def corpus_profile(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Profile classes, duplicates, language and size by kind; also write letter and size tables."""
    output = workspace(spark, work_dir) / "profile"
    df = read_table(spark, data_dir, "messages")
    tables = {
        "kinds": profiling.profile_kinds(df, _read_english_words(spark, data_dir)),
        "letters": letter_top50(spark, data_dir),
        "sizes": size_histogram(spark, data_dir),
    }
    return map_concurrently(
        spark, lambda name: (output / name).write(tables[name]), tables
    )[0]


def english_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag likely English messages by the fraction of their words in the English word list."""
    return profiling.flag_english(
        read_texts(spark, data_dir), _read_english_words(spark, data_dir)
    )


def letter_top50(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most frequent letters for each message kind."""
    return profiling.top_letters(read_texts(spark, data_dir))


def size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of message sizes per kind and class, with automatic binning."""
    return profiling.build_size_histogram(read_texts(spark, data_dir))


def size_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and tail quantiles of message size per kind and class."""
    return estimates.size_quantiles(read_texts(spark, data_dir))


def duplicate_share_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of duplicate texts per kind and class."""
    return estimates.duplicate_share(read_table(spark, data_dir, "messages"))


def vocabulary_size_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct unigrams and bigrams in the training rows."""
    terms_df = read_tokenizer(spark, data_dir).with_terms(
        read_training_texts(spark, data_dir)
    )
    return estimates.vocabulary_size(terms_df)


def frequent_terms_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the terms frequent enough for the vocabulary without counting the long tail."""
    df = materialize(read_training_texts(spark, data_dir).select("message"))
    return estimates.frequent_terms(
        read_tokenizer(spark, data_dir).with_terms(df), df.count()
    )
