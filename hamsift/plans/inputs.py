"""Input loaders shared across jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hamsift.functions.text import Splitter
from hamsift.models.trainer import Trainer
from hamsift.models.training_set import TrainingSet
from hamsift.operators.corpus import drop_null_messages, deduplicate
from hamsift.operators.tokens import Tokenizer
from hamsift.settings import DEFAULTS, Settings
from hamsift.sources.tables import (
    read_repartitioned,
    read_table,
    spread,
    table_location,
)
from hamsift.storage import workspace


def read_tokenizer(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    work_dir: str | None = None,
) -> Tokenizer:
    """Build a tokenizer from the word lists, preferring those prepared in the work directory."""
    prepared_lists = work_dir and workspace(spark, work_dir) / "word_lists"
    if prepared_lists and prepared_lists.finished:
        word_lists = prepared_lists.read()
    else:
        word_lists = read_table(spark, data_dir, "word_lists")
    return Tokenizer.from_word_lists(word_lists, splitter=Splitter.of(settings))


def read_texts(
    spark: SparkSession, data_dir: str, table: str = "messages"
) -> DataFrame:
    """Read the rows of a message table that have non-null text, regardless of label."""
    return drop_null_messages(read_repartitioned(spark, data_dir, table))


def read_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate(read_table(spark, data_dir, "messages"))


def read_training_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training rows, partitioned so that tokenization can use every core."""
    return spread(
        read_training_rows(spark, data_dir), table_location(spark, data_dir, "messages")
    )


def read_training_set(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    cross_validated: bool = False,
    work_dir: str | None = None,
) -> TrainingSet:
    """Load the training set. Jobs sharing ``work_dir`` reuse its tokens, features and selection."""
    train_df = read_training_texts(spark, data_dir)
    tokenizer = read_tokenizer(spark, data_dir, settings, work_dir)
    store = workspace(spark, work_dir) / "training_set" if work_dir else None
    return TrainingSet(train_df, tokenizer, settings, cross_validated, store)


def open_trainer(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None,
    settings: Settings = DEFAULTS,
    cross_validated: bool = True,
) -> Trainer:
    """Create a trainer for the training set. SVD-based models are saved in a separate directory."""
    models_dir = "svd_models" if settings.feature_selector == "svd" else "models"
    training_set = read_training_set(
        spark, data_dir, settings, cross_validated, work_dir
    )
    return Trainer(training_set, workspace(spark, work_dir) / models_dir)
