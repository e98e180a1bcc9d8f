"""Train and test a classifier on CSV tables of ``message``, ``kind`` and ``is_spam``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hamsift.models.trainer import Trainer
from hamsift.models.training_set import TrainingSet
from hamsift.operators.corpus import (
    CONTENT_COLUMNS,
    CONTENT_TYPES,
    with_content_ids,
    get_unusable_rows,
    usable,
)
from hamsift.plans.inputs import read_tokenizer
from hamsift.session import run_concurrently
from hamsift.settings import DEFAULTS, Settings
from hamsift.sources.csv_files import read_csv, write_csv
from hamsift.sources.tables import read_repartitioned, spread
from hamsift.storage import Location, Output, workspace

__all__ = ["train_from_csv"]

_SCHEMA = ", ".join(f"{name} {data_type}" for name, data_type in CONTENT_TYPES.items())


def _export_table_to_csv(
    spark: SparkSession, data_dir: str, table: str, output_root: Output
) -> str:
    output = output_root / f"{table}_csv"
    if output.finished:
        return output.current.path
    return write_csv(
        read_repartitioned(spark, data_dir, table).select(*CONTENT_COLUMNS), output
    )


def _read_valid_records(source: Location, quarantine: Output) -> DataFrame:
    records_df, malformed_df = read_csv(source.spark, source.path, _SCHEMA)
    malformed_df = malformed_df.withColumn("reason", F.lit("misfit"))
    quarantine.write(
        get_unusable_rows(records_df).unionByName(
            malformed_df, allowMissingColumns=True
        )
    )
    return usable(records_df)


def train_from_csv(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
    train_csv: str | None = None,
    test_csv: str | None = None,
    name: str = "linear_svm",
) -> DataFrame:
    """Train a classifier from CSV tables, using features selected by a tuned logistic regression.

    ``train_csv`` and ``test_csv`` are CSV files or directories with a header row. If omitted, the
    training and test messages are first exported to the work directory. Records that do not match
    the schema, or lack text or a label, are written to ``quarantine`` with a reason. Returns each
    distinct test row with its duplicate count and score, plus training row and feature counts.
    """
    output_root = workspace(spark, work_dir) / "from_csv"

    def load_dataset(path: str | None, table: str) -> tuple[DataFrame, Location]:
        source = Location(
            spark,
            str(path or _export_table_to_csv(spark, data_dir, table, output_root)),
        )
        return _read_valid_records(source, output_root / "quarantine" / table), source

    (train_df, train_source), (test_df, test_source) = run_concurrently(
        spark,
        lambda: load_dataset(train_csv, "messages"),
        lambda: load_dataset(test_csv, "holdout_messages"),
    )
    keyed_train_df = spread(with_content_ids(train_df), train_source)
    tokenizer = read_tokenizer(spark, data_dir, settings)
    training_set = TrainingSet(
        keyed_train_df,
        tokenizer,
        settings,
        cross_validated=True,
        store=output_root / "training_set",
    )
    Trainer(training_set, output_root / "models").saved("logistic_regression")
    trainer = Trainer(training_set, output_root / "models")
    deduped_test_df = spread(
        test_df.groupBy(*CONTENT_COLUMNS).agg(F.count("*").alias("copies")), test_source
    )
    classifier = trainer.classifier(name)
    return classifier.score(
        deduped_test_df.withColumn("text", F.col("message"))
    ).select(
        F.col("text").alias("message"),
        *("kind", "is_spam", "copies", "predicted", classifier.score_name),
        F.lit(sum(training_set.class_rows)).cast("bigint").alias("train_rows"),
        F.lit(training_set.fits[0].width).alias("feature_count"),
        F.lit(trainer.selection_alpha).alias("selector_alpha"),
        F.lit(len(training_set.selections(trainer.selection_alpha)[0])).alias(
            "selected_count"
        ),
    )
