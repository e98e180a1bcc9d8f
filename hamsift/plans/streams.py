"""Jobs that replay a stored table through a streaming job and return its final result.

To process live data instead, pass a ``watch_folder`` stream to the same ``streaming`` functions.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hamsift.models import naive_bayes, weight_tables
from hamsift.models.classifier import Classifier
from hamsift.models.weight_tables import PROBABILISTIC_MODEL
from hamsift.operators.evaluation import true_labels
from hamsift.operators.features import INTERCEPT, NO_FOLD
from hamsift.plans.inputs import read_tokenizer
from hamsift.sources.tables import read_table, table_location
from hamsift.storage import workspace
from hamsift.streaming import jobs, windows
from hamsift.streaming.jobs import StreamingJob
from hamsift.streaming.sources import estimate_state_partitions, replay_table

__all__ = [
    "stream_event_windows",
    "stream_mail_scoring",
    "stream_message_bursts",
    "stream_model_metrics",
    "stream_naive_bayes_update",
    "stream_score_messages",
    "stream_sms_ingest",
    "stream_spam_rate",
]

log = logging.getLogger(__name__)


def _run_on_replayed_table(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None,
    table: str,
    job: Callable[..., StreamingJob],
    *args: object,
    order: Sequence[str] = (),
    **kwargs: object,
) -> DataFrame:
    job_dir = workspace(spark, work_dir) / "streams" / job.__name__
    stream = replay_table(spark, data_dir, table, job_dir / "landing", order=order)
    state_partitions = estimate_state_partitions(table_location(spark, data_dir, table))
    return job(stream, *args, job_dir, **kwargs).catch_up(state_partitions)


def _load_saved_classifier(spark: SparkSession, data_dir: str, name: str) -> Classifier:
    weights_df = read_table(spark, data_dir, "saved_features")
    return weight_tables.to_classifier(
        weights_df, name, read_tokenizer(spark, data_dir)
    )


def stream_score_messages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute each incoming message's spam probability with the saved logistic regression."""
    model = _load_saved_classifier(spark, data_dir, PROBABILISTIC_MODEL)
    return _run_on_replayed_table(
        spark, data_dir, work_dir, "incoming_messages", jobs.score_deliveries, model
    )


def stream_spam_rate(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute the hourly spam rate of incoming messages with the saved logistic regression."""
    model = _load_saved_classifier(spark, data_dir, PROBABILISTIC_MODEL)
    return _run_on_replayed_table(
        spark, data_dir, work_dir, "incoming_messages", jobs.hourly_spam_rate, model
    )


def stream_sms_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest a stream of raw SMS lines into a deduplicated, labelled table."""
    return _run_on_replayed_table(
        spark, data_dir, work_dir, "sms_lines", jobs.collect_sms
    )


def stream_mail_scoring(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Route incoming raw email to ham, spam or rejected using the saved linear SVM."""
    model = _load_saved_classifier(spark, data_dir, "linear_svm")
    return _run_on_replayed_table(
        spark, data_dir, work_dir, "mail_files", jobs.filter_mail, model
    )


def stream_naive_bayes_update(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train naive Bayes on the saved features from a stream of new and corrected labels."""
    features_df = (
        weight_tables.filter_by_model(
            read_table(spark, data_dir, "saved_features"), PROBABILISTIC_MODEL
        )
        .filter(F.col("feature_name") != INTERCEPT)
        .fillna({"idf": 0.0})
        .withColumn("left_out", F.lit(NO_FOLD))
    )
    counts = naive_bayes.empty_counts(features_df)
    tokenizer = read_tokenizer(spark, data_dir)
    return _run_on_replayed_table(
        spark,
        data_dir,
        work_dir,
        "message_updates",
        jobs.learn_from_labels,
        counts,
        tokenizer,
    )


def stream_model_metrics(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute each classifier's daily errors and spam precision from a stream of logged outputs."""
    labels = true_labels(read_table(spark, data_dir, "holdout_messages"))
    return _run_on_replayed_table(
        spark, data_dir, work_dir, "model_outputs", jobs.daily_model_metrics, labels
    )


def stream_message_bursts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    gap_minutes: float = 60,
    lateness_minutes: float = 60,
) -> DataFrame:
    """Sessionize copies of a text into bursts and classify each with the saved logistic regression.

    Includes bursts still open when the stream ends. Also saves the number of late deliveries.
    """
    work_root = workspace(spark, work_dir)
    model = _load_saved_classifier(spark, data_dir, PROBABILISTIC_MODEL)
    bursts_df = _run_on_replayed_table(
        spark,
        data_dir,
        work_root.folder.path,
        "incoming_messages",
        windows.message_bursts,
        model,
        order=("received_at", "delivery_id"),
        gap=timedelta(minutes=gap_minutes),
        lateness=timedelta(minutes=lateness_minutes),
    )
    late_count = bursts_df.select("is_late").filter("is_late").count()
    log.info("%d deliveries were late", late_count)
    (work_root / "burst_report").write_json({"late_deliveries": late_count})
    return bursts_df.drop("is_closed")


def stream_event_windows(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    window_minutes: float = 60,
    lateness_minutes: float = 60,
) -> DataFrame:
    """Count events by type and time window, and those arriving after their window was emitted."""
    return _run_on_replayed_table(
        spark,
        data_dir,
        work_dir,
        "events",
        windows.windowed_events,
        order=("event_id",),
        length=timedelta(minutes=window_minutes),
        lateness=timedelta(minutes=lateness_minutes),
    )
