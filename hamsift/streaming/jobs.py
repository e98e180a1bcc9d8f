"""Streaming jobs. Each accepts any stream with the required columns and an output directory.

Duplicate and late rows may arrive after any delay and must still be counted exactly once, so there
are no watermarks: state keeps one small entry per ID or group indefinitely. For jobs that evict old
state, see ``windows``.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hamsift.functions import measures
from hamsift.models.classifier import Classifier
from hamsift.operators.corpus import get_unusable_rows, drop_null_messages
from hamsift.operators.evaluation import read_predictions
from hamsift.operators.tokens import Tokenizer
from hamsift.sources.mail import parse_mail
from hamsift.sources.parsed import REJECTED, SKIPPED, loaded, rejected
from hamsift.sources.sms import parse_sms
from hamsift.storage import Output
from hamsift.streaming import sinks
from hamsift.streaming.learning import IncrementalNaiveBayes
from hamsift.streaming.sinks import AppendTable, CountTable, Sink, UpsertTable
from hamsift.streaming.sources import deduplicate_within_batches

log = logging.getLogger(__name__)

_HOUR_SECONDS, _DAY_SECONDS = 3_600, 86_400


@dataclass(frozen=True)
class StreamingJob:
    """A streaming result sink with an optional quarantine table for invalid rows.

    ``beside`` holds any auxiliary sinks that the result depends on.
    """

    result: Sink
    quarantine: AppendTable | None = None
    beside: Sequence[Sink] = ()

    @property
    def _spark(self) -> SparkSession:
        return self.result.output.folder.spark

    def _writers(self) -> list[DataStreamWriter]:
        return [
            sink.writer()
            for sink in (self.result, self.quarantine, *self.beside)
            if sink
        ]

    def start(self, state_partitions: int | None = None) -> list[StreamingQuery]:
        """Start and return the job's queries, which run until stopped.

        The first run fixes the number of state partitions: ``state_partitions`` if given, otherwise
        the session's shuffle partition count.
        """
        return sinks.start(self._spark, self._writers(), state_partitions)

    def catch_up(self, state_partitions: int | None = None) -> DataFrame:
        """Process all data that arrived since the last run, stop, and return the current result."""
        writers = [writer.trigger(availableNow=True) for writer in self._writers()]
        queries = sinks.start(self._spark, writers, state_partitions)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        operators = (
            op
            for progress in queries[0].recentProgress
            for op in progress.stateOperators
        )
        if any(operator.numRowsDroppedByWatermark for operator in operators):
            log.warning(
                "%s: rows came behind the watermark", self.result.output.folder.path
            )
        return self.result.read()


def select_null_messages(deliveries: DataFrame) -> DataFrame:
    return deliveries.filter("message IS NULL").withColumn(
        "reason", F.lit("null_message")
    )


def _once(df: DataFrame, *key_columns: str) -> DataFrame:
    return deduplicate_within_batches(df, key_columns).dropDuplicates(list(key_columns))


def _utc_period(timestamp: Column, period_seconds: int) -> Column:
    """Return the UTC hour or day index since the epoch, regardless of the session time zone."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def score_deliveries(
    deliveries: DataFrame, classifier: Classifier, work: Output
) -> StreamingJob:
    """Score deduplicated deliveries, rounding to three decimals, and quarantine null messages."""
    columns = ("delivery_id", "kind", "received_at")
    score_name = classifier.score_name
    scored = classifier.score(
        _once(drop_null_messages(deliveries).select(*columns, "message"), "delivery_id")
    )
    rounded = scored.select(
        *columns, F.round(score_name, 3).alias(score_name), "predicted"
    )
    return StreamingJob(
        AppendTable(rounded, work / "scored"),
        AppendTable(select_null_messages(deliveries), work / "quarantine"),
    )


def hourly_spam_rate(
    deliveries: DataFrame, classifier: Classifier, work: Output
) -> StreamingJob:
    """Compute the fraction of deliveries flagged as spam, by kind and hour sent."""
    hour = _utc_period(F.coalesce("sent_at", "received_at"), _HOUR_SECONDS)
    hour_start = F.timestamp_seconds(hour * _HOUR_SECONDS).alias("hour_start")
    hourly_deliveries = drop_null_messages(deliveries).select(
        "delivery_id", hour_start, "kind", "message"
    )
    rates = (
        classifier.score(_once(hourly_deliveries, "delivery_id"))
        .groupBy("hour_start", "kind")
        .agg(F.count("*").alias("deliveries"), F.sum("predicted").alias("flagged"))
        .selectExpr("*", "flagged / deliveries AS spam_rate")
    )
    return StreamingJob(UpsertTable(rates, work / "hours", ("hour_start", "kind")))


def collect_sms(lines: DataFrame, work: Output) -> StreamingJob:
    """Maintain a deduplicated table of labelled SMS messages with their occurrence counts."""
    parsed = parse_sms(lines)
    deduplicated = (
        loaded(parsed, "line_id")
        .groupBy("message", "kind", "is_spam")
        .agg(F.min("line_id").alias("first_line_id"), F.count("*").alias("copies"))
        .select("first_line_id", "message", "kind", "is_spam", "copies")
    )
    return StreamingJob(
        UpsertTable(deduplicated, work / "messages", ("message", "is_spam")),
        AppendTable(rejected(parsed), work / "quarantine"),
    )


def filter_mail(files: DataFrame, classifier: Classifier, work: Output) -> StreamingJob:
    """Classify raw emails and partition the output by verdict: ham, spam or rejected."""
    score_name = classifier.score_name
    is_rejected = F.col("status") == REJECTED
    emails = (
        parse_mail(files).filter(F.col("status") != SKIPPED).fillna({"message": ""})
    )
    verdict = (
        F.when(is_rejected, REJECTED)
        .when(F.col("predicted") == 1, "spam")
        .otherwise("ham")
    )
    classified = classifier.score(
        emails.select("file_id", "archive_name", "status", "message")
    ).select(
        "file_id",
        "archive_name",
        verdict.alias("verdict"),
        F.when(~is_rejected, F.col(score_name)).alias(score_name),
    )
    return StreamingJob(AppendTable(classified, work / "verdicts", ("verdict",)))


def learn_from_labels(
    updates: DataFrame, counts: DataFrame, tokenizer: Tokenizer, work: Output
) -> StreamingJob:
    """Incrementally update naive Bayes ``counts`` with each message's latest label."""
    return StreamingJob(
        IncrementalNaiveBayes(updates, work / "model", counts, tokenizer),
        AppendTable(get_unusable_rows(updates), work / "quarantine"),
    )


def daily_model_metrics(
    outputs: DataFrame, labels: DataFrame, work: Output
) -> StreamingJob:
    """Compute outcome counts, spam precision and accuracy by model and prediction date.

    The static ``labels`` are loaded into the join state once, so each micro-batch only looks up its
    own rows.
    """
    day = F.date_from_unix_date(
        _utc_period(F.col("scored_at"), _DAY_SECONDS).cast("int")
    )
    key_columns = ("model_name", "message_id")
    predictions = read_predictions(outputs).select(
        *key_columns, "predicted", day.alias("scored_on")
    )
    stored_labels = (work / "labels").read_or_write(lambda: labels)
    label_reader = labels.sparkSession.readStream.schema(stored_labels.schema)
    labelled_predictions = _once(predictions, *key_columns).join(
        label_reader.parquet((work / "labels").current.path), "message_id"
    )
    daily_metrics = CountTable(
        labelled_predictions,
        work / "days",
        ("model_name", "scored_on"),
        counts=measures.outcome_counts(),
        derived={
            "spam_precision": measures.precision(),
            "accuracy": measures.accuracy(),
        },
    )
    return StreamingJob(daily_metrics)
