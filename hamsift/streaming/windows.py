"""Streaming jobs over event-time windows, with state that stays bounded over time.

The watermark lags the latest event time seen. Once it passes the end of a window, that window is
finalized, appended to the output once and evicted from state. IDs older than the watermark are
evicted too.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hamsift.models.classifier import Classifier
from hamsift.operators.corpus import drop_null_messages
from hamsift.storage import Output, materialize
from hamsift.streaming.jobs import StreamingJob, select_null_messages
from hamsift.streaming.sinks import AppendTable, CountTable, checkpoint_location
from hamsift.streaming.sources import deduplicate_within_batches

HOUR = timedelta(hours=1)

# Spark tracks the watermark in milliseconds and drops rows whose event time equals it.
_WATERMARK_MARGIN = timedelta(milliseconds=1)
_WINDOW_OPERATORS = ("sessionWindowStateStoreSaveExec", "stateStoreSave")


def _format_interval(length: timedelta) -> str:
    seconds, remainder = divmod(length, timedelta(seconds=1))
    return f"{seconds} seconds {remainder.microseconds} microseconds"


@dataclass(frozen=True)
class WindowTable:
    """Output table for the watermarked aggregation ``windows``, transformed by ``finish``.

    Open windows are read from the state store, so the stream can continue unaffected. This
    requires each aggregate column to be named after its function, such as ``count``.
    """

    windows: DataFrame
    output: Output
    finish: Callable[[DataFrame], DataFrame]

    @property
    def _published(self) -> AppendTable:
        return AppendTable(self.finish(self.windows), self.output)

    def writer(self) -> DataStreamWriter:
        return self._published.writer()

    def closed(self) -> DataFrame:
        return self._published.read()

    def still_open(self) -> DataFrame:
        """Read open windows from the state store as of the last committed micro-batch."""
        spark = self.windows.sparkSession
        checkpoint = checkpoint_location(self.output)
        if not any(map(str.isdigit, (checkpoint / "commits").names())):
            return self.closed().limit(0)
        operators = spark.read.format("state-metadata").load(checkpoint.path).collect()
        (op_id,) = {
            op.operatorId for op in operators if op.operatorName in _WINDOW_OPERATORS
        }
        state_df = (
            spark.read.format("statestore")
            .option("operatorId", op_id)
            .load(checkpoint.path)
        )
        struct_by_field = {
            name: col.name for col in state_df.schema[:2] for name in col.dataType.names
        }
        fields = (
            F.col(struct_by_field[name])[name].alias(name)
            for name in self.windows.columns
        )
        return self.finish(materialize(state_df.select(*fields)))

    def read(self) -> DataFrame:
        """Return all windows with an ``is_closed`` flag. A running stream may close one mid-read."""
        closed_df = self.closed().withColumn("is_closed", F.lit(True))
        return closed_df.union(self.still_open().withColumn("is_closed", F.lit(False)))


@dataclass(frozen=True)
class AuditedWindowTable(WindowTable):
    """Window table that reconciles each window's ``events`` with its total ``arrived`` count.

    Spark reports rows dropped by the watermark only as a transient, approximate metric. The
    difference between the two counts gives the exact number per window, even across restarts.
    """

    arrivals: CountTable

    def read(self) -> DataFrame:
        combined_df = (
            super().read().unionByName(self.arrivals.read(), allowMissingColumns=True)
        )
        event_count = F.zeroifnull(F.max("events"))
        return combined_df.groupBy(*self.arrivals.key).agg(
            event_count.alias("events"),
            F.max("total_value").alias("total_value"),
            (F.max("arrived") - event_count).alias("late_events"),
            F.coalesce(F.max("is_closed"), F.lit(True)).alias("is_closed"),
        )


def windowed_events(
    events: DataFrame,
    work: Output,
    length: timedelta = HOUR,
    lateness: timedelta = HOUR,
) -> StreamingJob:
    """Count events and sum ``value`` per ``event_type`` over tumbling windows of ``ts``.

    A window closes once an event ``lateness`` past its end has been seen. Events arriving for a
    closed window only increment its ``late_events``. Events with a null timestamp are quarantined.
    """
    if length <= timedelta(0) or lateness < timedelta(0):
        raise ValueError(
            "a window needs a positive length, and lateness cannot be negative"
        )
    valid_df = events.filter("ts IS NOT NULL")
    window = F.window("ts", _format_interval(length))
    windows_df = (
        valid_df.withWatermark("ts", _format_interval(lateness))
        .groupBy(window, "event_type")
        .agg(F.count("*").alias("count"), F.sum("value").alias("sum"))
    )

    def select_output_columns(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "window.start AS window_start",
            "event_type",
            "count AS events",
            "sum AS total_value",
        )

    arrivals = CountTable(
        valid_df.select(window["start"].alias("window_start"), "event_type"),
        work / "arrivals",
        ("window_start", "event_type"),
        counts=[F.count("*").alias("arrived")],
        derived={},
    )
    quarantine_df = events.filter("ts IS NULL").withColumn("reason", F.lit("null_time"))
    return StreamingJob(
        AuditedWindowTable(
            windows_df, work / "windows", select_output_columns, arrivals
        ),
        AppendTable(quarantine_df, work / "quarantine"),
        beside=[arrivals],
    )


def message_bursts(
    deliveries: DataFrame,
    classifier: Classifier,
    work: Output,
    gap: timedelta = HOUR,
    lateness: timedelta = HOUR,
    disorder: timedelta = timedelta(0),
) -> StreamingJob:
    """Sessionize identical messages into bursts and emit each closed burst with its prediction.

    Event time is the earlier of ``sent_at`` and ``received_at``, so sender clock skew cannot
    advance the watermark. Inactivity longer than ``gap`` ends a burst. A delivery received more
    than ``lateness`` after its event time is flagged ``is_late`` and forms its own burst. Duplicate
    deliveries are counted once, and deliveries with a null message are quarantined.

    The stream must be ordered by ``received_at``, to within ``disorder``. This ensures that no row
    falls behind the watermark and that results do not depend on micro-batch boundaries. Each task
    pre-aggregates identical messages before the shuffle, so a campaign does not cause skew.
    """
    if gap <= timedelta(0) or min(lateness, disorder) < timedelta(0):
        raise ValueError("a burst needs a positive gap, and delays cannot be negative")
    event_time = F.least("sent_at", "received_at")
    delay_micros = F.unix_micros("received_at") - F.unix_micros(event_time)
    is_late = delay_micros > lateness // timedelta(microseconds=1)
    # Late deliveries are windowed by arrival time, with a unique key so each gets its own session.
    timestamped_df = drop_null_messages(deliveries).select(
        "delivery_id",
        "message",
        F.when(is_late, F.col("received_at")).otherwise(event_time).alias("clock"),
        F.when(is_late, F.col("delivery_id")).alias("late_id"),
        F.when(is_late, F.unix_micros(event_time)).alias("late_time"),
    )
    sessions_df = (
        deduplicate_within_batches(timestamped_df, ["delivery_id"])
        .withWatermark(
            "clock", _format_interval(lateness + disorder + _WATERMARK_MARGIN)
        )
        .dropDuplicates(["delivery_id", "clock"])
        .groupBy(
            F.session_window("clock", _format_interval(gap)),
            "message",
            "late_id",
            "late_time",
        )
        .agg(F.min("delivery_id").alias("min"), F.count("*").alias("count"))
    )

    def classify_bursts(df: DataFrame) -> DataFrame:
        first_micros = F.unix_micros("session_window.start")
        last_micros = F.unix_micros("session_window.end") - gap // timedelta(
            microseconds=1
        )
        bursts_df = df.select(
            F.col("min").alias("first_delivery_id"),
            F.col("message").alias("text"),
            F.timestamp_micros(F.coalesce("late_time", first_micros)).alias("first_at"),
            F.timestamp_micros(F.coalesce("late_time", last_micros)).alias("last_at"),
            F.col("count").alias("deliveries"),
            F.isnotnull("late_id").alias("is_late"),
            "message",
        )
        scored_df = classifier.score(bursts_df).drop(classifier.score_name)
        return scored_df.withColumnRenamed("text", "message")

    return StreamingJob(
        WindowTable(sessions_df, work / "bursts", classify_bursts),
        AppendTable(select_null_messages(deliveries), work / "quarantine"),
    )
