"""Streams resume after a stop without losing or doubling rows."""

from __future__ import annotations

import os
import time
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hamsift.models.weight_tables import score_all, to_classifier
from hamsift.operators.evaluation import true_labels
from hamsift.plans import streams
from hamsift.sources.tables import read_table
from hamsift.storage import Output
from hamsift.streaming import jobs
from hamsift.streaming.sinks import UpsertTable, last_committed_batch
from hamsift.streaming.sources import deduplicate_within_batches, watch_folder
from tests.helpers import (
    arrow_table,
    assert_same_rows,
    run_duckdb_query,
    to_sorted_tuples,
)
from tests.odd_rows import INCOMING, SMS_LINES, TABLES


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def write_input_file(inbox, table: str, rows: list[tuple]) -> None:
    pq.write_table(
        arrow_table(table, rows), inbox / f"{len(list(inbox.iterdir()))}.parquet"
    )


def test_a_delivery_that_comes_again_after_a_restart_counts_once(
    spark, odd_dir, tokenizer, inbox, work
):
    weights = read_table(spark, odd_dir, "saved_features")
    classifier = to_classifier(weights, "logistic_regression", tokenizer)
    for rows in (INCOMING[:9], INCOMING[9:]):
        write_input_file(inbox, "incoming_messages", rows)
        deliveries = watch_folder(spark, inbox, "incoming_messages")
        job = jobs.score_deliveries(deliveries, classifier, work)
        scored = job.catch_up()
    assert_same_rows(scored, run_duckdb_query(odd_dir, "stream_score_messages"))
    quarantined = job.quarantine.read().select("delivery_id", "reason")
    assert to_sorted_tuples(quarantined) == [(4, "null_message")] * 2


def test_a_file_with_an_old_date_counts_once_after_a_restart(
    spark, odd_dir, inbox, work
):
    def caught_up():
        return jobs.collect_sms(watch_folder(spark, inbox, "sms_lines"), work).catch_up(
            2
        )

    write_input_file(inbox, "sms_lines", SMS_LINES[:4])
    caught_up()
    write_input_file(inbox, "sms_lines", SMS_LINES[4:])
    os.utime(inbox / "1.parquet", (time.time() - 30 * 86_400,) * 2)
    for _ in range(2):
        assert_same_rows(caught_up(), run_duckdb_query(odd_dir, "stream_sms_ingest"))


def test_the_labels_are_read_once_however_many_batches_come(
    spark, odd_dir, inbox, work
):
    labels = true_labels(read_table(spark, odd_dir, "holdout_messages"))
    outputs = []
    for part in range(3):
        write_input_file(inbox, "model_outputs", TABLES["model_outputs"][part::3])
        job = jobs.daily_model_metrics(
            watch_folder(spark, inbox, "model_outputs"), labels, work
        )
        (query,) = job.start(2)
        query.processAllAvailable()
        query.stop()
        outputs += [progress.numInputRows for progress in query.recentProgress]
    assert sum(outputs) <= len(TABLES["model_outputs"]) + labels.count()
    assert_same_rows(
        job.result.read(), run_duckdb_query(odd_dir, "stream_model_metrics")
    )


def test_small_changes_do_not_rewrite_a_large_table(spark, work):
    rows = spark.range(20_000).selectExpr("id", "xxhash64(id) AS value")
    table = UpsertTable(rows, work, ["id"], batches_per_snapshot=1)
    nearly_all = rows.filter("id > 0").selectExpr("id", "~value AS value")
    batches = (rows, rows.limit(1), rows.limit(2), nearly_all)
    snapshots = []
    for number, changed in enumerate(batches):
        table.upsert(changed, number)
        snapshots.append(last_committed_batch(work / "snapshots"))
    assert snapshots == [None, 1, 1, 3]
    assert table.read().count() == 20_000 and table.read().intersect(rows).count() == 1


def test_upserts_survive_restarts_and_snapshots(spark, odd_dir, inbox, work):
    for batches in ([SMS_LINES[1:3], SMS_LINES[3:6], SMS_LINES[6:]], [SMS_LINES[:1]]):
        for rows in batches:
            write_input_file(inbox, "sms_lines", rows)
        job = jobs.collect_sms(
            watch_folder(spark, inbox, "sms_lines", files_per_batch=1), work
        )
        messages = replace(
            job, result=replace(job.result, batches_per_snapshot=2)
        ).catch_up()
    assert last_committed_batch(job.result.output) == 3
    assert_same_rows(messages, run_duckdb_query(odd_dir, "stream_sms_ingest"))
    assert job.quarantine.read().count() == 4


@pytest.mark.parametrize(
    "job", [streams.stream_naive_bayes_update, streams.stream_spam_rate]
)
def test_a_batch_that_was_written_but_not_committed_counts_once(
    spark, odd_dir, work, monkeypatch, job
):
    write = Output.write

    def stop_after_the_second_batch(self, *arguments):
        written = write(self, *arguments)
        if self.folder.path.endswith("batches/000000000001"):
            raise OSError("stopped")
        return written

    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(Output, "write", stop_after_the_second_batch)
        job(spark, odd_dir, work.folder.path)
    assert_same_rows(
        job(spark, odd_dir, work.folder.path), run_duckdb_query(odd_dir, job.__name__)
    )


def test_a_table_of_many_files_is_streamed_in_place(spark, odd_dir, tmp_path, work):
    lines = read_table(spark, odd_dir, "sms_lines").repartition(8)
    lines.write.parquet(str(tmp_path / "sms_lines.parquet"))
    messages = streams.stream_sms_ingest(spark, str(tmp_path), work.folder.path)
    assert_same_rows(messages, run_duckdb_query(odd_dir, "stream_sms_ingest"))
    assert not (work / "streams/collect_sms/landing").finished
    assert last_committed_batch(work / "streams/collect_sms/messages") == 2


def test_a_flood_of_one_key_is_thinned_before_the_shuffle(spark):
    rows = spark.range(1000, numPartitions=2).selectExpr("id = 7 AS key", "-id AS time")
    assert to_sorted_tuples(deduplicate_within_batches(rows, ["key"], ["time"])) == [
        (False, -500),
        (False, 0),
        (True, -7),
    ]
