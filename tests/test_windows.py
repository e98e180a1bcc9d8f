"""Tests for event-time windows: each window is emitted once, then evicted from state."""

from __future__ import annotations

import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from hamsift.models.weight_tables import to_classifier
from hamsift.plans import streams
from hamsift.sources.tables import read_table
from hamsift.streaming import windows
from hamsift.streaming.sources import replay_table, watch_folder
from tests.helpers import (
    arrow_table,
    assert_same_rows,
    at_hour,
    run_duckdb_query,
    to_sorted_tuples,
    write_tables,
)
from tests.odd_rows import SAVED_FEATURES, WORD_LISTS

TICK = timedelta(microseconds=1)


@pytest.fixture(scope="module")
def classifier(spark, odd_dir, tokenizer):
    weights = read_table(spark, odd_dir, "saved_features")
    return to_classifier(weights, "logistic_regression", tokenizer)


def make_input_stream(spark, input_dir, table: str, rows: list[tuple]):
    input_dir.mkdir(exist_ok=True)
    pq.write_table(
        arrow_table(table, rows),
        input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
    )
    return watch_folder(spark, input_dir, table)


def state_sizes(job) -> list[int]:
    """Process all available input and return the state row count after each micro-batch.

    The watermark advances between batches, so a batch's rows are not evicted until the next
    batch runs, even if that batch is empty.
    """
    queries = job.start(2)
    for query in queries:
        query.processAllAvailable()
        query.stop()
    batches = queries[0].recentProgress
    assert not any(
        op.numRowsDroppedByWatermark for batch in batches for op in batch.stateOperators
    )
    return [sum(op.numRowsTotal for op in batch.stateOperators) for batch in batches]


def test_bursts_match_expected_values_across_restarts(
    spark, classifier, tmp_path, work
):
    def process_messages(*rows):
        rows = [
            (delivery_id, text, None, sent, received)
            for delivery_id, text, sent, received in rows
        ]
        stream = make_input_stream(spark, tmp_path / "inbox", "incoming_messages", rows)
        bursts = (
            windows.message_bursts(stream, classifier, work)
            .catch_up(2)
            .toArrow()
            .to_pylist()
        )
        columns = "first_at", "last_at", "deliveries", "is_late", "is_closed"
        assert len({row["first_delivery_id"] for row in bursts}) == len(bursts)
        return {
            row["first_delivery_id"]: tuple(map(row.get, columns)) for row in bursts
        }

    h = at_hour
    redelivered_row = (4, "win", h(9), h(3.5))
    first_run = process_messages(
        (1, "win", h(0), h(0)),
        (2, "win", None, h(1)),
        (3, "lunch", h(0) - TICK, h(1)),
        redelivered_row,
        (5, None, None, h(3.5)),
    )
    closed_bursts = {
        1: (h(0), h(1), 2, False, True),
        3: (h(0) - TICK, h(0) - TICK, 1, True, True),
    }
    assert first_run == closed_bursts | {4: (h(3.5), h(3.5), 1, False, False)}
    second_run = process_messages(
        redelivered_row,
        (6, "win", h(2.5), h(3.5)),
        (7, "win", h(4.5) + TICK, h(5)),
        (8, "win", h(4), h(5.75)),
    )
    assert second_run == closed_bursts | {
        4: (h(2.5), h(3.5), 2, False, True),
        7: (h(4.5) + TICK, h(4.5) + TICK, 1, False, False),
        8: (h(4), h(4), 1, True, False),
    }


def test_burst_state_stays_bounded_for_shuffled_input(
    spark, classifier, tmp_path, work
):
    rng = random.Random(1)
    rows = [
        (i, "win" if i % 3 == 0 else f"text {rng.randrange(30)}", None)
        + (at_hour(i / 20 - rng.choice([0, 0, 0.5, 1, 30])), at_hour(i / 20))
        for i in range(3000)
    ]
    shuffled = rng.sample(rows + rows[::50], 3060)
    tables = {"saved_features": SAVED_FEATURES, "word_lists": WORD_LISTS}
    tables_dir = write_tables(tmp_path / "tables", incoming_messages=shuffled, **tables)
    stream = replay_table(
        spark, tables_dir, "incoming_messages", work / "in", 6, ["received_at"]
    )
    job = windows.message_bursts(stream, classifier, work)
    sizes = state_sizes(job)
    assert len(sizes) >= 5 and max(sizes) < 1.15 * sizes[0] and sizes[-1] < 70
    assert_same_rows(
        job.result.read().drop("is_closed"),
        run_duckdb_query(tables_dir, "stream_message_bursts"),
    )


def test_gap_and_lateness_are_configurable_and_late_deliveries_are_reported(
    spark, odd_dir, work
):
    default_bursts = (
        streams.stream_message_bursts(spark, odd_dir, work.folder.path)
        .toArrow()
        .to_pandas()
    )
    assert (
        (work / "burst_report").read_json()["late_deliveries"]
        == default_bursts.is_late.sum()
        > 0
    )
    lenient_bursts = (
        streams.stream_message_bursts(spark, odd_dir, None, 6000, 1800)
        .toArrow()
        .to_pandas()
    )
    assert not lenient_bursts.is_late.any() and lenient_bursts.message.is_unique
    assert lenient_bursts.deliveries.sum() == default_bursts.deliveries.sum()


def test_event_windows_match_batch_aggregation_with_bounded_state(
    spark, data_dir, work
):
    stream = replay_table(spark, data_dir, "events", work / "in", 5, ["event_id"])
    job = windows.windowed_events(stream, work)
    sizes = state_sizes(job)
    expected = run_duckdb_query(data_dir, "stream_event_windows")
    assert len(sizes) >= 5 and max(sizes) < 1.15 * sizes[0]
    assert sizes[-1] <= 2 * len(set(expected["event_type"].to_pylist()))
    assert_same_rows(job.result.read(), expected)
    assert job.result.closed().count() == sum(expected["is_closed"].to_pylist())


def test_late_events_are_counted_without_updating_closed_windows(spark, tmp_path, work):
    def process_events(*hours):
        rows = [(1, hour and at_hour(hour), "open", 2.0) for hour in hours]
        job = windows.windowed_events(
            make_input_stream(spark, tmp_path / "inbox", "events", rows), work
        )
        return [
            (start.hour, *rest) for start, _, *rest in to_sorted_tuples(job.catch_up(2))
        ], job

    assert process_events()[0] == []
    assert process_events(1.5, 1.75, 3.5, None)[0] == [
        (1, 2, 4.0, 0, True),
        (3, 1, 2.0, 0, False),
    ]
    actual, job = process_events(0.5, 1.25, 1.25, 2.25)
    assert actual == [
        (0, 0, None, 1, True),
        (1, 2, 4.0, 2, True),
        (2, 1, 2.0, 0, False),
        (3, 1, 2.0, 0, False),
    ]
    assert to_sorted_tuples(job.quarantine.read().select("reason")) == [("null_time",)]
