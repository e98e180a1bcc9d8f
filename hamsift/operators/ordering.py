"""Ranks and running totals over tables that are too large to sort in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hamsift.sizing import broadcast_if_small, collect_bounded
from hamsift.storage import materialize

_BUCKET_BITS = 16
# monotonically_increasing_id() stores the row's position within its partition in the low bits.
_POSITION_BITS = 33


class KeyRange(NamedTuple):
    """A range of ``rows`` keys in ``[low, high]``, preceded by ``before`` keys in its group."""

    rows: int
    low: int
    high: int
    before: int = 0


def key_ranges(keyed_df: DataFrame) -> dict[int, KeyRange]:
    """Collect the count, min and max of the integer ``key`` per low-cardinality ``group``."""
    stats_df = keyed_df.groupBy("group").agg(F.count("*"), F.min("key"), F.max("key"))
    return {
        group: KeyRange(*stats) for group, *stats in collect_bounded(stats_df, "groups")
    }


def find_kth_keys(
    keyed_df: DataFrame,
    ranges: Mapping[int, KeyRange],
    ranks: Mapping[int, Sequence[int]],
) -> dict[tuple[int, int], int]:
    """Find the k-th smallest ``key`` per ``group`` for each 1-based rank k, without sorting.

    Each pass counts the keys in 65,536 buckets and narrows to the bucket containing the rank, so
    four passes resolve any 64-bit key and only counts are shuffled. Once the remaining keys no
    longer outnumber the buckets, they are collected directly.
    """
    pending = {
        (group, rank): ranges[group] for group in ranks for rank in ranks[group] if rank
    }
    kth_keys = {}
    while True:
        for (group, rank), span in pending.items():
            if rank == span.before + span.rows or span.low == span.high:
                kth_keys[group, rank] = span.high
            elif rank == span.before + 1:
                kth_keys[group, rank] = span.low
        pending = {
            target: span for target, span in pending.items() if target not in kth_keys
        }
        if not pending:
            return kth_keys
        pending = _narrow_key_ranges(keyed_df, pending)


def _narrow_key_ranges(
    keyed_df: DataFrame, pending: Mapping[tuple[int, int], KeyRange]
) -> dict[tuple[int, int], KeyRange]:
    spans = sorted({(group, span) for (group, _), span in pending.items()})
    cases = [
        f"WHEN `group` = {group} AND key BETWEEN {span.low} AND {span.high} THEN {index}"
        for index, (group, span) in enumerate(spans)
    ]
    shifts = [
        max((span.high - span.low).bit_length() - _BUCKET_BITS, 0) for _, span in spans
    ]
    remaining_df = keyed_df.selectExpr(
        "key", f"CASE {' '.join(cases)} END AS span"
    ).filter("span IS NOT NULL")
    if sum(span.rows for _, span in spans) <= len(spans) << _BUCKET_BITS:
        buckets_df = remaining_df.selectExpr(
            "span", "1 AS rows", "key AS low", "key AS high"
        )
    else:
        bucket = F.expr(f"shiftright(key, array({', '.join(map(str, shifts))})[span])")
        aggs = (
            F.count("*").alias("rows"),
            F.min("key").alias("low"),
            F.max("key").alias("high"),
        )
        buckets_df = remaining_df.groupBy("span", bucket).agg(*aggs)
    buckets = buckets_df.toArrow().sort_by("low")
    narrowed = {}
    for (group, rank), span in pending.items():
        span_buckets = buckets.filter(
            buckets["span"].to_numpy() == spans.index((group, span))
        )
        end_ranks = span.before + span_buckets["rows"].to_numpy().cumsum()
        index = int(end_ranks.searchsorted(rank))
        count, low, high = (
            span_buckets[name][index].as_py() for name in ("rows", "low", "high")
        )
        narrowed[group, rank] = KeyRange(
            count, low, high, int(end_ranks[index]) - count
        )
    return narrowed


def with_row_number(rows: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add a global 0-based row number, ordered by a unique key.

    Rows are range-partitioned and sorted, and each partition is offset by the preceding row count.
    Sampling the range boundaries scans the input again, so materialize an expensive input first.
    """
    sorted_df = materialize(
        rows.orderBy(*order).withColumn(name, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(name, _POSITION_BITS).cast("int")
    sizes = dict(
        collect_bounded(sorted_df.groupBy(partition_id).count(), "sorted ranges")
    )
    offsets = [0]
    for index in range(max(sizes, default=0)):
        offsets.append(offsets[-1] + sizes.get(index, 0))
    offset = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    return sorted_df.withColumn(
        name, offset + F.col(name).bitwiseAND((1 << _POSITION_BITS) - 1)
    )


def running_totals(
    rows: DataFrame, group_col: str, order_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Replace each value column with its running total per group, and add ``<column>_total``.

    Groups are range-partitioned by descending ``order_col``, which must be unique within a group.
    Windows run within each range and are offset by the sums of the preceding ranges, so no task
    has to process a whole group.
    """
    partitioned_df = materialize(
        rows.repartitionByRange(F.col(group_col), F.desc(order_col)).withColumn(
            "range_no", F.spark_partition_id()
        )
    )
    group_window = Window.partitionBy(group_col)
    preceding_window = group_window.orderBy("range_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        partitioned_df.groupBy(group_col, "range_no")
        .agg(*(F.sum(name).alias(name) for name in value_cols))
        .select(
            group_col,
            "range_no",
            *(
                F.zeroifnull(F.sum(name).over(preceding_window)).alias(f"{name}_start")
                for name in value_cols
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in value_cols
            ),
        )
    )
    num_ranges = 1 + (partitioned_df.agg(F.max("range_no")).first()[0] or 0)
    running_window = (
        Window.partitionBy(group_col, "range_no")
        .orderBy(F.desc(order_col))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned_df.join(broadcast_if_small(offsets_df), [group_col, "range_no"])
        # Assign one range per task; hash partitioning on the range number would cause skew.
        .repartitionById(num_ranges, "range_no")
        .withColumns(
            {
                name: F.sum(name).over(running_window) + F.col(f"{name}_start")
                for name in value_cols
            }
        )
        .drop("range_no", *(f"{name}_start" for name in value_cols))
    )


def top_n_per_group(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence, n: int
) -> DataFrame:
    """Return each group's top ``n`` rows with a 1-based ``place``, pruning before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return rows.withColumn("place", rank).filter(F.col("place") <= n)
