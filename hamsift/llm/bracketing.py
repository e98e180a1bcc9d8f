"""Find the row at a given rank in a large table without a global sort.

A quantile sketch estimates score bounds around the rank. Exact counts of the rows above and below
the bounds either confirm that they contain the rank or show that they must be widened, so sketch
accuracy affects only cost, not correctness. Only the rows within the bounds are then sorted, using
range partitioning so that even heavily tied scores are distributed across the cluster.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hamsift.operators.ordering import with_row_number

# The quantile sketch has a relative rank error of 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


class ScoreBounds(NamedTuple):
    """An inclusive score range from ``low`` to ``high``, with row counts above and below it."""

    low: int
    high: int
    above: int
    below: int


def standing() -> Column:
    """Return the sort key: ``score`` descending, then ``doc_id`` ascending, nulls first."""
    return F.struct(F.bitwise_not("score").alias("shortfall"), "doc_id")


def _proposal(scored: DataFrame, shares: list[float], accuracy: int) -> list[int]:
    """Return approximate scores at the given quantiles; 0 and 1 give the exact min and max."""
    return scored.agg(F.percentile_approx("score", shares, accuracy)).first()[0]


def find_rank_bounds(
    scored: DataFrame, size: int, rank: int, accuracy: int
) -> ScoreBounds:
    """Return bounds guaranteed to contain the ``rank``-th highest of ``size`` scores."""
    if not 1 <= rank <= size:
        raise ValueError(f"there is no rank {rank} among {size} rows")
    quantile = 1 - (rank - 0.5) / size
    margin = 1 / accuracy
    while True:
        quantile_range = [max(quantile - margin, 0.0), min(quantile + margin, 1.0)]
        low, high = _proposal(scored, quantile_range, accuracy)
        outside_counts = F.count_if(F.col("score") > high), F.count_if(
            F.col("score") < low
        )
        bounds = ScoreBounds(low, high, *scored.agg(*outside_counts).first())
        if bounds.above < rank <= size - bounds.below:
            return bounds
        margin *= 4


def is_in_top_k(
    scored: DataFrame, size: int, k: int, accuracy: int = SKETCH_ACCURACY
) -> Column:
    """Return a predicate for rows ranked at or above the ``k``-th of the ``size`` scored rows."""
    if not k:
        return F.lit(False)
    bounds = find_rank_bounds(scored, size, k, accuracy)
    candidates_df = scored.filter(F.col("score").between(bounds.low, bounds.high))
    ranked_df = with_row_number(
        candidates_df.select(standing().alias("standing")), ["standing"], "place"
    )
    inverted_score, doc_id = (
        ranked_df.filter(F.col("place") == k - bounds.above - 1).first().standing
    )
    cutoff = F.struct(F.lit(inverted_score), F.lit(doc_id)).cast(
        ranked_df.schema["standing"].dataType
    )
    return standing() <= cutoff
