"""The threshold that best separates ham from spam, for every feature, without sorting its values.

Each feature is summarised by a mergeable quantile sketch with buckets of equal relative width
(Masson, Rim and Lee 2019) that count both classes exactly. So the gain at every bucket's edge is
exact. Gini gain is convex in the two counts, so no threshold inside a bucket can beat sending all
its ham one way and all its spam the other (Alsabti, Ranka and Singh 1998). Only buckets where that
bound still beats the best edge are cut finer, until there are none. All of it is plain SQL whose
shuffles hold buckets, not rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hamsift.functions.measures import is_finite, safe_divide
from hamsift.sizing import broadcast_if_small
from hamsift.storage import materialize, temporary_tables

_BUCKETS_PER_DOUBLING, _FINER_BUCKETS = 32, 64


def _build_histograms(values: DataFrame, *finer: Column | str) -> DataFrame:
    totals = (
        F.count_if(F.col("is_spam") == 0).alias("ham"),
        F.count_if(F.col("is_spam") == 1).alias("spam"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    counted = values.groupBy("feature_name", "bucket", *finer).agg(*totals)
    return counted.select("feature_name", "bucket", "ham", "spam", "low", "high")


def _add_zero_buckets(buckets: DataFrame, ham: int, spam: int) -> DataFrame:
    absent = buckets.groupBy("feature_name").agg(
        (ham - F.sum("ham")).alias("ham"), (spam - F.sum("spam")).alias("spam")
    )
    zeros = absent.filter("ham + spam > 0").selectExpr(
        "*", "0L AS bucket", "0D low", "0D high"
    )
    return buckets.unionByName(zeros)


def _evaluate_bucket_splits(
    buckets: DataFrame, ham: int, spam: int, tolerance: float
) -> DataFrame:
    """Add the split at each bucket's upper edge, and whether a better one may hide inside it."""

    def gain(left_ham: str, left_spam: str) -> Column:
        of_ham = F.expr(left_ham) / ham
        of_spam = F.expr(left_spam) / spam
        return safe_divide(
            (of_ham - of_spam) ** 2,
            2 * (of_ham + of_spam) * (2 - of_ham - of_spam),
            0.0,
        )

    feature = Window.partitionBy("feature_name")
    ascending = feature.orderBy("low")
    following = F.lead("low").over(ascending)
    middle = F.col("high") / 2 + following / 2
    bound = F.greatest(
        gain("left_ham - ham", "left_spam"), gain("left_ham", "left_spam - spam")
    )
    edges = {
        "left_ham": F.sum("ham").over(ascending),
        "left_spam": F.sum("spam").over(ascending),
        "threshold": F.when(middle < following, middle).otherwise(F.col("high")),
    }
    is_open = F.expr("low < high") & (
        (1 - tolerance) * bound > F.max("gain").over(feature)
    )
    with_gains = buckets.withColumns(edges).withColumn(
        "gain", gain("left_ham", "left_spam")
    )
    return with_gains.withColumn("is_open", is_open)


def find_best_splits(
    values: DataFrame, class_rows: tuple[int, int], tolerance: float = 0.005
) -> DataFrame:
    """For each feature: the ``threshold``, the rows of each class on each side, and the ``gain``.

    ``values`` has ``feature_name``, ``value`` and ``is_spam``, with at most one row per message and
    feature; ``class_rows`` counts all ham and spam. A value that is absent, null or not finite
    counts as 0, and a feature without any other has no row. Rows up to the threshold go left. Both
    classes weigh the same. The gain is proven to be within the share ``tolerance`` of the best, and
    of equal gains the lowest threshold wins. There are no rows if a class has none.
    """
    ham, spam = class_rows
    value = F.col("value")
    # Doubles span 2,098 doublings, so this keeps the two signs apart.
    step = F.floor((F.log2(F.abs(value)) + 1100) * _BUCKETS_PER_DOUBLING)
    present = values.filter(
        is_finite(value) & (value != 0) & F.lit(ham > 0 and spam > 0)
    )
    with temporary_tables(values.sparkSession) as keep:
        bucket = F.when(value < 0, -step).otherwise(step).alias("bucket")
        present = keep(present.select("feature_name", "value", "is_spam", bucket))
        buckets = _add_zero_buckets(_build_histograms(present), ham, spam)
        while True:
            judged = materialize(_evaluate_bucket_splits(buckets, ham, spam, tolerance))
            unsettled = judged.filter("is_open").selectExpr(
                "feature_name", "bucket", "low AS first", "high AS last"
            )
            if unsettled.isEmpty():
                break
            inside = present.join(
                broadcast_if_small(unsettled), ["feature_name", "bucket"]
            )
            part = F.floor(F.expr("(value - first) / (last - first)") * _FINER_BUCKETS)
            finer = _build_histograms(
                inside.filter("value BETWEEN first AND last"), "first", part
            )
            buckets = judged.filter("NOT is_open").select(*finer.columns).union(finer)

    standing = F.struct(-F.col("gain"), "threshold", "left_ham", "left_spam", "gain")
    best = judged.groupBy("feature_name").agg(F.min(standing).alias("best"))
    return best.select(
        *("feature_name", "best.threshold", "best.left_ham", "best.left_spam"),
        (ham - F.col("best.left_ham")).alias("right_ham"),
        (spam - F.col("best.left_spam")).alias("right_spam"),
        "best.gain",
    )
