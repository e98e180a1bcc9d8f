"""Unsupervised clustering and label propagation over message embeddings."""

from __future__ import annotations

from functools import reduce
from itertools import count

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hamsift.functions import vectors
from hamsift.operators.joins import row_count, salted_join
from hamsift.operators.similarity import find_similar_points, point_id
from hamsift.settings import DEFAULTS
from hamsift.sizing import MAX_LOOKUP_ROWS
from hamsift.storage import materialize

_MAX_ITERATIONS = 300
# Measured in cosine distance; smaller centroid shifts reassign a negligible fraction of rows.
_CONVERGENCE_TOLERANCE = 1e-9
_TABLES_PER_UNION = 32


def cluster_two_means(df: DataFrame, dim: int, seed: int = DEFAULTS.seed) -> DataFrame:
    """Run spherical k-means with k=2, adding ``cluster_no`` and ``similarity`` to the centroid.

    Cluster 0 is the one containing the lowest ``vector_id``.
    """
    valid_df = df.filter(vectors.is_nonzero_vector(F.col("embedding"), dim))
    # Seeded initialization samples by position, so partition and sort by id for reproducibility.
    ordered = valid_df.repartition("vector_id").sortWithinPartitions("vector_id")
    normalized = Normalizer(inputCol="raw", outputCol="features").transform(
        ordered.withColumn("raw", array_to_vector("embedding"))
    )
    points = materialize(normalized.drop("raw"))
    if points.isEmpty():
        return df.limit(0).withColumns(
            {"cluster_no": F.lit(0), "similarity": F.lit(0.0)}
        )

    kmeans = KMeans(
        k=2,
        distanceMeasure="cosine",
        seed=seed,
        maxIter=_MAX_ITERATIONS,
        tol=_CONVERGENCE_TOLERANCE,
    )
    assigned = kmeans.fit(points).transform(points)
    clusters = sorted(
        assigned.groupBy("prediction")
        .agg(
            F.min("vector_id").alias("first"),
            Summarizer.mean(F.col("features")).alias("centre"),
        )
        .collect(),
        key=lambda cluster: cluster.first,
    )
    centroids = F.array(*(F.lit(np.array(cluster.centre)) for cluster in clusters))
    cluster_no = (F.col("prediction") != clusters[0].prediction).cast("int")
    return assigned.select(
        *df.columns,
        cluster_no.alias("cluster_no"),
        vectors.cosine(F.col("embedding"), centroids[cluster_no]).alias("similarity"),
    )


def propagate_labels(
    df: DataFrame,
    dim: int,
    threshold: float = 0.9,
    miss_rate: float = 0.001,
    seed: int = DEFAULTS.seed,
) -> DataFrame:
    """Propagate labels by majority vote of neighbours, adding ``spread_label`` and ``round_no``.

    Known labels are round 0, their neighbours round 1, and so on; unreachable rows get nulls.
    Identical embeddings are collapsed into one point whose vote is weighted by its row count.
    """
    valid_df = materialize(
        df.filter(vectors.is_nonzero_vector(F.col("embedding"), dim)).withColumns(
            {"id": point_id(), "known": F.expr("if(is_spam IN (0, 1), is_spam, NULL)")}
        )
    )
    points = materialize(
        valid_df.groupBy("id", "embedding")
        .agg(
            F.expr("count_if(known = 0) AS ham"),
            F.expr("count_if(known = 1) AS spam"),
            F.expr("count_if(known IS NULL) AS waiting"),
            row_count(),
        )
        .withColumn("point", F.struct("id", "waiting"))
    )
    edges = (
        find_similar_points(points, dim, threshold, miss_rate, seed)
        .selectExpr("stack(2, a.id, b, b.id, a) AS (source, point)")
        .unionByName(
            points.filter("ham + spam > 0").selectExpr("id AS source", "point")
        )
        .filter("point.waiting > 0")
    )
    seeds = points.filter("ham + spam > 0").selectExpr(
        "id AS source", "spam - ham AS lead"
    )
    propagated = _propagate_breadth_first(materialize(edges), seeds)
    joined = salted_join(valid_df, propagated, ["id"], "left", sizes=points)
    return joined.selectExpr(
        *df.columns,
        "coalesce(known, label) AS spread_label",
        "if(known IS NULL, round_no, 0) AS round_no",
    )


def _propagate_breadth_first(edges: DataFrame, frontier: DataFrame) -> DataFrame:
    """Label points level by level; only the frontier votes, with ``lead`` (spam minus ham)."""
    empty_df = edges.limit(0).selectExpr("point", "0 AS label", "0 AS round_no")
    levels = [empty_df]
    recent_levels = []
    frontier_size = frontier.count()
    for round_no in count(1):
        frontier = (
            F.broadcast(frontier) if frontier_size <= MAX_LOOKUP_ROWS else frontier
        )
        votes = edges.join(frontier, "source").selectExpr(
            "point", "lead", "false AS settled"
        )
        # Edges are undirected, so the frontier can only revisit its own level and the previous one.
        for level in recent_levels:
            votes = votes.union(level.selectExpr("point", "0L", "true"))
        level = materialize(
            votes.groupBy("point")
            .agg(
                F.expr("int(sum(lead) > 0) AS label"), F.max("settled").alias("settled")
            )
            .filter("NOT settled")
            .selectExpr("point", "label", f"{round_no} AS round_no")
        )
        frontier_size = level.count()
        if not frontier_size:
            return reduce(DataFrame.union, levels).select(
                "point.id", "label", "round_no"
            )
        frontier = level.selectExpr(
            "point.id AS source", "(2 * label - 1) * point.waiting AS lead"
        )
        recent_levels = [*recent_levels[-1:], level]
        levels.append(level)
        if len(levels) == _TABLES_PER_UNION:
            levels = [materialize(reduce(DataFrame.union, levels))]
