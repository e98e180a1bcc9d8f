"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from collections.abc import Callable
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hamsift.llm.batches import map_chunks
from hamsift.operators.joins import row_count, salted_join
from hamsift.storage import spark_settings, stage, temporary_tables

LINKS_PER_TASK = 100_000


def find_component_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node reachable via the given edges from each node 0 to ``size - 1``."""
    roots = np.arange(size)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots


def _local_star_edges(piece: pa.RecordBatch) -> list:
    nodes, endpoints = np.unique(
        [column.to_numpy() for column in piece.columns], return_inverse=True
    )
    roots = nodes[find_component_roots(len(nodes), *endpoints.reshape(2, -1))]
    return [nodes[nodes != roots], roots[nodes != roots]]


def _contract_edges(
    edges: DataFrame, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Deduplicate the edges and reduce each batch's connected components to stars."""
    distinct_edges = materialize(edges.distinct())
    coalesced_edges = distinct_edges.coalesce(
        distinct_edges.count() // LINKS_PER_TASK + 1
    )
    return materialize(
        map_chunks(coalesced_edges, _local_star_edges, "node long, other long")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of a two-column edge list and its ``component`` (min reachable node).

    Each step connects either the larger or the smaller neighbours of every node to the minimum node
    in its neighbourhood, until only stars remain. Even a chain converges in a polylogarithmic
    number of steps, and no neighbourhood is collected into a single task. Nodes with only
    self-loops are excluded.
    """
    spark, (node, neighbour, min_node) = edges.sparkSession, map(
        F.col, ("node", "other", "least")
    )
    batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": str(LINKS_PER_TASK)}
    with spark_settings(spark, batch_conf), temporary_tables(spark) as materialize:
        edges = _contract_edges(
            edges.toDF("node", "other").filter(node != neighbour), materialize
        )
        for step_filter in cycle((neighbour > node, neighbour < node)):
            symmetric_edges = edges.union(edges.select(neighbour, node))
            nodes = materialize(
                symmetric_edges.groupBy(node).agg(
                    F.least(node, F.min(neighbour)).alias("least"), row_count()
                )
            )
            if nodes.filter((min_node < node) & (F.col("n_rows") > 1)).isEmpty():
                return stage(nodes.select(node, min_node.alias("component")))
            step_edges = salted_join(
                symmetric_edges.filter(step_filter), nodes, ["node"], spread_by="other"
            )
            source_node = F.when(neighbour == min_node, node).otherwise(neighbour)
            edges = _contract_edges(
                step_edges.select(source_node.alias("node"), min_node), materialize
            )
