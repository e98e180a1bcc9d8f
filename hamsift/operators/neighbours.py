"""A persisted inverted file (IVF) index for nearest-neighbour search by cosine similarity.

Each row is stored once with its cell id, so storage per row is independent of table size. The
number of cells to probe depends on how the embeddings cluster, so it is calibrated: a bounded
sample of the queries is searched by brute force, and the search probes enough cells to reach the
target recall on that sample. This can mean hundreds of cells, so they are searched in large
groups, and each query is shuffled once per group.
"""

from __future__ import annotations

import io
import logging
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hamsift.functions import vectors
from hamsift.operators.cells import (
    MAX_CELLS,
    MAX_PAIRS_PER_BATCH,
    Cells,
    ProbeFn,
    directions,
    join_by_cell,
)
from hamsift.operators.joins import row_count, salted_join
from hamsift.operators.ordering import top_n_per_group
from hamsift.operators.similarity import point_id
from hamsift.session import ship_package
from hamsift.settings import DEFAULTS
from hamsift.sizing import broadcast_model, collect_bounded
from hamsift.storage import Output, materialize

log = logging.getLogger(__name__)

SAMPLED_QUERIES = 512

_QUERY_BATCH_SIZE = 4096


def _make_knn_probe(size: int, neighbours: int, residents: pa.RecordBatch) -> ProbeFn:
    index_vectors = directions(residents["embedding"], size)
    k = min(neighbours, len(residents))
    # A matrix product may round identical rows differently, so break near-ties by lowest id.
    tie_breaker = residents["number"].to_numpy().argsort().argsort() / len(residents)

    def probe(queries: pa.RecordBatch) -> pa.RecordBatch:
        query_vectors = directions(queries["embedding"], size)
        dists = tie_breaker - np.rint(query_vectors @ index_vectors.T * 2.0**30)
        neighbour_idx = np.argpartition(dists, k - 1, axis=1)[:, :k].ravel()
        query_idx = np.arange(len(query_vectors)).repeat(k)
        columns = {
            name: residents[name].take(neighbour_idx)
            for name in ("cell", "number", "row")
        }
        similarity = np.vecdot(query_vectors[query_idx], index_vectors[neighbour_idx])
        return pa.record_batch(
            {
                **columns,
                "point": queries["point"].take(query_idx),
                "similarity": similarity,
            }
        )

    return probe


def _group_indices_by_cell(cells: np.ndarray) -> dict[int, np.ndarray]:
    order = cells.argsort(kind="stable")
    cell_ids, starts = np.unique(cells[order], return_index=True)
    return dict(zip(cell_ids.tolist(), np.split(order, starts[1:])))


def _make_multi_cell_knn_probe(
    size: int, neighbours: int, residents: pa.RecordBatch
) -> ProbeFn:
    """Like ``_make_knn_probe``, but search only rows whose ``home`` is in the query's ``cells``."""
    index_vectors = directions(residents["embedding"], size)
    tie_breaker = residents["number"].to_numpy().argsort().argsort() / len(residents)
    rows_by_cell = _group_indices_by_cell(residents["home"].to_numpy())

    def iter_candidate_blocks(
        probe_lists: pa.ListArray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        query_idx = np.arange(len(probe_lists)).repeat(
            probe_lists.value_lengths().to_numpy()
        )
        for cell, probe_idx in _group_indices_by_cell(
            probe_lists.flatten().to_numpy()
        ).items():
            if cell in rows_by_cell:
                block_size = max(MAX_PAIRS_PER_BATCH // len(rows_by_cell[cell]), 1)
                for start in range(0, len(probe_idx), block_size):
                    yield query_idx[
                        probe_idx[start : start + block_size]
                    ], rows_by_cell[cell]

    def probe(queries: pa.RecordBatch) -> pa.RecordBatch:
        query_vectors = directions(queries["embedding"], size)
        best_dists = np.full(
            (len(query_vectors), min(neighbours, len(index_vectors))), np.inf
        )
        best_idx = np.zeros(best_dists.shape, np.intp)
        for block, rows in iter_candidate_blocks(queries["cells"]):
            scores = query_vectors[block] @ index_vectors[rows].T
            can_improve = -np.rint(scores.max(1) * 2.0**30) < best_dists[block].max(1)
            block = block[can_improve]
            dists = tie_breaker[rows] - np.rint(scores[can_improve] * 2.0**30)
            candidate_idx = np.hstack(
                [best_idx[block], np.broadcast_to(rows, dists.shape)]
            )
            dists = np.hstack([best_dists[block], dists])
            top_k = np.argpartition(dists, best_dists.shape[1] - 1, axis=1)[
                :, : best_dists.shape[1]
            ]
            best_dists[block] = np.take_along_axis(dists, top_k, axis=1)
            best_idx[block] = np.take_along_axis(candidate_idx, top_k, axis=1)
        query_idx, slot_idx = np.isfinite(best_dists).nonzero()
        neighbour_idx = best_idx[query_idx, slot_idx]
        columns = {
            name: residents[name].take(neighbour_idx)
            for name in ("cell", "number", "row")
        }
        similarity = np.vecdot(query_vectors[query_idx], index_vectors[neighbour_idx])
        return pa.record_batch(
            {
                **columns,
                "point": queries["point"].take(query_idx),
                "similarity": similarity,
            }
        )

    return probe


def _build_probe_rows(query_cells: DataFrame, num_groups: int) -> DataFrame:
    """Return one row per query point and cell group (``cell``), with the ``cells`` to probe."""
    if num_groups == MAX_CELLS:
        groups_expr, cells_expr = "cells", "array(cell)"
    else:
        groups_expr = f"array_distinct(transform(cells, one -> one % {num_groups}))"
        cells_expr = f"filter(cells, one -> one % {num_groups} = cell)"
    return query_cells.selectExpr("*", f"explode({groups_expr}) AS cell").selectExpr(
        "cell",
        "xxhash64(point) AS number",
        "point",
        "embedding",
        f"{cells_expr} AS cells",
    )


def _select_top_neighbours(candidates: DataFrame, neighbours: int) -> DataFrame:
    return top_n_per_group(
        candidates, ["point"], [F.desc("similarity"), "number"], neighbours
    )


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index: non-empty ``cells``, ``rows`` with their ``cell``, and the row ``total``."""

    cells: Cells
    rows: DataFrame
    total: int

    @classmethod
    def build(
        cls, df: DataFrame, size: int, output: Output, seed: int = DEFAULTS.seed
    ) -> VectorIndex:
        """Index and save every row whose ``embedding`` has ``size`` finite values, not all zero.

        The first column must be a unique integer id. All columns except ``embedding`` are returned
        with each neighbour.
        """
        payload_cols = [name for name in df.columns if name != "embedding"]
        valid_df = df.filter(
            vectors.is_nonzero_vector(F.col("embedding"), size)
        ).select(
            F.col(payload_cols[0]).cast("bigint").alias("number"),
            F.struct(*payload_cols).alias("row"),
            "embedding",
        )
        total = valid_df.count()
        cells = Cells.fit(valid_df, total, size, seed)
        assigned = valid_df.withColumn(
            "cell", cells.closest_to(F.col("embedding"), 1)[0]
        )
        with output.new_version() as version:
            occupied = (
                (version / "rows")
                .write_table(assigned)
                .select("cell")
                .distinct()
                .toArrow()
            )
            buffer = io.BytesIO()
            np.savez(
                buffer, total=total, **asdict(cells.only(occupied["cell"].to_numpy()))
            )
            (version / "cells.npz").write_bytes(buffer.getvalue())
        return cls.load(output)

    @classmethod
    def load(cls, output: Output) -> VectorIndex:
        folder = output.current
        saved = np.load(
            io.BytesIO((folder / "cells.npz").read_bytes()), allow_pickle=False
        )
        cells = Cells(saved["centres"], saved["numbers"])
        return cls(cells, (folder / "rows").read_table(), saved["total"].item())

    @property
    def _candidate_schema(self) -> StructType:
        index_schema = self.rows.select("cell", "number", "row").schema
        return StructType(
            [*index_schema, *StructType.fromDDL("point string, similarity double")]
        )

    def _probes_for(self, points: DataFrame, neighbours: int, recall: float) -> int:
        """Return the fewest probes that reach ``recall`` plus two standard errors on a sample."""
        hash_ordered = points.select("point", "embedding").orderBy(F.xxhash64("point"))
        sample = (
            hash_ordered.limit(SAMPLED_QUERIES).toArrow().combine_chunks().to_batches()
        )
        if recall >= 1 or not (self.total and sample and len(sample[0])):
            return len(self.cells)
        (sample,), size = sample, self.cells.size
        ship_package(points.sparkSession)
        sample_bc = broadcast_model(points.sparkSession, sample)

        def search_brute_force(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            step = MAX_PAIRS_PER_BATCH // SAMPLED_QUERIES
            for batch in batches:
                for i in range(0, len(batch), step):
                    yield _make_knn_probe(size, neighbours, batch[i : i + step])(
                        sample_bc.value
                    )

        ground_truth = _select_top_neighbours(
            self.rows.mapInArrow(search_brute_force, self._candidate_schema), neighbours
        )
        neighbour_cells = ground_truth.groupBy("point").agg(F.collect_list("cell"))
        query_vectors = dict(
            zip(sample["point"].to_pylist(), directions(sample["embedding"], size))
        )
        cell_ranks = []
        for point, cells in collect_bounded(neighbour_cells, "sampled queries"):
            centroid_scores = self.cells.centres @ query_vectors[point].astype(
                np.float32
            )
            target_scores = centroid_scores[self.cells.numbers.searchsorted(cells)]
            cell_ranks += [
                np.count_nonzero(centroid_scores >= score) for score in target_scores
            ]
        adjusted_recall = min(
            recall + 2 * math.sqrt(recall * (1 - recall) / len(sample)), 1
        )
        probes = int(np.quantile(cell_ranks, adjusted_recall, method="higher"))
        sample_recall = np.mean(np.array(cell_ranks) <= probes)
        log.info(
            "%d of %d cells give a sample a recall of %.3f",
            probes,
            len(self.cells),
            sample_recall,
        )
        return probes

    def nearest(
        self,
        queries: DataFrame,
        neighbours: int = 5,
        recall: float = 0.95,
        probes: int | None = None,
    ) -> DataFrame:
        """Replace each query's ``embedding`` with an array of its nearest ``neighbours``.

        Each neighbour is an indexed row with its exact ``similarity``. They are sorted by
        descending similarity, with ties broken by lowest id. Each query gets the requested number,
        or all rows if the index has fewer. Queries with invalid embeddings are dropped, and
        identical embeddings are searched only once.

        ``recall`` is the target fraction of true neighbours to find; 1 makes the search exact. Set
        ``probes`` to skip calibration and probe a fixed number of cells.
        """
        if neighbours < 1 or not 0 < recall <= 1:
            raise ValueError("need at least 1 neighbour and a recall above 0, up to 1")
        size = self.cells.size
        valid_df = queries.filter(vectors.is_nonzero_vector(F.col("embedding"), size))
        payload = F.struct(*(name for name in queries.columns if name != "embedding"))
        keyed_queries = valid_df.filter(F.lit(self.total > 0)).select(
            payload.alias("query"), point_id().alias("point"), "embedding"
        )
        points = materialize(
            keyed_queries.groupBy("point", "embedding").agg(row_count())
        )
        # No cell is empty, so probing at least ``neighbours`` cells guarantees enough candidates.
        probes = max(probes or self._probes_for(points, neighbours, recall), neighbours)
        query_cells = points.withColumn(
            "cells", self.cells.closest_to(F.col("embedding"), probes)
        )
        cores = queries.sparkSession.sparkContext.defaultParallelism
        num_groups, tile_rows = self.cells.districts(
            self.total, points.count(), probes, cores
        )
        index_rows = self.rows.withColumn("home", F.col("cell"))
        candidates = join_by_cell(
            index_rows.withColumn("cell", F.col("cell") % num_groups),
            _build_probe_rows(materialize(query_cells), num_groups),
            tile_rows,
            partial(_make_multi_cell_knn_probe, size, neighbours),
            self._candidate_schema,
            max(min(_QUERY_BATCH_SIZE, MAX_PAIRS_PER_BATCH // (neighbours * size)), 1),
        )

        entry = F.struct("place", F.struct("row.*", "similarity").alias("neighbour"))
        neighbour_list = F.sort_array(F.collect_list(entry))["neighbour"].alias(
            "neighbours"
        )
        results = (
            _select_top_neighbours(candidates, neighbours)
            .groupBy("point")
            .agg(neighbour_list)
        )
        joined = salted_join(
            keyed_queries.drop("embedding"), results, ["point"], sizes=points
        )
        return joined.select("query.*", "neighbours")
