"""Partition embeddings into cells by cosine similarity, so a search only probes a few cells.

Each point is assigned to the cell with the nearest centroid, and a query probes its nearest few
cells (Sivic and Zisserman 2003). Using sqrt(n) cells for n points balances the cost of selecting
cells against the cost of scanning them. Centroids are fitted with spherical k-means on a sample.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hamsift.functions import vectors
from hamsift.models.passes import Sums, add_up, repartition_for_training
from hamsift.session import settle_worker, ship_package
from hamsift.sizing import broadcast_model

ProbeFn = Callable[[pa.RecordBatch], pa.RecordBatch]

# Enough for four billion points. At 64 dimensions, the centroids take 16 MB.
MAX_CELLS = 1 << 16
SAMPLE_PER_CELL = 64
LEAST_TILE_ROWS, MOST_TILE_ROWS = 1 << 10, 1 << 18
MAX_PAIRS_PER_BATCH = 1 << 22
SMALL_PROBE_COUNT = 1 << 17

_LLOYD_ITERATIONS = 3


def directions(embeddings: pa.ListArray, size: int) -> np.ndarray:
    return vectors.normalize_rows(vectors.to_matrix(embeddings, size))


@dataclass(frozen=True, eq=False)
class Cells:
    """Unit-length cell centroids (``centres``) and their cell ids (``numbers``)."""

    centres: np.ndarray
    numbers: np.ndarray

    @classmethod
    def around(cls, centroids: np.ndarray) -> Cells:
        unit_vectors = vectors.normalize_rows(centroids).astype(np.float32)
        return cls(unit_vectors, np.arange(len(unit_vectors), dtype=np.int32))

    @classmethod
    def fit(cls, points: DataFrame, total: int, size: int, seed: int) -> Cells:
        """Fit cells to ``total`` rows with an ``embedding``; the first column must be a unique id.

        The sample has ``SAMPLE_PER_CELL`` rows per cell and stays on the executors. Its embeddings
        are deduplicated so that repeated messages from a spam campaign do not skew the centroids.
        """
        if not total:
            return cls.around(np.zeros((0, size)))
        k = min(math.ceil(math.sqrt(total)), MAX_CELLS)
        hash_bucket = F.pmod(F.xxhash64(points.columns[0], F.lit(seed)), F.lit(total))
        distinct_df = (
            points.filter(hash_bucket < SAMPLE_PER_CELL * k)
            .select("embedding")
            .distinct()
        )
        hashed_df = distinct_df.withColumn("draw", F.xxhash64("embedding", F.lit(seed)))
        sample, partitions = repartition_for_training(
            hashed_df, min(SAMPLE_PER_CELL * k, total)
        )
        initial_centroids = (
            sample.orderBy("draw").limit(k).toArrow()["embedding"].combine_chunks()
        )
        cells = cls.around(directions(initial_centroids, size))
        for _ in range(_LLOYD_ITERATIONS):
            ((sums,),) = add_up(
                sample, partitions, _compute_centroid_sums, cells, cells.centres.size
            ).values()
            cells = cls.around(
                np.where(sums.any(1, keepdims=True), sums, cells.centres)
            )
        return cells

    def __len__(self) -> int:
        return len(self.centres)

    @property
    def size(self) -> int:
        return self.centres.shape[1]

    def only(self, numbers: np.ndarray) -> Cells:
        mask = np.isin(self.numbers, numbers)
        return Cells(self.centres[mask], self.numbers[mask])

    def tile_rows(self, rows: int) -> int:
        """Return the rows per task for a cell: twice the mean cell size, within the tile limits."""
        return min(max(2 * rows // max(len(self), 1), LEAST_TILE_ROWS), MOST_TILE_ROWS)

    def districts(
        self, num_indexed: int, num_queries: int, num_probes: int, num_cores: int
    ) -> tuple[int, tuple[int, int]]:
        """Return the number of cell groups for a search and the tile sizes within a group.

        A query is sent to a group once, however many of its cells it probes. Groups are as large as
        a task can hold, unless there are so few probes that each cell can be its own group.
        """
        num_groups = max(math.ceil(2 * num_indexed / MOST_TILE_ROWS), 1)
        if num_queries * num_probes <= SMALL_PROBE_COUNT or num_groups >= len(self):
            return MAX_CELLS, (
                self.tile_rows(num_indexed),
                self.tile_rows(num_queries * num_probes),
            )
        rows_per_core = math.ceil(num_queries * min(num_groups, num_probes) / num_cores)
        return num_groups, (
            MOST_TILE_ROWS,
            min(max(rows_per_core, LEAST_TILE_ROWS), MOST_TILE_ROWS),
        )

    def closest(self, unit_vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the ids of each row's nearest cells, nearest first."""
        num_probes = min(num_probes, len(self))
        step = max(MAX_PAIRS_PER_BATCH // len(self), 1)
        nearest = np.empty((len(unit_vectors), num_probes), np.intp)
        for start in range(0, len(unit_vectors), step):
            distances = -(
                unit_vectors[start : start + step].astype(np.float32) @ self.centres.T
            )
            top_k = np.argpartition(distances, num_probes - 1, axis=1)[:, :num_probes]
            order = np.take_along_axis(distances, top_k, axis=1).argsort(axis=1)
            nearest[start : start + step] = np.take_along_axis(top_k, order, axis=1)
        return self.numbers[nearest]

    def closest_to(self, embedding: Column, num_probes: int) -> Column:
        """Apply ``closest`` to an embedding column, returning an array column of cell ids."""
        spark = SparkSession.active()
        ship_package(spark)
        cells_bc = broadcast_model(spark, self)

        @F.arrow_udf("array<int>")
        def closest(embeddings: pa.Array) -> pa.Array:
            cells = cells_bc.value
            return vectors.to_list_array(
                cells.closest(directions(embeddings, cells.size), num_probes)
            )

        return closest(embedding)


def _compute_centroid_sums(
    batch: pa.RecordBatch, cells: Cells
) -> Iterator[tuple[int, Sums]]:
    unit_vectors = directions(batch["embedding"], cells.size)
    sums = np.zeros(cells.centres.shape)
    np.add.at(sums, cells.closest(unit_vectors, 1)[:, 0], unit_vectors)
    yield 0, (sums,)


def _iter_key_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    for batch in batches:
        keys = 2 * batch["meeting"].to_numpy() + batch["visits"].to_numpy(
            zero_copy_only=False
        )
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(keys, prepend=-1)), len(keys)]
        ):
            yield keys[start] // 2, keys[start] % 2, batch[start:end]


def join_by_cell(
    build_df: DataFrame,
    probe_df: DataFrame,
    tile_rows: tuple[int, int],
    make_probe_fn: Callable[[pa.RecordBatch], ProbeFn],
    schema: StructType,
    probe_batch_size: int | None = None,
) -> DataFrame:
    """Match each probe row with all build rows in its ``cell`` and return the probe results.

    Both DataFrames have ``cell`` and a unique ``number``. ``make_probe_fn`` receives build rows
    sorted by ``number`` and returns a function that is applied to probe rows in bounded batches. A
    cell that exceeds ``tile_rows`` on either side is split into tiles for separate tasks. Set
    ``probe_batch_size`` to override the batch size if the function limits its own pair count.
    """
    ship_package(build_df.sparkSession)
    union_df = build_df.withColumn("visits", F.lit(False)).unionByName(
        probe_df.withColumn("visits", F.lit(True)), allowMissingColumns=True
    )
    tile_counts = union_df.groupBy("cell").agg(
        F.ceil(F.count_if(~F.col("visits")) / tile_rows[0]).alias("homes"),
        F.ceil(F.count_if("visits") / tile_rows[1]).alias("crowds"),
    )
    tiled_df = (
        union_df.join(
            F.broadcast(tile_counts.filter("homes > 0 AND crowds > 0")), "cell"
        )
        .selectExpr("*", "pmod(xxhash64(number), if(visits, crowds, homes)) AS own")
        .selectExpr("*", "explode(sequence(0, if(visits, homes, crowds) - 1)) AS other")
        .selectExpr("*", "if(visits, own * homes + other, other * homes + own) AS tile")
        .selectExpr(*union_df.columns, f"tile * {MAX_CELLS} + cell AS meeting")
    )

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        settle_worker()
        current_key, build_batches, probe_fn = None, [], None
        for join_key, is_probe, rows in _iter_key_runs(batches):
            if join_key != current_key:
                current_key, build_batches, probe_fn = join_key, [], None
            if not is_probe:
                build_batches.append(rows)
                continue
            probe_fn = probe_fn or make_probe_fn(pa.concat_batches(build_batches))
            step = probe_batch_size or max(
                MAX_PAIRS_PER_BATCH // sum(map(len, build_batches)), 1
            )
            yield from (
                probe_fn(rows[start : start + step])
                for start in range(0, len(rows), step)
            )

    sorted_df = tiled_df.repartition("meeting").sortWithinPartitions(
        "meeting", "visits", "number"
    )
    return sorted_df.mapInArrow(join_partition, schema)
