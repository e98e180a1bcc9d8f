"""Cosine similarity search over embeddings.

Identical embeddings are deduplicated into one point, so duplicate messages are compared once. Each
point is assigned to one cell and probes ``PROBES`` cells, regardless of table size. Candidate
generation shuffles only compact random-hyperplane bit sketches (Charikar 2002). Full embeddings
are joined back only for pairs whose sketches are close in Hamming distance.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hamsift.functions import vectors
from hamsift.functions.measures import is_finite
from hamsift.operators.cells import Cells, ProbeFn, directions, join_by_cell
from hamsift.operators.features import INTERCEPT, TERM_PREFIX
from hamsift.operators.ordering import top_n_per_group
from hamsift.settings import DEFAULTS
from hamsift.storage import materialize

# Gives 95% recall at a cosine of exactly 0.9 in the worst case: the maximum number of cells and
# unstructured 64-dimensional vectors. Far fewer pairs are missed if closer or in smaller tables.
PROBES = 40

_SKETCH_BITS = 256
_FEW_POINTS = 512
_TILE_POINTS = 1024
_DUPLICATE_SALTS = 256


def point_id() -> Column:
    """Return a 128-bit hash of ``embedding`` for identifying duplicates."""
    return F.concat_ws(
        ":", *(F.hex(F.xxhash64(F.lit(seed), "embedding")) for seed in (0, 1))
    )


def _max_hamming_distance(threshold: float, miss_rate: float) -> int:
    """Return the Hamming cutoff that misses at most ``miss_rate`` of pairs at the threshold."""
    flip_prob = math.acos(threshold) / math.pi
    distances = np.arange(_SKETCH_BITS + 1)
    binomial_coeffs = np.array([float(math.comb(_SKETCH_BITS, d)) for d in distances])
    pmf = binomial_coeffs * flip_prob**distances * (1 - flip_prob) ** distances[::-1]
    return int(np.searchsorted(pmf.cumsum(), 1 - miss_rate))


def _exact_similar_points(
    points_df: DataFrame, size: int, threshold: float
) -> DataFrame:
    def make_probe(build_batch: pa.RecordBatch) -> ProbeFn:
        build_vectors = directions(build_batch["embedding"], size)

        def probe(probe_batch: pa.RecordBatch) -> pa.RecordBatch:
            cosines = directions(probe_batch["embedding"], size) @ build_vectors.T
            is_ordered = (
                probe_batch["number"].to_numpy()[:, None]
                < build_batch["number"].to_numpy()
            )
            a, b = np.nonzero((cosines >= threshold) & is_ordered)
            pairs = {
                "a": probe_batch["point"].take(a),
                "b": build_batch["point"].take(b),
            }
            return pa.record_batch({**pairs, "similarity": cosines[a, b]})

        return probe

    point_type = points_df.schema["point"].dataType
    schema = (
        StructType()
        .add("a", point_type)
        .add("b", point_type)
        .add("similarity", "double")
    )
    cell_df = materialize(
        points_df.selectExpr(
            "point", "embedding", "monotonically_increasing_id() number", "0 cell"
        )
    )
    return join_by_cell(
        cell_df, cell_df, (_TILE_POINTS, _TILE_POINTS), make_probe, schema
    )


def _sketch_candidate_pairs(
    sketches_df: DataFrame, tile_rows: int, max_distance: int
) -> DataFrame:
    """Return distinct point-number pairs from probed cells within Hamming ``max_distance``."""

    def to_sketch_words(rows: pa.RecordBatch) -> np.ndarray:
        return (
            rows["sketch"]
            .flatten()
            .to_numpy()
            .view("u8")
            .reshape(len(rows), -1)
            .T.copy()
        )

    def make_probe(build_batch: pa.RecordBatch) -> ProbeFn:
        build_words = to_sketch_words(build_batch)

        def probe(probe_batch: pa.RecordBatch) -> pa.RecordBatch:
            distances = np.zeros((len(probe_batch), len(build_batch)), np.uint16)
            for probe_word, build_word in zip(
                to_sketch_words(probe_batch), build_words
            ):
                distances += np.bitwise_count(probe_word[:, None] ^ build_word)
            a, b = np.nonzero(distances <= max_distance)
            a = probe_batch["number"].to_numpy()[a]
            b = build_batch["number"].to_numpy()[b]
            return pa.record_batch(
                {"number_a": np.minimum(a, b), "number_b": np.maximum(a, b)}
            )

        return probe

    pairs_df = join_by_cell(
        sketches_df.selectExpr("cells[0] AS cell", "number", "sketch"),
        sketches_df.selectExpr("explode(cells) AS cell", "number", "sketch"),
        (tile_rows, tile_rows * PROBES),
        make_probe,
        StructType.fromDDL("number_a bigint, number_b bigint"),
    )
    # Most pairs are found in both directions. The next join reuses this deduplication shuffle.
    return pairs_df.filter("number_a != number_b").repartition("number_a").distinct()


def find_similar_points(
    points_df: DataFrame,
    size: int,
    threshold: float,
    miss_rate: float,
    seed: int = DEFAULTS.seed,
) -> DataFrame:
    """Find unique pairs ``a``, ``b`` of distinct, similar points, with their ``similarity``.

    ``a`` and ``b`` are ``point`` structs. A pair is missed if neither point probes the other's cell
    (see ``PROBES``), or if their sketches exceed the Hamming cutoff, which has probability
    ``miss_rate`` at the threshold. A rate of 0 runs an exact, quadratic search in a single cell.
    """
    if not miss_rate or (num_points := points_df.count()) <= _FEW_POINTS:
        return _exact_similar_points(points_df, size, threshold)
    points_df = points_df.select("point", "embedding")
    cells = Cells.fit(points_df.select("point.id", "embedding"), num_points, size, seed)
    hyperplanes = np.random.default_rng(seed).standard_normal((size, _SKETCH_BITS))

    @F.arrow_udf("array<bigint>")
    def sketch(embeddings: pa.Array) -> pa.Array:
        sign_bits = vectors.to_matrix(embeddings, size) @ hyperplanes > 0
        return vectors.to_list_array(np.packbits(sign_bits, axis=1).view(np.int64))

    @F.arrow_udf("double")
    def cosine(*embeddings: pa.Array) -> pa.Array:
        return pa.array(np.vecdot(*(directions(side, size) for side in embeddings)))

    index_cols = {
        "sketch": sketch("embedding"),
        "cells": cells.closest_to(F.col("embedding"), PROBES),
        "number": F.monotonically_increasing_id(),
    }
    sketches_df = materialize(points_df.withColumns(index_cols))
    pairs_df = _sketch_candidate_pairs(
        sketches_df,
        cells.tile_rows(num_points),
        _max_hamming_distance(threshold, miss_rate),
    )
    for side in "ab":
        side_df = sketches_df.select("number", "point", "embedding")
        pairs_df = pairs_df.join(
            side_df.toDF(f"number_{side}", side, f"vector_{side}"), f"number_{side}"
        )
    similarity = cosine.asNondeterministic()("vector_a", "vector_b").alias("similarity")
    return pairs_df.select("a", "b", similarity).filter(
        F.col("similarity") >= threshold
    )


def find_similar_pairs(
    rows: DataFrame,
    size: int,
    threshold: float,
    miss_rate: float = 0.0,
    seed: int = DEFAULTS.seed,
) -> DataFrame:
    """Find row pairs ``a``, ``b`` with similar ``embedding`` values, and their ``similarity``.

    ``a`` and ``b`` are structs of the remaining columns, the first of which must be a unique id.
    ``a`` has the smaller id. Duplicates are salted to spread a large group's pairs across tasks.
    """
    payload_cols = [name for name in rows.columns if name != "embedding"]
    members_df = materialize(
        rows.filter(vectors.is_nonzero_vector(F.col("embedding"), size)).select(
            point_id().alias("id"),
            F.pmod(F.hash(payload_cols[0]), F.lit(_DUPLICATE_SALTS)).alias("salt"),
            F.struct(*payload_cols).alias("member"),
            "embedding",
        )
    )
    points_df = materialize(
        members_df.groupBy("id", "embedding")
        .agg(F.collect_set("salt").alias("salts"), F.count("*").alias("copies"))
        .selectExpr("struct(id, salts) AS point", "embedding", "copies")
    )
    self_pairs_df = points_df.filter("copies > 1").selectExpr("point", "point", "1D")
    pairs_df = (
        find_similar_points(points_df, size, threshold, miss_rate, seed)
        .union(self_pairs_df)
        .selectExpr("a.id AS id_a", "explode(a.salts) AS salt_a", "b", "similarity")
        .selectExpr(
            "id_a", "salt_a", "b.id AS id_b", "explode(b.salts) AS salt_b", "similarity"
        )
    )
    for side in "ab":
        join_keys = [f"id_{side}", f"salt_{side}"]
        side_df = members_df.select("id", "salt", "member").toDF(*join_keys, side)
        # Force a sort-merge join even on small inputs to spread a large group's pairs across tasks.
        pairs_df = pairs_df.join(side_df.hint("merge"), join_keys)
    return pairs_df.filter("id_a != id_b OR a < b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b", "similarity"
    )


def select_top_words(weights: DataFrame, n: int = 10) -> DataFrame:
    """Return ``side``, ``place`` and ``token`` for unigrams in each class's top ``n`` features."""
    finite_df = weights.filter(
        is_finite(F.col("weight")) & (F.col("feature_name") != INTERCEPT)
    )
    stacked_df = finite_df.selectExpr(
        "*", "stack(2, 'Ham', weight, 'Spam', -weight) AS (side, key)"
    )
    return (
        top_n_per_group(stacked_df, ["side"], ["key", "feature_name"], n)
        .withColumn(
            "token", F.regexp_extract("feature_name", rf"\A{TERM_PREFIX}([^ ]+)\z", 1)
        )
        .filter("token != ''")
        .select("side", "place", "token")
    )


def word_similarities(
    words: DataFrame, token_vectors: DataFrame, size: int
) -> DataFrame:
    """Compute pairwise cosine similarities for a small set of words from ``select_top_words``.

    Words without a valid embedding are skipped.
    """
    valid_df = token_vectors.filter(vectors.is_valid_vector(F.col("embedding"), size))
    entry = F.struct("side", "place", "token", "embedding")
    return (
        valid_df.join(words, "token")
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .selectExpr("entries", "posexplode(entries) AS (at, a)")
        .selectExpr("a", "explode(slice(entries, at + 2, size(entries))) AS b")
        .select(
            F.col("a.side").alias("side_a"),
            F.col("a.token").alias("token_a"),
            F.col("b.side").alias("side_b"),
            F.col("b.token").alias("token_b"),
            vectors.cosine(F.col("a.embedding"), F.col("b.embedding")).alias(
                "similarity"
            ),
        )
    )
