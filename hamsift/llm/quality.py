"""A quality classifier based on random-indexing word vectors (Sahlgren, 2005).

Every word has a sparse random index vector, and its context vector is the sum of the index vectors
of its neighbours throughout the corpus. Each task accumulates partial sums in a fixed-size table
and Spark aggregates the tables, so words are never shuffled. Word vectors are pooled per document,
and a two-layer network maps the result to a calibrated probability. Scoring only needs a scan.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hamsift.llm.batches import (
    hash_strings,
    select_id_and_bytes,
    map_chunks,
    pieces,
    prepare_workers,
)
from hamsift.llm.network import Network, fit_network

QUALITY_THRESHOLD = 0.3
MAX_TRAINING_ROWS = 20_000

# Words are hashed into buckets, which bounds the table size regardless of vocabulary size.
NUM_BUCKETS = 1 << 15
DIMENSIONS = 64
WINDOW = 2

_SIGNS = (1, 1, -1, -1)
_TOKEN = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^\s0-9A-Za-z\x80-\xff]+")
_NUM_POOL_STATISTICS = 4


def word_slots(text: bytes) -> np.ndarray:
    """Return the hash bucket of each word.

    Case is preserved and punctuation runs count as words, since both help detect low-quality text.
    """
    return (hash_strings(_TOKEN.findall(text)) % NUM_BUCKETS).astype(np.int64)


def random_index_positions(seed: int) -> np.ndarray:
    """Return the dimension assigned to each of ``_SIGNS`` in every bucket's index vector."""
    return np.random.default_rng(seed).integers(
        0, DIMENSIONS, (len(_SIGNS), NUM_BUCKETS), np.uint8
    )


def context_sums(docs: DataFrame, seed: int = 0) -> np.ndarray:
    """For each bucket, sum the index vectors within ``WINDOW`` words of it across the corpus."""
    sum_cols = [f"sum_{dimension}" for dimension in range(DIMENSIONS)]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(NUM_BUCKETS * DIMENSIONS, np.int64)
        index_positions = random_index_positions(seed)
        for chunk in pieces(batches):
            doc_buckets = [word_slots(text) for text in chunk["text"].to_pylist()]
            for distance in range(1, WINDOW + 1):
                left = np.concatenate([buckets[:-distance] for buckets in doc_buckets])
                right = np.concatenate([buckets[distance:] for buckets in doc_buckets])
                for row_offsets, neighbours in (
                    (left * DIMENSIONS, right),
                    (right * DIMENSIONS, left),
                ):
                    for sign, positions in zip(_SIGNS, index_positions):
                        np.add.at(sums, row_offsets + positions[neighbours], sign)
        table = sums.reshape(NUM_BUCKETS, DIMENSIONS)
        nonzero_buckets = np.flatnonzero(table.any(axis=1))
        yield pa.record_batch(
            [nonzero_buckets, *table[nonzero_buckets].T], ["slot", *sum_cols]
        )

    prepare_workers(docs.sparkSession)
    schema = ", ".join(f"{name} long" for name in ("slot", *sum_cols))
    partial_sums = (
        select_id_and_bytes(docs).select("text").mapInArrow(sum_partition, schema)
    )
    buckets, *totals = partial_sums.groupBy("slot").sum(*sum_cols).toArrow().columns
    sums = np.zeros((NUM_BUCKETS, DIMENSIONS), np.int64)
    sums[buckets.to_numpy()] = np.column_stack([column.to_numpy() for column in totals])
    return sums


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True).clip(min=1e-12)


def fit_word_vectors(docs: DataFrame, seed: int = 0) -> np.ndarray:
    """Fit unit context vectors, removing the common component caused by frequent neighbours."""
    vectors = _l2_normalize(context_sums(docs, seed))
    mean_direction = _l2_normalize(vectors.mean(axis=0))
    return _l2_normalize(
        vectors - np.outer(vectors @ mean_direction, mean_direction)
    ).astype(np.float32)


def pool_word_vectors(texts: Sequence[bytes], vectors: np.ndarray) -> np.ndarray:
    """Return each text's mean vector over all words and over distinct words, plus statistics.

    The statistics are the norm of the mean vector, log word count, lexical diversity and the rate
    of consecutive repeated words. A text without words yields all zeros.
    """
    features = np.zeros((len(texts), 2 * DIMENSIONS + _NUM_POOL_STATISTICS), np.float32)
    for row, buckets in zip(features, map(word_slots, texts)):
        if len(buckets):
            unique_buckets, counts = np.unique(buckets, return_counts=True)
            word_vectors = vectors[unique_buckets]
            mean = counts.astype(np.float32) @ word_vectors / len(buckets)
            row[:DIMENSIONS], row[DIMENSIONS : 2 * DIMENSIONS] = (
                mean,
                word_vectors.mean(axis=0),
            )
            row[2 * DIMENSIONS :] = (
                np.linalg.norm(mean),
                np.log1p(len(buckets)),
                np.log1p(len(unique_buckets)) / np.log1p(len(buckets)),
                np.count_nonzero(buckets[1:] == buckets[:-1]) / len(buckets),
            )
    return features


def _feature_scales(features: np.ndarray) -> np.ndarray:
    """Return scales that give each pooled vector the total variance of four scalar features."""
    variances = (
        features.var(axis=0, dtype=np.float64)
        if len(features)
        else features.sum(axis=0)
    )
    for block in variances[: 2 * DIMENSIONS].reshape(2, DIMENSIONS):
        block[:] = block.sum() / 4
    return np.sqrt(variances).clip(min=1e-2)


@dataclass(frozen=True)
class QualityModel:
    vectors: np.ndarray
    network: Network

    def score(self, spark: SparkSession) -> Column:
        """Return the probability that ``text`` is high quality. Null text is treated as empty."""
        prepare_workers(spark)
        model_broadcast = spark.sparkContext.broadcast(self)

        @F.arrow_udf("double")
        def score_texts(texts: pa.Array) -> pa.Array:
            model = model_broadcast.value
            features = [
                pool_word_vectors(chunk.to_pylist(), model.vectors)
                for chunk in pieces([texts])
            ]
            return pa.array(
                model.network.probabilities(np.concatenate(features)).round(9)
            )

        return score_texts(F.coalesce("text", F.lit("")).cast("binary"))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    seed: int = 0,
) -> QualityModel:
    """Fit word vectors on all texts, and train the network on ``labels`` (doc_id, quality).

    Training uses at most ``max_training_rows`` labelled documents, sampled by a hash of their id.
    Labels other than 0 and 1, conflicting labels and labels without a matching document are
    ignored. Duplicate rows all contribute to the word vectors, but count as one training row. If
    either class has too few examples, every text gets the positive class rate as its score.
    """
    vectors = fit_word_vectors(docs, seed)
    texts = select_id_and_bytes(docs)
    sampled_labels = (
        labels.select("doc_id", F.col("quality").cast("int"))
        .filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .filter("label IN (0, 1)")
        .join(texts, "doc_id", "left_semi")
        .withColumn("draw", F.xxhash64("doc_id", F.lit(seed)))
        .orderBy("draw", "doc_id")
        .limit(max_training_rows)
    )
    vectors_broadcast = docs.sparkSession.sparkContext.broadcast(vectors)

    def extract_features(chunk: pa.RecordBatch) -> list:
        features = pool_word_vectors(chunk["text"].to_pylist(), vectors_broadcast.value)
        return [chunk["draw"], chunk["label"], list(features)]

    labelled_docs = texts.join(F.broadcast(sampled_labels), "doc_id")
    examples = map_chunks(
        labelled_docs,
        extract_features,
        "draw long, label double, features array<float>",
    )
    sample = (
        examples.groupBy("draw", "label")
        .agg(F.max("features"))
        .toArrow()
        .sort_by("draw")
    )
    flat_features = sample[2].combine_chunks().flatten().to_numpy()
    features = flat_features.reshape(-1, 2 * DIMENSIONS + _NUM_POOL_STATISTICS)
    network = fit_network(
        features, sample["label"].to_numpy(), _feature_scales(features), seed=seed
    )
    return QualityModel(vectors, network)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for every row.

    The score depends only on the text, so identical texts score the same. Null text is treated as
    empty. Duplicate rows and rows with a null id are scored normally. Long texts are not truncated,
    other columns are ignored, and empty input produces empty output.
    """
    return docs.select("doc_id", model.score(docs.sparkSession).alias("score"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``min_score``, preserving all columns."""
    return docs.filter(model.score(docs.sparkSession) >= min_score)
