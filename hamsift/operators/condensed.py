"""Feature extraction from the output of ``Tokenizer.condense``.

Nearly all bigrams are far too rare to become features. They exist only as integers within a task,
so they are never stored or shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hamsift.functions.token_batch import TokenBatch
from hamsift.models.sparse import SparseRows
from hamsift.operators.features import DETECTOR_PREFIX, TERM_PREFIX
from hamsift.operators.tokens import TERM_COUNTS_TYPE, Tokenizer
from hamsift.session import settle_worker
from hamsift.sizing import broadcast_model

_SLOTS = 1 << 18


def with_features(condensed: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Replace ``line`` with ``features``, matching the output of ``Tokenizer.analyze``."""
    counter = tokenizer.feature_counter()

    @F.arrow_udf(TERM_COUNTS_TYPE)
    def extract_features(lines: pa.Array, matches: pa.Array) -> pa.Array:
        return counter(TokenBatch.of_lines(lines), matches)

    features_col = extract_features.asNondeterministic()("line", "matches")
    return condensed.withColumn("features", features_col).drop("line")


def with_count_vectors(
    condensed: DataFrame, tokenizer: Tokenizer, feature_names: Sequence[str]
) -> DataFrame:
    """Replace ``line`` and ``matches`` with sparse ``columns`` and ``counts`` of given features."""
    names_bc = broadcast_model(
        condensed.sparkSession, pa.array(feature_names, pa.string())
    )
    counter = tokenizer.feature_counter()

    @F.arrow_udf("columns array<int>, counts array<double>")
    def vectorize(lines: pa.Array, matches: pa.Array) -> pa.Array:
        rows = SparseRows.from_features(
            counter(TokenBatch.of_lines(lines), matches), names_bc.value
        )
        parts = rows.columns.astype(np.int32), rows.values
        lists = [
            pa.ListArray.from_arrays(rows.starts.astype(np.int32), part)
            for part in parts
        ]
        return pa.StructArray.from_arrays(lists, ["columns", "counts"])

    vectorized = condensed.withColumn(
        "vector", vectorize.asNondeterministic()("line", "matches")
    )
    return vectorized.select("*", "vector.*").drop("line", "matches", "vector")


def _find_frequent_buckets(
    condensed: DataFrame, min_count: int, buckets: int
) -> np.ndarray:
    """Return a mask of the hash buckets with at least ``min_count`` term occurrences."""

    def count_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        settle_worker()
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            counts += np.bincount(
                TokenBatch.of_lines(batch[0]).term_slots(buckets), minlength=buckets
            )
        nonempty = np.flatnonzero(counts)
        yield pa.record_batch({"slot": nonempty, "terms": counts[nonempty]})

    partial_df = condensed.select("line").mapInArrow(
        count_by_bucket, "slot bigint, terms bigint"
    )
    totals_df = partial_df.groupBy("slot").agg(F.sum("terms").alias("terms"))
    frequent_buckets = (
        totals_df.filter(F.col("terms") >= min_count).select("slot").toArrow()
    )
    return np.bincount(frequent_buckets["slot"].to_numpy(), minlength=buckets) > 0


def preaggregate_features(
    condensed: DataFrame, tokenizer: Tokenizer, min_doc_freq: int
) -> DataFrame:
    """Aggregate each batch to one row per ``fold``, with document frequencies in ``features``.

    A bucket's count is an upper bound on the frequency of its terms, so every term found in at
    least ``min_doc_freq`` messages is included. Counts are exact for all included terms and for
    every detector.
    """
    mask_bc = broadcast_model(
        condensed.sparkSession, _find_frequent_buckets(condensed, min_doc_freq, _SLOTS)
    )
    names = [DETECTOR_PREFIX + detector.name for detector in tokenizer.detectors]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = TokenBatch.of_lines(batch["line"])
            folds = batch["fold"].to_numpy()
            matched = (
                batch["matches"].flatten().to_numpy().reshape(len(batch), len(names))
                > 0
            )
            for fold in np.unique(folds):
                terms = tokens.of_texts(folds == fold).term_texts(
                    mask_bc.value, TERM_PREFIX
                )
                detector_counts = pa.array(
                    zip(names, matched[folds == fold].sum(0)), terms.type
                )
                features = pa.concat_arrays([terms, detector_counts])
                feature_list = pa.ListArray.from_arrays([0, len(features)], features)
                yield pa.record_batch({"fold": [int(fold)], "features": feature_list})

    input_df = condensed.select("fold", "line", "matches")
    return input_df.mapInArrow(
        aggregate_batches, f"fold bigint, features {TERM_COUNTS_TYPE}"
    )
