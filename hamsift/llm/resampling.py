"""Select documents similar to a target dataset by importance resampling (Xie et al. 2023).

The corpus and target are each represented by hashed word n-gram counts. A bucket's gain is the log
ratio of its smoothed target and corpus frequencies, and one array of gains scores every document.
Adding Gumbel noise to these log weights and taking the top k is equivalent to weighted sampling
without replacement. Gains and noise are fixed-point integers (thousandths of a nat), so results do
not depend on summation order.

The texts are read twice and never shuffled. The score cutoff is found by bracketing, and only the
selected rows are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from fractions import Fraction
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hamsift.llm.batches import (
    select_id_and_bytes,
    map_chunks,
    lengths_to_offsets,
    pieces,
    prepare_workers,
)
from hamsift.llm.bracketing import SKETCH_ACCURACY, is_in_top_k, standing
from hamsift.llm.hashed_ngrams import WordBatch
from hamsift.operators.ordering import with_row_number
from hamsift.sizing import MAX_LOOKUP_ROWS, broadcast_model
from hamsift.storage import Output, stage

_UNITS_PER_NAT = 1000


@dataclass(frozen=True)
class NgramFeatures:
    """Word n-grams of length 1 to ``longest``, hashed into buckets with CRC-32."""

    longest: int = 3
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.longest < 1 or not 1 <= self.buckets <= MAX_LOOKUP_ROWS:
            raise ValueError(
                f"need runs of 1 or more words and 1 to {MAX_LOOKUP_ROWS:,} buckets"
            )

    def counts(self, df: DataFrame) -> np.ndarray:
        """Count the n-grams of the ``text`` column per bucket, including duplicates."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(self.buckets + 1, np.int64)
            for chunk in pieces(batches):
                for bucket_ids in WordBatch(chunk["text"].to_pylist()).buckets(
                    self.longest, self.buckets
                ):
                    totals += np.bincount(bucket_ids, minlength=len(totals))
            nonzero_buckets = np.flatnonzero(totals[:-1])
            yield pa.record_batch(
                {"bucket": nonzero_buckets, "n": totals[nonzero_buckets]}
            )

        prepare_workers(df.sparkSession)
        texts = df.select(F.col("text").cast("binary")).filter("text IS NOT NULL")
        bucket_counts = (
            texts.mapInArrow(count_partition, "bucket long, n long")
            .groupBy("bucket")
            .sum("n")
        )
        buckets, sums = (
            column.to_numpy() for column in bucket_counts.toArrow().columns
        )
        counts = np.zeros(self.buckets, np.int64)
        counts[buckets] = sums
        return counts


@dataclass(frozen=True, eq=False)
class ImportanceModel:
    """Per-bucket log-likelihood ratios (``gains``) of the target relative to the corpus."""

    features: NgramFeatures
    gains: np.ndarray

    def save(self, output: Output) -> None:
        """Save as a new version of ``output``, so later documents can be scored on the same scale."""
        output.write_json(
            {"features": asdict(self.features), "gains": self.gains.tolist()}
        )

    @classmethod
    def load(cls, output: Output) -> ImportanceModel:
        saved = output.read_json()
        return cls(
            NgramFeatures(**saved["features"]), np.array(saved["gains"], np.int64)
        )

    def weigh(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's word count, feature count and log weight (the sum of its gains)."""
        words = WordBatch(texts)
        max_n = self.features.longest
        gains = np.append(self.gains, 0)
        word_gains = sum(map(gains.take, words.buckets(max_n, self.features.buckets)))
        n_features = sum(
            np.maximum(words.counts - offset, 0) for offset in range(max_n)
        )
        return (
            words.counts,
            n_features,
            np.diff(lengths_to_offsets(word_gains)[words.offsets]),
        )


def fit_importance(
    docs: DataFrame, target: DataFrame, features: NgramFeatures = NgramFeatures()
) -> ImportanceModel:
    """Fit an importance model on all texts of both DataFrames, using add-one smoothing.

    Null and empty texts contribute nothing, duplicate rows count each time, and a DataFrame with no
    features gets a uniform distribution over the buckets.
    """
    corpus_counts, target_counts = (
        (features.counts(df) + 1).tolist() for df in (docs, target)
    )
    corpus_total = float(sum(corpus_counts))
    target_total = float(sum(target_counts))
    ratios = (
        n_target * corpus_total / (n_corpus * target_total)
        for n_target, n_corpus in zip(target_counts, corpus_counts)
    )
    return ImportanceModel(
        features, np.array([floor(_UNITS_PER_NAT * log(r)) for r in ratios])
    )


def importance_weights(docs: DataFrame, model: ImportanceModel) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_features`` and the log ``weight`` for every row."""
    model_broadcast = broadcast_model(docs.sparkSession, model)
    return map_chunks(
        select_id_and_bytes(docs),
        lambda chunk: [
            chunk["doc_id"],
            *model_broadcast.value.weigh(chunk["text"].to_pylist()),
        ],
        "doc_id long, n_words long, n_features long, weight long",
    )


def gumbel_noise(seed: int) -> Column:
    """Derive Gumbel noise from only the seed and ``doc_id``, so task retries are deterministic."""
    hash_key = F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string"))
    hash_value = F.conv(F.substring(F.sha2(hash_key, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-_UNITS_PER_NAT * F.ln(-F.ln((hash_value + 0.5) / 2.0**32)))


def resample(
    docs: DataFrame,
    model: ImportanceModel,
    share: float = 0.05,
    min_words: int = 20,
    seed: int = 42,
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Return the ``importance_weights`` of every row, with its noisy ``score`` and its ``rank``.

    Among rows with at least ``min_words`` words, the top ``share`` by score is selected, with the
    sample size rounded down. Selected rows are ranked from 1; all others have a null rank. Ties go
    to the smaller id. Null or empty text has no words and a weight of 0. Duplicate rows count
    separately and get consecutive ranks, up to the sample size. A row with a null id gets the noise
    of an empty id and wins ties. Long texts are not truncated, other columns are ignored, and empty
    input produces empty output.
    """
    if not 0 <= share <= 1:
        raise ValueError("share must lie between 0 and 1")
    weighted = importance_weights(docs, model)
    scored = stage(weighted.withColumn("score", F.col("weight") + gumbel_noise(seed)))
    is_eligible = F.col("n_words") >= min_words
    n_eligible = scored.filter(is_eligible).count()
    sample_size = floor(Fraction(str(share)) * n_eligible)
    is_selected = is_eligible & is_in_top_k(
        scored.filter(is_eligible), n_eligible, sample_size, accuracy
    )

    selected = with_row_number(
        scored.filter(is_selected).withColumn("standing", standing()),
        ["standing"],
        "at",
    )
    ranked = selected.select(
        *scored.columns, F.expr(f"if(at < {sample_size}, at + 1, NULL) AS rank")
    )
    return ranked.unionByName(scored.filter(~is_selected), allowMissingColumns=True)


def filter_resampled(docs: DataFrame, target: DataFrame, **options: float) -> DataFrame:
    """Return the rows whose id ``resample`` selects for the target, preserving all columns."""
    selected = resample(docs, fit_importance(docs, target), **options).filter(
        "rank IS NOT NULL"
    )
    selected_ids = stage(selected.select("doc_id"))
    return docs.join(
        selected_ids, docs["doc_id"] == selected_ids["doc_id"], "left_semi"
    )
