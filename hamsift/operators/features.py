"""TF-IDF features of analyzed messages: unigrams, bigrams and one pattern detector.

Terms need a document frequency of at least 0.1%, which bounds the vocabulary at 1,000 times the
average number of terms per message, regardless of corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hamsift.functions.detectors import Detector
from hamsift.functions.measures import NAN
from hamsift.models.parts import UnitTfIdf
from hamsift.models.sparse import SparseRows
from hamsift.sizing import broadcast_model, collect_bounded, small_table

# The prefix of a feature name identifies its source.
TERM_PREFIX = "TF-IDF__"
DETECTOR_PREFIX = "Custom TF-IDF__"
INTERCEPT = "intercept"

# Sentinel for the held-out fold when fitting on all rows.
NO_FOLD = -1
# Minimum document frequency: a term must occur in at least one in this many messages.
ROWS_PER_RAREST_TERM = 1000

MatchTotals = Mapping[int, Sequence[tuple[int, int, int]]]


class DetectorScore(NamedTuple):
    """A detector's IDF-weighted match counts in ham and spam, and their chi-squared statistic."""

    detector: str
    doc_freq: int
    idf: float
    ham_sum: float
    spam_sum: float
    chi2: float


def smoothed_idf(doc_freq: Column, num_docs: Column) -> Column:
    return F.ln((1 + num_docs) / (1 + doc_freq)) + 1


def feature_counts(analyzed: DataFrame, *keys: str | Column) -> DataFrame:
    """Return ``occurrences`` per message and ``feature_name``, including the intercept."""
    return analyzed.select(
        *keys, F.inline_outer("features").alias("feature_name", "occurrences")
    )


def match_totals(detectors: Sequence[Detector]) -> Column:
    """Build an aggregate of total rows, matching rows and total matches for each detector."""
    counts = (
        f"struct(count(*), count_if(matches[{i}] > 0), zeroifnull(sum(matches[{i}])))"
        for i in range(len(detectors))
    )
    return F.expr(f"array({', '.join(counts)})")


def _score_detectors(
    by_class: MatchTotals, detectors: Sequence[Detector]
) -> list[DetectorScore]:
    scores, zeros = [], [(0, 0, 0)] * len(detectors)
    for detector, ham, spam in zip(
        detectors, by_class.get(0, zeros), by_class.get(1, zeros)
    ):
        class_sizes, doc_freqs, match_counts = zip(ham, spam)
        idf = math.log((1 + sum(class_sizes)) / (1 + sum(doc_freqs))) + 1
        observed = [count * idf for count in match_counts]
        expected = [
            size / max(sum(class_sizes), 1) * sum(observed) for size in class_sizes
        ]
        chi2 = (
            sum((o - e) ** 2 / e for o, e in zip(observed, expected))
            if all(expected)
            else NAN
        )
        scores.append(
            DetectorScore(detector.name, sum(doc_freqs), idf, *observed, chi2)
        )
    return scores


def best_detector(by_class: MatchTotals, detectors: Sequence[Detector]) -> str:
    """Return the detector with the highest chi-squared score (last on ties; NaN ranks lowest)."""
    scores = reversed(_score_detectors(by_class, detectors))
    return max(
        scores, key=lambda score: -1 if math.isnan(score.chi2) else score.chi2
    ).detector


def rank_detectors(matches: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Compute each ``DetectorScore`` on the labelled rows and flag the best as ``selected``."""
    totals = (
        matches.filter("is_spam IN (0, 1)")
        .groupBy("is_spam")
        .agg(match_totals(detectors))
    )
    by_class = dict(totals.collect())
    best = best_detector(by_class, detectors)
    return small_table(
        matches.sparkSession,
        [
            (*score, score.detector == best)
            for score in _score_detectors(by_class, detectors)
        ],
        "detector string, doc_freq bigint, idf double, ham_sum double, spam_sum double, "
        "chi2 double, selected boolean",
    )


def fit_features(
    analyzed: DataFrame,
    train_sizes: Mapping[int, int],
    detector: str | None = None,
    pooled: bool = False,
) -> DataFrame:
    """Fit ``feature_name``, ``doc_freq`` and ``idf`` for each ``left_out`` fold in one pass.

    ``train_sizes`` maps each held-out fold, or ``NO_FOLD``, to its number of training messages.
    Terms are kept if they occur in 0.1% to 50% of those messages; the detector is always kept.
    With ``pooled``, each row aggregates many messages and its occurrences are document counts.
    """
    name = F.col("feature_name")
    is_detector = name == DETECTOR_PREFIX + detector if detector else F.lit(False)
    counts = feature_counts(analyzed, "fold")
    if not pooled:
        counts = counts.withColumn("occurrences", F.lit(1))
    if detector:
        # A null-fold placeholder keeps a detector that never matches without affecting any count.
        one_row = analyzed.sparkSession.range(1, numPartitions=1)
        placeholder = one_row.select(
            F.lit(None), F.lit(DETECTOR_PREFIX + detector), F.lit(0)
        )
        counts = counts.union(placeholder)
    fold_aggs = ", ".join(
        f"named_struct('left_out', {fold}, 'n', {num_docs}L, "
        f"'doc_freq', sum(if(fold != {fold}, occurrences, 0)))"
        for fold, num_docs in train_sizes.items()
    )
    is_frequent = F.expr(f"doc_freq > 0 AND {ROWS_PER_RAREST_TERM} * doc_freq >= n")
    in_doc_freq_range = is_frequent & F.expr("2 * doc_freq <= n")
    return (
        counts.groupBy(name)
        .agg(F.expr(f"array({fold_aggs}) AS fits"))
        .select(name, F.inline_outer("fits"))
        .filter(is_detector | (name.startswith(TERM_PREFIX) & in_doc_freq_range))
        .withColumn("idf", smoothed_idf(F.col("doc_freq"), F.col("n")))
        .select("left_out", name, "doc_freq", "idf")
    )


def compute_tfidf(
    analyzed: DataFrame, features: DataFrame, key: str = "message_id"
) -> DataFrame:
    """Compute ``tfidf`` and its L2 ``normalized`` value per message and vocabulary feature.

    Each row includes its message's ``key``. Normalizing before the explode avoids a shuffle.
    """
    idf = dict(collect_bounded(features.select("feature_name", "idf"), "features"))
    lookup = pa.array(idf.keys(), pa.string()), np.array([*idf.values()])
    lookup_bc = broadcast_model(analyzed.sparkSession, lookup)

    @F.arrow_udf(
        "array<struct<feature_name: string, tfidf: double, normalized: double>>"
    )
    def apply_idf(counts: pa.Array) -> pa.Array:
        names, weights = lookup_bc.value
        rows = SparseRows.from_features(counts, names)
        tfidf = rows.values * weights[rows.columns]
        normalized = UnitTfIdf(weights)(rows).values
        fields = {
            "feature_name": names.take(rows.columns),
            "tfidf": tfidf,
            "normalized": normalized,
        }
        return pa.ListArray.from_arrays(
            rows.starts, pa.record_batch(fields).to_struct_array()
        )

    weighted_features = apply_idf.asNondeterministic()("features").alias("own")
    return analyzed.select(key, weighted_features).select(key, F.inline("own"))
