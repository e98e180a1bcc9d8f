from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter
from math import floor, log

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from hamsift.llm import bracketing, queries
from hamsift.llm.bracketing import find_rank_bounds, is_in_top_k
from hamsift.llm.hashed_ngrams import WordBatch
from hamsift.llm.resampling import (
    ImportanceModel,
    NgramFeatures,
    fit_importance,
    filter_resampled,
    resample,
)
from tests.helpers import stored
from tests.llm.corpus import EDGE_CASE_TEXTS, Rows, to_multiset, documents, random_text

COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


def split_words(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def hash_ngrams(text: str | None, max_n: int = 3) -> list[int]:
    words = split_words(text)
    return [
        zlib.crc32(" ".join(words[i : i + n]).encode()) % 10_000
        for n in range(1, max_n + 1)
        for i in range(len(words) - n + 1)
    ]


def reference_resample(
    rows: Rows, target: list[str | None], percent: int = 5
) -> list[tuple]:
    features = [hash_ngrams(text) for _, text in rows]
    source_counts = Counter(
        bucket for doc_features in features for bucket in doc_features
    )
    target_counts = Counter(bucket for text in target for bucket in hash_ngrams(text))
    source_total = source_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    log_ratios = {
        bucket: floor(
            1000
            * log(
                (target_counts[bucket] + 1)
                * source_total
                / ((source_counts[bucket] + 1) * target_total)
            )
        )
        for bucket in source_counts
    }
    scored = []
    for (doc_id, _), doc_features in zip(rows, features):
        hash_key = f"42:{'' if doc_id is None else doc_id}"
        hash_value = int(hashlib.sha256(hash_key.encode()).hexdigest()[:8], 16)
        weight = sum(map(log_ratios.get, doc_features))
        gumbel_noise = floor(-1000 * log(-log((hash_value + 0.5) / 4294967296)))
        scored.append([doc_id, len(doc_features), weight, weight + gumbel_noise, None])
    eligible = [
        row for row, (_, text) in zip(scored, rows) if len(split_words(text)) >= 20
    ]
    eligible.sort(key=lambda row: (-row[3], row[0] is not None, row[0] or 0))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], start=1):
        row[4] = rank
    return scored


@given(
    st.lists(
        st.lists(st.sampled_from([*"aB1 _é😀\0", "x" * 31])).map("".join), max_size=6
    )
)
def test_combined_checksums_match_crc32_of_joined_words(texts):
    batch = WordBatch([text.encode() for text in texts])
    buckets_by_size = list(batch.buckets(4, 10_000))
    for text, start, end in zip(texts, batch.offsets, batch.offsets[1:]):
        actual = np.concatenate([buckets[start:end] for buckets in buckets_by_size])
        assert actual[actual < 10_000].tolist() == hash_ngrams(text, 4)


def test_job_matches_global_sort_on_full_table(spark, data_dir):
    rows = [(row["doc_id"], row["text"]) for row in stored(data_dir, "documents")]
    expected = reference_resample(
        rows, [row["text"] for row in stored(data_dir, "benchmark")]
    )
    actual_df = queries.importance_resampling(spark, data_dir)
    assert actual_df.dtypes == [(name, "bigint") for name in COLUMNS]
    assert to_multiset(actual_df) == to_multiset(expected)


@pytest.mark.parametrize(
    ("percent", "has_target"), [(0, True), (29, True), (100, False)]
)
def test_handles_edge_case_duplicate_and_long_texts(
    spark, as_on_a_cluster, percent, has_target
):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 3000) * 150,
        *(random_text(rng, size) for size in range(15, 59)),
    ]
    rows = [*enumerate(texts, -3), *[(900, texts[-1])] * 59, (None, texts[-2])]
    target = [None, "", texts[-1], texts[-2].upper()] * has_target
    docs = documents(spark, rows)
    model = fit_importance(docs, documents(spark, enumerate(target)))
    actual_df = resample(docs, model, percent / 100).select(*COLUMNS)
    assert to_multiset(actual_df) == to_multiset(
        reference_resample(rows, target, percent)
    )
    assert actual_df.filter("rank IS NOT NULL").count() == percent


def test_rank_bounds_leave_few_rows_to_sort(spark):
    scored_df = spark.range(200_000).selectExpr("id AS doc_id", "xxhash64(id) AS score")
    bounds = find_rank_bounds(scored_df, 200_000, 10_000, bracketing.SKETCH_ACCURACY)
    assert bounds.above < 10_000 <= 200_000 - bounds.below < bounds.above + 400


def test_inaccurate_sketch_widens_bounds_without_changing_result(spark, monkeypatch):
    scored_df = spark.range(1000).selectExpr("id AS doc_id", "id AS score")
    widths = []
    original_proposal = bracketing._proposal

    def propose_inaccurate_bounds(df, quantiles, accuracy):
        widths.append(quantiles[1] - quantiles[0])
        return {1: [0, 899], 2: [901, 999]}.get(len(widths)) or original_proposal(
            df, quantiles, accuracy
        )

    monkeypatch.setattr(bracketing, "_proposal", propose_inaccurate_bounds)
    assert to_multiset(
        scored_df.filter(is_in_top_k(scored_df, 1000, 100))
    ) == to_multiset(scored_df.filter("id >= 900"))
    assert len(widths) >= 3 and widths == sorted(set(widths))


def test_top_k_breaks_large_score_ties_by_doc_id(spark, as_on_a_cluster):
    scored_df = spark.range(30_000).selectExpr(
        "nullif(id, 9) AS doc_id", "sign(id % 3) AS score"
    )
    scored_df = scored_df.selectExpr("doc_id", "-bigint(score) AS score")
    top_k_df = scored_df.filter(
        is_in_top_k(scored_df, 30_000, 1500, accuracy=10)
    ).select("doc_id")
    assert to_multiset(top_k_df) == to_multiset(
        (None if doc_id == 9 else doc_id,) for doc_id in range(0, 4500, 3)
    )


def test_documents_are_sampled_in_proportion_to_weight(spark):
    log_ratios = np.zeros(10_000, np.int64)
    log_ratios[hash_ngrams("wanted")] = round(1000 * log(3))
    docs = spark.range(40_000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'wanted', 'x') AS text"
    )
    resampled_df = resample(
        docs, ImportanceModel(NgramFeatures(), log_ratios), 0.05, min_words=1
    )
    upweighted_fraction = (
        resampled_df.filter("rank IS NOT NULL")
        .selectExpr("avg(1 - doc_id % 2)")
        .first()[0]
    )
    assert upweighted_fraction == pytest.approx(0.75, abs=0.03)


def test_sampled_rows_resemble_target_and_preserve_columns(spark):
    rng = random.Random(2)
    target_words = random_text(rng, 200).split()
    texts = [
        " ".join(rng.sample(target_words, 30)) if i < 5 else random_text(rng, 30)
        for i in range(100)
    ]
    docs = documents(spark, enumerate(texts))
    sampled_df = filter_resampled(
        docs, documents(spark, [(1, " ".join(target_words * 20))])
    )
    assert sampled_df.columns == docs.columns and to_multiset(
        sampled_df
    ) == to_multiset(docs.filter("doc_id < 5"))


def test_loaded_model_scores_incremental_batch_same_as_full_corpus(spark, work):
    rng = random.Random(8)
    rows = list(enumerate(random_text(rng, 30) for _ in range(40)))
    features = NgramFeatures(longest=2, buckets=97)
    model = fit_importance(documents(spark, rows), documents(spark, rows[:3]), features)
    model.save(work / "importance")
    loaded_model = ImportanceModel.load(work / "importance")
    assert loaded_model.features == features and np.array_equal(
        loaded_model.gains, model.gains
    )
    expected_df = resample(documents(spark, rows), model, share=0).filter(
        "doc_id >= 25"
    )
    assert to_multiset(
        resample(documents(spark, rows[25:]), loaded_model, share=0)
    ) == to_multiset(expected_df)
