from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from hamsift.llm import jaccard_join
from hamsift.llm.jaccard_join import cluster_near_duplicates
from hamsift.llm.shingles import Shingling, allocate_probe_depths
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, to_multiset, documents, random_text, words


def apply_random_edits(rng: random.Random, base: list[str], edits: int) -> str:
    edited = list(base)
    for _ in range(edits):
        pos = rng.randrange(len(edited) + 1)
        edited[pos : pos + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return " ".join(edited)


def make_near_duplicate_rows() -> list[tuple]:
    """Build a test corpus of near-duplicate documents.

    Covers sparse and dense clusters, chains across size bands, shared passages, exact duplicates
    and edge-case texts.
    """
    rng = random.Random(3)
    texts = [*EDGE_CASE_TEXTS, "one two", "ONE\ttwo", "two one", "É", "é"]
    for size, n_copies, max_edits in (
        (120, 260, 7),
        (400, 40, 1),
        (12, 25, 2),
        (40, 25, 3),
    ):
        base = words(rng, size)
        texts += [
            apply_random_edits(rng, base, rng.randint(0, max_edits))
            for _ in range(n_copies)
        ]
    tokens = words(rng, 600)
    passage = random_text(rng, 50)
    long_base = words(rng, 30_000)
    texts += [" ".join(tokens[start : start + 100]) for start in range(0, 200, 7)]
    texts += [" ".join(tokens[300 : 300 + size]) for size in range(1, 300, 6)]
    texts += [f"{passage} {random_text(rng, rng.randint(1, 40))}" for _ in range(60)]
    texts += [apply_random_edits(rng, long_base, edits) for edits in (0, 200, 2500)]
    rng.shuffle(texts)
    return [*enumerate(texts), (0, texts[0])]


@pytest.mark.parametrize(
    ("size", "threshold", "count_links"),
    [(4, "0.85", False), (5, "0.8", True), (1, "0.5", False)],
)
def test_clusters_match_all_pairs_reference(
    spark, monkeypatch, size, threshold, count_links
):
    monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", 40)
    rows = make_near_duplicate_rows()
    clusters_df = cluster_near_duplicates(
        documents(spark, rows), size, float(threshold), count_links
    )
    expected = corpus.reference_similarity_components(rows, size, threshold)
    assert to_multiset(clusters_df) == to_multiset(
        row[: len(clusters_df.columns)] for row in expected
    )


def test_threshold_is_inclusive_and_null_id_rows_are_not_linked(spark):
    def make_text(prefix: str, count: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(count))

    rows = [
        (1, make_text("a", 17)),
        (2, make_text("a", 20)),
        (3, make_text("b", 16)),
        (4, make_text("b", 19)),
    ]
    clusters_df = cluster_near_duplicates(
        documents(spark, [*rows, (None, rows[0][1])]), 1, 0.85
    )
    assert to_multiset(clusters_df) == to_multiset(
        [(1, 17, 1), (2, 20, 1), (3, 16, 3), (4, 19, 4), (None, 17, None)]
    )


@given(st.integers(1, 10**6), st.floats(0, 1), st.sampled_from([0.3, 0.8, 0.85, 1.0]))
def test_candidate_pairs_share_band_with_sufficient_depth(size, growth, threshold):
    shingling = Shingling(5, threshold)
    max_size_diff = int(size / shingling.threshold) - size
    left = shingling.bands(size)[-1]
    (right,) = (
        b
        for b in shingling.bands(size + int(growth * max_size_diff))
        if b.band == left.band
    )
    assert left.segments == right.segments >= max(left.needed, right.needed)
    assert min(left.needed, right.needed) > max_size_diff


def test_probe_depth_allocation_prefers_low_cost_segments():
    depths = allocate_probe_depths(
        np.array([900, 1, 0, 2]), np.array([0, 0, 500, 1]), 5
    )
    assert depths.tolist() == [0, 2, 1, 2]


def test_rejects_invalid_shingling_parameters():
    for size, threshold in ((0, 0.8), (5, 0), (5, 1.1)):
        with pytest.raises(ValueError):
            Shingling(size, threshold)
