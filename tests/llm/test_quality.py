from __future__ import annotations

import random

import numpy as np
import pytest

from hamsift.llm import quality
from hamsift.llm.network import fit_temperature, fit_network
from hamsift.llm.quality import fit_quality_model, score_quality, filter_by_quality
from hamsift.sizing import small_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, words


def make_labels_df(spark, rows):
    return small_table(spark, rows, "doc_id long, quality int")


def test_context_vectors_sum_neighbour_index_vectors(spark):
    texts = ["a b, c d a!!", "c a", "lonely", None]
    positions = quality.random_index_positions(7)
    expected = np.zeros((quality.NUM_BUCKETS, quality.DIMENSIONS))
    for buckets in (quality.word_slots((text or "").encode()) for text in texts):
        for i, bucket in enumerate(buckets):
            for neighbour in [*buckets[max(i - 2, 0) : i], *buckets[i + 1 : i + 3]]:
                np.add.at(expected[bucket], positions[:, neighbour], [1, 1, -1, -1])
    assert (
        quality.context_sums(documents(spark, enumerate(texts)), 7) == expected
    ).all()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.07)


def test_network_learns_nonlinear_boundary_with_calibrated_probabilities():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(8000, 2))
    true_probs = 1 / (1 + np.exp(-3 * features[:, 0] * features[:, 1]))
    labels = (rng.random(len(true_probs)) < true_probs).astype(int)
    network = fit_network(features[:4000], labels[:4000], np.ones(2))
    assert (
        np.abs(network.probabilities(features[4000:]) - true_probs[4000:]).mean() < 0.04
    )


def test_handles_edge_case_rows_and_invalid_labels(spark):
    rng = random.Random(2)
    # Low-quality documents are synthetic: a single word repeated.
    texts = [
        random_text(rng, 40) if i % 2 else " ".join(words(rng, 1) * 40)
        for i in range(80)
    ]
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS, 100),
        (200, random_text(rng, 400_000)),
        (None, texts[1]),
        (1, texts[1]),
    ]
    docs = documents(spark, [*enumerate(texts), *edge_case_rows])
    clean_labels = [(doc_id, doc_id % 2) for doc_id in range(60)]
    dirty_labels = [
        *clean_labels,
        (1, 1),
        (None, 1),
        (61, None),
        (62, 7),
        (63, 0),
        (63, 1),
        (999, 0),
    ]
    model = fit_quality_model(
        docs, make_labels_df(spark, dirty_labels), max_training_rows=50
    )
    baseline_model = fit_quality_model(
        docs.repartition(3), make_labels_df(spark, clean_labels), max_training_rows=50
    )
    assert all(
        map(np.array_equal, model.network.weights, baseline_model.network.weights)
    )

    scores = dict(score_quality(docs, model).collect())
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[100] == scores[101] and scores[None] == scores[1]
    assert [scores[doc_id] > 0.5 for doc_id in range(60, 80)] == [False, True] * 10
    filtered_df = filter_by_quality(docs, model, scores[1])
    assert (
        filtered_df.columns == docs.columns
        and filtered_df.filter("doc_id = 1").count() == 2
    )


def test_single_class_model_predicts_smoothed_prior(spark):
    docs = documents(spark, [(1, "a b"), (2, "c"), (3, None)])
    model = fit_quality_model(docs, make_labels_df(spark, [(1, 1), (2, 1)]))
    assert {row.score for row in score_quality(docs, model).collect()} == {0.75}
