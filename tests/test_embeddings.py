"""Tests for similar pairs, clustering and label spreading against a brute-force all-pairs baseline."""

from __future__ import annotations

import math
from itertools import count

import numpy as np
import pytest

from hamsift.operators import cells, similarity
from hamsift.plans import embeddings
from tests.helpers import to_sorted_tuples, write_tables


def chained_vectors() -> list[tuple]:
    """Generate chains of similar vectors, duplicates with mixed labels, and invalid rows."""
    rng, rows = np.random.default_rng(3), []
    for _ in range(40):
        vector = rng.normal(size=64)
        for _ in range(12):
            vector = 0.95 * vector + 0.3 * rng.normal(size=64)
            label = int(rng.integers(2)) if rng.random() < 0.15 else None
            rows.append(
                (label, (vector * rng.uniform(0.1, 9)).astype(np.float32).tolist())
            )
    rows += [(None, rows[5][1])] * 150
    rows += [(label, rows[30][1]) for label in (0, 1, 1, None, -1)]
    rows += [
        (1, invalid)
        for invalid in (None, [0.0] * 64, [1.0] * 63, [math.nan] * 64, [None] * 64)
    ]
    return [(int(key), *row) for key, row in zip(rng.permutation(len(rows)), rows)]


ROWS = chained_vectors()
IDS, LABELS, VECTORS = zip(*sorted(ROWS[:-5]))
UNIT_VECTORS = np.array(VECTORS) / np.linalg.norm(VECTORS, axis=1, keepdims=True)
COSINES = UNIT_VECTORS @ UNIT_VECTORS.T


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("vectors"), message_vectors=ROWS)


@pytest.mark.parametrize(("few", "tile"), [(1024, 2048), (1024, 50), (32, 20)])
def test_similar_pairs_with_cells_and_tiles(spark, folder, monkeypatch, few, tile):
    monkeypatch.setattr(similarity, "_FEW_POINTS", few)
    monkeypatch.setattr(similarity, "_TILE_POINTS", tile)
    monkeypatch.setattr(similarity, "PROBES", 4)
    monkeypatch.setattr(cells, "MOST_TILE_ROWS", tile)
    expected = {}
    for a, b in np.argwhere(np.triu(COSINES >= 0.9, 1)):
        same_label = (
            LABELS[a] == LABELS[b] if {LABELS[a], LABELS[b]} <= {0, 1} else None
        )
        expected[IDS[a], IDS[b]] = pytest.approx(COSINES[a, b], abs=1e-12), same_label
    actual = to_sorted_tuples(embeddings.similar_message_pairs(spark, folder))
    assert all(row[2:] == expected[row[:2]] for row in actual)
    assert len({row[:2] for row in actual}) == len(actual)
    assert len(expected) - len(actual) <= (0 if few > len(ROWS) else 2)


def test_label_spreading_matches_brute_force(spark, folder):
    labelled = {i: (label, 0) for i, label in enumerate(LABELS) if label in (0, 1)}
    for iteration in count(1):
        votes = {
            i: [
                labelled[j][0]
                for j in np.flatnonzero(COSINES[i] >= 0.9)
                if j in labelled
            ]
            for i in set(range(len(IDS))) - set(labelled)
        }
        if not any(votes.values()):
            break
        labelled |= {
            i: (int(np.mean(labels) > 0.5), iteration)
            for i, labels in votes.items()
            if labels
        }
    assert iteration > 4 and len(labelled) < len(IDS)
    expected = [(key, *labelled.get(i, (None, None))) for i, key in enumerate(IDS)]
    assert to_sorted_tuples(embeddings.label_spreading(spark, folder)) == expected


def test_clustering_converges_and_is_independent_of_row_order(spark, folder, tmp_path):
    actual = to_sorted_tuples(embeddings.message_clusters(spark, folder))
    ids, _, clusters, similarities = map(np.array, zip(*actual))
    assert tuple(ids) == IDS and clusters[0] == 0 and set(clusters) == {0, 1}
    centroids = np.array(
        [UNIT_VECTORS[clusters == cluster_id].mean(0) for cluster_id in (0, 1)]
    )
    cosines = UNIT_VECTORS @ centroids.T / np.linalg.norm(centroids, axis=1)
    assert np.allclose(similarities, cosines[np.arange(len(ids)), clusters])
    assert np.mean(cosines.argmax(1) == clusters) >= 0.99

    reordered_dir = write_tables(tmp_path, message_vectors=ROWS[::-1])
    reordered_result = to_sorted_tuples(
        embeddings.message_clusters(spark, reordered_dir)
    )
    assert [row[2] for row in reordered_result] == list(clusters)


@pytest.mark.parametrize("size", [0, 3])
def test_empty_input_or_parallel_vectors_yield_at_most_one_cluster(
    spark, tmp_path, size
):
    rows = [(key, None, [1.0 + key] * 64) for key in range(size)]
    actual = to_sorted_tuples(
        embeddings.message_clusters(spark, write_tables(tmp_path, message_vectors=rows))
    )
    assert actual == [(key, None, 0, pytest.approx(1)) for key in range(size)]
