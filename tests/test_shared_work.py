"""Check that intermediate results shared by several classifiers are computed only once."""

from __future__ import annotations

import numpy as np

from hamsift import Settings
from hamsift.models import growing
from hamsift.models.classifier import Classifier
from hamsift.models.cuts import build_binned_fits
from hamsift.models.forests import learn_decision_tree
from hamsift.models.incremental import IncrementalBatch
from hamsift.models.passes import TrialGroup
from hamsift.session import map_concurrently
from hamsift.sizing import small_table
from hamsift.sources.tables import MESSAGE_SCHEMA
from tests.test_learners import FULL_DATA_FIT, X, Y, matrix_of


def test_concurrent_learners_share_samples_and_binning(spark):
    matrix = matrix_of(spark, X, Y)

    def get_binning(num_bins: int):
        return build_binned_fits(
            matrix.sample(300), [TrialGroup(FULL_DATA_FIT, [{}])], num_bins
        )[0].steps[-1]

    first, second, coarser = map_concurrently(spark, get_binning, [8, 8, 4])
    assert first is second and (first.bins, coarser.bins) == (8, 4)


def test_incremental_batch_reuses_count_matrix_for_same_features(spark, tokenizer):
    # Synthetic test messages.
    messages = [(1, "win cash", "sms", 1), (2, "lunch", "sms", 0)]
    batch = IncrementalBatch(small_table(spark, messages, MESSAGE_SCHEMA))

    def get_count_matrix(term: str):
        classifier = Classifier("extra_trees", tokenizer, [f"TF-IDF__{term}"], None)
        return batch.counted(classifier, Settings())[1]

    first, second, other = map_concurrently(
        spark, get_count_matrix, ["cash", "cash", "lunch"]
    )
    assert first is second
    assert dict(first.rows["message_id", "counts"].collect()) == {1: [1.0], 2: []}
    assert dict(other.rows["message_id", "counts"].collect()) == {1: [], 2: [1.0]}


def test_trees_with_different_leaf_sizes_share_nodes_and_match_separate_fits(
    spark, monkeypatch
):
    monkeypatch.setattr(growing, "_SHARD_CELLS", 6000)
    matrix = matrix_of(spark, X, Y)
    node_counts = []
    original_next_splits = growing._next_splits
    trials = [
        TrialGroup(FULL_DATA_FIT, [{"least_leaf": size, "least_split": 150 + size}])
        for size in (30, 60)
    ]
    separate_models = [learn_decision_tree(matrix, [trial])[0] for trial in trials]

    def spy_next_splits(passes, levels):
        node_counts.extend(
            (len(set(level.alike)), len(level.leaves)) for level in levels.values()
        )
        return original_next_splits(passes, levels)

    monkeypatch.setattr(growing, "_next_splits", spy_next_splits)
    for actual, expected in zip(
        learn_decision_tree(matrix, trials), separate_models, strict=True
    ):
        np.testing.assert_equal(
            vars(actual.predictor.groves[0]), vars(expected.predictor.groves[0])
        )
    assert node_counts[0] == (1, 2) and node_counts[1][0] < node_counts[1][1]
