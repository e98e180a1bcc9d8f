"""Tests for how boosting aggregates statistics across partitions."""

from __future__ import annotations

import pickle
from dataclasses import replace

import numpy as np
import pytest
from pyspark import RDD

from hamsift import Settings
from hamsift.models import boosting, passes
from hamsift.models.ada_boost import learn_ada_boost
from hamsift.models.gradient_boosting import learn_gradient_boosting
from hamsift.models.passes import FitSpec, TrialGroup
from tests.test_learners import FULL_DATA_FIT, X, Y, matrix_of, sparse


@pytest.mark.parametrize("density", [0, 0.3])
def test_block_sums_rows_by_feature_and_bin(density):
    rng = np.random.default_rng(1)
    bins = (rng.integers(1, 3, (50, 6)) * (rng.random((50, 6)) < density)).astype(
        np.uint8
    )
    bins[:, 2], bins[:, 3:5] = 0, bins[:, 3:5].clip(0, 1)
    block = boosting.BinnedBlock.joined(
        [pickle.dumps((sparse(bins), *np.zeros((3, 50))))]
    )
    values = rng.random(50)
    expected = np.column_stack(
        [np.zeros(6), values @ (bins == 1), values @ (bins == 2)]
    )
    assert np.allclose(block.by_cell(values, 3), expected)


def test_pass_uses_one_task_per_core_and_produces_same_trees(spark, monkeypatch):
    trials = [TrialGroup(FULL_DATA_FIT, [{"trees": 2, "row_share": 0.5}])]
    (expected,) = learn_gradient_boosting(matrix_of(spark, X, Y), trials)
    cores = max(spark.sparkContext.defaultParallelism, 2)
    task_counts = set()
    original_summed = boosting._summed

    def summed_spy(stats_rdd, *args):
        task_counts.add(stats_rdd.getNumPartitions())
        return original_summed(stats_rdd, *args)

    monkeypatch.setattr(passes, "_MOST_PARTITION_ROWS", len(Y) / (2 * cores))
    monkeypatch.setattr(boosting, "LEAST_PARTITION_ROWS", 1)
    monkeypatch.setattr(boosting, "_BATCHES_PER_BLOCK", 1)
    monkeypatch.setattr(boosting, "_summed", summed_spy)
    (actual,) = learn_gradient_boosting(matrix_of(spark, X, Y), trials)
    assert task_counts == {cores} and list(actual.predictor.trees) == list(
        expected.predictor.trees
    )


def test_ada_boost_collects_only_best_stump_to_driver(spark, monkeypatch):
    matrix = matrix_of(spark, X, Y)
    trials = [TrialGroup(FULL_DATA_FIT, [{"trees": 3}])]
    (expected,), result_sizes, original_collect = (
        learn_ada_boost(matrix, trials),
        [],
        RDD.collect,
    )

    def collect_spy(rdd):
        result_sizes.append(len(pickle.dumps(result := original_collect(rdd))))
        return result

    monkeypatch.setattr(boosting, "_MOST_COLLECTED_PARTITIONS", 1)
    monkeypatch.setattr(RDD, "collect", collect_spy)
    (actual,) = learn_ada_boost(matrix, trials)
    assert len(result_sizes) == 3 and max(result_sizes) < 500
    assert list(actual.predictor.trees) == list(expected.predictor.trees)


@pytest.mark.parametrize("fan_in", [2, 64])
def test_gradient_boosting_collects_only_best_splits_to_driver(
    spark, monkeypatch, fan_in
):
    trials = [
        TrialGroup(FULL_DATA_FIT, [{"trees": 2, "row_share": fraction}])
        for fraction in (0.01, 1)
    ]
    expected = learn_gradient_boosting(matrix_of(spark, X, Y), trials)
    result_sizes, original_collect = [], RDD.collect

    def collect_spy(rdd):
        result_sizes.append(len(pickle.dumps(result := original_collect(rdd))))
        return result

    monkeypatch.setattr(passes, "_MOST_PARTITION_ROWS", len(Y) / 3)
    monkeypatch.setattr(boosting, "LEAST_PARTITION_ROWS", 1)
    monkeypatch.setattr(boosting, "_MOST_COLLECTED_PARTITIONS", 1)
    monkeypatch.setattr(boosting, "_PASSES_PER_UPDATE", 2)
    monkeypatch.setattr(boosting, "FAN_IN", fan_in)
    monkeypatch.setattr(RDD, "collect", collect_spy)
    actual = learn_gradient_boosting(matrix_of(spark, X, Y), trials)
    assert max(result_sizes) < 2000
    for actual_model, expected_model in zip(actual, expected, strict=True):
        assert list(actual_model.predictor.trees) == list(
            expected_model.predictor.trees
        )


@pytest.mark.parametrize("shuffled", [False, True])
@pytest.mark.parametrize(
    ("learn", "jobs"), [(learn_ada_boost, 2), (learn_gradient_boosting, 7)]
)
def test_boosting_passes_are_shared_across_folds(
    spark, monkeypatch, learn, jobs, shuffled
):
    matrix, param_grid = matrix_of(spark, X, Y), [{"trees": 2, "row_share": 1}]
    trials = [TrialGroup(FitSpec(fold, *X.shape), param_grid) for fold in (-1, 1)]
    expected = [learn(matrix, [trial])[0] for trial in trials]
    calls = []
    original_summed = boosting._summed
    if shuffled:
        # Use more partitions than blocks so that some tasks have data for only one fit.
        matrix = replace(matrix, partitions=spark.sparkContext.defaultParallelism + 2)
        monkeypatch.setattr(boosting, "LEAST_PARTITION_ROWS", 1)
    monkeypatch.setattr(
        boosting, "_summed", lambda *args: calls.append(1) or original_summed(*args)
    )
    actual = learn(matrix, trials, Settings(max_tree_rows=50))
    assert len(calls) == jobs
    for actual_model, expected_model in zip(actual, expected, strict=True):
        assert list(actual_model.predictor.trees) == list(
            expected_model.predictor.trees
        )
