"""Tests comparing each learner with a brute-force reference or pyspark.ml on a small synthetic matrix."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.linalg import Vectors

from hamsift import Settings, sizing
from hamsift.models import boosting, forests, growing, linear, passes, row_sets
from hamsift.models.ada_boost import learn_ada_boost
from hamsift.models.forests import learn_decision_tree, learn_forest
from hamsift.models.gradient_boosting import learn_gradient_boosting
from hamsift.models.kernels import learn_gaussian_svm, learn_polynomial_svm
from hamsift.models.linear import HINGE, LOG, LinearProblem, fit_linear
from hamsift.models.parts import Serializable, Steps
from hamsift.models.passes import (
    FitSpec,
    TrainingMatrix,
    TrialGroup,
    repartition_for_training,
    uniform,
)
from hamsift.models.sparse import SparseRows
from hamsift.models.stopping import EarlyStopping
from hamsift.models.svd import compute_truncated_svd
from hamsift.sizing import small_table

RNG = np.random.default_rng(4)
X = RNG.random((600, 9)) * (RNG.random((600, 9)) < 0.3) * (np.arange(9) != 8)
Y = (X @ [3, -2, 2, 0, 1, -1, 0, 0, 0] + RNG.normal(0, 0.4, 600) > 1).astype(int)
WEIGHTS = (len(Y) / (2 * np.bincount(Y)))[Y]
FULL_DATA_FIT = FitSpec(-1, *X.shape)


def sparse(dense: np.ndarray) -> SparseRows:
    rows, columns = dense.nonzero()
    row_offsets = rows.searchsorted(np.arange(len(dense) + 1))
    return SparseRows(row_offsets, columns, dense[rows, columns], dense.shape[1])


def matrix_of(spark, dense: np.ndarray, labels: np.ndarray) -> TrainingMatrix:
    rows = [
        (i, int(labels[i]), row.nonzero()[0].tolist(), row[row != 0].tolist())
        for i, row in enumerate(dense)
    ]
    schema = "message_id bigint, is_spam int, columns array<int>, counts array<double>"
    df = small_table(spark, rows, schema).selectExpr(
        "*",
        "int(message_id % 3) AS fold",
        "message_id % 10 = 0 AS validation",
        "xxhash64(message_id) AS draw",
    )
    return TrainingMatrix(
        *repartition_for_training(df, len(rows)),
        dense.shape[1],
        tuple(np.bincount(labels)),
    )


@pytest.fixture(scope="module")
def matrix(spark) -> TrainingMatrix:
    return matrix_of(spark, X, Y)


def test_sparse_row_operations_match_dense():
    rows, other = sparse(X), RNG.random((600, 3))
    assert np.allclose(rows @ other[:9], X @ other[:9])
    assert np.allclose(rows.T @ other, X.T @ other)
    assert np.array_equal(rows[np.array([5, 0, 5])].dense(), X[[5, 0, 5]])
    assert np.array_equal(rows.only_columns(np.array([1, 8])).dense(), X[:, [1, 8]])
    assert (rows[np.arange(0)] @ other[:9]).shape == (0, 3)


@pytest.mark.parametrize("columns", [0, 1, 30, 20_000])
def test_sparse_matmul_row_is_independent_of_other_rows(columns):
    other = np.random.default_rng(columns).random((9, columns))
    row_indices = np.array([17, 3, 3, 59])
    product = sparse(X[:60]) @ other
    assert np.allclose(product, X[:60] @ other)
    assert np.array_equal(sparse(X[row_indices]) @ other, product[row_indices])


def test_early_stopping_requires_min_improvement_with_patience_of_five():
    stopping = EarlyStopping(most_steps=100, least_gain=0.25)
    improved = [stopping.record(loss) for loss in (9, 8.875, 8.75, 9, 8.625, 9, 9)]
    assert (
        improved == [True, False, True, False, False, False, False]
        and not stopping.done
    )
    assert not stopping.record(9) and stopping.done and stopping.kept_step == 3


@pytest.mark.parametrize(
    ("loss", "estimator"), [(LOG, LogisticRegression), (HINGE, LinearSVC)]
)
def test_linear_models_reach_pyspark_ml_objective(spark, matrix, loss, estimator):
    train_mask = np.arange(len(Y)) % 3 != 1

    def compute_objective(coefficients: np.ndarray, intercept: float) -> float:
        signed_margins = (2 * Y - 1) * (X @ coefficients + intercept)
        losses = (
            np.logaddexp(0, -signed_margins)
            if loss == LOG
            else np.maximum(1 - signed_margins, 0)
        )
        return (
            np.average(losses, weights=WEIGHTS * train_mask)
            + 0.005 * coefficients @ coefficients
        )

    rows = [
        (Vectors.dense(X[i]), float(Y[i]), float(WEIGHTS[i]))
        for i in train_mask.nonzero()[0]
    ]
    train_df = spark.createDataFrame(rows, ["features", "label", "weight"]).coalesce(1)
    spark_model = estimator(
        regParam=0.01, standardization=False, weightCol="weight"
    ).fit(train_df)
    (solution,) = fit_linear(
        matrix, [LinearProblem(FitSpec(1, 400, 9), [0.1, 0.01])], loss, tolerance=1e-5
    )
    predictor = solution.model.predictor
    objective = compute_objective(predictor.coefficients[:, 1], predictor.intercepts[1])
    assert objective <= 1.001 * compute_objective(
        spark_model.coefficients.toArray(), spark_model.intercept
    )


def test_early_stopped_model_matches_best_epoch_metrics(matrix):
    ((model, (history,)),) = fit_linear(
        matrix, [LinearProblem(FULL_DATA_FIT, [1e-4])], LOG, 0, stop_early=True
    )
    assert [epoch.improved for epoch in history[-6:]] == [True] + [False] * 5
    true_class_probs = np.abs(1 - Y - model.score(sparse(X)))
    val_mask = np.arange(len(Y)) % 10 == 0
    is_correct = true_class_probs > 0.5
    metrics = (
        is_correct[~val_mask].mean(),
        is_correct[val_mask].mean(),
        -np.log(true_class_probs[val_mask]).mean(),
    )
    assert history[-6][:3] == pytest.approx(metrics)


def test_each_data_pass_counts_as_an_epoch(matrix, monkeypatch):
    calls, original_add_up = [], passes.add_up
    monkeypatch.setattr(
        passes,
        "add_up",
        lambda *args, **kwargs: calls.append(1) or original_add_up(*args, **kwargs),
    )
    monkeypatch.setattr(linear, "_CURVATURE", 1e-4)
    ((_, (history,)),) = fit_linear(
        matrix, [LinearProblem(FULL_DATA_FIT, [1e-6])], HINGE, 0, stop_early=True
    )
    assert any(before[:3] == after[:3] for before, after in zip(history, history[1:]))
    # One extra pass computes both the feature scales and the initial gradient.
    assert len(calls) == len(history) + 1


def greedy_tree(
    bins: np.ndarray, rows: np.ndarray, least_leaf: int, least_split: int
) -> list:
    """Return the row indices in each leaf of a tree built by exhaustive split search."""

    def impurity(indices: np.ndarray) -> float:
        spam_weight = WEIGHTS[indices] @ Y[indices]
        total_weight = WEIGHTS[indices].sum()
        return spam_weight * (total_weight - spam_weight) / total_weight

    best_impurity, best_split = impurity(rows) - 1e-9, None
    for column in bins[rows].T if len(rows) >= least_split else ():
        for threshold in np.unique(column):
            split = rows[column <= threshold], rows[column > threshold]
            if (
                min(map(len, split)) >= least_leaf
                and sum(map(impurity, split)) < best_impurity
            ):
                best_impurity, best_split = sum(map(impurity, split)) - 1e-9, split
    if best_split is None:
        return [rows]
    return [
        leaf
        for child in best_split
        for leaf in greedy_tree(bins, child, least_leaf, least_split)
    ]


@pytest.mark.parametrize("many_tasks", [False, True])
def test_decision_tree_matches_greedy_reference(matrix, monkeypatch, many_tasks):
    if many_tasks:
        monkeypatch.setattr(growing, "_BATCH_ROWS", 5)
        monkeypatch.setattr(growing, "_SHARD_CELLS", 600)
        monkeypatch.setattr(growing, "_LEAVES_AT_ONCE", 3)
        monkeypatch.setattr(row_sets, "_ENTRIES_AT_ONCE", 200)
        monkeypatch.setattr(growing, "_HELD_CELLS", 100)
    param_grid = [{"least_leaf": 6, "least_split": size} for size in (16, 60)]
    (model,) = learn_decision_tree(matrix, [TrialGroup(FULL_DATA_FIT, param_grid)])
    bins = Steps(model.steps)(sparse(X)).dense()
    for i, params in enumerate(param_grid):
        expected = np.zeros(len(Y))
        for leaf in greedy_tree(bins, np.arange(len(Y)), **params):
            expected[leaf] = np.average(Y[leaf], weights=WEIGHTS[leaf])
        assert np.allclose(model.pick(i).score(sparse(X)), expected)


@pytest.mark.parametrize("extreme", [False, True])
def test_forest_row_sampling_and_serialization_round_trip(matrix, extreme):
    param_grid = [{"trees": 130}, {"trees": 110}]
    (model,) = learn_forest(
        matrix, [TrialGroup(FULL_DATA_FIT, param_grid)], extreme=extreme
    )
    forest = Serializable.from_bytes(model.pick(1).to_bytes())
    binned = Steps(forest.steps)(sparse(X))
    assert [ensemble.trees for ensemble in forest.predictor.groves] == [100, 10]
    assert np.allclose(forest.score(sparse(X)), model.predictor.scores(binned)[:, 1])
    assert np.mean((forest.score(sparse(X)) > 0.5) == Y) > 0.97

    ensemble = forest.predictor.groves[0]
    sample_sizes = ensemble.received[: ensemble.trees].sum(1)
    if extreme:
        leaves = ensemble.routes.leaves_of(binned)
        leaf_counts = [
            np.bincount(leaves[:, Y == y].ravel(), minlength=len(ensemble.tree))
            for y in (0, 1)
        ]
        assert np.array_equal(np.column_stack(leaf_counts), ensemble.totals())
        assert len(set(ensemble.bin[ensemble.level == 1])) > 20
    else:
        assert sample_sizes.mean() == pytest.approx(len(Y), rel=0.02)
        assert sample_sizes.std() == pytest.approx(len(Y) ** 0.5, rel=0.25)


def leaf_depths(ensemble) -> np.ndarray:
    depths = np.zeros(len(ensemble.tree), int)
    for leaf in range(ensemble.trees, len(depths)):
        depths[leaf] = depths[ensemble.parent[leaf]] = depths[ensemble.parent[leaf]] + 1
    return depths


@pytest.mark.parametrize(("width", "density"), [(16, 0.5), (300, 0.01)])
def test_splittable_leaves_are_split_until_max_depth(
    spark, monkeypatch, width, density
):
    monkeypatch.setattr(forests, "_GROVE_TREES", 1)
    monkeypatch.setattr(growing, "_JOB_BYTES", 20_000)
    rng = np.random.default_rng(7)
    dense = 1.0 * (rng.random((9000, width)) < density)
    labels = rng.integers(2, size=9000)
    trials = [TrialGroup(FitSpec(-1, *dense.shape), [{"trees": 2}])]
    (model,) = learn_forest(matrix_of(spark, dense, labels), trials, extreme=True)
    for tree in model.predictor.groves:
        (leaves,) = tree.routes.leaves_of(Steps(model.steps)(sparse(dense)))
        depths = leaf_depths(tree)
        for rows in (leaves == leaf for leaf in np.flatnonzero(depths < 30)):
            assert np.ptp(labels[rows]) == 0 or not np.ptp(dense[rows], axis=0).any()
        widest_level_mask = tree.level == np.bincount(tree.level).argmax()
        if width == 16:
            assert (
                widest_level_mask.sum() > 512
                and len(set(tree.feature[widest_level_mask])) > 12
            )
        else:
            assert depths.max() == 30


def test_forest_respects_max_tree_rows(matrix):
    settings = Settings(max_tree_rows=150, bins=4)
    (model,) = learn_forest(
        matrix, [TrialGroup(FULL_DATA_FIT, [{"trees": 3}])], settings, extreme=True
    )
    (ensemble,) = model.predictor.groves
    assert (
        ensemble.received[:3].sum(1).tolist() == [150] * 3 and ensemble.bin.max() == 2
    )


def test_broadcast_rejects_oversized_model(spark, monkeypatch):
    monkeypatch.setattr(sizing, "MAX_MODEL_BYTES", 10_000)
    assert (
        sizing.broadcast_model(spark, {"small": np.ones(100)}).value["small"].sum()
        == 100
    )
    with pytest.raises(ValueError, match="too large"):
        sizing.broadcast_model(spark, {"large": np.ones(2000)})


def test_bounded_collect_returns_all_rows_or_raises(spark, monkeypatch):
    monkeypatch.setattr(sizing, "MAX_LOOKUP_ROWS", 10)
    collected = sizing.collect_arrow_bounded(spark.range(10, numPartitions=3), "ids")
    assert sorted(collected["id"].to_pylist()) == list(range(10))
    with pytest.raises(ValueError, match="ids: more than 10 rows"):
        sizing.collect_arrow_bounded(spark.range(11, numPartitions=3), "ids")


def test_ada_boost_stumps_minimize_error_and_are_weighted_by_log_odds(matrix):
    (model,) = learn_ada_boost(matrix, [TrialGroup(FULL_DATA_FIT, [{"trees": 60}])])
    stumps = model.predictor
    bins = Steps(model.steps)(sparse(X)).dense()
    weights = WEIGHTS.copy()
    margins = np.zeros(len(Y))
    for feature, threshold, stump_weight in stumps.splits[
        ["feature", "bin", "value"]
    ].tolist():
        errors = (
            weights
            @ ((bins > np.arange(31)[:, None, None]) != Y[:, None])
            / weights.sum()
        )
        errors = errors[bins.max(0) > np.arange(31)[:, None]]
        predictions = (bins[:, feature] > threshold) == (stump_weight > 0)
        error = np.average(predictions != Y, weights=weights)
        assert error == pytest.approx(min(errors.min(), 1 - errors.max()))
        assert abs(stump_weight) == pytest.approx(np.log((1 - error) / error))
        weights[predictions != Y] *= (1 - error) / error
        margins += abs(stump_weight) * (2 * predictions - 1)
    assert stumps.tree_count == 60 and np.mean((margins > 0) == Y) > 0.88
    assert np.allclose(
        model.score(sparse(X)), margins / np.abs(stumps.splits["value"]).sum()
    )


def test_ada_boost_stops_at_a_perfect_split(spark):
    separable_matrix = matrix_of(spark, X, (X[:, 2] > 0).astype(int))
    (model,) = learn_ada_boost(
        separable_matrix, [TrialGroup(FULL_DATA_FIT, [{"trees": 60}])]
    )
    assert model.predictor.splits["feature"].tolist() == [2]


def test_gradient_boosting_reduces_loss_and_stops_early(matrix):
    param_grid = [
        {"trees": num_trees, "row_share": 0.75} for num_trees in (1, 10, 45, 1000)
    ]
    (model,) = learn_gradient_boosting(matrix, [TrialGroup(FULL_DATA_FIT, param_grid)])
    spam_probs = model.predictor.scores(Steps(model.steps)(sparse(X)))
    losses = WEIGHTS @ -np.log(np.abs(1 - Y[:, None] - spam_probs)) / len(Y)
    assert (
        np.log(2) > losses[0] > losses[1] > losses[2] >= losses[3] and losses[3] < 0.25
    )
    assert np.abs(np.log(spam_probs[:, 0] / (1 - spam_probs[:, 0]))).max() <= 0.2
    assert model.predictor.sizes[-1] < 1000
    assert max(map(len, model.predictor.trees)) == 2**3


def newton_tree(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> np.ndarray:
    """Return each row's leaf value in a Newton boosting tree built by exhaustive split search."""

    def score_node(mask: np.ndarray) -> float:
        return residuals[mask].sum() ** 2 / (hessians[mask].sum() + 1)

    best_score = score_node(np.ones(len(residuals), bool)) + 1e-9
    best_split = None
    for threshold in range(31 if depth else 0):
        for split in (bins > threshold).T:
            if score_node(split) + score_node(~split) > best_score:
                best_score = score_node(split) + score_node(~split) + 1e-9
                best_split = split
    values = np.full(len(residuals), 0.1 * residuals.sum() / (hessians.sum() + 1))
    for mask in () if best_split is None else (best_split, ~best_split):
        values[mask] = newton_tree(
            bins[mask], residuals[mask], hessians[mask], depth - 1
        )
    return values


def test_each_boosted_tree_matches_reference_on_its_subsample(matrix):
    (model,) = learn_gradient_boosting(
        matrix, [TrialGroup(FULL_DATA_FIT, [{"trees": 20, "row_share": 0.7}])]
    )
    binned = Steps(model.steps)(sparse(X))
    rows = matrix.rows.toArrow().sort_by("message_id")
    actual_margins = model.predictor.trees.margins(binned, range(1, 21))
    expected_margins = np.zeros(len(Y))
    for tree_index in range(20):
        sample_mask = (uniform(tree_index, rows["draw"].to_numpy()) < 0.7) & (
            np.arange(len(Y)) % 10 != 0
        )
        spam_probs = 1 / (1 + np.exp(-expected_margins))
        weights = WEIGHTS * sample_mask
        residuals = weights * (Y - spam_probs)
        hessians = weights * spam_probs * (1 - spam_probs)
        expected_margins += newton_tree(binned.dense(), residuals, hessians, 3)
        assert np.allclose(actual_margins[:, tree_index], expected_margins, atol=1e-5)


@pytest.mark.parametrize(
    ("learn", "trees"), [(learn_ada_boost, 12), (learn_gradient_boosting, 4)]
)
def test_distributed_boosting_matches_single_task_boosting(
    matrix, monkeypatch, learn, trees
):
    param_grid = [{"trees": trees, "row_share": 0.5}]
    (base_model,) = learn(matrix, [TrialGroup(FULL_DATA_FIT, param_grid)])
    trials = [
        TrialGroup(FitSpec(fold, 400, 9, base_model.steps), param_grid)
        for fold in (0, 2)
    ]
    single_task_models = learn(matrix, trials, start=base_model.predictor)
    monkeypatch.setattr(boosting, "MOST_TASK_ENTRIES", 0)
    monkeypatch.setattr(boosting, "_PASSES_PER_UPDATE", 2)
    monkeypatch.setattr(boosting, "_UPDATES_PER_CHECKPOINT", 2)
    # Disable caching to simulate executor loss after every job.
    monkeypatch.setattr(RDD, "persist", lambda rows, _: rows)
    for actual, expected in zip(
        learn(matrix, trials, start=base_model.predictor),
        single_task_models,
        strict=True,
    ):
        assert list(actual.predictor.trees) == list(expected.predictor.trees)
        assert list(actual.predictor.trees)[:trees] == list(base_model.predictor.trees)
        assert actual.predictor.sizes == (2 * trees,)


def test_final_booster_trains_on_all_rows_regardless_of_partition_count(
    spark, matrix, monkeypatch
):
    (expected,) = learn_ada_boost(matrix, [TrialGroup(FULL_DATA_FIT, [{"trees": 3}])])
    monkeypatch.setattr(passes, "_MOST_PARTITION_ROWS", 70)
    monkeypatch.setattr(boosting, "LEAST_PARTITION_ROWS", 1)
    monkeypatch.setattr(boosting, "FAN_IN", 3)
    trials = [TrialGroup(FULL_DATA_FIT, [{"trees": 3}])]
    settings = Settings(max_tree_rows=50)
    (actual,) = learn_ada_boost(matrix_of(spark, X, Y), trials, settings)
    assert list(actual.predictor.trees) == list(expected.predictor.trees)


@pytest.mark.parametrize(
    ("learn", "setting"),
    [
        (learn_gaussian_svm, {"cost": 10, "gamma": 1}),
        (learn_polynomial_svm, {"cost": 10, "degree": 2}),
    ],
)
def test_kernel_svms_learn_nonlinear_decision_boundary(spark, learn, setting):
    points = np.random.default_rng(5).uniform(-1, 1, (3000, 2))
    labels = (points.prod(1) > 0).astype(int)
    (model,) = learn(
        matrix_of(spark, points, labels), [TrialGroup(FitSpec(0, 2000, 2), [setting])]
    )
    assert np.mean((model.score(sparse(points[::3])) > 0) == labels[::3]) > 0.95


@pytest.mark.parametrize(("width", "rank"), [(9, 8), (400, 20)])
def test_truncated_svd_matches_full_svd(spark, width, rank):
    rng = np.random.default_rng(6)
    dense = (
        X
        if width == 9
        else rng.random((600, width)) * (rng.random((600, width)) < 0.02)
    )
    singular_values, loadings = compute_truncated_svd(
        matrix_of(spark, dense, Y), FitSpec(-1, 600, width), 20, 1
    )
    assert singular_values == pytest.approx(np.linalg.svdvals(dense)[:rank], rel=0.005)
    assert np.allclose(loadings.T @ loadings, np.eye(rank))
    assert np.allclose(np.linalg.norm(dense @ loadings, axis=0), singular_values)
    assert np.array_equal(loadings.max(0), np.abs(loadings).max(0))


def test_tree_aggregation_includes_all_partial_sums(spark, matrix, monkeypatch):
    monkeypatch.setattr(passes, "FAN_IN", 3)

    def compute_partial_sums(batch, size):
        yield 7, (np.arange(size) * batch["id"].to_numpy().sum(), len(batch))

    totals = passes.add_up(
        spark.range(100, numPartitions=11), 11, compute_partial_sums, 70_000
    )
    assert (
        np.array_equal(totals[7][0], np.arange(70_000) * 4950) and totals[7][1] == 100
    )


def test_large_input_is_repartitioned_to_multiple_of_default_parallelism(
    spark, monkeypatch
):
    monkeypatch.setattr(passes, "_LEAST_PARTITION_ROWS", 1)
    monkeypatch.setattr(passes, "_MOST_PARTITION_ROWS", 10)
    cores = spark.sparkContext.defaultParallelism
    rows, num_partitions = repartition_for_training(
        spark.range(10 * cores + 1).toDF("draw"), 10 * cores + 1
    )
    assert num_partitions == rows.rdd.getNumPartitions() == 2 * cores


def test_passes_read_full_stored_batches_without_dropping_rows(spark, monkeypatch):
    matrix = matrix_of(spark, X, Y)
    assert matrix.batches.count() == matrix.partitions
    assert (
        matrix.map_batches(iter, matrix.rows.schema).collect() == matrix.rows.collect()
    )
    monkeypatch.setattr(matrix.rows, "mapInArrow", None)
    with passes.PassRunner(matrix, [FULL_DATA_FIT]) as runner:
        (sums,) = runner.sum(lambda view, _: (view.inputs.dense().sum(0),))[0]
    assert np.allclose(sums, X.sum(0))
