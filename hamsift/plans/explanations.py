"""Model explainability jobs.

These jobs explain the classifiers saved in the work directory. Any classifier that has not been
saved there is first trained with its default hyperparameters.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hamsift.models import explain, naive_bayes
from hamsift.models.classifier import Classifier
from hamsift.models.learners import DEFAULT_COMPONENTS
from hamsift.plans.inputs import open_trainer
from hamsift.settings import DEFAULTS, Settings
from hamsift.sizing import small_table
from hamsift.storage import workspace

__all__ = [
    "decision_tree_rules",
    "linear_top_features",
    "naive_bayes_top_features",
    "svd_top_features",
    "tree_top_features",
]

TREE_BASED = (
    "decision_tree",
    "random_forest",
    "extra_trees",
    "ada_boost",
    "gradient_boosting",
)


def _train_untuned_classifiers(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None,
    settings: Settings,
    *names: str,
) -> list[Classifier]:
    return open_trainer(
        spark, data_dir, work_dir, settings, cross_validated=False
    ).untuned(names)


def naive_bayes_top_features(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the ten most probable features per class for the naive Bayes model."""
    trainer = open_trainer(spark, data_dir, work_dir, settings, cross_validated=False)
    if (trainer.models / "naive_bayes").finished:
        counts = naive_bayes.load_counts(trainer.models / "naive_bayes")
    else:
        has_both_classes = F.lit(all(trainer.data.class_rows))
        counts = naive_bayes.count_training_set(trainer.data).filter(has_both_classes)
    return explain.top_log_probs(counts)


def linear_top_features(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the top ten ham and spam features by coefficient for each linear classifier."""
    classifiers = _train_untuned_classifiers(
        spark, data_dir, work_dir, settings, "logistic_regression", "linear_svm"
    )
    rows = (
        row
        for classifier in classifiers
        for row in explain.top_coefficients(classifier)
    )
    schema = "model_name string, side string, place int, feature_name string, coefficient double"
    return small_table(spark, rows, schema)


def tree_top_features(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the top ten features by importance for each tree-based classifier."""
    classifiers = _train_untuned_classifiers(
        spark, data_dir, work_dir, settings, *TREE_BASED
    )
    rows = (
        row for classifier in classifiers for row in explain.top_importances(classifier)
    )
    schema = "model_name string, place int, feature_name string, importance double"
    return small_table(spark, rows, schema)


def svd_top_features(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return a leading component's top term loadings for classifiers fit on ``svd_features``."""
    svd_settings = replace(settings, feature_selector="svd")
    trainer = open_trainer(
        spark, data_dir, work_dir, svd_settings, cross_validated=False
    )
    classifiers = trainer.untuned(
        ["linear_svm", "random_forest"], components=DEFAULT_COMPONENTS
    )
    rows = (
        row for classifier in classifiers for row in explain.top_loadings(classifier)
    )
    schema = (
        "model_name string, side string, place int, component int, feature_name string, "
        "loading double"
    )
    return small_table(spark, rows, schema)


def decision_tree_rules(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each decision tree node with its rule and row counts, and write the rules as text.

    The counts cover all training rows, even if the tree was fit on a sample.
    """
    trainer = open_trainer(spark, data_dir, work_dir, settings, cross_validated=False)
    (tree,) = trainer.untuned(["decision_tree"])
    nodes = explain.tree_nodes(tree, trainer.data.matrix_of(tree.feature_names))
    with (workspace(spark, work_dir) / "tree_rules").new_version() as version:
        (version / "rules.txt").write_bytes(explain.tree_text(nodes).encode())
    schema = (
        "node_path string, feature_name string, threshold double, ham_rows bigint, "
        "spam_rows bigint, class_name string"
    )
    return small_table(spark, nodes, schema)
