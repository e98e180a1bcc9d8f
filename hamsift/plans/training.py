"""Jobs that train, tune and update classifiers.

Each ``train_`` job loads its classifier if a complete one is saved in the work directory, and
otherwise tunes, trains and saves it. It returns the classifier's predictions on the test messages.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hamsift.functions.measures import predict_label
from hamsift.models import naive_bayes, weight_tables
from hamsift.models.classifier import (
    Classifier,
    get_selected_feature_names,
    with_scores,
)
from hamsift.models.criteria import SPAM_F05, Metric, resolve_metric
from hamsift.models.incremental import IncrementalBatch, train_further
from hamsift.models.learners import LINEAR_LOSSES, get_learners
from hamsift.models.linear import HINGE, LOG, LinearProblem, fit_linear
from hamsift.models.trainer import Trainer
from hamsift.models.training_set import SELECTION_ALPHA
from hamsift.operators.corpus import get_latest_updates
from hamsift.operators.features import DETECTOR_PREFIX
from hamsift.plans.inputs import (
    open_trainer,
    read_texts,
    read_tokenizer,
    read_training_set,
)
from hamsift.session import map_concurrently
from hamsift.settings import DEFAULTS, Settings
from hamsift.sizing import small_table
from hamsift.sources.tables import read_table
from hamsift.storage import workspace

__all__ = [
    "cross_validate_naive_bayes",
    "early_stopping_trace",
    "extend_tree_ensembles",
    "incremental_classifier_update",
    "incremental_linear_update",
    "incremental_naive_bayes",
    "out_of_fold_scores",
    "train_ada_boost",
    "train_decision_tree",
    "train_extra_trees",
    "train_gradient_boosting",
    "train_linear_svm",
    "train_logistic_regression",
    "train_naive_bayes",
    "train_poly_svm",
    "train_random_forest",
    "train_rbf_svm",
    "train_stacking",
    "train_svd_classifier",
    "train_voting",
    "tune_logistic_regression",
    "tune_step_schedules",
]

TREE_ENSEMBLES = ("random_forest", "extra_trees", "gradient_boosting")


def _score_test_messages(
    spark: SparkSession, data_dir: str, classifier: Classifier, *shown: str
) -> DataFrame:
    """Score the test messages and add a column for each hyperparameter named in ``shown``."""
    test_df = read_texts(spark, data_dir, "holdout_messages")
    scored_df = classifier.score(test_df.select("message_id", "is_spam", "message"))
    return scored_df.withColumns(
        {name: F.lit(classifier.setting[name]) for name in shown}
    )


def _train_and_test(
    name: str,
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None,
    settings: Settings,
    *shown: str,
) -> DataFrame:
    classifier = open_trainer(spark, data_dir, work_dir, settings).classifier(name)
    return _score_test_messages(spark, data_dir, classifier, *shown)


def train_naive_bayes(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train multinomial naive Bayes on raw TF-IDF. Returns no predictions if a class is empty."""
    trainer = open_trainer(spark, data_dir, work_dir, settings, cross_validated=False)
    classifier = trainer.classifier("naive_bayes")
    return _score_test_messages(spark, data_dir, classifier).filter(
        ~F.isnan("log_odds")
    )


def train_logistic_regression(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train a class-balanced logistic regression on all features, with early stopping."""
    return _train_and_test("logistic_regression", spark, data_dir, work_dir, settings)


def train_linear_svm(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train a class-balanced linear SVM on the selected features, with early stopping."""
    return _train_and_test("linear_svm", spark, data_dir, work_dir, settings)


def train_decision_tree(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train a class-balanced decision tree, tuning the minimum leaf and split sizes."""
    return _train_and_test("decision_tree", spark, data_dir, work_dir, settings)


def train_random_forest(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train a random forest that averages 100 to 500 trees fit on bootstrap samples."""
    return _train_and_test("random_forest", spark, data_dir, work_dir, settings)


def train_extra_trees(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train an ensemble averaging 100 to 500 trees with random thresholds, each fit on all rows."""
    return _train_and_test("extra_trees", spark, data_dir, work_dir, settings)


def train_ada_boost(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train an AdaBoost ensemble of 10 to 1,000 decision stumps."""
    return _train_and_test("ada_boost", spark, data_dir, work_dir, settings)


def train_gradient_boosting(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train up to 1,000 gradient-boosted trees of depth 3, with early stopping."""
    return _train_and_test("gradient_boosting", spark, data_dir, work_dir, settings)


def train_rbf_svm(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train an SVM with an RBF kernel, tuning the kernel width."""
    return _train_and_test("rbf_svm", spark, data_dir, work_dir, settings)


def train_poly_svm(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train an SVM with a polynomial kernel, tuning the degree."""
    return _train_and_test("poly_svm", spark, data_dir, work_dir, settings)


def train_voting(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train the best three-member majority voting ensemble from the SVMs and forests."""
    scored_df = _train_and_test(
        "voting", spark, data_dir, work_dir, settings, "members"
    )
    return scored_df.withColumn("spam_votes", F.col("spam_votes").cast("int"))


def train_stacking(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Stack a logistic regression on the scores of the best two of the five SVMs and forests."""
    return _train_and_test("stacking", spark, data_dir, work_dir, settings, "members")


def train_svd_classifier(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train a linear SVM on SVD features, tuning the number of components."""
    svd_settings = replace(settings, feature_selector="svd")
    return _train_and_test(
        "linear_svm", spark, data_dir, work_dir, svd_settings, "components"
    )


def cross_validate_naive_bayes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute naive Bayes spam F0.5 per fold, refitting the features without the held-out fold."""
    data = read_training_set(spark, data_dir, settings, cross_validated=True)
    has_enough_rows = min(data.class_rows) >= settings.folds
    return naive_bayes.cross_validate(data).filter(F.lit(has_enough_rows))


def tune_logistic_regression(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Tune logistic regression's regularization strength and return one row per trial and fold."""
    trainer = open_trainer(
        spark, data_dir, None, replace(settings, measure=SPAM_F05.name)
    )
    search = trainer.tune("logistic_regression")
    scores, rows = search.scores, []
    for trial, params in enumerate(search.settings):
        for fold, (tp, fp, fn, tn) in enumerate(search.outcomes[trial].tolist()):
            metrics = scores[trial, fold], scores[trial].mean(), trial == search.best
            counts = tp + fp + fn + tn, tp + fn, tp, fp
            rows.append((trial, fold, params["alpha"], *counts, *metrics))
    schema = (
        "trial int, fold int, alpha double, fold_rows bigint, fold_spam bigint, tp bigint, "
        "fp bigint, spam_f05 double, mean_f05 double, is_best boolean"
    )
    return small_table(spark, rows, schema)


def _schedule_trials(trainer: Trainer, name: str) -> DataFrame:
    search, rows = trainer.tune(name), []
    for trial, fold in np.ndindex(search.scores.shape):
        model = search.all_models[trial][fold]
        scores = search.scores[trial]
        features = get_selected_feature_names(model.steps, trainer.data.feature_names)
        feature_order = np.argsort(
            [f.startswith(DETECTOR_PREFIX) for f in features], stable=True
        )
        params = map(search.settings[trial].get, ("schedule", "alpha", "eta0"))
        weights = (
            model.predictor.coefficients[feature_order, 0],
            model.predictor.intercepts.item(),
        )
        metrics = scores[fold], scores.mean(), trial == search.best
        rows.append((trial, fold, *params, *weights, *metrics))
    schema = (
        "trial int, fold int, schedule string, alpha double, eta0 double, "
        "coefficients array<double>, intercept double, score double, mean_score double, "
        "is_best boolean"
    )
    return small_table(trainer.data.rows.sparkSession, rows, schema)


def tune_step_schedules(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
    measure: str | Metric = "average_precision",
    loss: str = LOG,
) -> DataFrame:
    """Tune the SGD learning rate and its schedule, and return one row per trial and fold.

    Fits a linear model on all features with ``log`` or ``hinge`` loss. The best trial by
    ``measure`` is refit on all rows and saved. Coefficients are ordered terms first, detector last.
    """
    name_by_loss = {v: k for k, v in LINEAR_LOSSES.items()}
    measure = resolve_metric(measure)
    if loss not in name_by_loss:
        raise ValueError(
            f"unknown loss {loss!r}; choose from {', '.join(name_by_loss)}"
        )
    name = name_by_loss[loss]
    settings = replace(settings, linear_solver="sgd")
    models_dir = workspace(spark, work_dir) / "stochastic_models" / measure.name
    data = read_training_set(spark, data_dir, settings, True, work_dir)
    learner = replace(get_learners(settings)[name], selects_features=False)
    trainer = Trainer(data, models_dir, measure, {name: learner})
    trainer.saved(name)
    return (models_dir / f"{name}_trials").read_or_write(
        lambda: _schedule_trials(trainer, name)
    )


def early_stopping_trace(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return per-epoch accuracy and validation loss for log and hinge loss; save the best fits."""
    data = read_training_set(spark, data_dir, settings, work_dir=work_dir)
    work_root = workspace(spark, work_dir)
    data.require_both_classes()
    matrix = data.matrix
    problem = LinearProblem(data.fits[0], [SELECTION_ALPHA])
    names = {LOG: "logistic_regression", HINGE: "linear_svm"}

    def fit_and_trace(loss: str) -> list[tuple]:
        ((model, (trace,)),) = fit_linear(
            matrix, [problem], loss, tolerance=0, stop_early=True
        )
        params = {"alpha": SELECTION_ALPHA}
        classifier = Classifier(
            names[loss], data.tokenizer, data.feature_names, model, params
        )
        classifier.save(work_root / "early_stopped" / loss)
        history = list(enumerate(trace, start=1))
        best_epoch = max(epoch for epoch, metrics in history if metrics.improved)
        return [
            (loss, epoch, *metrics, epoch == best_epoch) for epoch, metrics in history
        ]

    schema = (
        "loss_name string, epoch int, train_accuracy double, validation_accuracy double, "
        "validation_loss double, improved boolean, is_kept boolean"
    )
    log_trace, hinge_trace = map_concurrently(spark, fit_and_trace, names)
    return small_table(spark, log_trace + hinge_trace, schema)


def out_of_fold_scores(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return out-of-fold scores from the five ensemble members for every training row."""
    trainer = open_trainer(spark, data_dir, work_dir, settings)
    return trainer.committee(tune=False).out_of_fold_scores()


def incremental_naive_bayes(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Update the saved naive Bayes model with new labels and return its per-class features."""
    trainer = open_trainer(spark, data_dir, work_dir, settings, cross_validated=False)
    model = trainer.saved("naive_bayes")
    naive_bayes.update(model, read_table(spark, data_dir, "message_updates"))
    return naive_bayes.class_features(naive_bayes.load_counts(model))


def incremental_classifier_update(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
    name: str = "linear_svm",
) -> DataFrame:
    """Incrementally train a saved classifier on new labels and score the test messages.

    A classifier missing from the work directory is first trained with its default hyperparameters.
    The result is saved separately from the original, so a rerun does not apply the labels twice.
    """
    trainer = open_trainer(spark, data_dir, work_dir, settings, cross_validated=False)
    (base,) = trainer.untuned([name])
    updates_df = get_latest_updates(read_table(spark, data_dir, "message_updates"))
    updated = train_further(base, updates_df, settings)
    updated.save(workspace(spark, work_dir) / "updated_models" / name)
    return _score_test_messages(spark, data_dir, updated)


def extend_tree_ensembles(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
    **changes: float,
) -> DataFrame:
    """Add trees fit on new labels to the forest and GBT models, and return old and new scores.

    Each model resumes from its latest extension in the work directory, or else from its saved
    version, trained with defaults if missing. ``changes`` is passed to ``train_further``.
    """
    work_root = workspace(spark, work_dir)
    trainer = open_trainer(
        spark, data_dir, work_root.folder.path, settings, cross_validated=False
    )
    batch = IncrementalBatch(
        get_latest_updates(read_table(spark, data_dir, "message_updates"))
    )

    def extend_ensemble(name: str) -> tuple[Classifier, Classifier]:
        output = trainer.models / f"{name}_extended"
        base = (
            Classifier.load(output) if output.finished else trainer.classifier(name, {})
        )
        updated = train_further(base, batch, settings, **changes)
        updated.save(output)
        return base, updated

    model_pairs = map_concurrently(spark, extend_ensemble, TREE_ENSEMBLES)
    structs = []
    for i, (base, updated) in enumerate(model_pairs):
        old_trees, total_trees = (
            clf.model.predictor.tree_count for clf in (base, updated)
        )
        structs.append(
            F.struct(
                F.lit(base.name).alias("model_name"),
                "message_id",
                "is_spam",
                F.lit(old_trees).alias("old_trees"),
                F.lit(total_trees - old_trees).alias("added_trees"),
                F.col("scores")[2 * i].alias("old_probability"),
                F.col("scores")[2 * i + 1].alias("probability"),
            )
        )
    test_df = read_texts(spark, data_dir, "holdout_messages")
    scored_df = with_scores([clf for pair in model_pairs for clf in pair], test_df)
    per_model_df = scored_df.select(F.inline(F.array(*structs)))
    return per_model_df.withColumn(
        "predicted", predict_label(F.col("probability"), 0.5)
    )


def incremental_linear_update(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Update the saved logistic regression with new labels and return its old and new weights."""
    name = weight_tables.PROBABILISTIC_MODEL
    saved = read_table(spark, data_dir, "saved_features")
    tokenizer = read_tokenizer(spark, data_dir, settings)
    base = weight_tables.to_classifier(saved, name, tokenizer, keep_dropped=True)
    updates_df = get_latest_updates(read_table(spark, data_dir, "message_updates"))
    new_weights_df = weight_tables.to_table(train_further(base, updates_df, settings))
    written_df = (workspace(spark, work_dir) / "updated_weights").write(new_weights_df)
    return (
        weight_tables.filter_by_model(saved, name)
        .selectExpr("feature_name", "idf", "weight AS old_weight")
        .join(
            written_df.selectExpr("feature_name", "weight AS new_weight"),
            "feature_name",
        )
    )
