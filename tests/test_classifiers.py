"""Tests for all classifiers: tuning with the default budget, holdout evaluation and explanations."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from hamsift import Settings
from hamsift.models import naive_bayes, training_set, weight_tables
from hamsift.models.classifier import Classifier, predict_with_all
from hamsift.models.incremental import train_further
from hamsift.models.learners import LEARNERS
from hamsift.models.trainer import CLASSIFIERS
from hamsift.models.training_set import TrainingSet
from hamsift.operators.corpus import usable, get_latest_updates
from hamsift.operators.tokens import Tokenizer
from hamsift.plans import explanations, scoring, training
from hamsift.plans.inputs import open_trainer, read_texts
from hamsift.sizing import small_table
from hamsift.sources.tables import SCHEMAS, read_table
from hamsift.storage import workspace
from tests.helpers import (
    assert_same_rows,
    balanced_accuracy,
    run_duckdb_query,
    to_sorted_tuples,
)
from tests.odd_rows import UPDATES


@pytest.fixture(scope="module")
def work_dir(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("classifiers"))


@pytest.fixture(scope="module")
def trainer(spark, data_dir, work_dir):
    return open_trainer(spark, data_dir, work_dir)


@pytest.fixture(scope="module")
def trained(trainer) -> dict:
    return dict(zip(CLASSIFIERS, trainer.classifiers()))


@pytest.fixture(scope="module")
def holdout(spark, data_dir):
    labelled_df = usable(read_texts(spark, data_dir, "holdout_messages"))
    return labelled_df.selectExpr("*", "message AS text")


@pytest.fixture(scope="module")
def verdicts(trained, holdout) -> dict:
    predictions = (
        predict_with_all(list(trained.values()), holdout).toArrow().to_pandas()
    )
    return {
        name: group.set_index("message_id")
        for name, group in predictions.groupby("model_name")
    }


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_holdout_accuracy_and_identical_scores_for_duplicate_texts(
    trained, verdicts, name
):
    assert balanced_accuracy(verdicts[name]) > 0.85
    assert verdicts[name].groupby("text").score.nunique().max() == 1
    assert trained[name].report["training_accuracy"] > 0.85


@pytest.mark.parametrize("name", CLASSIFIERS[1:])
def test_tuning_selects_best_trial(trained, name):
    trials = trained[name].report["trials"]
    assert len(trials) == (30 if name in LEARNERS else 10)
    assert (
        trained[name].setting.items()
        <= max(trials, key=lambda trial: trial["mean_f05"]).items()
    )


def test_voting_score_is_sum_of_member_predictions(trained, verdicts):
    members = trained["voting"].setting["members"].split(",")
    assert (
        sum(verdicts[name].predicted for name in members) == verdicts["voting"].score
    ).all()


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_saved_classifier_is_loaded_without_retraining(
    spark, data_dir, work_dir, trained, verdicts, monkeypatch, name
):
    monkeypatch.delattr(TrainingSet, "class_rows")
    scored = (
        getattr(training, f"train_{name}")(spark, data_dir, work_dir)
        .toArrow()
        .to_pandas()
    )
    scores = scored.set_index("message_id")[trained[name].score_name]
    assert (scores[verdicts[name].index] == verdicts[name].score).all()


def test_explicit_hyperparameters_override_tuning(spark, tiny_dir):
    untuned_trainer = open_trainer(spark, tiny_dir, None, cross_validated=False)
    assert untuned_trainer.classifier(
        "ada_boost", {"trees": 12}
    ).model.predictor.sizes == (12,)


def test_tree_top_features_are_ranked_by_normalized_importance(
    spark, data_dir, work_dir, trained
):
    importances_by_model = defaultdict(list)
    rows = to_sorted_tuples(explanations.tree_top_features(spark, data_dir, work_dir))
    for name, _, feature, importance in rows:
        assert feature in trained[name].used_features()
        importances_by_model[name].append(importance)
    assert set(importances_by_model) == set(explanations.TREE_BASED)
    for values in importances_by_model.values():
        assert (
            len(values) == 10
            and values == sorted(values, reverse=True)
            and 0 < sum(values) <= 1
        )


def test_weight_table_scores_match_classifier(trained, holdout):
    svm = trained["linear_svm"]
    actual_df = weight_tables.score_all(
        holdout, weight_tables.to_table(svm), svm.tokenizer
    )
    columns = "message_id", "predicted", "margin"
    assert_same_rows(actual_df.select(*columns), svm.score(holdout).select(*columns))


@pytest.mark.parametrize(
    "name", ["linear_svm", "poly_svm", "rbf_svm", "ada_boost", "stacking"]
)
def test_incremental_training_preserves_features(
    spark, data_dir, work_dir, trained, name
):
    predictions_df = training.incremental_classifier_update(
        spark, data_dir, work_dir, name=name
    )
    assert balanced_accuracy(predictions_df.toArrow().to_pandas()) > 0.75
    updates_df = get_latest_updates(read_table(spark, data_dir, "message_updates"))
    before = trained[name]
    after = Classifier.load(workspace(spark, work_dir) / "updated_models" / name)
    assert after.used_features() == before.used_features()
    old_accuracy, new_accuracy = (
        balanced_accuracy(model.score(updates_df).toArrow().to_pandas())
        for model in (before, after)
    )
    assert new_accuracy > old_accuracy


def test_incremental_training_rejects_decision_tree_and_gamma_override(
    spark, data_dir, trained
):
    updates_df = get_latest_updates(read_table(spark, data_dir, "message_updates"))
    with pytest.raises(ValueError, match="decision_tree cannot"):
        train_further(trained["decision_tree"], updates_df)
    with pytest.raises(ValueError, match="gamma"):
        train_further(trained["rbf_svm"], updates_df, gamma=1)


def test_ensembles_preserve_trees_and_can_be_extended_again(
    spark, data_dir, work_dir, verdicts
):
    first_run, second_run = (
        training.extend_tree_ensembles(spark, data_dir, work_dir, **overrides)
        .toArrow()
        .to_pandas()
        for overrides in ({}, {"trees": 3})
    )
    models_dir = workspace(spark, work_dir) / "models"
    for name in training.TREE_ENSEMBLES:
        first, second = (
            run[run.model_name == name]
            .set_index("message_id")
            .loc[verdicts[name].index]
            for run in (first_run, second_run)
        )
        assert (first.old_probability == verdicts[name].score).all()
        assert (second.old_probability == first.probability).all()
        assert (second.old_trees == first.old_trees + first.added_trees).all()
        assert balanced_accuracy(first) >= balanced_accuracy(verdicts[name]) - 0.02
        original, extended = (
            Classifier.load(models_dir / n).model.predictor
            for n in (name, f"{name}_extended")
        )
        if name == "gradient_boosting":
            assert (
                first.added_trees.between(1, 100).all()
                and second.added_trees.between(1, 3).all()
            )
            assert list(extended.trees)[: original.tree_count] == list(original.trees)
        else:
            assert extended.tree_count == original.tree_count + 103
            for before, after in zip(original.groves, extended.groves):
                assert all(
                    map(np.array_equal, vars(before).values(), vars(after).values())
                )


def test_hyperparameter_search_covers_search_space(trained):
    assert len({trial["gamma"] for trial in trained["rbf_svm"].report["trials"]}) > 20
    assert (
        len(
            {
                trial["row_share"]
                for trial in trained["gradient_boosting"].report["trials"]
            }
        )
        > 7
    )


def test_later_job_reuses_tokens_features_and_feature_selection(
    spark, data_dir, work_dir, trainer, trained, monkeypatch
):
    monkeypatch.delattr(Tokenizer, "analyze")
    monkeypatch.delattr(training_set, "fit_features")
    monkeypatch.delattr(training_set, "fit_linear")
    new_trainer = open_trainer(spark, data_dir, work_dir)
    assert new_trainer.data.matrix.size == trainer.data.matrix.size
    assert new_trainer.data.feature_names == trainer.data.feature_names
    assert len(new_trainer.data.selections()[0]) == len(
        trained["linear_svm"].used_features()
    )
    assert (
        new_trainer.selection_alpha == trained["logistic_regression"].setting["alpha"]
    )


def test_search_reports_every_trial_and_is_reproducible_with_seed(spark, tiny_dir):
    def run_search(seed: int):
        return training.tune_logistic_regression(
            spark, tiny_dir, Settings(trials=4, seed=seed)
        )

    first_run = run_search(42).toArrow()
    assert_same_rows(run_search(42), first_run)
    rows = first_run.to_pandas()
    assert (
        len(rows) == 12
        and rows.alpha.between(0.0001, 0.1).all()
        and rows.alpha.nunique() == 4
    )
    assert np.allclose(
        rows.spam_f05, 1.25 * rows.tp / (rows.tp + rows.fp + 0.25 * rows.fold_spam)
    )
    assert rows[rows.is_best].trial.tolist() == [rows.trial[rows.mean_f05.idxmax()]] * 3


def test_early_stopping_trace_ends_five_epochs_after_best_epoch(spark, data_dir, work):
    trace = (
        training.early_stopping_trace(spark, data_dir, work.folder.path)
        .toArrow()
        .to_pandas()
    )
    for loss in ("log", "hinge"):
        epochs = trace[trace.loss_name == loss]
        (best,) = epochs[epochs.is_kept].itertuples()
        assert epochs.epoch.tolist() == list(range(1, best.epoch + 6))
        assert (
            best.validation_accuracy > 0.85 and (work / "early_stopped" / loss).finished
        )


def test_incremental_update_lowers_objective_of_saved_regression(spark, data_dir):
    weights_df = training.incremental_linear_update(spark, data_dir)
    updates_df = get_latest_updates(read_table(spark, data_dir, "message_updates"))
    unpivoted_df = weights_df.selectExpr(
        "feature_name",
        "idf",
        "stack(2, 'old', old_weight, 'new', new_weight) (model_name, weight)",
    )
    tokenizer = open_trainer(spark, data_dir, None).data.tokenizer
    keys = ["message_id", "is_spam"]
    scored = (
        weight_tables.score_all(updates_df, unpivoted_df, tokenizer, keys)
        .toArrow()
        .to_pandas()
    )
    scored["loss"] = np.logaddexp(0, (1 - 2 * scored.is_spam) * scored.margin)
    losses = (
        scored.groupby(["model_name", "is_spam"])
        .loss.mean()
        .groupby("model_name")
        .mean()
    )
    coefficients = (
        unpivoted_df.where("feature_name != 'intercept'").toArrow().to_pandas()
    )
    objective = (
        losses
        + 0.00005 * (coefficients.weight**2).groupby(coefficients.model_name).sum()
    )
    assert objective["new"] < objective["old"]


def test_naive_bayes_updates_are_idempotent_across_overlapping_batches(
    spark, odd_dir, work
):
    model = open_trainer(spark, odd_dir, work.folder.path).saved("naive_bayes")
    for batch in (UPDATES[:5], UPDATES[3:], UPDATES):
        naive_bayes.update(model, small_table(spark, batch, SCHEMAS["message_updates"]))
    actual_df = naive_bayes.class_features(naive_bayes.load_counts(model))
    assert_same_rows(actual_df, run_duckdb_query(odd_dir, "incremental_naive_bayes"))


def test_rejects_invalid_training_rows(spark, odd_dir, tokenizer):
    with pytest.raises(ValueError, match="lack a message or a label"):
        TrainingSet(
            read_table(spark, odd_dir, "messages"), tokenizer
        ).require_both_classes()


def test_saved_models_accept_inline_messages(spark, odd_dir):
    messages = [("win a prize", 1), ("lunch", 0), ("win", 0), (None, 1)]
    assert to_sorted_tuples(scoring.saved_model_accuracy(spark, odd_dir, messages)) == [
        (name, 3, 2, 2 / 3) for name in ("linear_svm", "logistic_regression")
    ]


def test_missing_saved_model_is_reported(spark, odd_dir, tokenizer, caplog):
    scoring.score_saved_models(spark, odd_dir, expected=["ridge"])
    assert "'ridge' is missing" in caplog.text
    weights_df = read_table(spark, odd_dir, "saved_features")
    with pytest.raises(LookupError, match="ridge"):
        weight_tables.to_classifier(weights_df, "ridge", tokenizer)
