"""Tests for the feature engineering stages in ``pyspark.ml`` pipelines."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier, LinearSVC, NaiveBayes
from pyspark.ml.feature import HashingTF, MaxAbsScaler, RegexTokenizer, VectorSlicer
from pyspark.ml.linalg import Vectors
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

from hamsift.functions.extra_rules import LETTER_RUNS, checksum_detectors
from hamsift.functions.vectors import normalize_rows
from hamsift.ml import chains
from hamsift.ml.evaluation import MeasureEvaluator
from hamsift.ml.reduction import StrongFeatureSelector, SvdReducer
from hamsift.ml.text import DetectorVectorizer, MessageTokenizer, TermVectorizer
from hamsift.ml.weights import ClassBalancer
from hamsift.plans.own_parts import train_with_own_classifier
from hamsift.sizing import small_table
from hamsift.storage import workspace
from tests.helpers import (
    assert_same_rows,
    run_duckdb_query,
    stored,
    to_sorted_tuples,
    write_tables,
)
from tests.odd_rows import HOLDOUT

LABELLED = [
    ("Win 125 prizes", 1),
    ("win £5 now", 1),
    ("lunch now", 0),
    ("at 123", 0),
    ("", 0),
]


@pytest.fixture(scope="module")
def labelled(spark):
    return small_table(
        spark, [*LABELLED, (None, 0)], "message string, is_spam int"
    ).coalesce(1)


@pytest.fixture(scope="module", params=["odd_dir", "data_dir"])
def fitted(request, spark, tmp_path_factory):
    """Run the training job and return its input directory, saved pipeline location and result."""
    input_dir = request.getfixturevalue(request.param)
    work_dir = str(tmp_path_factory.mktemp("chain"))
    result = train_with_own_classifier(spark, input_dir, work_dir).toArrow()
    return input_dir, workspace(spark, work_dir) / "chain", result


def sql_feature_names(input_dir: str) -> list[str]:
    names = run_duckdb_query(input_dir, "fitted_features")["feature_name"].to_pylist()
    return sorted(names, key=lambda name: (name.startswith("Custom"), name))


def test_saved_pipeline_scores_in_new_session_without_training_data(
    spark, odd_dir, tmp_path
):
    work_dir = str(tmp_path / "work")
    output_path = str(tmp_path / "result")
    expected_df = train_with_own_classifier(
        spark, odd_dir, work_dir, classifier=LinearSVC(maxIter=3)
    )
    holdout_only_dir = write_tables(tmp_path / "tables", holdout_messages=HOLDOUT)
    command = [
        sys.executable,
        "-m",
        "hamsift",
        "train_with_own_classifier",
        holdout_only_dir,
    ]
    options = ["--work-dir", work_dir, "--output", output_path, "--master", "local[1]"]
    subprocess.run([*command, *options], cwd=Path(__file__).parents[1], check=True)
    assert_same_rows(spark.read.parquet(output_path), expected_df)
    assert expected_df.filter("probability IS NULL").count() == expected_df.count() > 0


def test_builtin_stages_compose_with_custom_stages(labelled, tmp_path):
    stages = [
        RegexTokenizer(inputCol="message", outputCol="tokens"),
        TermVectorizer(longestTerm=1, minDocShare=0.4),
        MaxAbsScaler(inputCol="term_tfidf", outputCol="scaled"),
        VectorSlicer(inputCol="scaled", outputCol="sliced", indices=[1]),
    ]
    tree = DecisionTreeClassifier()
    chains.build_pipeline(stages, tree).save(str(tmp_path / "unfitted"))
    model = Pipeline.load(str(tmp_path / "unfitted")).fit(labelled.dropna())
    assert not tree.isSet("labelCol") and chains.get_classifier(model).depth == 1
    assert chains.feature_names(model, "scaled") == ["TF-IDF__now", "TF-IDF__win"]
    assert chains.feature_names(model) == ["TF-IDF__win"]
    unlabelled_df = labelled.dropna().drop("is_spam")
    assert (
        "prediction"
        not in chains.get_feature_stages(model).transform(unlabelled_df).columns
    )
    assert to_sorted_tuples(
        model.transform(unlabelled_df).select("message", "prediction")
    ) == sorted(LABELLED)

    hashing_stages = [
        MessageTokenizer(),
        HashingTF(inputCol="tokens", outputCol="slots", numFeatures=64),
    ]
    with pytest.raises(ValueError, match="no names"):
        chains.feature_names(
            chains.build_pipeline(hashing_stages, NaiveBayes()).fit(labelled)
        )


def test_params_control_stage_output(labelled):
    tokenizer = MessageTokenizer(droppedWords=["win"])
    single_row_df = labelled.limit(1)
    assert tokenizer.transform(single_row_df).first().tokens == ["prize"]
    assert tokenizer.transform(
        single_row_df, {tokenizer.stemming: False}
    ).first().tokens == ["prizes"]
    tokens_df = tokenizer.setParams(rule=LETTER_RUNS, droppedWords=[]).transform(
        labelled
    )

    vectorizer = TermVectorizer(maxDocShare=0.2)
    bigrams = ["lunch now", "win now", "win prizes"]
    assert vectorizer.fit(tokens_df)["vocabulary"] == sorted(
        ["at", "lunch", "prizes", *bigrams]
    )
    empty_vocab_model = vectorizer.fit(tokens_df, {vectorizer.minDocShare: 0.2})
    assert len(empty_vocab_model.transform(tokens_df).first().term_tfidf) == 0
    with pytest.raises(ValueError, match="minDocShare"):
        TermVectorizer(minDocShare=0.6).fit(tokens_df)


def test_custom_detectors_and_class_weights_save_load_round_trip(labelled, work):
    stages = [DetectorVectorizer(detectors=checksum_detectors()), ClassBalancer()]
    chains.save_pipeline(Pipeline(stages=stages).fit(labelled), work)
    model = chains.load_pipeline(work)
    names = chains.feature_names(model, "detector_tfidf")
    assert names == ["Custom TF-IDF__[CURRENCY_OR_CHECKSUM]"]
    for row in model.transform(labelled).collect():
        assert row.detector_tfidf[0] == pytest.approx(row.is_spam * (np.log(7 / 3) + 1))
        assert row.weight == (1.5 if row.is_spam else 0.75)


@pytest.mark.parametrize(("labels", "rows"), [((0, 0), 0), ((0, 1), 1)])
def test_pipeline_requires_both_classes_but_allows_empty_vocabulary(
    spark, tmp_path, labels, rows
):
    messages = [(i, "!" * i, "sms", label) for i, label in enumerate(labels)]
    input_dir = write_tables(
        tmp_path, messages=messages, holdout_messages=[(9, "hi", None, None)]
    )
    assert (
        to_sorted_tuples(train_with_own_classifier(spark, input_dir))
        == [(9, None, 1, [], [], 0.5, 0)] * rows
    )


def test_cross_validator_tunes_stage_with_measure_evaluator(spark):
    tokens_expr = "if(id % 4 = 0, array('now', 'win'), array('win', 'now')) AS tokens"
    df = spark.range(24, numPartitions=1).selectExpr(
        tokens_expr, "int(id % 4 = 0) AS is_spam"
    )
    vectorizer = TermVectorizer(maxDocShare=1)
    cv_model = CrossValidator(
        estimator=chains.build_pipeline([vectorizer], NaiveBayes()),
        estimatorParamMaps=ParamGridBuilder()
        .addGrid(vectorizer.longestTerm, [1, 2])
        .build(),
        evaluator=MeasureEvaluator(measure="roc_area"),
        numFolds=2,
        seed=1,
    ).fit(df)
    assert cv_model.avgMetrics == [0.5, 1]
    assert "TF-IDF__now win" in chains.feature_names(cv_model.bestModel)


def test_feature_selector_and_svd_reducer_save_load_round_trip(spark, work):
    dense = np.random.default_rng(1).random((60, 5)) * [1, 1, 0, 1, 1]
    rows = [(Vectors.dense(row), int(row[3] > row[0])) for row in dense]
    df = spark.createDataFrame(rows, ["features", "is_spam"]).coalesce(1).cache()
    chains.save_pipeline(
        Pipeline(stages=[StrongFeatureSelector(), SvdReducer(k=2)]).fit(df), work
    )
    model = chains.load_pipeline(work)
    selected, reduced = map(
        np.array, zip(*model.transform(df)["selected", "reduced"].collect())
    )
    projected = dense @ np.linalg.svd(dense).Vh[:2].T
    assert np.array_equal(selected, dense[:, [0, 3]])
    assert np.allclose(np.abs(reduced), np.abs(normalize_rows(projected)))
    assert chains.feature_names(model, "reduced") == ["component 0", "component 1"]
