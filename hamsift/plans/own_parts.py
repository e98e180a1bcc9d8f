"""Training jobs that accept custom components: any Spark ML classifier, or Python text rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hamsift.functions.detectors import Detector, count_matches
from hamsift.functions.extra_rules import LETTER_RUNS, checksum_detectors
from hamsift.functions.text import Splitter
from hamsift.ml import chains
from hamsift.ml.stage import nonzero_entries
from hamsift.models.classifier import Classifier
from hamsift.models.trainer import Trainer
from hamsift.models.training_set import TrainingSet
from hamsift.operators.corpus import input_summary
from hamsift.operators.features import DETECTOR_PREFIX
from hamsift.operators.tokens import Tokenizer
from hamsift.plans.inputs import read_texts, read_tokenizer, read_training_texts
from hamsift.settings import DEFAULTS, Settings
from hamsift.sizing import collect_bounded, small_table
from hamsift.storage import materialize, workspace

__all__ = ["train_with_own_classifier", "train_with_own_text_rules"]

_PIPELINE_RESULT_SCHEMA = (
    "message_id bigint, is_spam int, feature_count int, feature_indices array<int>, "
    "feature_values array<double>, probability double, predicted int"
)


def _build_logistic_regression() -> LogisticRegression:
    return LogisticRegression(
        regParam=1e-4, standardization=False, maxIter=1000, tol=1e-7
    )


def train_with_own_classifier(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
    classifier: Estimator | None = None,
) -> DataFrame:
    """Fit, save and apply a pipeline of text feature stages and a ``pyspark.ml`` classifier.

    The classifier defaults to logistic regression. A pipeline already saved in the work directory
    is loaded instead of refit. Returns the test messages with their features and predictions.
    """
    output = workspace(spark, work_dir) / "chain"
    if not output.finished:
        train_df = materialize(read_training_texts(spark, data_dir))
        if not input_summary(train_df).first().is_trainable:
            return small_table(spark, [], _PIPELINE_RESULT_SCHEMA)
        stopwords_df = read_tokenizer(spark, data_dir, settings, work_dir).dropped_words
        stopwords = sorted(
            row.word for row in collect_bounded(stopwords_df, "names and stopwords")
        )
        stages = chains.text_features(stopwords, settings)
        pipeline = chains.build_pipeline(
            stages, classifier or _build_logistic_regression()
        )
        chains.save_pipeline(pipeline.fit(train_df), output)

    model = chains.load_pipeline(output)
    scored_df = model.transform(read_texts(spark, data_dir, "holdout_messages"))
    return scored_df.withColumn("entries", nonzero_entries(F.col("features"))).select(
        "message_id",
        "is_spam",
        F.lit(len(chains.feature_names(model, "features"))).alias("feature_count"),
        F.col("entries.index").alias("feature_indices"),
        F.col("entries.value").alias("feature_values"),
        chains.spam_probability(model).alias("probability"),
        F.col(chains.get_classifier(model).getPredictionCol())
        .cast("int")
        .alias("predicted"),
    )


def train_with_own_text_rules(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
    name: str = "naive_bayes",
    tokenizer_rule: str = LETTER_RUNS,
    detectors: Sequence[Detector] | None = None,
) -> DataFrame:
    """Train, save and apply the named classifier using a custom Python tokenizer and detectors.

    By default, tokens are sequences of letters and the detectors match numbers with a valid check
    digit. Returns the test messages with the selected detector's match count and the predictions.
    """
    models_dir = workspace(spark, work_dir) / "models_with_own_rules"
    if not (models_dir / name).finished:
        detectors = detectors or checksum_detectors(settings.currencies)
        tokenizer = Tokenizer.from_rule(
            spark, tokenizer_rule, Splitter.of(settings), detectors
        )
        train_df = read_training_texts(spark, data_dir)
        needs_tuning = name != "naive_bayes"
        Trainer(
            TrainingSet(train_df, tokenizer, settings, needs_tuning), models_dir
        ).saved(name)

    classifier = Classifier.load(models_dir / name)
    by_feature = {
        DETECTOR_PREFIX + det.name: det for det in classifier.tokenizer.detectors
    }
    (detector,) = (
        by_feature[feat] for feat in classifier.feature_names if feat in by_feature
    )
    match_counts = count_matches(
        F.col("message"), [detector], classifier.tokenizer.splitter
    )
    test_df = read_texts(spark, data_dir, "holdout_messages").select(
        "message_id",
        "is_spam",
        F.lit(detector.name).alias("detector"),
        match_counts[0].alias("detector_count"),
        "message",
    )
    return classifier.score(test_df).filter(~F.isnan(classifier.score_name))
