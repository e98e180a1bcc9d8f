"""Tests for fitting an ML pipeline on synthetic messages."""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from hamsift.ml import chains
from hamsift.sizing import small_table


def test_pipeline_reads_each_message_once_and_matches_standard_pipeline(spark):
    messages = [
        ("win cash $500", 1),
        ("lunch today", 0),
        ("lunch cash", 0),
        ("win 900", 1),
    ]
    df = small_table(spark, messages, "message string, is_spam int")
    read_count = spark.sparkContext.accumulator(0)
    instrumented_df = df.withColumn(
        "message", F.udf(lambda text: read_count.add(1) or text)("message")
    )
    pipeline = chains.build_pipeline(
        chains.text_features(), LogisticRegression(maxIter=3)
    )
    actual = chains.get_classifier(pipeline.fit(instrumented_df))
    assert read_count.value == len(messages)
    expected = chains.get_classifier(Pipeline(stages=pipeline.getStages()).fit(df))
    assert np.allclose(actual.coefficients.toArray(), expected.coefficients.toArray())
