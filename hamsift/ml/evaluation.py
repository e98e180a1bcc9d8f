"""Built-in and custom metrics for Spark's ``CrossValidator`` and other tuning tools."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import TypeConverters as Types
from pyspark.ml.param.shared import HasLabelCol, HasProbabilityCol, HasRawPredictionCol
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hamsift.functions.measures import NAN
from hamsift.ml.stage import Stage, make_param
from hamsift.models.criteria import DataFrameMetric, resolve_metric
from hamsift.models.parts import MIN_PROBABILITY
from hamsift.models.passes import Sums, add_up
from hamsift.session import ship_package


class MeasureEvaluator(
    Stage, HasLabelCol, HasProbabilityCol, HasRawPredictionCol, Evaluator
):
    """Evaluates a classifier's output with a metric from ``hamsift.models.criteria``.

    The decision value is the log odds if there are probabilities, else the raw prediction for spam.
    Rows without one, or without a label of 0 or 1, are dropped; the result is NaN if none remain.
    The evaluator can be saved only if ``measure`` is the name of a built-in metric.
    """

    measure = make_param(
        "measure", "a Measure, or the name of a ready one", Types.identity
    )
    defaults = {"labelCol": "is_spam", "measure": "f05"}

    def isLargerBetter(self) -> bool:
        return resolve_metric(self["measure"]).maximise

    def _decision(self, dataset: DataFrame) -> Column:
        has_probability = self["probabilityCol"] in dataset.columns
        score_col = self["probabilityCol" if has_probability else "rawPredictionCol"]
        is_vector = isinstance(dataset.schema[score_col].dataType, VectorUDT)
        spam_score = (
            vector_to_array(F.col(score_col))[1]
            if is_vector
            else F.col(score_col).cast("double")
        )
        if has_probability:
            return F.ln(
                (spam_score + MIN_PROBABILITY) / (1 - spam_score + MIN_PROBABILITY)
            )
        return spam_score

    def _evaluate(self, dataset: DataFrame) -> float:
        metric = resolve_metric(self["measure"])
        label = F.col(self["labelCol"])
        scored_df = (
            dataset.filter(label.isin(0, 1))
            .select(
                label.cast("int").alias("is_spam"),
                self._decision(dataset).alias("score"),
            )
            .dropna()
        )
        if isinstance(metric, DataFrameMetric):
            result = metric.query(
                scored_df.withColumn("model_name", F.lit("model"))
            ).first()
            return result[1] if result else NAN

        def aggregate_batch(
            batch: pa.RecordBatch, _: None
        ) -> Iterator[tuple[int, Sums]]:
            yield 0, (metric.sums(*(column.to_numpy() for column in batch.columns)),)

        ship_package(dataset.sparkSession)
        totals = add_up(
            scored_df,
            scored_df.rdd.getNumPartitions(),
            aggregate_batch,
            None,
            metric.size,
        )
        return float(metric.finish(*totals[0])) if totals else NAN
