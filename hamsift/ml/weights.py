"""A stage that computes balanced class weights for training."""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.param import TypeConverters as Types
from pyspark.ml.param.shared import HasLabelCol, HasWeightCol
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hamsift.ml.stage import Stage, make_param
from hamsift.sizing import collect_bounded


class _ClassBalancerParams(Stage, HasLabelCol, HasWeightCol):
    defaults = {"labelCol": "is_spam", "weightCol": "weight"}


class ClassBalancer(_ClassBalancerParams, Estimator):
    """Computes each class's weight as ``num_rows / (num_classes * class_count)``."""

    def _fit(self, dataset: DataFrame) -> ClassBalancerModel:
        labels_df = dataset.select(
            F.col(self["labelCol"]).cast("double").alias("label")
        ).dropna()
        counts = dict(
            sorted(collect_bounded(labels_df.groupBy("label").count(), "classes"))
        )
        weights = [
            sum(counts.values()) / (len(counts) * count) for count in counts.values()
        ]
        return self._copyValues(ClassBalancerModel(labels=[*counts], weights=weights))


class ClassBalancerModel(_ClassBalancerParams, Model):
    """Adds each row's class weight, or 0 for unseen labels. A no-op without a label column."""

    labels = make_param("labels", "the labels seen in training", Types.toListFloat)
    weights = make_param("weights", "the weight of each", Types.toListFloat)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if self["labelCol"] not in dataset.columns:
            return dataset
        class_weights = zip(self["labels"], self["weights"])
        cases = (
            F.when(F.col(self["labelCol"]) == label, weight)
            for label, weight in class_weights
        )
        return dataset.withColumn(self["weightCol"], F.coalesce(*cases, F.lit(0.0)))
