"""Dimensionality reduction stages: feature selection and truncated SVD."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.param import TypeConverters as Types
from pyspark.ml.param.shared import (
    HasInputCol,
    HasLabelCol,
    HasOutputCol,
    HasRegParam,
    HasSeed,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hamsift.functions import vectors
from hamsift.ml.stage import Stage, nonzero_entries, make_param, with_vector
from hamsift.models.learners import DEFAULT_COMPONENTS
from hamsift.models.sparse import SparseRows
from hamsift.models.training_set import SELECTION_ALPHA
from hamsift.operators.wide_svd import decompose
from hamsift.session import ship_package
from hamsift.settings import DEFAULTS
from hamsift.sizing import MAX_LOOKUP_ROWS, broadcast_model


class StrongFeatureSelector(
    Stage, HasInputCol, HasOutputCol, HasLabelCol, HasRegParam, Estimator
):
    """Selects features whose logistic regression coefficient has at least the mean magnitude."""

    defaults = {
        "inputCol": "features",
        "outputCol": "selected",
        "labelCol": "is_spam",
        "regParam": SELECTION_ALPHA,
    }

    def _fit(self, dataset: DataFrame) -> VectorSlicer:
        regression = LogisticRegression(
            featuresCol=self["inputCol"],
            labelCol=self["labelCol"],
            regParam=self["regParam"],
            standardization=False,
        )
        magnitudes = np.abs(regression.fit(dataset).coefficients.toArray())
        selected = np.flatnonzero(
            magnitudes >= min(magnitudes.mean(), magnitudes.max())
        ).tolist()
        return VectorSlicer(
            inputCol=self["inputCol"], outputCol=self["outputCol"], indices=selected
        )


class _SvdReducerParams(Stage, HasInputCol, HasOutputCol):
    defaults = {"inputCol": "features", "outputCol": "reduced"}


class SvdReducer(_SvdReducerParams, HasSeed, Estimator):
    """Fits a truncated SVD. Unlike ``PCA``, it does not centre sparse input."""

    k = make_param(
        "k", "the number of components; fewer if the rank is lower", Types.toInt
    )
    defaults = {
        **_SvdReducerParams.defaults,
        "k": DEFAULT_COMPONENTS,
        "seed": DEFAULTS.seed,
    }

    def _fit(self, dataset: DataFrame) -> SvdReducerModel:
        entries = nonzero_entries(F.col(self["inputCol"])).alias("entries")
        indexed_df = dataset.select(
            F.monotonically_increasing_id().alias("row"), entries
        )
        matrix_df = indexed_df.select(
            "row", F.inline("entries").alias("column", "value")
        )
        singular_values, loadings_df = decompose(matrix_df, self["k"], self["seed"])
        if not 0 < loadings_df.count() * len(singular_values) <= 8 * MAX_LOOKUP_ROWS:
            raise ValueError(
                "a stage must hold some loadings, but few enough for one process"
            )
        feature_indices, loadings = loadings_df.toArrow().sort_by("column").columns
        model = SvdReducerModel(
            singularValues=singular_values.tolist(),
            features=feature_indices.to_pylist(),
            loadings=loadings.combine_chunks().flatten().to_pylist(),
        )
        return self._copyValues(model)


class SvdReducerModel(_SvdReducerParams, Model):
    """Projects each row onto the components and L2-normalises it; zero vectors stay zero."""

    singularValues = make_param(
        "singularValues", "those of the components", Types.toListFloat
    )
    features = make_param(
        "features", "the places that any training row filled", Types.toListInt
    )
    loadings = make_param(
        "loadings", "by feature, then by component", Types.toListFloat
    )

    @property
    def featureNames(self) -> list[str]:
        return [f"component {i}" for i in range(len(self["singularValues"]))]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        # The extra all-zero row handles feature indices beyond those seen in training.
        projection = np.zeros((max(self["features"]) + 2, len(self["singularValues"])))
        projection[self["features"]] = np.reshape(
            self["loadings"], (-1, projection.shape[1])
        )
        ship_package(dataset.sparkSession)
        projection_bc = broadcast_model(dataset.sparkSession, projection)

        @F.arrow_udf("array<double>")
        def project(indices: pa.Array, values: pa.Array) -> pa.Array:
            rows = SparseRows.from_arrow(indices, values, len(projection_bc.value))
            rows.columns.clip(max=rows.width - 1, out=rows.columns)
            return vectors.to_list_array(
                vectors.normalize_rows(rows @ projection_bc.value)
            )

        entries = nonzero_entries(F.col(self["inputCol"]))
        projected = project(entries["index"], entries["value"])
        return with_vector(dataset, self["outputCol"], projected, projection.shape[1])
