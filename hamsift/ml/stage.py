"""Shared stage utilities: keyword params, persistence and vector column helpers."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any, ClassVar, Self

from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def make_param(name: str, doc: str, converter: Callable[[Any], Any]) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for stages that store all state in params, so Spark can save and load them."""

    defaults: ClassVar[Mapping[str, Any]] = {}

    def __init__(self, **params: Any) -> None:
        super().__init__()
        self._setDefault(**self.defaults)
        self._set(**params)

    def setParams(self, **params: Any) -> Self:
        return self._set(**params)

    def __getitem__(self, name: str) -> Any:
        return self.getOrDefault(name)


def with_vector(df: DataFrame, name: str, values: Column, size: int) -> DataFrame:
    """Add an array as a vector column with size metadata, so later stages need not infer it."""
    vector = array_to_vector(values.cast("array<double>"))
    return df.withColumn(name, vector).withMetadata(
        name, {"ml_attr": {"num_attrs": size}}
    )


def nonzero_entries(vector: Column) -> Column:
    """Return the ``index`` and ``value`` of a dense or sparse vector's non-zero entries, in order."""
    fields = F.unwrap_udt(vector)

    def to_entry(value: Column, i: Column) -> Column:
        return F.struct(
            F.coalesce(fields["indices"][i], i).alias("index"), value.alias("value")
        )

    return F.filter(
        F.transform(fields["values"], to_entry), lambda entry: entry["value"] != 0
    )
