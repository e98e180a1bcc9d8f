"""Helpers for building small input tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hamsift.plans.sql import build_statement
from hamsift.sources.tables import SCHEMAS


def at_hour(hours: float) -> datetime:
    return datetime(2025, 3, 3, tzinfo=UTC) + timedelta(hours=hours)


def arrow_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write the tables as Parquet and return the directory. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def stored(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_duckdb_query(data_dir: str, name: str) -> pa.Table:
    """Run the named SQL file in DuckDB and return the result."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return pa.table(conn.sql(build_statement(name)))


def _strip_timezone(value: object) -> object:
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def to_sorted_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, sorted by their non-float columns."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*(map(_strip_timezone, column.to_pylist()) for column in table.columns))
    key_indices = [
        i
        for i, field in enumerate(table.schema)
        if not pa.types.is_floating(field.type)
    ]
    return sorted(rows, key=lambda row: [(row[i] is None, row[i]) for i in key_indices])


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    assert actual.schema.names == expected.schema.names
    left = to_sorted_tuples(actual)
    right = to_sorted_tuples(expected)
    mismatches = [
        (a, b) for a, b in zip(left, right) if not all(map(_values_match, a, b))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, such as {str(mismatches[0])[:1000]}"
    assert len(left) == len(right)


def balanced_accuracy(predictions: pd.DataFrame) -> float:
    """Return the mean of ham recall and spam recall."""
    return (
        sum(
            (predictions.predicted[predictions.is_spam == y] == y).mean()
            for y in (0, 1)
        )
        / 2
    )
