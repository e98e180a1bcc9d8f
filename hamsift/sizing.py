"""Size checks for everything that is broadcast or collected."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Lookup tables hold a word or a name and a few numbers per row: about 100 MB at this limit.
MAX_LOOKUP_ROWS = 2_000_000
MAX_MODEL_BYTES = 1 << 30


def pickled_size(value: object) -> int:
    """Return the serialized size of a value in bytes, without copying its arrays."""
    buffers: list = []
    pickled = cloudpickle.dumps(value, 5, buffers.append)
    return len(pickled) + sum(memoryview(buffer).nbytes for buffer in buffers)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model, raising if it is too large to send to the executors safely."""
    if (size := pickled_size(model)) > MAX_MODEL_BYTES:
        raise ValueError(
            f"a model of {size:,} bytes is too large to broadcast; "
            "lower max_tree_rows, landmarks or trials"
        )
    return spark.sparkContext.broadcast(model)


def is_small(rows: DataFrame) -> bool:
    return rows.count() <= MAX_LOOKUP_ROWS


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Count the rows and add a broadcast hint; larger tables use a skew-aware shuffle join."""
    return F.broadcast(rows) if is_small(rows) else rows


def collect_if_small(rows: DataFrame) -> list[Row] | None:
    """Collect all rows to the driver, or return None if they exceed ``MAX_LOOKUP_ROWS``."""
    collected = rows.limit(MAX_LOOKUP_ROWS + 1).collect()
    return collected if len(collected) <= MAX_LOOKUP_ROWS else None


def collect_bounded(rows: DataFrame, description: str) -> list[Row]:
    """Collect a model-sized table, raising instead of truncating if it is too large."""
    collected = collect_if_small(rows)
    if collected is None:
        raise _too_many_rows_error(description)
    return collected


def collect_arrow_bounded(rows: DataFrame, description: str) -> pa.Table:
    """Like ``collect_bounded``, but return an Arrow table and scan all partitions at once."""
    table = rows.limit(MAX_LOOKUP_ROWS + 1).toArrow()
    if len(table) > MAX_LOOKUP_ROWS:
        raise _too_many_rows_error(description)
    return table


def _too_many_rows_error(description: str) -> ValueError:
    return ValueError(
        f"{description}: more than {MAX_LOOKUP_ROWS:,} rows do not fit in one process"
    )


def small_table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a model-sized DataFrame from local rows, using Arrow to avoid Python tasks."""
    spark_schema = StructType.fromDDL(schema)
    records = pa.array(list(rows), pa.struct(to_arrow_schema(spark_schema)))
    return spark.createDataFrame(pa.Table.from_struct_array(records), spark_schema)
