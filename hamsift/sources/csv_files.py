"""Lossless CSV reading and writing for message tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hamsift.sources.tables import MESSAGE_SCHEMA
from hamsift.storage import Output, materialize

# Nulls are written as empty fields, and empty strings as a pair of quotes.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    # Defaults to NUL, which the reader then drops when it appears next to a quote.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files cannot be split across tasks, so cap their size.
_ROWS_PER_FILE = 1_000_000
_CORRUPT_RECORD_COLUMN = "misfit_record"


def write_csv(df: DataFrame, output: Output) -> str:
    """Write the rows as CSV to a new version of the output and return its directory."""
    with output.new_version() as version:
        writer = df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE)
        writer.csv(version.path, lineSep="\n", emptyValue='""')
    return version.path


def read_csv(
    spark: SparkSession, path: str, schema: str = MESSAGE_SCHEMA
) -> tuple[DataFrame, DataFrame]:
    """Return the records that match the schema and the raw text of the corrupt records."""
    reader = spark.read.schema(f"{schema}, {_CORRUPT_RECORD_COLUMN} string").options(
        **_CSV_OPTIONS
    )
    records = materialize(
        reader.csv(
            str(path),
            multiLine=True,
            lineSep="\n",
            # Use a random null sentinel; with the default, empty messages would be read as null.
            nullValue=uuid.uuid4().hex,
            columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
            enforceSchema=False,
        )
    )
    is_corrupt = F.col(_CORRUPT_RECORD_COLUMN).isNotNull()
    return records.filter(~is_corrupt).drop(_CORRUPT_RECORD_COLUMN), records.filter(
        is_corrupt
    ).select(_CORRUPT_RECORD_COLUMN)
