"""Incremental, resumable loading of archives into a message table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hamsift.sizing import broadcast_if_small
from hamsift.sources.parsed import LOADED, REJECTED, SKIPPED, rejected
from hamsift.storage import Output, read_tables


@dataclass(frozen=True)
class IncrementalArchiveLoader:
    """Appends whole archives, identified by the ``key`` columns, to a message table.

    Each batch commits its parsed rows and a manifest of completed archives as one output version.
    The table is the union of the committed versions, so each archive is loaded and recorded
    atomically.
    """

    output: Output
    key: Sequence[str]

    def _read(self, table_name: str) -> DataFrame:
        versions = list(self.output.versions()) or [self.output.current]
        return read_tables([version / table_name for version in versions])

    def messages(self) -> DataFrame:
        return (
            self._read("rows")
            .filter(F.col("status") == LOADED)
            .drop("status", "reason", "raw")
        )

    def quarantine(self) -> DataFrame:
        return rejected(self._read("rows"))

    def finished_archives(self) -> DataFrame:
        """Return one row per committed archive with its skipped, rejected and loaded row counts."""
        return self._read("archives")

    def unfinished(self, df: DataFrame) -> DataFrame:
        """Return the rows whose archive has not been committed yet."""
        if not self.output.finished:
            return df
        committed_keys = broadcast_if_small(self.finished_archives().select(*self.key))
        return df.join(committed_keys, list(self.key), "left_anti")

    def add(self, archives: DataFrame, parsed: DataFrame) -> None:
        """Commit ``archives``, including empty ones; ``parsed`` must contain all of their rows."""
        status = F.col("status")
        counts = (
            F.count(status).alias("input_rows"),
            *(
                F.count_if(status == name).alias(name)
                for name in (SKIPPED, REJECTED, LOADED)
            ),
            F.count_if((status == LOADED) & (F.col("is_spam") == 1)).alias("spam"),
        )
        with self.output.new_version() as version:
            written = (version / "rows").write_table(parsed)
            combined = written.unionByName(
                archives.select(*self.key), allowMissingColumns=True
            )
            (version / "archives").write_table(combined.groupBy(*self.key).agg(*counts))
