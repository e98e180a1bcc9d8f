"""Helpers to start a Spark session and make this package importable in its Python workers."""

from __future__ import annotations

import gc
import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import cache
from pathlib import Path
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from hamsift.storage import Location, new_scratch_location

Item = TypeVar("Item")
Result = TypeVar("Result")

_MALLOC_THRESHOLD_BYTES = 8 << 20

_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def start_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Unspecified options fall back to the cluster defaults."""
    builder = SparkSession.builder.appName("hamsift")
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return builder.config(map={**defaults, **(options or {})}).getOrCreate()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, unless loaded from an archive."""
    pkg_dir = Path(__file__).parent
    app_id = spark.sparkContext.applicationId
    with _ship_lock:
        if app_id in _shipped_app_ids or not pkg_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in sorted(pkg_dir.rglob("*.py")):
                archive.writestr(
                    source.relative_to(pkg_dir.parent).as_posix(), source.read_bytes()
                )
        target = Location(spark, f"{new_scratch_location(spark).path}.zip")
        target.write_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(target.uri())
        _shipped_app_ids.add(app_id)


@cache
def settle_worker() -> None:
    """Reduce worker GC and allocation overhead, which can dominate short tasks. Call from a task.

    Spark runs a full garbage collection after every Python task; freezing excludes the loaded
    libraries from it. glibc returns freed arrays to the OS, causing page faults on reallocation,
    until a larger block has been freed, so one is allocated and freed up front.
    """
    gc.freeze()
    large_block = bytes(_MALLOC_THRESHOLD_BYTES)
    del large_block


def map_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    threads: int = 4,
) -> list[Result]:
    """Run an independent Spark job per item in a thread pool, to use otherwise idle task slots."""
    with ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run the jobs concurrently and return their results in order."""
    return map_concurrently(spark, lambda job: job(), jobs, len(jobs))
