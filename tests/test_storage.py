"""Tests for output storage, settings and the CLI."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest

from hamsift import Settings, sizing
from hamsift.__main__ import main
from hamsift.session import map_concurrently
from hamsift.storage import (
    Location,
    new_scratch_location,
    stage,
    staging,
    successive_tables,
    temporary_tables,
)
from tests.helpers import to_sorted_tuples


def test_failed_write_keeps_previous_version_current(spark, work):
    assert not work.finished
    with pytest.raises(FileNotFoundError):
        work.read()
    work.write(spark.range(2))
    with pytest.raises(OSError), work.new_version() as version:
        version.write_table(spark.range(5))
        raise OSError("stopped")
    assert work.read_or_write(lambda: pytest.fail("built again")).count() == 2
    work.write(spark.range(3))
    assert work.read().count() == 3


def test_empty_partitioned_table_preserves_schema(spark, work):
    empty_df = spark.range(0).selectExpr("'x' AS part", "id")
    assert work.write(empty_df, ["part"]).dtypes == empty_df.dtypes


def test_scratch_location_is_under_shared_checkpoint_dir(spark):
    scratch_dir = new_scratch_location(spark).path
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_dir.startswith(checkpoint_dir)


def test_scratch_location_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_location(SimpleNamespace(sparkContext=context, conf={}))


def test_large_tables_are_neither_broadcast_nor_collected(spark, monkeypatch):
    monkeypatch.setattr(sizing, "MAX_LOOKUP_ROWS", 3)
    small_df = spark.range(3)
    large_df = spark.range(4)
    assert sizing.broadcast_if_small(small_df) is not small_df
    assert sizing.broadcast_if_small(large_df) is large_df
    assert len(sizing.collect_bounded(small_df, "numbers")) == 3
    with pytest.raises(ValueError, match="numbers"):
        sizing.collect_bounded(large_df, "numbers")


def test_example_settings_file_matches_defaults():
    assert Settings.from_file(Path(__file__).parents[1] / "settings.toml") == Settings()


@pytest.mark.parametrize(
    "line",
    [
        'feature_selector = "chi2"',
        "use_sms = false",
        "test_share = 1.0",
        "trials = 0",
        "sede = 1",
    ],
)
def test_invalid_settings_are_rejected(tmp_path, line):
    (tmp_path / "settings.toml").write_text(line)
    with pytest.raises(ValueError):
        Settings.from_file(tmp_path / "settings.toml")


def test_cli_forwards_extra_arguments_to_job(spark):
    calls = []

    def job(
        spark, data_dir: str, path: str | None = None, places: int = 10, messages=None
    ):
        """Record the call arguments."""
        calls.append((path, places, messages))
        return spark.range(0)

    extra_args = [
        "--with",
        "path=2025",
        "--with",
        "places=3",
        "--with",
        'messages=["a=b"]',
    ]
    main(["job", "tables", *extra_args], {"job": job})
    for invalid_arg in ("places", "places=many", "unknown=1", "data_dir=other"):
        with pytest.raises(SystemExit):
            main(["job", "tables", "--with", invalid_arg], {"job": job})
    assert calls == [("2025", 3, ["a=b"])]


def list_data_files(df) -> list[Path]:
    files = [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]
    assert files
    return files


def test_staging_cleanup_preserves_outputs_and_other_jobs_tables(spark, work):
    def stage_table(num_rows: int = 3) -> list[Path]:
        return list_data_files(stage(spark.range(num_rows)))

    retained_files = stage_table()
    with staging(spark), ThreadPoolExecutor() as other_job_pool:
        outer_files = sum(map_concurrently(spark, stage_table, [1, 2]), [])
        with pytest.raises(OSError), staging(spark):
            inner_files = stage_table()
            raise OSError("stopped")
        outer_files += stage_table()
        retained_files += (
            list_data_files(work.write(spark.range(3)))
            + other_job_pool.submit(stage_table).result()
        )
        assert all(map(Path.exists, outer_files)) and not any(
            map(Path.exists, inner_files)
        )
    assert all(map(Path.exists, retained_files + stage_table())) and not any(
        map(Path.exists, outer_files)
    )


def test_cli_deletes_staged_tables_after_writing_result(spark, tmp_path):
    staged_files = []

    def stage_numbers(spark, data_dir):
        """Stage and return a three-row DataFrame."""
        staged_files.extend(list_data_files(df := stage(spark.range(3))))
        return df

    main(
        ["numbers", str(tmp_path), "--output", str(tmp_path / "result")],
        {"numbers": stage_numbers},
    )
    assert to_sorted_tuples(spark.read.parquet(str(tmp_path / "result"))) == [
        (0,),
        (1,),
        (2,),
    ]
    assert not any(map(Path.exists, staged_files))


def test_temporary_tables_are_deleted_only_when_their_context_exits(spark):
    with temporary_tables(spark) as write_outer:
        outer_files = list_data_files(write_outer(spark.range(3)))
        with pytest.raises(OSError), temporary_tables(spark) as write_inner:
            inner_files = list_data_files(write_inner(spark.range(3)))
            raise OSError("stopped")
        assert (
            all(map(Path.exists, outer_files))
            and inner_files
            and not any(map(Path.exists, inner_files))
        )
    assert not any(map(Path.exists, outer_files))


def test_successive_tables_retains_only_latest_table(spark):
    with successive_tables(spark) as write_next:
        first_df = write_next(spark.range(3))
        first_files = first_df.inputFiles()
        second_df = write_next(first_df.selectExpr("id + 1 AS id"))
        assert not any(Location(spark, file).exists() for file in first_files)
        assert sorted(row.id for row in second_df.collect()) == [1, 2, 3]
    assert not any(Location(spark, file).exists() for file in second_df.inputFiles())
