from __future__ import annotations

import os
from pathlib import Path

import pytest

from hamsift.plans.inputs import read_tokenizer
from hamsift.session import start_session
from hamsift.storage import workspace
from tests.helpers import write_tables
from tests.odd_rows import TABLES


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        # Use a non-UTC time zone to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = start_session("local[*]", options)
    session.sparkContext.setLogLevel("OFF")
    return session


def _generated_data_dir(scale: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return _generated_data_dir("sf0.001")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _generated_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **TABLES)


@pytest.fixture(scope="session")
def tokenizer(spark, odd_dir):
    return read_tokenizer(spark, odd_dir)


@pytest.fixture
def as_on_a_cluster(spark):
    """Disable partition coalescing and automatic broadcast joins to mimic large shuffles."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def work(spark, tmp_path):
    return workspace(spark, str(tmp_path / "work"))
