"""Shared fixtures for the Spark session and the three test datasets."""

import os
from pathlib import Path

import pytest

from stageledger.session import build_session
from tests import made_up_tables
from tests.support import settings


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with daylight saving time to expose time zone dependencies."""
    overrides = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("stageledger tests", overrides)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of realistic sample tables with a few thousand rows."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write small tables of mostly edge-case values, with one hot key holding a third of the rows."""
    return made_up_tables.write(
        made_up_tables.generate_edge_case_rows(seed=1),
        tmp_path_factory.mktemp("awkward"),
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Write a dataset in which every table is empty."""
    return made_up_tables.write({}, tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    """Parametrize a test over both non-empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def salted(spark, monkeypatch):
    """Disable automatic broadcast joins and lower the hot-key threshold to a few rows."""
    monkeypatch.setattr("stageledger.operators.joins.ROWS_PER_SHARD", 5)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
