"""Shared fixtures: a session-scoped SparkSession and the input tables for query tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from chunkwell import SETTINGS, Store, prepare_session
from tests.odd_tables import write_edge_case_tables
from tests.support import Tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with DST, which must not affect stored timestamps."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
        "spark.ui.showConsoleProgress": "false",
        "spark.buffer.pageSize": "1m",
    }
    builder = SparkSession.builder.master("local[*,2]").config(map=SETTINGS | settings)
    session = builder.getOrCreate()
    prepare_session(session)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> Tables:
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder)
    return Tables(folder)


@pytest.fixture(scope="session")
def sample() -> Tables:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return Tables(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins to exercise the join strategies used for large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(params=["odd", "sample"])
def tables(request) -> Tables:
    if request.param == "odd":
        request.getfixturevalue("no_broadcast")
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))
