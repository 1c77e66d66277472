"""Shared fixtures: one local session per test run, table folders from
TEST_DATA_DIR (the folder holding sf0.001, sf0.01 and sf0.1)."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from compare import data_root
from orbitguard.session import build_session
from orbitguard.sources.tables import SCHEMAS


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(master="local[8]", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": f"{work}/shared",
                                   "spark.sql.warehouse.dir": f"{work}/warehouse"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture
def close_objects(spark, tmp_path) -> str:
    """A folder with positions of four objects on two nights, of which three are close and the first is computed again; made up for the tests."""
    rows = [(n, n, "U", 50.0, 0.1, 15.0, 7000.0 + x, 0.0, 0.0, dt.date(2026, 4, day), dt.datetime(2026, 4, day, hour))
            for day in (1, 2) for n, x, hour in (("a", 0.0, 1), ("a", 1.0, 2), ("b", 5.0, 1), ("c", 8.0, 1), ("d", 900.0, 1))]
    spark.createDataFrame(rows, SCHEMAS["sat_positions"]).write.parquet(f"{tmp_path}/sat_positions.parquet")
    return str(tmp_path)
