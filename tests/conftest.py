"""Shared fixtures: one local Spark session, the test-data folder and a DuckDB connection per scale."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def _data_dir() -> str:
    # The folder holding sf0.001, sf0.01 and sf0.1 comes from the environment, with no default.
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _data_dir()


@pytest.fixture(scope="session")
def spark():
    from excursio.session import build_session

    scratch = tempfile.mkdtemp(prefix="excursio-tests-")
    session = build_session(master="local[*]", app="excursio-tests", shuffle_partitions=8, extra={
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.conf.set("excursio.test.scratch", scratch)
    yield session
    session.stop()


@pytest.fixture()
def scratch(spark) -> str:
    """A fresh folder under the session's scratch area for one test."""
    return tempfile.mkdtemp(dir=spark.conf.get("excursio.test.scratch"))


def duck_for(root: str):
    """DuckDB connection with every Parquet table under ``root`` registered as a view of its name."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for fname in sorted(os.listdir(root)):
        if fname.endswith(".parquet"):
            name = fname[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(root, fname)}')")
    return con


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def duck001(sf001):
    return duck_for(sf001)
