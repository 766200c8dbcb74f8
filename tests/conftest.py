"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from credlift.session import build_session

TABLES = ["accounts", "account_months", "experiments", "experiment_observations", "decision_requests",
          "score_log", "offer_effects"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "0.01") -> str:
    return os.path.join(data_root(), f"sf{sf}")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", shuffle_partitions=8, app="credlift-tests")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="credlift-test-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return sf_dir("0.01")


@pytest.fixture(scope="session")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf001, t + '.parquet')}')")
    yield con
    con.close()
