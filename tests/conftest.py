"""Shared fixtures: one local Spark session, DuckDB views over the raw tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from ledgerlight.session import build_session
from ledgerlight.sources.tables import RAW_TABLES

TEST_DATA_DIR = os.environ["TEST_DATA_DIR"]


def data_folder(name: str) -> str:
    return os.path.join(TEST_DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="ledgerlight-test-ckpt-")
    session = build_session("local[4]", 4, extra={"spark.checkpoint.dir": ckpt, "spark.driver.memory": "6g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def folder(request):
    return data_folder(request.param)
