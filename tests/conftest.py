"""Shared fixtures: a local Spark session, the test data folders and DuckDB."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from contrail.session import build_session

INPUT_TABLES = ["flight_list", "airport_list", "flight_files", "loaded_flights",
                "earlier_flight_list"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="contrail-tests-")
    session = build_session(
        "contrail-tests", master="local[*]",
        conf={"spark.sql.shuffle.partitions": "8",
              "spark.ui.showConsoleProgress": "false",
              # Plans are printed in full, for the tests that read them.
              "spark.sql.maxMetadataStringLength": "10000",
              "spark.sql.warehouse.dir": f"{scratch}/warehouse"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", f"{scratch}/checkpoints")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"]


def duck_over(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con
