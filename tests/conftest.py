"""Shared fixtures: one local Spark session and DuckDB views over the tables.

The folder holding the sf0.001, sf0.01 and sf0.1 data folders comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = [
    "ledger_lines",
    "account_master",
    "meter_events",
    "feed_raw",
    "branch_ref",
    "check_specs",
    "lineitem",
    "orders",
    "events",
    "documents",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("tablehealth-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tablehealth-test-"))
    yield session


def duck_views(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck():
    con = duck_views(data_dir())
    yield con
    con.close()


@pytest.fixture(scope="session")
def duck_odd():
    folder = data_dir("odd")
    if not os.path.isdir(folder):
        pytest.skip("no folder of odd rows beside the scale folders")
    con = duck_views(folder)
    yield con, folder
    con.close()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tablehealth-scratch-")
