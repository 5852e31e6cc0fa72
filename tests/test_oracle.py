"""Each job with a reference statement equals that statement, computed by
DuckDB over the same tables: same columns, same rows in any order."""

from __future__ import annotations

import pytest

from tablehealth.jobs import audits, ledger, maintenance, streams, warehouse
from tablehealth.oracle import ORACLE_SQL
from tests.compare import diff, duck_rows, spark_rows
from tests.conftest import data_dir

MODULES = (ledger, warehouse, maintenance, streams, audits)


def job(name: str):
    for m in MODULES:
        fn = getattr(m, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_reference_sql(spark, duck, name):
    df = job(name)(spark, data_dir())
    cols, expected = duck_rows(duck, ORACLE_SQL[name])
    assert df.columns == cols
    got = spark_rows(df)
    assert sorted(map(repr, got)) == sorted(map(repr, expected)), diff(got, expected)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_reference_sql_on_odd_rows(spark, duck_odd, name):
    """The same on a small copy of the tables with NULLs, repeated rows and
    repeated keys."""
    con, folder = duck_odd
    df = job(name)(spark, folder)
    cols, expected = duck_rows(con, ORACLE_SQL[name])
    assert df.columns == cols
    got = spark_rows(df)
    assert sorted(map(repr, got)) == sorted(map(repr, expected)), diff(got, expected)
