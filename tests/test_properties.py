"""Properties on random small tables (NULLs, repeats and hot keys included),
against brute force in plain Python, and the suite against the standalone
checks."""

from __future__ import annotations

import itertools
import json
import random
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tablehealth import TableSpec, quality_report
from tablehealth.jobs import ledger
from tablehealth.operators import columns, density, uniqueness, volume
from tablehealth.operators.keysearch import minimal_unique_keys
from tests.conftest import data_dir

KEY = st.one_of(st.none(), st.sampled_from(["a", "b", "c", "A", " a"]))
NUM = st.one_of(st.none(), st.integers(min_value=-3, max_value=3))
DAY = st.one_of(st.none(), st.integers(min_value=0, max_value=9))
ROWS = st.lists(st.tuples(KEY, NUM, NUM, DAY), min_size=1, max_size=40)
DDL = "k string, n int, v int, d int"
FAST = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@FAST
@given(ROWS)
def test_uniqueness_and_nulls_brute_force(spark, rows):
    df = spark.createDataFrame(rows, DDL)
    counts = Counter((r[0], r[1]) for r in rows)
    r = uniqueness.uniqueness_check(df, ["k", "n"]).collect()[0]
    assert r.duplicate_key_count == sum(1 for c in counts.values() if c > 1)
    assert r.rows_in_duplicate_keys == sum(c for c in counts.values() if c > 1)
    nulls = {x.column_name: x.null_count for x in columns.key_null_check(df, ["k", "n"]).collect()}
    assert nulls == {"k": sum(r[0] is None for r in rows), "n": sum(r[1] is None for r in rows)}


@FAST
@given(ROWS)
def test_density_brute_force(spark, rows):
    df = spark.createDataFrame(rows, DDL)
    got = density.key_density(df, ["k"]).collect()[0]
    counts = Counter(r[0] for r in rows)

    def order(item):
        value, n = item
        return (value is None, value if value is not None else "")

    most = min(counts.items(), key=lambda it: (-it[1], *order(it)))
    least = min(counts.items(), key=lambda it: (it[1], *order(it)))
    assert (got.most_frequent_value, got.max_count) == most
    assert (got.least_frequent_value, got.min_count) == least
    assert got.distinct_values == len(counts) and got.total_rows == len(rows)
    assert got.min_count <= got.avg_count <= got.max_count
    freq = density.value_frequency(df, ["k", "d"]).collect()
    assert sum(f.row_count for f in freq if f.column_name == "d") == len(rows)


@FAST
@given(ROWS, st.integers(min_value=1, max_value=7))
def test_repartitioning_changes_nothing(spark, rows, parts):
    df = spark.createDataFrame(rows, DDL)
    spec = TableSpec(keys=("k",), update_column="d")
    a = {r.check_name: (r.status, r.details) for r in quality_report(df, spec).collect()}
    b = {r.check_name: (r.status, r.details) for r in quality_report(df.repartition(parts), spec).collect()}
    assert a == b


@FAST
@given(ROWS)
def test_volume_brute_force(spark, rows):
    df = spark.createDataFrame(rows, DDL)
    counts = Counter(r[3] for r in rows)
    ordered = sorted(counts.items(), key=lambda it: (it[0] is None, -(it[0] or 0)))[:7]
    got = volume.volume_drop_check(df, "d").collect()[0]
    assert got.periods_used == len(ordered) and got.latest_count == ordered[0][1]
    if len(ordered) < 7:
        assert got.status == "Failed" and got.ratio is None
    else:
        base = sum(n for _, n in ordered[1:]) / 6
        assert abs(got.ratio - ordered[0][1] / base) < 1e-12
        assert got.status == ("Failed" if ordered[0][1] / base < 0.4 else "Passed")


def test_suite_equals_standalone_checks(spark):
    lines = ledger.ledger(spark, data_dir())
    rep = {r.check_name: json.loads(r.details) for r in quality_report(lines, ledger.SPEC).collect()}
    u = uniqueness.uniqueness_check(lines, ledger.KEYS).collect()[0]
    assert rep["uniqueness"]["duplicate_key_count"] == u.duplicate_key_count
    kn = {r.column_name: r.null_count for r in columns.key_null_check(lines, ledger.KEYS).collect()}
    assert {c["column_name"]: c["null_count"] for c in rep["key_nulls"]["columns"]} == kn
    comp = {r.column_name: r.null_count for r in columns.completeness_check(lines, ledger.KEYS).collect()}
    assert {c["column_name"]: c["null_count"] for c in rep["completeness"]["columns"]} == comp
    rng = {r.column_name: r.max_exact for r in columns.numeric_range(lines, ledger.KEYS).collect()}
    assert {c["column_name"]: c["max_exact"] for c in rep["numeric_range"]["columns"]} == rng
    dens = {r.column_name: (r.most_frequent_value, r.max_count, r.distinct_values) for r in density.key_density(lines, ledger.KEYS).collect()}
    assert {c["column_name"]: (c["most_frequent_value"], c["max_count"], c["distinct_values"]) for c in rep["key_density"]["columns"]} == dens
    vol = volume.volume_drop_check(lines, "load_date").collect()[0]
    assert rep["update_volume"]["latest_count"] == vol.latest_count and rep["update_volume"]["ratio"] == vol.ratio


SMALL = st.one_of(st.none(), st.integers(min_value=0, max_value=2))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(SMALL, SMALL, SMALL, SMALL), min_size=1, max_size=25))
def test_minimal_keys_brute_force(spark, rows):
    import itertools

    from tablehealth.operators import keysearch

    df = spark.createDataFrame(rows, "a int, b int, c int, d int")
    got = {r.key_columns for r in keysearch.minimal_unique_keys(df, ["a", "b", "c", "d"], 3).collect()}
    distinct = set(rows)
    qualifying = [
        s
        for n in (1, 2, 3)
        for s in itertools.combinations(range(4), n)
        if len({tuple(r[i] for i in s) for r in distinct}) == len(distinct)
    ]
    minimal = {",".join("abcd"[i] for i in s) for s in qualifying if not any(set(q) < set(s) for q in qualifying)}
    assert got == minimal


def test_minimal_keys_of_random_tables_match_brute_force(spark):
    for seed in range(6):
        draw = random.Random(seed)
        rows = [tuple(draw.choice([None, *range(n)]) for n in (4, 12, 40, 200)) for _ in range(60)]
        df = spark.createDataFrame(rows, "a int, b int, c int, d int")
        found = {r.key_columns for r in minimal_unique_keys(df, list("abcd"), 3).collect()}
        different = set(rows)
        keys = [
            set(s)
            for n in (1, 2, 3)
            for s in itertools.combinations(range(4), n)
            if len({tuple(r[i] for i in s) for r in different}) == len(different)
        ]
        minimal = [k for k in keys if not any(q < k for q in keys)]
        assert found == {",".join("abcd"[i] for i in sorted(k)) for k in minimal}
