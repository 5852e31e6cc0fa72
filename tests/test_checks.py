"""Checks on small tables built here, with values worked out by hand, and the
boundary cases of each rule."""

from __future__ import annotations

import datetime as dt
import json
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tablehealth import EmptyScopeError, TableSpec, quality_report
from tablehealth.operators import columns, components, dependencies, density, scope, uniqueness, volume

D = dt.date

# A small made-up table whose results are worked out by hand.
TINY_ROWS = [
    ("a", 1, Decimal("10.0"), "x", D(2024, 1, 1), 1),
    ("a", 1, Decimal("20.0"), None, D(2024, 1, 2), 1),
    ("a", 1, Decimal("30.0"), "x", D(2024, 1, 3), 1),
    ("b", 1, None, "y", D(2024, 1, 4), 1),
    ("b", 2, Decimal("-5.0"), "y", D(2024, 1, 5), 2),
    ("c", None, Decimal("0.0"), "z", D(2024, 1, 6), 2),
    (None, 3, Decimal("15.0"), "z", D(2024, 1, 6), 2),
    (None, 3, Decimal("0.0"), "z", D(2024, 1, 9), 3),
]
TINY_DDL = "k1 string, k2 int, amount decimal(3,1), note string, lud date, part_id int"
TINY_SPEC = TableSpec(keys=("k1", "k2"), update_column="lud")


@pytest.fixture(scope="module")
def tiny(spark):
    return spark.createDataFrame(TINY_ROWS, TINY_DDL)


def report(df, spec):
    return {r["check_name"]: r for r in quality_report(df, spec).collect()}


def daily(spark, counts, start=D(2024, 1, 1), step=1):
    """A table with ``counts[i]`` rows on the i-th period."""
    rows = []
    for i, n in enumerate(counts):
        day = None if n is None else start + dt.timedelta(days=i * step)
        rows += [(i, day)] * (n if n is not None else 1)
    return spark.createDataFrame(rows, "id int, d date")


# ------------------------------------------------------------------ tiny


def test_tiny_uniqueness(tiny):
    r = uniqueness.uniqueness_check(tiny, ["k1", "k2"]).collect()[0]
    assert (r.status, r.duplicate_key_count, r.rows_in_duplicate_keys) == ("Failed", 2, 5)
    dups = {(x.k1, x.k2): x.row_count for x in uniqueness.duplicate_keys(tiny, ["k1", "k2"]).collect()}
    assert dups == {("a", 1): 3, (None, 3): 2}


def test_tiny_key_nulls(tiny):
    rows = {r.column_name: r for r in columns.key_null_check(tiny, ["k1", "k2"]).collect()}
    assert rows["k1"].null_count == 2 and rows["k2"].null_count == 1
    assert {r.total_null_count for r in rows.values()} == {3}
    assert {r.status for r in rows.values()} == {"Failed"}


def test_tiny_completeness(tiny):
    rows = {r.column_name: r for r in columns.completeness_check(tiny, ["k1", "k2"]).collect()}
    assert list(rows) == ["amount", "note", "lud", "part_id"]
    assert rows["amount"].null_pct == 12.5 and rows["amount"].null_pct_floor == 12
    assert rows["note"].column_status == "Failed" and rows["lud"].column_status == "Passed"
    assert {r.status for r in rows.values()} == {"Failed"}


def test_tiny_numeric_range(tiny):
    rows = {r.column_name: r for r in columns.numeric_range(tiny, ["k1", "k2"]).collect()}
    assert set(rows) == {"amount", "part_id"}
    a = rows["amount"]
    assert (a.min_value, a.max_value, a.avg_value, a.min_exact, a.max_exact) == (-5.0, 30.0, 10.0, "-5.0", "30.0")
    p = rows["part_id"]
    assert (p.min_value, p.max_value, p.avg_value) == (1.0, 3.0, 1.625)


def test_tiny_key_density(tiny):
    r = density.key_density(tiny, ["k2"]).collect()[0]
    assert r.distinct_values == 4 and r.total_rows == 8 and r.avg_count == 2.0
    assert (r.most_frequent_value, r.max_count) == ("1", 4)
    # 2 and NULL both occur once; the tie goes to the value, NULL last.
    assert (r.least_frequent_value, r.min_count) == ("2", 1)


def test_tiny_volume_ignores_gaps(tiny):
    r = volume.volume_drop_check(tiny, "lud").collect()[0]
    assert r.status == "Passed" and r.latest_value == D(2024, 1, 9) and r.latest_count == 1
    assert r.periods_used == 7 and math.isclose(r.ratio, 1 / (7 / 6))


def test_tiny_report(tiny):
    rep = report(tiny, TINY_SPEC)
    assert [rep[n].status for n in ("uniqueness", "key_nulls", "completeness", "numeric_range", "key_density", "update_volume")] == [
        "Failed", "Failed", "Failed", "Passed", "Passed", "Passed",
    ]
    assert len({r.checked_at for r in rep.values()}) == 1
    details = json.loads(rep["uniqueness"].details)
    assert details["duplicate_key_count"] == 2
    assert all(r.message is None for r in rep.values())


# ------------------------------------------------------------ boundaries


def test_empty_scope_refuses(spark, tiny):
    with pytest.raises(EmptyScopeError):
        quality_report(scope.scope_list(tiny, "k1", []), TINY_SPEC)
    guard = scope.row_count_guard(scope.scope_list(tiny, "k1", [])).collect()[0]
    assert guard.row_count == 0 and guard.is_empty


def test_every_column_a_key(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "a int, b string")
    rep = report(df, TableSpec(keys=("a", "b")))
    assert rep["completeness"].status == "Skipped" and rep["completeness"].message
    assert rep["numeric_range"].status == "Passed"
    assert json.loads(rep["numeric_range"].details)["columns"] == []


@pytest.mark.parametrize("nulls,status", [(50, "Passed"), (51, "Failed")])
def test_null_threshold(spark, nulls, status):
    df = spark.createDataFrame([(i, None if i < nulls else i) for i in range(1000)], "k int, v int")
    r = columns.completeness_check(df, ["k"]).collect()[0]
    assert r.column_status == status and r.null_pct_floor == 5


def test_floor_is_exact(spark):
    df = spark.createDataFrame([(i, None if i < 29 else i) for i in range(100)], "k int, v int")
    assert columns.completeness_check(df, ["k"]).collect()[0].null_pct_floor == 29


def test_nan_and_empty_text_are_not_null(spark):
    df = spark.createDataFrame([(1, float("nan"), ""), (2, 1.0, "x")], "k int, f double, s string")
    assert {r.column_name: r.null_count for r in columns.completeness_check(df, ["k"]).collect()} == {"f": 0, "s": 0}


@pytest.mark.parametrize("last,status", [(4, "Passed"), (3, "Failed"), (1000, "Passed")])
def test_ratio_threshold_and_spike(spark, last, status):
    r = volume.volume_drop_check(daily(spark, [10] * 6 + [last]), "d").collect()[0]
    assert r.status == status


def test_old_history_is_ignored(spark):
    r = volume.volume_drop_check(daily(spark, [1000] + [10] * 7), "d").collect()[0]
    assert r.ratio == 1.0 and r.status == "Passed"


def test_null_period_enters_baseline(spark):
    df = daily(spark, [10] * 6).unionByName(spark.createDataFrame([(99, None)] * 20, "id int, d date"))
    recent = volume.recent_update_volumes(df, "d").collect()
    assert len(recent) == 7 and recent[-1].update_value is None and recent[-1].row_count == 20
    r = volume.volume_drop_check(df, "d").collect()[0]
    assert r.periods_used == 7 and math.isclose(r.baseline_avg, (10 * 5 + 20) / 6)


def test_short_history_fails_with_message(spark):
    r = volume.volume_drop_check(daily(spark, [10] * 6), "d").collect()[0]
    assert r.status == "Failed" and r.baseline_avg is None and r.ratio is None and r.below_threshold is None
    assert "insufficient history" in r.message


def test_no_update_column_gives_five_rows(tiny):
    rep = report(tiny, TableSpec(keys=("k1", "k2")))
    assert set(rep) == {"uniqueness", "key_nulls", "completeness", "numeric_range", "key_density"}


def test_unknown_key_errors_only_key_checks(tiny):
    rep = report(tiny, TableSpec(keys=("k1", "nope"), update_column="lud"))
    assert {n for n, r in rep.items() if r.status == "Error"} == {"uniqueness", "key_nulls", "key_density"}
    assert all("nope" in rep[n].message for n in ("uniqueness", "key_nulls", "key_density"))
    # k1 resolved, so it is not a non-key column; k2 is.
    cols = [c["column_name"] for c in json.loads(rep["completeness"].details)["columns"]]
    assert "k1" not in cols and "k2" in cols


def test_no_key_skips_key_checks(tiny):
    rep = report(tiny, TableSpec(keys=()))
    assert {n for n, r in rep.items() if r.status == "Skipped"} == {"uniqueness", "key_nulls", "key_density"}


def test_awkward_names(spark):
    df = spark.createDataFrame(
        [(1, "x", 2, 3), (1, "x", 2, None), (2, "y", None, 4)], "`count` int, `a.b` string, `a b` int, v int"
    )
    rep = report(df, TableSpec(keys=("COUNT", "a.b")))
    assert rep["uniqueness"].status == "Failed"
    assert json.loads(rep["uniqueness"].details)["duplicate_key_count"] == 1
    cols = {c["column_name"] for c in json.loads(rep["completeness"].details)["columns"]}
    assert cols == {"a b", "v"}


def test_scope_values_are_literals(spark):
    # Made-up names and dates for the test.
    df = spark.createDataFrame(
        [("O'Brien", D(2024, 1, 30)), ("O'Brien", D(2024, 1, 29)), ("Other", D(2024, 1, 30))],
        "name string, d date",
    )
    assert scope.scope_value(df, "name", "O'Brien").count() == 2
    both = scope.scope_columns(df, {"name": "O'Brien", "d": ["2024-01-30"]})
    assert both.count() == 1


def test_numeric_text_order(spark):
    ok = spark.createDataFrame([("9",), ("10",), (" 7.10 ",), (None,)], "s string")
    r = columns.numeric_text_range(ok, []).collect()[0]
    assert (r.min_value, r.max_value, r.value_count) == (7.1, 10.0, 3)
    bad = spark.createDataFrame([("9",), ("1x",)], "s string")
    assert columns.numeric_text_range(bad, []).count() == 0


@pytest.mark.parametrize(
    "text,valid",
    [("7", True), (" 7.10 ", True), ("-1", True), ("1.2e+01", True), (".5", True), ("5.", True),
     ("", False), ("n/a", False), ("1,234", False), ("1O", False), ("NaN", False), ("Infinity", False),
     ("1d", False), ("12\n", False), ("\t3\t", True)],
)
def test_number_text_rule(spark, text, valid):
    df = spark.createDataFrame([(text,)], "s string")
    r = columns.numeric_text_validation(df).collect()[0]
    assert r.qualifies is valid


def test_all_types_range(spark):
    ddl = (
        "id bigint, i int, f float, d double, dec decimal(18,2), all_null int, s string, b boolean, "
        "dt date, ts timestamp, ntz timestamp_ntz, bin binary, arr array<int>, m map<string,int>, "
        "st struct<a:int>, iv interval day"
    )
    row = (
        1, 2, 1.5, 2.5, Decimal("3.25"), None, "x", True, D(2024, 1, 1),
        dt.datetime(2024, 1, 1, 1), dt.datetime(2024, 1, 1, 2), b"\x00", [1], {"k": 1}, (1,), dt.timedelta(days=1),
    )
    df = spark.createDataFrame([row], ddl)
    assert {r.column_name for r in columns.numeric_range(df, ["id"]).collect()} == {"i", "f", "d", "dec"}
    rep = report(df, TableSpec(keys=("id",)))
    assert {r.status for r in rep.values()} <= {"Passed", "Failed"}


def test_results_survive_repartitioning(tiny):
    a = sorted(map(tuple, density.key_density(tiny, ["k1", "k2"]).collect()))
    b = sorted(map(tuple, density.key_density(tiny.repartition(5), ["k1", "k2"]).collect()))
    assert a == b


def test_frequencies_sum_to_rows(tiny):
    freq = density.value_frequency(tiny, ["k1", "k2", "lud"])
    sums = {r[0]: r[1] for r in freq.groupBy("column_name").agg(F.sum("row_count")).collect()}
    assert sums == {"k1": 8, "k2": 8, "lud": 8}


def test_run_time_failure_stays_in_its_check(spark, tiny):
    # A column that fails whenever it is evaluated: only checks reading it break.
    bad = tiny.withColumn("boom", F.when(F.col("part_id") > 0, F.raise_error(F.lit("broken column"))).cast("string"))
    rep = report(bad, TINY_SPEC)
    assert rep["completeness"].status == "Error" and "broken column" in rep["completeness"].message
    assert rep["uniqueness"].status == "Failed" and rep["key_nulls"].status == "Failed"
    assert rep["numeric_range"].status == "Passed" and rep["update_volume"].status == "Passed"


def test_ansi_off_gives_the_same_report(spark, tiny):
    before = {n: (r.status, r.details) for n, r in report(tiny, TINY_SPEC).items()}
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        after = {n: (r.status, r.details) for n, r in report(tiny, TINY_SPEC).items()}
        text = spark.createDataFrame([("9",), ("1x",), ("10",)], "s string")
        assert columns.numeric_text_range(text, []).count() == 0
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert before == after


def test_check_table_by_name(spark, tiny):
    from tablehealth import check_table

    tiny.createOrReplaceTempView("tiny_health")
    rep = {r.check_name: r for r in check_table(spark, "tiny_health", ["k1", "k2"], "lud", {"part_id": [1, 2]}).collect()}
    assert json.loads(rep["uniqueness"].details)["duplicate_key_count"] == 1
    assert json.loads(rep["completeness"].details)["row_count"] == 7
    by_predicate = check_table(spark, tiny, ["k1", "k2"], scope=F.col("part_id") == 3).collect()
    assert json.loads([r for r in by_predicate if r.check_name == "completeness"][0].details)["row_count"] == 1


def test_command_line_scope():
    from tablehealth.__main__ import parse_scope

    assert parse_scope(["branch_code=BR003,BR011", "load_date=2026-10-31"]) == {
        "branch_code": ["BR003", "BR011"],
        "load_date": ["2026-10-31"],
    }
    assert parse_scope(["branch_code="]) == {"branch_code": []}


def test_rolling_on_timestamps_matches_a_window(spark):
    from pyspark.sql import Window

    base = dt.datetime(2024, 1, 1)
    rows = [(base + dt.timedelta(hours=3 * i + (i % 5)), (i * 7) % 11 + 1) for i in range(300)]
    counts = spark.createDataFrame(rows, "t timestamp, n bigint").repartition(5)
    got = {r.t: r for r in volume.rolling_from_counts(counts, "t", "n").collect()}
    w = Window.orderBy("t").rowsBetween(-6, -1)
    want = counts.select("*", F.count("n").over(w).alias("c"), F.avg("n").over(w).alias("m")).collect()
    assert len(got) == len(want) == 300
    for r in want:
        g = got[r.t]
        assert g.baseline_periods == r.c
        assert (g.baseline_avg is None) == (r.c < 6)
        if r.c == 6:
            assert math.isclose(g.baseline_avg, r.m) and g.status == ("Failed" if r.n / r.m < 0.4 else "Passed")


def test_seasonal_expectation_brute_force(spark):
    from statistics import median

    from tablehealth.operators.seasonal import seasonal_volume_expectation

    start = D(2024, 1, 1)
    days = [start + dt.timedelta(days=i) for i in range(60) if i != 17]
    size = {d: (5 if d.weekday() >= 5 else 40) + (d.day % 3) for d in days}
    size[D(2024, 2, 20)] = 4
    rows = [(d,) for d in days for _ in range(size[d])]
    got = {r.d: r for r in seasonal_volume_expectation(spark.createDataFrame(rows, "d date"), "d").collect()}
    for d in days:
        earlier = [size[e] for e in days if e < d and e.weekday() == d.weekday()][-4:]
        r = got[d]
        assert r.row_count == size[d] and r.history_loads == len(earlier)
        if len(earlier) < 2:
            assert r.status == "Learning" and r.expected_count is None
        else:
            exp = median(earlier)
            assert r.expected_count == exp
            ratio = size[d] / exp
            assert r.status == ("Low" if ratio < 0.5 else "High" if ratio > 2.0 else "Normal")
    assert got[D(2024, 2, 20)].status == "Low"


@pytest.mark.parametrize(
    "kwargs",
    [{"keys": "k1"}, {"keys": [1]}, {"keys": [""]}, {"keys": ["k"], "update_column": 3}, {"keys": ["k"], "baseline_periods": 0}],
)
def test_spec_arguments_are_checked(kwargs):
    with pytest.raises(ValueError):
        TableSpec(**kwargs)


def test_names_follow_the_session_case_rule(spark, tiny):
    assert report(tiny, TableSpec(keys=("K1", "k2")))["uniqueness"].status == "Failed"
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        rep = report(tiny, TableSpec(keys=("K1", "k2")))
    finally:
        spark.conf.unset("spark.sql.caseSensitive")
    assert rep["uniqueness"].status == "Error" and "K1" in rep["uniqueness"].message
    assert report(tiny, TableSpec(keys=("K1", "k2"), case_sensitive=False))["uniqueness"].status == "Failed"


def test_wide_tables_get_exact_values_for_every_column(spark):
    width = 350
    rows = [tuple([i] + [None if (i + j) % 10 == 0 and j % 2 else i * j for j in range(width)]) for i in range(40)]
    df = spark.createDataFrame(rows, "k int, " + ", ".join(f"c{j} int" for j in range(width)))
    cells = {f"c{j}": [r[j + 1] for r in rows] for j in range(width)}
    nulls = {c: v.count(None) for c, v in cells.items()}
    spans = {c: (min(x for x in v if x is not None), max(x for x in v if x is not None)) for c, v in cells.items()}

    assert {r.column_name: r.null_count for r in columns.completeness_check(df, ["k"]).collect()} == nulls
    assert {r.column_name: r.null_count for r in columns.column_null_profile(df, ["k"]).collect()} == nulls | {"k": 0}
    assert {r.column_name: (r.min_value, r.max_value) for r in columns.numeric_range(df, ["k"]).collect()} == spans
    found = {r.check_name: json.loads(r.details)["columns"] for r in quality_report(df, TableSpec(keys=("k",))).collect()[2:4]}
    assert {c["column_name"]: c["null_count"] for c in found["completeness"]} == nulls
    assert {c["column_name"]: (c["min_value"], c["max_value"]) for c in found["numeric_range"]} == spans


def test_column_dependencies_match_brute_force(spark):
    rows = [("a", 1, float("nan")), ("a", 1, float("nan")), ("a", 2, 0.0), ("b", 3, None), (None, 3, -0.0), (None, 3, None)]
    found = dependencies.column_dependencies(spark.createDataFrame(rows, "x string, y int, z double")).collect()
    assert len(found) == 6
    plain = [tuple("nan" if v != v else v for v in r) for r in rows]
    for r in found:
        a, b = "xyz".index(r.determinant), "xyz".index(r.dependent)
        partners = {v: [q[b] for q in plain if q[a] == v] for v in {q[a] for q in plain}}
        assert r.breaking_values == sum(len(set(p)) > 1 for p in partners.values())
        assert r.exception_rows == sum(len(p) - max(map(p.count, p)) for p in partners.values())
        assert r.holds == (r.exception_rows == 0)


def test_long_chains_form_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101), (5, None)], "a int, b int")
    found = {r.node: r.component for r in components.connected_components(links, "a", "b").collect()}
    assert found == {i: 1 for i in range(1, 61)} | {100: 100, 101: 100}
