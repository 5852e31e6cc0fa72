"""Contained columns, similar names, undone changes and stored counts, against brute force."""

from __future__ import annotations

import itertools
import json
import os
import random
from collections import Counter, defaultdict

import pytest

from tablehealth import TableSpec, quality_report
from tablehealth.jobs import audits, ledger
from tablehealth.operators import spellings
from tablehealth.plans.incremental import _StoredSuite, incremental_report
from tablehealth.sources.tables import scan_table
from tablehealth.spec import EmptyScopeError
from tests.conftest import data_dir


def statuses(report) -> dict[str, tuple]:
    """Status and figures of each check, means rounded to what sums in another order keep."""

    def rounded(value):
        if isinstance(value, dict):
            return {k: rounded(v) for k, v in value.items()}
        if isinstance(value, list):
            return [rounded(v) for v in value]
        return float(f"{value:.9g}") if isinstance(value, float) else value

    return {r.check_name: (r.check_order, r.status, rounded(json.loads(r.details))) for r in report.collect()}


def test_stored_counts_give_the_report_on_the_whole_table(spark, scratch):
    lines = ledger.ledger(spark, data_dir())
    path, state = os.path.join(scratch, "lines"), os.path.join(scratch, "state")
    parts = lines.randomSplit([0.5, 0.3, 0.2], 4)
    for part in parts:
        part.write.mode("append").parquet(path)
        report = incremental_report(spark.read.parquet(path), ledger.SPEC, state)
        assert report.first().new_rows == part.count()
    assert statuses(report) == statuses(quality_report(lines, ledger.SPEC))
    assert report.first().total_rows == lines.count()
    again = incremental_report(spark.read.parquet(path), ledger.SPEC, state)
    assert again.first().new_rows == 0 and statuses(again) == statuses(report)


def test_a_stopped_run_is_finished_and_counts_nothing_twice(spark, scratch, monkeypatch):
    path, state = os.path.join(scratch, "rows"), os.path.join(scratch, "state")
    spec = TableSpec(keys=("k",), update_column="d")

    def deliver(first: int) -> None:
        spark.range(first, first + 10).selectExpr("id % 15 AS k", "id % 8 AS d", "id / 3 AS x").write.mode("append").parquet(path)

    deliver(0)
    count_flat = _StoredSuite._count_flat
    with monkeypatch.context() as m:
        # The run stops once its keys are to be counted: all other counts are stored.
        m.setattr("tablehealth.operators.uniqueness.duplicate_summary", lambda counts: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            incremental_report(spark.read.parquet(path), spec, state)
    deliver(10)
    with monkeypatch.context() as m:
        m.setattr(_StoredSuite, "_count_flat", lambda self, rows: count_flat(self, rows) if rows.isEmpty() or not hasattr(self, "stored") else 1 / 0)
        with pytest.raises(ZeroDivisionError):
            incremental_report(spark.read.parquet(path), spec, state)
    deliver(20)
    report = incremental_report(spark.read.parquet(path), spec, state)
    assert report.first().total_rows == 30 and report.first().new_rows == 20
    assert statuses(report) == statuses(quality_report(spark.read.parquet(path), spec))


def test_stored_counts_of_an_empty_table_raise(spark, scratch):
    empty = spark.createDataFrame([], "k int")
    empty.write.parquet(os.path.join(scratch, "rows"))
    with pytest.raises(EmptyScopeError):
        incremental_report(spark.read.parquet(os.path.join(scratch, "rows")), TableSpec(keys=("k",)), os.path.join(scratch, "s"))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_contained_columns_equal_brute_force(spark, scale):
    names = ["ledger_lines", "account_master", "meter_events", "feed_raw", "branch_ref", "check_specs"]
    sorts = {"string": "s", "int": "n", "bigint": "n", "date": "d"}
    columns = {}
    for name in names:
        df = scan_table(spark, data_dir(scale), name)
        kinds = {f.name: sorts[f.dataType.simpleString()] for f in df.schema.fields if f.dataType.simpleString() in sorts}
        values = df.select(*kinds).toPandas()
        for column, kind in kinds.items():
            cells = [v for v in values[column].tolist() if v is not None and v == v]
            columns[name, column] = kind, Counter(cells)
    expected = set()
    for (a, (kind, values)), (b, (other, known)) in itertools.permutations(columns.items(), 2):
        missing = [v for v in values if v not in known]
        rows = sum(values[v] for v in missing)
        if kind == other and values and 100 * rows <= 5 * values.total():
            expected.add((*a, *b, len(missing), rows, round(100 * rows / values.total(), 9)))
    found = {(*r[:6], round(r.missing_pct, 9)) for r in audits.inclusion_dependencies(spark, data_dir(scale)).collect()}
    assert found == expected


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j - 1] + (x != y), row[j] + 1, new[j - 1] + 1))
        row = new
    return row[-1]


def test_similar_names_equal_all_pairs(spark):
    draw = random.Random(8)
    names = ["", " ", None, "a", "b", "ab", "É 𝒳", "é 𝒳y", "aaaa", "aaaaaa"]
    names += ["".join(draw.choices("abé ", k=draw.randint(1, 7))) for _ in range(150)]
    rows = [(i % 90, draw.choice([n, n and f" {n.upper()}\t"])) for i, n in enumerate(names * 2)]
    owners = defaultdict(set)
    for account, name in rows:
        if name and name.strip():
            owners[name.strip().lower()].add(account)
    expected = {
        (a, b, edits(a, b), len(owners[a]), len(owners[b])) for a, b in itertools.combinations(sorted(owners), 2) if edits(a, b) <= 2
    }
    df = spark.createDataFrame(rows, "account_id bigint, holder_name string")
    found = spellings.similar_names(df, "holder_name", "account_id").collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_returned_values_equal_a_walk_over_the_versions(spark, scale):
    rows = scan_table(spark, data_dir(scale), "account_master").collect()
    values = defaultdict(lambda: defaultdict(set))
    for r in rows:
        for column in audits.CORRECTABLE:
            value = "NaN" if r[column] != r[column] else r[column]
            values[r.account_id, column][r.version].add(value)
    expected = set()
    for (account, column), versions in values.items():
        known = [(v, next(iter(cells))) for v, cells in sorted(versions.items()) if len(cells) == 1]
        for i, (version, value) in enumerate(known):
            earlier = [j for j in range(i) if known[j][1] == value]
            if earlier and known[i - 1][1] != value:
                expected.add((account, column, known[earlier[-1] + 1][0], version))
    found = audits.repeated_account_changes(spark, data_dir(scale)).collect()
    assert len(found) == len(expected) and {tuple(r[:4]) for r in found} == expected
