"""Jobs without a fixed SQL statement: sinks, histories, streams, the key
search and the estimates, checked by exact round trips, restarts, brute
force or their stated error bounds."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import os
import subprocess
import sys
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tablehealth import TableSpec, quality_report
from tablehealth.jobs import ledger, maintenance
from tablehealth.__main__ import main as command_line
from tablehealth.operators import approx, columns, duplicates, keysearch, scope
from tablehealth.plans import history, publish, sinks, specs
from tablehealth.plans.observed import write_with_checks
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def lines(spark):
    return ledger.ledger(spark, data_dir())


# ----------------------------------------------------------------- sinks


def test_json_export_round_trip(spark, lines, scratch):
    rep = quality_report(lines, ledger.SPEC)
    out = os.path.join(scratch, "export")
    back = sinks.report_json(rep, out, "ledger_lines")
    assert back.count() == 6
    raw = [json.loads(line) for f in os.listdir(out) if f.startswith("part") for line in open(os.path.join(out, f))]
    assert all(set(o) == {"table_name", "check_order", "check_name", "status", "checked_at", "details", "message"} for o in raw)
    assert all(isinstance(o["details"], dict) and "message" in o for o in raw)
    assert {o["check_name"]: o["status"] for o in raw} == {r.check_name: r.status for r in rep.collect()}
    again = sinks.report_json(rep, out, "ledger_lines")
    assert again.count() == 6


def test_history_append_is_idempotent(spark, lines, scratch):
    path = os.path.join(scratch, "history")
    for run in ("r1", "r1", "r2"):
        sinks.append_history(quality_report(lines, ledger.SPEC), path, run, "ledger_lines")
    hist = sinks.read_history(spark, path)
    assert hist.count() == 12
    assert {r.run_id: r[1] for r in hist.groupBy("run_id").count().collect()} == {"r1": 6, "r2": 6}


def test_status_upsert_keeps_absent_checks(spark, scratch):
    df = maintenance.check_status_upsert(spark, data_dir())
    rows = {r.check_name: r for r in df.collect()}
    assert len(rows) == 6
    assert rows["update_volume"].run_id == "a"
    assert {r.run_id for n, r in rows.items() if n != "update_volume"} == {"b"}


# ---------------------------------------------------------- tables written


def test_dedup_latest_per_key(spark, lines, scratch):
    out = duplicates.write_latest_per_key(lines, ledger.KEYS, ["load_date", "updated_at"], os.path.join(scratch, "d"))
    keys = lines.where("entry_id IS NOT NULL AND line_no IS NOT NULL").select("entry_id", "line_no").distinct()
    first = out.count()
    assert first == keys.count() == out.select("entry_id", "line_no").distinct().count()
    # Rerunning overwrites.
    out = duplicates.write_latest_per_key(lines, ledger.KEYS, ["load_date", "updated_at"], os.path.join(scratch, "d"))
    assert out.count() == first
    # Each winner is the greatest (load_date, updated_at) of its key.
    best = lines.groupBy("entry_id", "line_no").agg(F.max(F.struct("load_date", "updated_at")).alias("m"))
    joined = out.join(best, ["entry_id", "line_no"])
    assert joined.where((F.col("m.load_date").eqNullSafe(F.col("load_date"))) & (F.col("m.updated_at") == F.col("updated_at"))).count() == out.count()


def test_quarantine_every_row_lands_once(spark, lines, scratch):
    both = duplicates.write_quarantine(lines, ledger.KEYS, os.path.join(scratch, "q"))
    assert both.columns == [*lines.columns, "quarantine_reason"]
    c, q = (spark.read.parquet(os.path.join(scratch, "q", f"lane={lane}")) for lane in ("clean", "quarantine"))
    assert c.count() + q.count() == lines.count()
    assert c.where("quarantine_reason IS NOT NULL").count() == 0
    assert {r[0] for r in q.select("quarantine_reason").distinct().collect()} == {"null_key", "duplicate_key"}


def test_backfill_resumes(spark, lines, scratch):
    path = os.path.join(scratch, "backfill")
    full = history.backfill_health_history(lines, ledger.SPEC).orderBy("as_of").collect()
    first = full[:10]
    spark.createDataFrame(first, history.backfill_health_history(lines, ledger.SPEC).schema).write.parquet(path)
    out = history.write_backfill(lines, ledger.SPEC, path)
    assert sorted(out.collect()) == sorted(full)


# ------------------------------------------------------------ key search


def test_minimal_keys_match_brute_force(spark):
    rows = [(1, "a", 1, 10), (1, "b", 1, 20), (2, "a", 1, 10), (2, "a", 1, 10), (3, None, 2, 30), (3, None, 3, 30)]
    df = spark.createDataFrame(rows, "a int, b string, c int, d int")
    got = {r.key_columns for r in keysearch.minimal_unique_keys(df, ["a", "b", "c", "d"], 3).collect()}
    distinct = set(rows)
    names = ["a", "b", "c", "d"]
    qualifying = [
        s
        for n in (1, 2, 3)
        for s in itertools.combinations(range(4), n)
        if len({tuple(r[i] for i in s) for r in distinct}) == len(distinct)
    ]
    minimal = [s for s in qualifying if not any(set(q) < set(s) for q in qualifying)]
    assert got == {",".join(names[i] for i in s) for s in minimal}


# -------------------------------------------------------------- estimates


def test_approx_key_density_within_bounds(spark, lines):
    est = {r.column_name: r for r in approx.approx_key_density(lines, ["entry_id", "line_no", "account_id"]).collect()}
    for c in ("entry_id", "line_no", "account_id"):
        exact = lines.where(F.col(c).isNotNull()).select(c).distinct().count()
        assert abs(est[c].approx_distinct - exact) <= 0.05 * exact
        assert est[c].null_count == lines.where(F.col(c).isNull()).count()


def test_approx_quantiles_rank_error(spark, lines):
    probs = [0.01, 0.25, 0.5, 0.75, 0.99]
    est = approx.approx_quantiles(lines, ["amount", "fx_rate", "qty"], probs).collect()
    assert len(est) == 15
    for r in est:
        vals = [float(x[0]) for x in lines.select(F.col(r.column_name).cast("double")).collect() if x[0] is not None and x[0] == x[0]]
        n = len(vals)
        le = sum(v <= r.value for v in vals) / n
        lt = sum(v < r.value for v in vals) / n
        assert lt - 0.01 <= r.probability <= le + 0.01


def test_heavy_hitters_bounds(spark, lines):
    got = {r.account_id: r.est_share for r in approx.heavy_hitters(lines, "account_id", 0.01).collect()}
    total = lines.count()
    exact = {r.account_id: r["count"] / total for r in lines.where("account_id IS NOT NULL").groupBy("account_id").count().collect()}
    assert {a for a, s in exact.items() if s >= 0.01} <= set(got)
    assert all(exact[a] >= 0.005 and abs(s - exact[a]) <= 0.005 for a, s in got.items())


def test_sampled_completeness_bounds(spark, lines):
    est = {r.column_name: r for r in approx.sampled_completeness(lines, ledger.KEYS, 10000).collect()}
    total = lines.count()
    for name, r in est.items():
        assert r.sample_rows >= min(10000, total)
        exact = 100.0 * lines.where(F.col(f"`{name}`").isNull()).count() / total
        assert abs(r.est_null_pct - exact) <= 2.0


# ------------------------------------------------------------- spec runs


def test_spec_runs(spark):
    rows = maintenance.spec_driven_health_runs(spark, data_dir()).collect()
    by = {}
    for r in rows:
        by.setdefault(r.spec_id, {})[r.check_name] = r
    assert 10 not in by
    assert set(by[5]) == {"scope"} and by[5]["scope"].status == "Error" and by[5]["scope"].check_order == 0
    assert {n for n, r in by[4].items() if r.status == "Error"} == {"uniqueness", "key_nulls", "key_density"}
    assert set(by[9]) == {"uniqueness", "key_nulls", "completeness", "numeric_range", "key_density"}
    assert by[3]["uniqueness"].status == "Failed"
    assert len(by[1]) == 6


def test_spec_runs_resume(spark, scratch):
    all_specs = specs.read_specs(spark, data_dir())
    path = os.path.join(scratch, "spec_reports")
    specs.run_specs(spark, data_dir(), path, [s for s in all_specs if s["spec_id"] in (1, 2)])
    before = {r.spec_id: r.checked_at for r in spark.read.parquet(path).select("spec_id", "checked_at").distinct().collect()}
    out = specs.run_specs(spark, data_dir(), path, [s for s in all_specs if s["spec_id"] in (1, 2, 9)])
    after = {r.spec_id: r.checked_at for r in out.select("spec_id", "checked_at").distinct().collect()}
    assert after[1] == before[1] and after[2] == before[2] and 9 in after


def test_spec_validation(spark):
    rows = {r.spec_id: r for r in maintenance.spec_validation(spark, data_dir()).collect()}
    assert rows[4].unresolved_columns == ["acct_no"] and rows[4].status == "invalid"
    assert rows[5].empty_scope and rows[5].no_keys and rows[5].status == "invalid"
    assert rows[3].status == "ok" and rows[10].status == "ok"


# ------------------------------------------------------------- plan shape


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scope_reaches_the_scan(spark, lines):
    plan = _plan(ledger.scope_list(spark, data_dir()))
    assert "PushedFilters: [In(branch_code, [BR003,BR011,BR027]" in plan


def test_column_checks_prune_columns(spark, lines):
    plan = _plan(ledger.uniqueness_check(spark, data_dir()))
    assert "ReadSchema: struct<entry_id:string,line_no:int>" in plan


def test_no_python_in_plans(spark):
    for fn in (ledger.uniqueness_check, ledger.completeness_check, ledger.key_density, ledger.volume_drop_check,
               ledger.numeric_range, maintenance.partition_health_matrix, maintenance.duplicate_key_classification):
        plan = _plan(fn(spark, data_dir()))
        assert "Python" not in plan and "ArrowEval" not in plan


def test_suite_scans_do_not_grow_with_width(spark):
    narrow = spark.createDataFrame([(i, i % 3) for i in range(100)], "k int, a int")
    wide = spark.createDataFrame([tuple([i] + [i % 3] * 350) for i in range(100)], "k int, " + ", ".join(f"c{j} int" for j in range(350)))
    from tablehealth.plans.suite import _Suite

    def scans(df):
        s = _Suite(df, TableSpec(keys=("k",)))
        frames = [b() for _, _, b in s.plan()]
        joint = frames[0]
        for f in frames[1:]:
            joint = joint.unionByName(f)
        return _plan(joint).count("Scan ExistingRDD") + _plan(joint).count("LocalTableScan")

    assert scans(narrow) == scans(wide) == 3


def test_load_sketches_merge(spark, lines):
    per_load = approx.load_sketches(lines, ["entry_id", "account_id"], "load_date")
    merged = {r.column_name: r.approx_distinct for r in approx.merged_estimates(per_load).collect()}
    direct = {r.column_name: r.approx_distinct for r in approx.approx_key_density(lines, ["entry_id", "account_id"]).collect()}
    for c in merged:
        assert abs(merged[c] - direct[c]) <= 0.02 * direct[c]


def test_observed_write_equals_suite(spark, lines, scratch):
    written = {r.check_name: (r.status, r.details) for r in write_with_checks(lines, os.path.join(scratch, "o"), ledger.SPEC).collect()}
    full = {r.check_name: (r.status, r.details) for r in quality_report(lines, ledger.SPEC).collect()}
    assert set(written) == {"key_nulls", "completeness", "numeric_range"}
    assert all(written[n] == full[n] for n in written)
    assert spark.read.parquet(os.path.join(scratch, "o")).count() == lines.count()


def test_scan_refuses_a_different_schema(spark, lines, scratch):
    from tablehealth import SchemaMismatchError
    from tablehealth.sources.tables import scan_table

    assert scan_table(spark, data_dir(), "ledger_lines").schema == lines.schema
    lines.withColumn("qty", F.col("qty").cast("bigint")).write.parquet(os.path.join(scratch, "ledger_lines.parquet"))
    with pytest.raises(SchemaMismatchError, match="qty"):
        scan_table(spark, scratch, "ledger_lines")
    lines.drop("memo").write.parquet(os.path.join(scratch, "other", "ledger_lines.parquet"))
    with pytest.raises(SchemaMismatchError, match="memo"):
        scan_table(spark, os.path.join(scratch, "other"), "ledger_lines")


def test_report_reads_the_table_three_times(spark, lines):
    from tablehealth.plans.suite import _Suite

    suite = _Suite(lines, ledger.SPEC)
    frames = [build() for _, _, build in suite.plan()]
    joint = frames[0]
    for f in frames[1:]:
        joint = joint.unionByName(f)
    joint.collect()
    final = joint._jdf.queryExecution().executedPlan().finalPhysicalPlan().toString()
    assert final.count("FileScan parquet") == 3


def test_volume_check_takes_a_top_k(spark):
    plan = _plan(ledger.volume_drop_check(spark, data_dir()))
    assert "TakeOrderedAndProject" in plan and "Sort [" not in plan.split("TakeOrderedAndProject")[1]


def test_outputs_never_replace_foreign_folders(spark, lines, scratch):
    foreign = os.path.join(scratch, "not_a_table")
    os.makedirs(foreign)
    open(os.path.join(foreign, "notes.txt"), "w").write("kept")  # made up for the test
    with pytest.raises(FileExistsError):
        duplicates.write_latest_per_key(lines, ledger.KEYS, ["load_date", "updated_at"], foreign)
    with pytest.raises(FileExistsError):
        sinks.report_json(quality_report(lines, ledger.SPEC), foreign, "ledger_lines")
    assert open(os.path.join(foreign, "notes.txt")).read() == "kept"


def leave_as_stopped(folder, name="part-00000-1-c000.snappy.parquet"):
    """What a Spark write leaves when it is stopped before it commits (made up for the test)."""
    os.makedirs(os.path.join(folder, "_temporary", "0"))
    open(os.path.join(folder, name), "w").close()


def test_outputs_are_written_over_those_of_a_stopped_run(spark, lines, scratch):
    folders = {n: os.path.join(scratch, n) for n in ("export", "dedup", "split", "load", "empty")}
    for name, folder in folders.items():
        if name == "empty":
            os.makedirs(folder)
        else:
            leave_as_stopped(folder)
    report = quality_report(lines, ledger.SPEC)
    assert sinks.report_json(report, folders["export"], "ledger_lines").count() == 6
    assert sinks.report_json(report, folders["empty"], "ledger_lines").count() == 6
    order = ["load_date", "updated_at"]
    assert duplicates.write_latest_per_key(lines, ledger.KEYS, order, folders["dedup"]).count() > 0
    assert duplicates.write_quarantine(lines, ledger.KEYS, folders["split"]).count() == lines.count()
    assert write_with_checks(lines, folders["load"], ledger.SPEC).count() == 3


def test_quarantine_without_bad_keys(spark, scratch):
    df = spark.range(5).withColumnRenamed("id", "k")
    both = duplicates.write_quarantine(df, ["k"], os.path.join(scratch, "q"))
    assert both.where("quarantine_reason IS NULL").count() == 5


def test_jobs_resume_or_replace_in_the_same_folder(spark, scratch):
    for job in (maintenance.backfill_health_history, maintenance.spec_driven_health_runs, maintenance.dedup_latest_per_key):
        out = os.path.join(scratch, job.__name__)
        first = sorted(map(str, job(spark, data_dir(), out).collect()))
        assert sorted(map(str, job(spark, data_dir(), out).collect())) == first


def test_passing_failures_are_no_results(spark, scratch, monkeypatch):
    chosen = [s for s in specs.read_specs(spark, data_dir()) if s["spec_id"] == 1]

    def fails(*_):
        raise RuntimeError("executor lost")  # made up for the test

    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(specs, "run_checks", fails)
        specs.run_specs(spark, data_dir(), scratch, chosen)
    assert specs.run_specs(spark, data_dir(), scratch, chosen).count() == 6


def test_statuses_merged_at_the_same_time_all_stay(spark, scratch):
    stamp = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    report = quality_report(spark.range(5), TableSpec(keys=("id",)), stamp)
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda i: sinks.upsert_status(report, scratch, f"t{i}", "a"), range(4)))
    assert sinks.read_status(spark, scratch).select("table_name").distinct().count() == 4
    again = sinks.upsert_status(report, scratch, "t0", "z")
    assert {r.run_id for r in again.collect()} == {"a"}


def test_history_over_raw_timestamps(spark):
    start = dt.datetime(2026, 1, 1)
    rows = [(i % 40, start + dt.timedelta(minutes=7 * (i // 2))) for i in range(300)]
    df = spark.createDataFrame(rows, "k int, at timestamp_ntz")
    found = history.backfill_health_history(df, TableSpec(keys=("k",), update_column="at")).collect()
    assert len(found) == 150
    for r in found:
        keys = [k for k, at in rows if at <= r.as_of]
        assert (r.rows_to_date, r.duplicate_key_count) == (len(keys), sum(keys.count(k) > 1 for k in set(keys)))


def test_scope_values_take_the_type_of_the_column(spark):
    df = spark.createDataFrame([("3", 2), ("03", 3), ("x", 4)], "code string, n int")
    assert [r.n for r in scope.scope_value(df, "code", 3).collect()] == [2]
    assert [r.n for r in scope.scope_list(df, "n", ["3", 4]).collect()] == [3, 4]
    assert scope.scope_value(df, "n", 2.5).count() == 0


def test_update_column_resolves_once(spark):
    df = spark.createDataFrame([(i, i // 2) for i in range(20)], "Id int, Day int")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        report = quality_report(df, TableSpec(keys=("id",), update_column="day", case_sensitive=False)).collect()
    finally:
        spark.conf.unset("spark.sql.caseSensitive")
    assert {r.status for r in report} == {"Passed"}


def test_dotted_group_columns(spark):
    df = spark.createDataFrame([(1, 2, None), (1, 3, 4)], "`a.b` int, k int, v int")
    assert columns.completeness_by(df, ["k"], "a.b").collect()[0].null_count == 1
    assert columns.numeric_range_by(df, ["k"], "a.b").count() == 1


def test_sketches_count_empty_text(spark):
    df = spark.createDataFrame([("",), ("a",), (None,)], "t string")
    assert round(approx.approx_key_density(df, ["t"]).collect()[0].approx_distinct) == 2


def test_command_line_on_a_catalog_table(spark, scratch):
    spark.sql(f"CREATE DATABASE command_line_test LOCATION '{scratch}/schema'")
    spark.range(20).selectExpr("id", "id % 4 AS part").write.saveAsTable("command_line_test.numbers")
    out = os.path.join(scratch, "out")
    args = ["--table", "command_line_test.numbers", "--keys", "id", "--scope", "part=1", "--scope", "part=2", "--output", out]
    assert command_line(args) == 0
    rows = {r.check_name: r for r in sinks.read_report_json(spark, out).collect()}
    assert rows["uniqueness"].status == "Passed"
    assert json.loads(rows["completeness"].details)["row_count"] == 10


def test_published_loads_account_for_every_row(spark, lines, scratch):
    report = maintenance.audited_load_publish(spark, data_dir(), scratch).collect()
    folder = os.path.join(scratch, f"through={max(r.load_date for r in report)}", "version=1")
    published, rejected, held = (spark.read.parquet(os.path.join(folder, n)) for n in ("published", "rejected", "held"))
    passed = [r for r in report if r.status == "published"]
    assert published.count() == published.select(*ledger.KEYS).distinct().count() == sum(r.new_keys for r in passed)
    assert held.count() == sum(r.row_count for r in report if r.status == "held")
    reasons = {r.reason: r["count"] for r in rejected.groupBy("reason").count().collect()}
    assert reasons.get("null_key", 0) == sum(r.null_key_rows for r in passed)
    assert reasons.get("conflicting", 0) == sum(r.conflicting_rows for r in passed)
    assert reasons.get("no_load", 0) == lines.where("load_date IS NULL").count()
    files = sorted(published.inputFiles())
    assert sorted(map(str, maintenance.audited_load_publish(spark, data_dir(), scratch).collect())) == sorted(map(str, report))
    assert sorted(spark.read.parquet(os.path.join(folder, "published")).inputFiles()) == files


def test_late_rows_are_published_and_stopped_runs_resume(spark, scratch, monkeypatch):
    def run(rows):
        df = spark.createDataFrame(rows, "id int, day int, value string")
        report = publish.publish_loads(df, ["id"], "day", scratch).collect()
        folders = sorted(os.listdir(os.path.join(scratch, "through=8")))
        tables = os.path.join(scratch, "through=8", folders[-1])
        published = {tuple(r) for r in spark.read.parquet(os.path.join(tables, "published")).collect()}
        assert len(published) == sum(r.new_keys for r in report)
        return published, folders

    rows = [(10 * day + i, day, "a") for day in range(1, 9) for i in range(3)]
    first, folders = run(rows)
    assert first == {r for r in rows if r[1] > 6} and folders == ["version=1"]
    more = [*rows, (99, 8, "late"), (98, 7, "late")]

    def stop_at_held_rows(spark, path):
        if path.endswith("held"):
            raise InterruptedError
        return path

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(publish, "replaceable", stop_at_held_rows)
        run(more)
    finished = os.path.join(scratch, "through=8", "version=2", "published")
    files = sorted(os.listdir(finished))
    late, folders = run(more[::-1])
    assert late == first | {(99, 8, "late"), (98, 7, "late")} and folders == ["version=1", "version=2"]
    assert sorted(os.listdir(finished)) == files
    # The same number of rows with another value is a change.
    changed, folders = run([*rows, (99, 8, None), (98, 7, "late")])
    assert (99, 8, None) in changed and len(folders) == 3


PUBLISH_LOGGED = """
import sys
from pyspark.sql import SparkSession
from tablehealth.plans import publish
settings = {"master": "local[4]", "ui.enabled": "false", "sql.shuffle.partitions": "4", "checkpoint.dir": sys.argv[1] + "/shared"}
settings |= {"eventLog.enabled": "true", "eventLog.dir": sys.argv[1] + "/log", "eventLog.compress": "false"}
spark = SparkSession.builder.config(map={"spark." + k: v for k, v in settings.items()}).getOrCreate()
text = "concat_ws('', transform(sequence(1, 16), i -> base64(unhex(sha2(concat(id, ':', i), 256)))))"
spark.range(20000).selectExpr("id", "id % 10 AS day", text + " AS value").write.parquet(sys.argv[1] + "/rows")
report = publish.publish_loads(spark.read.parquet(sys.argv[1] + "/rows"), ["id"], "day", sys.argv[1] + "/out")
assert sum(r.new_keys for r in report.collect()) == 8000
spark.stop()
"""


def test_publishing_shuffles_whole_rows_once(scratch):
    os.makedirs(os.path.join(scratch, "log"))
    root = Path(publish.__file__).parents[2]
    subprocess.run([sys.executable, "-c", PUBLISH_LOGGED, scratch], cwd=root, check=True, timeout=300)
    logs = [f for f in Path(scratch, "log").rglob("*") if f.is_file() and not f.name.startswith(("appstatus", "."))]
    events = [json.loads(line) for f in logs for line in f.read_text().splitlines()]
    tasks = [e["Task Metrics"] for e in events if e["Event"] == "SparkListenerTaskEnd"]
    size = 20000 * 16 * 44
    assert 0.5 * size < sum(t["Shuffle Write Metrics"]["Shuffle Bytes Written"] for t in tasks) < 1.5 * size


def test_crowded_keys_are_published_alike(spark, scratch, monkeypatch):
    rows = [(key, day, "a") for day in range(1, 10) for key in (1, 1, 1, 2, 2, 3, 4)]
    rows += [(1, 9, "b"), (1, 9, "c"), (2, 8, "b"), (2, 3, None), (3, 9, "a"), (5, 9, None), (5, 9, None), (None, 9, "a"), (4, None, "a")]
    df = spark.createDataFrame(rows, "id int, day int, value string")
    found = []
    for crowd in (10_000, 12, 0):
        monkeypatch.setattr(publish, "CROWD", crowd)
        out = os.path.join(scratch, str(crowd))
        report = publish.publish_loads(df, ["id"], "day", out).collect()
        tables = [spark.read.parquet(os.path.join(out, "through=9", "version=1", n)) for n in ("published", "rejected", "held")]
        found.append([sorted(map(str, r)) for r in (report, *(t.collect() for t in tables))])
        assert {tuple(r) for r in tables[0].collect()} == {(1, 8, "a"), (2, 9, "a"), (3, 9, "a"), (4, 9, "a"), (5, 9, None)}
        assert {r.load_date: r.conflicting_rows for r in report if r.conflicting_rows} == {3: 3, 8: 3, 9: 5}
        assert tables[1].count() == 3 + 5 + 2
    assert found[0] == found[1] == found[2]
