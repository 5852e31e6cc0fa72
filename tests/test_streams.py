"""Stream jobs: files and folders of files, restarts, late and repeated rows."""

from __future__ import annotations

import inspect
import os

import pytest
from pyspark.sql import functions as F

from tablehealth.jobs import streams
from tablehealth.operators import density
from tablehealth.spec import EmptyScopeError
from tablehealth.streaming import checks
from tablehealth.streaming.batches import COMPACT_AFTER, BatchTable
from tests.conftest import data_dir

JOBS = [f for n, f in inspect.getmembers(streams, inspect.isfunction) if n.startswith("stream_")]


def rows_of(df) -> list[str]:
    return sorted(str(r) for r in df.drop("checked_at").collect())


@pytest.fixture(scope="module")
def folder_tables(spark, tmp_path_factory):
    """The stream tables as folders of three files, the latest rows in the first."""
    folder = str(tmp_path_factory.mktemp("tables"))
    for table, order in (("meter_events", "ingest_ts"), ("ledger_lines", "updated_at")):
        df = spark.read.parquet(os.path.join(data_dir(), f"{table}.parquet"))
        df.repartitionByRange(3, F.col(order).desc()).write.parquet(os.path.join(folder, f"{table}.parquet"))
    return folder


@pytest.mark.parametrize("job", JOBS, ids=lambda f: f.__name__)
def test_files_and_folders_give_the_same_in_any_time_zone(spark, folder_tables, scratch, job):
    expected = rows_of(job(spark, data_dir()))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert rows_of(job(spark, folder_tables, scratch)) == expected
        assert rows_of(job(spark, folder_tables, scratch)) == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def events(spark, folder, numbers):
    """Write one file for each (event, arrival) pair list."""
    schema = spark.read.parquet(os.path.join(data_dir(), "meter_events.parquet")).schema
    path = os.path.join(folder, "meter_events.parquet")
    for batch in numbers:
        rows = spark.createDataFrame(batch, "uid string, day int, hour int")
        day = F.expr("timestamp_ntz'2026-08-01 10:00:00' + make_dt_interval(day)")
        known = {"event_uid": F.col("uid"), "event_ts": day, "ingest_ts": day + F.expr("make_dt_interval(0, hour)")}
        cells = [known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields]
        rows.select(*cells).coalesce(1).write.mode("append").parquet(path)


def test_many_small_batches_stay_cheap_and_the_earliest_copy_wins(spark, scratch):
    out = os.path.join(scratch, "out")
    read = []
    for first in range(0, 30, 10):
        events(spark, scratch, [[(f"e{i}", i, 5), ("again", 3, 40 - i)] for i in range(first, first + 10)])
        stream = checks.read_stream(spark, scratch, "meter_events", 1)
        clean = checks.stream_dedup(stream, "event_uid", "ingest_ts", out)
        read.append(len(clean.inputFiles()))
        kept = clean.where("event_uid = 'again'").selectExpr("hour(ingest_ts - interval 10 hours) + 24 * (day(ingest_ts - interval 10 hours) - 4)").collect()
        assert clean.count() == first + 11 and [r[0] for r in kept] == [40 - first - 9]
    table = BatchTable(spark, os.path.join(out, "batches"), "event_uid string")
    assert len(table.folders()) == 1 and max(read) <= 8
    counted = checks.stream_duplicate_monitor(checks.read_stream(spark, scratch, "meter_events", 1), "event_uid", out + "2")
    assert tuple(counted.collect()[0]) == ("Failed", 1, 30)
    assert len(BatchTable(spark, os.path.join(out + "2", "batches"), "n int").folders()) <= COMPACT_AFTER


def test_late_rows_update_their_day(spark, scratch):
    out = os.path.join(scratch, "out")
    events(spark, scratch, [[("a", 0, 1), ("b", 20, 1)]])
    first = checks.stream_closed_days(checks.read_stream(spark, scratch, "meter_events"), out).collect()
    events(spark, scratch, [[("late", 0, 900)]])
    second = checks.stream_closed_days(checks.read_stream(spark, scratch, "meter_events"), out).collect()
    assert sorted((r.distinct_events, r.closed) for r in first) == [(1, False), (1, True)]
    assert sorted((r.distinct_events, r.closed) for r in second) == [(1, False), (2, True)]


def test_result_rows_are_written_and_replaced(spark, scratch):
    out = os.path.join(scratch, "out")

    def run():
        stream = checks.read_stream(spark, scratch, "meter_events")
        found = checks.stream_completeness(stream, out, "event_ts", "event_uid").where("column_name = 'kind'")
        written = spark.read.parquet(os.path.join(out, "results", "*")).where("column_name = 'kind'")
        return sorted(r.row_count for r in found.collect()), sorted((r.as_of_batch, r.row_count) for r in written.collect())

    events(spark, scratch, [[("a", 0, 1), ("b", 5, 1), ("c", 5, 1)]])
    assert run() == ([1, 2], [(0, 1), (0, 2)])
    events(spark, scratch, [[("late", 0, 900), ("also late", 0, 900)]])
    assert run() == ([2, 3], [(0, 1), (0, 2), (1, 3)])
    assert run() == ([2, 3], [(0, 1), (0, 2), (1, 3)])


def test_late_events_withdraw_a_silence(spark, scratch):
    out = os.path.join(scratch, "out")

    def run():
        stream = checks.read_stream(spark, scratch, "meter_events")
        return sorted((r.silent_since.day, r.resumed_at and r.resumed_at.day) for r in checks.stream_silences(stream, "meter_id", "event_ts", out).collect())

    events(spark, scratch, [[("a", 0, 1), ("b", 6, 1), ("c", 9, 1)]])
    assert run() == [(1, 7)]  # from day 7 to day 10 are exactly 72 hours
    events(spark, scratch, [[("late", 3, 900)]])
    assert run() == []
    events(spark, scratch, [[("new", 20, 1)]])
    assert run() == [(10, 21)]


def test_delay_quantiles_keep_their_rank(spark):
    found = streams.stream_late_arrivals(spark, data_dir()).collect()
    rows = spark.read.parquet(os.path.join(data_dir(), "meter_events.parquet")).select("kind", "event_ts", "ingest_ts").toPandas()
    delays = (rows.ingest_ts - rows.event_ts).dt.total_seconds().mul(1e6).round()
    assert len(found) == 3 * rows.kind.nunique()
    for r in found:
        own = delays[rows.kind == r.kind]
        assert len(own) == r.row_count
        assert (own <= r.delay_us).mean() >= r.probability - 0.005 and (own < r.delay_us).mean() <= r.probability + 0.005


def test_two_hundred_batches_rewrite_rows_twice_and_leave_few_folders(spark, scratch):
    written = []

    class Counting(BatchTable):
        def _write(self, rows, level, first, last):
            written.append((last - first + 1) * (level > 0))
            return super()._write(rows, level, first, last)

    def total(rows):
        return rows.groupBy("k").agg(F.sum("n").alias("n"))

    table = Counting(spark, scratch, "k int, n bigint", total)
    for batch in range(200):
        table.add(spark.range(1).selectExpr("0 AS k", "1L AS n").coalesce(1), batch)
        if batch == 100:
            table = Counting(spark, scratch, "k int, n bigint", total)
    again = BatchTable(spark, scratch, "k int, n bigint", total)
    assert [r.n for r in again.read().collect()] == [r.n for r in table.read().collect()] == [200]
    assert sum(written) <= 2 * 200
    assert len(again.folders()) <= 2 * COMPACT_AFTER and len(os.listdir(scratch)) <= 5 * COMPACT_AFTER


def test_a_stream_without_rows_raises(spark, scratch):
    os.makedirs(os.path.join(scratch, "meter_events.parquet"))
    with pytest.raises(EmptyScopeError):
        streams.stream_duplicate_monitor(spark, scratch)


def test_density_equals_the_batch_profile(spark):
    batch = spark.read.parquet(os.path.join(data_dir(), "meter_events.parquet"))
    assert rows_of(streams.stream_key_density(spark, data_dir())) == rows_of(density.key_density(batch, ["meter_id"]))
