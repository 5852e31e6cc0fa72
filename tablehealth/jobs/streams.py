"""Health jobs over tables read as streams.

The meter events arrive from an at-least-once bus and the ledger in daily
loads; these jobs read the tables' files as Structured Streaming sources and
return the final result once everything available has been processed. Progress
and results are kept in ``out_dir``: a later call with the same folder reads only
what is new. Without one, every call starts afresh in a folder of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablehealth.sources.tables import run_dir
from tablehealth.spec import TableSpec
from tablehealth.streaming import checks

METER_SPEC = TableSpec(keys=("event_uid",), table_name="meter_events")


def _meters(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.read_stream(spark, data_dir, "meter_events")


def stream_health_counters(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running NULL counts per column of the meter events."""
    return checks.stream_null_counters(_meters(spark, data_dir), run_dir(spark, "stream_health_counters", out_dir))


def stream_dedup_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The meter events with re-deliveries dropped, first arrival kept."""
    out = run_dir(spark, "stream_dedup_events", out_dir)
    return checks.stream_dedup(_meters(spark, data_dir), "event_uid", "ingest_ts", out)


def stream_duplicate_monitor(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running uniqueness check on event_uid."""
    out = run_dir(spark, "stream_duplicate_monitor", out_dir)
    return checks.stream_duplicate_monitor(_meters(spark, data_dir), "event_uid", out)


def stream_daily_event_volume(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily event counts by event time, with late arrivals."""
    out = run_dir(spark, "stream_daily_event_volume", out_dir)
    return checks.stream_daily_event_volume(_meters(spark, data_dir), out)


def stream_volume_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-day volume alerts on distinct events."""
    out = run_dir(spark, "stream_volume_alerts", out_dir)
    return checks.stream_volume_alerts(_meters(spark, data_dir), out)


def stream_key_density(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running skew profile of meter_id."""
    out = run_dir(spark, "stream_key_density", out_dir)
    return checks.stream_key_density(_meters(spark, data_dir), "meter_id", out)


def stream_load_checks(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each ledger load checked as it lands."""
    out = run_dir(spark, "stream_load_checks", out_dir)
    lines = checks.read_stream(spark, data_dir, "ledger_lines")
    return checks.stream_load_checks(lines, ("entry_id", "line_no"), "load_date", out)


def stream_micro_batch_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The health suite on each micro-batch of meter events."""
    out = run_dir(spark, "stream_micro_batch_reports", out_dir)
    return checks.stream_batch_reports(_meters(spark, data_dir), METER_SPEC, out)


def stream_closed_day_volume(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct meter events per day, and whether the day is closed: events more
    than six days younger have arrived."""
    out = run_dir(spark, "stream_closed_day_volume", out_dir)
    return checks.stream_closed_days(_meters(spark, data_dir), out)


def stream_completeness_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """NULL shares of the meter events' columns for every day, late rows included."""
    out = run_dir(spark, "stream_completeness_alerts", out_dir)
    return checks.stream_completeness(_meters(spark, data_dir), out, "event_ts", "event_uid")


def stream_silent_meters(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Silences of more than three days of each meter, ended or still open."""
    out = run_dir(spark, "stream_silent_meters", out_dir)
    return checks.stream_silences(_meters(spark, data_dir), "meter_id", "event_ts", out)


def stream_late_arrivals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How late the meter events of each kind arrive: quantiles of their delay."""
    out = run_dir(spark, "stream_late_arrivals", out_dir)
    return checks.stream_delays(_meters(spark, data_dir), "kind", "event_ts", "ingest_ts", out)
