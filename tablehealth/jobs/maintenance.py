"""Ledger jobs that write tables, keep histories or estimate cheaply.

Jobs that write take a folder ``out_dir``: called again with the same one, they
resume an unfinished run or replace their earlier output. Without it, every call
writes to a new folder inside the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession

from tablehealth.jobs.ledger import KEYS, SCOPE_COLUMN, SPEC, TABLE, UPDATE, ledger
from tablehealth.operators import approx, duplicates, keysearch, repairs, seasonal
from tablehealth.plans import history, observed, publish, sinks, specs
from tablehealth.plans.suite import quality_report
from tablehealth.sources.tables import run_dir, scan_table
from tablehealth.spec import TableSpec


def exact_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole ledger rows stored more than once, with their number of copies."""
    return duplicates.exact_duplicate_rows(ledger(spark, data_dir))


def duplicate_key_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicated keys split into exact re-deliveries and conflicting versions."""
    return duplicates.duplicate_key_classification(ledger(spark, data_dir), KEYS, UPDATE)


def dedup_latest_per_key(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the ledger with only the latest version of every non-NULL key."""
    path = os.path.join(run_dir(spark, "dedup_latest_per_key", out_dir), "ledger_lines_latest")
    return duplicates.write_latest_per_key(ledger(spark, data_dir), KEYS, [UPDATE, "updated_at"], path)


def quarantine_bad_keys(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split the ledger into clean and quarantined rows; return both together."""
    path = os.path.join(run_dir(spark, "quarantine_bad_keys", out_dir), "ledger_lines_split")
    return duplicates.write_quarantine(ledger(spark, data_dir), KEYS, path)


def minimal_unique_key_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every minimal set of up to three candidate columns that is a key."""
    candidates = ["entry_id", "line_no", "account_id", "load_date", "updated_at", "amount"]
    return keysearch.minimal_unique_keys(ledger(spark, data_dir), candidates, 3)


def approx_key_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct counts of the keys and account_id."""
    return approx.approx_key_density(ledger(spark, data_dir), [*KEYS, "account_id"])


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of amount, fx_rate and qty."""
    return approx.approx_quantiles(
        ledger(spark, data_dir), ["amount", "fx_rate", "qty"], [0.01, 0.25, 0.5, 0.75, 0.99]
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """account_id values holding at least 1% of the ledger's rows."""
    return approx.heavy_hitters(ledger(spark, data_dir), "account_id", 0.01)


def sampled_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL shares of the non-key columns estimated from a random sample."""
    return approx.sampled_completeness(ledger(spark, data_dir), KEYS, 10000)


def seasonal_volume_expectation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each load against the loads of the same weekday in the weeks before."""
    return seasonal.seasonal_volume_expectation(ledger(spark, data_dir), UPDATE)


def partition_health_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, completeness and volume checks for every branch in one job."""
    return history.partition_health_matrix(ledger(spark, data_dir), SCOPE_COLUMN, SPEC)


def backfill_health_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The key and volume checks as they read after each load, written as a
    history table one load date at a time."""
    path = os.path.join(run_dir(spark, "backfill_health_history", out_dir), "ledger_health_history")
    return history.write_backfill(ledger(spark, data_dir), SPEC, path)


def health_report_json_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the ledger's health report as JSON lines and read them back."""
    path = os.path.join(run_dir(spark, "health_report_json_export", out_dir), "report")
    return sinks.report_json(quality_report(ledger(spark, data_dir), SPEC), path, TABLE)


def report_history_append(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Runs r1, r1 again and r2 appended to a history table: twelve rows."""
    path = os.path.join(run_dir(spark, "report_history_append", out_dir), "health_history")
    lines = ledger(spark, data_dir)
    for run_id in ("r1", "r1", "r2"):
        sinks.append_history(quality_report(lines, SPEC), path, run_id, TABLE)
    return sinks.read_history(spark, path)


def check_status_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """A current-status table after run 'a' (with the update column) and run
    'b' (without it): the newest result of each check wins."""
    path = os.path.join(run_dir(spark, "check_status_upsert", out_dir), "current_status")
    lines = ledger(spark, data_dir)
    first = _dt.datetime.now(_dt.timezone.utc)
    sinks.upsert_status(quality_report(lines, SPEC, first), path, TABLE, "a")
    no_update = TableSpec(keys=KEYS, table_name=TABLE)
    later = max(_dt.datetime.now(_dt.timezone.utc), first + _dt.timedelta(microseconds=1))
    return sinks.upsert_status(quality_report(lines, no_update, later), path, TABLE, "b")


def spec_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every configuration checked against the schema of its table."""
    return specs.validate_specs(spark, data_dir, specs.read_specs(spark, data_dir))


def spec_driven_health_runs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The health suite for every enabled configuration, rows tagged by spec."""
    path = os.path.join(run_dir(spark, "spec_driven_health_runs", out_dir), "spec_reports")
    return specs.run_specs(spark, data_dir, path, specs.read_specs(spark, data_dir))


def observed_ledger_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write a copy of the ledger and get its key-NULL, completeness and
    range checks from the write itself, without a second scan."""
    path = os.path.join(run_dir(spark, "observed_ledger_load", out_dir), "ledger_lines")
    return observed.write_with_checks(ledger(spark, data_dir), path, SPEC)


def audited_load_publish(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Audit each ledger load and publish the sound rows of those that did not shrink."""
    path = run_dir(spark, "audited_load_publish", out_dir)
    return publish.publish_loads(ledger(spark, data_dir), KEYS, UPDATE, path)


def feed_typed_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The supplier price feed as a typed table: every line once, from its latest
    delivery, with lines that can't be read in full set aside."""
    path = os.path.join(run_dir(spark, "feed_typed_load", out_dir), "feed_typed")
    types = {"unit_price": "double", "qty": "bigint", "pack_size": "bigint", "valid_from": "date"}
    feed = scan_table(spark, data_dir, "feed_raw")
    return repairs.write_typed_lines(feed, ["file_name", "line_no"], "received_on", types, path)


def account_history_repair(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Which version of each account was in force, from when to when."""
    path = os.path.join(run_dir(spark, "account_history_repair", out_dir), "account_history")
    accounts = scan_table(spark, data_dir, "account_master")
    return repairs.write_repaired_history(accounts, "account_id", "version", "valid_from", "is_current", path)
