"""Audits that look across columns, versions, loads and deliveries."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablehealth.operators import (
    columns,
    deliveries,
    dependencies,
    drift,
    formats,
    inclusions,
    reversals,
    snapshots,
    spellings,
)
from tablehealth.operators.components import linked_groups
from tablehealth.sources.tables import scan_table

#: The date by which each table shows when it received something.
ARRIVALS = {
    "ledger_lines": "load_date",
    "account_master": "updated_on",
    "meter_events": "ingest_ts",
    "feed_raw": "received_on",
}

#: What an account version may correct.
CORRECTABLE = (
    "account_code",
    "holder_name",
    "email",
    "country",
    "segment",
    "opened_on",
    "credit_limit",
    "risk_score",
    "is_active",
)


def missing_load_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The days on which a table received nothing, as one row per gap."""
    gaps = [
        deliveries.missing_days(scan_table(spark, data_dir, table), column).select(F.lit(table).alias("table_name"), "*")
        for table, column in ARRIVALS.items()
    ]
    return reduce(DataFrame.unionByName, gaps)


def feed_duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier files that were delivered again with the same lines."""
    feed = scan_table(spark, data_dir, "feed_raw")
    return deliveries.repeated_deliveries(feed, "file_name", "received_on", ["line_no", "raw_line"])


def duplicate_account_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that belong together because they share e-mail addresses."""
    accounts = scan_table(spark, data_dir, "account_master")
    email = F.lower(F.regexp_replace("email", r"^\s+|\s+$", ""))
    return linked_groups(accounts, "account_id", F.when(email != "", email))


def account_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts added or changed between the ends of August and October 2026."""
    accounts = scan_table(spark, data_dir, "account_master")
    dates = dt.date(2026, 8, 31), dt.date(2026, 10, 31)
    return snapshots.snapshot_diff(accounts, "account_id", "version", "valid_from", *dates)


def column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns of the account versions determine others, and the exceptions."""
    return dependencies.column_dependencies(scan_table(spark, data_dir, "account_master"))


def feed_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The formats in which suppliers write each text column of the price feed."""
    return formats.format_profile(scan_table(spark, data_dir, "feed_raw"))


def column_profile_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile of every ledger column within each branch."""
    return columns.column_profile_by(scan_table(spark, data_dir, "ledger_lines"), "branch_code")


def load_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the values of each ledger load stray from the six loads before it."""
    ledger = scan_table(spark, data_dir, "ledger_lines")
    return drift.load_value_drift(ledger, "load_date", ["branch_code", "currency", "status"], ["amount", "fx_rate", "qty"])


def inclusion_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the warehouse tables whose values others contain, fully or nearly."""
    names = [*ARRIVALS, "branch_ref", "check_specs"]
    return inclusions.inclusion_dependencies({name: scan_table(spark, data_dir, name) for name in names})


def similar_holder_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account holders who may be registered under different spellings."""
    return spellings.similar_names(scan_table(spark, data_dir, "account_master"), "holder_name", "account_id")


def repeated_account_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose versions put a column back to an earlier value."""
    return reversals.returned_values(scan_table(spark, data_dir, "account_master"), "account_id", "version", CORRECTABLE)
