"""Health jobs over the other warehouse tables.

* ``account_master``: account versions, keyed by (account_id, version),
  updated on ``updated_on``; non-key columns mix decimals, doubles,
  booleans, dates and text.
* ``feed_raw``: supplier price files landed line by line as text, keyed by
  (file_name, line_no), received on ``received_on``.
* ``meter_events``: device readings from an at-least-once bus, keyed by
  ``event_uid``, measured at ``event_ts``.
* ``branch_ref``: the branch reference table.
* shared tables ``lineitem``, ``orders``, ``events`` and ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablehealth.operators import columns, scope, uniqueness, volume
from tablehealth.plans.suite import quality_report
from tablehealth.sources.tables import scan_table
from tablehealth.spec import TableSpec

ACCOUNT_SPEC = TableSpec(keys=("account_id", "version"), update_column="updated_on", table_name="account_master")
FEED_SPEC = TableSpec(keys=("file_name", "line_no"), update_column="received_on", table_name="feed_raw")
LINEITEM_SPEC = TableSpec(
    keys=("l_orderkey", "l_linenumber"), update_column="l_shipdate", table_name="lineitem"
)


def account_master_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full health suite on the account versions."""
    return quality_report(scan_table(spark, data_dir, "account_master"), ACCOUNT_SPEC)


def numeric_range_mixed_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric profile of the account versions: only numeric columns, no error
    from the boolean, date and text columns beside them."""
    return columns.numeric_range(scan_table(spark, data_dir, "account_master"), ACCOUNT_SPEC.keys)


def current_version_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Is account_id unique among the versions flagged current?"""
    accounts = scan_table(spark, data_dir, "account_master")
    current = scope.scope_value(accounts, "is_current", True)
    return uniqueness.uniqueness_check(current, ["account_id"])


def numeric_text_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each text column of the price feed: invalid numbers and whether the
    column qualifies as numeric text."""
    return columns.numeric_text_validation(scan_table(spark, data_dir, "feed_raw"))


def numeric_text_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric range of the price-feed text columns that hold only numbers."""
    return columns.numeric_text_range(scan_table(spark, data_dir, "feed_raw"), FEED_SPEC.keys)


def feed_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full health suite on the raw price feed."""
    return quality_report(scan_table(spark, data_dir, "feed_raw"), FEED_SPEC)


def feed_file_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Did the latest day's supplier lines shrink?"""
    return volume.volume_drop_check(scan_table(spark, data_dir, "feed_raw"), "received_on", 0.4, 6)


def event_volume_drop_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The volume check on meter events by calendar day of event time."""
    events = scan_table(spark, data_dir, "meter_events")
    daily = events.select(F.to_date("event_ts").alias("event_date"))
    return volume.volume_drop_check(daily, "event_date", 0.4, 6)


def scope_quoted_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The branch named O'Varel Quay: a scope value with an apostrophe."""
    return scope.scope_value(scan_table(spark, data_dir, "branch_ref"), "branch_name", "O'Varel Quay")


def orders_volume_drop_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The volume check on orders, each stored o_orderdate its own period."""
    return volume.volume_drop_check(scan_table(spark, data_dir, "orders"), "o_orderdate", 0.4, 6)


def events_daily_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The volume check on the events table by calendar day of ts."""
    events = scan_table(spark, data_dir, "events")
    return volume.volume_drop_check(events.select(F.to_date("ts").alias("event_date")), "event_date")


def lineitem_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full health suite on lineitem, ship timestamps taken as stored."""
    return quality_report(scan_table(spark, data_dir, "lineitem"), LINEITEM_SPEC)


def documents_text_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Is the document text a key? Texts compare byte for byte."""
    return uniqueness.uniqueness_check(scan_table(spark, data_dir, "documents"), ["text"])
