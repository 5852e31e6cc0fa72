"""Health jobs over the general-ledger lines.

``ledger_lines`` is loaded daily in batches; its intended key is
``(entry_id, line_no)``, its update-date column ``load_date`` and its usual
scope column ``branch_code``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablehealth.operators import columns, density, references, scope, uniqueness, volume
from tablehealth.plans.suite import quality_report
from tablehealth.sources import tables
from tablehealth.spec import TableSpec

TABLE = "ledger_lines"
KEYS = ("entry_id", "line_no")
UPDATE = "load_date"
SCOPE_COLUMN = "branch_code"
THREE_BRANCHES = ("BR003", "BR011", "BR027")
SPEC = TableSpec(keys=KEYS, update_column=UPDATE, table_name=TABLE)


def ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.scan_table(spark, data_dir, TABLE)


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ledger line as stored, read with the declared schema."""
    return ledger(spark, data_dir)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """(entry_id, line_no) keys found in two or more rows, with row counts."""
    return uniqueness.duplicate_keys(ledger(spark, data_dir), KEYS)


def uniqueness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Is (entry_id, line_no) a key of the ledger?"""
    return uniqueness.uniqueness_check(ledger(spark, data_dir), KEYS)


def key_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL cells in entry_id and line_no, their total and the verdict."""
    return columns.key_null_check(ledger(spark, data_dir), KEYS)


def completeness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL share of every non-key column against the 5% limit."""
    return columns.completeness_check(ledger(spark, data_dir), KEYS, 5.0)


def numeric_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, maximum and mean of each numeric non-key column."""
    return columns.numeric_range(ledger(spark, data_dir), KEYS)


def value_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per value of each key column and of load_date, NULL included."""
    return density.value_frequency(ledger(spark, data_dir), [*KEYS, UPDATE])


def key_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skew profile of entry_id and of line_no."""
    return density.key_density(ledger(spark, data_dir), KEYS)


def update_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skew profile of load_date."""
    return density.update_density(ledger(spark, data_dir), UPDATE)


def key_density_hot_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skew profile of account_id, where a suspense account holds ~10% of rows."""
    return density.key_density(ledger(spark, data_dir), ["account_id"])


def top_key_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent account_id values with counts and shares."""
    return density.top_values(ledger(spark, data_dir), "account_id", 10)


def recent_update_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the latest seven load dates, latest first."""
    return volume.recent_update_volumes(ledger(spark, data_dir), UPDATE, 7)


def volume_drop_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Is the latest load below 40% of the mean of the six before it?"""
    return volume.volume_drop_check(ledger(spark, data_dir), UPDATE, 0.4, 6)


def rolling_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The volume rule at every load date against its six previous loads."""
    return volume.rolling_volume_check(ledger(spark, data_dir), UPDATE, 0.4, 6)


def volume_drop_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The volume check on load_date within every branch_code."""
    out = volume.volume_drop_by_group(ledger(spark, data_dir), SCOPE_COLUMN, UPDATE, 0.4, 6)
    return out.select(SCOPE_COLUMN, *volume.VOLUME_COLUMNS)


def completeness_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL share of each non-key column within each load."""
    return columns.completeness_by(ledger(spark, data_dir), KEYS, UPDATE, 5.0)


def numeric_range_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric profile of each numeric non-key column within each load."""
    return columns.numeric_range_by(ledger(spark, data_dir), KEYS, UPDATE)


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count and share of every column, keys included."""
    return columns.column_null_profile(ledger(spark, data_dir), KEYS)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, NULLs, distinct values and text or date extremes of every column."""
    return columns.column_profile(ledger(spark, data_dir))


def multi_key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Several candidate keys tested for uniqueness in one job."""
    candidates = [
        ["entry_id"],
        ["entry_id", "line_no"],
        ["entry_id", "line_no", "load_date"],
        ["source.file", "source.record"],
    ]
    return uniqueness.multi_key_uniqueness(ledger(spark, data_dir), candidates)


def scope_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of branch BR003."""
    return scope.scope_value(ledger(spark, data_dir), SCOPE_COLUMN, "BR003")


def scope_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of three branches."""
    return scope.scope_list(ledger(spark, data_dir), SCOPE_COLUMN, list(THREE_BRANCHES))


def scope_latest_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of the latest load."""
    return scope.scope_latest(ledger(spark, data_dir), UPDATE)


def scope_active_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows whose branch is active in the branch reference table."""
    branches = tables.scan_table(spark, data_dir, "branch_ref").where(F.col("is_active"))
    return scope.scope_in(ledger(spark, data_dir), SCOPE_COLUMN, branches, "branch_code")


def scope_two_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branch BR001 on the loads of 2026-10-30 and 2026-10-31."""
    return scope.scope_columns(
        ledger(spark, data_dir),
        {SCOPE_COLUMN: "BR001", UPDATE: ["2026-10-30", "2026-10-31"]},
    )


def row_count_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in a scope given by an empty list of branches: none."""
    return scope.row_count_guard(scope.scope_list(ledger(spark, data_dir), SCOPE_COLUMN, []))


def table_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full health suite on the whole ledger."""
    return quality_report(ledger(spark, data_dir), SPEC)


def scoped_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The health suite on three branches only."""
    scoped = scope.scope_list(ledger(spark, data_dir), SCOPE_COLUMN, list(THREE_BRANCHES))
    return quality_report(scoped, SPEC)


def latest_load_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily run: the health suite on the latest load only."""
    return quality_report(scope.scope_latest(ledger(spark, data_dir), UPDATE), SPEC)


def orphan_branch_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger branch codes missing from the branch reference table."""
    branches = tables.scan_table(spark, data_dir, "branch_ref")
    return references.orphan_values(ledger(spark, data_dir), SCOPE_COLUMN, branches, "branch_code")


def orphan_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger account ids with no version in the account master."""
    accounts = tables.scan_table(spark, data_dir, "account_master")
    return references.orphan_values(ledger(spark, data_dir), "account_id", accounts, "account_id")
