"""Where reports go: JSON lines, a history table and a current-status table.

All writes are Spark writes whose files appear when the job commits, so a
stopped run leaves either its complete output or none, and every sink is
idempotent per run: rerunning a run replaces that run's rows and nothing
else.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablehealth.sources.tables import committed, list_dirs, replaceable

REPORT_JSON_DDL = (
    "table_name string, check_order int, check_name string, status string, "
    "checked_at string, details string, message string"
)

HISTORY_COLUMNS = [
    "run_id",
    "table_name",
    "check_order",
    "check_name",
    "status",
    "checked_at",
    "details",
    "message",
]

STATUS_DDL = "table_name string, check_name string, status string, checked_at timestamp, run_id string"


# ----------------------------------------------------------------- JSON lines


def report_json_lines(report: DataFrame, table_name: str) -> DataFrame:
    """One JSON object per check: table_name, check_order, check_name,
    status, checked_at (ISO-8601 text), details (as a nested JSON object,
    not a quoted string) and message; NULL fields are written as null."""
    obj = F.struct(
        F.lit(table_name).alias("table_name"),
        F.col("check_order"),
        F.col("check_name"),
        F.col("status"),
        F.date_format(F.col("checked_at"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias("checked_at"),
        F.try_parse_json(F.col("details")).alias("details"),
        F.col("message"),
    )
    return report.select(F.to_json(obj, {"ignoreNullFields": "false"}).alias("value"))


def report_json(report: DataFrame, path: str, table_name: str) -> DataFrame:
    """Write the report as JSON lines under ``path`` and return the written
    lines read back, details rendered back to JSON text.

    The folder (new, or an earlier committed export) is replaced, so
    exporting the same run again overwrites it.
    """
    target = replaceable(report.sparkSession, path)
    report_json_lines(report, table_name).coalesce(1).write.mode("overwrite").text(target)
    return read_report_json(report.sparkSession, path)


def read_report_json(spark: SparkSession, path: str) -> DataFrame:
    """Read exported JSON lines; an object field read as text keeps its JSON."""
    return spark.read.schema(REPORT_JSON_DDL).json(path)


# ---------------------------------------------------------------- history


def append_history(report: DataFrame, path: str, run_id: str, table_name: str) -> None:
    """Add one run's report rows to the history table at ``path``.

    The table is partitioned by run_id and written with dynamic partition
    overwrite: rerunning a run_id replaces exactly that run's rows, other
    runs are never touched, and a run stopped midway leaves no partial set
    because its partition is swapped in only when the job commits.
    """
    rows = report.select(
        F.lit(run_id).alias("run_id"),
        F.lit(table_name).alias("table_name"),
        "check_order",
        "check_name",
        "status",
        "checked_at",
        "details",
        "message",
    )
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .parquet(path)
    )


def read_history(spark: SparkSession, path: str) -> DataFrame:
    schema = (
        "table_name string, check_order int, check_name string, status string, "
        "checked_at timestamp, details string, message string, run_id string"
    )
    return spark.read.schema(schema).parquet(path).select(*HISTORY_COLUMNS)


# ---------------------------------------------------------- current status


def read_status(spark: SparkSession, path: str) -> DataFrame:
    """The current-status table: the newest stored row of each table and check;
    of rows checked at the same time, the one stored first."""
    runs = [d for d in list_dirs(spark, path) if committed(spark, d)]
    if not runs:
        return spark.createDataFrame([], STATUS_DDL)
    rows = spark.read.schema(f"{STATUS_DDL}, stored_at timestamp").parquet(*runs)
    newest = F.max_by(F.struct("status", "checked_at", "run_id"), F.struct("checked_at", -F.unix_micros("stored_at")))
    return rows.groupBy("table_name", "check_name").agg(newest.alias("row")).select("table_name", "check_name", "row.*")


def upsert_status(report: DataFrame, path: str, table_name: str, run_id: str) -> DataFrame:
    """Merge one run's statuses into the current-status table at ``path``.

    The table shows one row per (table_name, check_name); an incoming row
    replaces the stored one when its checked_at is later, and checks absent
    from the run keep their stored row. Every run is stored in a folder of its
    own and readers pick the newest rows, so runs that merge at the same time
    don't lose each other's rows and a stopped merge changes nothing.
    """
    rows = report.select(
        F.lit(table_name).alias("table_name"),
        "check_name",
        "status",
        "checked_at",
        F.lit(run_id).alias("run_id"),
        F.current_timestamp().alias("stored_at"),
    )
    target = os.path.join(path, f"run={uuid.uuid4().hex}")
    rows.coalesce(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(target)
    return read_status(report.sparkSession, path)
