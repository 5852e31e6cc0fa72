"""Health runs driven by a table of check configurations.

Each configuration row names a table, its key columns, an optional update
column, an optional scope (a column and a list of literal values), the NULL
limit, the volume ratio and the number of baseline periods. Names resolve
ignoring case. Configurations are few, so they are read to the driver; the
checks themselves run as Spark jobs over each configured table.
"""

from __future__ import annotations

import datetime as _dt
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from tablehealth.operators.scope import scope_list
from tablehealth.plans.suite import CheckResult, run_checks, why
from tablehealth.sources.tables import check_schema, committed, scan_table, table_exists
from tablehealth.sources.schemas import declared_schema
from tablehealth.spec import LASTING_ERRORS, TableSpec, UnresolvedColumnError, resolve_name

SPEC_RUN_DDL = (
    "spec_id bigint, table_name string, check_order int, check_name string, status string, "
    "checked_at timestamp, details string, message string"
)

VALIDATION_DDL = (
    "spec_id bigint, table_name string, table_found boolean, unresolved_columns array<string>, "
    "no_keys boolean, empty_scope boolean, status string"
)


def read_specs(spark: SparkSession, data_dir: str, table: str = "check_specs") -> list[dict]:
    """The configurations, checked against their declared schema."""
    df = spark.read.parquet(os.path.join(data_dir, f"{table}.parquet"))
    check_schema(df.schema, declared_schema("check_specs"), f"table {table!r}")
    return [r.asDict(recursive=True) for r in df.orderBy("spec_id").collect()]


def validate_specs(spark: SparkSession, data_dir: str, specs: list[dict]) -> DataFrame:
    """Check each configuration against the schema of the table it names,
    reading schemas only, before any health run.

    Columns: spec_id, table_name, table_found, unresolved_columns (key
    columns, then the update column, then the scope column, as written,
    that match no column ignoring case; all of them if the table is
    missing), no_keys, empty_scope (an empty value list; NULL means the
    whole table) and status ('ok' or 'invalid').
    """
    rows = []
    for s in specs:
        names = list(s["key_columns"] or [])
        names += [n for n in (s["lud_column"], s["scope_column"]) if n is not None]
        found = table_exists(spark, data_dir, s["table_name"])
        if found:
            schema = scan_table(spark, data_dir, s["table_name"], declared=False).schema
            unresolved = []
            for n in names:
                try:
                    resolve_name(schema, n, case_sensitive=False)
                except UnresolvedColumnError:
                    unresolved.append(n)
        else:
            unresolved = names
        no_keys = len(s["key_columns"] or []) == 0
        empty_scope = s["scope_values"] is not None and len(s["scope_values"]) == 0
        ok = found and not unresolved and not empty_scope
        rows.append(
            (s["spec_id"], s["table_name"], found, unresolved, no_keys, empty_scope, "ok" if ok else "invalid")
        )
    return spark.createDataFrame(rows, VALIDATION_DDL)


def spec_table_spec(s: dict) -> TableSpec:
    return TableSpec(
        keys=tuple(s["key_columns"] or ()),
        update_column=s["lud_column"],
        null_pct_limit=float(s["null_pct_limit"]),
        min_volume_ratio=float(s["min_volume_ratio"]),
        baseline_periods=int(s["baseline_periods"]),
        case_sensitive=False,
        table_name=s["table_name"],
    )


def run_spec(spark: SparkSession, data_dir: str, s: dict) -> list[CheckResult]:
    """The suite for one configuration; a scope that cannot be applied or
    selects no rows gives a single 'scope' Error result. Failures that may pass,
    such as lost executors, raise, so they are never stored as a result."""
    try:
        df = scan_table(spark, data_dir, s["table_name"], declared=False)
        if s["scope_column"] is not None and s["scope_values"] is not None:
            column = resolve_name(df.schema, s["scope_column"], case_sensitive=False)
            df = scope_list(df, column, list(s["scope_values"]))
        return run_checks(df, spec_table_spec(s))
    except LASTING_ERRORS as e:
        return [CheckResult(0, "scope", "Error", None, why(e))]


SPEC_ROW_DDL = (
    "table_name string, check_order int, check_name string, status string, "
    "checked_at timestamp, details string, message string"
)


def _spec_dir(report_path: str, spec_id: int) -> str:
    return os.path.join(report_path, f"spec_id={spec_id}")


def run_specs(
    spark: SparkSession, data_dir: str, report_path: str, specs: list[dict], parallelism: int = 4
) -> DataFrame:
    """Run every enabled configuration independently and write its rows to
    the report table at ``report_path``, partitioned by spec_id.

    Configurations run concurrently, ``parallelism`` at a time, as separate
    Spark jobs sharing the cluster. Each writes its own partition folder and
    commits it in one write; after a stop, a rerun skips the configurations
    whose partition is committed and runs the rest. Returns the report
    table, read from the committed partitions.
    """
    todo = [s for s in specs if s["enabled"] and not committed(spark, _spec_dir(report_path, s["spec_id"]))]

    def run_one(s: dict) -> None:
        stamp = _dt.datetime.now(_dt.timezone.utc)
        results = run_spec(spark, data_dir, s)
        rows = [(s["table_name"], r.order, r.name, r.status, stamp, r.details, r.message) for r in results]
        target = _spec_dir(report_path, s["spec_id"])
        spark.createDataFrame(rows, SPEC_ROW_DDL).coalesce(1).write.mode("overwrite").parquet(target)

    if todo:
        with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(todo)))) as pool:
            list(pool.map(run_one, todo))
    done = [
        _spec_dir(report_path, s["spec_id"])
        for s in specs
        if committed(spark, _spec_dir(report_path, s["spec_id"]))
    ]
    if not done:
        return spark.createDataFrame([], SPEC_RUN_DDL)
    out = spark.read.schema(SPEC_RUN_DDL).option("basePath", report_path).parquet(*done)
    return out.select(*SPEC_RUN_COLUMNS)


SPEC_RUN_COLUMNS = [c.strip().split(" ")[0] for c in SPEC_RUN_DDL.split(",")]
