"""Check one table by name: the usual way to start a health run.

``check_table`` binds a catalog table (or any DataFrame), applies the scope,
and returns the report; ``python -m tablehealth`` does the same from the
command line and writes the report as JSON lines.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from tablehealth.operators.scope import scope_columns, scope_expression
from tablehealth.plans.suite import quality_report
from tablehealth.sources.tables import read_catalog_table
from tablehealth.spec import TableSpec


def check_table(
    spark: SparkSession,
    table: str | DataFrame,
    key_columns: Sequence[str],
    update_column: str | None = None,
    scope: Mapping[str, Any] | Column | None = None,
    null_pct_limit: float = 5.0,
    min_volume_ratio: float = 0.4,
    baseline_periods: int = 6,
) -> DataFrame:
    """The health report of ``table`` (a catalog name such as
    ``finance.ledger_lines``, or a DataFrame).

    ``scope`` maps columns to a literal value or a list of values (every
    entry applies), or is a predicate ``Column`` such as a subquery scope.
    Raises ``EmptyScopeError`` when the scope holds no rows.
    """
    if not isinstance(table, (str, DataFrame)):
        raise ValueError("table must be a table name or a DataFrame")
    df = read_catalog_table(spark, table) if isinstance(table, str) else table
    if isinstance(scope, Column):
        df = scope_expression(df, scope)
    elif scope:
        df = scope_columns(df, scope)
    spec = TableSpec(
        keys=tuple(key_columns),
        update_column=update_column,
        null_pct_limit=null_pct_limit,
        min_volume_ratio=min_volume_ratio,
        baseline_periods=baseline_periods,
        table_name=table if isinstance(table, str) else None,
    )
    return quality_report(df, spec)
