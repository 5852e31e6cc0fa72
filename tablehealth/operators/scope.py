"""Scopes: the rows of a table a health run looks at.

A scope is a filter on the table. Values are always literals of the column's
type, never SQL text, so a value such as ``O'Varel Quay`` or ``2026-10-30`` is
compared as given. Because the filters are plain Catalyst predicates they are
pushed into the Parquet scan and prune partitions when the column is a
partition column.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from decimal import Decimal
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablehealth.spec import EmptyScopeError, resolve_column


def _literal(value: Any, dtype: T.DataType) -> Column:
    """``value`` as a literal of ``dtype``: '2026-10-30' becomes the date it
    names when the column is a date, 3 becomes '3' when it is text. A number
    keeps its own type beside a numeric column, so 2.5 doesn't turn into 2."""
    lit = F.lit(value)
    number = isinstance(value, (int, float, Decimal)) and not isinstance(value, bool)
    return lit if number and isinstance(dtype, T.NumericType) else lit.cast(dtype)


def value_predicate(df: DataFrame, column: str, value: Any) -> Column:
    """Rows where ``column`` equals ``value`` exactly; NULL never matches."""
    rc = resolve_column(df, column)
    return rc.expr == _literal(value, rc.dtype)


def list_predicate(df: DataFrame, column: str, values: Iterable[Any]) -> Column:
    """Rows where ``column`` equals one of ``values``. An empty list selects
    no rows; a value listed twice changes nothing."""
    rc = resolve_column(df, column)
    vals = list(dict.fromkeys(values))
    if not vals:
        return F.lit(False)
    return rc.expr.isin([_literal(v, rc.dtype) for v in vals])


def scope_value(df: DataFrame, column: str, value: Any) -> DataFrame:
    """Keep rows whose ``column`` equals the literal ``value``."""
    return df.filter(value_predicate(df, column, value))


def scope_list(df: DataFrame, column: str, values: Iterable[Any]) -> DataFrame:
    """Keep rows whose ``column`` is one of the literal ``values``."""
    return df.filter(list_predicate(df, column, values))


def scope_columns(df: DataFrame, scope: Mapping[str, Any]) -> DataFrame:
    """Apply several scope columns at once; every condition must hold.

    Each entry maps a column to one value or to a list of values.
    """
    cond: Column | None = None
    for column, value in scope.items():
        if isinstance(value, (list, tuple, set, frozenset)):
            pred = list_predicate(df, column, value)
        else:
            pred = value_predicate(df, column, value)
        cond = pred if cond is None else cond & pred
    return df if cond is None else df.filter(cond)


def scope_expression(df: DataFrame, predicate: Column) -> DataFrame:
    """Keep rows for which a caller-built predicate is true."""
    return df.filter(predicate)


def scope_latest(df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose ``column`` equals its greatest non-NULL value.

    The maximum is a scalar subquery over the same table, so the whole scope
    stays one lazy plan and the comparison is pushed into the scan.
    """
    rc = resolve_column(df, column)
    latest = df.select(F.max(rc.expr)).scalar()
    return df.filter(rc.expr == latest)


def scope_in(df: DataFrame, column: str, other: DataFrame, other_column: str) -> DataFrame:
    """Keep rows whose ``column`` equals some value of ``other_column`` in
    ``other``: a subquery scope, planned as a left semi join.

    Each kept row appears once per stored copy, whatever the number of
    matches, and no column of ``other`` is added. Spark broadcasts ``other``
    only when its measured size is under the broadcast threshold and shuffles
    both sides otherwise.
    """
    rc = resolve_column(df, column)
    oc = resolve_column(other, other_column)
    keys = other.select(oc.expr.alias("__scope_key")).where(F.col("__scope_key").isNotNull())
    return df.join(keys, rc.expr == F.col("__scope_key"), "left_semi")


def row_count_guard(df: DataFrame) -> DataFrame:
    """One row: the number of rows in scope and whether the scope is empty."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", (F.col("row_count") == 0).alias("is_empty")
    )


def require_rows(row_count: int, what: str = "scope") -> None:
    """Refuse to run checks on an empty scope."""
    if row_count == 0:
        raise EmptyScopeError(f"the {what} holds no rows; no check can run on it")
