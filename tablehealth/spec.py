"""Configuration of one health run and resolution of its column names."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import (
    AnalysisException,
    ArithmeticException,
    ArrayIndexOutOfBoundsException,
    DateTimeException,
    IllegalArgumentException,
    NumberFormatException,
    SparkRuntimeException,
    UnsupportedOperationException,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablehealth.functions.exprs import quote


class HealthError(Exception):
    """Base class for errors raised by the health checks."""


class UnresolvedColumnError(HealthError):
    """A configured column name matches no column of the table."""


class EmptyScopeError(HealthError):
    """The scope selects no rows, so no check can run."""


class SchemaMismatchError(HealthError):
    """A table's schema differs from the schema it is declared with."""


#: Errors that lie in the data, the names or the scope, so that running again
#: gives the same. Anything else, such as lost executors, is no check result.
LASTING_ERRORS = (
    HealthError,
    AnalysisException,
    ArithmeticException,
    ArrayIndexOutOfBoundsException,
    DateTimeException,
    IllegalArgumentException,
    NumberFormatException,
    SparkRuntimeException,
    UnsupportedOperationException,
)


@dataclass(frozen=True)
class TableSpec:
    """What to check on a table.

    keys: columns that together should identify a row.
    update_column: optional last-update-date column behind the volume check.
    null_pct_limit: completeness fails above this NULL percentage.
    min_volume_ratio: the latest period fails below this share of the baseline.
    baseline_periods: number of earlier periods the baseline averages.
    case_sensitive: how names match the schema; None follows the session.
    """

    keys: tuple[str, ...] = ()
    update_column: str | None = None
    null_pct_limit: float = 5.0
    min_volume_ratio: float = 0.4
    baseline_periods: int = 6
    case_sensitive: bool | None = None
    table_name: str | None = field(default=None, compare=False)

    def __post_init__(self) -> None:
        if isinstance(self.keys, str):
            raise ValueError("keys must be a sequence of column names, not one string")
        object.__setattr__(self, "keys", tuple(self.keys))
        for k in self.keys:
            if not isinstance(k, str) or not k:
                raise ValueError(f"key column names must be non-empty strings: {k!r}")
        if self.update_column is not None and not isinstance(self.update_column, str):
            raise ValueError("update_column must be a column name")
        if self.baseline_periods < 1:
            raise ValueError("baseline_periods must be at least 1")
        if self.null_pct_limit < 0:
            raise ValueError("null_pct_limit must not be negative")
        if self.min_volume_ratio < 0:
            raise ValueError("min_volume_ratio must not be negative")


def session_case_sensitive(df: DataFrame) -> bool:
    conf = df.sparkSession.conf.get("spark.sql.caseSensitive", "false")
    return str(conf).lower() == "true"


def resolve_name(schema: T.StructType, name: str, case_sensitive: bool) -> str:
    """The schema's own spelling of the top-level column ``name``."""
    names = schema.fieldNames()
    if name in names:
        return name
    if not case_sensitive:
        matches = [n for n in names if n.lower() == name.lower()]
        if len(matches) == 1:
            return matches[0]
        if len(matches) > 1:
            raise UnresolvedColumnError(f"column name {name!r} is ambiguous: {matches}")
    raise UnresolvedColumnError(f"no column named {name!r}; columns are {names}")


@dataclass(frozen=True)
class ResolvedColumn:
    """A configured name bound to an expression of the table."""

    label: str
    expr: Column
    dtype: T.DataType
    top_level: str
    sql: str = ""


def resolve_column(df: DataFrame, name: str, case_sensitive: bool | None = None) -> ResolvedColumn:
    """Bind ``name`` to a column of ``df``.

    A top-level column wins; otherwise a dotted name is read as a path into
    struct fields, so ``source.file`` is field ``file`` of struct ``source``
    (NULL when the struct is NULL).
    """
    cs = session_case_sensitive(df) if case_sensitive is None else case_sensitive
    schema = df.schema
    try:
        top = resolve_name(schema, name, cs)
        return ResolvedColumn(name, F.col(quote(top)), schema[top].dataType, top, quote(top))
    except UnresolvedColumnError:
        if "." not in name:
            raise
    head, *path = name.split(".")
    top = resolve_name(schema, head, cs)
    expr = F.col(quote(top))
    sql = quote(top)
    dtype: T.DataType = schema[top].dataType
    for part in path:
        if not isinstance(dtype, T.StructType):
            raise UnresolvedColumnError(f"{name!r}: {head!r} is not a struct")
        fname = resolve_name(dtype, part, cs)
        expr = expr.getField(fname)
        sql = f"{sql}.{quote(fname)}"
        dtype = dtype[fname].dataType
    return ResolvedColumn(name, expr, dtype, top, sql)


def non_key_fields(df: DataFrame, key_tops: set[str]) -> list[T.StructField]:
    """All columns that are not keys, in schema order. The update-date and
    scope columns are included unless they are keys."""
    return [f for f in df.schema.fields if f.name not in key_tops]
