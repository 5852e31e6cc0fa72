"""Column expressions shared by the checks.

Everything here builds JVM-side ``Column`` expressions, so the checks stay
inside whole-stage codegen and never start a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A decimal number as the numeric-text checks accept it, after trimming:
# optional sign, digits with an optional fractional part (a digit on at least
# one side of the point), optional exponent. \z anchors at the very end, so
# a trailing line break does not pass.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Characters stripped from both ends of numeric text before it is judged.
NUMBER_PADDING = " \t"


def quote(name: str) -> str:
    """Backtick-quote a column name so dots, spaces and keywords are literal."""
    return "`" + name.replace("`", "``") + "`"


def sql_str(text: str) -> str:
    """``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_double(x: float) -> str:
    """A finite float as a Spark SQL double literal."""
    return f"CAST({float(x)!r} AS DOUBLE)"


def is_numeric_type(dtype: T.DataType) -> bool:
    """Integers, floating point and decimals: the types a range profile covers."""
    return isinstance(dtype, T.NumericType)


def is_exact_numeric(dtype: T.DataType) -> bool:
    """Types whose extremes are reported exactly as text as well as doubles."""
    return isinstance(dtype, (T.IntegralType, T.DecimalType))


def is_orderable(dtype: T.DataType) -> bool:
    """Whether Spark can compare values of ``dtype`` (maps and variants cannot)."""
    if isinstance(dtype, (T.MapType, T.VariantType)):
        return False
    if isinstance(dtype, T.ArrayType):
        return is_orderable(dtype.elementType)
    if isinstance(dtype, T.StructType):
        return all(is_orderable(f.dataType) for f in dtype.fields)
    return True


def render_text(c: Column, dtype: T.DataType) -> Column:
    """Render a value as text: integers as plain digits, dates as YYYY-MM-DD,
    strings unchanged, nested values as JSON. NULL stays NULL."""
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, (T.ArrayType, T.StructType, T.MapType)):
        return F.to_json(c)
    return c.cast("string")


def render_text_sql(c: str, dtype: T.DataType) -> str:
    """SQL text of ``render_text``."""
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, (T.ArrayType, T.StructType, T.MapType)):
        return f"to_json({c})"
    return f"CAST({c} AS STRING)"


def status_of(failed: Column) -> Column:
    """'Failed' when ``failed`` is true, else 'Passed'."""
    return F.when(failed, F.lit("Failed")).otherwise(F.lit("Passed"))
