"""The formats in which text columns are written."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablehealth.functions.exprs import quote


def text_format(value: Column) -> Column:
    """The shape of a text: runs of capitals as 'A', of other letters as 'a',
    of digits as '9'; everything else stays."""
    for pattern, sign in ((r"\p{Lu}+", "A"), (r"[\p{L}&&[^\p{Lu}]]+", "a"), ("[0-9]+", "9")):
        value = F.regexp_replace(value, pattern, sign)
    return value


def format_profile(df: DataFrame) -> DataFrame:
    """Rows, share and least example of every format of every text column.
    Columns: column_name, format, row_count, row_pct, example."""
    names = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    cells = F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(quote(n)).alias("value")) for n in names])
    values = df.select(F.inline(cells)).where("value IS NOT NULL")
    formats = values.groupBy("column_name", text_format(F.col("value")).alias("format")).agg(
        F.count("*").alias("row_count"), F.min("value").alias("example")
    )
    totals = df.agg(*[F.count(quote(n)).alias(f"n{i}") for i, n in enumerate(names)]).select(
        F.inline(F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"n{i}").alias("total")) for i, n in enumerate(names)]))
    )
    return formats.join(totals, "column_name").select(
        "column_name", "format", "row_count", (F.col("row_count") * 100.0 / F.col("total")).alias("row_pct"), "example"
    )
