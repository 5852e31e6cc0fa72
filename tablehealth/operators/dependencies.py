"""Columns that determine other columns, exactly or almost."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablehealth.functions.exprs import quote


def _as_text(field: T.StructField) -> Column:
    """A column as text that is equal exactly where the values are."""
    c = F.col(quote(field.name))
    if isinstance(field.dataType, (T.ArrayType, T.StructType, T.MapType)):
        return F.to_json(c)
    if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
        return (c + F.lit(0).cast(field.dataType)).cast("string")  # -0.0 becomes 0.0
    return c.cast("string")


def column_dependencies(df: DataFrame) -> DataFrame:
    """For every ordered pair of columns, how far the first determines the second.

    Rows are counted once for each pair of values, combined before the shuffle;
    both directions of a pair are then read off these counts. Columns:
    determinant, dependent, breaking_values (values that occur with several
    values of the dependent), exception_rows (the fewest rows to remove so that
    the rule holds) and holds.
    """
    fields = df.schema.fields
    values = df.select(*[_as_text(f).alias(f"c{i}") for i, f in enumerate(fields)])
    pairs = [
        F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(f"c{a}").alias("x"), F.col(f"c{b}").alias("y"))
        for a, b in combinations(range(len(fields)), 2)
    ]
    counts = values.select(F.inline(F.array(*pairs))).groupBy("a", "b", "x", "y").agg(F.count("*").alias("n"))
    directions = F.array(F.struct("a", "b", "x"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"), F.col("y").alias("x")))
    by_value = counts.select("n", F.inline(directions)).groupBy("a", "b", "x").agg(
        F.count("*").alias("partners"), (F.sum("n") - F.max("n")).alias("exceptions")
    )
    names = F.array(*[F.lit(f.name) for f in fields])
    rules = by_value.groupBy("a", "b").agg(
        F.count_if(F.col("partners") > 1).alias("breaking_values"), F.sum("exceptions").alias("exception_rows")
    )
    return rules.select(
        F.get(names, "a").alias("determinant"),
        F.get(names, "b").alias("dependent"),
        "breaking_values",
        "exception_rows",
        (F.col("exception_rows") == 0).alias("holds"),
    )
