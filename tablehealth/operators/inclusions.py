"""Columns contained in others: the references between tables that nobody declared.

The values of all columns go into one inverted index, from each value to the columns
that hold it. Columns that a value has in common are then compared by counts alone:
values with the same set of columns are added up before any pair of columns is formed, so
pairs are made of a few sets of columns and never of rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablehealth.functions.exprs import quote

#: Columns are compared within a sort: text, whole numbers or dates.
SORTS = {"string": "text", "int": "number", "bigint": "number", "date": "date"}


def _values(table: DataFrame, numbers: dict[str, int]) -> DataFrame:
    """The distinct values of some columns of a table with their rows, as hashes."""
    cells = []
    for name, number in numbers.items():
        value = F.col(quote(name))
        if SORTS[table.schema[name].dataType.simpleString()] == "number":
            value = value.cast("bigint")
        hashes = F.when(value.isNotNull(), F.struct(F.xxhash64(value).alias("h1"), F.xxhash64(F.lit(1), value).alias("h2")))
        cells.append(F.struct(F.lit(number).alias("column"), hashes.alias("value")))
    cell = table.select(F.inline(F.array(*cells))).where("value is not null")
    return cell.groupBy("column", "value.h1", "value.h2").agg(F.count("*").alias("n"))


def inclusion_dependencies(tables: dict[str, DataFrame], max_missing_pct: float = 5.0) -> DataFrame:
    """All ordered pairs of columns of which the second holds nearly all rows' values of
    the first. Only NULL-free values of top-level text, integer and date columns count;
    integers of different width compare as numbers.

    Columns: table_name, column_name, in_table, in_column, missing_values (distinct),
    missing_rows, missing_pct (at most ``max_missing_pct``, judged on the exact share).
    """
    columns = [
        (table, f.name, SORTS[f.dataType.simpleString()])
        for table, df in tables.items()
        for f in df.schema.fields
        if f.dataType.simpleString() in SORTS
    ]
    parts = []
    for table, df in tables.items():
        numbers = {name: i for i, (owner, name, _) in enumerate(columns) if owner == table}
        if numbers:
            parts.append(_values(df, numbers))
    spark = next(iter(tables.values())).sparkSession
    names = spark.createDataFrame(
        [(i, *column) for i, column in enumerate(columns)], "column int, table_name string, column_name string, sort string"
    )
    # Each sort has an index of its own: the same text and number never meet.
    values = reduce(DataFrame.unionByName, parts).join(F.broadcast(names.select("column", "sort")), "column")
    index = values.groupBy("sort", "h1", "h2").agg(F.sort_array(F.collect_list(F.struct("column", "n"))).alias("cells"))
    sets = (
        index.select(F.col("cells.column").alias("columns"), F.inline("cells"))
        .groupBy("columns", "column")
        .agg(F.count("*").alias("distinct"), F.sum("n").alias("rows"))
    )
    totals = sets.groupBy("column").agg(F.sum("distinct").alias("all_values"), F.sum("rows").alias("all_rows"))
    common = (
        sets.select("*", F.explode("columns").alias("other"))
        .where("other <> column")
        .groupBy("column", "other")
        .agg(F.sum("distinct").alias("distinct"), F.sum("rows").alias("rows"))
    )
    inner = names.select("column", "table_name", "column_name")
    outer = names.select(F.col("column").alias("other"), F.col("table_name").alias("in_table"), F.col("column_name").alias("in_column"))
    missing = F.col("all_rows") - F.col("rows")
    return (
        common.join(totals, "column")
        .where(100 * missing <= max_missing_pct * F.col("all_rows"))
        .join(F.broadcast(inner), "column")
        .join(F.broadcast(outer), "other")
        .select(
            "table_name",
            "column_name",
            "in_table",
            "in_column",
            (F.col("all_values") - F.col("distinct")).alias("missing_values"),
            missing.alias("missing_rows"),
            (missing * 100.0 / F.col("all_rows")).alias("missing_pct"),
        )
    )
