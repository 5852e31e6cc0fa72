"""Values that a later version of a row takes up again: corrections that were undone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablehealth.functions.exprs import quote


def returned_values(df: DataFrame, key: str, version: str, columns: Sequence[str]) -> DataFrame:
    """Versions whose value in a column differs from the version before but equals an
    earlier one. NULL and NaN are values like others. Copies of a version count once; a
    version whose copies differ in a column is skipped for that column.

    Copies are combined before the shuffle, and the versions of one key are ordered
    separately for each column. Columns: the key, column_name, changed_version (the one
    that had last given up the value), restored_version and restored_value as text.
    """

    def shown(name: str) -> Column:
        value = F.col(quote(name))
        if isinstance(df.schema[name].dataType, (T.FloatType, T.DoubleType)):
            value = value + F.lit(0.0)  # makes -0.0 the 0.0 that it equals
        return F.struct(value.isNull().alias("missing"), value.cast("string").alias("text"))

    same = [F.struct(F.min(shown(c)).alias("least"), F.max(shown(c)).alias("most")).alias(f"c{i}") for i, c in enumerate(columns)]
    versions = df.groupBy(F.col(quote(key)).alias("key"), F.col(quote(version)).alias("version")).agg(*same)
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}.least"), F.col(f"c{i}.most")) for i, c in enumerate(columns)]
    values = versions.select("key", "version", F.inline(F.array(*cells))).where("least <=> most")
    in_order = Window.partitionBy("key", "column_name").orderBy("version")
    alike = Window.partitionBy("key", "column_name", "least").orderBy("version")
    around = values.select(
        "*", F.lag("least").over(in_order).alias("before"), F.lead("version").over(in_order).alias("next_version")
    )
    found = around.withColumn("changed_version", F.lag("next_version").over(alike))
    return found.where("changed_version is not null and before <> least").select(
        F.col("key").alias(key),
        "column_name",
        "changed_version",
        F.col("version").alias("restored_version"),
        F.col("least.text").alias("restored_value"),
    )
