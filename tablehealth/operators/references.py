"""Referential checks: values that point at nothing.

A fact column such as ``branch_code`` should only hold values present in its
reference table. The fact side is grouped by value first (combined on the
map side), so the anti join sees one row per distinct value, however hot a
value is; Spark broadcasts the reference keys only when it measures them as
small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablehealth.spec import resolve_column


def orphan_values(df: DataFrame, column: str, reference: DataFrame, reference_column: str) -> DataFrame:
    """Non-NULL values of ``column`` with no exact match (case and white
    space count) in ``reference_column``, with their rows and share of all
    rows. Columns: the column under its own name, row_count, share.
    """
    rc = resolve_column(df, column)
    ref = resolve_column(reference, reference_column)
    total = df.select(F.count(F.lit(1))).scalar()
    values = (
        df.select(rc.expr.alias("__v"))
        .where(F.col("__v").isNotNull())
        .groupBy("__v")
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    known = reference.select(ref.expr.alias("__ref")).where(F.col("__ref").isNotNull())
    orphans = values.join(known, F.col("__v") == F.col("__ref"), "left_anti")
    return orphans.select(
        F.col("__v").alias(rc.label),
        F.col("__n").cast("bigint").alias("row_count"),
        (F.col("__n") / total).cast("double").alias("share"),
    )
