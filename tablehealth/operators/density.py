"""Value frequencies and skew profiles of single columns.

Each profiled column is grouped on its own (never as a composite). NULL is
a value: it gets its own frequency row, adds one to the distinct count and
can be the most frequent value. The grouped counts are combined on the map
side, so a hot value holding a third of all rows costs one partial count
per task. Several columns become independent branches of one plan, each
reading only its own column from the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablehealth.functions.exprs import is_orderable, render_text, render_text_sql, sql_str
from tablehealth.spec import ResolvedColumn, resolve_column

PROFILE_COLUMNS = [
    "column_name",
    "most_frequent_value",
    "max_count",
    "least_frequent_value",
    "min_count",
    "avg_count",
    "distinct_values",
    "total_rows",
]


def _resolved(df: DataFrame, c: str | ResolvedColumn) -> ResolvedColumn:
    return c if isinstance(c, ResolvedColumn) else resolve_column(df, c)


def value_counts(df: DataFrame, c: str | ResolvedColumn) -> DataFrame:
    """Rows per distinct value of one column: ``__v`` (native type), ``__n``."""
    rc = _resolved(df, c)
    return df.selectExpr(f"{rc.sql} AS __v").groupBy("__v").agg(F.expr("count(1) AS __n"))


def value_frequency(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per distinct value of each column, each column on its own.

    Values are rendered as text (integers as digits, dates as YYYY-MM-DD,
    strings unchanged); NULL is a value of its own and stays NULL. For each
    column the counts sum to the number of rows.
    Columns: column_name, value, row_count.
    """
    out = None
    for name in columns:
        rc = resolve_column(df, name)
        part = value_counts(df, rc).select(
            F.lit(rc.label).alias("column_name"),
            render_text(F.col("__v"), rc.dtype).alias("value"),
            F.col("__n").cast("bigint").alias("row_count"),
        )
        out = part if out is None else out.unionByName(part)
    if out is None:
        return df.sparkSession.createDataFrame([], "column_name string, value string, row_count bigint")
    return out


def profile_from_counts(counts: DataFrame, rc: ResolvedColumn) -> DataFrame:
    """Skew profile of one column from its value counts.

    Ties for the most and least frequent value go to the smallest value in
    the column's own type, NULL after every value: a struct of (count,
    is-NULL flag, value) orders the candidates, and ``min_by`` picks the
    value in the same aggregate.
    """
    key = "__v" if is_orderable(rc.dtype) else "to_json(__v)"
    agg = counts.selectExpr(
        f"min_by(__v, named_struct('n', -__n, 'null', __v IS NULL, 'v', {key})) AS __most",
        f"min_by(__v, named_struct('n', __n, 'null', __v IS NULL, 'v', {key})) AS __least",
        "max(__n) AS max_count",
        "min(__n) AS min_count",
        "count(1) AS distinct_values",
        "sum(__n) AS total_rows",
    )
    return agg.selectExpr(
        f"{sql_str(rc.label)} AS column_name",
        f"{render_text_sql('__most', rc.dtype)} AS most_frequent_value",
        "CAST(max_count AS BIGINT) AS max_count",
        f"{render_text_sql('__least', rc.dtype)} AS least_frequent_value",
        "CAST(min_count AS BIGINT) AS min_count",
        "try_divide(CAST(total_rows AS DOUBLE), distinct_values) AS avg_count",
        "CAST(distinct_values AS BIGINT) AS distinct_values",
        "CAST(total_rows AS BIGINT) AS total_rows",
    )


def key_density(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Skew profile of each column: most and least frequent value with
    their counts, mean count (rows / distinct values), distinct values with
    NULL counting one, and total rows. Values are rendered as text.
    """
    out = None
    for name in columns:
        rc = resolve_column(df, name)
        part = profile_from_counts(value_counts(df, rc), rc)
        out = part if out is None else out.unionByName(part)
    if out is None:
        return df.sparkSession.createDataFrame(
            [],
            "column_name string, most_frequent_value string, max_count bigint, "
            "least_frequent_value string, min_count bigint, avg_count double, "
            "distinct_values bigint, total_rows bigint",
        )
    return out


def update_density(df: DataFrame, update_column: str) -> DataFrame:
    """The skew profile of the update-date column: observed values only,
    NULL a value of its own, ties to the earliest value."""
    return key_density(df, [update_column])


def top_values(df: DataFrame, column: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent values of a column, NULL being a value.

    Ordered by count descending, ties by the smaller value, NULL after all
    values. A top-k is the point of this report, so ``limit`` is the
    feature; it plans as a per-task top-k merged on one task
    (``TakeOrderedAndProject``) over the grouped counts, never a full sort.
    Columns: rank, the column under its own name, row_count, share of all rows.
    """
    rc = resolve_column(df, column)
    counts = value_counts(df, rc)
    total = df.select(F.count(F.lit(1))).scalar()
    top = counts.orderBy(F.col("__n").desc(), F.col("__v").asc_nulls_last()).limit(k)
    w = Window.orderBy(F.col("__n").desc(), F.col("__v").asc_nulls_last())
    return top.select(
        F.row_number().over(w).alias("rank"),
        F.col("__v").alias(rc.label),
        F.col("__n").cast("bigint").alias("row_count"),
        (F.col("__n") / total).cast("double").alias("share"),
    )
