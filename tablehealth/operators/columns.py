"""Per-column checks: key NULLs, completeness and numeric profiles.

Every check here is one flat aggregate: all columns' counters are computed
in a single pass over the table (optionally per group), and only the
aggregated row is reshaped into one row per column with ``inline``. The input
is never unpivoted, so the shuffle carries one partial row per task.

The per-column expressions are written as Spark SQL expression text and
handed to ``selectExpr``: a table with hundreds of columns then costs one
call into the JVM per plan instead of several per column. Column names are
always backtick-quoted and labels passed as string literals.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablehealth.functions.exprs import (
    NUMBER_PADDING,
    NUMBER_PATTERN,
    is_exact_numeric,
    is_numeric_type,
    quote,
    sql_double,
    sql_str,
)
from tablehealth.spec import non_key_fields, resolve_column

ROWS = "__rows"
ROWS_SQL = f"count(1) AS {ROWS}"

def _aggregate(df: DataFrame, group_by: Sequence[str], exprs: Sequence[str]) -> DataFrame:
    if group_by:
        return df.groupBy(*[F.col(quote(g)) for g in group_by]).agg(*[F.expr(e) for e in exprs])
    return df.selectExpr(*exprs)


def _inline(agg: DataFrame, keep: Sequence[str], structs: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    return agg.selectExpr(*[quote(k) for k in keep], *extra, f"inline(array({', '.join(structs)}))")


def _empty(df: DataFrame, ddl: str) -> DataFrame:
    return df.sparkSession.createDataFrame([], ddl)


def _status(failed_sql: str) -> str:
    return f"CASE WHEN {failed_sql} THEN 'Failed' ELSE 'Passed' END"


def struct_sql(fields: Sequence[tuple[str, str]]) -> str:
    """``named_struct`` text from (field name, expression text) pairs."""
    return "named_struct(" + ", ".join(f"{sql_str(n)}, {e}" for n, e in fields) + ")"


# ----------------------------------------------------------------- key NULLs


def key_null_aggs(key_sqls: Sequence[str], prefix: str = "__kn") -> list[str]:
    return [f"count_if({k} IS NULL) AS {prefix}{i}" for i, k in enumerate(key_sqls)]


def key_null_total(count: int, prefix: str = "__kn") -> str:
    terms = " + ".join(f"{prefix}{i}" for i in range(count)) or "0"
    return f"CAST({terms} AS BIGINT)"


def key_null_structs(labels: Sequence[str], prefix: str = "__kn") -> list[str]:
    return [
        struct_sql([("column_name", sql_str(lab)), ("null_count", f"CAST({prefix}{i} AS BIGINT)")])
        for i, lab in enumerate(labels)
    ]


def key_nulls_from(agg: DataFrame, labels: Sequence[str], prefix: str = "__kn") -> DataFrame:
    """Reshape the key-NULL counters of an aggregated row into the check's rows."""
    total = key_null_total(len(labels), prefix)
    out = _inline(agg, [], key_null_structs(labels, prefix), [f"{total} AS __total"])
    return out.selectExpr(
        "column_name", "null_count", "__total AS total_null_count", f"{_status('__total > 0')} AS status"
    )


def key_null_check(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """NULL cells per key column, their total and the verdict.

    A row with two NULL keys adds two to the total. NaN and empty text are
    not NULL. Columns: column_name, null_count, total_null_count, status.
    """
    rks = [resolve_column(df, k) for k in keys]
    agg = df.selectExpr(*key_null_aggs([rk.sql for rk in rks]))
    return key_nulls_from(agg, [rk.label for rk in rks])


# -------------------------------------------------------------- completeness


def completeness_aggs(names: Sequence[str], prefix: str = "__cn") -> list[str]:
    return [f"count_if({quote(n)} IS NULL) AS {prefix}{i}" for i, n in enumerate(names)]


def over_limit_sql(nulls: str, rows: str, limit: float) -> str:
    """Judged on the exact share: 100 * nulls > limit * rows, before rounding."""
    return f"(CAST({nulls} * 100 AS DOUBLE) > {sql_double(limit)} * CAST({rows} AS DOUBLE))"


def completeness_structs(
    labels: Sequence[str], limit: float, prefix: str = "__cn"
) -> tuple[list[str], str]:
    """Per-column completeness structs over ``__rows``, and whether any failed."""
    structs, fails = [], []
    for i, lab in enumerate(labels):
        n = f"{prefix}{i}"
        fail = over_limit_sql(n, ROWS, limit)
        fails.append(fail)
        structs.append(
            struct_sql(
                [
                    ("column_name", sql_str(lab)),
                    ("null_count", f"CAST({n} AS BIGINT)"),
                    ("row_count", f"CAST({ROWS} AS BIGINT)"),
                    ("null_pct", f"try_divide({n} * CAST(100.0 AS DOUBLE), {ROWS})"),
                    ("null_pct_floor", f"CAST(try_divide({n} * 100, {ROWS}) AS BIGINT)"),
                    ("column_status", _status(fail)),
                ]
            )
        )
    any_failed = fails[0] if len(fails) == 1 else f"greatest({', '.join(fails)})"
    return structs, any_failed


def completeness_from(
    agg: DataFrame,
    labels: Sequence[str],
    limit: float,
    keep: Sequence[str] = (),
    prefix: str = "__cn",
) -> DataFrame:
    """Reshape completeness counters (plus ``__rows``) into one row per column."""
    structs, any_failed = completeness_structs(labels, limit, prefix)
    out = _inline(agg, keep, structs, [f"{any_failed} AS __any"])
    return out.selectExpr(
        *[quote(k) for k in keep],
        "column_name",
        "null_count",
        "row_count",
        "null_pct",
        "null_pct_floor",
        "column_status",
        f"{_status('__any')} AS status",
    )


COMPLETENESS_DDL = (
    "column_name string, null_count bigint, row_count bigint, null_pct double, "
    "null_pct_floor bigint, column_status string, status string"
)


def completeness_check(df: DataFrame, keys: Sequence[str], null_pct_limit: float = 5.0) -> DataFrame:
    """NULL share of every non-key column against ``null_pct_limit`` percent.

    null_pct is exact; null_pct_floor is the share rounded down; a column
    fails when its exact share is strictly above the limit, and status is
    'Failed' on every row if any column failed. With no non-key column the
    result is empty (the suite reports it as Skipped).
    """
    tops = {resolve_column(df, k).top_level for k in keys}
    fields = non_key_fields(df, tops)
    if not fields:
        return _empty(df, COMPLETENESS_DDL)
    names = [f.name for f in fields]
    agg = df.selectExpr(ROWS_SQL, *completeness_aggs(names))
    return completeness_from(agg, names, null_pct_limit)


def completeness_by(
    df: DataFrame, keys: Sequence[str], group_by: str, null_pct_limit: float = 5.0
) -> DataFrame:
    """Completeness of each non-key column within each value of ``group_by``
    (NULL is a group of its own); the grouping column itself is left out.

    Columns: the group column, column_name, row_count, null_count, null_pct,
    column_status.
    """
    g = resolve_column(df, group_by).top_level
    tops = {resolve_column(df, k).top_level for k in keys} | {g}
    names = [f.name for f in non_key_fields(df, tops)]
    agg = _aggregate(df, [g], [ROWS_SQL, *completeness_aggs(names)])
    out = completeness_from(agg, names, null_pct_limit, keep=[g])
    return out.select(quote(g), "column_name", "row_count", "null_count", "null_pct", "column_status")


def column_null_profile(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """NULL count and share of every column, keys included, in one pass.

    Columns: column_name, is_key, null_count, null_pct.
    """
    tops = {resolve_column(df, k).top_level for k in keys}
    agg = df.selectExpr(ROWS_SQL, *completeness_aggs(df.columns))
    structs = [
        struct_sql(
            [
                ("column_name", sql_str(n)),
                ("is_key", "true" if n in tops else "false"),
                ("null_count", f"CAST(__cn{i} AS BIGINT)"),
                ("null_pct", f"try_divide(__cn{i} * CAST(100.0 AS DOUBLE), {ROWS})"),
            ]
        )
        for i, n in enumerate(df.columns)
    ]
    return _inline(agg, [], structs)


# ------------------------------------------------------------ numeric range


def numeric_fields(df: DataFrame, keys: Sequence[str]) -> list[T.StructField]:
    """Non-key columns of a numeric type (integers, float, double, decimal)."""
    tops = {resolve_column(df, k).top_level for k in keys}
    return [f for f in non_key_fields(df, tops) if is_numeric_type(f.dataType)]


def mean_sql(c: str, dtype: T.DataType) -> str:
    """Arithmetic mean of the non-NULL values as a double. Decimals are summed
    exactly and divided once, so the mean does not depend on partitioning;
    an overflowing exact sum falls back to a double sum."""
    if isinstance(dtype, T.DecimalType):
        return f"coalesce(try_divide(CAST(try_sum({c}) AS DOUBLE), count({c})), avg(CAST({c} AS DOUBLE)))"
    return f"avg(CAST({c} AS DOUBLE))"


def range_aggs(fields: Sequence[T.StructField], prefix: str = "__r") -> list[str]:
    out: list[str] = []
    for i, f in enumerate(fields):
        c = quote(f.name)
        out += [
            f"min({c}) AS {prefix}min{i}",
            f"max({c}) AS {prefix}max{i}",
            f"{mean_sql(c, f.dataType)} AS {prefix}avg{i}",
            f"count({c}) AS {prefix}cnt{i}",
        ]
    return out


RANGE_DDL = (
    "column_name string, min_value double, max_value double, avg_value double, "
    "min_exact string, max_exact string, value_count bigint"
)


def range_structs(fields: Sequence[T.StructField], prefix: str = "__r") -> list[str]:
    """Per-column range structs over range aggregates (with value_count)."""
    structs = []
    for i, f in enumerate(fields):
        mn, mx = f"{prefix}min{i}", f"{prefix}max{i}"
        exact = is_exact_numeric(f.dataType)
        structs.append(
            struct_sql(
                [
                    ("column_name", sql_str(f.name)),
                    ("min_value", f"CAST({mn} AS DOUBLE)"),
                    ("max_value", f"CAST({mx} AS DOUBLE)"),
                    ("avg_value", f"CAST({prefix}avg{i} AS DOUBLE)"),
                    ("min_exact", f"CAST({mn} AS STRING)" if exact else "CAST(NULL AS STRING)"),
                    ("max_exact", f"CAST({mx} AS STRING)" if exact else "CAST(NULL AS STRING)"),
                    ("value_count", f"CAST({prefix}cnt{i} AS BIGINT)"),
                ]
            )
        )
    return structs


def range_from(
    agg: DataFrame, fields: Sequence[T.StructField], keep: Sequence[str] = (), prefix: str = "__r"
) -> DataFrame:
    """Reshape range aggregates into one row per column that has a value."""
    if not fields:
        return _empty(agg, RANGE_DDL)
    return _inline(agg, keep, range_structs(fields, prefix)).where(F.col("value_count") > 0)


def numeric_range(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Minimum, maximum and mean of each numeric non-key column.

    NULLs are ignored and a column without values has no row. NaN is
    greater than every number, so a column holding NaN has NaN as maximum
    and mean. Columns of other types are left out rather than raising.
    Columns: column_name, min_value, max_value, avg_value (doubles), and
    min_exact, max_exact: the exact extremes as text for integer and decimal
    columns, NULL for float and double.
    """
    fields = numeric_fields(df, keys)
    if not fields:
        return _empty(df, RANGE_DDL).drop("value_count")
    return range_from(df.selectExpr(*range_aggs(fields)), fields).drop("value_count")


def numeric_range_by(df: DataFrame, keys: Sequence[str], group_by: str) -> DataFrame:
    """The numeric profile within each value of ``group_by`` (NULL its own
    group), one row per group and column that has a value there.

    Columns: the group column, column_name, min_value, max_value, avg_value,
    value_count.
    """
    g = resolve_column(df, group_by).top_level
    fields = [f for f in numeric_fields(df, keys) if f.name != g]
    agg = _aggregate(df, [g], range_aggs(fields))
    out = range_from(agg, fields, keep=[g])
    return out.select(quote(g), "column_name", "min_value", "max_value", "avg_value", "value_count")


# ------------------------------------------------------------- numeric text


def text_fields(df: DataFrame, keys: Sequence[str] = ()) -> list[T.StructField]:
    tops = {resolve_column(df, k).top_level for k in keys}
    return [f for f in non_key_fields(df, tops) if isinstance(f.dataType, T.StringType)]


def trimmed_sql(c: str) -> str:
    return f"trim(BOTH {sql_str(NUMBER_PADDING)} FROM {c})"


def is_number_sql(c: str) -> str:
    """True when the trimmed text is a decimal number; NULL for NULL input."""
    return f"({trimmed_sql(c)} RLIKE {sql_str(NUMBER_PATTERN)})"


def number_sql(c: str) -> str:
    """The value of valid number text as a double, else NULL."""
    return f"CASE WHEN {is_number_sql(c)} THEN try_cast({trimmed_sql(c)} AS DOUBLE) END"


def text_aggs(fields: Sequence[T.StructField], prefix: str = "__t") -> list[str]:
    out: list[str] = []
    for i, f in enumerate(fields):
        c = quote(f.name)
        num = number_sql(c)
        out += [
            f"count({c}) AS {prefix}nn{i}",
            f"count_if({c} IS NOT NULL AND NOT {is_number_sql(c)}) AS {prefix}bad{i}",
            f"min({num}) AS {prefix}min{i}",
            f"max({num}) AS {prefix}max{i}",
            f"avg({num}) AS {prefix}avg{i}",
        ]
    return out


def text_structs(fields: Sequence[T.StructField], prefix: str = "__t") -> list[str]:
    return [
        struct_sql(
            [
                ("column_name", sql_str(f.name)),
                ("non_null_count", f"CAST({prefix}nn{i} AS BIGINT)"),
                ("invalid_count", f"CAST({prefix}bad{i} AS BIGINT)"),
                ("qualifies", f"({prefix}nn{i} > 0 AND {prefix}bad{i} = 0)"),
                ("min_value", f"{prefix}min{i}"),
                ("max_value", f"{prefix}max{i}"),
                ("avg_value", f"{prefix}avg{i}"),
            ]
        )
        for i, f in enumerate(fields)
    ]


def numeric_text_validation(df: DataFrame) -> DataFrame:
    """For each string column: non-NULL values, values that are not a
    decimal number after trimming spaces and tabs, and whether the column
    qualifies as numeric text (some value and no invalid one).

    Columns: column_name, non_null_count, invalid_count, qualifies.
    """
    fields = text_fields(df)
    if not fields:
        return _empty(df, "column_name string, non_null_count bigint, invalid_count bigint, qualifies boolean")
    agg = df.selectExpr(*text_aggs(fields))
    return _inline(agg, [], text_structs(fields)).select(
        "column_name", "non_null_count", "invalid_count", "qualifies"
    )


TEXT_RANGE_DDL = (
    "column_name string, min_value double, max_value double, avg_value double, value_count bigint"
)


def numeric_text_range(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Numeric minimum, maximum and mean of the non-key string columns whose
    every non-NULL value is a number: values compare as numbers, so '100' is
    greater than '24'. Columns holding any invalid value have no row.

    Columns: column_name, min_value, max_value, avg_value, value_count.
    """
    fields = text_fields(df, keys)
    if not fields:
        return _empty(df, TEXT_RANGE_DDL)
    agg = df.selectExpr(*text_aggs(fields))
    out = _inline(agg, [], text_structs(fields)).where("qualifies")
    return out.select(
        "column_name", "min_value", "max_value", "avg_value", F.col("non_null_count").alias("value_count")
    )


# ------------------------------------------------------------ column profile


def _extreme_sql(c: str, dtype: T.DataType, fn: str) -> str:
    if isinstance(dtype, T.StringType):
        return f"{fn}({c})"
    if isinstance(dtype, T.DateType):
        return f"date_format({fn}({c}), 'yyyy-MM-dd')"
    return "CAST(NULL AS STRING)"


def column_profile(df: DataFrame) -> DataFrame:
    """Profile every column: Spark type, NULL rows, distinct values (NULL
    counting as one; arrays and structs compared whole), and for string and
    date columns the least and greatest non-NULL value as text.

    Counters and extremes come from one flat aggregate; each column's
    distinct count is its own column-pruned grouped count, so no column's
    values are multiplied across the others.
    """
    fields = df.schema.fields
    aggs: list[str] = []
    for i, f in enumerate(fields):
        c = quote(f.name)
        aggs += [
            f"count_if({c} IS NULL) AS __pn{i}",
            f"{_extreme_sql(c, f.dataType, 'min')} AS __plo{i}",
            f"{_extreme_sql(c, f.dataType, 'max')} AS __phi{i}",
        ]
    structs = [
        struct_sql(
            [
                ("__pos", str(i)),
                ("column_name", sql_str(f.name)),
                ("data_type", sql_str(f.dataType.simpleString())),
                ("null_count", f"CAST(__pn{i} AS BIGINT)"),
                ("min_text", f"__plo{i}"),
                ("max_text", f"__phi{i}"),
            ]
        )
        for i, f in enumerate(fields)
    ]
    flat = _inline(df.selectExpr(*aggs), [], structs)
    distinct = None
    for i, f in enumerate(fields):
        part = (
            df.select(F.col(quote(f.name)).alias("__v"))
            .distinct()
            .agg(F.count(F.lit(1)).alias("distinct_values"))
            .select(F.lit(i).alias("__pos"), "distinct_values")
        )
        distinct = part if distinct is None else distinct.unionByName(part)
    out = flat.join(distinct, "__pos", "left")
    return out.orderBy("__pos").select(
        "column_name", "data_type", "null_count", "distinct_values", "min_text", "max_text"
    )


def column_profile_by(df: DataFrame, group_by: str) -> DataFrame:
    """The profile of every other column within each value of ``group_by``.

    Columns: the group column, column_name, row_count, null_count, null_pct,
    distinct_values (NULL counting as one), min_text and max_text as in
    ``column_profile``, and is_dropped: the column is NULL throughout the group
    but not throughout the table.
    """
    name = resolve_column(df, group_by).top_level
    g = quote(name)
    fields = [f for f in df.schema.fields if f.name != name]
    aggs, structs = [ROWS_SQL], []
    distinct = []
    for i, f in enumerate(fields):
        c = quote(f.name)
        aggs += [
            f"count({c}) AS __pc{i}",
            f"{_extreme_sql(c, f.dataType, 'min')} AS __plo{i}",
            f"{_extreme_sql(c, f.dataType, 'max')} AS __phi{i}",
        ]
        cells = [("column_name", sql_str(f.name)), ("filled", f"__pc{i}"), ("min_text", f"__plo{i}"), ("max_text", f"__phi{i}")]
        structs.append(struct_sql(cells))
        values = df.select(F.col(g).alias("__g"), F.col(c).alias("__v")).distinct()
        distinct.append(values.groupBy("__g").agg(F.count("*").alias("distinct_values")).withColumn("__name", F.lit(f.name)))
    groups = df.groupBy(F.col(g).alias("__g")).agg(*[F.expr(a) for a in aggs])
    flat = groups.selectExpr("__g", ROWS, f"inline(array({', '.join(structs)}))")
    counts = reduce(DataFrame.unionByName, distinct).withColumnRenamed("__g", "__h")
    filled = df.selectExpr(*[f"count({quote(f.name)}) AS __pc{i}" for i, f in enumerate(fields)])
    totals = [struct_sql([("__all", sql_str(f.name)), ("__filled", f"__pc{i}")]) for i, f in enumerate(fields)]
    anywhere = _inline(filled, [], totals)
    joined = flat.join(
        counts, flat["__g"].eqNullSafe(counts["__h"]) & (flat["column_name"] == counts["__name"])
    ).join(anywhere, F.col("column_name") == F.col("__all"))
    nulls = F.col(ROWS) - F.col("filled")
    return joined.select(
        F.col("__g").alias(name),
        "column_name",
        F.col(ROWS).alias("row_count"),
        nulls.alias("null_count"),
        (nulls * 100.0 / F.col(ROWS)).alias("null_pct"),
        "distinct_values",
        "min_text",
        "max_text",
        ((F.col("filled") == 0) & (F.col("__filled") > 0)).alias("is_dropped"),
    )
