"""Checks across partitions and across time.

``partition_health_matrix`` runs the key, completeness and volume checks for
every value of a partition column in one job, one summary row per value.
``backfill_health_history`` replays the key and volume checks as they would
have read after each load, and can write that history incrementally.

Both work from grouped aggregates: per (group, key) and per (group, period)
counts, never from the raw rows of a group, so a hot group is combined on the
map side like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablehealth.functions.exprs import quote
from tablehealth.operators import columns as colops
from tablehealth.operators.volume import rank_periods, rolling_from_counts, running_totals, volume_drop_by_group
from tablehealth.sources.tables import committed, shared_dir
from tablehealth.spec import TableSpec, non_key_fields, resolve_column


def _sum(cols: Sequence[Column]) -> Column:
    out: Column = F.lit(0)
    for c in cols:
        out = out + c
    return out


def partition_health_matrix(df: DataFrame, group_column: str, spec: TableSpec) -> DataFrame:
    """Per value of ``group_column`` (as stored; NULL is a group): row_count,
    duplicate_key_count, key_null_cells, failed_columns (non-key columns
    over the NULL limit within the group) and volume_status.
    """
    g = resolve_column(df, group_column)
    rks = [resolve_column(df, k) for k in spec.keys]
    names = [f.name for f in non_key_fields(df, {rk.top_level for rk in rks})]
    aggs = [colops.ROWS_SQL, *colops.key_null_aggs([rk.sql for rk in rks]), *colops.completeness_aggs(names)]
    flat = df.groupBy(g.expr.alias("__g")).agg(*[F.expr(e) for e in aggs])
    failed = " + ".join(
        f"CASE WHEN {colops.over_limit_sql(f'__cn{i}', colops.ROWS, spec.null_pct_limit)} THEN 1 ELSE 0 END"
        for i in range(len(names))
    ) or "0"
    flat = flat.selectExpr(
        "__g",
        f"CAST({colops.ROWS} AS BIGINT) AS row_count",
        f"{colops.key_null_total(len(rks))} AS key_null_cells",
        f"CAST({failed} AS INT) AS failed_columns",
    )
    dups = (
        df.groupBy(g.expr.alias("__g"), *[rk.expr.alias(f"__k{i}") for i, rk in enumerate(rks)])
        .agg(F.count(F.lit(1)).alias("__n"))
        .groupBy("__g")
        .agg(F.count_if(F.col("__n") > 1).cast("bigint").alias("duplicate_key_count"))
    )
    out = flat.join(dups, flat["__g"].eqNullSafe(dups["__g"]), "left").drop(dups["__g"])
    if spec.update_column is not None:
        vol = volume_drop_by_group(
            df, group_column, spec.update_column, spec.min_volume_ratio, spec.baseline_periods
        ).select(F.col(quote(g.label)).alias("__vg"), F.col("status").alias("volume_status"))
        out = out.join(vol, out["__g"].eqNullSafe(vol["__vg"]), "left").drop("__vg")
    else:
        out = out.withColumn("volume_status", F.lit(None).cast("string"))
    return out.select(
        F.col("__g").alias(g.label),
        "row_count",
        "duplicate_key_count",
        "key_null_cells",
        "failed_columns",
        "volume_status",
    )


def backfill_health_history(df: DataFrame, spec: TableSpec) -> DataFrame:
    """The key and volume checks as they read after each load.

    For each non-NULL update value d, over the rows whose update value is on
    or before d: rows_to_date, duplicate_key_count (key groups with two or
    more rows, NULLs grouping together), key_null_cells, and volume_status,
    the volume check whose latest period is d.

    A key becomes duplicated at the load that brings its second row; that
    load is found from per (key, load) counts with a running sum per key, so
    the history costs two grouped aggregates and windows over counts. The
    running totals are added up across partitions, so an update column with a
    value per row, such as a timestamp, works as well.
    Columns: as_of, rows_to_date, duplicate_key_count, key_null_cells,
    volume_status.
    """
    if spec.update_column is None:
        raise ValueError("a history needs an update column")
    u = resolve_column(df, spec.update_column)
    rks = [resolve_column(df, k) for k in spec.keys]
    base = df.where(u.expr.isNotNull())
    per_load = base.groupBy(u.expr.alias("as_of")).agg(
        F.count(F.lit(1)).alias("row_count"),
        _sum([F.count_if(rk.expr.isNull()) for rk in rks]).alias("__nulls"),
    )
    key_cols = [f"__k{i}" for i in range(len(rks))]
    key_load = base.groupBy(*[rk.expr.alias(f"__k{i}") for i, rk in enumerate(rks)], u.expr.alias("__d")).agg(
        F.count(F.lit(1)).alias("__n")
    )
    running = F.sum("__n").over(
        Window.partitionBy(*key_cols).orderBy("__d").rowsBetween(Window.unboundedPreceding, 0)
    )
    became = (
        key_load.withColumn("__run", running)
        .groupBy(*key_cols)
        .agg(F.min(F.when(F.col("__run") >= 2, F.col("__d"))).alias("__since"))
        .where(F.col("__since").isNotNull())
        .groupBy(F.col("__since").alias("as_of"))
        .agg(F.count(F.lit(1)).alias("__new_dups"))
    )
    joined = per_load.join(became, "as_of", "left").fillna(0, ["__new_dups"])
    counted = joined.select(
        "as_of",
        "row_count",
        F.col("row_count").alias("rows_to_date"),
        F.col("__new_dups").alias("duplicate_key_count"),
        F.col("__nulls").cast("bigint").alias("key_null_cells"),
    )
    cumulative = running_totals(counted, "as_of", ["rows_to_date", "duplicate_key_count", "key_null_cells"])
    rolled = rolling_from_counts(
        cumulative, "as_of", "row_count", spec.min_volume_ratio, spec.baseline_periods
    )
    return rolled.select(
        "as_of",
        "rows_to_date",
        "duplicate_key_count",
        "key_null_cells",
        F.col("status").alias("volume_status"),
    )


def write_backfill(df: DataFrame, spec: TableSpec, path: str, commits: int = 4) -> DataFrame:
    """Write the history to ``path``, one status row per update value, and
    resume after a stop from the last finished date.

    The history is checkpointed to the session's checkpoint folder, then
    appended in date order in about ``commits`` jobs, each a range of dates.
    Each append commits atomically, so after a stop the rows present are
    complete dates and a rerun appends only dates after the last one written.
    Only the bounds of the ranges reach the driver. Returns the table read back.
    """
    spark = df.sparkSession
    shared_dir(spark)
    history = backfill_health_history(df, spec).checkpoint()
    if committed(spark, path):
        last = spark.read.parquet(path).agg(F.max("as_of")).collect()[0][0]
        history = history.where(F.col("as_of") > F.lit(last))
    ranked = rank_periods(history, "as_of").checkpoint()
    size = F.greatest(F.ceil(F.lit(ranked.count() / commits)), F.lit(1))
    ranges = ranked.groupBy(F.floor((F.col("__rank") - 1) / size).alias("part")).agg(
        F.min("as_of").alias("low"), F.max("as_of").alias("high")
    )
    for r in ranges.orderBy("part").collect():
        part = history.where(F.col("as_of").between(r.low, r.high))
        part.write.mode("append").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(path)
    return spark.read.parquet(path)
