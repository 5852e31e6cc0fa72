"""How far the values of each load stray from those of the loads before it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablehealth.functions.exprs import quote


def _counts(df: DataFrame, load: str, columns: Sequence[str], kind: str) -> DataFrame:
    """Rows of each load, column and value."""
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(quote(c)).cast(kind).alias("value")) for c in columns]
    rows = df.where(F.col(quote(load)).isNotNull()).select(F.col(quote(load)).alias("load"), F.inline(F.array(*cells)))
    return rows.groupBy("load", "column_name", "value").agg(F.count("*").alias("n"))


def _drift(counts: DataFrame, ranks: DataFrame, baseline_loads: int, ordered: bool) -> DataFrame:
    """Compare each load with the pooled loads before it. Every count is sent to
    its own load and, as part of the baseline, to the next ``baseline_loads``."""
    sent = counts.join(ranks, "load").select(
        "column_name", "value", "n", F.posexplode(F.sequence(F.col("rank"), F.col("rank") + baseline_loads)).alias("lag", "rank")
    )
    own, before = (F.sum(F.when(c, F.col("n")).otherwise(0)) for c in (F.col("lag") == 0, F.col("lag") > 0))
    values = sent.groupBy("rank", "column_name", "value").agg(own.alias("own"), before.alias("before"))
    group = Window.partitionBy("rank", "column_name")
    filled = F.col("value").isNotNull()

    def share(side: str) -> Column:
        total = F.sum(F.when(filled, F.col(side))).over(group)
        part = F.sum(F.when(filled, F.col(side))).over(group.orderBy(F.col("value").asc_nulls_first())) if ordered else F.col(side)
        return F.try_divide(part, total)

    gaps = values.withColumn("gap", F.when(filled, F.abs(share("own") - share("before"))))
    nulls = [F.sum(F.when(~filled, F.col(s)).otherwise(0)) * 100.0 for s in ("own", "before")]
    drift = F.max("gap") if ordered else F.sum("gap") / 2
    fresh = F.lit(None).cast("bigint") if ordered else F.count_if(filled & (F.col("own") > 0) & (F.col("before") == 0))
    found = gaps.groupBy("rank", "column_name").agg(
        F.try_divide(nulls[0], F.sum("own")).alias("null_pct"),
        F.try_divide(nulls[1], F.sum("before")).alias("baseline_null_pct"),
        drift.alias("drift"),
        fresh.alias("new_values"),
    )
    return found.join(ranks.where(F.col("rank") > baseline_loads), "rank")


def load_value_drift(
    df: DataFrame, load: str, text_columns: Sequence[str], number_columns: Sequence[str], baseline_loads: int = 6
) -> DataFrame:
    """Drift of each column in each load that has ``baseline_loads`` loads before it.

    For text, half the summed difference between the shares of all values; for
    numbers, the greatest difference between the shares of values up to any
    point (NaN is the greatest number). Columns: the load, column_name,
    null_pct, baseline_null_pct, drift and new_values (text the baseline lacks).
    """
    loads = df.select(F.col(quote(load)).alias("load")).where("load IS NOT NULL").distinct()
    ranks = loads.withColumn("rank", F.row_number().over(Window.orderBy("load")))
    text = _drift(_counts(df, load, text_columns, "string"), ranks, baseline_loads, ordered=False)
    numbers = _drift(_counts(df, load, number_columns, "double"), ranks, baseline_loads, ordered=True)
    columns = ["column_name", "null_pct", "baseline_null_pct", "drift", "new_values"]
    return text.unionByName(numbers).select(F.col("load").alias(load), *columns)
