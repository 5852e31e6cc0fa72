"""Volume against a learned weekly pattern.

Weekend loads are small and weekday loads large, so comparing a load with
the loads just before it flags every Monday. Here each load is compared with
the loads of the same weekday in the weeks before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablehealth.operators.density import value_counts
from tablehealth.spec import resolve_column


def seasonal_volume_expectation(
    df: DataFrame,
    update_column: str,
    weeks: int = 4,
    low: float = 0.5,
    high: float = 2.0,
    min_history: int = 2,
) -> DataFrame:
    """Expected row count of each load from earlier loads on the same weekday.

    expected_count is the median row count of up to ``weeks`` earlier
    observed loads on that weekday; ratio = row_count / expected_count.
    status is 'Low' below ``low``, 'High' above ``high``, 'Normal' in
    between, and 'Learning' with fewer than ``min_history`` earlier loads.
    The window runs over one row per observed date, per weekday, and holds
    at most ``weeks`` counts.
    Columns: the update column, weekday (1 = Sunday .. 7 = Saturday),
    row_count, history_loads, expected_count, ratio, status.
    """
    rc = resolve_column(df, update_column)
    counts = value_counts(df, rc).where(F.col("__v").isNotNull())
    daily = counts.select(
        F.col("__v").alias("__d"), F.dayofweek("__v").alias("weekday"), F.col("__n").cast("bigint").alias("row_count")
    )
    w = Window.partitionBy("weekday").orderBy("__d").rowsBetween(-weeks, -1)
    history = F.count("row_count").over(w).cast("int")
    window_counts = F.array_sort(F.collect_list(F.col("row_count").cast("double")).over(w))
    out = daily.select("*", history.alias("history_loads"), window_counts.alias("__hist"))
    n = F.size("__hist")
    middle = F.element_at("__hist", F.floor((n + 1) / 2).cast("int"))
    upper = F.element_at("__hist", F.floor(n / 2).cast("int") + 1)
    out = out.withColumn("expected_count", F.when(n > 0, (middle + upper) / 2))
    ratio = F.try_divide(F.col("row_count").cast("double"), F.col("expected_count"))
    status = (
        F.when(F.col("history_loads") < min_history, F.lit("Learning"))
        .when(ratio < low, F.lit("Low"))
        .when(ratio > high, F.lit("High"))
        .otherwise(F.lit("Normal"))
    )
    return out.select(
        F.col("__d").alias(rc.label),
        "weekday",
        "row_count",
        "history_loads",
        F.when(F.col("history_loads") >= min_history, F.col("expected_count")).alias("expected_count"),
        F.when(F.col("history_loads") >= min_history, ratio).alias("ratio"),
        status.alias("status"),
    )
