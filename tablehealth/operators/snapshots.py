"""Comparing the state of versioned rows at two dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablehealth.functions.exprs import quote


def snapshot_diff(
    df: DataFrame, key: str, version: str, valid_from: str, earlier: dt.date, later: dt.date
) -> DataFrame:
    """What changed between two dates for each ``key``.

    The state at a date is the row of the greatest ``version`` among those valid
    from that date or before; exact copies count once. Columns: the key, change
    ('ambiguous' if a state has several different rows, 'added' or 'changed')
    and changed_columns, in schema order. Keys without a change are left out.
    """
    dates = F.filter(F.array(F.lit(earlier), F.lit(later)), lambda d: F.col(quote(valid_from)) <= d)
    row = F.struct(*[F.col(quote(c)) for c in df.columns]).alias("row")
    rows = df.distinct().select(quote(key), F.col(quote(version)).alias("version"), row, F.explode(dates).alias("date"))
    versions = rows.groupBy(quote(key), "date", "version").agg(F.count("*").alias("n"), F.first("row").alias("row"))

    def state(date: dt.date) -> Column:
        there = F.col("date") == date
        return F.max_by(F.when(there, F.struct("n", "row")), F.when(there, F.col("version")))

    states = versions.groupBy(quote(key)).agg(state(earlier).alias("old"), state(later).alias("new"))
    differs = [F.when(~F.col("old.row")[c].eqNullSafe(F.col("new.row")[c]), F.lit(c)) for c in df.columns]
    changed = F.array_compact(F.array(*differs))
    change = (
        F.when((F.col("old.n") > 1) | (F.col("new.n") > 1), "ambiguous")
        .when(F.col("old").isNull() & F.col("new").isNotNull(), "added")
        .when(F.col("old").isNotNull() & (F.size(changed) > 0), "changed")
    )
    listed = F.when(F.col("change") == "changed", changed).otherwise(F.array().cast("array<string>"))
    found = states.withColumn("change", change).where("change IS NOT NULL")
    return found.select(quote(key), "change", listed.alias("changed_columns"))
