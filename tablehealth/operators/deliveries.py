"""Deliveries that are missing, and deliveries that came twice."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablehealth.functions.exprs import quote


def missing_days(df: DataFrame, date_column: str) -> DataFrame:
    """Runs of calendar days, between the first and the last date of
    ``date_column``, on which no row falls. The dates are reduced to one row a
    day first. Columns: gap_start, gap_end, missing_days."""
    days = df.select(F.to_date(quote(date_column)).alias("day")).where("day IS NOT NULL").distinct()
    following = days.withColumn("next", F.lead("day").over(Window.orderBy("day")))
    return following.where(F.date_diff("next", "day") > 1).select(
        F.date_add("day", 1).alias("gap_start"),
        F.date_sub("next", 1).alias("gap_end"),
        (F.date_diff("next", "day") - 1).alias("missing_days"),
    )


def repeated_deliveries(df: DataFrame, name: str, received_on: str, content: Sequence[str]) -> DataFrame:
    """Deliveries whose content equals that of an earlier one of the same name.

    A delivery is all rows with one ``name`` and date; its content is its set of
    distinct ``content`` rows. Sets are compared by their size and two sums of
    independent row hashes, so no delivery is gathered in one place.
    Columns: the name, first_received_on, repeated_on, line_count.
    """
    lines = df.select(quote(name), F.col(quote(received_on)).alias("received"), *[quote(c) for c in content]).distinct()
    row = [F.col(quote(c)) for c in content]
    total = [F.sum(F.xxhash64(F.lit(seed), *row).cast("decimal(38,0)")).alias(f"hash{seed}") for seed in (1, 2)]
    deliveries = lines.groupBy(quote(name), "received").agg(F.count("*").alias("line_count"), *total)
    alike = Window.partitionBy(quote(name), "line_count", "hash1", "hash2")
    first = deliveries.withColumn("first_received_on", F.min("received").over(alike))
    return first.where("received > first_received_on").select(
        quote(name), "first_received_on", F.col("received").alias("repeated_on"), "line_count"
    )
