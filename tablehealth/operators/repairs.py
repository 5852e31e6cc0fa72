"""Repaired tables: text columns read as types, histories without overlaps.

Each job writes its good rows and the rows set aside to one folder, partitioned
by ``lane``, so every row lands in exactly one of the two tables and a rerun
replaces both.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablehealth.functions.exprs import NUMBER_PADDING, NUMBER_PATTERN, quote
from tablehealth.operators.duplicates import latest_per_key
from tablehealth.sources.tables import replaceable


def _typed(column: str, kind: str) -> Column:
    """A text column read as ``double``, ``bigint`` or ``date`` (YYYY-MM-DD or
    DD/MM/YYYY); NULL where the text is none, or too great for the type."""
    text = F.trim(F.col(quote(column)), F.lit(NUMBER_PADDING))
    if kind == "double":
        number = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
        return F.when(F.abs(number) < float("inf"), number)
    if kind == "bigint":
        return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("bigint"))
    iso = F.regexp_replace(text, r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$2-$1")
    return F.when(iso.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), iso.try_cast("date"))


def write_typed_lines(
    df: DataFrame, keys: Sequence[str], delivered: str, types: Mapping[str, str], path: str
) -> DataFrame:
    """Write each line once, as last delivered, with the columns of ``types`` read
    as such. Lines with a text that can't be read go to ``lane=unreadable``, the
    others to ``lane=typed``. Returns both, with the names of the columns that
    could not be read in ``unreadable``."""
    lines = latest_per_key(df, keys, [delivered])
    failed = [F.when(F.col(quote(c)).isNotNull() & _typed(c, kind).isNull(), F.lit(c)) for c, kind in types.items()]
    cells = [_typed(c, types[c]).alias(c) if c in types else F.col(quote(c)) for c in df.columns]
    typed = lines.select(*cells, F.array_compact(F.array(*failed)).alias("unreadable"))
    lane = F.when(F.size("unreadable") == 0, "typed").otherwise("unreadable")
    typed.withColumn("lane", lane).write.mode("overwrite").partitionBy("lane").parquet(replaceable(df.sparkSession, path))
    return df.sparkSession.read.schema(typed.schema).parquet(path).select(*[F.col(quote(c)) for c in typed.columns])


def write_repaired_history(
    df: DataFrame, entity: str, version: str, valid_from: str, current: str, path: str
) -> DataFrame:
    """Write the versions of each entity that were ever in force, without overlaps
    or gaps, to ``lane=history``, and return them.

    On any date the greatest version that has begun is in force. So a version
    ends the day before the first greater one begins (``valid_to``, NULL for the
    current one), and never counts if that one begins no later. Such versions,
    and those stored with different contents, go to ``lane=set_aside`` with a
    ``reason``. Exact copies count once. One entity's versions are sorted in one
    task, which spills and holds no more than a running minimum.
    """
    owner = Window.partitionBy(F.col(quote(entity)))
    rows = df.distinct().withColumn(
        "__rows", F.count("*").over(Window.partitionBy(F.col(quote(entity)), F.col(quote(version))))
    )
    sound = F.col("__rows") == 1
    greater = owner.orderBy(F.col(quote(version)).desc()).rowsBetween(Window.unboundedPreceding, -1)
    next_from = F.min(F.when(sound, F.col(quote(valid_from)))).over(greater)
    judged = rows.withColumn("__next", next_from).withColumn(
        "reason",
        F.when(~sound, "conflicting_versions").when(F.col("__next") <= F.col(quote(valid_from)), "never_in_force"),
    )
    in_force = F.col("reason").isNull()
    cells = [
        F.when(in_force, F.col("__next").isNull()).otherwise(F.col(quote(c))).alias(c) if c == current else F.col(quote(c))
        for c in df.columns
    ]
    valid_to = F.when(in_force, F.date_sub("__next", 1)).alias("valid_to")
    lane = F.when(in_force, "history").otherwise("set_aside").alias("lane")
    tables = judged.select(*cells, valid_to, "reason", lane)
    tables.write.mode("overwrite").partitionBy("lane").parquet(replaceable(df.sparkSession, path))
    written = df.sparkSession.read.schema(tables.schema).parquet(path).where("lane = 'history'")
    return written.drop("reason", "lane")
