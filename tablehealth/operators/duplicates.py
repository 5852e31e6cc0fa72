"""Repeated rows and repeated keys: find them, classify them, remove them.

Whole rows compare on every column: NULL equals NULL, NaN equals NaN, text
exactly, arrays element by element and structs field by field, which is how
Spark groups values. All plans here are grouped aggregates combined on the
map side; no plan sorts the rows of a key group, so a key holding a third of
the table costs one partial aggregate per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablehealth.functions.exprs import is_orderable, quote
from tablehealth.sources.tables import replaceable
from tablehealth.spec import resolve_column


def _all(df: DataFrame) -> list[Column]:
    return [F.col(quote(n)) for n in df.columns]


def exact_duplicate_rows(df: DataFrame) -> DataFrame:
    """Whole rows stored two or more times: every column, then ``copies``."""
    return df.groupBy(*_all(df)).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def duplicate_key_classification(df: DataFrame, keys: Sequence[str], update_column: str) -> DataFrame:
    """For each key group with two or more rows, tell exact re-deliveries
    from conflicting versions.

    Rows are first grouped whole (one row per distinct version with its
    copies), then per key: row_count, distinct_versions, kind ('exact' when
    every row of the key is the same, else 'conflicting'), and first_load /
    last_load, the least and greatest non-NULL update value of the group.
    """
    rks = [resolve_column(df, k) for k in keys]
    upd = resolve_column(df, update_column)
    versions = df.groupBy(*_all(df)).agg(F.count(F.lit(1)).alias("__copies"))
    per_key = versions.groupBy(*[rk.expr.alias(f"__k{i}") for i, rk in enumerate(rks)]).agg(
        F.sum("__copies").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_versions"),
        F.min(upd.expr).alias("first_load"),
        F.max(upd.expr).alias("last_load"),
    )
    return per_key.where(F.col("row_count") >= 2).select(
        *[F.col(f"__k{i}").alias(rk.label) for i, rk in enumerate(rks)],
        "row_count",
        "distinct_versions",
        F.when(F.col("distinct_versions") == 1, F.lit("exact")).otherwise(F.lit("conflicting")).alias("kind"),
        "first_load",
        "last_load",
    )


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per non-NULL key: the stored row that is greatest by
    ``order_by`` (NULL loses to any value), all columns from that one row.

    Rows that tie on ``order_by`` are told apart by the remaining orderable
    columns in schema order (greatest wins, NULL losing), so a rerun keeps
    the same row. ``max_by`` over a struct of the whole row is a map-side
    combinable aggregate, so the winner of a hot key is found without
    gathering its rows. Rows whose key has a NULL part are left out.
    """
    rks = [resolve_column(df, k) for k in keys]
    named = [resolve_column(df, o) for o in order_by]
    used = {rc.top_level for rc in named} | {rk.top_level for rk in rks}
    scalars = [f.name for f in df.schema.fields if f.name not in used and is_orderable(f.dataType)]
    ords = [rc.expr for rc in named] + [F.col(quote(n)) for n in scalars]
    has_key = None
    for rk in rks:
        cond = rk.expr.isNotNull()
        has_key = cond if has_key is None else has_key & cond
    row = F.struct(*_all(df))
    winners = (
        df.where(has_key)
        .groupBy(*[rk.expr.alias(f"__k{i}") for i, rk in enumerate(rks)])
        .agg(F.max_by(row, F.struct(*ords)).alias("__row"))
    )
    return winners.select(*[F.col("__row").getField(n).alias(n) for n in df.columns])


def write_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], path: str
) -> DataFrame:
    """Write the deduplicated table to ``path`` and return it read back.

    The write replaces the table at ``path`` (which must be new or hold an
    earlier committed output): a rerun overwrites and never appends, and the
    new files become visible only when the job commits.
    """
    latest_per_key(df, keys, order_by).write.mode("overwrite").parquet(replaceable(df.sparkSession, path))
    return df.sparkSession.read.parquet(path)


def quarantine_bad_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every row as read plus ``quarantine_reason``: 'null_key' when a key
    part is NULL, else 'duplicate_key' when the exact key occurs in two or
    more rows (all of them, exact copies too), else NULL.

    Duplicated keys are found by a grouped count and joined back to the rows
    whose key is whole; rows with a NULL in it need no join. Spark broadcasts
    the key set when it is small and otherwise shuffles both sides; adaptive
    execution splits a hot key's partition.
    """
    rks = [resolve_column(df, k) for k in keys]
    no_null = None
    for rk in rks:
        cond = rk.expr.isNotNull()
        no_null = cond if no_null is None else no_null & cond
    dup = (
        df.where(no_null)
        .groupBy(*[rk.expr.alias(f"__q{i}") for i, rk in enumerate(rks)])
        .agg(F.count(F.lit(1)).alias("__n"))
        .where(F.col("__n") >= 2)
        .select(*[f"__q{i}" for i in range(len(rks))], F.lit(True).alias("__dup"))
    )
    on = None
    for i, rk in enumerate(rks):
        cond = rk.expr == F.col(f"__q{i}")
        on = cond if on is None else on & cond
    columns = [F.col(quote(n)) for n in df.columns]
    whole = df.where(no_null).join(dup, on, "left").select(
        *columns, F.when(F.col("__dup"), F.lit("duplicate_key")).alias("quarantine_reason")
    )
    broken = df.where(~no_null).select(*columns, F.lit("null_key").alias("quarantine_reason"))
    return whole.union(broken)


def write_quarantine(df: DataFrame, keys: Sequence[str], path: str) -> DataFrame:
    """Split ``df`` into a clean table and a quarantine table in one pass.

    The tagged rows are written once, partitioned by lane, so every input
    row lands in exactly one table: ``<path>/lane=clean`` holds the rows
    whose reason is NULL, ``<path>/lane=quarantine`` the others with their
    reason; a lane without rows has no folder. Returns the rows of both.
    """
    tagged = quarantine_bad_keys(df, keys)
    lane = F.when(F.col("quarantine_reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    rows = tagged.withColumn("lane", lane).write.mode("overwrite").partitionBy("lane")
    rows.parquet(replaceable(df.sparkSession, path))
    return df.sparkSession.read.schema(tagged.schema).parquet(path).select(*_all(tagged))
