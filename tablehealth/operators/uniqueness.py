"""Uniqueness of a composite key.

Key groups are formed by ``groupBy`` on the key columns, so NULL matches NULL,
NaN matches NaN and text compares exactly. The grouped count is combined on
the map side before the shuffle, so a key holding a third of all rows sends
one partial count per task, not its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablehealth.functions.exprs import status_of
from tablehealth.spec import ResolvedColumn, resolve_column


def _resolve(df: DataFrame, keys: Sequence[str | ResolvedColumn]) -> list[ResolvedColumn]:
    return [k if isinstance(k, ResolvedColumn) else resolve_column(df, k) for k in keys]


def key_counts(df: DataFrame, keys: Sequence[str | ResolvedColumn]) -> DataFrame:
    """Rows per key group, with the key columns under positional names
    ``__k0, __k1, ...`` and the count as ``__n``."""
    rks = _resolve(df, keys)
    if not rks:
        raise ValueError("a uniqueness check needs at least one key column")
    cols = [rk.expr.alias(f"__k{i}") for i, rk in enumerate(rks)]
    return df.select(*cols).groupBy(*[f"__k{i}" for i in range(len(rks))]).agg(
        F.count(F.lit(1)).alias("__n")
    )


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key combinations found in two or more rows, with their row counts.

    Columns: the key columns under their own names, then ``row_count``.
    """
    rks = _resolve(df, keys)
    counts = key_counts(df, rks)
    return counts.where(F.col("__n") > 1).select(
        *[F.col(f"__k{i}").alias(rk.label) for i, rk in enumerate(rks)],
        F.col("__n").alias("row_count"),
    )


def duplicate_summary(counts: DataFrame) -> DataFrame:
    """One row from key counts: duplicated key groups and the rows they hold."""
    return counts.agg(
        F.count_if(F.col("__n") > 1).cast("bigint").alias("duplicate_key_count"),
        F.coalesce(F.sum(F.when(F.col("__n") > 1, F.col("__n"))), F.lit(0))
        .cast("bigint")
        .alias("rows_in_duplicate_keys"),
    )


def uniqueness_check(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Verdict on whether ``keys`` identify the rows of ``df``.

    Columns: status ('Passed' when no key group has two or more rows, else
    'Failed'), duplicate_key_count (three rows with one key count once) and
    rows_in_duplicate_keys.
    """
    summary = duplicate_summary(key_counts(df, keys))
    return summary.select(
        status_of(F.col("duplicate_key_count") > 0).alias("status"),
        "duplicate_key_count",
        "rows_in_duplicate_keys",
    )


def multi_key_uniqueness(df: DataFrame, candidates: Sequence[Sequence[str]]) -> DataFrame:
    """Uniqueness of several candidate keys in one job.

    Each candidate is a list of column names or struct-field paths such as
    ``source.file``; its row is named by those names joined with commas.
    The candidates' grouped counts are independent branches of one plan, so
    they share the job and each reads only its own columns.
    """
    parts = []
    for i, cand in enumerate(candidates):
        summary = duplicate_summary(key_counts(df, list(cand)))
        parts.append(
            summary.select(
                F.lit(i).alias("__order"),
                F.lit(",".join(cand)).alias("candidate"),
                "duplicate_key_count",
                "rows_in_duplicate_keys",
                status_of(F.col("duplicate_key_count") > 0).alias("status"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("__order").drop("__order")
