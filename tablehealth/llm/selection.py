"""Selecting documents by ids, whatever number of ids there is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablehealth.functions.exprs import quote
from tablehealth.sources.tables import shared_dir

#: Up to this many rows go to every task; more are joined by a shuffle.
BROADCAST_ROWS = 2_000_000


def sent_if_small(rows: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``rows``, computed once and marked to be sent to every task if there are
    at most ``limit``; beyond that Spark joins them by a shuffle."""
    shared_dir(rows.sparkSession)
    rows = rows.checkpoint()
    return F.broadcast(rows) if rows.count() <= limit else rows


def without_ids(docs: DataFrame, ids: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id is not in the only column of ``ids``; rows
    without an id stay."""
    dropped = sent_if_small(ids.toDF("__dropped"))
    return docs.join(dropped, docs[quote(id_column)] == dropped["__dropped"], "left_anti")


def one_row_per_id(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``docs`` with a single row for each id; rows without an id all stay.
    Only rows whose id repeats are shuffled."""
    name = quote(id_column)
    repeated = docs.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("__id")).count().where("count > 1")
    repeated = sent_if_small(repeated.select("__id"))
    again = docs.join(repeated, docs[name] == repeated["__id"], "left_semi").dropDuplicates([id_column])
    return docs.join(repeated, docs[name] == repeated["__id"], "left_anti").unionByName(again)
