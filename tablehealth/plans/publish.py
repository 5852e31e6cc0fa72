"""Auditing loads before their rows are published.

A load that shrank against the loads before it is held back whole. From the
others, rows with a NULL in their key and keys with several different rows in
one load are rejected; the rest is merged into the published table, where a
later load replaces the row of an earlier one.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablehealth.functions.exprs import quote
from tablehealth.operators.volume import rolling_from_counts
from tablehealth.sources.tables import committed, list_dirs, new_run_dir, remove_dir, replaceable, shared_dir

#: Makes a finished write leave its marker, whatever the session's setting.
MARKED = ("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")

#: The rows of a key with more rows than this are combined before they meet in one task.
CROWD = 10_000


def _version_for(spark: SparkSession, through: str, rows: int, content: str) -> str:
    """The folder below ``through`` for an input of so many rows and this content.

    That is the newest version if it was begun for the same input, and otherwise a
    new one, which keeps its input's description in the table ``input``.
    """
    names = map(os.path.basename, list_dirs(spark, through))
    versions = [int(name.removeprefix("version=")) for name in names if name.startswith("version=")]
    newest = max(versions, default=0)
    described = os.path.join(through, f"version={newest}", "input")
    if newest and committed(spark, described):
        if spark.read.parquet(described).first() == (rows, content):
            return os.path.join(through, f"version={newest}")
        newest += 1
    folder = os.path.join(through, f"version={max(newest, 1)}")
    description = spark.range(1).select(F.lit(rows).cast("bigint").alias("rows"), F.lit(content).alias("content"))
    description.write.mode("overwrite").option(*MARKED).parquet(replaceable(spark, os.path.join(folder, "input")))
    return folder


def _stored(df: DataFrame, path: str) -> DataFrame:
    """``df``, written to ``path`` and read back."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _combined(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """One row per load and key: its least and greatest row, which differ if any do, and its number of rows."""
    return rows.groupBy("load", *names, "passed").agg(
        F.min("row").alias("least"), F.max("row").alias("greatest"), F.count("*").alias("n")
    )


def _audited(rows: DataFrame, combined: DataFrame, names: Sequence[str]) -> DataFrame:
    """What becomes of each row with a whole key, in one shuffle by key.

    ``conflicting``: its key has different rows in this load. ``sound``: it stands
    for its key in a published load (one of several exact copies does), ``fresh``
    when that is the key's first such load and ``latest`` when it is the last.
    A combined group comes as one row, or as two if its rows differ, and ``n``
    shares out the rows that they stand for; ``rejected`` leaves these out.
    ``row`` is kept only where a table needs it.
    """
    parts = """inline(IF(least = greatest, array(struct(least AS row, n AS n)),
        array(struct(least AS row, n - 1 AS n), struct(greatest AS row, 1L AS n))))"""
    groups = combined.select("load", *names, "passed", F.lit(True).alias("combined"), F.expr(parts))
    single = rows.select("load", *names, "passed", F.lit(False).alias("combined"), "row", F.lit(1).cast("bigint").alias("n"))

    by_key, by_load = Window.partitionBy(*names), Window.partitionBy(*names, "load")
    # All windows share the rows dealt by key and one sort: the numbering asks for the longest order.
    marked = single.union(groups).repartition(*names).withColumn("copy", F.row_number().over(by_load.orderBy("load")))
    marked = marked.withColumn("conflicting", F.min("row").over(by_load) != F.max("row").over(by_load))
    marked = marked.withColumn("sound", F.expr("passed AND NOT conflicting AND copy = 1"))
    sound_load = F.when(F.col("sound"), F.col("load"))
    marked = marked.withColumns({"first": F.min(sound_load).over(by_key), "last": F.max(sound_load).over(by_key)})
    marked = marked.withColumns({"fresh": F.expr("sound AND load = first"), "latest": F.expr("sound AND load = last")})
    marked = marked.withColumn("rejected", F.expr("passed AND conflicting AND NOT combined"))
    row = F.when(F.expr("latest OR rejected"), F.col("row"))
    return marked.select("load", "n", "conflicting", "sound", "fresh", "latest", "rejected", row.alias("row"))


def publish_loads(df: DataFrame, keys: Sequence[str], load: str, path: str) -> DataFrame:
    """Audit every load of ``df`` and write the outcome below ``path``.

    The folder ``through=<latest load>/version=<number>`` gets three tables:
    ``published`` (one row per sound key, from its latest published load),
    ``rejected`` (rows with their ``reason``) and ``held`` (the rows of held
    loads). A run on the same rows keeps the tables that a stopped run has finished
    and writes the others anew. When rows have come late or changed, a
    new version is written beside the old one, and so is the state through newer
    loads; the highest number is the current one.
    Returns one row per load: load_date, status, row_count, null_key_rows,
    conflicting_rows, new_keys and replaced_keys. Rows without a load are rejected.
    """
    spark = df.sparkSession
    shared_dir(spark)
    at = F.col(quote(load))
    names = [f"k{i}" for i in range(len(keys))]
    tagged = df.select(
        at.alias("load"),
        *[F.col(quote(k)).alias(n) for k, n in zip(keys, names, strict=True)],
        F.struct("*").alias("row"),
        # Hashes skip NULLs, so their places are hashed as well.
        F.xxhash64("*", F.array(*[F.col(quote(c)).isNull() for c in df.columns])).alias("hash"),
    )
    whole_key = F.forall(F.array(*[F.col(n).isNotNull() for n in names]), lambda filled: filled)

    counts = tagged.groupBy("load").agg(
        F.count("*").alias("row_count"),
        F.count_if(~whole_key).alias("null_key_rows"),
        F.sum(F.col("hash").cast("decimal(20,0)")).alias("content"),
    )
    counts = counts.checkpoint()
    rolled = rolling_from_counts(counts.where("load IS NOT NULL").drop("content"), "load", "row_count")
    loads = rolled.withColumn("status", F.when(F.col("status") == "Passed", "published").otherwise("held"))
    latest_load, rows, content = counts.agg(F.max("load"), F.sum("row_count"), F.sum("content")).collect()[0]
    folder = _version_for(spark, os.path.join(path, f"through={latest_load}"), rows or 0, str(content))

    work = new_run_dir(spark, "publish_loads")
    try:
        # Read back from files, the loads have a known size, so joins needn't shuffle the rows.
        loads = _stored(loads.select("load", "status", "row_count", "null_key_rows"), os.path.join(work, "loads"))
        whole = tagged.where(whole_key).join(loads.select("load", (F.col("status") == "published").alias("passed")), "load")
        # Keys with the same hash as a crowded one are combined as well, which changes no result.
        whole = whole.withColumn("key_hash", F.xxhash64(*names))
        crowded = whole.groupBy("key_hash").count().where(F.col("count") > CROWD).select("key_hash")
        crowded = _stored(crowded, os.path.join(work, "crowded"))
        many = whole.join(crowded, "key_hash", "left_semi")
        combined = _stored(_combined(many, names), os.path.join(work, "combined"))
        audited = _audited(whole.join(crowded, "key_hash", "left_anti"), combined, names)
        audited = _stored(audited, os.path.join(work, "audited"))

        held_loads = loads.where("status = 'held'")
        differing = combined.where("passed AND least != greatest")
        conflicting = audited.where("rejected").select("row.*").union(
            many.join(differing, ["load", *names], "left_semi").select("row.*")
        )
        broken = tagged.where(F.col("load").isNull() | ~whole_key).join(held_loads, "load", "left_anti")
        reason = F.when(F.col("load").isNull(), "no_load").otherwise("null_key")
        tables = {
            "published": audited.where("latest").select("row.*"),
            "rejected": broken.select("row.*", reason.alias("reason")).union(
                conflicting.withColumn("reason", F.lit("conflicting"))
            ),
            "held": tagged.join(held_loads, "load", "left_semi").select("row.*"),
        }
        for name, table in tables.items():
            target = os.path.join(folder, name)
            if not committed(spark, target):
                table.write.mode("overwrite").option(*MARKED).parquet(replaceable(spark, target))

        per_load = audited.groupBy("load").agg(
            F.sum(F.when(F.col("conflicting"), F.col("n")).otherwise(0)).alias("conflicting_rows"),
            F.count_if("sound").alias("sound"),
            F.count_if("fresh").alias("new_keys"),
        )
        report = loads.join(per_load, "load", "left").fillna(0, ["conflicting_rows", "sound", "new_keys"])
        return report.select(
            F.col("load").alias("load_date"),
            "status",
            "row_count",
            "null_key_rows",
            "conflicting_rows",
            "new_keys",
            (F.col("sound") - F.col("new_keys")).alias("replaced_keys"),
        ).checkpoint()
    finally:
        remove_dir(spark, work)
