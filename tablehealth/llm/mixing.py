"""Mixing the sources of a corpus to target weights.

Sizes are counted in words. Every source gets a share of the mix by its weight,
but at most ``MAX_REPEATS`` times its own size; what a capped source leaves is
shared among the others by weight, until none is above its cap. A source's
repetition rate is its target over its size. Each document is then taken
floor(rate) times, and once more with a probability equal to the fraction.

These further copies are drawn together, so that small sources meet their target
as well as large ones. The documents of a source lie side by side on a circle, in
the order of a hash of their id and each as long as its size. From a seeded point
on, a stretch as long as the copies that are missing is marked, and a document
that starts in it is taken once more. Any document starts there with a probability
equal to the fraction, and what is taken misses the target by less than the
longest document. A stretch of the circle is a range of hashes, so each source
needs only the two ends of its range. Every run gives the same mix.

Everything is Spark SQL: the sizes are summed by source and slice of the hashes,
the ends are looked up in the slices that hold them, and a join of one row per
source adds rate and range to each document.

Defined results: a NULL text has size 0; documents without a source form a
source of their own, which sorts last. A source without words has target 0 and
none of its documents is taken. Rows with the same id are taken equally often;
where they are large, the source can miss its target by the size of them all.
Columns of the input keep their names and values; ``plan_mix`` replaces a column
named ``mix``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablehealth.functions.exprs import quote
from tablehealth.sources.tables import shared_dir

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
#: With more sources than this the rates are joined by a shuffle, not sent to every task.
BROADCAST_SOURCES = 100_000
WORD = r"[^\x20\x09-\x0D]+"
#: Hashes have 48 bits; their first 16 number the slice.
HASHES = 1 << 48
SLICE_BITS = 32


def word_count(text: Column) -> Column:
    """Number of words of a text, 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """Target size of each source, from its ``source`` and ``size``.

    The weights go to the sources in the order of their names and start again
    after the last. Ordered by how soon a source reaches its cap, the level per
    unit of weight that remains once all earlier sources are capped rises up to
    the first source that stays below its cap and falls from there on, so the
    common level is its maximum.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighed = sizes.withColumn("weight", F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights))).withColumn(
        "cap", F.col("size") * float(MAX_REPEATS)
    )
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    levels = weighed.withColumn("level", left / F.sum("weight").over(onwards))
    level = F.max("level").over(everything)
    return levels.select("source", "size", F.least("cap", F.col("weight") * level).alias("target"))


def _hash(column: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64(column, F.lit(seed)), F.lit(HASHES))


def extra_ranges(sizes: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """The hashes of the documents that each source takes once more.

    ``sizes`` has ``source``, ``hash`` and ``size`` of every document, ``targets``
    the result of ``source_targets``. Returns it with ``rate``, ``first`` and
    ``last``: hashes from ``first`` on and below ``last`` are taken, or all but
    those from ``last`` on and below ``first`` where ``wraps`` is true.
    """
    rate = F.coalesce(F.try_divide("target", "size"), F.lit(0.0))
    start = F.floor(_hash(F.col("source"), seed) / float(HASHES) * F.col("size"))
    stop = F.col("start") + (F.col("rate") - F.floor("rate")) * F.col("size")
    plans = (
        targets.withColumn("rate", rate)
        .withColumn("start", start.cast("double"))
        .withColumn("stop", stop)
        .withColumn("wraps", F.col("stop") >= F.greatest("size", F.lit(1)))
    )
    end = F.when(F.col("wraps"), F.col("stop") - F.col("size")).otherwise(F.col("stop"))
    places = F.array(
        F.struct(F.lit("first").alias("edge"), F.col("start").alias("place")),
        F.struct(F.lit("last").alias("edge"), end.alias("place")),
    )
    edges = plans.select(F.col("source").alias("own"), F.inline(places))

    by_slice = Window.partitionBy("source").orderBy("slice")
    slices = (
        sizes.groupBy("source", F.shiftright("hash", SLICE_BITS).alias("slice"))
        .agg(F.sum("size").alias("size"))
        .withColumn("end", F.sum("size").over(by_slice))
        .withColumn("begin", F.col("end") - F.col("size"))
    )
    holds = F.col("source").eqNullSafe(F.col("own")) & (F.col("begin") < F.col("place")) & (F.col("place") <= F.col("end"))
    held = slices.join(edges, holds).select("own", F.col("slice").alias("held"), "edge", "place", "begin")

    inside = F.col("source").eqNullSafe(F.col("own")) & (F.shiftright("hash", SLICE_BITS) == F.col("held"))
    by_hash = Window.partitionBy("own", "edge").orderBy("hash")
    starts = (
        sizes.join(held, inside)
        .groupBy("own", "edge", "held", "place", "begin", "hash")
        .agg(F.sum("size").alias("size"))
        .withColumn("at", F.col("begin") + F.sum("size").over(by_hash) - F.col("size"))
    )
    # Where the last document of a slice reaches over the place, the next slice begins behind it.
    found = F.coalesce(F.min(F.when(F.col("at") >= F.col("place"), F.col("hash"))), F.shiftleft(F.max("held") + 1, SLICE_BITS))
    ends = starts.groupBy("own", "edge").agg(found.alias("hash"))
    ends = ends.groupBy("own").agg(*[F.max(F.when(F.col("edge") == e, F.col("hash"))).alias(e) for e in ("first", "last")])
    joined = plans.join(ends, F.col("source").eqNullSafe(F.col("own")), "left")
    return joined.select("source", "size", "target", "rate", "wraps", *[F.coalesce(e, F.lit(0)).alias(e) for e in ("first", "last")])


def plan_mix(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: Sequence[float] = WEIGHTS,
    seed: int = 0,
) -> DataFrame:
    """``docs`` with a struct column ``mix``: the document's ``size``, its
    source's ``source_size`` and ``target``, and ``copies``, how often it is taken."""
    shared_dir(docs.sparkSession)
    own_hash, own_size = _hash(F.col(quote(id_column)), seed), word_count(F.col(quote(text)))
    sizes = docs.select(F.col(quote(source)).alias("source"), own_hash.alias("hash"), own_size.alias("size")).checkpoint()
    targets = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("size")), weights).checkpoint()
    plans = extra_ranges(sizes, targets, seed).select(F.col("source").alias("__source"), F.struct("*").alias("__plan"))
    plans = plans.checkpoint()
    if plans.count() <= BROADCAST_SOURCES:
        plans = F.broadcast(plans)
    joined = docs.join(plans, F.col(quote(source)).eqNullSafe(F.col("__source")), "left")
    plan = F.col("__plan")
    after, before = own_hash >= plan["first"], own_hash < plan["last"]
    again = F.when(plan["wraps"], after | before).otherwise(after & before)
    mix = F.struct(
        own_size.alias("size"),
        plan["size"].alias("source_size"),
        plan["target"].alias("target"),
        (F.floor(plan["rate"]) + again.cast("bigint")).alias("copies"),
    )
    return joined.withColumn("mix", mix).drop("__source", "__plan")


def mix_sources(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: Sequence[float] = WEIGHTS,
    seed: int = 0,
) -> DataFrame:
    """The mixed corpus: each document as often as ``plan_mix`` takes it, with
    the columns of ``docs``."""
    rows = docs.select(
        F.struct("*").alias("row"),
        F.col(quote(id_column)).alias("id"),
        F.col(quote(text)).alias("text"),
        F.col(quote(source)).alias("source"),
    )
    plan = plan_mix(rows, "id", "text", "source", weights, seed)
    return plan.select("row", F.explode(F.array_repeat(F.lit(0), F.col("mix.copies").cast("int")))).select("row.*")
