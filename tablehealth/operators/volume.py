"""Volume of the latest update period against the periods before it.

Periods are the observed values of the update-date column, taken as stored:
gaps are not filled, timestamps are not truncated and nothing is compared
with today's date. Ordered latest first, NULL is a period of its own placed
after every value, so it enters the baseline when fewer than seven non-NULL
values exist.

The plans never sort the table: rows are first counted per period (a
map-side combined ``groupBy``), and only those counts are ordered. The
latest periods come from a top-k (``TakeOrderedAndProject``), so only
``baseline_periods + 1`` counts reach the final task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablehealth.functions.exprs import quote
from tablehealth.operators.density import value_counts
from tablehealth.sources.tables import shared_dir
from tablehealth.spec import resolve_column

VOLUME_COLUMNS = [
    "status",
    "latest_value",
    "latest_count",
    "periods_used",
    "baseline_avg",
    "ratio",
    "below_threshold",
    "message",
]


def _latest_first() -> list[Column]:
    return [F.col("__v").desc_nulls_last()]


def recent_update_volumes(df: DataFrame, update_column: str, periods: int = 7) -> DataFrame:
    """Row counts of the latest ``periods`` update values, latest first.

    Columns: recency_rank (1 for the latest), update_value (the column's own
    type; NULL for the NULL period), row_count.
    """
    return recent_from_counts(value_counts(df, resolve_column(df, update_column)), periods)


def recent_from_counts(counts: DataFrame, periods: int) -> DataFrame:
    """``recent_update_volumes`` from the rows per update value (``__v``, ``__n``)."""
    top = counts.orderBy(*_latest_first()).limit(periods)
    return top.select(
        F.row_number().over(Window.orderBy(*_latest_first())).alias("recency_rank"),
        F.col("__v").alias("update_value"),
        F.col("__n").cast("bigint").alias("row_count"),
    )


def _verdict(
    rank: Column,
    value: Column,
    count: Column,
    min_volume_ratio: float,
    baseline_periods: int,
) -> list[Column]:
    """Aggregates turning ranked period counts into the volume verdict."""
    needed = baseline_periods + 1
    periods = F.count(F.lit(1)).cast("int")
    enough = periods >= F.lit(needed)
    baseline = F.when(enough, F.avg(F.when(rank > 1, count).cast("double")))
    latest_count = F.min_by(count, rank).cast("bigint")
    ratio = F.try_divide(latest_count.cast("double"), baseline)
    below = ratio < F.lit(float(min_volume_ratio))
    status = F.when(~enough, F.lit("Failed")).when(below, F.lit("Failed")).otherwise(F.lit("Passed"))
    message = F.when(
        ~enough,
        F.format_string(
            "insufficient history: %d of the %d update periods needed (latest and %d before it)",
            periods,
            F.lit(needed),
            F.lit(baseline_periods),
        ),
    )
    return [
        status.alias("status"),
        F.min_by(value, rank).alias("latest_value"),
        latest_count.alias("latest_count"),
        periods.alias("periods_used"),
        baseline.alias("baseline_avg"),
        ratio.alias("ratio"),
        below.alias("below_threshold"),
        message.alias("message"),
    ]


def volume_from_recent_columns(recent: DataFrame, min_volume_ratio: float, baseline_periods: int) -> list[Column]:
    """Aggregates over ``recent_update_volumes`` rows giving the verdict."""
    return _verdict(
        F.col("recency_rank"), F.col("update_value"), F.col("row_count"), min_volume_ratio, baseline_periods
    )


def volume_from_recent(recent: DataFrame, min_volume_ratio: float, baseline_periods: int) -> DataFrame:
    """The volume verdict from ``recent_update_volumes`` rows."""
    return recent.agg(*volume_from_recent_columns(recent, min_volume_ratio, baseline_periods))


def volume_drop_check(
    df: DataFrame,
    update_column: str,
    min_volume_ratio: float = 0.4,
    baseline_periods: int = 6,
) -> DataFrame:
    """Flag a latest period that is below ``min_volume_ratio`` of the mean of
    the ``baseline_periods`` periods before it.

    With fewer than ``baseline_periods + 1`` periods the status is 'Failed'
    and the message says the history is insufficient; baseline, ratio and
    flag are then NULL. Exactly the ratio limit passes, and spikes pass.
    Columns: status, latest_value, latest_count, periods_used, baseline_avg,
    ratio, below_threshold, message.
    """
    recent = recent_update_volumes(df, update_column, baseline_periods + 1)
    return volume_from_recent(recent, min_volume_ratio, baseline_periods)


def volume_drop_by_group(
    df: DataFrame,
    group_column: str,
    update_column: str,
    min_volume_ratio: float = 0.4,
    baseline_periods: int = 6,
) -> DataFrame:
    """The volume check run separately within every value of
    ``group_column`` (as stored; NULL is a group), in one job.

    Rows are counted per (group, period) first; the window then ranks those
    counts within each group, so a group holds one row per period however
    many table rows it has.
    """
    g = resolve_column(df, group_column)
    u = resolve_column(df, update_column)
    counts = (
        df.select(g.expr.alias("__g"), u.expr.alias("__v"))
        .groupBy("__g", "__v")
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    w = Window.partitionBy("__g").orderBy(*_latest_first())
    ranked = counts.withColumn("__rank", F.row_number().over(w)).where(
        F.col("__rank") <= baseline_periods + 1
    )
    out = ranked.groupBy("__g").agg(
        *_verdict(F.col("__rank"), F.col("__v"), F.col("__n"), min_volume_ratio, baseline_periods)
    )
    return out.withColumnRenamed("__g", g.label)


def rank_periods(counts: DataFrame, period: str, partitions: int | None = None) -> DataFrame:
    """Add ``__rank``, the 1-based position of each (distinct) period in
    ascending order, without moving all periods to one task.

    The counts are range-partitioned by period; each partition ranks its own
    rows, and a partition's offset is the number of rows in the partitions
    before it, computed over one row per partition. The locally ranked
    counts are checkpointed (to the session's checkpoint folder) so that
    ranks and offsets come from the same partitioning.
    """
    shared_dir(counts.sparkSession)
    n = partitions or int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = counts.repartitionByRange(n, F.col(quote(period))).withColumn("__part", F.spark_partition_id())
    local = ranged.withColumn(
        "__local", F.row_number().over(Window.partitionBy("__part").orderBy(F.col(quote(period))))
    ).checkpoint()
    sizes = local.groupBy("__part").agg(F.count(F.lit(1)).alias("__size"))
    offsets = sizes.select(
        "__part",
        (F.sum("__size").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))).alias("__offset"),
    )
    return local.join(F.broadcast(offsets), "__part").select(
        "*", (F.coalesce(F.col("__offset"), F.lit(0)) + F.col("__local")).alias("__rank")
    ).drop("__part", "__local", "__offset")


def running_totals(counts: DataFrame, period: str, columns: Sequence[str]) -> DataFrame:
    """``counts`` with every one of ``columns`` replaced by its sum up to and
    including the row's period. Like ``rank_periods``, each range partition adds
    up its own rows and gets the sums of the partitions before it."""
    spark = counts.sparkSession
    shared_dir(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = counts.repartitionByRange(n, F.col(quote(period))).withColumn("__part", F.spark_partition_id())
    upto = Window.partitionBy("__part").orderBy(quote(period)).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.select("*", *[F.sum(c).over(upto).alias(f"__{c}") for c in columns]).checkpoint()
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    sums = local.groupBy("__part").agg(*[F.sum(c).alias(c) for c in columns])
    earlier = sums.select("__part", *[F.sum(c).over(before).alias(f"__before_{c}") for c in columns])
    joined = local.join(F.broadcast(earlier), "__part")
    totals = {c: F.col(f"__{c}") + F.coalesce(f"__before_{c}", F.lit(0)) for c in columns}
    return joined.withColumns(totals).select(*[quote(c) for c in counts.columns])


def _rolling_distributed(counts: DataFrame, period: str, count: str, baseline_periods: int) -> DataFrame:
    """Count and mean of the ``baseline_periods`` periods before each period:
    every period sends its count to the next ``baseline_periods`` ranks, a
    fixed fan-out, and the receiving ranks average what they get."""
    ranked = rank_periods(counts, period)
    sent = ranked.select(
        F.explode(F.sequence(F.col("__rank") + 1, F.col("__rank") + baseline_periods)).alias("__to"),
        F.col(quote(count)).cast("double").alias("__sent"),
    )
    received = sent.groupBy(F.col("__to").alias("__rank")).agg(
        F.count(F.lit(1)).alias("__before"), F.avg("__sent").alias("__mean")
    )
    return ranked.join(received, "__rank", "left").drop("__rank")


def rolling_from_counts(
    counts: DataFrame,
    period: str,
    count: str,
    min_volume_ratio: float = 0.4,
    baseline_periods: int = 6,
) -> DataFrame:
    """The volume rule at every period of a per-period counts table.

    Each period is compared with the mean of the ``baseline_periods``
    observed periods just before it (missing days are skipped, not zero).
    The status is 'Failed' with fewer earlier periods or a ratio below the
    limit. Date periods are few (one per calendar day), so a window over the
    ordered counts does it; any other period type, such as raw timestamps
    with up to one period per row, is ranked across partitions instead, so
    no task holds all periods.
    Adds: baseline_periods, baseline_avg, ratio, status.
    """
    c = F.col(quote(count))
    if isinstance(counts.schema[period].dataType, T.DateType):
        w = Window.orderBy(F.col(quote(period))).rowsBetween(-baseline_periods, -1)
        framed = counts.select("*", F.count(c).over(w).alias("__before"), F.avg(c.cast("double")).over(w).alias("__mean"))
    else:
        framed = _rolling_distributed(counts, period, count, baseline_periods)
    n_before = F.coalesce(F.col("__before"), F.lit(0)).cast("int")
    enough = n_before >= F.lit(baseline_periods)
    baseline = F.when(enough, F.col("__mean"))
    ratio = F.try_divide(c.cast("double"), baseline)
    status = F.when(~enough, F.lit("Failed")).when(
        ratio < F.lit(float(min_volume_ratio)), F.lit("Failed")
    ).otherwise(F.lit("Passed"))
    return framed.select(
        *[F.col(quote(x)) for x in counts.columns],
        n_before.alias("baseline_periods"),
        baseline.alias("baseline_avg"),
        ratio.alias("ratio"),
        status.alias("status"),
    )


def rolling_volume_check(
    df: DataFrame,
    update_column: str,
    min_volume_ratio: float = 0.4,
    baseline_periods: int = 6,
) -> DataFrame:
    """The volume check at every non-NULL update value against the observed
    periods before it, to find every shrunken load in the history.

    Columns: the update column under its own name, row_count,
    baseline_periods, baseline_avg, ratio, status.
    """
    rc = resolve_column(df, update_column)
    counts = (
        value_counts(df, rc)
        .where(F.col("__v").isNotNull())
        .select(F.col("__v").alias(rc.label), F.col("__n").cast("bigint").alias("row_count"))
    )
    return rolling_from_counts(counts, rc.label, "row_count", min_volume_ratio, baseline_periods)
