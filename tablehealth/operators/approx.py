"""Cheap estimates for checks that run on every load.

Distinct counts use Spark's HyperLogLog sketches (``hll_sketch_agg``) and
quantiles Greenwald-Khanna summaries; both are aggregates whose partial
states merge across tasks, so one scan of the table yields every column's
estimate and no value is shuffled. The sketches can also be kept per load
and merged later (``load_sketches``). The sampled completeness check reads a
Bernoulli sample instead of the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablehealth.functions.exprs import quote
from tablehealth.spec import ResolvedColumn, non_key_fields, resolve_column


def _sketch_input(rc: ResolvedColumn) -> Column:
    """The column as a type the sketch hashes: integers as they are, nested
    values as JSON, anything else as its text rendering. The sketch skips empty
    text, so text gets a character in front."""
    if isinstance(rc.dtype, (T.IntegerType, T.LongType)):
        return rc.expr
    if isinstance(rc.dtype, (T.StringType, T.BinaryType)):
        return F.concat(F.lit("=").cast(rc.dtype), rc.expr)
    if isinstance(rc.dtype, (T.ByteType, T.ShortType)):
        return rc.expr.cast("int")
    if isinstance(rc.dtype, (T.ArrayType, T.StructType, T.MapType)):
        return F.to_json(rc.expr)
    return rc.expr.cast("string")


def approx_key_density(df: DataFrame, columns: Sequence[str], lg_config_k: int = 16) -> DataFrame:
    """Exact rows and NULLs, and the approximate number of distinct non-NULL
    values, of each column. ``lg_config_k`` sets the sketch size: 2^k
    buckets, a relative standard error of about 1.04 / 2^(k/2) (0.4% at 16).

    Columns: column_name, total_rows, null_count, approx_distinct.
    """
    rcs = [resolve_column(df, c) for c in columns]
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, rc in enumerate(rcs):
        aggs += [
            F.count_if(rc.expr.isNull()).alias(f"__n{i}"),
            F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_input(rc), lg_config_k)).alias(f"__d{i}"),
        ]
    structs = [
        F.struct(
            F.lit(rc.label).alias("column_name"),
            F.col("__rows").cast("bigint").alias("total_rows"),
            F.col(f"__n{i}").cast("bigint").alias("null_count"),
            F.col(f"__d{i}").cast("double").alias("approx_distinct"),
        )
        for i, rc in enumerate(rcs)
    ]
    return df.agg(*aggs).select(F.inline(F.array(*structs)))


def load_sketches(df: DataFrame, columns: Sequence[str], update_column: str, lg_config_k: int = 16) -> DataFrame:
    """One distinct-count sketch per update value and column, to be stored
    with each load; ``merged_estimates`` combines any set of them without
    rereading the loads. Columns: the update column, column_name, sketch."""
    u = resolve_column(df, update_column)
    rcs = [resolve_column(df, c) for c in columns]
    per_load = df.groupBy(u.expr.alias(u.label)).agg(
        *[F.hll_sketch_agg(_sketch_input(rc), lg_config_k).alias(f"__s{i}") for i, rc in enumerate(rcs)]
    )
    structs = [F.struct(F.lit(rc.label).alias("column_name"), F.col(f"__s{i}").alias("sketch")) for i, rc in enumerate(rcs)]
    return per_load.select(F.col(quote(u.label)), F.inline(F.array(*structs)))


def merged_estimates(sketches: DataFrame) -> DataFrame:
    """Distinct counts over all loads in ``sketches`` (from ``load_sketches``)."""
    return sketches.groupBy("column_name").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).cast("double").alias("approx_distinct")
    )


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate quantiles of numeric columns, NULL and NaN left out.

    Each value is one present in the column; its rank error is at most
    ``1 / accuracy`` of the column's counted values.
    Columns: column_name, probability, value.
    """
    probs = [float(p) for p in probabilities]
    aggs = []
    for i, c in enumerate(columns):
        rc = resolve_column(df, c)
        v = rc.expr.cast("double")
        counted = F.when(~F.isnan(v), v) if isinstance(rc.dtype, (T.FloatType, T.DoubleType)) else v
        aggs.append(F.percentile_approx(counted, probs, accuracy).alias(f"__q{i}"))
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col(f"__q{i}").alias("v")).alias("pv"),
        )
        for i, c in enumerate(columns)
    ]
    per_col = df.agg(*aggs).select(F.inline(F.array(*structs)))
    return per_col.select("column_name", F.inline("pv")).select(
        "column_name", F.col("p").alias("probability"), F.col("v").alias("value")
    ).where(F.col("value").isNotNull())


def heavy_hitters(df: DataFrame, column: str, min_share: float = 0.01) -> DataFrame:
    """Values holding at least ``min_share`` of all rows, with their shares.

    NULL is not a candidate but counts in the total. The counts are exact:
    a grouped count combined on the map side ships one partial count per
    value and task, as cheap as merging frequency sketches, and its shares
    carry no estimation error. Columns: the column, est_share.
    """
    rc = resolve_column(df, column)
    total = df.select(F.count(F.lit(1))).scalar()
    counts = (
        df.select(rc.expr.alias("__v"))
        .where(F.col("__v").isNotNull())
        .groupBy("__v")
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    share = (F.col("__n") / total).cast("double")
    return counts.where(share >= F.lit(float(min_share))).select(
        F.col("__v").alias(rc.label), share.alias("est_share")
    )


def sampled_completeness(
    df: DataFrame,
    keys: Sequence[str],
    min_rows: int = 10000,
    seed: int = 17,
) -> DataFrame:
    """Estimate each non-key column's NULL share from a uniform random
    sample of at least ``min_rows`` rows (the whole table if smaller).

    The sample is a Bernoulli draw with a fraction sized from the row
    count; should it fall short of ``min_rows``, it is drawn again with a
    larger fraction. Columns: column_name, sample_rows, est_null_pct.
    """
    tops = {resolve_column(df, k).top_level for k in keys}
    fields = non_key_fields(df, tops)
    spark = df.sparkSession
    total = df.count()
    fraction = 1.0 if total <= min_rows else min(1.0, (min_rows * 1.05 + 200) / total)
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(F.col(quote(f.name)).isNull()).alias(f"__n{i}") for i, f in enumerate(fields)
    ]
    while True:
        sample = df if fraction >= 1.0 else df.sample(False, fraction, seed)
        agg = sample.agg(*aggs)
        row = agg.collect()[0]
        if row["__rows"] >= min(min_rows, total) or fraction >= 1.0:
            break
        fraction = min(1.0, fraction * 1.5)
        seed += 1
    local = spark.createDataFrame([row], agg.schema)
    structs = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.col("__rows").cast("bigint").alias("sample_rows"),
            F.try_divide(F.col(f"__n{i}") * F.lit(100.0), F.col("__rows")).alias("est_null_pct"),
        )
        for i, f in enumerate(fields)
    ]
    return local.select(F.inline(F.array(*structs)))
