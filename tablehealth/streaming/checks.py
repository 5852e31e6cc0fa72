"""Health checks over a table read as a stream.

A stream reads a table's Parquet files with its declared schema, be it one file
or a folder of them. The checkpoint folder keeps the source offsets, so a query
stopped at any point goes on where it stopped. Each micro-batch is reduced to
counts (or to its first copy of each event) and kept in a ``BatchTable``; the
results are aggregates over those, so they don't depend on how rows are spread
over files and batches, nor on how late they come.

Queries run with ``availableNow``: they process everything present and stop.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablehealth.functions.exprs import quote
from tablehealth.operators.density import profile_from_counts
from tablehealth.operators.uniqueness import duplicate_summary
from tablehealth.operators.volume import rolling_from_counts
from tablehealth.plans.suite import quality_report
from tablehealth.sources.schemas import declared_schema
from tablehealth.sources.tables import is_folder, table_path
from tablehealth.spec import ResolvedColumn, TableSpec
from tablehealth.streaming.batches import BatchTable, Merge

#: Size of the quantile sketches of delays; the error falls as it grows.
DELAY_SKETCH_SIZE = 4000


def read_stream(
    spark: SparkSession, data_dir: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read ``table`` in ``data_dir`` as a stream with its declared schema.

    A table stored as a folder is read by its own path. Spark takes no single
    file as a stream, so such a table is read as the one matching file of its folder.
    """
    path = table_path(data_dir, table)
    reader = spark.readStream.schema(declared_schema(table))
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(data_dir)


def _collect(
    stream: DataFrame, out_dir: str, ddl: str, reduce: Callable[[DataFrame], DataFrame], merge: Merge
) -> BatchTable:
    """Reduce every available batch of ``stream`` and add it to a table in ``out_dir``."""
    table = BatchTable(stream.sparkSession, os.path.join(out_dir, "batches"), ddl, merge)

    def save(batch: DataFrame, batch_id: int) -> None:
        if not table.has(batch_id) and not batch.isEmpty():
            table.add(reduce(batch), batch_id)

    writer = stream.writeStream.foreachBatch(save).trigger(availableNow=True)
    writer.option("checkpointLocation", os.path.join(out_dir, "checkpoint")).start().awaitTermination()
    return table


def _counted(stream: DataFrame, out_dir: str, keys: Sequence[tuple[str, str]], counts: dict[str, str]) -> DataFrame:
    """Counts per key over the whole stream. ``keys`` are (SQL, name) pairs,
    ``counts`` maps a name to a SQL aggregate that adds up over batches."""
    return _count_table(stream, out_dir, keys, counts).read()


def _count_table(stream: DataFrame, out_dir: str, keys: Sequence[tuple[str, str]], counts: dict[str, str]) -> BatchTable:
    names = [name for _, name in keys]
    rows = stream.selectExpr(*[f"{sql} AS {name}" for sql, name in keys])
    types = [f"{name} {rows.schema[name].dataType.simpleString()}" for name in names]
    ddl = ", ".join([*types, *[f"{name} bigint" for name in counts]])

    def reduce(batch: DataFrame) -> DataFrame:
        groups = batch.groupBy(*[F.expr(sql).alias(name) for sql, name in keys])
        return groups.agg(*[F.expr(sql).cast("bigint").alias(name) for name, sql in counts.items()])

    def merge(parts: DataFrame) -> DataFrame:
        return parts.groupBy(*names).agg(*[F.sum(c).cast("bigint").alias(c) for c in counts])

    return _collect(stream, out_dir, ddl, reduce, merge)


def _keep_results(
    results: DataFrame, keys: Sequence[str], counts: BatchTable, out_dir: str, may_vanish: bool = False
) -> DataFrame:
    """Write the result rows that are new or have changed to ``out_dir``/results,
    and return the current row of each key. ``results`` follow from ``counts``;
    a run that brings no batch, or one restarted after it wrote its rows, writes none.

    Each row carries the batch up to which it holds, ``as_of_batch``, and
    replaces earlier rows of its key. Where results ``may_vanish``, the last row of
    one that no longer holds is marked ``withdrawn``.
    """
    columns = results.columns
    ddl = ", ".join([f"{quote(f.name)} {f.dataType.simpleString()}" for f in results.schema.fields] + ["as_of_batch bigint, withdrawn boolean"])

    def newest(rows: DataFrame) -> DataFrame:
        latest = F.max_by(F.struct(*[F.col(quote(c)) for c in rows.columns]), "as_of_batch").alias("__row")
        return rows.groupBy(*[F.col(quote(k)).alias(f"__{k}") for k in keys]).agg(latest).select("__row.*")

    table = BatchTable(results.sparkSession, os.path.join(out_dir, "results"), ddl, newest)
    if not table.has(counts.last):
        changed = results.withColumn("withdrawn", F.lit(False))
        if table.parts:
            known = table.read().where("NOT withdrawn").select(*columns)
            changed = results.subtract(known).withColumn("withdrawn", F.lit(False))
            if may_vanish:
                held = results.select(*[F.col(quote(k)).alias(f"__{k}") for k in keys])
                same = [F.col(quote(k)).eqNullSafe(F.col(quote(f"__{k}"))) for k in keys]
                changed = changed.union(known.join(held, same, "left_anti").withColumn("withdrawn", F.lit(True)))
        as_of = F.lit(counts.last).cast("bigint").alias("as_of_batch")
        table.add(changed.select(*[F.col(quote(c)) for c in columns], as_of, "withdrawn"), counts.last)
    return table.read().where("NOT withdrawn").select(*columns)


def stream_null_counters(stream: DataFrame, out_dir: str) -> DataFrame:
    """Running row and NULL counts of every column, one row per column in
    schema order: column_name, row_count, null_count, null_pct."""
    names = stream.columns
    counts = {"n": "count(1)"} | {f"n{i}": f"count_if({quote(c)} IS NULL)" for i, c in enumerate(names)}
    totals = _counted(stream, out_dir, [], counts)
    structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col("n").alias("row_count"),
            F.col(f"n{i}").alias("null_count"),
            F.try_divide(F.col(f"n{i}") * F.lit(100.0), F.col("n")).alias("null_pct"),
        )
        for i, name in enumerate(names)
    ]
    return totals.select(F.inline(F.array(*structs)))


def stream_key_density(stream: DataFrame, column: str, out_dir: str) -> DataFrame:
    """Running skew profile of one column, equal to the batch profile."""
    counts = _counted(stream, out_dir, [(quote(column), "__v")], {"__n": "count(1)"})
    return profile_from_counts(counts, ResolvedColumn(column, F.col(quote(column)), stream.schema[column].dataType, column))


def stream_duplicate_monitor(stream: DataFrame, key: str, out_dir: str) -> DataFrame:
    """Running uniqueness check on ``key``. Columns: status,
    duplicate_key_count, rows_in_duplicate_keys."""
    summary = duplicate_summary(_counted(stream, out_dir, [(quote(key), "__k0")], {"__n": "count(1)"}))
    status = F.when(F.col("duplicate_key_count") > 0, "Failed").otherwise("Passed")
    return summary.select(status.alias("status"), "duplicate_key_count", "rows_in_duplicate_keys")


def stream_daily_event_volume(stream: DataFrame, out_dir: str) -> DataFrame:
    """Daily event counts by the date of the event as written: all rows,
    distinct event ids, and rows that arrived on a later date. Columns:
    event_date, rows, distinct_events, late_rows."""
    per_event = _counted(
        stream,
        out_dir,
        [("to_date(event_ts)", "event_date"), ("event_uid", "event_uid")],
        {"rows": "count(1)", "late_rows": "count_if(to_date(ingest_ts) > to_date(event_ts))"},
    )
    return per_event.groupBy("event_date").agg(
        F.sum("rows").alias("rows"),
        F.count("event_uid").alias("distinct_events"),
        F.sum("late_rows").alias("late_rows"),
    )


def stream_closed_days(stream: DataFrame, out_dir: str, lateness_days: int = 6) -> DataFrame:
    """Distinct events of each day, and whether the day is ``closed``: events
    more than ``lateness_days`` days younger have arrived, so its count hardly
    changes any more. Rows that come still later are counted all the same.
    Columns: event_date, distinct_events, closed."""
    daily = stream_daily_event_volume(stream, out_dir)
    latest = daily.select(F.max("event_date")).scalar()
    closed = F.date_diff(latest, F.col("event_date")) > lateness_days
    return daily.select("event_date", "distinct_events", closed.alias("closed"))


def stream_volume_alerts(
    stream: DataFrame, out_dir: str, min_volume_ratio: float = 0.4, baseline_periods: int = 6
) -> DataFrame:
    """Per-day volume verdicts on distinct events against the six previous
    days with events. Columns: event_date, event_count, baseline_periods,
    baseline_avg, ratio, status."""
    daily = stream_daily_event_volume(stream, out_dir).select(
        "event_date", F.col("distinct_events").alias("event_count")
    )
    return rolling_from_counts(daily, "event_date", "event_count", min_volume_ratio, baseline_periods)


def stream_completeness(
    stream: DataFrame, out_dir: str, event_time: str, key: str, null_pct_limit: float = 5.0
) -> DataFrame:
    """NULL share of every column but ``key`` and ``event_time`` for each day of
    the event time as written. The rows are kept in ``out_dir``/results, where late
    rows replace those of their day. Columns: event_date, column_name,
    row_count, null_count, null_pct, status."""
    names = [c for c in stream.columns if c not in (key, event_time)]
    counts = {"n": "count(1)"} | {f"n{i}": f"count_if({quote(c)} IS NULL)" for i, c in enumerate(names)}
    table = _count_table(stream, out_dir, [(f"to_date({quote(event_time)})", "event_date")], counts)
    structs = [
        F.struct(F.lit(name).alias("column_name"), F.col("n").alias("row_count"), F.col(f"n{i}").alias("null_count"))
        for i, name in enumerate(names)
    ]
    share = F.col("null_count") * F.lit(100.0) / F.col("row_count")
    results = table.read().select("event_date", F.inline(F.array(*structs))).select(
        "*",
        share.alias("null_pct"),
        F.when(F.col("null_count") * 100.0 > null_pct_limit * F.col("row_count"), "Failed").otherwise("Passed").alias("status"),
    )
    return _keep_results(results, ["event_date", "column_name"], table, out_dir)


def stream_silences(stream: DataFrame, sender: str, event_time: str, out_dir: str, hours: int = 72) -> DataFrame:
    """Silences of more than ``hours`` (24 or more) between two successive events
    of a sender, or after its last one if other senders went on for longer.

    The first and last event of each sender and day are kept, which is all that
    silences depend on; late events change them, so they shorten, split or
    withdraw silences reported earlier in ``out_dir``/results. Columns: the sender,
    silent_since and resumed_at (NULL while the silence lasts).
    """
    if hours < 24:
        raise ValueError("silences are measured between days of events: hours must be at least 24")
    kind = stream.schema[sender].dataType.simpleString()
    time = stream.schema[event_time].dataType.simpleString()
    key = quote(sender)

    def reduce(batch: DataFrame) -> DataFrame:
        rows = batch.where(F.col(quote(event_time)).isNotNull())
        return merge(rows.selectExpr(key, f"to_date({quote(event_time)}) AS day", *[f"{quote(event_time)} AS {c}" for c in ("first", "last")]))

    def merge(parts: DataFrame) -> DataFrame:
        return parts.groupBy(F.col(key), "day").agg(F.min("first").alias("first"), F.max("last").alias("last"))

    table = _collect(stream, out_dir, f"{key} {kind}, day date, first {time}, last {time}", reduce, merge)
    days = table.read()
    following = F.lead("first").over(Window.partitionBy(F.col(key)).orderBy("day"))
    limit = F.col("last") + F.expr(f"make_dt_interval(0, {int(hours)})")
    newest = days.select(F.max("last")).scalar()
    silences = (
        days.withColumn("resumed_at", following)
        .where(F.coalesce("resumed_at", newest) > limit)
        .select(F.col(key), F.col("last").alias("silent_since"), "resumed_at")
    )
    return _keep_results(silences, [sender, "silent_since"], table, out_dir, may_vanish=True)


def stream_delays(
    stream: DataFrame, group: str, event_time: str, arrival: str, out_dir: str, probabilities: Sequence[float] = (0.5, 0.9, 0.99)
) -> DataFrame:
    """Quantiles of the time from event to arrival, for each value of ``group``.

    Every batch adds one mergeable quantile sketch per group, so neither the work
    of a batch nor what is kept grows with the rows seen before. With
    ``DELAY_SKETCH_SIZE`` the error in rank is about 0.001. Columns: the group, probability,
    row_count (exact) and delay_us (negative where a row arrived before its event).
    """
    key = quote(group)
    between = f"({quote(arrival)} - {quote(event_time)})"
    parts = (("DAY", 86_400), ("HOUR", 3_600), ("MINUTE", 60), ("SECOND", 1))
    delay = "CAST(1000000 * (" + " + ".join(f"extract({unit} FROM {between}) * {n}" for unit, n in parts) + ") AS bigint)"

    def reduce(batch: DataFrame) -> DataFrame:
        sketch = F.kll_sketch_agg_bigint(F.expr(delay), DELAY_SKETCH_SIZE)
        return batch.groupBy(F.col(key)).agg(F.count("*").alias("row_count"), sketch.alias("sketch"))

    def merge(rows: DataFrame) -> DataFrame:
        sketch = F.kll_merge_agg_bigint("sketch", DELAY_SKETCH_SIZE)
        return rows.groupBy(F.col(key)).agg(F.sum("row_count").alias("row_count"), sketch.alias("sketch"))

    kind = stream.schema[group].dataType.simpleString()
    table = _collect(stream, out_dir, f"{key} {kind}, row_count bigint, sketch binary", reduce, merge)
    quantiles = [
        F.struct(
            F.lit(float(p)).alias("probability"),
            F.col("row_count"),
            F.kll_sketch_get_quantile_bigint("sketch", F.lit(float(p))).alias("delay_us"),
        )
        for p in probabilities
    ]
    results = table.read().select(F.col(key), F.inline(F.array(*quantiles)))
    return _keep_results(results, [group, "probability"], table, out_dir)


def stream_dedup(stream: DataFrame, key: str, order_column: str, out_dir: str) -> DataFrame:
    """Drop re-delivered rows: per ``key`` the copy with the smallest
    ``order_column`` stays. If an earlier copy arrives in a later batch it
    replaces the one kept so far. The run ends by writing the clean table,
    which holds every key exactly once."""
    columns = stream.columns
    ddl = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in stream.schema.fields)

    def first_copies(rows: DataFrame) -> DataFrame:
        whole = F.struct(*[F.col(quote(c)) for c in columns])
        kept = rows.groupBy(F.col(quote(key)).alias("__key")).agg(F.min_by(whole, quote(order_column)).alias("__row"))
        return kept.select(*[F.col("__row").getField(c).alias(c) for c in columns])

    table = _collect(stream, out_dir, ddl, first_copies, first_copies)
    table.compact()
    return table.read()


def stream_load_checks(
    stream: DataFrame,
    keys: tuple[str, str],
    update_column: str,
    out_dir: str,
    min_volume_ratio: float = 0.4,
    baseline_periods: int = 6,
) -> DataFrame:
    """Check each load (a value of ``update_column``) of a stream of rows.

    One row per load: row_count, key_null_cells, dup_keys_in_load (non-NULL
    keys twice or more within the load), keys_seen_before (distinct non-NULL
    keys of the load present in an earlier load) and volume_status (the rolling
    volume rule). Rows that arrive late update their load. Rows without a load
    are ignored.
    """
    names = [(quote(update_column), "load_date"), (quote(keys[0]), "k0"), (quote(keys[1]), "k1")]
    table = _count_table(stream, out_dir, names, {"n": "count(1)"})
    per_key = table.read().where("load_date IS NOT NULL")
    has_key = F.col("k0").isNotNull() & F.col("k1").isNotNull()
    sums = per_key.groupBy("load_date").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.col("n") * (F.col("k0").isNull().cast("int") + F.col("k1").isNull().cast("int"))).alias("key_null_cells"),
        F.count_if(has_key & (F.col("n") >= 2)).alias("dup_keys_in_load"),
        F.count_if(has_key).alias("__keys"),
    )
    # A key is new in the first load that has it and was seen before in all others.
    first_load = per_key.where(has_key).groupBy("k0", "k1").agg(F.min("load_date").alias("first"))
    new_keys = first_load.groupBy(F.col("first").alias("load_date")).agg(F.count("*").alias("__new"))
    loads = sums.join(new_keys, "load_date", "left").withColumn(
        "keys_seen_before", F.col("__keys") - F.coalesce("__new", F.lit(0))
    )
    rolled = rolling_from_counts(loads, "load_date", "row_count", min_volume_ratio, baseline_periods)
    columns = ["load_date", "row_count", "key_null_cells", "dup_keys_in_load", "keys_seen_before"]
    results = rolled.select(*columns, F.col("status").alias("volume_status"))
    return _keep_results(results, ["load_date"], table, out_dir)


BATCH_REPORT_DDL = (
    "batch_id bigint, check_order int, check_name string, status string, "
    "checked_at timestamp, details string, message string"
)


def stream_batch_reports(stream: DataFrame, spec: TableSpec, out_dir: str) -> DataFrame:
    """Run the health suite on every micro-batch and append one report per
    batch (an empty batch gets none); a replayed batch is skipped."""
    table = BatchTable(stream.sparkSession, os.path.join(out_dir, "batches"), BATCH_REPORT_DDL)

    def save(batch: DataFrame, batch_id: int) -> None:
        if not table.has(batch_id) and not batch.isEmpty():
            report = quality_report(batch, spec).select(F.lit(batch_id).cast("bigint").alias("batch_id"), "*")
            table.add(report.coalesce(1), batch_id)

    writer = stream.writeStream.foreachBatch(save).trigger(availableNow=True)
    writer.option("checkpointLocation", os.path.join(out_dir, "checkpoint")).start().awaitTermination()
    return table.read()
