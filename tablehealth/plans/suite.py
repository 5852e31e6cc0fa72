"""The health suite: six checks on one scoped table, one report row each.

Each check is planned as a lazy one-row DataFrame (order, name, status,
details as JSON, message), and the six rows are evaluated together as one
Spark job. Inside that job the table is read by three kinds of stages,
whatever its width:

1. a flat aggregate holding the row count, every key column's NULL count,
   every non-key column's NULL count and every numeric column's range; the
   key-NULL, completeness and range rows come out of one projection of that
   aggregate, so the table is scanned once for all of them;
2. the key groups of the uniqueness check, read once from the key columns;
   the skew profile of each key column sums those groups' counts;
3. the per-period counts of the update column, of which a top-k keeps only
   the latest ``baseline_periods + 1``.

Only the six report rows reach the driver.

A check that cannot be evaluated becomes an ``Error`` row and only that
check: names are resolved per check while planning, and if the joint job
fails at run time each check is evaluated on its own. An empty scope, an
unreadable table and invalid arguments still raise.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tablehealth.functions.exprs import sql_double, sql_str, status_of
from tablehealth.operators import columns as colops
from tablehealth.operators import density, uniqueness, volume
from tablehealth.operators.scope import require_rows
from tablehealth.spec import (
    LASTING_ERRORS,
    ResolvedColumn,
    TableSpec,
    UnresolvedColumnError,
    non_key_fields,
    resolve_column,
)

CHECK_NAMES = (
    "uniqueness",
    "key_nulls",
    "completeness",
    "numeric_range",
    "key_density",
    "update_volume",
)

REPORT_DDL = (
    "check_order int, check_name string, status string, checked_at timestamp, "
    "details string, message string"
)

JSON_OPTIONS = {"ignoreNullFields": "false"}

@dataclass
class CheckResult:
    order: int
    name: str
    status: str
    details: str | None
    message: str | None = None


def why(e: BaseException) -> str:
    """The kind of an error and its whole message."""
    return f"{type(e).__name__}: {str(e).strip()}"


def _row_struct(order: int, name: str, status: str, details: str | None, raw: str | None = None) -> str:
    """A report row as struct text: details is struct text rendered as JSON."""
    shown = raw if details is None else f"to_json({details}, map('ignoreNullFields', 'false'))"
    return colops.struct_sql(
        [
            ("check_order", f"CAST({order} AS INT)"),
            ("check_name", sql_str(name)),
            ("status", status),
            ("details", shown),
            ("message", "CAST(NULL AS STRING)"),
        ]
    )


def _row(order: int, name: str, status: Column, details: Column) -> list[Column]:
    return [
        F.lit(order).cast("int").alias("check_order"),
        F.lit(name).alias("check_name"),
        status.alias("status"),
        F.to_json(details, JSON_OPTIONS).alias("details"),
        F.lit(None).cast("string").alias("message"),
    ]


class _Suite:
    """The checks of one table. ``_flat``, ``_key_counts`` and ``_period_counts`` are all
    that they read of it, so another source of these counts gives the same report."""

    def __init__(self, df: DataFrame, spec: TableSpec) -> None:
        self.df = df
        self.spec = spec
        self.spark: SparkSession = df.sparkSession
        self.fixed: dict[str, CheckResult] = {}
        self.keys: list[ResolvedColumn] = []
        self.key_error: str | None = None
        tops: set[str] = set()
        for k in spec.keys:
            try:
                rk = resolve_column(df, k, spec.case_sensitive)
                self.keys.append(rk)
                tops.add(rk.top_level)
            except UnresolvedColumnError as e:
                self.key_error = why(e)
        self.key_ok = bool(spec.keys) and self.key_error is None
        self._kc: DataFrame | None = None
        self.nonkey = non_key_fields(df, tops)
        self.numeric = [f for f in self.nonkey if colops.is_numeric_type(f.dataType)]
        self.update: ResolvedColumn | None = None
        self.update_error: str | None = None
        if spec.update_column is not None:
            try:
                self.update = resolve_column(df, spec.update_column, spec.case_sensitive)
            except UnresolvedColumnError as e:
                self.update_error = why(e)

    # ------------------------------------------------------------ planning

    def _fix(self, order: int, name: str, status: str, message: str) -> None:
        self.fixed[name] = CheckResult(order, name, status, None, message)

    def _flat_exprs(self) -> list[str]:
        exprs = [colops.ROWS_SQL]
        if self.key_ok:
            exprs += colops.key_null_aggs([k.sql for k in self.keys])
        exprs += colops.completeness_aggs([f.name for f in self.nonkey])
        exprs += colops.range_aggs(self.numeric)
        return exprs

    def _flat(self) -> DataFrame:
        return self.df.selectExpr(*self._flat_exprs())

    def _rows_row(self) -> str:
        return _row_struct(0, "__rows", "CAST(NULL AS STRING)", None, f"CAST({colops.ROWS} AS STRING)")

    def _key_nulls_row(self) -> str:
        labels = [k.label for k in self.keys]
        total = colops.key_null_total(len(labels))
        details = colops.struct_sql(
            [("total_null_count", total), ("columns", f"array({', '.join(colops.key_null_structs(labels))})")]
        )
        return _row_struct(2, "key_nulls", f"CASE WHEN {total} > 0 THEN 'Failed' ELSE 'Passed' END", details)

    def _completeness_row(self) -> str:
        structs, any_failed = colops.completeness_structs([f.name for f in self.nonkey], self.spec.null_pct_limit)
        details = colops.struct_sql(
            [
                ("row_count", f"CAST({colops.ROWS} AS BIGINT)"),
                ("null_pct_limit", sql_double(self.spec.null_pct_limit)),
                ("columns", f"array({', '.join(structs)})"),
            ]
        )
        return _row_struct(3, "completeness", f"CASE WHEN {any_failed} THEN 'Failed' ELSE 'Passed' END", details)

    def _range_row(self) -> str:
        if self.numeric:
            cols = f"filter(array({', '.join(colops.range_structs(self.numeric))}), x -> x.value_count > 0)"
        else:
            cols = "CAST(array() AS array<struct<column_name:string>>)"
        return _row_struct(4, "numeric_range", "'Passed'", colops.struct_sql([("columns", cols)]))

    def _flat_frame(self, rows: list[str]) -> DataFrame:
        # All flat rows come from one projection of the one aggregate, so the
        # table is scanned once for them, whatever the number of columns.
        return self._flat().selectExpr(f"inline(array({', '.join(rows)}))")

    def _key_counts(self) -> DataFrame:
        if self._kc is None:
            self._kc = uniqueness.key_counts(self.df, self.keys)
        return self._kc

    def _uniqueness_frame(self) -> DataFrame:
        summary = uniqueness.duplicate_summary(self._key_counts())
        details = F.struct(
            F.array(*[F.lit(k.label) for k in self.keys]).alias("keys"),
            F.col("duplicate_key_count"),
            F.col("rows_in_duplicate_keys"),
        )
        return summary.select(*_row(1, "uniqueness", status_of(F.col("duplicate_key_count") > 0), details))

    def _density_frame(self) -> DataFrame:
        # Each key column's value counts are sums over the composite key
        # counts, so the key columns are read and shuffled once for both the
        # uniqueness and the skew profile.
        kc = self._key_counts()
        parts = None
        for i, k in enumerate(self.keys):
            if len(self.keys) == 1:
                counts = kc.select(F.col("__k0").alias("__v"), "__n")
            else:
                counts = kc.groupBy(F.col(f"__k{i}").alias("__v")).agg(F.sum("__n").alias("__n"))
            p = density.profile_from_counts(counts, k).select(
                F.lit(i).alias("column_position"), *density.PROFILE_COLUMNS
            )
            parts = p if parts is None else parts.unionByName(p)
        cols = F.sort_array(F.collect_list(F.struct(*[F.col(c) for c in ["column_position", *density.PROFILE_COLUMNS]])))
        return parts.agg(cols.alias("columns")).select(
            *_row(5, "key_density", F.lit("Passed"), F.struct(F.col("columns")))
        )

    def _period_counts(self) -> DataFrame:
        return density.value_counts(self.df, self.update)

    def _volume_frame(self) -> DataFrame:
        recent = volume.recent_from_counts(self._period_counts(), self.spec.baseline_periods + 1)
        verdict = volume.volume_from_recent_columns(recent, self.spec.min_volume_ratio, self.spec.baseline_periods)
        periods = F.sort_array(F.collect_list(F.struct("recency_rank", "update_value", "row_count")))
        agg = recent.agg(*verdict, periods.alias("periods"))
        details = F.struct(
            F.lit(self.update.label).alias("update_column"),
            F.lit(float(self.spec.min_volume_ratio)).alias("min_volume_ratio"),
            *[F.col(c) for c in volume.VOLUME_COLUMNS if c != "status"],
            F.col("periods"),
        )
        return agg.select(*_row(6, "update_volume", F.col("status"), details))

    def plan(self) -> list[tuple[int, str, Callable[[], DataFrame]]]:
        """The checks that need a job, each as a builder of its frame; the
        flat checks share one frame that yields one row per check."""
        flat_rows = [self._rows_row()]
        builders: list[tuple[int, str, Callable[[], DataFrame]]] = []
        if not self.spec.keys:
            for order, name in ((1, "uniqueness"), (2, "key_nulls"), (5, "key_density")):
                self._fix(order, name, "Skipped", "no key columns are configured")
        elif self.key_error:
            for order, name in ((1, "uniqueness"), (2, "key_nulls"), (5, "key_density")):
                self._fix(order, name, "Error", self.key_error)
        else:
            builders.append((1, "uniqueness", self._uniqueness_frame))
            flat_rows.append(self._key_nulls_row())
            builders.append((5, "key_density", self._density_frame))
        if not self.nonkey:
            self._fix(3, "completeness", "Skipped", "every column is a key; no column to check")
        else:
            flat_rows.append(self._completeness_row())
        flat_rows.append(self._range_row())
        builders.insert(0, (0, "__rows", lambda: self._flat_frame(flat_rows)))
        if self.spec.update_column is not None:
            if self.update_error:
                self._fix(6, "update_volume", "Error", self.update_error)
            else:
                builders.append((6, "update_volume", self._volume_frame))
        return builders

    # ----------------------------------------------------------- execution

    def run(self) -> list[CheckResult]:
        frames: list[tuple[int, str, DataFrame]] = []
        for order, name, build in self.plan():
            try:
                frames.append((order, name, build()))
            except LASTING_ERRORS as e:
                if name == "__rows":
                    raise
                self._fix(order, name, "Error", why(e))
        rows: list | None
        try:
            joint = frames[0][2]
            for _, _, f in frames[1:]:
                joint = joint.unionByName(f)
            rows = joint.collect()
        except LASTING_ERRORS:
            rows = None
        if rows is None:
            rows = self._one_by_one(frames)
        results = dict(self.fixed)
        row_count = None
        for r in rows:
            if r["check_name"] == "__rows":
                row_count = int(r["details"])
            else:
                results[r["check_name"]] = CheckResult(
                    r["check_order"], r["check_name"], r["status"], r["details"], r["message"]
                )
        require_rows(row_count if row_count is not None else 0)
        return sorted(results.values(), key=lambda x: x.order)

    def _one_by_one(self, frames: list[tuple[int, str, DataFrame]]) -> list:
        rows = []
        for order, name, frame in frames:
            try:
                rows += frame.collect()
            except LASTING_ERRORS as e:
                if name != "__rows":
                    self._fix(order, name, "Error", why(e))
                    continue
                rows += self._flat_one_by_one()
        return rows

    def _flat_one_by_one(self) -> list:
        """The flat checks one at a time, each over its own aggregate, so a
        column that breaks one of them leaves the others standing."""
        count = self.df.selectExpr(colops.ROWS_SQL).collect()[0][0]
        rows = [Row(check_order=0, check_name="__rows", status=None, details=str(count), message=None)]
        checks = [(4, "numeric_range", self._range_row, colops.range_aggs(self.numeric))]
        if self.key_ok:
            checks.append((2, "key_nulls", self._key_nulls_row, colops.key_null_aggs([k.sql for k in self.keys])))
        if self.nonkey:
            checks.append(
                (3, "completeness", self._completeness_row, colops.completeness_aggs([f.name for f in self.nonkey]))
            )
        for order, name, row, aggs in checks:
            try:
                agg = self.df.selectExpr(colops.ROWS_SQL, *aggs)
                rows += agg.selectExpr(f"inline(array({row()}))").collect()
            except LASTING_ERRORS as e:
                self._fix(order, name, "Error", why(e))
        return rows


def run_checks(df: DataFrame, spec: TableSpec) -> list[CheckResult]:
    """Evaluate the six checks on ``df`` (already scoped) and return their
    results in check order. Raises ``EmptyScopeError`` on an empty scope."""
    return _Suite(df, spec).run()


def report_frame(
    spark: SparkSession, results: list[CheckResult], checked_at: _dt.datetime | None = None
) -> DataFrame:
    """The report as a DataFrame: one row per check, one instant per run."""
    stamp = checked_at or _dt.datetime.now(_dt.timezone.utc)
    rows = [(r.order, r.name, r.status, stamp, r.details, r.message) for r in results]
    return spark.createDataFrame(rows, REPORT_DDL)


def quality_report(
    df: DataFrame, spec: TableSpec, checked_at: _dt.datetime | None = None
) -> DataFrame:
    """Run the health suite on ``df`` and return one status row per check.

    Columns: check_order, check_name, status (Passed, Failed, Error or
    Skipped), checked_at (shared by all rows of the run), details (the
    check's figures as a JSON object) and message (why, for Error and
    Skipped). Without an update column there is no update_volume row.
    """
    return report_frame(df.sparkSession, run_checks(df, spec), checked_at)

