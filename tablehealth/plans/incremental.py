"""The health report of a table that grows by files, from stored counts.

A run reads only the files that no earlier run has counted. It reduces them to what the
suite needs: the row, NULL and range counters of every column, the rows per composite
key, and the rows per update value. These add up over runs, so the report on the whole
table is made from the stored counts, and exact: a key with one row in an old and one in
a new file is found to be duplicated.

A run first records its files and then stores their counts under its number, each once.
If it stops in between, the next one finishes it before it looks for more. Counts of
several runs are merged from time to time, so a run doesn't slow down as they gather.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablehealth.functions.exprs import quote
from tablehealth.operators import columns, density, uniqueness
from tablehealth.plans.suite import _Suite, report_frame
from tablehealth.spec import TableSpec
from tablehealth.streaming.batches import BatchTable


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in df.schema.fields)


class _StoredSuite(_Suite):
    """The checks of ``df`` from counts kept in ``state_dir``."""

    def __init__(self, df: DataFrame, spec: TableSpec, state_dir: str) -> None:
        super().__init__(df, spec)
        nulls = len(self.keys) if self.key_ok else 0
        self.sums = [columns.ROWS, *[f"__kn{i}" for i in range(nulls)], *[f"__cn{i}" for i in range(len(self.nonkey))]]
        builders = {"flat": (self._count_flat, self._merge_flat)}
        if self.key_ok:
            names = [f"__k{i}" for i in range(len(self.keys))]
            builders["keys"] = (lambda rows: uniqueness.key_counts(rows, spec.keys), lambda rows: self._add_up(rows, names))
        if self.update is not None:
            builders["periods"] = (lambda rows: density.value_counts(rows, spec.update_column), lambda rows: self._add_up(rows, ["__v"]))
        self.count = {name: count for name, (count, _) in builders.items()}
        self.stored = {
            name: BatchTable(self.spark, os.path.join(state_dir, name), _ddl(count(df)), merge)
            for name, (count, merge) in builders.items()
        }

    @staticmethod
    def _add_up(rows: DataFrame, keys: list[str]) -> DataFrame:
        return rows.groupBy(*keys).agg(F.sum("__n").alias("__n"))

    def _count_flat(self, rows: DataFrame) -> DataFrame:
        """All counters of one column each in one row. A range keeps its sum as a double
        and, for decimals, exactly, NULL if it is too large."""
        exprs = [columns.ROWS_SQL, *columns.completeness_aggs([f.name for f in self.nonkey])]
        if self.key_ok:
            exprs += columns.key_null_aggs([k.sql for k in self.keys])
        for i, field in enumerate(self.numeric):
            c = quote(field.name)
            scale = field.dataType.scale if isinstance(field.dataType, T.DecimalType) else None
            exact = "NULL" if scale is None else f"try_sum({c})"
            exprs += [
                f"min({c}) AS __rmin{i}",
                f"max({c}) AS __rmax{i}",
                f"count({c}) AS __rcnt{i}",
                f"sum(CAST({c} AS DOUBLE)) AS __rsum{i}",
                f"CAST({exact} AS DECIMAL(38, {scale or 0})) AS __rexact{i}",
            ]
        return rows.selectExpr(*exprs)

    def _merge_flat(self, rows: DataFrame) -> DataFrame:
        merged = {name: f"CAST(sum({name}) AS BIGINT)" for name in self.sums}
        for i in range(len(self.numeric)):
            lost = f"count_if(__rexact{i} IS NULL AND __rcnt{i} > 0) > 0"
            merged |= {
                f"__rmin{i}": f"min(__rmin{i})",
                f"__rmax{i}": f"max(__rmax{i})",
                f"__rcnt{i}": f"CAST(sum(__rcnt{i}) AS BIGINT)",
                f"__rsum{i}": f"sum(__rsum{i})",
                f"__rexact{i}": f"CASE WHEN {lost} THEN NULL ELSE try_sum(__rexact{i}) END",
            }
        return rows.selectExpr(*[f"{merged[name]} AS {name}" for name in rows.columns])

    def _flat(self) -> DataFrame:
        means = [
            f"coalesce(try_divide(CAST(__rexact{i} AS DOUBLE), __rcnt{i}), try_divide(__rsum{i}, __rcnt{i})) AS __ravg{i}"
            for i in range(len(self.numeric))
        ]
        return self.stored["flat"].read().selectExpr("*", *means)

    def _key_counts(self) -> DataFrame:
        return self.stored["keys"].read()

    def _period_counts(self) -> DataFrame:
        return self.stored["periods"].read()

    def _flat_one_by_one(self) -> list:
        return self._flat_frame([self._rows_row(), self._range_row()]).collect()


def incremental_report(table: DataFrame, spec: TableSpec, state_dir: str) -> DataFrame:
    """The health report on ``table``, a table of Parquet files that are only ever added,
    reading the files that are new since the last call with this ``state_dir``.

    Columns: those of ``quality_report``, new_rows (the rows that this call counted) and
    total_rows. The list of files is kept on the driver; a table without files raises
    ``EmptyScopeError``."""
    spark = table.sparkSession
    suite = _StoredSuite(table, spec, state_dir)
    files = BatchTable(spark, os.path.join(state_dir, "files"), "run bigint, path string")
    runs = files.read().collect() if files.folders() else []
    new = sorted(set(table.inputFiles()) - {r.path for r in runs})
    if new:
        run = max([r.run for r in runs], default=-1) + 1
        files.add(spark.createDataFrame([(run, path) for path in new], files.ddl).coalesce(1), run)
    added = 0
    for run in sorted({r.run for r in runs} | ({run} if new else set())):
        if all(counts.has(run) for counts in suite.stored.values()):
            continue
        paths = [r.path for r in runs if r.run == run] or new
        rows = spark.read.schema(table.schema).parquet(*paths)
        for name, counts in suite.stored.items():
            counts.add(suite.count[name](rows), run)
        added += rows.count()
    results = suite.run()
    total = suite.stored["flat"].read().select(columns.ROWS).scalar()
    return report_frame(spark, results).select(
        "*", F.lit(added).cast("bigint").alias("new_rows"), F.lit(total).cast("bigint").alias("total_rows")
    )
