"""Health metrics that ride on a write.

A load job writes its table anyway; attaching the flat counters to that
write with ``DataFrame.observe`` yields the key-NULL, completeness and range
checks without reading the table a second time. (Observed metrics cannot be
distinct aggregates, so uniqueness, skew and volume still need their own
scans.)
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tablehealth.plans.suite import REPORT_DDL, _Suite
from tablehealth.sources.tables import replaceable
from tablehealth.spec import TableSpec


def write_with_checks(
    df: DataFrame,
    path: str,
    spec: TableSpec,
    mode: str = "overwrite",
    fmt: str = "parquet",
) -> DataFrame:
    """Write ``df`` to ``path`` and return the key_nulls, completeness and
    numeric_range report rows measured while writing.

    The rows have the report's columns; checks whose outcome is fixed by the
    configuration (no keys, every column a key, an unknown key) come back
    Skipped or Error as in the full suite.
    """
    suite = _Suite(df, spec)
    flat = suite._flat()
    names = flat.columns
    observation = Observation("tablehealth")
    observed = df.observe(observation, *[F.expr(e) for e in suite._flat_exprs()])
    target = replaceable(df.sparkSession, path) if mode == "overwrite" else path
    observed.write.mode(mode).format(fmt).save(target)
    metrics = observation.get
    spark = df.sparkSession
    local = spark.createDataFrame([tuple(metrics[n] for n in names)], flat.schema)
    rows = [suite._rows_row(), suite._range_row()]
    if suite.key_ok:
        rows.append(suite._key_nulls_row())
    if suite.nonkey:
        rows.append(suite._completeness_row())
    measured = local.selectExpr(f"inline(array({', '.join(rows)}))").where("check_name <> '__rows'").collect()
    stamp = _dt.datetime.now(_dt.timezone.utc)
    out = [(r.check_order, r.check_name, r.status, stamp, r.details, r.message) for r in measured]
    out += [
        (r.order, r.name, r.status, stamp, r.details, r.message)
        for r in suite.fixed.values()
        if r.name in ("key_nulls", "completeness")
    ]
    return spark.createDataFrame(sorted(out), REPORT_DDL)
