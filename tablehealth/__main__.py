"""Command line: run the health suite on one table and emit JSON lines.

    python -m tablehealth --table finance.ledger_lines --keys entry_id,line_no \
        --update-column load_date --scope branch_code=BR003,BR011 --output /reports/ledger

``--table`` is a catalog table name, or a path to Parquet files with
``--parquet``. Without ``--output`` the lines are printed.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tablehealth.plans.check import check_table
from tablehealth.plans.sinks import report_json, report_json_lines


def parse_scope(items: list[str]) -> dict[str, list[str]]:
    scope: dict[str, list[str]] = {}
    for item in items:
        column, sep, values = item.partition("=")
        if not sep or not column:
            raise SystemExit(f"--scope takes column=value[,value...], not {item!r}")
        scope.setdefault(column, []).extend(values.split(",") if values else [])
    return scope


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="tablehealth", description="Health checks for one table.")
    p.add_argument("--table", required=True)
    p.add_argument("--parquet", action="store_true", help="read --table as a Parquet path")
    p.add_argument("--keys", default="", help="comma-separated key columns")
    p.add_argument("--update-column")
    p.add_argument("--scope", action="append", default=[], help="column=value[,value...]; repeat it for more columns or values")
    p.add_argument("--null-pct-limit", type=float, default=5.0)
    p.add_argument("--min-volume-ratio", type=float, default=0.4)
    p.add_argument("--baseline-periods", type=int, default=6)
    p.add_argument("--output", help="folder for the JSON lines")
    args = p.parse_args(argv)

    spark = SparkSession.builder.appName("tablehealth").config("spark.ui.enabled", "false").getOrCreate()
    table = spark.read.parquet(args.table) if args.parquet else args.table
    report = check_table(
        spark,
        table,
        [k for k in args.keys.split(",") if k],
        args.update_column,
        parse_scope(args.scope),
        args.null_pct_limit,
        args.min_volume_ratio,
        args.baseline_periods,
    )
    if args.output:
        report_json(report, args.output, args.table)
    else:
        for row in report_json_lines(report, args.table).collect():
            print(row.value)
    return 0


if __name__ == "__main__":
    sys.exit(main())
