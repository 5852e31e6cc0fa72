"""Repaired tables: what is set aside, and why, and what a rerun leaves."""

from __future__ import annotations

import os

from tablehealth.operators.repairs import write_repaired_history, write_typed_lines


def test_versions_set_aside_are_written_with_their_reason(spark, scratch):
    rows = [(1, 1, "2026-01-01", "a"), (1, 2, "2026-03-01", "b"), (1, 3, "2026-02-01", "c"), (1, 3, "2026-02-01", "c")]
    rows += [(2, 1, "2026-01-01", "a"), (2, 2, "2026-02-01", "x"), (2, 2, "2026-02-01", "y")]
    df = spark.createDataFrame(rows, "id int, version int, start string, name string")
    df = df.selectExpr("id", "version", "CAST(start AS date) AS start", "false AS current", "name")
    path = os.path.join(scratch, "history")
    for _ in range(2):
        kept = write_repaired_history(df, "id", "version", "start", "current", path)
        found = sorted((r.id, r.version, str(r.valid_to), r.current) for r in kept.collect())
        assert found == [(1, 1, "2026-01-31", False), (1, 3, "None", True), (2, 1, "None", True)]
        apart = spark.read.parquet(os.path.join(path, "lane=set_aside")).collect()
        assert sorted((r.id, r.version, r.reason) for r in apart) == [
            (1, 2, "never_in_force"),
            (2, 2, "conflicting_versions"),
            (2, 2, "conflicting_versions"),
        ]


def test_lines_land_in_one_of_two_tables(spark, scratch):
    texts = [" 1.5\t", "+.5e1", "1e999", "1O", "", None, "5\n"]
    df = spark.createDataFrame([(i, t, day) for i, t in enumerate(texts) for day in (1, 2)], "line int, price string, day int")
    path = os.path.join(scratch, "typed")
    for _ in range(2):
        both = write_typed_lines(df, ["line"], "day", {"price": "double"}, path)
        found = [tuple(r) for r in both.orderBy("line").collect()]
        assert found == [
            (0, 1.5, 2, []),
            (1, 5.0, 2, []),
            *[(i, None, 2, ["price"]) for i in (2, 3, 4)],
            (5, None, 2, []),
            (6, None, 2, ["price"]),
        ]
        assert spark.read.parquet(os.path.join(path, "lane=typed")).count() == 3
