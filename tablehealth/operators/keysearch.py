"""Search for the minimal column sets that identify a table's distinct rows.

A set of columns identifies the distinct rows exactly when it has as many
distinct values as there are distinct rows: exact copies share every value,
so the count of distinct values can be taken over the table itself, reading
only the candidate columns. The distinct rows are counted once.

The search runs level by level, as in levelwise dependency discovery: sets
of one column first, then only those larger sets none of whose subsets
already qualified. Each level is one aggregate over grouping sets, one set
per candidate. Most larger sets are ruled out beforehand on small slices of
the rows. No pairs of rows are ever formed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablehealth.spec import resolve_column

#: One in so many values of a column makes up its slice.
SLICES = 16


def _distinct_values(rows: DataFrame, sets: list[tuple[int, ...]], width: int) -> DataFrame:
    """Distinct values of each candidate set over ``rows`` (columns ``__c0..``):
    ``gid`` and ``groups``.

    ``grouping_id`` tells the sets apart (bit ``width - 1 - j`` is set when
    column j is not grouped) and keeps a real NULL apart from the padding of
    an ungrouped column, so NULL matches NULL within a set.
    """
    cols = [F.col(f"__c{j}") for j in range(width)]
    grouped = rows.groupingSets([[cols[j] for j in s] for s in sets], *cols).agg(F.grouping_id().alias("gid"))
    return grouped.groupBy("gid").agg(F.count(F.lit(1)).alias("groups"))


def _gid(s: tuple[int, ...], width: int) -> int:
    return sum(1 << (width - 1 - j) for j in range(width) if j not in s)


def _refuted(rows: DataFrame, sets: list[tuple[int, ...]], width: int) -> set[tuple[int, ...]]:
    """Sets that a slice of the rows already proves not to be keys.

    The slice of a column holds all rows of some of its values. If a set with
    that column has fewer values in the slice than all candidate columns
    together, two different rows agree on the set, whatever the other rows hold.
    """
    whole = tuple(range(width))
    slices = []
    for j in {s[0] for s in sets}:
        some = rows.where(F.pmod(F.xxhash64(f"__c{j}"), F.lit(SLICES)) == 0)
        own = [s for s in sets if s[0] == j and s != whole]
        slices.append(_distinct_values(some, [*own, whole], width).select(F.lit(j).alias("slice"), "*"))
    if not slices:
        return set()
    groups = {(r.slice, r.gid): r.groups for r in reduce(DataFrame.union, slices).collect()}
    return {s for s in sets if groups.get((s[0], _gid(s, width)), 0) < groups.get((s[0], _gid(whole, width)), 0)}


def minimal_unique_keys(df: DataFrame, candidates: Sequence[str], max_size: int = 3) -> DataFrame:
    """Every minimal set of up to ``max_size`` candidate columns on which no
    two distinct rows agree (NULL matching NULL, NaN matching NaN).

    Exact copies count once. Columns: key_columns (names in candidate order,
    joined with commas), size.
    """
    rcs = [resolve_column(df, c) for c in candidates]
    spark = df.sparkSession
    distinct_rows = df.dropDuplicates().count()
    projected = df.select(*[rc.expr.alias(f"__c{i}") for i, rc in enumerate(rcs)])
    names = [rc.label for rc in rcs]
    width = len(rcs)
    found: list[tuple[int, ...]] = []
    refuted: set[tuple[int, ...]] = set()
    for size in range(1, min(max_size, width) + 1):
        sets = [s for s in combinations(range(width), size) if not any(set(q) <= set(s) for q in found)]
        sets = [s for s in sets if s not in refuted]
        if sets:
            counts = {r.gid: r.groups for r in _distinct_values(projected, sets, width).collect()}
            found += [s for s in sets if counts.get(_gid(s, width), 0) == distinct_rows]
        if size == 1:
            larger = [s for n in range(2, max_size + 1) for s in combinations(range(width), n)]
            refuted = _refuted(projected, [s for s in larger if not any(set(q) <= set(s) for q in found)], width)
    rows = [(",".join(names[j] for j in s), len(s)) for s in found]
    return spark.createDataFrame(rows, "key_columns string, size int")
