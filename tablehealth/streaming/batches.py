"""Exactly-once results of a stream, kept per micro-batch and compacted.

Every micro-batch writes what it adds under its own id and commits it once; a
batch that is replayed after a failure finds its rows committed and is skipped.
Rows that belong together, such as the counts of one key, are merged when the
table is read. Parts of similar age are merged in steps: twelve batches become
one part, twelve of those a larger one, and so on. A row is thus rewritten once
for each step, not with every merge, and readers open few parts however long
the stream has run.

Parts that a merge replaced stay readable until the next merge, then a run
deletes those that it wrote itself.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tablehealth.sources.tables import committed, list_dirs, remove_dir
from tablehealth.spec import EmptyScopeError

Merge = Callable[[DataFrame], DataFrame]
COMPACT_AFTER = 12
_PART = re.compile(r"part=(\d+)-(\d+)-(\d+)-\w+/?$")


class Part(NamedTuple):
    """A folder with the merged rows of the batches ``first`` to ``last``."""

    level: int
    first: int
    last: int
    path: str


class BatchTable:
    """A table at ``root`` with the columns ``ddl``; ``merge`` combines the rows
    of several batches into rows of the same columns."""

    def __init__(self, spark: SparkSession, root: str, ddl: str, merge: Merge = lambda rows: rows) -> None:
        self.spark, self.root, self.ddl, self.merge = spark, root, ddl, merge
        self.parts: list[Part] = []
        self._written: set[str] = set()
        self._replaced: list[str] = []
        found = [Part(*map(int, m.groups()), path) for path in list_dirs(spark, root) if (m := _PART.search(path))]
        for part in sorted(found, key=lambda p: (p.first, -p.last, -p.level)):
            if (not self.parts or part.first > self.parts[-1].last) and committed(spark, part.path):
                self.parts.append(part)

    def _write(self, rows: DataFrame, level: int, first: int, last: int) -> Part:
        path = os.path.join(self.root, f"part={level}-{first}-{last}-{uuid.uuid4().hex[:8]}")
        rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(path)
        self._written.add(path)
        return Part(level, first, last, path)

    def _rows(self, parts: list[Part]) -> DataFrame:
        rows = self.spark.read.schema(self.ddl).parquet(*[p.path for p in parts])
        return rows if len(parts) == 1 and parts[0].level else self.merge(rows)

    def _combine(self, parts: list[Part]) -> None:
        """Replace the given newest parts by one that holds their merged rows."""
        level = max(p.level for p in parts) + 1
        self.parts[-len(parts) :] = [self._write(self._rows(parts), level, parts[0].first, parts[-1].last)]
        for path in self._replaced:
            remove_dir(self.spark, path)
        self._replaced = [p.path for p in parts if p.path in self._written]

    @property
    def last(self) -> int:
        """The newest committed batch, -1 before the first."""
        return self.parts[-1].last if self.parts else -1

    def has(self, batch_id: int) -> bool:
        """Whether the batch is committed already."""
        return batch_id <= self.last

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Commit the rows of one batch, once. Batches come in the order of their ids."""
        if self.has(batch_id):
            return
        self.parts.append(self._write(rows, 0, batch_id, batch_id))
        while len(newest := self.parts[-COMPACT_AFTER:]) == COMPACT_AFTER and newest[0].level == newest[-1].level:
            self._combine(newest)

    def compact(self) -> None:
        """Merge all committed batches into one part."""
        if len(self.parts) > 1 or any(p.level == 0 for p in self.parts):
            self._combine(list(self.parts))

    def folders(self) -> list[str]:
        """The folders a reader has to read now."""
        return [p.path for p in self.parts]

    def read(self) -> DataFrame:
        """The merged rows of all batches. A stream that never delivered a
        batch raises: nothing can be said about it."""
        if not self.parts:
            raise EmptyScopeError(f"the stream behind {self.root} has not delivered any row")
        return self._rows(self.parts)
