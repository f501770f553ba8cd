"""A table with one row for each key, updated by change sets.

The table folder holds ``changes/<number>`` and ``base/<number>``; a base is the whole table
after the change set of its number.  Reading merges the newest base with the change sets after
it.  Once these outgrow half the base, a new base is written, so a read costs the size of the
table, not of its history.  Nothing is overwritten: a job that stops half way leaves a folder
without a commit marker, which readers pass over, and writing the same change set again has no
effect.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlog.storage import child_dirs, committed_path, folder_bytes, write_attempt


class KeyedTable:
    """``schema`` lists all columns; of rows with equal ``keys``, the greatest in ``order`` stays."""

    def __init__(self, spark: SparkSession, folder: str, schema: str, keys: Sequence[str],
                 order: Sequence[str]):
        self.spark, self.folder, self.schema = spark, folder, schema
        self.keys, self.order = list(keys), list(order)

    def _committed(self, kind: str, after: int = -1) -> dict[int, str]:
        """Committed folders of change sets or bases beyond a number."""
        numbers = {int(p.rsplit("/", 1)[1]): p for p in child_dirs(self.spark, f"{self.folder}/{kind}")}
        found = {n: committed_path(self.spark, p) for n, p in numbers.items() if n > after}
        return {n: path for n, path in found.items() if path}

    def _parts(self) -> tuple[int, str | None, dict[int, str]]:
        """The newest base (number and folder) and the change sets after it."""
        bases = self._committed("base")
        last = max(bases, default=-1)
        return last, bases.get(last), self._committed("changes", last)

    def next_number(self) -> int:
        """The number for a change set that comes after all others."""
        last, _, changes = self._parts()
        return max([last, *changes]) + 1

    def change(self, rows: DataFrame, number: int) -> None:
        """Write the change set ``number``; one that is there already stays as it is."""
        target = f"{self.folder}/changes/{number:012d}"
        if committed_path(self.spark, target) is None:
            write_attempt(rows, target)

    def read(self) -> DataFrame:
        _, base, changes = self._parts()
        paths = [*([base] if base else []), *changes.values()]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).parquet(*paths)
        if not changes:
            return rows
        values = [c for c in rows.columns if c not in self.keys]
        newest = rows.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.struct(*self.order)).alias("_row"))
        return newest.select(*[c if c in self.keys else F.col("_row")[c].alias(c)
                               for c in rows.columns])

    def compact(self) -> None:
        """Write a new base if the change sets have outgrown half of the last one."""
        last, base, changes = self._parts()
        grown = sum(folder_bytes(self.spark, path) for path in changes.values())
        if changes and (base is None or 2 * grown > folder_bytes(self.spark, base)):
            write_attempt(self.read(), f"{self.folder}/base/{max(changes):012d}")
