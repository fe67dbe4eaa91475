"""A table of the latest row per key, for counts that are revised as events arrive.

It is stored as one snapshot and the changes since.  A pointer file names both,
so a change is valid as a whole or not at all.  After a few changes they are
merged into a new snapshot, so reading costs the same after a thousand updates
as after ten.  Files that are no longer named stay in the folder until they are
cleaned up.  A table has one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from eventlens.sources import versions

ORDER = "_change"


class KeyedTable:
    """Rows of ``schema`` below ``path``, one for each value of ``keys``, which are never null."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str], most_changes: int = 8
    ):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.keys, self.most_changes = list(keys), most_changes

    def _state(self) -> dict:
        return versions.current(self.spark, self.path) or {"snapshot": None, "changes": [], "marks": {}}

    def _rows(self, names: Sequence[str]) -> DataFrame:
        """The rows of some folders, with the place of their folder in the list."""
        stored = StructType([*self.schema.fields, StructField(ORDER, IntegerType())])
        if not names:
            return self.spark.createDataFrame([], stored)
        return self.spark.read.schema(stored).parquet(*(f"{self.path}/{name}" for name in names))

    def _latest(self, state: dict) -> DataFrame:
        columns = self.schema.fieldNames()
        snapshot = self._rows([state["snapshot"]] if state["snapshot"] else []).select(*columns)
        if not state["changes"]:
            return snapshot
        changes = self._rows(state["changes"]).groupBy(*self.keys).agg(
            F.max_by(F.struct(*columns), ORDER).alias("_row")
        ).select("_row.*")
        # The changes are few, so the snapshot is usually joined without a shuffle.
        return snapshot.join(changes.select(*self.keys), self.keys, "left_anti").select(*columns).union(changes)

    def read(self) -> DataFrame:
        """The latest row of every key."""
        return self._latest(self._state())

    def mark(self, source: str) -> int | None:
        """How far the rows of ``source`` have been taken up."""
        return self._state()["marks"].get(source)

    def upsert(self, rows: DataFrame, source: str | None = None, mark: int | None = None) -> DataFrame:
        """Replace or add the given rows, one per key, and return the table.

        Rows that the table already has are not written again, so a rerun
        changes nothing.  ``mark`` is stored together with the rows: an arrival
        or batch number of ``source`` up to which they are complete.  Rows with
        a mark that was reached before are ignored.
        """
        state = self._state()
        if source is not None and mark is not None:
            if mark <= state["marks"].get(source, mark - 1):
                return self._latest(state)
            state["marks"][source] = mark
        latest = self._latest(state)
        name, number = uuid.uuid4().hex, len(state["changes"])
        new = rows.select(*self.schema.fieldNames()).exceptAll(latest)
        new.withColumn(ORDER, F.lit(number)).write.parquet(f"{self.path}/{name}")
        if not self._rows([name]).isEmpty():
            state["changes"].append(name)
        elif mark is None:
            return latest
        if len(state["changes"]) > self.most_changes:
            merged = uuid.uuid4().hex
            self._latest(state).withColumn(ORDER, F.lit(0)).write.parquet(f"{self.path}/{merged}")
            state |= {"snapshot": merged, "changes": []}
        versions.replace(self.spark, self.path, state)
        return self._latest(state)
