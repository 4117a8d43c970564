"""A table that streams keep current by storing changes.

Each micro-batch commits the rows that it added or changed as one segment. Once
``FAN`` segments of one level are there they are merged into one of the next, so
a row is written again only a logarithmic number of times and what a batch writes
doesn't grow with the table. ``foreachBatch`` may replay its last batch after a
failure: a committed batch is never written again, and the state before it stays
readable, because only segments older than the running batch are merged. A segment
is written to an attempt folder and moved into place, so readers see it whole.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources import sinks

_PREFIX = "v="
# Segments of one level that are merged into one of the next.
FAN = 4


class Segment(NamedTuple):
    """A folder with the changes of batches ``first`` to ``last``."""

    first: int
    last: int
    level: int

    @property
    def name(self) -> str:
        return f"{_PREFIX}{self.first:012d}-{self.last:012d}-{self.level}"


class ChangeTable:
    """Rows of ``schema``, at most one for each ``key``; without a key all rows are kept.

    Rows that change a key's row replace it; ``commit`` can also take keys away.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: list[str] | None = None):
        self.spark, self.root, self.schema, self.key = spark, root.rstrip("/"), schema, key
        marks = [T.StructField("_batch", T.LongType()), T.StructField("_gone", T.BooleanType())]
        self.stored = T.StructType([*schema.fields, *(marks if key else [])])

    def segments(self, before: int | None = None) -> list[Segment]:
        """Segments that make up the table as it was before a batch, oldest first."""
        names = [n for n in sinks.list_names(self.spark, self.root) if n.startswith(_PREFIX)]
        found = [Segment(*map(int, n[len(_PREFIX) :].split("-"))) for n in names]
        found = [s for s in found if before is None or s.last < before]
        return sorted(s for s in found if not any(o.first <= s.first and s.last <= o.last and o.level > s.level for o in found))

    def _load(self, segments: list[Segment]) -> DataFrame:
        if not segments:
            return self.spark.createDataFrame([], self.stored)
        return self.spark.read.schema(self.stored).parquet(*[f"{self.root}/{s.name}" for s in segments])

    def _latest(self, rows: DataFrame) -> DataFrame:
        if not self.key:
            return rows
        return rows.groupBy(*self.key).agg(F.max_by(F.struct(*self.stored.names), "_batch").alias("_r")).select("_r.*")

    def read(self, before: int | None = None, only: DataFrame | None = None) -> DataFrame:
        """The table's rows, as they were before a batch if given; ``only`` keeps those with its columns' values."""
        rows = self._load(self.segments(before))
        if only is not None:
            rows = rows.join(only, only.columns, "left_semi")
        rows = self._latest(rows)
        return (rows.where(~F.col("_gone")) if self.key else rows).select(*self.schema.names)

    def has(self, batch: int) -> bool:
        return any(s.first <= batch <= s.last for s in self.segments())

    def changes(self, batch: int) -> DataFrame:
        """The rows that a committed batch added or changed, as long as it is the latest."""
        rows = self._load([s for s in self.segments() if s.first == s.last == batch])
        return (rows.where(~F.col("_gone")) if self.key else rows).select(*self.schema.names)

    def commit(self, changes: DataFrame, batch: int, gone: DataFrame | None = None) -> None:
        """Store a batch's ``changes`` and take the keys in ``gone`` away; a replayed batch changes nothing."""
        if self.has(batch):
            return
        self._merge_older(batch)
        rows = changes.select(*self.schema.names)
        if self.key:
            rows = rows.withColumn("_gone", F.lit(False))
            if gone is not None:
                rows = rows.unionByName(gone.select(*self.key).withColumn("_gone", F.lit(True)), allowMissingColumns=True)
            rows = rows.withColumn("_batch", F.lit(batch).cast("long"))
        self._write(rows, Segment(batch, batch, 0))

    def _merge_older(self, batch: int) -> None:
        while True:
            live = self.segments(before=batch)
            full = [s.level for s in live if sum(o.level == s.level for o in live) >= FAN]
            if not full:
                return
            own = [s for s in live if s.level == min(full)]
            rows = self._latest(self._load(own))
            if self.key and own[0] == live[0]:
                # Nothing older is left that a removed key could come back from.
                rows = rows.where(~F.col("_gone"))
            self._write(rows, Segment(own[0].first, own[-1].last, min(full) + 1))

    def _write(self, rows: DataFrame, segment: Segment) -> None:
        attempt = f"{self.root}/_attempts/{segment.name}-{uuid.uuid4().hex}"
        rows.select(*self.stored.names).write.parquet(attempt)
        sinks.rename(self.spark, attempt, f"{self.root}/{segment.name}")
