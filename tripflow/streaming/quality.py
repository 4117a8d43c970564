"""Streaming per-file feed quality counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators import cleaning
from .tables import ChangeTable

QUALITY_SCHEMA = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("src_file", T.StringType()),
        T.StructField("lines", T.LongType()),
        T.StructField("bad", T.LongType()),
        T.StructField("repaired", T.LongType()),
        T.StructField("dropped", T.LongType()),
        T.StructField("repeats", T.LongType()),
    ]
)
QUALITY_KEY = ["feed", "src_file"]
SEEN_SCHEMA = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("src_file", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

# Line texts that one task compares.
TASK_LINES = 200_000


def tagged_lines(gps_raw: DataFrame, meter_raw: DataFrame) -> DataFrame:
    """Both feeds' lines with ``feed`` and cleaning ``status``."""
    g = cleaning.parse_gps(gps_raw).select(F.lit("gps").alias("feed"), "src_file", "value", "status")
    m = cleaning.parse_meter(meter_raw).select(F.lit("meter").alias("feed"), "src_file", "value", "status")
    return g.unionByName(m)


def new_texts(lines: DataFrame, before: DataFrame, tasks: int) -> DataFrame:
    """Distinct texts of each file's ``lines`` that are not in ``before``.

    Both are dealt out by text to ``tasks`` tasks before anything is compared, so
    that none holds more than its share, however many lines a landing file has.
    """
    text = SEEN_SCHEMA.names
    landed = lines.select(*text).repartition(tasks, *text).distinct()
    return landed.join(before.repartition(tasks, *text), text, "left_anti")


def feed_quality_stream(
    lines: DataFrame, seen: ChangeTable, summary: ChangeTable, checkpoint: str
) -> StreamingQuery:
    """Keep per-file line, bad, repaired, dropped and repeat counts up to date.

    A batch adds its counts to the previous summary. A line text counts as a
    repeat when the same text was seen before in the same file, in this or
    any earlier batch; ``seen`` (without a key) keeps each file's distinct texts so far.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        if summary.has(batch_id):
            return
        s = F.col("status")
        # One row per landing file, counted first to know how many texts are to be compared.
        lines = batch.groupBy(*QUALITY_KEY).agg(
            F.count(F.lit(1)).alias("lines"),
            *[F.count_if(s == c).alias(c) for c in ("bad", "repaired", "dropped")],
            F.count(F.lit(1)).alias("repeats"),
        ).persist()
        files = F.broadcast(lines.select(*QUALITY_KEY))
        old = summary.read(before=batch_id, only=files)
        texts = lines.unionByName(old).agg(F.sum("lines")).first()[0] or 0
        new = new_texts(batch, seen.read(before=batch_id, only=files), max(8, texts // TASK_LINES))
        seen.commit(new, batch_id)
        # Every line but the first of its text is a repeat.
        firsts = seen.changes(batch_id).groupBy(*QUALITY_KEY).agg((-F.count(F.lit(1))).alias("repeats"))
        counts = [c for c in QUALITY_SCHEMA.names if c not in QUALITY_KEY]
        added = lines.unionByName(firsts, allowMissingColumns=True)
        summary.commit(
            added.unionByName(old).groupBy(*QUALITY_KEY).agg(*[F.sum(c).alias(c) for c in counts]), batch_id
        )
        lines.unpersist()

    return lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge).start()
