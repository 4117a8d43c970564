"""Streaming jobs over the GPS feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.geo import NANSHAN, Box
from ..functions.timecols import _epoch, epoch_seconds, seconds_between
from ..operators import cleaning
from ..operators.sequence import previous_row, time_bucket
from ..sources.feeds import FEED_SCHEMA
from .tables import ChangeTable

# Width of the occupancy windows.
OCCUPANCY_WINDOW = "15 minutes"
# Silences longer than this, in seconds, raise an alert.
SIGNAL_GAP_S = 600

FIX_SCHEMA = T.StructType(
    [
        T.StructField("plate", T.StringType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("fix_ts", T.TimestampNTZType()),
    ]
)
TIMES_SCHEMA = T.StructType(
    [T.StructField("plate", T.StringType()), T.StructField("fix_ts", T.TimestampNTZType())]
)
POSITION_SCHEMA = T.StructType(
    [
        T.StructField("plate", T.StringType()),
        T.StructField("fix_ts", T.TimestampNTZType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
    ]
)
OCCUPANCY_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("window_end", T.TimestampNTZType()),
        T.StructField("vehicles", T.LongType()),
    ]
)
# Keys of the tables that the streams keep.
POSITION_KEY, OCCUPANCY_KEY, ALERT_KEY = ["plate"], ["window_start"], ["plate", "gap_start"]
ALERT_SCHEMA = T.StructType(
    [
        T.StructField("plate", T.StringType()),
        T.StructField("gap_start", T.TimestampNTZType()),
        T.StructField("gap_end", T.TimestampNTZType()),
        T.StructField("gap_s", T.LongType()),
    ]
)


def read_landing(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Raw feed lines as a stream of Parquet landing files, oldest file first."""
    return (
        spark.readStream.schema(FEED_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


def _event_time(ts: str) -> F.Column:
    """A zoneless time as the instant with the same UTC wall clock (watermarks need instants)."""
    return F.timestamp_seconds(epoch_seconds(F.col(ts)))


def _wallclock(instant: F.Column) -> F.Column:
    """Back from such an instant to the zoneless wall-clock time."""
    return F.timestamp_add("SECOND", F.unix_seconds(instant), _epoch())


def _stream_fixes(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    parsed = cleaning.parse_gps(raw)
    fixes = cleaning.distinct_fixes_rows(parsed)
    bad = parsed.where(F.col("status") == "bad").select(
        F.lit("gps").alias("feed"), "src_file", "recv_ts", "value", "reason"
    )
    return fixes, bad


def clean_gps_stream(
    raw: DataFrame, out: str, quarantine_out: str, checkpoint: str
) -> list[StreamingQuery]:
    """Append each distinct cleaned fix once to ``out``; bad lines to ``quarantine_out``.

    De-duplication state is kept for every fix, because a resend may land at any
    time and a device with a wrong clock must not make others' fixes too late.
    """
    fixes, bad = _stream_fixes(raw)
    distinct = fixes.dropDuplicates(["plate", "lon", "lat", "fix_ts"])
    q1 = (
        distinct.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", f"{checkpoint}/fixes")
        .outputMode("append")
        .start()
    )
    q2 = (
        bad.writeStream.format("parquet")
        .option("path", quarantine_out)
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .outputMode("append")
        .start()
    )
    return [q1, q2]


def vehicle_positions_stream(raw: DataFrame, table: ChangeTable, checkpoint: str) -> StreamingQuery:
    """Keep ``table`` at one row per plate: its latest fix by ``(fix_ts, lon, lat)``."""
    fixes, _ = _stream_fixes(raw)
    latest = fixes.groupBy("plate").agg(F.max(F.struct("fix_ts", "lon", "lat")).alias("_f"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.commit(batch.select("plate", "_f.fix_ts", "_f.lon", "_f.lat"), batch_id)

    return (
        latest.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(merge)
        .start()
    )


def region_occupancy_stream(
    raw: DataFrame, table: ChangeTable, checkpoint: str, box: Box = NANSHAN
) -> StreamingQuery:
    """Distinct plates inside ``box`` per 15-minute window of fix time, kept in ``table``.

    Each plate and window is let through once, and a batch adds what is new to the
    windows' counts. Windows never close: a watermark would follow the devices'
    clocks, and one fix dated in the future would then discard all others.
    """
    fixes, _ = _stream_fixes(raw)
    present = (
        fixes.where(box.contains(F.col("lon"), F.col("lat")))
        .select("plate", F.window(_event_time("fix_ts"), OCCUPANCY_WINDOW).alias("w"))
        .select("plate", _wallclock(F.col("w.start")).alias("window_start"), _wallclock(F.col("w.end")).alias("window_end"))
        .dropDuplicates(["plate", "window_start"])
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            return
        new = batch.groupBy("window_start", "window_end").agg(F.count(F.lit(1)).alias("vehicles"))
        before = table.read(before=batch_id, only=new.select("window_start"))
        table.commit(
            new.unionByName(before).groupBy("window_start", "window_end").agg(F.sum("vehicles").alias("vehicles")), batch_id
        )

    return present.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge).start()


def signal_loss_stream(
    raw: DataFrame, times: ChangeTable, alerts: ChangeTable, checkpoint: str, min_gap_s: int = SIGNAL_GAP_S
) -> StreamingQuery:
    """Alerts for silences over ``min_gap_s`` seconds, revised as late fixes land.

    Each batch adds its new distinct fix times to ``times`` (which has no key) and
    looks at the gaps of the plates it touched; a late fix inside an alert's gap splits
    or cancels it. Only alerts that changed are written.
    """
    fixes, _ = _stream_fixes(raw)
    batch_times = fixes.select("plate", "fix_ts")

    def merge(batch: DataFrame, batch_id: int) -> None:
        # Parsed once for both uses; what follows reads the stored times.
        new = batch.distinct().persist()
        known = times.read(before=batch_id, only=new.select("plate").distinct())
        times.commit(new.join(known, ["plate", "fix_ts"], "left_anti"), batch_id)
        new.unpersist()
        if alerts.has(batch_id):
            return
        touched = times.changes(batch_id).select("plate").distinct()
        pairs = previous_row(times.read(only=touched), ["plate"], ["fix_ts"], [], time_bucket(F.col("fix_ts")))
        gap = seconds_between(F.col("prev.fix_ts"), F.col("fix_ts"))
        now = pairs.where(gap > min_gap_s).select(
            "plate", F.col("prev.fix_ts").alias("gap_start"), F.col("fix_ts").alias("gap_end"), gap.alias("gap_s")
        )
        before = alerts.read(before=batch_id, only=touched)
        alerts.commit(
            now.join(before, alerts.schema.names, "left_anti"), batch_id, gone=before.join(now, alerts.key, "left_anti")
        )

    return (
        batch_times.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge).start()
    )
