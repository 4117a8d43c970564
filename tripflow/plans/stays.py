"""Stay points: where a vehicle stayed within 200 m for ten minutes or more.

The scan over a plate's ordered fixes starts at fix ``i``, finds ``j``, the
first later fix more than 200 m from fix ``i``, and records a stay
``i .. j-1`` when it lasts ten minutes, continuing at ``j``; otherwise it
continues at ``i + 1``. Tracks are cut where no stay can reach across, and
each stretch between two cuts is scanned on its own:

1. A track falls into buckets of half the least stay. A bucket is *restless*
   when two of its fixes lie more than twice the radius apart, so that no
   stay holds all of it.
2. Between two restless buckets in a row is a cut: a stay that begins in the
   first would have to hold all of the second, and one that began earlier
   ends in the first, so the scan always comes to the second's first fix.
3. Only stretches that last ten minutes are scanned. A moving vehicle, or a
   placeholder plate that many vehicles share, has hardly any.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.geo import EARTH_RADIUS_KM
from ..functions.timecols import _epoch, epoch_seconds
from ..operators import cleaning
from .od import Feeds

STAY_RADIUS_KM = 0.2
STAY_MIN_S = 600
# Fixes that are compared with the first one of a stay at a time.
SEARCH_STEP = 256

STAY_SCHEMA = "plate string, start_s bigint, end_s bigint, n_fixes bigint, lon double, lat double"


def _on_sphere(lon: Column, lat: Column) -> list[Column]:
    """Coordinates of a position on a sphere of radius 1."""
    p, q = F.radians(lat), F.radians(lon)
    return [F.cos(p) * F.cos(q), F.cos(p) * F.sin(q), F.sin(p)]


def _stretches(fixes: DataFrame, radius_km: float, min_s: int) -> DataFrame:
    """Distinct fixes of the stretches that may hold a stay, with the stretch's first bucket."""
    width = max(min_s // 2, 1)
    # Dealt out by bucket before repeats are removed, so that the track is shuffled once for both steps.
    track = (
        fixes.select("plate", "lon", "lat", epoch_seconds(F.col("fix_ts")).alias("s"))
        .withColumn("b", F.floor(F.col("s") / width))
        .repartition("plate", "b")
        .distinct()
    )
    extents = [F.max(x) - F.min(x) for x in _on_sphere(F.col("lon"), F.col("lat"))]
    # A little more than twice the radius, so that rounding never makes a cut.
    restless = F.greatest(*extents) > 2.001 * radius_km / EARTH_RADIUS_KM
    buckets = track.groupBy("plate", "b").agg(
        restless.alias("restless"), F.min("s").alias("first_s"), F.max("s").alias("last_s")
    )
    in_time = Window.partitionBy("plate").orderBy("b")
    cut = (
        F.col("restless") & F.lag("restless", 1, False).over(in_time)
        & (F.lag("b").over(in_time) == F.col("b") - 1) & F.lit(2 * width <= min_s)
    )
    begins = F.when(F.coalesce(cut, F.lit(False)) | F.lag("b").over(in_time).isNull(), F.col("b"))
    marked = buckets.withColumn("_begins", begins).withColumn("stretch", F.last("_begins", ignorenulls=True).over(in_time))
    whole = Window.partitionBy("plate", "stretch")
    long = marked.withColumn("_lasts", F.max("last_s").over(whole) - F.min("first_s").over(whole)).where(F.col("_lasts") >= min_s)
    return track.join(long.select("plate", "b", "stretch"), ["plate", "b"]).select("plate", "stretch", "s", "lon", "lat")


def _near(lon: np.ndarray, lat: np.ndarray, i, k, radius_km: float) -> np.ndarray:
    """Whether fixes ``k`` lie within the radius of fixes ``i``; never for a missing position."""
    p, q = np.radians(lat[i]), np.radians(lat[k])
    a = np.sin((q - p) / 2) ** 2 + np.cos(p) * np.cos(q) * np.sin((np.radians(lon[k]) - np.radians(lon[i])) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(1.0, np.sqrt(a))) <= radius_km


def scan(s: np.ndarray, lon: np.ndarray, lat: np.ndarray, end: np.ndarray, radius_km: float, min_s: int) -> list[tuple[int, int]]:
    """Stays as ``(first, stop)`` positions; ``end`` is where each fix's stretch ends."""
    # A stay can begin at a fix when all up to the first one min_s later are near.
    open_, k, begins = np.arange(len(s)), 0, []
    while len(open_):
        done = s[open_ + k] - s[open_] >= min_s
        begins.append(open_[done])
        open_, k = open_[~done], k + 1
        open_ = open_[open_ + k < end[open_]]
        open_ = open_[_near(lon, lat, open_, open_ + k, radius_km)]
    found, at = [], 0
    for i in np.sort(np.concatenate(begins)) if begins else ():
        if i < at:
            continue
        at = i + 1
        while at < end[i]:
            far = ~_near(lon, lat, i, slice(at, min(at + SEARCH_STEP, end[i])), radius_km)
            if far.any():
                at += int(far.argmax())
                break
            at += len(far)
        found.append((int(i), int(at)))
    return found


def stays(fixes: DataFrame, radius_km: float = STAY_RADIUS_KM, min_s: int = STAY_MIN_S) -> DataFrame:
    """Stays of every plate; repeated fixes count once."""

    def of_day(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([(c, "ascending") for c in ("stretch", "s", "lon", "lat")])
        stretch, s, lon, lat = (rows.column(c).to_numpy() for c in ("stretch", "s", "lon", "lat"))
        found = scan(s, lon, lat, np.searchsorted(stretch, stretch, side="right"), radius_km, min_s)
        return pa.table(
            {
                "plate": pa.array([rows.column("plate")[0].as_py()] * len(found), pa.string()),
                "start_s": pa.array([s[i] for i, _ in found], pa.int64()),
                "end_s": pa.array([s[j - 1] for _, j in found], pa.int64()),
                "n_fixes": pa.array([j - i for i, j in found], pa.int64()),
                "lon": pa.array([lon[i:j].mean() for i, j in found], pa.float64()),
                "lat": pa.array([lat[i:j].mean() for i, j in found], pa.float64()),
            }
        )

    # The stretches that begin on one day go to Python together.
    day = F.floor(F.col("stretch") * max(min_s // 2, 1) / 86400)
    found = _stretches(fixes, radius_km, min_s).groupBy("plate", day.alias("day")).applyInArrow(of_day, STAY_SCHEMA)
    start, end = (F.timestamp_add("SECOND", F.col(c), _epoch()).alias(n) for c, n in (("start_s", "start_ts"), ("end_s", "end_ts")))
    return found.select("plate", start, end, "n_fixes", "lon", "lat")


def stay_points(spark: SparkSession, root: str) -> DataFrame:
    """Where and when each vehicle stayed within 200 m for ten minutes or more."""
    return stays(cleaning.distinct_fixes_rows(Feeds.at(spark, root, meter=False).gps))
