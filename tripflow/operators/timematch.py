"""Time matching of lookup instants against each vehicle's GPS track.

Both matches are windows over the union of fixes and lookups, keyed by
vehicle and by a time bucket. Keying by bucket as well as vehicle keeps one
busy vehicle (such as a placeholder plate shared by many devices) from
landing in a single task: each bucket sorts on its own, and a small
per-bucket summary table carries what a bucket needs from its neighbours
(the last fix before it, the first fix after it, the number of fixes before
it). Nothing is collected per vehicle.

* :func:`nearest_fix` -- the fix with the smallest absolute time gap; a tie
  goes to the earlier fix, and of several fixes in one second the one with
  the smallest ``(lon, lat)`` wins.
* :func:`last_probe_fix` -- the fix a binary search over the vehicle's
  ordered track visits last. It is not always the nearest one; it is kept
  for results comparable with reports made by that search.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timecols import epoch_seconds

# Width of the time buckets the tracks are split into, in seconds.
DEFAULT_BUCKET_S = 3600
# The search counts every fix, not one a second, so its buckets are narrower.
PROBE_BUCKET_S = 60

_FIX = ["fix_ts", "lon", "lat"]


def _bucketed(df: DataFrame, bucket_s: int) -> DataFrame:
    return df.withColumn("_b", F.floor(F.col("_s") / F.lit(bucket_s)))


def _payload(lookups: DataFrame, by: str, on: str):
    """Lookup columns other than the key and time, carried through as one struct."""
    carry = [c for c in lookups.columns if c not in (by, on)]
    return carry, (F.struct(*carry) if carry else F.lit(None).cast("struct<_none:int>"))


def nearest_fix(
    lookups: DataFrame,
    fixes: DataFrame,
    by: str = "plate",
    on: str = "t",
    bucket_s: int = DEFAULT_BUCKET_S,
) -> DataFrame:
    """Attach to each ``(by, on)`` lookup row the nearest fix in time.

    ``fixes`` has ``by, fix_ts, lon, lat`` (repeats allowed). Returns every
    lookup row (all its columns) whose key has at least one fix, with
    ``fix_ts, lon, lat`` of the chosen fix; others are dropped. The gap is
    unlimited.
    """
    carry, payload = _payload(lookups, by, on)
    # One fix per key and second: the smallest (lon, lat) wins a shared second.
    # Keys never match a null; filtering them here makes both uses of this
    # table identical, so Spark computes it once and reuses its shuffle.
    per_second = (
        fixes.where(F.col(by).isNotNull())
        .groupBy(by, "fix_ts")
        .agg(F.min(F.struct("lon", "lat")).alias("_p"))
    )
    fix_struct = F.struct(F.col("fix_ts"), F.col("_p.lon").alias("lon"), F.col("_p.lat").alias("lat"))
    lookups = lookups.where(F.col(by).isNotNull())
    lk = lookups.select(
        F.col(by),
        epoch_seconds(F.col(on)).alias("_s"),
        F.lit(1).alias("_k"),
        F.lit(None).cast("struct<fix_ts:timestamp_ntz,lon:double,lat:double>").alias("_fix"),
        F.col(on).alias("_t"),
        payload.alias("_pl"),
    )
    fx = per_second.select(
        F.col(by),
        epoch_seconds(F.col("fix_ts")).alias("_s"),
        F.lit(0).alias("_k"),
        fix_struct.alias("_fix"),
        F.lit(None).cast("timestamp_ntz").alias("_t"),
        F.lit(None).cast(lk.schema["_pl"].dataType).alias("_pl"),
    )
    u = _bucketed(fx.unionByName(lk), bucket_s)

    # Within a bucket: the last fix at or before, and the first at or after,
    # each lookup. Fixes sort ahead of lookups of the same second.
    part = Window.partitionBy(by, "_b")
    upto = part.orderBy("_s", "_k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    downto = part.orderBy(F.desc("_s"), "_k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = (
        u.withColumn("_prev", F.last("_fix", ignorenulls=True).over(upto))
        .withColumn("_next", F.last("_fix", ignorenulls=True).over(downto))
        .where(F.col("_k") == 1)
    )

    # Across buckets: the last fix of the nearest earlier bucket holding one,
    # and the first fix of the nearest later one, for buckets with lookups.
    # Built from the per-second fixes (shared with the union above, so their
    # shuffle is reused) and the lookups' buckets; one row per key and bucket.
    fix_buckets = per_second.select(
        F.col(by), F.floor(epoch_seconds(F.col("fix_ts")) / F.lit(bucket_s)).alias("_b"), fix_struct.alias("_fix")
    ).groupBy(by, "_b").agg(F.max("_fix").alias("_last"), F.min("_fix").alias("_first"), F.lit(0).alias("_has_lookup"))
    lookup_buckets = (
        lookups.select(F.col(by), F.floor(epoch_seconds(F.col(on)) / F.lit(bucket_s)).alias("_b"))
        .distinct()
        .select(
            by, "_b",
            F.lit(None).cast(fx.schema["_fix"].dataType).alias("_last"),
            F.lit(None).cast(fx.schema["_fix"].dataType).alias("_first"),
            F.lit(1).alias("_has_lookup"),
        )
    )
    summary = fix_buckets.unionByName(lookup_buckets).groupBy(by, "_b").agg(
        F.max("_last").alias("_last"), F.min("_first").alias("_first"), F.max("_has_lookup").alias("_has_lookup")
    )
    by_key = Window.partitionBy(by)
    before = by_key.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    after = by_key.orderBy(F.desc("_b")).rowsBetween(Window.unboundedPreceding, -1)
    edges = (
        summary.withColumn("_prev_b", F.last("_last", ignorenulls=True).over(before))
        .withColumn("_next_b", F.last("_first", ignorenulls=True).over(after))
        .where(F.col("_has_lookup") == 1)
        .select(by, "_b", "_prev_b", "_next_b")
    )

    joined = local.join(edges, [by, "_b"], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_prev_b"))
    nxt = F.coalesce(F.col("_next"), F.col("_next_b"))
    gap_prev = F.col("_s") - epoch_seconds(prev.getField("fix_ts"))
    gap_next = epoch_seconds(nxt.getField("fix_ts")) - F.col("_s")
    chosen = (
        F.when(prev.isNull(), nxt)
        .when(nxt.isNull(), prev)
        .when(gap_prev <= gap_next, prev)
        .otherwise(nxt)
    )
    return (
        joined.select(F.col(by), F.col("_t").alias(on), "_pl", chosen.alias("_m"))
        .where(F.col("_m").isNotNull())
        .select(by, on, *[F.col("_pl").getField(c).alias(c) for c in carry], *[F.col("_m").getField(c).alias(c) for c in _FIX])
    )


# Binary search over positions 0..n-1 given, for lookup time t, the number of
# fixes strictly before t (lt) and at or before t (le): fix mid has time t
# exactly when lt <= mid < le, a later time when mid >= le, an earlier one
# when mid < lt. 64 steps cover any track length.
_LAST_PROBE = """
aggregate(
  sequence(1, 64),
  named_struct('lo', CAST(0 AS BIGINT), 'hi', _n - 1, 'mid', CAST(-1 AS BIGINT), 'done', false),
  (st, i) -> IF(st.done OR st.lo > st.hi, st,
    named_struct(
      'lo', IF(((st.lo + st.hi) DIV 2) < _lt, ((st.lo + st.hi) DIV 2) + 1, st.lo),
      'hi', IF(((st.lo + st.hi) DIV 2) >= _le, ((st.lo + st.hi) DIV 2) - 1, st.hi),
      'mid', (st.lo + st.hi) DIV 2,
      'done', ((st.lo + st.hi) DIV 2) >= _lt AND ((st.lo + st.hi) DIV 2) < _le)),
  st -> st.mid)
"""


def last_probe_fix(
    lookups: DataFrame,
    fixes: DataFrame,
    by: str = "plate",
    on: str = "t",
    bucket_s: int = PROBE_BUCKET_S,
) -> DataFrame:
    """Attach to each lookup the last fix a binary search over the track visits.

    The track is the key's distinct fixes numbered 0..n-1 in ``(fix_ts, lon,
    lat)`` order. The search starts with ``lo = 0, hi = n - 1``, stops when
    fix ``mid`` has the lookup's time, and otherwise halves towards it; the
    lookup takes fix ``mid`` as it was when the loop ended. Only three counts
    per lookup decide the result, so no track is ever materialised.
    ``fixes`` must be distinct; lookup rows keep all their columns.
    """
    carry, payload = _payload(lookups, by, on)
    lk = lookups.select(
        F.col(by), epoch_seconds(F.col(on)).alias("_s"), F.lit(1).alias("_k"),
        F.lit(None).cast("timestamp_ntz").alias("fix_ts"),
        F.lit(None).cast("double").alias("lon"), F.lit(None).cast("double").alias("lat"),
        F.col(on).alias("_t"), payload.alias("_pl"),
    )
    fx = fixes.select(
        F.col(by), epoch_seconds(F.col("fix_ts")).alias("_s"), F.lit(0).alias("_k"),
        "fix_ts", "lon", "lat", F.lit(None).cast("timestamp_ntz").alias("_t"),
        F.lit(None).cast(lk.schema["_pl"].dataType).alias("_pl"),
    )
    u = _bucketed(fx.unionByName(lk), bucket_s)
    is_fix = 1 - F.col("_k")

    # Running count of fixes in the bucket: for a fix, its 1-based position;
    # for a lookup, the fixes at or before its second (fixes sort first).
    running = (
        Window.partitionBy(by, "_b")
        .orderBy("_s", "_k", "lon", "lat")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    same_second = Window.partitionBy(by, "_b", "_s")
    local = u.withColumn("_upto", F.sum(is_fix).over(running)).withColumn(
        "_eq", F.sum(is_fix).over(same_second)
    )

    counts = u.groupBy(by, "_b").agg(F.sum(is_fix).alias("_cnt"))
    by_key = Window.partitionBy(by)
    offsets = counts.withColumn(
        "_before",
        F.coalesce(F.sum("_cnt").over(by_key.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).withColumn("_n", F.sum("_cnt").over(by_key))

    placed = local.join(offsets.select(by, "_b", "_before", "_n"), [by, "_b"])
    numbered = placed.where(F.col("_k") == 0).select(
        F.col(by), (F.col("_before") + F.col("_upto") - 1).alias("_pos"), *_FIX
    )
    probes = (
        placed.where((F.col("_k") == 1) & (F.col("_n") > 0))
        .withColumn("_le", F.col("_before") + F.col("_upto"))
        .withColumn("_lt", F.col("_le") - F.col("_eq"))
        .select(F.col(by), F.col("_t").alias(on), "_pl", F.expr(_LAST_PROBE).alias("_pos"))
    )
    return probes.join(numbered, [by, "_pos"]).select(
        by, on, *[F.col("_pl").getField(c).alias(c) for c in carry], *_FIX
    )
