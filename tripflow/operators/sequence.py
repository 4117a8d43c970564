"""Order-dependent work along each key's timeline, without one task per key.

Consecutive-pair and running computations are usually windows partitioned by
the key alone, which puts a busy key (a placeholder plate that carries a large
share of all rows) into a single task. Here the window is partitioned by key
*and* a time bucket; each bucket computes its part locally, and a small table
with one row per key and bucket supplies what earlier buckets contribute.
The result is exactly that of the per-key window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timecols import epoch_seconds

# Rows of one key and minute share a task; the minutes of a key, one row each, are combined in one more.
DEFAULT_BUCKET_S = 60
# Time spans are listed under every hour that they touch.
SPAN_BUCKET_S = 3600


def time_bucket(ts: Column, bucket_s: int = DEFAULT_BUCKET_S) -> Column:
    """Bucket number of a timestamp: whole ``bucket_s``-second steps since the epoch."""
    return F.floor(epoch_seconds(ts) / F.lit(bucket_s))


def prefix_combine(
    df: DataFrame,
    key: list[str],
    order: list[str],
    bucket: Column,
    value: Column,
    how: str,
    out: str,
    inclusive: bool = True,
) -> DataFrame:
    """Add ``out``: ``value`` combined over the key's rows up to each row.

    ``order`` must sort ascending and ``bucket`` must not decrease along it.
    ``how`` is ``max``, ``sum`` or ``last`` (the last non-null value). With
    ``inclusive=False`` the row itself is left out.
    """
    d = df.withColumn("_b", bucket).withColumn("_v", value)
    upto = -1 if not inclusive else Window.currentRow
    local_w = (
        Window.partitionBy(*key, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, upto)
    )
    earlier_w = Window.partitionBy(*key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    v = F.col("_v")
    if how == "max":
        local, total, carry = F.max(v), F.max(v), F.max("_t")
    elif how == "sum":
        local, total, carry = F.sum(v), F.sum(v), F.sum("_t")
    elif how == "last":
        position = F.when(v.isNotNull(), F.struct(*[F.col(c) for c in order]))
        local, total, carry = (
            F.last(v, ignorenulls=True),
            F.max_by(v, position),
            F.last("_t", ignorenulls=True),
        )
    else:
        raise ValueError(f"unknown combination {how!r}")

    per_bucket = d.groupBy(*key, "_b").agg(total.alias("_t"))
    before = per_bucket.withColumn("_e", carry.over(earlier_w)).select(*key, "_b", "_e")
    joined = d.withColumn("_l", local.over(local_w)).join(before, [*key, "_b"], "left")
    if how == "max":
        combined = F.greatest(F.col("_l"), F.col("_e"))
    elif how == "sum":
        combined = F.coalesce(F.col("_l"), F.lit(0)) + F.coalesce(F.col("_e"), F.lit(0))
    else:
        combined = F.coalesce(F.col("_l"), F.col("_e"))
    return joined.withColumn(out, combined).drop("_b", "_v", "_l", "_e")


def running_sums(df: DataFrame, key: list[str], order: list[str], bucket: Column, sums: dict[str, str]) -> DataFrame:
    """Add for each ``out: column`` of ``sums`` the column's sum over the key's rows up to each row.

    Equals one :func:`prefix_combine` a column, with one pass for all of them.
    """
    d = df.withColumn("_b", bucket)
    local_w = Window.partitionBy(*key, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier_w = Window.partitionBy(*key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = d.groupBy(*key, "_b").agg(*[F.sum(c).alias(f"_t_{out}") for out, c in sums.items()])
    before = per_bucket.select(*key, "_b", *[F.sum(f"_t_{out}").over(earlier_w).alias(f"_e_{out}") for out in sums])
    joined = d.select("*", *[F.sum(c).over(local_w).alias(f"_l_{out}") for out, c in sums.items()]).join(
        before, [*key, "_b"], "left"
    )
    none = F.lit(0)
    return joined.select(
        *df.columns, *[(F.coalesce(f"_l_{out}", none) + F.coalesce(f"_e_{out}", none)).alias(out) for out in sums]
    )


def previous_row(
    df: DataFrame, key: list[str], order: list[str], carry: list[str], bucket: Column, out: str = "prev"
) -> DataFrame:
    """Add struct ``out`` holding ``order + carry`` of the key's previous row (null for the first)."""
    row = F.struct(*[F.col(c) for c in order + carry])
    return prefix_combine(df, key, order, bucket, row, "last", out, inclusive=False)


def top_k(df: DataFrame, group: list[str], order: list, k: int, rank_col: str, split_by: str, splits: int = 64) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, with their rank (1-based).

    Done in two steps so no task ranks a whole large group: rows are first
    ranked within ``splits`` hash buckets of ``split_by`` and cut to ``k``
    per bucket, then the at most ``k * splits`` survivors per group are
    ranked together. The result is exact because a group's top ``k`` are
    among each bucket's top ``k``.
    """
    bucket = F.pmod(F.hash(F.col(split_by)), F.lit(splits))
    local = Window.partitionBy(*group, "_split").orderBy(*order)
    survivors = (
        df.withColumn("_split", bucket)
        .withColumn("_local_rank", F.row_number().over(local))
        .where(F.col("_local_rank") <= k)
        .drop("_split", "_local_rank")
    )
    final = Window.partitionBy(*group).orderBy(*order)
    return survivors.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)
