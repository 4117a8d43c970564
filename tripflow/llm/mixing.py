"""Mixing sources to target weights by a low-discrepancy schedule.

The mix is a sequence of slots, each filled by a block of equally many words.
Slot ``k`` stands at the fractional part of ``k`` times the golden ratio, and
the source whose share of the unit interval covers that point fills it, so
every stretch of the mix is close to the targets. A source's documents are
shuffled and laid end to end, again from the start when they run out; its
first slot takes the first block, and so on until its target is met.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.sequence import prefix_combine
from ..sources.sinks import cut_lineage
from .frames import read_table, without

WEIGHTS = (3, 1, 2)
# Words of the mix as a multiple of the words there are, and how often a word may appear.
TOTAL_SHARE, REPEATS = 1.5, 2
# Words in an average block: the most, and the slots that the average source gets at least.
BLOCK_WORDS, LEAST_SLOTS = 2048, 1000
GOLDEN = (5**0.5 - 1) / 2
_WORD = r"[^\x20\x09-\x0D]+"
# Cells of the unit interval that slots and sources meet in.
_CELLS = 1024
_SHUFFLE_BUCKETS, _SLOT_BUCKET = 4096, 65_536


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = TOTAL_SHARE) -> DataFrame:
    """Target of every source from ``source`` and ``source_size``, one row each.

    Adds ``source_no`` (by code point, null last) and ``target``: all words
    times ``share``, divided by weight, where no target exceeds ``REPEATS``
    times its source and what it can't take goes to the others by weight. That
    equals one level per unit of weight up to which every source is filled;
    sources full below it are found in the order in which they fill up.
    """
    everything = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_no") % len(weights)).cast("int"))
    rows = (
        sizes.withColumn("source_no", (F.row_number().over(everything) - 1).cast("long"))
        .withColumn("_w", weight)
        .withColumn("_most", (F.col("source_size") * REPEATS).cast("double"))
        .withColumn("_full_at", F.col("_most") / F.col("_w"))
    )
    filling = Window.orderBy("_full_at", "source_no")
    all_rows = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onwards = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.sum("source_size").over(all_rows) * share - F.coalesce(F.sum("_most").over(before), F.lit(0.0))) / F.sum("_w").over(onwards)
    rows = rows.withColumn("_level", level)
    # The first source that doesn't fill up gives the level of all after it.
    final = F.min(F.when(F.col("_level") <= F.col("_full_at"), F.struct("_full_at", "source_no", "_level"))).over(all_rows)
    target = F.least(F.col("_most"), F.coalesce(final["_level"], F.col("_full_at").cast("double")) * F.col("_w"))
    return rows.withColumn("target", target).select("source", "source_size", "source_no", "target")


def schedule(targets: DataFrame, block: int) -> DataFrame:
    """The mix's slots of ``block`` words: ``slot``, ``source_no`` and ``turn`` (0 for the source's first slot).

    Every source gets the slots that its target fills, the last one in part. What
    the points give it beyond that stays empty, at the end of the mix; what they
    leave it short of, mostly a small source, is spread evenly over the mix.
    """
    total = targets.agg(F.sum("target")).first()[0] or 0.0
    if total <= 0:
        return targets.sparkSession.createDataFrame([], "slot long, source_no long, turn long")
    up_to = Window.orderBy("source_no")
    share = targets.where(F.round("target") > 0).select(
        "source_no",
        F.ceil(F.round("target") / block).alias("_need"),
        ((F.sum("target").over(up_to) - F.col("target")) / total).alias("_from"),
        (F.sum("target").over(up_to) / total).alias("_to"),
    )
    count = round(total / block) or 1
    last = F.least(F.floor(F.col("_to") * _CELLS), F.lit(_CELLS - 1))
    cells = share.withColumn("_cell", F.explode(F.sequence(F.least(F.floor(F.col("_from") * _CELLS), last), last)))
    slots = targets.sparkSession.range(count).withColumnRenamed("id", "slot")
    point = F.col("slot") * F.lit(GOLDEN) + 0.5
    slots = slots.withColumn("_at", point - F.floor(point)).withColumn("_cell", F.floor(F.col("_at") * _CELLS))
    # Rounding may leave the sum of all shares just under 1.
    inside = (F.col("_at") >= F.col("_from")) & ((F.col("_at") < F.col("_to")) | (F.col("_to") > 1 - 1e-9))
    owned = cut_lineage(slots.join(cells, "_cell").where(inside).select("slot", "source_no"))
    short = (
        share.join(owned.groupBy("source_no").agg(F.count(F.lit(1)).alias("_have")), "source_no", "left")
        .withColumn("_short", F.col("_need") - F.coalesce("_have", F.lit(0)))
        .where(F.col("_short") > 0)
        .withColumn("_n", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_short"))))
        .select(F.floor((F.col("_n") - 0.5) / F.col("_short") * count).alias("slot"), "source_no")
    )
    ranked = prefix_combine(
        owned.unionByName(short), ["source_no"], ["slot"], F.floor(F.col("slot") / _SLOT_BUCKET), F.lit(1), "sum", "turn", inclusive=False
    )
    return ranked.join(share.select("source_no", "_need"), "source_no").where(F.col("turn") < F.col("_need")).drop("_need")


def mix(
    df: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: Sequence[float] = WEIGHTS,
    share: float = TOTAL_SHARE,
) -> DataFrame:
    """What the mix takes of every row: ``id_col``, ``key``, ``size``, ``source_size``, ``target``, ``taken``, ``slots``.

    ``size`` counts the text's words (0 for null), ``taken`` the words that the
    mix takes, repeats counted, at most ``REPEATS`` times ``size``. ``slots``
    are the places in the mix where the text begins, one for each time; a text
    without words has none. Null is a source of its own. A source's documents
    are shuffled by a hash of their id and text, so reruns agree; ``key`` is
    that hash. Repeated rows count one by one.
    """
    sized = cut_lineage(
        df.select(
            F.col(id_col).alias("id"),
            F.xxhash64(F.col(id_col), F.col(text)).alias("key"),
            F.col(source).alias("source"),
            F.coalesce(F.regexp_count(F.col(text), F.lit(_WORD)), F.lit(0)).cast("long").alias("size"),
            F.monotonically_increasing_id().alias("_row"),
        )
    )
    targets = cut_lineage(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share))
    sources, words = targets.agg(F.count(F.lit(1)), F.coalesce(F.sum("target"), F.lit(0.0))).first()
    block = int(min(BLOCK_WORDS, max(1, words // (max(1, sources) * LEAST_SLOTS))))
    slots = schedule(targets, block)

    rows = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).drop("source")
    bucket = F.shiftrightunsigned("key", 64 - (_SHUFFLE_BUCKETS.bit_length() - 1))
    # Unsigned order of the key, so that buckets follow it.
    rows = rows.withColumn("_order", F.col("key").bitwiseXOR(F.lit(-(1 << 63))))
    placed = prefix_combine(rows, ["source_no"], ["_order", "id"], bucket, F.col("size"), "sum", "_end").drop("_order")
    # The source is laid end to end as often as its target needs.
    rounds = F.transform(F.sequence(F.lit(0), F.lit(REPEATS - 1)), lambda n: F.col("_end") - F.col("size") + n * F.col("source_size"))
    placed = placed.withColumn("_from", F.explode(rounds)).withColumn(
        "_to", F.least(F.col("_from") + F.col("size"), F.round("target").cast("long"))
    )

    def turn(word: Column) -> Column:
        return F.floor(word / block)

    turns = F.when(F.col("_to") > F.col("_from"), F.sequence(turn(F.col("_from")), turn(F.col("_to") - 1)))
    parts = placed.withColumn("turn", F.explode_outer(turns))
    inside = F.least(F.col("_to"), (F.col("turn") + 1) * block) - F.greatest(F.col("_from"), F.col("turn") * block)
    begins = F.when(F.col("turn") == turn(F.col("_from")), F.col("slot"))
    taken = (
        parts.join(slots, ["source_no", "turn"], "left")
        .groupBy("_row", "id", "key", "size", "source_size", "target")
        .agg(
            F.coalesce(F.sum(F.when(F.col("slot").isNotNull(), inside)), F.lit(0)).cast("long").alias("taken"),
            F.array_sort(F.collect_list(begins)).alias("slots"),
        )
    )
    return taken.select(F.col("id").alias(id_col), "key", "size", "source_size", "target", "taken", "slots")


def mixed(df: DataFrame, id_col: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``df`` in the order of the mix, every row as often as the mix begins it.

    The text at which a source meets its target stays whole. Rows without words
    come once each, before all others.
    """
    df = without(df, ["__key", "__slots", "__slot"])
    places = F.when(F.col("size") > 0, F.col("slots")).otherwise(F.array(F.lit(-1).cast("long")))
    taken = mix(df, id_col, text, source).groupBy(F.col("key").alias("__key"))
    # Repeated rows share a key; each comes as often as the one taken most.
    taken = taken.agg(F.max(F.struct(F.size(places).alias("n"), places.alias("at")))["at"].alias("__slots"))
    return (
        df.withColumn("__key", F.xxhash64(F.col(id_col), F.col(text)))
        .join(taken, "__key")
        .withColumn("__slot", F.explode("__slots"))
        .orderBy("__slot", "__key")
        .drop("__key", "__slots", "__slot")
    )


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all documents takes of each and where it begins them, with its source's size and target."""
    return mix(read_table(spark, root, "documents")).drop("key")
