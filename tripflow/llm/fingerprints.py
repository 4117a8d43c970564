"""Fingerprints of texts (SimHash) and search for all fingerprints within a Hamming radius.

Every word votes on 128 bits: for a bit that its hash has set, against it
otherwise, with a weight that grows with the word's length, as short words say
little about a text. Texts that share most of their words differ in few bits.
All of it is DataFrame functions.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 128
_GAP = r"[\x20\x09-\x0D]+"
# Letters that count towards a word's weight, which is their number squared.
WEIGHED_LETTERS = 8
# Blocks that fingerprints are cut into for the search, and blocks that must agree.
BLOCKS, AGREE = 8, 2
RADIUS = BLOCKS - AGREE
_BLOCK_BITS = 64 // (BLOCKS // 2)
# Most fingerprints searched for at once by broadcast; more are joined by a shuffle.
BROADCAST_QUERIES = 100_000


def fingerprints(df: DataFrame, text: str, keys: list[str]) -> DataFrame:
    """``keys`` with ``high`` and ``low``, the two halves of the text's fingerprint.

    ``keys`` must tell the rows of ``df`` apart; rows with equal keys count as
    one longer text. Equal texts have equal fingerprints. A text without words,
    null included, has the fingerprint 0.
    """
    word = df.select(*keys, F.explode(F.split(F.coalesce(F.col(text), F.lit("")), _GAP)).alias("__word"))
    size = F.least(F.length("__word"), F.lit(WEIGHED_LETTERS)).cast("long")
    hashed = word.select(
        *keys, (size * size).alias("__w"), F.xxhash64("__word").alias("__h0"), F.xxhash64("__word", F.lit(1)).alias("__h1")
    )
    # Two votes share a sum: that on bit i in its lower half, that on bit i + 32 in its upper half.
    pair = F.lit((1 << 32) + 1)
    votes = [
        F.sum(F.shiftrightunsigned(f"__h{half}", i).bitwiseAND(pair) * F.col("__w")).alias(f"__v{half}_{i}")
        for half in (0, 1)
        for i in range(32)
    ]
    summed = hashed.groupBy(*keys).agg(F.sum("__w").alias("__all"), *votes)

    def half(n: int) -> Column:
        bits = F.lit(0).cast("long")
        for i in range(32):
            for up in (0, 1):
                share = F.shiftrightunsigned(f"__v{n}_{i}", 32 * up).bitwiseAND(F.lit((1 << 32) - 1))
                won = (share * 2 > F.col("__all")).cast("long")
                bits = bits.bitwiseOR(F.shiftleft(won, i + 32 * up))
        return bits

    return summed.select(*keys, half(0).alias("high"), half(1).alias("low"))


def written(high: Column, low: Column) -> Column:
    """A fingerprint as 32 hexadecimal digits."""
    return F.lower(F.concat(F.lpad(F.hex(high), 16, "0"), F.lpad(F.hex(low), 16, "0")))


def distance(a: tuple[Column, Column], b: tuple[Column, Column]) -> Column:
    """Bits in which two fingerprints differ."""
    return F.bit_count(a[0].bitwiseXOR(b[0])) + F.bit_count(a[1].bitwiseXOR(b[1]))


def _block(half: tuple[Column, Column], n: int) -> Column:
    per_half = BLOCKS // 2
    return F.shiftrightunsigned(half[n // per_half], _BLOCK_BITS * (n % per_half)).bitwiseAND(F.lit((1 << _BLOCK_BITS) - 1))


def _tables(df: DataFrame, prefix: str) -> DataFrame:
    """A row for each choice of blocks: its number and those blocks' bits, moved to the front as the key."""
    own = (F.col(f"{prefix}high"), F.col(f"{prefix}low"))
    keys = [
        F.struct(F.lit(n).alias("table"), F.shiftleft(_block(own, i), _BLOCK_BITS).bitwiseOR(_block(own, j)).alias("front"))
        for n, (i, j) in enumerate(combinations(range(BLOCKS), AGREE))
    ]
    return df.select("*", F.explode(F.array(*keys)).alias("__t")).select(*df.columns, "__t.table", "__t.front")


def within_radius(queries: DataFrame, fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """All pairs of a query and a fingerprint that differ in at most ``radius`` bits.

    Both inputs have distinct ``high`` and ``low``; other columns of
    ``fingerprints`` are kept. The result has the query as ``q_high`` and
    ``q_low``. Of 8 blocks at least two are free of differences for any radius
    up to 6, so every match shares its key in one of 28 permuted tables. A pair
    counts only in the first table it shares.
    """
    if not 0 <= radius <= RADIUS:
        raise ValueError(f"radius must be between 0 and {RADIUS}")
    asked = queries.select(F.col("high").alias("q_high"), F.col("low").alias("q_low"))
    small = asked.count() <= BROADCAST_QUERIES
    asked = _tables(asked, "q_")
    ours, theirs = (F.col("high"), F.col("low")), (F.col("q_high"), F.col("q_low"))
    both = (ours[0].bitwiseXOR(theirs[0]), ours[1].bitwiseXOR(theirs[1]))
    # The first table that a pair shares is that of its first two equal blocks.
    earlier = F.lit(False)
    for n, (i, j) in enumerate(combinations(range(BLOCKS), AGREE)):
        for b in range(j):
            if b != i:
                earlier = earlier | ((F.col("table") == n) & (_block(both, b) == 0))
    close = _tables(fingerprints, "").join(F.broadcast(asked) if small else asked, ["table", "front"])
    return close.where((distance(ours, theirs) <= radius) & ~earlier).drop("table", "front")
