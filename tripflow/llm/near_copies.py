"""Near-copies of texts: weighted minimum hashing by darts, banded joining, exact comparison.

Texts are compared by their sets of five-word shingles. Each shingle owns a
region as wide as its weight, into which hashed darts fall; the earliest dart
that hits a text's regions in each of ``COORDINATES`` coordinates is that
text's sketch. A text only needs to look at the earliest darts, about as many
for a long text as for a short one. Texts that agree on a whole band of
coordinates are candidates, and candidate pairs are compared shingle by shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..sources.sinks import cut_lineage
from . import words as w
from .frames import read_table, whole_groups, without

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# 21 bands of 6 coordinates: a pair at the threshold is missed with a chance under 0.2 %.
BANDS, BAND_ROWS = 21, 6
COORDINATES = BANDS * BAND_ROWS
# Sketches this much less alike than the threshold (over four standard errors) need no exact comparison.
SKETCH_MARGIN = 0.16
# Groups up to this size compare all pairs; larger ones the links of a spanning tree first.
ALL_PAIRS = 16
# Members of a band group compared together, and members that every part of a larger group shares.
GROUP_PART, SHARED = 1000, 8
# Most texts whose keys are broadcast to pick them from the corpus; beyond, the texts are shuffled.
BROADCAST_KEYS = 1_000_000


def shingles(hashes: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes and the text each belongs to; a text of fewer words is one shingle."""
    at = w.whole_windows(before, SHINGLE_WORDS)
    out = [w.window_hashes(hashes, SHINGLE_WORDS)[at]]
    owner = [np.searchsorted(before, at, "right") - 1]
    count = np.diff(before)
    for i in np.flatnonzero((count > 0) & (count < SHINGLE_WORDS)):
        out.append(w.window_hashes(hashes[before[i] : before[i + 1]], int(count[i])))
        owner.append(np.array([i]))
    return np.concatenate(out), np.concatenate(owner)


def dart_sketch(
    elements: np.ndarray, owner: np.ndarray, texts: int, weights: np.ndarray | None = None, size: int = COORDINATES
) -> np.ndarray:
    """Earliest dart of each coordinate for each of ``texts`` weighted sets (``texts`` x ``size``).

    ``elements`` are well-mixed 64-bit hashes, ``owner`` says whose they are.
    Two sets agree in a coordinate with the probability of their weighted
    Jaccard similarity. Without ``weights`` every element weighs 1 and repeats
    of an element change nothing. Sets without elements keep zeros.
    """
    if weights is None:
        cells, part, of = elements, None, owner
        total = np.bincount(owner, minlength=texts).astype(float)
    else:  # a region is made of cells of weight 1, the last of them partly covered
        count = np.ceil(weights).astype(np.int64)
        row = np.repeat(np.arange(len(elements)), count)
        cell = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        cells = w.mix(elements[row] + cell.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        part, of = np.minimum(weights[row] - cell, 1.0), owner[row]
        total = np.bincount(owner, weights, minlength=texts)
    earliest = np.full(texts * size, np.inf)
    dart = np.zeros(texts * size, np.uint64)
    open_ = total > 0
    # So many darts hit all coordinates but for a chance of about one in eight.
    reach = (size * np.log(size) + 2 * size) / np.maximum(total, 1e-300)
    while open_.any():
        now = np.flatnonzero(open_[of])
        state, time = cells[now], np.zeros(len(now))
        slots, times, darts = [], [], []
        while len(now):
            state = w.mix(state + np.uint64(0x9E3779B97F4A7C15))
            time = time - np.log1p(-((state >> np.uint64(11)).astype(float) * 2.0**-53))
            going = time < reach[of[now]]
            now, state, time = now[going], state[going], time[going]
            which = w.mix(state ^ np.uint64(0xA0761D6478BD642F))
            slot = of[now] * size + ((which >> np.uint64(32)) % np.uint64(size)).astype(np.int64)
            hit = slice(None)
            if part is not None:
                hit = (w.mix(which) >> np.uint64(11)).astype(float) * 2.0**-53 < part[now]
            slots.append(slot[hit]), times.append(time[hit]), darts.append(which[hit])
        slot, time, which = np.concatenate(slots), np.concatenate(times), np.concatenate(darts)
        np.minimum.at(earliest, slot, time)
        first = time == earliest[slot]
        dart[slot[first]] = which[first]
        open_ &= np.isinf(earliest.reshape(texts, size)).any(axis=1)
        reach = reach * 2
    return dart.reshape(texts, size)


def _bands(sketch: np.ndarray) -> np.ndarray:
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(sketch), 1))
    for row in range(BAND_ROWS):
        keys = w.mix(keys ^ sketch[:, row::BAND_ROWS])
    return keys


def _sketches(texts: DataFrame) -> DataFrame:
    """For each row of ``texts`` (``id``, ``key``, ``text``): digest of its words, sketch and band keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = w.column_bytes(batch.column(2))
            for a, b in w.pieces(offsets, w.PIECE_BYTES // 4):
                part = data[offsets[a] : offsets[b]]
                starts, ends, before = w.word_spans(part, offsets[a : b + 1] - offsets[a])
                hashes = w.word_hashes(part, starts, ends)
                sketch = dart_sketch(*shingles(hashes, before), b - a)
                bands = _bands(sketch).astype(np.int64)
                some = np.diff(before) > 0
                same = [xxhash.xxh3_128_digest(hashes[before[i] : before[i + 1]].tobytes()) if some[i] else None for i in range(b - a)]
                low = (sketch & np.uint64(0xFF)).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(a, b - a),
                        batch.column(1).slice(a, b - a),
                        pa.array(same, pa.binary()),
                        pa.array([x.tobytes() for x in low], pa.binary()),
                        pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.ravel()),
                    ],
                    ["id", "key", "same", "sketch", "bands"],
                )

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {kind}, key long, same binary, sketch binary, bands array<long>")


def _agreement(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated similarity from one byte of each coordinate, less what agrees by chance."""
    return ((a == b).mean(axis=-1) - 1 / 256) * (256 / 255)


def spanning_links(sketches: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Links of a spanning forest of the most alike members, each at least ``least`` alike.

    Such a forest joins at every threshold exactly those members that all links
    over the threshold would join, with one link for each member.
    """
    out, best = [], _agreement(sketches, sketches[0])
    nearest = np.zeros(len(sketches), np.int64)
    best[0] = -np.inf
    for _ in range(len(sketches) - 1):
        i = int(np.argmax(best))
        if best[i] >= least:
            out.append((int(nearest[i]), i))
        best[i] = -np.inf
        alike = _agreement(sketches, sketches[i])
        closer = (alike > best) & (best > -np.inf)
        best[closer], nearest[closer] = alike[closer], i
    return out


def _candidates(members: DataFrame, similarity: float) -> DataFrame:
    """Pairs worth comparing (``a`` < ``b``) from ``members``: ``band``, ``part``, ``node``, ``sketch``."""
    least = similarity - SKETCH_MARGIN

    def pairs(cuts: np.ndarray, node: np.ndarray, sketch: np.ndarray) -> Iterator[np.ndarray]:
        size = np.diff(cuts)
        group = np.repeat(np.arange(len(size)), size)
        small = np.repeat(size <= ALL_PAIRS, size)
        for step in range(1, min(ALL_PAIRS, len(node))):
            i = np.flatnonzero(small[:-step] & (group[:-step] == group[step:]))
            if not len(i):
                break
            i = i[_agreement(sketch[i], sketch[i + step]) >= least]
            yield np.stack([node[i], node[i + step]])
        for at, n in zip(cuts[:-1][size > ALL_PAIRS], size[size > ALL_PAIRS]):
            if links := spanning_links(sketch[at : at + n], least):
                yield node[at : at + n][np.array(links).T]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in whole_groups(batches, ["band", "part"]):
            sketch = np.stack([np.frombuffer(x, np.uint8) for x in table.column("sketch").to_pylist()])
            for found in pairs(cuts, np.asarray(table.column("node")), sketch):
                if found.size:
                    yield pa.RecordBatch.from_arrays([pa.array(found.min(axis=0)), pa.array(found.max(axis=0))], ["a", "b"])

    return members.repartition("band", "part").sortWithinPartitions("band", "part").mapInArrow(run, "a long, b long").distinct()


def _shingle_sets(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """Sorted shingle hashes (``words``, 32 bits each) of the texts whose ``key`` is in ``keys``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = w.column_bytes(batch.column(1))
            for a, b in w.pieces(offsets):
                part = data[offsets[a] : offsets[b]]
                starts, ends, before = w.word_spans(part, offsets[a : b + 1] - offsets[a])
                found, owner = shingles(w.word_hashes(part, starts, ends), before)
                order = np.argsort(owner, kind="stable")
                cuts = np.searchsorted(owner[order], np.arange(b - a + 1))
                sets = [np.unique(found[order[i:j]] >> np.uint64(32)).astype("<u4").tobytes() for i, j in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.array(sets, pa.binary())], ["key", "words"])

    keys = F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys
    return texts.select("key", "text").join(keys, "key", "left_semi").mapInArrow(run, "key long, words binary").dropDuplicates(["key"])


def _alike(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` of text keys whose shingle sets are at least ``similarity`` alike."""
    sets = _shingle_sets(texts, pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch.column(2), batch.column(3)
            keep = []
            for x, y in zip(left, right):
                x, y = (np.frombuffer(v.as_buffer(), "<u4") for v in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(both >= similarity * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    a, b = (sets.select(F.col("key").alias(c), F.col("words").alias(f"words_{c}")) for c in "ab")
    return pairs.join(a, "a").join(b, "b").select("a", "b", "words_a", "words_b").mapInArrow(compare, "a long, b long")


def _across_parts(dealt: DataFrame, classes: DataFrame) -> DataFrame:
    """Members of band groups dealt anew, with their ``class``, so that any two of different classes share a part.

    Groups whose pairs have all been looked at are left out. Most members of a
    group are linked by now. Only those outside its largest class still have to
    meet all others, so they are sent to every part.
    """
    large = dealt.where(F.col("_n") > min(ALL_PAIRS, GROUP_PART)).select("node", "band", "_n").distinct()
    large = large.join(classes, "node", "left").select("node", "band", "_n", F.coalesce("component", "node").alias("class"))
    sizes = large.groupBy("band", "class").agg(F.count(F.lit(1)).alias("_size"))
    largest = sizes.groupBy("band").agg(F.max(F.struct("_size", "class")).alias("_top"))
    open_ = large.join(largest, "band").withColumn("_rest", F.col("_n") - F.col("_top._size")).where(F.col("_rest") > 0)
    rows, columns = (F.ceil(F.col(c) / GROUP_PART).cast("long") for c in ("_n", "_rest"))
    own_row, own_column = (F.pmod(F.xxhash64("node", "band"), x) for x in (rows, columns))
    everyone = F.transform(F.sequence(F.lit(0).cast("long"), columns - 1), lambda c: own_row * columns + c)
    outside = F.transform(F.sequence(F.lit(0).cast("long"), rows - 1), lambda r: r * columns + own_column)
    parts = F.when(F.col("class") == F.col("_top.class"), everyone).otherwise(F.array_union(everyone, outside))
    return open_.select("node", "band", "class", F.explode(parts).alias("part"))


def links_apart(sets: list[np.ndarray], classes: np.ndarray, similarity: float) -> Iterator[tuple[int, int]]:
    """For members outside the largest class: one link to each other class that they are ``similarity`` alike to.

    Of two members of different classes one is always outside the largest, so no
    two classes with a link between them are missed.
    """
    size = np.array([len(x) for x in sets])
    starts = np.cumsum(size) - size
    known, code = np.unique(np.concatenate(sets), return_inverse=True)
    names, counts = np.unique(classes, return_counts=True)
    own = np.zeros(len(known), bool)
    for i in np.flatnonzero(classes != names[np.argmax(counts)]):
        mine = code[starts[i] : starts[i] + size[i]]
        own[mine] = True
        both = np.add.reduceat(own[code], starts, dtype=np.int64)
        own[mine] = False
        linked = np.flatnonzero((both >= similarity * (size + size[i] - both)) & (classes != classes[i]))
        for j in linked[np.unique(classes[linked], return_index=True)[1]]:
            yield int(i), int(j)


def _links_apart(members: DataFrame, similarity: float) -> DataFrame:
    """Links ``a``, ``b`` between members of different classes, found within their ``band`` and ``part``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in whole_groups(batches, ["band", "part"]):
            node, class_, words = np.asarray(table.column("node")), np.asarray(table.column("class")), table.column("words")
            for at, end in zip(cuts, cuts[1:]):
                sets = [np.frombuffer(x.as_buffer(), "<u4") for x in words.slice(at, end - at)]
                found = np.array(list(links_apart(sets, class_[at:end], similarity)), np.int64).reshape(-1, 2) + at
                if len(found):
                    yield pa.RecordBatch.from_arrays([pa.array(node[found[:, 0]]), pa.array(node[found[:, 1]])], ["a", "b"])

    return members.repartition("band", "part").sortWithinPartitions("band", "part").mapInArrow(run, "a long, b long")


def near_copy_classes(df: DataFrame, id_col: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """Class of near-copies of every row: ``id_col``, ``key``, ``class_id`` and ``kept``.

    Texts are linked when their sets of five-word shingles have a Jaccard
    similarity of at least ``similarity``; a class is what links connect.
    ``class_id`` is the class's smallest id and ``kept`` marks the row that
    represents it (of repeated rows, which have the same ``key``, each is
    marked). Texts that differ only in white space are copies. A null text or
    one without words is a class of its own. Null ids come last.

    Copies are collapsed before texts are compared. Only candidates' keys and
    sketches are grouped. Groups over ``GROUP_PART`` members are compared in
    parts that share about ``SHARED`` members. The links tried first may prove too
    weak while others would hold, so members outside a group's largest class then
    meet all others: tasks hold the shingles of two parts and give only links back.
    """
    texts = df.select(F.col(id_col).alias("id"), F.xxhash64(F.col(id_col), F.col(text)).alias("key"), F.col(text).alias("text"))
    sketched = cut_lineage(_sketches(texts))
    distinct = (
        sketched.where(F.col("same").isNotNull())
        .groupBy("same")
        .agg(F.min(F.struct("key", "sketch", "bands")).alias("_first"))
        .select("same", "_first.*")
        .withColumnRenamed("key", "node")
    )
    distinct = cut_lineage(distinct)

    banded = distinct.select("node", F.explode("bands").alias("band"))
    sizes = banded.groupBy("band").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    parts = F.ceil(F.col("_n") / GROUP_PART).cast("int")
    shared = (parts > 1) & (F.pmod(F.xxhash64("node"), F.col("_n")) < SHARED)
    own_part = F.pmod(F.xxhash64("band", "node"), parts).cast("int")
    dealt = cut_lineage(
        banded.join(sizes, "band").select(
            "node", "band", F.explode(F.when(shared, F.sequence(F.lit(0), parts - 1)).otherwise(F.array(own_part))).alias("part"), "_n"
        )
    )
    pairs = cut_lineage(_candidates(dealt.drop("_n").join(distinct.select("node", "sketch"), "node"), similarity))
    classes = connected_components(_alike(pairs, texts, similarity), "a", "b")
    apart = cut_lineage(_across_parts(dealt, classes))
    sets = _shingle_sets(texts, apart.select(F.col("node").alias("key")).distinct())
    links = cut_lineage(_links_apart(apart.join(sets, apart["node"] == sets["key"]).drop("key"), similarity))
    if not links.isEmpty():
        joined = classes.select(F.col("node").alias("a"), F.col("component").alias("b"))
        classes = connected_components(links.unionByName(joined), "a", "b")

    rows = (
        sketched.select("id", "key", "same")
        .join(distinct.select("same", "node"), "same", "left")
        .join(classes, "node", "left")
        .select("id", "key", F.coalesce("component", "node", "key").alias("_class"))
    )
    first = rows.groupBy("_class").agg(F.min(F.struct(F.col("id").isNull(), "id", "key")).alias("_first"))
    return rows.join(first, "_class").select(
        F.col("id").alias(id_col),
        "key",
        F.col("_first.id").alias("class_id"),
        (F.col("key") == F.col("_first.key")).alias("kept"),
    )


def without_near_copies(df: DataFrame, id_col: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """``df`` with one row of each class of near-copies (see ``near_copy_classes``) and all its columns."""
    df = without(df, ["__key"])
    kept = near_copy_classes(df, id_col, text, similarity).where("kept").select(F.col("key").alias("__key")).distinct()
    return (
        df.withColumn("__key", F.xxhash64(F.col(id_col), F.col(text)))
        .join(kept, "__key", "left_semi")
        .dropDuplicates(["__key"])
        .drop("__key")
    )


def near_copies_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-copy class of each document, and whether the document stays."""
    return near_copy_classes(read_table(spark, root, "documents")).drop("key")
