"""Repeated passages found by a sparse suffix array.

Only suffixes at positions that the words themselves select are kept: of every
16 neighbouring words, the one whose next eight words have the lowest hash. Both
copies of a passage select the same places, so a repeat of ``PASSAGE_WORDS``
words always begins within reach of a kept suffix. Kept suffixes are sorted,
compared with their neighbours and extended to both sides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from . import words as w
from .frames import chunks_for, read_table
from .repeats import CHARS_PER_GROUP, repeated_starts

PASSAGE_WORDS = 50
# Neighbouring positions of which one is kept, and the words whose hash decides.
SPACING, ANCHOR_WORDS = 16, 8
# Suffixes whose surroundings are compared within a task before any are sent.
_SUFFIXES_AT_ONCE = 100_000


def kept_suffixes(hashes: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Word numbers of the suffixes to keep, given the words before each text."""
    inside = w.whole_windows(before, SPACING + ANCHOR_WORDS - 1)
    if not len(inside):
        return inside
    order = w.window_hashes(hashes, ANCHOR_WORDS)
    lowest = np.zeros(len(order), np.uint64)
    lowest[inside] = np.lib.stride_tricks.sliding_window_view(order, SPACING).min(axis=1)[inside]
    # A position is the lowest of some stretch when the highest minimum around it is its own.
    around = np.concatenate([np.zeros(SPACING - 1, np.uint64), lowest])
    return np.flatnonzero(np.lib.stride_tricks.sliding_window_view(around, SPACING).max(axis=1) == order)


def _select(shared: int):
    def select(hashes: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.intersect1d(kept_suffixes(hashes, before), w.whole_windows(before, shared), assume_unique=True)
        return at, w.window_hashes(hashes, shared)[at] if len(at) else np.zeros(0, np.uint64)

    return select


def _common(a: bytes | None, b: bytes | None) -> int:
    """Words (four bytes each) that two sequences have in common at their start."""
    if not a or not b:
        return 0
    n = min(len(a), len(b))
    differ = np.frombuffer(a[:n], "<u4") != np.frombuffer(b[:n], "<u4")
    return int(differ.argmax()) if differ.any() else n // 4


def _open_ends(
    batch: pa.RecordBatch, owner: np.ndarray, at: np.ndarray, shared: int, begins: np.ndarray, sides: list[list[bytes]]
) -> pa.RecordBatch:
    """Repeated stretches of a batch's texts, and what other tasks must tell about how far they go on.

    ``sides`` has the words after and before each shared part. Where two shared
    parts here go on alike, both are extended at once and a single row without
    ``key`` tells the others, so a passage that fills a third of the corpus
    sends one row for each lot of suffixes. The rest meet by ``meet``: equal
    shared parts that go on with the same word.
    """
    start, end = at.copy(), at + shared
    columns: list[list[np.ndarray]] = [[], [], [], []]
    contexts: list[bytes | None] = []
    for ahead, context in enumerate(sides):
        size = np.array([len(x) // 4 for x in context], np.int64)
        number: dict[tuple[int, bytes], int] = {}
        group = np.array([number.setdefault(x, len(number)) for x in zip(begins.tolist(), context)], np.int64)
        count = np.bincount(group)
        alike = count[group] > 1
        if ahead:
            start -= size * alike
        else:
            end += size * alike
        witness = np.unique(group, return_index=True)[1]
        send = np.sort(np.concatenate([witness[count > 1], np.flatnonzero(~alike)]))
        send = send[size[send] > 0]
        word = np.array([int.from_bytes(context[i][:4], "little") for i in send], np.uint64)
        meet = w.mix(w.mix(begins[send] + np.uint64(ahead)) ^ word).astype(np.int64)
        for c, x in zip(columns, (send, np.full(len(send), bool(ahead)), meet, alike[send])):
            c.append(x)
        contexts += [context[i] for i in send]
    send, ahead, meet, silent = (np.concatenate(c) for c in columns)
    # The stretches as known here, overlapping ones of a text as one row.
    order = np.lexsort((start, owner))
    offset = owner[order] * (int(end.max()) + 1)
    reached = np.maximum.accumulate(offset + end[order])
    new = np.concatenate([[True], offset[1:] + start[order][1:] > reached[:-1]])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(order)) - 1
    known = order[first]
    row = pa.array(np.concatenate([owner[known], owner[send]]))
    key = np.asarray(batch.column("key"))
    return pa.RecordBatch.from_arrays(
        [
            batch.column("id").take(row),
            pa.array(key[np.asarray(row)], mask=np.concatenate([np.zeros(len(known), bool), silent])),
            pa.array(np.concatenate([start[known], at[send]])),
            pa.array(np.concatenate([reached[last] - offset[last], at[send] + shared])),
            pa.array(np.concatenate([np.zeros(len(known), bool), ahead])),
            pa.array(np.concatenate([key[owner[known]], meet])),
            pa.array([None] * len(known) + contexts, pa.binary()),
        ],
        ["id", "key", "start", "end", "ahead", "meet", "context"],
    )


def repeated_passages(df: DataFrame, id_col: str = "doc_id", text: str = "text", length: int = PASSAGE_WORDS) -> DataFrame:
    """Passages of at least ``length`` words that occur again in the same text or another.

    One row per passage: ``id_col``, ``start`` and ``end`` (word numbers, end
    exclusive), maximal and without overlap. Every repeat of ``length`` words is
    found; every word of a passage lies in a sequence of at least ``length`` - 15
    words that occurs again. Texts without repeats, null and empty ones have no
    row. A repeated row repeats itself.
    """
    shared = length - SPACING + 1
    reach = 2 * SPACING - 1
    if shared < SPACING + ANCHOR_WORDS:
        raise ValueError(f"length must be at least {2 * SPACING + ANCHOR_WORDS - 1}")
    texts = df.select(F.col(id_col).alias("id"), F.xxhash64(F.col(id_col), F.col(text)).alias("key"), F.col(text).alias("text"))
    starts = repeated_starts(texts, _select(shared), chunks_for(df, text, CHARS_PER_GROUP))
    kind = texts.schema["id"].dataType.simpleString()

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Shared parts of kept suffixes with the words after them and, backwards, those before them."""
        for batch in batches:
            data, offsets = w.column_bytes(batch.column("text"))
            marks = batch.column("starts")
            for a, b in w.pieces(offsets):
                part = data[offsets[a] : offsets[b]]
                s, e, before = w.word_spans(part, offsets[a : b + 1] - offsets[a])
                hashes = w.word_hashes(part, s, e)
                code = (hashes >> np.uint64(32)).astype("<u4")
                begins = w.window_hashes(hashes, shared)
                places = [np.frombuffer(marks[i].as_py(), "<i4") for i in range(a, b)]
                owner = np.repeat(np.arange(a, b), [len(x) for x in places])
                places = np.concatenate(places).astype(np.int64)
                for first in range(0, len(places), _SUFFIXES_AT_ONCE):
                    part_of = slice(first, first + _SUFFIXES_AT_ONCE)
                    own, at = owner[part_of], places[part_of]
                    low, high = before[own - a], before[own - a + 1]
                    word = low + at
                    sides = [
                        [code[i:j].tobytes() for i, j in zip(word + shared, np.minimum(high, word + shared + reach))],
                        [code[i:j][::-1].tobytes() for i, j in zip(np.maximum(low, word - SPACING + 1), word)],
                    ]
                    yield _open_ends(batch, own, at, shared, begins[word], sides)

    suffixes = texts.join(starts, "key").mapInArrow(
        contexts, f"id {kind}, key long, start long, end long, ahead boolean, meet long, context binary"
    )
    sorted_suffixes = Window.partitionBy("meet").orderBy("context", "key", "start")
    neighbours = suffixes.select(
        "*", F.lag("context").over(sorted_suffixes).alias("c0"), F.lead("context").over(sorted_suffixes).alias("c1")
    ).where(F.col("key").isNotNull())

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, c0, c1 = (batch.column(c).to_pylist() for c in ("context", "c0", "c1"))
            more = np.array([max(_common(x, y), _common(x, z)) for x, y, z in zip(own, c0, c1)], np.int64)
            start, end, ahead = (np.asarray(batch.column(c).to_numpy(zero_copy_only=False)) for c in ("start", "end", "ahead"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("key"), pa.array(start - more * ahead), pa.array(end + more * ~ahead)],
                ["id", "key", "start", "end"],
            )

    matches = neighbours.mapInArrow(extend, f"id {kind}, key long, start long, end long").distinct()
    so_far = Window.partitionBy("key").orderBy("start", "end")
    reached = F.max("end").over(so_far.rowsBetween(Window.unboundedPreceding, -1))
    return (
        matches.withColumn("_new", F.coalesce((F.col("start") > reached).cast("int"), F.lit(1)))
        .withColumn("_passage", F.sum("_new").over(so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy("key", "_passage")
        .agg(F.first("id").alias(id_col), F.min("start").alias("start"), F.max("end").alias("end"))
        .where(F.col("end") - F.col("start") >= length)
        .select(id_col, "start", "end")
    )


def repeated_passages_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Passages of at least 50 words that documents repeat, by word numbers."""
    return repeated_passages(read_table(spark, root, "documents"))
