"""Removal of word sequences that occur more than once in a corpus.

Every window of ``length`` consecutive words gets a rolling (Rabin-Karp) hash,
and a window counts as repeated when the same hash starts anywhere else, in the
same text or another. Repeated windows merge into maximal removal intervals.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField

from . import words as w
from .frames import add_columns, chunks_for, read_table, without

# Words in a window.
WINDOW_WORDS = 35
# Characters of text whose window hashes meet in one group of the count.
CHARS_PER_GROUP = 8_000_000

# (word hashes, words before each text) -> (word numbers, their hashes)
Select = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def every_window(length: int) -> Select:
    def select(hashes: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = w.whole_windows(before, length)
        return at, w.window_hashes(hashes, length)[at]

    return select


def _planes(values: np.ndarray) -> bytes:
    """Integers with all their lowest bytes first, then the next; bytes that are mostly 0 then compress well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()


def _from_planes(data: bytes, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _count_locally(at: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word numbers repeated within the piece, and one word number and hash for each distinct hash.

    A hash that the piece itself repeats is marked by the word number -1: the
    other pieces need to learn of it, but nothing has to come back.
    """
    order = np.argsort(hashes, kind="stable")
    at, hashes = at[order], hashes[order]
    first = np.ones(len(hashes), bool)
    first[1:] = hashes[1:] != hashes[:-1]
    group = np.cumsum(first) - 1
    several = np.bincount(group, minlength=1)[group] > 1 if len(group) else first
    return np.sort(at[several]), np.where(several[first], -1, at[first]), hashes[first]


def repeated_starts(texts: DataFrame, select: Select, groups: int) -> DataFrame:
    """Word numbers at which a selected hash occurs that is selected elsewhere too.

    ``texts`` has ``key`` (long) and ``text``; its rows must come in the same
    order whenever they are read, as those of a stored table do. The result has
    one row per text with repeats: ``key`` and ``starts``, ascending 32-bit
    word numbers.

    A task works through its texts in pieces and sends each distinct hash of a
    piece once, packed with the others of its hash range, so a sequence that
    fills a third of the corpus costs no more than one entry per piece. Ranges
    hand back the repeated word numbers, which the piece's list of texts turns
    into positions within each text.
    """
    groups = max(1, groups)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.asarray(batch.column(0), np.int64)
            data, offsets = w.column_bytes(batch.column(1))
            for a, b in w.pieces(offsets):
                part = data[offsets[a] : offsets[b]]
                starts, ends, before = w.word_spans(part, offsets[a : b + 1] - offsets[a])
                at, hashes = select(w.word_hashes(part, starts, ends), before)
                if not len(at):
                    continue
                local, at, hashes = _count_locally(at, hashes)
                piece = xxhash.xxh64_intdigest(keys[a:b].tobytes() + before.tobytes()) >> 1
                # Hashes are in order, so each range of them is one slice.
                group = (hashes >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)
                cuts = np.flatnonzero(np.diff(group, prepend=group[0] + np.uint64(1)))
                bounds = [*cuts.tolist(), len(group)]
                at = (at + 1).astype("<u4")
                rows = [
                    # Sorted hashes are sent as their differences, which need fewer bytes.
                    (int(group[i]), piece, _planes(np.diff(hashes[i:j], prepend=np.uint64(0))), _planes(at[i:j]), None)
                    for i, j in zip(bounds, bounds[1:])
                ]
                rows.append((piece % groups, piece, keys[a:b].tobytes(), local.astype("<i4").tobytes(), before.astype("<i8").tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()))],
                    ["group", "piece", "hashes", "at", "before"],
                )

    def count(table: pa.Table) -> pa.Table:
        piece, hashes, at, before = (table.column(c).to_pylist() for c in ("piece", "hashes", "at", "before"))
        lists = [i for i, x in enumerate(before) if x is not None]
        sent = [i for i, x in enumerate(before) if x is None]
        out = [(piece[i], hashes[i], at[i], before[i]) for i in lists]
        if sent:
            value = np.concatenate([np.cumsum(_from_planes(hashes[i], "<u8"), dtype=np.uint64) for i in sent])
            place = np.concatenate([_from_planes(at[i], "<u4") for i in sent]).astype("<i4") - 1
            owner = np.repeat(np.arange(len(sent)), [len(at[i]) // 4 for i in sent])
            order = np.argsort(value, kind="stable")
            same = value[order][1:] == value[order][:-1]
            again = np.zeros(len(value), bool)
            again[order[1:][same]] = again[order[:-1][same]] = True
            again &= place >= 0
            place, owner = place[again], owner[again]
            cuts = np.searchsorted(owner, np.arange(len(sent) + 1))
            out += [
                (piece[i], None, place[cuts[n] : cuts[n + 1]].tobytes(), None)
                for n, i in enumerate(sent)
                if cuts[n] < cuts[n + 1]
            ]
        columns = list(zip(*out)) or [[]] * 4
        return pa.table(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary(), pa.binary(), pa.binary()))],
            ["piece", "keys", "at", "before"],
        )

    def locate(table: pa.Table) -> pa.Table:
        keys, at, before = (table.column(c).to_pylist() for c in ("keys", "at", "before"))
        listed = next(i for i, x in enumerate(before) if x is not None)
        keys, first = np.frombuffer(keys[listed], np.int64), np.frombuffer(before[listed], "<i8")
        place = np.unique(np.concatenate([np.frombuffer(x, "<i4") for x in at])).astype(np.int64)
        cuts = np.searchsorted(place, first)
        full = np.flatnonzero(np.diff(cuts))
        starts = [(place[cuts[i] : cuts[i + 1]] - first[i]).astype("<i4").tobytes() for i in full]
        return pa.table([pa.array(keys[full], pa.int64()), pa.array(starts, pa.binary())], ["key", "starts"])

    return (
        texts.select("key", "text")
        .mapInArrow(pack, "group long, piece long, hashes binary, at binary, before binary")
        .groupBy("group")
        .applyInArrow(count, "piece long, keys binary, at binary, before binary")
        .groupBy("piece")
        .applyInArrow(locate, "key long, starts binary")
        .dropDuplicates(["key"])
    )


def covered(starts: np.ndarray, length: int, total: int) -> np.ndarray:
    """Which of ``total`` words lie in a window of ``length`` words that begins at one of ``starts``."""
    steps = np.zeros(total + 1, np.int32)
    np.add.at(steps, starts, 1)
    np.add.at(steps, np.minimum(starts + length, total), -1)
    return np.cumsum(steps)[:total] > 0


def remove_repeats(df: DataFrame, id_col: str = "doc_id", text: str = "text", length: int = WINDOW_WORDS) -> DataFrame:
    """Cut every word out of ``text`` that a repeated window of ``length`` words covers.

    Adds ``n_words``, ``n_removed`` and ``kept_text``, the kept words joined by
    one space; columns of these names are replaced. Windows are judged on the
    texts as given, not on what is left after a removal, so both copies of a
    passage go. A null or empty text has no words and an empty ``kept_text``;
    a text of fewer words than a window stays whole unless it is part of none.
    Rows may repeat: a row that occurs twice repeats itself.
    """
    df = without(df, ["n_words", "n_removed", "kept_text", "__key", "__starts"])
    key = F.xxhash64(F.col(id_col), F.col(text))
    groups = chunks_for(df, text, CHARS_PER_GROUP)
    found = repeated_starts(df.select(key.alias("key"), F.col(text).alias("text")), every_window(length), groups)
    joined = df.withColumn("__key", key).join(
        found.select(F.col("key").alias("__key"), F.col("starts").alias("__starts")), "__key", "left"
    )
    where = joined.columns.index(text), joined.columns.index("__starts")

    def cut(batch: pa.RecordBatch) -> list[pa.Array]:
        data, offsets = w.column_bytes(batch.column(where[0]))
        marks = batch.column(where[1])
        counts, removed, kept = [], [], []
        for a, b in w.pieces(offsets):
            part = data[offsets[a] : offsets[b]]
            starts, ends, before = w.word_spans(part, offsets[a : b + 1] - offsets[a])
            for i in range(a, b):
                s, e = starts[before[i - a] : before[i - a + 1]], ends[before[i - a] : before[i - a + 1]]
                counts.append(len(s))
                if marks[i].is_valid:
                    stay = ~covered(np.frombuffer(marks[i].as_py(), "<i4").astype(np.int64), length, len(s))
                    s, e = s[stay], e[stay]
                removed.append(counts[-1] - len(s))
                kept.append(_joined(part, s, e))
        return [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]

    fields = [StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("kept_text", StringType())]
    return add_columns(joined, fields, cut).drop("__key", "__starts")


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """The words with one space between them."""
    if not len(starts):
        return b""
    first, last = starts[0], ends[-1]
    steps = np.zeros(last - first + 2, np.int8)
    steps[starts - first] += 1
    steps[ends - first + 1] -= 1  # with one byte of the gap behind the word
    out = data[first : last + 1]
    if len(out) < last - first + 1:
        out = np.append(out, np.uint8(0x20))
    out = np.where(w._GAP[out], np.uint8(0x20), out)
    return out[np.cumsum(steps, dtype=np.int8)[:-1].astype(bool)].tobytes()[:-1]


def repeated_word_windows(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document outside its repeated 35-word windows: counts and a digest of what stays."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
