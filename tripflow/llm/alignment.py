"""Alignment of two tokenizers over a corpus: which tokens of one stand for which of the other.

Two tokens are linked where their byte ranges in a text overlap. How often a pair
of token ids is linked in the whole corpus tells how good a counterpart it is, and
each text is scored with these counts. Texts are read once:

1. Tasks encode texts and write the links as sorted runs of (pair, document,
   times) records, compressed, one run for each of ``PARTS`` parts of the ids.
2. The runs' pairs are merged through a heap, which adds up each pair. Pairs are
   in order of the second tokenizer's ids, so each id's highest count is known as
   soon as its pairs are through.
3. The counts go back over the runs and are added up per document.

The texts are cut before words that follow one space. Both tokenizers always have
a token border there, so words can be encoded one by one and remembered.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..sources.sinks import cut_lineage, fresh_dir
from .frames import read_table
from .pieces import SPACE, read_model
from .words import column_bytes, pieces

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
# Parts that the second tokenizer's ids are dealt into, and runs that one task merges.
PARTS, RUNS_PER_TASK = 32, 256
# Keys of runs that a task holds at a time; beyond it they are merged early.
HELD_KEYS = 8_000_000
# Texts in one run, and words that a Python worker remembers.
RUN_TEXTS, KNOWN_WORDS = 1 << 16, 600_000
# A pair is one number: the second tokenizer's id, then the first one's.
ID_BITS = np.uint64(24)
_BLOCK = 4096
_CUT = re.compile(r"(?<! )(?= \S)")


def read_byte_level(path: str | None = None) -> str:
    """The byte-level tokenizer as JSON; ``path`` is its file or folder (``TOKENIZER_DIR`` if not given)."""
    path = path or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(path, BYTE_LEVEL_FILE) if os.path.isdir(path) else path, encoding="utf-8") as f:
        return f.read()


def _byte_of_character() -> dict[str, int]:
    """Bytes by the characters that byte-level vocabularies write them with: printable ones stand for themselves."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


class WordLinks:
    """Words encoded by both tokenizers, with the links between their tokens."""

    def __init__(self, byte_level: str, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.first = Tokenizer.from_str(byte_level)
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        to_byte = _byte_of_character()
        vocabulary = json.loads(byte_level)["model"]["vocab"]
        self.first_bytes = {i: bytes(to_byte.get(c, 0) for c in t) for t, i in vocabulary.items()}
        ids = range(self.second.get_piece_size())
        text = [self.second.id_to_piece(i) for i in ids]
        self.second_bytes = [
            bytes([int(t[3:5], 16)]) if self.second.is_byte(i) else t.replace(SPACE, " ").encode() for i, t in zip(ids, text)
        ]
        self.first_length = np.zeros(max(self.first_bytes) + 1, np.int64)
        self.first_length[list(self.first_bytes)] = [len(t) for t in self.first_bytes.values()]
        self.second_length = np.array([len(t) for t in self.second_bytes])
        self.marked = [f"{i}{mark}" for i in range(max(len(self.first_length), len(text))) for mark in ",|;\n"]
        # Unless a piece can reach over the border before a word, texts are cut there.
        self.cuts = not any(re.search(f"[^{SPACE}]{SPACE}", t) for t in text)
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.groups: list[str] = []
        self.sizes = array("q")  # tokens of each tokenizer and groups of each word
        self.pairs, self.ends = array("Q"), array("q", [0])

    def words(self, text: str) -> list[str]:
        words = _CUT.split(" " + text) if self.cuts else [" " + text]
        return words if words[0] else words[1:]

    def learn(self, words: list[str]) -> None:
        """Encode words that are not known yet and link their tokens, all at once."""
        raw = [w.encode() for w in words]
        firsts = [e.ids for e in self.first.encode_batch_fast(words, add_special_tokens=False)]
        seconds = self.second.encode([w[1:] for w in words], num_threads=1)
        for side, names in ((firsts, self.first_bytes), (seconds, self.second_bytes)):
            if b"".join(map(names.__getitem__, chain.from_iterable(side))) != b"".join(raw):
                for n, ids in enumerate(side):
                    if b"".join(names[i] for i in ids) != raw[n]:
                        # A word that is not given back exactly has no links.
                        raw[n], firsts[n], seconds[n] = b"", [], []
        word_end = np.cumsum([len(w) for w in raw])
        tokens, ends, sizes = [], [], []
        for side, length in ((firsts, self.first_length), (seconds, self.second_length)):
            tokens.append(np.fromiter(chain.from_iterable(side), np.int64))
            ends.append(np.cumsum(length[tokens[-1]]))
            sizes.append(np.fromiter(map(len, side), np.int64))
        # Between two neighbouring borders of either tokenizer lies exactly one link.
        borders = np.sort(np.concatenate(ends), kind="stable")
        twice = borders[1:] == borders[:-1]
        shared, borders = borders[1:][twice], borders[np.append(~twice, True)]
        i, j = (np.searchsorted(e, borders) for e in ends)
        pairs = tokens[1][j] << int(ID_BITS) | tokens[0][i]
        self.pairs.frombytes(pairs.astype(np.uint64).tobytes())
        self.ends.frombytes((self.ends[-1] + np.searchsorted(borders, word_end, "right")).tobytes())
        groups = np.searchsorted(shared, word_end, "right")
        self.sizes.frombytes(np.stack([*sizes, np.diff(groups, prepend=0)], axis=1).tobytes())
        # Groups as text: each token is written with the mark that follows it.
        group = [np.searchsorted(shared, e) for e in ends]
        last = [shared[g] == e for g, e in zip(group, ends)]
        final = word_end[np.minimum(np.searchsorted(word_end, ends[1]), len(word_end) - 1)] == ends[1]
        marks = [last[0].astype(int), last[1] * 2 + (last[1] & final)]
        order = np.argsort(np.concatenate([group[0] * 2, group[1] * 2 + 1]), kind="stable")
        written = np.concatenate([t * 4 + m for t, m in zip(tokens, marks)])[order]
        texts = iter("".join(map(self.marked.__getitem__, written.tolist())).split("\n"))
        start = len(self.groups)
        self.groups += [next(texts) if w else "" for w in raw]
        self.number.update(zip(words, range(start, len(self.groups))))


@lru_cache(maxsize=1)
def word_links(byte_level: str, model: bytes) -> WordLinks:
    """One for each Python worker, so that known words last over tasks."""
    return WordLinks(byte_level, model)


def _packed(*columns: np.ndarray) -> bytes:
    """Arrays of equal length, compressed."""
    return zstandard.compress(b"".join(c.tobytes() for c in columns), 1)


def _unpacked(data: bytes, *kinds: type) -> list[np.ndarray]:
    raw = zstandard.decompress(data)
    rows = len(raw) // sum(np.dtype(k).itemsize for k in kinds)
    out, at = [], 0
    for kind in kinds:
        out.append(np.frombuffer(raw, kind, rows, at))
        at += out[-1].nbytes
    return out


def _encode(links: WordLinks, texts: list[str | None]) -> tuple[list[tuple], list[tuple]]:
    """Each text's numbers and digest, and the texts' runs ``part, pairs, documents``."""
    if len(links.groups) > KNOWN_WORDS:
        links.forget()
    words = [links.words(t) if t else [] for t in texts]
    new = set().union(*words) - links.number.keys()
    if new:
        links.learn(list(new))
    numbers = [list(map(links.number.__getitem__, w)) for w in words]
    count = np.array([len(n) for n in numbers], np.int64)
    word = np.fromiter(chain.from_iterable(numbers), np.int64, int(count.sum()))
    text = np.repeat(np.arange(len(texts)), count)
    sizes = np.array(links.sizes, np.int64).reshape(-1, 3)
    ends, pairs = np.array(links.ends, np.int64), np.array(links.pairs, np.uint64)
    # A text with a word that one tokenizer can't give back has no tokens at all.
    lost = np.zeros(len(texts), bool)
    lost[text[sizes[word, 2] == 0]] = True
    word, text = word[~lost[text]], text[~lost[text]]
    totals = np.zeros((len(texts), 4), np.int64)
    times = ends[word + 1] - ends[word]
    for column, values in enumerate([*sizes[word].T, times]):
        totals[:, column] = np.bincount(text, values, len(texts)).astype(np.int64)
    rows = [
        (*row, hashlib.sha256(";".join(map(links.groups.__getitem__, n)).encode()).hexdigest() if row[0] else "")
        for row, n in zip(totals.tolist(), numbers)
    ]
    if not len(word):
        return rows, []
    at = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times - ends[word], times)
    record = np.sort(pairs[at] << np.uint64(16) | np.repeat(text, times).astype(np.uint64))
    first = np.flatnonzero(np.concatenate([[True], record[1:] != record[:-1]]))
    count = np.diff(np.append(first, len(record))).astype(np.uint32)
    record = record[first]
    pair, text = record >> np.uint64(16), (record & np.uint64(RUN_TEXTS - 1)).astype(np.uint16)
    part = (pair >> ID_BITS) % np.uint64(PARTS)
    runs = []
    for p in range(PARTS):
        own = np.flatnonzero(part == p)
        if len(own):
            starts = np.flatnonzero(np.concatenate([[True], pair[own][1:] != pair[own][:-1]]))
            total = np.add.reduceat(count[own].astype(np.int64), starts)
            length = np.diff(np.append(starts, len(own))).astype(np.uint32)
            runs.append((p, _packed(pair[own][starts], total), _packed(length), _packed(text[own], count[own])))
    return rows, runs


def merge(runs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted runs of distinct keys with counts, adding up the counts of equal keys.

    The heap holds each run's current block by its last key. All keys up to the
    lowest of these lie in current blocks, so they can leave together.
    """
    at = [0] * len(runs)
    heap = [(keys[min(_BLOCK, len(keys)) - 1], n) for n, (keys, _) in enumerate(runs) if len(keys)]
    heapq.heapify(heap)
    out_keys, out_counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    while heap:
        upto = heap[0][0]
        keys, counts = [], []
        for n, (own, count) in enumerate(runs):
            block = own[at[n] : at[n] + _BLOCK]
            size = int(np.searchsorted(block, upto, "right"))
            if size:
                keys.append(block[:size])
                counts.append(count[at[n] : at[n] + size])
                at[n] += size
        while heap and heap[0][0] == upto:
            _, n = heapq.heappop(heap)
            own = runs[n][0]
            if at[n] < len(own):
                heapq.heappush(heap, (own[min(at[n] + _BLOCK, len(own)) - 1], n))
        key, count = np.concatenate(keys), np.concatenate(counts)
        order = np.argsort(key, kind="stable")
        key, count = key[order], count[order]
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        out_keys.append(key[first])
        out_counts.append(np.add.reduceat(count, first))
    return np.concatenate(out_keys), np.concatenate(out_counts)


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One run for each ``part`` and ``slice`` of rows sorted by them."""
    key, held = None, []

    def row() -> pa.RecordBatch:
        part, piece = key
        return pa.RecordBatch.from_pylist([{"part": part, "slice": piece, "pairs": _packed(*merge(held))}], _RUN)

    for batch in batches:
        for part, piece, pairs in zip(*(batch.column(c).to_pylist() for c in ("part", "slice", "pairs"))):
            if key != (part, piece):
                if key:
                    yield row()
                key, held = (part, piece), []
            held.append(tuple(_unpacked(pairs, np.uint64, np.int64)))
            if len(held) > 2 and sum(len(k) for k, _ in held) > max(HELD_KEYS, 2 * len(held[0][0])):
                held = [merge(held)]
    if key:
        yield row()


_RUN = pa.schema([("part", pa.int32()), ("slice", pa.int64()), ("pairs", pa.binary())])


def _pair_counts(runs: DataFrame, slices: int) -> DataFrame:
    """Corpus-wide counts, one row for each part; ``slices`` is how many tasks share a part at first."""
    while True:
        dealt = runs.repartition("part", "slice").sortWithinPartitions("part", "slice")
        runs = cut_lineage(dealt.mapInArrow(_merged, "part int, slice long, pairs binary"))
        if slices == 1:
            return runs
        slices = -(-slices // RUNS_PER_TASK)
        runs = runs.withColumn("slice", F.col("slice") % slices)


def _highest(pair: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Whether each pair's count is the highest of its second id; pairs are sorted."""
    second = pair >> ID_BITS
    first = np.flatnonzero(np.concatenate([[True], second[1:] != second[:-1]]))
    return count == np.repeat(np.maximum.reduceat(count, first), np.diff(np.append(first, len(pair))))


def _contributions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each run adds to its texts. A part's counts come before its runs."""
    for batch in batches:
        columns = (batch.column(c).to_pylist() for c in ("piece", "counts", "pairs", "lengths", "texts"))
        for piece, counts, pairs, lengths, texts in zip(*columns):
            if counts is not None:
                pair, count = _unpacked(counts, np.uint64, np.int64)
                best = _highest(pair, count)
                continue
            own, _ = _unpacked(pairs, np.uint64, np.int64)
            (length,) = _unpacked(lengths, np.uint32)
            text, times = _unpacked(texts, np.uint16, np.uint32)
            at = np.repeat(np.searchsorted(pair, own), length)
            order = np.argsort(text, kind="stable")
            first = np.flatnonzero(np.concatenate([[True], text[order][1:] != text[order][:-1]]))
            times = times.astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(first), piece)),
                    pa.array(text[order][first].astype(np.int32)),
                    pa.array(np.add.reduceat((times * best[at])[order], first)),
                    pa.array(np.add.reduceat((times * count[at])[order], first)),
                ],
                ["piece", "at", "n_best", "count_sum"],
            )


def align_tokenizers(
    df: DataFrame, id_col: str = "doc_id", text: str = "text", byte_level: str | None = None, model: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Links between a byte-level tokenizer's tokens and a SentencePiece model's, over all texts.

    Returns two tables. The first has a row for each row of ``df``: ``id_col``,
    ``n_a`` and ``n_b`` (tokens), ``n_groups`` (stretches between shared token
    borders), ``n_links``, ``n_best`` (links whose pair is the most frequent of its
    second token; ties count), ``count_sum`` (corpus-wide counts of its links) and
    ``groups_sha256`` (digest of the groups' ids). The second has a row for each linked pair of ids:
    ``a``, ``b``, ``links``, ``best``.

    Both tokenizers read a space before the text. A text that is null, empty or
    not given back exactly by both has no tokens: zeros and an empty digest.
    Repeated rows count as often as they occur. ``byte_level`` and ``model`` are
    the tokenizers' files, or folders that hold them.
    """
    first, proto = read_byte_level(byte_level), read_model(model)
    docs = df.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    counted = ["n_a", "n_b", "n_groups", "n_links"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = TaskContext.get().partitionId() << 32
        schema = None
        for batch in batches:
            schema = schema or pa.schema(
                [("id", batch.schema.field("id").type), ("piece", pa.int64()), ("at", pa.int32())]
                + [(c, pa.int64()) for c in counted]
                + [("groups_sha256", pa.string()), ("part", pa.int32())]
                + [(c, pa.binary()) for c in ("pairs", "lengths", "texts")]
            )
            _, offsets = column_bytes(batch.column("text"))
            for start, end in pieces(offsets):
                for a in range(start, end, RUN_TEXTS):
                    part = batch.slice(a, min(end - a, RUN_TEXTS))
                    rows, runs = _encode(word_links(first, proto), part.column("text").to_pylist())
                    ids = part.column("id")
                    yield pa.RecordBatch.from_pylist(
                        [
                            dict(zip(counted, r), id=i.as_py(), piece=piece, at=n, groups_sha256=r[4])
                            for n, (i, r) in enumerate(zip(ids, rows))
                        ]
                        + [dict(piece=piece, part=r[0], pairs=r[1], lengths=r[2], texts=r[3]) for r in runs],
                        schema,
                    )
                    piece += 1

    stored = fresh_dir(df.sparkSession, "token-links")
    docs.mapInArrow(
        encode,
        f"id {kind}, piece long, at int, {', '.join(f'{c} long' for c in counted)}, groups_sha256 string, "
        "part int, pairs binary, lengths binary, texts binary",
    ).write.parquet(stored)
    stored = df.sparkSession.read.parquet(stored)
    texts, runs = stored.where("part is null"), stored.where("part is not null")

    slices = texts.where("at = 0").count() // RUNS_PER_TASK + 1
    runs = runs.withColumn("slice", F.pmod(F.xxhash64("piece"), F.lit(slices)))
    counts = _pair_counts(runs.select("part", "slice", "pairs"), slices)
    # Every task that goes over a part's runs gets the part's counts first.
    sent = counts.select(
        "part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long"))).alias("slice"), F.col("pairs").alias("counts")
    ).unionByName(runs.select("part", "slice", "piece", "pairs", "lengths", "texts"), allowMissingColumns=True)
    added = (
        sent.repartition("part", "slice")
        .sortWithinPartitions("part", "slice", F.col("counts").isNull())
        .mapInArrow(_contributions, "piece long, at int, n_best long, count_sum long")
        .groupBy("piece", "at")
        .agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    )
    scored = texts.join(added, ["piece", "at"], "left").select(
        F.col("id").alias(id_col),
        *counted,
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")],
        "groups_sha256",
    )

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pairs in batch.column("pairs").to_pylist():
                pair, count = _unpacked(pairs, np.uint64, np.int64)
                second = (pair >> ID_BITS).astype(np.int32)
                a = (pair & ((np.uint64(1) << ID_BITS) - np.uint64(1))).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (a, second, count, _highest(pair, count))], ["a", "b", "links", "best"])

    return scored, counts.select("pairs").mapInArrow(listed, "a int, b int, links long, best boolean")


def aligned_documents(spark: SparkSession, root: str, byte_level: str | None = None, model: str | None = None) -> DataFrame:
    """How each document's tokens of one tokenizer stand for those of the other."""
    return align_tokenizers(read_table(spark, root, "documents"), byte_level=byte_level, model=model)[0]
