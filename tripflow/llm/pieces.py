"""SentencePiece (merge-type) encoding and decoding of whole texts.

A merge-type model joins neighbouring symbols, best score first, until nothing
joins. The same result is found here without walking through the merges: take
the longest vocabulary piece at each position and step back when it can't follow
the piece before it. Two pieces can stand side by side exactly when merging
their joined text gives the same two pieces again. A prefix has only one valid
encoding, so a position from which no piece leads on never needs another try.
"""

from __future__ import annotations

import hashlib
import os
import re
import struct
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField

from .frames import add_columns, read_table, without

MODEL_FILE = "piece_bpe_32k.model"
# Encoded words that a Python worker keeps for reuse.
CACHED_WORDS = 600_000
SPACE = "▁"


def read_model(path: str | None = None) -> bytes:
    """The model file's bytes; ``path`` is the file or its folder (``TOKENIZER_DIR`` if not given)."""
    path = path or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(path, MODEL_FILE) if os.path.isdir(path) else path, "rb") as f:
        return f.read()


def packed(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class _Cache(dict):
    """Encoded chunks by their text; starts anew when it is full."""

    def __init__(self, encode, prefix: str):
        self.encode, self.prefix = encode, prefix

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = packed(self.encode(self.prefix + chunk))
        if len(chunk) <= 64:
            self[chunk] = ids
        return ids


class PieceEncoder:
    """Encodes text exactly as the model's library does, with byte fallback for unknown characters."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.library.get_piece_size()
        special = (self.library.is_control, self.library.is_unknown, self.library.is_unused, self.library.is_byte)
        self.text = {i: self.library.id_to_piece(i) for i in range(size) if not any(f(i) for f in special)}
        self.ids = {p: i for i, p in self.text.items()}
        self.score = {p: self.library.get_score(i) for p, i in self.ids.items()}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.matches = ahocorasick.Automaton()
        for p, i in self.ids.items():
            self.matches.add_word(p, (len(p), i))
        self.matches.make_automaton()
        self.characters = {p for p in self.ids if len(p) == 1}
        self.compatible: dict[int, bool] = {}  # by left id << 32 | right id
        # Texts are cut where no piece can reach across.
        self.cut_lines = not any("\n" in p for p in self.ids)
        self.cut_words = not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.ids)
        self.words = _Cache(self.chunk, SPACE)
        self.heads = _Cache(self.chunk, "")
        self.line_end = self.heads["\n"]

    def merge(self, text: str) -> list[str]:
        """The model's own merging: the best-scored neighbours join first, the leftmost of equals."""
        parts = list(text)
        while len(parts) > 1:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = self.score.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if at < 0:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def fits(self, left: int, right: int) -> bool:
        """Whether ``right`` can directly follow ``left``."""
        known = self.compatible.get(left << 32 | right)
        if known is None:
            a, b = self.text[left], self.text[right]
            known = self.compatible[left << 32 | right] = self.merge(a + b) == [a, b]
        return known

    def chunk(self, text: str) -> list[int]:
        """Ids of a text without cuts; characters outside the vocabulary become their bytes."""
        if self.characters.issuperset(text):
            return self.known(text)
        out, run = [], []
        for c in text:
            if c in self.characters:
                run.append(c)
            else:
                out += self.known("".join(run)) if run else []
                out += [self.bytes[b] for b in c.encode()]
                run = []
        return out + (self.known("".join(run)) if run else [])

    def known(self, text: str) -> list[int]:
        """Ids of a text whose characters are all in the vocabulary, by backtracking."""
        whole = self.ids.get(text)
        if whole is not None and self.merge(text) == [text]:
            return [whole]
        n = len(text)
        starting: list[list[tuple[int, int]]] = [[] for _ in range(n)]
        for end, match in self.matches.iter(text):
            starting[end - match[0] + 1].append(match)  # shortest first
        compatible, fits = self.compatible, self.fits
        ids: list[int] = []
        tried: list[int] = []  # for each id, how many shorter pieces are left at its position
        failed, at, left = bytearray(n + 1), 0, len(starting[0])
        while at < n:
            while left:
                left -= 1
                size, piece = starting[at][left]
                if failed[at + size]:
                    continue
                if not ids:
                    break
                fit = compatible.get(ids[-1] << 32 | piece)
                if fit or fit is None and fits(ids[-1], piece):
                    break
            else:
                failed[at] = 1
                at -= len(self.text[ids.pop()])
                left = tried.pop()
                continue
            ids.append(piece)
            tried.append(left)
            at += size
            left = len(starting[at]) if at < n else 0
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers, without begin and end."""
        if not text:
            return b""
        text = " " + text.replace(SPACE, " ")
        out = []
        for n, line in enumerate(text.split("\n") if self.cut_lines else [text]):
            if n:
                out.append(self.line_end)
            if not self.cut_words:
                out.append(self.heads[line.replace(" ", SPACE)])
            elif "  " in line or line.endswith(" "):
                out += [self.heads[x.replace(" ", SPACE)] for x in re.findall(" +[^ ]*|[^ ]+", line)]
            else:
                head, *rest = line.split(" ")
                if head:
                    out.append(self.heads[head])
                out += map(self.words.__getitem__, rest)
        return b"".join(out)


@lru_cache(maxsize=1)
def encoder(model: bytes) -> PieceEncoder:
    """One encoder for each Python worker, so that its caches last over tasks."""
    return PieceEncoder(model)


def _ids(enc: PieceEncoder, text: str | None) -> bytes:
    return packed([enc.library.bos_id()]) + enc.encode(text or "") + packed([enc.library.eos_id()])


def encode(df: DataFrame, text: str = "text", model: str | None = None, decoded: bool = False) -> DataFrame:
    """Add ``token_ids``: the text's piece ids between the begin and the end id.

    With ``decoded``, also add the text that these ids stand for, in the same pass.
    A null text counts as empty and gives just the two ids. Columns of these names
    are replaced. Texts are encoded whole, whatever their length.
    """
    fields = [StructField("token_ids", ArrayType(IntegerType()))] + [StructField("decoded", StringType())] * decoded
    df = without(df, [f.name for f in fields])
    proto, at = read_model(model), df.columns.index(text)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        enc = encoder(proto)
        ids = [_ids(enc, t.as_py()) for t in batch.column(at)]
        ends = np.cumsum([0] + [len(x) // 4 for x in ids]).astype(np.int32)
        out = [pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(ids), "<i4")))]
        if decoded:
            out.append(pa.array([enc.library.decode(np.frombuffer(x, "<u4").tolist()) for x in ids], pa.string()))
        return out

    return add_columns(df, fields, compute)


def decode(df: DataFrame, ids: str = "token_ids", model: str | None = None) -> DataFrame:
    """Add ``decoded``: the text that the ids stand for (empty for null or no ids)."""
    df = without(df, ["decoded"])
    proto, at = read_model(model), df.columns.index(ids)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([encoder(proto).library.decode(x.as_py() or []) for x in batch.column(at)], pa.string())]

    return add_columns(df, [StructField("decoded", StringType())], compute)


def encoded_documents(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Token count of each document, with digests of its ids and of the text decoded from them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    proto = read_model(model)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        enc, rows = encoder(proto), []
        for text in batch.column(1):
            ids = _ids(enc, text.as_py())
            back = enc.library.decode(np.frombuffer(ids, "<u4").tolist())
            rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(back.encode()).hexdigest()))
        return [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.string(), pa.string()))]

    fields = [
        StructField("n_tokens", LongType()),
        StructField("ids_sha256", StringType()),
        StructField("decoded_sha256", StringType()),
    ]
    return add_columns(docs, fields, compute).drop("text")
