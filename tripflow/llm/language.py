"""Language identification from a text and what surrounds it.

The evidence is combined by Bayes' rule: how likely the text's letter sequences
are in each language, the language that the markup declares, the country suffix
of the address, and how often each language occurs on the same host. Hosts with
few texts borrow from their suffix, and suffixes from the whole.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField

from ..sources.sinks import cut_lineage
from . import words as w
from .frames import add_columns, read_table, without

# Labelled texts that the model is fitted on, about.
SAMPLE = 20_000
_SLOTS = 1 << 16
# Three-byte sequences that a text's evidence counts as at most: neighbouring ones are far from independent.
TEXT_EVIDENCE = 100
# How often a declared language and a country suffix are right.
MARKUP_RIGHT, SUFFIX_RIGHT = 0.9, 0.7
# Texts' worth of the wider group that smooths a host or suffix.
SMOOTHING = 10.0
LEAST_CONFIDENCE = 0.5
SUFFIX_LANGUAGES = {"de": "de", "at": "de", "fr": "fr", "es": "es", "mx": "es", "ar": "es", "uk": "en", "us": "en", "au": "en", "ie": "en"}
# Most rejected rows whose keys are broadcast; more are joined by a shuffle.
BROADCAST_KEYS = 100_000


def _sequences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slot of every three bytes of a text (ASCII in lower case, digits alike), and where each text's begin."""
    low = data.astype(np.uint32)
    low[(low >= 65) & (low <= 90)] += 32
    low[(low >= 48) & (low <= 57)] = 48
    if len(low) < 3:
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    slot = (low[:-2] * np.uint32(0x9E3779B1) ^ low[1:-1] * np.uint32(0x85EBCA6B) ^ low[2:] * np.uint32(0xC2B2AE35)) * np.uint32(0x27D4EB2F) >> np.uint32(16)
    inside = np.ones(len(slot) + 2, bool)
    for back in (1, 2):  # sequences that would reach into the next text
        ends = offsets[1:] - back
        inside[ends[ends >= 0]] = False
    inside = inside[: len(slot)]
    return slot[inside].astype(np.int64), np.concatenate([[0], np.cumsum(inside)])[np.minimum(offsets, len(slot))]


class LanguageModel:
    """Log-likelihoods of three-byte sequences for each of ``languages``."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        smooth = counts + 0.5
        self.logs = np.log(smooth / smooth.sum(axis=1, keepdims=True)).T.astype(np.float32).copy()

    def score(self, column: pa.Array) -> np.ndarray:
        """Log-likelihood of each text in each language; a text without letters has the same in all."""
        data, offsets = w.column_bytes(column)
        out = np.zeros((len(offsets) - 1, len(self.languages)))
        for a, b in w.pieces(offsets, w.PIECE_BYTES // 16):
            slots, cuts = _sequences(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
            sums = np.zeros((len(slots) + 1, len(self.languages)))
            np.cumsum(self.logs[slots], axis=0, dtype=float, out=sums[1:])
            count = np.diff(cuts)[:, None]
            out[a:b] = (sums[cuts[1:]] - sums[cuts[:-1]]) * np.minimum(1.0, TEXT_EVIDENCE / np.maximum(count, 1))
        return out


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", id_col: str = "doc_id", sample: int = SAMPLE) -> LanguageModel:
    """Fit on about ``sample`` of the labelled rows, picked by a hash of their id."""
    labelled = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    step = max(1, labelled.count() // sample)
    picked = labelled.where(F.pmod(F.xxhash64(id_col), F.lit(step)) == 0).select(F.col(lang).alias("lang"), F.col(text).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            data, offsets = w.column_bytes(batch.column(1))
            names = np.array(batch.column(0).to_pylist(), object)
            for a, b in w.pieces(offsets, w.PIECE_BYTES // 16):
                slots, cuts = _sequences(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                for name in set(names[a:b]):
                    own = np.repeat(names[a:b] == name, np.diff(cuts))
                    totals[name] = totals.get(name, 0) + np.bincount(slots[own], minlength=_SLOTS)
        if totals:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(totals)), pa.array([x.astype("<i8").tobytes() for x in totals.values()], pa.binary())], ["lang", "counts"]
            )

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x, "<i8") for x in table.column("counts").to_pylist())
        return pa.table({"lang": table.column("lang").slice(0, 1), "counts": pa.array([total.tobytes()], pa.binary())})

    schema = "lang string, counts binary"
    rows = sorted(picked.mapInArrow(count, schema).groupBy("lang").applyInArrow(add, schema).collect())
    return LanguageModel([r.lang for r in rows], np.array([np.frombuffer(r.counts, "<i8") for r in rows], float).reshape(len(rows), _SLOTS))


def _normal(logs: Column) -> Column:
    """Probabilities from logarithms."""
    top = F.array_max(logs)
    raised = F.transform(logs, lambda x: F.exp(x - top))
    return F.transform(raised, lambda x: x / F.aggregate(raised, F.lit(0.0), lambda a, y: a + y))


def _evidence(said: Column, right: float, languages: list[str]) -> Column:
    """Log-likelihood of a statement in each language; nothing where it names none of them."""
    wrong = float(np.log((1 - right) / max(1, len(languages) - 1)))
    known = F.array(*[F.when(said == x, float(np.log(right))).otherwise(wrong) for x in languages])
    return F.when(said.isin(languages), known).otherwise(F.array_repeat(F.lit(0.0), len(languages)))


def identify(df: DataFrame, model: LanguageModel, text: str = "text", host: str = "host", suffix: str = "suffix", declared: str = "declared") -> DataFrame:
    """Replace ``text`` by ``language``, ``confidence`` and ``accepted``.

    ``host``, ``suffix`` and ``declared`` may be null. A text without letters
    has no language and is not accepted, nor is one whose best language is less
    than half sure. Columns of the new names are replaced.
    """
    names = model.languages
    df = without(df, ["language", "confidence", "accepted", "__scores", "__letters"])
    at = df.columns.index(text)
    scored = add_columns(
        df.withColumn("__letters", F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))),
        [StructField("__scores", ArrayType(DoubleType()))],
        lambda batch: [pa.array(list(model.score(batch.column(at))), pa.list_(pa.float64()))],
        used_up=text,
    )
    scored = cut_lineage(scored)

    guess = _normal(F.col("__scores"))
    sums = lambda c: F.array(*[F.sum(F.get(c, i)) for i in range(len(names))])
    hosts = (
        scored.where("__letters").withColumn("__guess", guess).groupBy(F.col(host).alias("__host"), F.col(suffix).alias("__suffix")).agg(sums("__guess").alias("__seen"))
    )
    hosts = cut_lineage(hosts)
    suffixes = hosts.groupBy(F.col("__suffix").alias("__end")).agg(sums("__seen").alias("__wide"))
    whole = np.array(suffixes.agg(sums("__wide")).first()[0], object)
    whole = np.array([x or 0.0 for x in whole], float) + 1.0
    whole = F.array(*[F.lit(float(x)) for x in whole / whole.sum()])

    def smoothed(seen: Column, wider: Column) -> Column:
        total = F.aggregate(seen, F.lit(0.0), lambda a, x: a + x)
        return F.zip_with(seen, wider, lambda s, p: (s + p * SMOOTHING) / (total + SMOOTHING))

    priors = hosts.join(suffixes, F.col("__suffix").eqNullSafe(F.col("__end"))).select(
        "__host", "__suffix", smoothed(F.col("__seen"), smoothed(F.col("__wide"), whole)).alias("__prior")
    )
    joined = scored.join(priors, F.col(host).eqNullSafe(F.col("__host")) & F.col(suffix).eqNullSafe(F.col("__suffix")), "left")
    parts = [
        F.col("__scores"),
        F.transform(F.coalesce("__prior", whole), lambda p: F.log(p)),
        _evidence(F.lower(F.substring(F.col(declared), 1, 2)), MARKUP_RIGHT, names),
        _evidence(_suffix_language(suffix), SUFFIX_RIGHT, names),
    ]
    total = parts[0]
    for part in parts[1:]:
        total = F.zip_with(total, part, lambda a, b: a + b)
    joined = joined.withColumn("__all", _normal(total))
    best = F.array_max("__all")
    language = F.when(F.col("__letters"), F.get(F.array(*[F.lit(x) for x in names]), (F.array_position("__all", best) - 1).cast("int")))
    keep = [c for c in scored.columns if not c.startswith("__")]
    return joined.select(
        *keep,
        language.alias("language"),
        F.when(F.col("__letters"), best).alias("confidence"),
        (F.col("__letters") & (best >= LEAST_CONFIDENCE)).alias("accepted"),
    )


def _suffix_language(suffix: str, table: Mapping[str, str] = SUFFIX_LANGUAGES) -> Column:
    return F.element_at(F.create_map(*[F.lit(x) for pair in table.items() for x in pair]), F.lower(F.coalesce(F.col(suffix), F.lit(""))))


def document_evidence(docs: DataFrame) -> DataFrame:
    """Documents as ``identify`` takes them: their source stands for the host."""
    none = F.lit(None).cast("string")
    return docs.select("doc_id", "text", F.col("source").alias("host"), none.alias("suffix"), none.alias("declared"))


def page_evidence(pages: DataFrame) -> DataFrame:
    """Web pages as ``identify`` takes them: visible text, host, its suffix and the declared language."""
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://([^/:?#]+)", 1))
    visible = F.regexp_replace(F.regexp_replace("html", r"(?is)<(script|style)\b[^>]*+>.*?</\1>", " "), r"<[^>]*+>", " ")
    return pages.select(
        "page_id",
        visible.alias("text"),
        host.alias("host"),
        F.regexp_extract(host, r"([^.]+)$", 1).alias("suffix"),
        F.regexp_extract("html", r"(?i)<html\b[^>]*?\blang=[\"']?([a-zA-Z]+)", 1).alias("declared"),
    )


def accepted_documents(docs: DataFrame, model: LanguageModel | None = None) -> DataFrame:
    """``docs`` without those whose language can't be told."""
    key = F.xxhash64("doc_id", "text")
    evidence = document_evidence(docs).withColumn("key", key)
    rejected = cut_lineage(identify(evidence, model or fit(docs)).where(~F.col("accepted")).select(F.col("key").alias("__key")).distinct())
    rejected = F.broadcast(rejected) if rejected.count() <= BROADCAST_KEYS else rejected
    return docs.withColumn("__key", key).join(rejected, "__key", "left_anti").drop("__key")


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document (``doc_id``) and every web page (``page_id``)."""
    docs = read_table(spark, root, "documents")
    rows = document_evidence(docs).unionByName(page_evidence(read_table(spark, root, "pages")), allowMissingColumns=True)
    return identify(rows, fit(docs)).select("doc_id", "page_id", "language", "confidence", "accepted")
