"""Near-duplicates among embeddings by randomly rotated binary codes.

A vector's code holds the signs of its randomly rotated coordinates, with a
factor that corrects what the signs lose. Code and factor give an unbiased
estimate of the inner product with any other vector and a confidence bound; only
pairs whose bound reaches the threshold are computed exactly. Vectors that agree
on a band of code bits are the pairs to look at.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..sources.sinks import cut_lineage
from .frames import read_table, whole_groups
from .words import mix

COSINE = 0.98
# At the threshold a pair agrees on a band of 16 bits with a chance of 0.35, on one of 24 with 0.99997.
BANDS, BAND_BITS = 24, 16
# Standard errors of an estimate within which a pair is computed exactly.
CONFIDENCE = 4.0
# Groups up to this size are compared together; of larger ones, parts of GROUP_PART in pairs.
ALL_PAIRS, GROUP_PART = 16, 1000
_PAIRS_AT_ONCE = 50_000


@lru_cache(maxsize=64)
def rotation(size: int, number: int) -> np.ndarray:
    """Random orthogonal matrix ``number`` of a size; the same in every process."""
    q, r = np.linalg.qr(np.random.Generator(np.random.PCG64([size, number])).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def band_keys(unit: np.ndarray) -> np.ndarray:
    """Keys of ``BANDS`` groups of sign bits for each unit vector, from as many rotations as needed."""
    rows, size = unit.shape
    per_rotation = max(1, size // BAND_BITS)
    keys = np.zeros((rows, BANDS), np.uint64)
    for band in range(BANDS):
        number, place = divmod(band, per_rotation)
        if not place:
            signs = unit @ rotation(size, number).T > 0
        bits = signs[:, place * BAND_BITS : (place + 1) * BAND_BITS]
        keys[:, band] = bits @ (np.uint64(1) << np.arange(bits.shape[1], dtype=np.uint64))
    return keys


def codes(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rotated vectors, their sign codes as unit vectors, and the correction factors (code times vector)."""
    turned = unit @ rotation(unit.shape[1], 0).T
    code = np.where(turned > 0, 1.0, -1.0) / np.sqrt(unit.shape[1])
    return turned, code, np.einsum("ij,ij->i", turned, code)


def highest(estimate: np.ndarray, factor: np.ndarray, size: int) -> np.ndarray:
    """Upper confidence bound of inner products from the code's products and correction factors."""
    spread = np.sqrt(np.maximum(0.0, 1 - factor**2)) / factor / np.sqrt(max(1, size - 1))
    return estimate / factor + CONFIDENCE * spread


def _labels(rows: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Smallest row that each row is connected to by pairs ``i``, ``j``."""
    label = np.arange(rows)
    while True:
        low = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, label[i], low)
        np.minimum.at(new, label[j], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _group_links(members: DataFrame, cosine: float) -> DataFrame:
    """Links within band groups: for each linked ``node`` the vectors ``links`` and a connected ``root``."""

    def candidates(cuts, unit, turned, code, factor) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        size = np.diff(cuts)
        group = np.repeat(np.arange(len(size)), size)
        small = np.repeat(size <= ALL_PAIRS, size)
        for step in range(1, min(ALL_PAIRS, len(unit))):
            i = np.flatnonzero(small[:-step] & (group[:-step] == group[step:]))
            if not len(i):
                break
            close = highest(np.einsum("ij,ij->i", turned[i], code[i + step]), factor[i + step], unit.shape[1]) >= cosine
            yield i[close], i[close] + step
        for at, n in zip(cuts[:-1][size > ALL_PAIRS], size[size > ALL_PAIRS]):
            for a in range(at, at + n, 256):
                rows = slice(a, min(a + 256, at + n))
                close = highest(turned[rows] @ code[a : at + n].T, factor[a : at + n], unit.shape[1]) >= cosine
                i, j = np.nonzero(close)
                later = j > i
                yield i[later] + a, j[later] + a

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in whole_groups(batches, ["band", "part"]):
            table = table.combine_chunks()
            node, copies, number, side = (np.asarray(table.column(c)) for c in ("node", "copies", "number", "side"))
            vectors = table.column("vector").combine_chunks()
            width = np.diff(np.asarray(vectors.offsets))
            flat = np.asarray(vectors.flatten())
            starts = np.cumsum(width) - width
            # All members of a group have as many components; groups of each size are taken together.
            group = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
            for size in np.unique(width):
                own = np.flatnonzero(width == size)
                unit = flat[starts[own][:, None] + np.arange(size)].astype(float)
                length = np.sqrt(np.einsum("ij,ij->i", unit, unit))
                unit = unit / length[:, None]
                keys, own_group = band_keys(unit), group[own]
                own_cuts = np.flatnonzero(np.concatenate([[True], own_group[1:] != own_group[:-1], [True]]))
                firsts, seconds = [], []
                for left, right in candidates(own_cuts, unit, *codes(unit)):
                    for at in range(0, len(left), _PAIRS_AT_ONCE):
                        i, j = left[at : at + _PAIRS_AT_ONCE], right[at : at + _PAIRS_AT_ONCE]
                        # A pair counts in the first band that it shares, and between parts only across.
                        first = (keys[i] == keys[j]).argmax(axis=1) == number[own[i]]
                        across = (side[own[i]] != side[own[j]]) | (side[own[i]] < 0)
                        i, j = i[first & across], j[first & across]
                        real = np.einsum("ij,ij->i", unit[i], unit[j]) >= cosine
                        firsts.append(i[real]), seconds.append(j[real])
                i, j = (np.concatenate(x) if x else np.zeros(0, int) for x in (firsts, seconds))
                if not len(i):
                    continue
                links = np.zeros(len(own), np.int64)
                np.add.at(links, i, copies[own[j]])
                np.add.at(links, j, copies[own[i]])
                some = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node[own[some]]), pa.array(links[some]), pa.array(node[own[_labels(len(own), i, j)[some]]])],
                    ["node", "links", "root"],
                )

    dealt = members.repartition("band", "part").sortWithinPartitions("band", "part")
    return dealt.mapInArrow(run, "node long, links long, root long")


def near_vectors(
    df: DataFrame, id_col: str = "vec_id", vector: str = "embedding", label: str = "label", cosine: float = COSINE
) -> DataFrame:
    """Links between vectors of equal label whose cosine is at least ``cosine``.

    One row per vector: ``id_col``, ``n_links`` (other vectors linked to it),
    ``component_id`` (smallest id reachable by links) and ``kept`` (whether that
    is its own). A vector that is null, zero or has a null, infinite or NaN
    component, and one without a label, links with nothing, nor do vectors of
    different length. Equal vectors are compared once and count as often as
    they occur, so a very common one costs no more than others.
    """
    v = F.col(vector)
    usable = (
        F.col(label).isNotNull()
        & v.isNotNull()
        & F.exists(v, lambda x: x != 0)
        & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    )
    rows = df.select(
        F.col(id_col).alias("id"),
        F.col(label).alias("label"),
        v.cast("array<double>").alias("vector"),
        F.coalesce(usable, F.lit(False)).alias("usable"),
    ).withColumn("node", F.when(F.col("usable"), F.xxhash64("label", "vector")))
    rows = cut_lineage(rows)
    classes = (
        rows.where("usable")
        .groupBy("node")
        .agg(F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector"))
    )

    def with_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [np.array(x, float) for x in batch.column("vector").to_pylist()]
            sizes = np.array([len(x) for x in vectors])
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                unit = np.stack([vectors[i] for i in own])
                unit /= np.sqrt(np.einsum("ij,ij->i", unit, unit))[:, None]
                seed = np.array([(BANDS * int(size) + b) for b in range(BANDS)], np.uint64)
                keys = mix(band_keys(unit) ^ mix(seed)).astype(np.int64)
                part = batch.take(pa.array(own))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32), keys.ravel())],
                    [*part.schema.names, "bands"],
                )

    kind = classes.schema["label"].dataType.simpleString()
    banded = cut_lineage(
        classes.mapInArrow(with_bands, f"node long, copies long, label {kind}, vector array<double>, bands array<long>")
    )
    by_band = Window.partitionBy("band")
    parts = F.ceil(F.col("_n") / GROUP_PART).cast("int")
    here = F.pmod(F.xxhash64("node", "band"), F.col("_parts")).cast("int")
    members = (
        banded.select("node", F.col("label"), F.posexplode("bands").alias("number", "key"))
        .select("node", F.col("number").cast("long"), F.xxhash64("label", "key").alias("band"))
        .withColumn("_n", F.count(F.lit(1)).over(by_band))
        .where(F.col("_n") > 1)
        .withColumn("_parts", parts)
        .withColumn("_here", here)
        # In a large group every two parts meet once, and each part meets itself.
        .withColumn("_with", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
        .select(
            "node",
            "number",
            "band",
            (F.least("_here", "_with") * F.col("_parts") + F.greatest("_here", "_with")).cast("long").alias("part"),
            F.when(F.col("_here") == F.col("_with"), -1).otherwise(F.col("_here")).cast("long").alias("side"),
        )
        .join(banded.select("node", "copies", "vector"), "node")
    )
    found = cut_lineage(_group_links(members, cosine))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found, "node", "root").select("node", "component")
    out = (
        rows.select("id", "node")
        .join(classes.select("node", "copies"), "node", "left")
        .join(links, "node", "left")
        .join(components, "node", "left")
        .withColumn("_class", F.coalesce("component", "node"))
    )
    smallest = out.where(F.col("_class").isNotNull()).groupBy("_class").agg(F.min("id").alias("_low"))
    component = F.coalesce("_low", "id")
    return out.join(smallest, "_class", "left").select(
        F.col("id").alias(id_col),
        (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"),
    )


def near_vectors_of_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links, component and representative of every embedding."""
    return near_vectors(read_table(spark, root, "embeddings"))
