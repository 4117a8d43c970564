"""Hard negatives: vectors of another label that score almost as high as an anchor's positives.

Every vector stores its angles to a few reference directions. By the triangle
inequality on the sphere these bound the angle between any two vectors, and with
their lengths their inner product. Only vectors whose bounds reach into the scores
that an anchor looks for are scored, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.sinks import cut_lineage
from .blocks import BLOCK_ROWS, finite, first_rows, matrix, padded, visit
from .near_vectors import rotation

# Components become whole numbers of this many to one.
SCALE = 256
# Positives of an anchor, negatives of each positive, and a negative's share of the positive's score, in percent.
POSITIVES, NEGATIVES = 5, 10
LEAST_SHARE, HIGHEST_SHARE = 30, 90
# Reference directions.
REFERENCES = 8


def _bounds(angle: np.ndarray, length: np.ndarray, angles: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest possible inner product of each visitor with each row."""
    near = np.zeros((len(angle), len(angles)))
    far = np.full_like(near, np.pi)
    for own, others in zip(angle.T, angles.T):
        both = own[:, None] + others
        np.maximum(near, np.abs(own[:, None] - others), out=near)
        np.minimum(far, np.minimum(both, 2 * np.pi - both), out=far)
    product = length[:, None] * lengths
    # Wider than any rounding of angles, lengths and cosines.
    spare = 1e-6 * product + 1
    return np.cos(np.maximum(far, near)) * product - spare, np.cos(near) * product + spare


def _scores(own: np.ndarray, others: np.ndarray, longest: float) -> np.ndarray:
    """Exact inner products of whole-numbered vectors no two of which exceed ``longest``."""
    if longest < 2**53:
        return (own @ others.T).astype(np.int64)
    return own.astype(np.int64) @ others.T.astype(np.int64)


def hard_negatives(
    df: DataFrame, anchors: Column, id_col: str = "vec_id", vector: str = "embedding", label: str = "label", scale: int = SCALE
) -> DataFrame:
    """Hard negatives of the rows that ``anchors`` (a condition on ``df``) picks.

    Components are scaled and rounded down to whole numbers; a score is the inner
    product of two such vectors. An anchor's positives are the ``POSITIVES`` highest
    other rows of its label, and for each of them the result lists the
    ``NEGATIVES`` highest rows of other labels that score between ``LEAST_SHARE``
    and ``HIGHEST_SHARE`` percent of it: ``anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score``. Equal scores go by the smaller id.

    Rows without id or label, with a null vector or a null or non-finite component take
    no part, nor do vectors too long for 64-bit scores. Shorter vectors count as
    ending in zeros. Rows that are repeated whole count once; ids should otherwise be unique.
    """
    v = F.col(vector)
    whole = F.transform(v, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = df.where(finite(v) & F.col(label).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(label).alias("label"), whole.alias("vector"), F.coalesce(anchors, F.lit(False)).alias("anchor")
    )
    square = F.aggregate("vector", F.lit(0.0), lambda sum_, x: sum_ + x * x)
    rows, size = padded(usable.withColumn("square", square).where(F.col("square") < 2.0**62).distinct())
    turn = rotation(size, 0)[:REFERENCES]
    kind = rows.schema["label"].dataType.simpleString()

    def with_angles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = np.sqrt(np.asarray(batch.column("square")))
            cosine = matrix(batch.column("vector"), size) @ turn.T / np.maximum(length, 1)[:, None]
            angles = np.arccos(np.clip(cosine, -1, 1))
            ends = np.arange(0, angles.size + 1, angles.shape[1], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(length), pa.ListArray.from_arrays(ends, angles.ravel())], [*batch.schema.names, "length", "angles"]
            )

    stored = cut_lineage(
        rows.mapInArrow(
            with_angles, f"id long, label {kind}, vector array<double>, anchor boolean, square double, length double, angles array<double>"
        ).drop("square")
    )
    longest = float(stored.agg(F.max("length")).first()[0] or 0) ** 2
    references = len(turn)

    def load(table: pa.Table):
        labels = table.column("label").combine_chunks()
        return (
            np.asarray(table.column("id")),
            labels,
            matrix(table.column("vector"), size),
            np.asarray(table.column("length")),
            matrix(table.column("angles"), references),
        )

    def bounds_of(block, batch: pa.RecordBatch):
        return _bounds(matrix(batch.column("angles"), references), np.asarray(batch.column("length")), block[4], block[3])

    def scored(block, batch: pa.RecordBatch, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the block that any visitor wants, and their scores."""
        some = np.flatnonzero(wanted.any(axis=0))
        return some, _scores(matrix(batch.column("vector"), size), block[2][some], longest)

    def positives(block, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids = block[0]
        lowest, highest = bounds_of(block, batch)
        anchor = np.asarray(batch.column("id"))
        # As many rows as an anchor needs, and itself, surely score this much.
        sure = min(POSITIVES + 1, len(ids))
        reached = np.partition(lowest, len(ids) - sure, axis=1)[:, len(ids) - sure]
        wanted = (highest >= reached[:, None]) & (anchor[:, None] != ids)
        some, score = scored(block, batch, wanted)
        out = []
        for n in range(len(anchor)):
            own = np.flatnonzero(wanted[n, some])
            best = own[first_rows(score[n, own], POSITIVES)]
            out.append((np.full(len(best), anchor[n]), ids[some[best]], score[n, best]))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["anchor_id", "positive_id", "positive_score"])

    # Positives: blocks hold rows of one label, visited by the label's anchors.
    labels = stored.groupBy("label").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("parts"), F.max("anchor").alias("looked_for")
    )
    dealt = stored.join(labels.where("looked_for"), "label")
    blocks = dealt.withColumn("block", F.xxhash64("label", F.pmod(F.xxhash64("id"), F.col("parts"))) % (1 << 61))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    visitors = dealt.where("anchor").withColumn("part", every).withColumn("block", F.xxhash64("label", "part") % (1 << 61))
    columns = ["block", "id", "label", "vector", "length", "angles"]
    found = visit(
        blocks.select(columns), visitors.select(columns), ["id"], load, positives, "anchor_id long, positive_id long, positive_score long"
    )
    by_score = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    best = found.withColumn("_n", F.row_number().over(by_score)).where(F.col("_n") <= POSITIVES)
    wanted = cut_lineage(best.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")))

    def negatives(block, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids, labels = block[:2]
        looked_for = batch.column("positives").to_pylist()
        limits = [
            [(-(-LEAST_SHARE * p["positive_score"] // 100), HIGHEST_SHARE * p["positive_score"] // 100) for p in own] for own in looked_for
        ]
        least = np.array([min(a for a, _ in x) for x in limits], float)
        most = np.array([max(b for _, b in x) for x in limits], float)
        lowest, highest = bounds_of(block, batch)
        other = np.stack([~np.asarray(pc.equal(labels, x).to_numpy(zero_copy_only=False)) for x in batch.column("label")])
        overlap = other & (highest >= least[:, None]) & (lowest <= most[:, None])
        some, score = scored(block, batch, overlap)
        out = []
        for n, anchor in enumerate(np.asarray(batch.column("id"))):
            own = np.flatnonzero(overlap[n, some])
            values = score[n, own]
            for positive, (low, high) in zip(looked_for[n], limits[n]):
                inside = own[(values >= low) & (values <= high)]
                first = inside[first_rows(score[n, inside], NEGATIVES)]
                k = len(first)
                out.append(
                    (np.full(k, anchor), np.full(k, positive["positive_id"]), ids[some[first]], np.full(k, positive["positive_score"]), score[n, first])
                )
        names = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], names)

    parts = stored.count() // BLOCK_ROWS + 1
    all_parts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))
    looking = stored.join(wanted, stored["id"] == wanted["anchor_id"]).withColumn("block", all_parts)
    near = visit(
        stored.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("long")).select(columns),
        looking.select(*columns, "positives"),
        ["id"],
        load,
        negatives,
        "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long",
    )
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= NEGATIVES).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
