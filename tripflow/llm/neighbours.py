"""Nearest neighbours by cosine through an inverted multi-index.

Both halves of a vector are quantised on their own, so a few centroids for each
half make many cells. A query goes through the pairs of centroids by summed
distance until it has seen a given share of all vectors, and ranks what lies in
these cells exactly. The share is measured when the index is fitted.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.sinks import cut_lineage
from .blocks import BLOCK_ROWS, finite, first_rows, matrix, padded, visit
from .frames import read_table

NEIGHBOURS = 5
# Centroids for each half, and vectors that they and the share to visit are fitted on.
CENTROIDS, SAMPLE, SAMPLE_QUERIES = 64, 20_000, 500
# Part of the sample's true neighbours that lies in the visited cells.
RECALL = 0.97


def _nearest_centroid(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids**2).sum(axis=1) - 2 * x @ centroids.T).argmin(axis=1)


def _centroids(x: np.ndarray, k: int) -> np.ndarray:
    """``k`` centroids by k-means, until no vector changes its centroid or 25 rounds are over."""
    centroids, code = x[np.linspace(0, len(x) - 1, k).astype(int)], None
    for _ in range(25):
        new = _nearest_centroid(x, centroids)
        if code is not None and (new == code).all():
            break
        code = new
        size = np.bincount(code, minlength=k)
        for d in range(x.shape[1]):
            total = np.bincount(code, x[:, d], k)
            centroids[:, d] = np.where(size, total / np.maximum(size, 1), centroids[:, d])
    return centroids


class MultiIndex:
    """Centroids for both halves of unit vectors, the vectors in each cell and the share to visit."""

    def __init__(self, sample: np.ndarray):
        self.half = (sample.shape[1] + 1) // 2
        k = min(CENTROIDS, len(sample))
        self.centroids = [_centroids(part, k) for part in self.halves(sample)]
        self.size = np.bincount(self.cells(sample), minlength=k * k).reshape(k, k)
        self.share = self.needed_share(sample)

    def halves(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return unit[:, : self.half], unit[:, self.half :]

    def codes(self, unit: np.ndarray) -> list[np.ndarray]:
        return [_nearest_centroid(x, c) for x, c in zip(self.halves(unit), self.centroids)]

    def cells(self, unit: np.ndarray) -> np.ndarray:
        first, second = self.codes(unit)
        return first * len(self.centroids[0]) + second

    def order(self, unit: np.ndarray) -> Iterator[tuple[int, int]]:
        """Pairs of centroids by their summed squared distance from a vector's halves."""
        distance = [((c - x) ** 2).sum(axis=1) for x, c in zip((unit[: self.half], unit[self.half :]), self.centroids)]
        by = [np.argsort(d, kind="stable").tolist() for d in distance]
        first, second = (np.sort(d).tolist() for d in distance)
        heap = [(first[0] + second[0], 0, 0)]
        while heap:
            _, i, j = heapq.heappop(heap)
            yield by[0][i], by[1][j]
            # Each pair is reached from one other: along the second half, or down its first column.
            if j + 1 < len(second):
                heapq.heappush(heap, (first[i] + second[j + 1], i, j + 1))
            if not j and i + 1 < len(first):
                heapq.heappush(heap, (first[i + 1] + second[0], i + 1, 0))

    def visited(self, unit: np.ndarray) -> np.ndarray:
        """Cells to look into for a vector, as a table of both halves' centroids."""
        seen, left = np.zeros(self.size.shape, bool), self.share * self.size.sum()
        for cell in self.order(unit):
            seen[cell] = True
            left -= self.size[cell]
            if left <= 0:
                break
        return seen

    def needed_share(self, sample: np.ndarray) -> float:
        """Share of the sample to visit so that ``RECALL`` of its true neighbours are met."""
        queries = np.unique(np.linspace(0, len(sample) - 1, SAMPLE_QUERIES).astype(int))
        cells, seen = self.cells(sample), []
        for q in queries:
            cosine = sample @ sample[q]
            cosine[q] = -2
            order = np.array([i * self.size.shape[1] + j for i, j in self.order(sample[q])])
            before = np.empty(self.size.size)
            before[order] = self.size.ravel()[order].cumsum()
            seen.append(before[cells[first_rows(cosine, min(NEIGHBOURS, len(sample) - 1))]])
        seen = np.concatenate(seen)
        return float(np.quantile(seen, RECALL) / len(sample)) if len(seen) else 1.0


def nearest(
    df: DataFrame, queries: Column, k: int = NEIGHBOURS, id_col: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``k`` nearest other rows, by cosine, of each row that ``queries`` (a condition on ``df``) picks.

    Returns ``query_id, rank, <id_col>, score``. Equal scores go by the smaller id.
    The centroids are fitted on ``SAMPLE`` vectors; every vector is indexed. A query
    whose cells hold fewer than ``k`` others gets those found.

    Rows without id, and vectors that are null, zero or hold a null or non-finite
    component take no part. Shorter vectors count as ending in zeros. Rows that
    are repeated whole count once; ids should otherwise be unique.
    """
    v = F.col(vector)
    usable = df.where(finite(v) & F.exists(v, lambda x: x != 0) & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), v.cast("array<double>").alias("vector"), F.coalesce(queries, F.lit(False)).alias("query")
    )
    rows, size = padded(usable.distinct())
    rows = cut_lineage(rows)
    sample = [r[0] for r in rows.orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector").collect()]
    if not sample:
        return rows.select(F.col("id").alias("query_id"), F.lit(0).alias("rank"), F.col("id").alias(id_col), F.lit(0.0).alias("score"))
    index = MultiIndex(_unit(np.array(sample)))

    def with_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = index.codes(_unit(matrix(batch.column("vector"), size)))
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(c.astype(np.int64)) for c in codes)], [*batch.schema.names, "first", "second"])

    coded = cut_lineage(rows.mapInArrow(with_codes, "id long, vector array<double>, query boolean, first long, second long"))
    # One row for each cell: the whole table's cells, not the sample's, decide how far a query goes.
    index.size[:] = 0
    for first, second, n in coded.groupBy("first", "second").count().collect():
        index.size[first, second] = n
    blocks = np.maximum(1, -(-index.size.sum(axis=1) // BLOCK_ROWS))

    def to_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A query once for each block of each first-half centroid that it visits."""
        for batch in batches:
            at, block, cells = [], [], []
            for n, unit in enumerate(_unit(matrix(batch.column("vector"), size))):
                seen = index.visited(unit)
                for first in np.flatnonzero(seen.any(axis=1)).tolist():
                    for part in range(blocks[first]):
                        at.append(n)
                        block.append(part * len(blocks) + first)
                        cells.append(np.packbits(seen[first]).tobytes())
            part = batch.take(pa.array(at, pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(block, pa.int64()), part.column("id"), part.column("vector"), pa.array(cells)], ["block", "id", "vector", "cells"])

    parts = F.element_at(F.array(*[F.lit(int(b)) for b in blocks]), (F.col("first") + 1).cast("int"))
    held = coded.select((F.pmod(F.xxhash64("id"), parts) * len(blocks) + F.col("first")).alias("block"), "id", "vector", "second")
    visitors = coded.where("query").select("id", "vector").mapInArrow(to_cells, "block long, id long, vector array<double>, cells binary")

    def load(table: pa.Table):
        second = np.asarray(table.column("second"))
        starts = np.flatnonzero(np.concatenate([[True], second[1:] != second[:-1], [True]]))
        vectors = matrix(table.column("vector"), size)
        return np.asarray(table.column("id")), vectors, _unit(vectors), second, starts

    def rank(block, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids, vectors, units, second, starts = block
        own_ids, own = np.asarray(batch.column("id")), matrix(batch.column("vector"), size)
        unit = _unit(own)
        cells = np.stack([np.unpackbits(np.frombuffer(c, np.uint8)) for c in batch.column("cells").to_pylist()]).astype(bool)
        about = np.full((len(own), len(ids)), -2.0)
        for a, b in zip(starts, starts[1:]):
            here = np.flatnonzero(cells[:, second[a]])
            about[here, a:b] = unit[here] @ units[a:b].T
        about[own_ids[:, None] == ids] = -2
        out = []
        for n in range(len(own)):
            least = np.partition(about[n], len(ids) - k)[len(ids) - k] if len(ids) > k else -2
            # Products of whole blocks round differently from place to place; those in reach are computed alike.
            near = np.flatnonzero((about[n] >= least - 1e-9) & (about[n] > -1.5))
            near = near[np.argsort(ids[near])]
            score = cosines(own[n], vectors[near])
            best = first_rows(score, k)
            out.append((np.full(len(best), own_ids[n]), ids[near[best]], score[best]))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["query_id", "id", "score"])

    found = visit(held, visitors, ["second", "id"], load, rank, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")


def _unit(x: np.ndarray) -> np.ndarray:
    # Scaled first, so that very small and very large components don't vanish in their squares.
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def cosines(own: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Cosine of one vector with others; equal vectors get equal results."""
    return (others * own).sum(axis=1) / (np.sqrt((others * others).sum(axis=1)) * np.sqrt((own * own).sum()))


def neighbours_of_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest others of every fiftieth embedding."""
    return nearest(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)
