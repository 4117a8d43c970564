"""Vectors in blocks of bounded size that queries visit.

A search of many queries over many vectors holds one block of vectors in a task
and lets the queries that want it stream by, so neither side is ever held whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Vectors that a task holds, and queries that it compares with them at a time.
BLOCK_ROWS, VISITORS = 20_000, 64


def finite(vector: Column) -> Column:
    """Whether a vector is there and has no null, infinite or NaN component."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & good, F.lit(False))


def padded(df: DataFrame, vector: str = "vector") -> tuple[DataFrame, int]:
    """``df`` with zeros after shorter vectors, and the length that all have then (at least 1)."""
    size = max(1, df.agg(F.max(F.size(vector))).first()[0] or 1)
    zeros = F.array_repeat(F.lit(0.0), F.lit(size) - F.size(vector))
    return df.withColumn(vector, F.concat(F.col(vector).cast("array<double>"), zeros)), size


def matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """A list column whose lists all have ``size`` numbers, as rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks)
    return np.asarray(column.flatten(), float).reshape(len(column), size)


def first_rows(score: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, highest first; of equal ones the earlier place comes first."""
    if 0 < k < len(score):
        keep = np.flatnonzero(score >= np.partition(score, len(score) - k)[len(score) - k])
    else:
        keep = np.arange(len(score))
    return keep[np.argsort(-score[keep], kind="stable")][:k]


def visit(
    rows: DataFrame,
    visitors: DataFrame,
    order: list[str],
    load: Callable[[pa.Table], object],
    compare: Callable[[object, pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Compare every block of ``rows`` with the ``visitors`` sent to it.

    Both tables have a column ``block``. ``load`` gets a block's rows, sorted by
    ``order``, once; ``compare`` gets what it made of them and up to ``VISITORS``
    visitors at a time. Blocks without visitors or without rows give nothing.
    """
    both = rows.withColumn("visits", F.lit(False)).unionByName(visitors.withColumn("visits", F.lit(True)), allowMissingColumns=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, parts, loaded = None, [], None
        for batch in batches:
            key = np.asarray(batch.column("block")) * 2 + np.asarray(batch.column("visits").cast(pa.int64()))
            cuts = [0, *(np.flatnonzero(key[1:] != key[:-1]) + 1), len(key)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                number, visiting = divmod(int(key[a]), 2)
                if number != block:
                    block, parts, loaded = number, [], None
                if not visiting:
                    parts.append(batch.slice(a, b - a))
                    continue
                if parts:
                    loaded, parts = load(pa.Table.from_batches(parts)), []
                if loaded is not None:
                    for at in range(a, b, VISITORS):
                        yield from compare(loaded, batch.slice(at, min(VISITORS, b - at)))

    return both.repartition("block").sortWithinPartitions("block", "visits", *order).mapInArrow(run, schema)
