"""Least travel costs over a grid of cells, from many start cells at once.

The grid is cut into square tiles. A task settles one tile completely with the
costs known so far (Dijkstra's algorithm over at most ``TILE * TILE`` cells);
then only cells at tile edges offer their cost to the neighbouring tile. The
number of rounds therefore grows with the tiles that a way crosses, not with its
cells, and no task ever holds more than a tile.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

from ..sources.sinks import cut_lineage

# Cells on a tile's side.
TILE = 64


def _settle(tile: pd.DataFrame) -> pd.DataFrame:
    """Lower the ``cost`` of a tile's cells as far as its ``fresh`` cells allow."""
    cells = list(zip(tile["x"], tile["y"]))
    at = {c: i for i, c in enumerate(cells)}
    cost = tile["cost"].tolist()
    across = tile["across_x"].tolist(), tile["across_y"].tolist()
    heap = [(cost[i], i) for i in range(len(cells)) if tile["fresh"].iat[i]]
    heapq.heapify(heap)
    while heap:
        so_far, i = heapq.heappop(heap)
        if so_far > cost[i]:
            continue
        x, y = cells[i]
        for axis, near in ((0, (x - 1, y)), (0, (x + 1, y)), (1, (x, y - 1)), (1, (x, y + 1))):
            j = at.get(near)
            if j is not None and so_far + across[axis][i] + across[axis][j] < cost[j]:
                cost[j] = so_far + across[axis][i] + across[axis][j]
                heapq.heappush(heap, (cost[j], j))
    return tile.assign(cost=cost)


def least_costs(cells: DataFrame, group: str, tile: int = TILE) -> DataFrame:
    """Cells that can be reached from a start cell, with their least ``cost``.

    ``cells`` has ``group, x, y`` (its key), ``start`` (whether ways begin there)
    and ``across_x``, ``across_y``: the cost of half a crossing, from the cell's
    middle to its side. A step between cells of one group that share a side costs
    the half crossings of both. Start cells cost 0; costs must not be negative.
    """
    state = cells.select(
        group,
        "x",
        "y",
        "across_x",
        "across_y",
        F.when(F.col("start"), 0.0).otherwise(float("inf")).alias("cost"),
        F.col("start").alias("fresh"),
    )
    kept = StructType([f for f in state.schema.fields if f.name not in ("cost", "fresh")])
    settled = StructType([*kept.fields, StructField("cost", DoubleType()), StructField("fresh", BooleanType())])
    x, y = F.col("x"), F.col("y")
    steps = F.array(
        *[
            F.struct((x + dx).alias("x"), (y + dy).alias("y"), F.lit(dx != 0).alias("along_x"))
            for dx, dy in ((-1, 0), (1, 0), (0, -1), (0, 1))
        ]
    )

    def tile_of(c):
        return F.floor(c / F.lit(tile))

    while True:
        state = cut_lineage(
            state.groupBy(group, tile_of(x).alias("_tx"), tile_of(y).alias("_ty")).applyInPandas(
                lambda _, pdf: _settle(pdf), settled
            )
        )
        offers = (
            state.where(F.col("cost") < float("inf"))
            .select(group, x.alias("_x"), y.alias("_y"), "cost", "across_x", "across_y", F.explode(steps).alias("_s"))
            .where((tile_of(F.col("_s.x")) != tile_of(F.col("_x"))) | (tile_of(F.col("_s.y")) != tile_of(F.col("_y"))))
            .select(
                group,
                "_s.x",
                "_s.y",
                "_s.along_x",
                (F.col("cost") + F.when(F.col("_s.along_x"), F.col("across_x")).otherwise(F.col("across_y"))).alias("_at_side"),
            )
            .groupBy(group, "x", "y", "along_x")
            .agg(F.min("_at_side").alias("_at_side"))
        )
        arriving = F.col("_at_side") + F.when(F.col("along_x"), F.col("across_x")).otherwise(F.col("across_y"))
        lower = (
            offers.join(state, [group, "x", "y"])
            .where(arriving < F.col("cost"))
            .groupBy(group, "x", "y")
            .agg(F.min(arriving).alias("_lower"))
        )
        lower = cut_lineage(lower)
        if lower.isEmpty():
            return state.where(F.col("cost") < float("inf")).select(group, "x", "y", "cost")
        state = state.join(lower, [group, "x", "y"], "left").select(
            *kept.names,
            F.coalesce("_lower", "cost").alias("cost"),
            F.col("_lower").isNotNull().alias("fresh"),
        )
