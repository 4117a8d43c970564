"""Assigning points to rectangular zones with an equi-join on grid cells.

Each zone is listed under every grid cell its rectangle touches; a point
looks up its own cell and tests the (few) rectangles listed there. The
cell table has one row per cell, so the join never multiplies point rows,
and its size depends only on the zone map, not on the data. Spark's planner
broadcasts it when its estimated size is under the broadcast threshold and
shuffles it otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Grid step of the cell index, in degrees.
DEFAULT_CELL_DEG = 0.01


def _cell(c: Column, cell_deg: float) -> Column:
    return F.floor(c / F.lit(cell_deg))


def zone_cells(zones: DataFrame, cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    """``cx, cy, zones`` where ``zones`` lists the rectangles touching the cell by zone_id."""
    rect = F.struct("zone_id", "lon_min", "lon_max", "lat_min", "lat_max")
    return (
        zones.select(
            rect.alias("z"),
            F.explode(F.sequence(_cell(F.col("lon_min"), cell_deg), _cell(F.col("lon_max"), cell_deg))).alias("cx"),
            F.sequence(_cell(F.col("lat_min"), cell_deg), _cell(F.col("lat_max"), cell_deg)).alias("_ys"),
        )
        .select("z", "cx", F.explode("_ys").alias("cy"))
        .groupBy("cx", "cy")
        .agg(F.array_sort(F.collect_list("z")).alias("zones"))
    )


def _inside(lon: Column, lat: Column):
    return lambda z: (
        (lon >= z["lon_min"]) & (lon <= z["lon_max"]) & (lat >= z["lat_min"]) & (lat <= z["lat_max"])
    )


def with_zone(
    df: DataFrame,
    lon: str,
    lat: str,
    zones: DataFrame,
    out: str = "zone_id",
    cell_deg: float = DEFAULT_CELL_DEG,
) -> DataFrame:
    """Add ``out``: the smallest zone_id whose rectangle (edges inclusive) holds the point, or null."""
    cells = zone_cells(zones, cell_deg).withColumnRenamed("zones", f"_zones_{out}")
    keyed = df.withColumn("_cx", _cell(F.col(lon), cell_deg)).withColumn("_cy", _cell(F.col(lat), cell_deg))
    joined = keyed.join(
        cells, (keyed["_cx"] == cells["cx"]) & (keyed["_cy"] == cells["cy"]), "left"
    )
    hits = F.filter(F.col(f"_zones_{out}"), _inside(F.col(lon), F.col(lat)))
    return joined.withColumn(out, F.get(hits, 0).getField("zone_id")).drop(
        "_cx", "_cy", "cx", "cy", f"_zones_{out}"
    )


def explode_zones(
    df: DataFrame,
    lon: str,
    lat: str,
    zones: DataFrame,
    out: str = "zone_id",
    cell_deg: float = DEFAULT_CELL_DEG,
) -> DataFrame:
    """One row per zone holding the point (a point on a shared edge gets several)."""
    cells = zone_cells(zones, cell_deg).withColumnRenamed("zones", "_zones")
    keyed = df.withColumn("_cx", _cell(F.col(lon), cell_deg)).withColumn("_cy", _cell(F.col(lat), cell_deg))
    joined = keyed.join(cells, (keyed["_cx"] == cells["cx"]) & (keyed["_cy"] == cells["cy"]))
    hits = F.filter(F.col("_zones"), _inside(F.col(lon), F.col(lat)))
    return joined.withColumn("_z", F.explode(hits)).withColumn(out, F.col("_z.zone_id")).drop(
        "_cx", "_cy", "cx", "cy", "_zones", "_z"
    )
