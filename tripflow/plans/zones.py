"""City-wide views of the OD table: zones, grid cells, flows between zones."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.bands import DEFAULT_BANDS, band_of
from ..functions.timecols import hour_start
from ..operators.graph import connected_components
from ..operators.sequence import top_k
from ..operators.zones import explode_zones, with_zone
from ..sources import feeds, sinks
from .matching import ALL_DATES
from .od import OD_COLUMNS, SERVICE_DATE, Feeds, all_dates_od
from .report import region_report_rows
from .feed_sql import (
    GPS_PARSED_CTE,
    METER_PARSED_CTE,
    NEAREST_ENDS_CTE,
    OD_COLUMN_LIST,
    OD_FROM_MATCHED,
    TRIPS_ALL_DAYS_CTE,
    TRIPS_ON_DAY_CTE,
    band_sql,
    with_ctes,
    zone_of_sql,
)

SIDES = ("pickup", "dropoff")
# Grid cells per degree of the pickup hot-spot grid (0.01-degree cells).
CELLS_PER_DEGREE = 100
# Number of cells named per band by the hot-spot ranking.
TOP_CELLS = 10
# Damping factor of the zone PageRank.
DAMPING = 0.85
# Trips between two zones (both directions) that make a strong link.
STRONG_FLOW_TRIPS = 20


def zone_slices(od: DataFrame, zones: DataFrame, service_date=SERVICE_DATE, bands=DEFAULT_BANDS) -> DataFrame:
    """Region slicing for every zone: one row per zone and side holding that side's point."""
    sides = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(s).alias("side"),
                    F.col(f"{s}_lon").alias("_lon"),
                    F.col(f"{s}_lat").alias("_lat"),
                    band_of(F.col(f"{s}_ts"), service_date, bands).alias("band"),
                )
                for s in SIDES
            ]
        )
    )
    per_side = od.select(*OD_COLUMNS, sides.alias("_s")).select(*OD_COLUMNS, "_s.*")
    zoned = explode_zones(per_side, "_lon", "_lat", zones)
    return zoned.select("zone_id", *OD_COLUMNS, "side", "band")


def write_zone_slices(spark: SparkSession, slices: DataFrame, out: str) -> None:
    """One folder per zone, side and non-null band under ``out`` (which must not exist)."""
    if sinks.path_exists(spark, out):
        raise FileExistsError(f"output root already exists: {out}")
    slices.where(F.col("band").isNotNull()).write.partitionBy("zone_id", "side", "band").parquet(out)


def od_zones(od: DataFrame, zones: DataFrame) -> DataFrame:
    """OD rows with ``origin_zone_id`` and ``dest_zone_id`` (smallest containing zone)."""
    return with_zone(
        with_zone(od, "pickup_lon", "pickup_lat", zones, "origin_zone_id"),
        "dropoff_lon", "dropoff_lat", zones, "dest_zone_id",
    )


def od_matrix(od: DataFrame, zones: DataFrame) -> DataFrame:
    return od_zones(od, zones).groupBy("origin_zone_id", "dest_zone_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("fare").alias("fare_total"),
        F.avg("distance_km").alias("mean_distance_km"),
    )


def hourly_pickups(od: DataFrame, zones: DataFrame) -> DataFrame:
    return (
        with_zone(od, "pickup_lon", "pickup_lat", zones)
        .groupBy("zone_id", hour_start(F.col("pickup_ts")).alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("pickups"))
    )


def inflow_outflow(od: DataFrame, zones: DataFrame) -> DataFrame:
    z = od_zones(od, zones)
    dep = z.groupBy(F.col("origin_zone_id").alias("zone_id"), hour_start(F.col("pickup_ts")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("departures")
    )
    arr = z.groupBy(F.col("dest_zone_id").alias("zone_id"), hour_start(F.col("dropoff_ts")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("arrivals")
    )
    both = dep.join(arr, [dep["zone_id"].eqNullSafe(arr["zone_id"]), dep["hour_start"] == arr["hour_start"]], "full_outer")
    return both.select(
        F.coalesce(dep["zone_id"], arr["zone_id"]).alias("zone_id"),
        F.coalesce(dep["hour_start"], arr["hour_start"]).alias("hour_start"),
        F.coalesce(F.col("departures"), F.lit(0)).cast("bigint").alias("departures"),
        F.coalesce(F.col("arrivals"), F.lit(0)).cast("bigint").alias("arrivals"),
    ).withColumn("net", F.col("arrivals") - F.col("departures"))


def hotspot_grid(od: DataFrame, service_date=SERVICE_DATE) -> DataFrame:
    return od.groupBy(
        band_of(F.col("pickup_ts"), service_date).alias("band"),
        F.floor(F.col("pickup_lon") * CELLS_PER_DEGREE).alias("cell_x"),
        F.floor(F.col("pickup_lat") * CELLS_PER_DEGREE).alias("cell_y"),
    ).agg(F.count(F.lit(1)).alias("pickups"))


def top_cells(grid: DataFrame, k: int = TOP_CELLS) -> DataFrame:
    ranked = top_k(
        grid.where(F.col("band").isNotNull()).withColumn("_cell", F.struct("cell_x", "cell_y")),
        ["band"],
        [F.desc("pickups"), F.asc("cell_x"), F.asc("cell_y")],
        k,
        "cell_rank",
        "_cell",
    )
    return ranked.select("band", "cell_rank", "cell_x", "cell_y", "pickups")


def fare_quantiles(od: DataFrame, service_date=SERVICE_DATE, accuracy: int = 10000) -> DataFrame:
    """Approximate fare quantiles per pickup band (rank error at most 1/accuracy)."""
    return od.groupBy(band_of(F.col("pickup_ts"), service_date).alias("band")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx("fare", 0.5, accuracy).alias("fare_p50"),
        F.percentile_approx("fare", 0.9, accuracy).alias("fare_p90"),
        F.percentile_approx("fare", 0.99, accuracy).alias("fare_p99"),
    )


def zone_flows(od: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips between zones (``src``, ``dst``, ``w``), rows with a null zone left out."""
    z = od_zones(od, zones).where(F.col("origin_zone_id").isNotNull() & F.col("dest_zone_id").isNotNull())
    return z.groupBy(F.col("origin_zone_id").alias("src"), F.col("dest_zone_id").alias("dst")).agg(
        F.count(F.lit(1)).alias("w")
    )


def pagerank(flows: DataFrame, damping: float = DAMPING, tol: float = 1e-10) -> DataFrame:
    """PageRank of the weighted flow graph, by power iteration over DataFrames.

    Nodes without outgoing weight spread their score evenly over all nodes.
    Each step's scores are cached (a step reads the previous scores twice);
    every ten steps they are checkpointed to the shared folder, which cuts
    the plan, and the L1 change is checked. Iteration stops once the change
    falls under ``tol``; the error then shrinks by ``damping`` per step.
    """
    spark = flows.sparkSession
    sinks.ensure_checkpoint_dir(spark)
    # Nodes, weights and edges all come from the flows, which are small next to the trips they count.
    flows = flows.checkpoint()
    nodes = flows.select(F.col("src").alias("zone_id")).union(flows.select("dst")).distinct().checkpoint()
    n = nodes.count()
    out_w = flows.groupBy("src").agg(F.sum("w").alias("_out"))
    edges = flows.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("_out")).alias("_wn")).checkpoint()
    dangling_nodes = nodes.join(out_w, nodes["zone_id"] == out_w["src"], "left_anti").checkpoint()
    p = nodes.withColumn("score", F.lit(1.0 / n)).checkpoint()
    last_checked = p
    for i in count(1):
        contrib = (
            edges.join(p, edges["src"] == p["zone_id"])
            .groupBy(F.col("dst").alias("zone_id"))
            .agg(F.sum(F.col("score") * F.col("_wn")).alias("_c"))
        )
        # One number per step: the score held by nodes without outgoing weight.
        dangling = p.join(dangling_nodes, "zone_id", "left_semi").select(
            F.coalesce(F.sum("score"), F.lit(0.0))
        ).first()[0]
        new_p = nodes.join(contrib, "zone_id", "left").select(
            "zone_id",
            (
                F.lit((1 - damping) / n)
                + F.lit(damping) * (F.coalesce(F.col("_c"), F.lit(0.0)) + F.lit(dangling / n))
            ).alias("score"),
        )
        if i % 10 == 0:
            new_p = new_p.checkpoint()
            change = (
                new_p.alias("a").join(last_checked.alias("b"), "zone_id")
                .select(F.sum(F.abs(F.col("a.score") - F.col("b.score")))).first()[0]
            )
            p.unpersist()
            p = last_checked = new_p
            if change < tol:
                break
        else:
            # Cached lazily; the next step's dangling-score job fills the cache.
            new_p = new_p.cache()
            if p is not last_checked:
                p.unpersist()
            p = new_p
    return p


def components(links: DataFrame, all_zones: DataFrame) -> DataFrame:
    """Connected components of all zones; ``component_id`` is the smallest member."""
    found = connected_components(links).select(F.col("node").alias("zone_id"), "component")
    return all_zones.join(found, "zone_id", "left").select(
        "zone_id", F.coalesce("component", "zone_id").alias("component_id")
    )


# ---------------------------------------------------------------- queries


def _od(spark, root):
    return Feeds.at(spark, root).od(SERVICE_DATE)


def zone_band_slices(spark: SparkSession, root: str) -> DataFrame:
    """Region slices of the service day for every zone; those with a band are written and read back."""
    slices = sinks.cut_lineage(zone_slices(_od(spark, root), feeds.zones(spark, root)))
    out = sinks.fresh_dir(spark, "zone_band_slices")
    write_zone_slices(spark, slices, out)
    written = spark.read.schema(slices.schema).parquet(out).select(*slices.columns)
    return written.unionByName(slices.where(F.col("band").isNull()))


def zone_od_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Trips, fare total and mean distance between origin and destination zones."""
    return od_matrix(_od(spark, root), feeds.zones(spark, root))


def zone_hourly_pickups(spark: SparkSession, root: str) -> DataFrame:
    """Matched pickups per zone and clock hour."""
    return hourly_pickups(_od(spark, root), feeds.zones(spark, root))


def zone_inflow_outflow(spark: SparkSession, root: str) -> DataFrame:
    """Departures, arrivals and their balance per zone and hour, all service dates."""
    return inflow_outflow(all_dates_od(Feeds.at(spark, root), ALL_DATES), feeds.zones(spark, root))


def pickup_hotspot_grid(spark: SparkSession, root: str) -> DataFrame:
    """Matched pickups per 0.01-degree grid cell and hour band."""
    return hotspot_grid(_od(spark, root))


def top_pickup_cells(spark: SparkSession, root: str) -> DataFrame:
    """The ten busiest pickup cells of each hour band."""
    return top_cells(hotspot_grid(_od(spark, root)))


def approx_fare_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile fare per pickup band."""
    return fare_quantiles(_od(spark, root))


def zone_flow_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of zones in the all-dates trip flow graph."""
    od = all_dates_od(Feeds.at(spark, root), ALL_DATES)
    return pagerank(zone_flows(od, feeds.zones(spark, root)))


def zone_flow_components(spark: SparkSession, root: str) -> DataFrame:
    """Zones grouped into areas joined by strong trip flows."""
    zones = feeds.zones(spark, root)
    flows = zone_flows(all_dates_od(Feeds.at(spark, root), ALL_DATES), zones).where(F.col("src") != F.col("dst"))
    pair = flows.select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"), "w"
    ).groupBy("src", "dst").agg(F.sum("w").alias("w"))
    return components(pair.where(F.col("w") >= STRONG_FLOW_TRIPS), zones)


def od_band_sample(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 20140525) -> DataFrame:
    """A Bernoulli sample of the region report rows: each row kept with probability ``fraction``."""
    return region_report_rows(Feeds.at(spark, root)).sample(withReplacement=False, fraction=fraction, seed=seed)


# ---------------------------------------------------------------- DuckDB statements of the same rules

_NEAREST_OD = with_ctes(GPS_PARSED_CTE, METER_PARSED_CTE, TRIPS_ON_DAY_CTE, NEAREST_ENDS_CTE, OD_FROM_MATCHED)

ZONE_OD_MATRIX_SQL = _NEAREST_OD + f"""
SELECT {zone_of_sql('pickup_lon', 'pickup_lat')} AS origin_zone_id,
       {zone_of_sql('dropoff_lon', 'dropoff_lat')} AS dest_zone_id,
       count(*) AS trips, sum(fare) AS fare_total, avg(distance_km) AS mean_distance_km
FROM od GROUP BY 1, 2
"""

ZONE_HOURLY_PICKUPS_SQL = _NEAREST_OD + f"""
SELECT {zone_of_sql('pickup_lon', 'pickup_lat')} AS zone_id, date_trunc('hour', pickup_ts) AS hour_start,
       count(*) AS pickups
FROM od GROUP BY 1, 2
"""

ZONE_INFLOW_OUTFLOW_SQL = with_ctes(
    GPS_PARSED_CTE, METER_PARSED_CTE, TRIPS_ALL_DAYS_CTE, NEAREST_ENDS_CTE, OD_FROM_MATCHED
).rstrip() + f"""
, dep AS (SELECT {zone_of_sql('pickup_lon', 'pickup_lat')} AS zone_id, date_trunc('hour', pickup_ts) AS hour_start,
                 count(*) AS n FROM od GROUP BY 1, 2),
arr AS (SELECT {zone_of_sql('dropoff_lon', 'dropoff_lat')} AS zone_id, date_trunc('hour', dropoff_ts) AS hour_start,
               count(*) AS n FROM od GROUP BY 1, 2)
SELECT coalesce(dep.zone_id, arr.zone_id) AS zone_id, coalesce(dep.hour_start, arr.hour_start) AS hour_start,
       coalesce(dep.n, 0) AS departures, coalesce(arr.n, 0) AS arrivals,
       coalesce(arr.n, 0) - coalesce(dep.n, 0) AS net
FROM dep FULL OUTER JOIN arr ON dep.zone_id IS NOT DISTINCT FROM arr.zone_id AND dep.hour_start = arr.hour_start
"""

_GRID_SELECT = f"""
SELECT {band_sql('pickup_ts')} AS band, CAST(floor(pickup_lon * 100) AS BIGINT) AS cell_x,
       CAST(floor(pickup_lat * 100) AS BIGINT) AS cell_y, count(*) AS pickups
FROM od GROUP BY 1, 2, 3
"""

PICKUP_HOTSPOT_GRID_SQL = _NEAREST_OD + _GRID_SELECT

TOP_PICKUP_CELLS_SQL = _NEAREST_OD.rstrip() + f"""
, grid AS ({_GRID_SELECT})
SELECT band, cell_rank, cell_x, cell_y, pickups FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY band ORDER BY pickups DESC, cell_x, cell_y) AS INTEGER) AS cell_rank
  FROM grid WHERE band IS NOT NULL
) WHERE cell_rank <= 10
"""

ZONE_BAND_SLICES_SQL = _NEAREST_OD + f"""
SELECT z.zone_id, s.plate, s.pickup_ts, s.pickup_lon, s.pickup_lat, s.dropoff_ts, s.dropoff_lon, s.dropoff_lat,
       s.distance_km, s.fare, s.duration_s, s.side, s.band
FROM (SELECT {OD_COLUMN_LIST}, 'pickup' AS side, pickup_lon AS x, pickup_lat AS y, {band_sql('pickup_ts')} AS band FROM od
      UNION ALL
      SELECT {OD_COLUMN_LIST}, 'dropoff', dropoff_lon, dropoff_lat, {band_sql('dropoff_ts')} FROM od) s
JOIN zones z ON s.x BETWEEN z.lon_min AND z.lon_max AND s.y BETWEEN z.lat_min AND z.lat_max
"""


# Density clustering: grid cell width in degrees, and how many times the pickups of
# the average occupied cell make a cell dense.
DENSITY_CELL_DEG = 0.005
DENSITY_FACTOR = 1.5


def density_clusters(od: DataFrame, cell_deg: float = DENSITY_CELL_DEG, factor: float = DENSITY_FACTOR) -> DataFrame:
    """Clusters of pickups of any shape: connected groups of dense grid cells.

    A cell of ``cell_deg`` degrees is dense when it holds at least
    ``factor`` times the pickups of the average occupied cell, so the clusters
    keep their shape as the data grow; dense cells touching at an edge or corner form
    one cluster. Pickups in sparse cells are noise and left out.
    Returns one row per cluster: its id (smallest cell key), pickups,
    cells and mean position.
    """
    pts = od.select(
        "pickup_lon", "pickup_lat",
        F.floor(F.col("pickup_lon") / cell_deg).alias("cx"),
        F.floor(F.col("pickup_lat") / cell_deg).alias("cy"),
    )
    cells = pts.groupBy("cx", "cy").agg(
        F.count(F.lit(1)).alias("n"), F.sum("pickup_lon").alias("slon"), F.sum("pickup_lat").alias("slat")
    )
    # One row: the average over all occupied cells.
    average = cells.agg(F.avg("n")).scalar()
    cells = cells.where(F.col("n") >= average * factor)
    # A cell key that orders like (cx, cy).
    keyed = cells.withColumn("zone_id", F.col("cx") * F.lit(10_000_000) + F.col("cy"))
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx in (-1, 0, 1) for dy in (-1, 0, 1) if dx or dy])
    nbr = keyed.select("zone_id", "cx", "cy", F.explode(offsets).alias("o")).select(
        F.col("zone_id").alias("src"),
        (F.col("cx") + F.col("o.dx")).alias("ncx"),
        (F.col("cy") + F.col("o.dy")).alias("ncy"),
    )
    links = nbr.join(
        keyed.select(F.col("zone_id").alias("dst"), F.col("cx").alias("ncx"), F.col("cy").alias("ncy")), ["ncx", "ncy"]
    ).select("src", "dst")
    labels = components(links, keyed.select("zone_id"))
    return (
        keyed.join(labels, "zone_id")
        .groupBy(F.col("component_id").alias("cluster_id"))
        .agg(
            F.sum("n").alias("pickups"),
            F.count(F.lit(1)).alias("cells"),
            (F.sum("slon") / F.sum("n")).alias("centre_lon"),
            (F.sum("slat") / F.sum("n")).alias("centre_lat"),
        )
    )


def pickup_density_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Dense clusters of the service day's pickup points, noise left out."""
    return density_clusters(_od(spark, root))
