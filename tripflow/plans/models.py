"""Learned models over the cleaned trips, trained on earlier days and applied to the last one.

All training runs on Spark ML (distributed estimators over DataFrames);
nothing is collected to the driver except fitted parameters.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.geo import haversine_km
from ..operators import cleaning
from ..operators.zones import with_zone
from ..sources import feeds
from ..sources.sinks import cut_lineage
from .matching import ALL_DATES
from .od import OD_COLUMNS, SERVICE_DATE, Feeds, all_dates_od
from .zones import od_zones

TRAIN_DATES = ("2014-05-24", "2014-05-25")
TEST_DATE = "2014-05-26"
TRIP_COLUMNS = cleaning.TRIP_COLUMNS
# Number of hotspots found by k-means.
HOTSPOTS = 8
# Trips' worth of the pickup zone's destinations that are blended into those of one hour.
ZONE_TRIPS = 10.0
# Iterations after which k-means is expected to have settled by far.
KMEANS_ITERATIONS = 1000


def wait_seconds(text: Column) -> Column:
    """Seconds in a waiting-time text such as ``00小时02分20秒`` (hours, minutes, seconds); null if unreadable."""
    pattern = r"^\s*([0-9]+)\D+([0-9]+)\D+([0-9]+)\D*$"
    ok = F.coalesce(text.rlike(pattern), F.lit(False))
    parts = [F.regexp_extract(text, pattern, i).cast("bigint") for i in (1, 2, 3)]
    return F.when(ok, parts[0] * 3600 + parts[1] * 60 + parts[2]).cast("double")


def _day(c: str = "dropoff_ts") -> Column:
    return F.to_date(c)


def fare_predictions(trips: DataFrame) -> DataFrame:
    """Fit fare on distance, unit price and waiting time; predict the test day's fares.

    Features include distance × unit price, the metered part of a fare, so a
    linear model can express a tariff of base fare plus price per distance.
    """
    feats = trips.withColumn("_wait", F.coalesce(wait_seconds(F.col("meter_time")), F.lit(0.0))).withColumn(
        "_dp", F.col("distance_m") * F.col("unit_price_minor") / 1e5
    ).withColumn("label", F.col("fare_minor") / 100)
    assembler = VectorAssembler(
        inputCols=["distance_m", "unit_price_minor", "_wait", "_dp"], outputCol="features", handleInvalid="keep"
    )
    train = feats.where(_day().isin(list(TRAIN_DATES)))
    model = Pipeline(stages=[assembler, LinearRegression(regParam=0.0, maxIter=50)]).fit(train)
    test = feats.where(_day() == F.lit(TEST_DATE).cast("date"))
    return model.transform(test).select(*TRIP_COLUMNS, F.col("prediction").alias("predicted_fare"))


def eta_predictions(od: DataFrame) -> DataFrame:
    """Fit duration on both end positions, their distance and the pickup hour; predict the test day."""
    rows = od.where(F.col("duration_s") > 0).withColumn(
        "_km", haversine_km(F.col("pickup_lon"), F.col("pickup_lat"), F.col("dropoff_lon"), F.col("dropoff_lat"))
    ).withColumn("_hour", F.hour("pickup_ts").cast("double")).withColumn(
        "label", F.log(F.col("duration_s").cast("double"))
    )
    # Training reads its rows several times, and prediction once more.
    rows = cut_lineage(rows.select(*OD_COLUMNS, "service_date", "_km", "_hour", "label"))
    assembler = VectorAssembler(
        inputCols=["pickup_lon", "pickup_lat", "dropoff_lon", "dropoff_lat", "_km", "_hour"], outputCol="features"
    )
    train = rows.where(F.col("service_date").isin([F.lit(d).cast("date") for d in TRAIN_DATES]))
    model = Pipeline(stages=[assembler, GBTRegressor(maxIter=30, maxDepth=5, seed=7)]).fit(train)
    test = rows.where(F.col("service_date") == F.lit(TEST_DATE).cast("date")).select(
        *OD_COLUMNS, "_km", "_hour", "label"
    ).distinct()
    return model.transform(test).select(*OD_COLUMNS, F.exp("prediction").alias("predicted_s"))


def destination_predictions(od: DataFrame, zones: DataFrame, zone_trips: float = ZONE_TRIPS) -> DataFrame:
    """Predict the drop-off zone as the likeliest training destination.

    Destinations of the same pickup zone and hour count in full; those of the
    zone at any hour weigh as much as ``zone_trips`` trips together. A pickup
    zone without training trips gets the destination most frequent overall.
    Ties go to the smaller zone_id.
    """
    z = od_zones(od, zones).where(F.col("origin_zone_id").isNotNull() & F.col("dest_zone_id").isNotNull())
    z = z.withColumn("_hour", F.hour("pickup_ts"))
    train = z.where(F.col("service_date").isin([F.lit(d).cast("date") for d in TRAIN_DATES]))
    test = z.where(F.col("service_date") == F.lit(TEST_DATE).cast("date")).select(
        *OD_COLUMNS, "origin_zone_id", "_hour"
    ).distinct()

    in_zone = train.groupBy("origin_zone_id", "dest_zone_id").agg(F.count(F.lit(1)).alias("_n"))
    share = in_zone.withColumn("_share", F.col("_n") / F.sum("_n").over(Window.partitionBy("origin_zone_id")))
    in_hour = train.groupBy("origin_zone_id", "_hour", "dest_zone_id").agg(F.count(F.lit(1)).alias("_here"))
    likeliest = (
        test.select("origin_zone_id", "_hour").distinct()
        .join(share.drop("_n"), "origin_zone_id")
        .join(in_hour, ["origin_zone_id", "_hour", "dest_zone_id"], "left")
        .groupBy("origin_zone_id", "_hour")
        .agg(
            F.max(
                F.struct(
                    (F.coalesce("_here", F.lit(0)) + F.col("_share") * zone_trips).alias("score"),
                    (-F.col("dest_zone_id")).alias("minus_zone"),
                )
            ).alias("_best")
        )
    )
    overall = in_zone.groupBy("dest_zone_id").agg(F.sum("_n").alias("_n")).agg(
        -F.max(F.struct("_n", (-F.col("dest_zone_id")).alias("minus_zone")))["minus_zone"]
    )
    return test.join(likeliest, ["origin_zone_id", "_hour"], "left").select(
        *OD_COLUMNS, F.coalesce(-F.col("_best.minus_zone"), overall.scalar()).alias("predicted_zone_id")
    )


def demand_predictions(od: DataFrame, zones: DataFrame, weights=((TRAIN_DATES[0], 1.0), (TRAIN_DATES[1], 2.0))) -> DataFrame:
    """Pickups per zone and hour of the test day, forecast from the same hour of earlier days.

    The forecast is the weighted mean of the same zone and hour on the
    training days (missing hours count as zero pickups); the default weights
    favour the latest day.
    """
    z = with_zone(od, "pickup_lon", "pickup_lat", zones).where(F.col("zone_id").isNotNull())
    test_start = F.lit(TEST_DATE).cast("timestamp_ntz")
    counts = (
        z.where(F.col("pickup_ts") < test_start)
        .groupBy("zone_id", _day("pickup_ts").alias("_d"), F.hour("pickup_ts").alias("_h"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    days = F.array(*[F.struct(F.lit(d).cast("date").alias("_d"), F.lit(w).alias("_w")) for d, w in weights])
    grid = (
        zones.select("zone_id", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("_h"))
        .select("zone_id", "_h", F.explode(days).alias("_day"))
        .select("zone_id", "_h", "_day._d", "_day._w")
    )
    filled = grid.join(counts, ["zone_id", "_d", "_h"], "left").fillna(0, ["_n"])
    pred = filled.groupBy("zone_id", "_h").agg(
        (F.sum(F.col("_n") * F.col("_w")) / F.sum("_w")).alias("predicted_pickups")
    )
    return pred.select(
        "zone_id",
        F.timestamp_add("HOUR", F.col("_h"), test_start).alias("hour_start"),
        F.col("predicted_pickups").cast("double"),
    )


def anomaly_scores(od: DataFrame) -> DataFrame:
    """Score each OD row by how unusual its measures are together.

    The score is the distance from the average trip in distance, duration, fare,
    displacement and both positions, measured in units of their joint spread
    (Mahalanobis distance). A trip whose values are ordinary one by one still
    scores high when they don't belong together. Amounts count by logarithm.
    """
    amounts = ["distance_km", "duration_s", "fare", "_displacement"]
    positions = ["pickup_lon", "pickup_lat", "dropoff_lon", "dropoff_lat"]
    rows = od.withColumn(
        "_displacement", haversine_km(F.col("pickup_lon"), F.col("pickup_lat"), F.col("dropoff_lon"), F.col("dropoff_lat"))
    )
    measures = [F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0))) for c in amounts]
    measures += [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in positions]
    names = [f"_m{i}" for i in range(len(measures))]
    rows = cut_lineage(rows.select(*OD_COLUMNS, *[m.alias(n) for m, n in zip(measures, names)]))
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    found = rows.agg(*[F.avg(n) for n in names], *[F.covar_pop(names[i], names[j]) for i, j in pairs]).first()
    if found[0] is None:
        return rows.select(*OD_COLUMNS, F.lit(0.0).alias("anomaly_score"))
    spread = np.zeros((len(names), len(names)))
    for (i, j), value in zip(pairs, found[len(names) :]):
        spread[i, j] = spread[j, i] = value
    inverse = np.linalg.pinv(spread, hermitian=True)
    off = [F.col(n) - F.lit(float(mean)) for n, mean in zip(names, found)]
    square = sum((off[i] * off[j] * float(inverse[i, j] * (1 if i == j else 2)) for i, j in pairs), F.lit(0.0))
    return rows.select(*OD_COLUMNS, F.sqrt(F.greatest(square, F.lit(0.0))).alias("anomaly_score"))


def hotspots(od: DataFrame, k: int = HOTSPOTS, seed: int = 7) -> DataFrame:
    """k-means hotspots of pickup points: centre and number of pickups of each."""
    assembler = VectorAssembler(inputCols=["pickup_lon", "pickup_lat"], outputCol="features")
    # A fix at 0, 0 is a device without a position.
    located = od.where((F.col("pickup_lon") != 0) | (F.col("pickup_lat") != 0))
    # Both the clustering and the assignment read the points.
    points = assembler.transform(cut_lineage(located.select("pickup_lon", "pickup_lat")))
    model = KMeans(k=k, seed=seed, maxIter=KMEANS_ITERATIONS, featuresCol="features", predictionCol="hotspot").fit(points)
    assigned = model.transform(points)
    return assigned.groupBy("hotspot").agg(
        F.avg("pickup_lon").alias("centre_lon"), F.avg("pickup_lat").alias("centre_lat"), F.count(F.lit(1)).alias("pickups")
    )


# ---------------------------------------------------------------- queries


def fare_model(spark: SparkSession, root: str) -> DataFrame:
    """Fares of the last day's trips predicted from distance, unit price and waiting time."""
    return fare_predictions(cleaning.clean_trips(Feeds.at(spark, root, gps=False).meter, None))


def eta_model(spark: SparkSession, root: str) -> DataFrame:
    """Durations of the last day's trips predicted from positions and pickup hour."""
    return eta_predictions(all_dates_od(Feeds.at(spark, root), ALL_DATES))


def destination_zone_model(spark: SparkSession, root: str) -> DataFrame:
    """Destination zones of the last day's trips predicted from pickup zone and hour."""
    return destination_predictions(all_dates_od(Feeds.at(spark, root), ALL_DATES), feeds.zones(spark, root))


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Pickups per zone and hour of the last day forecast from the earlier days."""
    return demand_predictions(all_dates_od(Feeds.at(spark, root), ALL_DATES), feeds.zones(spark, root))


def trip_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    """A robust outlier score for every matched trip of the service day."""
    return anomaly_scores(Feeds.at(spark, root).od(SERVICE_DATE))


def hotspot_kmeans(spark: SparkSession, root: str) -> DataFrame:
    """k demand hotspots of the service day's pickups."""
    return hotspots(Feeds.at(spark, root).od(SERVICE_DATE))
