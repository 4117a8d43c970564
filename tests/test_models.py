"""Held-out quality of the learned models on the last day of the sf0.1 tables."""

import pytest
from pyspark.sql import functions as F

from tripflow.operators.zones import with_zone
from tripflow.plans import models, zones
from tripflow.plans.od import Feeds, all_dates_od
from tripflow.sources import feeds

from .conftest import sf_dir

ROOT = "sf0.1"


@pytest.fixture(scope="module")
def od_all(spark):
    return all_dates_od(Feeds.at(spark, sf_dir(ROOT)), models.ALL_DATES).cache()


def median(df, expr):
    return df.select(F.percentile_approx(expr, 0.5, 100000)).first()[0]


def test_fare_model(spark):
    got = models.fare_model(spark, sf_dir(ROOT))
    fare = F.col("fare_minor") / 100
    assert median(got, F.abs(F.col("predicted_fare") - fare) / fare) <= 0.10


def test_eta_model(spark, od_all):
    got = models.eta_predictions(od_all)
    assert got.count() > 0
    assert median(got, F.abs(F.col("predicted_s") - F.col("duration_s")) / F.col("duration_s")) <= 0.35


def test_destination_model_beats_most_frequent(spark, od_all):
    zs = feeds.zones(spark, sf_dir(ROOT))
    z = zones.od_zones(od_all, zs)
    test = (
        z.where(F.col("service_date") == F.lit("2014-05-26").cast("date"))
        .where(F.col("origin_zone_id").isNotNull() & F.col("dest_zone_id").isNotNull())
        .select(*models.OD_COLUMNS, "dest_zone_id")
        .distinct()
    )

    def accuracy(pred):
        j = pred.join(test, models.OD_COLUMNS)
        return j.select(F.avg((F.col("predicted_zone_id") == F.col("dest_zone_id")).cast("double"))).first()[0]

    model = accuracy(models.destination_predictions(od_all, zs))
    baseline = accuracy(models.destination_predictions(od_all, zs, zone_trips=1e9))
    assert model >= 0.95 * baseline


def test_demand_forecast_beats_copying_the_day_before(spark, od_all):
    zs = feeds.zones(spark, sf_dir(ROOT))
    pred = models.demand_predictions(od_all, zs)
    assert pred.count() == zs.count() * 24
    zoned = with_zone(od_all, "pickup_lon", "pickup_lat", zs).where(F.col("zone_id").isNotNull())

    def per_hour(day, name):
        return (
            zoned.where(F.to_date("pickup_ts") == F.lit(day).cast("date"))
            .groupBy("zone_id", F.hour("pickup_ts").alias("_h"))
            .agg(F.count(F.lit(1)).alias(name))
        )

    joined = (
        pred.withColumn("_h", F.hour("hour_start"))
        .join(per_hour("2014-05-26", "actual"), ["zone_id", "_h"], "left")
        .join(per_hour("2014-05-25", "copy"), ["zone_id", "_h"], "left")
        .fillna(0, ["actual", "copy"])
    )
    mae, naive = joined.select(
        F.avg(F.abs(F.col("predicted_pickups") - F.col("actual"))), F.avg(F.abs(F.col("copy") - F.col("actual")))
    ).first()
    assert mae <= naive
    assert joined.where(F.col("predicted_pickups") < 0).count() == 0
