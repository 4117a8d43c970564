"""Readers for the raw feeds and the zone map, each with a declared schema.

A feed is a table of raw text lines, one per row, with the landing file and
landing time: ``value STRING, src_file STRING, recv_ts TIMESTAMP_NTZ``. Feeds
stored as Parquet are read directly; plain text landing files are read with
``spark.read.text`` and named after their file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEED_SCHEMA = T.StructType(
    [
        T.StructField("value", T.StringType()),
        T.StructField("src_file", T.StringType()),
        T.StructField("recv_ts", T.TimestampNTZType()),
    ]
)

ZONE_SCHEMA = T.StructType(
    [
        T.StructField("zone_id", T.LongType()),
        T.StructField("zone_name", T.StringType()),
        T.StructField("lon_min", T.DoubleType()),
        T.StructField("lon_max", T.DoubleType()),
        T.StructField("lat_min", T.DoubleType()),
        T.StructField("lat_max", T.DoubleType()),
    ]
)

GPS_FEED = "gps_feed"
METER_FEED = "meter_feed"
ZONES = "zones"


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read one raw feed.

    Parquet input must carry the feed columns. Any other path is read as text
    landing files: ``src_file`` is the file name and ``recv_ts`` is unknown.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(FEED_SCHEMA).parquet(path)
    return spark.read.text(path).select(
        F.col("value"),
        F.element_at(F.split(F.input_file_name(), "/"), -1).alias("src_file"),
        F.lit(None).cast(T.TimestampNTZType()).alias("recv_ts"),
    )


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ZONE_SCHEMA).parquet(path)


def gps_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_feed(spark, table_path(root, GPS_FEED))


def meter_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_feed(spark, table_path(root, METER_FEED))


def zones(spark: SparkSession, root: str) -> DataFrame:
    return read_zones(spark, table_path(root, ZONES))


def file_date(src_file):
    """The YYYYMMDD date in a landing file name such as ``gps_20140525.txt``."""
    return F.try_to_date(F.regexp_extract(src_file, r"([0-9]{8})", 1), "yyyyMMdd")
