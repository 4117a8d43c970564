"""Helpers that build small raw feeds from text lines inside a test."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tripflow.sources.feeds import FEED_SCHEMA


def feed(spark: SparkSession, lines, src_file: str = "feed_20140525.txt", start=None) -> DataFrame:
    """A feed table of ``lines`` landing one second apart in ``src_file``."""
    start = start or dt.datetime(2014, 5, 25, 0, 0, 0)
    rows = []
    for i, line in enumerate(lines):
        if isinstance(line, tuple):
            value, src, recv = line
        else:
            value, src, recv = line, src_file, start + dt.timedelta(seconds=i)
        rows.append((value, src, recv))
    return spark.createDataFrame(rows, FEED_SCHEMA)
