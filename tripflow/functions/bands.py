"""Hour bands of the service day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five daily bands: label, first hour, last hour (both inclusive).
DEFAULT_BANDS = (
    ("00_05", 0, 5),
    ("06_09", 6, 9),
    ("10_16", 10, 16),
    ("17_20", 17, 20),
    ("21_24", 21, 23),
)


def as_date(day: str | dt.date) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(day)


def band_of_hour(hour: Column, bands=DEFAULT_BANDS) -> Column:
    """Band label of an hour of any day."""
    expr = None
    for label, first, last in bands:
        cond = hour.between(first, last)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def band_of(ts: Column, day: str | dt.date, bands=DEFAULT_BANDS) -> Column:
    """Band label of ``ts`` on service date ``day``; null on any other date."""
    on_day = F.to_date(ts) == F.lit(as_date(day))
    return F.when(on_day, band_of_hour(F.hour(ts), bands))
