"""Time arithmetic on zoneless (TIMESTAMP_NTZ) columns, independent of the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 wall-clock time to ``ts``.

    Built from the calendar fields, so no session time zone (and no daylight
    saving shift) enters the arithmetic.
    """
    days = F.datediff(F.to_date(ts), F.expr("DATE'1970-01-01'")).cast("bigint")
    return (
        days * 86400
        + F.hour(ts) * 3600
        + F.minute(ts) * 60
        + F.floor(F.second(ts)).cast("bigint")
    )


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in whole seconds of wall-clock time (negative when earlier)."""
    return epoch_seconds(end) - epoch_seconds(start)


def hour_start(ts: Column) -> Column:
    """``ts`` truncated to the hour, staying TIMESTAMP_NTZ."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )
