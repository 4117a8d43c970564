"""Strict parsing of comma-separated feed fields into typed columns.

Spark's own casts are lenient (they accept ``1d``, ``Infinity`` or a bare
date as a timestamp), so every field is first checked against an explicit
pattern and only then cast with ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent, surrounding
# spaces allowed; the literal NaN also counts as a number.
NUMBER_PATTERN = r"^\s*(?:[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN)\s*$"

# Wall-clock time 'yyyy-MM-dd HH:mm:ss'; a 'T' may stand in for the space.
WALLCLOCK_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$"

# Integer text, for durations read back from exported OD lines.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def is_number(text: Column) -> Column:
    """True when ``text`` is a decimal number (or NaN); false for null/empty."""
    return F.coalesce(text.rlike(NUMBER_PATTERN), F.lit(False))


def to_number(text: Column) -> Column:
    """The double value of ``text``, or null when it is not a number."""
    return F.when(is_number(text), F.trim(text).try_cast("double"))


def to_wallclock(text: Column) -> Column:
    """Parse the first 19 characters of ``text`` as a zoneless timestamp.

    Returns null when they do not form a valid calendar time with an hour of
    00-23; text after the 19th character is ignored.
    """
    head = F.substring(text, 1, 19)
    return F.when(
        F.coalesce(head.rlike(WALLCLOCK_PATTERN), F.lit(False)),
        head.try_cast("timestamp_ntz"),
    )


def to_integer(text: Column) -> Column:
    """The BIGINT value of integer text, or null."""
    return F.when(
        F.coalesce(text.rlike(INTEGER_PATTERN), F.lit(False)), text.try_cast("bigint")
    )
