"""Convert timestamps to UTC calendar dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of `timestamp`. Unlike `to_date`, this ignores the session time zone."""
    micros = F.unix_micros(timestamp)
    midnight_micros = micros - F.pmod(micros, F.lit(MICROS_PER_DAY))
    return F.date_from_unix_date(
        F.call_function("div", midnight_micros, F.lit(MICROS_PER_DAY)).cast("int")
    )


def utc_month(timestamp: Column) -> Column:
    """Return the first day of the UTC month of `timestamp`."""
    return F.trunc(utc_date(timestamp), "month")
