"""Parse and convert coordinates in WKT `POINT (longitude latitude)` strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# The regex enforces the 180 and 90 degree bounds, so they are exact for any number of decimal places.
_LONGITUDE = r"-?0*(?:180(?:\.0+)?|(?:1[0-7][0-9]|[0-9]{1,2})(?:\.[0-9]+)?)"
_LATITUDE = r"-?0*(?:90(?:\.0+)?|[0-8]?[0-9](?:\.[0-9]+)?)"
VALID_POINT = rf"\APOINT \(({_LONGITUDE}) ({_LATITUDE})\)\z"


def is_valid_point(location: Column) -> Column:
    """Return whether `location` is a well-formed point within bounds, or null for null input."""
    return location.rlike(VALID_POINT)


def parse_coordinates(location: Column) -> tuple[Column, Column]:
    """Extract longitude and latitude as raw strings. Both are null if the point is invalid."""
    is_valid = is_valid_point(location)
    return (
        F.when(is_valid, F.regexp_extract(location, VALID_POINT, 1)),
        F.when(is_valid, F.regexp_extract(location, VALID_POINT, 2)),
    )


def floor_to_tenths(degrees: Column) -> Column:
    """Return floor(10 * `degrees`) for a decimal string.

    Operates on the digits, because floating-point error would put a value such as 28.3 in the wrong bin.
    """
    integer_part = F.regexp_extract(degrees, r"[0-9]+", 0).cast("int")
    first_decimal = F.regexp_extract(degrees, r"\.([0-9])", 1).try_cast("int")
    tenths = integer_part * 10 + F.coalesce(first_decimal, F.lit(0))
    has_remainder = degrees.rlike(r"\.[0-9]0*+[1-9]").cast("int")
    return F.when(degrees.startswith("-"), -tenths - has_remainder).otherwise(tenths)


def to_cartesian(longitude: Column, latitude: Column) -> dict[str, Column]:
    """Convert to Earth-centred x, y and z in kilometres, avoiding discontinuities at the antimeridian and poles."""
    lon = F.radians(longitude)
    lat = F.radians(latitude)
    return {
        "x": EARTH_RADIUS_KM * F.cos(lat) * F.cos(lon),
        "y": EARTH_RADIUS_KM * F.cos(lat) * F.sin(lon),
        "z": EARTH_RADIUS_KM * F.sin(lat),
    }
