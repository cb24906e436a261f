"""Geospatial reports. Many cars share a location, so each distinct location string is parsed only once."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plugbook.functions.geo import (
    EARTH_RADIUS_KM,
    parse_coordinates,
    to_cartesian,
    floor_to_tenths,
)
from plugbook.operators.neighbours import sum_weights_within_distance
from plugbook.operators.ranking import count_by


def cars_per_location(vehicles: DataFrame) -> DataFrame:
    """Count cars per distinct location, adding `longitude` and `latitude` as strings (null if invalid)."""
    longitude, latitude = parse_coordinates(F.col("vehicle_location"))
    locations = count_by(vehicles, ["vehicle_location"], "num_cars")
    return locations.withColumns({"longitude": longitude, "latitude": latitude})


def valid_locations(vehicles: DataFrame) -> DataFrame:
    """Return the valid locations from `cars_per_location`, with coordinates cast to double."""
    # Referencing the count prevents predicate pushdown below the aggregation, so the regex runs once per location.
    is_valid = F.when(F.col("num_cars") > 0, F.col("longitude")).isNotNull()
    points = cars_per_location(vehicles).filter(is_valid)
    return points.withColumns(
        {name: F.col(name).cast("double") for name in ("longitude", "latitude")}
    )


def location_grid_density(vehicles: DataFrame) -> DataFrame:
    """Count cars per 0.1-degree grid cell. Missing and invalid locations are grouped in the null cell."""
    cell_x = floor_to_tenths(F.col("longitude"))
    cell_y = floor_to_tenths(F.col("latitude"))
    cells = cars_per_location(vehicles).groupBy(
        cell_x.alias("cell_x"), cell_y.alias("cell_y")
    )
    return cells.agg(F.sum("num_cars").alias("num_cars"))


def cars_within_radius(vehicles: DataFrame, radius_km: float = 5.0) -> DataFrame:
    """Count the cars at each valid location and all cars within a great-circle distance of `radius_km`."""
    points = valid_locations(vehicles).withColumns(
        to_cartesian(F.col("longitude"), F.col("latitude"))
    )
    chord_km = (
        2 * EARTH_RADIUS_KM * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2)
    )
    nearby_counts = sum_weights_within_distance(
        points.drop("longitude", "latitude"), "num_cars", chord_km, "nearby_cars"
    )
    return nearby_counts.select("vehicle_location", "num_cars", "nearby_cars")
