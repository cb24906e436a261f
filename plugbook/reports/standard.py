"""The four standard reports and their underlying aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plugbook.operators.ranking import (
    count_by,
    first_per_group,
    order_by_count_desc,
    top_k,
)
from plugbook.schema import MAKE_MODEL_KEY


def row_count(vehicles: DataFrame) -> DataFrame:
    """Return a single row with the row count as `table_rows`. On Parquet, this reads no column data."""
    return vehicles.agg(F.count("*").alias("table_rows"))


def cars_per_city(vehicles: DataFrame) -> DataFrame:
    """Count cars per city name, sorted by descending count. Same-named cities in different states are combined."""
    return count_by(vehicles, ["city"], "num_electric_cars").orderBy(
        order_by_count_desc("num_electric_cars", ["city"])
    )


def cars_by_model_year(vehicles: DataFrame) -> DataFrame:
    """Count cars per model year, sorted by descending count rather than by year."""
    return count_by(vehicles, ["model_year"], "num_cars").orderBy(
        order_by_count_desc("num_cars", ["model_year"])
    )


def vehicle_popularity(vehicles: DataFrame) -> DataFrame:
    """Count registrations per make and model, across all model years."""
    return count_by(vehicles, MAKE_MODEL_KEY, "popularity")


def postal_vehicle_popularity(vehicles: DataFrame) -> DataFrame:
    """Count registrations per postal code, make and model."""
    return count_by(vehicles, ["postal_code", *MAKE_MODEL_KEY], "popularity")


def top_k_vehicles(vehicle_counts: DataFrame, k: int = 3) -> DataFrame:
    """Return the top `k` vehicles from pre-aggregated counts, with their rank as `place`. Ties never add rows."""
    return top_k(vehicle_counts, k, order_by_count_desc("popularity", MAKE_MODEL_KEY))


def postal_leaders(vehicle_counts: DataFrame) -> DataFrame:
    """Return exactly one top vehicle per postal code from pre-aggregated counts."""
    return first_per_group(
        vehicle_counts,
        ["postal_code"],
        order_by_count_desc("popularity", MAKE_MODEL_KEY),
    )


def top_vehicles(vehicles: DataFrame, k: int = 3) -> DataFrame:
    """Return the `k` most popular vehicles."""
    return top_k_vehicles(vehicle_popularity(vehicles), k)


def top_vehicle_by_postal_code(vehicles: DataFrame) -> DataFrame:
    """Return the most popular vehicle in each postal code."""
    return postal_leaders(postal_vehicle_popularity(vehicles))
