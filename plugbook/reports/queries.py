"""Entry points that run the reports on the datasets in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plugbook.reports import estimates, makes, maps, regions, standard
from plugbook.sources.datasets import EXTRACTS, VEHICLES


def cars_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the electric cars in each city."""
    return standard.cars_per_city(VEHICLES.read(spark, data_dir))


def top_3_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three most popular vehicles."""
    return standard.top_vehicles(VEHICLES.read(spark, data_dir), k=3)


def top_vehicle_by_postal_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most popular vehicle in each postal code."""
    return standard.top_vehicle_by_postal_code(VEHICLES.read(spark, data_dir))


def cars_by_model_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cars per model year."""
    return standard.cars_by_model_year(VEHICLES.read(spark, data_dir))


def vehicle_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registrations per make and model."""
    return standard.vehicle_popularity(VEHICLES.read(spark, data_dir))


def postal_vehicle_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registrations per postal code, make and model."""
    return standard.postal_vehicle_popularity(VEHICLES.read(spark, data_dir))


def table_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored registrations."""
    return standard.row_count(VEHICLES.read(spark, data_dir))


def cars_by_region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cars by state, county and city, with subtotals."""
    return regions.cars_by_region_rollup(VEHICLES.read(spark, data_dir))


def top_vehicles_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top three vehicles in each city, including ties."""
    return regions.top_vehicles_per_city(VEHICLES.read(spark, data_dir))


def county_model_year_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each county's growth in car count by model year."""
    return regions.county_model_year_growth(VEHICLES.read(spark, data_dir))


def district_eligibility_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cars in each legislative district by vehicle type and clean-fuel eligibility."""
    return regions.district_eligibility_mix(VEHICLES.read(spark, data_dir))


def cars_per_utility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cars that each electric utility may serve."""
    return regions.cars_per_utility(VEHICLES.read(spark, data_dir))


def linked_place_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group postal codes into connected components linked by shared cities."""
    return regions.linked_place_groups(VEHICLES.read(spark, data_dir))


def make_share_by_model_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each make's share of a model year with its share of the previous year."""
    return makes.make_share_by_model_year(VEHICLES.read(spark, data_dir))


def range_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize known electric range and MSRP values per make, model and year."""
    return makes.range_by_vehicle(VEHICLES.read(spark, data_dir))


def location_grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cars per latitude/longitude grid cell."""
    return maps.location_grid_density(VEHICLES.read(spark, data_dir))


def cars_within_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cars within 5 km of each location."""
    return maps.cars_within_radius(VEHICLES.read(spark, data_dir))


def approx_distinct_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct vehicles across all extracts per county, per state and overall."""
    return estimates.approx_distinct_vehicles(EXTRACTS.read(spark, data_dir))


def approx_popular_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the make, model and year combinations with at least 0.5% of all cars."""
    return estimates.popular_vehicle_years(VEHICLES.read(spark, data_dir))


def approx_range_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate electric range percentiles per vehicle type and model year."""
    return estimates.approx_range_quantiles(VEHICLES.read(spark, data_dir))


def stratified_vehicle_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a weighted 5% sample stratified by model year."""
    return estimates.stratified_vehicle_sample(VEHICLES.read(spark, data_dir))
