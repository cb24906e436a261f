"""Entry points that run each model on the datasets in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plugbook.models import charging_sites, forecast, imputation, segments
from plugbook.sources.datasets import EXTRACTS, VEHICLES


def range_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the electric range for each make, model, year and type from the assessed vehicles."""
    return imputation.predict_range(VEHICLES.read(spark, data_dir))


def eligibility_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of clean-fuel eligibility for each make, model, year and type."""
    return imputation.predict_eligibility(VEHICLES.read(spark, data_dir))


def imputation_holdout_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the range and eligibility models on the holdout set."""
    return imputation.holdout_errors(VEHICLES.read(spark, data_dir))


def county_fleet_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each county's vehicle count in the next extract, with a backtest."""
    return forecast.county_fleet_forecast(EXTRACTS.read(spark, data_dir))


def charging_site_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute twenty candidate charging hub locations from vehicle locations."""
    return charging_sites.charging_site_centres(VEHICLES.read(spark, data_dir))


def postal_market_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster postal codes into six segments by their distribution of makes."""
    return segments.postal_market_segments(VEHICLES.read(spark, data_dir))
