"""Approximate aggregations and sampling for quick exploration of large tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plugbook.operators.ranking import count_by
from plugbook.operators.sampling import stratified_sample
from plugbook.reports.regions import roll_up
from plugbook.schema import COUNTY_KEY, MAKE_MODEL_KEY, VEHICLE_ID

# 2^14 HyperLogLog registers give a standard error of 0.8%.
HLL_REGISTER_BITS = 14
# A percentile's rank error is at most the group size divided by this value.
PERCENTILE_ACCURACY = 2000
PERCENTILES = (10, 25, 50, 75, 90)


def approx_distinct_vehicles(extracts: DataFrame) -> DataFrame:
    """Estimate the number of distinct vehicle IDs across all extracts per county, per state and overall.

    Per-county HyperLogLog sketches are merged into the higher levels, so raw IDs are never shuffled.
    A vehicle that moved is counted in each of its regions, but only once in their parent total.
    """
    county_sketches = (
        extracts.filter(F.col(VEHICLE_ID).isNotNull())
        .groupBy(*COUNTY_KEY)
        .agg(
            F.count("*").alias("num_rows"),
            F.hll_sketch_agg(VEHICLE_ID, HLL_REGISTER_BITS).alias("ids"),
        )
    )
    return roll_up(
        county_sketches,
        COUNTY_KEY,
        "num_rows",
        F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("vehicles"),
    )


def popular_vehicle_years(
    vehicles: DataFrame, inverse_min_share: int = 200
) -> DataFrame:
    """Return the make, model and year combinations that account for at least 1/`inverse_min_share` of all rows.

    The counts are exact: partial aggregation emits one count per combination per task, which
    shuffles no more data than a frequency sketch would.
    """
    total_rows = vehicles.agg(F.count("*")).scalar()
    return count_by(vehicles, [*MAKE_MODEL_KEY, "model_year"], "popularity").filter(
        F.col("popularity") * inverse_min_share >= total_rows
    )


def approx_range_quantiles(
    vehicles: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of known electric range per vehicle type and model year, using mergeable sketches."""
    keys = ["electric_vehicle_type", "model_year"]
    quantiles = F.percentile_approx(
        "electric_range",
        [percent / 100 for percent in percentiles],
        PERCENTILE_ACCURACY,
    )
    range_stats = (
        vehicles.filter(F.col("electric_range") > 0)
        .groupBy(*keys)
        .agg(F.count("*").alias("assessed_cars"), quantiles.alias("miles"))
    )
    by_percentile = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "miles")
    ).alias("percentile", "range_miles")
    return range_stats.select("*", by_percentile).select(
        *keys, "percentile", "assessed_cars", "range_miles"
    )


def stratified_vehicle_sample(
    vehicles: DataFrame, inverse_fraction: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a random sample stratified by model year, with weights that sum to the table's row count."""
    return stratified_sample(vehicles, "model_year", inverse_fraction, seed)
