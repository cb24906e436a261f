"""Reports by state, county, city, district and utility.

Each report aggregates first, so window functions process one row per group rather than one per car.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plugbook.functions.text import strip_white_space
from plugbook.operators.components import connected_components
from plugbook.operators.joins import union_all
from plugbook.operators.ranking import count_by
from plugbook.schema import (
    BATTERY_ONLY,
    CITY_KEY,
    COUNTY_KEY,
    NOT_ASSESSED,
    PLUG_IN_HYBRID,
    QUALIFIES,
    RANGE_TOO_SHORT,
    MAKE_MODEL_KEY,
)
from plugbook.workspace import checkpoint, create_local_frame

UTILITY_SEPARATOR = r"\|"


def roll_up(
    df: DataFrame, keys: Sequence[str], count_col: str, *extra_aggs: Column
) -> DataFrame:
    """Sum `count_col` at every rollup level of `keys`, from the finest grain to the grand total ("all").

    Only `level` distinguishes a subtotal from a null key. The "all" row is returned even for empty input.
    """
    zero_row = create_local_frame(df.sparkSession, [(0,)], f"{count_col} bigint")
    level = F.element_at(
        F.lit([*reversed(keys), "all"]), F.bit_count(F.grouping_id()) + 1
    )
    totals = (
        union_all([df, zero_row])
        .rollup(*keys)
        .agg(level.alias("level"), F.sum(count_col).alias(count_col), *extra_aggs)
    )
    return totals.filter((F.col(count_col) > 0) | (F.col("level") == "all")).select(
        "level", *totals.drop("level").columns
    )


def cars_by_region_rollup(vehicles: DataFrame) -> DataFrame:
    """Count cars by state, county and city, with subtotals. Cities that share a name are counted separately."""
    keys = [*COUNTY_KEY, "city"]
    return roll_up(
        count_by(vehicles, keys, "num_electric_cars"), keys, "num_electric_cars"
    )


def top_vehicles_per_city(vehicles: DataFrame, max_rank: int = 3) -> DataFrame:
    """Return each city's top vehicles with their share of the city total. Tied vehicles get the same rank."""
    city_window = Window.partitionBy(*CITY_KEY)
    ranked = count_by(vehicles, [*CITY_KEY, *MAKE_MODEL_KEY], "popularity").withColumns(
        {
            "place": F.rank().over(city_window.orderBy(F.desc("popularity"))),
            "share": F.col("popularity") / F.sum("popularity").over(city_window),
        }
    )
    return ranked.filter(F.col("place") <= max_rank)


def county_model_year_growth(vehicles: DataFrame) -> DataFrame:
    """Count cars per county and model year, with a running total and the year-over-year growth factor."""
    counts = count_by(
        vehicles.filter(F.col("model_year").isNotNull()),
        [*COUNTY_KEY, "model_year"],
        "num_cars",
    )
    county_window = Window.partitionBy(*COUNTY_KEY).orderBy("model_year")
    is_consecutive_year = F.lag("model_year").over(county_window).cast(
        "bigint"
    ) + 1 == F.col("model_year")
    return counts.withColumns(
        {
            "cumulative_cars": F.sum("num_cars").over(county_window),
            "growth_factor": F.when(
                is_consecutive_year,
                F.col("num_cars") / F.lag("num_cars").over(county_window),
            ),
        }
    )


def district_eligibility_mix(vehicles: DataFrame) -> DataFrame:
    """Count cars in each legislative district by vehicle type and clean-fuel eligibility.

    `qualifying_share` is the fraction of assessed cars that qualify, or null if none were assessed.
    """
    vehicle_type = F.col("electric_vehicle_type")
    eligibility = F.col("cafv_eligibility")
    counts = vehicles.groupBy("state", "legislative_district").agg(
        F.count("*").alias("num_cars"),
        F.count_if(vehicle_type == BATTERY_ONLY).alias("battery_cars"),
        F.count_if(vehicle_type == PLUG_IN_HYBRID).alias("hybrid_cars"),
        F.count_if(eligibility == QUALIFIES).alias("qualifying_cars"),
        F.count_if(eligibility == RANGE_TOO_SHORT).alias("short_range_cars"),
        F.count_if(eligibility == NOT_ASSESSED).alias("unassessed_cars"),
    )
    assessed_count = F.col("qualifying_cars") + F.col("short_range_cars")
    return counts.withColumn(
        "qualifying_share", F.try_divide("qualifying_cars", assessed_count)
    )


def cars_per_utility(vehicles: DataFrame) -> DataFrame:
    """Count the cars that each utility may serve, splitting the pipe-delimited `electric_utility` column.

    `sole_cars` counts cars that list no other utility. `apportioned_cars` splits each car evenly across its utilities.
    """
    counts = count_by(vehicles, ["electric_utility"], "cars")
    utility_names = F.transform(
        F.split("electric_utility", UTILITY_SEPARATOR), strip_white_space
    )
    # With a plain explode, Spark pushes a non-empty filter below the aggregation, repeating the split for every car.
    exploded = counts.select(
        "cars", F.array_remove(F.array_distinct(utility_names), "").alias("utilities")
    ).select(
        "cars",
        F.size("utilities").alias("sharers"),
        F.explode_outer("utilities").alias("utility"),
    )
    return (
        exploded.dropna(subset=["utility"])
        .groupBy("utility")
        .agg(
            F.sum("cars").alias("num_cars"),
            F.sum(F.when(F.col("sharers") == 1, F.col("cars")).otherwise(0)).alias(
                "sole_cars"
            ),
            F.sum(F.col("cars") / F.col("sharers")).alias("apportioned_cars"),
        )
    )


def linked_place_groups(vehicles: DataFrame, min_percent: int = 5) -> DataFrame:
    """Group postal codes into connected components linked by shared cities.

    Within a group, the city and postal code reports cover the same cars. A city is linked to a postal
    code only if it has at least `min_percent` percent of that code's rows, so outlier addresses create
    no links. `group_id` is the minimum postal code in the group.
    """
    keys = ["postal_code", *CITY_KEY]
    counts = checkpoint(count_by(vehicles.dropna(subset=keys), keys, "cars"))
    postal_totals = counts.groupBy("postal_code").agg(F.sum("cars").alias("code_cars"))
    links = counts.join(postal_totals, "postal_code").filter(
        F.col("cars") * 100 >= F.col("code_cars") * min_percent
    )

    # Linking a city's postal codes to its minimum code connects them without generating all pairwise edges.
    min_codes = links.groupBy(*CITY_KEY).agg(F.min("postal_code").alias("a"))
    edges = links.join(min_codes, list(CITY_KEY)).select(
        "a", F.col("postal_code").alias("b")
    )
    components = connected_components(edges).withColumnRenamed("node", "postal_code")
    members = checkpoint(
        postal_totals.join(components, "postal_code", "left").withColumn(
            "component", F.coalesce("component", "postal_code")
        )
    )
    groups = members.groupBy("component").agg(
        F.min("postal_code").alias("group_id"),
        F.count("*").alias("group_codes"),
        F.sum("code_cars").alias("group_cars"),
    )
    return members.join(groups, "component").select(
        "postal_code", "group_id", "group_codes", "group_cars"
    )
