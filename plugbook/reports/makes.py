"""Reports by make, model and model year."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plugbook.operators.joins import null_safe_join
from plugbook.operators.ranking import count_by
from plugbook.schema import MAKE_MODEL_KEY


def make_share_by_model_year(vehicles: DataFrame) -> DataFrame:
    """Compute each make's share of every model year and of the previous year.

    `previous_share` is 0 if the make had no cars in the previous year, and null if no make did.
    """
    counts = count_by(
        vehicles.filter(F.col("model_year").isNotNull()),
        ["model_year", "make"],
        "num_cars",
    )
    totals = counts.groupBy("model_year").agg(F.sum("num_cars").alias("year_cars"))
    next_year = F.try_add("model_year", F.lit(1)).alias("model_year")
    previous_totals = totals.select(
        next_year, F.col("year_cars").alias("earlier_year_cars")
    )

    make_window = Window.partitionBy("make").orderBy("model_year")
    is_consecutive_year = F.lag("model_year").over(make_window).cast(
        "bigint"
    ) + 1 == F.col("model_year")
    previous_count = F.when(
        is_consecutive_year, F.lag("num_cars").over(make_window)
    ).otherwise(0)
    counts_with_totals = counts.withColumn("earlier_cars", previous_count).join(
        totals, "model_year"
    )
    return null_safe_join(
        counts_with_totals, previous_totals, ["model_year"], "left"
    ).select(
        "model_year",
        "make",
        "num_cars",
        (F.col("num_cars") / F.col("year_cars")).alias("share"),
        (F.col("earlier_cars") / F.col("earlier_year_cars")).alias("previous_share"),
    )


def range_by_vehicle(vehicles: DataFrame) -> DataFrame:
    """Summarize electric range and MSRP per make, model and year, ignoring zeros, which mean unknown.

    The median is exact. It is computed from a histogram, so the cost per group scales with the
    number of distinct range values rather than the number of rows.
    """
    keys = [*MAKE_MODEL_KEY, "model_year"]
    known_range = F.when(F.col("electric_range") > 0, F.col("electric_range"))
    known_msrp = F.when(F.col("base_msrp") > 0, F.col("base_msrp").cast("double"))
    histogram = vehicles.groupBy(*keys, known_range.alias("miles")).agg(
        F.count("*").alias("cars"),
        F.count(known_msrp).alias("priced_cars"),
        F.sum(known_msrp).alias("price_total"),
    )
    return histogram.groupBy(*keys).agg(
        F.sum("cars").alias("num_cars"),
        F.sum(F.when(F.col("miles").isNotNull(), F.col("cars")).otherwise(0)).alias(
            "assessed_cars"
        ),
        F.min("miles").alias("min_range"),
        F.percentile("miles", 0.5, F.col("cars")).alias("median_range"),
        F.max("miles").alias("max_range"),
        F.try_divide(F.sum("price_total"), F.sum("priced_cars")).alias("mean_msrp"),
    )
