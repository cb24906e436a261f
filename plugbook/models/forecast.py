"""Forecast fleet sizes from the time series of extracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plugbook.operators.periods import PeriodIndex
from plugbook.operators.ranking import count_by
from plugbook.schema import COUNTY_KEY, EXTRACT_DATE

MIN_EXTRACTS = 3


def county_fleet_forecast(extracts_df: DataFrame) -> DataFrame:
    """Return each county's car count in the latest extract, a backtest of it, and the next-period forecast.

    The model is a least-squares linear trend per county, clipped at zero; a few quarterly data
    points cannot support anything more complex. It needs only two sums per county, and a county
    missing from an extract counts as zero. With fewer than three extracts no backtest is possible,
    and the result is empty.
    """
    periods = PeriodIndex(extracts_df, EXTRACT_DATE)
    latest_period = max(len(periods), MIN_EXTRACTS)
    series_df = periods.number(
        count_by(extracts_df, [EXTRACT_DATE, *COUNTY_KEY], "cars")
    )
    return (
        series_df.filter(F.lit(len(periods) >= MIN_EXTRACTS))
        .groupBy(*COUNTY_KEY)
        .agg(
            F.sum(
                F.when(F.col("period") == latest_period, F.col("cars")).otherwise(0)
            ).alias("latest_cars"),
            _predict_next_period(latest_period - 1).alias("backtest_cars"),
            _predict_next_period(latest_period).alias("forecast_cars"),
        )
    )


def _predict_next_period(num_periods: int) -> Column:
    """Return an aggregate expression that fits a line to periods 1 to `num_periods` and predicts the next period."""
    cars = F.when(F.col("period") <= num_periods, F.col("cars")).otherwise(0)
    mean_period = (num_periods + 1) / 2
    slope = F.sum((F.col("period") - mean_period) * cars) / (
        num_periods * (num_periods**2 - 1) / 12
    )
    return F.greatest(F.sum(cars) / num_periods + slope * mean_period, F.lit(0.0))
