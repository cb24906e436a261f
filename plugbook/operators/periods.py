"""Map a table's distinct dates to consecutive period numbers, so the previous date is `period - 1`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plugbook.workspace import create_local_frame


class PeriodIndex:
    """A 1-based chronological index of the distinct dates in a column.

    There is at most one entry per calendar day regardless of table size, so the dates are collected
    to the driver and broadcast.
    """

    def __init__(self, df: DataFrame, date_column: str) -> None:
        distinct_days = (
            df.select(F.unix_date(date_column).alias("day"))
            .dropna()
            .distinct()
            .collect()
        )
        self._days = sorted(row.day for row in distinct_days)
        self._spark = df.sparkSession
        self._date_column = date_column

    def __len__(self) -> int:
        return len(self._days)

    def dates(self) -> list[Column]:
        """Return the dates as literal columns, oldest first."""
        return [F.date_from_unix_date(F.lit(day)) for day in self._days]

    def number(self, df: DataFrame) -> DataFrame:
        """Replace the date column of `df` with its `period` number."""
        return df.join(self._calendar().drop("previous_date"), self._date_column).drop(
            self._date_column
        )

    def first_from(self, date: Column) -> Column:
        """Return the first period on or after `date`, or the last period plus one if there is none."""
        days = F.lit(self._days).cast("array<int>")
        return F.size(F.filter(days, lambda day: day < F.unix_date(date))) + 1

    def date(self, df: DataFrame) -> DataFrame:
        """Add the date and `previous_date` for each row's `period`. Rows with unknown periods are dropped."""
        return df.join(self._calendar(), "period")

    def _calendar(self) -> DataFrame:
        rows = zip(range(1, len(self) + 1), self._days, [None, *self._days])
        calendar = create_local_frame(
            self._spark, rows, "period int, day int, previous_day int"
        ).select(
            "period",
            F.date_from_unix_date("day").alias(self._date_column),
            F.date_from_unix_date("previous_day").alias("previous_date"),
        )
        return F.broadcast(calendar)
