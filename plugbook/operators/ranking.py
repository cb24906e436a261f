"""Grouped counts, ranking and top-k selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[str], count_col: str) -> DataFrame:
    """Count rows grouped by `keys`, including groups with null keys."""
    return df.groupBy(*keys).agg(F.count("*").alias(count_col))


def order_by_count_desc(count_col: str, keys: Sequence[str]) -> list[Column]:
    """Return a deterministic sort order: count descending, then `keys` ascending with nulls last."""
    return [F.desc(count_col), *(F.asc_nulls_last(key) for key in keys)]


def top_k(
    df: DataFrame, k: int, order_by: Sequence[Column], rank_col: str = "place"
) -> DataFrame:
    """Return the first `k` rows by `order_by`, ranked from 1. Each task emits only its local top `k`."""
    top_rows = df.orderBy(*order_by).limit(k)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    )


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group, sorted by `order_by`.

    Spark also applies the limit before the shuffle, so a hot key shuffles only one row per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number)
        .filter(F.col("_position") == 1)
        .drop("_position")
    )
