"""Cluster postal codes by their distribution of vehicle makes.

Uses k-means weighted by vehicle count. Feature vectors and centroids stay in DataFrames with one
row per make, so neither the makes nor the postal codes have to fit in memory on one machine.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plugbook.operators.joins import lookup_join
from plugbook.operators.ranking import count_by, order_by_count_desc, top_k
from plugbook.workspace import SizedFrame, checkpoint, checkpoint_and_measure

MIN_IMPROVEMENT = 0.02
# Products are summed as fixed-point integers at this scale. The sum is then order-independent, so
# postal codes with identical make distributions get exactly equal distances.
_FIXED_POINT_SCALE = 2.0**52


class _Centroids(NamedTuple):
    """K-means centroids. `table` has vehicle counts per make and segment; the dicts omit empty segments."""

    table: SizedFrame
    cars: dict[int, float]
    squared_length: dict[int, float]

    def explained(self) -> float:
        """Return the weighted sum of squared centroid norms; the cost is the total sum of squares minus this."""
        return sum(
            self.cars[segment] * self.squared_length[segment] for segment in self.cars
        )


def postal_market_segments(vehicles: DataFrame, segments: int = 6) -> DataFrame:
    """Return each postal code with its `num_cars` and a `segment` from 1 to `segments`.

    Centroids are initialised from the postal codes with the most vehicles. Iteration stops once the
    relative decrease in the weighted within-cluster sum of squares is at most `MIN_IMPROVEMENT`.
    """
    counts = count_by(
        vehicles.dropna(subset=["postal_code", "make"]), ["postal_code", "make"], "cars"
    )
    make_counts = checkpoint(
        counts.withColumn(
            "num_cars", F.sum("cars").over(Window.partitionBy("postal_code"))
        )
    )
    postal_codes = make_counts.select("postal_code", "num_cars").distinct()
    total_sum_of_squares = make_counts.agg(
        F.sum(F.pow("cars", 2) / F.col("num_cars"))
    ).collect()[0][0]
    if total_sum_of_squares is None:
        return postal_codes.withColumn("segment", F.lit(1))

    seed_codes = top_k(
        postal_codes,
        segments,
        order_by_count_desc("num_cars", ["postal_code"]),
        "segment",
    ).drop("num_cars")
    centroids = _compute_centroids(
        make_counts.join(F.broadcast(seed_codes), "postal_code"), segments
    )
    cost = None
    while True:
        centroids = _compute_centroids(
            _assign_segments(make_counts, centroids), segments
        )
        previous_cost = cost
        cost = total_sum_of_squares - centroids.explained()
        if previous_cost is not None and cost >= previous_cost - MIN_IMPROVEMENT * abs(
            previous_cost
        ):
            return (
                _assign_segments(make_counts, centroids)
                .select("postal_code", "num_cars", "segment")
                .distinct()
            )


def _compute_centroids(assignments: DataFrame, segments: int) -> _Centroids:
    segment_ids = range(1, segments + 1)
    cars_per_segment = [
        F.sum(F.when(F.col("segment") == segment, F.col("cars")).otherwise(0))
        for segment in segment_ids
    ]
    centroid_table = checkpoint_and_measure(
        assignments.groupBy("make").agg(
            *(cars.alias(f"cars_{n}") for n, cars in zip(segment_ids, cars_per_segment))
        )
    )
    segment_stats = centroid_table.frame.agg(
        *(
            F.array(F.sum(f"cars_{n}"), F.sum(F.pow(f"cars_{n}", 2)))
            for n in segment_ids
        )
    ).collect()[0]
    non_empty_segments = {
        segment: (cars, sum_of_squares)
        for segment, (cars, sum_of_squares) in zip(segment_ids, segment_stats)
        if cars
    }
    return _Centroids(
        centroid_table,
        {segment: cars for segment, (cars, _) in non_empty_segments.items()},
        {
            segment: sum_of_squares / cars**2
            for segment, (cars, sum_of_squares) in non_empty_segments.items()
        },
    )


def _assign_segments(make_counts: DataFrame, centroids: _Centroids) -> DataFrame:
    """Add the nearest centroid's `segment`. Distances omit the vector's own norm, which is the same for all centroids."""
    make_share = F.col("cars") / F.col("num_cars")
    postal_code_window = Window.partitionBy("postal_code")
    distances = []
    for segment, cars in centroids.cars.items():
        product = make_share * F.coalesce(f"cars_{segment}", F.lit(0)) / cars
        dot_product = (
            F.sum((product * _FIXED_POINT_SCALE).cast("bigint")).over(
                postal_code_window
            )
            / _FIXED_POINT_SCALE
        )
        distance = centroids.squared_length[segment] - 2 * dot_product
        distances.append(
            F.struct(distance.alias("distance"), F.lit(segment).alias("segment"))
        )
    nearest_segment = F.array_min(F.array(*distances))["segment"]
    return lookup_join(make_counts, centroids.table, ["make"]).select(
        *make_counts.columns, nearest_segment.alias("segment")
    )
