"""Place charging hubs with weighted k-means on registered locations, treating degrees as planar coordinates."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plugbook.reports.maps import valid_locations
from plugbook.workspace import create_local_frame, checkpoint_and_measure

TOLERANCE_DEGREES = 0.005
SITE_SCHEMA = "site_id int, longitude double, latitude double, num_cars bigint"
_SEEDING_ATTEMPTS = 8
_SEEDING_STEPS = 30


class _Clusters(NamedTuple):
    """The non-empty clusters: their centres, mean car positions, car counts and total cost."""

    centres: np.ndarray
    means: np.ndarray
    cars: list[int]
    cost: float


def charging_site_centres(
    vehicles: DataFrame, sites: int = 20, seed: int = 0
) -> DataFrame:
    """Return `sites` cluster centres, each at the centroid of the cars nearest to it.

    Each iteration is a single aggregation of the distinct points into `sites` rows. To converge
    quickly, the centres are initialized from a one-degree grid, which has at most 65,341 cells
    worldwide. `POINT (0 0)` is a placeholder and is excluded.
    """
    locations_df = valid_locations(vehicles).filter(
        (F.col("longitude") != 0) | (F.col("latitude") != 0)
    )
    points = checkpoint_and_measure(
        locations_df.groupBy("longitude", "latitude").agg(
            F.sum("num_cars").alias("cars")
        )
    )
    if not points.rows:
        return create_local_frame(vehicles.sparkSession, [], SITE_SCHEMA)

    initializations = _init_centres(points.frame, sites, np.random.default_rng(seed))
    clusters = min(
        (_assign_clusters(points.frame, centres) for centres in initializations),
        key=lambda candidate: candidate.cost,
    )
    # Each iteration lowers the cost, by reseeding empty clusters at the highest-cost points or moving centres to their means.
    while True:
        num_empty = min(sites, points.rows) - len(clusters.centres)
        if num_empty and len(
            new_centres := _find_highest_cost_points(
                points.frame, clusters.centres, num_empty
            )
        ):
            clusters = _assign_clusters(
                points.frame, np.vstack([clusters.centres, new_centres])
            )
        elif (
            np.linalg.norm(clusters.means - clusters.centres, axis=1).max()
            > TOLERANCE_DEGREES
        ):
            clusters = _assign_clusters(points.frame, clusters.means)
        else:
            break

    ranked_sites = sorted(zip(clusters.cars, clusters.centres.tolist()), reverse=True)
    rows = [
        (site_id, *centre, cars)
        for site_id, (cars, centre) in enumerate(ranked_sites, start=1)
    ]
    return create_local_frame(vehicles.sparkSession, rows, SITE_SCHEMA)


def _with_nearest_centre(points_df: DataFrame, centres: np.ndarray) -> DataFrame:
    sq_distances_sql = ", ".join(
        f"pow(longitude - {x!r}D, 2) + pow(latitude - {y!r}D, 2)"
        for x, y in centres.tolist()
    )
    distances_df = points_df.withColumn("squares", F.expr(f"array({sq_distances_sql})"))
    min_sq_distance = F.array_min("squares")
    return distances_df.withColumns(
        {
            "centre": F.array_position("squares", min_sq_distance) - 1,
            "cost": min_sq_distance * F.col("cars"),
        }
    )


def _cluster_aggregates() -> list[Column]:
    means = [
        (F.sum(F.col(axis) * F.col("cars")) / F.sum("cars")).alias(axis)
        for axis in ("longitude", "latitude")
    ]
    return [*means, F.sum("cars").alias("cars")]


def _assign_clusters(points_df: DataFrame, centres: np.ndarray) -> _Clusters:
    rows = (
        _with_nearest_centre(points_df, centres)
        .groupBy("centre")
        .agg(*_cluster_aggregates(), F.sum("cost").alias("cost"))
        .collect()
    )
    return _Clusters(
        centres[[row.centre for row in rows]],
        np.array([(row.longitude, row.latitude) for row in rows]),
        [row.cars for row in rows],
        sum(row.cost for row in rows),
    )


def _find_highest_cost_points(
    points_df: DataFrame, centres: np.ndarray, count: int
) -> np.ndarray:
    ranked_df = (
        _with_nearest_centre(points_df, centres)
        .filter(F.col("cost") > 0)
        .orderBy(F.desc("cost"), "longitude", "latitude")
    )
    return np.array(ranked_df.select("longitude", "latitude").take(count))


def _init_centres(
    points_df: DataFrame, sites: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return candidate initializations: the densest grid cells' centroids and the best of several k-means++ runs on all cells."""
    cells = (
        points_df.groupBy(
            F.floor("longitude").alias("x"), F.floor("latitude").alias("y")
        )
        .agg(*_cluster_aggregates())
        .collect()
    )
    cells.sort(key=lambda cell: (-cell.cars, cell.x, cell.y))
    positions = np.array([(cell.longitude, cell.latitude) for cell in cells])
    if len(cells) <= sites:
        return [positions]
    weights = np.array([cell.cars for cell in cells], dtype=float)
    attempts = [
        _cluster_cells(positions, weights, sites, rng) for _ in range(_SEEDING_ATTEMPTS)
    ]
    return [
        positions[:sites],
        min(
            attempts,
            key=lambda centres: weights
            @ _squared_distances(positions, centres).min(axis=1),
        ),
    ]


def _cluster_cells(
    positions: np.ndarray, weights: np.ndarray, sites: int, rng: np.random.Generator
) -> np.ndarray:
    centres = rng.choice(positions, size=1, p=weights / weights.sum())
    while len(centres) < sites:
        costs = weights * _squared_distances(positions, centres).min(axis=1)
        centres = np.vstack([centres, rng.choice(positions, p=costs / costs.sum())])
    for _ in range(_SEEDING_STEPS):
        labels = _squared_distances(positions, centres).argmin(axis=1)
        for label in np.unique(labels):
            centres[label] = np.average(
                positions[labels == label], axis=0, weights=weights[labels == label]
            )
    return centres


def _squared_distances(positions: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((positions[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
