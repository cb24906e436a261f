"""Sum the weights within a fixed radius of every point, without enumerating all neighbour pairs.

Space is partitioned into cubic grid cells as wide as the radius, and adjacent cells are paired. A
pair entirely within the radius is resolved with one addition, and one entirely outside it is pruned.
Other pairs are subdivided along each axis until they are resolved or both cells are leaves of a few
hundred points, which NumPy compares pairwise. In dense areas, only points near the radius boundary
are compared (the dual-tree method of Gray and Moore, "N-body problems in statistical learning", 2000).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plugbook.operators.joins import lookup_join, union_all
from plugbook.settings import SHUFFLE_PARTITIONS
from plugbook.workspace import checkpoint, checkpoint_and_measure

AXES = ("x", "y", "z")
MAX_SITES_PER_LEAF = 512
# Points that share a cell after this many subdivisions are merged into one site, which bounds the tree depth.
_FINEST_LEVEL = 32
_SETTLED = "settled"
_LEAVES = "leaves"
_OPEN = "open"


def sum_weights_within_distance(
    points: DataFrame, weight: str, radius: float, name: str
) -> DataFrame:
    """Add column `name` with the sum of `weight` over all points within `radius`, including the point itself.

    `points` must have the coordinate columns `x`, `y` and `z`. Distances are Euclidean.
    """
    scale = 2.0**_FINEST_LEVEL / radius
    finest_cell = F.struct(*(F.floor(F.col(axis) * scale).alias(axis) for axis in AXES))
    points_with_site = checkpoint(points.withColumn("site", finest_cell))
    sites = points_with_site.groupBy("site").agg(
        *(F.avg(axis).alias(axis) for axis in AXES), F.sum(weight).alias("weight")
    )
    sites = checkpoint(sites.withColumn("site_id", F.monotonically_increasing_id()))

    pairs_by_level = [_classify_cell_pairs(_adjacent_cell_pairs(sites), radius)]
    while not pairs_by_level[-1].filter(F.col("state") == _OPEN).isEmpty():
        pairs_by_level.append(
            _classify_cell_pairs(
                _subdivide_cell_pairs(pairs_by_level[-1], sites, len(pairs_by_level)),
                radius,
            )
        )

    pairs = union_all(pairs_by_level)
    site_cells = sites.withColumn(
        "cube",
        F.explode(F.array(*(_cell_key(level) for level in range(len(pairs_by_level))))),
    )
    partial_sums = _sum_resolved_pair_weights(pairs, site_cells).unionByName(
        _sum_leaf_pair_weights(pairs, site_cells, radius)
    )
    totals = partial_sums.groupBy("site_id").agg(F.sum("weight").alias(name))
    return points_with_site.join(
        sites.select("site", "site_id").join(totals, "site_id"), "site"
    ).drop("site", "site_id")


def _cell_key(level: int) -> Column:
    cell_coords = (
        F.shiftright(F.col("site")[axis], _FINEST_LEVEL - level).alias(axis)
        for axis in AXES
    )
    return F.struct(F.lit(level).alias("level"), *cell_coords)


def _aggregate_cells(sites: DataFrame, level: int) -> DataFrame:
    """Return the non-empty cells at `level`, each with its `parent` and a `node` struct of totals and bounding box."""
    cells = sites.groupBy(
        _cell_key(level).alias("cube"), _cell_key(max(level - 1, 0)).alias("parent")
    ).agg(
        F.count("*").alias("sites"),
        F.sum("weight").alias("weight"),
        F.struct(*(F.min(axis).alias(axis) for axis in AXES)).alias("low"),
        F.struct(*(F.max(axis).alias(axis) for axis in AXES)).alias("high"),
    )
    return cells.select(
        "parent", F.struct("cube", "sites", "weight", "low", "high").alias("node")
    )


def _adjacent_cell_pairs(sites: DataFrame) -> DataFrame:
    cells = _aggregate_cells(sites, 0).select("node")
    neighbours = cells.toDF("a")
    for axis in AXES:
        coord = F.col("a.cube")[axis]
        neighbours = neighbours.withColumn(
            axis, F.explode(F.sequence(coord - 1, coord + 1))
        )
    return neighbours.join(
        cells.toDF("b"), F.struct("a.cube.level", *AXES) == F.col("b.cube")
    )


def _subdivide_cell_pairs(pairs: DataFrame, sites: DataFrame, level: int) -> DataFrame:
    cells = _aggregate_cells(sites, level)
    parent_pairs = pairs.filter(F.col("state") == _OPEN).select("cube", "other")
    return parent_pairs.join(cells.toDF("cube", "a"), "cube").join(
        cells.toDF("other", "b"), "other"
    )


def _classify_cell_pairs(pairs: DataFrame, radius: float) -> DataFrame:
    """Prune node pairs (`a`, `b`) more than `radius` apart, and set `state` to settled, leaves or open for the rest."""
    a, b = F.col("a"), F.col("b")
    min_deltas = [
        F.expr(
            f"greatest(a.low.{axis} - b.high.{axis}, b.low.{axis} - a.high.{axis}, 0D)"
        )
        for axis in AXES
    ]
    max_deltas = [
        F.expr(f"greatest(a.high.{axis} - b.low.{axis}, b.high.{axis} - a.low.{axis})")
        for axis in AXES
    ]
    state = (
        F.when(_is_within_distance(max_deltas, radius), _SETTLED)
        .when(F.greatest(a["sites"], b["sites"]) <= MAX_SITES_PER_LEAF, _LEAVES)
        .otherwise(_OPEN)
    )
    candidate_pairs = pairs.filter(_is_within_distance(min_deltas, radius))
    return checkpoint(
        candidate_pairs.select(
            "a.cube", b["cube"].alias("other"), "b.weight", state.alias("state")
        )
    )


def _is_within_distance(deltas: list[Column], radius: float) -> Column:
    return sum(delta * delta for delta in deltas) <= radius * radius


def _sum_resolved_pair_weights(pairs: DataFrame, site_cells: DataFrame) -> DataFrame:
    totals = (
        pairs.filter(F.col("state") == _SETTLED)
        .groupBy("cube")
        .agg(F.sum("weight").alias("weight"))
    )
    return lookup_join(
        site_cells.select("site_id", "cube"), totals, ["cube"], "inner"
    ).drop("cube")


def _sum_leaf_pair_weights(
    pairs: DataFrame, site_cells: DataFrame, radius: float
) -> DataFrame:
    leaf_pairs = pairs.filter(F.col("state") == _LEAVES).select("cube", "other")
    # Pairs are symmetric, so `cube` covers every leaf. The semi join keeps larger cells out of collect_list.
    leaves = checkpoint_and_measure(
        lookup_join(site_cells, leaf_pairs.select("cube").distinct(), ["cube"], "semi")
        .groupBy("cube")
        .agg(F.collect_list(F.struct("site_id", *AXES, "weight")).alias("sites"))
    )
    other_leaves = leaves.select(
        F.col("cube").alias("other"), F.col("sites").alias("other_sites")
    )
    # Pairs are small but compute-heavy, so set the partition count rather than let AQE coalesce by size.
    repartitioned_pairs = leaf_pairs.repartition(
        SHUFFLE_PARTITIONS.get(pairs.sparkSession), "cube"
    )
    pairs_with_sites = lookup_join(
        lookup_join(repartitioned_pairs, leaves, ["cube"], "inner"),
        other_leaves,
        ["other"],
        "inner",
    )

    def sum_neighbour_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            query_sites, ref_sites = batch["sites"], batch["other_sites"]
            query_coords, ref_coords = (
                np.column_stack([side.values.field(axis) for axis in AXES])
                for side in (query_sites, ref_sites)
            )
            weights = ref_sites.values.field("weight").to_numpy().astype(float)
            weight_sums = np.zeros(len(query_coords))
            query_slices, ref_slices = (
                starmap(slice, pairwise(side.offsets.to_numpy()))
                for side in (query_sites, ref_sites)
            )
            for query_slice, ref_slice in zip(query_slices, ref_slices):
                # Shift the origin to a nearby point to keep the expansion |p|^2 - 2pq + |q|^2 numerically stable.
                p = query_coords[query_slice] - query_coords[query_slice.start]
                q = ref_coords[ref_slice] - query_coords[query_slice.start]
                threshold = radius**2 - (p * p).sum(axis=1, keepdims=True)
                weight_sums[query_slice] = (
                    (q * q).sum(axis=1) - 2 * p @ q.T <= threshold
                ) @ weights[ref_slice]
            site_ids, site_indices = np.unique(
                query_sites.values.field("site_id"), return_inverse=True
            )
            yield pa.record_batch(
                {
                    "site_id": site_ids,
                    "weight": np.bincount(site_indices, weight_sums).astype(np.int64),
                }
            )

    return pairs_with_sites.select("sites", "other_sites").mapInArrow(
        sum_neighbour_weights, "site_id bigint, weight bigint"
    )
