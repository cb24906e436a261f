"""Test the generic operators against brute-force results, including the code paths specific to hot keys."""

from __future__ import annotations

import math
from collections import Counter
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from plugbook.operators import components, neighbours
from plugbook.operators.joins import lookup_join
from plugbook.operators.sampling import stratified_sample
from plugbook.operators.sequences import NEXT, PREVIOUS, transform_ordered_events
from plugbook.operators.skew import hot_key_predicate
from plugbook.reports.maps import cars_within_radius
from plugbook.settings import HOT_KEY_ROWS, SHUFFLE_PARTITIONS
from plugbook.workspace import create_local_frame
from tests.builders import make_car, frame
from tests.comparison import assert_same_rows


def test_hot_keys_are_detected_by_sampling(spark, configure):
    configure({HOT_KEY_ROWS.key: 5000})
    df = spark.range(60_000).select(
        F.expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END").alias("key")
    )
    assert {
        row.key
        for row in df.filter(hot_key_predicate(df, ["key"])).distinct().collect()
    } == {7, None}
    assert hot_key_predicate(df.filter("key > 7"), ["key"]) is None


def test_number_of_hot_keys_is_not_capped(spark, configure):
    configure({HOT_KEY_ROWS.key: 10, SHUFFLE_PARTITIONS.key: 1300})
    df = spark.range(24_000, numPartitions=1).select((F.col("id") % 1200).alias("key"))
    assert df.filter(~hot_key_predicate(df, ["key"])).isEmpty()


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_join_with_hot_keys(spark, how):
    keys = [0] * 60 + [None] * 40 + [9] * 30 + [1, 2, 3]
    lookup = {0: "zero", None: "null", 1: "one", 8: "unused"}
    expected = {
        "left": [(key, lookup.get(key)) for key in keys],
        "inner": [(key, lookup[key]) for key in keys if key in lookup],
        "semi": [(key,) for key in keys if key in lookup],
        "anti": [(key,) for key in keys if key not in lookup],
    }
    df = create_local_frame(spark, [(key,) for key in keys], "key int").repartition(6)
    joined_df = lookup_join(
        df,
        create_local_frame(spark, lookup.items(), "key int, name string"),
        ["key"],
        how,
    )
    assert_same_rows(joined_df.collect(), expected[how])


@pytest.mark.usefixtures("as_on_a_cluster")
def test_lookup_join_distributes_hot_key_across_partitions(spark):
    df = (
        spark.range(0, 8000, numPartitions=8)
        .select((F.col("id") * 0).alias("key"))
        .checkpoint()
    )
    joined_df = lookup_join(df, spark.range(100).toDF("key"), ["key"])
    assert (
        max(
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        <= 4000
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_lag_and_lead_across_hot_key_slices(spark):
    rng = Random(1)
    events = [
        (key, ts, rng.randrange(3))
        for key, count in ((1, 900), (2, 40), (3, 4))
        for ts in range(count)
    ]

    def transform(df, shift):
        filtered_df = shift(df, "value", PREVIOUS, "before").filter(
            "value = 0 and at % 50 < 30"
        )
        return shift(filtered_df, "at", NEXT, "next_kept")

    events_df = create_local_frame(spark, events * 2, "key int, at int, value int")
    result_df = transform_ordered_events(
        events_df, "key", ["at"], [F.col("value")], transform
    )
    event_values = {(key, ts): value for key, ts, value in events}
    filtered = [(key, ts) for key, ts, value in events if value == 0 and ts % 50 < 30]
    expected = [
        (
            key,
            ts,
            0,
            event_values.get((key, ts - 1)),
            min((t for k, t in filtered if k == key and t > ts), default=None),
        )
        for key, ts in filtered
    ]
    assert_same_rows(result_df.collect(), expected)


def test_ordered_transform_distributes_hot_key_across_partitions(spark, configure):
    configure({HOT_KEY_ROWS.key: 1000})
    events_df = spark.range(30_000).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0).alias("key"), "id"
    )
    result_df = transform_ordered_events(
        events_df,
        "key",
        ["id"],
        [F.col("id")],
        lambda df, shift: shift(df, "id", NEXT, "next"),
    )
    partition_counts = (
        result_df.filter("next = id + 3")
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert sum(row["count"] for row in partition_counts) == 9999
    assert max(row["count"] for row in partition_counts) < 3000


@pytest.mark.parametrize("edges_per_chunk", [1, 10_000])
def test_connected_components_of_long_chain_star_and_ring(
    spark, configure, monkeypatch, edges_per_chunk
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": edges_per_chunk})
    monkeypatch.setattr(components, "BATCHES_PER_CHUNK", 1)
    chain = range(1000, 1000 + max(200, 5 * edges_per_chunk))
    star = range(100)
    ring = range(200, 210)
    edges = [
        *pairwise(chain),
        *((50, node) for node in star),
        *pairwise([*ring, ring[0]]),
    ]
    labels_df = components.connected_components(
        create_local_frame(spark, [*edges, *edges[:5], (500, 500)], "a int, b int")
    )
    component_rows = (
        labels_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .collect()
    )
    assert sorted(row[1] for row in component_rows) == [
        list(star),
        list(ring),
        list(chain),
    ]


def test_radius_counts_in_dense_clusters_at_poles_and_across_antimeridian(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "MAX_SITES_PER_LEAF", 8)
    rng = np.random.default_rng(4)
    points = np.vstack(
        [
            rng.normal((-101.2, 38.5), 0.04, (500, 2)),
            rng.normal((-101.2, 38.5), 0.00003, (50, 2)),
            np.column_stack(
                [rng.uniform(-0.06, 0.06, 60) % 360 - 180, rng.uniform(10, 10.05, 60)]
            ),
            np.column_stack([rng.uniform(-180, 180, 60), rng.uniform(89.95, 90, 60)]),
            np.column_stack([np.arange(20), np.full(20, -90)]),
        ]
    ).round(6)
    weights = rng.integers(1, 4, len(points))
    wkt_points = [
        f"POINT ({longitude:.6f} {latitude:.6f})" for longitude, latitude in points
    ]

    longitude, latitude = np.radians(points).T
    lon_term = (
        np.cos(latitude[:, None])
        * np.cos(latitude)
        * np.sin((longitude[:, None] - longitude) / 2) ** 2
    )
    distance_km = (
        2
        * 6371
        * np.arcsin(
            np.sqrt(np.sin((latitude[:, None] - latitude) / 2) ** 2 + lon_term).clip(
                0, 1
            )
        )
    )
    cars = [
        make_car(vehicle_location=wkt)
        for wkt, weight in zip(wkt_points, weights)
        for _ in range(weight)
    ]
    result_df = cars_within_radius(
        frame(spark, [*cars, make_car(vehicle_location="POINT EMPTY")])
    )
    assert_same_rows(
        result_df.collect(),
        zip(wkt_points, weights.tolist(), ((distance_km <= 5) @ weights).tolist()),
    )


def test_stratified_sample_has_exact_sizes_and_is_uniform(spark):
    sizes = {None: 200_000, 1: 1, 2: 20, 3: 21, 4: 4000}
    df = spark.range(0).selectExpr("id", "cast(null as int) as stratum")
    for stratum, size in sizes.items():
        df = df.union(
            spark.range(size).withColumn("stratum", F.lit(stratum).cast("int"))
        )
    sample = stratified_sample(df, "stratum", one_in=20, seed=1).collect()

    assert len({(row.stratum, row.id) for row in sample}) == len(sample)
    assert Counter(row.stratum for row in sample) == {
        stratum: math.ceil(size / 20) for stratum, size in sizes.items()
    }
    assert sum(row.weight for row in sample) == pytest.approx(sum(sizes.values()))
    decile_counts = Counter(row.id // 20_000 for row in sample if row.stratum is None)
    assert (
        all(abs(count - 1000) < 150 for count in decile_counts.values())
        and len(decile_counts) == 10
    )


def test_duplicate_rows_are_sampled_independently(spark):
    df = spark.range(2000).select(
        (F.col("id") % 2).alias("value"), F.lit(1).alias("stratum")
    )
    value_counts = Counter(
        row.value for row in stratified_sample(df, "stratum", one_in=10).collect()
    )
    assert value_counts.total() == 200 and min(value_counts[0], value_counts[1]) > 60
