"""Compare approximate aggregates and samples with exact results on typical, edge-case and empty data."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from plugbook.reports import queries
from plugbook.schema import COLUMNS
from plugbook.sources.datasets import EXTRACTS, VEHICLES


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_vehicles(spark, data_dir):
    ids_by_group = defaultdict(list, {("all", None, None): []})
    for row in (
        EXTRACTS.read(spark, data_dir).dropna(subset=["dol_vehicle_id"]).collect()
    ):
        for group in (
            ("county", row.state, row.county),
            ("state", row.state, None),
            ("all", None, None),
        ):
            ids_by_group[group].append(row.dol_vehicle_id)

    actual = {
        row[:3]: row
        for row in queries.approx_distinct_vehicles(spark, data_dir).collect()
    }
    assert actual.keys() == ids_by_group.keys()
    for group, vehicle_ids in ids_by_group.items():
        assert actual[group].num_rows == len(vehicle_ids)
        assert actual[group].vehicles == pytest.approx(
            len(set(vehicle_ids)), rel=0.05, abs=1
        )


def test_range_quantiles(spark, data_dir):
    ranges_by_group = defaultdict(list)
    for row in (
        VEHICLES.read(spark, data_dir)
        .filter("electric_range > 0")
        .orderBy("electric_range")
        .collect()
    ):
        ranges_by_group[row.electric_vehicle_type, row.model_year].append(
            row.electric_range
        )

    actual = queries.approx_range_quantiles(spark, data_dir).collect()
    assert Counter(row[:3] for row in actual) == Counter(
        (*group, p) for group in ranges_by_group for p in (10, 25, 50, 75, 90)
    )
    for row in actual:
        sorted_ranges = ranges_by_group[row[:2]]
        ranks = [
            rank
            for rank, value in enumerate(sorted_ranges, start=1)
            if value == row.range_miles
        ]
        assert row.assessed_cars == len(sorted_ranges)
        assert (
            min(abs(rank - len(sorted_ranges) * row.percentile / 100) for rank in ranks)
            <= len(sorted_ranges) / 100 + 1
        )


def test_stratified_sample(spark, data_dir):
    population = VEHICLES.read(spark, data_dir).collect()
    sample = queries.stratified_vehicle_sample(spark, data_dir).collect()
    counts_by_year = Counter(row.model_year for row in population)

    assert not Counter(row[: len(COLUMNS)] for row in sample) - Counter(
        map(tuple, population)
    )
    assert Counter(row.model_year for row in sample) == {
        year: math.ceil(size / 20) for year, size in counts_by_year.items()
    }
    assert sum(row.weight for row in sample) == pytest.approx(len(population))
    for make, exact_count in Counter(row.make for row in population).items():
        estimated_count = sum(row.weight for row in sample if row.make == make)
        assert abs(estimated_count - exact_count) / len(population) <= 3 / math.sqrt(
            len(sample)
        )
