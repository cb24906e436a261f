"""Tests that evaluate the models on holdout data and against simple baselines."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date
from statistics import fmean

import numpy as np
import pytest

from plugbook.models.charging_sites import charging_site_centres
from plugbook.models.forecast import county_fleet_forecast
from plugbook.models.imputation import (
    FEATURE_COLUMNS,
    holdout_errors,
    predict_eligibility,
    predict_range,
)
from plugbook.models.segments import postal_market_segments
from plugbook.reports.maps import valid_locations
from plugbook.schema import EXTRACTS
from plugbook.sources.datasets import VEHICLES
from tests.builders import make_car, frame
from tests.comparison import assert_same_rows

TARGETS = {
    "electric_range": (
        predict_range,
        lambda row: row.electric_range if (row.electric_range or 0) > 0 else None,
        abs,
    ),
    "cafv_eligibility": (
        predict_eligibility,
        lambda row: {"Qualifies": 1, "Range too short": 0}.get(row.cafv_eligibility),
        lambda residual: residual**2,
    ),
}


@pytest.fixture(params=["sample_dir", "odd_dir"])
def vehicles(spark, request):
    return VEHICLES.read(spark, request.getfixturevalue(request.param))


def features(row) -> tuple:
    return tuple(row[name] for name in FEATURE_COLUMNS)


@pytest.mark.parametrize("target", TARGETS)
def test_holdout_error_is_within_tolerance_of_baseline(vehicles, target):
    predict, get_label, loss = TARGETS[target]
    rows = vehicles.collect()
    predictions = {features(row): row for row in predict(vehicles).collect()}
    unlabelled_counts = Counter(features(row) for row in rows if get_label(row) is None)
    assert {key: row[-2] for key, row in predictions.items()} == {
        features(row): unlabelled_counts[features(row)] for row in rows
    }
    assert all(
        0 < row[-1] < math.inf if target == "electric_range" else 0 <= row[-1] <= 1
        for row in predictions.values()
    )

    holdout, labels_by_model = [], defaultdict(list)
    for row in rows:
        if (
            get_label(row) is not None
            and row.dol_vehicle_id is not None
            and row.dol_vehicle_id % 5 == 0
        ):
            holdout.append(row)
        elif get_label(row) is not None:
            labels_by_model[row.make, row.model].append(get_label(row))
    training_labels = [label for labels in labels_by_model.values() for label in labels]
    error = fmean(
        loss(predictions[features(row)][-1] - get_label(row)) for row in holdout
    )
    baseline_error = fmean(
        loss(
            fmean(labels_by_model.get((row.make, row.model), training_labels))
            - get_label(row)
        )
        for row in holdout
    )

    assert error <= 1.25 * baseline_error
    (metrics,) = holdout_errors(vehicles).filter(f"target = '{target}'").collect()
    assert metrics[1:] == pytest.approx((len(holdout), error, baseline_error))


@pytest.mark.parametrize("predict", [predict_range, predict_eligibility])
def test_holdout_rows_do_not_leak_into_predictions(spark, predict):
    training = [make_car(dol_vehicle_id=vehicle_id) for vehicle_id in (1, 2, None)]
    holdout = [
        make_car(
            dol_vehicle_id=n, electric_range=20, cafv_eligibility="Range too short"
        )
        for n in (0, 5, -10, 15)
    ]
    assert (
        predict(frame(spark, training + holdout)).collect()
        == predict(frame(spark, training)).collect()
    )
    assert [row[-1] for row in predict(frame(spark, holdout)).collect()] == [None]


def test_range_prediction_falls_back_to_coarser_groups(spark):
    known_ranges = [(2019, 200)] * 5 + [(2021, 260), (2021, 260), (2021, 999)]
    cars = [
        make_car(model_year=year, electric_range=miles) for year, miles in known_ranges
    ]
    cars += [
        make_car(model="HOP", electric_vehicle_type="Plug-in hybrid", electric_range=30)
    ]
    expected = {
        ("GLIDE", 2025, "Battery only"): 260,
        ("GLIDE", 2015, "Battery only"): 200,
        ("NEW", 2025, "Plug-in hybrid"): 30,
        ("NEW", None, None): 200,
    }
    cars += [
        make_car(model=m, model_year=y, electric_vehicle_type=t, electric_range=0)
        for m, y, t in expected
    ]
    predictions = (
        predict_range(frame(spark, cars)).filter("unassessed_cars > 0").collect()
    )
    assert {row[1:4]: row.predicted_range for row in predictions} == expected


def test_forecast_follows_linear_trend_and_is_clipped_at_zero(spark):
    monthly_counts = {"Rising": [1, 2, 3, 4], "Gone": [9, 1, 0, 0], None: [0, 0, 0, 2]}
    rows = [
        make_car(county=county, extract_date=date(2024, month, 1))
        for county, counts in monthly_counts.items()
        for month, count in enumerate(counts, start=1)
        for _ in range(count)
    ]
    extracts_df = frame(spark, rows, EXTRACTS)
    expected = [
        ("XA", "Rising", 4, 4.0, 5.0),
        ("XA", "Gone", 0, 0.0, 0.0),
        ("XA", None, 2, 0.0, 2.0),
    ]
    assert_same_rows(county_fleet_forecast(extracts_df).collect(), expected)
    assert (
        county_fleet_forecast(
            extracts_df.filter("extract_date < '2024-03-01'")
        ).collect()
        == []
    )


def check_charging_sites(vehicles_df) -> None:
    car_counts = Counter()
    for row in (
        valid_locations(vehicles_df).filter("longitude <> 0 or latitude <> 0").collect()
    ):
        car_counts[row.longitude, row.latitude] += row.num_cars
    points = np.array(list(car_counts))
    weights = np.array(list(car_counts.values()))
    sites = sorted(charging_site_centres(vehicles_df).collect())
    assert [site.site_id for site in sites] == list(range(1, min(20, len(points)) + 1))

    def compute_squared_distances(centroids) -> np.ndarray:
        return ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)

    squared_distances = compute_squared_distances([site[1:3] for site in sites])
    for index, site in enumerate(sites):
        in_cluster = squared_distances.argmin(axis=1) == index
        assert site.num_cars == weights[in_cluster].sum()
        assert site[1:3] == pytest.approx(
            tuple(np.average(points[in_cluster], axis=0, weights=weights[in_cluster])),
            abs=0.01,
        )

    cells, cell_ids = np.unique(np.floor(points), axis=0, return_inverse=True)
    densest_cells = np.argsort(-np.bincount(cell_ids, weights), kind="stable")[:20]
    grid_centroids = [
        np.average(points[cell_ids == cell], axis=0, weights=weights[cell_ids == cell])
        for cell in densest_cells
    ]
    assert (
        weights @ squared_distances.min(axis=1)
        <= weights @ compute_squared_distances(grid_centroids).min(axis=1) + 1e-9
    )


def test_charging_sites_are_centroids_and_no_worse_than_grid_baseline(vehicles):
    check_charging_sites(vehicles)


@pytest.mark.parametrize("distinct_points", [1, 20, 23])
def test_charging_sites_within_one_town(spark, distinct_points):
    locations = [
        f"POINT (-101.{100 + n * n} 38.{n % 5})" for n in range(distinct_points)
    ]
    cars = [
        make_car(vehicle_location=wkt)
        for wkt in [*locations, locations[0], "POINT (0 0.0)"]
    ]
    check_charging_sites(frame(spark, cars))


def test_segments_are_no_worse_than_largest_postal_codes_baseline(vehicles):
    counts = Counter(
        (row.postal_code, row.make)
        for row in vehicles.dropna(subset=["postal_code", "make"]).collect()
    )
    postal_codes, makes = (sorted({key[index] for key in counts}) for index in (0, 1))
    count_matrix = np.array(
        [[counts[code, make] for make in makes] for code in postal_codes]
    )
    totals = count_matrix.sum(axis=1)
    make_shares = count_matrix / totals[:, None]

    def compute_inertia(segments: np.ndarray) -> float:
        centroids = np.array(
            [
                count_matrix[segments == segment].sum(axis=0)
                / totals[segments == segment].sum()
                for segment in segments
            ]
        )
        return totals @ ((make_shares - centroids) ** 2).sum(axis=1)

    results = sorted(postal_market_segments(vehicles).collect())
    assert [row[:2] for row in results] == list(zip(postal_codes, totals))
    assert {row.segment for row in results} <= set(range(1, 7))
    baseline_centroids = make_shares[np.argsort(-totals, kind="stable")[:6]]
    baseline_segments = (
        ((make_shares[:, None] - baseline_centroids) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert (
        compute_inertia(np.array([row.segment for row in results]))
        <= compute_inertia(baseline_segments) + 1e-9
    )


def test_postal_codes_with_equal_make_shares_get_same_segment(spark):
    makes_by_code = {"a": "AAB", "b": "AAB" * 7, "c": "ABB" * 2, "d": "ABB", "e": "C"}
    cars = [
        make_car(postal_code=code, make=make)
        for code, makes in makes_by_code.items()
        for make in makes
    ]
    segments = {
        row.postal_code: row.segment
        for row in postal_market_segments(frame(spark, cars)).collect()
    }
    assert (
        segments["a"] == segments["b"]
        and segments["c"] == segments["d"]
        and len(set(segments.values())) == 3
    )


@pytest.mark.parametrize(
    "model",
    [predict_range, predict_eligibility, charging_site_centres, postal_market_segments],
)
def test_empty_input_returns_no_rows(spark, model):
    assert model(frame(spark, [])).collect() == []
