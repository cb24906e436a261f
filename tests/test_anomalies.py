from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from plugbook.quality.anomalies import (
    EXPECTATIONS,
    ZERO_AS_NULL_COLUMNS,
    score_registration_anomalies,
)
from plugbook.sources.datasets import VEHICLES
from tests.builders import make_car, frame
from tests.comparison import assert_same_rows


def is_known(column_name: str, value) -> bool:
    return value is not None and not (
        column_name in ZERO_AS_NULL_COLUMNS and value == 0
    )


def test_flags_injected_anomalies_with_reason(spark):
    anomalies = {
        1: ({"electric_range": 2400}, "range_for_vehicle"),
        2: ({"base_msrp": 5}, "price_for_vehicle"),
        3: ({"city": "Faraway"}, "place_for_postal_code"),
        4: ({"model_year": 1900, "vin": None}, "year_for_vehicle"),
    }
    normal_cars = [make_car(base_msrp=41_000)] * 300 + [
        make_car(base_msrp=0),
        make_car(electric_range=0, city=None),
    ]
    normal_cars += [
        make_car(
            make="RARE",
            vin="0ZZ99ZZ99Z",
            county="Lowdale",
            postal_code="99001",
            electric_range=30,
        )
    ]
    cars = normal_cars + [
        make_car(dol_vehicle_id=vehicle_id, **overrides)
        for vehicle_id, (overrides, _) in anomalies.items()
    ]

    scored = score_registration_anomalies(frame(spark, cars)).collect()
    assert len(scored) == len(cars)
    flagged = {row.dol_vehicle_id: row.reason for row in scored if row.needs_review}
    assert flagged == {
        vehicle_id: reason for vehicle_id, (_, reason) in anomalies.items()
    }
    assert {row.score for row in scored if row.dol_vehicle_id not in anomalies} == {0.0}


@pytest.mark.usefixtures("as_on_a_cluster")
def test_scores_match_python_reference(spark, odd_dir):
    vehicles_df = VEHICLES.read(spark, odd_dir)
    rows = vehicles_df.collect()
    expected_scores = [0.0] * len(rows)
    for rule in EXPECTATIONS:
        observations = {
            index: (
                tuple(row[name] for name in rule.context),
                tuple(row[name] for name in rule.values),
            )
            for index, row in enumerate(rows)
            if all(is_known(name, row[name]) for name in rule.context + rule.values)
        }
        counts = defaultdict(Counter)
        for context, values in observations.values():
            counts[context][values] += 1
        for index, (context, values) in observations.items():
            expected_scores[index] += math.log2(
                max(counts[context].values()) / counts[context][values]
            )

    actual = (
        score_registration_anomalies(vehicles_df)
        .select("dol_vehicle_id", "score")
        .collect()
    )
    assert_same_rows(actual, zip((row.dol_vehicle_id for row in rows), expected_scores))
