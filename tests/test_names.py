"""Tests for spelling correction against a brute-force pairwise reference. All misspellings are synthetic."""

from __future__ import annotations

import unicodedata
from collections import Counter
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from plugbook.operators.edit_distance import MAX_SHORT_TEXT_LENGTH, fuzzy_join
from plugbook.quality.names import cars_per_repaired_city, suggest_city_corrections
from plugbook.workspace import create_local_frame
from tests.builders import make_car, frame
from tests.comparison import assert_same_rows


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        diagonal, row[0] = row[0], i
        for j, b in enumerate(right, start=1):
            diagonal, row[j] = row[j], min(
                row[j] + 1, row[j - 1] + 1, diagonal + (a != b)
            )
    return row[-1]


def misspell(rng: Random, text: str, num_edits: int) -> str:
    for _ in range(num_edits):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", "a", " ", "\N{GRINNING FACE}"])
            + text[pos + rng.randrange(2) :]
        )
    return text


def reference_suggestions(counts: Counter) -> list[tuple]:
    suggestions = []
    for (state, city), row_count in counts.items():
        frequent_cities = [
            (name, n)
            for (other_state, name), n in counts.items()
            if other_state == state and n >= 10 * row_count
        ]
        candidates = sorted(
            (edit_distance(city, name), -n, name) for name, n in frequent_cities
        )
        best, runner_up, *_ = [
            *(candidate for candidate in candidates if candidate[0] <= 2),
            None,
            None,
        ]
        if best and (runner_up is None or runner_up[:2] != best[:2]):
            suggestions.append((state, city, best[2], best[0], row_count, -best[1]))
    return suggestions


@pytest.fixture
def city_counts() -> Counter:
    rng = Random(3)
    canonical_counts = {
        ("XA", "Ostmere"): 40,
        ("XA", "Ostmore"): 40,
        ("XA", "Westmere"): 90,
        ("XB", "Wick"): 10,
    }
    counts = Counter(
        canonical_counts
        | {
            ("XB", "Wik"): 1,
            ("XA", "WESTMERE"): 30,
            ("XA", "westmere\N{NO-BREAK SPACE}"): 2,
        }
    )
    for _ in range(60):
        state, city = rng.choice(list(canonical_counts))
        city_key = (rng.choice([state, "XB"]), misspell(rng, city, rng.randrange(1, 4)))
        counts.setdefault(city_key, rng.randrange(1, 6))
    return counts


@pytest.fixture
def vehicles(spark, city_counts):
    null_key_cars = [
        make_car(state=None, city="Wik"),
        make_car(state=None, city="WIK"),
        make_car(city=None),
    ]
    return frame(
        spark,
        [make_car(state=state, city=city) for state, city in city_counts.elements()]
        + null_key_cars,
    )


def test_fuzzy_join_matches_reference_for_short_and_long_strings(spark):
    rng = Random(2)
    lengths = [
        0,
        1,
        2,
        3,
        9,
        *range(MAX_SHORT_TEXT_LENGTH - 3, MAX_SHORT_TEXT_LENGTH + 5),
        200,
    ]
    targets = {"".join(rng.choices("ab c", k=length)) for length in lengths}
    probes = {
        misspell(rng, target, num_edits)
        for target in targets
        for num_edits in (0, 1, 1, 2, 2, 2, 2, 3, 4)
    }
    matches_df = fuzzy_join(
        create_local_frame(
            spark, [("XA", text) for text in probes], "state string, probe string"
        ),
        "probe",
        create_local_frame(
            spark,
            [("XA", text) for text in targets] + [("XB", "a")],
            "state string, target string",
        ),
        "target",
        "state",
        F.lit(True),
    )
    pairs = [("XA", *pair, edit_distance(*pair)) for pair in product(probes, targets)]
    assert_same_rows(matches_df.collect(), [pair for pair in pairs if pair[-1] <= 2])


def test_fuzzy_join_avoids_skew_for_long_names_with_common_prefix(spark):
    rng = Random(3)
    names = [
        "Upper and Lower Ostmere on the " + "".join(rng.choices("abcdefghijkl", k=14))
        for _ in range(2000)
    ]
    probes_df = create_local_frame(
        spark, [("XA", f"{name[:-1]}?") for name in names], "state string, probe string"
    )
    targets_df = create_local_frame(
        spark, [("XA", name) for name in names], "state string, target string"
    )
    matches_df = fuzzy_join(
        probes_df, "probe", targets_df, "target", "state", F.lit(True)
    )
    assert_same_rows(
        matches_df.collect(), [("XA", f"{name[:-1]}?", name, 1) for name in names]
    )

    # Filter to the common prefix's join key so that one partition's match count reflects its share of the pairs.
    prefix_key = F.xxhash64(F.lit(len(names[0])), F.lit(0), F.lit(names[0][:15]))
    in_first_partition = (F.col("_key") == prefix_key) & (F.spark_partition_id() == 0)
    assert (
        0
        < fuzzy_join(
            probes_df, "probe", targets_df, "target", "state", in_first_partition
        ).count()
        < len(names) / 2
    )


def test_city_corrections_match_reference(vehicles, city_counts):
    expected = reference_suggestions(city_counts)
    assert len(expected) > 10
    assert_same_rows(suggest_city_corrections(vehicles).collect(), expected)


def test_cars_per_repaired_city(vehicles, city_counts):
    def normalize(state: str, city: str) -> tuple:
        return state, " ".join(unicodedata.normalize("NFC", city).lower().split())

    canonical_keys, canonical_counts = {}, Counter()
    for city_key in sorted(
        city_counts, key=lambda city_key: (-city_counts[city_key], city_key)
    ):
        canonical_counts[
            canonical_keys.setdefault(normalize(*city_key), city_key)
        ] += city_counts[city_key]
    corrections = {
        (state, city): (state, suggested)
        for state, city, suggested, *_ in reference_suggestions(canonical_counts)
    }

    car_counts = Counter({(None, "Wik"): 1, (None, "WIK"): 1, ("XA", None): 1})
    repaired_counts = Counter()
    for city_key, count in city_counts.items():
        corrected_key = corrections.get(
            canonical_keys[normalize(*city_key)], canonical_keys[normalize(*city_key)]
        )
        car_counts[corrected_key] += count
        repaired_counts[corrected_key] += count if corrected_key != city_key else 0
    assert repaired_counts["XA", "Westmere"] > 32
    expected = [
        (*city_key, count, repaired_counts[city_key])
        for city_key, count in car_counts.items()
    ]
    assert_same_rows(cars_per_repaired_city(vehicles).collect(), expected)
