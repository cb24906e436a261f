from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from plugbook.history.linkage import (
    ADDRESS_COLUMNS,
    VEHICLE_SPEC_COLUMNS,
    link_anonymous_records,
)
from plugbook.schema import EXTRACTS
from plugbook.sources import datasets
from tests.builders import make_car, frame

ABSENT = "absent"


def make_extract_rows(vehicle_ids: list, **overrides) -> list[dict]:
    """Build one car's rows in consecutive monthly extracts, using one ID per month and skipping ABSENT months."""
    ids_by_month = enumerate(vehicle_ids, start=1)
    return [
        make_car(extract_date=date(2024, month, 1), dol_vehicle_id=n, **overrides)
        for month, n in ids_by_month
        if n != ABSENT
    ]


def collect_links(spark, *histories: list[dict]) -> list[tuple]:
    unrelated_history = make_extract_rows([99] * 4, vin="0ZZ99ZZ99Z")
    links_df = link_anonymous_records(
        frame(
            spark,
            [row for history in (*histories, unrelated_history) for row in history],
            EXTRACTS,
        )
    )
    return [
        (row.linked_vehicle_id, row.evidence)
        for row in links_df.orderBy("extract_date", "city").collect()
    ]


def test_links_missing_ids_at_same_address(spark):
    assert (
        collect_links(spark, make_extract_rows([7, 0, None, 7]))
        == [(7, "same_address")] * 2
    )


def test_links_by_vehicle_spec_when_address_changes(spark):
    assert collect_links(
        spark, make_extract_rows([7]), make_extract_rows([ABSENT, 0], city="Wick")
    ) == [(7, "same_vehicle")]


def test_address_match_takes_precedence_over_spec_only_match(spark):
    assert collect_links(
        spark,
        make_extract_rows([7, 0]),
        make_extract_rows([8], city="Wick"),
        make_extract_rows([ABSENT, 0], city="Zell"),
    ) == [
        (7, "same_address"),
        (None, "unlinked"),
    ]


def test_does_not_link_to_id_present_in_same_extract(spark):
    assert (
        collect_links(
            spark, make_extract_rows([7, 7, ABSENT]), make_extract_rows([ABSENT, 0, 0])
        )
        == [(None, "anonymous_only")] * 2
    )


def test_tied_candidate_ids_leave_record_unlinked(spark):
    assert collect_links(spark, make_extract_rows([7, 0]), make_extract_rows([8])) == [
        (None, "unlinked")
    ]


def test_records_matching_same_id_stay_unlinked(spark):
    conflicting_histories = [
        make_extract_rows([ABSENT, 0], city=city) for city in ("Wick", "Zell")
    ]
    assert (
        collect_links(spark, make_extract_rows([7]), *conflicting_histories)
        == [(None, "unlinked")] * 2
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_every_anonymous_record_is_returned_once(spark, odd_dir):
    extracts_df = datasets.EXTRACTS.read(spark, odd_dir)
    assert (
        link_anonymous_records(extracts_df).count()
        == extracts_df.filter("coalesce(dol_vehicle_id, 0) = 0").count()
    )


def test_recovers_masked_ids_with_high_precision_and_recall(spark, sample_dir):
    extracts_df = datasets.EXTRACTS.read(spark, sample_dir).filter(
        "dol_vehicle_id <> 0"
    )
    is_masked = F.xxhash64("dol_vehicle_id", "extract_date") % 10 == 0
    masked_df = extracts_df.withColumn(
        "dol_vehicle_id", F.when(~is_masked, F.col("dol_vehicle_id"))
    )

    record_columns = ["extract_date", *VEHICLE_SPEC_COLUMNS, *ADDRESS_COLUMNS]
    ground_truth = {
        (*row[:-1], row[-1])
        for row in extracts_df.filter(is_masked)
        .select(*record_columns, "dol_vehicle_id")
        .collect()
    }
    results = {
        tuple(row)
        for row in link_anonymous_records(masked_df)
        .select(*record_columns, "linked_vehicle_id")
        .collect()
    }
    linked = {row for row in results if row[-1] is not None}
    assert len(linked & ground_truth) / len(linked) > 0.99
    assert len(linked & ground_truth) / len(ground_truth) > 0.9
