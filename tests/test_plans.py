"""Test the physical plan properties that determine whether a query scales."""

from __future__ import annotations

import re

import pytest

from plugbook.history import queries as history
from plugbook.plans.ingest import scan_csv
from plugbook.quality import queries as quality
from plugbook.reports import queries as reports
from tests.builders import make_car, to_csv_text, write_files


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (reports.cars_per_city, "city:string"),
        (reports.cars_by_model_year, "model_year:int"),
        (reports.top_3_vehicles, "make:string,model:string"),
        (
            reports.top_vehicle_by_postal_code,
            "postal_code:string,make:string,model:string",
        ),
        (reports.cars_per_utility, "electric_utility:string"),
        (reports.location_grid_density, "vehicle_location:string"),
    ],
)
def test_reports_prune_columns_and_partially_aggregate_after_scan(
    spark, sample_dir, plan_of, query, columns
):
    *_, scan_parent, scan = plan_of(query(spark, sample_dir)).strip().splitlines()
    assert f"ReadSchema: struct<{columns}>" in scan
    assert "partial_count" in scan_parent


def test_top_three_avoids_full_sort(spark, sample_dir, plan_of):
    assert "TakeOrderedAndProject(limit=3" in plan_of(
        reports.top_3_vehicles(spark, sample_dir)
    )


def test_top_vehicle_by_postal_code_applies_group_limit_before_shuffle(
    spark, sample_dir, plan_of
):
    assert re.search(
        r"WindowGroupLimit.*Partial",
        plan_of(reports.top_vehicle_by_postal_code(spark, sample_dir)),
    )


@pytest.mark.parametrize("query", [quality.source_line_count, quality.upload_preflight])
def test_upload_checks_do_not_shuffle(spark, sample_dir, plan_of, query):
    assert "Exchange" not in plan_of(query(spark, sample_dir))


def test_files_without_quoted_line_breaks_are_read_without_a_shuffle(
    spark, tmp_path, plan_of
):
    plan = plan_of(
        scan_csv(
            spark,
            write_files(tmp_path, {"a.csv": to_csv_text([make_car()]) + '19" rims\n'}),
        )
    )
    assert re.findall(r"\w*Exchange", plan) == ["BroadcastExchange"]
    assert "Python" not in plan


def test_county_move_flows_shuffles_by_vehicle_id_once(spark, sample_dir, plan_of):
    plan = plan_of(history.county_move_flows(spark, sample_dir))
    assert len(re.findall(r"Exchange hashpartitioning\(dol_vehicle_id", plan)) == 1
