"""Compare every query that has an exact result with its reference SQL on sample, edge-case and empty data.

The edge-case data runs with settings that force the code paths used for very large datasets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from plugbook.history import queries as history
from plugbook.history import sql as history_sql
from plugbook.models import queries as models
from plugbook.models import sql as models_sql
from plugbook.plans import queries as plans
from plugbook.plans import sql as plans_sql
from plugbook.quality import queries as quality
from plugbook.quality import sql as quality_sql
from plugbook.reports import queries as reports
from plugbook.reports import sql as reports_sql
from tests.builders import CLUSTER_LIKE_CONF
from tests.comparison import assert_matches_sql

STATEMENTS = {
    reports.cars_per_city: reports_sql.CARS_PER_CITY,
    reports.top_3_vehicles: reports_sql.TOP_3_VEHICLES,
    reports.top_vehicle_by_postal_code: reports_sql.TOP_VEHICLE_BY_POSTAL_CODE,
    reports.cars_by_model_year: reports_sql.CARS_BY_MODEL_YEAR,
    reports.vehicle_popularity: reports_sql.VEHICLE_POPULARITY,
    reports.postal_vehicle_popularity: reports_sql.POSTAL_VEHICLE_POPULARITY,
    reports.table_row_count: reports_sql.TABLE_ROW_COUNT,
    reports.cars_by_region_rollup: reports_sql.CARS_BY_REGION_ROLLUP,
    reports.top_vehicles_per_city: reports_sql.TOP_VEHICLES_PER_CITY,
    reports.county_model_year_growth: reports_sql.COUNTY_MODEL_YEAR_GROWTH,
    reports.district_eligibility_mix: reports_sql.DISTRICT_ELIGIBILITY_MIX,
    reports.cars_per_utility: reports_sql.CARS_PER_UTILITY,
    reports.linked_place_groups: reports_sql.LINKED_PLACE_GROUPS,
    reports.make_share_by_model_year: reports_sql.MAKE_SHARE_BY_MODEL_YEAR,
    reports.range_by_vehicle: reports_sql.RANGE_BY_VEHICLE,
    reports.location_grid_density: reports_sql.LOCATION_GRID_DENSITY,
    reports.cars_within_radius: reports_sql.CARS_WITHIN_RADIUS,
    reports.approx_popular_vehicles: reports_sql.POPULAR_VEHICLE_YEARS,
    quality.header_drift_audit: quality_sql.HEADER_DRIFT_AUDIT,
    quality.line_record_reconciliation: quality_sql.LINE_RECORD_RECONCILIATION,
    quality.loader_parity_check: quality_sql.LOADER_PARITY_CHECK,
    quality.resent_file_detection: quality_sql.RESENT_FILE_DETECTION,
    quality.sender_scorecard: quality_sql.SENDER_SCORECARD,
    quality.source_line_count: quality_sql.SOURCE_LINE_COUNT,
    quality.upload_preflight: quality_sql.UPLOAD_PREFLIGHT,
    quality.conversion_loss_audit: quality_sql.CONVERSION_LOSS_AUDIT,
    quality.column_type_inference: quality_sql.COLUMN_TYPE_INFERENCE,
    quality.column_profile: quality_sql.COLUMN_PROFILE,
    quality.value_format_check: quality_sql.VALUE_FORMAT_CHECK,
    quality.repeated_vehicle_ids: quality_sql.REPEATED_VEHICLE_IDS,
    quality.staged_vs_stored_check: quality_sql.STAGED_VS_STORED_CHECK,
    quality.name_variant_groups: quality_sql.NAME_VARIANT_GROUPS,
    quality.vin_model_backfill: quality_sql.VIN_MODEL_BACKFILL,
    history.registration_history: history_sql.REGISTRATION_HISTORY,
    history.monthly_fleet_size: history_sql.MONTHLY_FLEET_SIZE,
    history.county_move_flows: history_sql.COUNTY_MOVE_FLOWS,
    history.extract_diff: history_sql.EXTRACT_DIFF,
    history.extract_null_drift: history_sql.EXTRACT_NULL_DRIFT,
    history.postal_leader_changes: history_sql.POSTAL_LEADER_CHANGES,
    history.fleet_retention: history_sql.FLEET_RETENTION,
    models.county_fleet_forecast: models_sql.COUNTY_FLEET_FORECAST,
    plans.lenient_type_conversion: plans_sql.CONVERTED_RECORDS,
    plans.raw_records_with_nulls: plans_sql.RAW_RECORDS_WITH_NULLS,
    plans.stored_table: plans_sql.STORED_VEHICLES,
    plans.copied_table: plans_sql.STORED_VEHICLES,
    plans.upload_ingest_job: plans_sql.UPLOAD_OUTCOMES,
    plans.reconciled_uploads: plans_sql.RECONCILED_UPLOADS,
    plans.quarantine_load_job: plans_sql.RECORD_DESTINATIONS,
    plans.registration_upsert_job: plans_sql.MERGED_VEHICLES,
    plans.sql_table_job: plans_sql.CITY_COUNTS_BY_STAGE,
    plans.table_reload_job: plans_sql.RELOADED_VEHICLES,
    plans.table_deduplication: plans_sql.DISTINCT_VEHICLES,
    plans.curated_table_job: plans_sql.CURATED_VEHICLES,
    plans.extract_feed_reconciliation_job: plans_sql.RECONCILED_EXTRACTS,
    plans.year_partitioned_table: plans_sql.STORED_VEHICLES,
    plans.incremental_report_counts: plans_sql.UPDATED_POSTAL_COUNTS,
    plans.report_job: plans_sql.STACKED_REPORTS,
    plans.written_city_report: reports_sql.CARS_PER_CITY,
    plans.written_yearly_report: plans_sql.WRITTEN_YEARS,
    plans.report_summary: plans_sql.REPORT_SHAPES,
    plans.year_partition_refresh_job: plans_sql.LATEST_COUNT_PER_YEAR,
}


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "empty_dir"])
def comparisons(request, spark) -> Iterator[dict[Callable, Future]]:
    """Run the selected comparisons on one data directory concurrently, since they mostly wait on query planning."""
    data_dir = request.getfixturevalue(request.param)
    session = spark.newSession()
    if request.param == "odd_dir":
        for key, value in CLUSTER_LIKE_CONF.items():
            session.conf.set(key, value)

    def compare(query: Callable) -> None:
        assert_matches_sql(query(session, data_dir), STATEMENTS[query], data_dir)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        case["query"]: pool.submit(compare, case["query"])
        for case in cases
        if case["comparisons"] == request.param
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()
