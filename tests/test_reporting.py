from __future__ import annotations

from datetime import date
from functools import partial

import pyarrow.parquet as pq
import pytest

from plugbook.plans import queries, reporting
from plugbook.plans.load import LoadError
from plugbook.reports import standard
from plugbook.schema import EXTRACTS
from plugbook.sources import publishing
from tests.builders import make_car, to_csv_text, frame, write_files
from tests.comparison import assert_same_rows
from tests.faults import failing_rename

CARS = [
    make_car(),
    make_car(state="XB"),
    make_car(city="Wick", postal_code="99001", model="500", model_year=2019),
    make_car(city=None, postal_code=None, model=None, model_year=None),
]
EXPECTED_STACKED_ROWS = [
    ("city", "Ostmere", None, None, None, None, None, 2),
    ("city", "Wick", None, None, None, None, None, 1),
    ("city", None, None, None, None, None, None, 1),
    ("top3", None, None, None, 1, "VOLTARA", "GLIDE", 2),
    ("top3", None, None, None, 2, "VOLTARA", "500", 1),
    ("top3", None, None, None, 3, "VOLTARA", None, 1),
    ("postal", None, "01207", None, None, "VOLTARA", "GLIDE", 2),
    ("postal", None, "99001", None, None, "VOLTARA", "500", 1),
    ("postal", None, None, None, None, "VOLTARA", None, 1),
    ("year", None, None, 2019, None, None, None, 1),
    ("year", None, None, 2021, None, None, None, 2),
]


def list_year_folders(output_dir) -> list[str]:
    return sorted(
        path.name
        for path in (output_dir / "electric_cars_by_model_year").iterdir()
        if path.is_dir()
    )


def test_reports_are_sorted_by_count_descending(spark):
    cars_df = frame(
        spark,
        [
            make_car(city=f"City {n % 7}", model_year=2010 + n % 7)
            for m in range(20)
            for n in range(m)
        ],
    )
    for report_df in (
        standard.cars_per_city(cars_df),
        standard.cars_by_model_year(cars_df),
    ):
        counts = [row[1] for row in report_df.collect()]
        assert counts == sorted(counts, reverse=True) and len(set(counts)) == 7


@pytest.mark.parametrize("partitions", [1, 5])
def test_ties_never_add_rows_and_do_not_depend_on_partitioning(spark, partitions):
    cars_df = frame(
        spark, [make_car(model=model) for model in (None, "D", "C", "B", "A", "E", "E")]
    ).repartition(partitions)
    assert [
        (row.place, row.model) for row in standard.top_vehicles(cars_df).collect()
    ] == [(1, "E"), (2, "A"), (3, "B")]
    tied_df = cars_df.filter("model is null or model < 'E'")
    assert [
        row.model for row in standard.top_vehicle_by_postal_code(tied_df).collect()
    ] == ["A"]


def test_reports_are_written_as_snappy_parquet_to_expected_paths(spark, tmp_path):
    output_dir = tmp_path / "new" / "reports"
    reporting.write_reports(frame(spark, CARS), str(output_dir))
    columns = {
        path.name: pq.read_table(path).column_names for path in output_dir.glob("[!_]*")
    }
    assert columns == {
        "electric_cars_per_city.parquet": ["city", "num_electric_cars"],
        "top_3_most_popular_vehicles.parquet": ["make", "model", "popularity"],
        "popular_vehicle_by_postal_code.parquet": [
            "postal_code",
            "make",
            "model",
            "popularity",
        ],
        "electric_cars_by_model_year": ["num_cars", "model_year"],
    }
    assert list_year_folders(output_dir) == ["model_year=2019", "model_year=2021"]
    footers = [pq.read_metadata(path) for path in output_dir.rglob("part-*.parquet")]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"SNAPPY"}
    assert_same_rows(
        reporting.read_reports(spark, str(output_dir)).collect(), EXPECTED_STACKED_ROWS
    )


@pytest.mark.parametrize("keep_other_years", [False, True])
def test_rerun_overwrites_reports(spark, tmp_path, keep_other_years):
    reporting.write_reports(
        frame(spark, [*CARS, make_car(city="Gone", model_year=1999)]), str(tmp_path)
    )
    reporting.write_reports(frame(spark, CARS), str(tmp_path), keep_other_years)
    retained_rows = (
        [("year", None, None, 1999, None, None, None, 1)] if keep_other_years else []
    )
    assert_same_rows(
        reporting.read_reports(spark, str(tmp_path)).collect(),
        EXPECTED_STACKED_ROWS + retained_rows,
    )


def test_completed_reports_are_preserved_when_later_report_fails(spark, tmp_path):
    with pytest.raises(Exception, match="model_year"):
        reporting.write_reports(frame(spark, CARS).drop("model_year"), str(tmp_path))
    assert [
        report.read(spark, str(tmp_path)).count() for report in reporting.REPORTS[:3]
    ] == [3, 3, 3]


@pytest.mark.parametrize("keep_other_years", [False, True])
def test_failed_rerun_preserves_previous_reports(spark, tmp_path, keep_other_years):
    reporting.write_reports(frame(spark, CARS), str(tmp_path))
    failing_df = (
        frame(spark, CARS)
        .repartition(2)
        .filter("raise_error('made-up failure ' || rand()) IS NULL")
    )
    with pytest.raises(Exception, match="made-up failure"):
        reporting.write_reports(failing_df, str(tmp_path), keep_other_years)
    assert_same_rows(
        reporting.read_reports(spark, str(tmp_path)).collect(), EXPECTED_STACKED_ROWS
    )


@pytest.mark.parametrize(
    ("report", "keep_other_years", "renames"),
    [
        (reporting.CITY, True, 2),
        (reporting.YEARLY, False, 2),
        (reporting.YEARLY, True, 4),
    ],
    ids=["plain", "all years", "some years"],
)
def test_failure_at_any_rename_preserves_previous_report(
    spark, tmp_path, report, keep_other_years, renames
):
    def publish(cars: list[dict]) -> None:
        reporting.publish_report(
            report, frame(spark, cars), str(tmp_path), keep_other_years
        )

    publish(CARS)
    previous_rows = report.read(spark, str(tmp_path)).collect()
    for rename_index in range(renames):
        with failing_rename(rename_index):
            publish(CARS * 2)
        assert_same_rows(report.read(spark, str(tmp_path)).collect(), previous_rows)


def test_failed_rerun_still_restores_report_after_writer_crash(spark, tmp_path):
    publish = partial(
        reporting.publish_report, reporting.CITY, output_dir=str(tmp_path)
    )
    publish(frame(spark, CARS))
    with failing_rename(1, dies=True):
        publish(frame(spark, [make_car()]))
    with pytest.raises(Exception, match="made-up failure"):
        publish(
            frame(spark, CARS)
            .repartition(2)
            .filter("raise_error('made-up failure ' || rand()) IS NULL")
        )
    assert reporting.CITY.read(spark, str(tmp_path)).count() == 3


def test_partially_published_yearly_report_is_unreadable_until_recovered(
    spark, tmp_path
):
    report = reporting.YEARLY
    cars = [make_car(model_year=2020), make_car(model_year=2021)]
    reporting.publish_report(report, frame(spark, cars), str(tmp_path))
    with failing_rename(2, dies=True):
        reporting.publish_report(report, frame(spark, cars * 2), str(tmp_path))
    with pytest.raises(publishing.IncompleteWriteError):
        report.read(spark, str(tmp_path))
    publishing.recover_output(spark, report.path(str(tmp_path)))
    assert_same_rows(
        report.read(spark, str(tmp_path)).collect(), [(2020, 1), (2021, 1)]
    )


@pytest.mark.parametrize("query", [queries.report_job, queries.report_summary])
def test_previews_are_printed_when_logging_is_not_configured(
    spark, sample_dir, capsys, monkeypatch, query
):
    monkeypatch.setattr(reporting.log, "propagate", False)
    query(spark, sample_dir)
    stderr = capsys.readouterr().err
    assert all(f"Report {report.name} has" in stderr for report in reporting.REPORTS)
    assert stderr.count("num_electric_cars") == 5


@pytest.mark.parametrize(
    "job",
    [reporting.write_reports, lambda cars_df, _: reporting.summarise_reports(cars_df)],
)
def test_shape_and_first_five_rows_are_logged(spark, tmp_path, caplog, job):
    job(frame(spark, [make_car(city=f"City {n}") for n in range(7)]), str(tmp_path))
    (city_message,) = [
        message for message in caplog.messages if message.startswith("Report city")
    ]
    assert (
        "7 rows and 2 columns" in city_message
        and city_message.count("num_electric_cars") == 5
    )


def test_yearly_refresh_preserves_absent_years_and_other_reports(spark, tmp_path):
    reporting.publish_report(reporting.CITY, frame(spark, CARS), str(tmp_path))
    earlier = date(2024, 3, 31)
    later = date(2024, 6, 30)
    date_year_pairs = [
        (earlier, 2010),
        (earlier, 2020),
        (earlier, 2020),
        (later, 2020),
        (later, None),
    ]
    extracts_df = frame(
        spark,
        [make_car(extract_date=day, model_year=year) for day, year in date_year_pairs],
        EXTRACTS,
    )
    for _ in range(2):
        written_df = reporting.refresh_yearly_report(extracts_df, str(tmp_path))
        assert_same_rows(written_df.collect(), [(2010, 1, earlier), (2020, 1, later)])
    assert reporting.CITY.read(spark, str(tmp_path)).count() == 3


class TestCsvToReports:
    FILES = {
        "good.csv": to_csv_text(CARS),
        "gap.csv": to_csv_text(CARS) + "\n",
        "overflow.csv": to_csv_text([make_car(base_msrp=2**40)]),
    }

    @pytest.fixture
    def run(self, spark, tmp_path):
        source = write_files(tmp_path / "landing", self.FILES)
        return partial(
            reporting.csv_to_reports,
            spark,
            source,
            f"{tmp_path}/table",
            f"{tmp_path}/out",
        )

    def test_reports_include_only_valid_files_and_rerun_is_idempotent(
        self, spark, run, tmp_path, caplog
    ):
        for _ in range(2):
            run()
            assert_same_rows(
                reporting.read_reports(spark, f"{tmp_path}/out").collect(),
                EXPECTED_STACKED_ROWS,
            )
        assert (
            "gap.csv: mismatch" in caplog.text and "overflow.csv: failed" in caplog.text
        )

    def test_stop_on_error_writes_no_report(self, run, tmp_path):
        with pytest.raises(LoadError):
            run(stop_on_error=True)
        assert not (tmp_path / "out").exists()
