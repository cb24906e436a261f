from __future__ import annotations

import pytest

from plugbook.catalog import QUERIES, STREAM_JOBS
from plugbook.cli import main
from plugbook.plans.reporting import CITY
from plugbook.sources import datasets
from plugbook.sources.table import Table
from tests.builders import make_car, to_csv_text, write_files

pytestmark = pytest.mark.usefixtures("spark")


def test_list_describes_every_query_and_job(capsys):
    assert main(["list"]) == 0
    listed_names = [
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if len(line.split()) > 2
    ]
    assert listed_names == [*QUERIES, *STREAM_JOBS]


def test_run_builds_reports_from_csv_and_exits_nonzero_on_bad_files(spark, tmp_path):
    source = write_files(tmp_path / "in", {"good.csv": to_csv_text([make_car()] * 2)})
    command = [
        "run",
        "--csv",
        source,
        "--table",
        f"{tmp_path}/table",
        "--output",
        f"{tmp_path}/out",
    ]
    assert main(command) == 0
    assert main(["check", "--table", f"{tmp_path}/table"]) == 0

    write_files(
        tmp_path / "in", {"overflow.csv": to_csv_text([make_car(model_year=2**31)])}
    )
    assert main(command) == 1
    assert CITY.read(spark, f"{tmp_path}/out").collect() == [("Ostmere", 2)]


def test_sql_queries_loaded_table_by_name(spark, tmp_path):
    table_args = ["--table", f"{tmp_path}/table"]
    assert main(["create", *table_args]) == 0
    assert (
        main(
            [
                "bulk-load",
                "--csv",
                write_files(tmp_path / "in", {"a.csv": to_csv_text([make_car()] * 2)}),
                *table_args,
            ]
        )
        == 0
    )
    statement = "SELECT City, COUNT(*) AS cars FROM electric_vehicles GROUP BY City"
    assert main(["sql", statement, *table_args, "--output", f"{tmp_path}/out"]) == 0
    assert spark.read.parquet(f"{tmp_path}/out").collect() == [("Ostmere", 2)]
    assert main(["create", "--table", f"{tmp_path}/other"]) == 1


def test_missing_input_fails_without_traceback(tmp_path, caplog):
    assert (
        main(
            [
                "ingest",
                "--csv",
                f"{tmp_path}/absent.csv",
                "--table",
                f"{tmp_path}/table",
            ]
        )
        == 1
    )
    assert "absent.csv" in caplog.text


def test_maintenance_commands(spark, tmp_path, odd_dir):
    table_args = ["--table", f"{tmp_path}/table"]
    source = write_files(
        tmp_path / "in", {"a.csv": to_csv_text([make_car()] * 3, delimiter=";")}
    )
    assert main(["bulk-load", "--csv", source, "--separator", ";", *table_args]) == 0
    assert main(["bulk-load", "--csv", source, "--detect", *table_args]) == 0
    assert (
        main(
            [
                "find",
                "--ids",
                "1",
                "5000000001",
                "--output",
                f"{tmp_path}/found",
                *table_args,
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/found").count() == 6
    assert main(["deduplicate", *table_args]) == 0
    assert main(["export", "--file", f"{tmp_path}/export.csv", *table_args]) == 0
    assert (tmp_path / "export.csv").read_text() == to_csv_text([make_car()])

    assert (
        main(["merge", "--changes", datasets.CHANGES.path(odd_dir), *table_args]) == 0
    )
    assert (
        main(["reload", "--extracts", datasets.EXTRACTS.path(odd_dir), *table_args])
        == 0
    )
    assert main(["compact", *table_args]) == 0
    assert main(["report", "--output", f"{tmp_path}/out", *table_args]) == 0
    total_cars = sum(
        row.num_electric_cars for row in CITY.read(spark, f"{tmp_path}/out").collect()
    )
    assert total_cars == Table(spark, table_args[1]).read().count() > 1


def test_query_and_stream(spark, tmp_path, odd_dir, capsys):
    assert (
        main(
            [
                "query",
                "top_3_vehicles",
                "--data",
                odd_dir,
                "--output",
                f"{tmp_path}/top",
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/top").count() == 3

    source = write_files(tmp_path / "in", {"a.csv": to_csv_text([make_car()])})
    assert (
        main(
            ["stream", "csv_ingest", "--source", source, "--folder", f"{tmp_path}/job"]
        )
        == 0
    )
    assert "Ostmere" in capsys.readouterr().out
