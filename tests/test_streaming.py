"""Compare each streaming job with the batch result after incremental input and a mid-batch crash."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta
from operator import itemgetter
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from plugbook.plans.sql import WRITTEN_YEARS
from plugbook.reports.sql import TOP_3_VEHICLES, TOP_VEHICLE_BY_POSTAL_CODE
from plugbook.schema import CHANGES, COLUMNS, VEHICLES
from plugbook.sources.day_folders import DatePartitionedDataset
from plugbook.sources.keyed_table import KeyedTable
from plugbook.sources.table import BatchMarker
from plugbook.streaming.changes import (
    CityCounts,
    CurrentRegistrations,
    DailyChanges,
    FeedArchive,
)
from plugbook.streaming.ingest import CsvIngest
from plugbook.streaming.reports import PostalLeaders, TopVehicles, YearlyCounts
from tests import odd_data, plain_csv
from tests.builders import make_car, make_change, frame, write_files
from tests.comparison import assert_matches_sql, assert_same_rows

DATA = odd_data.generate_datasets()
FEED = DATA["registration_feed"]


class StreamJobRunner:
    """Write Parquet files to a streaming source directory and process them with a new job instance per run."""

    def __init__(self, spark, tmp_path, job_type, schema=CHANGES):
        self.new_job = lambda job_type=job_type: job_type(spark, str(tmp_path / "job"))
        self.source = tmp_path / "source"
        self.schema = schema
        self.job_type = job_type
        self.source.mkdir()

    def drop(self, rows: list[dict]) -> None:
        file_name = f"{len(list(self.source.iterdir()))}.parquet"
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(self.schema)),
            self.source / file_name,
        )

    def run(self):
        self.new_job().catch_up(str(self.source))
        return self.new_job().result()

    def run_and_crash(self) -> None:
        """Simulate a crash after the batch is written but before Spark commits it to the checkpoint."""

        class CrashingJob(self.job_type):
            def apply(self, batch_df, marker):
                super().apply(batch_df, marker)
                raise ConnectionError("made-up crash")

        with pytest.raises(StreamingQueryException, match="made-up crash"):
            self.new_job(CrashingJob).catch_up(str(self.source))

    def in_waves(self, rows: list[dict]):
        self.drop(rows[0::3])
        self.run()
        self.drop(rows[1::3])
        self.run_and_crash()
        self.drop(rows[2::3])
        return self.run()


def made_up_crash(*_) -> None:
    raise ConnectionError("made-up crash")


def expected_registrations(changes: list[dict]) -> list[dict]:
    valid_changes = [
        row
        for row in changes
        if row["dol_vehicle_id"] is not None and row["changed_at"] is not None
    ]
    latest = {
        row["dol_vehicle_id"]: row
        for row in sorted(valid_changes, key=itemgetter("changed_at", "change_id"))
    }
    return [row for row in latest.values() if row["change_type"] != "remove"]


def sort_by_change_id(rows) -> list[dict]:
    return sorted(rows, key=itemgetter("change_id"))


@pytest.mark.parametrize(
    ("job_type", "statement"),
    [
        (TopVehicles, TOP_3_VEHICLES),
        (PostalLeaders, TOP_VEHICLE_BY_POSTAL_CODE),
        (YearlyCounts, WRITTEN_YEARS),
    ],
    ids=["top vehicles", "postal leaders", "yearly counts"],
)
def test_reports_on_appended_rows_match_reference_sql(
    spark, tmp_path, odd_dir, job_type, statement
):
    result_df = StreamJobRunner(spark, tmp_path, job_type, VEHICLES).in_waves(
        DATA["electric_vehicles"]
    )
    assert_matches_sql(result_df, statement, odd_dir)


def test_later_batch_moves_unranked_vehicle_into_top_three(spark, tmp_path):
    runner = StreamJobRunner(spark, tmp_path, TopVehicles, VEHICLES)
    runner.drop([make_car(model=model) for model in "AAAABBBBCCCDD"])
    assert [row.model for row in runner.run().orderBy("place").collect()] == [
        "A",
        "B",
        "C",
    ]
    runner.drop([make_car(model="D")] * 3)
    assert_same_rows(
        runner.run().drop("make").collect(), [(1, "D", 5), (2, "A", 4), (3, "B", 4)]
    )


def test_batch_rewrites_only_affected_year_partitions(spark, tmp_path):
    runner = StreamJobRunner(spark, tmp_path, YearlyCounts, VEHICLES)
    runner.drop([make_car(model_year=2020), make_car(model_year=2021)])
    unaffected_files = [
        path for path in runner.run().inputFiles() if "model_year=2020" in path
    ]
    runner.drop([make_car(model_year=2021)])
    result_df = runner.run()
    assert_same_rows(result_df.collect(), [(2020, 1), (2021, 2)])
    assert unaffected_files and set(unaffected_files) < set(result_df.inputFiles())


def test_current_registrations(spark, tmp_path):
    result_df = StreamJobRunner(spark, tmp_path, CurrentRegistrations).in_waves(FEED)
    expected = [
        {name: row[name] for name in (*COLUMNS, "change_id", "changed_at")}
        for row in expected_registrations(FEED)
    ]
    assert sort_by_change_id(result_df.toArrow().to_pylist()) == sort_by_change_id(
        expected
    )


def test_late_change_does_not_overwrite_newer_row_or_undo_delete(spark, tmp_path):
    runner = StreamJobRunner(spark, tmp_path, CurrentRegistrations)
    runner.drop(
        [
            make_change(1, 1, day=9, change_type="remove"),
            make_change(2, 2, day=9, city="Newer"),
        ]
    )
    runner.run()
    runner.drop(
        [
            make_change(3, 1, day=1, change_type="add"),
            make_change(4, 2, day=1, city="Older"),
        ]
    )
    assert [(row.dol_vehicle_id, row.city) for row in runner.run().collect()] == [
        (2, "Newer")
    ]


def test_city_counts(spark, tmp_path):
    result_df = StreamJobRunner(spark, tmp_path, CityCounts).in_waves(FEED)
    assert_same_rows(
        result_df.collect(),
        Counter(row["city"] for row in expected_registrations(FEED)).items(),
    )


def test_city_counts_recover_from_crash_between_table_upserts(
    spark, tmp_path, monkeypatch
):
    runner = StreamJobRunner(spark, tmp_path, CityCounts)
    runner.drop([make_change(1, 1, day=1), make_change(2, 2, day=1, city=None)])
    runner.run()
    runner.drop([make_change(3, 1, day=2, city=None)])
    original_upsert = KeyedTable.upsert

    def crash_after_report_upsert(table, df, marker):
        if table.keys != ["city"]:
            raise ConnectionError("made-up crash")
        original_upsert(table, df, marker)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(KeyedTable, "upsert", crash_after_report_upsert)
        runner.run()
    assert_same_rows(runner.run().collect(), [(None, 2)])


def test_daily_changes(spark, tmp_path):
    groups = defaultdict(list)
    for row in {row["change_id"]: row for row in FEED if row["changed_at"]}.values():
        groups[row["changed_at"].date(), row["state"]].append(row)
    expected = [
        (
            *key,
            len(rows),
            sum(row["change_type"] == "add" for row in rows),
            sum(row["change_type"] == "remove" for row in rows),
            sum(
                row["published_at"] - row["changed_at"] > timedelta(days=7)
                for row in rows
            ),
        )
        for key, rows in groups.items()
    ]
    assert_same_rows(
        StreamJobRunner(spark, tmp_path, DailyChanges).in_waves(FEED).collect(),
        expected,
    )


def test_late_redelivery_after_restart_is_deduplicated_without_state_store(
    spark, tmp_path, monkeypatch
):
    runner = StreamJobRunner(spark, tmp_path, DailyChanges)
    runner.drop([make_change(1, 1, day=0)])
    # The first run crashes after writing the counts but before writing the change IDs.
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(DatePartitionedDataset, "add", made_up_crash)
        runner.run()
    runner.drop([make_change(2, 1, day=900)])
    runner.run()
    runner.drop([make_change(1, 1, day=0), make_change(3, 2, day=0)])
    assert [row.changes for row in runner.run().orderBy("change_day").collect()] == [
        2,
        1,
    ]
    assert not (tmp_path / "job" / "checkpoint" / "state").exists()


def test_failed_write_is_not_visible_in_archive(spark, tmp_path):
    archive = FeedArchive(spark, str(tmp_path)).archive()
    changes_df = frame(spark, [make_change(i, i, day=i) for i in range(20)], CHANGES)
    changes_df = changes_df.withColumn("published_day", F.to_date("published_at"))
    archive.add(changes_df.where("change_id < 2"))
    # Simulate a task that fails after the other tasks have written their files.
    failing_df = changes_df.repartition(4).withColumn(
        "vin", F.expr("IF(change_id = 19, raise_error('made-up crash'), vin)")
    )
    with pytest.raises(Exception, match="made-up crash"):
        archive.add(archive.unseen(failing_df))
    assert sorted(row.change_id for row in archive.read().collect()) == [0, 1]


def test_feed_archive(spark, tmp_path):
    result_df = StreamJobRunner(spark, tmp_path, FeedArchive).in_waves(FEED)
    unique_changes = {
        row["change_id"]: row | {"published_day": row["published_at"].date()}
        for row in FEED
    }
    assert sort_by_change_id(result_df.toArrow().to_pylist()) == sort_by_change_id(
        unique_changes.values()
    )
    partition_dirs = {
        path.name for path in (tmp_path / "job" / "archive").glob("[!_.]*")
    }
    assert partition_dirs == {
        f"published_day={row['published_day']}" for row in unique_changes.values()
    }


def test_archive_recovers_from_interrupted_write(spark, tmp_path):
    rows = [make_change(i, i, day=0) for i in range(3)]
    runner = StreamJobRunner(spark, tmp_path, FeedArchive)
    runner.drop(rows)
    # Simulate an interrupted write that committed one change and left another in its temporary directory.
    for row, subdir in zip(rows, ["", "_temporary/0/task_202401010000_0001_m_000000"]):
        partition_dir = (
            tmp_path / "job" / "archive" / subdir / "published_day=2024-01-01"
        )
        partition_dir.mkdir(parents=True)
        pq.write_table(
            pa.Table.from_pylist([row], to_arrow_schema(CHANGES)),
            partition_dir / f"{row['change_id']}.parquet",
        )
    assert sorted(row.change_id for row in runner.run().collect()) == [0, 1, 2]


def test_csv_files_are_loaded_exactly_once(spark, tmp_path, caplog):
    files = [
        (f"{i}.csv", text)
        for i, text in enumerate(odd_data.generate_csv_texts(Random(9)))
    ]
    runner = StreamJobRunner(spark, tmp_path, CsvIngest)
    write_files(runner.source, dict(files[::2]))
    runner.run_and_crash()
    write_files(runner.source, dict(files[1::2]))
    result_df = runner.run().withColumn(
        "file_id", F.substring_index("file_id", "/", -1)
    )

    expected_by_file = {name: plain_csv.parse_typed_rows(text) for name, text in files}
    assert_same_rows(
        result_df.collect(),
        [(name, *row) for name, rows in expected_by_file.items() for row in rows or []],
    )
    failed_files = {
        row.file_id.rsplit("/", 1)[1]
        for row in runner.new_job().ledger().where("status = 'failed'").collect()
    }
    assert failed_files == {
        name for name, rows in expected_by_file.items() if rows is None
    }
    assert all(f"/{name}: failed" in caplog.text for name in failed_files)


def test_running_job_respects_max_files_per_batch(spark, tmp_path):
    runner = StreamJobRunner(spark, tmp_path, CityCounts)
    job = CityCounts(spark, str(tmp_path / "job"), max_files_per_batch=1)
    query = job.start(str(runner.source), interval="100 milliseconds")
    try:
        runner.drop([make_change(1, 1, day=1)])
        runner.drop([make_change(2, 1, day=2, city="Wick")])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(job.result().collect(), [("Wick", 1)])
    applied = [
        job.vehicles().table.has(BatchMarker(f"stream {query.id}", batch_id))
        for batch_id in range(3)
    ]
    assert applied == [True, True, False]


@pytest.mark.parametrize(
    "job_type",
    [CsvIngest, FeedArchive, CityCounts, DailyChanges, PostalLeaders, YearlyCounts],
)
def test_empty_source_returns_no_rows_and_missing_source_raises(
    spark, tmp_path, job_type
):
    runner = StreamJobRunner(spark, tmp_path, job_type)
    assert runner.run().collect() == []
    with pytest.raises(FileNotFoundError):
        runner.new_job().start(str(tmp_path / "absent"))
