"""Tests for CSV ingestion into the table. All malformed files are synthetic."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path
from random import Random

import pytest

from plugbook.plans.ingest import ingest, ingest_deduplicated_deliveries, ingest_uploads
from plugbook.plans.load import (
    FILE_ID,
    LoadError,
    LoadRules,
    list_ledger_folders,
    load_files,
    reconcile,
    require_successful_load,
)
from plugbook.plans.maintenance import compact
from plugbook.schema import HEADERS, UPLOADS
from plugbook.sources.csv_files import Dialect
from plugbook.sources.landing import LandingZone
from plugbook.sources.table import Table
from plugbook.workspace import create_local_frame
from tests import odd_data, plain_csv
from tests.builders import (
    FEED_START,
    as_tuples,
    make_car,
    to_csv_text,
    frame,
    write_files,
)
from tests.comparison import assert_same_rows
from tests.faults import failing_rename

CARS = [
    make_car(),
    make_car(city="Wick", electric_utility=None, base_msrp=41_000),
    make_car(census_tract="00000000001"),
]
VALID_CSV = to_csv_text(CARS)
OVERFLOWING_CSV = to_csv_text([*CARS, make_car(model_year=2**31)])


@pytest.fixture
def table_path(tmp_path) -> str:
    return str(tmp_path / "table")


@pytest.fixture
def landing(tmp_path):
    return lambda files: write_files(tmp_path / "landing", files)


def outcomes_by_name(outcomes_df) -> dict:
    return {
        row.name: (row.csv_rows, row.table_rows, row.status)
        for row in outcomes_df.collect()
    }


def read_table_rows(spark, table_path) -> list:
    return Table(spark, table_path).read().collect()


def test_valid_file_is_loaded_unchanged(spark, landing, table_path):
    outcomes_df = ingest(spark, landing({"a.csv": VALID_CSV}), table_path)
    assert outcomes_by_name(outcomes_df) == {"a.csv": (3, 3, "ok")}
    assert_same_rows(read_table_rows(spark, table_path), as_tuples(CARS))
    require_successful_load(outcomes_df)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_edge_case_files_match_reference_parser(spark, landing, table_path):
    files = {
        f"{index}.csv": text
        for index, text in enumerate(odd_data.generate_csv_texts(Random(5)))
    }
    expected_by_file = {
        name: plain_csv.parse_typed_rows(text) for name, text in files.items()
    }
    outcomes = outcomes_by_name(ingest(spark, landing(files), table_path))

    assert_same_rows(
        read_table_rows(spark, table_path),
        [row for rows in expected_by_file.values() for row in rows or []],
    )
    for name, rows in expected_by_file.items():
        csv_row_count = files[name].count("\n") - 1
        status = (
            "failed"
            if rows is None
            else "ok" if len(rows) == csv_row_count else "mismatch"
        )
        assert outcomes[name] == (csv_row_count, len(rows or []), status)


def test_reports_status_for_each_error_type(spark, landing, table_path, caplog):
    files = {
        "good.csv": VALID_CSV,
        "header-only.csv": to_csv_text([]),
        "overflow.csv": OVERFLOWING_CSV,
        "gap.csv": VALID_CSV + "\n",
        "empty.csv": "",
        "latin.csv": VALID_CSV.encode() + b"Br\xe9a\n",
        "open.csv": VALID_CSV + '"never closed\n',
        "inches.csv": VALID_CSV + '17" wheels\n18" wheels\n',
    }
    outcomes_df = ingest(spark, landing(files), table_path)
    assert outcomes_by_name(outcomes_df) == {
        "good.csv": (3, 3, "ok"),
        "header-only.csv": (0, 0, "ok"),
        "overflow.csv": (4, 0, "failed"),
        "gap.csv": (4, 3, "mismatch"),
        "empty.csv": (-1, 0, "mismatch"),
        "latin.csv": (None, 0, "bad_encoding"),
        "open.csv": (4, 0, "failed"),
        "inches.csv": (5, 5, "ok"),
    }
    assert "overflow.csv: failed: model_year is out of range: 2147483648" in caplog.text
    with pytest.raises(
        LoadError, match="gap.csv: mismatch: the file counts 4 rows, but 3 were read"
    ):
        require_successful_load(outcomes_df)


def test_failed_file_leaves_table_unchanged(spark, landing, table_path, configure):
    existing_cars = [make_car(city="Earlier")]
    Table.create(spark, table_path).append(frame(spark, existing_cars))
    # Split the file across many tasks so that only the last one hits the overflow.
    configure({"spark.sql.files.maxPartitionBytes": 2000})
    ingest(
        spark,
        landing({"a.csv": to_csv_text([*CARS * 30, make_car(base_msrp=-(2**31) - 1)])}),
        table_path,
    )
    assert_same_rows(
        read_table_rows(spark.newSession(), table_path), as_tuples(existing_cars)
    )


def test_partitioned_table_loads_only_valid_files(spark, landing, table_path):
    Table.create(spark, table_path, partition_by=["city"])
    ingest(spark, landing({"a.csv": VALID_CSV, "b.csv": OVERFLOWING_CSV}), table_path)
    assert_same_rows(read_table_rows(spark, table_path), as_tuples(CARS))


def test_rejects_file_modified_between_read_passes(spark, landing, table_path):
    csv = LandingZone(spark, landing({"a.csv": VALID_CSV + "\n\n"})).read()
    landing({"a.csv": VALID_CSV + "x\n"})
    (entry,) = load_files(Table.create(spark, table_path), csv).collect()
    assert (entry.table_rows, entry.error) == (0, "the file changed while it was read")


def test_missing_input_raises_before_any_write(spark, tmp_path, landing, table_path):
    with pytest.raises(FileNotFoundError):
        ingest(spark, str(tmp_path / "absent"), table_path)
    with pytest.raises(FileNotFoundError, match="b.csv"):
        ingest(
            spark,
            landing({"a.csv": VALID_CSV}),
            table_path,
            names=create_local_frame(spark, [("b.csv",)], "name string"),
        )
    assert not (tmp_path / "table").exists()


def test_unlisted_files_are_ignored(spark, landing, table_path):
    names_df = create_local_frame(spark, [("a.csv",)], "name string")
    outcomes_df = ingest(
        spark,
        landing({"a.csv": VALID_CSV, "b.csv": VALID_CSV}),
        table_path,
        names=names_df,
    )
    assert list(outcomes_by_name(outcomes_df)) == ["a.csv"]
    assert len(read_table_rows(spark, table_path)) == 3


def test_rerun_loads_only_new_and_corrected_files(spark, landing, table_path):
    ingest(spark, landing({"a.csv": VALID_CSV, "b.csv": OVERFLOWING_CSV}), table_path)
    outcomes_df = ingest(
        spark, landing({"b.csv": VALID_CSV, "c.csv": VALID_CSV}), table_path
    )
    assert outcomes_by_name(outcomes_df) == dict.fromkeys(
        ["a.csv", "b.csv", "c.csv"], (3, 3, "ok")
    )
    assert_same_rows(read_table_rows(spark, table_path), as_tuples(CARS * 3))


def test_count_records_accepts_blank_lines_and_quoted_newlines(
    spark, landing, table_path
):
    source = landing({"a.csv": to_csv_text([make_car(city="two\nlines")]) + "\n"})
    assert outcomes_by_name(
        ingest(spark, source, table_path, LoadRules(count_records=True))
    ) == {"a.csv": (1, 1, "ok")}


def test_files_with_row_count_mismatch_can_be_rejected(spark, landing, table_path):
    source = landing({"good.csv": VALID_CSV, "gap.csv": VALID_CSV + "\n"})
    outcomes = outcomes_by_name(
        ingest(spark, source, table_path, LoadRules(keep_mismatched=False))
    )
    assert outcomes["gap.csv"] == (4, 0, "mismatch")
    assert len(read_table_rows(spark, table_path)) == 3


def test_strict_load_maps_columns_by_position_and_rejects_whole_files(
    spark, landing, table_path, caplog
):
    swapped_headers = [HEADERS[0], HEADERS[2], HEADERS[1], *HEADERS[3:]]
    files = {
        "swapped.csv": to_csv_text([make_car()], swapped_headers) + "\n",
        "padded.csv": to_csv_text([make_car(), make_car(model_year=" 2021")]),
        "short.csv": VALID_CSV + "0AB12CD34E,Lowdale\n",
        "long.csv": to_csv_text(CARS, [*HEADERS, "Clerk"]),
        "overflow.csv": OVERFLOWING_CSV,
    }
    ingest(spark, landing(files), table_path, LoadRules(strict=True))
    assert_same_rows(
        read_table_rows(spark, table_path),
        as_tuples([make_car(county="Ostmere", city="Harrowfen")]),
    )
    assert "short.csv: failed: a record has 2 fields, not 17" in caplog.text
    assert "padded.csv: failed: model_year is not an integer" in caplog.text


def test_strict_load_without_header(spark, landing, table_path):
    source = landing({"a.csv": VALID_CSV.split("\n", 1)[1]})
    outcomes_df = ingest(
        spark, source, table_path, LoadRules(strict=True), Dialect(has_header=False)
    )
    assert outcomes_by_name(outcomes_df) == {"a.csv": (3, 3, "ok")}


def test_batched_ingest_matches_single_batch_and_fetches_pending_files_once(
    spark, tmp_path, landing, monkeypatch
):
    files = {
        f"office {n} [50%+].csv": (VALID_CSV, OVERFLOWING_CSV, "")[n % 3]
        for n in range(5)
    }
    source = landing(
        files
        | {
            f"cut.csv.part-{n}": line
            for n, line in enumerate(VALID_CSV.splitlines(keepends=True))
        }
    )
    single_batch_outcomes = outcomes_by_name(
        ingest(spark, source, f"{tmp_path}/at-once")
    )

    iterator_calls, batch_sizes = [], []
    dataframe_cls = type(spark.range(0))
    original_read = LandingZone.read
    original_to_local_iterator = dataframe_cls.toLocalIterator
    monkeypatch.setattr(
        dataframe_cls,
        "toLocalIterator",
        lambda df: iterator_calls.append(df) or original_to_local_iterator(df),
    )
    monkeypatch.setattr(
        LandingZone,
        "read",
        lambda batch, dialect: batch_sizes.append(batch.listing().count())
        or original_read(batch, dialect),
    )
    monkeypatch.setattr("plugbook.sources.landing._MAX_FILES_IN_A_PLAN", 5)
    monkeypatch.setattr("plugbook.plans.ingest.MAX_SMALL_FOLDERS", 3)
    assert (
        outcomes_by_name(
            ingest(spark, source, f"{tmp_path}/batched", files_per_batch=2)
        )
        == single_batch_outcomes
    )
    assert (len(iterator_calls), batch_sizes) == (1, [2, 2, 2])
    table = Table(spark, f"{tmp_path}/batched")
    assert (
        max(len(table.folders()), len(list_ledger_folders(table))) < 3
        and table.read().count() == 9
    )


def test_reconcile_detects_missing_rows(spark, landing, table_path):
    ingest(spark, landing({"a.csv": VALID_CSV}), table_path)
    table = Table(spark, table_path)
    assert [row[1:] for row in reconcile(table).collect()] == [(3, 3, True)]
    table.replace(table.read([FILE_ID]).filter("city <> 'Wick'"))
    assert [row[1:] for row in reconcile(table).collect()] == [(3, 2, False)]


def test_compaction_preserves_rows_and_ledger(spark, landing, table_path):
    source = landing({"a.csv": VALID_CSV, "b.csv": VALID_CSV})
    ingest(spark, source, table_path, files_per_batch=1)
    table = Table(spark, table_path)
    compact(table)
    assert (len(table.folders()), len(list_ledger_folders(table))) == (1, 1)
    ingest(spark, source, table_path)
    assert [row[1:] for row in reconcile(Table(spark, table_path)).collect()] == [
        (3, 3, True)
    ] * 2


def test_uploads_are_loaded_once(spark, table_path):
    uploads = [
        {"upload_id": upload_id, "content": VALID_CSV.encode("utf-8-sig")}
        for upload_id in range(2)
    ]
    ingest_uploads(frame(spark, uploads[:1], UPLOADS), table_path)
    assert ingest_uploads(frame(spark, uploads, UPLOADS), table_path).count() == 2
    assert_same_rows(read_table_rows(spark, table_path), as_tuples(CARS * 2))


class TestRestart:
    FILES = {
        "1.csv": VALID_CSV,
        "2.csv": VALID_CSV,
        "3.csv": OVERFLOWING_CSV,
        "4.csv": VALID_CSV + "\n",
        "5.csv": "",
        "6.csv": VALID_CSV,
    }
    FINAL = [
        (1, "skipped", 0),
        (2, "loaded", 3),
        (3, "failed", 0),
        (4, "loaded", 3),
        (5, "loaded", 0),
        (6, "skipped", 0),
    ]

    @pytest.fixture
    def run(self, spark, landing, table_path):
        # Files 1, 2 and 6 are duplicate deliveries; file 2 is the earliest.
        file_names_by_id = {1: "a", 2: "a", 3: "b", 4: "c", 5: "d", 6: "a"}
        rows = [
            (n, name, FEED_START + timedelta(days=int(n == 1)), f"{n}.csv")
            for n, name in file_names_by_id.items()
        ]
        deliveries_df = create_local_frame(
            spark,
            rows,
            "file_id bigint, file_name string, received_at timestamp, name string",
        )
        source = landing(self.FILES)
        return lambda **options: ingest_deduplicated_deliveries(
            spark, source, table_path, deliveries_df, **options
        ).collect()

    def test_partial_run_resumes_and_rerun_is_noop(self, spark, run, table_path):
        assert [row.status for row in run(files_per_batch=2, max_batches=1)].count(
            "pending"
        ) == 2
        assert_same_rows(run(files_per_batch=2), self.FINAL)
        paths_before_rerun = set(Path(table_path).rglob("*"))
        assert_same_rows(run(), self.FINAL)
        assert set(Path(table_path).rglob("*")) == paths_before_rerun
        assert len(read_table_rows(spark, table_path)) == 6

    def test_orphaned_ledger_entry_is_rolled_back(self, spark, run, table_path):
        table_name = Table.create(spark, table_path).name
        with failing_rename(1, dies=True):
            run()
        assert spark.newSession().table(table_name).count() == 0
        assert_same_rows(run(), self.FINAL)
        assert spark.table(table_name).count() == 6

    def test_uncommitted_rows_are_not_visible_after_crash(
        self, spark, run, table_path, monkeypatch
    ):
        def crash(*_, **__):
            raise ConnectionError("the application died just before its commit")

        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(Table, "commit", crash)
            run()
        assert Table(spark, table_path).leftovers()
        assert read_table_rows(spark, table_path) == []
        assert_same_rows(run(), self.FINAL)
        assert len(read_table_rows(spark, table_path)) == 6
