from __future__ import annotations

from datetime import date, timedelta

import pytest

from plugbook.history.reconciliation import write_discrepancies
from plugbook.plans import curation, incremental, maintenance, quarantine
from plugbook.schema import CHANGES, EXTRACTS, RAW_RECORDS
from plugbook.sources.table import RowCountMismatch, Table
from tests.builders import FEED_START, as_tuples, make_car, make_change, frame
from tests.comparison import assert_same_rows

STORED_CARS = [
    make_car(dol_vehicle_id=vehicle_id) for vehicle_id in (1, 1, 2, 2, 3, 3, None)
]
FEED = [
    make_change(10, 1, day=5, city="Newest"),
    make_change(11, 1, day=4, city="Published later, but older"),
    make_change(12, 2, day=1, city="Overtaken"),
    make_change(13, 2, day=1, change_type="remove"),
    make_change(14, 4, day=1, change_type=None),
    make_change(15, 3, day=None, change_type="remove"),
    make_change(16, None, day=1, change_type="remove"),
]
EXTRACT = [
    make_car(extract_date=date(2024, month, 1), city=f"Month {month}")
    for month in (3, 6, 6)
]


@pytest.fixture
def table(spark, tmp_path) -> Table:
    table = Table.create(spark, str(tmp_path / "table"))
    table.append(frame(spark, STORED_CARS))
    return table


def content(table: Table) -> list:
    return Table(table.spark, table.folder.path).read().collect()


def test_merge_applies_upserts_and_deletes_idempotently(spark, table):
    expected = [
        make_car(dol_vehicle_id=1, city="Newest"),
        make_car(dol_vehicle_id=4),
        *STORED_CARS[4:],
    ]
    for _ in range(2):
        maintenance.merge_changes(table, frame(spark, FEED, CHANGES))
        assert_same_rows(content(table), as_tuples(expected))


@pytest.mark.parametrize(
    ("partition_by", "files"), [([], 8), (["city"], 4)], ids=["buckets", "partitions"]
)
def test_small_merge_rewrites_only_affected_files(spark, tmp_path, partition_by, files):
    cars = [
        make_car(dol_vehicle_id=vehicle_id, city=f"City {vehicle_id % 4}/50%+")
        for vehicle_id in range(40)
    ]
    table = Table.create(spark, str(tmp_path / "the table"), partition_by=partition_by)
    table.append(frame(spark, cars).repartition(4))
    maintenance.merge_changes(
        table, frame(spark, [make_change(0, 99, day=1, change_type="remove")], CHANGES)
    )
    files_before = set(table.read().inputFiles())

    maintenance.merge_changes(
        table, frame(spark, [make_change(1, 7, day=1, city="Moved")], CHANGES)
    )
    assert (
        len(files_before) == files
        and len(files_before - set(table.read().inputFiles())) == 1
    )
    expected = as_tuples(
        [*cars[:7], make_car(dol_vehicle_id=7, city="Moved"), *cars[8:]]
    )
    assert_same_rows(content(table), expected)
    maintenance.compact(table)
    assert_same_rows(content(table), expected)
    result_df = maintenance.find_vehicles(
        table, frame(spark, [cars[7], cars[7], make_car(dol_vehicle_id=99)])
    )
    assert [row.city for row in result_df.collect()] == ["Moved"]


@pytest.mark.parametrize("partition_by", [[], ["city"]], ids=["plain", "partitioned"])
def test_rewrite_preserves_rows_appended_by_another_application_since_last_read(
    spark, tmp_path, partition_by
):
    table = Table.create(spark, str(tmp_path), partition_by=partition_by)
    table.append(frame(spark, [make_car(), make_car()]))
    assert table.read().count() == 2
    with pytest.MonkeyPatch.context() as patch:
        # Simulate a commit from another application, which cannot refresh the table in our sessions.
        patch.setattr(Table, "_refresh_names", lambda _: None)
        table.append(frame(spark, [make_car(city="Wick")]))
    maintenance.deduplicate(table)
    assert_same_rows(content(table), as_tuples([make_car(), make_car(city="Wick")]))


def test_curated_table_tracks_duplicate_counts_and_repaired_columns(spark, tmp_path):
    cars = [
        make_car(),
        make_car(),
        make_car(base_msrp=1),
        make_car(city=" OSTMERE", model=" ", postal_code="1207", electric_range=-1),
    ]
    curated_df = curation.write_curated_table(
        frame(spark, [*cars, make_car(county="Fen")]), str(tmp_path)
    ).read()
    repaired_columns = ["city", "postal_code", "model", "electric_range"]
    expected_rows = as_tuples(
        [
            make_car(),
            make_car(base_msrp=1),
            make_car(postal_code=None, electric_range=None),
            make_car(county="Fen"),
        ]
    )
    audit_values = [(2, []), (1, []), (1, repaired_columns), (1, [])]
    assert_same_rows(
        curated_df.collect(),
        [(*row, *audit) for row, audit in zip(expected_rows, audit_values)],
    )


def test_writes_only_discrepancies_between_extracts_and_feed(spark, tmp_path):
    january = date(2024, 1, 2)
    february = date(2024, 2, 1)
    extract_keys = [
        (january, 1),
        (january, 2),
        (january, 3),
        (january, 4),
        (february, 1),
        (february, None),
    ]
    extracts_df = frame(
        spark,
        [
            make_car(extract_date=day, dol_vehicle_id=vehicle_id)
            for day, vehicle_id in extract_keys
        ],
        EXTRACTS,
    )
    feed = [
        make_change(1, 1, day=1.99),
        make_change(2, 1, day=2, city="Moved"),
        make_change(3, 2, day=0, change_type="remove"),
    ]
    feed += [
        make_change(4, 3, day=0, published_at=FEED_START + timedelta(days=2)),
        make_change(5, 9, day=0),
    ]
    outcomes_df = write_discrepancies(
        extracts_df, frame(spark, feed, CHANGES), str(tmp_path)
    )

    discrepancies = [
        (february, 1, 2, False, "differs"),
        (january, 2, 3, False, "not_removed"),
        (february, 3, 4, False, "missing"),
    ]
    matches = [
        (january, 1, 1, False, "agrees"),
        (february, 2, 3, False, "agrees"),
        (january, 3, 4, True, "agrees"),
    ]
    assert_same_rows(
        outcomes_df.collect(),
        [*discrepancies, *matches, (january, 4, None, None, "no_change")],
    )
    assert_same_rows(Table(spark, str(tmp_path)).read().collect(), discrepancies)


def test_reload_is_idempotent(spark, table):
    for _ in range(2):
        maintenance.reload_latest_extract(table, frame(spark, EXTRACT, EXTRACTS))
        assert_same_rows(content(table), as_tuples(EXTRACT[1:]))


def test_reload_without_extracts_leaves_table_unchanged(spark, table):
    maintenance.reload_latest_extract(table, frame(spark, [], EXTRACTS))
    assert_same_rows(content(table), as_tuples(STORED_CARS))


def test_second_deduplication_removes_no_rows(table):
    for expected_copies in ([1, 2, 2, 2], [1, 1, 1, 1]):
        maintenance.deduplicate(table)
        assert (
            sorted(row.copies for row in table.read([maintenance.COPIES]).collect())
            == expected_copies
        )


def test_compaction_merges_only_small_folders(spark, table):
    large_batch = [
        make_car(dol_vehicle_id=vehicle_id, vin=str(hash((vehicle_id, 1))))
        for vehicle_id in range(9000)
    ]
    for rows in (large_batch, STORED_CARS):
        table.append(frame(spark, rows))
    largest_folder = max(table.folders(), key=table.folder.size_bytes)
    maintenance.compact(table, small_bytes=table.folder.size_bytes(largest_folder))
    assert largest_folder in table.folders() and len(table.folders()) == 2
    assert_same_rows(content(table), as_tuples(STORED_CARS * 2 + large_batch))


@pytest.mark.parametrize(
    "job",
    [
        lambda table: maintenance.reload_latest_extract(
            table, frame(table.spark, EXTRACT, EXTRACTS)
        ),
        maintenance.deduplicate,
        maintenance.compact,
    ],
)
def test_row_count_mismatch_aborts_commit(table, monkeypatch, job):
    table.append(frame(table.spark, []))
    original_stage = Table.stage
    monkeypatch.setattr(
        Table, "stage", lambda self, df, *args: original_stage(self, df.limit(1), *args)
    )
    with pytest.raises(RowCountMismatch):
        job(table)
    assert_same_rows(content(table), as_tuples(STORED_CARS))


def test_model_year_filter_prunes_partitions(spark, tmp_path):
    cars = [make_car(model_year=year, city="") for year in (2020, 2020, 0, None)]
    for _ in range(2):
        table = maintenance.write_partitioned_by_model_year(
            frame(spark, cars), str(tmp_path)
        )
    assert_same_rows(content(table), as_tuples(cars))

    partition_dirs = {path.name: path for path in tmp_path.glob("[!_.]*")}
    assert sorted(partition_dirs) == [
        "model_year=0",
        "model_year=2020",
        "model_year=__HIVE_DEFAULT_PARTITION__",
    ]
    for part_file in partition_dirs["model_year=0"].glob("*.parquet"):
        part_file.write_text("made up for the test: not Parquet")
    assert (
        len(spark.sql(f"SELECT * FROM {table.name} WHERE model_year = 2020").collect())
        == 2
    )


def test_replayed_batch_is_counted_once(spark, tmp_path):
    records = [
        {"postal_code": "01207", "make": "VOLTARA", "model": model}
        for model in ("GLIDE", "")
    ]
    batch_df = frame(spark, records, RAW_RECORDS)
    for batch_name in ("monday", "monday", "tuesday", "monday"):
        counts_table = incremental.initialize_counts(
            frame(spark, STORED_CARS), str(tmp_path)
        )
        incremental.add_batch(counts_table, batch_df, batch_name)
    assert_same_rows(
        counts_table.read().drop("postal_code", "make").collect(),
        [("GLIDE", 8, 1, 9), (None, 1, 1, 2)],
    )


class TestQuarantine:
    RAW = [
        {"record_id": 1, "model_year": " 2_021", "city": "", "postal_code": "01207"},
        {"record_id": 2, "model_year": " ", "base_msrp": "3000000000", "city": ""},
    ]

    @pytest.fixture
    def tables(self, spark, tmp_path) -> tuple[Table, Table]:
        return Table.create(spark, f"{tmp_path}/good"), Table.create(
            spark, f"{tmp_path}/bad", quarantine.QUARANTINE
        )

    def load(self, spark, tables) -> None:
        quarantine.load_with_quarantine(
            frame(spark, self.RAW, RAW_RECORDS), *tables, "monday"
        )

    def test_invalid_records_are_quarantined_with_raw_values_and_reasons(
        self, spark, tables
    ):
        self.load(spark, tables)
        (valid,), (invalid,) = map(content, tables)
        assert (valid.model_year, valid.city, valid.postal_code) == (
            2021,
            None,
            "01207",
        )
        assert (invalid.model_year, invalid.base_msrp, invalid.city) == (
            " ",
            "3000000000",
            "",
        )
        assert (invalid.bad_columns, invalid.reasons) == (
            ["model_year", "base_msrp"],
            ["not a whole number", "out of range"],
        )

    def test_retry_recovers_from_failure_between_commits(
        self, spark, tables, monkeypatch
    ):
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(tables[0], "commit", lambda *_, **__: 1 / 0)
            self.load(spark, tables)
        for _ in range(2):
            self.load(spark, tables)
        assert [len(content(table)) for table in tables] == [1, 1]

    def test_row_count_mismatch_aborts_both_commits(self, spark, tables, monkeypatch):
        original_stage = tables[1].stage
        monkeypatch.setattr(tables[1], "stage", lambda df: original_stage(df.limit(0)))
        with pytest.raises(RowCountMismatch):
            self.load(spark, tables)
        assert [content(table) for table in tables] == [[], []]
