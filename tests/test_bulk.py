"""Tests for bulk loading and CSV export. The malformed files here are synthetic."""

from __future__ import annotations

import bz2
import gzip
from random import Random

import pytest

from plugbook.plans import bulk
from plugbook.plans.bulk import bulk_append, detect_dialect
from plugbook.plans.ingest import ingest
from plugbook.plans.load import LoadError
from plugbook.schema import COLUMNS, INTEGER_COLUMNS
from plugbook.sources import csv_export
from plugbook.sources.csv_export import export_vehicles, write_csv_file
from plugbook.sources.csv_files import Dialect
from plugbook.sources.folder import Folder
from plugbook.sources.table import Table
from plugbook.workspace import create_local_frame
from tests import plain_csv
from tests.builders import as_tuples, make_car, to_csv_text, frame, write_files
from tests.comparison import assert_same_rows

CARS = [
    make_car(),
    make_car(
        city="Z\N{LATIN SMALL LETTER U WITH DIAERESIS}rich \N{REPLACEMENT CHARACTER}",
        base_msrp=None,
    ),
]
VALID_CSV = to_csv_text(CARS)
MULTILINE_CSV = to_csv_text([make_car(city="two\nlines")])


def make_fuzzed_cars(seed: int, tokens: list[str], count: int = 2000) -> list[dict]:
    rng = Random(seed)
    text_columns = [name for name in COLUMNS if name not in INTEGER_COLUMNS]
    return [
        make_car(
            **{
                name: "".join(rng.choices(tokens, k=rng.randrange(5))) or None
                for name in text_columns
            }
        )
        for _ in range(count)
    ]


@pytest.fixture
def load(spark, tmp_path):
    def load_files(files: dict, *options) -> Table:
        source = write_files(tmp_path / f"in-{len(list(tmp_path.iterdir()))}", files)
        return bulk_append(spark, source, f"{tmp_path}/table", *options)

    return load_files


@pytest.mark.parametrize(
    "other", [VALID_CSV, MULTILINE_CSV], ids=["by lines", "in blocks"]
)
def test_bad_record_fails_entire_load_and_reports_file_name(spark, load, other):
    table = load({"a.csv": VALID_CSV})
    bad_files = [
        (to_csv_text([make_car(model_year=2**31)]), LoadError),
        (to_csv_text([make_car(model_year=" 2021")]), LoadError),
        (VALID_CSV + "0AB12CD34E,Lowdale\n", LoadError),
        (
            VALID_CSV.replace("\N{REPLACEMENT CHARACTER}", "").encode("latin-1"),
            UnicodeError,
        ),
    ]
    for content, error in bad_files:
        with pytest.raises(error, match="bad.csv"):
            load({"other.csv": other, "bad.csv": content})
    assert_same_rows(spark.newSession().table(table.name).collect(), as_tuples(CARS))


@pytest.mark.parametrize(
    "text",
    [VALID_CSV.replace(",04012000300\n", ',"never closed\n', 1), VALID_CSV + "  \n"],
)
def test_rejects_malformed_csv_that_spark_reader_accepts(load, text):
    with pytest.raises(LoadError, match="bad.csv"):
        load({"bad.csv": text})


def test_large_file_with_one_multiline_record_loads_in_parallel(
    spark, load, configure, monkeypatch
):
    configure({"spark.sql.files.maxPartitionBytes": 20_000})
    cars = [
        make_car(dol_vehicle_id=i, city="two\r\nlines" if i == 500 else "Wick")
        for i in range(1000)
    ]
    collected = []
    dataframe_cls = type(spark.range(0))
    original_collect = dataframe_cls.collect
    with monkeypatch.context() as patch:
        patch.setattr(
            dataframe_cls,
            "collect",
            lambda df: collected.append(original_collect(df)) or collected[-1],
        )
        table = load({"with break.csv": to_csv_text(cars)})
    assert_same_rows(table.read().collect(), as_tuples(cars))
    assert len(table.read().inputFiles()) > 5
    assert collected and "break.csv" not in str(collected)


@pytest.mark.parametrize(
    ("pieces", "unused"),
    [
        ([], "_append_in_blocks"),
        (["\n", "\r", "\0", "\N{ZERO WIDTH NO-BREAK SPACE}"], "_append_by_lines"),
    ],
    ids=["by lines", "in blocks"],
)
def test_fuzzed_text_round_trips_through_export_and_load(
    spark, tmp_path, monkeypatch, pieces, unused
):
    cars = make_fuzzed_cars(
        0, ['"', '"', ",", "a", " ", "\t", "\\", "#", "'", "\N{GRINNING FACE}", *pieces]
    )
    export_path = tmp_path / "out" / "export.csv"
    export_vehicles(frame(spark, cars).repartition(3), str(export_path))
    assert_same_rows(
        plain_csv.parse_typed_rows(export_path.read_bytes().decode()), as_tuples(cars)
    )
    monkeypatch.delattr(bulk, unused)
    assert_same_rows(
        bulk_append(spark, str(export_path), f"{tmp_path}/table").read().collect(),
        as_tuples(cars),
    )


def test_only_multiline_file_uses_block_reader(load, monkeypatch):
    original_from_lines = bulk.from_lines
    block_reader_files = []

    def spy_from_lines(lines_df, dialect):
        block_reader_files.extend(
            row.file_id.rsplit("/", 1)[1]
            for row in lines_df.select("file_id").distinct().collect()
        )
        return original_from_lines(lines_df, dialect)

    monkeypatch.setattr(bulk, "from_lines", spy_from_lines)
    monkeypatch.setattr(bulk, "LOTS", 2**31 - 1)
    table = load({"a.csv": VALID_CSV, "b.csv": MULTILINE_CSV, "c.csv": VALID_CSV})
    assert_same_rows(
        table.read().collect(), as_tuples([*CARS * 2, make_car(city="two\nlines")])
    )
    assert block_reader_files == ["b.csv"] and len(table.folders()) == 1


@pytest.mark.parametrize("lots", [1, 7, bulk.LOTS])
def test_each_file_is_loaded_by_exactly_one_reader(load, monkeypatch, lots):
    monkeypatch.setattr(bulk, "LOTS", lots)
    cars = [
        make_car(dol_vehicle_id=i, city="two\nlines" if i % 8 == 0 else "Wick")
        for i in range(24)
    ]
    files = {
        f"office {i % 3}/50%+ [{i}].csv": to_csv_text([row])
        for i, row in enumerate(cars)
    }
    header, *records = VALID_CSV.splitlines(keepends=True)
    files |= {
        "a.part-7.part-0": header,
        "a.part-7.part-1": "".join(records),
        "empty.csv": "",
    }
    assert_same_rows(load(files).read().collect(), as_tuples([*cars, *CARS]))


def test_compressed_files_are_validated_and_loaded(load):
    files = {
        "a.csv.gz": gzip.compress(VALID_CSV.encode()),
        "b.csv.bz2": bz2.compress(MULTILINE_CSV.encode()),
    }
    with pytest.raises(UnicodeError, match="bad.csv.gz"):
        load(
            files | {"bad.csv.gz": gzip.compress(VALID_CSV.encode("latin-1", "ignore"))}
        )
    assert_same_rows(
        load(files).read().collect(), as_tuples([*CARS, make_car(city="two\nlines")])
    )


@pytest.mark.parametrize("job", [bulk_append, ingest])
def test_truncated_gzip_fails_even_with_ignore_corrupt_files(
    spark, tmp_path, configure, job
):
    configure({"spark.sql.files.ignoreCorruptFiles": "true"})
    archive = gzip.compress(
        to_csv_text(make_fuzzed_cars(0, list("abc"), 5000)).encode()
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE.*cut.csv.gz"):
        job(
            spark,
            write_files(tmp_path / "in", {"cut.csv.gz": archive[: len(archive) // 2]}),
            f"{tmp_path}/table",
        )
    assert Table(spark, f"{tmp_path}/table").read().isEmpty()


def test_multipart_file_has_single_header(spark, load, tmp_path):
    cars = [make_car(dol_vehicle_id=i) for i in range(6)]
    lines = to_csv_text(cars).splitlines(keepends=True)
    part_files = {
        "a.csv.part-9": "".join(lines[:2]),
        "a.csv.part-10": "".join(lines[2:]),
    }
    assert_same_rows(load(part_files).read().collect(), as_tuples(cars))
    assert detect_dialect(
        spark, write_files(tmp_path / "in pieces", part_files)
    ) == Dialect(has_header=True)


def test_file_arriving_after_validation_is_not_loaded(load, tmp_path, monkeypatch):
    original_append = bulk._append_by_lines

    def write_late_file_then_append(*args) -> None:
        (tmp_path / "in-0" / "late.csv").write_bytes(
            VALID_CSV.encode("latin-1", "ignore")
        )
        original_append(*args)

    monkeypatch.setattr(bulk, "_append_by_lines", write_late_file_then_append)
    assert_same_rows(load({"a.csv": VALID_CSV}).read().collect(), as_tuples(CARS))


@pytest.mark.parametrize("job", [bulk_append, ingest])
def test_hidden_file_as_source_raises_instead_of_loading_nothing(spark, tmp_path, job):
    folder = write_files(
        tmp_path / "_incoming", {"_export.csv": VALID_CSV, "a.csv": VALID_CSV}
    )
    with pytest.raises(ValueError, match="_export.csv"):
        job(spark, f"{folder}/_export.csv", f"{tmp_path}/table")
    job(spark, folder, f"{tmp_path}/table")
    assert_same_rows(
        Table(spark, f"{tmp_path}/table").read().collect(), as_tuples(CARS)
    )


def test_tab_only_record_loads_as_all_null_row(load):
    table = load({"a.csv": "\t" * 16 + "\n"}, Dialect("\t", has_header=False))
    assert table.read().collect() == as_tuples([{}])


@pytest.mark.parametrize(
    ("separator", "has_header"), [(",", True), (";", False), ("\t", True), ("|", False)]
)
def test_detects_dialect_from_first_record(spark, tmp_path, separator, has_header):
    text = to_csv_text(
        [make_car(city="a,b;c|d\te\nf", model_year=None), *CARS], delimiter=separator
    )
    source = write_files(
        tmp_path, {"a.csv": "\n" + (text if has_header else text.split("\n", 1)[1])}
    )
    assert detect_dialect(spark, source) == Dialect(separator, has_header)


def test_detect_dialect_defaults_on_empty_file_and_rejects_wrong_field_count(
    spark, tmp_path
):
    assert detect_dialect(spark, write_files(tmp_path, {"a.csv": ""})) == Dialect()
    with pytest.raises(LoadError, match="17 fields"):
        detect_dialect(spark, write_files(tmp_path, {"a.csv": "City,Make\n"}))


def test_named_batch_load_is_idempotent(load):
    for batch_name in ("monday", "monday", "tuesday"):
        table = load({"a.csv": VALID_CSV}, Dialect(), batch_name)
    assert table.read().count() == 4


@pytest.mark.parametrize("joined_by", ["tasks", "file system", "one stream"])
def test_export_writes_single_file_with_minimal_quoting(
    spark, tmp_path, configure, monkeypatch, joined_by
):
    if joined_by == "file system":
        configure(
            {
                "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
                "fs.file.impl.disable.cache": "true",
            }
        )
    if joined_by == "one stream":
        monkeypatch.setattr(csv_export, "_MOUNTED", "other:")
    assert Folder(spark, str(tmp_path)).can_concatenate() == (
        joined_by == "file system"
    )

    df = create_local_frame(
        spark,
        [('VAN 19"',), ('"new"',), ("a,b",), (None,), ("c\r",)],
        "`model, full` string",
    )
    for count, expected_body in (
        (0, ""),
        (5, 'VAN 19"\n"""new"""\n"a,b"\n""\n"c\r"\n'),
    ):
        write_csv_file(df.limit(count), f"{tmp_path}/my export.csv")
        assert (
            tmp_path / "my export.csv"
        ).read_bytes().decode() == f'"model, full"\n{expected_body}'


def test_export_does_not_overwrite_directory(spark, tmp_path):
    with pytest.raises(IsADirectoryError):
        export_vehicles(
            frame(spark, CARS), write_files(tmp_path / "in", {"a.csv": VALID_CSV})
        )
    assert [path.name for path in tmp_path.rglob("*")] == ["in", "a.csv"]
