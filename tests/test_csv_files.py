"""Tests for reading CSV files from a landing zone. The malformed files here are synthetic."""

from __future__ import annotations

import gzip
from random import Random

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from plugbook.plans.ingest import ingest, scan_csv
from plugbook.plans.load import LoadError
from plugbook.schema import COLUMNS, HEADERS
from plugbook.sources import csv_files
from plugbook.sources.csv_files import (
    Dialect,
    columns_by_name,
    from_lines,
    with_block_ids,
)
from plugbook.sources.landing import LandingZone
from plugbook.sources.uploads import parse_uploads
from plugbook.workspace import create_local_frame
from tests import odd_data, plain_csv
from tests.builders import CLUSTER_LIKE_CONF, make_car, to_csv_text, write_files
from tests.comparison import assert_same_rows

EDGE_CASE_FILES = {
    f"{i}.csv": text for i, text in enumerate(odd_data.generate_csv_texts(Random(3)))
}


def collect_scanned_rows(spark, source, dialect=Dialect()) -> list:
    file_name = F.substring_index("file_id", "/", -1)
    return scan_csv(spark, source, dialect).select(file_name, *COLUMNS).collect()


def expected_rows(files: dict[str, str]) -> list[tuple]:
    return [
        (name, *row)
        for name, text in files.items()
        for row in plain_csv.parse_text_rows(text)
    ]


def test_columns_are_mapped_by_per_file_header(spark, tmp_path):
    assert_same_rows(
        collect_scanned_rows(spark, write_files(tmp_path, EDGE_CASE_FILES)),
        expected_rows(EDGE_CASE_FILES),
    )


def test_random_well_formed_files(spark, tmp_path):
    rng = Random(11)
    alphabet = [
        "a",
        "7",
        '"',
        ",",
        "\n",
        " ",
        "\\",
        "\t",
        "\0",
        "#",
        "\N{LINE SEPARATOR}",
        "\N{GRINNING FACE}",
    ]

    def format_field(text: str) -> str:
        needs_quotes = any(character in text for character in '",\n')
        return (
            '"{}"'.format(text.replace('"', '""'))
            if needs_quotes or rng.random() < 0.2
            else text
        )

    def random_values(count: int) -> list[str]:
        return [
            "".join(rng.choices(alphabet, k=rng.choice([0, 1, 2, 5])))
            for _ in range(count)
        ]

    def random_file() -> str:
        header = rng.choices([*HEADERS, *random_values(2)], k=rng.randrange(1, 22))
        records = [
            header,
            *(
                random_values(rng.choice([len(header), rng.randrange(1, 25)]))
                for _ in range(4)
            ),
        ]
        return "".join(
            "\n" * rng.choice([0, 0, 0, 1]) + ",".join(map(format_field, record)) + "\n"
            for record in records
        )

    files = {f"{i}.csv": random_file() for i in range(200)}
    assert_same_rows(
        collect_scanned_rows(spark, write_files(tmp_path, files)), expected_rows(files)
    )


def make_fuzzed_files(seed: int, count: int, size: int) -> dict[str, str]:
    """Generate files with randomly placed quotes, separators and line endings, closing any quote left open at EOF."""
    rng = Random(seed)
    tokens = ['"', '""', ",", "\n", "\r", "\r\n", "a", " ", "\N{GRINNING FACE}"]
    files = {}
    for i in range(count):
        body = rng.choices(
            tokens, [rng.random() ** 2 for _ in tokens], k=rng.randrange(size)
        )
        text = ",".join(HEADERS) + "".join(["\n", *body])
        files[f"{i}.csv"] = (
            text if plain_csv.ends_at_record_boundary(text) else f'{text}"'
        )
    return files


def test_fuzzed_quoting_matches_stdlib_csv_reader(spark, tmp_path):
    files = make_fuzzed_files(seed=0, count=300, size=60)
    assert_same_rows(
        collect_scanned_rows(spark, write_files(tmp_path, files)), expected_rows(files)
    )
    rows = [(name, text.encode()) for name, text in files.items()]
    records_df = parse_uploads(
        create_local_frame(spark, rows, "upload_id string, content binary")
    ).records.filter("readable")
    assert_same_rows(
        records_df.select("file_id", *columns_by_name()).collect(), expected_rows(files)
    )


@pytest.mark.parametrize("lines_per_block", [1, 4])
def test_quote_state_propagates_across_blocks(spark, lines_per_block):
    files = {
        name: text.replace("\r", "b") + '",\n'
        for name, text in make_fuzzed_files(seed=1, count=200, size=200).items()
    }
    numbered_lines = [
        (name, *line)
        for name, text in files.items()
        for line in enumerate(text.split("\n")[:-1])
    ]
    lines_df = create_local_frame(
        spark, numbered_lines, "file_id string, line_no bigint, line string"
    ).repartition(5)
    csv = from_lines(
        lines_df.withColumn("block", F.expr(f"line_no div {lines_per_block}"))
    )

    valid_files = {
        name: text
        for name, text in files.items()
        if plain_csv.ends_at_record_boundary(text)
    }
    rejected_ids = {
        file.file_id for file in csv.files.filter("broken_quoting").collect()
    }
    assert rejected_ids and rejected_ids == files.keys() - valid_files.keys()
    records_df = csv.records.filter("readable").select("file_id", *columns_by_name())
    assert_same_rows(records_df.collect(), expected_rows(valid_files))


def test_literal_quotes_and_multiline_values_across_input_splits(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": 700})
    records = [
        'Wick,VAN 19",a""b',
        '"two\r\nlines",19" rims,"lone\rreturn"',
        '17","18""\n",""""',
    ] * 100
    files = {
        "inches.csv": "\r\n".join(["City,Model,Make", *records])
    } | make_fuzzed_files(seed=2, count=4, size=3000)
    assert_same_rows(
        collect_scanned_rows(spark, write_files(tmp_path, files)), expected_rows(files)
    )


def spy_on_shuffled_lines(monkeypatch) -> list:
    """Patch the reader and return a list that captures the DataFrame of lines in each subsequent shuffle."""
    shuffled_dfs = []
    original_mark = csv_files._mark_pieces
    monkeypatch.setattr(
        csv_files,
        "_mark_pieces",
        lambda *args: shuffled_dfs.append(original_mark(*args)) or shuffled_dfs[-1],
    )
    return shuffled_dfs


def test_only_multiline_records_are_shuffled(spark, tmp_path, monkeypatch):
    cars = [
        make_car(dol_vehicle_id=i, city="a\n\nb" if i % 100 == 7 else "Wick")
        for i in range(300)
    ]
    files = {"a.csv": to_csv_text(cars), "b.csv": to_csv_text([make_car()] * 400)}
    shuffled_dfs = spy_on_shuffled_lines(monkeypatch)
    assert_same_rows(
        collect_scanned_rows(spark, write_files(tmp_path, files)), expected_rows(files)
    )
    assert [df.count() for df in shuffled_dfs] == [9]


def test_record_embedded_in_quoted_value_shuffles_only_its_own_block(
    spark, tmp_path, monkeypatch
):
    embedded_record = "see\n" + "," * len(COLUMNS) + "\nabove"
    files = {
        name: to_csv_text([make_car(), make_car(city=city), make_car()])
        for name, city in (("a.csv", embedded_record), ("b.csv", "x\ny"))
    }
    shuffled_dfs = spy_on_shuffled_lines(monkeypatch)
    assert_same_rows(
        collect_scanned_rows(spark, write_files(tmp_path, files)), expected_rows(files)
    )
    assert [df.count() for df in shuffled_dfs] == [4, 6]


@pytest.mark.parametrize(
    "settings", [{}, CLUSTER_LIKE_CONF | {"spark.sql.files.maxPartitionBytes": 400}]
)
def test_parses_record_like_lines_inside_and_outside_quotes(
    spark, tmp_path, configure, settings
):
    configure(settings)
    rng, separators = Random(5), "," * len(COLUMNS)
    record_like_lines = [
        f"a{separators}",
        f'"b,"{separators}',
        f'19"{separators}"c',
        f'd",17"{separators}',
        f'e"{separators}',
    ]
    lines = [*record_like_lines, "", "f", '"g', 'h"', '","']
    headers = [
        ",".join(HEADERS),
        "City,Make",
        '"two\nlines",' + ",".join(HEADERS),
        "\n" + ",".join(HEADERS),
    ]
    files = {}
    for i in range(150):
        body = rng.choices(
            lines, [rng.random() ** 3 for _ in lines], k=rng.randrange(25)
        )
        text = "\n".join([rng.choice(headers), *body])
        files[f"{i}.csv"] = (
            text if plain_csv.ends_at_record_boundary(text) else f'{text}"'
        )

    csv = LandingZone(spark, write_files(tmp_path, files)).read()
    file_name = F.substring_index("file_id", "/", -1)
    assert_same_rows(
        csv.records.select(file_name, *columns_by_name()).collect(),
        expected_rows(files),
    )
    uploads_df = create_local_frame(
        spark,
        zip(files, map(str.encode, files.values())),
        "upload_id string, content binary",
    )
    assert_same_rows(
        csv.files.withColumn("file_id", file_name).collect(),
        parse_uploads(uploads_df).files.collect(),
    )


def test_cr_only_file_can_be_split_at_carriage_returns(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": 2000})
    text = to_csv_text([make_car(city="two\nlines")] * 100)
    source = write_files(tmp_path, {"a.csv": text.replace("\n", "\r")})
    assert (
        LandingZone(spark, source, cut_at_cr=True)
        .lines()
        .select("block")
        .distinct()
        .count()
        > 5
    )
    assert_same_rows(
        collect_scanned_rows(spark, source, Dialect(cut_at_cr=True)),
        expected_rows({"a.csv": text}),
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_records_spanning_split_boundaries(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": 300})
    long_value = "\n".join(
        f'line {i}, "quoted"' if i % 9 == 0 else "" for i in range(400)
    )
    files = {
        "breaks.csv": to_csv_text(
            [
                make_car(dol_vehicle_id=n, electric_utility=long_value[: n * 97])
                for n in range(12)
            ]
        ),
        "late-header.csv": "\n" * 700 + to_csv_text([make_car()] * 5),
        "quirks.csv": EDGE_CASE_FILES["8.csv"],
    }
    source = write_files(tmp_path, files)
    assert LandingZone(spark, source).lines().select("block").distinct().count() > 20
    assert_same_rows(collect_scanned_rows(spark, source), expected_rows(files))


def test_block_ids_are_stable_when_parallelism_changes(spark, tmp_path, configure):
    original_conf = spark.conf.getAll
    lines_df = LandingZone(
        spark, write_files(tmp_path, {"a.csv": to_csv_text([make_car()] * 8000)})
    ).lines()
    assert lines_df.sparkSession is spark and spark.conf.getAll == original_conf

    before = lines_df.select("block", "line_no").collect()
    configure(
        {
            "spark.sql.leafNodeDefaultParallelism": 3,
            "spark.sql.files.maxPartitionBytes": 50_000,
        }
    )
    assert lines_df.select("block", "line_no").collect() == before
    assert len({row.block for row in before}) > 1


def test_scan_works_when_session_overrides_application_config(spark, tmp_path):
    session = SparkSession.builder.config("spark.task.maxFailures", "7").getOrCreate()
    assert (
        len(
            collect_scanned_rows(
                session, write_files(tmp_path, {"a.csv": to_csv_text([make_car()])})
            )
        )
        == 1
    )


def test_part_files_are_read_as_one_file_in_numeric_order(spark, tmp_path):
    text = to_csv_text(
        [make_car(dol_vehicle_id=n, city="two\nlines") for n in range(6)]
    )
    part_files = {
        f"big.csv.part-{i}": line
        for i, line in enumerate(text.splitlines(keepends=True))
    }
    assert_same_rows(
        collect_scanned_rows(spark, write_files(tmp_path, part_files)),
        expected_rows({"big.csv": text}),
    )


def test_line_endings_bom_and_compression(spark, tmp_path):
    text = to_csv_text([make_car(), make_car(city="Wick")])
    files = {
        "crlf.csv": text.replace("\n", "\r\n"),
        "cr.csv": text.replace("\n", "\r"),
        "unended.csv": text.rstrip("\n"),
        "marked.csv": text.encode("utf-8-sig"),
        "packed.csv.gz": gzip.compress(text.encode()),
    }
    assert_same_rows(
        collect_scanned_rows(spark, write_files(tmp_path, files)),
        expected_rows(dict.fromkeys(files, text)),
    )


def test_custom_separator(spark, tmp_path):
    source = write_files(tmp_path, {"a.csv": to_csv_text([make_car()], delimiter=";")})
    assert_same_rows(
        collect_scanned_rows(spark, source, Dialect(separator=";")),
        expected_rows({"a.csv": to_csv_text([make_car()])}),
    )


def test_listing_handles_special_characters_and_empty_files(spark, tmp_path):
    names = ["north office/list [1] 50%+.csv", "it's {new}.csv", "empty.csv"]
    source = write_files(
        tmp_path / "in [box]",
        {
            name: "" if name == "empty.csv" else to_csv_text([make_car()])
            for name in names
        },
    )
    landing = LandingZone(spark, source)
    file_ids = {row.name: row.file_id for row in landing.listing().collect()}
    assert sorted(file_ids) == sorted(names)
    for name in names[:2]:
        assert [row.file_id for row in landing.lines([file_ids[name]]).collect()] == [
            file_ids[name]
        ] * 2


def test_unselected_files_are_not_opened(spark, tmp_path):
    # Reading the second file would fail because it is not valid gzip, despite its extension.
    landing = LandingZone(
        spark,
        write_files(
            tmp_path, {"a.csv": to_csv_text([make_car()]), "b.csv.gz": "not compressed"}
        ),
    )
    (selected_file,) = landing.listing().filter("name = 'a.csv'").collect()
    assert landing.lines([selected_file.file_id]).count() == 2


def test_accepts_single_file_as_source(spark, tmp_path):
    write_files(
        tmp_path,
        {"a.csv": to_csv_text([make_car()]), "b.csv": to_csv_text([make_car()])},
    )
    assert [row[0] for row in collect_scanned_rows(spark, str(tmp_path / "a.csv"))] == [
        "a.csv"
    ]


def test_missing_path_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        scan_csv(spark, str(tmp_path / "absent.csv"))


def test_invalid_utf8_raises(spark, tmp_path):
    latin1_bytes = to_csv_text(
        [make_car(city="Br\N{LATIN SMALL LETTER E WITH ACUTE}a")]
    ).encode("latin-1")
    with pytest.raises(UnicodeError, match="latin.csv"):
        scan_csv(spark, write_files(tmp_path, {"latin.csv": latin1_bytes}))
    with pytest.raises(UnicodeError, match="returns.csv"):
        scan_csv(
            spark,
            write_files(
                tmp_path / "other", {"returns.csv": latin1_bytes.replace(b"\n", b"\r")}
            ),
        )


def test_oversized_quoted_value_is_rejected_with_reason(
    spark, tmp_path, monkeypatch, configure
):
    monkeypatch.setattr(csv_files, "MAX_QUOTED_BYTES", 500)
    configure({"spark.sql.files.maxPartitionBytes": 300})
    files = {
        "long.csv": to_csv_text([make_car(city="line\n" * 400)]),
        "fine.csv": to_csv_text([make_car(city="two\nlines")]),
    }
    source = write_files(tmp_path / "in", files)
    with pytest.raises(
        LoadError,
        match="^[^\n]*long.csv: a quoted value is longer than the limit of 500 bytes$",
    ):
        scan_csv(spark, source)
    failed_df = ingest(spark, source, str(tmp_path / "table")).filter(
        "status = 'failed'"
    )
    assert failed_df.select("name", "error").collect() == [
        ("long.csv", "a quoted value is longer than the limit of 500 bytes")
    ]


def test_unclosed_quote_raises(spark, tmp_path):
    with pytest.raises(LoadError, match="open.csv: a quote is never closed"):
        scan_csv(spark, write_files(tmp_path, {"open.csv": 'City\n"Wick\nOstmere\n'}))


def test_block_ids_are_stable_when_other_files_are_skipped(spark, tmp_path):
    landing = LandingZone(
        spark,
        write_files(
            tmp_path,
            {
                "a.csv": to_csv_text([make_car()] * 3000),
                "b.csv": to_csv_text([make_car()] * 40_000),
            },
        ),
    )
    (selected_file,) = landing.listing().filter("name = 'a.csv'").collect()
    full_scan_counts = (
        landing.lines()
        .groupBy("file_id", "block")
        .count()
        .filter(F.col("file_id") == selected_file.file_id)
        .collect()
    )
    assert len(full_scan_counts) > 0
    assert_same_rows(
        landing.lines([selected_file.file_id])
        .groupBy("file_id", "block")
        .count()
        .collect(),
        full_scan_counts,
    )


@pytest.mark.parametrize(
    ("last_line", "flags"),
    [("never closed", (True, False)), ('closed too late"', (False, True))],
)
def test_unclosed_or_oversized_quoted_value_is_flagged_and_not_collected(
    spark, monkeypatch, last_line, flags
):
    monkeypatch.setattr(csv_files, "MAX_QUOTED_BYTES", 20)
    lines = ["City", "Wick", '"Ostmere', *["swallowed"] * 5, last_line]
    rows = [
        (1, index * csv_files.LINES_PER_BLOCK, text) for index, text in enumerate(lines)
    ]
    csv = from_lines(
        with_block_ids(
            create_local_frame(
                spark, rows, "file_id bigint, line_no bigint, line string"
            )
        )
    )
    (file,) = csv.files.collect()
    assert (
        file.broken_quoting,
        file.overlong_value,
        file.num_records,
        file.continuation_lines,
    ) == (*flags, 3, 6)
    assert not any(
        "swallowed" in str(record.fields) or record.readable
        for record in csv.records.collect()
    )


def test_uploads_match_expected_records_and_preserve_quoted_line_endings(spark):
    files = EDGE_CASE_FILES | {
        "crlf.csv": to_csv_text([make_car(city="two\r\nlines")], lineterminator="\r\n")
    }
    rows = [(name, text.encode()) for name, text in files.items()]
    csv = parse_uploads(
        create_local_frame(spark, rows, "upload_id string, content binary")
    )
    assert_same_rows(
        csv.records.select("file_id", *columns_by_name()).collect(),
        expected_rows(files),
    )


def test_uploads_and_landing_zone_produce_same_file_stats(spark, tmp_path):
    rows = [(name, text.encode()) for name, text in EDGE_CASE_FILES.items()]
    upload_stats_df = parse_uploads(
        create_local_frame(spark, rows, "upload_id string, content binary")
    ).files
    landing_stats_df = (
        LandingZone(spark, write_files(tmp_path, EDGE_CASE_FILES)).read().files
    )
    assert_same_rows(
        landing_stats_df.withColumn(
            "file_id", F.substring_index("file_id", "/", -1)
        ).collect(),
        upload_stats_df.collect(),
    )
