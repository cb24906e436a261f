from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from plugbook.functions.csv import parse_fields, parse_header, find_header_positions
from plugbook.functions.dates import utc_date
from plugbook.functions.geo import parse_coordinates, floor_to_tenths
from plugbook.functions.integers import parse_integer
from plugbook.functions.text import WHITE_SPACE, WHITE_SPACE_PATTERN, is_one_of
from plugbook.operators.conversion import convert_leniently, map_headers
from plugbook.schema import COLUMNS, RAW_RECORDS
from plugbook.workspace import create_local_frame
from tests.builders import frame

EMPTY = "empty"
UNPARSABLE = "unparsable"
OVERFLOWS = "overflows"


def text() -> Column:
    return F.col("text")


def evaluate(spark, inputs, expression, data_type="string") -> list:
    df = create_local_frame(
        spark, enumerate(inputs), f"position int, text {data_type}"
    ).repartition(2)
    return [row[1] for row in sorted(df.select("position", expression).collect())]


def format_parse_result(parsed):
    flags = [
        F.when(getattr(parsed, flag), flag) for flag in (EMPTY, UNPARSABLE, OVERFLOWS)
    ]
    return F.concat_ws("+", parsed.value, *flags)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_lenient_integer_parsing(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    expected = {
        **{
            "0": "0",
            "007": "7",
            "+5": "5",
            "-5": "-5",
            "1_000": "1000",
            " 12 ": "12",
            "12\N{NO-BREAK SPACE}": "12",
        },
        **{
            "2147483647": "2147483647",
            "-2147483648": "-2147483648",
            "0" * 100 + "9": "9",
        },
        **dict.fromkeys(["", None], EMPTY),
        **dict.fromkeys(
            ["abc", "12.0", "1e3", "1,000", "0x10", "1__0", "_1", " ", "-", "\x011"],
            UNPARSABLE,
        ),
        **dict.fromkeys(
            ["2147483648", "-2147483649", " 9_999_999_999", "1_" * 20_000 + "1"],
            OVERFLOWS,
        ),
    }
    assert evaluate(
        spark, expected, format_parse_result(parse_integer(text(), IntegerType()))
    ) == list(expected.values())


def test_strict_integer_parsing(spark):
    expected = {
        **{
            "+007": "7",
            "9223372036854775807": "9223372036854775807",
            "9223372036854775808": OVERFLOWS,
        },
        **dict.fromkeys([" 12", "1_000", "12\n"], UNPARSABLE),
    }
    assert evaluate(
        spark,
        expected,
        format_parse_result(parse_integer(text(), LongType(), strict=True)),
    ) == list(expected.values())


def test_whitespace_characters_match_pattern(spark):
    characters = [chr(code) for code in range(0x3100)]
    matches = evaluate(spark, characters, text().rlike(WHITE_SPACE_PATTERN))
    assert (
        "".join(character for character, match in zip(characters, matches) if match)
        == WHITE_SPACE
    )


def test_parse_fields_handles_quoting_and_empty_values(spark):
    expected = {
        "a,b": ["a", "b"],
        ",a,": [None, "a", None],
        ',"a,b",""': [None, "a,b", None],
        '"say ""hi""",c:\\,"\\"': ['say "hi"', "c:\\", "\\"],
        '"""",  ,NULL': ['"', "  ", "NULL"],
        '"two\nlines",x': ["two\nlines", "x"],
        'VAN 19",a""b, "c",d"': ['VAN 19"', 'a""b', ' "c"', 'd"'],
        '"a,b"c"d"",""e,"f""g" ': ['a,bc"d""', "e", 'f"g '],
        '"' + '""' * 50_000 + '"': ['"' * 50_000],
    }
    assert evaluate(spark, expected, parse_fields(text())) == list(expected.values())


@pytest.mark.parametrize("separator", [";", "|", "\t", "^", "]"])
def test_custom_separators(spark, separator):
    records = [f"a,b{separator}c", f'"a{separator}b"{separator}c']
    assert evaluate(spark, records, parse_fields(text(), separator)) == [
        ["a,b", "c"],
        [f"a{separator}b", "c"],
    ]


@pytest.mark.parametrize("separator", ["", ",,", "a", '"', "\n"])
def test_rejects_invalid_separators(spark, separator):
    with pytest.raises(ValueError):
        parse_fields(text(), separator)


def test_duplicate_header_resolves_to_last_occurrence(spark):
    positions = find_header_positions(parse_header(text()), ["a", "b", "c"])
    assert evaluate(spark, ['b,"a",b,C'], positions) == [[1, 2, None]]


def test_grid_cells_use_exact_decimal_digits(spark):
    expected = {
        "-114.41": -1145,
        "28.3": 283,
        "-0.0": 0,
        "-0.01": -1,
        "-1.1": -11,
        "007": 70,
        f"-1.1{1:041}": -12,
    }
    longitude, _ = parse_coordinates(text())
    points = [f"POINT ({number} 0)" for number in expected]
    assert evaluate(spark, points, floor_to_tenths(longitude)) == list(
        expected.values()
    )


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        datetime.fromisoformat(f"{utc}+00:00")
        for utc in ("2024-03-31 23:59:59.999999", "1969-12-31 12:00")
    ]
    assert evaluate(spark, timestamps, utc_date(text()), "timestamp") == [
        date(2024, 3, 31),
        date(1969, 12, 31),
    ]


def test_is_one_of_escapes_sql_literals(spark):
    unsafe_values = ["it's", "back\\slash", "') OR (true", "${x}"]
    assert evaluate(
        spark, [*unsafe_values, "other"], is_one_of("text", unsafe_values)
    ) == [True] * len(unsafe_values) + [False]
    assert evaluate(spark, ["other"], is_one_of("text", [])) == [False]


def test_map_headers_matches_by_exact_name(spark):
    source_df = (
        spark.range(1)
        .select(*map(F.lit, "abcde"))
        .toDF("City", "MAKE", "No. `x`", "VIN (1-10)", "City")
    )
    (row,) = map_headers(source_df).collect()
    assert row.asDict() == dict.fromkeys(COLUMNS) | {"vin": "d", "city": "e"}


def test_lenient_conversion_preserves_all_records_and_text_values(spark):
    raw_record = {
        "record_id": 1,
        "model_year": "soon",
        "base_msrp": "0",
        "postal_code": "01207",
        "city": " ",
        "make": "",
    }
    converted_df = convert_leniently(
        frame(
            spark,
            [raw_record, {"record_id": 2, "base_msrp": "3000000000"}],
            RAW_RECORDS,
        )
    )
    first, second = sorted(converted_df.collect())
    assert [first[name] for name in raw_record] == [1, None, 0, "01207", " ", None]
    assert (first.overflow, second.overflow, second.base_msrp) == (False, True, None)
