"""Generate a small edge-case version of every dataset. All data is synthetic, including the corrupted text.

Values are sampled from short lists, so nulls, ties, duplicates and boundary values are common. The
data is also skewed: about a third of the rows have vehicle ID 0.
"""

from __future__ import annotations

import csv
from datetime import date, timedelta
from itertools import product
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from plugbook.schema import COLUMNS, HEADERS, INTEGER_COLUMNS
from plugbook.sources import datasets as known
from tests.builders import FEED_START, make_car, to_csv_text

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
INT_MAX, INT_MIN = 2**31 - 1, -(2**31)

VALUES = {
    "vin": [
        "0AB12CD34E",
        "0AB12CD34F",
        "0ZZ99ZZ99Z",
        "0ab12cd34e",
        "SHORT",
        "0AB12CD34E\n",
        "",
        None,
    ],
    "county": ["Harrowfen", "Lowdale", "harrowfen", None],
    "city": [
        "Ostmere",
        "OSTMERE",
        " Ostmere",
        f"Ostmere{NO_BREAK_SPACE}",
        "Br\N{LATIN SMALL LETTER E WITH ACUTE}a Bay",
        "Bre\N{COMBINING ACUTE ACCENT}a  Bay",
        "\N{GRINNING FACE}",
        "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
        "NULL",
        " ",
        "",
        None,
    ],
    "state": ["XA", "XA", "XB", None],
    "postal_code": ["01207", "1207", "01208", "99001", "99002", "0120 ", "", None],
    "model_year": [2019, 2020, 2020, 2021, 2023, 0, -5, 9999, INT_MAX, INT_MIN, None],
    "make": ["VOLTARA", "VOLTARA", "Voltara", "AMPIRE", None],
    "model": ["GLIDE", "GLIDE", "GLIDE", "500", "NULL", None],
    "electric_vehicle_type": ["Battery only", "Plug-in hybrid", "battery only", None],
    "cafv_eligibility": [
        "Qualifies",
        "Range too short",
        "Not assessed",
        "qualifies",
        None,
    ],
    "electric_range": [0, 0, 25, 26, 240, 241, -1, INT_MAX, None],
    "base_msrp": [0, 0, 31_000, 45_500, -1, INT_MAX, None],
    "legislative_district": ["7", "07", None],
    "vehicle_location": [
        "POINT (-114.41 28.3)",
        "POINT (-114.410 28.30)",
        "POINT (-114.4 28.31)",
        "POINT (-114.37 28.3)",
        "POINT (-0.05 -0.0)",
        "POINT (0 0)",
        "POINT (180 10)",
        "POINT (-179.99 010.01)",
        "POINT (12 90)",
        "POINT (-100 89.99)",
        "POINT (180.00000000000000000001 10)",
        "POINT (10 -90.5)",
        "POINT (1. 2)",
        "POINT(1 2)",
        "POINT (1 2)\n",
        None,
    ],
    "electric_utility": [
        *["A", "A|B", f" A |{NO_BREAK_SPACE}B\t|A||C", "a", "|", " "],
        *['D "X", E\\', "F\n\nG|A", "", None],
    ],
    "census_tract": ["04012000300", "4012000300", None],
}
NUMBER_TEXTS = [
    *["12", "0", "2021", "-7"] * 6,
    *[
        "007",
        "+5",
        "-0",
        "1_000",
        " 12 ",
        f"12{NO_BREAK_SPACE}",
        "\t3\n",
        "0" * 50 + "1",
        str(INT_MAX),
        str(INT_MIN),
    ],
    *[
        "12.0",
        "1e3",
        "1,000",
        "1__0",
        "_1",
        "1_",
        "+ 5",
        "--1",
        "0x10",
        "\x1c1",
        "NULL",
        " ",
        "",
        None,
    ],
]
OVERFLOWING_TEXTS = [
    str(INT_MAX + 1),
    str(INT_MIN - 1),
    str(2**63 - 1),
    str(2**63),
    str(-(2**63)),
    "9" * 60,
]


def generate_datasets(seed: int = 7) -> dict[str, list[dict]]:
    rng = Random(seed)
    vehicles = _with_duplicates(rng, [_random_vehicle(rng) for _ in range(400)])
    csv_texts = generate_csv_texts(rng)
    return {
        known.VEHICLES.name: [
            *vehicles,
            dict.fromkeys(COLUMNS),
            *_make_postal_city_chain(),
        ],
        known.RAW_RECORDS.name: _make_raw_records(rng, vehicles),
        known.CHANGES.name: _with_duplicates(rng, changes(rng)),
        known.EXTRACTS.name: _make_extracts(rng),
        known.FILE_LIST.name: _make_file_list(rng, len(csv_texts)),
        known.FILE_LINES.name: _make_file_lines(rng, csv_texts),
        known.UPLOADS.name: _make_uploads(csv_texts),
    }


def write(output_dir: Path, rows_by_dataset: dict[str, list[dict]]) -> str:
    """Write every dataset to `output_dir` as Parquet. Datasets missing from `rows_by_dataset` are written empty."""
    for dataset in known.ALL_DATASETS:
        table = pa.Table.from_pylist(
            rows_by_dataset.get(dataset.name, []), to_arrow_schema(dataset.schema)
        )
        pq.write_table(table, dataset.path(str(output_dir)))
    return str(output_dir)


def generate_csv_texts(rng: Random) -> list[str]:
    """Return the contents of several CSV files, each covering a different edge case."""

    def random_cars(count: int = 6, **overrides) -> list[dict]:
        return [_random_vehicle(rng) | overrides for _ in range(count)]

    def single_line_cars(count: int = 4, **overrides) -> list[dict]:
        cities = ["Ostmere", "Wick"]
        return [
            make_car(
                dol_vehicle_id=rng.randrange(50), city=rng.choice(cities), **overrides
            )
            for _ in range(count)
        ]

    simple_csv = to_csv_text(single_line_cars())
    header, *lines = simple_csv.splitlines(keepends=True)
    return [
        simple_csv,
        simple_csv,
        "".join([header, *reversed(lines)]),
        to_csv_text(random_cars(40)),
        to_csv_text(random_cars(), quoting=csv.QUOTE_ALL),
        to_csv_text(single_line_cars(), HEADERS[::-1]),
        to_csv_text(
            single_line_cars(), [HEADERS[0], HEADERS[2], HEADERS[1], *HEADERS[3:]]
        ),
        to_csv_text(random_cars(), HEADERS[:5] + HEADERS[6:]),
        to_csv_text(random_cars(), ['Clerk,\n\n"Desk"', "", *HEADERS, "", "Clerk"]),
        to_csv_text(
            single_line_cars(),
            [name.upper() if name == "Make" else name for name in HEADERS],
        ),
        header.replace("\n", ",City\n") + lines[0].replace("\n", ",Later\n") + lines[1],
        to_csv_text([_with_random_number_texts(rng, row) for row in random_cars(30)]),
        to_csv_text(single_line_cars(model_year=" 2_021")),
        to_csv_text([*random_cars(), make_car(base_msrp=INT_MAX + 1)]),
        to_csv_text([*single_line_cars(), make_car(dol_vehicle_id=2**63)]),
        "\n\n" + header + "\n" + "".join(lines) + "\n",
        header + lines[0] + header + lines[1],
        header
        + "0AB12CD34E,Lowdale\n"
        + lines[0].replace("\n", ",surplus,99999999999\n")
        + '   \n""\n,\n',
        header,
        "\n",
    ]


def changes(rng: Random, count: int = 300) -> list[dict]:
    """Generate change events at a few timestamps around day and month boundaries, so ties are common."""
    days = [0, 30, 31, 32, 91, 92, 121, 400]
    offsets = [
        timedelta(0),
        timedelta(microseconds=-1),
        *(timedelta(hours=hour) for hour in range(1, 12)),
    ]
    delays = [
        timedelta(0),
        timedelta(hours=168),
        timedelta(hours=168, microseconds=1),
        timedelta(days=-2),
    ]
    locations = product(["XA", "XB", None], ["Wick", "Ely", None])
    vehicle_states = [
        make_car(state=state, county=county, city=county) for state, county in locations
    ]
    rows = []
    for change_id in rng.sample(range(-10, 10 * count), count):
        event_time = FEED_START + timedelta(days=rng.choice(days)) + rng.choice(offsets)
        change_fields = {
            "change_id": change_id,
            "change_type": rng.choice(
                ["add", "change", "change", "remove", "REMOVE", None]
            ),
            "changed_at": None if rng.random() < 0.05 else event_time,
            "published_at": event_time + rng.choice(delays),
            "dol_vehicle_id": _random_vehicle_id(rng, 25),
        }
        rows.append(rng.choice(vehicle_states[: rng.choice([1, 9])]) | change_fields)
    return rows


def _random_vehicle_id(rng: Random, upper_bound: int = 150) -> int | None:
    return rng.choices(
        [0, None, 2**63 - 1, rng.randrange(-5, upper_bound)], [33, 5, 2, 60]
    )[0]


def _random_vehicle(rng: Random) -> dict:
    return {name: rng.choice(values) for name, values in VALUES.items()} | {
        "dol_vehicle_id": _random_vehicle_id(rng)
    }


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    all_rows = rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * 30
    return rng.sample(all_rows, len(all_rows))


def _make_postal_city_chain() -> list[dict]:
    """Build rows whose postal codes are connected only through a long chain of shared cities."""
    edges = [(step, step + offset) for step in range(12) for offset in (0, 1)]
    return [
        make_car(postal_code=f"5{code:04d}", city=f"Link {city}", dol_vehicle_id=None)
        for code, city in edges
    ]


def _with_random_number_texts(
    rng: Random, row: dict, texts: list = NUMBER_TEXTS
) -> dict:
    return row | {name: rng.choice(texts) for name in INTEGER_COLUMNS}


def _make_raw_records(rng: Random, vehicles: list[dict]) -> list[dict]:
    existing_rows = [
        {name: "" if value is None else str(value) for name, value in row.items()}
        for row in vehicles[:120]
    ]
    new_rows = [
        _with_random_number_texts(
            rng, _random_vehicle(rng), NUMBER_TEXTS + OVERFLOWING_TEXTS
        )
        for _ in range(250)
    ]
    return [
        row | {"record_id": record_id}
        for record_id, row in enumerate(_with_duplicates(rng, existing_rows + new_rows))
    ]


def _make_extracts(rng: Random) -> list[dict]:
    """Generate 70 snapshots of a small set of vehicles, with inserts, updates and deletes between them."""
    vehicles = [
        _random_vehicle(rng) | {"postal_code": rng.choice(["01207", "01208", None])}
        for _ in range(24)
    ]
    rows = []
    for extract_index in range(70):
        rng.choice(vehicles).update(
            {name: rng.choice(VALUES[name]) for name in ("make", "model", "county")}
        )
        snapshot = [row for row in vehicles if rng.random() < 0.85] + [
            vehicles[0]
        ] * rng.randrange(2)
        if extract_index == 40:
            snapshot = [row | {"dol_vehicle_id": None} for row in snapshot]
        rows += [
            row | {"extract_date": date(2020, 1, 1) + timedelta(days=extract_index**2)}
            for row in snapshot
        ]
    return rows


def _make_file_list(rng: Random, num_files: int) -> list[dict]:
    """Build the file manifest. File 3 is omitted, and the last listed file has no lines."""
    return [
        {
            "file_id": file_id,
            "file_name": f"office/list {file_id % 14 // 2 if file_id < 2 or file_id > 13 else file_id}.csv",
            "sender": ["north", "south", None][file_id % 3],
            "received_at": FEED_START + timedelta(days=rng.randrange(2)),
        }
        for file_id in range(num_files + 1)
        if file_id != 3
    ]


def _make_file_lines(rng: Random, csv_texts: list[str]) -> list[dict]:
    """Build one row per line. Line numbers are sparse and start below zero, so records span block boundaries."""
    rows = []
    for file_id, text in enumerate(csv_texts):
        step = (1, 25_000, 70_000)[file_id % 3] if file_id != 3 else 25_000
        lines = text.removesuffix("\n").split("\n")
        rows += [
            {"file_id": file_id, "line_no": (index - 2) * step, "line": line}
            for index, line in enumerate(lines)
        ]
    return rng.sample(rows, len(rows))


def _make_uploads(csv_texts: list[str]) -> list[dict]:
    simple_csv = csv_texts[0]
    multiline_csv = csv_texts[3]
    accented_csv = to_csv_text(
        [make_car(city="Br\N{LATIN SMALL LETTER E WITH ACUTE}a")]
    )
    contents = [
        *(text.encode() for text in csv_texts),
        *(
            text.replace("\n", line_ending).encode()
            for text in (simple_csv, multiline_csv)
            for line_ending in ("\r\n", "\r")
        ),
        simple_csv.replace("\n", "\r\n", 1).replace("300\n", "300\r", 1).encode(),
        simple_csv.rstrip("\n").encode(),
        *(
            accented_csv.encode(encoding)
            for encoding in ("utf-8", "utf-8-sig", "latin-1", "utf-16")
        ),
        accented_csv.encode() + b"\xc3",
        accented_csv.encode() + b"\xed\xa0\x80\r\n",
        b'\xe2"\r\xf0\n"',
        "a\N{LINE SEPARATOR}b\x0b\x0c\x85c".encode(),
        b"\xef\xbb\xbf",
        b"\r\r\n\n\r",
        b"",
    ]
    return [
        {
            "upload_id": upload_id,
            "file_name": "list.csv",
            "received_at": FEED_START,
            "content": content,
        }
        for upload_id, content in enumerate(contents)
    ]
