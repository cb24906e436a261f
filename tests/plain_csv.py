"""Reference CSV parser built on the standard library, used to verify the Spark loaders."""

from __future__ import annotations

import csv
import io

from plugbook.schema import FIELDS, INTEGER_COLUMNS


def parse_text_rows(text: str) -> list[tuple]:
    header, *records = [
        record for record in csv.reader(io.StringIO(text, newline="")) if record
    ] or [[]]
    row_dicts = (dict(zip(header, record + [None] * len(header))) for record in records)
    return [
        tuple(row.get(field.header) or None for field in FIELDS) for row in row_dicts
    ]


def ends_at_record_boundary(text: str) -> bool:
    """Return whether a line appended to `text` would start a new record."""
    return list(csv.reader(io.StringIO(f"{text}\nend", newline="")))[-1] == ["end"]


def parse_typed_rows(text: str) -> list[tuple] | None:
    """Parse `text` into typed rows. Return None if an integer overflows its column type, which fails the whole file."""
    try:
        return [
            tuple(_parse_value(field.name, value) for field, value in zip(FIELDS, row))
            for row in parse_text_rows(text)
        ]
    except OverflowError:
        return None


def _parse_value(column_name: str, value: str | None) -> str | int | None:
    if value is None or column_name not in INTEGER_COLUMNS:
        return value
    try:
        number = int(value)
    except ValueError:
        return None
    number.to_bytes(8 if column_name == "dol_vehicle_id" else 4, signed=True)
    return number
