"""Builders for small test inputs. All names, numbers and places are synthetic."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from plugbook.schema import COLUMNS, HEADERS, VEHICLES
from plugbook.settings import HOT_KEY_ROWS, MAX_BROADCAST_BYTES
from plugbook.workspace import create_local_frame

DEFAULT_CAR = {
    "vin": "0AB12CD34E",
    "county": "Harrowfen",
    "city": "Ostmere",
    "state": "XA",
    "postal_code": "01207",
    "model_year": 2021,
    "make": "VOLTARA",
    "model": "GLIDE",
    "electric_vehicle_type": "Battery only",
    "cafv_eligibility": "Qualifies",
    "electric_range": 240,
    "base_msrp": 0,
    "legislative_district": None,
    "dol_vehicle_id": 5_000_000_001,
    "vehicle_location": "POINT (-101.25 38.5)",
    "electric_utility": 'FEN "RURAL" CO-OP, C\\O OSTMERE',
    "census_tract": "04012000300",
}
FEED_START = datetime(2024, 1, 1, tzinfo=timezone.utc)
# Forces small inputs through the large-scale code paths: no broadcast joins, many hot keys, many tasks.
CLUSTER_LIKE_CONF = {
    MAX_BROADCAST_BYTES.key: 0,
    HOT_KEY_ROWS.key: 10,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_car(**overrides) -> dict:
    """Build a registration record from `DEFAULT_CAR` with `overrides` applied."""
    return DEFAULT_CAR | overrides


def make_change(
    change_id: int, vehicle_id: int | None, day: float | None, **overrides
) -> dict:
    """Build a change event that takes effect and is published `day` days after `FEED_START`."""
    changed_at = None if day is None else FEED_START + timedelta(days=day)
    metadata = {
        "change_id": change_id,
        "change_type": "change",
        "changed_at": changed_at,
        "published_at": changed_at or FEED_START,
    }
    return make_car(dol_vehicle_id=vehicle_id) | metadata | overrides


def frame(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = VEHICLES
) -> DataFrame:
    return create_local_frame(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def as_tuples(rows: Iterable[dict], columns: Sequence[str] = COLUMNS) -> list[tuple]:
    return [tuple(row.get(name) for name in columns) for row in rows]


def to_csv_text(
    cars: Iterable[dict], headers: Sequence[str] = HEADERS, **csv_options
) -> str:
    """Serialize `cars` as CSV with the given `headers`. Columns not in `HEADERS` are filled with "other"."""
    header_to_column = dict(zip(HEADERS, COLUMNS))
    buffer = io.StringIO()
    writer = csv.writer(buffer, **{"lineterminator": "\n"} | csv_options)
    writer.writerow(headers)
    writer.writerows(
        [
            row[header_to_column[name]] if name in header_to_column else "other"
            for name in headers
        ]
        for row in cars
    )
    return buffer.getvalue()


def write_files(folder: Path, files: dict[str, str | bytes]) -> str:
    """Write `files`, a mapping of relative path to content, under `folder` and return the folder's path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(folder)
