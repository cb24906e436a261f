"""The registry's Parquet datasets, each stored as `<name>.parquet` in one data directory."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from plugbook import schema


class Dataset(NamedTuple):
    name: str
    schema: StructType

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(data_dir))


# Typed vehicle registrations.
VEHICLES = Dataset("electric_vehicles", schema.VEHICLES)
# The manifest of delivered CSV files, and the archive of their physical lines.
FILE_LIST = Dataset("csv_files", schema.FILE_LIST)
FILE_LINES = Dataset("csv_lines", schema.FILE_LINES)
# Small, manually uploaded CSV files, stored as binary.
UPLOADS = Dataset("csv_uploads", schema.UPLOADS)
# Records parsed into fields but not yet cast to their types.
RAW_RECORDS = Dataset("raw_registrations", schema.RAW_RECORDS)
# Change feed for individual registrations; may contain late or duplicate events.
CHANGES = Dataset("registration_feed", schema.CHANGES)
# Full periodic extracts of the registry.
EXTRACTS = Dataset("vehicle_extracts", schema.EXTRACTS)

ALL_DATASETS = (
    VEHICLES,
    FILE_LIST,
    FILE_LINES,
    UPLOADS,
    RAW_RECORDS,
    CHANGES,
    EXTRACTS,
)
