"""Vehicle column definitions, and the schemas and header names derived from them."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


class VehicleField(NamedTuple):
    header: str
    name: str
    data_type: DataType


# The registry's CSV headers in table order, each with its column name and type. Postal codes,
# districts and census tracts are strings to preserve leading zeros.
FIELDS = (
    VehicleField("VIN (1-10)", "vin", StringType()),
    VehicleField("County", "county", StringType()),
    VehicleField("City", "city", StringType()),
    VehicleField("State", "state", StringType()),
    VehicleField("Postal Code", "postal_code", StringType()),
    VehicleField("Model Year", "model_year", IntegerType()),
    VehicleField("Make", "make", StringType()),
    VehicleField("Model", "model", StringType()),
    VehicleField("Electric Vehicle Type", "electric_vehicle_type", StringType()),
    VehicleField(
        "Clean Alternative Fuel Vehicle (CAFV) Eligibility",
        "cafv_eligibility",
        StringType(),
    ),
    VehicleField("Electric Range", "electric_range", IntegerType()),
    VehicleField("Base MSRP", "base_msrp", IntegerType()),
    VehicleField("Legislative District", "legislative_district", StringType()),
    VehicleField("DOL Vehicle ID", "dol_vehicle_id", LongType()),
    VehicleField("Vehicle Location", "vehicle_location", StringType()),
    VehicleField("Electric Utility", "electric_utility", StringType()),
    VehicleField("2020 Census Tract", "census_tract", StringType()),
)

HEADERS = tuple(field.header for field in FIELDS)
COLUMNS = tuple(field.name for field in FIELDS)
INTEGER_COLUMNS = {
    field.name: field.data_type for field in FIELDS if field.data_type != StringType()
}

VEHICLE_ID = "dol_vehicle_id"
ATTRIBUTE_COLUMNS = tuple(name for name in COLUMNS if name != VEHICLE_ID)
# A "vehicle" in the reports is a make and model, across all model years.
MAKE_MODEL_KEY = ("make", "model")
# County and city names are not unique across states, so these keys include the state.
COUNTY_KEY = ("state", "county")
CITY_KEY = ("state", "city")
EXTRACT_DATE = "extract_date"

# Category values of electric_vehicle_type and cafv_eligibility.
BATTERY_ONLY = "Battery only"
PLUG_IN_HYBRID = "Plug-in hybrid"
QUALIFIES = "Qualifies"
RANGE_TOO_SHORT = "Range too short"
NOT_ASSESSED = "Not assessed"


def fields(**types: DataType) -> list[StructField]:
    """Build nullable StructFields from keyword arguments, preserving their order."""
    return [StructField(name, data_type) for name, data_type in types.items()]


VEHICLES = StructType([StructField(field.name, field.data_type) for field in FIELDS])
EXTRACTS = StructType(fields(extract_date=DateType()) + VEHICLES.fields)
RAW_RECORDS = StructType(
    fields(record_id=LongType(), **dict.fromkeys(COLUMNS, StringType()))
)
CHANGES = StructType(
    fields(
        change_id=LongType(),
        change_type=StringType(),
        changed_at=TimestampType(),
        published_at=TimestampType(),
    )
    + VEHICLES.fields
)
FILE_LIST = StructType(
    fields(
        file_id=LongType(),
        file_name=StringType(),
        sender=StringType(),
        received_at=TimestampType(),
    )
)
FILE_LINES = StructType(
    fields(file_id=LongType(), line_no=LongType(), line=StringType())
)
UPLOADS = StructType(
    fields(
        upload_id=LongType(),
        file_name=StringType(),
        received_at=TimestampType(),
        content=BinaryType(),
    )
)
