"""Duplicate detection for stored vehicles and incoming batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plugbook.operators.conversion import convert_leniently
from plugbook.operators.joins import lookup_join
from plugbook.operators.ranking import count_by
from plugbook.schema import ATTRIBUTE_COLUMNS, COLUMNS, VEHICLE_ID
from plugbook.workspace import checkpoint


def find_duplicate_vehicle_ids(vehicles: DataFrame) -> DataFrame:
    """Return each duplicated ID with its row count, number of distinct versions and differing columns.

    Duplicate IDs are found from the ID column alone, so only their rows are compared in full.
    """
    vehicles_with_id = vehicles.filter(F.col(VEHICLE_ID).isNotNull())
    duplicate_ids = (
        count_by(vehicles_with_id, [VEHICLE_ID], "num_rows")
        .filter(F.col("num_rows") > 1)
        .select(VEHICLE_ID)
    )
    versions = count_by(
        lookup_join(vehicles_with_id, duplicate_ids, [VEHICLE_ID], "semi"),
        COLUMNS,
        "copies",
    )

    def name_if_differing(name: str) -> Column:
        partly_null = F.count(name).between(1, F.count("*") - 1)
        return F.when(partly_null | (F.min(name) != F.max(name)), name)

    return versions.groupBy(VEHICLE_ID).agg(
        F.sum("copies").alias("num_rows"),
        F.count("*").alias("num_versions"),
        F.array_compact(F.array(*map(name_if_differing, ATTRIBUTE_COLUMNS))).alias(
            "differing_columns"
        ),
    )


def preview_load(raw: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Classify each raw record against the stored table as overflow, no_id, new, stored or changed.

    The table is first filtered to the batch's candidate matches, by ID and by row hash. Records are then
    joined to deduplicated IDs and rows, so an ID that repeats on both sides cannot cause join fan-out.
    """
    row_hash = F.xxhash64(*COLUMNS)
    records = checkpoint(convert_leniently(raw).withColumn("row_hash", row_hash))
    stored_rows = _find_matching_stored_rows(
        records, "row_hash", vehicles.withColumn("row_hash", row_hash)
    ).drop("row_hash")
    stored_ids = _find_matching_stored_rows(
        records, VEHICLE_ID, vehicles.select(VEHICLE_ID)
    )

    joined = lookup_join(
        records, stored_rows.withColumn("same_row", F.lit(True)), COLUMNS
    )
    joined = lookup_join(
        joined, stored_ids.withColumn("same_id", F.lit(True)), [VEHICLE_ID]
    )
    outcome = (
        F.when(F.col("overflow"), "overflow")
        .when(F.col(VEHICLE_ID).isNull(), "no_id")
        .when(F.col("same_row"), "stored")
        .when(F.col("same_id"), "changed")
        .otherwise("new")
    )
    return joined.select("record_id", VEHICLE_ID, outcome.alias("outcome"))


def _find_matching_stored_rows(
    records: DataFrame, join_key: str, stored_rows: DataFrame
) -> DataFrame:
    """Return the distinct `stored_rows` whose `join_key` appears in `records`."""
    return lookup_join(
        stored_rows, records.select(join_key).distinct(), [join_key], "semi"
    ).distinct()
