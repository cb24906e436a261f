"""Incrementally update the postal-code popularity counts without rescanning the vehicle table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plugbook.operators.conversion import empty_fields_to_null
from plugbook.reports.standard import postal_vehicle_popularity
from plugbook.schema import MAKE_MODEL_KEY
from plugbook.sources.table import BatchMarker, Table

KEYS = ("postal_code", *MAKE_MODEL_KEY)


def initialize_counts(vehicles: DataFrame, table_path: str) -> Table:
    """Write the initial counts for `vehicles`, unless the table at `table_path` is already initialized."""
    counts_df = postal_vehicle_popularity(vehicles).select(
        *KEYS,
        F.col("popularity").alias("previous_cars"),
        F.lit(0).cast("bigint").alias("added_cars"),
        "popularity",
    )
    table = Table.create(vehicles.sparkSession, table_path, counts_df.schema)
    table.replace(counts_df, BatchMarker("starting counts"))
    return table


def add_batch(counts_table: Table, raw_batch: DataFrame, batch_name: str) -> None:
    """Merge a batch of raw records into the stored counts. An already committed `batch_name` is skipped.

    Only the counts table and the batch are read. `previous_cars` and `added_cars` describe the latest merge.
    """
    zero = F.lit(0).cast("bigint")
    existing_df = counts_table.read().select(
        *KEYS, F.col("popularity").alias("previous_cars"), zero.alias("added_cars")
    )
    delta_df = empty_fields_to_null(raw_batch).select(
        *KEYS, zero.alias("previous_cars"), F.lit(1).alias("added_cars")
    )
    merged_df = (
        existing_df.unionByName(delta_df)
        .groupBy(*KEYS)
        .agg(
            F.sum("previous_cars").alias("previous_cars"),
            F.sum("added_cars").alias("added_cars"),
        )
        .withColumn("popularity", F.col("previous_cars") + F.col("added_cars"))
    )
    counts_table.replace(merged_df, BatchMarker(f"batch {batch_name}"))
