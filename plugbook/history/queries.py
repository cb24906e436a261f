"""Entry points that run the history reports on the datasets in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plugbook.history import changes, extracts, linkage
from plugbook.sources.datasets import CHANGES, EXTRACTS
from plugbook.workspace import new_scratch_path


def registration_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 registration history table and read it back."""
    return changes.write_history(
        CHANGES.read(spark, data_dir), new_scratch_path(spark, "history")
    ).read()


def monthly_fleet_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each state's vehicles at the end of every month."""
    return changes.monthly_fleet_size(CHANGES.read(spark, data_dir))


def county_move_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vehicle moves by origin and destination county."""
    return changes.county_move_flows(CHANGES.read(spark, data_dir))


def extract_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the vehicles added, removed or changed in each extract."""
    return extracts.extract_diff(EXTRACTS.read(spark, data_dir))


def extract_null_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag columns whose null rate rises sharply between extracts."""
    return extracts.extract_null_drift(EXTRACTS.read(spark, data_dir))


def postal_leader_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the postal codes whose most popular vehicle changed between extracts."""
    return extracts.postal_leader_changes(EXTRACTS.read(spark, data_dir))


def fleet_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort retention for the vehicles first seen in each extract."""
    return extracts.fleet_retention(EXTRACTS.read(spark, data_dir))


def vehicle_record_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link records without a usable id to the same vehicle in other extracts."""
    return linkage.link_anonymous_records(EXTRACTS.read(spark, data_dir))
