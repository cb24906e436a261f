"""Reconcile full extracts against the change feed. Both describe the same registry, so they should agree."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plugbook.functions.dates import utc_date
from plugbook.history.changes import is_removal, get_latest_changes
from plugbook.operators.joins import union_all
from plugbook.operators.periods import PeriodIndex
from plugbook.schema import COLUMNS, EXTRACT_DATE, VEHICLE_ID
from plugbook.sources.table import Table
from plugbook.workspace import materialize_as_parquet

DISCREPANCY_TYPES = ("missing", "not_removed", "differs")
OUTCOME_SCHEMA = f"{EXTRACT_DATE} date, {VEHICLE_ID} bigint, change_id bigint, published_late boolean, outcome string"


def write_discrepancies(
    extracts: DataFrame, changes: DataFrame, table_path: str
) -> DataFrame:
    """Overwrite the table at `table_path` with the discrepancies and return the full `reconcile_extracts` result."""
    outcomes = materialize_as_parquet(
        reconcile_extracts(extracts, changes), "reconciliation"
    )
    table = Table.create(
        extracts.sparkSession, table_path, StructType.fromDDL(OUTCOME_SCHEMA)
    )
    table.replace(outcomes.filter(F.col("outcome").isin(*DISCREPANCY_TYPES)))
    return outcomes


def reconcile_extracts(extracts: DataFrame, changes: DataFrame) -> DataFrame:
    """Compare each extract with each vehicle's latest change as of the end of the extract's UTC day.

    Only vehicles that appear in at least one extract are checked. The `outcome` is `no_change` if a
    listed vehicle has no such change, `missing` if a vehicle should be listed but is not,
    `not_removed` if it is listed after its removal, `differs` if none of its rows match the change,
    and `agrees` otherwise. `published_late` flags changes published after the extract date, which
    may explain a discrepancy.

    Extract rows and changes are first grouped by all columns, so a placeholder id shared by many
    different vehicles does not skew a single task. After that, each vehicle has one row per extract.
    """
    periods = PeriodIndex(extracts, EXTRACT_DATE)
    listed = periods.number(extracts.filter(F.col(VEHICLE_ID).isNotNull())).withColumn(
        "listed", F.lit(True)
    )
    is_listed = F.col("listed")
    change = F.col("change")
    aggs = F.bool_or(is_listed).alias("listed"), F.max(change).alias("change")
    by_content = (
        union_all([listed, _get_effective_changes(changes, periods)])
        .groupBy("period", *COLUMNS)
        .agg(*aggs)
    )
    by_vehicle = by_content.groupBy("period", VEHICLE_ID).agg(
        *aggs, F.bool_or(is_listed & change.isNotNull()).alias("equal")
    )
    ever_listed = by_vehicle.withColumn(
        "ever", F.bool_or(is_listed).over(Window.partitionBy(VEHICLE_ID))
    ).filter("ever")

    outcome = (
        F.when(change.isNull(), "no_change")
        .when(change["removes"], F.when(is_listed, "not_removed").otherwise("agrees"))
        .when(~is_listed, "missing")
        .when(F.col("equal"), "agrees")
        .otherwise("differs")
    )
    published_late = change["published_day"] > F.col(EXTRACT_DATE)
    return periods.date(ever_listed).select(
        EXTRACT_DATE,
        VEHICLE_ID,
        "change.change_id",
        published_late.alias("published_late"),
        outcome.alias("outcome"),
    )


def _get_effective_changes(changes: DataFrame, periods: PeriodIndex) -> DataFrame:
    """Return the `change` in effect for each vehicle and `period`, if any, with its column values."""
    with_period = changes.withColumn(
        "first_period", periods.first_from(utc_date(F.col("changed_at")))
    )
    latest = get_latest_changes(
        with_period.filter(F.col("first_period") <= len(periods)), "first_period"
    )
    vehicle_window = Window.partitionBy(VEHICLE_ID).orderBy("first_period")
    next_change_period = F.lead("first_period", default=len(periods) + 1).over(
        vehicle_window
    )
    published_day = utc_date(F.col("published_at"))
    change = F.struct(
        "change_id", is_removal().alias("removes"), published_day.alias("published_day")
    )
    return latest.withColumn("last_period", next_change_period - 1).select(
        F.explode(F.sequence("first_period", "last_period")).alias("period"),
        *COLUMNS,
        F.lit(False).alias("listed"),
        change.alias("change"),
    )
