"""Process the change feed in event-time order.

Changes can arrive late, out of order or duplicated. They are ordered by `changed_at`, and the
higher `change_id` wins ties. Changes with a null vehicle id or timestamp are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plugbook.functions.dates import utc_month
from plugbook.operators.periods import PeriodIndex
from plugbook.operators.ranking import first_per_group
from plugbook.operators.sequences import (
    NEXT,
    PREVIOUS,
    ShiftFunction,
    transform_ordered_events,
)
from plugbook.schema import ATTRIBUTE_COLUMNS, VEHICLE_ID
from plugbook.sources.table import Table

ADD = "add"
REMOVE = "remove"
CHANGE_ORDER_COLUMNS = ("changed_at", "change_id")


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Return the changes with a non-null vehicle id and timestamp."""
    return changes.filter(
        F.col(VEHICLE_ID).isNotNull() & F.col("changed_at").isNotNull()
    )


def is_removal() -> Column:
    """Return whether a change removes its vehicle. A null change type is not a removal."""
    return F.col("change_type").eqNullSafe(REMOVE)


def get_latest_changes(changes: DataFrame, *group_columns: str) -> DataFrame:
    """Return the latest change per vehicle, or per vehicle and `group_columns` if given."""
    return first_per_group(
        filter_valid_changes(changes),
        [VEHICLE_ID, *group_columns],
        [F.desc(column) for column in CHANGE_ORDER_COLUMNS],
    )


def registration_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per interval in which a vehicle was registered with unchanged attributes.

    `valid_to` is exclusive, and null for an open interval.
    """

    def build_intervals(events: DataFrame, shift: ShiftFunction) -> DataFrame:
        with_previous = shift(events, "values", PREVIOUS, "previous_values")
        change_points = with_previous.filter(
            ~F.col("values").eqNullSafe(F.col("previous_values"))
        ).drop("previous_values")
        return shift(change_points, "changed_at", NEXT, "valid_to").filter(
            F.col("values").isNotNull()
        )

    # A removed vehicle has null attributes, the same as one that was never added.
    attributes = F.when(~is_removal(), F.struct(*ATTRIBUTE_COLUMNS))
    events = filter_valid_changes(changes).select(
        VEHICLE_ID, *CHANGE_ORDER_COLUMNS, attributes.alias("values")
    )
    history = transform_ordered_events(
        events, VEHICLE_ID, ["changed_at"], [F.desc("change_id")], build_intervals
    )
    return history.select(
        VEHICLE_ID, F.col("changed_at").alias("valid_from"), "valid_to", "values.*"
    )


def write_history(changes: DataFrame, table_path: str) -> Table:
    """Overwrite the table at `table_path` with the `registration_history` of `changes`."""
    history = registration_history(changes)
    table = Table.create(changes.sparkSession, table_path, history.schema)
    table.replace(history)
    return table


def county_move_flows(changes: DataFrame) -> DataFrame:
    """Count moves and distinct vehicles per origin and destination county, comparing consecutive changes.

    A move is not counted if a removal or a missing address lies between the two addresses.
    """

    def find_moves(events: DataFrame, shift: ShiftFunction) -> DataFrame:
        return shift(events, "destination", PREVIOUS, "origin").filter(
            F.col("origin") != F.col("destination")
        )

    has_address = (
        ~is_removal() & F.col("state").isNotNull() & F.col("county").isNotNull()
    )
    events = filter_valid_changes(changes).select(
        VEHICLE_ID,
        *CHANGE_ORDER_COLUMNS,
        F.when(has_address, F.struct("state", "county")).alias("destination"),
    )
    route_columns = [
        F.col(f"{endpoint}.{field}").alias(f"{prefix}_{field}")
        for prefix, endpoint in (("from", "origin"), ("to", "destination"))
        for field in ("state", "county")
    ]
    moves = transform_ordered_events(
        events, VEHICLE_ID, CHANGE_ORDER_COLUMNS, [F.col("change_id")], find_moves
    )
    return moves.groupBy(*route_columns).agg(
        F.count("*").alias("moves"), F.count_distinct(VEHICLE_ID).alias("vehicles")
    )


def monthly_fleet_size(changes: DataFrame) -> DataFrame:
    """Count the vehicles registered in each state at the end of every UTC month that has a change.

    To avoid exploding vehicles by month, each registration interval emits +1 in its start month and -1
    in its end month. Only the running totals per state are forward-filled across months.
    """
    changes_with_month = filter_valid_changes(changes).withColumn(
        "month_start", utc_month(F.col("changed_at"))
    )
    month_index = PeriodIndex(changes_with_month, "month_start")
    month_end_changes = get_latest_changes(
        month_index.number(changes_with_month), "period"
    )

    # Each vehicle has at most one row per month here, regardless of how many changes it had.
    next_period = F.lead("period").over(
        Window.partitionBy(VEHICLE_ID).orderBy("period")
    )
    intervals = month_end_changes.withColumn("until", next_period).filter(~is_removal())
    deltas = intervals.select(
        "state",
        F.stack(F.lit(2), "period", F.lit(1), "until", F.lit(-1)).alias(
            "period", "step"
        ),
    )
    net_deltas = (
        deltas.dropna(subset=["period"])
        .groupBy("state", "period")
        .agg(F.sum("step").alias("step"))
    )

    state_window = Window.partitionBy("state").orderBy("period")
    running_totals = net_deltas.select(
        "state",
        F.sum("step").over(state_window).alias("num_cars"),
        F.sequence(
            "period",
            F.lead("period", default=len(month_index) + 1).over(state_window) - 1,
        ).alias("periods"),
    )
    monthly_counts = running_totals.filter(F.col("num_cars") > 0).withColumn(
        "period", F.explode("periods")
    )
    return month_index.date(monthly_counts).select("month_start", "state", "num_cars")
