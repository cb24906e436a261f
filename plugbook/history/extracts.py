"""Compare each full extract with the previous one."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plugbook.operators.periods import PeriodIndex
from plugbook.operators.ranking import count_by
from plugbook.schema import COLUMNS, EXTRACT_DATE, MAKE_MODEL_KEY, VEHICLE_ID

_COMPARISONS_PER_MASK = 32


def extract_diff(extracts: DataFrame) -> DataFrame:
    """Return the vehicle ids that were added, removed or changed since the previous extract.

    Each id is compared by its set of distinct rows. Full rows are shuffled once to build a bitmask of
    the extracts that contain each row. Adjacent bits differ where a row was added or removed.
    """
    period_index = PeriodIndex(extracts, EXTRACT_DATE)
    row_masks = _build_presence_masks(
        period_index.number(extracts.filter(F.col(VEHICLE_ID).isNotNull()))
    )
    presence_mask, bit = F.col("held"), F.col("bit")
    id_masks = row_masks.groupBy(VEHICLE_ID, "first_period").agg(
        F.bit_or(presence_mask).alias("held"),
        F.bit_or(presence_mask.bitwiseXOR(F.shiftleft(presence_mask, 1))).alias(
            "differs"
        ),
    )

    bit_positions = F.sequence(
        F.lit(1), F.lit(min(_COMPARISONS_PER_MASK, len(period_index) + 1))
    )
    changes = id_masks.withColumn("bit", F.explode(bit_positions)).filter(
        F.bit_get("differs", bit) == 1
    )
    was_present = F.bit_get(presence_mask, bit - 1) == 1
    is_present = F.bit_get(presence_mask, bit) == 1
    change_type = (
        F.when(~was_present, "added").when(~is_present, "removed").otherwise("changed")
    )
    dated_changes = period_index.date(
        changes.withColumn("period", F.col("first_period") + bit)
    )
    return dated_changes.select(
        EXTRACT_DATE, VEHICLE_ID, "previous_date", change_type.alias("difference")
    )


def extract_null_drift(
    extracts: DataFrame, max_increase: Fraction = Fraction(5, 100)
) -> DataFrame:
    """Compute each column's null rate per extract, setting `alert` where it rose by more than `max_increase`.

    This catches renamed headers and changed number formats, which load without errors.
    """
    null_counts = (F.count_if(F.col(name).isNull()).alias(name) for name in COLUMNS)
    counts = extracts.groupBy(EXTRACT_DATE).agg(
        F.count("*").alias("num_rows"), *null_counts
    )
    column_stats = counts.unpivot(
        [EXTRACT_DATE, "num_rows"], list(COLUMNS), "column_name", "null_values"
    )

    column_window = Window.partitionBy("column_name").orderBy(EXTRACT_DATE)
    current_nulls = F.col("null_values")
    current_rows = F.col("num_rows")
    previous_nulls = F.lag(current_nulls).over(column_window)
    previous_rows = F.lag(current_rows).over(column_window)
    # Cross-multiply so that rounding cannot trigger an alert for an increase exactly at the threshold.
    scaled_increase = _multiply_as_decimal(
        current_nulls, previous_rows
    ) - _multiply_as_decimal(previous_nulls, current_rows)
    alert = (
        scaled_increase * max_increase.denominator
        > _multiply_as_decimal(current_rows, previous_rows) * max_increase.numerator
    )
    return column_stats.select(
        EXTRACT_DATE,
        "column_name",
        "num_rows",
        "null_values",
        (current_nulls / current_rows).alias("null_share"),
        (previous_nulls / previous_rows).alias("previous_share"),
        F.coalesce(alert, F.lit(False)).alias("alert"),
    )


def postal_leader_changes(extracts: DataFrame) -> DataFrame:
    """Return the postal codes whose most popular vehicle changed since the previous extract.

    A postal code with a tie for first place has no top vehicle, so no change is reported.
    """
    period_index = PeriodIndex(extracts, EXTRACT_DATE)
    counts = period_index.number(
        count_by(extracts, [EXTRACT_DATE, "postal_code", *MAKE_MODEL_KEY], "popularity")
    )
    rank_window = Window.partitionBy("period", "postal_code").orderBy(
        F.desc("popularity")
    )
    top_two = counts.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= 2
    )
    top_vehicles = top_two.withColumn(
        "runner_up", F.lead("popularity", default=0).over(rank_window)
    ).filter((F.col("place") == 1) & (F.col("popularity") > F.col("runner_up")))

    postal_code_window = Window.partitionBy("postal_code").orderBy("period")
    value_columns = [*MAKE_MODEL_KEY, "popularity"]
    with_previous = top_vehicles.withColumns(
        {
            f"previous_{name}": F.lag(name).over(postal_code_window)
            for name in ["period", *value_columns]
        }
    )
    is_same_vehicle = F.col("make").eqNullSafe(F.col("previous_make")) & F.col(
        "model"
    ).eqNullSafe(F.col("previous_model"))
    changes = with_previous.filter(
        (F.col("previous_period") == F.col("period") - 1) & ~is_same_vehicle
    )
    return period_index.date(changes).select(
        EXTRACT_DATE,
        "postal_code",
        *value_columns,
        *(f"previous_{name}" for name in value_columns),
    )


def fleet_retention(extracts: DataFrame) -> DataFrame:
    """Compute cohort retention per extract, grouping vehicles by the extract in which they first appear.

    A vehicle missing from an extract is counted again when it reappears. Null ids are ignored.
    """
    appearances = extracts.select(VEHICLE_ID, EXTRACT_DATE).dropna().distinct()
    # Each vehicle has one row per extract here, even if its id is duplicated in the input.
    with_cohort = appearances.withColumn(
        "first_listed", F.min(EXTRACT_DATE).over(Window.partitionBy(VEHICLE_ID))
    )
    cohort_size = F.first("vehicles").over(
        Window.partitionBy("first_listed").orderBy(EXTRACT_DATE)
    )
    cohorts = count_by(with_cohort, ["first_listed", EXTRACT_DATE], "vehicles")
    return cohorts.withColumn("share", F.col("vehicles") / cohort_size)


def _build_presence_masks(indexed_extracts: DataFrame) -> DataFrame:
    """Build bitmasks per distinct row. Bit n of `held` is set if extract `first_period` + n contains the row.

    Consecutive masks overlap by one extract, so every pair of adjacent extracts shares a mask.
    """
    period = F.col("period")
    first_period = period - (period - 1) % _COMPARISONS_PER_MASK
    is_mask_boundary = (period == first_period) & (period > 1)
    mask_starts = F.when(
        is_mask_boundary, F.array(first_period - _COMPARISONS_PER_MASK, first_period)
    ).otherwise(F.array(first_period))
    return (
        indexed_extracts.withColumn("first_period", F.explode(mask_starts))
        .groupBy(*COLUMNS, "first_period")
        .agg(F.bit_or(F.expr("shiftleft(1L, period - first_period)")).alias("held"))
    )


def _multiply_as_decimal(left: Column, right: Column) -> Column:
    return left.cast("decimal(16, 0)") * right.cast("decimal(16, 0)")
