"""Lag and lead over ordered events per key, including hot keys too large for one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plugbook.operators.ranking import first_per_group
from plugbook.operators.skew import hot_key_predicate
from plugbook.settings import SHUFFLE_PARTITIONS

PREVIOUS = 1
NEXT = -1
_SLICE = "_slice"
# Slices are hash-partitioned, so the load is only balanced if each task gets several.
_SLICES_PER_TASK = 8

# shift(events, column, PREVIOUS or NEXT, name) adds the previous or next event's `column` as `name`.
ShiftFunction = Callable[[DataFrame, str, int, str], DataFrame]


def transform_ordered_events(
    events: DataFrame,
    key: str,
    order: Sequence[str],
    tiebreakers: Sequence[Column],
    transform_fn: Callable[[DataFrame, ShiftFunction], DataFrame],
) -> DataFrame:
    """Apply `transform_fn`, which may filter events and add columns, passing it a lag/lead function.

    Events are first deduplicated on `key` and `order`, keeping the first by `tiebreakers`.
    Non-hot keys need a single shuffle for all operations. Hot keys are range-partitioned into
    slices, and only the boundary rows of the slices are shuffled to one task.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        return first_per_group(df, [key, *order], tiebreakers)

    is_hot = hot_key_predicate(events, [key])
    non_hot_events = events if is_hot is None else events.filter(~is_hot)
    result = transform_fn(
        deduplicate(non_hot_events.repartition(key)), partial(_shift, key, order)
    )
    if is_hot is None:
        return result

    num_slices = _SLICES_PER_TASK * SHUFFLE_PARTITIONS.get(events.sparkSession)
    hot_events = deduplicate(events.filter(is_hot)).repartitionByRange(
        num_slices, key, *order
    )
    sliced_events = hot_events.withColumn(_SLICE, F.spark_partition_id())
    return result.unionByName(
        transform_fn(sliced_events, partial(_shift_across_slices, key, order)).drop(
            _SLICE
        )
    )


def _shift(
    key: str,
    order: Sequence[str],
    events: DataFrame,
    column: str,
    offset: int,
    name: str,
) -> DataFrame:
    return events.withColumn(
        name, F.lag(column, offset).over(Window.partitionBy(key).orderBy(*order))
    )


def _shift_across_slices(
    key: str,
    order: Sequence[str],
    events: DataFrame,
    column: str,
    offset: int,
    name: str,
) -> DataFrame:
    # An explicit partition count stops AQE from coalescing the slices, which look small once compressed.
    num_partitions = SHUFFLE_PARTITIONS.get(events.sparkSession)
    slice_window = Window.partitionBy(key, _SLICE).orderBy(*order)
    flagged_events = events.repartition(num_partitions, key, _SLICE).withColumns(
        {
            name: F.lag(column, offset).over(slice_window),
            "_no_neighbour": F.lag(_SLICE, offset).over(slice_window).isNull(),
            "_other_end": F.lag(_SLICE, -offset).over(slice_window).isNull(),
        }
    )
    # The first and last rows of all slices form one window partition per key, so lag can cross slice boundaries.
    is_interior = ~F.col("_no_neighbour") & ~F.col("_other_end")
    grouped_events = flagged_events.withColumn(
        "_group", F.when(is_interior, F.col(_SLICE))
    ).repartition(num_partitions, key, "_group")
    cross_slice_value = F.lag(column, offset).over(
        Window.partitionBy(key, "_group").orderBy(*order)
    )
    shifted_value = F.when(F.col("_no_neighbour"), cross_slice_value).otherwise(
        F.col(name)
    )
    return grouped_events.withColumn(name, shifted_value).drop(
        "_no_neighbour", "_other_end", "_group"
    )
