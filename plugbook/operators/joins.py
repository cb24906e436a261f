"""Null-safe joins, in which null keys match each other."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plugbook.operators.skew import hot_key_predicate
from plugbook.settings import MAX_BROADCAST_BYTES, SHUFFLE_PARTITIONS
from plugbook.workspace import SizedFrame, checkpoint_and_measure

_SALT = "_salt"


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` with null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = reduce(
        operator.and_,
        (F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()),
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def lookup_join(
    df: DataFrame,
    lookup_table: DataFrame | SizedFrame,
    keys: Sequence[str],
    how: str = "left",
    key_rows: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to a `lookup_table` with one row per key; `how` is left, inner, semi or anti.

    The lookup table's size is measured first. A small table is broadcast to avoid shuffling `df`. A
    large one uses a shuffle join, with the hot keys of `df` salted. Detecting hot keys takes an extra
    scan of `df`, or of `key_rows` if given, which should have the same keys and be cheaper to compute.
    """
    sized_lookup = (
        lookup_table
        if isinstance(lookup_table, SizedFrame)
        else checkpoint_and_measure(lookup_table)
    )
    if sized_lookup.size_bytes <= MAX_BROADCAST_BYTES.get(df.sparkSession):
        return null_safe_join(df, F.broadcast(sized_lookup.frame), keys, how)
    return salted_join(df, sized_lookup.frame, keys, how, key_rows)


def salted_join(
    df: DataFrame,
    lookup_table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    key_rows: DataFrame | None = None,
) -> DataFrame:
    """Like `lookup_join`, for a table that grows with `df`: shuffle both sides and salt the hot keys of `df`."""
    is_hot = hot_key_predicate(df if key_rows is None else key_rows, keys)
    if is_hot is None:
        return null_safe_join(df, lookup_table.hint("merge"), keys, how)

    # Salting by input partition id also spreads exact duplicates, and is stable across task retries.
    num_salts = SHUFFLE_PARTITIONS.get(df.sparkSession)
    salted_df = df.withColumn(
        _SALT, F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    )
    max_salt = F.when(is_hot, num_salts - 1).otherwise(0)
    replicated_lookup = lookup_table.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), max_salt))
    )
    return null_safe_join(
        salted_df, replicated_lookup.hint("merge"), [*keys, _SALT], how
    ).drop(_SALT)


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
