"""Fuzzy join on strings within an edit distance of two, without comparing all pairs.

Each string gets a set of blocking keys such that any two strings within two edits share one. An
equi-join on the keys generates candidate pairs, and Spark's `levenshtein` verifies the full strings.

- Short strings use symmetric deletion: both sides reduce to a common string after at most two deletions.
- Long strings have too many deletion variants, so they are split into three segments. Two edits
  leave at least one segment unchanged and shift it by at most two positions.

Blocking keys can be heavily skewed, e.g. by long strings with a common prefix. For a hot key, probe
rows are salted across tasks and target rows are replicated to each; only matches leave those tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plugbook.operators.joins import lookup_join
from plugbook.operators.ranking import count_by
from plugbook.settings import HOT_KEY_ROWS, SHUFFLE_PARTITIONS
from plugbook.workspace import SizedFrame, checkpoint, checkpoint_and_measure

MAX_DISTANCE = 2
MAX_SHORT_TEXT_LENGTH = 32
_NUM_SEGMENTS = MAX_DISTANCE + 1
# Salts are hash-partitioned, so the load is only balanced if each task gets several.
_SALTS_PER_TASK = 4


def fuzzy_join(
    probes: DataFrame,
    probe_col: str,
    targets: DataFrame,
    target_col: str,
    group_col: str,
    condition: Column,
) -> DataFrame:
    """Return row pairs that match on `group_col`, satisfy `condition` and have an edit `distance` of at most two.

    `probe_col` and `target_col` name the strings to compare. The inputs must share no column name but `group_col`.
    """
    probe_text = F.col(probe_col)
    target_text = F.col(target_col)
    probe_length = F.length(probe_text)
    target_length = F.length(target_text)
    empty_keys = F.array().cast("array<bigint>")
    probe_keys = F.concat(
        F.when(
            probe_length <= MAX_SHORT_TEXT_LENGTH + MAX_DISTANCE,
            _deletion_hashes(probe_text),
        ).otherwise(empty_keys),
        F.when(
            probe_length > MAX_SHORT_TEXT_LENGTH - MAX_DISTANCE,
            _shifted_segment_hashes(probe_text),
        ).otherwise(empty_keys),
    )
    target_keys = F.when(
        target_length <= MAX_SHORT_TEXT_LENGTH, _deletion_hashes(target_text)
    ).otherwise(_segment_hashes(target_text, target_length, F.lit(0)))

    join_keys = [group_col, "_key"]
    probes, targets = _with_blocking_keys(probes, probe_keys), _with_blocking_keys(
        targets, target_keys
    )
    hot_keys = _find_hot_keys(probes, targets, join_keys)
    num_salts = F.coalesce("_salts", F.lit(1))
    probes = lookup_join(probes, hot_keys, join_keys).withColumn(
        "_salt", F.pmod(F.xxhash64(probe_text), num_salts)
    )
    targets = lookup_join(targets, hot_keys, join_keys).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )

    # An explicit partition count stops AQE from coalescing the salted partitions, which have few rows.
    num_partitions = SHUFFLE_PARTITIONS.get(probes.sparkSession)
    probes, targets = (
        side.drop("_salts").repartition(num_partitions, *join_keys, "_salt")
        for side in (probes, targets)
    )
    candidates = (
        probes.join(targets.hint("merge"), [*join_keys, "_salt"])
        .filter(condition)
        .drop("_key", "_salt")
    )
    distance = F.levenshtein(probe_text, target_text, MAX_DISTANCE)
    return (
        candidates.withColumn("distance", distance)
        .filter(F.col("distance") >= 0)
        .distinct()
    )


def _with_blocking_keys(df: DataFrame, blocking_keys: Column) -> DataFrame:
    # Each string generates about a hundred keys, so even a small input is worth repartitioning first.
    repartitioned_df = df.repartition(SHUFFLE_PARTITIONS.get(df.sparkSession))
    keyed_df = checkpoint(
        repartitioned_df.withColumn("_key", F.array_distinct(blocking_keys))
    )
    return keyed_df.withColumn("_key", F.explode("_key"))


def _find_hot_keys(
    probes: DataFrame, targets: DataFrame, join_keys: Sequence[str]
) -> SizedFrame:
    """Return the keys with too many candidate pairs for one task, each with its salt count in `_salts`."""
    spark = probes.sparkSession
    key_counts = count_by(probes, join_keys, "_probes").join(
        count_by(targets, join_keys, "_targets"), list(join_keys)
    )
    required_salts = F.ceil(
        F.col("_probes").cast("double") * F.col("_targets") / HOT_KEY_ROWS.get(spark)
    )
    num_salts = F.least(
        required_salts, F.lit(_SALTS_PER_TASK * SHUFFLE_PARTITIONS.get(spark))
    )
    return checkpoint_and_measure(
        key_counts.select(*join_keys, num_salts.alias("_salts")).filter(
            F.col("_salts") > 1
        )
    )


def _flat_map_range(
    start: Column | int, stop: Column | int, func: Callable[[Column], Column]
) -> Column:
    return F.flatten(F.transform(F.sequence(F.lit(start), F.lit(stop)), func))


def _delete_char(text: Column, position: Column) -> Column:
    return F.overlay(text, F.lit(""), position, F.lit(1))


def _deletion_hashes(text: Column) -> Column:
    """Hash every variant of `text` with up to two characters deleted. Deleting past the end is a no-op."""
    end = F.length(text) + 1
    single_deletions = F.transform(
        F.sequence(F.lit(1), end), lambda position: _delete_char(text, position)
    )

    def hash_second_deletions(variant: Column, index: Column) -> Column:
        return F.transform(
            F.sequence(index + 1, end),
            lambda position: F.xxhash64(_delete_char(variant, position)),
        )

    return F.flatten(F.transform(single_deletions, hash_second_deletions))


def _segment_hashes(text: Column, length: Column, offset: Column) -> Column:
    """Hash three segments of `text`, using the boundaries for a string of `length` shifted by `offset`."""
    segment_length = F.floor(length / _NUM_SEGMENTS).cast("int")
    segments = [
        F.substr(
            text,
            F.greatest(index * segment_length + 1 + offset, F.lit(1)),
            segment_length,
        )
        for index in range(_NUM_SEGMENTS)
    ]
    return F.array(
        *(
            F.xxhash64(length, F.lit(index), segment)
            for index, segment in enumerate(segments)
        )
    )


def _shifted_segment_hashes(text: Column) -> Column:
    length = F.length(text)
    return _flat_map_range(
        length - MAX_DISTANCE,
        length + MAX_DISTANCE,
        lambda target_length: _flat_map_range(
            -MAX_DISTANCE,
            MAX_DISTANCE,
            lambda offset: _segment_hashes(text, target_length, offset),
        ),
    )
