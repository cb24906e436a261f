"""Detect data skew: hot keys with too many rows for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plugbook.settings import HOT_KEY_ROWS, SHUFFLE_PARTITIONS

# Any key beyond this many per task holds less than a quarter of an average task's rows, so splitting it gains nothing.
HOT_KEYS_PER_TASK = 4
# Expected number of sampled rows for a key at the threshold, high enough to make false negatives unlikely.
_SAMPLED_ROWS_PER_HOT_KEY = 200


def hot_key_predicate(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a non-nullable predicate on `keys` that matches the hot keys of `df`, or None if there are none.

    Hot keys are detected from a sample of key hashes. Callers produce the same result for hot and
    non-hot keys, so a false negative or hash collision only affects performance.
    """
    threshold = HOT_KEY_ROWS.get(df.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    key_hash = F.xxhash64(*keys)
    hot_keys = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(key_hash.alias("key_hash"))
        .count()
        .filter(F.col("count") > threshold * fraction)
        .orderBy(F.desc("count"))
        .limit(HOT_KEYS_PER_TASK * SHUFFLE_PARTITIONS.get(df.sparkSession))
        .collect()
    )
    return key_hash.isin([row.key_hash for row in hot_keys]) if hot_keys else None
