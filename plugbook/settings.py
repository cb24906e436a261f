"""Performance settings read from the Spark session config. They affect how work is distributed, never the results."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class Setting(NamedTuple):
    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Lookup tables whose measured size is within this limit are broadcast; larger ones are shuffled.
MAX_BROADCAST_BYTES = Setting("spark.plugbook.maxBroadcastBytes", 64 * 1024 * 1024)
# Keys with more rows than this are treated as skewed and split across multiple tasks.
HOT_KEY_ROWS = Setting("spark.plugbook.hotKeyRows", 100_000)
# Tables updated by key get enough hash buckets to keep the average bucket size within this limit.
BUCKET_BYTES = Setting("spark.plugbook.bucketBytes", 256 * 1024 * 1024)
SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)
LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# These settings only take effect at application startup. The CLI applies them.
APPLICATION_SETTINGS = {
    # Checkpoints are intermediate results, so Spark may delete them once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single load generates more classes than the default codegen cache holds, and the next load reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily apply `defaults` for config keys that are not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def limit_codegen_method_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Let Spark fall back from whole-stage codegen when a generated method is too large to JIT-compile.

    Converting all vehicle columns in one method exceeds HotSpot's 8000-byte limit, above which
    the method is interpreted and runs at less than half the speed.
    """
    return session_defaults(spark, {"spark.sql.codegen.hugeMethodLimit": 8000})


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit parallel file listing to one task per core instead of Spark's default of one per path."""
    return session_defaults(
        spark, {LISTING_PARALLELISM_KEY: spark.sparkContext.defaultParallelism}
    )
