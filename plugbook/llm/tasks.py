"""Run Python functions over Arrow batches of text rows in Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Each batch is copied several times off-heap, so Spark's 64 MiB default costs hundreds of MB per executor.
BATCH_BYTES = 4 * 1024 * 1024


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `mapInArrow` with a small batch size, unless the session already configures one.

    Spark reads the batch size at execution time, so the setting is left on the session. It does not affect results.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    return df.mapInArrow(func, schema)
