"""Helpers for persisting intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from plugbook.sources.folder import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_BYTES_PER_VALUE = 8
_run_folder: ContextVar[str | None] = ContextVar("run_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder in `spark.checkpoint.dir`. Only a local session without one gets a temporary folder."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="plugbook-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path under the shared folder."""
    return (
        f"{_run_folder.get() or get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_run(spark: SparkSession) -> Iterator[None]:
    """Scope scratch tables to a new directory that is deleted when the context exits.

    Data needed after the context exits must be written elsewhere, e.g. to a path from an earlier
    `new_scratch_path` call.
    """
    shared_folder = Folder(spark, get_shared_folder(spark))
    run_dir = shared_folder.new_child("runs")
    token = _run_folder.set(shared_folder.resolve(run_dir))
    try:
        yield
    finally:
        _run_folder.reset(token)
        shared_folder.discard(run_dir)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared folder, truncating its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(
    df: DataFrame, prefix: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` to the shared folder as Parquet and read it back."""
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class SizedFrame:
    """A materialized DataFrame with its measured (not estimated) row count and size in bytes."""

    frame: DataFrame
    rows: int
    size_bytes: int

    def select(self, *columns: Column | str) -> SizedFrame:
        """Select `columns`, keeping the original size as an upper bound."""
        return SizedFrame(self.frame.select(*columns), self.rows, self.size_bytes)


def checkpoint_and_measure(df: DataFrame) -> SizedFrame:
    """Checkpoint `df` and measure its row count and uncompressed size."""
    return measure_size(checkpoint(df))


def measure_size(df: DataFrame) -> SizedFrame:
    """Measure the row count and uncompressed size of `df`, which should be cheap to rescan."""
    row_bytes = F.lit(_BYTES_PER_VALUE * (len(df.schema) + 1)).cast("bigint")
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType, ArrayType, StructType)):
            row_bytes += F.coalesce(
                F.octet_length(F.col(field.name).cast("string")), F.lit(0)
            )
    row_count, size_bytes = df.agg(F.count("*"), F.sum(row_bytes)).collect()[0]
    return SizedFrame(df, row_count, size_bytes or 0)


def create_local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
