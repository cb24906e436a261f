"""Read and write reports as plain Parquet folders that any tool can consume."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plugbook.sources.folder import STRICT_READ_OPTIONS, literal_path
from plugbook.sources.publishing import replace_output, require_complete_output

YEAR = "model_year"
# Yearly reports are tiny, so creating one file per year dominates the cost. Spread it over a few tasks.
_YEAR_WRITERS = 8


def write_report(report_df: DataFrame, path: str) -> None:
    """Write a report as Snappy Parquet, replacing the previous output at `path` only on success."""
    replace_output(
        report_df.sparkSession,
        path,
        partial(report_df.write.parquet, compression="snappy"),
    )


def write_yearly_report(
    report_df: DataFrame, path: str, keep_other_years: bool = True
) -> None:
    """Write a report partitioned by `model_year`, dropping rows with a null year.

    Once all partitions are staged, they overwrite the matching existing partitions, or the entire
    report if `keep_other_years` is False. On failure, every partition is left unchanged.
    """
    writer = (
        report_df.filter(F.col(YEAR).isNotNull())
        .repartition(_YEAR_WRITERS, YEAR)
        .write.partitionBy(YEAR)
    )
    replace_output(
        report_df.sparkSession,
        path,
        partial(writer.parquet, compression="snappy"),
        keep_other_years,
    )


def read_report(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a report with its columns in schema order. The explicit schema keeps empty reports readable.

    Raises IncompleteWriteError if a crashed writer may have left partitions from two different runs.
    """
    require_complete_output(spark, path)
    return (
        spark.read.schema(schema)
        .options(**STRICT_READ_OPTIONS)
        .parquet(literal_path(path))
        .select(*schema.names)
    )
