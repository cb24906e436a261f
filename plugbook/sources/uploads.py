"""Parse uploaded CSV files, each stored as a single value in a binary column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plugbook.functions.csv import parse_fields, parse_header, split_records
from plugbook.functions.lines import count_lines
from plugbook.settings import HOT_KEY_ROWS, SHUFFLE_PARTITIONS
from plugbook.sources.csv_files import (
    FILE_COLUMNS,
    CsvFiles,
    Dialect,
    header_binding_columns,
)
from plugbook.workspace import checkpoint

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, returning null for invalid input instead of inserting replacement characters."""
    return F.try_validate_utf8(content.cast("string"))


def parse_uploads(uploads_df: DataFrame, dialect: Dialect = Dialect()) -> CsvFiles:
    """Split each upload's `content` into records. The `upload_id` becomes the `file_id`.

    Each upload contains its own header, so no join is needed. Line endings inside quotes are preserved.
    """
    text, records = F.col("text"), F.col("records")
    text_without_bom = F.when(
        text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)
    decoded_df = uploads_df.select(
        F.col("upload_id").alias("file_id"), decode_utf8(F.col("content")).alias("text")
    )
    split_df = decoded_df.withColumn(
        "records", split_records(text_without_bom, dialect.separator)
    ).withColumns(
        {
            "num_lines": count_lines(text),
            "num_records": F.array_size(records).cast("bigint"),
            "continuation_lines": count_lines(F.array_join(records, "\n"))
            - F.array_size(records),
            "valid_utf8": text.isNotNull(),
            "broken_quoting": F.coalesce(
                dialect.ends_in_quotes(F.try_element_at(records, F.lit(-1))),
                F.lit(False),
            ),
            "overlong_value": F.lit(False),
            "header": parse_header(F.get(records, 0), dialect.separator),
        }
    )
    # Decoding and splitting dominate the cost, so checkpoint once and reuse the result for files and records.
    split_df = checkpoint(
        split_df.select(*FILE_COLUMNS, "records", F.spark_partition_id().alias("task"))
    )
    files_df = split_df.drop("records")

    is_readable = ~F.col("broken_quoting")
    with_bindings_df = split_df.select(
        "file_id",
        "records",
        *header_binding_columns(F.col("header")),
        is_readable.alias("readable"),
    )
    exploded_df = with_bindings_df.select(
        "*", F.posexplode(records).alias("index", "record")
    )
    data_records_df = exploded_df.filter(
        F.col("index") >= int(dialect.has_header)
    ).drop("records", "index")
    if _is_skewed(files_df):
        data_records_df = data_records_df.repartition(
            SHUFFLE_PARTITIONS.get(uploads_df.sparkSession)
        )
    parsed_df = data_records_df.withColumn(
        "fields", parse_fields(F.col("record"), dialect.separator)
    )
    return CsvFiles(files_df.drop("task"), parsed_df.drop("record"), dialect)


def _is_skewed(files_df: DataFrame) -> bool:
    """Return whether one partition has far more lines than the per-core average, e.g. due to a very large upload."""
    spark = files_df.sparkSession
    lines_per_task_df = files_df.groupBy("task").agg(
        F.coalesce(F.sum("num_lines"), F.lit(0)).alias("num_lines")
    )
    max_lines, total_lines = lines_per_task_df.agg(
        F.max("num_lines"), F.sum("num_lines")
    ).collect()[0]
    return bool(total_lines) and max_lines > max(
        HOT_KEY_ROWS.get(spark), 2 * total_lines / spark.sparkContext.defaultParallelism
    )
