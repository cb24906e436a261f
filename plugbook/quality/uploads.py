"""Byte-level checks of uploaded files. Each check runs in a single pass without a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plugbook.functions.lines import (
    count_lines,
    count_odd_quote_lines,
    ends_with_newline,
    count_line_endings,
    decode_single_byte,
)
from plugbook.sources.uploads import BYTE_ORDER_MARK, decode_utf8


def count_source_lines(uploads: DataFrame) -> DataFrame:
    """Count each upload's physical lines, excluding the header, for validating its load.

    This counts lines, not CSV records. `csv_rows` is -1 for an empty file and null for invalid UTF-8.
    """
    decoded = uploads.select("upload_id", decode_utf8(F.col("content")).alias("text"))
    return decoded.select(
        "upload_id", (count_lines(F.col("text")) - 1).alias("csv_rows")
    )


def run_upload_preflight(uploads: DataFrame) -> DataFrame:
    """Report each upload's size, UTF-8 validity, BOM, line endings and number of lines with unbalanced quotes."""
    content, text = F.col("content"), F.col("text")
    endings_used = F.concat_ws(
        ",",
        *(
            F.when(count > 0, ending)
            for ending, count in count_line_endings(text).items()
        ),
    )
    line_ending = (
        F.when(endings_used == "", "none")
        .when(endings_used.contains(","), "mixed")
        .otherwise(endings_used)
    )
    return uploads.withColumn("text", decode_single_byte(content)).select(
        "upload_id",
        F.octet_length(content).cast("bigint").alias("size_bytes"),
        decode_utf8(content).isNotNull().alias("valid_utf8"),
        F.startswith(content, F.lit(BYTE_ORDER_MARK.encode())).alias("has_bom"),
        line_ending.alias("line_ending"),
        ends_with_newline(text).alias("ends_with_break"),
        count_odd_quote_lines(text).alias("odd_quote_lines"),
    )
