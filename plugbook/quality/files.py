"""Pre-load audits of incoming CSV files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plugbook.operators.conversion import (
    first_conversion_error,
    parse_integer_columns,
    typed_columns,
)
from plugbook.operators.joins import lookup_join
from plugbook.schema import COLUMNS, HEADERS
from plugbook.settings import limit_codegen_method_size
from plugbook.sources.csv_files import (
    BLOCK,
    CsvFiles,
    columns_by_name,
    columns_by_position,
)
from plugbook.workspace import checkpoint

# Hex digits per SHA-256 digest slice. Each slice is summed as one number; 60 bits fit in a bigint.
_DIGEST_SLICE_LENGTH = 15
_NUM_DIGEST_SLICES = 4


def detect_header_drift(headers: DataFrame) -> DataFrame:
    """Compare each file's `header` with the expected one, to catch columns that would load as null or swapped.

    Lists the `missing`, `unknown` and `repeated` column names, and flags whether the expected columns
    that are present are `reordered`.
    """
    actual = F.col("header")
    expected = F.lit(list(HEADERS))
    duplicate_names = F.filter(
        actual, lambda name, index: F.array_position(actual, name) <= index
    )
    return headers.select(
        "file_id",
        F.array_except(expected, actual).alias("missing"),
        F.array_except(actual, expected).alias("unknown"),
        F.array_intersect(actual, duplicate_names).alias("repeated"),
        (
            F.array_intersect(actual, expected) != F.array_intersect(expected, actual)
        ).alias("reordered"),
        (actual == expected).alias("as_expected"),
    )


def reconcile_lines_and_records(csv: CsvFiles) -> DataFrame:
    """Reconcile each file's non-header line count with its record count, and count records with too few or too many fields."""
    width = F.size("fields")
    header_width = F.col("header_width")
    width_mismatches = csv.records.groupBy("file_id").agg(
        F.count_if(width < header_width).alias("short_records"),
        F.count_if(width > header_width).alias("long_records"),
    )
    files = csv.files.join(width_mismatches, "file_id", "left").fillna(
        0, ["short_records", "long_records"]
    )

    csv_rows = F.col("num_lines") - 1
    data_records = F.greatest(F.col("num_records") - 1, F.lit(0))
    return files.select(
        "file_id",
        csv_rows.alias("csv_rows"),
        data_records.alias("data_records"),
        (F.col("num_lines") - F.col("num_records") - F.col("continuation_lines")).alias(
            "empty_lines"
        ),
        "continuation_lines",
        "short_records",
        "long_records",
        (csv_rows == data_records).alias("matches"),
    )


def check_loader_parity(csv: CsvFiles) -> DataFrame:
    """Check for each file whether the strict loader could replace the lenient one.

    `differing_records` counts the records that the two loaders would store differently, and is null
    unless both accept the file.
    """
    parsed = csv.records
    for mode, columns, strict in (
        ("lenient", columns_by_name(), False),
        ("strict", columns_by_position(), True),
    ):
        parsed_integers = parse_integer_columns(strict)
        parsed = (
            parsed.select("*", *columns)
            .withColumns(
                {
                    mode: F.struct(*typed_columns(parsed_integers)),
                    f"{mode}_fault": first_conversion_error(parsed_integers, strict),
                }
            )
            .drop(*COLUMNS)
        )

    has_strict_error = F.col("strict_fault").isNotNull() | (
        F.size("fields") != len(COLUMNS)
    )
    file_stats = parsed.groupBy("file_id").agg(
        (F.count("lenient_fault") == 0).alias("lenient_ok"),
        (F.count_if(has_strict_error) == 0).alias("strict_ok"),
        F.count_if(F.col("lenient") != F.col("strict")).alias("differing_records"),
    )
    with limit_codegen_method_size(file_stats.sparkSession):
        file_stats = checkpoint(file_stats)
    files = csv.files.select("file_id").join(file_stats, "file_id", "left")
    filled = files.fillna(
        {"lenient_ok": True, "strict_ok": True, "differing_records": 0}
    )
    return filled.withColumn(
        "differing_records",
        F.when(F.col("lenient_ok") & F.col("strict_ok"), F.col("differing_records")),
    )


def find_duplicate_files(file_list: DataFrame, lines: DataFrame) -> DataFrame:
    """Find files with the same lines as an earlier file, regardless of name. Loading them would duplicate rows.

    A first pass sums line hashes map-side, which rules out nearly every file. Only the remaining
    candidates have their lines numbered for an order-sensitive SHA-256 comparison.
    """
    hash_sum = _exact_sum(F.xxhash64("line")).alias("hash_sum")
    block_checksums = checkpoint(
        lines.groupBy(*BLOCK).agg(F.count("*").alias("num_lines"), hash_sum)
    )
    file_checksums = block_checksums.groupBy("file_id").agg(
        F.sum("num_lines").alias("num_lines"), F.sum("hash_sum").alias("hash_sum")
    )
    files = file_checksums.join(
        file_list.select("file_id", "file_name", "received_at"), "file_id"
    )
    duplicate_checksums = (
        files.groupBy("num_lines", "hash_sum").count().filter(F.col("count") > 1)
    )
    candidates = checkpoint(
        files.join(duplicate_checksums, ["num_lines", "hash_sum"], "semi")
    )

    lines_before = F.sum("num_lines").over(
        Window.partitionBy("file_id").orderBy("block")
    ) - F.col("num_lines")
    offsets = block_checksums.join(candidates, "file_id", "semi").select(
        *BLOCK, lines_before.alias("lines_before")
    )
    digests = checkpoint(
        candidates.join(
            _order_sensitive_digests(lookup_join(lines, offsets, BLOCK, "inner")),
            "file_id",
        )
    )

    originals = digests.groupBy("digest").agg(
        F.min(F.struct("received_at", "file_id", "file_name")).alias("original")
    )
    duplicates = lookup_join(digests, originals, ["digest"], "inner").filter(
        F.col("file_id") != F.col("original.file_id")
    )
    return duplicates.select(
        "file_id",
        F.col("original.file_id").alias("original_file_id"),
        (F.col("file_name") == F.col("original.file_name")).alias("same_name"),
        "num_lines",
    )


def sender_scorecard(
    file_list: DataFrame, csv: CsvFiles, duplicate_files: DataFrame
) -> DataFrame:
    """Count each sender's files, in total and by type of data quality issue.

    Use it to decide which senders to follow up with. `duplicate_files` is the result of `find_duplicate_files`.
    """
    has_conversion_error = F.bool_or(
        first_conversion_error(parse_integer_columns()).isNotNull()
    ).alias("fails")
    overflow_flags = (
        csv.records.select("file_id", *columns_by_name())
        .groupBy("file_id")
        .agg(has_conversion_error)
    )
    files = (
        file_list.join(csv.files, "file_id", "left")
        .join(overflow_flags, "file_id", "left")
        .join(duplicate_files.select("file_id", "original_file_id"), "file_id", "left")
    )
    data_records = F.greatest(F.col("num_records") - 1, F.lit(0))
    return files.groupBy("sender").agg(
        F.count("*").alias("files"),
        F.sum(data_records).alias("data_records"),
        F.count_if(F.col("header") != F.lit(list(HEADERS))).alias("odd_header_files"),
        F.count_if(
            F.col("num_lines").isNull() | (F.col("num_lines") - 1 != data_records)
        ).alias("mismatched_files"),
        F.count_if("fails").alias("overflowing_files"),
        F.count("original_file_id").alias("resent_files"),
    )


def _order_sensitive_digests(lines: DataFrame) -> DataFrame:
    """Compute an order-sensitive digest per file as a sum, so that no single task has to process a whole file."""
    position = F.col("lines_before") + F.row_number().over(
        Window.partitionBy(*BLOCK).orderBy("line_no")
    )
    hashed = lines.select(
        "file_id",
        F.sha2(F.concat_ws(":", position.cast("string"), "line"), 256).alias("hash"),
    )
    slices = (
        F.substring("hash", 1 + index * _DIGEST_SLICE_LENGTH, _DIGEST_SLICE_LENGTH)
        for index in range(_NUM_DIGEST_SLICES)
    )
    sums = (
        _exact_sum(F.conv(hex_digits, 16, 10).cast("bigint")) for hex_digits in slices
    )
    return hashed.groupBy("file_id").agg(F.concat_ws(":", *sums).alias("digest"))


def _exact_sum(column: Column) -> Column:
    return F.sum(column.cast("decimal(28, 0)"))
