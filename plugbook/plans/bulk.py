"""Atomic bulk load of well-formed CSV files, with columns mapped by position."""

from __future__ import annotations

import csv
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from plugbook.functions.csv import QUOTE, has_well_formed_quotes
from plugbook.operators.joins import union_all
from plugbook.plans.load import (
    LoadError,
    append_if_valid,
    convert_records,
    require_readable,
)
from plugbook.plans.maintenance import MAX_SMALL_FOLDERS, compact
from plugbook.schema import COLUMNS, INTEGER_COLUMNS
from plugbook.sources.csv_files import Dialect, from_lines
from plugbook.sources.folder import STRICT_READ_OPTIONS, literal_path
from plugbook.sources.landing import (
    PART_SUFFIX_PATTERN,
    LandingZone,
    resolve_source_path,
)
from plugbook.sources.table import BatchMarker, Table
from plugbook.sources.uploads import BYTE_ORDER_MARK

# Separators that `detect_dialect` tries, in order, and the maximum number of lines the first record may span.
SEPARATORS = ",;\t|"
DETECTION_LINES = 100
# Number of hash buckets for file paths, so that a bounded list of bucket IDs can cover any set of files.
LOTS = 16_384
# Patterns that extract the failed file and the malformed record from Spark's error messages.
_FAILED_FILE = re.compile(r"Encountered error while reading file (\S+?)\.?\s")
_MALFORMED_RECORD = re.compile(
    r"Malformed records are detected in record parsing: (.*)"
)


def bulk_append(
    spark: SparkSession,
    source: str,
    table_path: str,
    dialect: Dialect = Dialect(),
    batch_name: str | None = None,
) -> Table:
    """Append the CSV files at `source` by column position, creating the table if it does not exist.

    This is the fastest load path and writes no ledger. Invalid UTF-8 raises UnicodeError. A wrong
    field count, a number that is not a plain integer of its column's type, or an unclosed quote
    raises LoadError. Both errors identify a file and leave the table unchanged. An already
    committed `batch_name` is skipped, which makes retries idempotent.

    A validation pass scans every line first. Files with exactly one record per line go through
    Spark's CSV reader. All other files, multipart files, and files in the same hash bucket as either
    go through the slower block reader in `csv_files`. Both readers split large files across tasks,
    and a file that arrives during the load is never loaded without validation.
    """
    path = literal_path(resolve_source_path(spark, source))
    table = Table.create(spark, table_path)
    marker = None if batch_name is None else BatchMarker(f"bulk load {batch_name}")
    if table.has(marker):
        return table

    # Create this reader first so that the validation pass covers every file it lists.
    csv_df = (
        spark.read.schema(table.schema)
        .options(**STRICT_READ_OPTIONS)
        .csv(
            path,
            sep=dialect.separator,
            header=dialect.has_header,
            escape=QUOTE,
            mode="FAILFAST",
            recursiveFileLookup=True,
        )
    )
    line = F.col("value")
    is_valid_utf8 = F.is_valid_utf8("value")
    lines_df = spark.read.options(**STRICT_READ_OPTIONS).text(
        path, recursiveFileLookup=True
    )
    incompatible_df = lines_df.filter(
        ~is_valid_utf8 | _is_part_file() | ~_is_spark_csv_compatible(line, dialect)
    )
    uri = F.col("_metadata.file_path")
    bad_uri = F.when(~is_valid_utf8, uri)
    buckets, bad_line_count, bad_file = incompatible_df.agg(
        F.collect_set(_file_bucket(uri)), F.count(bad_uri), F.min(bad_uri)
    ).collect()[0]
    if bad_line_count:
        raise UnicodeError(
            f"{bad_file}: the file is not valid UTF-8 (such lines in all files: {bad_line_count})"
        )

    if buckets:
        _append_in_blocks(table, source, buckets, csv_df, dialect, marker)
    else:
        _append_by_lines(table, csv_df, marker)
    compact(table, min_folders=MAX_SMALL_FOLDERS)
    return table


def detect_dialect(spark: SparkSession, source: str) -> Dialect:
    """Infer the CSV dialect from the first record of one file. All files at `source` must share it.

    Picks the separator that splits the record into the table's number of columns, and raises LoadError
    if none does. The record is a header if none of its integer fields is empty or numeric. A wrongly
    inferred separator is caught by the load, which validates the field count of every record.
    """
    lines_df = spark.read.text(
        literal_path(resolve_source_path(spark, source)), recursiveFileLookup=True
    )
    first_blocks_df = lines_df.filter("_metadata.file_block_start = 0 AND value <> ''")
    first_lines = first_blocks_df.filter(~_is_part_file()).take(
        DETECTION_LINES
    ) or _first_part_lines(first_blocks_df)
    if not first_lines:
        return Dialect()
    for separator in SEPARATORS:
        fields = next(
            csv.reader((line for (line,) in first_lines), delimiter=separator)
        )
        if len(fields) == len(COLUMNS):
            integer_fields = (
                field for name, field in zip(COLUMNS, fields) if name in INTEGER_COLUMNS
            )
            return Dialect(
                separator,
                has_header=not any(
                    re.fullmatch("[+-]?[0-9]*", field) for field in integer_fields
                ),
            )
    raise LoadError(
        f"None of {list(SEPARATORS)} parts the first record at {source} into {len(COLUMNS)} fields"
    )


def _first_part_lines(starts: DataFrame) -> list[Row]:
    """Return the first lines of the lowest-numbered part file. `starts` holds the first block of each part."""
    uri = F.col("_metadata.file_path")
    part_number = F.regexp_extract(uri, PART_SUFFIX_PATTERN, 1).cast("int")
    (first_part_uri,) = starts.agg(F.min_by(uri, part_number)).collect()[0]
    return (
        starts.filter(uri == first_part_uri).take(DETECTION_LINES)
        if first_part_uri
        else []
    )


def _is_spark_csv_compatible(line: Column, dialect: Dialect) -> Column:
    """Check whether Spark's CSV reader is guaranteed to parse `line` as written.

    The reader does not support quoted line breaks or text after a closing quote. It also skips
    whitespace-only lines, strips a byte-order mark from any line, and uses NUL as a sentinel.
    """
    is_blank = (line < "!") & line.rlike(r"\A[\x00-\x20]++\z")
    has_bom_or_nul = line.startswith(BYTE_ORDER_MARK) | line.contains("\0")
    return has_well_formed_quotes(line, dialect.separator) & ~is_blank & ~has_bom_or_nul


def _is_part_file() -> Column:
    """Check whether a scanned line comes from a part file. Spark's CSV reader would expect a header in each part."""
    file_name = F.col("_metadata.file_name")
    return file_name.contains(".part-") & file_name.rlike(PART_SUFFIX_PATTERN)


def _file_bucket(uri: Column) -> Column:
    """Return a file's hash bucket, which is the same for its `file_id` and for each of its parts."""
    return F.pmod(F.hash(F.regexp_replace(uri, r"\.part-[^/]*$", "")), F.lit(LOTS))


def _append_by_lines(table: Table, rows: DataFrame, mark: BatchMarker | None) -> None:
    with _translate_csv_errors():
        table.append(rows, mark)


def _append_in_blocks(
    table: Table,
    source: str,
    buckets: Sequence[int],
    csv_df: DataFrame,
    dialect: Dialect,
    mark: BatchMarker | None,
) -> None:
    """Read the files in `buckets` with the block reader and the rest from `csv_df`, then append all in one write.

    Spark pushes path filters down to the file listing, so neither reader opens the other's files.
    """
    in_buckets = F.expr(f"lot IN ({', '.join(map(str, buckets))})")
    lines_df = LandingZone(table.spark, source, cut_at_cr=dialect.cut_at_cr).lines()
    csv_files = from_lines(
        lines_df.withColumn("lot", _file_bucket(F.col("file_id")))
        .filter(in_buckets)
        .drop("lot"),
        dialect,
    )
    require_readable(csv_files)
    block_df = convert_records(csv_files.records, strict=True).withColumn(
        "fault", F.concat("file_id", F.lit(": "), "fault")
    )
    remaining_df = csv_df.withColumn(
        "lot", _file_bucket(F.col("_metadata.file_path"))
    ).filter(~in_buckets)
    with _translate_csv_errors():
        append_if_valid(
            table, union_all([block_df.drop("file_id"), remaining_df.drop("lot")]), mark
        )


@contextmanager
def _translate_csv_errors() -> Iterator[None]:
    """Re-raise malformed-record errors from Spark's CSV reader as LoadError."""
    try:
        yield
    except (Py4JJavaError, PySparkException) as error:
        file_match, record_match = (
            pattern.search(str(error)) for pattern in (_FAILED_FILE, _MALFORMED_RECORD)
        )
        if not (file_match and record_match):
            raise
        raise LoadError(
            f"Nothing was loaded because of a bad record: {file_match[1]}: {record_match[1]}"
        ) from error
