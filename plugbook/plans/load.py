"""Append CSV files to the vehicle table, atomically per file, and record each outcome in a ledger."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from plugbook.functions.text import is_one_of
from plugbook.operators.conversion import (
    empty_fields_to_null,
    first_conversion_error,
    parse_integer_columns,
    typed_columns,
)
from plugbook.operators.joins import lookup_join
from plugbook.operators.ranking import count_by, first_per_group
from plugbook.schema import COLUMNS, fields
from plugbook.sources.csv_files import (
    CsvFiles,
    columns_by_name,
    columns_by_position,
    read_error_message,
)
from plugbook.sources.table import BatchMarker, Table
from plugbook.workspace import measure_size

log = logging.getLogger(__name__)

OK = "ok"
MISMATCH = "mismatch"
FAILED = "failed"
BAD_ENCODING = "bad_encoding"

# Lineage column that identifies each loaded row's source file. Read it with `table.read([FILE_ID])`.
FILE_ID = StructField("file_id", StringType())
LEDGER = StructType(
    fields(
        file_id=StringType(),
        csv_rows=LongType(),
        table_rows=LongType(),
        status=StringType(),
        error=StringType(),
        rejected_rows=LongType(),
        load_number=LongType(),
    )
)
MAX_REPORTED_FILES = 20
_LEDGER_FOLDER = "_ledger"
_ERROR_FIELD = StructField("fault", StringType())


class LoadError(RuntimeError):
    """Raised when files fail to load or fail their row count check."""


@dataclass(frozen=True)
class LoadRules:
    """Options for parsing and validating CSV records.

    The lenient default maps fields by header name and stores null for a missing field or an
    unparsable number. `strict` maps fields by position and accepts only records with exactly the
    table's columns and plain integers. Integer overflow fails the file in both modes.

    A file's row count is checked against its physical line count, excluding the header. Empty lines
    and quoted line breaks cause a mismatch even when the load is correct, so mismatched files are
    kept unless `keep_mismatched` is False. With `count_records`, those extra lines are not counted.
    """

    strict: bool = False
    keep_mismatched: bool = True
    count_records: bool = False


def load_files(
    table: Table,
    csv_files: CsvFiles,
    rules: LoadRules = LoadRules(),
    mark: BatchMarker | None = None,
) -> DataFrame:
    """Append the files that pass `rules`, and return one ledger entry per file.

    All files are converted in one job, validated against the staged output, and published with their
    ledger entries in one commit. Each file succeeds or fails independently.
    """
    staged_folder = table.stage(
        convert_records(csv_files.records.filter("readable"), rules.strict)
    )
    load_number = _next_load_number(table)
    ledger_folder = stage_ledger(
        table,
        _build_ledger_entries(table, staged_folder, csv_files, rules, load_number),
    )
    ledger_df = table.scan([ledger_folder], LEDGER)

    totals = ledger_df.agg(
        F.count("*").alias("files"),
        F.count_if(F.col("status") != OK).alias("problems"),
        F.coalesce(F.sum("table_rows"), F.lit(0)).alias("table_rows"),
        F.sum("rejected_rows").alias("rejected_rows"),
    ).collect()[0]
    if totals.rejected_rows:
        _remove_rejected_rows(table, staged_folder, ledger_df)
        table.check_count([staged_folder], totals.table_rows)
    table.commit([ledger_folder, staged_folder], mark=mark)
    ledger_df = table.scan([_ledger_folder(load_number)], LEDGER)

    log.info(
        "Loaded %d rows from %d files into %s",
        totals.table_rows,
        totals.files,
        table.folder.path,
    )
    if totals.problems:
        log.warning(
            "%d files were not in order, among them:\n%s",
            totals.problems,
            format_load_errors(ledger_df),
        )
    return ledger_df


def append_records(
    table: Table, raw_df: DataFrame, mark: BatchMarker | None = None
) -> None:
    """Append string-typed vehicle records as one lenient load, unless `mark` is already committed.

    Empty fields and unparsable numbers become null. Integer overflow raises LoadError, and no
    records are appended.
    """
    if not table.has(mark):
        integers = parse_integer_columns()
        typed_df = empty_fields_to_null(raw_df).select(
            *typed_columns(integers),
            first_conversion_error(integers).alias(_ERROR_FIELD.name),
        )
        append_if_valid(table, typed_df, mark)


def append_if_valid(
    table: Table, df: DataFrame, mark: BatchMarker | None = None
) -> None:
    """Append `df` if its `fault` column is all null. Otherwise append nothing and raise LoadError with a sample error."""
    staged_folder = table.stage(df)
    errors_df = (
        table.read_folders([staged_folder], [_ERROR_FIELD])
        .select(_ERROR_FIELD.name)
        .dropna()
    )
    error_count, sample_error = errors_df.agg(
        F.count("*"), F.min(_ERROR_FIELD.name)
    ).collect()[0]
    if error_count:
        table.discard(staged_folder)
        raise LoadError(
            f"Nothing was loaded because of a bad record ({error_count} in all): {sample_error}"
        )
    table.commit([staged_folder], mark=mark)


def convert_records(records: DataFrame, strict: bool) -> DataFrame:
    """Convert records to typed rows with their `file_id` and a `fault` column for any error that would fail the file."""
    field_count = F.size("fields")
    raw_df = records.select(
        "file_id",
        field_count.alias("width"),
        *(columns_by_position() if strict else columns_by_name()),
    )
    integers = parse_integer_columns(strict)
    error = first_conversion_error(integers, strict)
    if strict:
        field_count_error = F.format_string(
            f"a record has %d fields, not {len(COLUMNS)}", "width"
        )
        error = F.when(F.col("width") != len(COLUMNS), field_count_error).otherwise(
            error
        )
    return raw_df.select(
        *typed_columns(integers),
        F.col("file_id").cast("string"),
        error.alias(_ERROR_FIELD.name),
    )


def read_ledger(table: Table) -> DataFrame:
    """Return the latest ledger entry for every file ever submitted to `table`."""
    folders = list_ledger_folders(table)
    entries_df = table.scan(folders, LEDGER)
    return (
        entries_df
        if len(folders) <= 1
        else first_per_group(entries_df, ["file_id"], [F.desc("load_number")])
    )


def list_ledger_folders(table: Table) -> list[str]:
    """List the ledger folders, oldest first. They are stored alongside the table data but are hidden from SQL."""
    return [
        f"{_LEDGER_FOLDER}/{name}" for name in table.folder.children(_LEDGER_FOLDER)
    ]


def stage_ledger(table: Table, entries_df: DataFrame) -> str:
    """Stage the next ledger folder, to be committed together with the rows it describes."""
    return table.stage_for(_ledger_folder(_next_load_number(table)), entries_df)


def reconcile(table: Table) -> DataFrame:
    """Recount the rows in `table` per source file, and compare each count with the file's line count.

    Rows replaced by a merge, reload or deduplication no longer count towards their source file.
    """
    row_counts_df = count_by(table.read([FILE_ID]), ["file_id"], "table_rows")
    files_df = (
        read_ledger(table)
        .select("file_id", "csv_rows")
        .join(row_counts_df, "file_id", "left")
        .fillna(0, ["table_rows"])
    )
    return files_df.withColumn(
        "matches", F.col("csv_rows").eqNullSafe(F.col("table_rows"))
    )


def format_load_errors(ledger_df: DataFrame) -> str:
    """Format one line per file whose status is not OK, up to `MAX_REPORTED_FILES`. The ledger has the full list."""
    errors_df = (
        ledger_df.filter(F.col("status") != OK)
        .orderBy("file_id")
        .limit(MAX_REPORTED_FILES)
    )
    return "\n".join(
        f"{entry.file_id}: {entry.status}: {entry.error}"
        for entry in errors_df.collect()
    )


def require_readable(csv_files: CsvFiles) -> None:
    """Raise UnicodeError or LoadError, listing the files and reasons, if any file cannot be parsed into records."""
    unreadable_files = (
        csv_files.files.select(
            "file_id", "valid_utf8", read_error_message().alias("fault")
        )
        .dropna()
        .take(MAX_REPORTED_FILES)
    )
    if unreadable_files:
        error_class = (
            LoadError
            if all(file.valid_utf8 for file in unreadable_files)
            else UnicodeError
        )
        raise error_class(
            "\n".join(f"{file.file_id}: {file.fault}" for file in unreadable_files)
        )


def require_successful_load(ledger_df: DataFrame) -> None:
    """Raise LoadError, listing the files, if any file failed to load or does not match its line count."""
    error_message = format_load_errors(ledger_df)
    if error_message:
        raise LoadError(error_message)


def _next_load_number(table: Table) -> int:
    return max(map(int, table.folder.children(_LEDGER_FOLDER)), default=0) + 1


def _ledger_folder(load_number: int) -> str:
    return f"{_LEDGER_FOLDER}/{load_number:010d}"


def _build_ledger_entries(
    table: Table,
    staged_folder: str,
    csv_files: CsvFiles,
    rules: LoadRules,
    load_number: int,
) -> DataFrame:
    write_stats_df = (
        table.read_folders([staged_folder], [FILE_ID, _ERROR_FIELD])
        .groupBy("file_id")
        .agg(
            F.count("*").alias("written_rows"),
            F.min(_ERROR_FIELD.name).alias(_ERROR_FIELD.name),
        )
    )
    files_df = csv_files.files.withColumn(
        "file_id", F.col("file_id").cast("string")
    ).join(write_stats_df, "file_id", "left")

    source_count = F.col("num_records" if rules.count_records else "num_lines")
    csv_rows = F.when(
        F.col("valid_utf8"), source_count - int(csv_files.dialect.has_header)
    )
    written_rows = F.coalesce("written_rows", F.lit(0))
    data_records = F.greatest(
        F.col("num_records") - int(csv_files.dialect.has_header), F.lit(0)
    )
    load_result = _load_status(csv_rows, data_records, written_rows)
    is_accepted = load_result["status"].isin(
        [OK, MISMATCH] if rules.keep_mismatched else [OK]
    )
    return files_df.select(
        "file_id",
        csv_rows.alias("csv_rows"),
        F.when(is_accepted, written_rows).otherwise(0).alias("table_rows"),
        load_result["status"].alias("status"),
        load_result["error"].alias("error"),
        F.when(is_accepted, 0).otherwise(written_rows).alias("rejected_rows"),
        F.lit(load_number).cast("bigint").alias("load_number"),
    )


def _load_status(
    csv_rows: Column, data_records: Column, written_rows: Column
) -> Column:
    def build_result(status: str, error: Column) -> Column:
        return F.struct(F.lit(status).alias("status"), error.alias("error"))

    mismatch_message = F.format_string(
        "the file counts %d rows, but %d were read", csv_rows, written_rows
    )
    return (
        F.when(~F.col("valid_utf8"), build_result(BAD_ENCODING, read_error_message()))
        .when(
            read_error_message().isNotNull(), build_result(FAILED, read_error_message())
        )
        .when(
            F.col(_ERROR_FIELD.name).isNotNull(),
            build_result(FAILED, F.col(_ERROR_FIELD.name)),
        )
        .when(
            data_records != written_rows,
            build_result(FAILED, F.lit("the file changed while it was read")),
        )
        .when(csv_rows != written_rows, build_result(MISMATCH, mismatch_message))
        .otherwise(build_result(OK, F.lit(None)))
    )


def _remove_rejected_rows(
    table: Table, staged_folder: str, ledger_df: DataFrame
) -> None:
    """Remove rejected rows from `staged_folder` by rewriting only the Parquet part files that contain them.

    One bad input file therefore causes a rewrite of a few part files rather than the whole load.
    """
    rejected_files = measure_size(
        ledger_df.filter(F.col("rejected_rows") > 0).select("file_id")
    )
    staged_df = table.read_folders([staged_folder], [FILE_ID]).withColumn(
        "part", F.col("_metadata.file_name")
    )
    # Each write task produces one part file, so this collect is bounded by the number of tasks.
    affected_parts = (
        lookup_join(staged_df, rejected_files, ["file_id"], "semi")
        .select("part")
        .distinct()
        .collect()
    )
    part_names = {row.part for row in affected_parts}

    accepted_df = lookup_join(
        staged_df.filter(is_one_of("part", part_names)),
        rejected_files,
        ["file_id"],
        "anti",
    )
    rewritten_folder = table.stage(accepted_df.drop("part"))
    table.folder.discard(staged_folder, part_names)
    table.fold_into(staged_folder, rewritten_folder)
