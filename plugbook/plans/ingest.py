"""Jobs that ingest delivered files and uploads into the vehicle table."""

from __future__ import annotations

import logging
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugbook.operators.ranking import first_per_group
from plugbook.plans.load import (
    LEDGER,
    MAX_REPORTED_FILES,
    MISMATCH,
    OK,
    LoadRules,
    list_ledger_folders,
    load_files,
    read_ledger,
    require_readable,
)
from plugbook.plans.maintenance import MAX_SMALL_FOLDERS, compact
from plugbook.sources.csv_files import Dialect, columns_by_name
from plugbook.sources.landing import LandingZone
from plugbook.sources.table import Table
from plugbook.sources.uploads import parse_uploads

log = logging.getLogger(__name__)

FILES_PER_BATCH = 10_000


def scan_csv(
    spark: SparkSession, source: str, dialect: Dialect = Dialect()
) -> DataFrame:
    """Read the records at `source` as `file_id` plus the vehicle columns, without type conversion.

    Fields are mapped by each file's own header. Missing and empty fields are null. Files are never
    read partially: invalid encoding raises UnicodeError, and an unclosed quote or a quoted value over
    the size limit raises LoadError. Both errors list the files and the reasons.
    """
    csv_files = LandingZone(spark, source, cut_at_cr=dialect.cut_at_cr).read(dialect)
    require_readable(csv_files)
    return csv_files.records.select("file_id", *columns_by_name())


def ingest(
    spark: SparkSession,
    source: str,
    table_path: str,
    rules: LoadRules = LoadRules(),
    dialect: Dialect = Dialect(),
    names: DataFrame | None = None,
    retry_rejected: bool = True,
    files_per_batch: int = FILES_PER_BATCH,
    max_batches: int | None = None,
) -> DataFrame:
    """Load the CSV files at `source` into the table, creating it if it does not exist.

    Already loaded files are skipped, so an interrupted run can be restarted safely. Each batch of
    files is one commit, and `max_batches` limits the batches per run. Rejected files are retried,
    since they may have been corrected, unless `retry_rejected` is False. `names` restricts the
    load to the files in its `name` column, given as paths relative to `source`.

    Returns each file's `name` and ledger entry. The entry is null if the file has not been processed.
    """
    landing_zone = LandingZone(spark, source, cut_at_cr=dialect.cut_at_cr)
    requested_df = (
        landing_zone.listing()
        if names is None
        else _find_listed_files(landing_zone, names)
    )
    table = Table.create(spark, table_path)

    processed_df = read_ledger(table)
    if retry_rejected:
        processed_df = processed_df.filter(
            (F.col("status") == OK) | (F.col("table_rows") > 0)
        )
    initial_ledger_folders = list_ledger_folders(table)
    for batch in islice(
        landing_zone.batches(
            files_per_batch, processed_df, None if names is None else requested_df
        ),
        max_batches,
    ):
        load_files(table, batch.read(dialect), rules)
        compact(table, min_folders=MAX_SMALL_FOLDERS)
    if list_ledger_folders(table) == initial_ledger_folders:
        log.info(
            "Loaded nothing: no file at %s is new to %s",
            landing_zone.path,
            table.folder.path,
        )
    return requested_df.join(read_ledger(table), "file_id", "left").select(
        "name", *LEDGER.names
    )


def ingest_deduplicated_deliveries(
    spark: SparkSession,
    source: str,
    table_path: str,
    deliveries: DataFrame,
    files_per_batch: int = FILES_PER_BATCH,
    max_batches: int | None = None,
) -> DataFrame:
    """Load each delivery exactly once, even if files are resent or a run is interrupted.

    `deliveries` lists each received file's `file_id`, the sender's `file_name`, `received_at` and
    its `name` within `source`. Only the earliest delivery of each `file_name` is attempted.

    Returns `file_id`, `table_rows` and a `status`: loaded, failed, skipped, or pending if the run
    ended before the file was processed.
    """
    earliest_df = first_per_group(
        deliveries, ["file_name"], ["received_at", "file_id"]
    ).select("name")
    results_df = ingest(
        spark,
        source,
        table_path,
        names=earliest_df,
        retry_rejected=False,
        files_per_batch=files_per_batch,
        max_batches=max_batches,
    )
    outcomes_df = results_df.select(
        "name",
        "table_rows",
        F.col("status").alias("outcome"),
        F.lit(True).alias("is_first"),
    )
    status = (
        F.when(F.col("is_first").isNull(), "skipped")
        .when(F.col("outcome").isNull(), "pending")
        .when(F.col("outcome").isin(OK, MISMATCH), "loaded")
        .otherwise("failed")
    )
    return deliveries.join(outcomes_df, "name", "left").select(
        "file_id",
        status.alias("status"),
        F.coalesce("table_rows", F.lit(0)).alias("table_rows"),
    )


def ingest_uploads(
    uploads: DataFrame, table_path: str, rules: LoadRules = LoadRules()
) -> DataFrame:
    """Load the uploads that are not yet in the ledger, and return the ledger entry of every upload."""
    table = Table.create(uploads.sparkSession, table_path)
    file_id = F.col("upload_id").cast("string")
    new_uploads_df = uploads.join(
        read_ledger(table), file_id == F.col("file_id"), "anti"
    )
    if not new_uploads_df.isEmpty():
        load_files(table, parse_uploads(new_uploads_df), rules)
        compact(table, min_folders=MAX_SMALL_FOLDERS)
    return (
        uploads.select("upload_id", file_id.alias("file_id"))
        .join(read_ledger(table), "file_id")
        .drop("file_id")
    )


def _find_listed_files(landing_zone: LandingZone, names: DataFrame) -> DataFrame:
    files_df = (
        names.select("name").distinct().join(landing_zone.listing(), "name", "left")
    )
    missing_files = files_df.filter(F.col("file_id").isNull()).take(MAX_REPORTED_FILES)
    if missing_files:
        raise FileNotFoundError(
            f"Listed but not in {landing_zone.path}: {[row.name for row in missing_files]}"
        )
    return files_df
