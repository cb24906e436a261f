"""Jobs that write the standard reports."""

from __future__ import annotations

import logging
import sys
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plugbook.operators.joins import union_all
from plugbook.operators.periods import PeriodIndex
from plugbook.operators.ranking import count_by, order_by_count_desc
from plugbook.plans.ingest import ingest
from plugbook.plans.load import LoadRules, require_successful_load
from plugbook.reports import standard
from plugbook.schema import EXTRACT_DATE
from plugbook.sources.csv_files import Dialect
from plugbook.sources.sinks import YEAR, read_report, write_report, write_yearly_report
from plugbook.sources.table import Table
from plugbook.workspace import checkpoint, create_local_frame

# Previews are part of the job output, so they are logged unless this logger's level is raised.
log = logging.getLogger(__name__)
log.setLevel(logging.INFO)

PREVIEW_ROWS = 5
Result = TypeVar("Result")


class Report(NamedTuple):
    """Definition of a standard report. The last column is the count; the others are grouping keys."""

    name: str
    folder: str
    columns: str
    compute: Callable[[DataFrame], DataFrame]

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def build(self, vehicles: DataFrame) -> DataFrame:
        return self.compute(vehicles).select(*self.schema.names)

    def path(self, output_dir: str) -> str:
        return f"{output_dir}/{self.folder}"

    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        return read_report(spark, self.path(output_dir), self.schema)


# The standard reports. Downstream consumers depend on these names and schemas.
CITY = Report(
    "city",
    "electric_cars_per_city.parquet",
    "city string, num_electric_cars bigint",
    standard.cars_per_city,
)
TOP_3 = Report(
    "top3",
    "top_3_most_popular_vehicles.parquet",
    "make string, model string, popularity bigint",
    standard.top_vehicles,
)
POSTAL = Report(
    "postal",
    "popular_vehicle_by_postal_code.parquet",
    "postal_code string, make string, model string, popularity bigint",
    standard.top_vehicle_by_postal_code,
)
YEARLY = Report(
    "year",
    "electric_cars_by_model_year",
    "model_year int, num_cars bigint",
    standard.cars_by_model_year,
)
REPORTS = (CITY, TOP_3, POSTAL, YEARLY)
DATED_YEARLY_COLUMNS = f"{YEARLY.columns}, {EXTRACT_DATE} date"


def csv_to_reports(
    spark: SparkSession,
    source: str,
    table_path: str,
    output_dir: str,
    dialect: Dialect = Dialect(),
    count_records: bool = False,
    stop_on_error: bool = False,
) -> DataFrame:
    """Ingest the CSV files at `source`, reconcile their row counts, and write the standard reports.

    A file that fails to load or reconcile is logged and excluded from the table, and therefore from
    the reports. With `stop_on_error`, LoadError is raised before any report is written.
    `count_records` is passed to `LoadRules`. Returns the ledger entry for each file.
    """
    rules = LoadRules(keep_mismatched=False, count_records=count_records)
    ledger_entries = ingest(spark, source, table_path, rules, dialect)
    if stop_on_error:
        require_successful_load(ledger_entries)
    write_reports(Table(spark, table_path).read(), output_dir)
    return ledger_entries


def write_reports(
    vehicles: DataFrame, output_dir: str, keep_other_years: bool = True
) -> None:
    """Write the standard reports to `output_dir`, overwriting the previous output.

    The reports run concurrently, and each scans only the columns it needs. If one fails, the others
    are still written before its error is raised. Model years absent from `vehicles` keep their
    previous count, unless `keep_other_years` is False.
    """
    _run_for_each_report(
        vehicles.sparkSession,
        lambda r: publish_report(r, vehicles, output_dir, keep_other_years),
    )


def publish_report(
    report: Report, vehicles: DataFrame, output_dir: str, keep_other_years: bool = True
) -> None:
    """Write one standard report, and log its shape and first rows."""
    if report is YEARLY:
        write_yearly_report(
            report.build(vehicles), report.path(output_dir), keep_other_years
        )
    else:
        write_report(report.build(vehicles), report.path(output_dir))
    _log_preview(report, report.read(vehicles.sparkSession, output_dir))


def read_reports(spark: SparkSession, output_dir: str) -> DataFrame:
    """Union the published reports into one DataFrame, renaming each count column to `cars`."""
    report_dfs = []
    for report in REPORTS:
        df = report.read(spark, output_dir)
        df = standard.top_k_vehicles(df) if report is TOP_3 else df
        report_dfs.append(
            df.withColumnRenamed(df.columns[-1], "cars").withColumn(
                "report", F.lit(report.name)
            )
        )
    return union_all(report_dfs).select(
        "report", "city", "postal_code", YEAR, "place", "make", "model", "cars"
    )


def summarise_reports(vehicles: DataFrame) -> DataFrame:
    """Return `num_rows` and `num_columns` for each standard report, logging a preview without publishing it."""

    def compute_shape(report: Report) -> tuple[str, int, int]:
        df = checkpoint(report.build(vehicles))
        return report.name, _log_preview(report, df), len(df.columns)

    spark = vehicles.sparkSession
    return create_local_frame(
        spark,
        _run_for_each_report(spark, compute_shape),
        "report string, num_rows bigint, num_columns int",
    )


def refresh_yearly_report(extracts: DataFrame, output_dir: str) -> DataFrame:
    """Write the yearly report for each extract, oldest first, and return the resulting report.

    Each run overwrites only the year partitions in its extract, so a year that is no longer in the registry
    keeps its last count and that count's `extract_date`. The extracts are scanned once for all runs.
    """
    path = YEARLY.path(output_dir)
    counts = checkpoint(count_by(extracts, [EXTRACT_DATE, YEAR], "num_cars"))
    periods = PeriodIndex(counts, EXTRACT_DATE)
    # With no extracts, write an empty report so that the output directory is still readable.
    for date in periods.dates() or [F.lit(None)]:
        write_yearly_report(counts.filter(F.col(EXTRACT_DATE) == date), path)
    return read_report(
        extracts.sparkSession, path, StructType.fromDDL(DATED_YEARLY_COLUMNS)
    )


def _run_for_each_report(
    spark: SparkSession, func: Callable[[Report], Result]
) -> list[Result]:
    with ThreadPoolExecutor(len(REPORTS)) as pool:
        # Each thread needs its own copy of the job group and other local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), report)
            for report in REPORTS
        ]
    return [future.result() for future in futures]


def _log_preview(report: Report, df: DataFrame) -> int:
    """Log the shape and first rows of a materialized report, and return its row count."""
    *key_columns, count_column = df.columns
    first_rows = df.orderBy(order_by_count_desc(count_column, key_columns)).take(
        PREVIEW_ROWS
    )
    num_rows = len(first_rows) if len(first_rows) < PREVIEW_ROWS else df.count()
    preview = "".join(f"\n  {row.asDict()}" for row in first_rows)
    message = f"Report {report.name} has {num_rows} rows and {len(df.columns)} columns{preview}"
    if log.hasHandlers():
        log.info("%s", message)
    elif log.isEnabledFor(logging.INFO):
        # Until the application configures logging, Python only emits warnings and above.
        print(message, file=sys.stderr)
    return num_rows
