"""Batch jobs that run on the datasets in a data directory.

Each job writes to a new scratch path in the shared folder and returns what it wrote. The input
datasets are never modified.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from plugbook.history import reconciliation
from plugbook.operators.conversion import convert_leniently, empty_fields_to_null
from plugbook.plans import (
    curation,
    incremental,
    ingest,
    load,
    maintenance,
    quarantine,
    reporting,
)
from plugbook.plans.star_schema import StarSchema
from plugbook.sources.datasets import CHANGES, EXTRACTS, RAW_RECORDS, UPLOADS, VEHICLES
from plugbook.sources.table import Table, register
from plugbook.workspace import new_scratch_path

log = logging.getLogger(__name__)

_CARS_PER_CITY = "SELECT :stage AS stage, city, count(*) AS num_electric_cars FROM IDENTIFIER(:table) GROUP BY city"


def lenient_type_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw records to the table schema without dropping any records."""
    return convert_leniently(RAW_RECORDS.read(spark, data_dir))


def raw_records_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace empty fields in the raw records with null, leaving all other values unchanged."""
    return empty_fields_to_null(RAW_RECORDS.read(spark, data_dir))


def stored_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the vehicles dataset in the catalog as an external table, and read it by name."""
    table_name = _unique_table_name()
    register(spark, table_name, VEHICLES.path(data_dir))
    return spark.table(table_name)


def copied_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an empty typed table, append the stored registrations, and read it after a second `Table.create` call."""
    return Table.create(
        spark, _create_vehicles_table(spark, data_dir).folder.path
    ).read()


def sql_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cars per city with SQL after each of two loads, a merge, and reopening the table in a new session.

    `stage` is loaded, appended, merged or reopened. If the raw records contain an integer overflow,
    their load is logged as failed and appends nothing, and the job continues.
    """
    table_name = _unique_table_name()
    location = new_scratch_path(spark, "vehicles")
    counts_path = new_scratch_path(spark, "counts")

    def write_city_counts(session: SparkSession, stage: str) -> None:
        session.sql(
            _CARS_PER_CITY, {"stage": stage, "table": table_name}
        ).write.parquet(counts_path, mode="append")

    table = Table.create(spark, location, name=table_name)
    table.append(VEHICLES.read(spark, data_dir))
    write_city_counts(spark, "loaded")

    try:
        load.append_records(table, RAW_RECORDS.read(spark, data_dir))
    except load.LoadError as error:
        log.warning(
            "The load of %s into %s failed. %s", RAW_RECORDS.name, table_name, error
        )
    write_city_counts(spark, "appended")

    maintenance.merge_changes(table, CHANGES.read(spark, data_dir))
    write_city_counts(spark, "merged")

    # Sessions in one application share a catalog, so drop the catalog entry first. Data files are not affected.
    spark.sql("DROP TABLE IDENTIFIER(:table)", {"table": table_name})
    new_session = spark.newSession()
    Table.create(new_session, location, name=table_name)
    write_city_counts(new_session, "reopened")
    return spark.read.parquet(counts_path)


def star_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the extracts sequentially into a fact table and two dimension tables, and return the joined result."""
    star_schema = StarSchema(spark, new_scratch_path(spark, "star"))
    star_schema.load(EXTRACTS.read(spark, data_dir))
    return star_schema.read()


def upload_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploads into a new table, and return each upload's row counts and status."""
    results_df = ingest.ingest_uploads(
        UPLOADS.read(spark, data_dir), new_scratch_path(spark, "vehicles")
    )
    return results_df.select("upload_id", "csv_rows", "table_rows", "status")


def reconciled_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploads, then reconcile each upload's stored row count with its line count."""
    table_path = new_scratch_path(spark, "vehicles")
    ingest.ingest_uploads(UPLOADS.read(spark, data_dir), table_path)
    return load.reconcile(Table(spark, table_path))


def quarantine_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw records, quarantine those with invalid integers, and return each record's destination."""
    table = Table.create(spark, new_scratch_path(spark, "vehicles"))
    quarantine_table = Table.create(
        spark, new_scratch_path(spark, "quarantine"), quarantine.QUARANTINE
    )
    quarantine.load_with_quarantine(
        RAW_RECORDS.read(spark, data_dir), table, quarantine_table, RAW_RECORDS.name
    )
    return quarantine.read_record_destinations(table, quarantine_table)


def registration_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the stored registrations."""
    table = _create_vehicles_table(spark, data_dir)
    maintenance.merge_changes(table, CHANGES.read(spark, data_dir))
    return table.read()


def table_reload_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the stored registrations with the latest extract."""
    table = _create_vehicles_table(spark, data_dir)
    maintenance.reload_latest_extract(table, EXTRACTS.read(spark, data_dir))
    return table.read()


def table_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the registrations, and return each distinct row with its `copies` count."""
    table = _create_vehicles_table(spark, data_dir)
    maintenance.deduplicate(table)
    return table.read([maintenance.COPIES])


def curated_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a cleaned copy of the stored registrations, with each row's `copies` and `repaired_columns`."""
    return curation.write_curated_table(
        VEHICLES.read(spark, data_dir), new_scratch_path(spark, "curated")
    ).read()


def extract_feed_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each extract with the change feed as of the extract date, and write the discrepancies."""
    extracts = EXTRACTS.read(spark, data_dir)
    changes = CHANGES.read(spark, data_dir)
    return reconciliation.write_discrepancies(
        extracts, changes, new_scratch_path(spark, "discrepancies")
    )


def year_partitioned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the registrations partitioned by model year."""
    return maintenance.write_partitioned_by_model_year(
        VEHICLES.read(spark, data_dir), new_scratch_path(spark, "by-year")
    ).read()


def incremental_report_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the postal-code popularity counts, then update them incrementally with the raw records."""
    counts_table = incremental.initialize_counts(
        VEHICLES.read(spark, data_dir), new_scratch_path(spark, "counts")
    )
    incremental.add_batch(
        counts_table, RAW_RECORDS.read(spark, data_dir), RAW_RECORDS.name
    )
    return counts_table.read()


def report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four standard reports, and return their union."""
    output_dir = new_scratch_path(spark, "reports")
    reporting.write_reports(VEHICLES.read(spark, data_dir), output_dir)
    return reporting.read_reports(spark, output_dir)


def written_city_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write only the city report, as unpartitioned Parquet, and read it back."""
    return _publish_and_read(reporting.CITY, spark, data_dir)


def written_yearly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write only the yearly report, partitioned by model year, and read it back."""
    return _publish_and_read(reporting.YEARLY, spark, data_dir)


def report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shape of each standard report."""
    return reporting.summarise_reports(VEHICLES.read(spark, data_dir))


def year_partition_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the yearly report in one output directory from each extract in order, and read it back."""
    return reporting.refresh_yearly_report(
        EXTRACTS.read(spark, data_dir), new_scratch_path(spark, "reports")
    )


def _create_vehicles_table(spark: SparkSession, data_dir: str) -> Table:
    table = Table.create(spark, new_scratch_path(spark, "vehicles"))
    table.append(VEHICLES.read(spark, data_dir))
    return table


def _unique_table_name() -> str:
    return f"{VEHICLES.name}_{uuid.uuid4().hex}"


def _publish_and_read(
    report: reporting.Report, spark: SparkSession, data_dir: str
) -> DataFrame:
    output_dir = new_scratch_path(spark, "reports")
    reporting.publish_report(report, VEHICLES.read(spark, data_dir), output_dir)
    return report.read(spark, output_dir)
