"""Entry points that run the data quality checks on the datasets in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plugbook.quality import anomalies, columns, duplicates, files, names, uploads
from plugbook.sources.csv_files import (
    Dialect,
    from_lines,
    extract_headers,
    with_block_ids,
)
from plugbook.sources.datasets import (
    FILE_LINES,
    FILE_LIST,
    RAW_RECORDS,
    UPLOADS,
    VEHICLES,
)


def header_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each delivered file's header with the expected header."""
    return files.detect_header_drift(
        extract_headers(_read_archived_lines(spark, data_dir))
    )


def line_record_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the line count with the record count for each delivered file."""
    return files.reconcile_lines_and_records(
        from_lines(_read_archived_lines(spark, data_dir), Dialect(quotes_pair_up=True))
    )


def loader_parity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the strict and lenient loaders produce the same result for each delivered file."""
    return files.check_loader_parity(from_lines(_read_archived_lines(spark, data_dir)))


def resent_file_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered files that duplicate an earlier file."""
    return files.find_duplicate_files(
        FILE_LIST.read(spark, data_dir), _read_archived_lines(spark, data_dir)
    )


def sender_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sender's files, in total and by type of data quality issue."""
    file_list = FILE_LIST.read(spark, data_dir)
    lines = _read_archived_lines(spark, data_dir)
    return files.sender_scorecard(
        file_list, from_lines(lines), files.find_duplicate_files(file_list, lines)
    )


def source_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each upload, excluding the header."""
    return uploads.count_source_lines(UPLOADS.read(spark, data_dir))


def upload_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each upload's encoding, line endings and quoting."""
    return uploads.run_upload_preflight(UPLOADS.read(spark, data_dir))


def conversion_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the numeric values that a lenient load converts, sets to null or fails on."""
    return columns.audit_conversion_loss(RAW_RECORDS.read(spark, data_dir))


def column_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a data type for each raw column."""
    return columns.infer_column_types(RAW_RECORDS.read(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the stored table."""
    return columns.profile_columns(VEHICLES.read(spark, data_dir))


def value_format_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored values that violate their column's format."""
    return columns.find_format_violations(VEHICLES.read(spark, data_dir))


def repeated_vehicle_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate vehicle IDs and the columns in which their rows differ."""
    return duplicates.find_duplicate_vehicle_ids(VEHICLES.read(spark, data_dir))


def staged_vs_stored_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which raw records are new, already stored or in conflict."""
    return duplicates.preview_load(
        RAW_RECORDS.read(spark, data_dir), VEHICLES.read(spark, data_dir)
    )


def name_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of a city, make or model that reports would group separately."""
    return names.find_name_variants(VEHICLES.read(spark, data_dir))


def city_spelling_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for rare misspellings of city names."""
    return names.suggest_city_corrections(VEHICLES.read(spark, data_dir))


def cars_per_repaired_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cars per state and city after mapping variants and misspellings to the canonical name."""
    return names.cars_per_repaired_city(VEHICLES.read(spark, data_dir))


def vin_model_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing models from cars with the same VIN prefix."""
    return names.backfill_models_by_vin(VEHICLES.read(spark, data_dir))


def unusual_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each registration and flag the most anomalous for manual review."""
    return anomalies.score_registration_anomalies(VEHICLES.read(spark, data_dir))


def _read_archived_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_block_ids(FILE_LINES.read(spark, data_dir))
