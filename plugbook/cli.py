"""Command-line interface. Run `python -m plugbook <command>`, or pass the same arguments via `spark-submit`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from plugbook import schema
from plugbook.catalog import QUERIES, STREAM_JOBS
from plugbook.plans import bulk, ingest, maintenance, reporting
from plugbook.plans.load import LoadError, LoadRules, reconcile, require_successful_load
from plugbook.settings import APPLICATION_SETTINGS
from plugbook.sources.csv_export import export_vehicles
from plugbook.sources.csv_files import Dialect
from plugbook.sources.datasets import VEHICLES
from plugbook.sources.folder import STRICT_READ_OPTIONS
from plugbook.sources.publishing import IncompleteWriteError
from plugbook.sources.table import RowCountMismatch, Table
from plugbook.workspace import create_local_frame

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, argparse.Namespace], None]
MAX_DISPLAY_ROWS = 20
OPTIONS = {
    "--csv": {"required": True, "help": "a CSV file, or a folder of them"},
    "--table": {"required": True, "help": "the folder of the vehicle table"},
    "--name": {
        "default": VEHICLES.name,
        "help": "the name by which SQL knows the table",
    },
    "--output": {"required": True, "help": "the folder for the reports"},
    "--changes": {"required": True, "help": "the Parquet change feed"},
    "--extracts": {"required": True, "help": "the Parquet extracts"},
    "--data": {"required": True, "help": "the folder that holds the datasets"},
    "--source": {"required": True, "help": "the folder in which files arrive"},
    "--folder": {
        "required": True,
        "help": "the folder for the job's checkpoint and output",
    },
    "--separator": {"default": ",", "help": "the character between fields"},
    "--cut-at-cr": {
        "action": "store_true",
        "help": "split large files whose lines end in a lone CR over tasks",
    },
    "--detect": {
        "action": "store_true",
        "help": "tell separator and header from the first record",
    },
    "--ids": {"required": True, "type": int, "nargs": "+", "help": "vehicle ids"},
    "--batch-name": {
        "help": "skip the load if one of this name is in the table already"
    },
    "--file": {"required": True, "help": "the CSV file to write"},
    "--count-records": {
        "action": "store_true",
        "help": "let empty lines and quoted line breaks pass the check",
    },
    "--stop-on-error": {
        "action": "store_true",
        "help": "write no report unless every file is in order",
    },
    "--strict": {
        "action": "store_true",
        "help": "bind fields by position, and reject a file for any bad record",
    },
    "--drop-other-years": {
        "action": "store_true",
        "help": "drop the counts of years that the table no longer has",
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if an input is missing or a file fails validation."""
    options = _build_parser().parse_args(argv)
    if options.command is None:
        _print_catalog()
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("plugbook").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName("plugbook")
        .config(map=APPLICATION_SETTINGS)
        .getOrCreate()
    )
    try:
        options.command(spark, options)
    except (
        AnalysisException,
        LoadError,
        OSError,
        RowCountMismatch,
        IncompleteWriteError,
        ValueError,
    ) as error:
        log.error("%s", error)
        return 1
    return 0


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load and validate CSV files, then write the four standard reports."""
    load_results = reporting.csv_to_reports(
        spark,
        options.csv,
        options.table,
        options.output,
        _build_dialect(options),
        count_records=options.count_records,
        stop_on_error=options.stop_on_error,
    )
    require_successful_load(load_results)


def _create(spark: SparkSession, options: argparse.Namespace) -> None:
    """Create the named table if it does not exist, and roll back any interrupted write."""
    Table.create(spark, options.table, name=options.name)


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a SQL statement against the table, and show the first rows or write the full result."""
    Table(spark, options.table, options.name)
    _write_or_show(spark.sql(options.statement), options.output)


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Incrementally load new CSV files into the table. Each file is loaded atomically."""
    rules = LoadRules(strict=options.strict, count_records=options.count_records)
    require_successful_load(
        ingest.ingest(spark, options.csv, options.table, rules, _build_dialect(options))
    )


def _bulk_load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Bulk-append well-formed CSV at Spark's full read speed, mapping columns by position."""
    dialect = _build_dialect(options)
    if options.detect:
        dialect = replace(
            bulk.detect_dialect(spark, options.csv), cut_at_cr=options.cut_at_cr
        )
    bulk.bulk_append(spark, options.csv, options.table, dialect, options.batch_name)


def _find(spark: SparkSession, options: argparse.Namespace) -> None:
    """Look up rows by vehicle id, reading only the matching buckets of a merged table."""
    ids = create_local_frame(
        spark,
        [(vehicle_id,) for vehicle_id in options.ids],
        f"{schema.VEHICLE_ID} bigint",
    )
    _write_or_show(
        maintenance.find_vehicles(Table(spark, options.table), ids), options.output
    )


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the table to a single CSV file."""
    export_vehicles(
        Table(spark, options.table).read(), options.file, Dialect(options.separator)
    )


def _check(spark: SparkSession, options: argparse.Namespace) -> None:
    """Reconcile each loaded file's line count with its row count in the table."""
    mismatches = (
        reconcile(Table(spark, options.table))
        .filter("not matches")
        .orderBy("file_id")
        .take(MAX_DISPLAY_ROWS)
    )
    if mismatches:
        raise RowCountMismatch(
            "\n".join(
                f"{row.file_id}: CSV {row.csv_rows}, table {row.table_rows}"
                for row in mismatches
            )
        )


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the four standard reports from the table."""
    reporting.write_reports(
        Table(spark, options.table).read(), options.output, not options.drop_other_years
    )


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge a Parquet change feed into the table by vehicle id."""
    changes = (
        spark.read.schema(schema.CHANGES)
        .options(**STRICT_READ_OPTIONS)
        .parquet(options.changes)
    )
    maintenance.merge_changes(Table.recover(spark, options.table), changes)


def _reload(spark: SparkSession, options: argparse.Namespace) -> None:
    """Overwrite the table with the latest Parquet extract."""
    extracts = (
        spark.read.schema(schema.EXTRACTS)
        .options(**STRICT_READ_OPTIONS)
        .parquet(options.extracts)
    )
    maintenance.reload_latest_extract(Table.create(spark, options.table), extracts)


def _deduplicate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Remove exact duplicate rows from the table."""
    maintenance.deduplicate(Table.recover(spark, options.table))


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact the small directories that frequent loads create in the table."""
    maintenance.compact(Table.recover(spark, options.table))


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query on a data directory, and show the first rows or write the full result."""
    _write_or_show(QUERIES[options.name](spark, options.data), options.output)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job that watches a source directory."""
    job = STREAM_JOBS[options.name](spark, options.folder)
    if options.interval:
        job.start(options.source, options.interval).awaitTermination()
    else:
        job.catch_up(options.source)
        job.result().show(MAX_DISPLAY_ROWS, truncate=False)


def _build_dialect(options: argparse.Namespace) -> Dialect:
    return Dialect(options.separator, cut_at_cr=options.cut_at_cr)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)


def _print_catalog() -> None:
    for title, entries in (("Queries", QUERIES), ("Streaming jobs", STREAM_JOBS)):
        print(f"{title}:")
        for name, entry in entries.items():
            print(f"  {name:32} {inspect.getdoc(entry).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="plugbook", description="Load, check and report on vehicle registrations."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options.split():
            subparser.add_argument(option, **OPTIONS[option])
        return subparser

    add_command(
        "run",
        _run,
        "--csv --table --output --separator --cut-at-cr --count-records --stop-on-error",
    )
    add_command("create", _create, "--table --name")
    add_command(
        "ingest",
        _ingest,
        "--csv --table --separator --cut-at-cr --count-records --strict",
    )
    add_command(
        "bulk-load",
        _bulk_load,
        "--csv --table --separator --detect --cut-at-cr --batch-name",
    )
    add_command("export", _export, "--table --file --separator")
    add_command("check", _check, "--table")
    add_command("report", _report, "--table --output --drop-other-years")
    add_command("merge", _merge, "--table --changes")
    add_command("reload", _reload, "--table --extracts")
    add_command("deduplicate", _deduplicate, "--table")
    add_command("compact", _compact, "--table")

    query_parser = add_command("query", _query, "--data")
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    sql_parser = add_command("sql", _sql, "--table --name")
    sql_parser.add_argument(
        "statement", help=f'such as "SELECT count(*) FROM {VEHICLES.name}"'
    )
    for subparser in (
        query_parser,
        sql_parser,
        add_command("find", _find, "--table --ids"),
    ):
        subparser.add_argument(
            "--output", help="a new folder to write the result to, as Parquet"
        )
    stream_parser = add_command("stream", _stream, "--source --folder")
    stream_parser.add_argument(
        "name", choices=STREAM_JOBS, metavar="name", help="see the list command"
    )
    stream_parser.add_argument(
        "--interval",
        help='keep running and look for files this often, such as "1 minute"',
    )
    subparsers.add_parser(
        "list", help="List the queries and streaming jobs."
    ).set_defaults(command=None)
    return parser
