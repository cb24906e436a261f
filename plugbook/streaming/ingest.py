"""Streaming ingestion of CSV files from a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from plugbook.plans.load import FILE_ID, load_files, read_ledger
from plugbook.plans.maintenance import MAX_SMALL_FOLDERS, compact
from plugbook.sources.csv_files import from_lines
from plugbook.sources.landing import (
    LF_LINE_SEP_OPTIONS,
    read_lines_with_positions,
    with_line_numbers,
)
from plugbook.sources.table import BatchMarker, Table
from plugbook.streaming.job import StreamJob


class CsvIngest(StreamJob):
    """Append each incoming CSV file to the vehicle table atomically and exactly once.

    A failed file is logged and recorded in the ledger without stopping the stream. Files must arrive
    atomically. All parts of a multi-part delivery must arrive together, by moving their folder into
    the source, and must not be split across batches by `max_files_per_batch`.
    """

    def table(self) -> Table:
        return Table.create(self.spark, f"{self.folder}/table")

    def stream(self, source: str) -> DataFrame:
        options = self.read_options | LF_LINE_SEP_OPTIONS
        return read_lines_with_positions(
            self.spark,
            lambda session: session.readStream.options(**options).text(source),
        )

    def apply(self, batch_df: DataFrame, mark: BatchMarker) -> None:
        table = self.table()
        if not table.has(mark):
            load_files(table, from_lines(with_line_numbers(batch_df)), mark=mark)
            compact(table, min_folders=MAX_SMALL_FOLDERS)

    def result(self) -> DataFrame:
        table = self.table()
        return table.read([FILE_ID]).select(FILE_ID.name, *table.schema.names)

    def ledger(self) -> DataFrame:
        """Return the load status of every file processed so far."""
        return read_ledger(self.table())
