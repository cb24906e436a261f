"""Maintenance jobs that rewrite a stored table. Each is atomic and safe to rerun."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from plugbook.history.changes import is_removal, get_latest_changes
from plugbook.operators.periods import PeriodIndex
from plugbook.operators.ranking import count_by
from plugbook.plans.load import FILE_ID, list_ledger_folders, read_ledger, stage_ledger
from plugbook.schema import COLUMNS, EXTRACT_DATE, VEHICLE_ID
from plugbook.sources.keyed_table import KeyedTable
from plugbook.sources.sinks import YEAR
from plugbook.sources.table import LOAD_PREFIX, RowCountMismatch, Table
from plugbook.workspace import checkpoint

# Column added by `deduplicate`: the number of identical source rows that each row represents.
COPIES = StructField("copies", LongType())
SMALL_FOLDER_BYTES = 1 << 30
# Loads compact the table automatically once it has this many small folders.
MAX_SMALL_FOLDERS = 32


def merge_changes(table: Table, changes: DataFrame) -> None:
    """Merge each vehicle's latest change into the table as an upsert or a delete.

    A removal deletes all rows with its ID, and any other change replaces them with a single row. Rows
    with no ID or no matching change are unaffected. Only the hash buckets of the changed IDs are
    read and rewritten, along with any rows appended since the last merge.
    """
    latest_df = checkpoint(get_latest_changes(changes).select(*COLUMNS, "change_type"))
    KeyedTable(table, [VEHICLE_ID], [FILE_ID]).replace_keys(
        latest_df, latest_df.filter(~is_removal()).select(*COLUMNS)
    )


def find_vehicles(table: Table, ids_df: DataFrame) -> DataFrame:
    """Return the rows whose `dol_vehicle_id` is in `ids_df`. After a merge, only the matching buckets are read."""
    return KeyedTable(table, [VEHICLE_ID]).rows_for(
        checkpoint(ids_df.select(VEHICLE_ID).distinct())
    )


def reload_latest_extract(table: Table, extracts: DataFrame) -> None:
    """Overwrite the table with the latest full extract, after verifying the written row count.

    The table is left unchanged if there are no extracts.
    """
    dates = PeriodIndex(extracts, EXTRACT_DATE).dates()
    if dates:
        latest_df = extracts.filter(F.col(EXTRACT_DATE) == dates[-1]).select(*COLUMNS)
        table.replace(latest_df, expected_rows=latest_df.count())


def deduplicate(table: Table) -> None:
    """Remove exact duplicate rows. `table.read([COPIES])` returns each row with its original count."""
    df = table.read()
    commit_deduplicated_rows(table, count_by(df, df.columns, COPIES.name), df.count())


def commit_deduplicated_rows(
    table: Table, deduplicated_df: DataFrame, source_count: int
) -> None:
    """Overwrite the table with `deduplicated_df`, after verifying that the written `copies` sum to `source_count`."""
    staged_folder = table.stage(deduplicated_df)
    total_copies = (
        table.read_folders([staged_folder], [COPIES])
        .agg(F.sum(COPIES.name))
        .collect()[0][0]
        or 0
    )
    if total_copies != source_count:
        raise RowCountMismatch(
            f"The repaired table stands for {total_copies} of {source_count} rows"
        )
    table.commit([staged_folder], table.folders())


def compact(
    table: Table, small_bytes: int = SMALL_FOLDER_BYTES, min_folders: int = 2
) -> None:
    """Compact the small data folders and ledger folders left by frequent loads, once either count reaches `min_folders`.

    In a partitioned table, a small partition is rewritten if it has at least that many files. Large
    folders and hash buckets are left unchanged.
    """
    staged_folders = []
    replaced_folders = _find_compaction_candidates(table, small_bytes, min_folders)
    if replaced_folders:
        df = table.read_folders(replaced_folders, [FILE_ID])
        staged_folders.append(table.stage(df.hint("rebalance"), df.count()))
    if len(ledger_folders := list_ledger_folders(table)) >= min_folders:
        staged_folders.append(stage_ledger(table, read_ledger(table)))
        replaced_folders += ledger_folders
    if staged_folders:
        table.commit(staged_folders, replaced_folders)


def write_partitioned_by_model_year(vehicles: DataFrame, table_path: str) -> Table:
    """Write `vehicles` partitioned by model year to enable partition pruning.

    Null years get their own partition. The table is overwritten only after the written row count is verified.
    """
    table = Table.create(vehicles.sparkSession, table_path, partition_by=[YEAR])
    table.replace(vehicles, expected_rows=vehicles.count())
    return table


def _find_compaction_candidates(
    table: Table, small_bytes: int, min_folders: int
) -> list[str]:
    def filter_small_folders(folders: list[str]) -> list[str]:
        return [
            folder
            for folder in folders
            if table.folder.size_bytes(folder) < small_bytes
        ]

    def list_data_entries(folder: str) -> list[str]:
        return [
            name
            for name in table.folder.children(folder)
            if name.startswith((LOAD_PREFIX, "part-"))
        ]

    if table.partition_by:
        return filter_small_folders(
            [
                partition
                for partition in table.folders()
                if len(list_data_entries(partition)) >= min_folders
            ]
        )
    load_folders = list_data_entries(".")
    small_folders = (
        filter_small_folders(load_folders) if len(load_folders) >= min_folders else []
    )
    return small_folders if len(small_folders) >= min_folders else []
