"""A Parquet table with all-or-nothing commits, registered in the Spark catalog for SQL access.

It is a regular external table whose data is the non-hidden files at its location:

    <location>/load-<id>/part-*.parquet        rows from a single append
    <location>/by-<key>-64/bucket=7/...        rows bucketed by key by a `KeyedTable`
    <location>/model_year=2021/...             used instead of both if the table is partitioned
    <location>/_staged/<id>/                   a write that is incomplete or failed validation
    <location>/_replaced/<id>/                 data superseded by a committed write

Rows are staged, validated and then renamed into place, so a failed write is never visible.
Committed data is never deleted. A table supports one writer at a time.
"""

from __future__ import annotations

import json
import re
import threading
import uuid
from collections import defaultdict
from collections.abc import Iterator, Sequence
from hashlib import sha256
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from plugbook.operators.joins import union_all
from plugbook.schema import VEHICLES
from plugbook.settings import limit_codegen_method_size, limit_listing_parallelism
from plugbook.sources import publishing
from plugbook.sources.folder import (
    STRICT_READ_OPTIONS,
    Folder,
    require_existing_path,
    literal_path,
)
from plugbook.workspace import create_local_frame

LOAD_PREFIX = "load-"
# The catalog may not outlive the application, so the table name and schema are also stored with the data.
_METADATA_FILE = "_table.json"
_STAGED = "_staged"
_REPLACED = "_replaced"
_APPLIED = "_applied"
_MOVES = "_moves.json"
# Section headings in DESCRIBE TABLE output for the partition columns and the other properties.
_PARTITION_COLUMNS, _DETAILS = "# col_name", "# Detailed Table Information"
# Sessions cache each table's file listing, so track the table names per location that a commit must refresh.
_registered_tables: WeakKeyDictionary[SparkSession, dict[str, set[str]]] = (
    WeakKeyDictionary()
)
_registration_lock = threading.Lock()


class RowCountMismatch(RuntimeError):
    """The written row count does not match the source."""


class TableNameConflict(ValueError):
    """The name already refers to a view, another location, or this location with different read settings."""


class BatchMarker(NamedTuple):
    """Identifies a writer's batch. It is committed with the batch's rows so that replays can be skipped."""

    writer: str
    batch: int = 0

    @property
    def file(self) -> str:
        return f"{_APPLIED}/{_fingerprint(self.writer)}/{self.batch}"


def register(
    spark: SparkSession,
    name: str,
    location: str,
    schema: StructType = VEHICLES,
    partition_by: Sequence[str] | None = None,
) -> None:
    """Register the Parquet files at `location` as table `name`, optionally database-qualified. No files change.

    If the table is already registered, only its file listing is refreshed. A missing database is
    created, since an in-memory catalog also loses its databases when the application ends. If
    `partition_by` is omitted, it is inferred with `discover_partition_columns`.
    """
    location = require_existing_path(spark, location).path
    if partition_by is None:
        partition_by = discover_partition_columns(spark, location, schema)
    already_registered = _is_registered(spark, name, location, partition_by)
    if not already_registered:
        if database := name.rpartition(".")[0]:
            spark.sql(
                "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database)",
                {"database": database},
            )
        columns_ddl = ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}" for field in schema
        )
        options = STRICT_READ_OPTIONS | (
            {} if partition_by else {"recursiveFileLookup": "true"}
        )
        table_clauses = f"OPTIONS ({', '.join(map(' '.join, options.items()))})"
        if partition_by:
            table_clauses += f" PARTITIONED BY ({', '.join(partition_by)})"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({columns_ddl}) USING parquet {table_clauses} LOCATION :location",
            {"name": name, "location": location},
        )
    if already_registered or partition_by:
        _refresh_table(spark, name, partition_by)
    with _registration_lock:
        _registered_tables.setdefault(spark, {}).setdefault(location, set()).add(name)


def discover_partition_columns(
    spark: SparkSession, location: str, schema: StructType = VEHICLES
) -> list[str]:
    """Return the columns of `schema` that partition the externally written Parquet dataset at `location`.

    Spark reads a missing column as null, and a rewrite would persist those nulls. This therefore raises ValueError
    unless the layout is consistent and every column is a partition column or is stored with the expected type.
    """
    folder = require_existing_path(spark, location)
    children = _list_visible_children(folder, ".") if folder.is_folder() else []
    data_paths = [name for name in children if "=" not in name] + (
        folder.partitions(".") if children else []
    )
    layouts = {tuple(re.findall("([^/=]+)=", data_path)) for data_path in data_paths}
    layouts = {
        layout if set(layout) < set(schema.names) else () for layout in layouts
    } or {()}
    if len(layouts) > 1:
        raise ValueError(
            f"The dataset at {location} is partitioned in several ways: {sorted(layouts)}"
        )

    partition_by = list(layouts.pop())
    path = literal_path(folder.path)
    if not spark.read.schema(schema).parquet(path, recursiveFileLookup=True).isEmpty():
        stored_dtypes = spark.read.parquet(
            path, recursiveFileLookup=True, mergeSchema=True
        ).dtypes
        actual_types = {name.lower(): data_type for name, data_type in stored_dtypes}
        data_fields = (field for field in schema if field.name not in partition_by)
        invalid_columns = [
            field.name
            for field in data_fields
            if actual_types.get(field.name.lower()) != field.dataType.simpleString()
        ]
        if invalid_columns:
            raise ValueError(
                f"Missing or mistyped columns in the dataset at {location}: {invalid_columns}"
            )
    return partition_by


class Table:
    """The table at `path`, registered in the catalog as `name` (by default, the name it was created with).

    Readers use the constructor, which raises IncompleteWriteError rather than expose a partial write.
    Writers use `create` or `recover`.
    """

    def __init__(self, spark: SparkSession, path: str, name: str | None = None) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        if not self.folder.exists(_METADATA_FILE):
            raise FileNotFoundError(f"No table at {path}")
        publishing.require_no_pending_write(self.folder, _MOVES)
        metadata = json.loads(self.folder.read_text(_METADATA_FILE))
        self.name: str = (
            name or metadata["name"] or _derive_table_name(self.folder.path)
        )
        self.schema = StructType.fromJson(metadata["schema"])
        self.partition_by: list[str] = metadata["partition_by"]
        register(spark, self.name, self.folder.path, self.schema, self.partition_by)

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType = VEHICLES,
        partition_by: Sequence[str] = (),
        name: str | None = None,
        adopt: bool = False,
    ) -> Table:
        """Create the table if it does not exist, and open it for writing. An existing table is not redefined.

        The default `name` is the folder name plus a hash of the path to keep it unique. Any files at
        `path` would be read as table data, so a non-empty folder raises FileExistsError unless `adopt`
        is set. An adopted Parquet dataset keeps its partitioning and must pass the validation in
        `discover_partition_columns`.
        """
        folder = Folder(spark, path)
        if not folder.exists(_METADATA_FILE):
            if _list_visible_children(folder, "."):
                if not adopt:
                    raise FileExistsError(f"{path} is neither a table nor empty")
                requested_partition_by = list(partition_by)
                partition_by = discover_partition_columns(spark, path, schema)
                if requested_partition_by not in ([], partition_by):
                    raise ValueError(
                        f"The dataset at {path} is partitioned by {partition_by}, not by {requested_partition_by}"
                    )
            # Validate the partitioning, name and location before writing anything.
            if not set(partition_by) < set(schema.names):
                raise ValueError(
                    f"A table is partitioned by some but not all of its columns, not by {partition_by}"
                )
            _is_registered(
                spark,
                name or _derive_table_name(folder.path),
                folder.path,
                partition_by,
            )
            metadata = {
                "name": name,
                "schema": schema.toNullable().jsonValue(),
                "partition_by": list(partition_by),
            }
            folder.create_text(_METADATA_FILE, json.dumps(metadata))
        return cls.recover(spark, path, name)

    @classmethod
    def recover(cls, spark: SparkSession, path: str, name: str | None = None) -> Table:
        """Open an existing table for writing, first rolling back any commit interrupted by a crash."""
        publishing.recover(Folder(spark, path), _MOVES)
        return cls(spark, path, name)

    def read(self, extra_fields: Sequence[StructField] = ()) -> DataFrame:
        """Read all rows committed so far by any application, so that a rewrite based on them loses no data.

        `extra_fields` adds columns stored outside the table schema, which are null where not written. Raises
        TableNameConflict if the table name now refers to something else, such as a temporary view.
        """
        publishing.require_no_pending_write(self.folder, _MOVES)
        if extra_fields:
            return self.read_folders(["."], extra_fields)
        register(
            self.spark, self.name, self.folder.path, self.schema, self.partition_by
        )
        return self.spark.table(self.name).select(*self.schema.names)

    def folders(self) -> list[str]:
        """List the top-level data folders and files, or the partitions if the table is partitioned."""
        return (
            self.folder.partitions(".")
            if self.partition_by
            else _list_visible_children(self.folder, ".")
        )

    def read_folders(
        self, folders: Sequence[str], extra_fields: Sequence[StructField] = ()
    ) -> DataFrame:
        """Read the given committed or staged folders without listing the rest of the table."""
        schema = StructType(
            [
                *self.schema,
                *(
                    field
                    for field in extra_fields
                    if field.name not in self.schema.names
                ),
            ]
        )
        if not (self.partition_by and folders):
            return self.scan(folders, schema, recursiveFileLookup=True)
        base_paths = {
            folder: folder if folder.startswith(_STAGED) else "." for folder in folders
        }
        scans = [
            self.scan(
                [name for name in folders if base_paths[name] == base_path],
                schema,
                basePath=self.folder.resolve(base_path),
            )
            for base_path in set(base_paths.values())
        ]
        return union_all(scans).select(*schema.names)

    def scan(
        self, folders: Sequence[str], schema: StructType, **options: str | bool
    ) -> DataFrame:
        """Read arbitrary Parquet folders under the table location."""
        if not folders:
            return create_local_frame(self.spark, [], schema)
        paths = [literal_path(self.folder.resolve(name)) for name in folders]
        with limit_listing_parallelism(self.spark):
            return (
                self.spark.read.schema(schema)
                .options(**STRICT_READ_OPTIONS, **options)
                .parquet(*paths)
            )

    def append(self, df: DataFrame, mark: BatchMarker | None = None) -> None:
        """Append `df`, unless the batch identified by `mark` is already committed."""
        if not self.has(mark):
            self.commit([self.stage(df)], mark=mark)

    def replace(
        self,
        df: DataFrame,
        mark: BatchMarker | None = None,
        expected_rows: int | None = None,
    ) -> None:
        """Overwrite the table with `df`, which may be derived from the table itself."""
        if not self.has(mark):
            self.commit([self.stage(df, expected_rows)], self.folders(), mark)

    def replace_partitions(
        self, df: DataFrame, expected_rows: int | None = None
    ) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        if not self.partition_by:
            raise ValueError(f"The table at {self.folder.path} has no partitions")
        staged_folder = self.stage(df, expected_rows)
        self.commit(
            [staged_folder],
            sorted(set(self.folders()) & set(self.folder.partitions(staged_folder))),
        )

    def has(self, mark: BatchMarker | None) -> bool:
        return mark is not None and self.folder.exists(mark.file)

    def stage(self, df: DataFrame, expected_rows: int | None = None) -> str:
        """Write `df` to a new staging folder, hidden from readers, and return its relative path."""
        self.check_columns(df)
        destination = "" if self.partition_by else f"{LOAD_PREFIX}{uuid.uuid4().hex}"
        staged_folder = self.stage_for(destination, df, self.partition_by)
        if expected_rows is not None:
            self.check_count([staged_folder], expected_rows)
        return staged_folder

    def stage_for(
        self,
        destination: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> str:
        """Stage `df` for a commit to `destination`. A destination starting with `_` is not read as table data."""
        if partition_by:
            # Rebalance to write few files per partition and split skewed partitions across tasks.
            df = df.hint("rebalance", *partition_by)
        if sort_by:
            df = df.sortWithinPartitions(*partition_by, *sort_by)
        staged_folder = f"{self.folder.new_child(_STAGED)}/{destination}".removesuffix(
            "/"
        )
        with limit_codegen_method_size(df.sparkSession):
            df.write.parquet(
                self.folder.resolve(staged_folder),
                partitionBy=list(partition_by),
                compression="snappy",
            )
        return staged_folder

    def fold_into(self, destination: str, source: str) -> None:
        """Merge the staged folder `source` into the staged folder `destination` so that they commit together."""
        for partition in self.folder.partitions(source) or ["."]:
            for file in _list_visible_children(self.folder, f"{source}/{partition}"):
                self.folder.rename(
                    f"{source}/{partition}/{file}", f"{destination}/{partition}/{file}"
                )
        self.discard(source)

    def check_columns(self, df: DataFrame) -> None:
        actual_types = dict(df.dtypes)
        invalid_columns = [
            field.name
            for field in self.schema
            if actual_types.get(field.name) != field.dataType.simpleString()
        ]
        if invalid_columns:
            raise ValueError(
                f"Missing or mistyped columns for the table at {self.folder.path}: {invalid_columns}"
            )

    def check_count(self, folders: Sequence[str], expected_rows: int) -> None:
        actual_rows = self.read_folders(folders).count()
        if actual_rows != expected_rows:
            raise RowCountMismatch(
                f"Wrote {actual_rows} rows to {self.folder.path}, but expected {expected_rows}"
            )

    def commit(
        self,
        staged_paths: Sequence[str],
        replaced_paths: Sequence[str] = (),
        mark: BatchMarker | None = None,
    ) -> None:
        """Publish `staged_paths` in place of `replaced_paths` and record `mark`, as one all-or-nothing commit."""
        staged_paths = list(staged_paths)
        backup_folder = f"{_REPLACED}/{uuid.uuid4().hex}"
        if mark:
            staged_paths.append(f"{self.folder.new_child(_STAGED)}/{mark.file}")
            self.folder.create_text(staged_paths[-1], mark.writer)
        moves = [
            *((path, f"{backup_folder}/{path}") for path in replaced_paths),
            *self._moves_into_place(staged_paths, set(replaced_paths)),
        ]
        # Move metadata first, so that appended rows only become visible once nothing else can fail.
        moves.sort(key=lambda move: not all(path.startswith("_") for path in move))
        publishing.rename_all_with_rollback(self.folder, moves, _MOVES)
        self._refresh_names()
        self.discard(*staged_paths)

    def discard(self, *staged_paths: str) -> None:
        """Clean up what remains of staging folders created by this instance."""
        for path in staged_paths:
            self.folder.discard("/".join(path.split("/")[:2]))

    def leftovers(self) -> list[str]:
        """List the folders of replaced data and of failed or in-progress writes, for a retention job."""
        parent_folders = (_REPLACED, _STAGED)
        return [
            self.folder.resolve(f"{parent}/{name}")
            for parent in parent_folders
            for name in self.folder.children(parent)
        ]

    def _refresh_names(self) -> None:
        """Refresh the table in every session of this application that registered it, under any name."""
        path = self.folder.path
        with _registration_lock:
            registrations = [
                (session, name)
                for session, names_by_location in _registered_tables.items()
                for name in names_by_location.get(path, ())
            ]
        for session, name in registrations:
            is_active = session.sparkContext is self.spark.sparkContext
            if (
                is_active
                and _describe_table(session, name)[_DETAILS].get("Location") == path
            ):
                _refresh_table(session, name, self.partition_by)

    def _moves_into_place(
        self, staged_paths: Sequence[str], replaced_paths: set[str]
    ) -> Iterator[tuple[str, str]]:
        """Yield one rename per folder, falling back to per partition, then per file, if the destination exists."""
        planned_destinations = set()

        def get_destination(source: str) -> str:
            return "/".join(source.split("/")[2:]) or "."

        def is_occupied(destination: str) -> bool:
            return destination in planned_destinations or (
                destination not in replaced_paths and self.folder.exists(destination)
            )

        for path in staged_paths:
            partitions = (
                self.folder.partitions(path)
                if is_occupied(get_destination(path))
                else []
            )
            for source in [f"{path}/{partition}" for partition in partitions] or [path]:
                if is_occupied(destination := get_destination(source)):
                    yield from (
                        (f"{source}/{file}", f"{destination}/{file}")
                        for file in _list_visible_children(self.folder, source)
                    )
                else:
                    yield source, destination
                planned_destinations.add(destination)


def _list_visible_children(folder: Folder, relative_path: str) -> list[str]:
    return [
        name
        for name in folder.children(relative_path)
        if not name.startswith(("_", "."))
    ]


def _is_registered(
    spark: SparkSession, name: str, location: str, partition_by: Sequence[str]
) -> bool:
    """Return whether `name` is registered at `location`. Raises ValueError if it cannot be registered there."""
    if literal_path(location) != location:
        raise ValueError(
            f"Spark would take the table location {location} for a pattern"
        )
    if not (table_info := _describe_table(spark, name)):
        return False
    if (
        registered_location := table_info[_DETAILS].get("Location", "a view")
    ) != location:
        raise TableNameConflict(
            f"{name} stands for {registered_location}, not for {location}"
        )
    if (registered_partition_by := list(table_info[_PARTITION_COLUMNS])) != list(
        partition_by
    ):
        raise TableNameConflict(
            f"{name} is partitioned by {registered_partition_by}, but the files at {location} by {partition_by}"
        )
    if not (
        partition_by
        or "recursivefilelookup=true"
        in table_info[_DETAILS].get("Storage Properties", "").lower()
    ):
        raise TableNameConflict(
            f"{name} lacks the option recursiveFileLookup, and would miss rows at {location}"
        )
    return True


def _describe_table(spark: SparkSession, name: str) -> defaultdict[str, dict[str, str]]:
    """Return the DESCRIBE TABLE EXTENDED output grouped by section, or an empty dict if `name` does not exist."""
    table_info, section = defaultdict(dict), ""
    if spark.catalog.tableExists(name):
        for key, value, _ in spark.sql(
            "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", {"name": name}
        ).collect():
            if key.startswith("# "):
                section = key
            elif key:
                table_info[section][key] = value
    return table_info


def _refresh_table(spark: SparkSession, name: str, partition_by: Sequence[str]) -> None:
    with limit_listing_parallelism(spark):
        if partition_by:
            spark.sql(
                "MSCK REPAIR TABLE IDENTIFIER(:name) SYNC PARTITIONS", {"name": name}
            )
        else:
            spark.catalog.refreshTable(name)


def _derive_table_name(location: str) -> str:
    stem = re.sub("[^a-z0-9]+", "_", location.rsplit("/", 1)[-1].lower())
    return f"{stem[:64]}_{_fingerprint(location)[:12]}"


def _fingerprint(text: str) -> str:
    return sha256(text.encode()).hexdigest()
