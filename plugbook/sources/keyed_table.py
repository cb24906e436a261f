"""Key-based lookups and upserts that avoid scanning or rewriting the whole table.

Rows are stored in one directory per hash bucket of their key. A lookup reads only the buckets for its keys, and
an update rewrites them (copy-on-write), so files always contain current rows and plain SQL can read them.
SQL queries are unaware of the buckets, but files are sorted by key, so Parquet's page index skips most rows.
Appends need no shuffle: their rows stay in separate directories until the next update buckets them.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from plugbook.functions.text import decode_uri
from plugbook.operators.joins import lookup_join, union_all
from plugbook.settings import BUCKET_BYTES
from plugbook.sources.table import BatchMarker, Table
from plugbook.workspace import SizedFrame, checkpoint, measure_size

BUCKET = "bucket"
# A table that outgrows its buckets is rebucketed to the next sufficient count. The largest count
# caps the number of directories that an update has to list and rename.
BUCKET_COUNTS = (8, 32, 128, 512, 2048, 8192, 32768)


class KeyedTable:
    """A `table` accessed by the key columns `keys`. Key matching is null-safe, and keys need not be unique.

    `extra_fields` lists additional columns that writers stored with the rows and that rewrites must preserve.
    """

    def __init__(
        self,
        table: Table,
        keys: Sequence[str],
        extra_fields: Sequence[StructField] = (),
    ) -> None:
        if BUCKET in table.schema.names:
            raise ValueError(
                f"The table at {table.folder.path} has a column that is named like its {BUCKET} folders"
            )
        self.table = table
        self.keys = list(keys)
        self._extra = extra_fields
        self._layout_prefix = f"by-{'-'.join(keys)}-"

    def read(self) -> DataFrame:
        return self.table.read()

    def rows_for(self, batch: DataFrame) -> DataFrame:
        """Return the stored rows matching the keys in `batch`, which must be materialized and have one row per key."""
        lookup_keys = self._keys_of(batch)
        return lookup_join(
            self.table.read_folders(self._folders_for(lookup_keys)),
            lookup_keys,
            self.keys,
            "semi",
        )

    def upsert(self, df: DataFrame, marker: BatchMarker | None = None) -> None:
        """Insert `df`, replacing stored rows with matching keys. `df` must have at most one row per key."""
        if not self.table.has(marker):
            df = checkpoint(df.select(*self.table.schema.names))
            self.replace_keys(df, df, marker)

    def replace_keys(
        self, batch: DataFrame, df: DataFrame, marker: BatchMarker | None = None
    ) -> None:
        """In a single commit, delete all rows matching the keys in `batch` (see `rows_for`) and insert `df`."""
        table = self.table
        table.check_columns(df)
        if table.has(marker):
            return
        changed_keys = self._keys_of(batch)
        num_buckets = self._needed_buckets()
        needs_rebucketing = self._bucket_count() not in (None, num_buckets)
        replaced_folders = (
            table.folders() if needs_rebucketing else self._folders_for(changed_keys)
        )
        unchanged_df = lookup_join(
            table.read_folders(replaced_folders, self._extra),
            changed_keys,
            self.keys,
            "anti",
        )
        df = union_all([unchanged_df, df])
        if table.partition_by:
            staged = table.stage(df)
        else:
            bucketed_df = df.withColumn(BUCKET, self._bucket(num_buckets))
            staged = table.stage_for(
                self._layout(num_buckets), bucketed_df, [BUCKET], sort_by=self.keys
            )
        table.commit([staged], replaced_folders, marker)

    def _keys_of(self, batch: DataFrame) -> SizedFrame:
        # Cast to the table's key types, because equal numbers of different types hash differently.
        return measure_size(
            batch.select(
                *(F.col(key).cast(self.table.schema[key].dataType) for key in self.keys)
            )
        )

    def _folders_for(self, lookup_keys: SizedFrame) -> list[str]:
        """Return the directories that may contain any of `lookup_keys`."""
        table = self.table
        num_buckets = self._bucket_count()
        if not lookup_keys.rows:
            return []
        if table.partition_by:
            return self._partitions_with(lookup_keys)
        if num_buckets is None:
            return table.folders()
        layout_dir = self._layout(num_buckets)
        affected_buckets = {
            f"{BUCKET}={bucket_id}"
            for (bucket_id,) in lookup_keys.frame.select(self._bucket(num_buckets))
            .distinct()
            .collect()
        }
        existing_buckets = [
            name
            for name in table.folder.children(layout_dir)
            if name.startswith(BUCKET)
        ]
        if affected_buckets.issuperset(existing_buckets):
            # Replacing all buckets then takes only two renames, so readers avoid a long series of partial states.
            return table.folders()
        bucket_dirs = [
            f"{layout_dir}/{name}"
            for name in existing_buckets
            if name in affected_buckets
        ]
        return [
            *(folder for folder in table.folders() if folder != layout_dir),
            *bucket_dirs,
        ]

    def _partitions_with(self, lookup_keys: SizedFrame) -> list[str]:
        """Find the partitions containing `lookup_keys` with a key scan, since partitioned tables are not bucketed."""
        table = self.table
        folder = F.regexp_replace("_metadata.file_path", "/[^/]*$", "")
        partition = decode_uri(
            F.substring_index(folder, "/", -len(table.partition_by))
        ).alias(BUCKET)
        matched_df = lookup_join(
            table.scan(["."], table.schema).select(*self.keys, partition),
            lookup_keys,
            self.keys,
            "semi",
        )
        return [name for (name,) in matched_df.select(BUCKET).distinct().collect()]

    def _bucket_count(self) -> int | None:
        """Parse the bucket count from the layout directory's name. Return None before the first update."""
        matches = (
            re.fullmatch(rf"{re.escape(self._layout_prefix)}([0-9]+)", name)
            for name in self.table.folders()
        )
        return next((int(match[1]) for match in matches if match), None)

    def _needed_buckets(self) -> int:
        total_bytes = sum(map(self.table.folder.size_bytes, self.table.folders()))
        min_buckets = max(
            total_bytes / BUCKET_BYTES.get(self.table.spark), self._bucket_count() or 0
        )
        return next(
            (count for count in BUCKET_COUNTS if count >= min_buckets),
            BUCKET_COUNTS[-1],
        )

    def _layout(self, num_buckets: int) -> str:
        return f"{self._layout_prefix}{num_buckets}"

    def _bucket(self, num_buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(num_buckets))
