"""Date-partitioned storage for rows deduplicated by a unique key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plugbook.operators.ranking import first_per_group
from plugbook.settings import SHUFFLE_PARTITIONS, limit_listing_parallelism
from plugbook.sources.folder import STRICT_READ_OPTIONS, Folder, literal_path
from plugbook.workspace import create_local_frame


class DatePartitionedDataset:
    """A plain Parquet dataset at `path`, partitioned by the date column `day`.

    A row that comes again has the same day. So instead of remembering every id ever seen, a batch
    is compared with the folders of its own days, however late it is.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: str, day: str
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.key = key
        self.day = day
        self.folder = Folder(spark, path)

    def read(self) -> DataFrame:
        return (
            self._scan(self.schema, self.folder.path)
            if self._days()
            else create_local_frame(self.spark, [], self.schema)
        )

    def unseen(self, batch: DataFrame) -> DataFrame:
        """Deduplicate `batch` by key and return the rows whose key is not stored yet."""
        deduplicated = first_per_group(batch, [self.key], [self.day])
        if not (existing_partitions := self._days()):
            return deduplicated
        batch_partitions = {
            f"{self.day}={day}"
            for (day,) in batch.select(F.col(self.day).cast("string"))
            .distinct()
            .collect()
        }
        if not (
            paths := [
                f"{self.folder.path}/{partition}"
                for partition in batch_partitions & existing_partitions
            ]
        ):
            return deduplicated
        return deduplicated.join(
            self._scan(StructType([self.schema[self.key]]), *paths), self.key, "anti"
        )

    def add(self, df: DataFrame) -> None:
        """Append `df` by writing it to a staging directory and then moving the files into place.

        A failed write exposes no data. If the moves are interrupted, calling `unseen` on the same
        batch returns exactly the rows that are still missing.
        """
        folder = self.folder
        staging_dir = self.folder.new_child("_staged")
        # Range partitioning keeps each day in few files while still spreading a skewed day over several tasks.
        repartitioned = df.repartitionByRange(
            SHUFFLE_PARTITIONS.get(self.spark), self.day, self.key
        )
        repartitioned.select(*self.schema.names).write.parquet(
            folder.resolve(staging_dir), partitionBy=self.day
        )
        existing_partitions = self._days()
        for partition in self._days(staging_dir):
            paths_to_move = (
                [
                    f"{partition}/{file}"
                    for file in folder.children(f"{staging_dir}/{partition}")
                ]
                if partition in existing_partitions
                else [partition]
            )
            for relative_path in paths_to_move:
                folder.rename(f"{staging_dir}/{relative_path}", relative_path)
        folder.discard(staging_dir)

    def _days(self, parent_dir: str = ".") -> set[str]:
        return {
            name
            for name in self.folder.children(parent_dir)
            if name.startswith(f"{self.day}=")
        }

    def _scan(self, schema: StructType, *paths: str) -> DataFrame:
        with limit_listing_parallelism(self.spark):
            return (
                self.spark.read.schema(schema)
                .options(**STRICT_READ_OPTIONS)
                .parquet(*map(literal_path, paths))
            )
