"""Streaming jobs that incrementally update tables and reports from the change feed.

Changes can arrive arbitrarily late and be redelivered at any time, so these jobs use no watermark
and never drop late data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, StructField, StructType

from plugbook.functions.dates import MICROS_PER_HOUR, utc_date
from plugbook.history.changes import (
    ADD,
    CHANGE_ORDER_COLUMNS,
    REMOVE,
    is_removal,
    get_latest_changes,
)
from plugbook.operators.joins import null_safe_join
from plugbook.plans.reporting import CITY
from plugbook.schema import CHANGES, COLUMNS, VEHICLE_ID
from plugbook.sources.day_folders import DatePartitionedDataset
from plugbook.sources.keyed_table import KeyedTable
from plugbook.sources.table import BatchMarker
from plugbook.streaming.job import StreamJob
from plugbook.workspace import checkpoint

LATE_AFTER_HOURS = 168
PUBLISHED_DAY = "published_day"
ARCHIVE_SCHEMA = StructType([*CHANGES, StructField(PUBLISHED_DAY, DateType())])
DAILY_CHANGES_SCHEMA = "change_day date, state string, changes bigint, additions bigint, removals bigint, late_changes bigint"


class LatestChangeJob(StreamJob):
    """Base class for jobs that store the `kept_columns` from each vehicle's latest change.

    A removed vehicle is retained as a tombstone, with the `removed` flag and the removal time, so
    that an older, late-arriving change cannot reinsert it.
    """

    kept_columns: tuple[str, ...]

    def vehicles(self) -> KeyedTable:
        fields = [
            CHANGES[name] for name in (*self.kept_columns, "change_id", "changed_at")
        ]
        schema = StructType([*fields, StructField("removed", BooleanType())])
        return self.keyed_table("vehicles", schema, VEHICLE_ID)

    def stream(self, source: str) -> DataFrame:
        return self.read_parquet(source, CHANGES).select(
            *self.kept_columns, "change_type", *CHANGE_ORDER_COLUMNS
        )

    @staticmethod
    def newer_than_stored(
        batch_df: DataFrame, vehicles_table: KeyedTable, *before_columns: str
    ) -> DataFrame:
        """Return each vehicle's latest change in the batch, if it is newer than any stored row.

        The `before` struct holds the stored row's `removed` flag and `before_columns`.
        """
        latest_df = checkpoint(
            get_latest_changes(batch_df).withColumn("removed", is_removal())
        )
        stored_df = vehicles_table.rows_for(latest_df).select(
            VEHICLE_ID,
            F.struct(*CHANGE_ORDER_COLUMNS).alias("stored_order"),
            F.struct("removed", *before_columns).alias("before"),
        )
        is_newer = F.col("stored_order").isNull() | (
            F.struct(*CHANGE_ORDER_COLUMNS) > F.col("stored_order")
        )
        return latest_df.join(stored_df, VEHICLE_ID, "left").filter(is_newer)


class CurrentRegistrations(LatestChangeJob):
    """Maintain the currently registered vehicles by upserting each vehicle's latest change."""

    kept_columns = COLUMNS

    def apply(self, batch_df: DataFrame, mark: BatchMarker) -> None:
        vehicles_table = self.vehicles()
        vehicles_table.upsert(self.newer_than_stored(batch_df, vehicles_table), mark)

    def result(self) -> DataFrame:
        return self.vehicles().read().filter("not removed").drop("removed")


class CityCounts(LatestChangeJob):
    """Maintain car counts per city as vehicles are added, moved and removed.

    Only each vehicle's city is stored. Each batch decrements the count of a vehicle's previous city
    and increments that of its new city, so a full recount is never needed.
    """

    kept_columns = (VEHICLE_ID, "city")

    def report(self) -> KeyedTable:
        return self.keyed_table("report", CITY.schema, "city")

    def apply(self, batch_df: DataFrame, mark: BatchMarker) -> None:
        vehicles_table = self.vehicles()
        report_table = self.report()
        updates_df = checkpoint(
            self.newer_than_stored(batch_df, vehicles_table, "city")
        )
        increments_df = updates_df.filter("not removed").select(
            "city", F.lit(1).alias("step")
        )
        decrements_df = updates_df.filter("not before.removed").select(
            "before.city", F.lit(-1).alias("step")
        )
        deltas_df = (
            increments_df.unionByName(decrements_df)
            .groupBy("city")
            .agg(F.sum("step").alias("step"))
        )
        updated_count = F.coalesce("num_electric_cars", F.lit(0)) + F.col("step")

        # Commit the report first: if the job stops between the upserts, the replay computes the same deltas.
        report_table.upsert(
            null_safe_join(deltas_df, report_table.read(), ["city"], "left").withColumn(
                "num_electric_cars", updated_count
            ),
            mark,
        )
        vehicles_table.upsert(updates_df, mark)

    def result(self) -> DataFrame:
        return self.report().read().filter(F.col("num_electric_cars") > 0)


class DailyChanges(StreamJob):
    """Count changes per state and UTC effective date, including how many were published over a week late.

    To deduplicate redeliveries, change IDs are stored partitioned by publication date. The stream
    itself is stateless, and each batch reads only the ID partitions for its own dates.
    """

    def counts(self) -> KeyedTable:
        return self.keyed_table(
            "counts", StructType.fromDDL(DAILY_CHANGES_SCHEMA), "change_day", "state"
        )

    def counted_ids(self) -> DatePartitionedDataset:
        schema = StructType(
            [ARCHIVE_SCHEMA["change_id"], ARCHIVE_SCHEMA[PUBLISHED_DAY]]
        )
        return DatePartitionedDataset(
            self.spark, f"{self.folder}/counted", schema, "change_id", PUBLISHED_DAY
        )

    def stream(self, source: str) -> DataFrame:
        delay_micros = F.unix_micros("published_at") - F.unix_micros("changed_at")
        return (
            self.read_parquet(source, CHANGES)
            .filter(F.col("changed_at").isNotNull())
            .select(
                "change_id",
                "change_type",
                "state",
                utc_date(F.col("changed_at")).alias("change_day"),
                utc_date(F.col("published_at")).alias(PUBLISHED_DAY),
                (delay_micros > LATE_AFTER_HOURS * MICROS_PER_HOUR).alias("is_late"),
            )
        )

    def apply(self, batch_df: DataFrame, mark: BatchMarker) -> None:
        counts_table = self.counts()
        counted_ids = self.counted_ids()
        new_changes_df = checkpoint(counted_ids.unseen(batch_df))
        batch_counts_df = checkpoint(
            new_changes_df.groupBy(*counts_table.keys).agg(
                F.count("*").alias("changes"),
                F.count_if(F.col("change_type") == ADD).alias("additions"),
                F.count_if(F.col("change_type") == REMOVE).alias("removals"),
                F.count_if("is_late").alias("late_changes"),
            )
        )
        sum_exprs = [
            F.sum(name).alias(name)
            for name in batch_counts_df.columns
            if name not in counts_table.keys
        ]

        # Commit the counts first: if the job stops between the writes, the replay skips them and stores the IDs.
        counts_table.upsert(
            batch_counts_df.unionByName(counts_table.rows_for(batch_counts_df))
            .groupBy(*counts_table.keys)
            .agg(*sum_exprs),
            mark,
        )
        counted_ids.add(new_changes_df)

    def result(self) -> DataFrame:
        return self.counts().read()


class FeedArchive(StreamJob):
    """Archive the deduplicated change feed, partitioned by UTC publication date."""

    def stream(self, source: str) -> DataFrame:
        return self.read_parquet(source, CHANGES).withColumn(
            PUBLISHED_DAY, utc_date(F.col("published_at"))
        )

    def archive(self) -> DatePartitionedDataset:
        return DatePartitionedDataset(
            self.spark,
            f"{self.folder}/archive",
            ARCHIVE_SCHEMA,
            "change_id",
            PUBLISHED_DAY,
        )

    def apply(self, batch_df: DataFrame, mark: BatchMarker) -> None:
        archive = self.archive()
        archive.add(archive.unseen(batch_df))

    def result(self) -> DataFrame:
        return self.archive().read()
