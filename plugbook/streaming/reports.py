"""Streaming versions of the standard reports, updated as registrations are appended.

Running counts are kept in Spark's state store. Each micro-batch emits totals rather than
increments, so the writes are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from plugbook.operators.ranking import count_by
from plugbook.plans.reporting import POSTAL, TOP_3, YEARLY
from plugbook.reports import standard
from plugbook.schema import VEHICLES
from plugbook.sources.folder import Folder
from plugbook.sources.keyed_table import KeyedTable
from plugbook.sources.sinks import YEAR, write_yearly_report
from plugbook.sources.table import BatchMarker, Table
from plugbook.streaming.job import StreamJob
from plugbook.workspace import checkpoint, create_local_frame


class TopVehicles(StreamJob):
    """Maintain the three most popular vehicles. All vehicles are counted, so any can enter the top three later."""

    output_mode = "update"

    def report(self) -> Table:
        return Table.create(
            self.spark,
            f"{self.folder}/report",
            StructType.fromDDL(f"place int, {TOP_3.columns}"),
        )

    def stream(self, source: str) -> DataFrame:
        return standard.vehicle_popularity(self.read_parquet(source, VEHICLES))

    def apply(self, batch_df: DataFrame, marker: BatchMarker) -> None:
        # Counts only increase, so the new top three come from the previous top three and the updated rows.
        report = self.report()
        candidates_df = checkpoint(batch_df).unionByName(report.read().drop("place"))
        totals_df = (
            candidates_df.groupBy("make", "model")
            .max("popularity")
            .toDF(*TOP_3.schema.names)
        )
        report.replace(standard.top_k_vehicles(totals_df), marker)

    def result(self) -> DataFrame:
        return self.report().read()


class PostalLeaders(StreamJob):
    """Maintain the most popular vehicle per postal code. Each batch rewrites only the affected buckets."""

    output_mode = "update"

    def report(self) -> KeyedTable:
        return self.keyed_table("report", POSTAL.schema, "postal_code")

    def stream(self, source: str) -> DataFrame:
        return standard.postal_vehicle_popularity(self.read_parquet(source, VEHICLES))

    def apply(self, batch_df: DataFrame, marker: BatchMarker) -> None:
        # Counts only increase, so a postal code's top vehicle is either the previous one or the top updated row.
        report = self.report()
        candidates_df = checkpoint(standard.postal_leaders(batch_df))
        report.upsert(
            standard.postal_leaders(
                candidates_df.unionByName(report.rows_for(candidates_df))
            ),
            marker,
        )

    def result(self) -> DataFrame:
        return self.report().read()


class YearlyCounts(StreamJob):
    """Maintain car counts partitioned by model year. Each batch overwrites only the years it contains."""

    output_mode = "update"

    def stream(self, source: str) -> DataFrame:
        return count_by(self.read_parquet(source, VEHICLES), [YEAR], "num_cars")

    def apply(self, batch_df: DataFrame, marker: BatchMarker) -> None:
        write_yearly_report(batch_df, YEARLY.path(self.folder))

    def result(self) -> DataFrame:
        if not Folder(self.spark, self.folder).exists(YEARLY.folder):
            return create_local_frame(self.spark, [], YEARLY.schema)
        return YEARLY.read(self.spark, self.folder)
