"""Star schema with a fact table and vehicle and place dimensions, loaded incrementally from the extracts."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from plugbook.operators.joins import null_safe_join, salted_join
from plugbook.operators.periods import PeriodIndex
from plugbook.operators.ranking import count_by
from plugbook.plans.maintenance import MAX_SMALL_FOLDERS, compact
from plugbook.schema import EXTRACT_DATE, EXTRACTS, VEHICLE_ID, VEHICLES
from plugbook.sources.table import Table
from plugbook.workspace import materialize_as_parquet


class Dimension(NamedTuple):
    """A dimension with one row per distinct combination of `columns`, plus a surrogate `key` and first-seen date."""

    name: str
    columns: tuple[str, ...]

    @property
    def key(self) -> str:
        return f"{self.name}_key"

    @property
    def since(self) -> str:
        return f"{self.name}_since"

    @property
    def schema(self) -> StructType:
        metadata_fields = [
            StructField(self.key, LongType()),
            StructField(self.since, DateType()),
        ]
        return StructType(
            [*metadata_fields, *(VEHICLES[name] for name in self.columns)]
        )


VEHICLE_DIMENSION = Dimension(
    "vehicle",
    (
        "vin",
        "model_year",
        "make",
        "model",
        "electric_vehicle_type",
        "cafv_eligibility",
        "electric_range",
        "base_msrp",
    ),
)
PLACE_DIMENSION = Dimension(
    "place",
    tuple(
        name
        for name in VEHICLES.names
        if name not in (VEHICLE_ID, *VEHICLE_DIMENSION.columns)
    ),
)
NUM_ROWS = "num_rows"
_FACT_LONG_COLUMNS = (VEHICLE_ID, VEHICLE_DIMENSION.key, PLACE_DIMENSION.key, NUM_ROWS)
FACTS = StructType(
    [
        EXTRACTS[EXTRACT_DATE],
        *(StructField(name, LongType()) for name in _FACT_LONG_COLUMNS),
    ]
)


class StarSchema:
    """The fact table and two dimension tables in `folder`, created if they do not exist.

    With a `prefix`, they are available in SQL as `<prefix>facts`, `<prefix>vehicles` and `<prefix>places`.
    Dimension attributes are compared null-safely, and strings must match exactly. Surrogate keys are
    increasing IDs rather than hashes, so they never collide at any scale and are stable across loads.

    The dimensions grow with the extracts, so they use shuffle joins. Broadcasting would send each
    dimension through the driver in full, once per extract.
    """

    def __init__(
        self, spark: SparkSession, folder: str, prefix: str | None = None
    ) -> None:
        def create_table(name: str, schema: StructType, *partition_by: str) -> Table:
            return Table.create(
                spark,
                f"{folder}/{name}",
                schema,
                partition_by,
                prefix and f"{prefix}{name}",
            )

        self.facts = create_table("facts", FACTS, EXTRACT_DATE)
        self.dimensions = {
            dimension: create_table(f"{dimension.name}s", dimension.schema)
            for dimension in (VEHICLE_DIMENSION, PLACE_DIMENSION)
        }

    def load(self, extracts: DataFrame) -> None:
        """Load the extracts in date order. Duplicate rows collapse into one fact, counted in `num_rows`.

        Each extract overwrites the fact partition for its date, so loads are idempotent and an
        interrupted run can be retried. A new extract that predates an already loaded one raises
        ValueError, since the dimensions' first-seen dates would be wrong.
        """
        row_counts = materialize_as_parquet(
            count_by(extracts, EXTRACTS.names, NUM_ROWS), "extracts", [EXTRACT_DATE]
        )
        self._require_order(row_counts)
        for date in PeriodIndex(row_counts, EXTRACT_DATE).dates():
            facts = extract = row_counts.filter(F.col(EXTRACT_DATE) == date)
            # Load the dimensions before the facts to preserve referential integrity.
            for dimension, table in self.dimensions.items():
                _insert_new_dimension_rows(dimension, table, extract)
                key_lookup = table.read().drop(dimension.since)
                facts = salted_join(
                    facts, key_lookup, dimension.columns, "inner", key_rows=extract
                )
            self.facts.replace_partitions(
                facts.select(*FACTS.names), expected_rows=extract.count()
            )

    def read(self) -> DataFrame:
        """Return the facts joined to their dimensions, with one row per distinct extract row."""
        joined = facts = self.facts.read()
        for dimension, table in self.dimensions.items():
            joined = salted_join(
                joined, table.read(), [dimension.key], "inner", key_rows=facts
            )
        return joined.select(
            *EXTRACTS.names,
            VEHICLE_DIMENSION.key,
            VEHICLE_DIMENSION.since,
            PLACE_DIMENSION.key,
            PLACE_DIMENSION.since,
            NUM_ROWS,
        )

    def _require_order(self, extracts: DataFrame) -> None:
        loaded_dates = self.facts.read().select(EXTRACT_DATE).distinct()
        new_dates = (
            extracts.select(EXTRACT_DATE)
            .distinct()
            .join(loaded_dates, EXTRACT_DATE, "anti")
        )
        if out_of_order := new_dates.filter(
            F.col(EXTRACT_DATE) < loaded_dates.agg(F.max(EXTRACT_DATE)).scalar()
        ).take(1):
            raise ValueError(
                f"The extract of {out_of_order[0][EXTRACT_DATE]} is older than one that is already loaded"
            )


def _insert_new_dimension_rows(
    dimension: Dimension, table: Table, extract: DataFrame
) -> None:
    existing = table.read()
    incoming = extract.select(
        *dimension.columns, F.col(EXTRACT_DATE).alias(dimension.since)
    ).distinct()
    incoming = incoming.withColumn("_position", F.monotonically_increasing_id())
    # Both sides are unique on the join key, so there is no skew. Without the hint, Spark broadcasts based on compressed size.
    new_rows = null_safe_join(
        incoming,
        existing.select(*dimension.columns).hint("merge"),
        dimension.columns,
        "anti",
    )
    # The join sorts by join key; restore the incoming order so that each task assigns surrogate keys in that order.
    new_rows = new_rows.sortWithinPartitions("_position").drop("_position")
    # Each task generates its own keys above the existing maximum. Facts only use keys read back from the table.
    next_key = (existing.agg(F.max(dimension.key)).first()[0] or 0) + 1
    staged = table.stage(
        new_rows.withColumn(dimension.key, F.monotonically_increasing_id() + next_key)
    )
    if table.read_folders([staged]).isEmpty():
        table.discard(staged)
    else:
        table.commit([staged])
        compact(table, min_folders=MAX_SMALL_FOLDERS)
