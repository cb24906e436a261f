"""Build a cleaned copy of the vehicle table for reporting, tracking duplicate counts and repaired columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from plugbook.operators.joins import lookup_join
from plugbook.operators.ranking import count_by
from plugbook.plans.maintenance import COPIES, commit_deduplicated_rows
from plugbook.quality.columns import NON_NEGATIVE_COLUMNS, TEXT_FORMATS
from plugbook.quality.names import (
    NAME_COLUMNS,
    majority_model_by_vin,
    build_spelling_corrections,
)
from plugbook.schema import COLUMNS, VEHICLES
from plugbook.sources.table import Table
from plugbook.workspace import (
    SizedFrame,
    checkpoint_and_measure,
    materialize_as_parquet,
)

REPAIRED_COLUMNS = StructField("repaired_columns", ArrayType(StringType()))
CURATED = StructType([*VEHICLES, COPIES, REPAIRED_COLUMNS])
# Reports group or map by these columns, so a malformed value is worse than a null.
VALIDATED_TEXT_COLUMNS = ("vin", "postal_code", "vehicle_location")
_REPAIRABLE_COLUMNS = tuple(
    name
    for name in COLUMNS
    if name in (*VALIDATED_TEXT_COLUMNS, *NON_NEGATIVE_COLUMNS, *NAME_COLUMNS)
)


def write_curated_table(vehicles: DataFrame, table_path: str) -> Table:
    """Overwrite the table at `table_path` with `curate(vehicles)`, after checking that `copies` sums to the input row count."""
    table = Table.create(vehicles.sparkSession, table_path, CURATED)
    commit_deduplicated_rows(table, curate(vehicles), vehicles.count())
    return table


def curate(vehicles: DataFrame) -> DataFrame:
    """Deduplicate and clean `vehicles`, adding each row's `copies` count and `repaired_columns`.

    Malformed values are set to null. City, make and model are then normalized to their most frequent
    spelling. Finally, a missing model is imputed from the majority model for the same VIN. Duplicate
    rows count once towards these frequencies. Rows that are identical only after cleaning are not merged.
    """
    distinct_df = materialize_as_parquet(
        count_by(vehicles, COLUMNS, COPIES.name), "distinct-vehicles"
    )
    cleaned_df = distinct_df.withColumn(
        "stored", F.struct(*_REPAIRABLE_COLUMNS)
    ).withColumns(
        {
            name: F.when(F.col(name).rlike(TEXT_FORMATS[name]), F.col(name))
            for name in VALIDATED_TEXT_COLUMNS
        }
        | {name: F.when(F.col(name) >= 0, F.col(name)) for name in NON_NEGATIVE_COLUMNS}
    )

    corrections = checkpoint_and_measure(build_spelling_corrections(distinct_df))
    for name in NAME_COLUMNS:
        lookup_df = corrections.frame.filter(F.col("column_name") == name).select(
            F.col("spelling").alias(name), "usual"
        )
        cleaned_df = lookup_join(
            cleaned_df,
            SizedFrame(lookup_df, corrections.rows, corrections.size_bytes),
            [name],
        )
        normalized = F.when(F.col("usual").isNull(), F.col(name)).otherwise(
            F.nullif("usual", F.lit(""))
        )
        cleaned_df = cleaned_df.withColumn(name, normalized).drop("usual")

    models_df = majority_model_by_vin(cleaned_df).select("vin", "filled_model").dropna()
    cleaned_df = lookup_join(cleaned_df, models_df, ["vin"]).withColumn(
        "model", F.coalesce("model", "filled_model")
    )
    changed_columns = [
        F.when(~F.col(name).eqNullSafe(F.col("stored")[name]), name)
        for name in _REPAIRABLE_COLUMNS
    ]
    return cleaned_df.select(
        *COLUMNS,
        COPIES.name,
        F.array_compact(F.array(*changed_columns)).alias(REPAIRED_COLUMNS.name),
    )
