"""Quarantine records with invalid integers instead of losing the values or failing the load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from plugbook.operators.conversion import (
    empty_fields_to_null,
    parse_integer_columns,
    typed_columns,
)
from plugbook.operators.joins import union_all
from plugbook.schema import RAW_RECORDS
from plugbook.sources.table import BatchMarker, RowCountMismatch, Table

RECORD_ID = RAW_RECORDS["record_id"]
QUARANTINE = StructType(
    [
        *RAW_RECORDS,
        StructField("bad_columns", ArrayType(StringType())),
        StructField("reasons", ArrayType(StringType())),
    ]
)


def load_with_quarantine(
    raw_df: DataFrame, table: Table, quarantine_table: Table, batch_name: str
) -> None:
    """Append valid records to `table`, and records with an invalid integer field to `quarantine_table`.

    Quarantined records keep their original text. Nothing is committed until the two staged writes
    together contain every record. Each table tracks `batch_name`, so a retry only adds what is missing.
    """
    marker = BatchMarker(f"quarantine load {batch_name}")
    if table.has(marker) and quarantine_table.has(marker):
        return

    integers = parse_integer_columns()
    reasons = {
        name: F.when(parsed.overflows, "out of range").when(
            parsed.unparsable, "not a whole number"
        )
        for name, parsed in integers.items()
    }
    is_invalid = F.coalesce(*reasons.values()).isNotNull()
    bad_columns = F.array(
        *(F.when(reason.isNotNull(), name) for name, reason in reasons.items())
    )
    valid_folder = table.stage(
        empty_fields_to_null(raw_df.filter(~is_invalid)).select(
            *typed_columns(integers), RECORD_ID.name
        )
    )
    invalid_folder = quarantine_table.stage(
        raw_df.filter(is_invalid).withColumns(
            {
                "bad_columns": F.array_compact(bad_columns),
                "reasons": F.array_compact(F.array(*reasons.values())),
            }
        )
    )

    _verify_record_ids(
        raw_df,
        union_all(
            [
                table.read_folders([valid_folder], [RECORD_ID]),
                quarantine_table.read_folders([invalid_folder]),
            ]
        ),
    )
    for target, folder in ((quarantine_table, invalid_folder), (table, valid_folder)):
        if target.has(marker):
            target.discard(folder)
        else:
            target.commit([folder], mark=marker)


def read_record_destinations(table: Table, quarantine_table: Table) -> DataFrame:
    """Read both tables and return the `destination` and `bad_columns` of each `record_id`."""
    loaded_df = table.read([RECORD_ID]).dropna(subset=[RECORD_ID.name])
    empty_array = F.array().cast("array<string>")
    return loaded_df.select(
        RECORD_ID.name,
        F.lit("table").alias("destination"),
        empty_array.alias("bad_columns"),
    ).union(
        quarantine_table.read().select(
            RECORD_ID.name, F.lit("quarantine"), "bad_columns"
        )
    )


def _verify_record_ids(source_df: DataFrame, written_df: DataFrame) -> None:
    """Compare the source and written record IDs by count and checksum, which avoids shuffling the rows."""
    signed_id_dfs = [
        df.select(RECORD_ID.name, F.lit(sign).alias("sign"))
        for df, sign in ((source_df, 1), (written_df, -1))
    ]
    missing_count, checksum = (
        union_all(signed_id_dfs)
        .agg(F.sum("sign"), F.bit_xor(F.xxhash64(RECORD_ID.name)))
        .collect()[0]
    )
    if missing_count or checksum:
        raise RowCountMismatch(
            f"The table and the quarantine do not hold the offered records ({missing_count} missing)"
        )
