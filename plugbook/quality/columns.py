"""Column-level profiling and validation. Each check scans all values in a single pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plugbook.functions.geo import VALID_POINT
from plugbook.operators.conversion import parse_integer_columns
from plugbook.operators.joins import union_all
from plugbook.operators.ranking import count_by
from plugbook.schema import COLUMNS, INTEGER_COLUMNS
from plugbook.workspace import create_local_frame

# The regex that valid values must match, for each validated string column.
TEXT_FORMATS = {
    "vin": r"\A[A-Z0-9]{10}\z",
    "postal_code": r"\A[0-9]{5}\z",
    "census_tract": r"\A[0-9]{11}\z",
    "vehicle_location": VALID_POINT,
}
NON_NEGATIVE_COLUMNS = ("electric_range", "base_msrp")

PLAIN_INTEGER_PATTERN = r"\A(?:0|-?[1-9][0-9]*+)\z"
LEADING_ZERO_PATTERN = r"\A0[0-9]++\z"
MIN_TYPED_PERCENT = 95


def audit_conversion_loss(raw: DataFrame) -> DataFrame:
    """Count the empty, converted, overflowing and unparsable values per integer column under a lenient load."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(parsed.empty).alias("empty_values"),
            F.count(parsed.value).alias("converted_values"),
            F.count_if(parsed.overflows).alias("overflow_values"),
            F.count_if(parsed.unparsable).alias("unparsable_values"),
        )
        for name, parsed in parse_integer_columns().items()
    ]
    return raw.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def infer_column_types(raw: DataFrame, columns: Sequence[str] = COLUMNS) -> DataFrame:
    """Infer int, bigint or string for each string column, based on all of its values.

    Numbers with a leading zero do not count as integers, so postal codes and similar values stay strings.
    """
    value = F.col("value")
    integer_kind = (
        F.when(_fits_in_bits(value, bits=32), "int")
        .when(_fits_in_bits(value, bits=64), "bigint")
        .otherwise("text")
    )
    kind = (
        F.when(value.rlike(PLAIN_INTEGER_PATTERN), integer_kind)
        .when(value.rlike(LEADING_ZERO_PATTERN), "leading zero")
        .when(value != "", "text")
    )
    unpivoted = raw.unpivot([], list(columns), "column_name", "value").withColumn(
        "kind", kind
    )
    kind_counts = union_all(
        [
            count_by(unpivoted, ["column_name", "kind"], "values"),
            _placeholder_rows(raw, columns),
        ]
    )

    def count_values(*kinds: str) -> Column:
        return F.sum(F.when(F.col("kind").isin(*kinds), F.col("values")).otherwise(0))

    counts = kind_counts.groupBy("column_name").agg(
        count_values("int", "bigint", "leading zero", "text").alias("filled_values"),
        count_values("int").alias("int_values"),
        count_values("int", "bigint").alias("bigint_values"),
        count_values("leading zero").alias("leading_zero_values"),
    )
    threshold = F.col("filled_values") * MIN_TYPED_PERCENT
    suggested_type = (
        F.when(F.col("filled_values") == 0, "string")
        .when(F.col("int_values") * 100 >= threshold, "int")
        .when(F.col("bigint_values") * 100 >= threshold, "bigint")
        .otherwise("string")
    )
    return counts.withColumn("suggested_type", suggested_type)


def profile_columns(vehicles: DataFrame) -> DataFrame:
    """Compute the null count, exact distinct count, min, max and max length of each column.

    Rows are first aggregated by (column, value), so the remaining work is per distinct value.
    """

    def to_value_struct(name: str) -> Column:
        text, number = (
            (F.lit(None), F.col(name))
            if name in INTEGER_COLUMNS
            else (F.col(name), F.lit(None))
        )
        return F.struct(
            text.cast("string").alias("text"), number.cast("bigint").alias("number")
        ).alias(name)

    unpivoted = vehicles.select(*map(to_value_struct, COLUMNS)).unpivot(
        [], list(COLUMNS), "column_name", "value"
    )
    value_counts = count_by(
        unpivoted, ["column_name", "value.text", "value.number"], "occurrences"
    )
    string_value = F.coalesce("text", F.col("number").cast("string"))
    occurrences = F.coalesce("occurrences", F.lit(0))
    return (
        union_all([value_counts, _placeholder_rows(vehicles, COLUMNS)])
        .groupBy("column_name")
        .agg(
            F.sum(occurrences).alias("num_rows"),
            F.sum(F.when(string_value.isNull(), occurrences).otherwise(0)).alias(
                "null_values"
            ),
            F.count(string_value).alias("distinct_values"),
            F.coalesce(F.min("text"), F.min("number").cast("string")).alias(
                "min_value"
            ),
            F.coalesce(F.max("text"), F.max("number").cast("string")).alias(
                "max_value"
            ),
            F.max(F.length(string_value)).alias("max_length"),
        )
    )


def find_format_violations(vehicles: DataFrame) -> DataFrame:
    """Return each distinct value that violates its column's format, with its row count. Nulls are valid."""
    invalid_conditions = {
        name: ~F.col(name).rlike(pattern) for name, pattern in TEXT_FORMATS.items()
    }
    invalid_conditions |= {name: F.col(name) < 0 for name in NON_NEGATIVE_COLUMNS}
    invalid_values = vehicles.select(
        *(
            F.when(is_invalid, F.col(name).cast("string")).alias(name)
            for name, is_invalid in invalid_conditions.items()
        )
    )
    violations = invalid_values.unpivot(
        [], list(invalid_conditions), "column_name", "bad_value"
    ).dropna()
    return count_by(violations, ["column_name", "bad_value"], "num_rows")


def _placeholder_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Create one placeholder row per column, so that every column is listed even for empty input."""
    return create_local_frame(
        df.sparkSession, [(name,) for name in columns], "column_name string"
    )


def _fits_in_bits(integer_string: Column, bits: int) -> Column:
    """Check the signed integer range by string comparison, because a cast that fails on most values is slow."""
    length = F.length(integer_string)
    max_value = str(2 ** (bits - 1) - 1)

    def is_within(limit: str) -> Column:
        return (length < len(limit)) | (
            (length == len(limit)) & (integer_string <= limit)
        )

    return F.when(
        integer_string.startswith("-"), is_within(str(-(2 ** (bits - 1))))
    ).otherwise(is_within(max_value))
