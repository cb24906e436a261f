"""Convert raw string columns to the typed vehicle schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plugbook.functions.integers import ParsedInteger, parse_integer
from plugbook.functions.text import empty_to_null
from plugbook.schema import COLUMNS, FIELDS, INTEGER_COLUMNS


def map_headers(raw_df: DataFrame) -> DataFrame:
    """Select, rename and order the vehicle columns of a DataFrame whose column names are CSV headers.

    Headers must match exactly, and the last occurrence of a duplicate is used. Missing headers
    produce null columns, and unknown headers are dropped.
    """
    # Positional names avoid Spark's case-insensitive and dotted name resolution.
    positional_names = {
        header: f"_{position}" for position, header in enumerate(raw_df.columns)
    }
    positional_df = raw_df.toDF(
        *(f"_{position}" for position in range(len(raw_df.columns)))
    )
    mapped_columns = {
        field.name: F.col(positional_names[field.header])
        for field in FIELDS
        if field.header in positional_names
    }
    return positional_df.select(
        *(
            mapped_columns.get(name, F.lit(None)).cast("string").alias(name)
            for name in COLUMNS
        )
    )


def empty_fields_to_null(raw_df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every vehicle column."""
    return raw_df.withColumns({name: empty_to_null(F.col(name)) for name in COLUMNS})


def parse_integer_columns(strict: bool = False) -> dict[str, ParsedInteger]:
    """Parse each integer column from the string column of the same name."""
    return {
        name: parse_integer(F.col(name), data_type, strict)
        for name, data_type in INTEGER_COLUMNS.items()
    }


def typed_columns(parsed_integers: dict[str, ParsedInteger]) -> list[Column]:
    """Return the typed vehicle columns in schema order. String columns pass through unchanged."""
    return [
        (
            parsed_integers[name].value.alias(name)
            if name in parsed_integers
            else F.col(name)
        )
        for name in COLUMNS
    ]


def first_conversion_error(
    parsed_integers: dict[str, ParsedInteger], strict: bool = False
) -> Column:
    """Return the error message for the first integer field that would fail a load, or null.

    Overflow is always an error. Unparsable text is an error only in strict mode.
    """
    errors = []
    for name, parsed in parsed_integers.items():
        errors.append(
            F.when(
                parsed.overflows,
                F.concat(F.lit(f"{name} is out of range: "), F.col(name)),
            )
        )
        if strict:
            errors.append(
                F.when(
                    parsed.unparsable,
                    F.concat(F.lit(f"{name} is not an integer: "), F.col(name)),
                )
            )
    return F.coalesce(*errors)


def convert_leniently(raw_df: DataFrame) -> DataFrame:
    """Cast the vehicle columns to their types, preserving all rows and any extra columns.

    Empty fields, unparsable numbers and out-of-range numbers become null. The added `overflow`
    column flags rows with an out-of-range number, which would fail a load.
    """
    parsed_integers = parse_integer_columns()
    extra_columns = [name for name in raw_df.columns if name not in COLUMNS]
    has_overflow = F.greatest(
        *(parsed.overflows for parsed in parsed_integers.values())
    )
    return empty_fields_to_null(raw_df).select(
        *extra_columns, *typed_columns(parsed_integers), has_overflow.alias("overflow")
    )
