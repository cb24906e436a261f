"""Column expressions for parsing, quoting and formatting CSV records.

A quote starts a quoted field only as the field's first character. Inside a quoted field, a doubled quote
is an escaped quote and a single one closes the field. Anywhere else a quote is literal, as in `19" rims`.

`from_csv` requires a fixed column count for all rows and cannot distinguish an empty field from a missing one.
Each input file has its own header, so records are split into arrays instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from plugbook.functions.text import count_occurrences

QUOTE = '"'
_QUOTED_TEXT = '(?:[^"]++|"")*+'


def has_odd_quotes(line: Column) -> Column:
    return count_occurrences(line, QUOTE) % 2 == 1


def ends_in_quotes(
    line: Column, separator: str = ",", starts_in_quotes: bool = False
) -> Column:
    """Return whether `line` ends inside a quoted field, given whether it starts inside one."""
    balanced_pattern = rf'(?:[^"]++|(?<=[^{_escape(separator)}])"|"{_QUOTED_TEXT}")*+'
    pattern = (
        rf'\A{_QUOTED_TEXT}(?:\z|"{balanced_pattern}")'
        if starts_in_quotes
        else rf'\A{balanced_pattern}"'
    )
    return F.when(line.contains(QUOTE), line.rlike(pattern)).otherwise(starts_in_quotes)


def has_well_formed_quotes(line: Column, separator: str = ",") -> Column:
    """Return whether every quoted field in `line` ends with its closing quote."""
    escaped_sep = _escape(separator)
    pattern = (
        rf'\A(?:[^"]++|(?<=[^{escaped_sep}])"|"{_QUOTED_TEXT}"(?![^{escaped_sep}]))*+\z'
    )
    return ~line.contains(QUOTE) | line.rlike(pattern)


def split_records(text: Column, separator: str = ",") -> Column:
    """Split a file's text into non-empty records at line endings outside quoted fields."""
    record_pattern = (
        rf'(?:[^"\r\n]++|(?<=[^{_escape(separator)}\r\n])"|"{_QUOTED_TEXT}"?)++'
    )
    return F.regexp_extract_all(text, F.lit(record_pattern), 0)


def parse_fields(record: Column, separator: str = ",") -> Column:
    """Parse a data record into unquoted fields. Empty fields, quoted or not, become null."""
    return F.transform(
        _split(record, separator), lambda field: F.when(field != "", _unquote(field))
    )


def parse_header(record: Column, separator: str = ",") -> Column:
    """Parse a header record into unquoted column names. Empty names remain empty strings."""
    return F.transform(_split(record, separator), _unquote)


def find_header_positions(header: Column, column_names: Sequence[str]) -> Column:
    """Return the 0-based index of each column in `header`, or null if absent. Duplicate names use the last index."""
    reverse_positions = F.transform(
        F.lit(list(column_names)),
        lambda name: F.array_position(F.reverse(header), name),
    )
    return F.transform(
        reverse_positions,
        lambda position: F.when(position > 0, F.size(header) - position).cast("int"),
    )


def format_record(values: Sequence[Column], separator: str = ",") -> Column:
    """Format `values` as a CSV record with minimal quoting. Nulls become empty fields."""
    needs_quotes_pattern = rf'\A"|[{_escape(separator)}\r\n]'

    def format_field(text: Column) -> Column:
        quoted = F.concat(
            F.lit(QUOTE), F.replace(text, F.lit(QUOTE), F.lit(QUOTE * 2)), F.lit(QUOTE)
        )
        return F.when(text.rlike(needs_quotes_pattern), quoted).otherwise(
            F.coalesce(text, F.lit(""))
        )

    record = F.concat_ws(
        separator, *(format_field(value.cast("string")) for value in values)
    )
    # Quote a single empty field. Otherwise it would be written as a blank line, which is not a record.
    return (
        F.when(record == "", QUOTE * 2).otherwise(record)
        if len(values) == 1
        else record
    )


def _split(record: Column, separator: str) -> Column:
    """Split a record into fields. Fields with embedded quotes keep their enclosing quotes.

    Most records contain no quotes and take a fast path that skips the field regex.
    """
    escaped_sep = _escape(separator)
    simple_quote_pattern = rf'"(?=[^"]*+"{escaped_sep})'
    raw_field_pattern = rf'(?:"{_QUOTED_TEXT}")?+[^{escaped_sep}]*+'
    field_pattern = rf'(?:{simple_quote_pattern})?+((?<=")[^"]*+|{raw_field_pattern})"?{escaped_sep}'
    extracted_fields = F.regexp_extract_all(
        F.concat(record, F.lit(separator)), F.lit(field_pattern), 1
    )
    return F.when(record.contains(QUOTE), extracted_fields).otherwise(
        F.split(record, escaped_sep)
    )


def _escape(separator: str) -> str:
    if len(separator) != 1 or separator.isalnum() or separator in '"\r\n':
        raise ValueError(
            f"The separator must be one punctuation or blank character, not {separator!r}"
        )
    return "\\" + separator


def _unquote(field: Column) -> Column:
    """Strip the enclosing quotes and unescape doubled quotes. Text after the closing quote is left unchanged."""
    unquoted = F.regexp_replace(field, r'(?s)\A"([^"]*+)|"("[^"]*+|.*)', "$1$2")
    return F.when(field.startswith(QUOTE), unquoted).otherwise(field)
