"""String helpers for whitespace handling, substring counting, URI decoding and membership tests."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
WHITE_SPACE_PATTERN = r"\p{IsWhite_Space}"


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null. A single space, "0" and the string "NULL" are preserved."""
    return F.when(text != "", text)


def strip_white_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace from `text`."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def count_occurrences(text: Column, substring: str) -> Column:
    """Count occurrences of `substring` in `text`. Uses byte lengths, so it also works on invalid UTF-8."""
    removed_bytes = F.octet_length(text) - F.octet_length(
        F.replace(text, F.lit(substring))
    )
    return (removed_bytes / len(substring.encode())).cast("int")


def decode_uri(uri: Column) -> Column:
    """Percent-decode a file URI. Unlike in a query string, a plus sign is treated as a literal."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def is_one_of(column: str, values: Iterable[str]) -> Column:
    """Build an IN predicate for thousands of strings, avoiding the per-value JVM calls of `Column.isin`.

    Values are hex-encoded so that quoting rules and variable substitution cannot alter them.
    """
    literals = ", ".join(
        f"CAST(X'{value.encode().hex()}' AS STRING)" for value in values
    )
    return F.expr(f"{column} IN ({literals})") if literals else F.lit(False)
