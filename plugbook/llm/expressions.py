"""Column expressions shared by multiple operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def to_utf8_bytes(text: Column | str) -> Column:
    """Encode `text` as UTF-8 bytes, treating null as an empty string."""
    return null_to_empty(text).cast("binary")


def text_hash(text: Column | str) -> Column:
    """Return a 64-bit hash of `text` for exact matching, treating null as an empty string."""
    return F.xxhash64(null_to_empty(text))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark would otherwise re-evaluate it at every reference, and for every element inside a lambda.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def expand_struct_once(struct_col: Column) -> Column:
    """Expand a struct into columns so that filter pushdown cannot duplicate and re-evaluate the expression."""
    return F.inline(F.array(struct_col))


def check_column_conflicts(
    passthrough_cols: Iterable[str], reserved_cols: Iterable[str]
) -> None:
    """Raise ValueError if a passthrough column name conflicts with an operator's own columns, ignoring case."""
    if conflicts := {name.lower() for name in passthrough_cols}.intersection(
        reserved_cols
    ):
        raise ValueError(
            f"Rename {sorted(conflicts)} to carry them: the operator has columns of those names"
        )


def lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host from the first `://` up to `/`, `?` or `#`, or an empty string if absent."""
    return lower_ascii(F.regexp_extract(null_to_empty(url), "://([^/?#]*)", 1))


def url_path(url: Column | str) -> Column:
    """Extract the path from the end of the host up to `?` or `#`, or an empty string if absent."""
    return F.regexp_extract(null_to_empty(url), "://[^/?#]*([^?#]*)", 1)
