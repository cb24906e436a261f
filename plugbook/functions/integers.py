"""Parse strings as integers, distinguishing unparsable values from overflow.

Spark's casts cannot do this on their own: `cast` raises in both cases and `try_cast` returns null in both.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from plugbook.functions.text import WHITE_SPACE_PATTERN, strip_white_space

STRICT_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
LENIENT_INTEGER_PATTERN = (
    rf"\A{WHITE_SPACE_PATTERN}*+[+-]?[0-9]++(?:_[0-9]++)*+{WHITE_SPACE_PATTERN}*+\z"
)


class ParsedInteger(NamedTuple):
    """A parsed integer value, with flags that give the reason when it is null. The flags are never null."""

    value: Column
    empty: Column
    unparsable: Column
    overflows: Column


def parse_integer(
    text: Column, data_type: DataType, strict: bool = False
) -> ParsedInteger:
    """Parse `text` as an integer of `data_type`.

    Strict mode accepts an optional sign followed by the digits 0-9. Lenient mode also accepts
    surrounding whitespace and single underscores between digits, as in " +1_000 ".
    """
    digits = F.when(text.rlike(STRICT_INTEGER_PATTERN), text)
    if not strict:
        digits = digits.when(
            text.rlike(LENIENT_INTEGER_PATTERN),
            F.replace(strip_white_space(text), F.lit("_")),
        )
    value = digits.try_cast(data_type)
    is_empty = text.isNull() | (text == "")
    return ParsedInteger(
        value=value,
        empty=is_empty,
        unparsable=value.isNull() & ~is_empty & digits.isNull(),
        overflows=value.isNull() & digits.isNotNull(),
    )
