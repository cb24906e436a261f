"""Count lines and line endings in a file's text. A line ends with CRLF, LF or a bare CR."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plugbook.functions.csv import QUOTE
from plugbook.functions.text import count_occurrences


def decode_single_byte(content: Column) -> Column:
    """Decode bytes as ISO-8859-1, which never fails, to inspect ASCII characters regardless of encoding."""
    return F.decode(content, "ISO-8859-1")


def count_line_endings(text: Column) -> dict[str, Column]:
    """Count line endings by type."""
    crlf = count_occurrences(text, "\r\n")
    return {
        "crlf": crlf,
        "lf": count_occurrences(text, "\n") - crlf,
        "cr": count_occurrences(text, "\r") - crlf,
    }


def ends_with_newline(text: Column) -> Column:
    return text.endswith("\n") | text.endswith("\r")


def count_lines(text: Column) -> Column:
    """Count physical lines, including empty lines and an unterminated last line."""
    has_unterminated_line = (text != "") & ~ends_with_newline(text)
    return sum(count_line_endings(text).values(), has_unterminated_line.cast("bigint"))


def count_odd_quote_lines(text: Column) -> Column:
    """Count lines with an odd number of quotes by removing quote pairs and counting the remaining quotes."""
    quotes_and_newlines = F.regexp_replace(text, r'[^"\r\n]++', "")
    return count_occurrences(
        F.replace(quotes_and_newlines, F.lit(QUOTE * 2)), QUOTE
    ).cast("bigint")
