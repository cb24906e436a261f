"""Quality filtering: per-document text metrics and per-host boilerplate line removal."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plugbook.llm.expressions import (
    let,
    expand_struct_once,
    null_to_empty,
    check_column_conflicts,
    text_hash,
)
from plugbook.operators.joins import null_safe_join, lookup_join, union_all
from plugbook.workspace import measure_size, materialize_as_parquet

# In Java regexes, whitespace is the space character plus the characters from tab to carriage return.
WORD_PATTERN = r"\S+"
SYMBOL_PATTERN = "[#*$%&|<>]"
# Must be a power of two, because word windows are hashed by repeatedly doubling their width.
REPEAT_WINDOW_SIZE = 8
_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_RESULT_COLUMNS = (
    "base_failed",
    "kept",
    "n_removed_lines",
    "n_removed_words",
    "depleted",
)


@dataclass(frozen=True)
class QualityRules:
    # Minimum word count, checked both before and after boilerplate removal.
    min_words: int = 20
    # Maximum percentage of a document's words that may fall in repeated windows.
    max_repeat_percent: int = 30
    # A line is removed if it appears in more than this many of a host's documents, regardless of host size.
    max_line_documents: int = 4
    # Short lines can repeat by chance, so they must also appear in more than this fraction of the host's documents.
    max_line_share: float = 0.005
    # A document that loses more than this percentage of its words is marked as depleted.
    max_removed_percent: int = 50
    # Maximum words (runs of letters) and letters in a short line. The letter limit covers scripts without spaces.
    short_line_words: int = 2
    short_line_letters: int = 20

    def depletes(self, word_count: Column, removed_count: Column) -> Column:
        """Return whether removing `removed_count` of `word_count` words leaves too little text."""
        return (removed_count > 0) & (
            (word_count - removed_count < self.min_words)
            | (100 * removed_count > self.max_removed_percent * word_count)
        )


def apply_quality_rules(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    host_col: str = "source",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Evaluate quality rules on `documents` (`doc_id`, `text` and `host_col`) and remove boilerplate lines.

    Returns one row per input row with `doc_id`, the host column, the `carry` columns, and:

    - `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` and `n_repeat_words`, computed on the original text;
    - `base_failed`, true if the text has too few words or too many words in repeated windows;
    - `n_removed_lines`, `n_removed_words`, and the `text` with boilerplate removed;
    - `depleted`, true if the removal leaves too little text, and `kept`, true if neither flag is set.

    Many versions of the same article would count as each other's boilerplate. To keep one version intact,
    a document that would be depleted retains every line for which it has the lowest `doc_id`.

    Null text stays null and, like empty text, fails with all counts zero. Long texts are not
    truncated. A null host is treated as a regular host. Duplicate rows get the same result, other
    columns are ignored, and empty input gives empty output. Raises ValueError if a `carry` column
    conflicts with an output column, `text_hash` or `frequent`. Texts are shuffled only if `text` is used and
    the line numbers to remove are too large to broadcast; heavily duplicated texts are then salted.
    """
    check_column_conflicts(
        carry,
        [
            "doc_id",
            host_col.lower(),
            "text",
            "text_hash",
            "frequent",
            *_METRIC_COLUMNS,
            *_RESULT_COLUMNS,
        ],
    )
    passthrough_cols = ["doc_id", host_col, *carry]
    rows = documents.select(
        *passthrough_cols, "text", text_hash("text").alias("text_hash")
    )
    boilerplate = measure_size(
        materialize_as_parquet(
            _find_boilerplate_lines(rows, rules, host_col), "boilerplate"
        )
    )
    with_metrics = rows.select(
        "*", expand_struct_once(_compute_text_metrics(null_to_empty("text")))
    )
    joined = lookup_join(
        with_metrics, boilerplate, [host_col, "text_hash"], key_rows=rows
    )

    word_count = F.col("n_words").cast("long")
    removed_count = F.coalesce("n_removed_words", F.lit(0))
    base_failed = (word_count < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * word_count
    )
    depleted = rules.depletes(word_count, removed_count)
    return joined.select(
        *passthrough_cols,
        *(F.col(name).cast("long") for name in _METRIC_COLUMNS),
        base_failed.alias("base_failed"),
        (~base_failed & ~depleted).alias("kept"),
        F.coalesce(F.array_size("frequent"), F.lit(0))
        .cast("long")
        .alias("n_removed_lines"),
        removed_count.alias("n_removed_words"),
        depleted.alias("depleted"),
        _remove_lines(F.col("text"), F.col("frequent")).alias("text"),
    )


def _find_boilerplate_lines(
    documents: DataFrame, rules: QualityRules, host_col: str
) -> DataFrame:
    """Return the line numbers to remove (`frequent`) and `n_removed_words` per host and `text_hash` with boilerplate.

    Identical texts are deduplicated first; otherwise a heavily duplicated text would be its own boilerplate.
    Lines are flagged with a join, so a host can have any number of them and array sizes are bounded by text length.
    """
    hashed = documents.select(
        host_col,
        "text_hash",
        "doc_id",
        expand_struct_once(_hash_lines(F.col("text"), rules)),
    )
    line_aggs = [
        F.first(name).alias(name) for name in ("line_hashes", "are_long", "line_words")
    ]
    texts = hashed.groupBy(host_col, "text_hash").agg(
        F.min("doc_id").alias("doc_id"), *line_aggs
    )
    texts = materialize_as_parquet(
        texts.withColumn("n_words", _array_sum(F.col("line_words"))), "line-hashes"
    )
    frequent_lines = measure_size(
        materialize_as_parquet(
            _find_frequent_lines(texts, rules, host_col), "frequent-lines"
        )
    )

    exploded_lines = F.posexplode(F.arrays_zip("line_hashes", "line_words")).alias(
        "number", "line"
    )
    lines = texts.select(host_col, "text_hash", "doc_id", "n_words", exploded_lines)
    lines = lines.withColumn("line_hash", F.col("line.line_hashes")).filter(
        F.col("line_hash").isNotNull()
    )
    line_struct = F.struct(
        "number",
        "line.line_words",
        F.col("doc_id").eqNullSafe(F.col("first_id")).alias("is_first"),
    )
    grouped = lookup_join(
        lines, frequent_lines, [host_col, "line_hash"], "inner"
    ).groupBy(host_col, "text_hash", "n_words")
    lines_by_text = grouped.agg(
        F.sort_array(F.collect_list(line_struct)).alias("lines")
    )

    is_depleted = rules.depletes(
        F.col("n_words"), _array_sum(F.col("lines.line_words"))
    )
    removed_lines = F.when(
        is_depleted, F.filter("lines", lambda line: ~line["is_first"])
    ).otherwise(F.col("lines"))
    removed_count = _array_sum(removed_lines["line_words"]).alias("n_removed_words")
    return lines_by_text.select(
        host_col, "text_hash", removed_lines["number"].alias("frequent"), removed_count
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def _find_frequent_lines(
    texts: DataFrame, rules: QualityRules, host_col: str
) -> DataFrame:
    """Return the host, `line_hash` and `first_id` of each frequent line. A line is short only if all its variants are."""
    long_hashes = F.array_distinct(
        F.array_compact(
            F.zip_with("line_hashes", "are_long", lambda h, is_long: F.when(is_long, h))
        )
    )
    short_hashes = F.array_except(F.array_compact("line_hashes"), long_hashes)
    lines = union_all(
        [
            texts.select(
                host_col,
                "doc_id",
                F.explode(hashes).alias("line_hash"),
                F.lit(is_long).alias("is_long"),
            )
            for hashes, is_long in ((long_hashes, True), (short_hashes, False))
        ]
    )
    line_counts = lines.groupBy(host_col, "line_hash").agg(
        F.count("*").alias("documents"),
        F.max("is_long").alias("is_long"),
        F.min("doc_id").alias("first_id"),
    )
    repeated_lines = materialize_as_parquet(
        line_counts.filter(F.col("documents") > rules.max_line_documents),
        "repeated-lines",
    )
    host_sizes = materialize_as_parquet(
        texts.groupBy(host_col).agg(F.count("*").alias("host_documents")), "host-sizes"
    )
    exceeds_share = F.col("documents") > rules.max_line_share * F.col("host_documents")
    return (
        null_safe_join(repeated_lines, host_sizes, [host_col])
        .filter(F.col("is_long") | exceeds_share)
        .select(host_col, "line_hash", "first_id")
    )


def _hash_lines(text: Column, rules: QualityRules) -> Column:
    """Return a struct of per-line arrays: `line_hashes` (null for lines without letters), `are_long` and `line_words`.

    Lines are normalized to their lowercase letters, so dates, counters and whitespace do not affect the hash.
    """

    def hash_line(line: Column) -> Column:
        return F.when(
            F.trim(line) != "", F.xxhash64(F.lower(F.replace(line, F.lit(" "))))
        )

    def is_long(line: Column) -> Column:
        letter_count = F.length(F.replace(line, F.lit(" ")))
        word_count = F.length(F.trim(line)) - letter_count + 1
        return (letter_count > rules.short_line_letters) | (
            word_count > rules.short_line_words
        )

    def build_line_features(lines: Column) -> Column:
        hashes = F.transform(lines, hash_line)
        are_long = F.transform(lines, is_long)
        word_counts = F.transform(
            F.split(null_to_empty(text), "\n"),
            lambda line: F.regexp_count(line, F.lit(WORD_PATTERN)),
        )
        return F.struct(
            hashes.alias("line_hashes"),
            are_long.alias("are_long"),
            word_counts.alias("line_words"),
        )

    return let(
        F.split(F.regexp_replace(null_to_empty(text), r"[^\p{L}\n]+", " "), "\n"),
        build_line_features,
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_indices, lambda i: F.get(lines, i)), "\n"
        )

    return F.when(text.isNull() | line_numbers.isNull(), text).otherwise(
        let(F.split(text, "\n"), join_remaining_lines)
    )


def _compute_text_metrics(text: Column) -> Column:
    def count_duplicates(lines: Column) -> Column:
        return F.size(lines) - F.size(F.array_distinct(lines))

    def build_metrics(words: Column) -> Column:
        return F.struct(
            F.size(words).alias("n_words"),
            F.length(F.array_join(words, "")).alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOL_PATTERN)).alias("n_symbols"),
            let(
                F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S")),
                count_duplicates,
            ).alias("n_dup_lines"),
            let(_hash_word_windows(words), _count_words_in_repeated_windows)
            .cast("long")
            .alias("n_repeat_words"),
        )

    return let(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), build_metrics)


def _hash_word_windows(words: Column) -> Column:
    def merge_adjacent_windows(windows: Column, width: int) -> Column:
        count = F.greatest(F.size(windows) - width, F.lit(0))
        return F.zip_with(
            F.slice(windows, 1, count),
            F.slice(windows, width + 1, count),
            lambda a, b: F.xxhash64(a, b),
        )

    hashes, width = words, 1
    while width < REPEAT_WINDOW_SIZE:
        hashes, width = (
            let(hashes, lambda windows: merge_adjacent_windows(windows, width)),
            2 * width,
        )
    return hashes


def _count_words_in_repeated_windows(windows: Column) -> Column:
    """Count the words covered by repeated windows. Sorting makes duplicates adjacent, so this is O(n log n)."""

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def has_duplicate(window: Column, index: Column) -> Column:
            prev_hash, next_hash = (
                F.get(sorted_windows, index + offset)["hash"] for offset in (-1, 1)
            )
            return window["hash"].eqNullSafe(prev_hash) | window["hash"].eqNullSafe(
                next_hash
            )

        return F.sort_array(F.filter(sorted_windows, has_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW_SIZE)
            ),
        )
        return F.aggregate(new_word_counts, F.lit(0), lambda acc, x: acc + x)

    indexed_windows = F.transform(
        windows,
        lambda window, start: F.struct(window.alias("hash"), start.alias("start")),
    )
    all_distinct = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(all_distinct, 0).otherwise(
        let(
            let(F.sort_array(indexed_windows), find_repeated_starts),
            count_covered_words,
        )
    )
