"""Parse many CSV files at once, mapping each file's columns by its own header.

Spark's CSV reader applies one header to all files, and must read a whole file in one task if a quoted
value may contain a line break. This module instead reads files as lines, in blocks of bounded size:

1. One pass aggregates each block. The block summaries locate each header and identify the blocks
   affected by a quoted line break.
2. In those blocks, only lines that look like record fragments are shuffled and reassembled. A whole block is
   shuffled if a record crosses its boundary, or if a quoted value continues into an unshuffled line.
3. Every other line is already a complete record, and is parsed into fields without a shuffle.

Whether a quote is a literal character depends on all preceding input, which a task cannot see. Each line
is therefore evaluated twice: as if it started outside quotes and inside them. A line either preserves the
quote state, flips it, or forces a state regardless of the previous one. A sequence of lines reduces to its
last forced state plus the flips since, and the same prefix sum propagates the state across blocks and lines.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from plugbook.functions.csv import (
    ends_in_quotes,
    parse_fields,
    has_odd_quotes,
    parse_header,
    find_header_positions,
)
from plugbook.functions.text import count_occurrences
from plugbook.operators.joins import lookup_join, union_all
from plugbook.operators.ranking import first_per_group
from plugbook.schema import COLUMNS, HEADERS
from plugbook.workspace import (
    SizedFrame,
    checkpoint,
    checkpoint_and_measure,
    measure_size,
    materialize_as_parquet,
)

BLOCK = ("file_id", "block")
LINES_PER_BLOCK = 65_536
# Spark cannot store a much longer value, so a file that exceeds this limit is rejected.
MAX_QUOTED_BYTES = 1 << 30
# Above this many blocks with quoted line breaks, pruning by file ID would cost more than it saves.
MAX_NAMED_BLOCKS = 10_000
FILE_COLUMNS = (
    "file_id",
    "num_lines",
    "num_records",
    "continuation_lines",
    "valid_utf8",
    "broken_quoting",
    "overlong_value",
    "header",
)
# Processing routes for a record. Line numbers are only comparable within a route, as each may use a separate scan.
# If several routes yield a first record for a block, the one listed first takes precedence.
_WITH_ITS_BLOCK, _IN_PLACE, _AS_A_PIECE = range(3)
_PLACE = ("block", "route", "line_no")


@dataclass(frozen=True)
class Dialect:
    """CSV format options.

    Lines may end in LF, CRLF or CR, but files are only split across tasks at an LF. Large files
    without any LF need `cut_at_cr`, which also normalises every quoted line break to LF.

    With `quotes_pair_up`, a record continues as long as it has an odd number of quotes, regardless of
    their position. This matches how simple tools count records; use it for audits, not for loads.
    """

    separator: str = ","
    has_header: bool = True
    cut_at_cr: bool = False
    quotes_pair_up: bool = False

    def ends_in_quotes(self, line: Column, starts_in_quotes: bool = False) -> Column:
        if self.quotes_pair_up:
            return has_odd_quotes(line) != starts_in_quotes
        return ends_in_quotes(line, self.separator, starts_in_quotes)

    def looks_complete(self, line: Column) -> Column:
        """Return whether `line` looks like a complete record. A match is certain unless the line starts in quotes."""
        has_all_fields = count_occurrences(line, self.separator) >= len(COLUMNS) - 1
        return has_all_fields & ~has_odd_quotes(line) & ~self.ends_in_quotes(line)


@dataclass(frozen=True)
class CsvFiles:
    """A set of CSV files parsed into records.

    `files` has one row per file: `file_id`, `num_lines`, `num_records` (including the header),
    `continuation_lines` (lines that follow a quoted line break), the flags `valid_utf8`, `broken_quoting`
    and `overlong_value`, and the `header` names (null if the file has no records).

    `records` has one row per data record: `file_id`, `fields`, and the file-level columns
    `header_width`, `positions` (indexes of the vehicle columns) and `readable`.
    Records of a file with a non-null `read_error_message` may be truncated or merged, and must not be used.
    """

    files: DataFrame
    records: DataFrame
    dialect: Dialect


def read_error_message() -> Column:
    """Return the reason a file in `CsvFiles.files` cannot be parsed into records, or null if it is readable."""
    return (
        F.when(~F.col("valid_utf8"), "the file is not valid UTF-8")
        .when(F.col("broken_quoting"), "a quote is never closed")
        .when(
            F.col("overlong_value"),
            f"a quoted value is longer than the limit of {MAX_QUOTED_BYTES} bytes",
        )
    )


def columns_by_name() -> list[Column]:
    """Return the vehicle columns of `CsvFiles.records` as strings, mapped by each file's header."""
    return [
        F.expr(f"get(fields, positions[{index}]) AS {name}")
        for index, name in enumerate(COLUMNS)
    ]


def columns_by_position() -> list[Column]:
    """Return the vehicle columns of `CsvFiles.records` as strings, mapped by position in the table schema."""
    return [
        F.expr(f"get(fields, {index}) AS {name}") for index, name in enumerate(COLUMNS)
    ]


def header_binding_columns(header: Column) -> list[Column]:
    """Return the `header_width` and `positions` columns used to map a file's fields by its header."""
    return [
        F.size(header).alias("header_width"),
        find_header_positions(header, HEADERS).alias("positions"),
    ]


def with_block_ids(numbered_lines: DataFrame) -> DataFrame:
    """Add a `block` column. `line_no` must be unique and increasing within each file."""
    return numbered_lines.withColumn(
        "block", F.col("line_no") - F.pmod("line_no", F.lit(LINES_PER_BLOCK))
    )


def from_lines(
    lines: DataFrame,
    dialect: Dialect = Dialect(),
    file_ids: DataFrame | None = None,
    lines_of: Callable[[Collection[str]], DataFrame] | None = None,
) -> CsvFiles:
    """Parse CSV files from a DataFrame of lines with columns `file_id`, `block`, `line_no` and `line`.

    A file's content is its lines ordered by (block, line_no); line_no must be unique within a block.
    Lines end in LF unless an optional `line_end` column specifies otherwise.

    `file_ids` can list additional files that have no lines. `lines_of` reads only the given files, with
    the same blocks; if provided, the multiline pass skips files without quoted line breaks.
    """
    blocks = checkpoint(_summarise_blocks(lines, dialect))
    partial_stats = [_file_stats_from_blocks(blocks, dialect)] + (
        [] if file_ids is None else [file_ids]
    )

    states = blocks.filter("has_breaks").select(
        *BLOCK, "block_in_quotes", "open_block", "runs_away", "moves_whole"
    )
    multiline_blocks = measure_size(states)
    if multiline_blocks.rows:
        affected_lines = lines
        if lines_of and multiline_blocks.rows <= MAX_NAMED_BLOCKS:
            affected_lines = lines_of(
                {
                    row.file_id
                    for row in multiline_blocks.frame.select("file_id").collect()
                }
            )
        fragments, multiline_blocks = _select_record_fragments(
            affected_lines, multiline_blocks, dialect
        )
        assembled_records = _assemble_multiline_records(fragments)
        partial_stats.append(_file_stats_from_records(assembled_records))
        flagged_lines = lookup_join(
            lines, multiline_blocks.select(*BLOCK, "moves_whole"), BLOCK
        )
        unshuffled_lines = flagged_lines.filter(
            F.when(F.col("moves_whole").isNull(), True).otherwise(
                ~_needs_shuffle(dialect)
            )
        )
        records = union_all(
            [_one_record_per_line(unshuffled_lines, _IN_PLACE), assembled_records]
        )
    else:
        records = _one_record_per_line(lines, _IN_PLACE)

    files = checkpoint_and_measure(_summarise_files(union_all(partial_stats), dialect))
    return CsvFiles(
        files.frame.select(*FILE_COLUMNS),
        _parse_data_records(records, files, dialect),
        dialect,
    )


def extract_headers(lines: DataFrame, dialect: Dialect = Dialect()) -> DataFrame:
    """Return the `header` of each `file_id` that has one, in a single pass unless a header spans lines."""
    non_empty_lines = lines.filter(F.col("line") != "")
    first_lines = checkpoint(
        first_per_group(non_empty_lines, ["file_id"], ["block", "line_no"])
    )
    is_multiline = dialect.ends_in_quotes(F.col("line"))
    header_names = parse_header(F.col("line"), dialect.separator)
    headers = first_lines.filter(~is_multiline).select(
        "file_id", header_names.alias("header")
    )

    multiline_header_files = measure_size(
        first_lines.filter(is_multiline).select("file_id")
    )
    if not multiline_header_files.rows:
        return headers
    parsed = from_lines(
        lookup_join(lines, multiline_header_files, ["file_id"], "semi"), dialect
    )
    return headers.unionByName(parsed.files.select("file_id", "header"))


def _with_quote_transitions(lines: DataFrame, dialect: Dialect) -> DataFrame:
    """Add whether each line `opens` a quoted value or `stays` inside one, and the derived `forced` and `flips`."""
    line = F.col("line")
    opens = F.col("opens")
    stays = F.col("stays")
    df = lines.withColumns(
        {
            "opens": dialect.ends_in_quotes(line),
            "stays": dialect.ends_in_quotes(line, True),
        }
    )
    return df.withColumns(
        {"forced": F.when(opens == stays, opens), "flips": (opens & ~stays).cast("int")}
    )


def _with_quote_states(
    transitions: DataFrame, window: WindowSpec, initial_state: Column
) -> DataFrame:
    """Add `starts_in_quotes` and `ends_in_quotes` to lines or blocks, from their `forced` state and later `flips`."""
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    forced = F.col("forced").cast("int")
    flips_before = F.col("flips_before")
    last_forced = F.last(forced - flips_before, ignorenulls=True).over(preceding_window)
    return (
        transitions.withColumn(
            "flips_before", F.coalesce(F.sum("flips").over(preceding_window), F.lit(0))
        )
        .withColumn(
            "state", F.coalesce(last_forced, initial_state.cast("int")) + flips_before
        )
        .withColumn("starts_in_quotes", F.col("state") % 2 == 1)
        .withColumn(
            "ends_in_quotes", (F.coalesce(forced, "state") + F.col("flips")) % 2 == 1
        )
    )


def _summarise_blocks(lines: DataFrame, dialect: Dialect) -> DataFrame:
    """Aggregate to one row per block. A block that starts in quotes continues the last record of its `open_block`."""
    line, line_no = F.col("line"), F.col("line_no")
    non_empty_line_no = F.when(line != "", line_no)
    forcing_line_no = F.when(F.col("forced").isNotNull(), line_no)
    blocks = (
        _with_quote_transitions(lines, dialect)
        .groupBy(*BLOCK)
        .agg(
            F.count("*").alias("num_lines"),
            F.count(non_empty_line_no).alias("filled_lines"),
            F.sum(F.octet_length(line)).alias("num_bytes"),
            F.bool_and(F.is_valid_utf8(line)).alias("valid_utf8"),
            F.min(non_empty_line_no).alias("first_line_no"),
            F.min_by(line, non_empty_line_no).alias("first_line"),
            F.bool_or("opens").alias("opens"),
            F.bool_and("stays").alias("stays"),
            F.max_by("forced", forcing_line_no).alias("forced"),
            F.max(forcing_line_no).alias("forced_at"),
            F.collect_list(F.when(F.col("flips") == 1, line_no)).alias("flips"),
        )
    )
    later_flips = F.filter(
        "flips", lambda x: F.col("forced_at").isNull() | (x > F.col("forced_at"))
    )
    file_window = Window.partitionBy("file_id")
    ordered_window = file_window.orderBy("block")
    blocks = _with_quote_states(
        blocks.withColumn("flips", F.size(later_flips)), ordered_window, F.lit(False)
    )

    is_inside_record = F.col("starts_in_quotes") & F.col("stays")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn(
        "open_block",
        F.max(F.when(~is_inside_record, F.col("block"))).over(preceding_window),
    )
    bytes_in_quotes = F.when(is_inside_record, F.col("num_bytes")).otherwise(0)
    blocks = blocks.withColumn(
        "quoted_bytes",
        F.sum(bytes_in_quotes).over(Window.partitionBy("file_id", "open_block")),
    )
    has_unclosed_quote = F.max_by("ends_in_quotes", "block").over(file_window)
    exceeds_size_limit = F.max("quoted_bytes").over(file_window) > MAX_QUOTED_BYTES
    return blocks.withColumns(
        {
            "block_in_quotes": F.col("starts_in_quotes"),
            "has_breaks": F.col("starts_in_quotes") | F.col("opens"),
            "broken_quoting": has_unclosed_quote,
            "overlong_value": exceeds_size_limit & ~has_unclosed_quote,
            "runs_away": has_unclosed_quote | exceeds_size_limit,
            "moves_whole": F.col("starts_in_quotes") | F.col("ends_in_quotes"),
        }
    )


def _one_record_per_line(lines: DataFrame, route: Column | int) -> DataFrame:
    non_empty_lines = lines.filter(F.col("line") != "")
    return non_empty_lines.select(
        *BLOCK, F.lit(route).alias("route"), "line_no", F.col("line").alias("record")
    )


def _needs_shuffle(dialect: Dialect) -> Column:
    """Return whether a line in a block with quoted line breaks must be shuffled."""
    return F.col("moves_whole") | ~dialect.looks_complete(F.col("line"))


def _select_record_fragments(
    lines: DataFrame, multiline_blocks: SizedFrame, dialect: Dialect
) -> tuple[DataFrame, SizedFrame]:
    """Return a superset of the lines that are record fragments, and `multiline_blocks` with the final `moves_whole`.

    A line that looks complete leaves no quote open. Quote states computed without such lines are therefore
    exact, provided that every line ending in quotes is immediately followed by another shuffled line.
    """
    fragments = _mark_pieces(lines, multiline_blocks, dialect)
    truncated = fragments.filter("is_cut_short").select(
        *BLOCK, F.lit(True).alias("is_misjudged")
    )
    if truncated.isEmpty():
        return fragments, multiline_blocks

    updated_blocks = lookup_join(multiline_blocks.frame, truncated.distinct(), BLOCK)
    updated_blocks = materialize_as_parquet(
        updated_blocks.withColumn(
            "moves_whole", F.coalesce("is_misjudged", "moves_whole")
        ),
        "blocks",
    )
    misclassified = measure_size(updated_blocks.filter("is_misjudged"))
    fragments = union_all(
        [
            lookup_join(fragments, misclassified, BLOCK, "anti"),
            _mark_pieces(lines, misclassified, dialect),
        ]
    )
    return fragments, measure_size(updated_blocks)


def _mark_pieces(lines: DataFrame, blocks: SizedFrame, dialect: Dialect) -> DataFrame:
    """Return the shuffled lines of `blocks`, checkpointed with their quote states and record keys.

    A record is keyed by the block it starts in and the number of later records that start in that block.
    The count is 0 for a record that continues into later blocks, so those blocks can derive the same key.
    """
    block_window = Window.partitionBy(*BLOCK)
    ordered_window = block_window.orderBy("line_no")
    is_continuation = F.col("starts_in_quotes")
    has_open_quote = F.col("ends_in_quotes")
    shuffle_whole_block = F.col("moves_whole")
    start_count = F.count_if(~is_continuation)
    line_no_delta = F.lead("line_no").over(ordered_window) - F.col("line_no")
    shuffled_lines = lookup_join(lines, blocks, BLOCK, "inner").filter(
        _needs_shuffle(dialect)
    )
    annotated = _with_quote_states(
        _with_quote_transitions(shuffled_lines, dialect),
        ordered_window,
        F.col("block_in_quotes"),
    ).withColumns(
        {
            "starts_so_far": start_count.over(ordered_window),
            "starts": start_count.over(block_window),
            "step": line_no_delta,
        }
    )
    starts_in_block = F.col("starts_so_far") > 0
    line_end = F.col("line_end") if "line_end" in lines.columns else F.lit("\n")
    return checkpoint(
        annotated.select(
            *BLOCK,
            F.when(shuffle_whole_block, _WITH_ITS_BLOCK)
            .otherwise(_AS_A_PIECE)
            .alias("route"),
            "line_no",
            F.when(has_open_quote, F.concat("line", line_end))
            .otherwise(F.col("line"))
            .alias("line"),
            F.when(starts_in_block, F.col("block"))
            .otherwise(F.col("open_block"))
            .alias("first_block"),
            F.when(starts_in_block, F.col("starts") - F.col("starts_so_far"))
            .otherwise(0)
            .alias("later_starts"),
            (F.col("line") != "").alias("is_filled"),
            (
                has_open_quote & ~shuffle_whole_block & ~F.col("step").eqNullSafe(1)
            ).alias("is_cut_short"),
            is_continuation,
            has_open_quote,
            "runs_away",
        )
    )


def _assemble_multiline_records(fragments: DataFrame) -> DataFrame:
    """Assemble shuffled lines into records, counting `continuation_lines` and the non-empty ones (`filled_lines`)."""
    is_continuation = F.col("starts_in_quotes")
    has_open_quote = F.col("ends_in_quotes")
    # An unclosed or overlong quoted value could span the rest of a file. Such files are rejected, so skip reassembly.
    fragment = F.when(
        ~(is_continuation & F.col("runs_away")), F.struct(*_PLACE, "line")
    )
    grouped = (
        fragments.filter(is_continuation | has_open_quote)
        .groupBy("file_id", "first_block", "later_starts")
        .agg(
            F.sort_array(F.collect_list(fragment)).alias("pieces"),
            F.count_if(is_continuation).alias("continuation_lines"),
            F.count_if(is_continuation & F.col("is_filled")).alias("filled_lines"),
        )
    )
    sorted_fragments = F.col("pieces")
    multiline_records = grouped.select(
        "file_id",
        *(sorted_fragments[0][name].alias(name) for name in _PLACE),
        F.array_join(sorted_fragments["line"], "").alias("record"),
        "continuation_lines",
        "filled_lines",
    )
    return union_all(
        [
            _one_record_per_line(
                fragments.filter(~is_continuation & ~has_open_quote), F.col("route")
            ),
            multiline_records,
        ]
    )


def _file_stats_from_blocks(blocks: DataFrame, dialect: Dialect) -> DataFrame:
    """Return partial file statistics per block, counting every non-empty line as a record."""
    line = F.col("first_line")
    line_no = F.col("first_line_no")
    first_line = F.struct(
        "block",
        F.lit(_IN_PLACE).alias("route"),
        line_no.alias("line_no"),
        line.alias("record"),
    )
    is_complete_record = line.isNotNull() & (
        ~F.col("has_breaks") | dialect.looks_complete(line)
    )
    return blocks.withColumns(
        {
            "num_records": F.col("filled_lines"),
            "continuation_lines": F.lit(0),
            "first_record": F.when(is_complete_record, first_line),
        }
    )


def _file_stats_from_records(records: DataFrame) -> DataFrame:
    """Return partial file statistics per assembled record, subtracting continuation lines counted as records."""
    first_record = F.struct(*_PLACE, "record").alias("first_record")
    return records.select(
        "file_id",
        "continuation_lines",
        (-F.col("filled_lines")).alias("num_records"),
        first_record,
    )


def _summarise_files(parts: DataFrame, dialect: Dialect) -> DataFrame:
    """Aggregate partial statistics to one row per file. Values missing from a partial row are null."""
    count_columns = ("num_lines", "num_records", "continuation_lines")
    files = parts.groupBy("file_id").agg(
        *(
            F.coalesce(F.sum(column), F.lit(0)).alias(column)
            for column in count_columns
        ),
        F.coalesce(F.bool_and("valid_utf8"), F.lit(True)).alias("valid_utf8"),
        *(
            F.coalesce(F.bool_or(flag), F.lit(False)).alias(flag)
            for flag in ("broken_quoting", "overlong_value")
        ),
        F.min("first_record").alias("first_record"),
    )
    files_with_headers = files.withColumns(
        {
            "header": parse_header(F.col("first_record.record"), dialect.separator),
            "header_place": F.col("first_record").dropFields("record"),
            "readable": read_error_message().isNull(),
        }
    )
    return files_with_headers.drop("first_record").select(
        "*", *header_binding_columns(F.col("header"))
    )


def _parse_data_records(
    records: DataFrame, files: SizedFrame, dialect: Dialect
) -> DataFrame:
    file_columns = ["header_width", "positions", "readable"]
    joined = lookup_join(
        records,
        files.select("file_id", "header_place", *file_columns),
        ["file_id"],
        "inner",
    )
    if dialect.has_header:
        joined = joined.filter(F.struct(*_PLACE) != F.col("header_place"))
    fields = parse_fields(F.col("record"), dialect.separator)
    return joined.select("file_id", fields.alias("fields"), *file_columns)
