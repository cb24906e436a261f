"""Read CSV deliveries from a landing zone as lines.

Every non-hidden file under the directory is one delivery, with its URI as the `file_id`. A large delivery
may be split at line boundaries into part files named `<name>.part-<number>`, which are read as one file.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Iterator
from itertools import chain, groupby, islice
from operator import attrgetter
from urllib.parse import unquote

from py4j.java_collections import JavaArray
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugbook.functions.text import decode_uri, is_one_of
from plugbook.settings import LISTING_PARALLELISM_KEY
from plugbook.sources.csv_files import CsvFiles, Dialect, from_lines
from plugbook.sources.folder import (
    STRICT_READ_OPTIONS,
    require_existing_path,
    literal_path,
)
from plugbook.workspace import materialize_as_parquet

PART_SUFFIX_PATTERN = r"\.part-([0-9]{1,6})$"
# Spark's text reader strips line endings without reporting their type. Splitting only on LF preserves every CR.
LF_LINE_SEP_OPTIONS = {"lineSep": "\n"}
# Blocks are ordered by part number, then by byte offset within a part file of up to 8 TiB.
_OFFSET_BITS = 43
_TASKS_PER_CORE = 2
# Opening a file takes about as long as converting this much CSV. With Spark's default of 4 MiB,
# many small deliveries inflate the split size until a large delivery is read by a single task.
_OPEN_COST_BYTES = 128 * 1024
# Larger file listings are materialized to shared storage so that they are not serialized with every job.
_MAX_FILES_IN_A_PLAN = 20_000
_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"


class LandingZone:
    """A snapshot of the deliveries at `path`, a file or directory. Raises an error if the path does not exist.

    `uris` restricts the snapshot to the given files and avoids listing the directory again. For
    `cut_at_cr`, see `Dialect`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        uris: Collection[str] | None = None,
        cut_at_cr: bool = False,
    ) -> None:
        self.spark, self._cut_at_cr = spark, cut_at_cr
        self.path = resolve_source_path(spark, path)
        patterns = [
            literal_path(name)
            for name in ([self.path] if uris is None else map(unquote, uris))
        ]
        options = (
            STRICT_READ_OPTIONS
            | {"recursiveFileLookup": True}
            | ({} if cut_at_cr else LF_LINE_SEP_OPTIONS)
        )
        self._lines = read_lines_with_positions(
            spark, lambda session: session.read.options(**options).text(patterns)
        )

        # Unlike a scan, Spark's file index includes empty files. The file list stays in the JVM.
        input_files = self._lines._jdf.inputFiles()
        self._file_count = len(input_files)
        uri = F.regexp_replace("value", "^([^:]*):///", "$1:/")
        file_id = F.regexp_replace(uri, PART_SUFFIX_PATTERN, "")
        files = _strings_to_dataframe(spark, input_files).select(
            file_id.alias("file_id"), uri.alias("uri")
        )
        self._files = (
            files
            if self._file_count <= _MAX_FILES_IN_A_PLAN
            else materialize_as_parquet(files, "listing")
        )

    def listing(self) -> DataFrame:
        """Return one row per delivery, with its `file_id` and its `name` relative to the landing directory."""
        path = decode_uri(F.col("file_id"))
        prefix = f"{self.path}/"
        name = F.when(
            path.startswith(prefix), F.substr(path, F.lit(len(prefix) + 1))
        ).otherwise(path)
        return self._files.select("file_id", name.alias("name")).distinct()

    def batches(
        self,
        batch_size: int,
        exclude_df: DataFrame,
        include_df: DataFrame | None = None,
    ) -> Iterator[LandingZone]:
        """Yield ordered batches of `batch_size` deliveries that are in `include_df` (default: all) but not `exclude_df`.

        Both DataFrames need a `file_id` column. The joins run once, and the result is fetched incrementally.
        """
        pending = (
            self._files
            if include_df is None
            else self._files.join(include_df, "file_id", "semi")
        )
        pending = pending.join(exclude_df, "file_id", "anti")
        rows = (
            sorted(pending.collect())
            if self._file_count <= batch_size
            else pending.orderBy("file_id").toLocalIterator()
        )
        deliveries = (
            [row.uri for row in parts]
            for _, parts in groupby(rows, attrgetter("file_id"))
        )
        while uris := list(chain.from_iterable(islice(deliveries, batch_size))):
            yield (
                self
                if len(uris) == self._file_count
                else LandingZone(self.spark, self.path, uris, self._cut_at_cr)
            )

    def lines(self, file_ids: Collection[str] | None = None) -> DataFrame:
        """Return the lines of all deliveries, or only those in `file_ids` without opening the other files."""
        return with_line_numbers(
            self._lines
            if file_ids is None
            else self._lines.filter(is_one_of("file_id", file_ids))
        )

    def read(self, dialect: Dialect = Dialect()) -> CsvFiles:
        """Parse the deliveries into CSV records."""
        return from_lines(
            self.lines(), dialect, self._files.select("file_id"), self.lines
        )


def resolve_source_path(spark: SparkSession, path: str) -> str:
    """Return the full path of a source file or directory. Raise ValueError for a file Spark would silently skip."""
    source = require_existing_path(spark, path)
    if source.path.rpartition("/")[2].startswith(("_", ".")) and not source.is_folder():
        raise ValueError(
            f"Rename {path}: Spark takes a file whose name starts with _ or . for hidden"
        )
    return source.path


def read_lines_with_positions(
    spark: SparkSession, read_text: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Return each `line` of a batch or streaming text scan with its `line_end`, `file_id` and a stable `block` ID.

    Spark derives the split size from the number of available cores, which changes if an executor is
    lost or added between two passes. A scan uses the settings of the session that created it, so it is
    created in a copy of `spark` with fixed split settings and returned through a global temp view.
    """
    view_name = f"landing_{uuid.uuid4().hex}"
    text_df = read_text(_session_with_fixed_splits(spark))
    if not text_df.isStreaming:
        _pin_split_size(text_df)
    _with_line_positions(text_df).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add `line_no`, which increases within each block because a single task reads the block sequentially."""
    return lines.withColumn("line_no", F.monotonically_increasing_id())


def _strings_to_dataframe(spark: SparkSession, strings: JavaArray) -> DataFrame:
    values = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(strings)
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(spark._jsparkSession.createDataset(values, encoder).toDF(), spark)


def _session_with_fixed_splits(spark: SparkSession) -> SparkSession:
    cores = spark.sparkContext.defaultParallelism
    defaults = {
        _MIN_PARTITIONS_KEY: _TASKS_PER_CORE * cores,
        "spark.sql.files.openCostInBytes": _OPEN_COST_BYTES,
        LISTING_PARALLELISM_KEY: cores,
    }
    session = spark.newSession()
    for key, value in (defaults | spark.conf.getAll).items():
        # Copy the caller's SQL and Hadoop settings. Application-level settings are already shared.
        if not key.startswith("spark.") or session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def _pin_split_size(text_df: DataFrame) -> None:
    """Pin the split size, which Spark also derives from the input size and would reduce when files are pruned."""
    session = text_df.sparkSession
    sql_conf = session._jsparkSession.sessionState().conf()
    open_cost = sql_conf.filesOpenCostInBytes()
    total_bytes = (
        text_df._jdf.queryExecution().analyzed().stats().sizeInBytes()
        + len(text_df._jdf.inputFiles()) * open_cost
    )
    split_size = min(
        sql_conf.filesMaxPartitionBytes(),
        max(open_cost, total_bytes // int(session.conf.get(_MIN_PARTITIONS_KEY))),
    )
    session.conf.set("spark.sql.files.maxPartitionBytes", split_size)
    session.conf.set(_MIN_PARTITIONS_KEY, 1)


def _with_line_positions(text_df: DataFrame) -> DataFrame:
    uri = F.col("_metadata.file_path")
    file_name = F.col("_metadata.file_name")
    maybe_part_file = file_name.contains(".part-")
    part_number = F.when(
        maybe_part_file,
        F.regexp_extract(file_name, PART_SUFFIX_PATTERN, 1).try_cast("bigint"),
    )
    value, body = F.col("value"), F.col("body")
    ends_in_cr = value.endswith("\r")
    without_cr = F.substr(
        value.cast("binary"), F.lit(1), F.octet_length(value) - 1
    ).cast("string")
    stripped_df = text_df.select(
        F.when(maybe_part_file, F.regexp_replace(uri, PART_SUFFIX_PATTERN, ""))
        .otherwise(uri)
        .alias("file_id"),
        (
            F.shiftleft(F.coalesce(part_number, F.lit(0)), _OFFSET_BITS)
            + F.col("_metadata.file_block_start")
        ).alias("block"),
        F.when(ends_in_cr, without_cr).otherwise(value).alias("body"),
        F.when(ends_in_cr, "\r\n").otherwise("\n").alias("last_end"),
    )

    # Split only valid UTF-8: splitting would replace invalid bytes before validation can detect them.
    lines = F.when(
        body.contains("\r") & F.is_valid_utf8(body), F.split(body, "\r")
    ).otherwise(F.array(body))
    split_df = stripped_df.withColumn("lines", lines).withColumn(
        "last", F.size("lines") - 1
    )
    line_end = F.when(F.col("index") < F.col("last"), "\r").otherwise(F.col("last_end"))
    return split_df.select(
        "*", F.posexplode_outer("lines").alias("index", "line")
    ).select("file_id", "block", "line", line_end.alias("line_end"))
