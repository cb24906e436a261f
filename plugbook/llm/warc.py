"""Read and write web archives (WARC 1.1) with payload deduplication."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plugbook.llm.arrays import slice_batches
from plugbook.llm.expressions import null_to_empty
from plugbook.llm.tasks import map_batches
from plugbook.operators.joins import lookup_join
from plugbook.sources.folder import Folder, require_existing_path, literal_path
from plugbook.workspace import measure_size, materialize_as_parquet

RESPONSE, REVISIT = "response", "revisit"
# The standard WARC profile URI for a revisit of an unchanged payload.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# Below this size, a payload takes less space than the revisit headers that would reference it.
MIN_REVISIT_BYTES = 100
# Each archive is read by a single task, which holds the compressed file in memory.
ARCHIVE_BYTES = 256 * 1024 * 1024

# Spark rolls output files by row count, so each output row gets an equal share of the archive size limit.
_ROWS_PER_ARCHIVE = 256
_RECORD_SCHEMA = "headers map<string, string>, payload binary"
_BATCH_BYTES = 1 << 22
_HTTP_HEADER_TEMPLATE = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: %d\r\n\r\n"
)
_HEADER_END = re.compile(rb"\r?\n\r?\n")


def write_archives(
    captures_df: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write `captures_df` (`page_id`, `url`, binary `payload`) as `.warc.gz` files in a new `output_dir`.

    Only headers are shuffled by payload digest. Among identical payloads of at least
    `min_revisit_bytes`, the one with the lowest `page_id` is written as a response and the rest as
    revisits that reference it. All headers are regenerated, and each record is a separate gzip
    member. A file holds at most `archive_bytes` plus one record. Files are written through Spark's
    commit protocol, so task retries leave no duplicates.

    A null payload is written as empty, and long payloads are not truncated. A null URL is written as
    `about:blank`, and whitespace in URLs is percent-encoded. A null id is omitted from the record
    and sorts last. Duplicate rows produce duplicate records, other columns are ignored, and empty
    input produces no records.
    """
    payload = F.coalesce("payload", F.lit(b""))
    records_df = captures_df.select(
        F.col("page_id").cast("long"),
        _escape_target_uri(F.col("url")).alias("uri"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    page_key = F.struct(F.col("page_id").isNull().alias("unnamed"), "page_id", "uri")
    by_digest = records_df.filter(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    originals_df = by_digest.agg(
        F.min(page_key).alias("original"), F.count("*").alias("copies")
    ).filter(F.col("copies") > 1)
    resolved_df = lookup_join(
        records_df,
        measure_size(materialize_as_parquet(originals_df.drop("copies"), "originals")),
        ["digest"],
    )

    is_revisit = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(page_key)
    compress = partial(_compress_records, max(archive_bytes // _ROWS_PER_ARCHIVE, 64))
    members_df = map_batches(
        resolved_df.select(_serialize_record(is_revisit).alias("record")),
        compress,
        "member binary",
    )
    # The text writer copies bytes verbatim, and its line separator restores the zero byte that `_compress_records` strips.
    writer = members_df.select(F.col("member").cast("string")).write.option(
        "maxRecordsPerFile", _ROWS_PER_ARCHIVE
    )
    writer.text(output_dir, compression="none", lineSep="\0")
    output_folder = Folder(captures_df.sparkSession, output_dir)
    for name in output_folder.children("."):
        if name.endswith(".txt"):
            output_folder.rename(name, f"{name.removesuffix('.txt')}.warc.gz")


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the response and revisit records from the plain or gzipped WARC files in `input_dir`.

    Returns `page_id`, `url`, `record_id`, `record_type`, `declared_digest` and `payload`, which is
    null for revisits. Other record types are skipped. A corrupt archive fails the job with an error
    naming the file, and a missing directory raises FileNotFoundError.
    """
    path = literal_path(require_existing_path(spark, input_dir).path)
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    records_df = map_batches(
        files_df.select("path", "content"), _parse_archives, _RECORD_SCHEMA
    )
    headers = F.col("headers")
    return records_df.select(
        headers["page-id"].try_cast("long").alias("page_id"),
        headers["warc-target-uri"].alias("url"),
        headers["warc-record-id"].alias("record_id"),
        headers["warc-type"].alias("record_type"),
        headers["warc-payload-digest"].alias("declared_digest"),
        "payload",
    )


def resolve_revisits(records_df: DataFrame, with_payload: bool = True) -> DataFrame:
    """Join each revisit in the output of `read_archives` to the response with the same payload digest.

    Returns `page_id`, `url`, `record_id`, `record_type`, `refers_to` (for a revisit, the lowest page
    id among matching responses), `payload_bytes` and `payload_digest` (SHA-256), both computed from
    the stored bytes, and optionally `payload`. The reference and payload columns are null for a
    revisit with no matching response. Each input record, including duplicates, produces one row.
    """
    payload_cols = ["payload_bytes", "payload_digest", *["payload"] * with_payload]
    metadata_cols = ["page_id", "url", "record_id", "record_type"]
    enriched_df = records_df.withColumns(
        {
            "payload_bytes": F.length("payload").cast("long"),
            "payload_digest": F.sha2("payload", 256),
        }
    )
    materialized_df = materialize_as_parquet(
        enriched_df.select(*metadata_cols, "declared_digest", *payload_cols), "records"
    )
    responses_df = materialized_df.filter(F.col("record_type") == RESPONSE)
    revisits_df = materialized_df.filter(F.col("record_type") == REVISIT).select(
        *metadata_cols, "declared_digest"
    )

    revisit_digests_df = revisits_df.select("declared_digest").distinct()
    originals = responses_df.join(
        revisit_digests_df, "declared_digest", "semi"
    ).groupBy("declared_digest")
    originals = originals.agg(
        F.min("page_id").alias("refers_to"),
        *(F.first(name).alias(name) for name in payload_cols),
    )
    resolved_df = lookup_join(revisits_df, originals, ["declared_digest"])
    return (
        responses_df.withColumn("refers_to", F.lit(None).cast("long"))
        .unionByName(resolved_df)
        .select(*metadata_cols, "refers_to", *payload_cols)
    )


def deduplicate_archives(spark: SparkSession, source: str, target: str) -> None:
    """Rewrite the archives in `source`, e.g. from several crawls, to `target` with payloads deduplicated.

    Raises ValueError before writing any output if a revisit has no matching response in `source`.
    """
    captures_df = resolve_revisits(read_archives(spark, source))
    if (
        dangling := captures_df.filter(F.col("payload_bytes").isNull())
        .select("record_id")
        .first()
    ):
        raise ValueError(
            f"The revisit {dangling.record_id} has no response in {source}"
        )
    write_archives(captures_df, target)


def _escape_target_uri(url: Column) -> Column:
    """Percent-encode whitespace so that a line break in a URL cannot inject a header."""
    for char in " \t\r\n":
        url = F.replace(url, F.lit(char), F.lit(f"%{ord(char):02X}"))
    return F.coalesce(F.nullif(url, F.lit("")), F.lit("about:blank"))


def _make_record_id(page_id: Column, uri: Column, date: Column) -> Column:
    """Derive a version 8 UUID from the record's content, so a revisit can compute its response's id without a lookup."""
    digest = F.sha2(
        F.concat_ws(" ", date, null_to_empty(page_id.cast("string")), uri, "digest"),
        256,
    )
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _serialize_record(is_revisit: Column) -> Column:
    date = F.lit(datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))
    http_header = F.format_string(_HTTP_HEADER_TEMPLATE, F.length("payload"))
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    original = F.col("original")
    headers = {
        "WARC-Type": F.when(is_revisit, REVISIT).otherwise(RESPONSE),
        "WARC-Record-ID": _make_record_id(F.col("page_id"), F.col("uri"), date),
        "WARC-Date": date,
        "WARC-Target-URI": F.col("uri"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": F.when(
            is_revisit, _make_record_id(original["page_id"], original["uri"], date)
        ),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, original["uri"]),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        "Page-ID": F.col("page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header) + F.length(body),
    }
    header_lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in headers.items()
    )
    header_block = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), *header_lines, F.lit(""), http_header
    )
    return F.concat(header_block.cast("binary"), body, F.lit(b"\r\n\r\n"))


def _compress_records(
    row_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Gzip each record and pack the members into rows of up to `row_bytes`.

    An oversized member is followed by padding rows of empty members, so the row count still bounds the file size.
    """
    empty_member = gzip.compress(b"", mtime=0)

    def pack_rows(records: list[bytes]) -> Iterator[bytes]:
        row = bytearray()
        for record in records:
            # A member ends with the high byte of its size. At 16 MiB or more, an empty member supplies the trailing zero.
            member = gzip.compress(record, compresslevel=4, mtime=0)
            member += empty_member if member[-1] else b""
            if row and len(row) + len(member) > row_bytes:
                yield bytes(row)
                row.clear()
            row += member
        yield bytes(row)

    def add_padding_rows(row: bytes) -> list[bytes]:
        return [
            row,
            *[empty_member]
            * ((len(row) - len(empty_member) - 1) // (row_bytes - len(empty_member))),
        ]

    for batch in slice_batches(batches, "record", _BATCH_BYTES):
        output_rows = [
            output_row[:-1]
            for row in pack_rows(batch["record"].to_pylist())
            for output_row in add_padding_rows(row)
        ]
        yield pa.record_batch({"member": pa.array(output_rows, pa.binary())})


def _parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def to_record_batch(records: list[tuple]) -> pa.RecordBatch:
        headers, payloads = zip(*records)
        headers_array = pa.array(
            [list(fields.items()) for fields in headers],
            pa.map_(pa.string(), pa.string()),
        )
        return pa.record_batch(
            {"headers": headers_array, "payload": pa.array(payloads, pa.binary())}
        )

    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
            pending, pending_bytes = [], 0
            try:
                for headers, payload in _iter_records(
                    gzip.GzipFile(fileobj=stream) if path.endswith(".gz") else stream
                ):
                    pending.append((headers, payload))
                    pending_bytes += int(headers["content-length"])
                    if pending_bytes >= _BATCH_BYTES:
                        yield to_record_batch(pending)
                        pending, pending_bytes = [], 0
            except (EOFError, OSError, KeyError, ValueError, zlib.error) as error:
                raise ValueError(f"Damaged archive {path}: {error!r}") from error
            if pending:
                yield to_record_batch(pending)


def _iter_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Yield the headers, keyed by lowercase name, and the payload of each response and revisit record."""
    for version in filter(bytes.strip, stream):
        if not version.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {version[:20]!r}")
        headers = {}
        while line := stream.readline().strip():
            name, _, value = line.decode(errors="replace").partition(":")
            headers[name.lower()] = value.lstrip(" \t")
        block = stream.read(length := int(headers["content-length"]))
        if len(block) != length:
            raise EOFError("a record is cut short")
        if headers["warc-type"] == REVISIT:
            yield headers, None
        elif headers["warc-type"] == RESPONSE:
            header_end = (
                _HEADER_END.search(block) if block.startswith(b"HTTP/") else None
            )
            yield headers, block[header_end.end() :] if header_end else block
