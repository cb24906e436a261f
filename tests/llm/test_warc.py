"""Tests for reading, writing and deduplicating WARC archives. The pages and corrupt archives here are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from random import Random

import pytest

from plugbook.llm import queries, sql
from plugbook.llm.datasets import PAGES
from plugbook.llm.warc import (
    deduplicate_archives,
    read_archives,
    resolve_revisits,
    write_archives,
)
from tests.builders import write_files
from tests.comparison import assert_same_rows
from tests.llm.corpus import assert_matches_statement, table

EDGE_CASE_PAYLOAD = b"\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00\xff" + Random(
    7
).randbytes(200)


def make_captures(spark, rows):
    return table(spark, rows, "page_id long, url string, payload binary")


def read_gzip_members(path) -> list[bytes]:
    data, members = path.read_bytes(), []
    while data:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(data))
        data = decompressor.unused_data
    return members


def make_external_record(
    record_type: str, payload: bytes, digest: str = "sha1:MADEUP"
) -> bytes:
    block = b"HTTP/1.1 200 OK\r\n\r\n" + payload
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Target-URI: http://{record_type}.test/\r\nWARC-Payload-Digest: {digest}\r\n"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def test_archived_pages_match_reference_sql(spark, sample_dir, tmp_path):
    sample_df = PAGES.read(spark, sample_dir)
    recrawled_df = sample_df.selectExpr(
        "-1 - page_id AS page_id", "url", "IF(page_id % 2 = 0, html, NULL) AS html"
    )
    sample_df.union(recrawled_df).write.parquet(PAGES.path(str(tmp_path)))
    result = queries.archived_pages(spark, str(tmp_path))
    assert_matches_statement(
        result, sql.ARCHIVED_PAGES, pages=PAGES.read(spark, str(tmp_path))
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_edge_case_captures_round_trip(spark, tmp_path):
    large_payload = b"long " * 4_000_000
    rows = [
        (page_id, f"http://hot.test/{page_id}", EDGE_CASE_PAYLOAD)
        for page_id in range(5, 40)
    ]
    rows += [
        rows[0],
        (None, "http://a.test/\r\nWARC-Type: x", EDGE_CASE_PAYLOAD),
        (1, None, None),
        (2, "", b""),
        (3, "u", large_payload),
    ]
    rows += [
        (page_id, "u", b"x" * size)
        for page_id, size in ((50, 99), (51, 99), (52, 100), (53, 100))
    ]
    write_archives(make_captures(spark, rows), str(tmp_path / "out"))
    resolved = resolve_revisits(read_archives(spark, str(tmp_path / "out"))).collect()

    original_ids = {**dict.fromkeys([None, *range(6, 40)], 5), 53: 52}
    expected = [
        (
            page_id,
            "revisit" if page_id in original_ids else "response",
            original_ids.get(page_id),
            len(payload or b""),
        )
        for page_id, _, payload in rows
    ]
    assert_same_rows(
        [
            (row.page_id, row.record_type, row.refers_to, row.payload_bytes)
            for row in resolved
        ],
        expected,
    )
    payloads = {page_id: payload or b"" for page_id, _, payload in rows}
    assert all(row.payload == payloads[row.page_id] for row in resolved)
    assert all(
        row.payload_digest == hashlib.sha256(row.payload).hexdigest()
        for row in resolved
    )
    urls = {row.page_id: row.url for row in resolved}
    assert (urls[1], urls[None]) == (
        "about:blank",
        "http://a.test/%0D%0AWARC-Type:%20x",
    )


def test_each_record_is_a_gzip_member_and_revisit_references_response(spark, tmp_path):
    rows = [
        (2, "http://b.test/", EDGE_CASE_PAYLOAD),
        (1, "http://a.test/", EDGE_CASE_PAYLOAD),
    ]
    write_archives(make_captures(spark, rows), str(tmp_path / "out"))
    response, revisit = sorted(
        member
        for path in tmp_path.glob("out/*.warc.gz")
        for member in read_gzip_members(path)
    )
    for record in (response, revisit):
        header, block = record.split(b"\r\n\r\n", 1)
        assert header.startswith(b"WARC/1.1\r\n") and header.endswith(
            b"Content-Length: %d" % (len(block) - 4)
        )
    assert (
        response.endswith(EDGE_CASE_PAYLOAD + b"\r\n\r\n")
        and EDGE_CASE_PAYLOAD not in revisit
    )
    record_id = re.search(rb"WARC-Record-ID: (<urn:uuid:[0-9a-f-]{36}>)", response)[1]
    assert (
        b"WARC-Refers-To: " + record_id in revisit
        and b"WARC-Refers-To-Target-URI: http://a.test/" in revisit
    )


def test_archives_roll_over_at_size_limit(spark, tmp_path):
    rng = Random(8)
    rows = [
        (page_id, "http://a.test/", rng.randbytes(rng.choice([10, 10, 50_000])))
        for page_id in range(300)
    ]
    write_archives(
        make_captures(spark, rows), str(tmp_path / "out"), archive_bytes=400_000
    )
    sizes = [path.stat().st_size for path in tmp_path.glob("out/*.warc.gz")]
    assert 300_000 < max(sizes) < 400_000 + 51_000
    assert_same_rows(
        read_archives(spark, str(tmp_path / "out"))
        .select("page_id", "url", "payload")
        .collect(),
        rows,
    )


def test_merges_archives_written_by_other_tools(spark, tmp_path):
    files = {
        "one.warc": make_external_record("request", b"")
        + make_external_record("response", EDGE_CASE_PAYLOAD),
        "two.warc.gz": gzip.compress(make_external_record("revisit", b"")),
    }
    deduplicate_archives(
        spark, write_files(tmp_path / "in", files), str(tmp_path / "out")
    )
    merged_df = resolve_revisits(read_archives(spark, str(tmp_path / "out"))).select(
        "url", "record_type", "payload"
    )
    assert_same_rows(
        merged_df.collect(),
        [
            (f"http://{record_type}.test/", record_type, EDGE_CASE_PAYLOAD)
            for record_type in ("response", "revisit")
        ],
    )


def test_raises_on_dangling_revisit_or_truncated_archive(spark, tmp_path):
    dangling_dir = write_files(
        tmp_path / "dangling", {"a.warc": make_external_record("revisit", b"")}
    )
    with pytest.raises(ValueError, match="has no response"):
        deduplicate_archives(spark, dangling_dir, str(tmp_path / "out"))
    with pytest.raises(Exception, match="Damaged archive .*cut.warc"):
        read_archives(
            spark,
            write_files(
                tmp_path / "cut",
                {"cut.warc": make_external_record("response", EDGE_CASE_PAYLOAD)[:-50]},
            ),
        ).collect()


def test_empty_input(spark, tmp_path):
    write_archives(make_captures(spark, []), str(tmp_path / "out"))
    assert resolve_revisits(read_archives(spark, str(tmp_path / "out"))).collect() == []
