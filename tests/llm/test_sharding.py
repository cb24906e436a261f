from __future__ import annotations

from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from plugbook.llm import queries
from plugbook.llm.datasets import DOCUMENTS
from plugbook.llm.sharding import HASH_BITS, assign_shards, write_shards
from plugbook.workspace import create_local_frame
from tests.comparison import assert_same_rows
from tests.llm.corpus import make_documents

RANDOM = Random(6)
ROWS = [(doc_id, "é" * RANDOM.randrange(60)) for doc_id in range(400)]


def split_recursively(
    rows: list[tuple], max_bytes: int, shard_id: int = 1
) -> list[tuple]:
    """Compute the expected shard assignments for `rows` of (doc_id, size in bytes, hash)."""
    total_bytes = sum(size for _, size, _ in rows)
    depth = shard_id.bit_length() - 1
    if total_bytes <= max_bytes or len({hash_value for _, _, hash_value in rows}) == 1:
        return [
            (doc_id, size, shard_id, depth, total_bytes, total_bytes > max_bytes)
            for doc_id, size, _ in rows
        ]
    halves = (
        [row for row in rows if row[2] >> (HASH_BITS - 1 - depth) & 1 == bit]
        for bit in (0, 1)
    )
    return [
        row
        for bit, half in enumerate(halves)
        for row in split_recursively(half, max_bytes, 2 * shard_id + bit)
    ]


def assert_matches_recursive_split(spark, rows, max_bytes):
    df = make_documents(spark, rows)
    hashed_rows = df.select(
        "doc_id", "text", F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - HASH_BITS)
    ).collect()
    expected = split_recursively(
        [
            (doc_id, len((text or "").encode()), hash_value)
            for doc_id, text, hash_value in hashed_rows
        ],
        max_bytes,
    )
    assert_same_rows(assign_shards(df, max_bytes).collect(), expected)


@pytest.mark.parametrize("limit", [10**6, 1000, 120])
def test_only_oversized_buckets_are_split(spark, limit):
    assert_matches_recursive_split(spark, ROWS, limit)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_edge_case_rows(spark):
    edge_case_rows = [
        (-1, None),
        (-2, ""),
        (-3, "x" * 1000),
        (-4, "x" * 2_000_000),
        (None, "a"),
        (None, "b"),
    ]
    assert_matches_recursive_split(
        spark, ROWS + edge_case_rows + [(-5, "x" * 9)] * 200, 1000
    )


def test_writes_one_file_per_shard_within_size_limit(spark, tmp_path):
    write_shards(
        assign_shards(make_documents(spark, ROWS), 4000, carry=["text"]),
        str(tmp_path / "shards"),
    )
    shards = [
        list(map(pq.read_table, shard_dir.glob("*.parquet")))
        for shard_dir in tmp_path.glob("shards/shard_id=*")
    ]
    assert all(
        len(files) == 1 and len("".join(files[0]["text"].to_pylist()).encode()) <= 4000
        for files in shards
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "text").collect(),
        ROWS,
    )


@pytest.mark.parametrize(
    "rows", [[*ROWS, (None, None)], []], ids=["some rows", "no rows"]
)
def test_query_reads_assignments_from_shards_containing_full_documents(
    spark, tmp_path, rows
):
    document_rows = [(doc_id, text, "en", "host", 0) for doc_id, text in rows]
    create_local_frame(spark, document_rows, DOCUMENTS.schema).write.parquet(
        DOCUMENTS.path(str(tmp_path))
    )
    result = queries.document_shards(spark, str(tmp_path))
    expected = assign_shards(make_documents(spark, rows))
    assert result.dtypes == expected.dtypes
    assert_same_rows(result.collect(), expected.collect())
    assert all("/shard_id=" in file for file in result.inputFiles())
    assert_same_rows(
        spark.read.schema(DOCUMENTS.schema).parquet(*result.inputFiles()).collect(),
        document_rows,
    )


def test_empty_input(spark):
    assert assign_shards(make_documents(spark, [])).collect() == []


def test_rejects_passthrough_column_name_collision(spark):
    with pytest.raises(ValueError, match="hash"):
        assign_shards(make_documents(spark, []), carry=["hash"])
