from __future__ import annotations

import zlib
from collections import defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from plugbook.llm import queries
from plugbook.llm.datasets import DOCUMENTS
from plugbook.llm.packing import bucket_sequences, split_documents, write_buckets
from plugbook.llm.tokens import BatchTokenizer
from tests.llm.corpus import make_documents, random_text

FRAGMENTS = [
    *"ab1.,'!\n\t\r éÃ字🙂\x00\x1c\x85\xa0\u2003\u3000",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizers(request) -> tuple[BatchTokenizer, Tokenizer]:
    tokenizer_json = (
        Path(queries.resolve_tokenizer_path())
        .with_name(request.param)
        .read_text(encoding="utf-8")
    )
    return BatchTokenizer(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def encode_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@settings(deadline=None, database=None, max_examples=400)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_chunked_encoding_matches_reference_tokenizer(tokenizers, texts):
    batch_tokenizer, reference_tokenizer = tokenizers
    token_ids, token_counts = batch_tokenizer.encode(
        pa.array(["skipped", *texts], pa.binary()).slice(1), end_id=1
    )
    expected = [encode_token_ids(reference_tokenizer, text) for text in texts]
    assert token_counts.tolist() == list(map(len, expected))
    assert np.frombuffer(token_ids, "<u4", token_counts.sum()).tolist() == sum(
        expected, []
    )


def test_invalid_utf8_is_encoded_as_replacement_character(tokenizers):
    batch_tokenizer, reference_tokenizer = tokenizers
    # These inputs deliberately contain invalid UTF-8.
    texts = [
        b"caf\xc3 latte\xff, half \xe5\xad. sound words",
        b"\xc3\xc3 x\xc3",
        b"\xa9 after",
    ]
    token_ids, token_counts = batch_tokenizer.encode(
        pa.array(texts, pa.binary()), end_id=1
    )
    expected = [
        encode_token_ids(reference_tokenizer, text.decode(errors="replace"))
        for text in texts
    ]
    assert token_counts.tolist() == list(map(len, expected))
    assert np.frombuffer(token_ids, "<u4", token_counts.sum()).tolist() == sum(
        expected, []
    )


def test_documents_round_trip_through_split_and_bucketing(spark, tmp_path):
    rng = Random(4)
    tokenizer = Tokenizer.from_file(queries.resolve_tokenizer_path())
    texts = {
        1: None,
        2: "",
        3: " a" * 2047,
        4: " a" * 2046,
        5: random_text(rng, 40_000),
        None: "naïve 字 🙂\n\n x",
    }
    sequences_df = bucket_sequences(
        split_documents(
            make_documents(spark, texts.items()), queries.resolve_tokenizer_path()
        ),
        lanes=3,
    )
    write_buckets(sequences_df, str(tmp_path / "buckets"))
    chunks = spark.read.parquet(str(tmp_path / "buckets")).orderBy("start").collect()

    tokens_by_doc = defaultdict(list)
    chunk_lengths = defaultdict(list)
    for chunk in chunks:
        assert (chunk.start, chunk.offset, len(chunk.ids)) == (
            len(tokens_by_doc[chunk.doc_id]),
            0,
            4 * chunk.length,
        )
        tokens_by_doc[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
        chunk_lengths[chunk.doc_id].append(chunk.length)
    assert tokens_by_doc == {
        doc_id: encode_token_ids(tokenizer, text) for doc_id, text in texts.items()
    }
    assert all(chunk.doc_tokens == len(tokens_by_doc[chunk.doc_id]) for chunk in chunks)
    assert (chunk_lengths[1], chunk_lengths[3], chunk_lengths[4]) == (
        [1],
        [2048],
        [1024 >> shift for shift in range(11)],
    )
    assert len({chunk.sequence_id for chunk in chunks}) == len(chunks)


def test_sequence_ids_are_unique_for_duplicate_rows_and_independent_of_partitioning(
    spark,
):
    documents_df = make_documents(
        spark, [(i % 5, "some words " * 9) for i in range(20)]
    )
    chunks_df = split_documents(documents_df, queries.resolve_tokenizer_path())
    expected, actual = (
        sorted(bucket_sequences(chunks_df.repartition(num_partitions)).collect())
        for num_partitions in (1, 5)
    )
    assert expected == actual and len({chunk.sequence_id for chunk in expected}) == len(
        expected
    )


def test_sample_checksums_match_reference_tokenizer(spark, sample_dir):
    tokenizer = Tokenizer.from_file(queries.resolve_tokenizer_path())
    rows = DOCUMENTS.read(spark, sample_dir).collect()
    tokens_by_doc = {
        row.doc_id: np.array(encode_token_ids(tokenizer, row.text), "<u4")
        for row in rows
    }
    chunks = queries.packed_sequences(spark, sample_dir).collect()
    assert sum(chunk.length for chunk in chunks) == sum(
        map(len, tokens_by_doc.values())
    )
    assert all(
        chunk.ids_crc32
        == zlib.crc32(
            tokens_by_doc[chunk.doc_id][
                chunk.start : chunk.start + chunk.length
            ].tobytes()
        )
        for chunk in chunks
    )


def test_handles_empty_input_and_rejects_invalid_max_length(spark):
    assert (
        bucket_sequences(
            split_documents(make_documents(spark, []), queries.resolve_tokenizer_path())
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="power of two"):
        split_documents(
            make_documents(spark, []), queries.resolve_tokenizer_path(), max_length=1000
        )
