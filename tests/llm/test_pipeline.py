"""End-to-end and per-stage tests for the corpus pipeline. The email address in the corpus is synthetic."""

from __future__ import annotations

from collections import defaultdict
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from plugbook.llm import queries
from plugbook.llm.datasets import BENCHMARK, DOCUMENTS
from plugbook.sources.folder import Folder
from plugbook.workspace import create_local_frame, get_shared_folder
from tests.comparison import assert_same_rows
from tests.llm.corpus import replace_random_words, random_text, table

RANDOM = Random(13)
ITEM, TEXT, OTHER, LONG = (
    random_text(RANDOM, count) for count in (30, 200, 50, 60_000)
)
EMAIL_ADDRESS = "ann.lee@mail.example.com"
STAGES = dict(corpus_pipeline.STAGES)
EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "en", "a", 0),
    (3, TEXT, None, None, len(TEXT)),
    (3, TEXT, None, None, len(TEXT)),
    (None, OTHER, "en", "a", len(OTHER)),
    (4, f"{LONG} {ITEM}", "en", "a", len(LONG) + 1 + len(ITEM)),
]


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    create_local_frame(spark, [(1, ITEM)], BENCHMARK.schema).write.parquet(
        BENCHMARK.path(str(tmp_path))
    )
    return str(tmp_path)


def test_pipeline_applies_every_stage(spark, data_dir):
    clean_texts = {doc_id: random_text(RANDOM, 40) for doc_id in range(10, 16)}
    texts = {
        1: TEXT,
        2: TEXT,
        3: replace_random_words(RANDOM, TEXT, 2),
        4: "too short",
        5: f"{OTHER} {ITEM}",
        6: f"{LONG} {EMAIL_ADDRESS}",
    }
    texts |= {
        doc_id: f"{text}\nSubscribe to our newsletter"
        for doc_id, text in clean_texts.items()
    }
    rows = [(doc_id, text, "en", "host", len(text)) for doc_id, text in texts.items()]
    create_local_frame(spark, rows, DOCUMENTS.schema).write.parquet(
        DOCUMENTS.path(data_dir)
    )

    shared_folder = Folder(spark, get_shared_folder(spark))
    token_ids = defaultdict(list)
    existing_entries = {"runs", *shared_folder.children(".")}
    for chunk in corpus_pipeline.run(spark, data_dir).orderBy("start").collect():
        token_ids[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(queries.resolve_tokenizer_path())
    decoded_texts = {
        doc_id: tokenizer.decode(tokens[:-1]) for doc_id, tokens in token_ids.items()
    }
    long_text, address = decoded_texts.pop(6).rsplit(" ", 1)
    assert decoded_texts == {1: TEXT} | clean_texts
    assert (
        long_text == LONG
        and address != EMAIL_ADDRESS
        and len(address) == len(EMAIL_ADDRESS)
    )
    # Ignore RDD checkpoints: Spark cleans them up itself, and they contain only IDs and hashes.
    (new_entry,) = {
        name for name in shared_folder.children(".") if not name.startswith("rdd-")
    } - existing_entries
    assert new_entry.startswith("sequences") and shared_folder.children("runs") == []


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", [2, 3, 4, 5]),
        ("near_duplicates", [0, 2, 4, 5]),
        ("decontamination", [0, 1, 2, 3, 4]),
        ("pseudonyms", [0, 1, 2, 3, 4, 5]),
    ],
)
def test_stage_handles_edge_case_rows(spark, data_dir, name, kept):
    result = STAGES[name](
        spark, table(spark, EDGE_CASE_ROWS, DOCUMENTS.schema), data_dir
    )
    assert [(field.name, field.dataType) for field in result.schema] == [
        (f.name, f.dataType) for f in DOCUMENTS.schema
    ]
    assert_same_rows(result.collect(), [EDGE_CASE_ROWS[index] for index in kept])


def test_deduplication_keeps_one_row_per_cluster_with_repeated_rows(spark, data_dir):
    near_duplicate = replace_random_words(Random(1), TEXT, 2)
    texts = (
        [(1, TEXT)] * 3
        + [(2, TEXT)] * 2
        + [(3, near_duplicate)] * 2
        + [(None, near_duplicate), (2, OTHER), (5, OTHER), (6, ITEM)]
    )
    rows = [(doc_id, text, "en", "a", len(text)) for doc_id, text in texts]
    deduplicated_df = STAGES["near_duplicates"](
        spark, table(spark, rows, DOCUMENTS.schema), data_dir
    )
    assert_same_rows(
        deduplicated_df.select("doc_id", "text").collect(),
        [(1, TEXT), (2, OTHER), (6, ITEM)],
    )


def test_packing_handles_edge_case_rows(spark, data_dir):
    chunks = STAGES["packing"](
        spark, table(spark, EDGE_CASE_ROWS, DOCUMENTS.schema), data_dir
    ).collect()
    assert sorted((chunk.doc_id or 0) for chunk in chunks if chunk.start == 0) == [
        0,
        1,
        2,
        3,
        3,
        4,
    ]


def test_empty_input(spark, data_dir):
    create_local_frame(spark, [], DOCUMENTS.schema).write.parquet(
        DOCUMENTS.path(data_dir)
    )
    assert corpus_pipeline.run(spark, data_dir).collect() == []
