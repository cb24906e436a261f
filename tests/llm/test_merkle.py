from __future__ import annotations

from collections import Counter, defaultdict
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F

from plugbook.llm import merkle
from plugbook.llm.datasets import DOCUMENTS
from tests.builders import CLUSTER_LIKE_CONF
from tests.comparison import assert_same_rows
from tests.llm.corpus import random_text, table

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
EDGE_CASE_ROWS = [
    (None, None, None, None, None),
    (None, None, "en", 0, ""),
    (-3, "", "-", -1, "-"),
    *[(7, "é", "fr", 4, "déjà")] * 3,
    (7, "é", "fr", 5, "a tie"),
    (8, "\uff5e", "en", 10**6, "long " * 200_000),
    (9, "\U0001f642", "en", 1, "x"),
    (10, "Z", None, None, "1:a"),
]


def digest(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_merkle_tree(
    nodes: list[str], fanout: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root of `nodes` and each node's inclusion proof as (left, right) sibling hashes per level."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    groups = [nodes[start : start + fanout] for start in range(0, len(nodes), fanout)]
    root, parent_proofs = build_merkle_tree(
        [digest(*group) for group in groups], fanout
    )
    positions = [
        (group, i, parent_proof)
        for group, parent_proof in zip(groups, parent_proofs)
        for i in range(len(group))
    ]
    return root, [
        [("".join(group[:i]), "".join(group[i + 1 :])), *parent_proof]
        for group, i, parent_proof in positions
    ]


def reference_proofs(rows: list[tuple], fanout: int = 16) -> list[tuple]:
    """Compute the expected output of `build_inclusion_proofs` for rows matching `SCHEMA`."""
    rows_by_source = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, leaf_of(row))
    ):
        rows_by_source[row[1]].append(row)
    sources = sorted(
        rows_by_source, key=lambda source: (source is not None, (source or "").encode())
    )
    subtrees = [
        build_merkle_tree(list(map(leaf_of, rows_by_source[source])), fanout)
        for source in sources
    ]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], fanout
    )
    return [
        (row[0], source, leaf_of(row), subroot, root, [*leaf_proof, *subroot_proof])
        for source, (subroot, leaf_proofs), subroot_proof in zip(
            sources, subtrees, subroot_proofs
        )
        for row, leaf_proof in zip(rows_by_source[source], leaf_proofs)
    ]


def compute_root_from_proof(node_hash: str, proof: list[tuple[str, str]]) -> str:
    for left, right in proof:
        node_hash = digest(left, node_hash, right)
    return node_hash


def collect_proofs(manifest: merkle.Manifest, doc_ids_df=None) -> list[tuple]:
    return [
        (*row[:-1], list(map(tuple, row.proof)))
        for row in merkle.build_inclusion_proofs(manifest, doc_ids_df).collect()
    ]


def make_corpus(source_sizes: list[int]) -> list[tuple]:
    rng = Random(0)
    sources = [
        f"source {i}" for i, size in enumerate(source_sizes) for _ in range(size)
    ]
    rng.shuffle(sources)
    return [
        (3 * i, source, "en", 5, random_text(rng, 5))
        for i, source in enumerate(sources)
    ]


@pytest.mark.parametrize(
    "rows",
    [
        EDGE_CASE_ROWS,
        make_corpus([1]),
        make_corpus([1, 2, 15, 16, 17, 256, 257, *[1] * 10]),
    ],
    ids=len,
)
def test_proofs_match_reference_implementation(spark, rows):
    manifest = merkle.write_manifest(table(spark, rows, SCHEMA))
    expected = reference_proofs(rows)
    assert_same_rows(collect_proofs(manifest), expected)
    assert manifest.root() == expected[0][4]
    assert_same_rows(
        manifest.subroots().collect(), {(row[1], row[3]) for row in expected}
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_handles_skewed_source_and_duplicates_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(merkle, "_NODES_PER_BLOCK", 7)
    rows = [
        *make_corpus([100, 28, *[2] * 12]),
        *[(50, "source 0", "en", 4, "copy")] * 80,
    ]
    assert_same_rows(
        collect_proofs(merkle.write_manifest(table(spark, rows, SCHEMA), fanout=3)),
        reference_proofs(rows, 3),
    )


@pytest.mark.parametrize(
    "settings", [{}, CLUSTER_LIKE_CONF], ids=["broadcast", "shuffled"]
)
def test_proofs_for_selected_ids_match_full_corpus_proofs(
    spark, configure, monkeypatch, settings
):
    monkeypatch.setattr(merkle, "_NODES_PER_BLOCK", 30)
    rows = [*make_corpus([130, 6, 1, 1]), *EDGE_CASE_ROWS]
    manifest = merkle.write_manifest(table(spark, rows, SCHEMA), fanout=6)
    configure(settings)
    for doc_ids in ([None, 7, 7, 8, -99, *range(0, 420, 57), 411], []):
        doc_ids_df = table(spark, [(doc_id,) for doc_id in doc_ids], "doc_id int")
        assert_same_rows(
            collect_proofs(manifest, doc_ids_df),
            [row for row in reference_proofs(rows, 6) if row[0] in doc_ids],
        )


def test_stored_manifest_detects_modified_missing_and_added_rows(spark, tmp_path):
    rows = [(doc_id, "a", "en", 4, f"text {doc_id}") for doc_id in range(20)]
    null_id_rows = [(None, "b", "en", 1, "x"), (None, "b", "en", 1, "y")]
    merkle.write_manifest(
        table(spark, rows + null_id_rows, SCHEMA), f"{tmp_path}/manifest"
    )
    manifest = merkle.read_manifest(spark, f"{tmp_path}/manifest")

    modified_row = (0, "a", "en", 4, "Text 0")
    added_row = (99, "a", "en", 3, "new")
    current_df = table(
        spark, [modified_row, *rows[2:], added_row, *null_id_rows], SCHEMA
    )
    results = merkle.verify_documents(manifest, current_df).collect()
    mismatched_root = compute_root_from_proof(
        leaf_of(modified_row), reference_proofs(rows + null_id_rows)[0][-1]
    )
    assert len(results) == 22
    assert {row.doc_id: row.folded_root for row in results if not row.verified} == {
        0: mismatched_root,
        1: None,
    }
    unlisted_rows = merkle.find_unlisted_documents(manifest, current_df).collect()
    assert_same_rows(
        unlisted_rows, [(0, leaf_of(modified_row)), (99, leaf_of(added_row))]
    )


def reference_changes(before: list[tuple], after: list[tuple]) -> list[tuple]:
    old_counts, new_counts = (
        Counter((row[1], row[0], leaf_of(row)) for row in rows)
        for rows in (before, after)
    )
    return [
        (*key, old_counts[key], new_counts[key])
        for key in old_counts | new_counts
        if old_counts[key] != new_counts[key]
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_incremental_update_matches_full_rebuild_and_diff_reports_changes(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + doc_id, *rest) for doc_id, *rest in make_corpus([20, 3])),
    ]
    old_manifest = merkle.write_manifest(table(spark, rows, SCHEMA))
    upsert_rows = [
        *[EDGE_CASE_ROWS[3]] * 2,
        (None, "moved", None, None, None),
        (999, "source 0", "en", 3, "new"),
    ]
    expected_rows = [
        *(row for row in rows if row[0] not in (7, None, 9, 103)),
        *upsert_rows,
    ]

    upserts_df = table(spark, upsert_rows, SCHEMA).withColumn(
        "digest", F.lit("a clashing column")
    )
    new_manifest = merkle.update_manifest(
        old_manifest,
        upserts_df,
        table(spark, [(9,), (9,), (103,), (999,), (5,)], "doc_id int"),
    )
    assert_same_rows(collect_proofs(new_manifest), reference_proofs(expected_rows))
    assert old_manifest.root() == reference_proofs(rows)[0][4]
    assert_same_rows(
        merkle.diff_manifests(old_manifest, new_manifest).collect(),
        reference_changes(rows, expected_rows),
    )


def test_empty_manifest_can_be_updated_and_empty_update_is_noop(spark):
    empty_df = table(spark, [], SCHEMA)
    rows = make_corpus([1])
    empty_manifest = merkle.write_manifest(empty_df)
    updated_manifest = merkle.update_manifest(
        empty_manifest, table(spark, rows, SCHEMA)
    )
    unchanged_manifest = merkle.update_manifest(updated_manifest, empty_df)
    assert (
        unchanged_manifest.root() == leaf_of(rows[0])
        and merkle.diff_manifests(updated_manifest, unchanged_manifest).isEmpty()
    )
    assert_same_rows(
        merkle.diff_manifests(updated_manifest, empty_manifest).collect(),
        reference_changes(rows, []),
    )
    with pytest.raises(ValueError, match="cannot be compared"):
        merkle.diff_manifests(
            empty_manifest, merkle.write_manifest(empty_df, fields=["text"])
        )


def test_empty_input_has_no_root_and_missing_manifest_or_invalid_fanout_raises(
    spark, tmp_path
):
    empty_df = table(spark, [], SCHEMA)
    manifest = merkle.write_manifest(empty_df)
    assert (manifest.root(), merkle.verify_documents(manifest, empty_df).collect()) == (
        None,
        [],
    )
    with pytest.raises(FileNotFoundError):
        merkle.read_manifest(spark, str(tmp_path))
    with pytest.raises(ValueError):
        merkle.write_manifest(empty_df, fanout=1)


def test_all_sample_documents_pass_verification(spark, sample_dir):
    documents_df = DOCUMENTS.read(spark, sample_dir)
    verification_df = merkle.verify_documents(
        merkle.write_manifest(documents_df), documents_df
    )
    expected = [
        (doc_id, root, digest(*(left + right for left, right in proof)), True)
        for doc_id, *_, root, proof in reference_proofs(
            documents_df.select(*merkle.FIELDS).collect()
        )
    ]
    result_df = verification_df.select(
        "doc_id", "folded_root", merkle.proof_digest(F.col("proof")), "verified"
    )
    assert_same_rows(result_df.collect(), expected)
