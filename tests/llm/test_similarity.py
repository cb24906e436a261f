from __future__ import annotations

import re
from random import Random

import pytest
from pyspark.sql import functions as F

from plugbook.llm import similarity
from plugbook.llm.similarity import jaccard_join
from tests.comparison import assert_same_rows
from tests.llm.corpus import make_documents, replace_random_words, random_text


def brute_force_jaccard_join(rows: list[tuple]) -> list[tuple]:
    texts = [text or "" for _, text in rows]
    tokenized_texts = [re.findall(r"[^\W_]+", text.lower()) for text in texts]
    shingles = [
        {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        for words in tokenized_texts
    ]

    def is_similar(a: int, b: int) -> bool:
        return (
            texts[a] == texts[b]
            or bool(shingles[a])
            and 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
        )

    neighbours = [
        {other for other in range(len(rows)) if is_similar(index, other)}
        for index in range(len(rows))
    ]
    expected = []
    for index, (doc_id, _) in enumerate(rows):
        component = {index}
        while component != (
            reachable := set().union(*(neighbours[member] for member in component))
        ):
            component = reachable
        class_id = min(
            (rows[member][0] for member in component if rows[member][0] is not None),
            default=None,
        )
        expected.append(
            (doc_id, class_id, len(neighbours[index]) - 1, texts.count(texts[index]))
        )
    return expected


def make_corpus() -> list[tuple]:
    rng = Random(2)
    texts = [random_text(rng, 80) for _ in range(30)]
    base_text = random_text(rng, 150)
    shared_prefix = random_text(rng, 60)
    edit_chain = [random_text(rng, 100)]
    texts += [
        replace_random_words(rng, base_text, rng.randint(1, 4)) for _ in range(70)
    ]
    texts += [
        f"{shared_prefix} {random_text(rng, rng.randint(5, 40))}" for _ in range(25)
    ]
    for _ in range(25):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 1))
    texts += [
        *edit_chain,
        *[texts[0]] * 20,
        *texts[30:40],
        texts[1].upper().replace(" ", ", "),
    ]
    # The first two have a Jaccard similarity of exactly 0.8; the third is one word short of matching the first.
    texts += [" ".join(texts[2].split()[:count]) for count in (24, 20, 19)]
    rng.shuffle(texts)
    return list(enumerate(texts))


def collect_jaccard_join(spark, rows):
    return jaccard_join(make_documents(spark, rows)).drop("text_hash").collect()


def test_clusters_and_link_counts_match_brute_force(spark):
    assert_same_rows(
        collect_jaccard_join(spark, make_corpus()),
        brute_force_jaccard_join(make_corpus()),
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_splitting_groups_into_blocks_does_not_drop_or_duplicate_links(
    spark, monkeypatch
):
    monkeypatch.setattr(similarity, "BLOCK_TEXTS", 7)
    assert_same_rows(
        collect_jaccard_join(spark, make_corpus()),
        brute_force_jaccard_join(make_corpus()),
    )


def assert_classes_without_counts(spark, rows):
    actual = (
        jaccard_join(make_documents(spark, rows), count_links=False)
        .drop("text_hash")
        .collect()
    )
    expected = [
        (doc_id, class_id, num_links > 0, num_copies)
        for doc_id, class_id, num_links, num_copies in brute_force_jaccard_join(rows)
    ]
    assert_same_rows(actual, expected)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_clusters_are_unchanged_without_link_counts(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK_TEXTS", 7)
    assert_classes_without_counts(
        spark, [*make_corpus(), (None, make_corpus()[0][1]), (900, None), (900, None)]
    )


@pytest.mark.parametrize("count_links", [False, True])
def test_shuffle_volume_is_bounded_for_large_group(spark, monkeypatch, count_links):
    original_verify = similarity._verify
    shuffled_counts = []

    def verify_spy(rows, tiles, rules):
        shuffled_counts.append(tiles.agg(F.sum(F.size("partners"))).first()[0] or 0)
        return original_verify(rows, tiles, rules)

    monkeypatch.setattr(similarity, "_verify", verify_spy)
    monkeypatch.setattr(similarity, "BLOCK_TEXTS", 10)
    rng = Random(4)
    text = random_text(rng, 120)
    # The last text shares buckets with the group but falls below the similarity threshold.
    texts = [
        *(replace_random_words(rng, text, 1) for _ in range(500)),
        replace_random_words(rng, text, 4),
    ]
    rows = list(enumerate(texts))
    if count_links:
        rows += [*rows[:5], (None, texts[5])]
        assert_same_rows(
            collect_jaccard_join(spark, rows), brute_force_jaccard_join(rows)
        )
    else:
        assert_classes_without_counts(spark, rows)
    # An all-pairs comparison of the 50 blocks would shuffle each text 50 times.
    assert sum(shuffled_counts) < 8 * len(texts)


def test_edge_case_rows(spark):
    rng = Random(3)
    text = random_text(rng, 100)
    long_text = random_text(rng, 150_000)
    rows = [
        *enumerate(
            [
                None,
                None,
                "",
                "?!",
                "?!",
                "...",
                "two words",
                "Two, words!",
                "two other words",
            ]
        ),
        (None, text),
        (20, text + " more"),
        (20, text + " more"),
        (None, random_text(rng, 30)),
        (30, long_text),
        (31, replace_random_words(rng, long_text, 500)),
        (32, long_text[: len(long_text) // 2] + random_text(rng, 75_000)),
    ]
    assert_same_rows(collect_jaccard_join(spark, rows), brute_force_jaccard_join(rows))


def test_empty_input(spark):
    assert collect_jaccard_join(spark, []) == []
