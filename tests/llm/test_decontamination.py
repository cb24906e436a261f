from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from plugbook.llm import decontamination
from plugbook.llm.decontamination import (
    ContaminationConfig,
    find_contamination,
    flag_contaminated_documents,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import make_documents, replace_random_words, random_text, table

RANDOM = Random(1)
SIZES = [*range(5, 70, 3), 127, 128, 129, 400, 2000, 2, 3, 4]
ITEMS = [
    (item_id, random_text(RANDOM, num_words)) for item_id, num_words in enumerate(SIZES)
]


def items(spark, rows=ITEMS):
    return table(spark, rows, "item_id long, text string")


def embed_in_random_text(text: str) -> str:
    return f"{random_text(RANDOM, RANDOM.randrange(60))} {text} {random_text(RANDOM, RANDOM.randrange(60))}"


@pytest.mark.parametrize(
    "index_bytes", [1 << 26, 1 << 17], ids=["one pass", "several passes"]
)
def test_finds_unedited_items_at_correct_offsets_without_false_positives(
    spark, monkeypatch, index_bytes
):
    monkeypatch.setattr(decontamination, "MAX_INDEX_BYTES", index_bytes)
    texts = {
        item_id: "Ünï 🙂 " + embed_in_random_text(text.upper().replace(" ", ",\n "))
        for item_id, text in ITEMS
    }
    clean_rows = [(1000 + i, random_text(RANDOM, 300)) for i in range(50)]
    matches = find_contamination(
        make_documents(spark, [*texts.items(), *clean_rows]), items(spark)
    ).collect()

    assert sorted(
        (match.doc_id, match.item_id, match.distance, match.similarity)
        for match in matches
    ) == [(item_id, item_id, 0, 1.0) for item_id, _ in ITEMS]
    for match in matches:
        matched_text = (
            texts[match.doc_id][match.start : match.end].lower().replace(",\n", "")
        )
        item = ITEMS[match.item_id][1]
        assert matched_text == item


def test_finds_edited_items_with_exact_similarity(spark):
    item = random_text(RANDOM, 50)
    edited_texts = [replace_random_words(RANDOM, item, 1) for _ in range(200)]
    rows = [
        (doc_id, embed_in_random_text(text)) for doc_id, text in enumerate(edited_texts)
    ]
    matches = find_contamination(
        make_documents(spark, rows), items(spark, [(7, item)])
    ).collect()
    assert len(matches) >= 190

    for match in matches:
        item_weights = weights(item.split())
        span_weights = weights(rows[match.doc_id][1][match.start : match.end].split())
        assert match.similarity == pytest.approx(
            (item_weights & span_weights).total()
            / (item_weights | span_weights).total()
        )


def weights(words: list[str]) -> Counter:
    return Counter(bigram for bigram in zip(words, words[1:]) for _ in "".join(bigram))


def max_window_jaccard(item: str, text: str) -> float:
    item_weights = weights(item.split())
    words = text.split()
    window_size = len(item.split())
    windows = (
        weights(words[max(start, 0) : start + window_size])
        for start in range(2 - window_size, len(words))
    )
    return max(
        (item_weights & window).total() / (item_weights | window).total()
        for window in windows
    )


@pytest.mark.parametrize("edits", [1, 2, 3, 4, 5])
def test_recall_is_at_least_90_percent_for_edited_items_meeting_threshold(spark, edits):
    rng = Random(edits)
    item_rows = [
        (item_id, random_text(rng, rng.randint(15, 60))) for item_id in range(150)
    ]
    rows = [
        (
            item_id,
            f"{random_text(rng, 10)} {replace_random_words(rng, item, edits)} {random_text(rng, 10)}",
        )
        for item_id, item in item_rows
    ]
    exact_similarities = {
        (item_id, item_id): max_window_jaccard(item, text)
        for (item_id, item), (_, text) in zip(item_rows, rows)
    }
    expected_pairs = {
        key
        for key, similarity in exact_similarities.items()
        if similarity >= ContaminationConfig().threshold
    }
    matches = find_contamination(
        make_documents(spark, rows), items(spark, item_rows)
    ).collect()
    assert all(
        ContaminationConfig().threshold
        <= match.similarity
        <= exact_similarities[match.doc_id, match.item_id]
        for match in matches
    )
    assert len(matches) >= 0.9 * len(expected_pairs) > 45


def test_candidates_are_limited_to_hamming_radius(spark):
    item = random_text(RANDOM, 41)
    documents_df = make_documents(
        spark, [(doc_id, replace_random_words(RANDOM, item, 3)) for doc_id in range(20)]
    )
    assert ContaminationConfig().search_radius == 15
    assert find_contamination(
        documents_df, items(spark, [(1, item)]), ContaminationConfig(radius=0)
    ).isEmpty()


def test_matches_short_and_cjk_items_but_not_half_of_long_item(spark):
    # The question and its surrounding text are randomly generated CJK characters.
    prefix, question, suffix = (
        "".join(chr(RANDOM.randrange(0x4E00, 0x9000)) for _ in range(n))
        for n in (30, 40, 9)
    )
    long_items = {size: random_text(RANDOM, size) for size in (128, 129, 600)}
    item_rows = [
        (1, question),
        (2, "Xylophonist"),
        (3, "purple zebra"),
        *long_items.items(),
    ]
    rows = [
        (1, prefix + question + suffix),
        (2, "A xylophonist, a purple zebra."),
        (3, "purple xylophonists"),
    ]
    rows += [
        (size, embed_in_random_text(" ".join(item.split()[: size // 2])))
        for size, item in long_items.items()
    ]

    matches_df = find_contamination(
        make_documents(spark, rows), items(spark, item_rows)
    ).drop("distance", "similarity")
    assert_same_rows(
        matches_df.collect(), [(1, 1, 30, 70), (2, 2, 2, 13), (2, 3, 17, 29)]
    )
    assert (
        find_contamination(
            make_documents(spark, rows),
            items(spark, item_rows),
            ContaminationConfig(min_words=3),
        ).count()
        == 1
    )


def test_verification_rejects_candidate_below_threshold(spark):
    item = random_text(RANDOM, 64)
    # The seven replaced words fall outside the item's leading window, so that window still matches exactly.
    documents_df = make_documents(
        spark, [(1, " ".join(item.split()[:57]) + " " + random_text(RANDOM, 7))]
    )
    assert (
        find_contamination(documents_df, items(spark, [(1, item)])).first().similarity
        < 0.95
    )
    assert find_contamination(
        documents_df, items(spark, [(1, item)]), ContaminationConfig(threshold=0.95)
    ).isEmpty()


def test_handles_edge_case_rows(spark):
    (_, item), (_, other_item) = ITEMS[12], ITEMS[20]
    halves = item.split()[:20], item.split()[20:]
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, item),
        (4, item),
        (4, item),
        (5, f"{'long text ' * 200_000}{other_item} {item} {item}"),
        (6, " ".join(halves[0])),
        (7, " ".join(halves[1])),
        (8, " ".join(item.split()[1:])),
        (9, "of the"),
    ]
    item_rows = [
        (1, item),
        (1, item),
        (2, other_item),
        (3, None),
        (4, ""),
        (5, "of the"),
        (6, item),
    ]
    flagged_df = flag_contaminated_documents(
        make_documents(spark, rows), items(spark, item_rows)
    ).drop("similarity")
    expected_item_ids = {None: [1, 6], 4: [1, 6], 5: [1, 2, 6], 8: [1, 6], 9: [5]}
    assert_same_rows(
        flagged_df.collect(),
        [
            (doc_id, doc_id in expected_item_ids, expected_item_ids.get(doc_id, []))
            for doc_id, _ in rows
        ],
    )


def test_handles_empty_inputs(spark):
    assert (
        flag_contaminated_documents(make_documents(spark, []), items(spark)).collect()
        == []
    )
    assert flag_contaminated_documents(
        make_documents(spark, [(1, "text")]), items(spark, [])
    ).collect() == [(1, False, [], None)]
