from __future__ import annotations

import re
from collections import Counter
from itertools import permutations
from random import Random
from string import ascii_lowercase, ascii_uppercase

import pytest
from pyspark.sql import functions as F

from plugbook.llm import spelling
from plugbook.llm.spelling import (
    SpellingConfig,
    group_spellings,
    near_words,
    extract_words,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import make_documents, table


def reference_words(text: str | None) -> list[str]:
    return re.findall(
        "[A-Za-zÀ-ÿ]+",
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase)),
    )


def single_edit_neighbours(
    word: str, vocabulary: set[str], alphabet: set[str]
) -> set[str]:
    """Return the vocabulary words at edit distance 1 from `word` by enumerating every possible edit."""
    splits = [
        (word[:index], word[index + num_deleted :])
        for index in range(len(word) + 1)
        for num_deleted in (0, 1)
    ]
    return {
        prefix + letter + suffix
        for prefix, suffix in splits
        for letter in ("", *alphabet)
    }.intersection(vocabulary) - {word}


def reference_groups(occurrences: list[str]) -> list[tuple]:
    counts = {
        word: n for word, n in Counter(occurrences).items() if n >= 3 and len(word) >= 5
    }
    vocabulary = set(counts)
    alphabet = set("".join(counts))
    neighbours = {
        word: single_edit_neighbours(word, vocabulary, alphabet) for word in counts
    }
    top_neighbour = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    preferred_forms = {
        word: other
        for word, other in top_neighbour.items()
        if counts[other] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(preferred_forms[word]) if word in preferred_forms else word

    return [
        (
            w,
            preferred_forms.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(preferred_forms.get(w)),
        )
        for w, n in counts.items()
    ]


def collect_spelling_groups(spark, texts: list[str | None]) -> list:
    return group_spellings(
        extract_words(make_documents(spark, [(None, text) for text in texts]))
    ).collect()


def test_resolves_preferred_forms_ties_and_roots(spark):
    counts = {
        "colour": 12,
        "color": 6,
        "kolor": 3,
        "colon": 4,
        "table": 8,
        "cable": 8,
        "fable": 4,
        "alone": 3,
    }
    counts |= {"tabel": 3, "rarely": 2, "four": 9, "Étage": 3, "étage": 6}
    texts = [
        f"{word.upper() if word == 'color' else word}, " * n
        for word, n in counts.items()
    ]
    assert_same_rows(
        collect_spelling_groups(spark, [*texts, None, "", "12345 " * 3]),
        [
            ("colour", None, "colour", 12, 1, None),
            ("color", "colour", "colour", 6, 3, 12),
            ("kolor", "color", "colour", 3, 1, 6),
            ("colon", None, "colon", 4, 1, None),
            ("table", None, "table", 8, 2, None),
            ("cable", None, "cable", 8, 2, None),
            ("fable", "cable", "cable", 4, 2, 8),
            ("alone", None, "alone", 3, 0, None),
            ("tabel", None, "tabel", 3, 0, None),
            ("Étage", "étage", "étage", 3, 1, 6),
            ("étage", None, "étage", 6, 1, None),
        ],
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_dense_vocabulary_and_long_chain_match_brute_force(spark):
    rng = Random(0)
    words = [
        "".join(rng.choices("abcÀé×", [9, 5, 3, 1, 1, 1], k=rng.randint(4, 7)))
        for _ in range(40_000)
    ]
    words += [word for step in range(12) for word in ["z" * (5 + step)] * (3 << step)]
    texts = [
        " ".join(words[start : start + 500]) for start in range(0, len(words), 500)
    ]
    assert_same_rows(collect_spelling_groups(spark, texts), reference_groups(words))


@pytest.mark.parametrize(("parts", "crowd"), [(3, 10**6), (5, 20), (8, 1), (8, 512)])
def test_finds_all_pairs_regardless_of_partition_and_split_settings(
    spark, parts, crowd
):
    rng = Random(parts)
    alphabet = set("abcdefgh字🙂")
    words = {
        "".join(rng.choices(sorted(alphabet), k=rng.randint(1, 4))) for _ in range(1500)
    }
    words |= {
        "".join(letters)
        for length in (5, 6)
        for letters in permutations("abcdef", length)
    }
    vocabulary_df = table(spark, [(word,) for word in words], "word string")
    pairs = near_words(
        vocabulary_df, SpellingConfig(parts=parts, crowd=crowd)
    ).collect()
    assert_same_rows(
        pairs,
        [
            (w, other)
            for w in words
            for other in single_edit_neighbours(w, words, alphabet)
            if w < other
        ],
    )


def test_candidate_pairs_require_matching_signatures(spark, monkeypatch):
    monkeypatch.setattr(
        spelling,
        "_part_hashes",
        lambda parts: F.array_repeat(F.xxhash64("word"), parts),
    )
    assert (
        near_words(
            table(spark, [("color",), ("colour",), ("kolor",)], "word string")
        ).collect()
        == []
    )


def test_long_words_are_compared_without_truncation(spark):
    stem = "".join(Random(1).choices("abcd", k=100_000))
    canonical = f"{stem}xy"
    variants = [
        f"{stem}x",
        f"{stem}xz",
        f"{stem[:500]}é{stem[500:]}xy",
        f"{stem[1:]}xy",
    ]
    rows = collect_spelling_groups(
        spark, [*[canonical] * 6, *[*variants, f"{stem}yx"] * 3]
    )
    assert {row.word: row.form for row in rows} == {
        canonical: None,
        f"{stem}yx": None,
    } | dict.fromkeys(variants, canonical)


def test_empty_input_and_invalid_config(spark):
    assert collect_spelling_groups(spark, []) == []
    assert (
        group_spellings(table(spark, [(None,), ("",)] * 3, "word string")).collect()
        == []
    )
    with pytest.raises(ValueError):
        SpellingConfig(form_ratio=1)
