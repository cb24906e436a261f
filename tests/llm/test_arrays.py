"""The steps within tasks, against plain Python."""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from plugbook.llm import arrays
from plugbook.llm.arrays import WordTokenizer, counts_to_offsets
from plugbook.llm.minhash import LshBanding, find_component_roots, jaccard_matrix
from plugbook.llm.simhash import MAX_WINDOW_SIZE, HammingIndex, CumulativeBitCounts

RANDOM = np.random.default_rng(1)


def random_hashes(count: int) -> np.ndarray:
    return RANDOM.integers(0, 2**64, count, np.uint64)


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("abAB1é É—字\N{NO-BREAK SPACE}\n.,🙂", max_size=30), max_size=5)
)
def test_words_are_found_and_equal_words_hash_alike(texts):
    words = WordTokenizer().read(texts)
    expected = [regex.findall(r"[\p{L}\p{M}\p{N}]+", text) for text in texts]
    found = [
        "\n".join(texts)[start:end] for start, end in zip(words.starts, words.ends)
    ]
    assert [
        found[start:end] for start, end in zip(words.bounds, words.bounds[1:])
    ] == expected
    for (first, a), (second, b) in product(zip(found, words.hashes), repeat=2):
        assert (first.lower() == second.lower()) == (a == b)


def test_reading_in_blocks_changes_nothing(monkeypatch):
    texts = ["one two three " * 40, "x" * 200, "", "four"]
    whole = WordTokenizer().read(texts)
    monkeypatch.setattr(arrays, "SLICE_BYTES", 8)
    assert all((a == b).all() for a, b in zip(whole, WordTokenizer().read(texts)))


def test_slices_keep_every_row_in_order():
    values = [b"x" * size for size in (0, 5, 50, 0, 0, 3, 3, 3, 9)]
    parts = list(arrays.slice_batches([pa.record_batch({"text": values})], "text", 10))
    assert (
        len(parts) > 2
        and [value for part in parts for value in part["text"].to_pylist()] == values
    )


@pytest.mark.parametrize("size", [1, 2, 7, 128, MAX_WINDOW_SIZE])
def test_sliding_fingerprints_are_majority_votes(size):
    hashes = np.concatenate([random_hashes(300), np.full(300, 2**64 - 1, np.uint64)])
    bits = (hashes[:, None] >> np.arange(64, dtype=np.uint64)) & 1
    majorities = [
        2 * bits[start : start + size].sum(axis=0) > size
        for start in range(len(hashes) - size + 1)
    ]
    expected = [
        sum(1 << int(bit) for bit in np.flatnonzero(majority))
        for majority in majorities
    ]
    starts = np.arange(len(expected))
    assert (
        CumulativeBitCounts(hashes).sliding(size).tolist()
        == CumulativeBitCounts(hashes).between(starts, starts + size).tolist()
        == expected
    )


@pytest.mark.parametrize("radius", [0, 3, 7, 11, 14])
def test_the_index_finds_exactly_the_fingerprints_within_the_radius(radius):
    stored = random_hashes(60)
    flips = [
        sum(1 << int(bit) for bit in RANDOM.choice(64, count % 18, replace=False))
        for count in range(3000)
    ]
    probes = np.resize(stored, 3000) ^ np.array(flips, np.uint64)
    distances = np.bitwise_count(probes[:, None] ^ stored)
    expected = [
        (probe, owner, distances[probe, owner])
        for probe, owner in np.argwhere(distances <= radius)
    ]
    assert sorted(HammingIndex(stored, radius).search(probes)) == expected


@pytest.mark.parametrize(
    ("threshold", "recall"), [(0.8, 0.9999), (0.5, 0.99), (0.95, 0.9), (1.0, 0.99)]
)
def test_bandings_reach_their_recall_within_the_budget(threshold, recall):
    banding = LshBanding.for_recall(threshold, recall, 256)
    assert banding.recall(threshold) >= recall and banding.bands * banding.rows <= 256


def test_an_unreachable_recall_is_refused():
    with pytest.raises(ValueError, match="cannot reach"):
        LshBanding.for_recall(0.1, 0.9999, 16)


def test_bands_agree_as_often_as_theory_says():
    banding = LshBanding(31, 6)
    pool = random_hashes(500 * 100).reshape(500, 100)
    first, second = (
        banding.hashes(sets.ravel(), np.arange(500) * 90)
        for sets in (pool[:, :90], pool[:, 10:])
    )
    assert (first == second).mean() == pytest.approx(0.8**6, abs=0.015)
    assert (first == second).any(axis=1).all()


def test_jaccard_matrix_and_components():
    sets = [
        RANDOM.integers(0, 12, size).astype(np.uint64)
        for size in RANDOM.integers(1, 20, 25)
    ]
    expected = [[len({*a} & {*b}) / len({*a} | {*b}) for b in sets] for a in sets]
    assert (
        jaccard_matrix(
            np.concatenate(sets), counts_to_offsets(list(map(len, sets)))
        ).tolist()
        == expected
    )
    linked = np.zeros((5, 5), bool)
    linked[[0, 4, 1], [4, 2, 1]] = True
    assert find_component_roots(linked | linked.T).tolist() == [0, 1, 0, 3, 0]
