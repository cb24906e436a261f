"""Detect benchmark contamination in documents, including lightly edited copies of benchmark items."""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from math import acos, ceil, pi
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plugbook.llm.arrays import (
    WordTokenizer,
    TokenizedTexts,
    decoded,
    slice_batches,
    rolling_hashes,
)
from plugbook.llm.expressions import null_to_empty, to_utf8_bytes
from plugbook.llm.simhash import MAX_WINDOW_SIZE, HammingIndex, CumulativeBitCounts
from plugbook.llm.tasks import map_batches
from plugbook.operators.joins import lookup_join, union_all
from plugbook.workspace import materialize_as_parquet

SHINGLE_WORDS = 2
# A larger Hamming radius produces too many false-positive candidates.
MAX_RADIUS = 19
# Per-task memory budget for the item index during one pass over the documents.
MAX_INDEX_BYTES = 64 * 1024 * 1024

_LEAKS = (
    "doc_id long, item_id long, start long, end long, distance int, similarity double"
)
_LEAK_TYPES = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.float64())


@dataclass(frozen=True)
class ContaminationConfig:
    # Minimum weighted Jaccard similarity between the word bigrams of an item and of the matching text.
    threshold: float = 0.6
    # Maximum Hamming distance for a window to be a candidate. Derived from the threshold by default.
    radius: int | None = None
    # Minimum item length. Increase it to skip items short enough to be common phrases.
    min_words: int = 1

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 <= self.search_radius <= MAX_RADIUS
            and self.min_words >= 1
        ):
            raise ValueError(
                f"Unusable rules: {self}; a threshold below 0.43 needs a radius of {MAX_RADIUS} or less"
            )

    @property
    def search_radius(self) -> int:
        """The configured radius, or the expected Hamming distance at the similarity threshold."""
        cosine = 2 * self.threshold / (1 + self.threshold)
        return ceil(64 * acos(cosine) / pi) if self.radius is None else self.radius


def find_contamination(
    documents: DataFrame,
    items: DataFrame,
    rules: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Find the best match of each of the `items` (`item_id`, `text`) in each of the `documents` (`doc_id`, `text`).

    A sliding window of roughly the item's length moves over each text one word at a time. A window
    is a candidate if and only if its SimHash is within the Hamming radius of the item's prefix or
    suffix fingerprint. Candidates are expanded to the item's exact length and verified by weighted
    Jaccard similarity, where a word bigram's weight is its letter count times its frequency. Items
    longer than 256 words are covered by multiple windows but still verified as a whole. Exact copies
    of any length are always found. An edited copy is missed if all its fingerprints fall outside the radius.

    Case, punctuation and whitespace are ignored. In scripts without spaces, each character is a word.
    Documents are never shuffled. Items are sent to the tasks in size-bounded blocks, with one pass
    over the documents per block.

    Returns `doc_id`, `item_id`, the match's `start` and `end` in code points, the Hamming `distance`
    and the `similarity`. Similarity ties are broken by smallest distance, then earliest position.
    Null or empty texts and empty inputs produce no matches. Texts are never truncated, null IDs are
    passed through, duplicate rows produce a single match, and extra columns are ignored.
    """
    texts_df = documents.select(
        F.col("doc_id").cast("long"), to_utf8_bytes("text").alias("text")
    )
    match_dfs = [
        materialize_as_parquet(
            map_batches(texts_df, partial(_search_batches, block, rules), _LEAKS),
            "leaks",
        )
        for block in _partition_items(items, rules)
    ]
    best_match = F.min(
        F.struct(
            (-F.col("similarity")).alias("rank"),
            "distance",
            "start",
            "end",
            "similarity",
        )
    )
    matches_df = (
        union_all(match_dfs).groupBy("doc_id", "item_id").agg(best_match.alias("best"))
    )
    return matches_df.select(
        "doc_id",
        "item_id",
        "best.start",
        "best.end",
        "best.distance",
        "best.similarity",
    )


def flag_contaminated_documents(
    documents: DataFrame,
    items: DataFrame,
    rules: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return a `contaminated` flag, the matching `item_ids` and the highest `similarity` for each document row.

    Rows with the same `doc_id`, including null, get the same result. See `find_contamination` for other edge cases.
    """
    by_doc = find_contamination(documents, items, rules).groupBy("doc_id")
    summary_df = by_doc.agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.max("similarity").alias("similarity"),
    )
    return lookup_join(documents.select("doc_id"), summary_df, ["doc_id"]).select(
        "doc_id",
        F.col("similarity").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array().cast("array<long>")).alias("item_ids"),
        "similarity",
    )


def _partition_items(
    items: DataFrame, rules: ContaminationConfig
) -> Iterator[list[tuple[int | None, str]]]:
    """Deduplicate and hash-partition items into one or more blocks, targeting `MAX_INDEX_BYTES` per block index."""
    distinct_df = items.select(
        F.col("item_id").cast("long"), null_to_empty("text").alias("text")
    ).distinct()
    # A word takes at least two bytes including its separator, and each index entry takes four bytes.
    text_bytes = F.octet_length("text")
    index_bytes = (
        (2 + text_bytes / (2 * MAX_WINDOW_SIZE))
        * 4
        * HammingIndex.entries_per_fingerprint(rules.search_radius)
    )
    total_bytes = (
        distinct_df.agg(F.sum(index_bytes + 32 * text_bytes.cast("long"))).first()[0]
        or 0
    )
    num_blocks = max(1, ceil(total_bytes / MAX_INDEX_BYTES))
    for block_id in range(num_blocks):
        yield [
            tuple(row)
            for row in distinct_df.filter(
                F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block_id
            ).collect()
        ]


class _BenchmarkItem(NamedTuple):
    item_id: int | None
    words: int
    weights: Counter


class _Shingles:
    """Shingles of `size` words over a batch of texts, indexed by the position of their first word."""

    def __init__(self, words: TokenizedTexts, size: int) -> None:
        self.words, self.overhang = words, size - 1
        self.hashes = rolling_hashes(words.hashes, size)
        self.votes = CumulativeBitCounts(self.hashes)
        word_lengths = words.ends - words.starts
        self._letters = sum(
            word_lengths[offset : offset + len(self.hashes)] for offset in range(size)
        )

    def weights(self, start_word: int, end_word: int) -> Counter:
        span = slice(start_word, end_word - self.overhang)
        weights = {}
        for shingle, weight in zip(
            self.hashes[span].tolist(), self._letters[span].tolist()
        ):
            weights[shingle] = weights.get(shingle, 0) + weight
        return Counter(weights)


class _ItemIndex:
    """SimHash index of the items with shingle size `shingle_size`, which is 1 only for single-word items.

    Items of similar length share a window size, so one scan covers all of them.
    """

    def __init__(
        self,
        item_ids: Sequence[int | None],
        words: TokenizedTexts,
        shingle_size: int,
        rules: ContaminationConfig,
    ) -> None:
        self._threshold = rules.threshold
        self._shingle_words = shingle_size
        shingles = _Shingles(words, shingle_size)
        bounds = words.bounds.tolist()
        self.items = []
        windows_by_size = defaultdict(list)
        for item_id, start, end in zip(item_ids, bounds, bounds[1:]):
            if (
                end - start >= rules.min_words
                and min(end - start, SHINGLE_WORDS) == shingle_size
            ):
                num_shingles = end - start - shingles.overhang
                size = _quantize_window_size(num_shingles)
                offsets = {*range(0, num_shingles - size, size), num_shingles - size}
                windows_by_size[size] += [
                    (start + offset, len(self.items), offset) for offset in offsets
                ]
                self.items.append(
                    _BenchmarkItem(item_id, end - start, shingles.weights(start, end))
                )
        self._sizes = {}
        for size, windows in windows_by_size.items():
            starts = np.array([start for start, _, _ in windows])
            self._sizes[size] = (
                HammingIndex(
                    shingles.votes.between(starts, starts + size), rules.search_radius
                ),
                windows,
            )

    def matches(self, words: TokenizedTexts) -> Iterator[tuple]:
        """Yield (text_idx, item_id, start, end, distance, similarity) for the best verified match per text and item."""
        shingles = _Shingles(words, self._shingle_words)
        best_matches, seen = {}, set()
        for distance, *window in sorted(self._candidates(shingles)):
            start, end, text_idx, item_idx = window = tuple(window)
            key = text_idx, self.items[item_idx].item_id
            best_similarity = best_matches[key][-1] if key in best_matches else 0
            if best_similarity < 1 and window not in seen:
                seen.add(window)
                similarity = _weighted_jaccard(
                    self.items[item_idx].weights, shingles.weights(start, end)
                )
                if similarity >= self._threshold and similarity > best_similarity:
                    span = (
                        words.starts[start] - words.origins[text_idx],
                        words.ends[end - 1] - words.origins[text_idx],
                    )
                    best_matches[key] = *key, *span, distance, similarity
        return iter(best_matches.values())

    def _candidates(
        self, shingles: _Shingles
    ) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield (distance, start_word, end_word, text_idx, item_idx), with windows clipped to text boundaries."""
        bounds = shingles.words.bounds
        shingle_counts = np.diff(bounds) - shingles.overhang
        text_bounds = bounds.tolist()
        for size, (index, windows) in self._sizes.items():
            for position, window_idx, distance in index.search(
                shingles.votes.sliding(size)
            ):
                text_idx = bisect_right(text_bounds, position) - 1
                if position + size + shingles.overhang <= text_bounds[text_idx + 1]:
                    _, item_idx, offset = windows[window_idx]
                    start = position - offset
                    end = position - offset + self.items[item_idx].words
                    yield distance, max(start, text_bounds[text_idx]), min(
                        end, text_bounds[text_idx + 1]
                    ), text_idx, item_idx
            # Treat a text shorter than the window as a single window.
            short_texts = np.flatnonzero(
                (shingle_counts < size) & (2 * shingle_counts >= size)
            )
            fingerprints = shingles.votes.between(
                bounds[short_texts], bounds[short_texts] + shingle_counts[short_texts]
            )
            for position, window_idx, distance in index.search(fingerprints):
                text_idx = int(short_texts[position])
                yield distance, text_bounds[text_idx], text_bounds[
                    text_idx + 1
                ], text_idx, windows[window_idx][1]


def _quantize_window_size(shingles: int) -> int:
    """Cap `shingles` at `MAX_WINDOW_SIZE` and round down to three significant bits, a reduction of under 20%.

    Small window sizes are made odd, because tied bit votes would make unrelated fingerprints similar.
    """
    size = min(shingles, MAX_WINDOW_SIZE)
    dropped_bits = max(size.bit_length() - 3, 0)
    return (size - 1) | 1 if size < 10 else size >> dropped_bits << dropped_bits


def _weighted_jaccard(left: Counter, right: Counter) -> float:
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection / (left.total() + right.total() - intersection)


def _search_batches(
    items: Sequence[tuple[int | None, str]],
    rules: ContaminationConfig,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    tokenizer = WordTokenizer(split_unspaced=True)
    item_ids = [item_id for item_id, _ in items]
    item_words = tokenizer.read([text for _, text in items])
    indexes = [
        _ItemIndex(item_ids, item_words, size, rules) for size in (1, SHINGLE_WORDS)
    ]
    for batch in slice_batches(batches, "text"):
        doc_ids, words = batch["doc_id"].to_pylist(), tokenizer.read(
            decoded(batch["text"])
        )
        rows = [
            (doc_ids[text_idx], *match)
            for index in indexes
            if index.items
            for text_idx, *match in index.matches(words)
        ]
        if rows:
            columns = [
                pa.array(values, data_type)
                for values, data_type in zip(zip(*rows), _LEAK_TYPES)
            ]
            yield pa.record_batch(
                columns, ["doc_id", "item_id", "start", "end", "distance", "similarity"]
            )
