"""MinHash LSH banding for shingle sets, and exact Jaccard similarity within blocks of sets."""

from __future__ import annotations

from math import ceil, log
from typing import NamedTuple

import numpy as np

from plugbook.llm.arrays import counts_to_offsets, mix64, generate_odd_constants

_MAX_MATRIX_CELLS = 1 << 21


class LshBanding(NamedTuple):
    """LSH parameters: two sets are a candidate pair if all `rows` MinHash values match in any of the `bands` bands."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> LshBanding:
        """Return the most selective banding within `max_hashes` that achieves `recall` at similarity `threshold`."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("The threshold must be in (0, 1] and the recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            band_miss_prob = 1 - threshold**rows
            if band_miss_prob < 1:
                bands = (
                    ceil(log(1 - recall) / log(band_miss_prob)) if band_miss_prob else 1
                )
                if bands * rows <= max_hashes:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
        )

    def recall(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    def hashes(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return one row of band hashes per set. `starts` holds the offset of each non-empty set in `shingles`."""
        values = (shingles >> 32).astype(np.uint32)
        multipliers = generate_odd_constants(self.bands * self.rows)
        permuted = np.empty_like(values)
        signatures = np.empty((len(multipliers), len(starts)), np.uint32)
        for multiplier, min_hashes in zip(multipliers.astype(np.uint32), signatures):
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts, out=min_hashes
            )
        weighted = (signatures * multipliers[:, None]).reshape(
            self.bands, self.rows, len(starts)
        )
        return mix64(weighted.sum(axis=1)).T.astype(np.int64)


def jaccard_matrix(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the exact pairwise Jaccard similarity of the non-empty sets `shingles[offsets[i]:offsets[i + 1]]`."""
    num_sets = len(offsets) - 1
    order = np.argsort(shingles, kind="stable")
    values = shingles[order]
    set_ids = np.repeat(np.arange(num_sets), np.diff(offsets))[order]
    is_new_value = np.concatenate(([True], values[1:] != values[:-1]))
    is_distinct = is_new_value | np.concatenate(([True], set_ids[1:] != set_ids[:-1]))
    set_ids = set_ids[is_distinct]
    doc_freqs = np.bincount(np.cumsum(is_new_value[is_distinct]) - 1)
    set_sizes = np.bincount(set_ids, minlength=num_sets)

    # Only shingles found in multiple sets contribute to an intersection. They form the columns of a binary incidence matrix.
    set_ids = set_ids[np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    column_offsets = counts_to_offsets(doc_freqs)
    chunk_size = max(_MAX_MATRIX_CELLS // num_sets, 1)
    intersections = np.zeros((num_sets, num_sets))
    for start in range(0, len(doc_freqs), chunk_size):
        chunk_freqs = doc_freqs[start : start + chunk_size]
        incidence = np.zeros((num_sets, len(chunk_freqs)), np.float32)
        row_indices = set_ids[
            column_offsets[start] : column_offsets[start + len(chunk_freqs)]
        ]
        incidence[row_indices, np.repeat(np.arange(len(chunk_freqs)), chunk_freqs)] = 1
        intersections += incidence @ incidence.T
    np.fill_diagonal(intersections, set_sizes)
    return intersections / (set_sizes[:, None] + set_sizes - intersections)


def find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of an adjacency matrix with the smallest node index in its connected component."""
    roots = np.full(len(adjacency), -1)
    for root in range(len(adjacency)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
