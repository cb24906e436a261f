"""Sliding-window SimHash fingerprints and an index for exact Hamming radius search."""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np

from plugbook.llm.arrays import counts_to_offsets, concat_ranges

# Bit counts use one-byte counters, packed eight per uint64, which limits the number of hashes in a window.
MAX_WINDOW_SIZE = 255
BLOCKS, BLOCK_BITS = 4, 16

_LOW_BITS = np.uint64(0x0101010101010101)
_HIGH_BITS = np.uint64(0x8080808080808080)
_PROBE_BATCH_SIZE = 1 << 15


class CumulativeBitCounts:
    """Per-bit prefix sums over a sequence of hashes, used to compute the SimHash of any window.

    A fingerprint bit is set if it is set in more than half of the window's hashes (Charikar, 2002).
    """

    def __init__(self, hashes: np.ndarray) -> None:
        # Carries between bytes cancel out when two prefix sums are subtracted.
        self._counts = np.zeros((8, len(hashes) + 1), np.uint64)
        for bit, counts in enumerate(self._counts):
            np.cumsum((hashes >> bit) & _LOW_BITS, out=counts[1:])

    def sliding(self, size: int) -> np.ndarray:
        """Return the fingerprint of every sliding window of `size` hashes."""
        return self._majority(slice(None, -size), slice(size, None), np.array([size]))

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the fingerprint of each window [start, end)."""
        return self._majority(starts, ends, ends - starts)

    def _majority(
        self, starts: slice | np.ndarray, ends: slice | np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        # Adding this bias sets a byte's high bit exactly when its count is a majority.
        bias = (127 - sizes // 2).astype(np.uint64) * _LOW_BITS
        fingerprints = np.zeros_like(self._counts[0][ends])
        for counts in self._counts:
            votes = counts[ends] - counts[starts]
            votes += bias
            votes &= _HIGH_BITS
            fingerprints >>= 1
            fingerprints |= votes
        return fingerprints


class HammingIndex:
    """Hamming radius search using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

    Two fingerprints within `radius` bits differ by at most `radius // BLOCKS` bits in at least one block.
    Each block's table indexes a fingerprint under every key within that distance, so there are no false negatives.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        block_values = np.arange(1 << BLOCK_BITS).astype(np.uint16)
        flip_masks = block_values[np.bitwise_count(block_values) <= radius // BLOCKS]
        self._tables = []
        for block in _split_into_blocks(fingerprints):
            keys = (block[:, None] ^ flip_masks).ravel()
            counts = np.bincount(keys, minlength=len(block_values))
            postings = (np.argsort(keys, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            self._tables.append(
                (counts > 0, counts_to_offsets(counts).astype(np.int32), postings)
            )

    @staticmethod
    def entries_per_fingerprint(radius: int) -> int:
        return BLOCKS * sum(
            comb(BLOCK_BITS, n_flips) for n_flips in range(radius // BLOCKS + 1)
        )

    def search(self, probes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield (probe index, fingerprint index, distance) once for each pair within the radius."""
        for batch_start in range(0, len(probes), _PROBE_BATCH_SIZE):
            batch = probes[batch_start : batch_start + _PROBE_BATCH_SIZE]
            matches = set()
            for keys, (occupied, offsets, postings) in zip(
                _split_into_blocks(batch), self._tables
            ):
                hits = np.flatnonzero(occupied.take(keys))
                slots = keys[hits].astype(np.intp)
                starts = offsets.take(slots)
                counts = offsets[1:].take(slots) - starts
                probe_idx = np.repeat(hits, counts)
                candidate_idx = postings.take(concat_ranges(starts, counts))
                distances = np.bitwise_count(
                    batch.take(probe_idx) ^ self._fingerprints.take(candidate_idx)
                )
                in_radius = np.flatnonzero(distances <= self._radius)
                matches.update(
                    zip(
                        (probe_idx[in_radius] + batch_start).tolist(),
                        candidate_idx[in_radius].tolist(),
                        distances[in_radius].tolist(),
                    )
                )
            yield from matches


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(fingerprints).view(np.uint16).reshape(-1, BLOCKS).T
