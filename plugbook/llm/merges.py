"""Vectorised byte-pair encoding (BPE) within a task: tokenize speculatively, verify, and re-merge invalid spans.

A token sequence equals the BPE output if and only if each token is the encoding of its own bytes and
no earlier merge would have crossed the boundary between adjacent tokens (Berglund and van der Merwe,
"Formalizing BPE tokenization", 2023). Each adjacent pair can be checked independently.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd

from plugbook.llm.arrays import counts_to_offsets, concat_ranges

# Token IDs are assigned in creation order: bytes, end-of-word bytes, then merges.
NUM_BYTE_VALUES = 256
NUM_BASE_SYMBOLS = 2 * NUM_BYTE_VALUES
_NO_MERGE = 2**31 - 1
_NO_TOKEN = -1
# Vectorised merging takes one pass per merge, so longer spans are merged individually.
_SHORT_SPAN_LENGTH = 64


class MergeTable:
    """A vocabulary's BPE `merges`, where merge `i` combines two earlier tokens into token `NUM_BASE_SYMBOLS + i`.

    Words are passed as a flat symbol array, with word offsets in `bounds`. Tokens are returned in an array
    of the same length, with each token ID at the position of its first symbol and a negative value elsewhere.
    """

    def __init__(self, merges: Sequence[tuple[int, int]]) -> None:
        left, right = np.array(merges, np.int64).reshape(-1, 2).T
        self._left, self._right = left, right
        self._pairs = pd.Index(left << 32 | right)

        # Unreachable tokens, which BPE would never produce from their own bytes, must not be proposed.
        is_reachable = self.compatible(
            left, right, before=NUM_BASE_SYMBOLS + np.arange(len(merges))
        ).tolist()
        symbols_by_token = {symbol: (symbol,) for symbol in range(NUM_BASE_SYMBOLS)}
        for rank, (left_token, right_token) in enumerate(merges):
            if (
                is_reachable[rank]
                and left_token in symbols_by_token
                and right_token in symbols_by_token
            ):
                symbols_by_token[NUM_BASE_SYMBOLS + rank] = (
                    symbols_by_token[left_token] + symbols_by_token[right_token]
                )

        # Build a trie in which node 0 is the root and edge `i` leads to node `i + 1`.
        edges, terminal_nodes = {}, []
        for token_symbols in symbols_by_token.values():
            node = 0
            for symbol in token_symbols:
                node = edges.setdefault(
                    node * NUM_BASE_SYMBOLS + symbol, len(edges) + 1
                )
            terminal_nodes.append(node)
        self._edges = pd.Index(np.array(list(edges), np.int64))
        self._token_at = np.full(len(edges) + 1, _NO_TOKEN)
        self._token_at[terminal_nodes] = list(symbols_by_token)

    def encode(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the tokens and a mask of the words that fell back to exact BPE merging.

        The fallback only re-merges the spans around incompatible pairs. The span boundaries are then
        verified like any other pair, and the radius doubles for those that fail. A sentence in a script
        without spaces therefore costs little more than the same bytes split into short words.
        """
        tokens = self.propose(symbols, bounds)
        is_interior = np.ones(len(symbols) + 1, bool)
        is_interior[bounds] = False
        invalid_boundaries = self._failing(
            tokens, np.flatnonzero(is_interior[:-1] & (tokens >= 0))
        )
        needs_fallback = np.diff(np.searchsorted(invalid_boundaries, bounds)) > 0
        radius = 1
        while len(invalid_boundaries):
            starts, ends = _spans_around_faults(
                tokens, bounds, invalid_boundaries, radius
            )
            self._merge_stretches(symbols, tokens, starts, ends)
            boundaries = np.sort(np.append(starts, ends))
            invalid_boundaries = self._failing(
                tokens, boundaries[is_interior[boundaries]]
            )
            radius = 2 * radius
        return tokens, needs_fallback

    def propose(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Tokenize each word by greedy longest match."""
        size = len(symbols)
        longest_match = np.full(size, _NO_TOKEN)
        next_start = np.full(size + 1, size)
        starts = cursor = np.arange(size)
        nodes = np.zeros(size, np.int64)
        word_ends = np.repeat(bounds[1:], np.diff(bounds))
        while len(starts):
            nodes = (
                self._edges.get_indexer(nodes * NUM_BASE_SYMBOLS + symbols[cursor]) + 1
            )
            cursor = cursor + 1
            node_tokens = self._token_at[nodes]
            matched = np.flatnonzero(node_tokens >= 0)
            longest_match[starts[matched]], next_start[starts[matched]] = (
                node_tokens[matched],
                cursor[matched],
            )
            active = np.flatnonzero((nodes > 0) & (cursor < word_ends))
            starts = starts[active]
            cursor = cursor[active]
            nodes = nodes[active]
            word_ends = word_ends[active]

        # Follow the matches from each word start by pointer jumping, doubling the distance on every pass.
        is_token_start = np.zeros(size + 1, bool)
        is_token_start[bounds] = True
        while not is_token_start[reached := next_start[is_token_start]].all():
            is_token_start[reached] = True
            next_start = next_start[next_start]
        return np.where(is_token_start[:-1], longest_match, _NO_TOKEN)

    def compatible(
        self, left: np.ndarray, right: np.ndarray, before: np.ndarray | None = None
    ) -> np.ndarray:
        """Return whether no merge crosses each token pair's boundary, optionally only among token IDs below `before`.

        The later token of each pair is repeatedly split until both sides are base symbols. At each step,
        the two tokens at the boundary must not merge earlier than the token that was just split.
        """
        is_compatible = np.ones(len(left), bool)
        pair_indices = np.arange(len(left))
        limit = np.full(len(left), _NO_MERGE) if before is None else before
        while len(pair_indices):
            crosses_boundary = self._merged(left, right) < limit
            is_compatible[pair_indices[crosses_boundary]] = False
            active = np.flatnonzero(
                ~crosses_boundary & (np.maximum(left, right) >= NUM_BASE_SYMBOLS)
            )
            pair_indices = pair_indices[active]
            left = left[active]
            right = right[active]
            # Equal-rank merges apply left to right, so a boundary merge comes after the left token's and before the right's.
            left_is_later = left > right
            rank = np.maximum(left, right) - NUM_BASE_SYMBOLS
            limit = np.where(left_is_later, left, right + 1)
            left = np.where(left_is_later, self._right[rank], left)
            right = np.where(left_is_later, right, self._left[rank])
        return is_compatible

    def _failing(self, tokens: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
        """Return the `boundaries` at which a token is incompatible with the previous token."""
        token_starts = np.flatnonzero(tokens >= 0)
        prev_starts = token_starts[np.searchsorted(token_starts, boundaries) - 1]
        return boundaries[~self.compatible(tokens[prev_starts], tokens[boundaries])]

    def _merge_stretches(
        self,
        symbols: np.ndarray,
        tokens: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> None:
        """Overwrite each span of `tokens` in place with the BPE encoding of that span's symbols in isolation."""
        lengths = ends - starts
        is_short = lengths <= _SHORT_SPAN_LENGTH
        positions = concat_ranges(starts[is_short], lengths[is_short])
        tokens[positions] = self._merge_side_by_side(
            symbols[positions], lengths[is_short]
        )
        for start, end in zip(starts[~is_short], ends[~is_short]):
            tokens[start:end] = self._merge_alone(symbols[start:end])

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left << 32 | right)
        return np.where(ranks < 0, _NO_MERGE, ranks + NUM_BASE_SYMBOLS)

    def _merge_side_by_side(
        self, tokens: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Merge spans in vectorised passes, each applying the leftmost lowest-rank merge of every unfinished span."""
        active = np.arange(len(tokens))
        while len(lengths):
            bounds = counts_to_offsets(lengths)
            active_tokens = tokens[active]
            merged = self._merged(active_tokens, np.roll(active_tokens, -1))
            merged[bounds[1:] - 1] = _NO_MERGE
            best_merge = np.minimum.reduceat(
                merged << 32 | np.arange(len(active)), bounds[:-1]
            )
            has_merge = best_merge >> 32 != _NO_MERGE
            merge_idx = best_merge[has_merge] & 0xFFFFFFFF
            tokens[active[merge_idx]], tokens[active[merge_idx + 1]] = (
                merged[merge_idx],
                _NO_TOKEN,
            )
            keep_mask = np.repeat(has_merge, lengths)
            keep_mask[merge_idx + 1] = False
            active = active[keep_mask]
            lengths = lengths[has_merge] - 1
        return tokens

    def _merge_alone(self, symbols: np.ndarray) -> list[int]:
        """Merge a single span using a doubly linked list and a priority queue of candidate merges."""
        tokens, size = symbols.tolist(), len(symbols)
        next_pos = list(range(1, size + 1))
        prev_pos = list(range(-1, size))
        heap: list[tuple[int, int, int, int]] = []

        def push_candidate(pos: int) -> None:
            if pos >= 0 and next_pos[pos] < size:
                left, right = tokens[pos], tokens[next_pos[pos]]
                if (pair := left << 32 | right) in self._pairs:
                    heapq.heappush(heap, (self._pairs.get_loc(pair), pos, left, right))

        for pos in range(size):
            push_candidate(pos)
        while heap:
            rank, pos, left, right = heapq.heappop(heap)
            if tokens[pos] == left and tokens[right_pos := next_pos[pos]] == right:
                tokens[pos], tokens[right_pos] = NUM_BASE_SYMBOLS + rank, _NO_TOKEN
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return tokens


def _spans_around_faults(
    tokens: np.ndarray, bounds: np.ndarray, invalid_boundaries: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (starts, ends) of `radius` tokens either side of the sorted `invalid_boundaries`, clipped to words, merging overlaps."""
    token_starts = np.append(np.flatnonzero(tokens >= 0), len(tokens))
    token_idx = np.searchsorted(token_starts, invalid_boundaries)
    word_idx = np.searchsorted(bounds, invalid_boundaries) - 1
    starts = np.maximum(
        token_starts.take(token_idx - radius, mode="clip"), bounds[word_idx]
    )
    ends = np.minimum(
        token_starts.take(token_idx + radius, mode="clip"), bounds[word_idx + 1]
    )
    is_disjoint = ends[:-1] <= starts[1:]
    return starts[np.append(True, is_disjoint)], ends[np.append(is_disjoint, True)]
