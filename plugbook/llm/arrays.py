"""Vectorised steps for use within tasks: batches of texts, their words and their shingles."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Arrays for this much text stay within a processor's cache.
SLICE_BYTES = 1 << 19

# The first and last code points of the scripts that leave no spaces between words: Thai and Lao,
# Myanmar, Khmer, the kana, and the Han characters.
UNSPACED = (
    (0xE00, 0xEFF),
    (0x1000, 0x109F),
    (0x1780, 0x17FF),
    (0x3040, 0x30FF),
    (0x3400, 0x9FFF),
    (0x20000, 0x323AF),
)

_ODD_BASE = 0x9E3779B97F4A7C15
_SPACE = re.compile(r"\s")


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about `size` bytes of `column`, or one longer value."""
    for batch in batches:
        if batch.num_rows:
            parts = (
                np.cumsum(
                    pc.binary_length(batch[column]).to_numpy().astype(np.int64) + 1
                )
                // size
            )
            cuts = [0, *(np.flatnonzero(np.diff(parts)) + 1), batch.num_rows]
            yield from (
                batch.slice(start, end - start) for start, end in zip(cuts, cuts[1:])
            )


def decoded(values: pa.Array) -> list[str]:
    """Binary values as text. Bytes that are not UTF-8 become the replacement character."""
    return [value.decode(errors="replace") for value in values.to_pylist()]


def mix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser, after which every bit depends on all bits of a value."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def generate_odd_constants(count: int) -> np.ndarray:
    """Odd 64-bit numbers that look random and are the same in every task."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * _ODD_BASE) | 1


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """`range(start, start + count)` for each start, one after the other."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(
        counts.sum()
    )


def counts_to_offsets(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where runs of the given lengths start, followed by where the last one ends."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def to_list_array(
    values: np.ndarray, counts: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """`values` as consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def rolling_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """A hash of every `size` consecutive values."""
    count = max(len(values) - size + 1, 0)
    total = np.zeros(count, np.uint64)
    for offset, factor in enumerate(generate_odd_constants(size)):
        total += values[offset : offset + count] * factor
    return mix64(total)


class TokenizedTexts(NamedTuple):
    """The words of several texts. Those of text `i` are at `bounds[i]:bounds[i + 1]`."""

    hashes: np.ndarray
    # Code points from the start of the first text, with one more between texts.
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    # Where each text starts, on the same scale.
    origins: np.ndarray

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of each text's runs of `size` words, and their bounds. A shorter text is one run."""
        lengths = np.diff(self.bounds)
        starts = self.bounds[:-1] + np.arange(len(lengths)) * (size - 1)
        padded = np.zeros(len(self.hashes) + len(lengths) * (size - 1), np.uint64)
        padded[concat_ranges(starts, lengths)] = self.hashes
        counts = np.maximum(lengths - size + 1, lengths > 0)
        return rolling_hashes(padded, size)[
            concat_ranges(starts, counts)
        ], counts_to_offsets(counts)


class WordTokenizer:
    """Finds and hashes words, which are runs of letters, marks and digits in any script. Case is ignored.

    With `split_unspaced`, each character of a script without spaces is a word of its own.
    """

    def __init__(self, split_unspaced: bool = False) -> None:
        self._unspaced_edges = (
            np.add(UNSPACED, [0, 1]).ravel() if split_unspaced else None
        )
        self._letters = np.zeros(0, np.uint64)
        self._powers = self._inverse_powers = np.zeros(0, np.uint64)

    def letters(self, text: str) -> np.ndarray:
        """For each code point a random number that stands for its lower case, or 0 outside words."""
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        highest = int(codes.max(initial=0))
        if highest >= len(self._letters):
            characters = map(chr, range(min(2 * highest + 1, 0x110000)))
            lowered = [
                ord(c.lower()[0]) if unicodedata.category(c)[0] in "LMN" else 0
                for c in characters
            ]
            self._letters = mix64(np.array(lowered, np.uint64))
        return self._letters.take(codes)

    def read(self, texts: Sequence[str]) -> TokenizedTexts:
        joined = "\n".join(texts)
        blocks, start = [], 0
        # One very long text is read in blocks too, since a block needs many bytes per character.
        while not blocks or start < len(joined):
            gap = _SPACE.search(joined, start + 2 * SLICE_BYTES)
            end = gap.start() if gap else len(joined)
            blocks.append(self._read_block(joined[start:end], start))
            start = end
        hashes, starts, ends = map(np.concatenate, zip(*blocks))
        origins = counts_to_offsets([len(text) + 1 for text in texts])
        return TokenizedTexts(
            hashes, starts, ends, np.searchsorted(starts, origins), origins
        )

    def _read_block(
        self, text: str, offset: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        values = self.letters(f" {text} ")
        in_word = values != 0
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts, ends = edges[::2], edges[1::2]
        if self._unspaced_edges is not None:
            codes = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
            if codes.max() >= self._unspaced_edges[0]:
                is_alone = (
                    np.searchsorted(self._unspaced_edges, codes, side="right") % 2 == 1
                )
                cuts = np.flatnonzero(
                    in_word[1:] & in_word[:-1] & (is_alone[1:] | is_alone[:-1])
                )
                starts = np.union1d(starts, cuts)
                ends = np.union1d(ends, cuts)
        if len(values) > len(self._powers):
            size = len(values) + SLICE_BYTES // 4
            self._powers = np.cumprod(np.full(size, _ODD_BASE, np.uint64))
            self._inverse_powers = np.cumprod(
                np.full(size, pow(_ODD_BASE, -1, 1 << 64), np.uint64)
            )
        # A word's polynomial hash is a difference of running sums, scaled back to position zero.
        values *= self._powers[: len(values)]
        sums = np.cumsum(values, out=values)
        return (
            mix64((sums[ends] - sums[starts]) * self._inverse_powers[starts]),
            starts + offset,
            ends + offset,
        )
