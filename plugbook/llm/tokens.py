"""Tokenize batches of texts within a Spark task."""

from __future__ import annotations

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from plugbook.llm.arrays import counts_to_offsets, decoded

# Token ids are stored as unsigned little-endian integers of this many bytes.
ID_BYTES = 4
MAX_CACHE_BYTES = 32 * 1024 * 1024

_CHUNKS_PER_CALL = 2000


class BatchTokenizer:
    """Encode texts with a `tokenizers` JSON definition, without truncation or added special tokens.

    Byte-level BPE never merges across word boundaries, so texts are split there and each distinct
    chunk is encoded once, which is several times faster. Other tokenizer types encode whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Each Spark task gets a single core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._token_bytes = (
            _token_bytes(config) if _splits_at_word_boundaries(config) else None
        )
        self._chunks = self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array, end_id: int) -> tuple[pa.Buffer, np.ndarray]:
        """Return one buffer of token ids for the UTF-8 `texts`, with `end_id` after each text, and the id count per text."""
        data, text_offsets = _get_data_and_offsets(texts.cast(pa.large_binary()))
        is_boundary = self._word_ends(data)
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = _to_binary_array(data, chunk_offsets)
        dict_encoded = chunks.dictionary_encode()
        end_token = pa.array([end_id.to_bytes(ID_BYTES, "little")], pa.large_binary())
        encodings = pa.concat_arrays(
            [self._encodings(dict_encoded.dictionary), end_token]
        )

        text_ends = np.searchsorted(chunk_offsets, text_offsets[1:])
        take_indices = np.insert(
            dict_encoded.indices.to_numpy(), text_ends, len(encodings) - 1
        )
        _, id_offsets, ids = encodings.take(take_indices).buffers()
        cumulative_counts = (
            np.frombuffer(id_offsets, np.int64)[
                text_ends + np.arange(1, len(texts) + 1)
            ]
            // ID_BYTES
        )
        return ids, np.diff(cumulative_counts, prepend=0)

    def _word_ends(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the byte offsets where a Latin-letter word ends or a space follows a printable character."""
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._token_bytes is not None:
            prev_bytes, next_bytes = data[:-1], data[1:]
            next_is_space = next_bytes == ord(" ")
            prev_is_letter = (prev_bytes | 32) - ord("a") < 26
            # No two-byte UTF-8 character from U+00C0 upward is whitespace.
            prev_is_two_byte_char = np.concatenate(
                ([False], prev_bytes[:-1] - 0xC3 < 29)
            )[: len(prev_bytes)]
            next_is_delimiter = (
                (next_bytes == ord("."))
                | (next_bytes == ord(","))
                | (next_bytes == ord("\n"))
            )
            is_boundary[1:-1] = (
                next_is_space & ((prev_bytes - 33 < 94) | prev_is_two_byte_char)
                | prev_is_letter & next_is_delimiter
            )
        return is_boundary

    def _encodings(self, unique_chunks: pa.Array) -> pa.Array:
        """Return the token ids of each chunk, caching them in Arrow arrays, which use less memory than a dict."""
        if self._chunks.nbytes + self._ids.nbytes > MAX_CACHE_BYTES:
            self._chunks = self._ids = pa.array([], pa.large_binary())
        # Look up the cached chunks in the batch, so the hash table is built on the smaller side.
        batch_indices = (
            pc.index_in(self._chunks, unique_chunks)
            .fill_null(len(unique_chunks))
            .to_numpy()
        )
        cache_indices = np.full(len(unique_chunks) + 1, -1)
        cache_indices[batch_indices] = np.arange(len(batch_indices))
        cache_misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[cache_misses] = len(self._chunks) + np.arange(len(cache_misses))

        new_chunks = unique_chunks.take(cache_misses)
        chunk_batches = (
            new_chunks.slice(start, _CHUNKS_PER_CALL)
            for start in range(0, len(new_chunks), _CHUNKS_PER_CALL)
        )
        self._ids = pa.concat_arrays(
            [self._ids, *map(self._encode_apart, chunk_batches)]
        )
        self._chunks = pa.concat_arrays([self._chunks, new_chunks])
        return self._ids.take(cache_indices[:-1])

    def _encode_apart(self, chunks: pa.Array) -> pa.Array:
        """Return the token ids of each chunk. For speed, chunks adjacent at a word boundary are encoded as one text."""
        data, offsets = _get_data_and_offsets(_replace_invalid_utf8(chunks))
        segments = _to_binary_array(
            data, offsets[~self._word_ends(data)[offsets]]
        ).cast(pa.large_string())
        ids_per_segment = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                segments.to_pylist(), add_special_tokens=False
            )
        ]
        ids = np.fromiter(chain.from_iterable(ids_per_segment), "<u4")
        if self._token_bytes is None:
            id_offsets = counts_to_offsets(
                [len(segment_ids) for segment_ids in ids_per_segment]
            )
        else:
            id_offsets = np.searchsorted(
                counts_to_offsets(self._token_bytes[ids]), offsets
            )
        return _to_binary_array(ids, id_offsets * ID_BYTES)


def _get_data_and_offsets(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `values` and the zero-based offsets that delimit each value."""
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def _replace_invalid_utf8(values: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
    """Replace invalid UTF-8 bytes with the Unicode replacement character."""
    try:
        values.cast(pa.large_string())
    except pa.ArrowInvalid:
        return pa.array(decoded(values), pa.large_binary())
    return values


def _token_bytes(config: dict) -> np.ndarray:
    """Return the byte length of each token id in a byte-level vocabulary, where one character represents one byte."""
    lengths = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    lengths |= {
        token["id"]: len(token["content"].encode())
        for token in config.get("added_tokens") or []
    }
    lookup_table = np.zeros(max(lengths) + 1, np.int64)
    lookup_table[list(lengths)] = list(lengths.values())
    return lookup_table


def _splits_at_word_boundaries(config: dict) -> bool:
    """Check that no token crosses a word boundary and that tokens reproduce the input bytes exactly."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    added_tokens = config.get("added_tokens") or []
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and config.get("normalizer") is None
        and model.get("type") == "BPE"
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not any(
            token["lstrip"] or token["rstrip"] or set(token["content"]) & set(" .,\n")
            for token in added_tokens
        )
    )
