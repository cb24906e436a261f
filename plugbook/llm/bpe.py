"""Byte-pair encoding (BPE) and decoding of full texts, matching the output of the `tokenizers` library.

Each word is tokenized by greedy longest match, all adjacent token pairs are validated in one pass,
and only words that fail fall back to exact merging. Words are deduplicated within a batch before
encoding, and no shuffle is needed. The library's BPE model is not used, but its normaliser and
pre-tokenizer handle everything except plain Latin words, since token ids depend on its Unicode tables.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from plugbook.llm.arrays import (
    counts_to_offsets,
    decoded,
    to_list_array,
    concat_ranges,
    slice_batches,
)
from plugbook.llm.expressions import null_to_empty
from plugbook.llm.merges import NUM_BYTE_VALUES, MergeTable
from plugbook.llm.tasks import map_batches

_INPUT_COLUMN = "input"
_SLICE_BYTES = 1 << 22
# Limit the input per call, since merging uses about 100 bytes of memory per byte of text.
_BYTES_PER_CALL = 1 << 18
# Bytes that map to themselves in a byte-level vocabulary. The rest map to code points from U+0100 up.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [byte for byte in range(NUM_BYTE_VALUES) if byte not in _PRINTABLE]
_CHAR_TO_BYTE = {byte: byte for byte in _PRINTABLE} | dict(
    enumerate(_UNPRINTABLE, start=NUM_BYTE_VALUES)
)
# Tokenizer pipeline steps known to process each word independently.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_NORMALISERS = ({"type": "NFC"}, {"type": "Lowercase"}, _COLLAPSE_WHITESPACE)
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
# Latin-1 letters, which behave the same in every Unicode version.
_LATIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_BLANKS, _STOPS = b" \n", b".,:;!?"


def encode_texts(
    documents: DataFrame, tokenizer_file: str, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Encode each row's `text`, returning `keys`, token `ids` and `n_merged` (words that needed exact merging).

    `tokenizer_file` must be a byte-level BPE in the `tokenizers` format; other types raise
    ValueError. It only needs to exist on the driver. Special tokens are not added, but any that
    appear literally in a text are mapped to their ids. No truncation or padding is applied.

    Null and empty texts produce no ids, and invalid UTF-8 is treated as U+FFFD. Keys may be null or
    duplicated, other columns are ignored, and empty input produces empty output. Raises ValueError
    if a key name collides with an output column.
    """
    texts = documents.select(*keys, F.make_valid_utf8(null_to_empty("text")))
    return _map_last_column(
        texts,
        partial(_encode_batches, BpeEncoder(tokenizer_file)),
        "ids array<int>, n_merged long",
    )


def decode_ids(
    encoded: DataFrame,
    tokenizer_file: str,
    keys: Sequence[str] = ("doc_id",),
    readable: bool = False,
) -> DataFrame:
    """Decode each row's `ids`, including special tokens, returning `keys` and `text`.

    If the file defines no decoder, the text is the raw vocabulary tokens joined by spaces. With
    `readable`, tokens are converted back to bytes instead, and each end-of-word suffix becomes a space.

    Null and unknown ids are skipped, a null list is treated as empty, and an incomplete UTF-8
    sequence becomes U+FFFD. Keys and other columns are handled as in `encode_texts`.
    """
    definition = _load_tokenizer_definition(tokenizer_file)
    decoder = (definition["decoder"] or {}).get("type")
    if decoder not in (None, "ByteLevel"):
        raise ValueError(f"The decoder {decoder} of {tokenizer_file} is not supported")
    as_bytes = readable or decoder is not None
    word_suffix = readable and definition["model"].get("end_of_word_suffix")

    def decode_token(token: str) -> bytes:
        if word_suffix and token.endswith(word_suffix):
            return _token_to_bytes(token.removesuffix(word_suffix)) + b" "
        return _token_to_bytes(token) if as_bytes else token.encode()

    id_to_bytes = {
        token_id: decode_token(token)
        for token, token_id in definition["model"]["vocab"].items()
    }
    id_to_bytes |= {
        token["id"]: token["content"].encode() for token in definition["added_tokens"]
    }
    token_bytes = pa.array(
        [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 2)],
        pa.binary(),
    )
    ids_df = encoded.select(
        *keys, F.coalesce(F.col("ids").cast("array<int>"), F.array().cast("array<int>"))
    )
    return _map_last_column(
        ids_df,
        partial(_decode_batches, token_bytes, b"" if as_bytes else b" "),
        "text string",
    )


class BpeEncoder:
    """Batch BPE encoder for the definition in `tokenizer_file`. Built once on the driver and sent to tasks."""

    def __init__(self, tokenizer_file: str) -> None:
        definition = _load_tokenizer_definition(tokenizer_file)
        model = definition["model"]
        self._word_end = model.get("end_of_word_suffix") or ""
        alphabet = [
            chr(code_point)
            for code_point in sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)
        ]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        tokens = [
            *alphabet,
            *(char + self._word_end for char in alphabet),
            *map("".join, pairs),
        ]
        token_to_index = {
            token: index for index, token in reversed(list(enumerate(tokens)))
        }
        merges = [
            (
                token_to_index.get(left, len(tokens)),
                token_to_index.get(right, len(tokens)),
            )
            for left, right in pairs
        ]
        merged_indices = range(2 * NUM_BYTE_VALUES, len(tokens))
        is_ordered = all(
            max(merge) < index == token_to_index[tokens[index]]
            for index, merge in zip(merged_indices, merges)
        )
        if not is_ordered or not token_to_index.keys() <= model["vocab"].keys():
            raise ValueError(
                f"{tokenizer_file} must hold all bytes, and merges that each join earlier tokens anew"
            )
        self.merges = MergeTable(merges)
        self._ids = np.array([model["vocab"][token] for token in tokens], np.int32)

        self._added = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        added_token_pattern = (
            "|".join(map(re.escape, sorted(self._added, key=len, reverse=True)))
            or "(?!)"
        )
        self._around_added = re.compile(f"({added_token_pattern})")
        pipeline = Tokenizer.from_str(
            json.dumps(definition | {"model": model | {"vocab": {}, "merges": []}})
        )
        self._normaliser = pipeline.normalizer
        self._splitter = pipeline.pre_tokenizer
        ((sample, _),) = self._words(" A")
        self._lowers = sample.endswith(b"a")
        self._drops_spaces = not sample.startswith(b" ")

    def encode(self, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Return each text's token ids and its count of words that needed exact merging. Texts must be non-null."""
        data, text_offsets = _get_data_and_offsets(texts)
        chunk_offsets = _find_chunk_offsets(data, text_offsets)
        chunks = pa.LargeStringArray.from_buffers(
            len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), pa.py_buffer(data)
        )
        dict_encoded = chunks.dictionary_encode()
        distinct = dict_encoded.dictionary
        indices = dict_encoded.indices.to_numpy()
        slices = [
            batch[_INPUT_COLUMN]
            for batch in slice_batches(
                [pa.record_batch({_INPUT_COLUMN: distinct})],
                _INPUT_COLUMN,
                _BYTES_PER_CALL,
            )
        ]
        ids, id_counts, merged_counts = map(
            np.concatenate, zip(*map(self._encode_chunks, slices or [distinct]))
        )

        text_chunk_offsets = np.searchsorted(chunk_offsets, text_offsets)
        counts = id_counts[indices]
        ordered_ids = ids[concat_ranges(counts_to_offsets(id_counts)[indices], counts)]
        return to_list_array(
            ordered_ids, _segment_sums(counts, text_chunk_offsets)
        ), _segment_sums(merged_counts[indices], text_chunk_offsets)

    def _encode_chunks(
        self, chunks: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the flattened token ids, plus per-chunk counts of ids and of words that needed exact merging."""
        words, added_ids, word_counts = self._split(chunks)
        data, offsets = _get_data_and_offsets(words)
        symbols = data.astype(np.int64)
        if self._word_end:
            symbols[offsets[1:] - 1] += NUM_BYTE_VALUES
        tokens, was_merged = self.merges.encode(symbols, offsets)
        ids = self._ids[tokens]
        is_added = added_ids >= 0
        chunk_word_offsets = counts_to_offsets(word_counts)
        ids[offsets[:-1][is_added]] = added_ids[is_added]
        return (
            ids[tokens >= 0],
            _segment_sums(tokens >= 0, offsets[chunk_word_offsets]),
            _segment_sums(was_merged, chunk_word_offsets),
        )

    def _split(self, chunks: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Pre-tokenize `chunks`, returning the words, their added-token ids (see `_words`) and per-chunk word counts."""
        is_latin = pc.match_substring_regex(chunks, _LATIN_WORD_PATTERN)
        latin_words = chunks.filter(is_latin)
        latin_words = (
            pc.ascii_ltrim(latin_words, " ") if self._drops_spaces else latin_words
        )
        latin_words = pc.utf8_lower(latin_words) if self._lowers else latin_words
        other_chunks = [
            self._words(chunk)
            for chunk in chunks.filter(pc.invert(is_latin)).to_pylist()
        ]
        other_words = pa.array(
            [word for chunk in other_chunks for word, _ in chunk], pa.large_binary()
        )
        added_ids = np.array(
            [
                *[-1] * len(latin_words),
                *(token_id for chunk in other_chunks for _, token_id in chunk),
            ],
            np.int64,
        )

        is_latin = is_latin.to_numpy(zero_copy_only=False)
        counts = np.ones(len(chunks), np.int64)
        counts[~is_latin] = list(map(len, other_chunks))
        is_latin_word = np.repeat(is_latin, counts)
        order = (
            np.where(
                is_latin_word,
                np.cumsum(is_latin_word),
                len(latin_words) + np.cumsum(~is_latin_word),
            )
            - 1
        )
        return (
            pa.concat_arrays([latin_words.cast(pa.large_binary()), other_words]).take(
                order
            ),
            added_ids[order],
            counts,
        )

    def _words(self, chunk: str) -> list[tuple[bytes, int]]:
        """Return `(bytes, -1)` for each word, and a one-byte placeholder with its id for each added token."""
        words = []
        for piece in self._around_added.split(chunk):
            if piece in self._added:
                words.append((b"\0", self._added[piece]))
            else:
                normalised = (
                    self._normaliser.normalize_str(piece)
                    if self._normaliser is not None
                    else piece
                )
                words += [
                    (_token_to_bytes(word), -1)
                    for word, _ in self._splitter.pre_tokenize_str(normalised)
                ]
        return words


def _find_chunk_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Find offsets that never split a word: a space or newline after non-whitespace, or punctuation after a Latin letter."""
    candidates = np.flatnonzero(data[2:] <= max(_STOPS)) + 2
    current = data[candidates]
    prev = data[candidates - 1]
    prev2 = data[candidates - 2]
    # In UTF-8, non-ASCII whitespace has one of these values as its second-to-last byte.
    after_non_space = (prev - 0x21 < 0x5E) | (prev >= 0x80) & ~np.isin(
        prev2, [0x80, 0x81, 0x9A, 0xC2]
    )
    after_letter = ((prev | 0x20) - ord("a") < 26) | (prev2 == 0xC3) & (
        prev | 0x20 != 0xB7
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        candidates[
            np.isin(current, list(_BLANKS)) & after_non_space
            | np.isin(current, list(_STOPS)) & after_letter
        ]
    ] = True
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _map_last_column(df: DataFrame, func: partial, result_schema: str) -> DataFrame:
    """Replace the last column of `df` with the `result_schema` columns that `func` computes from it."""
    key_schema = df.schema[:-1]
    result_schema = StructType.fromDDL(result_schema)
    if collisions := {name.lower() for name in key_schema.names} & set(
        result_schema.names
    ):
        raise ValueError(f"The keys {sorted(collisions)} are named like result columns")
    # Rename the key columns to their positions, so that none can collide with the input column.
    renamed = df.toDF(*map(str, range(len(key_schema))), _INPUT_COLUMN)
    mapped = map_batches(
        renamed, func, StructType([*renamed.schema[:-1], *result_schema])
    )
    return mapped.toDF(*key_schema.names, *result_schema.names)


def _encode_batches(
    encoder: BpeEncoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _INPUT_COLUMN, _SLICE_BYTES):
        ids, merged_counts = encoder.encode(batch[_INPUT_COLUMN])
        yield batch.drop_columns([_INPUT_COLUMN]).append_column(
            "ids", ids
        ).append_column("n_merged", pa.array(merged_counts))


def _decode_batches(
    spellings: pa.Array, gap: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Decode ids via the `spellings` lookup, which is null for unknown ids and ends in a null for out-of-range ids."""
    is_known = spellings.is_valid().to_numpy(zero_copy_only=False)
    for batch in batches:
        id_lists = batch[_INPUT_COLUMN]
        ids = id_lists.flatten().fill_null(-1).to_numpy().clip(-1, len(spellings) - 1)
        counts = _segment_sums(
            is_known[ids], counts_to_offsets(id_lists.value_lengths().to_numpy())
        )
        joined = pc.binary_join(
            to_list_array(spellings.take(ids[is_known[ids]]), counts), gap
        )
        yield batch.drop_columns([_INPUT_COLUMN]).append_column(
            "text", pa.array(decoded(joined), pa.string())
        )


def _load_tokenizer_definition(tokenizer_file: str) -> dict:
    """Load a tokenizer definition and validate that it is a byte-level BPE that processes words independently."""
    definition = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
    model = definition["model"]
    normaliser = definition["normalizer"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    *split_steps, byte_level_step = pre_tokenizer.get("pretokenizers") or [
        pre_tokenizer
    ]
    is_supported = (
        model["type"] == "BPE"
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and all(
            step in _NORMALISERS
            for step in (
                normaliser.get("normalizers", [normaliser]) if normaliser else []
            )
        )
        and (byte_level_step.get("type"), byte_level_step.get("add_prefix_space"))
        == ("ByteLevel", False)
        and split_steps
        == ([] if byte_level_step.get("use_regex", True) else [_WORD_SPLIT])
        and not any(
            any(map(token.get, ("single_word", "lstrip", "rstrip")))
            or (normaliser and token["normalized"])
            or set(token["content"].encode()) & set(_BLANKS + _STOPS)
            for token in definition["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError(
            f"{tokenizer_file} is not a byte-level BPE that treats each word by itself"
        )
    return definition


def _get_data_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `values` and each value's offsets into them."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(counts_to_offsets(values)[offsets])


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_CHAR_TO_BYTE).encode("latin-1")
