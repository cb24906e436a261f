"""Pack documents into sequences with power-of-two lengths.

Following Pouransari et al., "Dataset Decomposition" (2024), each sequence is a single chunk of a
single document, so there is no padding and no cross-document attention.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plugbook.llm.arrays import counts_to_offsets, slice_batches
from plugbook.llm.expressions import to_utf8_bytes
from plugbook.llm.tasks import map_batches
from plugbook.llm.tokens import ID_BYTES, BatchTokenizer

# Number of values reserved in a sequence id to encode log2 of the sequence length.
_NUM_EXPONENTS = 32
_SLICE_BYTES = 1 << 21


def split_documents(
    documents: DataFrame, tokenizer_path: str, max_length: int = 2048, end_id: int = 1
) -> DataFrame:
    """Tokenize `documents` (`doc_id`, `text`) and split each into chunks by the binary decomposition of its length.

    Each document is encoded as its token ids followed by `end_id`. It yields as many `max_length`
    chunks as fit, then one chunk per set bit of the remaining length, longest first. `tokenizer_path`
    points to a `tokenizers` JSON file, which only needs to exist on the submitting machine.

    Returns `doc_id`, `start` (the chunk's token offset), `length`, `doc_tokens` and `ids` (packed as
    little-endian uint32). A null or empty text yields only `end_id`, and texts are never truncated.
    Null document ids are preserved, duplicate rows are split independently, other columns are ignored,
    and empty input produces no chunks.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(
            f"The longest sequence must be a power of two, not {max_length}"
        )
    texts = documents.select(
        F.col("doc_id").cast("long"), to_utf8_bytes("text").alias("text")
    )
    split_fn = partial(
        _tokenize_and_split,
        Path(tokenizer_path).read_text(encoding="utf-8"),
        max_length,
        end_id,
    )
    return map_batches(
        texts,
        split_fn,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def bucket_sequences(chunks: DataFrame, lanes: int = 4096) -> DataFrame:
    """Turn each chunk into a sequence bucketed by length, adding `sequence_id` and `offset` (always 0).

    Within a bucket, the ids define a deterministic shuffled order. Most tokens may fall into a single
    bucket, so each bucket is numbered in `lanes` hash partitions to mitigate skew; increase `lanes` if
    one partition is too large for a task. Chunks from duplicate rows get distinct ids, and existing
    `sequence_id` and `offset` columns are overwritten.
    """
    shuffle_key = F.xxhash64("doc_id", "start")
    lane = F.pmod(shuffle_key, F.lit(lanes))
    row_num = F.row_number().over(
        Window.partitionBy("length", lane).orderBy(
            shuffle_key, "doc_id", "start", "doc_tokens"
        )
    )
    exponent = F.bit_count(F.col("length") - 1)
    sequence_id = (
        (row_num.cast("long") - 1) * lanes + lane
    ) * _NUM_EXPONENTS + exponent
    return chunks.withColumns(
        {"sequence_id": sequence_id, "offset": F.lit(0).cast("long")}
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by length, so each training batch is read from a single bucket."""
    sequences.write.partitionBy("length").parquet(path)


def _tokenize_and_split(
    definition: str, max_length: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokenizer = None
    bucket_lengths = max_length >> np.arange(max_length.bit_length())
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        tokenizer = tokenizer or BatchTokenizer(definition)
        # Arrow's allocator would otherwise retain memory from earlier slices.
        pa.default_memory_pool().release_unused()
        token_ids, doc_lengths = tokenizer.encode(batch["text"], end_id)
        chunk_counts = (doc_lengths[:, None] // bucket_lengths) % 2
        chunk_counts[:, 0] = doc_lengths // max_length
        chunk_lengths = np.repeat(
            np.tile(bucket_lengths, len(doc_lengths)), chunk_counts.ravel()
        )
        doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts.sum(axis=1))
        offsets = counts_to_offsets(chunk_lengths)
        chunks = pa.Array.from_buffers(
            pa.large_binary(),
            len(chunk_lengths),
            [None, pa.py_buffer(offsets * ID_BYTES), token_ids],
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": offsets[:-1] - counts_to_offsets(doc_lengths)[doc_indices],
                "length": chunk_lengths,
                "doc_tokens": doc_lengths[doc_indices],
                "ids": chunks.cast(pa.binary()),
            }
        )
