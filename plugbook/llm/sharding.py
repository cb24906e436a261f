"""Partition rows into size-bounded shards using extendible hashing (Fagin et al., 1979)."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plugbook.llm.expressions import null_to_empty, check_column_conflicts
from plugbook.operators.joins import lookup_join
from plugbook.workspace import SizedFrame, measure_size, materialize_as_parquet

# A prefix of this length, plus a leading bit that marks its depth, fits in a positive 64-bit shard id.
HASH_BITS = 62
# Extra directory bits beyond what evenly sized shards would need, so that one level is usually enough.
_SPARE_BITS = 3


def assign_shards(
    documents: DataFrame, max_bytes: int = 64 * 1024 * 1024, carry: Sequence[str] = ()
) -> DataFrame:
    """Assign each row of `documents` (`doc_id`, `text`) to a shard with at most `max_bytes` of text.

    A shard contains the ids that share a hash prefix. All rows start in one bucket, and a bucket is
    split on its next bit only if it is too large. As the corpus grows, shards that still fit
    therefore keep their id and their rows. Computing the assignment does not shuffle the texts.

    Returns `doc_id`, the `carry` columns, `n_bytes`, `shard_id` (a 1 bit followed by the prefix, so
    shard n splits into 2n and 2n + 1), the prefix `depth`, `shard_bytes` and `oversized`.
    Null and empty texts count as zero bytes. Rows with the same id, including null, share a shard. If
    they, or a single long text, exceed the limit, they get a dedicated shard flagged as `oversized`.
    Other columns are ignored, and empty input gives empty output. Raises ValueError if a `carry`
    column conflicts with an output column, `hash`, `shard`, `cell` or `entry`.
    """
    check_column_conflicts(
        carry,
        "doc_id n_bytes shard_id depth shard_bytes oversized hash shard cell entry".split(),
    )
    if max_bytes < 1:
        raise ValueError(f"A shard must hold at least one byte, not {max_bytes}")
    rows = documents.select(
        "doc_id",
        *carry,
        F.octet_length(null_to_empty("text")).cast("long").alias("n_bytes"),
        F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - HASH_BITS).alias("hash"),
        F.lit(None).cast("struct<depth: int, id: long, bytes: long>").alias("shard"),
    )
    for depth, directory in _build_directory_levels(
        materialize_as_parquet(rows.select("hash", "n_bytes"), "sizes"), max_bytes
    ):
        joined = lookup_join(
            rows.withColumn("cell", _bucket(F.lit(depth))), directory, ["cell"]
        )
        rows = joined.withColumn("shard", F.coalesce("shard", "entry")).drop(
            "cell", "entry"
        )
    return rows.select(
        "doc_id",
        *carry,
        "n_bytes",
        F.col("shard.id").alias("shard_id"),
        F.col("shard.depth").alias("depth"),
        F.col("shard.bytes").alias("shard_bytes"),
        (F.col("shard.bytes") > max_bytes).alias("oversized"),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of `assign_shards` as a new Parquet dataset with one file per shard."""
    sorted_rows = sharded.repartition("shard_id").sortWithinPartitions(
        "shard_id", "doc_id"
    )
    sorted_rows.write.partitionBy("shard_id").parquet(path)


def _build_directory_levels(
    pending: DataFrame, max_bytes: int
) -> list[tuple[int, SizedFrame]]:
    """Return the directory levels as (depth, entries), where entries maps each `cell` resolved there to its shard.

    Each additional level covers only the cells that are still too large, so a few deep buckets do not
    repeatedly double the whole directory.
    """
    levels, depth = [], 0
    largest_bytes = pending.agg(F.sum("n_bytes")).first()[0] or 0
    while largest_bytes is not None:
        min_depth = depth
        depth = min(
            HASH_BITS,
            depth + ceil(log2(max(largest_bytes / max_bytes, 1))) + _SPARE_BITS,
        )
        cell_aggs = (
            F.sum("n_bytes").alias("n_bytes"),
            F.min("hash").alias("hash"),
            F.max("hash").alias("last_hash"),
        )
        cells = materialize_as_parquet(
            pending.groupBy(_bucket(F.lit(depth)).alias("cell")).agg(*cell_aggs),
            "cells",
        )
        entries = materialize_as_parquet(
            _find_shallowest_bucket(cells, min_depth, depth, max_bytes), "directory"
        )
        levels.append((depth, measure_size(entries)))
        oversized_cells = cells.join(entries, "cell", "anti")
        largest_bytes = oversized_cells.agg(F.max("n_bytes")).first()[0]
        if largest_bytes is not None:
            with_cell = pending.withColumn("cell", _bucket(F.lit(depth)))
            pending = materialize_as_parquet(
                with_cell.join(oversized_cells, "cell", "semi").drop("cell"), "sizes"
            )
    return levels


def _find_shallowest_bucket(
    cells: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Return the shallowest bucket containing each cell that fits in `max_bytes` or cannot be split further."""
    depths = F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth)))
    ancestors = cells.withColumn("depth", depths).withColumn(
        "id", _bucket(F.col("depth"))
    )
    buckets = ancestors.groupBy("depth", "id").agg(
        F.sum("n_bytes").alias("bytes"),
        (F.min("hash") == F.max("last_hash")).alias("one_key"),
    )
    eligible_buckets = buckets.filter((F.col("bytes") <= max_bytes) | F.col("one_key"))
    candidates = ancestors.select("cell", "depth", "id").join(
        materialize_as_parquet(eligible_buckets, "buckets"), ["depth", "id"]
    )
    return candidates.groupBy("cell").agg(
        F.min(F.struct("depth", "id", "bytes")).alias("entry")
    )


def _bucket(depth: Column) -> Column:
    """Return the id of the bucket at `depth` that contains the row's hash."""
    return F.call_function(
        "shiftright", F.col("hash").bitwiseOR(F.lit(1 << HASH_BITS)), HASH_BITS - depth
    )
