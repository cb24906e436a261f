"""Similarity self-join of documents on the Jaccard similarity of their word n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plugbook.llm.arrays import WordTokenizer, decoded, to_list_array, slice_batches
from plugbook.llm.expressions import text_hash, to_utf8_bytes
from plugbook.llm.minhash import LshBanding, find_component_roots, jaccard_matrix
from plugbook.llm.tasks import map_batches
from plugbook.operators.components import connected_components
from plugbook.operators.joins import lookup_join, union_all
from plugbook.operators.ranking import first_per_group
from plugbook.settings import SHUFFLE_PARTITIONS
from plugbook.workspace import measure_size, materialize_as_parquet

# A task compares one pair of blocks (a tile) at a time. On average, a block stays within both of these limits.
BLOCK_TEXTS = 500
BLOCK_SHINGLES = 500_000
# The `clan` column identifies a large cluster of texts already known to be connected. This sentinel means no cluster.
_NO_CLAN = 0
# Number of texts sampled from an oversized group. Its pivot consists of the n-grams found in a majority of them.
_PIVOT_VOTERS = 15
_CARRIED = ("doc_id", "n_copies")


@dataclass(frozen=True)
class SimilarityJoinConfig:
    shingle_words: int = 5
    # Minimum Jaccard similarity for two documents to be linked.
    threshold: float = 0.8
    # Probability that a pair exactly at the threshold becomes a candidate; it is higher for more similar pairs.
    recall: float = 0.9999
    max_hashes: int = 256

    @property
    def banding(self) -> LshBanding:
        return LshBanding.for_recall(self.threshold, self.recall, self.max_hashes)


def jaccard_join(
    documents: DataFrame,
    rules: SimilarityJoinConfig = SimilarityJoinConfig(),
    count_links: bool = True,
) -> DataFrame:
    """Link similar `documents` (`doc_id`, `text`) and assign each connected component to one class.

    Identical texts are deduplicated, and the distinct texts are shuffled on their MinHash band hashes.
    Texts that share an LSH bucket are partitioned into blocks of bounded size, and each pair of blocks that
    co-occurs in a bucket is compared on full n-gram sets. Buckets are never capped and pairs are never
    materialized as rows: a task returns only link counts and a spanning forest.

    A large group of near-duplicates is first compared with a pivot. Texts so close to the pivot that any
    two must be linked are counted without pairwise comparison, and are compared only with texts outside
    that set. For the rest, counting takes O(n^2) time and shuffle, spread over O(n^2) tasks. If
    `count_links` is false, the whole group is connected in linear time instead. This gives the same classes
    and returns `has_links` in place of `n_links`.

    Returns one row per input row: `doc_id`, `text_hash`, `class_id` (the minimum `doc_id` in the class),
    `n_links` (the number of other rows that meet the threshold) and `n_copies` (the number of rows with the
    same text, including this one). Words are case-insensitive runs of letters and digits. A text shorter
    than one n-gram counts as a single n-gram, and long texts are not truncated. Null is treated as empty
    text, and a text without words links only to its exact duplicates. Duplicate rows count as copies. Rows
    with a null id are matched but never supply the `class_id`. Other columns are ignored, and empty input
    gives empty output.
    """
    rows = documents.select(
        F.col("doc_id").cast("long"),
        text_hash("text").alias("text_hash"),
        to_utf8_bytes("text").alias("text"),
    )
    signature_rows = map_batches(
        rows,
        partial(_compute_signatures, rules),
        "doc_id long, text_hash long, shingles long, bands array<long>",
    )
    signatures = materialize_as_parquet(signature_rows, "signatures")
    texts = materialize_as_parquet(
        signatures.groupBy("text_hash").agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("n_copies"),
            F.first("shingles").alias("shingles"),
            F.first("bands").alias("bands"),
        ),
        "texts",
    )
    bucket_members, assignments = _find_shared_buckets(texts)
    link_dfs = []
    if not (oversized_groups := _find_oversized_groups(assignments, "home")).isEmpty():
        if count_links:
            link_dfs.append(
                _link_by_pivot(
                    rows, assignments.join(oversized_groups, "home", "semi"), rules
                )
            )
        else:
            link_dfs.append(
                _verify(rows, _build_random_tiles(assignments, oversized_groups), rules)
            )
        assignments = _assign_clusters(assignments, link_dfs[0])
    link_dfs.append(_verify(rows, _build_tiles(bucket_members, assignments), rules))

    classes = materialize_as_parquet(
        _assign_classes(texts, union_all(link_dfs)), "classes"
    )
    links_col = (
        F.col("n_links") if count_links else (F.col("n_links") > 0).alias("has_links")
    )
    return (
        signatures.select("doc_id", "text_hash")
        .join(classes, "text_hash")
        .select("doc_id", "text_hash", "class_id", links_col, "n_copies")
    )


def _find_shared_buckets(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the members of LSH buckets with multiple texts, and each member's group (`home`) for block assignment."""
    bands = texts.select("text_hash", F.explode("bands").alias("bucket"))
    buckets = bands.groupBy("bucket").agg(
        F.min("text_hash").alias("lead"), F.count("*").alias("texts")
    )
    shared_buckets = materialize_as_parquet(
        buckets.filter(F.col("texts") > 1).drop("texts"), "buckets"
    )
    bucket_members = materialize_as_parquet(
        bands.join(shared_buckets, "bucket"), "members"
    )

    # Near-duplicates tend to see the same minimum text hash, so they usually share a `home` and are shuffled once.
    assignments = (
        bucket_members.groupBy("text_hash")
        .agg(F.min("lead").alias("home"))
        .join(texts.drop("bands"), "text_hash")
    )
    return bucket_members, materialize_as_parquet(assignments, "homes").withColumn(
        "clan", F.lit(_NO_CLAN).cast("long")
    )


def _find_oversized_groups(texts: DataFrame, group_col: str) -> DataFrame:
    """Return the groups whose texts do not fit in one block, with the number of `blocks` each needs."""
    blocks_needed = F.greatest(
        F.count("*") / BLOCK_TEXTS, F.sum("shingles") / BLOCK_SHINGLES
    )
    return materialize_as_parquet(
        texts.groupBy(group_col)
        .agg(F.ceil(blocks_needed).alias("blocks"))
        .filter(F.col("blocks") > 1),
        "crowded",
    )


def _link_by_pivot(
    rows: DataFrame, members: DataFrame, rules: SimilarityJoinConfig
) -> DataFrame:
    """Link large groups of `members` that are close to the same pivot, returning the same schema as `_verify`.

    If two texts are missing m and m' of the pivot's p n-grams and have e and e' extra ones, their similarity
    is at least (p - m - m') / (p + e + e'). Each text may therefore use half of the slack the threshold allows.
    """
    join_keys = ["text_hash", "doc_id"]
    members = materialize_as_parquet(members, "crowded-texts")
    member_texts = lookup_join(
        rows, measure_size(members.select(*join_keys)), join_keys, "semi"
    ).drop("doc_id")
    ngram_sets = map_batches(
        member_texts,
        partial(_compute_shingle_sets, rules),
        "text_hash long, ngrams array<long>",
    )
    ngram_sets = materialize_as_parquet(
        first_per_group(ngram_sets, ["text_hash"], ["text_hash"]).join(
            members, "text_hash"
        ),
        "ngram-sets",
    )

    group_window = Window.partitionBy("home")
    sort_key = F.xxhash64("text_hash")
    sample = ngram_sets.withColumn(
        "place", F.row_number().over(group_window.orderBy(sort_key))
    ).filter(F.col("place") <= _PIVOT_VOTERS)
    sample_ngrams = sample.withColumn(
        "voters", F.count("*").over(group_window)
    ).withColumn("ngram", F.explode("ngrams"))
    majority_ngrams = (
        sample_ngrams.groupBy("home", "voters", "ngram")
        .count()
        .filter(2 * F.col("count") > F.col("voters"))
    )
    pivots = majority_ngrams.groupBy("home").agg(
        F.sort_array(F.collect_list("ngram")).alias("pivot")
    )

    overlap = F.size(F.array_intersect("ngrams", "pivot"))
    pivot_size = F.size("pivot")
    slack_used = (
        pivot_size
        + rules.threshold * F.size("ngrams")
        - (1 + rules.threshold) * overlap
    )
    near_pivot = lookup_join(ngram_sets, pivots, ["home"], "inner").filter(
        2 * slack_used < (1 - rules.threshold - 1e-9) * pivot_size
    )
    near_pivot = materialize_as_parquet(
        near_pivot.select(
            "text_hash", "n_copies", "shingles", F.xxhash64("pivot").alias("clan")
        ),
        "near",
    )
    large_clusters = near_pivot.join(
        _find_oversized_groups(near_pivot, "clan"), "clan", "semi"
    ).groupBy("clan")
    cluster_totals = large_clusters.agg(
        F.sum("n_copies").alias("rows"), F.min("text_hash").alias("root")
    )
    link_count = (F.col("rows") - F.col("n_copies")).alias("links")
    return materialize_as_parquet(
        lookup_join(near_pivot, cluster_totals, ["clan"], "inner").select(
            "text_hash", link_count, "root"
        ),
        "links",
    )


def _build_random_tiles(
    assignments: DataFrame, oversized_groups: DataFrame
) -> DataFrame:
    """Hash each text in an oversized group into two blocks, each of which is compared only with itself.

    The first block is local to the group. The second mixes all groups, which connects the local blocks.
    """
    total_blocks = oversized_groups.agg(F.sum("blocks")).first()[0]
    local_block = F.xxhash64("home", F.pmod("text_hash", "blocks"))
    global_block = F.xxhash64(F.pmod(F.xxhash64("text_hash"), F.lit(total_blocks)))
    with_blocks = assignments.join(oversized_groups, "home").withColumn(
        "block", F.explode(F.array(local_block, global_block))
    )
    return materialize_as_parquet(
        with_blocks.select(
            "text_hash", "block", F.array("block").alias("partners"), *_CARRIED
        ),
        "tiles",
    )


def _assign_clusters(assignments: DataFrame, verified_links: DataFrame) -> DataFrame:
    """Give each connected component larger than one block its own cluster id (`clan`) and group (`home`)."""
    components = materialize_as_parquet(
        _find_connected_components(verified_links).join(
            assignments.select("text_hash", "shingles"), "text_hash"
        ),
        "connected",
    )
    clusters = components.join(
        _find_oversized_groups(components, "component"), "component", "semi"
    ).select("text_hash", "component")
    group_id = F.when(F.col("component").isNull(), F.col("home")).otherwise(
        F.xxhash64("component")
    )
    reassigned = assignments.join(clusters, "text_hash", "left").withColumns(
        {"home": group_id, "clan": F.coalesce("component", "clan")}
    )
    return materialize_as_parquet(reassigned.drop("component"), "homes")


def _build_tiles(bucket_members: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return each text with its `block` and `partners`, the blocks outside its cluster that share a bucket with it."""
    block_id = F.xxhash64("home", F.pmod("text_hash", F.coalesce("blocks", F.lit(1))))
    text_blocks = assignments.join(
        _find_oversized_groups(assignments, "home"), "home", "left"
    ).select("text_hash", "clan", block_id.alias("block"))
    member_blocks = materialize_as_parquet(
        bucket_members.join(text_blocks, "text_hash"), "placed"
    )

    cluster_id = F.col("clan")
    bucket_blocks = member_blocks.groupBy("bucket").agg(
        F.collect_set(F.struct("clan", "block")).alias("present")
    )
    external_blocks = F.filter(
        "present",
        lambda other: (cluster_id == _NO_CLAN) | (other["clan"] != cluster_id),
    )["block"]
    bucket_partners = bucket_blocks.withColumn(
        "clan", F.explode(F.array_distinct("present.clan"))
    )
    bucket_partners = materialize_as_parquet(
        bucket_partners.select("bucket", "clan", external_blocks.alias("met")).filter(
            F.size("met") > 0
        ),
        "met",
    )

    partners = F.array_distinct(F.flatten(F.collect_set("met")))
    tiles = (
        member_blocks.join(bucket_partners, ["bucket", "clan"])
        .groupBy("text_hash", "block")
        .agg(partners.alias("partners"))
    )
    return materialize_as_parquet(
        tiles.join(assignments.select("text_hash", *_CARRIED), "text_hash"), "tiles"
    )


def _verify(
    rows: DataFrame, tiles: DataFrame, rules: SimilarityJoinConfig
) -> DataFrame:
    """Verify candidate pairs, returning each linked text's link count (`links`) and component `root` per tile."""
    # Join on `doc_id` too, so that only the first copy of each text is fetched.
    join_keys = ["text_hash", "doc_id"]
    candidates = lookup_join(
        rows, measure_size(tiles.select(*join_keys)), join_keys, "semi"
    ).drop("doc_id")
    partner = F.col("partner")
    tile_rows = candidates.join(tiles, "text_hash").withColumn(
        "partner", F.explode("partners")
    )
    tile_rows = tile_rows.select(
        F.least("block", partner).alias("low"),
        F.greatest("block", partner).alias("high"),
        "block",
        "text_hash",
        "n_copies",
        "text",
    )
    num_partitions = SHUFFLE_PARTITIONS.get(rows.sparkSession)
    sorted_rows = tile_rows.repartition(
        num_partitions, "low", "high"
    ).sortWithinPartitions("low", "high", "text_hash")
    verified_links = map_batches(
        sorted_rows,
        partial(_compare_tiles, rules),
        "text_hash long, links long, root long",
    )
    return materialize_as_parquet(verified_links, "links")


def _find_connected_components(verified_links: DataFrame) -> DataFrame:
    """Return the connected `component` of each linked `text_hash`."""
    edges = verified_links.select(
        F.col("text_hash").alias("a"), F.col("root").alias("b")
    )
    return connected_components(edges).withColumnRenamed("node", "text_hash")


def _assign_classes(texts: DataFrame, verified_links: DataFrame) -> DataFrame:
    """Return the `class_id`, `n_links` and `n_copies` of each distinct text."""
    link_counts = verified_links.groupBy("text_hash").agg(F.sum("links").alias("links"))
    linked_texts = _find_connected_components(verified_links).join(
        link_counts, "text_hash"
    )
    linked_texts = materialize_as_parquet(
        linked_texts.join(texts.select("text_hash", "doc_id"), "text_hash"), "linked"
    )
    class_ids = materialize_as_parquet(
        linked_texts.groupBy("component").agg(F.min("doc_id").alias("class_id")),
        "class-ids",
    )
    with_class_ids = linked_texts.join(class_ids, "component").select(
        "text_hash", "class_id", "links"
    )
    return texts.join(with_class_ids, "text_hash", "left").select(
        "text_hash",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        (F.col("n_copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        "n_copies",
    )


def _compute_signatures(
    rules: SimilarityJoinConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokenizer = WordTokenizer()
    banding = rules.banding
    for batch in slice_batches(batches, "text"):
        shingles, offsets = tokenizer.read(decoded(batch["text"])).shingles(
            rules.shingle_words
        )
        shingle_counts = np.diff(offsets)
        band_hashes = banding.hashes(shingles, offsets[:-1][shingle_counts > 0])
        bands = to_list_array(band_hashes.ravel(), (shingle_counts > 0) * banding.bands)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "shingles": shingle_counts,
                "bands": bands,
            }
        )


def _compute_shingle_sets(
    rules: SimilarityJoinConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokenizer = WordTokenizer()
    for batch in slice_batches(batches, "text"):
        shingles, offsets = tokenizer.read(decoded(batch["text"])).shingles(
            rules.shingle_words
        )
        shingle_sets = list(
            map(np.unique, np.split(shingles.view(np.int64), offsets[1:-1]))
        )
        ngrams = to_list_array(
            np.concatenate(shingle_sets), list(map(len, shingle_sets))
        )
        yield pa.record_batch({"text_hash": batch["text_hash"], "ngrams": ngrams})


def _compare_tiles(
    rules: SimilarityJoinConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokenizer = WordTokenizer()
    rows = (
        row
        for batch in slice_batches(batches, "text")
        for row in zip(*(c.to_pylist() for c in batch.columns))
    )
    results = []
    for (low, high), tile in groupby(rows, itemgetter(0, 1)):
        # Deduplicate by text hash, since duplicate input rows produce the same text more than once.
        members = [
            next(duplicates)[2:] for _, duplicates in groupby(tile, itemgetter(3))
        ]
        if len(members) > 1:
            results.append(_find_similar_pairs(members, low != high, rules, tokenizer))
        if len(results) >= BLOCK_TEXTS:
            yield _to_record_batch(results)
            results = []
    if results:
        yield _to_record_batch(results)


def _find_similar_pairs(
    members: list[tuple],
    cross_block: bool,
    rules: SimilarityJoinConfig,
    tokenizer: WordTokenizer,
) -> np.ndarray:
    """Find links within one block or, if `cross_block`, only between two blocks, so each pair is counted once."""
    *numeric_columns, texts = zip(*members)
    block_ids, text_hashes, copy_counts = map(np.array, numeric_columns)
    words = tokenizer.read([text.decode(errors="replace") for text in texts])
    adjacency = jaccard_matrix(*words.shingles(rules.shingle_words)) >= rules.threshold
    adjacency &= (
        block_ids[:, None] != block_ids
        if cross_block
        else text_hashes[:, None] != text_hashes
    )
    return np.stack(
        [
            text_hashes,
            adjacency @ copy_counts,
            text_hashes[find_component_roots(adjacency)],
        ]
    )[:, adjacency.any(axis=1)]


def _to_record_batch(results: list[np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch(
        dict(zip(("text_hash", "links", "root"), np.concatenate(results, axis=1)))
    )
