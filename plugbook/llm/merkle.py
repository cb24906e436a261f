"""Merkle manifest of a corpus: a root hash that commits to every row, with a short inclusion proof per row.

The rows of each source are the leaves of one tree, and the roots of those trees (subroots) are the
leaves of a top-level tree. Trees are built one level at a time from sibling groups of `fanout`
consecutive nodes. A node's siblings are lag and lead columns at fixed offsets, masked by its index
in the group and the group's size. The parent hash is computed on the first child of each group.

Windows are partitioned by blocks of complete sibling groups rather than by source alone, so a source
of any size is distributed across tasks. Proofs are propagated top-down from the root, so leaf proofs
are never shuffled or stored. Every digest is lowercase hex SHA-256, and a parent's digest is the hash
of its children's concatenated hex digests.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plugbook.llm.expressions import expand_struct_once
from plugbook.operators.joins import lookup_join, salted_join, union_all
from plugbook.sources.folder import Folder, require_existing_path, literal_path
from plugbook.workspace import (
    checkpoint_and_measure,
    measure_size,
    new_scratch_path,
    materialize_as_parquet,
)

# Columns included in a leaf digest, in hashing order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT = 16

_NODES_PER_BLOCK = 2048
_DESCRIPTION = "manifest.json"
_PROOF_TYPE = "array<struct<left: string, right: string>>"


@dataclass(frozen=True)
class Manifest:
    """Persisted levels of the per-source trees and the top-level tree, each ordered from leaves to root."""

    path: str
    fields: Sequence[str]
    fanout: int
    source_levels: Sequence[DataFrame]
    top_levels: Sequence[DataFrame]

    def root(self) -> str | None:
        """Return the root digest of the corpus, or None if the corpus is empty."""
        root_row = self.top_levels[-1].first()
        return root_row.digest if root_row else None

    def subroots(self) -> DataFrame:
        """Return each `source` with its `subroot`. Comparing subroots shows which sources differ between manifests."""
        return self.top_levels[0].select("source", F.col("digest").alias("subroot"))


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Compute the digest of a row. Each field is encoded as `<UTF-8 byte length>:<value>`, or `-` if null."""

    def encode_field(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(
            F.concat(F.octet_length(value).cast("string"), F.lit(":"), value),
            F.lit("-"),
        )

    return _sha256_concat(*map(encode_field, fields))


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root digest from `leaf` and the `left` and `right` siblings at each level of `proof`."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, level: _sha256_concat(level["left"], node, level["right"]),
    )


def proof_digest(proof: Column) -> Column:
    """Hash all sibling digests in `proof`, level by level and from left to right."""
    return _sha256_concat(
        F.array_join(
            F.transform(proof, lambda level: F.concat(level["left"], level["right"])),
            "",
        )
    )


def write_manifest(
    documents: DataFrame,
    path: str | None = None,
    fields: Sequence[str] = FIELDS,
    fanout: int = FANOUT,
) -> Manifest:
    """Build Merkle trees over `documents` (`doc_id`, `source` and `fields`) and write them to the new folder `path`.

    `path` defaults to a location in the shared folder. Leaves are sorted by `doc_id` and subroots by
    the bytes of their source, both ascending with nulls first. A trailing sibling group with one node
    is hashed like any other, but a single leaf is its own subroot and a single subroot is the root.

    Every row becomes a leaf, including duplicates, and ties on id are broken by ascending digest. Null
    and empty texts hash differently, and texts are never truncated. Other columns are ignored. Empty
    input produces an empty manifest with no root.
    """
    if fanout < 2:
        raise ValueError(f"A parent needs room for at least two children, not {fanout}")
    return _write_trees(_build_leaves(documents, fields), path, fields, fanout)


def update_manifest(
    manifest: Manifest,
    documents: DataFrame,
    removed: DataFrame | None = None,
    path: str | None = None,
) -> Manifest:
    """Apply upserts and deletes to a manifest without rereading unchanged texts.

    `documents` are upserted, replacing all existing rows with the same ids. Any other rows whose
    `doc_id` is in `removed` are deleted. Ids are matched null-safely and may be unknown or duplicated.
    The result is written to the new folder `path` and equals the output of `write_manifest` for the
    updated corpus. The original `manifest` remains valid.
    """
    upserted_leaves = materialize_as_parquet(
        _build_leaves(documents, manifest.fields), "given-leaves"
    )
    id_dfs = [
        df.select(F.col("doc_id").cast("long"))
        for df in (upserted_leaves, removed)
        if df is not None
    ]
    unchanged_leaves = lookup_join(
        manifest.source_levels[0].select(*upserted_leaves.columns),
        union_all(id_dfs).distinct(),
        ["doc_id"],
        "anti",
    )
    return _write_trees(
        unchanged_leaves.unionByName(upserted_leaves),
        path,
        manifest.fields,
        manifest.fanout,
    )


def read_manifest(spark: SparkSession, path: str) -> Manifest:
    """Load a manifest written by `write_manifest`. Raise FileNotFoundError if it is missing or incomplete."""
    folder = Folder(spark, path)
    metadata = json.loads(
        require_existing_path(spark, folder.resolve(_DESCRIPTION)).read_text(".")
    )
    levels = (
        [
            spark.read.parquet(literal_path(f"{folder.path}/{subdir}/{height}"))
            for height in range(metadata[subdir])
        ]
        for subdir in ("sources", "top")
    )
    return Manifest(folder.path, metadata["fields"], metadata["fanout"], *levels)


def build_inclusion_proofs(
    manifest: Manifest, requested_ids: DataFrame | None = None
) -> DataFrame:
    """Return one row per leaf: `doc_id`, `source`, `leaf`, `subroot`, `root` and the `proof` for `compute_root_from_proof`.

    If `requested_ids` is given, proofs are built only for its `doc_id` values, and the windows process
    only the sibling groups on the paths from those leaves to their subroots. Ids are matched
    null-safely and may be duplicated. Unknown ids produce no rows.
    """
    levels = manifest.source_levels
    fanout = manifest.fanout
    if requested_ids is None:
        return _attach_proofs(manifest, levels[0])

    ids = checkpoint_and_measure(
        requested_ids.select(F.col("doc_id").cast("long")).distinct()
    )
    leaf_positions = materialize_as_parquet(
        lookup_join(levels[0], ids, ["doc_id"], "semi").select("source", "position"),
        "wanted-leaves",
    )

    def prune_level(height: int) -> DataFrame:
        sibling_groups = leaf_positions.select(
            "source", F.expr(f"position div {fanout ** (height + 1)}").alias("run")
        ).distinct()
        nodes = levels[height].withColumn("run", F.expr(f"position div {fanout}"))
        return lookup_join(nodes, sibling_groups, sibling_groups.columns, "semi").drop(
            "run"
        )

    pruned = replace(
        manifest, source_levels=[prune_level(height) for height in range(len(levels))]
    )
    return lookup_join(
        build_inclusion_proofs(pruned),
        ids,
        ["doc_id"],
        "semi",
        key_rows=pruned.source_levels[0],
    )


def verify_documents(manifest: Manifest, documents: DataFrame) -> DataFrame:
    """Check that the row for each leaf of `manifest` is still present and unchanged in `documents`.

    Returns the output of `build_inclusion_proofs` plus `folded_root`, the root recomputed from the
    current row with that id, and `verified`, which is true if it matches the root. If several current
    rows share an id (including null), an unchanged row is preferred, then the one with the smallest
    digest. A leaf whose id is missing has a null `folded_root` and fails verification. To detect added
    rows, use `find_unlisted_documents`.
    """
    current_leaves = materialize_as_parquet(
        _build_current_leaves(manifest, documents), "present-leaves"
    )
    id_stats = current_leaves.groupBy("doc_id").agg(
        F.min("digest").alias("least"), F.count("*").alias("versions")
    )
    id_stats = materialize_as_parquet(id_stats, "present-ids")
    duplicate_id_leaves = lookup_join(
        current_leaves,
        measure_size(id_stats.filter("versions > 1").select("doc_id")),
        ["doc_id"],
        "semi",
    )

    leaves = lookup_join(
        manifest.source_levels[0],
        duplicate_id_leaves.select("digest", F.col("digest").alias("same")),
        ["digest"],
    )
    leaves = salted_join(leaves, id_stats.drop("versions"), ["doc_id"])
    leaves = leaves.withColumn("present", F.coalesce("same", "least")).drop(
        "same", "least"
    )
    computed_root = F.struct(
        compute_root_from_proof(F.col("present"), F.col("proof")).alias("folded_root")
    )
    proofs = (
        _attach_proofs(manifest, leaves, "present")
        .select("*", expand_struct_once(computed_root))
        .drop("present")
    )
    return proofs.withColumn("verified", F.col("folded_root").eqNullSafe(F.col("root")))


def find_unlisted_documents(manifest: Manifest, documents: DataFrame) -> DataFrame:
    """Return `doc_id` and `leaf` for each distinct row of `documents` added or changed since `manifest` was written."""
    manifest_digests = manifest.source_levels[0].select("digest").distinct()
    unlisted = _build_current_leaves(manifest, documents).join(
        manifest_digests, "digest", "anti"
    )
    return unlisted.select("doc_id", F.col("digest").alias("leaf"))


def diff_manifests(before: Manifest, after: Manifest) -> DataFrame:
    """Find the rows that differ between two versions of a corpus, using only their manifests.

    Returns `source`, `doc_id`, `leaf`, `copies_before` and `copies_after`, so an updated row appears
    twice and removing one copy of a duplicate row is also reported. Only leaves of sources whose
    subroots differ are shuffled. Ids and sources are compared null-safely, and either manifest may be
    empty. Raises ValueError if the manifests were built from different fields.
    """
    if list(before.fields) != list(after.fields):
        raise ValueError(
            f"Leaves of {before.fields} cannot be compared with leaves of {after.fields}"
        )

    def diff_counts(get_rows: Callable[[Manifest], DataFrame], *keys: str) -> DataFrame:
        combined = union_all(
            [
                get_rows(before).withColumn("before", F.lit(1)),
                get_rows(after).withColumn("after", F.lit(1)),
            ]
        )
        counts = (
            F.count(version).alias(f"copies_{version}")
            for version in ("before", "after")
        )
        return (
            combined.groupBy(*keys).agg(*counts).filter("copies_before <> copies_after")
        )

    changed_sources = (
        diff_counts(Manifest.subroots, "source", "subroot").select("source").distinct()
    )
    changed_sources = measure_size(
        materialize_as_parquet(changed_sources, "changed-sources")
    )

    def get_changed_source_leaves(manifest: Manifest) -> DataFrame:
        return lookup_join(
            manifest.source_levels[0], changed_sources, ["source"], "semi"
        ).withColumnRenamed("digest", "leaf")

    return diff_counts(get_changed_source_leaves, "source", "doc_id", "leaf")


class _MerkleForest:
    """One Merkle tree per distinct value of the `keys` columns, or a single tree if `keys` is empty.

    Each level has one row per node: the keys, its `digest`, its `position` within that level of its
    tree, and the level's `width`. A tree's root is at the level where its width is 1.
    """

    def __init__(self, keys: Sequence[str], fanout: int) -> None:
        self._keys, self._fanout = list(keys), fanout
        # Rows carrying a parent's proof have a null digest, so they sort just before the parent's first child.
        self._block = Window.partitionBy(*keys, "block").orderBy(
            "position", F.asc_nulls_first("digest")
        )
        self._slot = slot = F.col("position") % fanout
        group_size = F.least(F.col("width") - (F.col("position") - slot), F.lit(fanout))
        offsets = range(1, fanout)
        left_siblings = (
            F.when(slot >= offset, F.lag("digest", offset).over(self._block))
            for offset in reversed(offsets)
        )
        right_siblings = (
            F.when(
                slot + offset < group_size, F.lead("digest", offset).over(self._block)
            )
            for offset in offsets
        )
        self._left = F.concat_ws("", *left_siblings)
        self._right = F.concat_ws("", *right_siblings)

    def grow(
        self, leaves: DataFrame, sort_cols: Sequence[str], path: str
    ) -> list[DataFrame]:
        """Build the trees bottom-up from `leaves` sorted by `sort_cols`, writing each level to `<path>/<height>`."""
        levels = []
        level = self._numbered(leaves, sort_cols)
        while True:
            level.write.parquet(level_path := f"{path}/{len(levels)}")
            levels.append(
                level.sparkSession.read.schema(level.schema).parquet(
                    literal_path(level_path)
                )
            )
            children = levels[-1].filter("width > 1")
            if children.isEmpty():
                return levels
            level = self._parents(children)

    def descend(
        self, levels: Sequence[DataFrame], get_root_proofs: Callable[[int], DataFrame]
    ) -> DataFrame:
        """Propagate proofs top-down and return the leaves with an `above` struct of `subroot`, `root` and `proof`.

        `get_root_proofs(height)` returns the keys and that struct for the trees whose root is at `height`.
        """
        parent_proofs = []
        for height in reversed(range(len(levels))):
            root_proofs = get_root_proofs(height).select(
                *self._keys, F.lit(0).cast("long").alias("position"), "above"
            )
            nodes = self._handed_down(
                union_all([levels[height], root_proofs, *parent_proofs])
            )
            parent_proofs = [
                nodes.select(
                    *self._keys,
                    (F.col("position") * self._fanout).alias("position"),
                    "above",
                )
            ]
        return nodes

    def _numbered(self, leaves: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
        """Assign positions with a distributed sort: index within the partition plus the tree's leaf count in earlier partitions."""
        # A unique tiebreaker lets the sort split even identical rows across partitions.
        materialized = materialize_as_parquet(
            leaves.withColumn("copy", F.monotonically_increasing_id()), "leaves"
        )
        sorted_leaves = materialized.orderBy(*self._keys, *sort_cols, "copy").drop(
            "copy"
        )
        index_cols = {
            "task": F.spark_partition_id(),
            "place": F.monotonically_increasing_id(),
        }
        sorted_leaves = materialize_as_parquet(
            sorted_leaves.withColumns(index_cols), "ordered-leaves"
        )

        partition_keys = [*self._keys, "task"]
        tree_window = Window.partitionBy(*self._keys)
        size = F.col("size")
        partition_stats = sorted_leaves.groupBy(*partition_keys).agg(
            F.count("*").alias("size"), F.min("place").alias("first")
        )
        offset = F.sum(size).over(tree_window.orderBy("task")) - size - F.col("first")
        partition_offsets = partition_stats.select(
            *partition_keys,
            offset.alias("shift"),
            F.sum(size).over(tree_window).alias("width"),
        )
        position = (F.col("place") + F.col("shift")).alias("position")
        return lookup_join(
            sorted_leaves, partition_offsets, partition_keys, "inner"
        ).select(*leaves.columns, position, "width")

    def _parents(self, children: DataFrame) -> DataFrame:
        first_children = (
            self._in_blocks(children)
            .withColumn("right", self._right)
            .filter(self._slot == 0)
        )
        return first_children.select(
            *self._keys,
            _sha256_concat("digest", "right").alias("digest"),
            F.expr(f"position div {self._fanout}").alias("position"),
            F.expr(f"(width - 1) div {self._fanout} + 1").alias("width"),
        )

    def _handed_down(self, df: DataFrame) -> DataFrame:
        """Forward-fill each parent's proof to its children, prepend each node's siblings, and return only the node rows."""
        running_window = self._block.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        window_cols = {
            "left": self._left,
            "right": self._right,
            "above": F.last("above", ignorenulls=True).over(running_window),
        }
        nodes = (
            self._in_blocks(df)
            .withColumns(window_cols)
            .filter(F.col("digest").isNotNull())
        )
        proof = F.col("above.proof")
        proof = F.when(
            F.col("width") > 1, F.concat(F.array(F.struct("left", "right")), proof)
        ).otherwise(proof)
        return nodes.withColumn("above", F.col("above").withField("proof", proof)).drop(
            "left", "right", "block"
        )

    def _in_blocks(self, df: DataFrame) -> DataFrame:
        block_size = max(_NODES_PER_BLOCK // self._fanout, 1) * self._fanout
        return df.withColumn("block", F.expr(f"position div {block_size}"))


def _write_trees(
    leaves: DataFrame, path: str | None, fields: Sequence[str], fanout: int
) -> Manifest:
    spark = leaves.sparkSession
    folder = Folder(spark, path or new_scratch_path(spark, "manifest"))

    levels = _MerkleForest(["source"], fanout).grow(
        leaves, ["doc_id", "digest"], folder.resolve("sources")
    )
    roots_by_level = (
        level.filter("width = 1").withColumn("height", F.lit(height))
        for height, level in enumerate(levels)
    )
    subroots = union_all(
        [roots.select("source", "digest", "height") for roots in roots_by_level]
    )
    top_levels = _MerkleForest([], fanout).grow(
        subroots, ["source"], folder.resolve("top")
    )

    # Write the metadata last so that an incomplete manifest cannot be loaded.
    metadata = {
        "fields": list(fields),
        "fanout": fanout,
        "sources": len(levels),
        "top": len(top_levels),
    }
    folder.create_text(_DESCRIPTION, json.dumps(metadata))
    return Manifest(folder.path, fields, fanout, levels, top_levels)


def _attach_proofs(
    manifest: Manifest, leaves: DataFrame, *passthrough_cols: str
) -> DataFrame:
    root_proof = F.struct(
        F.col("digest").alias("root"), F.array().cast(_PROOF_TYPE).alias("proof")
    )
    subroots = _MerkleForest([], manifest.fanout).descend(
        manifest.top_levels,
        lambda height: manifest.top_levels[height]
        .filter("width = 1")
        .withColumn("above", root_proof),
    )
    subroot_proof = F.col("above").withField("subroot", F.col("digest")).alias("above")
    subroots = materialize_as_parquet(
        subroots.select("source", "height", subroot_proof), "subroot-proofs"
    )

    levels = [leaves, *manifest.source_levels[1:]]
    leaf_proofs = _MerkleForest(["source"], manifest.fanout).descend(
        levels, lambda height: subroots.filter(f"height = {height}")
    )
    return leaf_proofs.select(
        "doc_id",
        "source",
        F.col("digest").alias("leaf"),
        "above.subroot",
        "above.root",
        "above.proof",
        *passthrough_cols,
    )


def _build_leaves(documents: DataFrame, fields: Sequence[str]) -> DataFrame:
    return documents.select(
        F.col("doc_id").cast("long"), "source", leaf_digest(fields).alias("digest")
    )


def _build_current_leaves(manifest: Manifest, documents: DataFrame) -> DataFrame:
    return documents.select(
        F.col("doc_id").cast("long"), leaf_digest(manifest.fields).alias("digest")
    ).distinct()


def _sha256_concat(*texts: Column | str) -> Column:
    return F.sha2(F.concat(*texts), 256)
