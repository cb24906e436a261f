"""Connected components of a graph."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plugbook.operators.joins import lookup_join
from plugbook.workspace import (
    SizedFrame,
    checkpoint_and_measure,
    materialize_as_parquet,
)

# Number of Arrow batches a task runs union-find on at a time; one million edges by default.
BATCHES_PER_CHUNK = 100
_EDGES_PER_BATCH = 10_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected `edges` (`a`, `b`) with a representative node as its `component`.

    Each iteration contracts every node into the minimum-hash node it is known to be connected to.
    This shrinks any graph, including a long chain, by a constant factor on average, so the iteration
    count is logarithmic (Bögeholz, Brand and Todor, "In-database connected component analysis",
    2020). Nodes that only have self-loops are excluded.
    """
    contractions: list[SizedFrame] = []
    # Spark's size estimate survives a checkpoint and would be cubed in every iteration, until query
    # planning hangs. Materializing to Parquet resets the estimate to the actual size.
    while edge_count := (
        edges := materialize_as_parquet(_distinct_edges(edges), "edges")
    ).count():
        # Full chunks cover more of each component than many small ones, which saves iterations.
        coalesced_edges = edges.coalesce(
            ceil(edge_count / (BATCHES_PER_CHUNK * _EDGES_PER_BATCH))
        )
        contractions.append(
            checkpoint_and_measure(
                _min_hash_components(coalesced_edges, seed=len(contractions))
            )
        )
        for endpoint in ("a", "b"):
            edges = lookup_join(
                edges,
                contractions[-1].select(F.col("node").alias(endpoint), "component"),
                [endpoint],
                "inner",
            )
            edges = edges.withColumn(endpoint, F.col("component")).drop("component")

    # Compose the mappings in reverse so that the smaller ones from later iterations are joined first.
    labels = (
        contractions.pop().frame if contractions else edges.toDF("node", "component")
    )
    for contraction in reversed(contractions):
        later_labels = labels.toDF("component", "later_component")
        labels = contraction.frame.join(later_labels, "component", "left").select(
            "node", F.coalesce("later_component", "component").alias("component")
        )
    return labels


def _distinct_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return canonical_edges.where(F.col("a") != F.col("b")).distinct()


def _min_hash_components(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to the minimum-hash `component` reachable within any single chunk of edges."""
    batches_per_chunk = BATCHES_PER_CHUNK

    def find_local_components(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        while chunk := list(islice(batches, batches_per_chunk)):
            chunk_edges = pd.concat(chunk)
            endpoints = pd.concat(
                [
                    chunk_edges[[endpoint, f"hash_{endpoint}"]].set_axis(
                        ["node", "hash"], axis=1
                    )
                    for endpoint in "ab"
                ]
            )
            nodes = pd.Index(
                endpoints.drop_duplicates("node").sort_values("hash")["node"]
            )
            a = nodes.get_indexer(chunk_edges["a"])
            b = nodes.get_indexer(chunk_edges["b"])
            root = np.arange(len(nodes))
            while (root[a] != root[b]).any():
                np.minimum.at(
                    root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
                )
                while (root != root[root]).any():
                    root = root[root]
            yield pd.DataFrame({"a": nodes, "b": nodes[root]})

    hashed_edges = edges.withColumns(
        {f"hash_{endpoint}": F.xxhash64(F.lit(seed), endpoint) for endpoint in "ab"}
    )
    local_roots = hashed_edges.mapInPandas(find_local_components, edges.schema).toDF(
        "node", "root"
    )
    min_hash_root = F.min(F.struct(F.xxhash64(F.lit(seed), "root"), "root"))
    return local_roots.groupBy("node").agg(min_hash_root["root"].alias("component"))
