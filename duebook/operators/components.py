"""Connected components of a graph whose nodes are 64-bit integers.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected
component analysis", ICDE 2020): each node merges into the neighbour with the smallest hash. Every
pass removes a constant fraction of the nodes in expectation, so even long chains take a logarithmic
number of passes. This implementation widens the neighbourhood to all nodes reachable through a
task's local edges, which only speeds up convergence.

Edges are not partitioned by endpoint, so no step collects all of a node's neighbours in one task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, min_by, xxhash64

from duebook.operators.lookup import Lookup, attach
from duebook.sources.scratch import materialize

# Number of edges a task buffers in memory at a time: 64 MB including their hashes.
BLOCK_EDGES = 2_000_000


def connected_components(edges: DataFrame, block_edges: int = BLOCK_EDGES) -> DataFrame:
    """Map each ``node`` of the undirected edges (``a``, ``b``) to its ``component``.

    Each component is identified by one of its node ids. Nodes that only have self-loops are
    excluded.
    """
    edges, mappings = _normalize_edges(edges), []
    while not mappings or not edges.isEmpty():
        mappings.append(_find_merge_targets(edges, len(mappings), block_edges))
        lookups = (Lookup(mappings[-1].toDF(col, f"merged_{col}"), col) for col in "ab")
        merged = attach(edges, *lookups, spread_by=("a", "b"))
        edges = _normalize_edges(merged.selectExpr("merged_a AS a", "merged_b AS b"))

    labels = mappings.pop()
    for mapping in reversed(mappings):
        df = attach(
            mapping, Lookup(labels.toDF("target", "end"), "target"), spread_by=("node",)
        )
        labels = materialize(
            df.select("node", coalesce("end", "target").alias("target"))
        )
    return labels.toDF("node", "component")


def local_connected_components(
    n_nodes: int, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Label each node of an in-memory graph with the smallest node in its component."""
    # Union-find: link each root to its smallest adjacent root, then apply path compression.
    root = np.arange(n_nodes)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return root


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.where("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(ordered.distinct())


def _find_merge_targets(edges: DataFrame, seed: int, block_edges: int) -> DataFrame:
    """Map each ``node`` to its ``target``: the lowest-hash node reachable within any edge block."""

    def contract_block(block: list[pa.RecordBatch]) -> pa.RecordBatch:
        a, b, hash_a, hash_b = (
            col.to_numpy() for col in pa.Table.from_batches(block).columns
        )
        nodes, first_idx, inverse = np.unique(
            np.r_[a, b], return_index=True, return_inverse=True
        )
        hashes = np.r_[hash_a, hash_b][first_idx]
        order = np.argsort(hashes, kind="stable")
        root = local_connected_components(
            len(nodes), *np.argsort(order)[inverse].reshape(2, -1)
        )
        nodes, hashes = nodes[order], hashes[order]
        return pa.record_batch(
            {"node": nodes, "target": nodes[root], "draw": hashes[root]}
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block = []
        for batch in batches:
            block.append(batch)
            if sum(map(len, block)) >= block_edges:
                yield contract_block(block)
                block = []
        if block:
            yield contract_block(block)

    hash_cols = (xxhash64(lit(seed), col).alias(f"draw_{col}") for col in "ab")
    return materialize(
        edges.select("a", "b", *hash_cols)
        .mapInArrow(contract_partition, "node bigint, target bigint, draw bigint")
        .groupBy("node")
        .agg(min_by("target", "draw").alias("target"))
    )
