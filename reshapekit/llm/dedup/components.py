"""Distributed connected components for graphs too large for one machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reshapekit.storage import Scratch

# Number of edges a task buffers before contracting them.
_LOCAL_EDGES = 2**20


def find_component_roots(pairs: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum id in its connected component.

    ``pairs`` has two columns of 64-bit ids. Each task first contracts its edges locally.
    Large-star and small-star steps (Kiveris et al., 2014) then alternate until the graph converges
    to a star forest, which takes about log n iterations even for a path graph.
    """
    edges = pairs.toDF("node", "root")
    while True:
        # Deduplicating here would stop Spark from splitting skewed partitions in the upstream join.
        edges, metrics = scratch.store_measured(edges, edges=F.count("*"))
        # Larger partitions let each task contract more edges locally.
        coalesced = edges.coalesce(metrics["edges"] // _LOCAL_EDGES + 1)
        edges = scratch.store(
            coalesced.mapInArrow(_contract_edges, "node long, root long")
        )
        if _is_star_forest(edges):
            return edges.distinct()
        edges = _small_star(
            scratch.store(_large_star(edges, scratch).distinct()), scratch
        )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node has exactly one root, treating each root as its own root."""
    roots = edges.union(edges.select("root", "root")).groupBy("node")
    return (
        roots.agg((F.min("root") != F.max("root")).alias("torn"))
        .filter("torn")
        .isEmpty()
    )


def _large_star(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(edges, scratch).withColumnRenamed("node", "root")
    return edges.join(min_neighbours, "root", "left").select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return edges.join(_min_neighbours(edges, scratch), "node").select(
        source.alias("node"), F.col("least").alias("root")
    )


def _min_neighbours(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Materialize each node's minimum neighbour, as Spark's skew join needs two plain tables."""
    return scratch.store(edges.groupBy("node").agg(F.min("root").alias("least")))


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_edges = [], 0
    for batch in batches:
        buffer.append(np.column_stack([column.to_numpy() for column in batch.columns]))
        n_edges += len(batch)
        if n_edges >= _LOCAL_EDGES:
            yield _to_star_edges(np.concatenate(buffer))
            buffer, n_edges = [], 0
    if buffer:
        yield _to_star_edges(np.concatenate(buffer))


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Rewrite edges so each non-root node points directly to the minimum id in its component."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    left, right = endpoints[::2], endpoints[1::2]
    root = np.arange(len(nodes))
    while (left != right).any():
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
        left, right = root[left], root[right]
    is_leaf = nodes != nodes[root]
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[root[is_leaf]]})
