"""Connected components for graphs of arbitrary diameter and node degree.

Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014), which converge in a polylogarithmic number of iterations and never increase the edge
count. Each step is a partial aggregate and a join, so no task collects a node's adjacency list. Between
iterations, each task applies path compression to its own partition, which eliminates most iterations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from platewise.functions.columns import aliased_columns
from platewise.scaling.checkpoints import Steps, stored_copy
from platewise.scaling.joins import skew_safe_join

_MAX_IN_MEMORY_EDGES = 2_000_000


def with_component(
    nodes: DataFrame, node_col: str, edges: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the minimum node ID in each node's connected component, which may be its own ID.

    ``edges`` has two BIGINT columns. Edge direction, duplicate edges and self-loops are ignored.
    """
    parent_edges = (
        edges.toDF("a", "b")
        .where("a <> b")
        .selectExpr("greatest(a, b) AS child", "least(a, b) AS parent")
    )
    with Steps(nodes.sparkSession) as steps:
        parent_edges = steps.store(_compress_paths(parent_edges))
        while not _is_star_forest(parent_edges):
            parent_edges = steps.store(
                _large_star(parent_edges), replacing=parent_edges
            )
            parent_edges = steps.store(
                _compress_paths(_small_star(parent_edges)), replacing=parent_edges
            )
        roots = stored_copy(parent_edges.toDF("child", "_root"))
    labelled = skew_safe_join(nodes, roots, {node_col: "child"})
    return labelled.selectExpr(
        *nodes.columns, f"coalesce(_root, {node_col}) AS {output_col}"
    )


def _compress_paths(edges: DataFrame) -> DataFrame:
    return edges.distinct().mapInArrow(
        _compress_edge_batches, "child BIGINT, parent BIGINT"
    )


def _find_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("child").agg(*aliased_columns(lowest="min(parent)"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    joined = skew_safe_join(edges, _find_min_parents(edges), {"parent": "child"})
    return joined.selectExpr("child", "coalesce(lowest, parent) AS parent")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    joined = skew_safe_join(edges, _find_min_parents(edges), ["child"])
    return joined.selectExpr(
        "if(parent = lowest, child, parent) AS child", "lowest AS parent"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child has a single parent and no children."""
    endpoints = edges.selectExpr(
        "stack(2, child, true, parent, false) AS (node, is_child)"
    )
    node_stats = endpoints.groupBy("node").agg(
        *aliased_columns(is_child="max(is_child)", n_links="count(*)")
    )
    return node_stats.where("is_child AND n_links > 1").isEmpty()


def _compress_edge_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        n_buffered += batch.num_rows
        if n_buffered >= _MAX_IN_MEMORY_EDGES:
            yield _to_star_edges(np.hstack(buffer))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _to_star_edges(np.hstack(buffer))


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node to its component's minimum node, preserving connectivity."""
    nodes, roots = find_component_roots(edges)
    return pa.record_batch(
        {"child": nodes[roots != nodes], "parent": roots[roots != nodes]}
    )


def find_component_roots(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of a ``(2, n_edges)`` array and the minimum node in each one's component."""
    nodes, endpoint_idx = np.unique(edges, return_inverse=True)
    endpoint_idx = endpoint_idx.reshape(edges.shape)
    parent = np.arange(len(nodes))
    while ((endpoint_roots := parent[endpoint_idx])[0] != endpoint_roots[1]).any():
        np.minimum.at(parent, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
    return nodes, nodes[parent]
