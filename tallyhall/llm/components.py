"""Compute the connected components of an edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall.llm.frames import prepare_lookup_table
from tallyhall.scratch import materialize

MAX_EDGES_PER_TASK = 100_000


def connected_components(
    edge_list: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return (node, root) for each non-root node of the integer edges (a, b). A component's root is its smallest node.

    Large-star and small-star iterations (Kiveris et al., 2014) contract the graph with aggregations and joins, so no
    adjacency list is ever collected. Once at most ``max_edges_per_task`` edges remain, a single task solves the rest.
    """
    edges = materialize(
        edge_list.filter("a != b").selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS root"
        )
    )
    while edges.count() > max_edges_per_task:
        if _is_forest_of_stars(edges):
            return edges
        edges = materialize(_small_star(_large_star(edges)))
    return edges.coalesce(1).mapInArrow(_solve_partition, "node long, root long")


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``connected_components`` in memory, for edges given as two arrays of endpoints."""
    nodes, endpoint_indices = np.unique(np.concatenate((src, dst)), return_inverse=True)
    left = endpoint_indices[: len(src)]
    right = endpoint_indices[len(src) :]
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root[root] != root).any():
            root = root[root]
    is_non_root = root != np.arange(len(nodes))
    return nodes[is_non_root], nodes[root[is_non_root]]


def _solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if all_batches := list(batches):
        endpoints = (
            column.to_numpy() for column in pa.Table.from_batches(all_batches).columns
        )
        yield pa.record_batch(
            list(local_connected_components(*endpoints)), ["node", "root"]
        )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has degree one."""
    endpoints = edges.select("node", F.lit(True).alias("points")).union(
        edges.select("root", F.lit(False))
    )
    degrees = endpoints.groupBy("node").agg(
        F.bool_or("points").alias("points"), F.count("*").alias("links")
    )
    return degrees.filter("points AND links > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its smaller endpoint to that endpoint's minimum neighbour, if that is smaller still."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    root = F.coalesce("lowest", "root").alias("root")
    return edges.join(
        prepare_lookup_table(materialize(min_neighbours)), "root", "left"
    ).select("node", root)


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = prepare_lookup_table(
        materialize(edges.groupBy("node").agg(F.min("root").alias("lowest")))
    )
    new_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        edges.join(min_neighbours, "node")
        .select(new_node.alias("node"), F.col("lowest").alias("root"))
        .distinct()
    )
