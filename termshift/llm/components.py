"""Distributed connected components for arbitrary graphs, using union-find and graph contraction."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    min_by,
    xxhash64,
)

from termshift.llm.arrays import to_contiguous_array
from termshift.sources.scratch import materialize

LINKS_PER_TASK = 500_000


def union_find(left: np.ndarray, right: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node reachable over the given edges from each node 0, 1, ..."""
    parent = np.arange(num_nodes)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[left] != parent[right]
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
    return parent


def _compute_roots(edges: pa.Table) -> pa.RecordBatch:
    """Map each node in ``edges`` to its root, the node with the smallest key in its component."""

    def concat_endpoints(suffix: str) -> pa.Array:
        return pa.concat_arrays(
            [to_contiguous_array(edges[side + suffix]) for side in ("left", "right")]
        )

    endpoints = concat_endpoints("")
    order = pc.sort_indices(concat_endpoints("_key")).to_numpy()
    encoded = endpoints.take(order).dictionary_encode()
    node_indices = np.empty(len(endpoints), np.int64)
    node_indices[order] = encoded.indices.to_numpy()
    nodes = encoded.dictionary
    roots = union_find(*np.split(node_indices, 2), len(nodes))
    return pa.record_batch({"node": nodes, "root": nodes.take(roots)})


def _compute_partition_roots(
    limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffered = []
    for batch in batches:
        if buffered and sum(map(len, buffered)) + len(batch) > limit:
            yield _compute_roots(pa.Table.from_batches(buffered))
            buffered = []
        buffered.append(batch)
    if buffered:
        yield _compute_roots(pa.Table.from_batches(buffered))


def connected_components(
    edges: DataFrame, edges_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return one materialized row per ``node``, with its smallest reachable node as ``component``.

    ``edges`` is a materialized DataFrame with non-null ``left`` and ``right`` endpoints of the same
    type. Each task runs union-find on up to ``edges_per_task`` edges. A node that appears in
    several trees adds edges between their roots. This contracted graph always has fewer edges, and
    the process repeats until it fits in one task. Edges are not repartitioned by node, so
    high-degree nodes do not cause skew. Roots are chosen by a new hash at each level, which shrinks
    even a long chain by a constant factor.
    """
    node_type = edges.schema["left"].dataType.simpleString()
    levels = []

    def level_hash(node):
        return xxhash64(node, lit(len(levels)))

    def find_local_roots(df: DataFrame, num_partitions: int, key_fn) -> DataFrame:
        key_cols = {"left_key": key_fn("left"), "right_key": key_fn("right")}
        keyed = (
            df.select("left", "right").withColumns(key_cols).coalesce(num_partitions)
        )
        return keyed.mapInArrow(
            partial(_compute_partition_roots, edges_per_task),
            f"node {node_type}, root {node_type}",
        )

    while (num_edges := edges.count()) > edges_per_task:
        level_roots = materialize(
            find_local_roots(edges, math.ceil(num_edges / edges_per_task), level_hash)
            .groupBy("node")
            .agg(
                min_by("root", level_hash("root")).alias("root"),
                collect_set("root").alias("roots"),
            )
        )
        levels.append(level_roots.select("node", "root"))
        root_edges = level_roots.select(
            col("root").alias("left"), explode("roots").alias("right")
        )
        edges = materialize(root_edges.filter(col("left") != col("right")).distinct())

    node_roots = materialize(find_local_roots(edges, 1, col))
    if not levels:
        return node_roots.toDF("node", "component")
    for level_roots in reversed(levels):
        joined = level_roots.join(node_roots.toDF("root", "top"), "root", "left")
        node_roots = materialize(
            joined.select("node", coalesce("top", "root").alias("root"))
        )
    component_ids = materialize(
        node_roots.groupBy("root").agg(F.min("node").alias("component"))
    )
    return materialize(
        node_roots.join(component_ids, "root").select("node", "component")
    )
