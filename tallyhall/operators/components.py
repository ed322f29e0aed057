"""Connected components of a graph of any size and shape."""

from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    greatest,
    least,
    lit,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tallyhall.workspace import materialise_with_aggregates

# A task merges at most this many Arrow batches of edges at a time, which bounds its memory use.
_BATCHES_PER_MERGE = 200


def find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node ID in each node's component, for nodes numbered 0 to ``num_nodes - 1``."""
    root = np.arange(num_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, root[root]):
            root = root[root]
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    return root


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the connected node with the lowest hash, within each chunk of a partition's edges."""
    while chunk := list(islice(batches, _BATCHES_PER_MERGE)):
        src, dst, src_hash, dst_hash = pa.Table.from_batches(chunk).columns
        endpoints = pa.concat_arrays(src.chunks + dst.chunks).dictionary_encode()
        hashes = np.empty(len(endpoints.dictionary), np.int64)
        hashes[endpoints.indices.to_numpy()] = np.concatenate(
            [src_hash.to_numpy(), dst_hash.to_numpy()]
        )
        order = np.argsort(hashes)
        nodes = endpoints.dictionary.take(order)
        roots = find_component_roots(
            len(nodes), *np.split(np.argsort(order)[endpoints.indices.to_numpy()], 2)
        )
        yield pa.record_batch([nodes, nodes.take(roots)], ["node", "root"])


def _collect_partition_roots(edges: DataFrame, iteration: int) -> DataFrame:
    """Collect each node's local ``roots`` into a sorted array: at most one per chunk of edges, whatever its degree."""
    endpoints = [
        struct(xxhash64(lit(iteration), name).alias("draw"), col(name).alias("id"))
        for name in edges.columns
    ]
    high = greatest(*endpoints)
    low = least(*endpoints)
    node_type = edges.schema[0].dataType.simpleString()
    return (
        edges.filter(edges[0] != edges[1])
        .select(
            high.id.alias("node"),
            low.id.alias("other"),
            high.draw.alias("draw"),
            low.draw.alias("other_draw"),
        )
        .hint("rebalance", "node")
        # Sort for determinism, so a retried task produces the same roots as the original attempt.
        .sortWithinPartitions("node", "other")
        .mapInArrow(_find_local_roots, f"node {node_type}, root {node_type}")
        .groupBy("node")
        .agg(sort_array(collect_set("root")).alias("roots"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge to another node with a ``component``, the ID of one of its members.

    ``edges`` has two columns of the same type. Each iteration reduces every partition's edges to local roots; nodes
    with conflicting roots supply the edges of the next, smaller graph. Roots are chosen by a hash reseeded on each
    iteration, so a constant fraction of nodes is eliminated each time and even a long chain takes O(log n) iterations
    (Bögeholz et al., "In-database connected component analysis", 2020). The edges of a high-degree node are split
    across tasks.
    """
    parent_mappings = []
    for iteration in count():
        roots, stats = materialise_with_aggregates(
            _collect_partition_roots(edges, iteration),
            disputed=count_if(size("roots") > 1),
        )
        parent = col("roots")[0].alias("component")
        parent_mappings.append(roots.select("node", parent))
        if not stats["disputed"]:
            break
        edges = roots.select(parent, explode("roots"))
    components = parent_mappings.pop()
    while parent_mappings:
        joined_df = parent_mappings.pop().join(
            components.toDF("component", "merged"), "component", "left"
        )
        components = joined_df.select(
            "node", coalesce("merged", "component").alias("component")
        )
    return components
