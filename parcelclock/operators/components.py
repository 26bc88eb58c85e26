"""Distributed connected components for graphs of any size and diameter."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when, xxhash64

from parcelclock.paths import Store, materialize, workspace
from parcelclock.session import settings

_MAX_EDGES_PER_CHUNK = 1_000_000
_AQE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``) with its component's ``root``.

    Each pass partitions the edges by node and contracts the components within each partition. Nodes
    that span partitions produce the edges for the next pass. Roots are chosen by a hash reseeded on
    every pass, so each pass removes a constant fraction of the nodes, even in a path graph, and the
    number of passes is logarithmic in component size. Each pass is checkpointed to shared storage so
    executor loss does not recompute earlier passes. Nodes with only self-loops are omitted.
    """
    with settings(edges.sparkSession, _AQE_SETTINGS), workspace(
        edges.sparkSession
    ) as store:
        *passes, labels = _run_merge_passes(
            edges.select("a", "b").filter("a != b").distinct(), store
        )
        for roots in reversed(passes):
            final_roots = labels.selectExpr("node AS root", "root AS final_root")
            labels = roots.join(final_roots, "root", "left").select(
                "node", coalesce("final_root", "root").alias("root")
            )
        return materialize(labels, "components")


def _run_merge_passes(edges: DataFrame, store: Store) -> list[DataFrame]:
    """Contract the graph until no edges remain and return each pass's node-to-root mapping."""
    passes: list[DataFrame] = []
    while not passes or not edges.isEmpty():
        # A node has one row per partition it was in, so windows stay small even for high-degree nodes.
        best_root = (
            F.min(struct("priority", "root")).over(Window.partitionBy("node")).root
        )
        merges = (
            _merge_within_partitions(edges, seed=len(passes))
            .repartition("node")
            .distinct()
        )
        merges = store(
            merges.select("node", col("root").alias("other"), best_root.alias("root"))
        )
        passes.append(merges.filter("other = root").drop("other"))
        # If partitions assigned a node different roots, connect those roots in the next pass.
        edges = merges.filter("other != root").selectExpr("other AS a", "root AS b")
    return passes


def _merge_within_partitions(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the minimum-priority node in its partition-local component."""
    a_priority, b_priority = (xxhash64(lit(seed), endpoint) for endpoint in ("a", "b"))
    node_type = edges.schema["a"].dataType.simpleString()
    # Rebalance to split a high-degree node's edges across several tasks.
    return (
        edges.withColumn(
            "owner", when(a_priority > b_priority, col("a")).otherwise(col("b"))
        )
        .hint("rebalance", "owner")
        .sortWithinPartitions("owner")
        .select("a", "b", a_priority, b_priority)
        .mapInArrow(
            _make_partition_merger(_MAX_EDGES_PER_CHUNK),
            f"node {node_type}, root {node_type}, priority bigint",
        )
    )


def _make_partition_merger(
    max_edges: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the ``mapInArrow`` function that merges connected nodes within a partition.

    The function is nested so it is pickled by value and executors do not need this package. It
    buffers about ``max_edges`` edges at a time and treats each chunk as a separate partition.
    """

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= max_edges:
                yield merge_chunk(buffer)
                buffer = []
        if buffer:
            yield merge_chunk(buffer)

    def merge_chunk(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        a, b, a_priority, b_priority = pa.Table.from_batches(batches).columns
        endpoints = pa.concat_arrays(a.chunks + b.chunks).dictionary_encode()
        nodes, (left, right) = endpoints.dictionary, np.split(
            endpoints.indices.to_numpy(), 2
        )
        priority = np.empty(len(nodes), np.int64)
        priority[left], priority[right] = a_priority.to_numpy(), b_priority.to_numpy()

        # Union-find over priority ranks: link each edge's larger endpoint to its smaller one, apply
        # full path compression, and repeat with the edges that still connect different roots.
        by_priority = np.argsort(priority)
        rank = np.argsort(by_priority)
        left = rank[left]
        right = rank[right]
        parent = np.arange(len(nodes))
        while len(left):
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
            roots_differ = parent[left] != parent[right]
            left = parent[left[roots_differ]]
            right = parent[right[roots_differ]]

        root = by_priority[parent[rank]]
        merged = {"node": nodes, "root": nodes.take(root), "priority": priority[root]}
        return pa.record_batch(merged)

    return merge_partition
