"""Find connected components and apply a computation to each one independently."""

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from peakpay.limits import TASK_LINKS, get_shuffle_partitions
from peakpay.operators.graph import kernels
from peakpay.operators.joins import lookup_join
from peakpay.sources.scratch import materialize

#: Target task size. Solving costs far more per byte than Spark assumes when it coalesces small partitions.
_SOLVED_EDGES_PER_TASK = 10_000


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions as ``node``, ``neighbour`` and the edge's other columns."""
    directions = [("source", "target"), ("target", "source")]
    edge_structs = (
        struct(col(src).alias("node"), col(dst).alias("neighbour"))
        for src, dst in directions
    )
    return edges.select("*", inline(array(*edge_structs))).drop("source", "target")


def connected_components(edges: DataFrame, edge_count: int | None = None) -> DataFrame:
    """Return a materialized table of each non-isolated ``node`` and its ``component``, the lowest connected node id.

    Each task labels the local components of its edge partition. Local components that share a node form
    a smaller, contracted graph, which is processed the same way until it fits in a single task. The edges
    are counted unless ``edge_count`` is given.
    """
    max_task_edges = TASK_LINKS.of(edges.sparkSession)
    parent_levels = []
    edge_count = edges.count() if edge_count is None else edge_count
    while True:
        num_partitions = max(math.ceil(edge_count / max_task_edges), 1)
        labels = materialize(
            _label_local_components(edges, num_partitions, seed=len(parent_levels)),
            "pieces",
        )
        if num_partitions == 1:
            break
        parent_levels.append(
            materialize(
                labels.groupBy("node").agg(F.min("component").alias("parent")),
                "parents",
            )
        )
        # A node has at most one label per partition, so even a high-degree node cannot skew this join.
        boundary_edges = labels.join(parent_levels[-1], "node").filter(
            col("parent") != col("component")
        )
        edges = materialize(
            boundary_edges.select("parent", "component")
            .toDF("source", "target")
            .distinct(),
            "seams",
        )
        edge_count = edges.count()
    for parents in reversed(parent_levels):
        propagated = lookup_join(
            parents, labels.withColumnRenamed("node", "parent"), ["parent"], "left"
        )
        labels = materialize(
            propagated.select(
                "node", coalesce("component", "parent").alias("component")
            ),
            "labels",
        )
    return labels


def with_component(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``component`` by joining on ``node``. An isolated node is its own component."""
    return lookup_join(nodes, labels, ["node"], "left").withColumn(
        "component", coalesce("component", "node")
    )


def map_components(
    nodes: DataFrame,
    edges: DataFrame,
    in_task: Callable[[pa.Table, pa.Table], pa.Table],
    across_tasks: Callable[[DataFrame, DataFrame], DataFrame],
    schema: str,
    max_task_links: int,
) -> DataFrame:
    """Apply a computation to each connected component independently.

    Both callbacks take nodes and edges with a ``component`` column and return rows matching ``schema``.
    Each component with at most ``max_task_links`` edges is passed to ``in_task``, which iterates without
    shuffling. All larger components are passed to ``across_tasks`` in a single call.
    """
    edge_count = edges.count()
    num_partitions = min(
        edge_count // _SOLVED_EDGES_PER_TASK + 1,
        get_shuffle_partitions(edges.sparkSession),
    )
    labels = connected_components(edges, edge_count)
    nodes = with_component(nodes, labels)
    edges = lookup_join(edges, labels.withColumnRenamed("node", "source"), ["source"])

    def apply_per_component(*graph: DataFrame) -> DataFrame:
        node_groups, edge_groups = (
            df.repartition(num_partitions, "component").groupBy("component")
            for df in graph
        )
        return node_groups.cogroup(edge_groups).applyInArrow(in_task, schema)

    if edge_count <= max_task_links:
        return apply_per_component(nodes, edges)
    nodes, edges = materialize(nodes, "nodes"), materialize(edges, "links")
    sizes = edges.groupBy("component").count()
    large_ids = materialize(
        sizes.filter(col("count") > max_task_links).select("component"),
        "large-components",
    )
    if large_ids.isEmpty():
        return apply_per_component(nodes, edges)
    small_components = (
        lookup_join(df, large_ids, ["component"], "left_anti") for df in (nodes, edges)
    )
    large_components = (
        materialize(lookup_join(df, large_ids, ["component"], "left_semi"), "large")
        for df in (nodes, edges)
    )
    return apply_per_component(*small_components).unionByName(
        across_tasks(*large_components)
    )


def _label_local_components(
    edges: DataFrame, num_partitions: int, seed: int
) -> DataFrame:
    """Label each node with the lowest node id of every partition-local component that contains it.

    Edges are partitioned by the endpoint with the lower hash. This co-locates a node's edges often enough
    to shorten any path by a constant factor, and range partitioning keeps whole neighbourhoods together
    when adjacent nodes have similar ids.
    """
    source_has_lower_hash = xxhash64(lit(seed), "source") < xxhash64(
        lit(seed), "target"
    )
    partition_key = when(source_has_lower_hash, col("source")).otherwise(col("target"))
    endpoints = edges.select("source", "target")
    partitioned = (
        endpoints.coalesce(1)
        if num_partitions == 1
        else endpoints.repartitionByRange(
            num_partitions, partition_key, "source", "target"
        )
    )
    return partitioned.mapInArrow(kernels.label_components, "node long, component long")
