"""Connected components and root resolution, in a number of iterations logarithmic in the path length."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from slot_planner.operators.joins import lookup_join
from slot_planner.scratch import checkpoint_table, stage_to_parquet
from slot_planner.tuning import small_summary_rows

JUMPS_PER_PASS = 5


def find_components_by_keys(node_keys: DataFrame) -> DataFrame:
    """Find the connected components of nodes that share a key, directly or transitively.

    ``node_keys`` has a ``node`` column, and its other columns form the key; none may be null. Returns
    ``node`` and ``component`` for nodes that share a key with another node. Each node is linked only
    to the minimum node for its key, so a key with n nodes produces n edges rather than all pairs.
    """
    return connected_components(build_shared_key_edges(node_keys))


def build_shared_key_edges(node_keys: DataFrame) -> DataFrame:
    """Build an edge from each ``node`` to the minimum node (``other``) of every key it shares."""
    key_columns = [name for name in node_keys.columns if name != "node"]
    node_keys = checkpoint_table(node_keys)
    key_stats = node_keys.groupBy(*key_columns).agg(
        F.min("node").alias("other"), count("*").alias("_holders")
    )
    shared_keys = key_stats.filter("_holders > 1").drop("_holders")
    return lookup_join(node_keys, shared_keys, key_columns).select("node", "other")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of an undirected edge list (``node``, ``other``) with its ``component``.

    A component's ID is one of its nodes; nodes with only self-loops are excluded.
    Each iteration merges every node into its neighbour with the lowest random priority, which shrinks
    even a long chain by a constant factor (randomised contraction; Bögeholz, Brand and Todor, 2020).
    Once the edge count is small enough, the remaining graph is labelled in a single task.
    """
    max_single_task_edges = small_summary_rows(edges.sparkSession)
    edges = _stage_edges(edges)
    leader_mappings: list[DataFrame] = []
    while edges.count() > max_single_task_edges:
        leaders = checkpoint_table(_choose_leaders(edges, seed=len(leader_mappings)))
        for _ in ("node", "other"):
            edges = lookup_join(edges, leaders, "node").selectExpr(
                "other AS node", "leader AS other"
            )
        edges = _stage_edges(edges)
        leader_mappings.append(leaders)

    labels = _label_small_graph(edges)
    for leaders in reversed(leader_mappings):
        labelled = lookup_join(
            leaders, labels.withColumnRenamed("node", "leader"), "leader", "left"
        )
        labels = labelled.selectExpr("node", "coalesce(component, leader) AS component")
    return checkpoint_table(labels)


def resolve_roots(pointers: DataFrame) -> DataFrame:
    """Resolve each ``node`` to its root by following ``target`` pointers.

    ``pointers`` has one row per non-root node. Returns each node with its root as ``target`` and
    the number of ``hops`` to reach it; both are null if the path leads into a cycle. Uses pointer
    jumping, so the distance covered grows geometrically with each iteration. When an iteration
    resolves no new nodes, only paths into cycles remain.

    Both sides of every join are plain tables of known size. Spark broadcasts them if they are
    small, and otherwise its adaptive skew join splits a target that many nodes share.
    """
    paths = pointers.selectExpr("node", "target", "1L AS hops", "false AS ended")
    previous_resolved_count = 0
    while True:
        next_hops = paths.selectExpr(
            "node AS target", "struct(target, hops, ended) AS onward"
        )
        for _ in range(JUMPS_PER_PASS):
            paths = paths.join(next_hops, "target", "left").selectExpr(
                "node",
                "coalesce(onward.target, target) AS target",
                "hops + coalesce(onward.hops, 0) AS hops",
                "coalesce(onward.ended, true) AS ended",
            )
        paths = stage_to_parquet(paths, "pointers")
        resolved_count, node_count = paths.agg(count_if("ended"), count("*")).first()
        if resolved_count in (previous_resolved_count, node_count):
            return paths.selectExpr(
                "node",
                "if(ended, target, NULL) AS target",
                "if(ended, hops, NULL) AS hops",
            )
        previous_resolved_count = resolved_count


def _stage_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.selectExpr(
        "least(node, other) AS node", "greatest(node, other) AS other"
    )
    return stage_to_parquet(canonical_edges.filter("node < other").distinct(), "edges")


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Choose each node's ``leader``: itself or a neighbour, whichever has the lowest seeded hash."""
    priorities = [
        f"struct(xxhash64({seed}, {endpoint}) AS draw, {endpoint} AS leader)"
        for endpoint in ("node", "other")
    ]
    endpoints = edges.selectExpr(
        "explode(array(node, other)) AS end",
        f"least({', '.join(priorities)}) AS lowest",
    )
    return endpoints.groupBy(col("end").alias("node")).agg(
        expr("min(lowest).leader AS leader")
    )


def _label_small_graph(edges: DataFrame) -> DataFrame:
    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents = {}

        def find_root(node):
            while (parent := parents.setdefault(node, node)) != node:
                parents[node] = node = parents[parent]
            return node

        for batch in batches:
            node_type = batch.schema.field(0).type
            for node, other in zip(
                batch["node"].to_pylist(), batch["other"].to_pylist()
            ):
                parents[find_root(other)] = find_root(node)
        if parents:
            nodes = list(parents)
            columns = [
                pa.array(nodes, node_type),
                pa.array([find_root(node) for node in nodes], node_type),
            ]
            yield pa.record_batch(columns, names=["node", "component"])

    return edges.coalesce(1).mapInArrow(
        union_find, edges.toDF("node", "component").schema
    )
