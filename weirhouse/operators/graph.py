"""Shortest paths, components and cycles for graphs given as ``(source, target)`` edges.

Nodes may be of any orderable type, including structs, but must not be null. Each
algorithm iterates until convergence, with no depth limit, and stages every iteration
to shared storage, so a lost executor costs at most one iteration. Path searches
write only the new rows found in each iteration.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, xxhash64

from weirhouse.operators.frames import union
from weirhouse.operators.joins import skew_join
from weirhouse.workspace import IncrementalStage, stage_to_parquet

# Path doubling is used only while it generates at most this many candidates per known pair.
_DOUBLING_BUDGET = 16
_HASH_SEEDS = 16


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return ``(source, target, steps)`` for all pairs connected by one or more edges.

    A node reaches itself only through a cycle. Each iteration extends the longest known
    paths by all known paths, doubling the length covered. If the graph is so dense that
    this would mostly rediscover known pairs, paths are extended by one edge instead.
    """
    path_stage = IncrementalStage(
        edges.selectExpr("source", "target", "1 AS steps").distinct(), "paths"
    )
    frontier = path_stage.rows()
    max_length = stride = 1
    while stride:
        extensions = path_stage.rows().filter(f"steps <= {stride}")
        frontier = _extend_paths(
            path_stage, frontier.filter(f"steps = {max_length}"), extensions
        )
        max_length += stride
        stride = _choose_next_stride(path_stage.rows(), max_length)
    return path_stage.rows()


def paths_from(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the ``shortest_paths`` from each ``node`` in ``start_nodes``, breadth-first."""
    edges = stage_to_parquet(
        edges.selectExpr("source", "target", "1 AS steps").distinct(), "edges"
    )
    sources = start_nodes.selectExpr("node AS source").distinct()
    path_stage = IncrementalStage(
        skew_join(edges, sources, "source", "left_semi"), "paths"
    )
    frontier = path_stage.rows()
    while not frontier.isEmpty():
        frontier = _extend_paths(path_stage, frontier, edges)
    return path_stage.rows()


def _extend_paths(
    path_stage: IncrementalStage, paths: DataFrame, extensions: DataFrame
) -> DataFrame:
    """Extend ``paths`` by ``extensions``, add the new pairs to ``path_stage`` and return them."""
    joined = skew_join(
        paths.selectExpr("source", "target AS middle", "steps AS before"),
        extensions.withColumnRenamed("source", "middle"),
        "middle",
    )
    shortest = joined.groupBy("source", "target").agg(
        expr("min(before + steps) AS steps")
    )
    return path_stage.add(
        shortest.join(path_stage.rows(), ["source", "target"], "left_anti")
    )


def _choose_next_stride(known_paths: DataFrame, max_length: int) -> int:
    """Return how many steps to extend paths of ``max_length`` by, or 0 if none can be extended."""
    endpoints = known_paths.selectExpr(
        f"stack(2, source, 1, 0, target, 0, int(steps = {max_length})) AS (node, leaving, arriving)"
    )
    candidate_count, pair_count = (
        endpoints.groupBy("node")
        .agg(F.sum("leaving").alias("leaving"), F.sum("arriving").alias("arriving"))
        .selectExpr("sum(double(leaving) * arriving)", "sum(leaving)")
        .first()
    )
    if not candidate_count:
        return 0
    return max_length if candidate_count <= _DOUBLING_BUDGET * pair_count else 1


def hops_from(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(node, hops, previous)`` for nodes reachable from any ``node`` in ``start_nodes``.

    ``hops`` is the shortest distance, 0 for start nodes. ``previous`` is the
    smallest predecessor on a shortest path.
    """
    edges = stage_to_parquet(
        edges.selectExpr("source AS previous", "target AS node").distinct(), "edges"
    )
    null_node = lit(None).cast(edges.schema["previous"].dataType)
    initial = (
        start_nodes.select("node")
        .distinct()
        .withColumns({"hops": lit(0), "previous": null_node})
    )
    visited = IncrementalStage(initial, "hops")
    frontier = visited.rows()
    for hops in count(1):
        out_edges = skew_join(
            edges, frontier.selectExpr("node AS previous"), "previous", "left_semi"
        )
        neighbours = out_edges.groupBy("node").agg(F.min("previous").alias("previous"))
        unvisited = neighbours.join(visited.rows(), "node", "left_anti")
        frontier = visited.add(unvisited.withColumn("hops", lit(hops)))
        if frontier.isEmpty():
            return visited.rows()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return connected components as ``(node, first_node, node_count)``, ignoring direction."""
    nodes, id_edges = _assign_node_ids(edges)
    return _add_component_stats(nodes.join(label_components(id_edges), "id"))


def label_components(edges: DataFrame) -> DataFrame:
    """Return ``(id, leader)``, labelling each node with the smallest ID in its component.

    Expects materialized edges between numeric IDs that are not ordered along paths.
    """
    symmetric_edges = edges.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)"
    )
    return _propagate_min_labels(symmetric_edges, undirected=True)


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return strongly connected components as ``(node, first_node, node_count)``.

    A single node counts as a component only if it has a self-loop. Each node is labelled
    with the smallest ID it can reach and the smallest ID that can reach it. If the labels
    match, the node belongs to that ID's component. An edge between nodes with different
    labels cannot be on a cycle, so each iteration leaves a much smaller graph.
    """
    nodes, id_edges = _assign_node_ids(edges)
    remaining_edges = _trim_sources_and_sinks(id_edges)
    components = [
        remaining_edges.selectExpr("source AS id", "source AS leader").limit(0)
    ]
    while not remaining_edges.isEmpty():
        labels = _propagate_labels_bidirectionally(remaining_edges)
        labelled_edges = skew_join(
            remaining_edges, labels.withColumnRenamed("id", "source"), "source"
        )
        target_labels = labels.withColumnRenamed("id", "target")
        matched_edges = stage_to_parquet(
            skew_join(labelled_edges, target_labels, ["target", "ahead", "behind"]),
            "edges",
        )
        components.append(
            matched_edges.filter("ahead = behind").selectExpr(
                "source AS id", "ahead AS leader"
            )
        )
        remaining_edges = _trim_sources_and_sinks(
            matched_edges.filter("ahead != behind")
        )
    return _add_component_stats(nodes.join(union(components).distinct(), "id"))


def _assign_node_ids(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return a ``(node, id)`` mapping and the edges rewritten to use those IDs.

    Numeric IDs keep iterations cheap. Hashing avoids IDs that are ordered along a path,
    which would slow label propagation. A hash collision triggers a retry with a new seed.
    """
    edges = stage_to_parquet(edges.select("source", "target"), "edges")
    distinct_nodes = edges.selectExpr(
        "explode(array(source, target)) AS node"
    ).distinct()
    for seed in map(lit, range(_HASH_SEEDS)):
        nodes = distinct_nodes.withColumn("id", xxhash64(seed, "node"))
        if nodes.groupBy("id").count().filter("count > 1").isEmpty():
            return nodes, edges.select(
                *[xxhash64(seed, name).alias(name) for name in edges.columns]
            )
    raise ValueError("The nodes cannot be told apart by a hash; do they hold nulls?")


def _trim_sources_and_sinks(edges: DataFrame) -> DataFrame:
    """Drop edges whose source has no incoming edges or whose target has no outgoing edges."""
    edges = edges.select("source", "target")
    nodes_with_incoming = edges.selectExpr("target AS source").distinct()
    nodes_with_outgoing = edges.selectExpr("source AS target").distinct()
    trimmed = skew_join(edges, nodes_with_incoming, "source", "left_semi")
    return stage_to_parquet(
        skew_join(trimmed, nodes_with_outgoing, "target", "left_semi"), "edges"
    )


def _propagate_labels_bidirectionally(edges: DataFrame) -> DataFrame:
    """Return ``(id, ahead, behind)``: forward and backward minimum labels, computed together."""
    bidirectional_edges = edges.selectExpr(
        "stack(2, true, source, target, false, target, source) AS (along, source, target)"
    )
    return (
        _propagate_min_labels(bidirectional_edges, within=["along"])
        .groupBy("id")
        .agg(
            expr("min(leader) FILTER (WHERE along) AS ahead"),
            expr("min(leader) FILTER (WHERE NOT along) AS behind"),
        )
    )


def _propagate_min_labels(
    edges: DataFrame, within: Sequence[str] = (), undirected: bool = False
) -> DataFrame:
    """Return ``(id, leader)``: each node's smallest reachable ID, per graph keyed by ``within``.

    Each node takes the minimum label of its neighbours and its current leader. This pointer
    jumping shortcuts long paths. If ``undirected``, it also sends its label to its former leader.
    """
    state = (
        edges.selectExpr(
            *within, "stack(2, source, target, target, target) AS (id, reached)"
        )
        .groupBy(*within, "id")
        .agg(expr("least(id, min(reached)) AS leader"), col("id").alias("former"))
    )
    while True:
        augmented_edges = edges.unionByName(
            state.selectExpr(*within, "id AS source", "leader AS target")
        )
        neighbour_labels = skew_join(
            augmented_edges,
            state.withColumnRenamed("id", "target"),
            [*within, "target"],
        )
        candidate_labels = [
            state.selectExpr(*within, "id", "leader", "leader AS former"),
            neighbour_labels.selectExpr(*within, "source AS id", "leader"),
        ]
        if undirected:
            candidate_labels.append(state.selectExpr(*within, "former AS id", "leader"))
        state = stage_to_parquet(
            union(candidate_labels)
            .groupBy(*within, "id")
            .agg(F.min("leader").alias("leader"), F.min("former").alias("former")),
            "leaders",
        )
        if state.filter("leader != former").isEmpty():
            return state.drop("former")


def _add_component_stats(labelled_nodes: DataFrame) -> DataFrame:
    """Return each ``node`` with the smallest node and size of its component (same ``leader``)."""
    component_stats = labelled_nodes.groupBy("leader").agg(
        F.min("node").alias("first_node"), F.count("*").alias("node_count")
    )
    return skew_join(labelled_nodes, component_stats, "leader").select(
        "node", "first_node", "node_count"
    )
