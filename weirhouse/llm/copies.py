"""Deduplicate rows by content and group the distinct contents into connected components."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, first, monotonically_increasing_id

from weirhouse.llm.arrays import union_components
from weirhouse.llm.tasks import Columns, map_partitions, to_numpy_columns
from weirhouse.operators.graph import label_components
from weirhouse.operators.joins import skew_join
from weirhouse.workspace import stage_to_parquet


def deduplicate_contents(df: DataFrame) -> DataFrame:
    """Deduplicate ``(key, id, ...)`` rows by ``key`` and stage the result to Parquet.

    The other columns must be determined by the key. Each output row has the smallest id as
    ``first_id``, the row count as ``copies``, and a unique ``node`` id. Duplicates are aggregated
    before the shuffle, so heavily duplicated keys do not cause skew.
    """
    payload_aggs = [
        first(name).alias(name) for name in df.columns if name not in ("key", "id")
    ]
    contents = df.groupBy("key").agg(
        F.min("id").alias("first_id"), count("*").alias("copies"), *payload_aggs
    )
    return stage_to_parquet(
        contents.withColumn("node", monotonically_increasing_id()), "contents"
    )


def find_component_roots(edges: DataFrame, edges_per_task: int = 1 << 20) -> DataFrame:
    """Return ``(id, leader)``, mapping each node to the smallest node in its connected component.

    ``edges`` holds staged ``(source, target)`` rows. Each task first runs union-find in memory on
    ``edges_per_task`` edges at a time. Iterative distributed labeling is only needed when chunks
    assign a node different roots, and it runs on the much smaller graph of those roots.
    """

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer = []
        for batch in batches:
            buffer.append(np.stack(to_numpy_columns(batch, "source", "target")))
            if sum(endpoints.shape[1] for endpoints in buffer) >= edges_per_task:
                yield _build_star_edges(np.hstack(buffer))
                buffer = []
        if buffer:
            yield _build_star_edges(np.hstack(buffer))

    coalesced = edges.coalesce(max(1, math.ceil(edges.count() / edges_per_task)))
    star_edges = stage_to_parquet(
        map_partitions(coalesced, contract_edges, "id bigint, leader bigint"), "stars"
    )
    local_roots = star_edges.groupBy("id").agg(
        F.min("leader").alias("least"), count("*").alias("offers")
    )
    if local_roots.filter("offers > 1").isEmpty():
        return star_edges
    root_edges = skew_join(star_edges, local_roots.filter("offers > 1"), "id").select(
        "leader", "least"
    )
    global_roots = label_components(
        stage_to_parquet(root_edges.distinct().toDF("source", "target"), "bridges")
    )
    joined = skew_join(
        local_roots, global_roots.withColumnRenamed("id", "least"), "least", "left"
    )
    return joined.select("id", coalesce("leader", "least").alias("leader"))


def _build_star_edges(endpoints: np.ndarray) -> Columns:
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = union_components(
        np.arange(len(nodes)), *node_indices.reshape(endpoints.shape)
    )
    return {"id": nodes, "leader": nodes[roots]}


def with_component_ids(contents: DataFrame, roots: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest ``first_id`` per component of ``(id, leader)`` roots."""
    node_roots = roots.withColumnRenamed("id", "node")
    component_ids = (
        node_roots.join(contents.select("node", "first_id"), "node")
        .groupBy("leader")
        .agg(F.min("first_id").alias("component_id"))
    )
    node_components = skew_join(node_roots, component_ids, "leader").drop("leader")
    return contents.join(node_components, "node", "left").withColumn(
        "component_id", coalesce("component_id", "first_id")
    )
