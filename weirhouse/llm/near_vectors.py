"""Cluster near-duplicate embeddings with an exact epsilon grid order join (Böhm et al., 2001).

Unit vectors with a cosine similarity of at least ``t`` lie within ``epsilon = sqrt(2 - 2t)`` of
each other, as do their projections onto the leading principal axes. Distinct vectors are sorted by
their cell in a grid of that width over those axes, and the sequence is split into blocks. Spark
then self-joins the sequence from long intervals down to blocks, pruning interval pairs whose
bounding boxes are too far apart. Tasks continue bisecting within the remaining block pairs.

Pruning effectiveness depends on the data. Vectors spread evenly over many dimensions are close in
any low-dimensional projection, which makes the work quadratic, though tasks stay small and balanced.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    forall,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from weirhouse.llm.arrays import lengths_to_offsets
from weirhouse.llm.columns import with_lookup
from weirhouse.llm.copies import (
    deduplicate_contents,
    find_component_roots,
    with_component_ids,
)
from weirhouse.llm.grid_join import (
    TOLERANCE,
    IntervalJoin,
    project_vectors,
    normalize_vectors,
)
from weirhouse.llm.tasks import Columns, arrow_column, map_groups, map_partitions
from weirhouse.llm.words import to_byte_buffer
from weirhouse.operators.frames import literal_df
from weirhouse.operators.joins import skew_join
from weirhouse.workspace import stage_to_parquet, stage_with_cleanup

# PCA uses only this many leading dimensions. The distance bounds hold for any choice of axes.
_MAX_PCA_DIMENSIONS = 1024
_BLOCK_BYTES = 2 << 20
_TILE_BLOCKS = 8
_FAN_OUT = 32
# The dimension count is an extra coordinate, scaled by a step larger than any epsilon so that
# vectors of different dimensions are never compared.
_LENGTH_STEP = 3.0


def flag_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    grid_axes: int = 16,
    block_vectors: int = 2048,
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to every row.

    Two rows match if their cosine similarity, in double precision, is at least ``threshold``.
    ``n_links`` counts a row's direct matches, including identical vectors and duplicate rows.
    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true for
    rows with that id. A row with a null id is kept only if all ids in its component are null.

    A vector that is null, empty or zero, or contains a null or non-finite value, never matches.
    Vectors of different dimensions do not match each other. ``grid_axes`` and ``block_vectors``
    do not affect the result.
    """
    if not -1 < threshold < 1:
        raise ValueError("threshold must lie between -1 and 1")
    is_float32 = vectors.select(vector_column).dtypes[0][1] == "array<float>"
    vector = _usable(
        col(vector_column).cast("array<float>" if is_float32 else "array<double>")
    )
    key = struct(*[xxhash64(lit(half), vector).alias(half) for half in ("high", "low")])
    vec_id = col(id_column)
    keyed_vectors = vectors.select(
        key.alias("key"), vec_id.alias("id"), vector.alias("vector")
    )

    def cluster_vectors() -> DataFrame:
        nodes = deduplicate_contents(keyed_vectors.filter("vector IS NOT NULL"))
        axes = _fit_principal_axes(nodes, grid_axes)
        blocks = _build_grid_blocks(
            nodes, axes, math.sqrt(2 - 2 * threshold), block_vectors
        )
        edges = _join_block_pairs(
            blocks, find_candidate_block_pairs(blocks, threshold), axes, threshold
        )
        roots = find_component_roots(
            edges.selectExpr("node AS source", "leader AS target")
        )
        return (
            with_component_ids(nodes.drop("vector"), roots)
            .join(
                edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
            )
            .selectExpr("key", "nvl(links, 0) + copies - 1 AS n_links", "component_id")
        )

    def build_result(match: Column) -> Column:
        component_id = coalesce(match.component_id, vec_id)
        return struct(
            coalesce(match.n_links, lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            vec_id.eqNullSafe(component_id).alias("kept"),
        )

    components = stage_with_cleanup(
        vectors.sparkSession, cluster_vectors, "near-vectors"
    )
    return with_lookup(vectors, key, components, build_result)


def _usable(vector: Column) -> Column:
    """Return the vector if it is nonzero, finite and free of nulls, otherwise null.

    Spark sorts NaN above infinity, so the upper bound check also rejects NaN.
    """
    max_abs = greatest(array_max(vector), -array_min(vector))
    has_no_nulls = forall(vector, lambda x: x.isNotNull())
    return when((max_abs > 0) & (max_abs < math.inf) & has_no_nulls, vector)


def _group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and the matrix of vectors for each distinct vector dimension."""
    lengths = pc.list_value_length(vectors).to_numpy()
    for length in np.unique(lengths):
        indices = np.flatnonzero(lengths == length)
        yield indices, vectors.take(indices).flatten().to_numpy().reshape(-1, length)


def _fit_principal_axes(nodes: DataFrame, num_axes: int) -> np.ndarray:
    """Return the top principal axes of the normalized vectors as the columns of a matrix."""
    max_dims = nodes.agg(F.max(size("vector"))).first()[0]
    num_dims = min(max_dims or 1, _MAX_PCA_DIMENSIONS)

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        # Append a constant 1 to each vector so the Gram matrix also holds the count and the sums.
        gram = np.zeros((num_dims + 1, num_dims + 1))
        for _, matrix in (
            group for batch in batches for group in _group_by_dimension(batch["vector"])
        ):
            augmented = np.zeros((len(matrix), num_dims + 1))
            augmented[:, : min(num_dims, matrix.shape[1])] = normalize_vectors(matrix)[
                :, :num_dims
            ]
            augmented[:, num_dims] = 1
            gram += augmented.T @ augmented
        cells = np.flatnonzero(np.tril(gram))
        yield {"cell": cells, "moment": gram.ravel()[cells]}

    partial_sums = map_partitions(
        nodes.select("vector"), sum_moments, "cell bigint, moment double"
    )
    cells, sums = partial_sums.groupBy("cell").sum("moment").toArrow().columns
    moments = np.zeros((num_dims + 1, num_dims + 1))
    moments.ravel()[cells.to_numpy()] = sums.to_numpy()
    moments /= max(moments[num_dims, num_dims], 1)
    covariance = moments[:num_dims, :num_dims] - np.outer(
        moments[num_dims, :num_dims], moments[num_dims, :num_dims]
    )
    return np.linalg.eigh(covariance, "L")[1][:, ::-1][:, :num_axes].copy()


def _coordinates(matrix: np.ndarray, axes: np.ndarray) -> np.ndarray:
    return np.insert(
        project_vectors(normalize_vectors(matrix), axes),
        0,
        matrix.shape[1] * _LENGTH_STEP,
        axis=1,
    )


def _build_grid_blocks(
    nodes: DataFrame, axes: np.ndarray, epsilon: float, block_size: int
) -> DataFrame:
    """Sort the vectors in grid order and stage them as blocks with bounding boxes.

    The node id breaks ties in the sort, so a dense cell is split like any other.
    """

    def compute_cells(vectors: pa.Array) -> pa.Array:
        cells = np.empty((len(vectors), axes.shape[1] + 1), np.int64)
        for indices, matrix in _group_by_dimension(vectors):
            cells[indices] = np.floor(_coordinates(matrix, axes) / epsilon)
        return pa.ListArray.from_arrays(
            np.arange(len(cells) + 1) * cells.shape[1], cells.ravel()
        )

    def split_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        for batch in batches:
            for indices, matrix in _group_by_dimension(batch["vector"]):
                num_chunks = math.ceil(
                    max(len(indices) / block_size, matrix.nbytes / _BLOCK_BYTES)
                )
                for chunk in np.array_split(
                    np.arange(len(indices)), min(num_chunks, len(indices))
                ):
                    yield batch.drop_columns("vector").take(indices[chunk]), matrix[
                        chunk
                    ]

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block_index, (rows, matrix) in enumerate(split_batches(batches)):
            coordinates = _coordinates(matrix, axes)
            yield {
                "part": [TaskContext.get().partitionId()],
                "place": [block_index],
                "low": [coordinates.min(axis=0)],
                "high": [coordinates.max(axis=0)],
                "nodes": [rows["node"].to_numpy()],
                "copies": [rows["copies"].to_numpy()],
                "form": [f"({matrix.shape[1]},){matrix.dtype.str}"],
                "vectors": [matrix.tobytes()],
            }

    sorted_nodes = (
        nodes.withColumn(
            "cell", arrow_column(compute_cells, "array<bigint>", col("vector"))
        )
        .orderBy("cell", "node")
        .select("node", "copies", "vector")
    )
    schema = """part bigint, place bigint, low array<double>, high array<double>,
                nodes array<bigint>, copies array<bigint>, form string, vectors binary"""
    staged = stage_to_parquet(
        map_partitions(sorted_nodes, build_blocks, schema), "blocks"
    )
    max_blocks_per_partition = (staged.agg(F.max("place")).first()[0] or 0) + 1
    return staged.withColumn(
        "block", col("part") * max_blocks_per_partition + col("place")
    )


def find_candidate_block_pairs(blocks: DataFrame, threshold: float) -> DataFrame:
    """Return the pairs ``one <= other`` of ``(block, low, high)`` boxes that may contain a match.

    Each iteration splits the remaining interval pairs into subintervals and prunes those whose
    bounding boxes are too far apart.
    """
    max_block = blocks.agg(F.max("block")).first()[0] or 0
    interval_size = 1
    while interval_size * _FAN_OUT <= max_block:
        interval_size *= _FAN_OUT
    axis_bounds = blocks.selectExpr(
        "block", "posexplode(arrays_zip(low, high)) AS (axis, edge)"
    )
    squared_gap = """aggregate(
        zip_with(one_box, other_box, (a, b) -> greatest(a.low - b.high, b.low - a.high, 0D)),
        0D, (total, gap) -> total + gap * gap)"""
    pairs = literal_df(blocks.sparkSession, "one bigint, other bigint", [(0, 0)])
    while interval_size:
        boxes = (
            axis_bounds.groupBy(expr(f"block DIV {interval_size} AS interval"), "axis")
            .agg(F.min("edge.low").alias("low"), F.max("edge.high").alias("high"))
            .groupBy("interval")
            .agg(sort_array(collect_list(struct("axis", "low", "high"))).alias("box"))
        )
        for side in ("one", "other"):
            child_boxes = boxes.selectExpr(
                f"interval DIV {_FAN_OUT} AS whole",
                f"interval AS {side}",
                f"box AS {side}_box",
            )
            parent_pairs = pairs.withColumnRenamed(side, "whole")
            pairs = skew_join(parent_pairs, child_boxes, "whole").drop("whole")
        is_candidate = (
            f"one <= other AND {squared_gap} <= {2 - 2 * threshold + TOLERANCE}"
        )
        pairs = pairs.filter(is_candidate).select("one", "other")
        interval_size = interval_size // _FAN_OUT
    return pairs


def _join_block_pairs(
    blocks: DataFrame, pairs: DataFrame, axes: np.ndarray, threshold: float
) -> DataFrame:
    """Join block pairs in tiles and stage ``(node, links, leader)`` per tile and matched node."""
    requests = (
        pairs.selectExpr(
            f"one DIV {_TILE_BLOCKS} AS row",
            f"other DIV {_TILE_BLOCKS} AS column",
            "stack(2, one, other, other, NULL) AS (block, partner)",
        )
        .groupBy("row", "column", "block")
        .agg(collect_set("partner").alias("partners"))
    )
    block_data = blocks.select("block", "nodes", "copies", "form", "vectors")
    edges = map_groups(
        skew_join(requests, block_data, "block").withColumn(
            "form_key", xxhash64("form")
        ),
        ["row", "column", "form_key"],
        partial(_join_tile, axes, threshold),
        "node bigint, links bigint, leader bigint",
        slice_bytes=0,
    )
    return stage_to_parquet(edges, "links")


def _join_tile(
    axes: np.ndarray, threshold: float, tile: pa.RecordBatch, _: np.ndarray
) -> Columns:
    nodes, copies = (tile[name].flatten().to_numpy() for name in ("nodes", "copies"))
    vectors = np.frombuffer(to_byte_buffer(tile["vectors"])[0], tile["form"][0].as_py())
    offsets = lengths_to_offsets(
        pc.list_value_length(tile["nodes"]).to_numpy()
    ).tolist()
    intervals = dict(zip(tile["block"].to_pylist(), map(slice, offsets, offsets[1:])))
    interval_join = IntervalJoin(vectors, copies, axes, threshold)
    for interval, paired_blocks in zip(
        intervals.values(), tile["partners"].to_pylist()
    ):
        for paired_block in paired_blocks:
            interval_join.join(interval, intervals[paired_block])
    matched_indices = np.flatnonzero(interval_join.links)
    return {
        "node": nodes[matched_indices],
        "links": interval_join.links[matched_indices],
        "leader": nodes[interval_join.leaders[matched_indices]],
    }
