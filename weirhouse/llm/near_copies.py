"""Cluster near-duplicate documents using MinHash LSH, Bayesian pruning and exact verification.

Exact duplicates are merged first. Texts that share a signature band form a bucket. Enumerating a
bucket's pairs would take quadratic space, and a component only needs enough edges to stay
connected, so edges are found in two passes:

1. Each member of a bucket is compared only with the bucket's pivot. This connects a cluster of
   near duplicates of any size in linear time.
2. A bucket whose other members still span several components is split into tiles of bounded size,
   which only compare members of different components. Buckets are never truncated, so no edge that
   would merge two components is lost.

In both passes, signatures are compared batch by batch until the posterior rules a pair out. Texts
are fetched only for the remaining candidates, which are verified on their full shingle sets.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from weirhouse.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    batch_by_weight,
)
from weirhouse.llm.columns import (
    content_key,
    sanitize_text,
    with_struct_fields,
    with_lookup,
)
from weirhouse.llm.copies import (
    deduplicate_contents,
    find_component_roots,
    with_component_ids,
)
from weirhouse.llm.minhash import MinHash
from weirhouse.llm.tasks import (
    Columns,
    arrow_column,
    map_groups,
    to_numpy_columns,
    struct_array,
)
from weirhouse.llm.words import from_byte_buffer, to_byte_buffer
from weirhouse.operators.frames import unique_column_name
from weirhouse.operators.joins import skew_join
from weirhouse.workspace import stage_to_parquet, stage_with_cleanup

# A text counts as one document per this many shingles, so that tiles are also bounded in bytes.
_SHINGLES_PER_WEIGHT = 2048
_PAIRS_PER_BATCH = 1 << 16


def flag_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_documents: int = 512,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``kept`` to every row.

    ``component_id`` is the smallest id in the row's connected component of near duplicates, and
    ``kept`` is true for rows with that id. Null texts and texts without words never match, and
    long texts are compared in full. Duplicate rows get identical results. A row with a null id is
    kept only if all ids in its component are null. Each task compares two blocks of up to
    ``block_documents`` documents; this setting does not affect the result.
    """
    text = sanitize_text(text_column)
    doc_id = col(id_column)
    texts = docs.select(
        content_key(text).alias("key"), doc_id.alias("id"), text.alias("text")
    )
    components = stage_with_cleanup(
        docs.sparkSession,
        lambda: _cluster_texts(texts, minhash, block_documents),
        "near-copies",
    )

    def build_result(match: Column) -> Column:
        component_id = when(match.n_shingles > 0, match.component_id).otherwise(doc_id)
        return struct(
            match.n_shingles.alias("n_shingles"),
            component_id.alias("component_id"),
            doc_id.eqNullSafe(component_id).alias("kept"),
        )

    return with_lookup(docs, content_key(text), components, build_result)


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the original rows that ``flag_near_duplicates`` keeps, deduplicated by id and text."""
    key_column = unique_column_name("_row", docs)
    content_hash = content_key(sanitize_text(text_column))
    row_key = struct(col(id_column).alias("id"), content_hash.alias("content"))
    keyed_docs = docs.withColumn(key_column, row_key)
    kept_keys = (
        flag_near_duplicates(keyed_docs, minhash, id_column, text_column)
        .filter("kept")
        .select(key_column)
    )
    return (
        keyed_docs.dropDuplicates([key_column])
        .join(kept_keys.distinct(), key_column)
        .drop(key_column)
    )


def _cluster_texts(
    texts: DataFrame, minhash: MinHash, block_documents: int
) -> DataFrame:
    """Return ``(key, n_shingles, component_id)`` for each distinct text."""
    sketch = arrow_column(
        partial(_compute_sketches, minhash),
        "n_shingles bigint, signature binary",
        col("text"),
    )
    nodes = deduplicate_contents(with_struct_fields(texts, sketch).drop("text"))
    sketches = nodes.select("node", "n_shingles", "signature")
    members = stage_to_parquet(_get_bucket_members(sketches, minhash), "members")
    candidate_keys = nodes.select("key", "node").join(
        members.select("node").distinct(), "node"
    )
    candidate_texts = (
        skew_join(texts, candidate_keys, "key")
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    verify = partial(
        _verify_candidates,
        texts=stage_to_parquet(candidate_texts, "candidates"),
        minhash=minhash,
    )

    roots = find_component_roots(
        verify(_get_pivot_candidates(members, sketches, minhash))
    )
    tiles = _assign_tiles(members, roots, block_documents)
    cross_edges = verify(_get_cross_component_candidates(tiles, sketches, minhash))
    if not cross_edges.isEmpty():
        roots = find_component_roots(
            roots.toDF("source", "target").unionByName(cross_edges)
        )
    return with_component_ids(nodes, roots).select("key", "n_shingles", "component_id")


def _compute_sketches(minhash: MinHash, texts: pa.Array) -> pa.Array:
    shingles, offsets = minhash.shingle_sets(texts)
    signatures = minhash.signatures(shingles, offsets)
    return struct_array(
        n_shingles=np.diff(offsets),
        signature=from_byte_buffer(
            signatures.ravel(), np.arange(len(offsets)) * minhash.hashes
        ),
    )


def _to_signature_matrix(signatures: pa.Array) -> np.ndarray:
    return to_byte_buffer(signatures)[0].reshape(len(signatures), -1)


def _get_bucket_members(sketches: DataFrame, minhash: MinHash) -> DataFrame:
    """Return ``(bucket, band, node, weight, pivot, size)`` for LSH buckets with multiple texts."""
    width = minhash.band_width
    buckets = [
        xxhash64(lit(band), substring("signature", band * width + 1, width))
        for band in range(minhash.bands)
    ]
    entries = sketches.filter("n_shingles > 0").select(
        "node",
        ceil(col("n_shingles") / _SHINGLES_PER_WEIGHT).alias("weight"),
        posexplode(array(*buckets)).alias("band", "bucket"),
    )
    shared_buckets = (
        entries.groupBy("band", "bucket")
        .agg(F.min("node").alias("pivot"), count("*").alias("size"))
        .filter("size > 1")
    )
    return skew_join(entries, shared_buckets, ["band", "bucket"])


def _get_pivot_candidates(
    members: DataFrame, sketches: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return verification requests for the text-pivot pairs that pass pruning."""
    pivots = sketches.toDF("pivot", "pivot_shingles", "pivot_signature")
    pairs = members.filter("node != pivot").select("node", "pivot").distinct()
    pairs = skew_join(pairs.join(sketches, "node"), pivots, "pivot")

    def passes_pruning(signatures: pa.Array, sizes: pa.Array) -> pa.Array:
        left = np.arange(len(sizes)) * 2
        is_candidate = np.zeros(len(sizes), bool)
        matrix = _to_signature_matrix(signatures.flatten())
        is_candidate[
            minhash.survivors(matrix, sizes.flatten().to_numpy(), left, left + 1)
        ] = True
        return pa.array(is_candidate)

    pair_columns = array("signature", "pivot_signature"), array(
        "n_shingles", "pivot_shingles"
    )
    return pairs.filter(
        arrow_column(passes_pruning, "boolean", *pair_columns)
    ).selectExpr(
        "xxhash64(node, pivot) AS tile",
        "stack(2, node, node, array(pivot), pivot, pivot, slice(array(node), 1, 0))"
        " AS (node, leader, partners)",
    )


def _assign_tiles(
    members: DataFrame, roots: DataFrame, block_documents: int
) -> DataFrame:
    """Replicate members of multi-component buckets to each tile ``(low, high)`` of their ``block``.

    A bucket's largest component occupies the last blocks. These need not be compared with each
    other, so a huge component with a few outliers produces a linear number of tiles. Block size
    grows with the square root of the bucket size: small blocks spread a medium bucket over many
    tasks, while large blocks reduce replication for a huge one.
    """
    block_size = f"least(4 * sqrt(sum(weight)), {block_documents})"
    non_pivots = members.filter("node != pivot AND size > 2").join(
        roots.withColumnRenamed("id", "node"), "node", "left"
    )
    non_pivots = non_pivots.selectExpr(
        "band", "bucket", "node", "weight", "nvl(leader, node) AS leader"
    )
    unresolved_buckets = (
        non_pivots.groupBy("band", "bucket", "leader")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("band", "bucket")
        .agg(
            expr("max(struct(weight, leader)).leader AS largest"),
            expr(f"ceil(max(weight) / {block_size}) AS inner_blocks"),
            expr(f"ceil((sum(weight) - max(weight)) / {block_size}) AS outer_blocks"),
        )
        .filter("outer_blocks > 0")
    )
    num_inner = col("inner_blocks")
    num_outer = col("outer_blocks")
    node_hash = xxhash64("node")
    in_largest = col("leader") == col("largest")
    block = when(in_largest, num_outer + pmod(node_hash, num_inner)).otherwise(
        pmod(node_hash, num_outer)
    )
    paired_blocks = sequence(
        lit(0), when(in_largest, num_outer).otherwise(num_outer + num_inner) - 1
    )
    return (
        skew_join(non_pivots, unresolved_buckets, ["band", "bucket"])
        .select(
            "band",
            "bucket",
            "node",
            "leader",
            block.alias("block"),
            paired_blocks.alias("met"),
        )
        .withColumn("met", explode("met"))
        .withColumns({"low": least("block", "met"), "high": greatest("block", "met")})
        .drop("met")
    )


def _get_cross_component_candidates(
    tiles: DataFrame, sketches: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return verification requests for each tile's cross-component pairs that pass pruning."""
    tile_keys = ["band", "bucket", "low", "high"]
    return map_groups(
        skew_join(tiles, sketches, "node").withColumn("tile", xxhash64(*tile_keys)),
        tile_keys,
        partial(_prune_tile_pairs, minhash),
        "tile bigint, node bigint, leader bigint, partners array<bigint>",
        order=["block", "node"],
    )


def _prune_tile_pairs(
    minhash: MinHash, rows: pa.RecordBatch, tiles: np.ndarray
) -> Columns:
    """Prune each tile's pairs. A pair that shares several bands is emitted only for the first."""
    nodes, roots, bands, sizes = to_numpy_columns(
        rows, "node", "leader", "band", "n_shingles"
    )
    blocks, low, high = to_numpy_columns(rows, "block", "low", "high")
    signatures = _to_signature_matrix(rows["signature"])
    row_indices = np.arange(len(rows))
    tile_ends = np.repeat(tiles[1:], np.diff(tiles))
    block_offsets = run_offsets(tile_ends, blocks)
    candidate_starts = np.where(
        low == high,
        row_indices + 1,
        np.repeat(block_offsets[1:], np.diff(block_offsets)),
    )
    pair_counts = tile_ends - candidate_starts

    candidate_pairs = []
    for batch in batch_by_weight(pair_counts, _PAIRS_PER_BATCH):
        left = np.repeat(row_indices[batch], pair_counts[batch])
        pairs = np.stack(
            [left, concat_ranges(candidate_starts[batch], pair_counts[batch])]
        )
        pairs = pairs[:, roots[pairs[0]] != roots[pairs[1]]]
        pairs = pairs[:, minhash.survivors(signatures, sizes, *pairs)]
        candidate_pairs.append(
            pairs[:, minhash.first_shared_band(*signatures[pairs]) == bands[pairs[0]]]
        )
    left, right = np.concatenate(candidate_pairs, axis=1)
    paired_rows = np.union1d(left, right)
    candidate_offsets = np.append(np.searchsorted(left, paired_rows), len(left))
    return {
        "tile": rows["tile"].take(paired_rows),
        "node": nodes[paired_rows],
        "leader": roots[paired_rows],
        "partners": pa.ListArray.from_arrays(candidate_offsets, nodes[right]),
    }


def _verify_candidates(
    requests: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Verify ``(tile, node, leader, partners)`` requests and stage edges between matched roots.

    Each text is shuffled once per tile, regardless of how many candidates it has there.
    """
    edges = map_groups(
        skew_join(requests, texts, "node"),
        ["tile"],
        partial(_find_exact_edges, minhash),
        "source bigint, target bigint",
        order=["node"],
    )
    return stage_to_parquet(edges, "links")


def _find_exact_edges(
    minhash: MinHash, rows: pa.RecordBatch, tiles: np.ndarray
) -> Columns:
    """Find edges by exact Jaccard similarity, skipping pairs already connected within the tile."""
    shingles, offsets = minhash.shingle_sets(rows["text"])
    sizes = np.diff(offsets)
    candidate_lists = rows["partners"].to_numpy(zero_copy_only=False)
    nodes, roots = (
        column.copy() for column in to_numpy_columns(rows, "node", "leader")
    )

    def find_matches(row: int, other_rows: np.ndarray) -> np.ndarray:
        row_shingles = shingles[offsets[row] : offsets[row + 1]]
        other_shingles = shingles[concat_ranges(offsets[other_rows], sizes[other_rows])]
        is_shared = (
            row_shingles.take(
                np.searchsorted(row_shingles, other_shingles), mode="clip"
            )
            == other_shingles
        )
        overlap = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[other_rows])[:-1], dtype=np.int64
        )
        return other_rows[
            minhash.reaches_threshold(
                overlap, len(row_shingles) + sizes[other_rows] - overlap
            )
        ]

    sources, targets = [], []
    for start, end in zip(tiles[:-1].tolist(), tiles[1:].tolist()):
        tile_roots = roots[start:end]
        for row in (row for row in range(start, end) if len(candidate_lists[row])):
            candidates = start + np.searchsorted(nodes[start:end], candidate_lists[row])
            for matched_root in set(
                roots[find_matches(row, candidates[roots[candidates] != roots[row]])]
            ):
                sources.append(roots[row])
                targets.append(matched_root)
                tile_roots[tile_roots == matched_root] = roots[row]
    return {"source": sources, "target": targets}
