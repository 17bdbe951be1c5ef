"""Test near-duplicate vector detection against all-pairs cosine similarity."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.llm.support import (
    assert_columns_preserved,
    connected_components,
    with_clashing_columns,
)
from tests.support import row_multiset, make_df
from weirhouse.llm.near_vectors import (
    find_candidate_block_pairs,
    flag_near_duplicate_vectors,
)

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


@pytest.mark.parametrize(
    ("dimensions", "threshold", "block_vectors", "kind"),
    [(3, 0.998, 40, "double"), (48, 0.9, 2048, "float")],
)
def test_edge_counts_and_components_match_brute_force(
    spark, dimensions, threshold, block_vectors, kind
):
    rng = np.random.default_rng(dimensions)
    centroids = rng.normal(size=(400, dimensions))
    noisy_vectors = centroids[rng.integers(400, size=1500)] + rng.normal(
        0, 0.33, (1500, dimensions)
    )
    dense_cluster = centroids[0] + rng.normal(0, 0.001, (700, dimensions))
    matrix = rng.permutation(
        np.vstack([noisy_vectors, dense_cluster, noisy_vectors[:50]], dtype="f4")
    ).astype(float)

    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= threshold
    roots = connected_components(
        range(len(matrix)), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    vectors_df = make_df(
        spark, f"vec_id bigint, embedding array<{kind}>", enumerate(matrix.tolist())
    )
    result_df = flag_near_duplicate_vectors(
        vectors_df, threshold, block_vectors=block_vectors
    )
    expected = [
        (vec_id, adjacency[vec_id].sum() - 1, roots[vec_id], roots[vec_id] == vec_id)
        for vec_id in roots
    ]
    assert row_multiset(result_df.drop("embedding")) == row_multiset(expected)


def test_distant_blocks_are_never_paired(spark):
    bounding_boxes = [(i, [i * 0.3, 0.0], [i * 0.3 + 0.1, 1.0]) for i in range(2000)]
    schema = "block long, low array<double>, high array<double>"
    pairs_df = find_candidate_block_pairs(make_df(spark, schema, bounding_boxes), 0.9)
    assert row_multiset(pairs_df) == row_multiset(
        (i, i + offset) for offset in (0, 1) for i in range(2000 - offset)
    )


def test_handles_edge_case_vectors_duplicate_rows_and_column_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    expected = [
        (vec_id, vector, 0, vec_id, True)
        for vec_id, vector in enumerate(invalid_vectors, 100)
    ] + [
        (1, [1e300, 1e300], 3, 1, True),
        (2, [1e-300, 1e-300], 3, 1, False),
        (2, [1e-300, 1e-300], 3, 1, False),
        (None, [1.0, 1.1], 3, 1, False),
        (None, [-1.0, 0.0], 0, None, True),
        (3, [1.0, 1.0, 0.0], 0, 3, True),
        (4, [1.0], 0, 4, True),
        (5, [1.0] * 3000, 1, 5, True),
        (6, [2.0] * 3000, 1, 5, False),
    ]
    vectors_df = with_clashing_columns(
        make_df(spark, VECTORS_SCHEMA, expected), "vector", "kept"
    )
    result_df = flag_near_duplicate_vectors(vectors_df)
    assert_columns_preserved(result_df, vectors_df, "kept", "embedding")
    assert row_multiset(
        result_df.select("vec_id", "n_links", "component_id", "kept")
    ) == row_multiset((vec_id, *outputs) for vec_id, _, *outputs in expected)


def test_handles_empty_input(spark):
    assert flag_near_duplicate_vectors(make_df(spark, VECTORS_SCHEMA, [])).isEmpty()
