"""Compare generic operators with plain Python on small inputs with skew, nulls and duplicates."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations, product
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support import row_multiset, configured, make_df
from weirhouse.operators import graph
from weirhouse.operators.joins import filter_two_hop_pairs, cross_join_rows, skew_join
from weirhouse.operators.merge import reconcile
from weirhouse.operators.ordered import MIN_RANGE_ROWS_KEY, with_preceding_aggregates
from weirhouse.operators.similarity import find_substring_matches, find_similar_sets
from weirhouse.operators.spans import aggregate_over_spans

Edges = list[tuple[int, int]]


def random_edges(num_nodes: int, num_edges: int) -> Edges:
    rng = Random(num_edges)
    return [
        (rng.randrange(num_nodes), rng.randrange(num_nodes)) for _ in range(num_edges)
    ]


GRAPHS = {
    "sparse": random_edges(60, 75),
    "dense": random_edges(40, 700),
    "ring with a tail": [(i, (i + 1) % 24) for i in range(24)]
    + [(5, 30), (30, 31), (40, 40)],
    "loops in a row": [(i, i + 1) for i in range(11)]
    + [(i + 1, i) for i in range(0, 12, 2)],
}


def shortest_distances(edges: Edges, start: int) -> dict[int, int]:
    """Return the length of the shortest non-empty path from ``start`` to each reachable node."""
    distances, frontier, depth = {}, {start}, 0
    while frontier:
        depth += 1
        frontier = {
            target for source, target in edges if source in frontier
        } - distances.keys()
        distances |= dict.fromkeys(frontier, depth)
    return distances


@pytest.fixture(params=GRAPHS)
def edges(request) -> Edges:
    return GRAPHS[request.param]


@pytest.fixture
def edge_rows(spark, edges):
    return make_df(spark, "source int, target int", edges)


def test_shortest_paths(edges, edge_rows):
    sources = {source for source, _ in edges}
    expected = [
        (src, *item)
        for src in sources
        for item in shortest_distances(edges, src).items()
    ]
    assert row_multiset(graph.shortest_paths(edge_rows)) == row_multiset(expected)


def test_hops_from_start_node(spark, edges, edge_rows):
    start = edges[0][0]
    hops = shortest_distances(edges, start) | {start: 0}

    def find_parent(node: int) -> int | None:
        predecessors = (
            a for a, b in edges if b == node and hops.get(a) == hops[node] - 1
        )
        return min(predecessors, default=None)

    actual = graph.hops_from(make_df(spark, "node int", [(start,)]), edge_rows)
    assert row_multiset(actual) == row_multiset(
        (node, hops[node], find_parent(node)) for node in hops
    )


def test_connected_components(edges, edge_rows):
    undirected = edges + [(target, source) for source, target in edges]
    components = {
        node: shortest_distances(undirected, node)
        for node, _ in dict(undirected).items()
    }
    expected = [
        (node, min(members), len(members)) for node, members in components.items()
    ]
    assert row_multiset(graph.connected_components(edge_rows)) == row_multiset(expected)


def test_strongly_connected_components(edges, edge_rows):
    reachable = {
        node: shortest_distances(edges, node)
        for node in {v for edge in edges for v in edge}
    }
    components = {u: [v for v in reachable[u] if u in reachable[v]] for u in reachable}
    expected = [
        (node, min(members), len(members))
        for node, members in components.items()
        if members
    ]
    assert row_multiset(graph.strongly_connected_components(edge_rows)) == row_multiset(
        expected
    )


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("range_rows", [1, 1000])
def test_preceding_aggregates_are_independent_of_range_size(
    spark, keys, descending, range_rows
):
    rng = Random(0)
    key_choices = ["hot"] * 6 + [None] * 3 + ['"é', "a", "z"]
    value_choices = [None] * 5 + [-4, 0, 3, 9]
    rows = [(rng.choice(key_choices), i, rng.choice(value_choices)) for i in range(300)]
    expected, values_by_key = [], defaultdict(list)
    for key, i, value in reversed(rows) if descending else rows:
        preceding = values_by_key[key if keys else None]
        last = preceding[-1] if preceding else None
        expected.append(
            (key, i, value, sum(preceding), max(preceding, default=None), last)
        )
        preceding += [] if value is None else [value]

    rng.shuffle(rows)
    value = col("value")
    aggregates = {
        "sums": {"total": value},
        "maxima": {"top": value},
        "lasts": {"near": value},
    }
    with configured(spark, {MIN_RANGE_ROWS_KEY: range_rows}):
        df = make_df(spark, "key string, no int, value int", rows)
        actual = with_preceding_aggregates(
            df, keys, ["no"], descending=descending, **aggregates
        )
    assert row_multiset(actual) == row_multiset(expected)


def test_aggregate_over_spans(spark):
    rng = Random(0)
    points = [(rng.choice([1, 1, 2, None]), rng.randrange(9), i) for i in range(60)]
    bounds = list(product([-1, 0, 4, 5, 20], repeat=2))
    spans = [
        (i, key, *pair)
        for i, (key, pair) in enumerate(product([1, 2, 3, None], bounds))
    ]
    actual = aggregate_over_spans(
        make_df(spark, "no int, key int, first int, last int", spans),
        make_df(spark, "key int, position int, value int", [*points, (1, 4, None)]),
        ["key"],
        {"total": F.sum("value")},
    )
    assert row_multiset(actual) == row_multiset(
        (
            i,
            sum(
                value
                for k, pos, value in points
                if key and k == key and first <= pos <= last
            ),
        )
        for i, key, first, last in spans
    )


def test_aggregate_over_spans_handles_unbounded_start_with_and_without_per_key(spark):
    rng = Random(0)
    points = [(rng.choice([1, 1, 2, None]), rng.randrange(9), i) for i in range(60)]
    bounds = list(product([None, -1, 0, 4, 5, 20], [-1, 0, 4, 5, 20]))
    spans = [
        (i, key, *pair)
        for i, (key, pair) in enumerate(product([1, 2, 3, None], bounds))
    ]
    args = (
        make_df(spark, "no int, key int, first int, last int", spans),
        make_df(spark, "key int, position int, value int", [*points, (1, 4, None)]),
        ["key"],
        {"total": F.sum("value")},
    )
    expected = [
        (
            key,
            i,
            sum(
                v
                for k, pos, v in points
                if key and k == key and (first or 0) <= pos <= last
            ),
        )
        for i, key, first, last in spans
    ]
    assert row_multiset(aggregate_over_spans(*args, per_key=True)) == row_multiset(
        expected
    )
    assert row_multiset(aggregate_over_spans(*args)) == row_multiset(
        row[1:] for row in expected
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1])
def test_find_similar_sets_matches_brute_force_jaccard(spark, threshold):
    rng = Random(0)
    base_sets = [set(rng.sample(range(40), size)) for size in (2, 4, 5, 9, 9, 20)]
    sets = [
        rng.choice(base_sets) ^ set(rng.sample(range(40), rng.randrange(3))) | {99}
        for _ in range(70)
    ]
    items = [(set_id, item) for set_id, members in enumerate(sets) for item in members]
    expected = [
        (left_id, right_id, len(left & right), len(left & right) / len(left | right))
        for (left_id, left), (right_id, right) in combinations(enumerate(sets), 2)
        if min(len(left), len(right)) >= 4
        and len(left & right) / len(left | right) >= threshold
    ]
    actual = find_similar_sets(
        make_df(spark, "set_id int, item int", items + items[::3]), threshold, 4
    )
    assert expected and row_multiset(actual) == row_multiset(expected)


def test_find_substring_matches(spark):
    substrings = ["", "a", "a", "A", "%", "aa", "📦", "a_b", "a_bc"]
    texts = ["aaa", "a_b", "x📦", ""]
    actual = find_substring_matches(
        make_df(spark, "part string", zip([*substrings, None])),
        make_df(spark, "whole string", zip(texts)),
    )
    assert row_multiset(actual) == row_multiset(
        {(a, b) for a, b in product(substrings, texts) if a in b}
    )


def test_filter_two_hop_pairs_handles_high_degree_nodes_on_either_side(spark):
    first_hop = {*random_edges(8, 15), *[(0, middle) for middle in range(8)]}
    second_hop = {*random_edges(8, 14), *[(middle, 1) for middle in range(8)]}
    actual = filter_two_hop_pairs(
        make_df(spark, "start int, finish int", product(range(9), repeat=2)),
        make_df(spark, "start int, middle int", first_hop),
        make_df(spark, "middle int, finish int", second_hop),
    )
    assert row_multiset(actual) == row_multiset(
        (a, d) for (a, b), (c, d) in product(first_hop, second_hop) if b == c
    )


@pytest.mark.parametrize("count", [0, 3, 11])
def test_cross_join_rows_handles_small_and_large_right_side(spark, count):
    left = [(1,), (1,), (None,)]
    right = [(f"it's {i}" if i else None,) for i in range(count)]
    actual = cross_join_rows(
        make_df(spark, "no int", left), make_df(spark, "text string", right), 3
    )
    assert row_multiset(actual) == row_multiset(a + b for a, b in product(left, right))


def test_skew_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="key"):
        skew_join(
            make_df(spark, "key int", []), make_df(spark, "key bigint", []), "key"
        )


def test_reconcile_reports_changed_missing_and_extra_rows(spark):
    schema = "key int, a string, b int"
    source = make_df(
        spark, schema, [(1, None, None), (2, "x", 1), (3, "x", None), (4, None, None)]
    )
    target = make_df(
        spark, schema, [(1, None, None), (2, "x ", 2), (3, "x", 0), (5, "x", 1)]
    )
    assert row_multiset(reconcile(source, target, ["key"], ["a", "b"])) == row_multiset(
        [
            (2, "changed", "a,b"),
            (3, "changed", "b"),
            (4, "missing_in_copy", None),
            (5, "extra_in_copy", None),
        ]
    )


def test_reconcile_bounds_partition_size_for_large_tables(spark):
    num_rows = 400_000 * spark.sparkContext.defaultParallelism
    source, target = (
        spark.range(num_rows).selectExpr("id", f"{i} AS value") for i in (1, 2)
    )
    tasks = reconcile(source, target, ["id"], ["value"]).selectExpr(
        "spark_partition_id() AS task"
    )
    partition_sizes = [size for _, size in tasks.groupBy("task").count().collect()]
    assert sum(partition_sizes) == num_rows and max(partition_sizes) < 260_000
