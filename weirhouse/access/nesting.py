"""Group hierarchy analysis: transitive nesting, cycles and near-duplicate groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from weirhouse.access.directory import get_child_groups, get_direct_users
from weirhouse.operators.graph import (
    strongly_connected_components,
    paths_from,
    shortest_paths,
)
from weirhouse.operators.joins import skew_join
from weirhouse.operators.similarity import find_similar_sets


def _get_nesting_edges(members: DataFrame) -> DataFrame:
    return get_child_groups(members).toDF("source", "target")


def get_all_descendants(members: DataFrame) -> DataFrame:
    """Return ``(group_id, descendant_id, depth)`` for every nested group, at any depth."""
    return shortest_paths(_get_nesting_edges(members)).toDF(
        "group_id", "descendant_id", "depth"
    )


def get_descendants(groups: DataFrame, members: DataFrame) -> DataFrame:
    """Like ``get_all_descendants``, but only for the ``group_id`` values in ``groups``."""
    paths = paths_from(
        groups.selectExpr("group_id AS node"), _get_nesting_edges(members)
    )
    return paths.toDF("group_id", "descendant_id", "depth")


def find_deeply_nested_members(members: DataFrame) -> DataFrame:
    """Find users who belong to a group only at depth 2 or more, which the access check ignores.

    ``via_group`` is the nearest group that directly contains the user; ties go to the lowest ID.
    """
    descendants = get_all_descendants(members).withColumnRenamed(
        "descendant_id", "via_group"
    )
    deep_groups = descendants.filter("depth >= 2").select("group_id").distinct()
    reachable_groups = skew_join(
        descendants, deep_groups, "group_id", "left_semi"
    ).unionByName(
        deep_groups.selectExpr("group_id", "group_id AS via_group", "0 AS depth")
    )
    users = get_direct_users(members).withColumnRenamed("group_id", "via_group")
    return (
        skew_join(reachable_groups, users, "via_group")
        .groupBy("group_id", "mail")
        .agg(expr("min(struct(depth, via_group)) AS nearest"))
        .select("group_id", "mail", "nearest.*")
        .filter("depth >= 2")
    )


def find_nesting_cycles(members: DataFrame) -> DataFrame:
    """Find groups in cycles, with the lowest ID and size of their strongly connected component."""
    return strongly_connected_components(_get_nesting_edges(members)).selectExpr(
        "node AS group_id", "first_node AS loop_id", "node_count AS loop_size"
    )


def find_near_duplicate_groups(
    members: DataFrame, threshold: float = 0.8, min_users: int = 5
) -> DataFrame:
    """Find group pairs whose direct users have a Jaccard similarity of at least ``threshold``."""
    users = members.filter("member_type = 'user'").select("group_id", "member_id")
    pairs = find_similar_sets(users.toDF("set_id", "item"), threshold, min_users)
    return pairs.toDF("group_a", "group_b", "shared_users", "similarity")
