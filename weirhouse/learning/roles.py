"""Propose roles and grants based on actual schema usage.

Users and schemas are co-clustered by label propagation: each schema is assigned to
the role that uses it most, and each user to the role that covers most of their
usage. Schemas that nearly everyone uses are down-weighted. The data determines the
number of roles, and each iteration is a few joins over one row per user and schema.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    count,
    count_distinct,
    expr,
    lit,
    log1p,
    lower,
    when,
)

from weirhouse.access.guard import MEMBER_ACCESS_PREDICATE
from weirhouse.activity.calls import get_schema_usage
from weirhouse.functions.naming import acting_group
from weirhouse.operators.frames import union
from weirhouse.operators.joins import skew_join
from weirhouse.settings import Settings
from weirhouse.workspace import stage_to_parquet, stage_with_cleanup


def classify_schema_usage(
    calls: DataFrame, checked_sessions: DataFrame, grants: DataFrame, settings: Settings
) -> DataFrame:
    """Return all schema usage as ``(user_name, group_name, schema_name, left_out, session_count)``.

    ``group_name`` is the session's acting group. ``left_out`` is null if the usage counts
    towards a grant, and otherwise holds the first matching exclusion reason:

    ``refused``        the access guard denied the session
    ``not_as_member``  the session was allowed as an admin, as a job or as pre-authorised
    ``not_granted``    the acting group has no grant on the schema; attempts never justify one
    """
    sessions = checked_sessions.filter("user_name IS NOT NULL").select(
        "session_id",
        "user_name",
        acting_group(settings).alias("group_name"),
        when(~col("allowed"), "refused")
        .when(~expr(MEMBER_ACCESS_PREDICATE), "not_as_member")
        .alias("bar"),
    )
    session_schemas = (
        get_schema_usage(calls).select("session_id", "schema_key").distinct()
    )
    usage_counts = (
        skew_join(session_schemas, sessions, "session_id")
        .groupBy("user_name", "group_name", "schema_key", "bar")
        .agg(count("*").alias("session_count"))
    )
    group_grants = grants.groupBy(
        "group_name", lower("schema_name").alias("schema_key")
    ).agg(F.min("schema_name").alias("granted"))
    return skew_join(
        usage_counts, group_grants, ["group_name", "schema_key"], "left"
    ).selectExpr(
        "user_name",
        "group_name",
        "coalesce(granted, schema_key) AS schema_name",
        "coalesce(bar, IF(granted IS NULL, 'not_granted', NULL)) AS left_out",
        "session_count",
    )


def get_excluded_usage(usage: DataFrame) -> DataFrame:
    """Return a ``review`` step per user, schema and ``reason`` for usage excluded from roles."""
    return (
        usage.filter("left_out IS NOT NULL")
        .groupBy("user_name", "schema_name", col("left_out").alias("reason"))
        .agg(
            lit("review").alias("action"), F.sum("session_count").alias("session_count")
        )
    )


@dataclass(frozen=True)
class RoleProposal:
    """Proposed roles that preserve every user's access to the schemas they use.

    ``members`` has ``(user_name, role_name)``, with one role per user. ``needs`` has one
    row per member and schema used, flagged ``shared`` if the schema is granted to the role.
    """

    members: DataFrame
    needs: DataFrame

    def steps(self) -> DataFrame:
        """Return setup steps: ``add_member``, ``grant_to_role`` and ``grant_to_user`` exceptions.

        ``session_count`` is the amount of usage supporting each step.
        """
        grouped_by_action = {
            "add_member": self.needs.groupBy("role_name", "user_name"),
            "grant_to_role": self.needs.filter("shared").groupBy(
                "role_name", "schema_name"
            ),
            "grant_to_user": self.needs.filter("NOT shared").groupBy(
                "role_name", "user_name", "schema_name"
            ),
        }
        steps = union(
            group.agg(
                lit(action).alias("action"),
                F.sum("session_count").alias("session_count"),
            )
            for action, group in grouped_by_action.items()
        )
        return steps.select(
            "role_name", "action", "user_name", "schema_name", "session_count"
        )

    def summary(self, usage: DataFrame, grants: DataFrame) -> DataFrame:
        """Return each role's member count, group count, and current and proposed grants per member.

        A member's current grants are those of all the groups they are active in.
        """
        grant_counts = grants.groupBy("group_name").agg(count("*").alias("held"))
        user_groups = usage.select("user_name", "group_name").distinct()
        current = (
            skew_join(
                skew_join(user_groups, grant_counts, "group_name"),
                self.members,
                "user_name",
            )
            .groupBy("role_name")
            .agg(
                count_distinct("user_name").alias("member_count"),
                count_distinct("group_name").alias("groups_today"),
                F.sum("held").alias("held"),
            )
        )
        proposed = self.needs.groupBy("role_name").agg(
            expr("count(DISTINCT schema_name) FILTER (WHERE shared) AS shared"),
            expr("count_if(NOT shared) AS personal"),
        )
        return current.join(proposed, "role_name").selectExpr(
            "role_name",
            "member_count",
            "groups_today",
            "held / member_count AS grants_today",
            "shared + personal / member_count AS grants_proposed",
        )


def propose_roles(
    usage: DataFrame, prefix: str, min_share: float = 0.5
) -> RoleProposal:
    """Cluster users into roles, each granted the schemas at least ``min_share`` of its members use.

    A role's name is ``prefix`` followed by the schema that seeded its cluster.
    """
    needs = usage.groupBy("user_name", "schema_name").agg(
        F.sum("session_count").alias("session_count")
    )
    total_users = usage.agg(count_distinct("user_name")).scalar()
    user_counts = needs.groupBy("schema_name").agg(count("*").alias("users"))
    # Integer weights make sums order-independent, so role assignment is deterministic.
    weight = ceil(1000 * log1p("session_count") * log1p(total_users / col("users")))
    needs = stage_to_parquet(
        skew_join(needs, user_counts, "schema_name").withColumn("weight", weight),
        "needs",
    )

    members = stage_with_cleanup(
        usage.sparkSession, lambda: _assign_roles(needs), "members"
    )
    members = members.withColumn("role_name", concat(lit(prefix), "role_name"))

    role_needs = skew_join(needs.drop("users", "weight"), members, "user_name")
    role_sizes = members.groupBy("role_name").agg(count("*").alias("size"))
    usage_counts = skew_join(
        role_needs.groupBy("role_name", "schema_name").count(), role_sizes, "role_name"
    )
    is_shared = (col("count") >= min_share * col("size")).alias("shared")
    shared_flags = usage_counts.select("role_name", "schema_name", is_shared)
    return RoleProposal(
        members,
        stage_to_parquet(
            skew_join(role_needs, shared_flags, ["role_name", "schema_name"])
        ),
    )


def _assign_roles(needs: DataFrame) -> DataFrame:
    """Assign each user a role by running label propagation until no assignment changes.

    Schemas and users are updated alternately, so every reassignment either increases the total
    within-role weight or keeps it equal and picks a smaller role name. This guarantees convergence.
    """
    members = stage_to_parquet(
        _select_role_by_weight(
            needs.withColumn("role_name", needs.schema_name), "user_name"
        )
    )
    while True:
        schema_roles = _select_role_by_weight(
            skew_join(needs, members, "user_name"), "schema_name"
        )
        new_members = stage_to_parquet(
            _select_role_by_weight(
                skew_join(needs, schema_roles, "schema_name"), "user_name"
            )
        )
        if new_members.join(members, members.columns, "left_anti").isEmpty():
            return new_members
        members = new_members


def _select_role_by_weight(votes: DataFrame, key: str) -> DataFrame:
    return (
        votes.groupBy(key, "role_name")
        .agg(F.sum("weight").alias("weight"))
        .groupBy(key)
        .agg(expr("min(struct(-weight, role_name)).role_name AS role_name"))
    )
