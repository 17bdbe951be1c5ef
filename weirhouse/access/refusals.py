"""Classify access denials by root cause."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, explode, expr, lit, when

from weirhouse.access.directory import Directory, get_direct_users, get_managed_groups
from weirhouse.access.nesting import get_descendants
from weirhouse.functions.text import normalize_name
from weirhouse.operators.joins import filter_two_hop_pairs, skew_join
from weirhouse.settings import Settings
from weirhouse.workspace import stage_to_parquet


def explain_denials(
    checked_sessions: DataFrame, directory: Directory, settings: Settings
) -> DataFrame:
    """Aggregate denied sessions by user, requested group and first matching ``cause``.

    ``misspelt_group``       the group exists, ignoring case and surrounding spaces
    ``no_group``             the group does not exist
    ``admin_in_uat``         the admin group cannot be used in the test environment
    ``no_user``              the session has no user name
    ``service_outside_job``  a service user ran outside a scheduled job
    ``misspelt_user``        the user is a member, ignoring case and surrounding spaces
    ``nested_too_deep``      the membership is nested beyond the access check's depth limit
    ``not_member``           none of the above
    """
    groups = get_managed_groups(directory.entries, settings).select(
        "group_name", "group_id"
    )
    denials = (
        checked_sessions.filter("NOT allowed")
        .groupBy("user_name", "group_name", "reason")
        .agg(
            count("*").alias("session_count"),
            F.max("opened_at").alias("last_refused_at"),
        )
        .withColumns(
            {
                "mail": normalize_name("user_name"),
                "loose_name": normalize_name("group_name"),
            }
        )
    )
    denials = stage_to_parquet(
        skew_join(denials, groups, "group_name", "left"), "refusals"
    )
    normalized_groups = groups.select(
        normalize_name("group_name").alias("loose_name"), lit(True).alias("known")
    )
    memberships = _find_loose_memberships(
        denials.select("group_id", "mail").dropna().distinct(), directory
    )
    enriched_denials = skew_join(
        denials, normalized_groups.distinct(), "loose_name", "left"
    )
    cause = (
        when(expr("reason = 'no_group' AND known"), "misspelt_group")
        .when(col("reason") != "not_member", col("reason"))
        .when(col("user_name").isNull(), "no_user")
        .when(
            col("user_name").isin(list(settings.service_users)), "service_outside_job"
        )
        .when(~col("deep"), "misspelt_user")
        .when(col("deep"), "nested_too_deep")
        .otherwise("not_member")
    )
    return skew_join(
        enriched_denials, memberships, ["group_id", "mail"], "left"
    ).select(
        "user_name",
        "group_name",
        cause.alias("cause"),
        "session_count",
        "last_refused_at",
    )


def _find_loose_memberships(candidates: DataFrame, directory: Directory) -> DataFrame:
    """Match ``(group_id, mail)`` on normalized mail, flagging ``deep`` if only at depth >= 2."""
    root_groups = candidates.selectExpr(
        "group_id", "group_id AS descendant_id", "0 AS depth"
    )
    reachable_groups = get_descendants(candidates, directory.members).unionByName(
        root_groups
    )
    levels = reachable_groups.selectExpr(
        "struct(group_id, depth >= 2 AS deep) AS level", "descendant_id"
    )
    users = get_direct_users(
        directory.members.withColumn("mail", normalize_name("mail"))
    )
    pairs = candidates.withColumn("deep", explode(lit([False, True])))
    matches = filter_two_hop_pairs(
        pairs.selectExpr("struct(group_id, deep) AS level", "mail"),
        stage_to_parquet(levels.distinct(), "levels"),
        stage_to_parquet(users.withColumnRenamed("group_id", "descendant_id"), "users"),
    )
    return matches.groupBy("level.group_id", "mail").agg(
        bool_and("level.deep").alias("deep")
    )
