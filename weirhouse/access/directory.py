"""Directory groups, members and applications. Names and email addresses are matched exactly."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, elt, lit, min_by, when

from weirhouse.functions import naming
from weirhouse.functions.text import normalize_name
from weirhouse.operators.frames import union
from weirhouse.operators.joins import cross_join_rows, skew_join
from weirhouse.settings import Settings
from weirhouse.workspace import stage_to_parquet

# Membership routes that grant access, numbered by precedence so that min() picks the preferred one.
DIRECT, NESTED, ADMIN = 1, 2, 3


def route_name(route: Column) -> Column:
    """Map a route number to ``direct``, ``nested`` or ``admin``."""
    return elt(route, lit("direct"), lit("nested"), lit("admin"))


def explode_routes(dfs_by_route: dict[int, DataFrame]) -> DataFrame:
    """Union the DataFrames, adding each one's dictionary key as a ``route`` column."""
    return union(
        df.withColumn("route", lit(route)) for route, df in dfs_by_route.items()
    )


def get_group_entries(entries: DataFrame) -> DataFrame:
    """Return ``(group_id, group_name)`` for every group."""
    groups = entries.filter("entry_type = 'group'")
    return groups.selectExpr("entry_id AS group_id", "display_name AS group_name")


def get_managed_entries(entries: DataFrame, settings: Settings) -> DataFrame:
    """Return the groups callers can request, filtered by prefix. Names may not be unique."""
    return get_group_entries(entries).filter(
        col("group_name").startswith(settings.group_prefix)
    )


def get_managed_groups(entries: DataFrame, settings: Settings) -> DataFrame:
    """Return ``(group_name, group_id, match_count)``, resolving each name to its smallest id."""
    return (
        get_managed_entries(entries, settings)
        .groupBy("group_name")
        .agg(F.min("group_id").alias("group_id"), count("*").alias("match_count"))
    )


def get_applications(entries: DataFrame) -> DataFrame:
    """Return ``(application_name, app_id)``, using the entry with the smallest id per name."""
    return (
        entries.filter("entry_type = 'servicePrincipal'")
        .groupBy(col("display_name").alias("application_name"))
        .agg(min_by("app_id", "entry_id").alias("app_id"))
    )


def get_direct_users(members: DataFrame, *, distinct: bool = True) -> DataFrame:
    """Return ``(group_id, mail)`` for user members with an email address.

    Callers that deduplicate downstream can pass ``distinct=False`` to avoid a shuffle.
    """
    users = members.filter("member_type = 'user' AND mail IS NOT NULL").select(
        "group_id", "mail"
    )
    return users.distinct() if distinct else users


def get_child_groups(members: DataFrame) -> DataFrame:
    """Return distinct ``(group_id, child_id)`` pairs for members that are groups."""
    children = members.filter("member_type = 'group'")
    return children.selectExpr("group_id", "member_id AS child_id").distinct()


@dataclass(frozen=True)
class Directory:
    """Group and application ``entries``, and the direct ``members`` of each group."""

    entries: DataFrame
    members: DataFrame

    def nested_users(
        self, groups: DataFrame, *, with_direct: bool = False, distinct: bool = True
    ) -> DataFrame:
        """Join ``groups`` to the ``mail`` of each user in their direct child groups.

        ``with_direct`` includes a group's own users in the same join by adding a self-edge
        for each group in ``entries``. ``distinct`` is passed to ``get_direct_users``.
        """
        edges = get_child_groups(self.members)
        if with_direct:
            self_edges = get_group_entries(self.entries).selectExpr(
                "group_id", "group_id AS child_id"
            )
            edges = edges.unionByName(self_edges)
        children = skew_join(edges, groups, "group_id")
        users = get_direct_users(self.members, distinct=distinct).toDF(
            "child_id", "mail"
        )
        return skew_join(children, users, "child_id").drop("child_id")

    def admin_mails(self, settings: Settings) -> DataFrame:
        """Return distinct ``mail`` values for the admin group's direct members, of any type."""
        admins = self.members.filter(col("group_id") == settings.admin_group_id)
        return admins.filter("mail IS NOT NULL").select("mail").distinct()

    def admissions(self, settings: Settings) -> DataFrame:
        """Return ``(group_id, mail, route)`` for every route that grants access to a group."""
        groups = get_group_entries(self.entries).select("group_id")
        return explode_routes(
            {
                DIRECT: skew_join(
                    get_direct_users(self.members), groups, "group_id", "left_semi"
                ),
                NESTED: self.nested_users(groups),
                ADMIN: cross_join_rows(groups, self.admin_mails(settings)),
            }
        )

    def effective_members(self, settings: Settings) -> DataFrame:
        """Return ``(group_id, mail, via)`` per effective member, by highest-precedence route."""
        return (
            self.admissions(settings)
            .groupBy("group_id", "mail")
            .agg(route_name(F.min("route")).alias("via"))
        )


def get_admission_changes(
    before: Directory, members_after: DataFrame, settings: Settings
) -> DataFrame:
    """Return who ``gained`` or ``lost`` access to each group, ignoring route-only changes.

    Both snapshots are processed together. Each membership is flagged with whether it exists
    ``before`` and ``after``, and a route is valid when all its edges exist. Members are expanded
    only for changed groups and their parents; other groups are checked only for changed admins.
    """
    in_before = col("before")
    in_after = col("after")
    members = union(
        df.withColumns({"before": lit(not is_after), "after": lit(is_after)})
        for is_after, df in ((False, before.members), (True, members_after))
    )

    def aggregate_flags(df: DataFrame, *keys: str | Column) -> DataFrame:
        flags = bool_or(in_before).alias("before"), bool_or(in_after).alias("after")
        return df.groupBy(*keys).agg(*flags)

    groups = get_group_entries(before.entries).select("group_id")
    members_with_mail = members.filter("mail IS NOT NULL")
    users = aggregate_flags(
        members_with_mail.filter("member_type = 'user'"),
        col("group_id").alias("member_id"),
        "mail",
    )
    users = stage_to_parquet(users, "users")
    admins = aggregate_flags(
        members_with_mail.filter(col("group_id") == settings.admin_group_id), "mail"
    )
    children = aggregate_flags(
        members.filter("member_type = 'group'"), "group_id", "member_id"
    )

    self_edges = groups.selectExpr(
        "*", "group_id AS member_id", "true AS before", "true AS after"
    )
    edges = explode_routes(
        {DIRECT: self_edges, NESTED: skew_join(children, groups, "group_id")}
    )
    edges = edges.withColumnsRenamed({"before": "step_before", "after": "step_after"})
    edges = stage_to_parquet(edges, "steps")
    changed_admins = admins.filter(in_before != in_after)
    changed_groups = users.filter(in_before != in_after).select("member_id").distinct()
    changed_edges = skew_join(
        edges, changed_groups, "member_id", "left_semi"
    ).unionByName(edges.filter("step_before != step_after"))
    affected_edges = skew_join(
        edges, changed_edges.select("group_id").distinct(), "group_id"
    )
    changed_admin_memberships = skew_join(
        users, changed_admins.select("mail"), "mail", "left_semi"
    )
    user_routes = (
        skew_join(affected_edges, users, "member_id")
        .unionByName(skew_join(edges, changed_admin_memberships, "member_id"))
        .withColumns(
            {
                "before": in_before & col("step_before"),
                "after": in_after & col("step_after"),
            }
        )
    )
    admin_routes = explode_routes({ADMIN: cross_join_rows(groups, changed_admins)})
    direction = when(~bool_or(in_before), "gained").when(~bool_or(in_after), "lost")
    changes = (
        union([user_routes.filter(in_before | in_after), admin_routes])
        .groupBy("group_id", "mail")
        .agg(direction.alias("direction"), route_name(F.min("route")).alias("via"))
        .filter("direction IS NOT NULL")
    )
    unchanged_admins = admins.filter(in_before & in_after)
    return skew_join(changes, unchanged_admins, "mail", "left_anti").select(
        *changes.columns
    )


def look_up_groups(
    sessions: DataFrame, entries: DataFrame, settings: Settings
) -> DataFrame:
    """Classify each group name requested by sessions as ``found``, ``missing`` or ``ambiguous``.

    ``loose_count`` ignores case, surrounding spaces and the prefix filter to expose misspellings.
    """
    normalized_name = normalize_name("group_name").alias("loose_name")
    normalized_counts = (
        get_group_entries(entries)
        .groupBy(normalized_name)
        .agg(count("*").alias("loose_count"))
    )
    requested_groups = (
        sessions.filter("group_name IS NOT NULL").groupBy("group_name").count()
    )
    exact_matches = requested_groups.join(
        get_managed_groups(entries, settings), "group_name", "left"
    )
    return skew_join(
        exact_matches.select("*", normalized_name),
        normalized_counts,
        "loose_name",
        "left",
    ).selectExpr(
        "group_name",
        "count AS session_count",
        "coalesce(match_count, 0) AS match_count",
        "group_id",
        """CASE WHEN match_count > 1 THEN 'ambiguous' WHEN match_count = 1 THEN 'found'
                ELSE 'missing' END AS status""",
        "coalesce(loose_count, 0) AS loose_count",
    )


def resolve_connections(
    sessions: DataFrame, entries: DataFrame, settings: Settings
) -> DataFrame:
    """Resolve each session's connection details; ``status`` reports the first missing one."""
    owner = naming.identity_owner(settings)
    connections = sessions.select(
        "session_id",
        "group_name",
        naming.environment(settings).alias("environment"),
        naming.storage_account(settings).alias("storage_account"),
        naming.acting_group(settings).alias("acting_group"),
        naming.login_name(owner).alias("login_name"),
        naming.application_name(owner).alias("application_name"),
    )
    is_managed_app = col("application_name").startswith(settings.application_prefix)
    resolved = skew_join(
        connections, get_managed_groups(entries, settings), "group_name", "left"
    )
    resolved = skew_join(
        resolved,
        get_applications(entries).filter(is_managed_app),
        "application_name",
        "left",
    )
    return resolved.selectExpr(
        "session_id",
        "environment",
        "storage_account",
        "acting_group",
        "login_name",
        "group_id",
        "app_id",
        """CASE WHEN environment IS NULL THEN 'no_environment'
                WHEN group_id IS NULL THEN 'no_group'
                WHEN app_id IS NULL THEN 'no_application' ELSE 'ok' END AS status""",
    )
