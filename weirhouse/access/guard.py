"""Group membership authorization check that runs before every operation.

The same rule applies to a single caller and to a DataFrame of sessions. It returns the
first matching reason:

``no_group``        the group does not exist in the directory (denied)
``pre_authorized``  the caller was authorized in advance
``admin_in_uat``    the admin group cannot be used in the test environment (denied)
``direct``          the user is a member of the group
``nested``          the user is a member of a direct child group; deeper levels do not count
``admin``           the user is a member of the admin group
``job``             a service user is running a scheduled job
``not_member``      none of the above (denied)
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
)

from weirhouse.access.directory import (
    ADMIN,
    DIRECT,
    NESTED,
    Directory,
    get_child_groups,
    get_managed_entries,
    get_managed_groups,
    route_name,
)
from weirhouse.errors import AccessDenied
from weirhouse.functions.json_text import job_type
from weirhouse.functions.naming import in_test_environment
from weirhouse.operators.joins import skew_join
from weirhouse.settings import Caller, Settings

DENIAL_REASONS = ("no_group", "admin_in_uat", "not_member")
MEMBER_ACCESS_PREDICATE = "reason IN ('direct', 'nested')"
# For groups with at most this many child groups, look up the user in each child group.
HIGH_FAN_OUT_THRESHOLD = 32


def _access_reason(settings: Settings) -> Column:
    """Build the access reason from the ``Caller`` fields, ``group_found`` and ``route``."""
    is_admin_group = col("group_name") == settings.admin_group
    is_service_user = col("user_name").isin(list(settings.service_users))
    return (
        when(expr("group_found IS NOT TRUE"), "no_group")
        .when(col("pre_authorized"), "pre_authorized")
        .when(is_admin_group & in_test_environment(settings), "admin_in_uat")
        .when(col("route").isNotNull(), route_name(col("route")))
        .when(
            is_service_user & col("job_type").isin(list(settings.service_job_types)),
            "job",
        )
        .otherwise("not_member")
    )


def check_sessions(
    sessions: DataFrame, directory: Directory, settings: Settings
) -> DataFrame:
    """Authorize each session, adding ``allowed`` and ``reason`` and dropping ``context_json``.

    Membership is resolved once per distinct user and group, and the sessions are
    then shuffled at most once. The context is parsed only for service users.
    """
    is_service_user = col("user_name").isin(list(settings.service_users))
    request_key = struct("group_name", col("user_name").alias("mail"))
    requests = sessions.withColumns(
        {
            "request": request_key,
            "job_type": when(is_service_user, job_type(col("context_json"))),
        }
    ).drop("context_json", "group_name", "user_name")
    # Restore the names from the join key afterwards to avoid shuffling them twice.
    name_columns = {
        "group_name": col("request.group_name"),
        "user_name": col("request.mail"),
    }
    memberships = _resolve_memberships(
        requests.select("request.*").distinct(), directory, settings
    )
    return (
        skew_join(requests, memberships, "request", "left")
        .withColumns(name_columns)
        .withColumn("reason", _access_reason(settings))
        .withColumn("allowed", ~col("reason").isin(*DENIAL_REASONS))
        .select(*sessions.drop("context_json").columns, "reason", "allowed")
    )


def _resolve_memberships(
    requests: DataFrame, directory: Directory, settings: Settings
) -> DataFrame:
    """Return ``(request, group_found, route)`` per request for a known group; ``route`` is nullable.

    Effective memberships are never expanded, since a large group with many parents would cause a
    row explosion. Each route passes through an intermediate group (``middle``) linked to both the
    user and the requested group. Candidates are the group's children or, for high fan-out groups,
    the user's own groups. Each candidate is then checked for an edge to the other ``end``.
    """
    members = directory.members
    is_group = col("member_type") == "group"
    grants_access = (col("member_type") == "user") | (
        col("group_id") == settings.admin_group_id
    )
    group_node = concat(lit("group "), "group_id")
    user_node = concat(lit("user "), "mail")
    child_edge = struct(
        when(is_group, group_node).alias("end"), col("member_id").alias("middle")
    )
    user_edge = struct(
        when(grants_access, user_node).alias("end"), col("group_id").alias("middle")
    )
    edges = members.select(
        inline(array(child_edge, user_edge)), "member_type"
    ).selectExpr(
        "end", "middle", "end LIKE 'group %' OR member_type = 'user' AS ordinary"
    )

    child_counts = members.filter(is_group).groupBy("group_id").count()
    groups = get_managed_groups(directory.entries, settings).join(
        child_counts, "group_id", "left"
    )
    is_high_fan_out = col("count") > HIGH_FAN_OUT_THRESHOLD
    start_node = when(is_high_fan_out, user_node).otherwise(group_node)
    matched_requests = skew_join(requests, groups, "group_name").withColumn(
        "start", start_node
    )
    first_hops = edges.filter("ordinary").selectExpr("end AS start", "middle AS child")

    # The direct route's row also represents the admin route until the candidates are joined.
    # Nested routes with no intermediate group are dropped right after that join.
    route = col("route")
    is_nested = route == NESTED
    routes = matched_requests.withColumn("route", explode(lit([DIRECT, NESTED])))
    routes = routes.filter(~is_nested | col("count").isNotNull())
    first_hops = first_hops.withColumn("route", lit(NESTED))
    routes = skew_join(routes, first_hops, ["start", "route"], "left")
    expanded_routes = when(is_nested, lit([NESTED])).otherwise(lit([DIRECT, ADMIN]))
    intermediate_group = when(is_nested, col("child")).when(
        route == DIRECT, col("group_id")
    )
    candidates = (
        routes.filter(~is_nested | col("child").isNotNull())
        .withColumn("route", explode(expanded_routes))
        .withColumn(
            "end", when(is_nested & is_high_fan_out, group_node).otherwise(user_node)
        )
        .withColumn("middle", intermediate_group.otherwise(settings.admin_group_id))
    )
    is_valid_route = col("ordinary") | (col("ordinary").isNotNull() & (route == ADMIN))
    return (
        skew_join(candidates, edges, ["end", "middle"], "left")
        # Keep the direct route even when unmatched, to record that the group was found.
        .filter(is_valid_route | (route == DIRECT))
        .groupBy("group_name", "mail")
        .agg(F.min(when(is_valid_route, col("route"))).alias("route"))
        .selectExpr(
            "struct(group_name, mail) AS request", "true AS group_found", "route"
        )
    )


def check_caller(caller: Caller, directory: Directory, settings: Settings) -> str:
    """Return the access reason for one caller, reading only the rows for that user and group."""
    matching_entries = get_managed_entries(directory.entries, settings).filter(
        col("group_name") == caller.group_name
    )
    group_row = matching_entries.select("group_id").orderBy("group_id").first()
    group_id = lit(group_row and group_row.group_id).cast("string")

    in_requested_group = col("group_id") == group_id
    is_user = col("member_type") == "user"
    children = get_child_groups(directory.members.filter(in_requested_group)).select(
        "child_id"
    )
    route = (
        when(is_user & in_requested_group, DIRECT)
        .when(is_user & col("child_id").isNotNull(), NESTED)
        .when(col("group_id") == settings.admin_group_id, ADMIN)
    )
    caller_columns = {
        name: lit(value).cast("string") for name, value in vars(caller).items()
    }
    caller_columns["pre_authorized"] = lit(bool(caller.pre_authorized))
    caller_columns["group_found"] = group_id.isNotNull()
    (reason,) = (
        directory.members.filter(col("mail") == caller.user_name)
        .join(children, expr("group_id = child_id"), "left")
        .agg(F.min(route).alias("route"))
        .withColumns(caller_columns)
        .select(_access_reason(settings))
        .first()
    )
    return reason


def require_admission(
    caller: Caller, directory: Directory | None, settings: Settings
) -> None:
    """Raise ``AccessDenied`` with the group name if the caller is not authorized to use it."""
    if directory is None:
        reason = "pre_authorized" if caller.pre_authorized else "not_member"
    else:
        reason = check_caller(caller, directory, settings)
    if reason in DENIAL_REASONS:
        raise AccessDenied("group", caller.group_name, reason)
