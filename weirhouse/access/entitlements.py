"""Effective permissions in the first warehouse for the tables that callers query.

Before a read, the guard checks only membership. The warehouse decides whether the acting
group may read the table, and its rules differ from those for exports: tables inherit
database and schema permissions, members inherit their roles' permissions, and DENY
takes precedence over GRANT.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, explode, expr, when

from weirhouse.access.grants import (
    DATABASE,
    OBJECT,
    READ_PERMISSION_PREDICATE,
    SCHEMA,
    Catalog,
)
from weirhouse.activity.calls import WAREHOUSE_READS, deduplicate_calls, filter_by_kind
from weirhouse.functions.naming import acting_group
from weirhouse.functions.text import extract_table_references
from weirhouse.operators.graph import paths_from
from weirhouse.operators.joins import skew_join
from weirhouse.settings import Settings
from weirhouse.workspace import stage_to_parquet

# A permission entry grants or denies access to either a whole securable or a single column.
_PERMISSION_PREDICATES = {
    "denied": "state_desc = 'DENY' AND column_no = 0",
    "granted": "state_desc IN ('GRANT', 'GRANT_WITH_GRANT_OPTION') AND column_no = 0",
    "column_denied": "state_desc = 'DENY' AND column_no != 0",
    "column_granted": "state_desc IN ('GRANT', 'GRANT_WITH_GRANT_OPTION') AND column_no != 0",
}


def get_queried_tables(
    calls: DataFrame, sessions: DataFrame, settings: Settings
) -> DataFrame:
    """Return the call count and last read time per ``acting_group`` and ``table_ref``."""
    table_ref = explode(extract_table_references(col("query_text"))).alias("table_ref")
    reads = deduplicate_calls(
        filter_by_kind(calls, *WAREHOUSE_READS), "session_id", "called_at", table_ref
    )
    session_groups = sessions.select(
        "session_id", acting_group(settings).alias("acting_group")
    )
    return (
        skew_join(reads, session_groups, "session_id")
        .groupBy("acting_group", "table_ref")
        .agg(count("*").alias("call_count"), F.max("called_at").alias("last_read_at"))
    )


def classify_read_entitlements(
    queried_tables: DataFrame,
    catalog: Catalog,
    objects: DataFrame,
    role_members: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Add the first matching ``entitlement`` for each acting group and table.

    Values are ``unknown_principal``, ``unknown_table``, ``owner`` (of the database or the
    schema), ``denied``, ``granted``, ``some_columns`` or ``not_granted``. Duplicate
    principal names resolve to the smallest id. A group inherits its roles' permissions
    transitively; nothing is inherited from or through a dropped role.
    """
    join_keys = ["holder_id", "perm_class", "major_id"]
    permission_flags = (
        catalog.permissions.filter(READ_PERMISSION_PREDICATE)
        .withColumnRenamed("grantee_principal_id", "holder_id")
        .groupBy(*join_keys)
        .agg(
            *[
                bool_or(expr(predicate)).alias(name)
                for name, predicate in _PERMISSION_PREDICATES.items()
            ]
        )
    )
    principals = catalog.principals.groupBy(
        col("principal_name").alias("acting_group")
    ).agg(F.min("principal_id").alias("principal_id"))
    resolved = skew_join(queried_tables, principals, "acting_group", "left")
    resolved = skew_join(resolved, catalog.tables(objects), "table_ref", "left")
    is_owner = (col("acting_group") == settings.database_owner) | expr(
        "principal_id = owner_id"
    )
    entitlement_override = (
        when(col("principal_id").isNull(), "unknown_principal")
        .when(col("object_id").isNull(), "unknown_table")
        .when(is_owner, "owner")
    )
    resolved = stage_to_parquet(
        resolved.withColumn("standing", entitlement_override), "queried"
    )
    holders = _expand_principal_roles(
        resolved.select("principal_id").dropna().distinct(), catalog, role_members
    )
    scopes = skew_join(resolved, holders, "principal_id", "left").selectExpr(
        "*",
        f"""stack(3, {DATABASE}, 0L, {SCHEMA}, schema_id, {OBJECT}, object_id)
            AS (perm_class, major_id)""",
    )
    entitlement_sql = """
        CASE WHEN denied THEN 'denied' WHEN granted AND NOT column_denied THEN 'granted'
             WHEN granted OR column_granted THEN 'some_columns' ELSE 'not_granted' END"""
    return (
        skew_join(scopes, permission_flags, join_keys, "left")
        .groupBy(*queried_tables.columns, "standing")
        .agg(*[bool_or(name).alias(name) for name in _PERMISSION_PREDICATES])
        .select(
            *queried_tables.columns,
            coalesce("standing", expr(entitlement_sql)).alias("entitlement"),
        )
    )


def _expand_principal_roles(
    principals: DataFrame, catalog: Catalog, role_members: DataFrame
) -> DataFrame:
    """Map each ``principal_id`` to itself and its transitive roles, as ``holder_id``."""
    edges = role_members.selectExpr(
        "member_principal_id AS source", "role_principal_id AS target"
    )
    existing_principals = catalog.principals.selectExpr("principal_id AS target")
    roles = paths_from(
        principals.toDF("node"),
        skew_join(edges, existing_principals, "target", "left_semi"),
    )
    self_edges = principals.selectExpr("principal_id", "principal_id AS holder_id")
    return self_edges.union(roles.select("source", "target"))
