"""Resolve and validate the arguments of logged calls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from weirhouse.activity.calls import (
    CLOUD_CALLS,
    WAREHOUSE_READS,
    WRITES,
    deduplicate_calls,
    filter_by_kind,
)
from weirhouse.functions.naming import acting_group
from weirhouse.operators.joins import skew_join
from weirhouse.settings import Settings
from weirhouse.warehouses.base import DEFAULT_MODE, SAVE_MODES

_DIRECT_READ_PREDICATE = "call_kind = 'direct_read'"
ARGUMENT_CHECKS = {
    "empty_predicates": f"{_DIRECT_READ_PREDICATE} AND array_size(predicates) = 0",
    "predicates_with_bounds": (
        f"{_DIRECT_READ_PREDICATE} AND predicates IS NOT NULL AND coalesce(lower_bound, upper_bound) IS NOT NULL"
    ),
    "half_bounds": f"{_DIRECT_READ_PREDICATE} AND (lower_bound IS NULL) != (upper_bound IS NULL)",
    "reversed_bounds": f"{_DIRECT_READ_PREDICATE} AND lower_bound > upper_bound",
    "bad_partitions": f"{_DIRECT_READ_PREDICATE} AND num_partitions < 1",
    "no_query": f"call_kind IN {WAREHOUSE_READS} AND coalesce(query_text, '') = ''",
    "no_table": f"call_kind IN {WRITES} AND coalesce(table_name, '') = ''",
    "unknown_mode": f"call_kind IN {WRITES} AND lower(save_mode) NOT IN {SAVE_MODES}",
}


def find_invalid_arguments(calls: DataFrame) -> DataFrame:
    """Return one row per call and ``ARGUMENT_CHECKS`` violation. Only those rows are shuffled."""
    checks_sql = ", ".join(
        f"IF({predicate}, '{problem}', NULL)"
        for problem, predicate in ARGUMENT_CHECKS.items()
    )
    check_results = calls.selectExpr(
        "call_id", f"explode(array({checks_sql})) AS problem", "call_kind"
    )
    return check_results.filter("problem IS NOT NULL").distinct()


def build_type_specs(calls: DataFrame) -> DataFrame:
    """Build the column DDL for each direct write, with a ``status`` explaining any missing DDL.

    ``type_spec`` pairs the upper-cased column names with the unmodified types by position.
    """
    status_expr = f"""
        CASE WHEN save_mode != '{DEFAULT_MODE}' THEN 'not_needed'
             WHEN coalesce(array_size(column_names), 0) = 0 THEN 'no_columns'
             WHEN coalesce(array_size(column_types), 0) = 0 THEN 'no_types'
             WHEN exists(column_names || column_types, entry -> entry IS NULL) THEN 'null_entry'
             WHEN size(column_types) < size(column_names) THEN 'too_few_types'
             WHEN size(column_types) > size(column_names) THEN 'surplus_types'
             ELSE 'ok' END"""
    column_defs = (
        "transform(column_names, (name, at) -> upper(name) || ' ' || column_types[at])"
    )
    type_spec_expr = (
        f"IF(status IN ('ok', 'surplus_types'), array_join({column_defs}, ','), NULL)"
    )
    writes = filter_by_kind(calls, "direct_write").withColumn(
        "status", expr(status_expr)
    )
    return deduplicate_calls(writes, "status", expr(type_spec_expr).alias("type_spec"))


def resolve_cloud_options(
    calls: DataFrame, sessions: DataFrame, settings: Settings
) -> DataFrame:
    """Resolve each cloud call's role, schema, table or query, and save mode, applying defaults."""
    cloud_calls = deduplicate_calls(
        filter_by_kind(calls, *CLOUD_CALLS),
        "session_id",
        "role_name",
        "schema_name",
        "table_name",
        "save_mode",
        expr("call_kind = 'cloud_read' AS reads"),
        expr("IF(call_kind = 'cloud_read', query_text, NULL) AS query_text"),
    )
    session_groups = sessions.select(
        "session_id", acting_group(settings).alias("acting_group")
    )
    is_invalid = "(table_name IS NULL) = (query_text IS NULL)"
    return skew_join(cloud_calls, session_groups, "session_id", "left").selectExpr(
        "call_id",
        "coalesce(role_name, acting_group) AS role_name",
        "IF(reads, coalesce(schema_name, ''), schema_name) AS schema_name",
        f"IF({is_invalid}, 'invalid', IF(table_name IS NULL, 'query', 'table')) AS subject_kind",
        f"IF({is_invalid}, NULL, coalesce(table_name, query_text)) AS subject",
        f"IF(reads, NULL, coalesce(save_mode, '{DEFAULT_MODE}')) AS save_mode",
    )
