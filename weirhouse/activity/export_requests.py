"""Authorize, validate and size logged export requests, and find gaps in their coverage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    date_add,
    expr,
    lit,
    max_by,
    split,
    struct,
    unix_date,
    when,
)

from weirhouse.access.grants import Catalog
from weirhouse.activity.calls import deduplicate_calls, filter_by_kind
from weirhouse.functions.amounts import exact_total
from weirhouse.functions.dates import iso_date
from weirhouse.functions.naming import acting_group
from weirhouse.operators.frames import union
from weirhouse.operators.joins import skew_join
from weirhouse.operators.spans import (
    HIGHEST,
    LOWEST,
    SENTINEL_POSITION,
    aggregate_over_spans,
)
from weirhouse.settings import Settings
from weirhouse.workspace import stage_to_parquet


def parse_export_requests(calls: DataFrame, settings: Settings) -> DataFrame:
    """Deduplicate export calls, flatten their arguments and fill in the default ``target_env``."""
    requests = deduplicate_calls(
        filter_by_kind(calls, "export"),
        "session_id",
        "called_at",
        "schema_name",
        "table_name",
        "export_args.*",
    )
    return requests.fillna({"target_env": settings.test_environment})


def authorize_exports(
    requests: DataFrame,
    checked_sessions: DataFrame,
    catalog: Catalog,
    settings: Settings,
) -> DataFrame:
    """Add group, schema and environment check results and a ``verdict`` naming the first failure."""
    session_groups = checked_sessions.select(
        "session_id", "allowed", acting_group(settings).alias("acting_group")
    )
    grants = catalog.schema_grants().selectExpr(
        "principal_name AS acting_group", "schema_name", "true AS granted"
    )
    enriched_requests = skew_join(requests, session_groups, "session_id", "left")
    enriched_requests = skew_join(
        enriched_requests, grants, ["acting_group", "schema_name"], "left"
    )
    is_admin_group = col("acting_group").eqNullSafe(settings.admin_group)
    access_checks = {
        "group_ok": expr("allowed IS TRUE"),
        "schema_ok": is_admin_group | col("granted").isNotNull(),
        "environment_ok": is_admin_group
        | (col("target_env") == settings.test_environment),
    }
    verdict_expr = """CASE WHEN NOT group_ok THEN 'denied_group' WHEN NOT schema_ok THEN 'denied_schema'
                      WHEN NOT environment_ok THEN 'denied_environment' ELSE 'allowed' END"""
    checked_requests = enriched_requests.withColumns(access_checks).drop(
        "allowed", "granted"
    )
    return checked_requests.withColumn("verdict", expr(verdict_expr))


def validate_exports(
    requests: DataFrame,
    schemas: DataFrame,
    objects: DataFrame,
    date_columns: Sequence[str],
) -> DataFrame:
    """Add the table's ``object_id``, the parsed ``first_day`` and ``last_day``, and a ``status``.

    The status is the first of ``unknown_table``, ``bad_date`` and ``bad_column``
    that applies, otherwise ``ok``.
    """
    tables = skew_join(objects, schemas, "schema_id").selectExpr(
        "schema_name", "object_name AS table_name", "object_id"
    )
    date_bounds = {
        "first_day": iso_date(col("date_ini")),
        "last_day": iso_date(col("date_end")),
    }
    has_invalid_date = expr(
        "date_ini IS NOT NULL AND first_day IS NULL OR date_end IS NOT NULL AND last_day IS NULL"
    )
    is_unbounded = expr("date_ini IS NULL AND date_end IS NULL")
    status = (
        when(col("object_id").isNull(), "unknown_table")
        .when(has_invalid_date, "bad_date")
        .when(is_unbounded | col("date_var").isin(*date_columns), "ok")
        .otherwise("bad_column")
    )
    resolved_requests = skew_join(
        requests, tables, ["schema_name", "table_name"], "left"
    )
    return resolved_requests.withColumns(date_bounds).withColumn("status", status)


def compute_export_sizes(
    validated_requests: DataFrame, source_rows: DataFrame, date_columns: Sequence[str]
) -> DataFrame:
    """Compute ``row_count`` and ``amount_total`` for the rows each valid request would select.

    Rows with a null date sort before any bounded range, so only fully unbounded ranges include them.
    """
    join_keys = ["object_id", "date_var"]
    requests = stage_to_parquet(
        validated_requests.select(
            "call_id", "status", *join_keys, "first_day", "last_day"
        )
    )
    is_unbounded = expr("first_day IS NULL AND last_day IS NULL")
    default_start = when(is_unbounded, SENTINEL_POSITION).otherwise(LOWEST)
    date_ranges = requests.filter("status = 'ok'").select(
        "call_id",
        "status",
        "object_id",
        when(is_unbounded, date_columns[0])
        .otherwise(col("date_var"))
        .alias("date_var"),
        coalesce(unix_date("first_day"), default_start).alias("first"),
        coalesce(unix_date("last_day"), lit(HIGHEST)).alias("last"),
    )
    epoch_days = [
        coalesce(unix_date(col(name).cast("date")), lit(SENTINEL_POSITION)).alias(name)
        for name in date_columns
    ]
    unpivoted_rows = source_rows.select(
        "object_id", "amount", lit(1).alias("one"), *epoch_days
    ).unpivot(
        ["object_id", "amount", "one"], list(date_columns), "date_var", "position"
    )
    aggregates = {
        "rows": count("one"),
        "amounts": count("amount"),
        "total": exact_total("amount"),
    }
    export_sizes = aggregate_over_spans(
        date_ranges, unpivoted_rows, join_keys, aggregates
    ).selectExpr(
        "call_id",
        "status",
        "rows AS row_count",
        "IF(amounts > 0, total, NULL) AS amount_total",
    )
    return union(
        [
            export_sizes,
            requests.filter("status != 'ok'").select("call_id", "status").distinct(),
        ]
    )


def find_location_conflicts(checked_requests: DataFrame) -> DataFrame:
    """Find lake locations targeted by allowed exports of more than one table.

    An export overwrites its location, so only the most recently exported table
    (``holding_table``) remains, and readers of the other tables get the wrong rows.
    """
    location_key = ["target_env", "location"]
    path_segments = array_remove(array_remove(split("target_path", "/"), ""), ".")
    return (
        checked_requests.filter("verdict = 'allowed'")
        .dropna(subset=["target_path", "schema_name", "table_name"])
        .withColumn("location", array_join(path_segments, "/"))
        .withColumn("table_ref", concat_ws(".", "schema_name", "table_name"))
        .groupBy(*location_key)
        .agg(
            count_distinct("table_ref").alias("table_count"),
            count("*").alias("export_count"),
            max_by("table_ref", struct("called_at", "call_id")).alias("holding_table"),
            F.max("called_at").alias("last_export_at"),
        )
        .filter("table_count > 1")
    )


def find_coverage_gaps(calls: DataFrame, date_column: str) -> DataFrame:
    """Find the gaps between the fully bounded date ranges exported from each table."""
    date_ranges = (
        filter_by_kind(calls, "export")
        .filter(
            "schema_name IS NOT NULL AND table_name IS NOT NULL AND timed_out IS NOT TRUE"
        )
        .filter(col("export_args.date_var") == date_column)
        .select(
            "schema_name",
            "table_name",
            iso_date(col("export_args.date_ini")).alias("first_day"),
            iso_date(col("export_args.date_end")).alias("last_day"),
        )
        .filter("first_day <= last_day")
        .groupBy("schema_name", "table_name", "first_day")
        .agg(F.max("last_day").alias("last_day"))
    )
    # After aggregation, each table has one row per start date, regardless of its export count.
    table_window = Window.partitionBy("schema_name", "table_name").orderBy("first_day")
    covered_through = F.max("last_day").over(
        table_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        date_ranges.withColumn("gap_start", date_add(covered_through, 1))
        .filter("gap_start < first_day")
        .selectExpr(
            "schema_name",
            "table_name",
            "gap_start",
            "date_sub(first_day, 1) AS gap_end",
            "date_diff(first_day, gap_start) AS gap_days",
        )
    )
