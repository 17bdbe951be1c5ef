"""Reports on data store usage, users and latency."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    struct,
    when,
)

from weirhouse.activity.calls import (
    WRITES,
    deduplicate_calls,
    filter_by_kind,
    transfer_warehouse,
)
from weirhouse.functions.dates import month_start
from weirhouse.functions.naming import environment
from weirhouse.operators.joins import skew_join
from weirhouse.operators.merge import replace_by_key
from weirhouse.settings import Settings
from weirhouse.sinks.stored_table import StoredTable
from weirhouse.warehouses.base import DEFAULT_MODE, SAVE_MODES
from weirhouse.workspace import stage_to_parquet


def build_daily_report(
    calls: DataFrame,
    checked_sessions: DataFrame,
    settings: Settings,
    days: Collection[date] = (),
) -> DataFrame:
    """Count calls, denied calls and distinct users per day, environment and call kind.

    If ``days`` is non-empty, only those days are included.
    """
    dated_calls = calls.withColumn("call_day", col("called_at").cast("date"))
    if days:
        dated_calls = dated_calls.filter(col("call_day").isin(list(days)))
    sessions = checked_sessions.select(
        "session_id", "user_name", "allowed", environment(settings).alias("environment")
    )
    unique_calls = deduplicate_calls(dated_calls, "session_id", "call_day", "call_kind")
    return (
        skew_join(unique_calls, sessions, "session_id", "left")
        .fillna({"environment": "OTHER", "allowed": False})
        .groupBy("call_day", "environment", "call_kind")
        .agg(
            count("*").alias("call_count"),
            expr("count_if(NOT allowed) AS denied_count"),
            expr("count_if(NOT allowed) / count(*) AS denied_share"),
            count_distinct("user_name").alias("user_count"),
        )
    )


def overwrite_daily_partitions(table: StoredTable, report: DataFrame) -> None:
    """Overwrite the days in ``table`` that appear in ``report``, leaving other days unchanged."""
    if not table.exists():
        table.overwrite(report)
        return
    report = stage_to_parquet(report)
    table.rewrite(
        table.parts_of(report),
        lambda existing: replace_by_key(existing, report, ["call_day"]),
    )


def compute_expected_row_counts(calls: DataFrame) -> DataFrame:
    """Compute each table's expected row count by replaying its logged writes by save mode.

    Only the last write that reset the row count and the appends after it matter, so two
    aggregations are enough and no table's history has to be sorted in a single partition.
    """
    table_keys = ["warehouse", "schema_name", "table_name"]
    completed_writes = filter_by_kind(calls, *WRITES).filter(
        "schema_name IS NOT NULL AND table_name IS NOT NULL AND timed_out IS NOT TRUE"
    )
    writes = deduplicate_calls(
        completed_writes,
        transfer_warehouse(),
        expr(f"coalesce(lower(save_mode), '{DEFAULT_MODE}') AS mode"),
        "schema_name",
        "table_name",
        "called_at",
        "input_rows",
    ).filter(f"mode IN {SAVE_MODES}")

    call = struct("called_at", "call_id", "mode")
    mode = col("mode")
    first_call = F.min(call)
    last_overwrite = F.max(when(mode == "overwrite", call))
    unconditional_modes = ["overwrite", "append"]
    created_if_absent = (~first_call["mode"].isin(unconditional_modes)).cast("int")
    resets = writes.groupBy(*table_keys).agg(
        coalesce(last_overwrite, first_call).alias("reset"),
        (count_if(~mode.isin(unconditional_modes)) - created_if_absent).alias(
            "skipped"
        ),
    )
    last_reset = col("reset")
    return (
        skew_join(writes, resets, table_keys)
        .filter((call == last_reset) | ((mode == "append") & (call > last_reset)))
        .groupBy(*table_keys)
        .agg(
            expr(
                "IF(count(input_rows) = count(*), sum(input_rows), NULL) AS expected_rows"
            ),
            F.max("skipped").alias("skipped_calls"),
            F.min("called_at").alias("last_reset_at"),
        )
    )


def estimate_schema_users(
    calls: DataFrame, sessions: DataFrame, precision: int = 14
) -> DataFrame:
    """Estimate distinct users per schema, by month and overall (period ``all``).

    Each month uses a HyperLogLog sketch of ``2 ** precision`` registers, with about 1% error
    by default. The overall estimate merges the monthly sketches instead of rescanning the log.
    """
    schema_accesses = calls.filter("schema_name IS NOT NULL").selectExpr(
        "session_id", "schema_name", "date_format(date(called_at), 'yyyy-MM') AS month"
    )
    # Hash user names to numbers first, because the sketch ignores empty strings.
    users = sessions.filter("user_name IS NOT NULL").selectExpr(
        "session_id", "xxhash64(user_name) AS user_key"
    )
    return (
        skew_join(schema_accesses, users, "session_id")
        .groupBy("schema_name", "month")
        .agg(hll_sketch_agg("user_key", precision).alias("sketch"))
        .selectExpr("schema_name", "explode(array(month, 'all')) AS period", "sketch")
        .groupBy("schema_name", "period")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("user_estimate"))
    )


def compute_duration_percentiles(calls: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Compute approximate p50, p95 and p99 durations per call kind and month.

    Each percentile is an observed duration, with a relative rank error of about ``1 / accuracy``.
    """
    durations = deduplicate_calls(
        calls.filter("duration_ms IS NOT NULL"),
        "call_kind",
        "duration_ms",
        month_start(col("called_at")).alias("month_start"),
    )
    return (
        durations.groupBy("call_kind", "month_start")
        .agg(
            count("*").alias("call_count"),
            percentile_approx("duration_ms", [0.5, 0.95, 0.99], accuracy).alias("ms"),
        )
        .selectExpr(
            "* EXCEPT (ms)", "ms[0] AS p50_ms", "ms[1] AS p95_ms", "ms[2] AS p99_ms"
        )
    )
