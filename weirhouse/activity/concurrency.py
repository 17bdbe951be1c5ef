"""Call concurrency analysis. Only calls with a positive recorded duration are included.

Each call spans the half-open interval ``[called_at, ended_at)``.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    expr,
    greatest,
    least,
    lit,
    min_by,
    nvl,
    struct,
    try_add,
    try_multiply,
    when,
)

from weirhouse.activity.calls import (
    TRANSFERS,
    WRITES,
    deduplicate_calls,
    filter_by_kind,
    transfer_warehouse,
)
from weirhouse.operators.ordered import with_preceding_aggregates


def _get_timed_calls(calls: DataFrame, *columns: str | Column) -> DataFrame:
    """Return deduplicated calls with a positive duration, adding ``warehouse`` and ``ended_at``."""
    duration = try_multiply(lit(timedelta(milliseconds=1)), "duration_ms")
    ended_at = try_add("called_at", duration).alias("ended_at")
    timed_calls = deduplicate_calls(
        calls, transfer_warehouse(), "called_at", ended_at, *columns
    )
    return timed_calls.filter("ended_at > called_at")


def find_overlapping_writes(calls: DataFrame) -> DataFrame:
    """Find writes that started while an earlier write to the same table was still running.

    The table may contain data from both writes. ``running_call_id`` is the earlier write
    with the latest end time, computed with a running maximum to avoid a self-join.
    """
    table_key = ["warehouse", "schema_name", "table_name"]
    writes = _get_timed_calls(
        filter_by_kind(calls, *WRITES), "schema_name", "table_name"
    ).dropna(subset=table_key)
    max_columns = {"running": struct("ended_at", "call_id")}
    return (
        with_preceding_aggregates(
            writes, table_key, ["called_at", "call_id"], maxima=max_columns
        )
        .filter("running.ended_at > called_at")
        .selectExpr(
            "call_id",
            *table_key,
            "running.call_id AS running_call_id",
            "called_at AS overlap_start",
            "least(ended_at, running.ended_at) AS overlap_end",
        )
    )


def compute_daily_peak_connections(calls: DataFrame) -> DataFrame:
    """Compute each warehouse's daily peak connections at call start and when it was first reached.

    A direct read uses one connection per predicate or, without predicates, per range partition.
    The partition count is capped at the range width. All other calls use one connection.
    """
    range_width = col("upper_bound").cast("decimal(20,0)") - col("lower_bound")
    range_partitions = when(
        range_width > 0, least(nvl("num_partitions", lit(1)), range_width)
    ).cast("int")
    partition_count = when(
        col("call_kind") == "direct_read",
        nvl(array_size("predicates"), range_partitions),
    )
    connection_deltas = (
        _get_timed_calls(
            filter_by_kind(calls, *TRANSFERS),
            greatest(partition_count, lit(1)).alias("held"),
        )
        .selectExpr(
            "warehouse",
            "stack(2, called_at, held, ended_at, -held) AS (moment, change)",
        )
        .groupBy("warehouse", "moment")
        .agg(F.sum("change").alias("change"), expr("count_if(change > 0) AS started"))
    )
    return (
        with_preceding_aggregates(
            connection_deltas, ["warehouse"], ["moment"], sums={"before": col("change")}
        )
        .filter("started > 0")
        .withColumn("level", col("before") + col("change"))
        .groupBy("warehouse", col("moment").cast("date").alias("call_day"))
        .agg(
            F.sum("started").alias("call_count"),
            F.max("level").alias("peak_connections"),
            min_by("moment", struct(-col("level"), "moment")).alias("peak_at"),
        )
    )
