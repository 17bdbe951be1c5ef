"""Resolve logged mount requests and compute mount lifetimes."""

from __future__ import annotations

from string import ascii_lowercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    expr,
    format_string,
    lit,
    lpad,
    struct,
    translate,
    when,
)

from weirhouse.activity.calls import deduplicate_calls, filter_by_kind
from weirhouse.functions.dates import format_local_timestamp
from weirhouse.functions.naming import environment, in_test_environment, map_lookup
from weirhouse.operators.joins import skew_join
from weirhouse.operators.ordered import with_preceding_aggregates
from weirhouse.settings import Settings
from weirhouse.sources.lake import MOUNT_SUFFIX_LENGTH


def _with_mount_status(
    calls: DataFrame, checked_sessions: DataFrame, settings: Settings
) -> DataFrame:
    """Deduplicate calls and add their session's authorization result and the mount ``status``."""
    requests = deduplicate_calls(
        calls, "session_id", "called_at", "call_kind", "mount_args.*"
    )
    sessions = checked_sessions.select(
        "session_id", "user_name", "resource_group", "allowed"
    )
    is_unmanaged_path = ~col("mount_path").startswith(settings.mount_prefix)
    status = (
        when(in_test_environment(settings) & is_unmanaged_path, "bad_path")
        .when(expr("allowed IS NOT TRUE"), "denied")
        .when(
            concat("storage_account", "container", "lake_path").isNull(), "incomplete"
        )
        .otherwise("mounted")
    )
    return skew_join(requests, sessions, "session_id", "left").withColumn(
        "status", status
    )


def _mount_suffix(call_id: Column) -> Column:
    """Encode the call ID as letters, so the suffix is unique per call and stable across retries."""
    hex_digits = lpad(F.hex(call_id), MOUNT_SUFFIX_LENGTH, "0")
    return translate(hex_digits, "0123456789ABCDEF", ascii_lowercase)


def resolve_mounts(
    calls: DataFrame, checked_sessions: DataFrame, settings: Settings
) -> DataFrame:
    """Return each mount call's ``status`` and, if ``mounted``, its source URI and mount point."""
    uri_parts = ["container", "storage_account", lit(settings.lake_host), "lake_path"]
    source_uri = format_string("abfss://%s@%s.%s/%s", *uri_parts)
    timestamp = format_local_timestamp(col("called_at"), settings.mount_time_zone)
    default_prefix = concat(lit(settings.mount_prefix), timestamp)
    default_mount_point = concat(
        default_prefix, _mount_suffix(col("call_id")), lit("/")
    )
    is_mounted = col("status") == "mounted"
    return _with_mount_status(
        filter_by_kind(calls, "mount"), checked_sessions, settings
    ).select(
        "call_id",
        "status",
        when(is_mounted, source_uri).alias("source_uri"),
        when(is_mounted, coalesce("mount_path", default_prefix)).alias("mount_prefix"),
        when(is_mounted, coalesce("mount_path", default_mount_point)).alias(
            "mount_point"
        ),
    )


def find_cross_environment_mounts(
    calls: DataFrame, checked_sessions: DataFrame, settings: Settings
) -> DataFrame:
    """Count each user's mounts of storage accounts outside their cluster's environment.

    Exports are subject to a target environment check. Mounts are not, so they can bypass it.
    """
    env_by_account = {
        settings.storage_account(name): name for name in settings.environments.values()
    }
    env_columns = {
        "environment": environment(settings),
        "mounted_environment": map_lookup(col("storage_account"), env_by_account),
    }
    return (
        _with_mount_status(filter_by_kind(calls, "mount"), checked_sessions, settings)
        .withColumns(env_columns)
        .filter("status = 'mounted' AND environment != mounted_environment")
        .groupBy("user_name", *env_columns)
        .agg(
            count("*").alias("mount_count"),
            count_distinct("container", "lake_path").alias("folder_count"),
            F.max("called_at").alias("last_mounted_at"),
        )
    )


def get_named_mount_calls(calls: DataFrame) -> DataFrame:
    """Return the mount and unmount calls with an explicit mount path."""
    return filter_by_kind(calls, "mount", "unmount").filter(
        "mount_args.mount_path IS NOT NULL"
    )


def compute_mount_lifetimes(
    calls: DataFrame, checked_sessions: DataFrame, settings: Settings
) -> DataFrame:
    """Compute each named mount's end time and outcome: ``unmounted``, ``replaced`` or ``open``.

    Mount points are shared within a resource group, so a call from any session can end a mount.
    """
    events = (
        _with_mount_status(get_named_mount_calls(calls), checked_sessions, settings)
        .filter("resource_group IS NOT NULL")
        .filter("IF(call_kind = 'mount', status = 'mounted', allowed)")
        .select("call_id", "resource_group", "mount_path", "called_at", "call_kind")
    )
    events_with_next = with_preceding_aggregates(
        events,
        ["resource_group", "mount_path"],
        ["called_at", "call_id"],
        lasts={"next": struct("called_at", "call_kind")},
        descending=True,
    )
    return events_with_next.filter("call_kind = 'mount'").selectExpr(
        "call_id",
        "resource_group",
        "mount_path",
        "called_at AS mounted_at",
        "next.called_at AS ended_at",
        "decode(next.call_kind, 'mount', 'replaced', 'unmount', 'unmounted', 'open') AS ending",
    )
