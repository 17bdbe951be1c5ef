"""Jobs that analyze the access call log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from weirhouse.activity import arguments, concurrency, lineage, mounts, slicing, usage
from weirhouse.plans.inputs import Inputs
from weirhouse.sinks.stored_table import Partitioning


def call_argument_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reads and writes whose arguments are invalid, conflict, or would read no rows."""
    return arguments.find_invalid_arguments(Inputs(spark, data_dir)["access_calls"])


def predicate_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ledger rows missed or duplicated by each read's custom site predicates."""
    inputs = Inputs(spark, data_dir)
    tables = inputs.catalog.tables(inputs["db_objects"])
    return slicing.compute_slice_coverage(
        inputs["access_calls"], tables, inputs["stock_moves"], "site_no"
    )


def column_type_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the column DDL for each typed overwrite, and flag mismatched name and type lists."""
    return arguments.build_type_specs(Inputs(spark, data_dir)["access_calls"])


def cloud_call_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the role, schema, table or query, and save mode of each cloud warehouse call."""
    inputs = Inputs(spark, data_dir)
    calls = inputs["access_calls"]
    sessions = inputs["access_sessions"]
    return arguments.resolve_cloud_options(calls, sessions, inputs.settings)


def mount_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each lake mount request and resolve its source URI and mount point."""
    inputs = Inputs(spark, data_dir)
    sessions = inputs.checked_sessions_with("mount")
    return mounts.resolve_mounts(inputs["access_calls"], sessions, inputs.settings)


def cross_environment_mounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List users with cross-environment lake mounts, which bypass the export environment check."""
    inputs = Inputs(spark, data_dir)
    sessions = inputs.checked_sessions_with("mount")
    return mounts.find_cross_environment_mounts(
        inputs["access_calls"], sessions, inputs.settings
    )


def mount_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lifetime of each named mount and how it ended."""
    inputs = Inputs(spark, data_dir)
    return mounts.compute_mount_lifetimes(
        inputs["access_calls"], inputs.checked_sessions, inputs.settings
    )


def daily_access_report(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    days: Sequence[str] = (),
) -> DataFrame:
    """Publish daily call, denial and user counts per environment and call kind.

    If ``days`` is given, only those days are overwritten. Returns the full stored report.
    """
    inputs = Inputs(spark, data_dir, folder)
    table = inputs.output("daily_access", Partitioning.by_month("call_day"))
    calls = inputs["access_calls"]
    report_dates = [date.fromisoformat(day) for day in days]
    report = usage.build_daily_report(
        calls, inputs.checked_sessions, inputs.settings, report_dates
    )
    usage.overwrite_daily_partitions(table, report)
    return table.read()


def expected_table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each warehouse table's expected row count from the logged writes."""
    return usage.compute_expected_row_counts(Inputs(spark, data_dir)["access_calls"])


def overlapping_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find writes started during another write to the same table, which may mix their rows."""
    return concurrency.find_overlapping_writes(Inputs(spark, data_dir)["access_calls"])


def peak_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily peak open connections per warehouse, to tune limits and read parallelism."""
    return concurrency.compute_daily_peak_connections(
        Inputs(spark, data_dir)["access_calls"]
    )


def approx_schema_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct user count of each schema, per month and overall."""
    inputs = Inputs(spark, data_dir)
    return usage.estimate_schema_users(
        inputs["access_calls"], inputs["access_sessions"]
    )


def call_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate duration percentiles per call kind and month, to compare access methods."""
    return usage.compute_duration_percentiles(Inputs(spark, data_dir)["access_calls"])


def query_table_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the tables referenced by each logged query."""
    return lineage.count_table_references(Inputs(spark, data_dir)["access_calls"])


def downstream_tables(
    spark: SparkSession, data_dir: str, *, table: str = "core.stock_ledger"
) -> DataFrame:
    """Find all tables downstream of ``table``, which defaults to the main ledger."""
    return lineage.find_downstream_tables(
        lineage.build_lineage_edges(Inputs(spark, data_dir)["access_calls"]), table
    )


def table_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tables into connected lineage components, so each can be migrated as a unit."""
    return lineage.find_lineage_components(
        lineage.build_lineage_edges(Inputs(spark, data_dir)["access_calls"])
    )
