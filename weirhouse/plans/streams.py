"""Streaming jobs that process all available input and then stop.

Rerunning a job with the same ``folder`` processes only new files. Set ``by_day`` to
partition its tables by day instead of by month, as needed for high-volume logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weirhouse.ledger.counts import COUNT_FILE_LAYOUT
from weirhouse.plans.inputs import Inputs
from weirhouse.sinks.stored_table import Partitioning
from weirhouse.streaming.access import CallAuditJob, DenialBurstAlertJob
from weirhouse.streaming.activity import (
    HourlyCallCountJob,
    OpenMountsJob,
    StaleExportsJob,
)
from weirhouse.streaming.job import TimePartitioner
from weirhouse.streaming.loads import LakeLoadJob, LedgerUpsertJob


def _get_partition_period(by_day: bool) -> TimePartitioner:
    return Partitioning.by_day if by_day else Partitioning.by_month


def stream_call_decisions(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    by_day: bool = False,
) -> DataFrame:
    """Append each incoming call's authorization decision to an audit table exactly once."""
    inputs = Inputs(spark, data_dir, folder)
    job_folder = f"{inputs.folder}/call_decisions"
    job = CallAuditJob(
        spark, job_folder, inputs.checked_sessions, _get_partition_period(by_day)
    )
    return job.catch_up(inputs.stream("access_calls"))


def stream_denial_bursts(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    by_day: bool = False,
) -> DataFrame:
    """Alert on three or more denied calls by a user, each within 30 minutes of the previous one."""
    inputs = Inputs(spark, data_dir, folder)
    job_folder = f"{inputs.folder}/denial_bursts"
    job = DenialBurstAlertJob(
        spark, job_folder, inputs.checked_sessions, _get_partition_period(by_day)
    )
    return job.catch_up(inputs.stream("access_calls"))


def stream_hourly_calls(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    by_day: bool = False,
) -> DataFrame:
    """Track hourly call volume for the warehouses and the lake, updating it for late arrivals."""
    inputs = Inputs(spark, data_dir, folder)
    job = HourlyCallCountJob(
        spark, f"{inputs.folder}/hourly_calls", _get_partition_period(by_day)
    )
    return job.catch_up(inputs.stream("access_calls"))


def stream_open_mounts(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Track mounts that sessions have not released, so they can be cleaned up."""
    inputs = Inputs(spark, data_dir, folder)
    job = OpenMountsJob(spark, f"{inputs.folder}/open_mounts")
    return job.catch_up(inputs.stream("access_calls"))


def stream_stale_exports(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    by_day: bool = False,
) -> DataFrame:
    """Flag exports whose source table was written to within the next hour, so they can be rerun."""
    inputs = Inputs(spark, data_dir, folder)
    job = StaleExportsJob(
        spark, f"{inputs.folder}/stale_exports", _get_partition_period(by_day)
    )
    return job.catch_up(inputs.stream("access_calls"))


def stream_lake_load(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Ingest count files as they arrive and maintain a per-file load report."""
    inputs = Inputs(spark, data_dir, folder)
    job = LakeLoadJob(
        spark, f"{inputs.folder}/lake_load", COUNT_FILE_LAYOUT, "quantity"
    )
    return job.catch_up(inputs.stream("lake_lines"))


def stream_upsert(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Upsert changes into a table of moves, handling late, duplicate and out-of-order events."""
    inputs = Inputs(spark, data_dir, folder)
    job = LedgerUpsertJob(spark, f"{inputs.folder}/ledger_upsert")
    return job.catch_up(inputs.stream("move_changes"))
