"""Tests for streaming jobs with interruptions and out-of-order, duplicate rows across files."""

from __future__ import annotations

import os
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from tests.odd_tables import generate_edge_case_tables, write_rows
from tests.support import (
    assert_matches_sql,
    row_multiset,
    get_parquet_mtimes,
    make_df,
    run_with_injected_failures,
    table,
)
from weirhouse import Partitioning, StoredTable
from weirhouse.plans import loads_sql, streams, streams_sql
from weirhouse.sinks.stored_table import AutoCompactingTable
from weirhouse.sources.tables import stream_table
from weirhouse.streaming.access import DenialBurstAlertJob
from weirhouse.streaming.activity import HourlyCallCountJob, StaleExportsJob
from weirhouse.streaming.job import SessionLookup, StreamJob
from weirhouse.workspace import get_scratch_folder

MIDNIGHT = datetime(2024, 2, 1)
OLD_TIMESTAMP = datetime(2001, 1, 1).timestamp()


@pytest.fixture
def keeps_up(spark, tmp_path):
    """Write a source as three files, run a job after each, and compare the final result to SQL."""

    def check(job, sql, source="access_calls", **options):
        tables = generate_edge_case_tables()
        data_dir = tmp_path / "tables"
        folder = str(tmp_path / "run")
        source_rows = tables.pop(source)
        for name, rows in tables.items():
            write_rows(data_dir / f"{name}.parquet", name, rows)

        def write_source_file(index: int) -> Path:
            file = data_dir / f"{source}.parquet" / f"{index}.parquet"
            write_rows(file, source, source_rows[index::3])
            return file

        def run():
            return job(spark, str(data_dir), folder=folder, **options)

        write_source_file(0)
        run()
        write_source_file(1)
        run_with_injected_failures(run, folder, ["after"])
        os.utime(write_source_file(2), (OLD_TIMESTAMP, OLD_TIMESTAMP))
        assert_matches_sql(run(), sql, str(data_dir))

    return check


def feed_batches(job: StreamJob, *batches: list[tuple[int, str]]) -> None:
    """Process micro-batches of calls given as (minutes from ``MIDNIGHT``, call kind) tuples."""
    for batch_id, calls in enumerate(batches):
        rows = [
            {"call_id": minutes, "called_at": MIDNIGHT + timedelta(minutes=minutes)}
            | {
                "call_kind": kind,
                "session_id": 1,
                "schema_name": "core",
                "table_name": "moves",
            }
            for minutes, kind in calls
        ]
        job.take(job.narrow(table(job.spark, "access_calls", rows)), batch_id)


def test_call_decisions(keeps_up):
    keeps_up(streams.stream_call_decisions, streams_sql.STREAM_CALL_DECISIONS)


def test_denial_bursts(keeps_up):
    keeps_up(streams.stream_denial_bursts, streams_sql.STREAM_DENIAL_BURSTS)


def test_hourly_calls(keeps_up):
    keeps_up(streams.stream_hourly_calls, streams_sql.STREAM_HOURLY_CALLS, by_day=True)


def test_open_mounts(keeps_up):
    keeps_up(streams.stream_open_mounts, streams_sql.STREAM_OPEN_MOUNTS)


def test_stale_exports(keeps_up):
    keeps_up(streams.stream_stale_exports, streams_sql.STREAM_STALE_EXPORTS)


def test_lake_load_writes_loaded_and_quarantine_tables(
    spark, keeps_up, tmp_path, odd_dir
):
    keeps_up(streams.stream_lake_load, streams_sql.STREAM_LAKE_LOAD, "lake_lines")
    valid_rows_sql = f"SELECT * EXCLUDE (status) FROM ({loads_sql.LAKE_TEXT_LOAD}) WHERE status = 'ok'"
    for name, sql in {
        "loaded": valid_rows_sql,
        "quarantine": loads_sql.REJECTED_LINES,
    }.items():
        output_table = StoredTable(spark, f"{tmp_path}/run/lake_load/{name}")
        assert_matches_sql(output_table.read(), sql, odd_dir)


def test_upsert_quarantines_invalid_changes(spark, keeps_up, tmp_path, odd_dir):
    keeps_up(streams.stream_upsert, streams_sql.STREAM_UPSERT, "move_changes")
    quarantine = StoredTable(spark, f"{tmp_path}/run/ledger_upsert/quarantine")
    assert_matches_sql(quarantine.read(), loads_sql.INVALID_CHANGES, odd_dir)


def test_late_call_merges_two_bursts_across_midnight(spark, tmp_path):
    denied_sessions = make_df(
        spark, "session_id long, user_name string, allowed boolean", [(1, "a", False)]
    )
    job = DenialBurstAlertJob(
        spark, str(tmp_path), denied_sessions, Partitioning.by_day
    )
    feed_batches(
        job,
        [(minutes, "mount") for minutes in (-25, -20, 40, 45, 50, 81)],
        [(10, "mount")],
    )
    burst_start = MIDNIGHT - timedelta(minutes=25)
    burst_end = MIDNIGHT + timedelta(minutes=50)
    assert row_multiset(job.result()) == row_multiset(
        [("a", burst_start, burst_end, 6)]
    )


def test_late_write_updates_stale_export_from_previous_day(spark, tmp_path):
    job = StaleExportsJob(spark, str(tmp_path), Partitioning.by_day)
    feed_batches(
        job,
        [(50, "bulk_write"), (51, "bulk_write")],
        [(-10, "export")],
        [(5, "direct_write")],
    )
    assert row_multiset(job.result()) == row_multiset([(-10, "core", "moves", 2, 5)])


def test_backlog_is_processed_in_size_limited_batches(spark, tmp_path, odd_dir):
    calls = generate_edge_case_tables()["access_calls"]
    for i in range(2):
        write_rows(
            tmp_path / f"access_calls.parquet/{i}.parquet", "access_calls", calls[i::2]
        )
    job = HourlyCallCountJob(spark, str(tmp_path / "run"))
    result = job.catch_up(
        stream_table(spark, str(tmp_path), "access_calls", batch_bytes=1)
    )
    assert job.hours.notes() == {"batch_id": 1}
    assert_matches_sql(result, streams_sql.STREAM_HOURLY_CALLS, odd_dir)


def test_session_lookup_prunes_unneeded_partitions(spark):
    sessions = make_df(
        spark, "session_id long, user_name string", [(1, "old"), (1 << 30, "new")]
    )
    joined = SessionLookup(sessions).join(
        make_df(spark, "session_id long", [(1 << 30,)])
    )
    assert len(joined.inputFiles()) == 1
    assert row_multiset(joined) == row_multiset([(1 << 30, "new")])


def test_auto_compaction_limits_folder_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(AutoCompactingTable, "merge_at", 3)
    monkeypatch.setattr(AutoCompactingTable, "kept_versions", 2)
    job = StaleExportsJob(spark, str(tmp_path))
    scratch_mtimes = get_parquet_mtimes(get_scratch_folder(spark))
    feed_batches(
        job, *[[(minute, "bulk_write" if minute else "export")] for minute in range(20)]
    )
    assert row_multiset(job.result()) == row_multiset([(0, "core", "moves", 19, 1)])
    assert job.calls.read().count() == 20 and len(job.calls.folders()) == 4
    for name, max_loads in {"calls": 10, "flagged": 3}.items():
        assert len(list((tmp_path / name).glob("load-*"))) <= max_loads
        assert len(list((tmp_path / name).glob("_manifest-*"))) == 3
    assert get_parquet_mtimes(get_scratch_folder(spark)) == scratch_mtimes


def test_auto_compacting_table_preserves_files_from_previous_runs(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(AutoCompactingTable, "kept_versions", 0)
    AutoCompactingTable(spark, str(tmp_path)).overwrite(spark.range(1))
    existing_paths = set(tmp_path.rglob("*"))
    reopened_table = AutoCompactingTable(spark, str(tmp_path))
    for size in (2, 3, 4):
        reopened_table.overwrite(spark.range(size))
    assert (
        existing_paths < set(tmp_path.rglob("*"))
        and len(list(tmp_path.glob("load-*"))) == 2
    )
