"""Test that jobs restarted after failures around each write step match an uninterrupted run."""

from __future__ import annotations

import pytest

from tests.odd_tables import generate_edge_case_tables, write_tables
from tests.support import (
    assert_matches_sql,
    row_multiset,
    database,
    get_parquet_mtimes,
    run_with_injected_failures,
)
from weirhouse import StoredTable
from weirhouse.plans import (
    access,
    access_sql,
    activity,
    activity_sql,
    exports,
    exports_sql,
    loads,
    loads_sql,
)


@pytest.fixture
def survives(spark, odd_dir, tmp_path):
    """Return a helper that asserts a job matches its reference SQL after restarts.

    Failures are injected before and after the first ``num_writes`` writes to each table.
    """

    def assert_recovers(job, sql, num_writes=1):
        folder = str(tmp_path)
        failure_points = ("before", "after") * num_writes
        df = run_with_injected_failures(
            lambda: job(spark, odd_dir, folder=folder), folder, failure_points
        )
        assert_matches_sql(df, sql, odd_dir)
        return df

    return assert_recovers


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name: StoredTable(spark, str(tmp_path / name))


def test_batch_export_recovers_with_consistent_manifest(survives, stored):
    df = survives(exports.export_batch, exports_sql.EXPORT_BATCH)
    manifest = (
        stored("export_batch/first/manifest").read().select("call_id", "row_count")
    )
    assert row_multiset(manifest.filter("row_count > 0")) == row_multiset(
        df.groupBy("call_id").count()
    )
    assert manifest.count() == stored("export_batch/first/plan").read().count()
    assert not manifest.filter("row_count = 0").isEmpty()


def test_incremental_export_recovers(spark, survives, tmp_path):
    num_runs = len(exports.CUTOFF_DATES)
    df = survives(exports.export_incremental, exports_sql.EXPORT_INCREMENTAL, num_runs)
    parquet_df = spark.read.parquet(str(tmp_path / "incremental_export"))
    assert row_multiset(parquet_df.select(df.columns)) == row_multiset(df)


@pytest.mark.parametrize(
    ("job", "sql", "location", "selected"),
    [
        (
            exports.export_date_window,
            exports_sql.EXPORT_DATE_WINDOW,
            "window",
            "move_date BETWEEN '2024-01-01' AND '2024-06-30'",
        ),
        (exports.export_whole_table, exports_sql.EXPORT_WHOLE_TABLE, "ledger", "true"),
    ],
    ids=["window", "whole"],
)
def test_location_contains_only_latest_export(
    spark, odd_dir, tmp_path, survives, job, sql, location, selected
):
    survives(job, sql, 2)
    export_dir = tmp_path / "lake/lakeuat/lakeuat/exports" / location
    for paths in ([export_dir], get_parquet_mtimes(export_dir)):
        df = spark.read.parquet(*map(str, paths))
        assert_matches_sql(df, f"SELECT * FROM stock_moves WHERE {selected}", odd_dir)


def test_delivery_export_is_idempotent(spark, odd_dir, tmp_path, survives):
    survives(exports.export_delivery, exports_sql.EXPORT_DELIVERY)
    rerun_df = exports.export_delivery(
        spark, odd_dir, folder=str(tmp_path), run_name="second"
    )
    assert_matches_sql(rerun_df, exports_sql.EXPORT_DELIVERY, odd_dir)


def test_history_load_is_idempotent_across_restarts(survives):
    survives(loads.move_history, loads_sql.MOVE_HISTORY, 2)


def test_incremental_export_resumes_from_watermark_without_rewrites(
    spark, odd_dir, tmp_path
):
    options = {"folder": str(tmp_path), "cut_offs": exports.CUTOFF_DATES[:2]}
    exports.export_incremental(spark, odd_dir, **options)
    mtimes = get_parquet_mtimes(tmp_path)
    options |= {"cut_offs": ["2020-01-01", exports.CUTOFF_DATES[3]], "first_run_no": 3}
    df = exports.export_incremental(spark, odd_dir, **options)
    assert mtimes.items() < get_parquet_mtimes(tmp_path).items()
    assert_matches_sql(df, exports_sql.EXPORT_INCREMENTAL, odd_dir)


def test_month_refresh_rewrites_only_changed_partitions(
    spark, odd_dir, tmp_path, survives
):
    initial_dir = write_tables(
        tmp_path / "before", {"stock_moves": generate_edge_case_tables()["stock_moves"]}
    )
    exports.export_month_refresh(spark, initial_dir, folder=str(tmp_path))
    export_dir = tmp_path / "monthly_export"
    before = get_parquet_mtimes(export_dir)
    report = survives(
        exports.export_month_refresh, exports_sql.EXPORT_MONTH_REFRESH, 2
    ).collect()
    after = get_parquet_mtimes(export_dir)

    def get_months(files) -> set[str]:
        return {file.parent.name.removeprefix("export_month=") for file, _ in files}

    assert get_months(after.items()) == {
        row.export_month for row in report if row.rows_after
    }
    assert get_months(before.items()) - get_months(after.items())
    assert get_months(before.items() ^ after.items()) == {
        row[0] for row in report if row.rewritten
    }
    upsert_sql = f"SELECT * EXCLUDE (last_change_id) FROM ({loads_sql.STAGED_UPSERT})"
    assert_matches_sql(
        spark.read.parquet(str(export_dir)).drop("export_month"), upsert_sql, odd_dir
    )


def test_upsert_recovers_and_quarantines_invalid_changes(survives, stored, odd_dir):
    survives(loads.staged_upsert, loads_sql.STAGED_UPSERT, 2)
    quarantine_df = stored("unusable_changes").read()
    assert_matches_sql(quarantine_df, loads_sql.INVALID_CHANGES, odd_dir)


def test_text_load_recovers_and_quarantines_rejected_lines(survives, stored, odd_dir):
    survives(loads.lake_text_load, loads_sql.LAKE_TEXT_LOAD)
    assert_matches_sql(
        stored("bad_count_lines").read(), loads_sql.REJECTED_LINES, odd_dir
    )


def test_in_place_compaction_recovers(survives):
    survives(loads.overwrite_own_source, loads_sql.OVERWRITE_OWN_SOURCE, 2)


def test_warehouse_copy_skips_completed_tables(spark, odd_dir, tmp_path, survives):
    survives(loads.warehouse_copy, loads_sql.WAREHOUSE_COPY)
    mtimes = get_parquet_mtimes(tmp_path)
    loads.warehouse_copy(spark, odd_dir, folder=str(tmp_path))
    assert get_parquet_mtimes(tmp_path) == mtimes
    loads.warehouse_copy(spark, odd_dir, folder=str(tmp_path), run_name="second")
    assert get_parquet_mtimes(tmp_path).items() > mtimes.items()


def test_membership_refresh_ignores_late_stale_listing(
    spark, odd_dir, tmp_path, survives, stored
):
    survives(access.membership_refresh, access_sql.MEMBERSHIP_REFRESH)
    assert not stored("incomplete_listings").read().isEmpty()

    pages = generate_edge_case_tables()["member_pages"]
    oldest_fetch = min(page["fetched_at"] for page in pages)
    late_tables = {
        "member_pages": [page for page in pages if page["fetched_at"] == oldest_fetch]
    }
    late_dir = write_tables(tmp_path / "late", late_tables)
    members_df = access.membership_refresh(spark, late_dir, folder=str(tmp_path))
    assert_matches_sql(members_df, access_sql.MEMBERSHIP_REFRESH, odd_dir)


def test_page_flattening_recovers_and_quarantines_unreadable_pages(
    survives, stored, odd_dir
):
    survives(access.member_pages_flatten, access_sql.MEMBER_PAGES_FLATTEN)
    unreadable_sql = f"""SELECT DISTINCT page_id, body_json FROM member_pages
                     WHERE page_id NOT IN (SELECT page_id FROM ({access_sql.READABLE_PAGES}))"""
    quarantine_df = stored("unreadable_pages").read().select("page_id", "body_json")
    assert_matches_sql(quarantine_df, unreadable_sql, odd_dir)


def test_daily_report_rerun_overwrites_only_requested_day(spark, odd_dir, tmp_path):
    tables = generate_edge_case_tables()
    folder = str(tmp_path / "run")
    day = "2024-10-27"
    subset_dir = write_tables(
        tmp_path / "fewer", tables | {"access_calls": tables["access_calls"][:40]}
    )
    activity.daily_access_report(spark, odd_dir, folder=folder)
    report = activity.daily_access_report(spark, subset_dir, folder=folder, days=[day])

    def fetch_rows(data_dir: str, op: str) -> list[tuple]:
        sql = f"SELECT * FROM ({activity_sql.DAILY_ACCESS_REPORT}) WHERE call_day {op} '{day}'"
        return database(data_dir).sql(sql).fetchall()

    assert row_multiset(report) == row_multiset(
        fetch_rows(subset_dir, "=") + fetch_rows(odd_dir, "!=")
    )
