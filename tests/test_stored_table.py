"""Tests for atomic table writes and the shared staging folder."""

from __future__ import annotations

import shutil
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.support import row_multiset, get_parquet_mtimes, make_df
from weirhouse import Partitioning, StoredTable, TableNotFound, WriteConflict
from weirhouse.workspace import SHARED_FOLDER_KEY, get_shared_folder, stage_to_parquet

JANUARY = (1, date(2024, 1, 31))
FEBRUARY = (2, date(2024, 2, 1))
UNDATED = (3, None)


@pytest.fixture
def dated(spark):
    return lambda *rows: make_df(spark, "no int, day date", rows)


@pytest.fixture
def monthly(spark, tmp_path, dated) -> StoredTable:
    table = StoredTable(spark, str(tmp_path / "monthly"), Partitioning.by_month("day"))
    table.overwrite(dated(JANUARY, FEBRUARY, UNDATED))
    return table


def test_empty_table_exists_but_unwritten_table_does_not(spark, tmp_path, dated):
    table = StoredTable(spark, str(tmp_path), Partitioning.by_month("day"))
    with pytest.raises(TableNotFound):
        table.read()
    table.overwrite(dated())
    assert (
        table.exists()
        and table.read().dtypes == dated().dtypes
        and table.read().isEmpty()
    )


def test_reader_keeps_snapshot_after_overwrite(monthly, dated):
    snapshot = monthly.read()
    monthly.overwrite(dated(UNDATED))
    assert row_multiset(snapshot) == row_multiset([JANUARY, FEBRUARY, UNDATED])
    assert row_multiset(monthly.read()) == row_multiset([UNDATED])


def test_rewrite_preserves_other_partitions_and_drops_empty_ones(monthly):
    mtimes = get_parquet_mtimes(monthly.path)
    january_folders = monthly.folders(["2024-01"])
    monthly.rewrite(["2024-02", "none"], lambda df: df.filter("no = 3"))
    assert monthly.parts() == ["2024-01", "none"]
    assert monthly.folders(["2024-01"]) == january_folders
    assert mtimes.items() <= get_parquet_mtimes(monthly.path).items()
    assert row_multiset(monthly.read()) == row_multiset([JANUARY, UNDATED])


def test_write_from_stale_snapshot_is_not_committed(monthly, dated):
    def transform_with_concurrent_append(df):
        monthly.append(dated(JANUARY))
        return df.limit(0)

    with pytest.raises(WriteConflict):
        monthly.rewrite(["2024-01"], transform_with_concurrent_append)
    assert row_multiset(monthly.read(["2024-01"])) == row_multiset([JANUARY, JANUARY])


def test_notes_returns_latest_commit_metadata(monthly, dated):
    for i in range(9):
        monthly.append(dated(), {"no": i})
        assert monthly.notes() == {"no": i}


def test_compaction_preserves_rows_and_reports_superseded_loads(
    spark, tmp_path, monthly, dated
):
    monthly.append(dated(JANUARY))
    monthly.append(dated(FEBRUARY))
    expected_rows = row_multiset(monthly.read())
    monthly.compact()
    assert len(monthly.folders()) == 3

    superseded = [Path(folder).name for folder in monthly.superseded_loads()]
    shutil.copytree(
        monthly.path, tmp_path / "moved", ignore=shutil.ignore_patterns(*superseded)
    )
    copied_table = StoredTable(spark, str(tmp_path / "moved"))
    assert len(superseded) == 1 and all(
        "/moved/" in folder for folder in copied_table.folders()
    )
    assert row_multiset(copied_table.read()) == expected_rows
    assert row_multiset(copied_table.read_last_load()) == row_multiset([FEBRUARY])


def test_staging_uses_configured_shared_folder(spark, dated):
    files = stage_to_parquet(dated(JANUARY)).inputFiles()
    assert files and all(spark.conf.get(SHARED_FOLDER_KEY) in file for file in files)


def test_cluster_does_not_fall_back_to_local_folder():
    cluster_session = Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(ValueError, match=SHARED_FOLDER_KEY):
        get_shared_folder(cluster_session)
