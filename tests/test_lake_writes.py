"""Test plain Parquet directories: writes through mounts, export delivery and row archival."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime
from itertools import count
from unittest.mock import patch

import pytest

from tests.support import (
    Stopped,
    row_multiset,
    get_parquet_mtimes,
    make_df,
    run_with_injected_failures,
)
from weirhouse import (
    AccessDenied,
    Connection,
    ParquetFolder,
    Partitioning,
    Stores,
    TableNotFound,
    WriteConflict,
)
from weirhouse.plans.inputs import TRUSTED
from weirhouse.sinks.delivery import with_delivery_status
from weirhouse.workspace import Folder

JANUARY = (1, date(2024, 1, 31))
FEBRUARY = (2, date(2024, 2, 1))
UNDATED = (3, None)
BY_MONTH = Partitioning.by_month("day")
OLD_ROWS_PREDICATE = "day < '2024-02-01'"


@pytest.fixture
def dated(spark):
    return lambda *rows: make_df(spark, "no int, day date", rows)


@pytest.fixture
def trusted(spark, tmp_path, dated) -> Connection:
    connection = Connection(spark, TRUSTED, Stores.in_folder(spark, str(tmp_path)))
    connection.write(dated(JANUARY, JANUARY), "early")
    connection.write(dated(JANUARY, FEBRUARY, UNDATED), "mixed")
    return connection


def test_writes_through_mount_persist_after_unmount(spark, trusted, dated):
    lake = trusted.lake()
    storage_path = lake.address("account", "container", "top/moves")
    make_df(spark, "other string", [("layout",)]).write.parquet(storage_path)
    mount_point = trusted.mount("account", "container", "top")
    lake.write(dated(JANUARY), f"{mount_point}moves", partitioning=BY_MONTH)
    lake.write(
        dated(JANUARY, UNDATED),
        f"{mount_point}moves",
        append=True,
        partitioning=BY_MONTH,
    )
    trusted.unmount(mount_point)
    with pytest.raises(FileNotFoundError):
        lake.write(dated(FEBRUARY), f"{mount_point}moves")
    expected = [(*JANUARY, "2024-01"), (*JANUARY, "2024-01"), (*UNDATED, "none")]
    assert row_multiset(spark.read.parquet(storage_path)) == row_multiset(expected)


def test_rewrite_recovers_from_failure_at_any_rename(spark, tmp_path, dated):
    original_move = Folder.move_to
    for failure_index in count():
        folder = ParquetFolder(spark, f"{tmp_path}/{failure_index}/out", BY_MONTH)
        folder.overwrite(dated(JANUARY, FEBRUARY))
        original_files, move_counter = {
            file.name for file in get_parquet_mtimes(tmp_path)
        }, count()

        def move_or_fail(source, target):
            if next(move_counter) == failure_index:
                raise Stopped
            original_move(source, target)

        try:
            with patch.object(Folder, "move_to", move_or_fail):
                folder.rewrite(
                    folder.parts(), lambda _: dated(FEBRUARY, UNDATED), {"no": 2}
                )
        except Stopped:
            assert folder.notes() == {"no": 2}
        else:
            break
        assert row_multiset(
            spark.read.parquet(folder.path).drop("month")
        ) == row_multiset([FEBRUARY, UNDATED])
        assert original_files < {file.name for file in get_parquet_mtimes(tmp_path)}
    assert failure_index == 4


def test_later_delivery_supersedes_same_ancestor_and_descendant_paths(spark):
    expected = [
        ("UAT", "a/b", "superseded"),
        ("UAT", "/a/", "superseded"),
        ("UAT", "a/c/d", "delivered"),
        ("UAT", "a/cd", "delivered"),
        ("PRO", "a", "superseded"),
        ("PRO", "a", "delivered"),
        *[("UAT", path, "bad_target") for path in (None, "/", "a//c", "a/.", "a/c/..")],
        ("uat", "a", "bad_target"),
    ]
    schema = (
        "call_id bigint, called_at timestamp_ntz, target_env string, target_path string"
    )
    called_at = datetime(2024, 1, 1)
    calls_df = make_df(
        spark,
        schema,
        [(call_id, called_at, *row) for call_id, row in enumerate(expected)],
    )
    status_df = with_delivery_status(calls_df, ["UAT", "PRO"]).orderBy("call_id")
    assert status_df.select("target_env", "target_path", "status").collect() == expected


def test_retire_recovers_from_failures_and_is_idempotent(
    spark, tmp_path, trusted, dated
):
    def archive_old_rows():
        return trusted.retire(["early", "mixed"], OLD_ROWS_PREDICATE, "archive")

    archive = run_with_injected_failures(
        archive_old_rows, str(tmp_path), ("before", "after") * 2
    )
    mtimes_before = get_parquet_mtimes(tmp_path)
    archive_old_rows()
    assert get_parquet_mtimes(tmp_path) == mtimes_before
    for table, expected_count in {"early": 2, "mixed": 1}.items():
        archived_df = spark.read.parquet(f"{archive.path}/{table}").drop("retired")
        assert row_multiset(archived_df) == row_multiset([JANUARY] * expected_count)
    assert row_multiset(trusted.read("TABLE mixed")) == row_multiset(
        [FEBRUARY, UNDATED]
    )
    with pytest.raises(TableNotFound):
        trusted.read("TABLE early")
    assert trusted.write(dated(UNDATED), "early", "error")


def test_retire_deletes_nothing_on_archive_mismatch(trusted, dated):
    with patch.object(ParquetFolder, "read", return_value=dated(JANUARY)):
        with pytest.raises(WriteConflict):
            trusted.retire(["early"], OLD_ROWS_PREDICATE, "archive")
    assert trusted.read("TABLE early").count() == 2


@pytest.mark.parametrize(
    "attempt",
    [
        lambda connection, df: connection.delete("mixed", OLD_ROWS_PREDICATE),
        lambda connection, df: connection.replace_where(
            df, "mixed", OLD_ROWS_PREDICATE
        ),
        lambda connection, df: connection.retire(
            ["mixed"], OLD_ROWS_PREDICATE, "archive"
        ),
        lambda connection, df: connection.lake().write(df, "/mnt/x"),
    ],
    ids=["delete", "replace", "retire", "write"],
)
def test_unauthorized_caller_cannot_modify_data(
    spark, tmp_path, trusted, dated, attempt
):
    unauthorized_caller = replace(TRUSTED, pre_authorized=False)
    paths_before = set(tmp_path.rglob("*"))
    with pytest.raises(AccessDenied):
        attempt(
            Connection(
                spark, unauthorized_caller, Stores.in_folder(spark, str(tmp_path))
            ),
            dated(JANUARY),
        )
    assert set(tmp_path.rglob("*")) == paths_before
