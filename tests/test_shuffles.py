"""Test shuffle volume and edge-case results with auto-broadcast disabled. All data is synthetic."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame

from tests.support import (
    row_multiset,
    configured,
    make_df,
    get_physical_plan,
    get_shuffle_row_counts,
    table,
)
from weirhouse import Catalog, Directory, Settings
from weirhouse.access.guard import HIGH_FAN_OUT_THRESHOLD, check_sessions
from weirhouse.ledger.counts import compute_count_variances
from weirhouse.operators import joins
from weirhouse.streaming.access import CallAuditJob

MOVES_SCHEMA = "move_id long, site_no int, sku string, move_date date, quantity int"
CALLS_SCHEMA = (
    "call_id long, session_id long, called_at timestamp_ntz, call_kind string"
)
DECISIONS_SCHEMA = "session_id long, user_name string, allowed boolean, reason string"
NOON = datetime(2024, 6, 1, 12)


@pytest.fixture(autouse=True)
def no_broadcasts(spark):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


def may_date(day: int) -> date:
    return date(2024, 5, day)


def make_count_lines_df(spark, *texts: str | None) -> DataFrame:
    lines = [
        ("counts.csv", line_no, NOON, text) for line_no, text in enumerate(texts, 1)
    ]
    return table(spark, "lake_lines", lines)


def make_directory(spark, groups: list[tuple], members: list[tuple]) -> Directory:
    entries = table(
        spark, "directory_entries", [(key, "group", name) for key, name in groups]
    )
    return Directory(entries, table(spark, "group_members", members))


def make_catalog(spark, *grants: tuple[str, str | None]) -> Catalog:
    """Build a catalog with a separate principal and schema ID for each (group, schema) grant."""
    permissions = [
        (3, "SCHEMA", i, 0, i, 1, "SELECT", "GRANT") for i in range(len(grants))
    ]
    return Catalog(
        table(spark, "db_permissions", permissions),
        table(spark, "db_principals", enumerate(group for group, _ in grants)),
        table(spark, "db_schemas", enumerate(schema for _, schema in grants)),
    )


def make_sessions_df(spark, requests: list[tuple]) -> DataFrame:
    """Create one session for each (user name, group name) pair."""
    return table(
        spark, "access_sessions", [(i, NOON, *pair) for i, pair in enumerate(requests)]
    )


def test_counts_and_moves_of_uncounted_skus_are_shuffled_once(spark):
    moves = [(i, 1, f"A{i % 100}", may_date(1 + i // 100), 2) for i in range(1000)]
    actual = compute_count_variances(
        make_count_lines_df(spark, "1;A7;2024-05-03;5;"),
        make_df(spark, MOVES_SCHEMA, moves),
    )
    assert sum(get_shuffle_row_counts(actual, "sku")) < 1.1 * len(moves)
    assert len(get_shuffle_row_counts(actual, "line")) == 1
    assert row_multiset(actual) == row_multiset(
        [(1, "A7", may_date(3), 5, 6, -1, None)]
    )


def test_count_variances_handle_null_duplicate_and_missing_rows(spark):
    texts = [
        "1;A;2024-05-02;1;9",
        "1;A;2024-05-02;8;0.5",
        "1;A;2024-05-01;0;",
        None,
        "",
        "1;;",
    ]
    lines = make_count_lines_df(spark, *texts, "1;A;2024-05-09;0;", "2;A;2024-05-02;4;")
    moves = [
        *[(1, 1, "A", may_date(2), 3)] * 2,
        (2, 1, "A", may_date(2), 3),
        (2, 1, "A", may_date(3), 10),
        (3, None, "A", may_date(1), 100),
        (4, 1, None, may_date(1), 100),
        (5, 1, "A", None, 100),
        (6, 1, "A ", may_date(1), 100),
        (7, 2, "A", may_date(1), None),
    ]
    ledger = make_df(spark, MOVES_SCHEMA, moves)
    assert row_multiset(
        compute_count_variances(lines.union(lines), ledger)
    ) == row_multiset(
        [
            (1, "A", may_date(1), 0, 0, 0, None),
            (1, "A", may_date(2), 8, 6, 2, Decimal(1)),
            (1, "A", may_date(9), 0, 16, -16, None),
            (2, "A", may_date(2), 4, 0, 4, None),
        ]
    )
    assert row_multiset(
        compute_count_variances(lines, ledger.limit(0)).select("book_quantity")
    ) == row_multiset([(0,)] * 4)
    assert compute_count_variances(make_count_lines_df(spark), ledger).isEmpty()


@pytest.mark.parametrize(
    ("size", "join"), [(20, "ShuffledHashJoin"), (21, "SortMergeJoin")]
)
def test_uses_hash_join_only_for_small_lookup_partitions(
    spark, monkeypatch, size, join
):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 10)
    with configured(spark, {"spark.sql.shuffle.partitions": 2}):
        lookup = joins.hint_hash_join_if_fits(spark.range(size))
        assert join in get_physical_plan(
            joins.skew_join(spark.range(99), lookup, "id", "left_semi")
        )


def test_audited_calls_are_not_reshuffled_before_write(spark, tmp_path):
    job = CallAuditJob(
        spark,
        str(tmp_path),
        make_df(spark, DECISIONS_SCHEMA, [(1, "ana", True, "direct")]),
    )
    with patch.object(job.audit, "append", wraps=job.audit.append) as append_spy:
        job.take(
            make_df(
                spark, CALLS_SCHEMA, [(i, 1, NOON, "mount") for i in range(50)] * 2
            ),
            0,
        )
    assert get_shuffle_row_counts(append_spy.call_args.args[0], "reason") == [1]


def test_call_audit_handles_null_duplicate_and_missing_rows(spark, tmp_path):
    allowed = ("ana", True, "direct")
    denied = (None, False, "not_member")
    sessions = make_df(
        spark,
        DECISIONS_SCHEMA,
        [(1, *allowed), (2, *allowed), (2, *denied), (None, *allowed)] * 2,
    )
    initial = [(1, 1, NOON, "mount"), (2, 2, NOON, None), (3, None, NOON, "")]
    incomplete = [(5, 1, None, "mount"), (None, 1, NOON, "mount")]
    job = CallAuditJob(spark, str(tmp_path), sessions)
    for batch_id, calls in enumerate(
        [initial + incomplete, [], [*initial, (4, 9, NOON, "mount")]]
    ):
        job.take(make_df(spark, CALLS_SCHEMA, calls * 2), batch_id)
    assert row_multiset(job.result()) == row_multiset(
        [
            (1, NOON, "mount", *allowed),
            (2, NOON, None, *allowed),
            (2, NOON, None, *denied),
            (3, NOON, "", None, False, "no_session"),
            (4, NOON, "mount", None, False, "no_session"),
            (5, None, "mount", *allowed),
            (None, NOON, "mount", *allowed),
        ]
    )


def test_check_sessions_shuffles_only_relevant_routes(spark):
    members = [("a", "u0", "user", "user0"), ("other", "team", "group", None)]
    sessions = make_sessions_df(spark, [(f"user{i}", "APP_A") for i in range(100)])
    actual = check_sessions(
        sessions, make_directory(spark, [("a", "APP_A")], members), Settings()
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        assert sorted(get_shuffle_row_counts(actual, "route")) == [100, 100, 200]
        assert sorted(get_shuffle_row_counts(actual, "mail")) == [
            100,
            100,
            100,
            100,
            200,
        ]
        assert get_shuffle_row_counts(actual, "user_name") == []


def test_check_sessions_handles_null_duplicate_and_missing_rows(spark):
    groups = [
        ("a", "APP_A"),
        ("empty", "APP_EMPTY"),
        (None, "APP_NO_ID"),
        ("wide", "APP_WIDE"),
    ]
    members = [
        ("a", None, "group", None),
        ("a", "u0", "user", None),
        ("a", "u1", "user", ""),
        (None, "u2", "user", "eve"),
        ("team", "u3", "user", "ben"),
        (Settings().admin_group_id, "c1", "orgContact", "root"),
        *[("wide", "team", "group", None)] * HIGH_FAN_OUT_THRESHOLD,
    ]
    expected = {
        **{(user, name): "not_member" for user in (None, "eve") for _, name in groups},
        **{("root", name): "admin" for _, name in groups},
        ("", "APP_A"): "direct",
        ("ben", "APP_WIDE"): "nested",
        ("ben", None): "no_group",
        (None, None): "no_group",
    }
    sessions = make_sessions_df(spark, [*expected])
    directory = make_directory(spark, groups, members * 2)
    actual = check_sessions(sessions.union(sessions), directory, Settings())
    assert actual.columns == [*sessions.columns[:-1], "reason", "allowed"]
    assert row_multiset(
        actual.select("user_name", "group_name", "reason")
    ) == row_multiset([(*request, reason) for request, reason in expected.items()] * 2)
