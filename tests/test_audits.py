"""Test the audit jobs on small synthetic datasets against hand-computed results."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql.types import StructType

from tests.odd_tables import write_tables
from tests.support import row_multiset
from weirhouse.plans import activity, exports, grants
from weirhouse.sources.tables import TABLE_SCHEMAS
from weirhouse.warehouses.slices import build_range_predicates

NOON = datetime(2024, 5, 6, 12)
DBO, CORE, ROLE, OUTER_ROLE, GONE = 1, 2, 3, 4, 99
BASE_TABLES = {
    "directory_entries": [("g", "group", "APP_CORE")],
    "group_members": [("g", "u", "user", "ana")],
    "access_sessions": [
        (1, NOON, "ana", "APP_CORE", "rg-uat"),
        (2, NOON, "eve", "APP_CORE", "rg-uat"),
        (3, NOON, "ana", "APP_CORE", "rg-pro"),
    ],
    "db_principals": [
        (DBO, "dbo"),
        (CORE, "APP_CORE"),
        (ROLE, "readers"),
        (OUTER_ROLE, "all"),
    ],
    "db_schemas": [(1, "core", DBO), (2, "hr", DBO), (3, "own", CORE)],
    "db_objects": [
        *[(10, 1, "a"), (11, 1, "b")],
        *[(20, 2, "a"), (21, 2, "b"), (22, 2, "c")],
        (30, 3, "a"),
    ],
}


def after_noon(seconds: int) -> datetime:
    return NOON + timedelta(seconds=seconds)


def make_permission(
    perm_class, major_id, state="GRANT", column_no=0, grantee=CORE, grantor=DBO
) -> tuple:
    return perm_class, "SCHEMA", major_id, column_no, grantee, grantor, "SELECT", state


@pytest.fixture
def audit(spark, tmp_path):
    """Run a job on ``BASE_TABLES`` plus any extra tables, assigning call IDs from 1."""

    def run_audit(job, *calls, **tables):
        call_defaults = {"session_id": 1, "called_at": NOON, "call_kind": "direct_read"}
        records_by_table = {
            name: [
                dict(zip(StructType.fromDDL(TABLE_SCHEMAS[name]).names, row))
                for row in rows
            ]
            for name, rows in (BASE_TABLES | tables).items()
        }
        call_records = [
            call_defaults | call | {"call_id": call_id}
            for call_id, call in enumerate(calls, 1)
        ]
        return job(
            spark,
            write_tables(
                tmp_path, records_by_table | {"access_calls": call_records * 2}
            ),
        )

    return run_audit


def test_read_entitlements(audit):
    expected = {
        "core.a": "granted",
        "core.b": "denied",
        "hr.a": "some_columns",
        "hr.b": "granted",
        "hr.c": "not_granted",
        "own.a": "owner",
        "hr.gone": "unknown_table",
    }
    result_df = audit(
        grants.read_entitlements,
        *[{"query_text": f"SELECT * FROM {table}"} for table in expected],
        {"query_text": "SELECT * FROM core.a", "session_id": 3},
        db_permissions=[
            make_permission(3, 1),
            make_permission(1, 11, "DENY", grantee=ROLE),
            make_permission(1, 20, column_no=2),
            make_permission(1, 21, grantee=OUTER_ROLE),
        ],
        db_role_members=[(ROLE, CORE), (OUTER_ROLE, ROLE), (ROLE, OUTER_ROLE)],
    )
    assert row_multiset(
        result_df.select("acting_group", "table_ref", "entitlement")
    ) == row_multiset(
        [("APP_CORE", *item) for item in expected.items()]
        + [("APP_ADMIN_PRO", "core.a", "unknown_principal")]
    )


def test_orphaned_permissions(audit):
    valid = [
        make_permission(0, 0),
        make_permission(1, 10),
        make_permission(3, 1),
        make_permission(4, ROLE),
    ]
    orphaned = [
        make_permission(1, 1),
        make_permission(3, 10),
        make_permission(3, 2, grantee=GONE),
        make_permission(3, 3, grantor=GONE),
    ]
    result_df = audit(grants.orphaned_permissions, db_permissions=valid + orphaned)
    assert row_multiset(
        result_df.select("perm_class", "major_id", "missing")
    ) == row_multiset(
        [(1, 1, "subject"), (3, 10, "subject"), (3, 2, "grantee"), (3, 3, "grantor")]
    )


def test_export_path_collisions(audit):
    def make_export_call(table, path, seconds, session_id=1):
        call = {
            "call_kind": "export",
            "called_at": after_noon(seconds),
            "session_id": session_id,
        }
        source = {"schema_name": "core", "table_name": table}
        return call | source | {"export_args": {"target_path": path}}

    result_df = audit(
        exports.export_path_collisions,
        *[
            make_export_call("a", "out/x", 1),
            make_export_call("b", "/out//x/", 3),
            make_export_call("a", "out/x", 2),
        ],
        *[
            make_export_call("a", "out/y", 1),
            make_export_call("a", "out/y", 2),
            make_export_call("b", "out/y", 3, session_id=2),
        ],
        db_permissions=[make_permission(3, 1)],
    )
    assert row_multiset(result_df) == row_multiset(
        [("UAT", "out/x", 2, 3, "core.b", after_noon(3))]
    )


def test_cross_environment_mounts(audit):
    def make_mount_call(session_id, account, path, seconds):
        mount_args = {"storage_account": account, "container": "raw", "lake_path": path}
        call = {
            "call_kind": "mount",
            "called_at": after_noon(seconds),
            "session_id": session_id,
        }
        return call | {"mount_args": mount_args}

    result_df = audit(
        activity.cross_environment_mounts,
        *[
            make_mount_call(1, "lakepro", "x", 1),
            make_mount_call(1, "lakepro", "x", 2),
            make_mount_call(1, "lakepro", "y", 3),
        ],
        *[
            make_mount_call(1, "lakeuat", "x", 4),
            make_mount_call(2, "lakepro", "x", 5),
            make_mount_call(3, "lakepro", "x", 6),
        ],
    )
    assert row_multiset(result_df) == row_multiset(
        [("ana", "UAT", "PRO", 3, 2, after_noon(3))]
    )


def test_predicate_coverage(audit):
    sites = [None, 1, 99, 100, 100, 200, 400]
    lost_and_surplus = {
        tuple(build_range_predicates("site_no", [100, 200])): (0, 0),
        tuple(build_range_predicates("site_no", [])): (0, 0),
        ("site_no < 100", "site_no >= 200"): (3, 0),
        (
            "site_no BETWEEN 1 AND 100",
            "(site_no=100 OR (site_no > 99 AND site_no <= 200))",
        ): (2, 2),
        ("site_no < 123456789012345678901234", "site_no IS NOT NULL"): (1, 6),
        ("(site_no < 5 OR site_no > 9) AND site_no > 1",): (None, None),
    }
    result_df = audit(
        activity.predicate_coverage,
        *[
            {"query_text": "SELECT * FROM core.a", "predicates": predicates}
            for predicates in lost_and_surplus
        ],
        {
            "query_text": "FROM core.a JOIN core.b JOIN no.such",
            "predicates": ["site_no = 1"],
        },
        stock_moves=[
            *[(move_id, 10, site) for move_id, site in enumerate(sites)],
            (50, 11, 1),
        ],
    )
    assert row_multiset(
        result_df.select("call_id", "table_ref", "lost_rows", "surplus_rows")
    ) == row_multiset(
        [
            (call_id, "core.a", *counts)
            for call_id, counts in enumerate(lost_and_surplus.values(), 1)
        ]
        + [(7, "core.a", 6, 0), (7, "core.b", 0, 0), (7, "no.such", None, None)]
    )


def test_overlapping_writes(audit):
    def make_write_call(start_seconds, duration_seconds, table="a", kind="bulk_write"):
        timing = {
            "called_at": after_noon(start_seconds),
            "duration_ms": 1000 * duration_seconds,
        }
        return timing | {"call_kind": kind, "schema_name": "core", "table_name": table}

    result_df = audit(
        activity.overlapping_writes,
        *[
            make_write_call(0, 10),
            make_write_call(2, 3),
            make_write_call(8, 4),
            make_write_call(12, 1),
        ],
        *[make_write_call(1, 5, table="b"), make_write_call(1, 5, kind="cloud_write")],
    )
    assert row_multiset(
        result_df.select("call_id", "running_call_id", "overlap_start", "overlap_end")
    ) == row_multiset(
        [(2, 1, after_noon(2), after_noon(5)), (3, 1, after_noon(8), after_noon(10))]
    )


def test_peak_connections(audit):
    def make_read_call(day, start_seconds, **partition_options):
        return {
            "called_at": after_noon(86_400 * day + start_seconds),
            "duration_ms": 10_000,
        } | partition_options

    result_df = audit(
        activity.peak_connections,
        make_read_call(0, 0, lower_bound=0, upper_bound=400, num_partitions=8),
        make_read_call(1, 0, lower_bound=0, upper_bound=2, num_partitions=8),
        *[
            make_read_call(2, 0, predicates=["a", "b", "c"]),
            make_read_call(2, 5, num_partitions=8),
            make_read_call(2, 10),
        ],
    )
    assert row_multiset(
        result_df.select("call_count", "peak_connections", "peak_at")
    ) == row_multiset(
        [
            (1, 8, after_noon(0)),
            (1, 2, after_noon(86_400)),
            (3, 4, after_noon(2 * 86_400 + 5)),
        ]
    )
