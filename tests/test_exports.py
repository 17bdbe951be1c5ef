"""Test export authorization (group, schema and environment checks) and export output."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

import pytest

from tests.support import row_multiset, get_final_plan, make_df, table
from weirhouse import AccessDenied, Catalog, Connection, DateWindow, Stores
from weirhouse.plans.inputs import TRUSTED

TIMESTAMPS = {
    1: datetime(2023, 12, 31, 23, 59, 59, 999999),
    2: datetime(2024, 1, 1),
    3: datetime(2024, 1, 31, 23, 59, 59, 999999),
    4: datetime(2024, 2, 1),
    5: None,
}
PERMISSIONS_BY_SCHEMA = {
    "core_hist": [("SELECT", "GRANT"), ("CONTROL", "DENY")],
    "core": [("INSERT", "GRANT")],
    "delegated": [("SELECT", "GRANT_WITH_GRANT_OPTION")],
}


@pytest.fixture
def connect(spark, tmp_path):
    """Return a connection factory whose catalog assigns ``PERMISSIONS_BY_SCHEMA`` to APP_CORE."""
    permissions = [
        (3, "SCHEMA", schema_id, 0, 7, 1, *permission)
        for schema_id, schema_permissions in enumerate(PERMISSIONS_BY_SCHEMA.values())
        for permission in schema_permissions
    ]
    catalog = Catalog(
        table(spark, "db_permissions", permissions),
        table(spark, "db_principals", [(7, "APP_CORE")]),
        table(spark, "db_schemas", enumerate(PERMISSIONS_BY_SCHEMA)),
    )
    stores = Stores.in_folder(spark, str(tmp_path))

    def open_connection(**caller_overrides):
        return Connection(
            spark, replace(TRUSTED, **caller_overrides), stores, catalog=catalog
        )

    moves_df = make_df(spark, "no int, booked_at timestamp_ntz", TIMESTAMPS.items())
    open_connection().write(moves_df, "core_hist.moves")
    return open_connection


@pytest.mark.parametrize(
    ("caller", "schema", "gate"),
    [
        ({"pre_authorized": False}, "core", "group"),
        ({}, "core", "schema"),
        ({}, "delegated", "schema"),
        ({"resource_group": "rg-pro"}, "core_hist", "schema"),
        ({}, "core_hist", "environment"),
    ],
)
def test_first_failed_authorization_check_is_reported(
    connect, tmp_path, caller, schema, gate
):
    with pytest.raises(AccessDenied) as exc_info:
        connect(**caller).export(schema, "moves", "out", "PRO")
    assert exc_info.value.gate == gate
    assert not (tmp_path / "lake").exists()


def test_admin_group_can_export_any_table_to_any_environment(spark, connect, tmp_path):
    receipt = connect(group_name="APP_ADMIN").export(
        "core_hist", "moves", "out/all", "PRO"
    )
    assert (receipt.table, receipt.environment, receipt.row_count) == (
        "core_hist.moves",
        "PRO",
        5,
    )
    assert receipt.location == f"{tmp_path}/lake/lakepro/lakepro/out/all"
    assert row_multiset(spark.read.parquet(receipt.location)) == row_multiset(
        TIMESTAMPS.items()
    )


def test_export_overwrites_target_with_inclusive_date_window(spark, connect):
    expected_ids_by_range = {
        (None, None): [1, 2, 3, 4, 5],
        ("2024-01-01", "2024-01-31"): [2, 3],
        ("2024-01-01", None): [2, 3, 4],
        (None, "2024-01-31"): [1, 2, 3],
        ("2024-02-01", "2024-01-01"): [],
    }
    for date_range, expected_ids in expected_ids_by_range.items():
        window = DateWindow("booked_at", *date_range)
        receipt = connect().export("core_hist", "moves", "out", window=window)
        exported_df = spark.read.parquet(receipt.location)
        assert sorted(row.no for row in exported_df.collect()) == expected_ids
        assert (receipt.environment, receipt.row_count) == ("UAT", len(expected_ids))


def test_date_window_filter_is_pushed_down(connect):
    moves_df = connect().read("SELECT * FROM core_hist.moves")
    plan = get_final_plan(DateWindow("booked_at", None, "2024-01-31").select(moves_df))
    assert "LessThan(booked_at,2024-02-01T00:00)" in plan


@pytest.mark.parametrize(
    "window", [(None, "2024-01-01"), ("day", "2024-1-1"), ("day", None, "2023-02-29")]
)
def test_date_window_requires_column_and_valid_dates(window):
    with pytest.raises(ValueError):
        DateWindow(*window)


# Synthetic SQL injection and path traversal attempts to bypass authorization.
@pytest.mark.parametrize(
    ("name", "location"),
    [
        ("moves UNION SELECT * FROM core.moves", "out"),
        ("moves", "../../lakepro/lakepro/out"),
    ],
)
def test_export_rejects_sql_injection_and_path_traversal(
    connect, tmp_path, name, location
):
    with pytest.raises(ValueError, match="plain names|upwards"):
        connect().export("core_hist", name, location)
    assert not (tmp_path / "lake").exists()
