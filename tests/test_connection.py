"""Test that a connection authorizes every operation and opens stores with the correct login."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.support import row_multiset, make_df
from weirhouse import AccessDenied, Caller, Connection, Stores, TableNotFound
from weirhouse.plans import exports, reads
from weirhouse.plans.inputs import TRUSTED
from weirhouse.warehouses import Login, ParquetWarehouse

UNAUTHORIZED_CALLER = Caller("stranger@corp.example", "APP_CORE", "rg-uat")
OPERATIONS = {
    "warehouse": (),
    "cloud": (),
    "lake": (),
    "read": ("SELECT 1",),
    "read_staged": ("SELECT 1",),
    "read_granted": ("t", None),
    "write": (None, "t"),
    "write_staged": (None, "t"),
    "delete": ("t", "true"),
    "replace_where": (None, "t", "true"),
    "retire": (["t"], "true", "archive"),
    "cloud_read": ("s", "t"),
    "cloud_write": ("s", "t", None),
    "copy_to_cloud": (["t"], "s", "progress"),
    "export": ("s", "t", "out"),
    "mount": ("lakeuat", "raw", "moves"),
    "unmount": ("/mnt/APP/a",),
}


@pytest.fixture
def stores() -> Mock:
    return Mock(spec=["warehouse", "cloud", "lake", "bulk"])


@pytest.mark.parametrize("operation", OPERATIONS)
def test_unauthorized_caller_cannot_access_stores(spark, stores, operation):
    with pytest.raises(AccessDenied, match="APP_CORE"):
        getattr(Connection(spark, UNAUTHORIZED_CALLER, stores), operation)(
            *OPERATIONS[operation]
        )
    assert stores.mock_calls == []


def test_authorization_cases_cover_all_operations():
    public_names = {name for name in vars(Connection) if not name.startswith("_")}
    assert public_names == {*OPERATIONS, "storage"}


@pytest.mark.parametrize(
    "job",
    [
        reads.read_query,
        reads.guarded_read,
        exports.export_date_window,
        exports.export_whole_table,
    ],
)
def test_unauthorized_job_logs_denial_and_returns_no_rows(spark, odd_dir, caplog, job):
    denied_df = job(spark, odd_dir, caller=UNAUTHORIZED_CALLER)
    assert denied_df.collect() == []
    assert "Access to group APP_CORE is refused" in caplog.text
    assert denied_df.dtypes == job(spark, odd_dir).dtypes


def test_cluster_in_unknown_environment_cannot_connect(spark, stores):
    with pytest.raises(ValueError, match="rg-lab"):
        Connection(spark, replace(TRUSTED, resource_group="rg-lab"), stores)


@pytest.mark.parametrize(
    ("resource_group", "login", "role", "account"),
    [
        ("rg-uat", "appspcore", "APP_CORE", "lakeuat"),
        ("rg-nft", "appspadmin", "APP_ADMIN_NFT", "lakenft"),
        ("rg-pro", "appspadmin", "APP_ADMIN_PRO", "lakepro"),
    ],
)
def test_environment_determines_login(
    spark, stores, resource_group, login, role, account
):
    connection = Connection(
        spark, replace(TRUSTED, resource_group=resource_group), stores
    )
    connection.warehouse()
    connection.cloud("marts")
    stores.warehouse.assert_called_once_with(Login(login, role, "DWH"))
    stores.cloud.assert_called_once_with(
        Login(login, role, "ANALYTICS", "marts", "GENERAL")
    )
    assert connection.storage()[1:] == (account, account)


def test_staged_transfers_use_bulk_store_when_available(spark, stores, tmp_path):
    stores.bulk.return_value = ParquetWarehouse(spark, str(tmp_path))
    connection = Connection(spark, TRUSTED, stores)
    connection.write_staged(make_df(spark, "no int", [(1,)]), "t")
    assert row_multiset(connection.read_staged("SELECT * FROM t")) == row_multiset(
        [(1,)]
    )
    stores.warehouse.assert_not_called()


def test_cloud_write_accepts_role_database_and_compute_overrides(spark, stores):
    overrides = {"role": "LOADER", "database": "RAW", "compute": "LARGE"}
    Connection(spark, TRUSTED, stores).cloud_write("marts", "t", None, **overrides)
    stores.cloud.assert_called_once_with(
        Login("appspcore", schema="marts", **overrides)
    )
    stores.cloud().write.assert_called_once_with(None, "t", "overwrite")


@pytest.mark.parametrize("subject", [{}, {"table": "t", "query": "SELECT 1"}])
def test_cloud_read_requires_either_table_or_query(connection, subject):
    with pytest.raises(ValueError, match="either"):
        connection.cloud_read("core", **subject)


def test_cloud_tables_are_namespaced_by_database_and_schema(spark, tmp_path):
    connection = Connection(spark, TRUSTED, Stores.in_folder(spark, str(tmp_path)))
    for i, (schema, database) in enumerate([("a", None), ("b", None), ("a", "RAW")]):
        connection.cloud_write(
            schema, "t", make_df(spark, "no int", [(i,)]), database=database
        )
    assert row_multiset(
        connection.cloud_read("a", "t", database="RAW")
    ) == row_multiset([(2,)])
    union_df = connection.cloud_read(
        "b", query="SELECT * FROM t UNION ALL SELECT no + 10 FROM a.t"
    )
    assert row_multiset(union_df) == row_multiset([(1,), (10,)])
    with pytest.raises(TableNotFound):
        connection.cloud_read("c", "t")


@pytest.mark.parametrize(
    ("layout", "complaint"),
    [("`ß` int, ss int", "collide"), ("tags array<int>", "nested")],
)
def test_copy_validates_all_tables_before_writing(
    spark, connection, odd_inputs, tmp_path, layout, complaint
):
    odd_inputs.warehouse().table("unfit").overwrite(make_df(spark, layout, []))
    with pytest.raises(ValueError, match=complaint):
        connection.copy_to_cloud(
            ["stock_moves", "unfit"], "LANDING", str(tmp_path / "progress")
        )
    assert not Path(odd_inputs.folder, "ANALYTICS").exists()
