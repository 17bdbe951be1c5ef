"""Tests for warehouse reads and writes, using embedded in-memory Derby as the SQL database."""

from __future__ import annotations
from decimal import Decimal
from uuid import uuid4

import pytest

from tests.support import row_multiset, get_parquet_mtimes, make_df
from weirhouse import TableNotFound
from weirhouse.warehouses import ConnectorWarehouse, ParquetWarehouse
from weirhouse.workspace import get_scratch_folder

TYPES = ["SMALLINT", "VARCHAR(4)", "DECIMAL(4,1)"]
EXISTING_ROW = (1, "old", Decimal("1.5"))


@pytest.fixture
def url() -> str:
    return f"jdbc:derby:memory:{uuid4().hex};create=true"


@pytest.fixture(params=["parquet", "jdbc"])
def warehouse(request, spark, tmp_path, jdbc, items):
    """Return each warehouse backend with a typed ``items`` table containing ``EXISTING_ROW``."""
    store = (
        jdbc
        if request.param == "jdbc"
        else ParquetWarehouse(spark, str(tmp_path / "store"))
    )
    store.write(items(EXISTING_ROW), "items", column_types=TYPES)
    return store


@pytest.fixture
def items(spark):
    return lambda *rows: make_df(
        spark, "item bigint, code string, price decimal(18,4)", rows
    )


def test_bulk_write_cleans_up_staging_folder(spark, connection, items):
    mtimes_before = get_parquet_mtimes(get_scratch_folder(spark))
    connection.write_staged(items(EXISTING_ROW), "items")
    assert get_parquet_mtimes(get_scratch_folder(spark)) == mtimes_before
    assert row_multiset(connection.read("SELECT * FROM items")) == row_multiset(
        [EXISTING_ROW]
    )


def test_connector_options_are_passed_per_call(spark, url):
    connector = ConnectorWarehouse(spark, "jdbc", {"url": url})
    for mode in ("overwrite", "overwrite", "append"):
        connector.write(make_df(spark, "N int", [(1,), (2,)]), "numbers", mode)
    assert row_multiset(connector.read_table("numbers")) == row_multiset(
        [(1,), (1,), (2,), (2,)]
    )
    assert row_multiset(
        connector.read_query("SELECT sum(N) AS S FROM numbers")
    ) == row_multiset([(6,)])
    assert url not in spark.conf.getAll.values()


def test_connector_delete_rewrites_remaining_rows(spark, url):
    connector = ConnectorWarehouse(spark, "jdbc", {"url": url})
    connector.write(make_df(spark, "item int", [(1,), (2,), (None,)]), "items")
    assert connector.delete("items", "item = 2") == 1
    assert row_multiset(connector.read_table("items")) == row_multiset([(1,), (None,)])


@pytest.fixture
def named(spark, tmp_path) -> ParquetWarehouse:
    """Return database DWH (default schema ``core``) with ``core.moves`` and ``other.moves``."""
    store = ParquetWarehouse(spark, str(tmp_path / "DWH"), "core")
    for sku, schema in enumerate(["core", "other"], 1):
        store.write(make_df(spark, "sku int", [(sku,)]), f"{schema}.moves")
    return store


def test_table_name_resolution_follows_sql_rules(named):
    expected = {
        "SELECT moves.sku FROM other.moves": 2,
        "SELECT m.sku /* 😀 {x} FROM none */ FROM DWH.[other].[Moves] m": 2,
        "SELECT no FROM moves AS m (no)": 1,
        "SELECT a.sku + b.sku FROM moves a, other.moves b": 3,
        "SELECT (SELECT max(sku) FROM other.moves) AS moves FROM moves": 2,
        "WITH moves AS (SELECT sku + 10 AS sku FROM moves) SELECT sku FROM moves": 11,
        "WITH RECURSIVE r AS (TABLE moves UNION ALL SELECT sku + 1 FROM r WHERE sku < 4)"
        " SELECT max(sku) FROM r": 4,
        "SELECT array(5, 6)[sku] FROM moves, range(1), VALUES (1)": 6,
    }
    assert {query: named.read_query(query).first()[0] for query in expected} == expected


def test_columns_can_be_qualified_with_schema_and_database(named):
    expected = {
        "SELECT other.moves.sku FROM other.moves": 2,
        "SELECT core.moves.* FROM moves WHERE moves.sku = 1": 1,
        "SELECT sum(dwh.[Other].[Moves].[sku]) FROM other.moves GROUP BY other.moves.sku": 2,
        "SELECT core.moves.sku * 10 + other.moves.sku FROM core.moves JOIN other.moves"
        " ON core.moves.sku < other.moves.sku ORDER BY other.moves.sku": 12,
        "SELECT sku FROM other.moves"
        " WHERE EXISTS (SELECT 1 FROM moves m WHERE m.sku < other.moves.sku)": 2,
        "WITH w AS (SELECT other.moves.sku FROM other.moves) SELECT sku FROM w": 2,
        "SELECT a.b.sku FROM (SELECT struct(sku) AS b FROM moves) a": 1,
        "SELECT 'core.moves.sku' FROM moves": "core.moves.sku",
    }
    assert {query: named.read_query(query).first()[0] for query in expected} == expected


def test_query_cannot_access_temp_views_or_files(spark, named):
    spark.range(1).createOrReplaceTempView("outsider")
    (folder,) = named.table("moves").folders()
    for source in (
        "outsider",
        "IDENTIFIER('out' || 'sider')",
        "(WITH outsider AS (SELECT 1) TABLE outsider) a, outsider",
        "moves WHERE EXISTS (TABLE outsider)",
        f"parquet.`{folder}`",
        "elsewhere.core.moves",
    ):
        with pytest.raises(TableNotFound):
            named.read_query(f"SELECT * FROM {source}")
