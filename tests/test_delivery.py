"""Test batch delivery of exports, each to its own directory."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from unittest.mock import patch

import pytest
from py4j.protocol import Py4JJavaError

from tests.support import row_multiset, configured, get_parquet_mtimes, table
from weirhouse import Lake
from weirhouse.sinks.delivery import ExportDelivery
from weirhouse.workspace import Folder, literal_path

BOOKED_AT = datetime(2024, 3, 31, 2, 30)
VALUES = (7, "é", None, date(1, 1, 1), BOOKED_AT, -1, Decimal("-0.0001"), "", b"\xff")


def make_moves_df(spark, object_ids):
    return table(
        spark,
        "stock_moves",
        [(move_id, object_id, *VALUES) for move_id, object_id in enumerate(object_ids)],
    )


@pytest.fixture
def top(tmp_path):
    return tmp_path / "the lake/lakeuat/lakeuat"


@pytest.fixture
def deliver(spark, tmp_path):
    """Export tables numbered from 0 to ``<id>/a %20[b]``, using each table ID as its call ID."""

    def run_delivery(run_name, num_tables, moves_df):
        requests_df = spark.range(num_tables).selectExpr(
            *[
                f"id AS {name}"
                for name in ("call_id", "called_at", "object_id", "table_name")
            ],
            *[f"date(NULL) AS {name}" for name in ("first_day", "last_day")],
            *("'allowed' AS verdict", "'ok' AS status", "'UAT' AS target_env"),
            *("'core' AS schema_name", "'move_date' AS date_var"),
            "concat(id, '/a %20[b]') AS target_path",
        )
        lake = Lake(spark, str(tmp_path / "the lake"))
        delivery = ExportDelivery(spark, str(tmp_path / run_name), lake)
        delivery.run(requests_df, moves_df, ["move_date"])
        return delivery.read(moves_df.schema)

    return run_delivery


def test_driver_filesystem_calls_do_not_grow_with_export_count(spark, deliver):
    call_counts = []
    for num_tables in (2, 40):
        moves_df = make_moves_df(spark, range(0, num_tables, 2))
        with patch.object(
            Folder, "_at", autospec=True, side_effect=Folder._at
        ) as path_lookup_spy:
            assert row_multiset(
                deliver(str(num_tables), num_tables, moves_df)
            ) == row_multiset(moves_df.select("*", "object_id"))
        call_counts.append(path_lookup_spy.call_count)
    assert call_counts[0] == call_counts[1]


@pytest.mark.parametrize("mounted", [True, False])
def test_target_contains_latest_export_as_plain_parquet(
    spark, deliver, top, monkeypatch, mounted
):
    if not mounted:
        monkeypatch.setattr(Folder, "mounted_path", lambda _: None)
    deliver("first", 2, make_moves_df(spark, [0, 1]))
    moves_df = make_moves_df(spark, [1]).union(make_moves_df(spark, [1, 1]))
    assert row_multiset(deliver("second", 2, moves_df)) == row_multiset(
        moves_df.select("*", "object_id")
    )
    for object_id in (0, 1):
        exported_df = spark.read.parquet(literal_path(f"{top}/{object_id}/a %20[b]"))
        assert exported_df.schema == moves_df.schema and row_multiset(
            exported_df
        ) == row_multiset(moves_df.filter(f"object_id = {object_id}"))
    assert len(list(top.glob("_delivery-*/superseded/*/*.parquet"))) == 2


def test_large_export_is_written_by_multiple_tasks(spark, deliver, top):
    moves_df = make_moves_df(spark, [0] * 5000 + [1]).repartition(4)
    small_partition_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.execution.arrow.maxRecordsPerBatch": 300,
    }
    with configured(spark, small_partition_conf):
        assert row_multiset(deliver("first", 2, moves_df)) == row_multiset(
            moves_df.select("*", "object_id")
        )
    assert len(get_parquet_mtimes(top / "0")) > 1


def test_delivery_resumes_after_rename_failure(spark, deliver, top):
    moves_df = make_moves_df(spark, range(20))
    conflicting_file = top / "7"
    top.mkdir(parents=True)
    conflicting_file.touch()
    with pytest.raises(Py4JJavaError, match="FileExistsError"):
        deliver("first", 20, moves_df)
    conflicting_file.unlink()
    assert row_multiset(deliver("first", 20, moves_df)) == row_multiset(
        moves_df.select("*", "object_id")
    )
    assert len(get_parquet_mtimes(top / "7")) == 1 and not list(
        top.glob("_delivery-*/superseded")
    )
