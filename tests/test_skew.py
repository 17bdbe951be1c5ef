"""Test that work stays balanced across tasks when one hot key holds a third of the rows."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tests.odd_tables import generate_edge_case_tables, write_rows
from tests.support import assert_matches_sql, configured, get_final_plan
from weirhouse import Partitioning, StoredTable
from weirhouse.operators.joins import skew_join
from weirhouse.operators.ordered import MIN_RANGE_ROWS_KEY, with_preceding_aggregates
from weirhouse.plans import access, activity, activity_sql, reads, reads_sql

# Scale Spark's broadcast and skew thresholds down so that small test data behaves like large data.
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
}
MAX_TASK_SHARE = 0.12


@pytest.fixture
def moves(spark):
    """Yield a skewed ledger where a third of the moves share an object ID, SKU and timestamp."""
    with configured(spark, LARGE_SCALE_CONF):
        yield spark.range(150_000, numPartitions=8).selectExpr(
            "xxhash64(id) AS move_id",
            "IF(id % 3 = 0, 0, id % 5000) AS object_id",
            "string(object_id) AS sku",
            "TIMESTAMP_NTZ '2024-01-01 00:00:00.000123' AS booked_at",
            "IF(id % 7 = 0, 100, 1) AS quantity",
            "CAST(1 AS DECIMAL(18, 4)) AS amount",
        )


def largest_task_share(
    df: DataFrame, task_id_expr: str = "spark_partition_id()"
) -> float:
    """Return the largest fraction of rows produced by one task, materializing all columns."""
    task_ids = df.withColumn("place", expr(task_id_expr)).toArrow()["place"]
    return max(task_ids.value_counts().field("counts").to_pylist()) / len(task_ids)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_splits_hot_key_unlike_plain_join(moves, how):
    counts_df = moves.groupBy("object_id").count()
    assert largest_task_share(moves.join(counts_df, "object_id", how)) > 1 / 3
    assert (
        largest_task_share(skew_join(moves, counts_df, "object_id", how))
        < MAX_TASK_SHARE
    )


@pytest.mark.parametrize("job", [access.access_check, access.connection_setup])
def test_recommended_config_splits_hot_key_missed_by_spark_defaults(
    spark, tmp_path, job
):
    spark.range(150_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS session_id",
        "IF(id % 3 = 0, 'svc-runner', string(id % 5000)) AS user_name",
        "'APP_' || user_name AS group_name",
        "'rg-uat' AS resource_group",
    ).write.parquet(str(tmp_path / "access_sessions.parquet"))
    tables = generate_edge_case_tables()
    tables["directory_entries"].append({"entry_type": "group", "display_name": "APP_1"})
    for name in ("directory_entries", "group_members"):
        write_rows(tmp_path / f"{name}.parquet", name, tables[name])

    with configured(spark, LARGE_SCALE_CONF | {"spark.sql.shuffle.partitions": 16}):
        assert largest_task_share(job(spark, str(tmp_path))) < 1 / 6
        with configured(
            spark, {"spark.sql.adaptive.skewJoin.skewedPartitionFactor": 5}
        ):
            assert largest_task_share(job(spark, str(tmp_path))) > 1 / 3


def test_preceding_aggregates_split_hot_key(moves):
    numbered_df = with_preceding_aggregates(
        moves, ["object_id"], ["booked_at", "move_id"], sums={"n": lit(1)}
    )
    assert largest_task_share(numbered_df) < MAX_TASK_SHARE
    assert (
        numbered_df.agg(F.max("n")).first()[0]
        == moves.filter("object_id = 0").count() - 1
    )


@pytest.mark.parametrize("job", [reads.query_running_balance, reads.cloud_read_query])
def test_sql_queries_split_hot_key(spark, moves, tmp_path, job):
    moves.write.parquet(str(tmp_path / "stock_moves.parquet"))
    assert largest_task_share(job(spark, str(tmp_path))) < MAX_TASK_SHARE


def test_skewed_partition_is_written_by_multiple_tasks(spark, moves, tmp_path):
    table = StoredTable(spark, str(tmp_path), Partitioning("bucket", "object_id % 16"))
    table.overwrite(moves)
    assert largest_task_share(table.read(), "input_file_name()") < MAX_TASK_SHARE


def test_top_n_applies_partial_limit_before_shuffle(spark, odd_dir):
    plan = get_final_plan(reads.query_top_skus(spark, odd_dir))
    assert "row_number(), 5, Partial" in plan


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (reads.query_running_balance, reads_sql.QUERY_RUNNING_BALANCE),
        (activity.mount_lifetimes, activity_sql.MOUNT_LIFETIMES),
        (activity.overlapping_writes, activity_sql.OVERLAPPING_WRITES),
        (activity.peak_connections, activity_sql.PEAK_CONNECTIONS),
    ],
    ids=["balances", "mounts", "writes", "connections"],
)
def test_tiny_range_partitions_do_not_change_results(spark, odd_dir, job, sql):
    with configured(spark, {MIN_RANGE_ROWS_KEY: 1, "spark.sql.shuffle.partitions": 24}):
        assert_matches_sql(job(spark, odd_dir), sql, odd_dir)
