"""Test sketch-based approximations against exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

from tests.support import database
from weirhouse import StoredTable
from weirhouse.activity.usage import estimate_schema_users
from weirhouse.plans import activity, activity_sql, loads


def is_quantile(value, sorted_values: list, quantile: float, tolerance: float) -> bool:
    """Return whether ``value`` occurs at a relative rank within ``tolerance`` of ``quantile``."""
    lower_rank = bisect_left(sorted_values, value)
    upper_rank = bisect_right(sorted_values, value)
    size = len(sorted_values)
    return (
        lower_rank < upper_rank
        and lower_rank / size - tolerance <= quantile <= upper_rank / size + tolerance
    )


def test_user_estimates_are_within_tolerance(spark, data_dir):
    exact_counts = database(data_dir).sql(activity_sql.EXACT_SCHEMA_USERS).fetchall()
    rows = activity.approx_schema_users(spark, data_dir).collect()
    estimates = {(schema, period): estimate for schema, period, estimate in rows}
    assert len(rows) == len(exact_counts)
    for schema, period, user_count in exact_counts:
        assert abs(estimates[schema, period] - user_count) <= 0.03 * user_count


def test_user_estimates_are_within_tolerance_at_high_cardinality(spark):
    users_df = spark.range(200_000).selectExpr(
        "id AS session_id", "string(id) AS user_name"
    )
    calls_df = users_df.selectExpr(
        "session_id",
        "'core' AS schema_name",
        "make_date(2024, session_id % 2 + 1, 1) AS called_at",
    )
    exact_counts = {"2024-01": 100_000, "2024-02": 100_000, "all": 200_000}
    estimates = {
        row.period: row[2]
        for row in estimate_schema_users(calls_df, users_df).collect()
    }
    assert all(
        abs(estimates[period] / exact_counts[period] - 1) < 0.03
        for period in exact_counts
    )


def test_duration_percentiles_are_within_rank_tolerance(spark, data_dir):
    groups = database(data_dir).sql(
        f"""SELECT call_kind, date_trunc('month', called_at)::DATE, list_sort(list(duration_ms))
            FROM ({activity_sql.CALLS}) WHERE duration_ms IS NOT NULL GROUP BY ALL"""
    )
    durations = {
        (kind, month): sorted_durations
        for kind, month, sorted_durations in groups.fetchall()
    }
    rows = activity.call_duration_percentiles(spark, data_dir).collect()
    assert len(rows) == len(durations)
    for kind, month, count, *percentiles in rows:
        assert count == len(durations[kind, month]) and percentiles == sorted(
            percentiles
        )
        for value, quantile in zip(percentiles, (0.5, 0.95, 0.99), strict=True):
            assert is_quantile(value, durations[kind, month], quantile, 0.001)


def test_partition_bounds_are_balanced_and_predicates_match_each_row_once(
    spark, data_dir, tmp_path
):
    db = database(data_dir)
    timestamps = [
        booked_at
        for (booked_at,) in db.sql("SELECT booked_at FROM stock_moves").fetchall()
    ]
    timestamps.sort()
    bounds = sorted(
        loads.balanced_read_bounds(spark, data_dir, folder=str(tmp_path)).collect()
    )
    assert [index for index, _ in bounds] == (list(range(1, 32)) if timestamps else [])
    assert all(
        is_quantile(bound, timestamps, index / 32, 0.001) for index, bound in bounds
    )

    predicate_rows = (
        StoredTable(spark, str(tmp_path / "read_predicates")).read().collect()
    )
    match_count_expr = " + ".join(
        f"(({row.predicate}) IS TRUE)::INT" for row in predicate_rows
    )
    timestamps_sql = "SELECT booked_at FROM stock_moves UNION ALL SELECT NULL"
    assert db.sql(
        f"SELECT DISTINCT {match_count_expr} FROM ({timestamps_sql})"
    ).fetchall() == [(1,)]
