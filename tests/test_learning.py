"""Test the models on held-out calls, and role mining and anomaly detection on synthetic data."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta
from math import isfinite
from random import Random

import pytest

from tests.odd_tables import generate_edge_case_tables, write_tables
from tests.support import row_multiset, database, make_df, table
from weirhouse import StoredTable
from weirhouse.learning import anomalies, roles
from weirhouse.plans import access_sql, activity_sql, grants_sql, learning
from weirhouse.plans.inputs import LAST_QUARTER

CALLS_SQL = activity_sql.CALLS


def test_duration_model_beats_median_baseline(spark, medium_dir, tmp_path):
    db = database(medium_dir)
    predictions_df = learning.write_duration_model(
        spark, medium_dir, folder=str(tmp_path)
    )
    db.register("predicted", predictions_df.toArrow())
    ((model_error, baseline_error),) = db.sql(
        f"""SELECT avg(abs(ln(predicted_ms / duration_ms))), avg(abs(ln(usual / duration_ms)))
            FROM (SELECT * FROM ({CALLS_SQL}) WHERE duration_ms > 0)
            JOIN predicted USING (call_id, call_kind)
            JOIN (SELECT call_kind, median(duration_ms) AS usual FROM ({CALLS_SQL})
                  WHERE called_at < '{LAST_QUARTER}' AND duration_ms > 0
                  GROUP BY call_kind) USING (call_kind)"""
    ).fetchall()
    assert model_error < 0.8 * baseline_error

    (report,) = StoredTable(spark, str(tmp_path / "duration_models")).read().collect()
    assert report.model_error == pytest.approx(model_error)
    assert report.baseline_error == pytest.approx(baseline_error, rel=0.01)
    rescored_df = learning.write_duration_model(
        spark, medium_dir, saved_model=report.model_path
    )
    assert row_multiset(rescored_df) == row_multiset(predictions_df)


def test_timeout_model_ranks_risk_and_saved_model_reproduces_scores(
    spark, large_dir, tmp_path
):
    db = database(large_dir)
    predictions_df = learning.call_timeout_model(spark, large_dir, folder=str(tmp_path))
    db.register("predicted", predictions_df.toArrow())
    ((auc, bias),) = db.sql(
        f"""WITH known AS (SELECT risk, timed_out FROM ({CALLS_SQL}) JOIN predicted USING (call_id))
            SELECT avg((sign(failed.risk - passed.risk) + 1) / 2),
                   (SELECT avg(risk - timed_out::INT) FROM known)
            FROM known failed JOIN known passed ON failed.timed_out > passed.timed_out"""
    ).fetchall()
    assert auc > 0.7 and abs(bias) < 0.04

    (report,) = StoredTable(spark, str(tmp_path / "timeout_models")).read().collect()
    assert report.auc == pytest.approx(auc, abs=0.005) and report.iterations > 1
    rescored_df = learning.call_timeout_model(
        spark, large_dir, saved_model=report.model_path
    )
    assert row_multiset(rescored_df) == row_multiset(predictions_df)


@pytest.mark.parametrize(
    ("job", "kinds", "ceiling"),
    [
        (learning.write_duration_model, "_write", float("inf")),
        (learning.call_timeout_model, "", 1),
    ],
)
def test_scores_all_holdout_calls_without_label_leakage(
    spark, odd_dir, tmp_path, job, kinds, ceiling
):
    tables = generate_edge_case_tables()
    holdout_calls = [
        call for call in tables["access_calls"] if call["called_at"] >= LAST_QUARTER
    ]
    for call in holdout_calls:
        call.update(duration_ms=10**9, timed_out=True, logged_at=datetime(2030, 1, 1))
    scores, perturbed_scores = (
        job(spark, data_dir).drop("call_kind").collect()
        for data_dir in (odd_dir, write_tables(tmp_path, tables))
    )
    expected_ids = {
        call["call_id"] for call in holdout_calls if call["call_kind"].endswith(kinds)
    }
    assert sorted(call_id for call_id, _ in scores) == sorted(expected_ids)
    assert all(isfinite(score) and 0 < score <= ceiling for _, score in scores)
    assert dict(perturbed_scores) == pytest.approx(dict(scores), rel=1e-3)


@pytest.mark.parametrize(
    "job", [learning.write_duration_model, learning.call_timeout_model]
)
def test_scores_calls_with_empty_training_set(spark, odd_dir, job):
    scores = job(spark, odd_dir, cut_off=datetime(2000, 1, 1)).collect()
    assert scores and all(isfinite(score) and score > 0 for _, _, score in scores)


@pytest.mark.parametrize("job", [learning.role_mining, learning.unusual_sessions])
def test_empty_log_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_role_mining_recovers_synthetic_teams(spark):
    rng, teams = Random(0), "abc"
    usage = [
        (f"{team}{i}", f"APP_{team}{i % 4}", schema_name, rng.randrange(1, 6))
        for team in teams
        for i in range(12)
        for schema_name in ["core", *rng.sample([f"{team}_{j}" for j in range(4)], 3)]
    ]
    usage.append(("a0", "APP_b0", "b_0", 1))
    schema = (
        "user_name string, group_name string, schema_name string, session_count bigint"
    )
    steps = (
        roles.propose_roles(make_df(spark, schema, usage), "ROLE_").steps().collect()
    )

    teams_by_role = defaultdict(set)
    grants_by_role = defaultdict(set)
    for step in steps:
        if step.action == "add_member":
            teams_by_role[step.role_name].add(step.user_name[0])
        elif step.action == "grant_to_role":
            grants_by_role[step.role_name].add(step.schema_name)
    assert sorted(map(sorted, teams_by_role.values())) == [[team] for team in teams]
    for role, (team,) in teams_by_role.items():
        assert grants_by_role[role] == {"core", *[f"{team}_{j}" for j in range(4)]}
    assert [step[2:4] for step in steps if step.action == "grant_to_user"] == [
        ("a0", "b_0")
    ]


def test_proposed_roles_are_fewer_and_less_privileged_than_existing_groups(
    spark, medium_dir
):
    db = database(medium_dir)
    db.register("steps", learning.role_mining(spark, medium_dir).toArrow())
    ((role_count, group_count, avg_proposed, avg_current, duplicate_count),) = db.sql(
        """SELECT count(DISTINCT role_name),
                  (SELECT count(DISTINCT group_name) FROM access_sessions),
                  avg(grants_proposed), avg(grants_today), count(*) - count(DISTINCT user_name)
           FROM steps WHERE action = 'add_member'"""
    ).fetchall()
    assert (
        1 < role_count < group_count / 2
        and avg_proposed < avg_current
        and duplicate_count == 0
    )
    new_user_grants_sql = f"""
        SELECT user_name, schema_name FROM steps WHERE action = 'grant_to_user'
        EXCEPT SELECT user_name, schema_name FROM ({access_sql.CHECKED_SESSIONS})
               JOIN ({grants_sql.SCHEMA_GRANTS}) ON principal_name = acting_group
               WHERE reason IN ('direct', 'nested')"""
    assert db.sql(new_user_grants_sql).fetchall() == []

    uncovered_usage_sql = f"""
        SELECT user_name, unnest([lower(c.schema_name), mention.schema_name]) AS used
        FROM access_calls c JOIN access_sessions USING (session_id)
        LEFT JOIN ({activity_sql.QUERY_TABLE_REFS}) mention USING (call_id)
        WHERE call_kind NOT LIKE 'cloud%' AND user_name IS NOT NULL
        EXCEPT SELECT user_name, lower(schema_name) FROM steps
        EXCEPT SELECT member.user_name, lower(given.schema_name)
               FROM steps member JOIN steps given USING (role_name)
               WHERE member.action = 'add_member' AND given.action = 'grant_to_role'"""
    assert (
        db.sql(f"FROM ({uncovered_usage_sql}) WHERE used IS NOT NULL").fetchall() == []
    )


def test_label_propagation_runs_until_convergence(spark):
    # Edge weights are equal, so the smallest label propagates along the chain, one user per pass.
    schema = (
        "user_name string, group_name string, schema_name string, session_count bigint"
    )
    chain = [
        (f"u{i}", "APP", f"s{i + offset}", 1) for i in range(8) for offset in (0, 1)
    ]
    endpoints = [("first", "APP", "s0", 1), ("last", "APP", "s8", 1)]
    members_df = roles.propose_roles(
        make_df(spark, schema, chain + endpoints), "ROLE_"
    ).members
    assert members_df.select("role_name").distinct().collect() == [("ROLE_s0",)]


def test_injected_anomalies_rank_first_with_expected_reason(spark):
    baseline = [
        (user, hour, user, 100) for user, hour in (("day", 10), ("night", 2))
    ] * 30
    outliers = {
        "hour": ("day", 2, "day", 100),
        "schema": ("day", 10, "night", 100),
        "volume": ("night", 2, "night", 10**8),
    }
    sessions, calls = [], []
    for i, (user, hour, schema_name, row_count) in enumerate(
        [*outliers.values(), *baseline]
    ):
        opened_at = datetime(2024, 1, 1, hour) + timedelta(days=i)
        sessions.append((i, opened_at, user, "APP_A"))
        call = {"call_id": i, "session_id": i, "call_kind": "bulk_write"}
        calls.append(call | {"schema_name": schema_name, "input_rows": row_count + i})
    ranked_df = anomalies.rank_sessions(
        table(spark, "access_sessions", sessions), table(spark, "access_calls", calls)
    )
    top_sessions = (
        ranked_df.filter("rank_no <= 3").select("session_id", "main_reason").collect()
    )
    assert dict(top_sessions) == dict(enumerate(outliers))


def test_each_session_is_ranked_once_by_descending_score(spark, odd_dir):
    ranked = sorted(learning.unusual_sessions(spark, odd_dir).collect())
    ids = [
        session["session_id"]
        for session in generate_edge_case_tables()["access_sessions"]
    ]
    assert sorted(row.session_id for row in ranked) == ids
    assert [row.rank_no for row in ranked] == list(range(1, len(ids) + 1))
    scores = [row.score for row in ranked]
    assert all(map(isfinite, scores)) and scores == sorted(scores, reverse=True)
