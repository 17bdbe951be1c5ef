"""Test membership checks for a single caller and a sessions table. All users are fictional."""

from __future__ import annotations

import json
from dataclasses import asdict, replace

import pytest
from pyspark.sql.functions import col, inline

from tests.support import row_multiset, configured, make_df, get_physical_plan, table
from weirhouse import AccessDenied, Caller, Directory, Settings
from weirhouse.access.directory import resolve_connections
from weirhouse.access.guard import (
    HIGH_FAN_OUT_THRESHOLD,
    check_caller,
    check_sessions,
    require_admission,
)
from weirhouse.access.refusals import explain_denials
from weirhouse.functions.json_text import context_tags
from weirhouse.plans.access import access_check
from weirhouse.plans.activity import mount_requests
from weirhouse.plans.exports import export_decisions
from weirhouse.settings import SETTINGS_KEY

SETTINGS = Settings()
ADMIN_GROUP_ID = SETTINGS.admin_group_id

# Each case is (caller, expected decision reason, denial cause or None if allowed).
CASES = [
    (Caller("ana", "APP_A", "rg-uat"), "direct", None),
    (Caller("ben", "APP_A", "rg-uat"), "nested", None),
    (Caller("ben", "APP_WIDE", "rg-pro"), "nested", None),
    (Caller("everywhere", "APP_WIDE", "rg-nft"), "nested", None),
    (Caller("root", "APP_A", "rg-uat"), "admin", None),
    (Caller("root", "APP_ADMIN", "rg-pro"), "admin", None),
    (Caller("svc-runner", "APP_A", "rg-pro", "WORKFLOW"), "job", None),
    (Caller("eve", "APP_ADMIN", "rg-uat", pre_authorized=True), "pre_authorized", None),
    (Caller("root", "APP_ADMIN", "rg-uat"), "admin_in_uat", "admin_in_uat"),
    (Caller("eve", "APP_GONE", "rg-uat", pre_authorized=True), "no_group", "no_group"),
    (Caller("ben", "TEAM", "rg-uat"), "no_group", "no_group"),
    (Caller("ana", "app_a ", "rg-uat"), "no_group", "misspelt_group"),
    (Caller(" Ben", "APP_A", "rg-uat"), "not_member", "misspelt_user"),
    (Caller("cy", "APP_A", "rg-uat"), "not_member", "nested_too_deep"),
    (
        Caller("svc-runner", "APP_A", "rg-pro", "NOTEBOOK"),
        "not_member",
        "service_outside_job",
    ),
    (Caller(None, "APP_A", "rg-uat"), "not_member", "no_user"),
    (Caller("eve", "APP_A", "rg-pro", "WORKFLOW"), "not_member", "not_member"),
    (Caller("contact", "APP_A", "rg-uat"), "not_member", "not_member"),
    (Caller("namesake", "APP_A", "rg-uat"), "not_member", "not_member"),
    (Caller("ana", "APP_WIDE", "rg-uat"), "not_member", "not_member"),
]
CALLERS = [caller for caller, _, _ in CASES]


@pytest.fixture(scope="module")
def directory(spark) -> Directory:
    group_names = {
        "a1": "APP_A",
        "a2": "APP_A",
        "wide": "APP_WIDE",
        "team": "TEAM",
        ADMIN_GROUP_ID: "APP_ADMIN",
    }
    members = [
        ("a1", "u1", "user", "ana"),
        ("a1", "u0", "user", None),
        ("a1", "c1", "orgContact", "contact"),
        ("a1", "team", "group", None),
        ("a2", "u4", "user", "namesake"),
        ("team", "u2", "user", "ben"),
        ("team", "deep", "group", None),
        ("deep", "u3", "user", "cy"),
        (ADMIN_GROUP_ID, "c2", "orgContact", "root"),
        ("wide", "team", "group", None),
        *[("wide", f"child{i}", "group", None) for i in range(HIGH_FAN_OUT_THRESHOLD)],
        *[
            (f"child{i}", "u5", "user", "everywhere")
            for i in range(5, 3 * HIGH_FAN_OUT_THRESHOLD)
        ],
    ]
    entries_df = table(
        spark,
        "directory_entries",
        [(group_id, "group", group_names[group_id]) for group_id in group_names],
    )
    return Directory(entries_df, table(spark, "group_members", members))


@pytest.fixture(scope="module")
def sessions(spark):
    rows = [
        asdict(caller)
        | {
            "session_id": session_id,
            "context_json": json.dumps({"tags": {"jobType": caller.job_type}}),
        }
        for session_id, caller in enumerate(CALLERS)
    ]
    return table(spark, "access_sessions", rows)


@pytest.mark.parametrize(("caller", "reason"), [case[:2] for case in CASES])
def test_check_caller_returns_first_matching_reason(directory, caller, reason):
    assert check_caller(caller, directory, SETTINGS) == reason


def test_check_sessions_matches_single_caller_reasons(sessions, directory):
    checked_df = check_sessions(sessions, directory, SETTINGS)
    expected = [
        (session_id, reason, cause is None)
        for session_id, (_, reason, cause) in enumerate(CASES)
    ]
    assert row_multiset(
        checked_df.select("session_id", "reason", "allowed")
    ) == row_multiset(expected)


def test_explain_denials_reports_each_cause(sessions, directory):
    causes_df = explain_denials(
        check_sessions(sessions, directory, SETTINGS), directory, SETTINGS
    )
    expected = [
        (caller.user_name, caller.group_name, cause)
        for caller, _, cause in CASES
        if cause
    ]
    assert row_multiset(
        causes_df.select("user_name", "group_name", "cause")
    ) == row_multiset(expected)


def test_denial_message_includes_group_name(directory):
    with pytest.raises(AccessDenied, match="group APP_A .* not_member"):
        require_admission(Caller("eve", "APP_A", "rg-uat"), directory, SETTINGS)


def test_resolve_connections_matches_single_caller_resolution(sessions, directory):
    resolved_df = resolve_connections(sessions, directory.entries, SETTINGS)
    resolvers = (SETTINGS.environment, SETTINGS.acting_group, SETTINGS.login_name)
    expected = [
        (session_id, *[resolve(caller) for resolve in resolvers])
        for session_id, caller in enumerate(CALLERS)
    ]
    names_df = resolved_df.select(
        "session_id", "environment", "acting_group", "login_name"
    )
    assert row_multiset(names_df) == row_multiset(expected)


def test_admins_and_service_users_come_from_session_settings(spark, directory):
    overrides = json.dumps({"admin_group_id": "deep", "service_users": ["eve"]})
    with configured(spark, {SETTINGS_KEY: overrides}):
        settings = Settings.of(spark)
    workflow_caller = Caller(None, "APP_A", "rg-pro", "WORKFLOW")
    reasons = {
        user: check_caller(
            replace(workflow_caller, user_name=user), directory, settings
        )
        for user in ("cy", "eve", "svc-runner")
    }
    assert reasons == {"cy": "admin", "eve": "job", "svc-runner": "not_member"}


def test_context_with_trailing_data_yields_no_job_exemption_or_tags(spark, directory):
    # Synthetic injection attempts to close the JSON array the parser wraps around a context.
    suffixes = [',{"_end":true}] junk', "] junk", ",{}", " {}"]
    contexts = ['{"tags":{"jobType":"WORKFLOW"}}' + suffix for suffix in suffixes]
    caller_fields = asdict(Caller("svc-runner", "APP_A", "rg-pro"))
    rows = [caller_fields | {"context_json": context_json} for context_json in contexts]
    malformed_df = table(spark, "access_sessions", rows)
    reasons_df = check_sessions(malformed_df, directory, SETTINGS).select("reason")
    assert row_multiset(reasons_df) == row_multiset([("not_member",)] * len(contexts))
    assert malformed_df.select(inline(context_tags(col("context_json")))).isEmpty()


def test_numeric_tag_values_are_preserved_verbatim(spark):
    long_decimal = "12345678901234567890.123456789"
    values = {
        "a": long_decimal,
        "b": "1e999",
        "c": f'[-0.10,{{"1":{long_decimal}}},"\\"2,"]',
        "d": "true",
    }
    json_fields = ", ".join(f'"{name}": {value}' for name, value in values.items())
    valid_context = f'{{"tags": {{{json_fields}, "e": "7, 8"}}}}'
    invalid_tags = ['{"a": 01}', "{1: 2}"]
    contexts_df = make_df(
        spark,
        "text string",
        zip([valid_context, *[f'{{"tags": {tags}}}' for tags in invalid_tags]]),
    )
    tags_df = contexts_df.select(inline(context_tags(col("text"))))
    assert row_multiset(tags_df) == row_multiset([*values.items(), ("e", "7, 8")])


@pytest.mark.parametrize(
    ("job", "most_shuffles"),
    [(access_check, 13), (mount_requests, 16), (export_decisions, 23)],
)
def test_access_check_plan_limits_shuffles_and_scans(
    spark, odd_dir, job, most_shuffles
):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = get_physical_plan(job(spark, odd_dir))
    assert plan.count("Exchange hashpartitioning") <= most_shuffles
    assert plan.count("FileScan parquet [entry_id") == 1
