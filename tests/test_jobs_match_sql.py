"""Compare each SQL-expressible job to its reference SQL on typical, edge-case and empty tables."""

from __future__ import annotations

import re

import pytest

from tests.support import assert_matches_sql, database, get_physical_plan
from weirhouse.plans import (
    access_sql,
    activity_sql,
    exports_sql,
    grants_sql,
    loads_sql,
    reads_sql,
    streams_sql,
    writes_sql,
)
from weirhouse.plans.registry import get_all_jobs

JOBS = get_all_jobs()
MODULES = [access_sql, activity_sql, exports_sql, grants_sql]
MODULES += [loads_sql, reads_sql, streams_sql, writes_sql]
STATEMENTS = {
    name.lower(): statement
    for module in MODULES
    for name, statement in vars(module).items()
    if name.lower() in JOBS
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(spark, data_dir, name):
    result_df = JOBS[name](spark, data_dir)
    assert_matches_sql(result_df, STATEMENTS[name], data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(result_df)
    )


def test_every_reference_query_returns_rows_on_edge_case_tables(odd_dir):
    db = database(odd_dir)
    assert [
        name for name, sql in STATEMENTS.items() if not db.sql(sql).fetchall()
    ] == []


def test_only_estimates_models_and_generated_names_lack_reference_sql():
    assert JOBS.keys() - STATEMENTS.keys() == {
        "approx_schema_users",
        "balanced_read_bounds",
        "call_duration_percentiles",
        "call_timeout_model",
        "mount_requests",
        "role_mining",
        "unusual_sessions",
        "write_duration_model",
    }
