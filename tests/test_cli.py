"""Test the command-line interface."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import datetime

import pytest

from tests.support import configured, make_df
from weirhouse import StoredTable
from weirhouse.cli import EXIT_ACCESS_DENIED, main, parse_options
from weirhouse.plans import access, exports, reads
from weirhouse.plans.registry import get_all_jobs
from weirhouse.settings import SETTINGS_KEY


def test_list_includes_every_job(capsys):
    assert main(["list"]) == 0
    listing = capsys.readouterr().out
    assert [name for name in get_all_jobs() if f"  {name} " not in listing] == []


def test_describe_shows_job_options(capsys):
    main(["describe", "similar_groups"])
    assert "--set threshold=...  (default: 0.8)" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("job", "assignment", "value"),
    [
        (access.dormant_members, "since=2024-06-01", datetime(2024, 6, 1)),
        (access.membership_refresh, "folder=/a=b", "/a=b"),
        (reads.read_by_predicates, 'predicates=["a = 1"]', ["a = 1"]),
        (
            exports.export_date_window,
            'window={"last_day": null}',
            replace(exports.FIRST_HALF_YEAR, last_day=None),
        ),
    ],
)
def test_options_are_parsed_using_default_value_type(job, assignment, value):
    assert parse_options(job, [assignment]) == {assignment.partition("=")[0]: value}


def test_unknown_option_is_rejected():
    with pytest.raises(SystemExit, match="no option 'sinse'; it has since"):
        parse_options(access.dormant_members, ["sinse=2024-06-01"])


def test_run_applies_settings_and_writes_output(spark, odd_dir, tmp_path):
    (tmp_path / "site.json").write_text(json.dumps({"storage_prefix": "pond"}))
    path_args = ["--tables", odd_dir, "--output", f"{tmp_path}/out"]
    with configured(spark, {SETTINGS_KEY: "{}"}):
        assert (
            main(
                [
                    "run",
                    "connection_setup",
                    *path_args,
                    f"--settings={tmp_path}/site.json",
                ]
            )
            == 0
        )
    accounts = {
        row.storage_account for row in spark.read.parquet(f"{tmp_path}/out").collect()
    }
    assert accounts == {"ponduat", "pondnft", "pondpro", None}


def test_run_fails_when_access_is_denied(odd_dir, tmp_path, capsys):
    path_args = ["--tables", odd_dir, "--output", f"{tmp_path}/out"]
    assert (
        main(["run", "read_query", *path_args, "--set", 'caller={"user_name": "eve"}'])
        == EXIT_ACCESS_DENIED
    )
    assert "APP_CORE" in capsys.readouterr().err and not (tmp_path / "out").exists()


def test_cli_caller_cannot_bypass_authorization(odd_dir):
    command = ["run", "publish_daily_totals", "--tables", odd_dir]
    assert (
        main([*command, "--set", 'caller={"user_name": "anyone"}'])
        == EXIT_ACCESS_DENIED
    )
    for options in (
        [],
        ["--set", 'caller={"user_name": "anyone", "pre_authorized": true}'],
    ):
        with pytest.raises(SystemExit, match="caller"):
            main([*command, *options])


def test_compact_prints_directories_eligible_for_expiry(spark, tmp_path, capsys):
    table = StoredTable(spark, str(tmp_path))
    for i in range(2):
        table.append(make_df(spark, "no int", [(i,)]))
    first_load_dir, _ = table.folders()
    main(["compact", str(tmp_path)])
    assert capsys.readouterr().out.split() == [first_load_dir]
