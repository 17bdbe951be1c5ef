"""Command-line interface to list, describe and run jobs, and to compact their tables."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from datetime import datetime

from weirhouse.errors import AccessDenied
from weirhouse.plans.inputs import Job
from weirhouse.plans.registry import (
    JOB_MODULES,
    get_all_jobs,
    get_module_jobs,
    get_job_options,
)
from weirhouse.session import build_session
from weirhouse.settings import SETTINGS_KEY, Caller
from weirhouse.sinks.stored_table import StoredTable
from weirhouse.workspace import Folder

EXIT_ACCESS_DENIED = 3


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return 0, or ``EXIT_ACCESS_DENIED`` if an access check fails."""
    request = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        request.command(request)
    except AccessDenied as error:
        print(error, file=sys.stderr)
        return EXIT_ACCESS_DENIED
    return 0


def parse_options(job: Job, assignments: Sequence[str]) -> dict[str, object]:
    """Parse ``name=value`` strings into job options, based on the type of each option's default.

    Strings and ISO timestamps are given as plain text, and everything else as JSON. A date window
    is a JSON object of the fields to override. A caller is a JSON object with at least a
    ``user_name``, and is always checked against the directory.
    """
    defaults, options = get_job_options(job), {}
    for name, _, raw_value in (assignment.partition("=") for assignment in assignments):
        if name not in defaults:
            valid_names = ", ".join(defaults) or "none"
            raise SystemExit(
                f"{job.__name__} has no option {name!r}; it has {valid_names}"
            )
        default = defaults[name]
        if default is None or isinstance(default, str):
            options[name] = raw_value
        elif isinstance(default, datetime):
            options[name] = datetime.fromisoformat(raw_value)
        elif isinstance(default, Caller):
            options[name] = _build_caller(json.loads(raw_value), default)
        elif dataclasses.is_dataclass(default):
            options[name] = dataclasses.replace(default, **json.loads(raw_value))
        else:
            options[name] = json.loads(raw_value)
    return options


def _build_caller(fields: dict[str, str], default: Caller) -> Caller:
    """Build a caller, inheriting only the group and resource group from the job's default."""
    if "user_name" not in fields or "pre_authorized" in fields:
        raise SystemExit(
            "A caller needs a user_name, and cannot be pre-authorised from here"
        )
    inherited_fields = {
        "group_name": default.group_name,
        "resource_group": default.resource_group,
    }
    return Caller(**(inherited_fields | fields))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("weirhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="say what each job does").set_defaults(
        command=_list
    )

    describe = subparsers.add_parser("describe", help="explain a job and its options")
    describe.add_argument("job", choices=get_all_jobs(), metavar="JOB")
    describe.set_defaults(command=_describe)

    run = subparsers.add_parser("run", help="run a job")
    run.add_argument("job", choices=get_all_jobs(), metavar="JOB")
    run.add_argument(
        "--tables", required=True, help="the folder that holds <table>.parquet"
    )
    run.add_argument(
        "--output", help="a new folder for the result; without it, a sample is shown"
    )
    run.add_argument(
        "--settings", help="a JSON file with the deployment's names and prefixes"
    )
    run.add_argument(
        "--set", action="append", default=[], metavar="NAME=VALUE", help="an option"
    )
    run.set_defaults(command=_run)

    compact = subparsers.add_parser(
        "compact", help="gather a table's loads and list unused folders"
    )
    compact.add_argument(
        "table", help="the folder of a stored table that nothing is writing"
    )
    compact.set_defaults(command=_compact)
    return parser


def _get_doc_summary(obj: object) -> str:
    return inspect.getdoc(obj).partition("\n")[0]


def _list(_: argparse.Namespace) -> None:
    for module in JOB_MODULES:
        print(_get_doc_summary(module))
        for name, job in get_module_jobs(module).items():
            print(f"  {name:26}{_get_doc_summary(job)}")


def _describe(request: argparse.Namespace) -> None:
    job = get_all_jobs()[request.job]
    print(inspect.getdoc(job))
    for name, default in get_job_options(job).items():
        print(f"  --set {name}=...  (default: {default})")


def _run(request: argparse.Namespace) -> None:
    # Unwrap the job so AccessDenied propagates; a scheduler must not mistake it for an empty result.
    job = inspect.unwrap(get_all_jobs()[request.job])
    options = parse_options(job, request.set)
    if "caller" in get_job_options(job).keys() - options.keys():
        raise SystemExit(
            f"""{job.__name__} needs --set caller='{{"user_name": "..."}}'"""
        )
    spark = build_session(f"weirhouse {request.job}")
    if request.settings:
        folder, separator, filename = request.settings.rpartition("/")
        spark.conf.set(
            SETTINGS_KEY,
            Folder(spark, folder if separator else ".").read_text(filename),
        )
    result = job(spark, request.tables, **options)
    if request.output:
        result.write.parquet(request.output)
    else:
        result.show(truncate=40)


def _compact(request: argparse.Namespace) -> None:
    table = StoredTable(build_session("weirhouse compact"), request.table)
    table.compact()
    for folder in table.superseded_loads():
        print(folder)
