"""Generate small tables by sampling edge-case values, so that rare cases occur in combination.

All names, email addresses and malformed strings are synthetic.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from weirhouse import Settings
from weirhouse.plans.inputs import ANALYST
from weirhouse.sources.tables import TABLE_SCHEMAS

Rows = list[dict]

ADMIN_ID = Settings().admin_group_id
GROUPS = {
    ADMIN_ID: "APP_ADMIN",
    "g01": "APP_CORE",
    "g02": "APP_CORE",
    "g03": "APP_WEB_BI",
    "g04": "APP__DISEÑO_",
    "g05": "APP",
    "g06": "app_core",
    "g07": "APP_WEB_BI ",
    "g08": "TEAM_X",
    "g09": None,
    "g10": "APP_EMPTY",
}
PEOPLE = [f"user{i}@corp.example" for i in range(14)]
EMAILS = [*PEOPLE, "User1@corp.example", "ñé@corp.example", "", None]
PRINCIPALS = [
    "dbo",
    "APP_CORE",
    "APP_WEB_BI",
    "APP_ADMIN_NFT",
    "APP_ADMIN_PRO",
    "appspcore",
    "APP",
]
SCHEMAS = ["core", "core_hist", "Core", "a_b", "a%b", "é", "\U0001f4e6", "～", "unused"]
# Add duplicate names, since only catalog IDs are guaranteed to be unique.
PRINCIPALS.append("APP_WEB_BI")
SCHEMAS.append("core_hist")
TABLES = ["stock_ledger", "moves", "Moves", "from"]
DAYS = [date(2023, 3, 31), date(2023, 10, 1), date(2023, 12, 31), date(2024, 1, 1)]
DAYS += [date(2024, 3, 1), date(2024, 3, 31), date(2024, 6, 30), date(2024, 7, 1)]
DAYS += [date(2024, 8, 1), date(1900, 1, 1), date(2099, 12, 31), None]
SKUS = [
    "A",
    "a",
    "A ",
    "B",
    "C",
    "D",
    "é",
    "\U0001f4e6",
    "～",
    "",
    "é" * 8,
    "é" * 8 + " ",
    None,
]
QUANTITIES = [0, 1, 1, 2, -3, 9, 32767, 32768, -32768, -32769, None]
AMOUNTS = [
    "0",
    "0.005",
    "-0.005",
    "0.05",
    "-1.25",
    "10",
    "9999999.9949",
    "-9999999.995",
]
AMOUNTS = [*map(Decimal, AMOUNTS), Decimal("99999999999999.9999"), None]
NOTES = [None, "", "NULL", "driver's copy", "x' OR '1'='1", ' a;"b"\r\n\\ ', "é" * 100]
NOTES += ["é" * 100 + " ", "\U0001f4e6" * 3000]

CONTEXTS = [
    '{"tags": {"jobType": "WORKFLOW", "cost.centre": " 7\\u00e9\\n", "none": null, "empty": ""}}',
    '{"tags": {"jobType": "EPHEMERAL", "n": 12, "flag": true, "deep": {"a":[1,"b"]}}}',
    '{"tags": {"jobType": "workflow", "twice": "first", "twice": "last"}}',
    '{"tags": {"JobType": "WORKFLOW"}, "extra": {"jobType": "WORKFLOW"}}',
    '{"tags": {"note": "\\"jobType\\": \\"WORKFLOW\\""}}',
    '{"tags": {"jobType": "WORKFLOW"}, "extra": {',
    '{"tags": {"jobType": "WORKFLOW"}} and more',
    '{"tags": {"jobType": "WORKFLOW"}}]',
    '[{"tags": {"jobType": "WORKFLOW"}}]',
    "{'tags': {'jobType': 'WORKFLOW'}}",
    '{"tags": ["jobType"]}',
    '{"tags": "{\\"jobType\\": \\"WORKFLOW\\"}"}',
    '{"tags": {}}',
    "",
    None,
]
QUERIES = [
    "select * from core.stock_ledger",
    "SELECT * FROM\n[core].[Stock_Ledger] a JOIN\tcore_hist.moves b join CORE_HIST.MOVES c",
    "select valid_from a_b.moves from a_b.from, core.moves",
    "select 1 -- from core.moves\nfrom (select 1 from moves) t",
    "éfrom a_b.moves.extra",
    "",
    None,
]
PREDICATES = [
    None,
    [],
    [None],
    ["site_no >= 0 AND site_no < 130", "a < 1"],
    ["site_no >= 0 AND site_no <= 100", "site_no >= 100 AND site_no < 400"],
    ["site_no IS NULL", " SITE_NO>-5 and site_no<=400 ", "site_no is null"],
    [
        f"site_no >= {low} AND site_no < {high}"
        for low, high in ((0, 310), (99, 100), (129, 401))
    ],
    [
        "site_no >= 310 AND site_no < 100",
        "site_no >= 129 AND site_no <= 129",
        "site_no < 100 OR site_no IS NULL OR site_no BETWEEN 99 AND 129",
        "site_no = 400 OR site_no > 99999999999999999999",
    ],
]
LINES = [
    ["1", " 12 ", "000000001", "1234567890", "-1", "١", "site_no", "Site_no", ""],
    ["A", " b c ", "\t", "", "A", "A"],
    [
        "2024-02-29",
        " 2024-01-05 ",
        "2023-02-29",
        "2024-1-5",
        "0000-01-01",
        "2024-01-05\n",
    ],
    ["5", "-999999999", "0", "+1", "1.0", "-", "7"],
    ["", "1", "99999999.99", "0.5", "1,5", "1.", "1.234", "123456789", "2\r"],
]


def write_tables(output_dir: Path, tables: dict[str, Rows]) -> str:
    """Write every table with its declared schema; tables missing from ``tables`` are written empty."""
    for name in TABLE_SCHEMAS:
        write_rows(output_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(output_dir)


def write_rows(path: Path, table_name: str, rows: Rows) -> None:
    """Write rows to a Parquet file using the declared schema of ``table_name``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def generate_edge_case_tables(seed: int = 0) -> dict[str, Rows]:
    """Generate all tables. IDs that jobs may assume are unique repeat only in exact duplicate rows."""
    rng = Random(seed)
    return {
        **_directory(rng),
        **_catalog(rng),
        **_generate_log_tables(rng),
        **_generate_ledger_tables(rng),
    }


def _random_rows(
    rng: Random, count: int, key: str | None = None, **pools: list
) -> Rows:
    rows = [
        {name: rng.choice(pool) for name, pool in pools.items()} for _ in range(count)
    ]
    return rows if key is None else [{key: i - 3, **row} for i, row in enumerate(rows)]


def _with_duplicates(rng: Random, rows: Rows) -> Rows:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _boundary_timestamps(*starts: datetime) -> list[datetime]:
    """Return timestamps on and one microsecond either side of boundaries such as the half hour and hour."""
    return [
        start + timedelta(minutes=minutes, microseconds=offset_us)
        for start in starts
        for minutes in (0, 10, 30, 60, 120, 150)
        for offset_us in (-1, 0, 1)
    ]


def _directory(rng: Random) -> dict[str, Rows]:
    entries = [
        {"entry_id": group_id, "entry_type": "group", "display_name": name}
        for group_id, name in GROUPS.items()
    ]
    applications = [
        "app_sp_core",
        "app_sp_core",
        "app_sp_admin",
        "app_sp_",
        "app_sp__diseño_",
    ]
    entries += [
        {"entry_id": f"a{i}", "entry_type": "servicePrincipal", "display_name": name}
        | {"app_id": f"app-{i}" if i else None}
        for i, name in enumerate([*applications, "APP_CORE"])
    ]
    group_ids = [*list(GROUPS)[1:-1], "gone"]
    member_types = ["user", "user", "user", "User", "orgContact", "device"]
    members = _random_rows(
        rng,
        45,
        group_id=group_ids,
        member_id=PEOPLE,
        member_type=member_types,
        mail=EMAILS,
    )
    members += _random_rows(
        rng,
        14,
        group_id=group_ids,
        member_id=group_ids,
        member_type=["group"],
        mail=EMAILS,
    )
    fixed_members = [
        (ADMIN_ID, "u1", "user", PEOPLE[1]),
        (ADMIN_ID, "u2", "orgContact", PEOPLE[2]),
        (ADMIN_ID, "g03", "group", None),
        ("g01", "u3", "user", ANALYST.user_name),
        *[
            (f"twin{n}", f"t{i}", "user", None)
            for n in (4, 5, 6, 8, 10)
            for i in range(n)
        ],
        *[("twin5b", f"t{i}", "user", None) for i in range(5)],
    ]
    members += [
        dict(zip(("group_id", "member_id", "member_type", "mail"), row))
        for row in fixed_members
    ]

    def generate_response_body() -> str | None:
        odata_types = [
            "#directory.user",
            "#a.b.user",
            "user",
            "#directory.group",
            "dot.",
            None,
        ]
        pools = {"id": [*group_ids, None], "mail": EMAILS, "@odata.type": odata_types}
        items = _random_rows(rng, rng.randrange(4), **pools)
        page = {"value": items + rng.choice([[], [], [{}], [None, 7]])}
        page |= rng.choice([{}, {"@odata.nextLink": None}, {"@odata.nextLink": "more"}])
        text = json.dumps(page, indent=rng.choice([None, 2]))
        return rng.choice(
            [*[text] * 12, text[:-1], text + "x", '{"value": {}}', "{}", None]
        )

    pages = _random_rows(
        rng,
        70,
        "page_id",
        group_id=[*group_ids, ADMIN_ID],
        fetched_at=[datetime(2025, 1, 2), datetime(2025, 1, 3)],
        page_no=[0, 1, 1, 2, 2, 3],
        http_status=[200, 200, 200, 200, 429],
    )
    return {
        "directory_entries": entries,
        "group_members": _with_duplicates(rng, members),
        "member_pages": _with_duplicates(
            rng, [page | {"body_json": generate_response_body()} for page in pages]
        ),
    }


def _catalog(rng: Random) -> dict[str, Rows]:
    schema_table_pairs = [
        (schema_id, name) for schema_id in (1, 2, 3, 4, 99, 10) for name in TABLES
    ]
    permissions = _random_rows(
        rng,
        400,
        perm_class=[0, 1, 3, 3, 3, 3, 4],
        class_desc=["SCHEMA"] * 5 + ["OBJECT_OR_COLUMN"],
        major_id=[*range(9), 10, 99],
        column_no=[0, 0, 2],
        grantee_principal_id=[*range(1, 9), 99],
        grantor_principal_id=[*range(1, 8), 99],
        permission_name=["SELECT", "SELECT", "SELECT", "CONTROL", "select"],
        state_desc=[
            "GRANT",
            "GRANT_WITH_GRANT_OPTION",
            "GRANT_WITH_GRANT_OPTION",
            "DENY",
        ],
    )
    select_on_core = {
        "perm_class": 3,
        "class_desc": "SCHEMA",
        "major_id": 1,
        "permission_name": "SELECT",
    }
    permissions += [
        permissions[0]
        | select_on_core
        | {"grantee_principal_id": grantee, "state_desc": "GRANT"}
        for grantee in (2, 5)
    ]
    key_columns = [
        name for name in permissions[0] if name not in ("class_desc", "state_desc")
    ]
    return {
        "db_principals": [
            {"principal_id": i, "principal_name": name, "type_desc": "SQL_USER"}
            for i, name in enumerate(PRINCIPALS, 1)
        ],
        "db_role_members": [
            {"role_principal_id": role, "member_principal_id": member}
            for role, member in ((7, 3), (7, 3), (8, 7), (7, 8), (99, 2), (8, 99))
        ],
        "db_schemas": [
            {"schema_id": i, "schema_name": name, "owner_id": i if i % 2 == 0 else None}
            for i, name in enumerate(SCHEMAS, 1)
        ],
        "db_objects": [
            {"object_id": i, "schema_id": schema_id, "object_name": name}
            | {"type_desc": "VIEW", "created_at": datetime(2020, 1, 1)}
            for i, (schema_id, name) in enumerate(schema_table_pairs, 1)
        ],
        "db_permissions": list(
            {tuple(map(row.get, key_columns)): row for row in permissions}.values()
        ),
    }


def _generate_log_tables(rng: Random) -> dict[str, Rows]:
    # The last two dates are daylight saving time transitions in Europe/Madrid.
    timestamps = _boundary_timestamps(
        datetime(2024, 10, 1), datetime(2024, 3, 31), datetime(2024, 10, 27)
    )
    sessions = _random_rows(
        rng,
        300,
        "session_id",
        opened_at=timestamps,
        user_name=[
            *EMAILS,
            *["svc-runner"] * 6,
            "svc-batch@corp.example",
            " svc-runner",
        ],
        group_name=[*GROUPS.values(), "APP_UNKNOWN"],
        resource_group=["rg-uat", "rg-uat", "rg-nft", "rg-pro", "RG-UAT", None],
        pre_authorized=[False, False, None, None, True],
        context_json=CONTEXTS,
    )
    start_dates = [
        date(2024, 1, 1) + timedelta(days=rng.randrange(40)) for _ in range(40)
    ]
    date_bounds = [day and day.isoformat() for day in DAYS]
    date_bounds += [None, None, None, "2024-02-30", "2024-1-1", ""]
    exports = _random_rows(
        rng,
        60,
        target_env=["UAT", "UAT", None, None, "PRO", "uat"],
        date_var=["booked_at", "booked_at", "load_day", None],
        date_ini=date_bounds,
        date_end=date_bounds,
    )
    exports += _random_rows(rng, 10, date_var=["move_date"], date_ini=date_bounds)
    exports += _random_rows(rng, 10, date_var=["move_date"], date_end=date_bounds)
    exports += [
        {"date_var": "move_date", "date_ini": str(start)}
        | {"date_end": str(start + timedelta(days=rng.randrange(-1, 9)))}
        for start in start_dates
    ]
    paths = ["out/a", "/out/./a/", "", None]
    exports = [export | {"target_path": rng.choice(paths)} for export in exports]
    mounts = _random_rows(
        rng,
        30,
        storage_account=["lakeuat"] * 5 + [None],
        container=["raw", " r%s "],
        lake_path=["a/b", "", "a/b", None],
        mount_path=["/mnt/APP/a", "/mnt/APP/a", "/mnt/app/a", "", None],
    )
    call_kinds = [
        "direct_read",
        "bulk_read",
        "cloud_read",
        "direct_write",
        "bulk_write",
        "cloud_write",
    ]
    append_modes = ["APPEND", *["append"] * 6]
    calls = _random_rows(
        rng,
        1500,
        "call_id",
        session_id=list(range(-3, 310)),
        called_at=timestamps,
        call_kind=[
            *call_kinds,
            "export",
            "export",
            "export",
            "mount",
            "mount",
            "unmount",
        ],
        schema_name=[*SCHEMAS[:5], "core", "cor", "a_", "%", "", None],
        table_name=[*TABLES, "", None],
        query_text=QUERIES + [None] * 4,
        predicates=[None, *PREDICATES],
        lower_bound=[None, 1, 5],
        upper_bound=[None, 1, 5],
        num_partitions=[None, 0, -1, 4],
        save_mode=[
            None,
            "overwrite",
            "Overwrite",
            *append_modes,
            "ignore",
            "error",
            " x",
        ],
        column_names=[
            None,
            [],
            ["año", "unit cost"],
            ["año", "unit cost"],
            ["a"],
            ["a", None],
        ],
        column_types=[
            None,
            [],
            ["INT"],
            ["varchar(2)", "DECIMAL(9, 2)"],
            ["INT", "INT", None],
        ],
        input_rows=[0, 1, 20, 300, 4000, 10**12, None],
        role_name=[None, "", "READER"],
        export_args=[*exports, None],
        mount_args=[*mounts, None],
        duration_ms=[None, 0, -5, 10, 200, 3000, 600_000, 4_000_000],
        timed_out=[False, False, False, True, None],
    )
    analyst = {
        "user_name": ANALYST.user_name,
        "group_name": "APP_CORE",
        "resource_group": "rg-uat",
    }
    sessions[0] |= analyst
    for call in calls[::8]:
        call["session_id"] = sessions[0]["session_id"]
    delays = [
        timedelta(0),
        timedelta(minutes=10),
        timedelta(minutes=10, microseconds=1),
    ]
    calls = [
        call | {"logged_at": call["called_at"] + rng.choice(delays)} for call in calls
    ]
    return {"access_sessions": sessions, "access_calls": _with_duplicates(rng, calls)}


def _generate_ledger_tables(rng: Random) -> dict[str, Rows]:
    boundary_dates = [
        (2023, 12, 1),
        (2024, 1, 1),
        (2024, 3, 31),
        (2024, 6, 1),
        (2024, 12, 1),
    ]
    shared_pools = {
        "sku": SKUS,
        "move_date": DAYS,
        "quantity": QUANTITIES,
        "amount": AMOUNTS,
    }
    moves = _random_rows(
        rng,
        500,
        "move_id",
        object_id=[*[1] * 12, *range(2, 26), *range(100, 130)],
        site_no=[None, -5, 99, 100, 129, 130, 309, 310, 400],
        move_kind=["ISSUE", "ISSUE", "issue", "TRANSFER", "TRANSFER ", None],
        booked_at=_boundary_timestamps(*[datetime(*ymd) for ymd in boundary_dates]),
        note=NOTES,
        label_bytes=[None, b"", b" plain ", bytes(range(256)), "é".encode()],
        **shared_pools,
    )
    moves[0] |= {"quantity": -(2**31), "sku": "A", "move_kind": "ISSUE", "site_no": 99}
    moves.append({"move_id": 2**62, "object_id": 77, "booked_at": datetime(2024, 2, 2)})
    changes = _random_rows(
        rng,
        300,
        "change_id",
        move_id=[*range(440, 540), 2**40, None, None],
        change_kind=["I", "U", "U", "D", "u", None],
        changed_at=_boundary_timestamps(datetime(2025, 1, 1))[:3],
        landed_at=_boundary_timestamps(datetime(2025, 1, 2)),
        **(shared_pools | {"move_date": [date(2024, 3, 1), date(2025, 1, 1), None]}),
    )
    late_timestamps = {
        "changed_at": datetime(2025, 2, 1),
        "landed_at": datetime(2025, 2, 1),
    }
    moves[1]["move_date"], moves[2]["move_date"] = date(2022, 1, 1), date(2022, 2, 1)
    changes.append(moves[1] | late_timestamps | {"change_id": 900, "change_kind": "U"})
    changes.append(moves[2] | late_timestamps | {"change_id": 901, "change_kind": "D"})

    def generate_csv_line() -> str | None:
        fields = [pool[0] if rng.random() < 0.5 else rng.choice(pool) for pool in LINES]
        line = ";".join(fields)
        return rng.choice([*[line] * 15, line + ";", line[:4], "", "  ", ";;;;", None])

    lines = _random_rows(
        rng, 400, "line_no", file_path=["a/1.csv", "a/2.csv", "b/1.csv", "3.csv"]
    )
    lines = [
        row | {"landed_at": datetime(2024, 5, 1), "line_text": generate_csv_line()}
        for row in lines
    ]
    redelivered_lines = [row for row in lines if row["file_path"] == "a/2.csv"]
    lines += [
        row | {"file_path": "a/0.csv", "landed_at": datetime(2024, 5, 2)}
        for row in redelivered_lines
    ]
    lines += [row | {"file_path": "a/3.csv"} for row in redelivered_lines[1:]]
    return {
        "stock_moves": _with_duplicates(rng, moves),
        "move_changes": _with_duplicates(rng, changes),
        "lake_lines": lines,
    }
