"""Test SQL queries, partitioned reads, parameter binding and staged reads."""

from __future__ import annotations

from datetime import date, datetime

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import row_multiset, database, get_final_plan, make_df
from weirhouse import Connection, Stores
from weirhouse.ledger.queries import ALL_MOVES, MOVES_BY_NOTE_AND_DAYS
from weirhouse.plans.inputs import TRUSTED
from weirhouse.warehouses.slices import RangePartitioning, build_range_predicates

SALES_TABLES = ("nation", "supplier", "customer", "orders", "lineitem", "events")
SALES_QUERIES = {
    "inner join": """
        SELECT n_name, count(*) n, sum(CAST(o_totalprice AS DECIMAL(18, 2))) total FROM orders
        JOIN customer ON o_custkey = c_custkey JOIN nation ON c_nationkey = n_nationkey
        GROUP BY n_name""",
    "full join": """
        SELECT s.s_suppkey, n.n_name
        FROM supplier s FULL OUTER JOIN nation n ON s.s_nationkey = n.n_nationkey""",
    "semi and anti join": """
        SELECT c_custkey FROM customer
        WHERE EXISTS (SELECT 1 FROM orders WHERE o_custkey = c_custkey AND o_orderstatus = 'P')
          AND NOT EXISTS (SELECT 1 FROM orders
                          WHERE o_custkey = c_custkey AND o_orderpriority = '5-LOW')""",
    "join with an inequality": """
        SELECT s_suppkey, c_custkey
        FROM supplier JOIN customer ON s_nationkey = c_nationkey AND s_acctbal < c_acctbal""",
    "cube": """
        SELECT o_orderstatus, o_orderpriority, count(DISTINCT o_custkey) n FROM orders
        GROUP BY CUBE (o_orderstatus, o_orderpriority)""",
    "rollup with having": """
        SELECT l_returnflag, l_linestatus, count(*) n FROM lineitem
        GROUP BY ROLLUP (l_returnflag, l_linestatus) HAVING count(*) > 10""",
    "windows": """
        SELECT o_orderkey, row_number() OVER w AS n, lag(o_orderkey) OVER w AS previous,
               sum(o_orderkey) OVER (PARTITION BY o_custkey ORDER BY o_orderdate, o_orderkey
                                     ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS three
        FROM orders WINDOW w AS (PARTITION BY o_custkey ORDER BY o_orderdate, o_orderkey)""",
    "top ten": "SELECT o_orderkey FROM orders ORDER BY o_totalprice DESC, o_orderkey LIMIT 10;",
    "set operations": """
        (SELECT n_nationkey k FROM nation EXCEPT SELECT s_nationkey FROM supplier) UNION ALL
        (SELECT c_nationkey FROM customer INTERSECT SELECT s_nationkey FROM supplier)""",
    "scalar functions": """
        SELECT event_id, upper(event_type) u, substring(event_type, 1, 3) s,
               extract(month FROM ts) m, coalesce(nullif(event_type, 'view'), '{none?}') c
        FROM events -- is this a parameter?""",
    "common table expression": """
        WITH usual AS (SELECT o_custkey, avg(o_totalprice) price FROM orders GROUP BY o_custkey)
        SELECT count(*) n FROM orders JOIN usual USING (o_custkey) WHERE o_totalprice > price""",
}


@pytest.fixture(scope="module")
def sales(spark, small_dir, tmp_path_factory):
    """Return a ``Connection`` and a DuckDB database, both with the sales tables registered."""
    stores = Stores.in_folder(spark, str(tmp_path_factory.mktemp("sales")))
    connection = Connection(spark, TRUSTED, stores)
    reference_db = database(small_dir)
    for name in SALES_TABLES:
        path = f"{small_dir}/{name}.parquet"
        connection.warehouse().table(name).attach(path, spark.read.parquet(path).schema)
        reference_db.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return connection, reference_db


@pytest.mark.parametrize("name", SALES_QUERIES)
def test_read_matches_duckdb(sales, name):
    connection, reference_db = sales
    expected = reference_db.sql(SALES_QUERIES[name]).fetchall()
    assert expected and row_multiset(
        connection.read(SALES_QUERIES[name])
    ) == row_multiset(expected)


def test_table_resolution_handles_case_and_quoting_and_skips_string_literals(
    spark, connection
):
    connection.write(make_df(spark, "no int", [(1,)]), "core.Sites")
    query = (
        "SELECT s.no, 'core.sites' FROM [CORE].[sites] s JOIN `core`.SITES USING (no)"
    )
    assert row_multiset(connection.read(query)) == row_multiset([(1, "core.sites")])


@settings(deadline=None, max_examples=50)
@given(st.integers(-40, 40), st.integers(0, 40), st.integers(1, 50))
def test_range_predicates_select_every_value_once(lower, width, count):
    predicates = build_range_predicates(
        "v", RangePartitioning("v", lower, lower + width, count).cuts()
    )
    match_count = " + ".join(
        f"(({predicate}) IS TRUE)::INT" for predicate in predicates
    )
    values = "SELECT unnest(range(-50, 90)) AS v UNION ALL SELECT NULL"
    assert len(predicates) <= count
    assert duckdb.connect().sql(
        f"SELECT DISTINCT {match_count} FROM ({values})"
    ).fetchall() == [(1,)]


@pytest.mark.parametrize(
    ("column", "lower", "upper", "count"),
    [
        ("site_no", 129, 131, 10),
        ("site_no", 7, 7, 3),
        ("move_date", date(2023, 1, 1), date(2025, 1, 1), 5),
        ("booked_at", datetime(2024, 1, 1), datetime(2024, 7, 1), 7),
    ],
)
def test_partition_bounds_do_not_filter_rows(connection, column, lower, upper, count):
    partitioned_df = connection.read(
        ALL_MOVES,
        split_on=column,
        lower_bound=lower,
        upper_bound=upper,
        slice_count=count,
    )
    assert (
        partitioned_df.toArrow().to_pylist()
        == connection.read(ALL_MOVES).toArrow().to_pylist()
    )


@pytest.mark.parametrize(
    ("split", "complaint"),
    [
        ({"predicates": []}, "at least one"),
        ({"predicates": "site_no < 5"}, "list"),
        ({"predicates": ["true"], "lower_bound": 1}, "not by both"),
        ({"lower_bound": 1, "upper_bound": 5, "slice_count": 2}, "needs a column"),
        ({"split_on": "site_no", "lower_bound": 5, "upper_bound": 1}, "exceeds"),
        (
            {
                "split_on": "site_no",
                "lower_bound": 1,
                "upper_bound": 5,
                "slice_count": 0,
            },
            "slice",
        ),
    ],
)
def test_rejects_invalid_partitioning_options(connection, split, complaint):
    with pytest.raises(ValueError, match=complaint):
        connection.read(ALL_MOVES, **split)


def test_read_uses_single_scan_with_predicate_pushdown_and_column_pruning(connection):
    predicates = ["site_no < 100", "site_no > 300"]
    plan = get_final_plan(
        connection.read("SELECT site_no FROM stock_moves", predicates=predicates)
    )
    assert plan.count("FileScan") == 1
    assert "PushedFilters: [Or(LessThan(site_no,100),GreaterThan(site_no,300))]" in plan
    assert "ReadSchema: struct<site_no:int>" in plan


def test_parameterized_filters_are_pushed_down(connection):
    plan = get_final_plan(
        connection.read(MOVES_BY_NOTE_AND_DAYS, [None, None, "2023-03-31"])
    )
    assert "LessThanOrEqual(move_date,2023-03-31)" in plan


# Synthetic injection payloads.
@pytest.mark.parametrize(
    "text", ["x' OR '1'='1", "\\' --", "? {t} :name", "${spark.master}"]
)
def test_parameter_binding_prevents_injection(connection, text):
    assert row_multiset(connection.read("SELECT ? AS text", [text])) == row_multiset(
        [(text,)]
    )


@pytest.mark.parametrize("count", [0, 2, 4])
def test_rejects_wrong_parameter_count(connection, count):
    with pytest.raises(ValueError, match=f"3 parameters, but {count}"):
        connection.read(MOVES_BY_NOTE_AND_DAYS, [None] * count)


def test_echo_prints_only_the_query(connection, capsys):
    connection.read(ALL_MOVES)
    connection.read(ALL_MOVES, echo=True)
    assert capsys.readouterr().out == f"{ALL_MOVES}\n"


def test_staged_reads_use_separate_directories(connection):
    dfs = [
        connection.read(ALL_MOVES),
        *[connection.read_staged(ALL_MOVES) for _ in range(2)],
    ]
    assert len({df.inputFiles()[0].rpartition("/")[0] for df in dfs}) == 3
    assert len({df.count() for df in dfs}) == 1
