"""Jobs that read from the warehouses through a connection."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from weirhouse.connection import Connection
from weirhouse.ledger import queries
from weirhouse.ledger.summaries import decode_labels
from weirhouse.operators.frames import union
from weirhouse.operators.ordered import sample_split_points
from weirhouse.plans.inputs import (
    ANALYST,
    LOAD_TESTER,
    TRUSTED,
    Inputs,
    empty_if_denied,
)
from weirhouse.settings import Caller

PERIOD_PREDICATES = (
    "move_date < DATE '2024-01-01'",
    "move_date BETWEEN DATE '2023-10-01' AND DATE '2024-06-30'",
    "move_date >= DATE '2024-08-01'",
)
NOTE_SEARCHES = (
    (None, "2024-03-01", "2024-03-31"),
    ("driver's copy", None, None),
    (None, None, "2023-03-31"),
    ("x' OR '1'='1", None, None),
)


def _connect_to_ledger(
    spark: SparkSession, data_dir: str, caller: Caller
) -> Connection:
    return Inputs(spark, data_dir).connect(caller, "stock_moves")


@empty_if_denied(
    """schema_name string, month_start date, move_count bigint, site_count bigint,
    amount_total decimal(38,4)"""
)
def read_query(
    spark: SparkSession, data_dir: str, *, caller: Caller = ANALYST, echo: bool = False
) -> DataFrame:
    """Query monthly ledger totals per schema, subject to an authorization check."""
    connection = Inputs(spark, data_dir).connect(
        caller, "stock_moves", "db_objects", "db_schemas"
    )
    return connection.read(queries.MONTHLY_SCHEMA_TOTALS, echo=echo)


def read_by_predicates(
    spark: SparkSession,
    data_dir: str,
    *,
    caller: Caller = TRUSTED,
    predicates: Sequence[str] = PERIOD_PREDICATES,
) -> DataFrame:
    """Read the ledger with one partition per predicate. Overlapping predicates duplicate rows."""
    return _connect_to_ledger(spark, data_dir, caller).read(
        "SELECT move_id, move_date, sku, amount FROM stock_moves",
        predicates=predicates,
        slice_column="slice_no",
    )


def read_by_range(
    spark: SparkSession,
    data_dir: str,
    *,
    caller: Caller = TRUSTED,
    split_on: str = "site_no",
    lower_bound: int = 100,
    upper_bound: int = 340,
    slice_count: int = 8,
) -> DataFrame:
    """Read the ledger in range partitions, including rows with null or out-of-bounds keys."""
    return _connect_to_ledger(spark, data_dir, caller).read(
        "SELECT move_id, site_no, quantity, amount FROM stock_moves",
        split_on=split_on,
        lower_bound=lower_bound,
        upper_bound=upper_bound,
        slice_count=slice_count,
        slice_column="slice_no",
    )


def read_staged(
    spark: SparkSession, data_dir: str, *, caller: Caller = TRUSTED
) -> DataFrame:
    """Bulk-read all moves except transfers by unloading them to a staging folder first."""
    return _connect_to_ledger(spark, data_dir, caller).read_staged(
        queries.MOVES_WITHOUT_TRANSFERS
    )


def read_bound_parameters(
    spark: SparkSession,
    data_dir: str,
    *,
    caller: Caller = TRUSTED,
    searches: Sequence[Sequence[str | None]] = NOTE_SEARCHES,
) -> DataFrame:
    """Search the ledger with a parameterized query, binding values to prevent SQL injection.

    Each search is ``(note, start_date, end_date)``; a null value disables that filter.
    """
    connection = _connect_to_ledger(spark, data_dir, caller)
    results = [
        connection.read(queries.MOVES_BY_NOTE_AND_DAYS, params) for params in searches
    ]
    return union(
        df.select(lit(run_no).alias("run_no"), "*")
        for run_no, df in enumerate(results, 1)
    )


def read_latin1_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the warehouse's Latin-1 labels into Unicode text."""
    return decode_labels(Inputs(spark, data_dir)["stock_moves"])


@empty_if_denied(
    "schema_name string, object_name string, move_id bigint, move_date date, amount decimal(18,4)"
)
def guarded_read(
    spark: SparkSession, data_dir: str, *, caller: Caller = LOAD_TESTER
) -> DataFrame:
    """Read all ledger tables in the schemas granted to the acting group."""
    inputs = Inputs(spark, data_dir)
    connection = inputs.connect(caller, "stock_moves", catalog=inputs.catalog)
    return connection.read_granted("stock_moves", inputs["db_objects"]).select(
        "schema_name", "object_name", "move_id", "move_date", "amount"
    )


def cloud_read_query(
    spark: SparkSession, data_dir: str, *, caller: Caller = TRUSTED
) -> DataFrame:
    """Query the cloud warehouse for outlier moves far above their SKU's mean absolute quantity."""
    inputs = Inputs(spark, data_dir)
    inputs.warehouse("core.stock_moves", database=inputs.settings.cloud_database)
    return inputs.connect(caller).cloud_read("core", query=queries.OUTLIER_MOVES)


def query_rollup_totals(
    spark: SparkSession, data_dir: str, *, caller: Caller = TRUSTED
) -> DataFrame:
    """Aggregate the ledger by site and move kind, with subtotals at every grouping level."""
    return _connect_to_ledger(spark, data_dir, caller).read(
        queries.TOTALS_AT_EVERY_LEVEL
    )


def query_running_balance(
    spark: SparkSession, data_dir: str, *, caller: Caller = TRUSTED
) -> DataFrame:
    """Compute each ledger table's running balance after every move."""
    connection = _connect_to_ledger(spark, data_dir, caller)
    split_points = sample_split_points(
        connection.read(queries.ALL_MOVES), ["object_id"], queries.BALANCE_ORDER
    )
    return connection.read(queries.RUNNING_BALANCE, [split_points, split_points])


def query_top_skus(
    spark: SparkSession, data_dir: str, *, caller: Caller = TRUSTED
) -> DataFrame:
    """Return the top five SKUs per site, ranked by units issued."""
    return _connect_to_ledger(spark, data_dir, caller).read(
        queries.MOST_ISSUED_ARTICLES
    )


def query_set_comparison(
    spark: SparkSession, data_dir: str, *, caller: Caller = TRUSTED, year: int = 2024
) -> DataFrame:
    """List the SKUs each site kept, dropped or added in ``year`` versus the previous year."""
    year_starts = [date(year + offset, 1, 1) for offset in (-1, 0, 1)]
    return _connect_to_ledger(spark, data_dir, caller).read(
        queries.ASSORTMENT_CHANGES, year_starts
    )
