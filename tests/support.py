"""Helpers for building small DataFrames and comparing results with DuckDB SQL over the same files."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from weirhouse.sources.tables import TABLE_SCHEMAS, table_path
from weirhouse.workspace import Folder


class Stopped(Exception):
    """Raised to simulate an application crash."""


def make_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def table(spark: SparkSession, name: str, rows: Iterable[tuple | dict]) -> DataFrame:
    """Create a DataFrame with the named table's declared schema; omitted columns are null."""
    return make_df(spark, TABLE_SCHEMAS[name], rows)


def row_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count occurrences of each row, for comparisons that ignore order but preserve duplicates."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(table_path(data_dir, name))
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that schema and rows, including duplicates, match ``sql``. Compare doubles to 9 significant digits."""
    connection = database(data_dir)
    connection.register("arrow_rows", df.toArrow())
    connection.execute(f"CREATE TABLE wanted AS {sql}")
    expected_schema = connection.sql(
        "SELECT column_name, column_type FROM (DESCRIBE wanted)"
    ).fetchall()
    actual_schema = connection.sql(
        "SELECT column_name, column_type FROM (DESCRIBE arrow_rows)"
    ).fetchall()
    assert actual_schema == expected_schema

    columns = ", ".join(
        f"printf('%.8e', \"{name}\")" if dtype == "DOUBLE" else f'"{name}"'
        for name, dtype in expected_schema
    )

    def sample_difference(left_table: str, right_table: str) -> list[tuple]:
        diff_sql = f"SELECT {columns} FROM {left_table} EXCEPT ALL SELECT {columns} FROM {right_table}"
        return connection.sql(f"{diff_sql} LIMIT 5").fetchall()

    missing = sample_difference("wanted", "arrow_rows")
    unexpected = sample_difference("arrow_rows", "wanted")
    assert not missing and not unexpected, f"missing: {missing}\nsurplus: {unexpected}"


@contextmanager
def configured(spark: SparkSession, options: Mapping[str, object]) -> Iterator[None]:
    """Temporarily set Spark session options, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in options}
    for key, value in options.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, including the initial plan if adaptive query execution (AQE) has updated it."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after AQE."""
    df.collect()
    return get_physical_plan(df).split("== Initial Plan ==")[0]


def get_shuffle_row_counts(df: DataFrame, column: str) -> list[int]:
    """Run the query and return the number of rows written by each shuffle that includes ``column``."""
    df.collect()
    row_counts = []
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName().endswith("QueryStage"):
            node = node.plan()
        if node.nodeName() == "Exchange" and column in list(node.schema().fieldNames()):
            row_counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        stack += map(node.children().apply, range(node.children().size()))
    return row_counts


def get_parquet_mtimes(root_dir: str | Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every Parquet file under ``root_dir``."""
    return {file: file.stat().st_mtime_ns for file in Path(root_dir).rglob("*.parquet")}


def run_with_injected_failures(
    job: Callable[[], DataFrame],
    root_dir: str,
    failure_points: Iterable[str] = ("before", "after"),
) -> DataFrame:
    """Retry a job until it completes, injecting failures at each table it writes.

    ``failure_points`` specifies, for successive publishes to each directory under
    ``root_dir``, whether the job fails just ``before`` or ``after`` publishing.
    """
    original_publish = Folder.publish_text
    pending_failures = {}

    def publish_or_fail(folder: Folder, name: str, text: str) -> bool:
        is_target = folder.path.startswith(root_dir)
        failure_point = (
            next(pending_failures.setdefault(folder.path, iter(failure_points)), None)
            if is_target
            else None
        )
        published = failure_point != "before" and original_publish(folder, name, text)
        if failure_point:
            raise Stopped(f"Stopped {failure_point} publishing {folder.path}/{name}")
        return published

    with patch.object(Folder, "publish_text", publish_or_fail):
        while True:
            try:
                result = job()
            except (Stopped, StreamingQueryException) as error:
                if "Stopped" not in str(error):
                    raise
            else:
                assert pending_failures, "the job was never stopped"
                return result
