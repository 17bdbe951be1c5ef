"""Helpers for creating and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import ArrayType, StructType

ROWS_PER_TASK = 250_000


def single_row_df(spark: SparkSession) -> DataFrame:
    """Return a DataFrame with one row and no columns, for selecting literals."""
    return spark.range(1, numPartitions=1).drop("id")


def empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame with the given schema, in a form the optimizer can prune."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name)
        for field in _parse_schema(schema)
    ]
    return single_row_df(spark).select(*null_columns).limit(0)


def inline_rows(schema: StructType | str, rows: Iterable[Sequence[Any]]) -> Column:
    """Build a generator column that embeds a few literal rows in the query plan."""
    row_array = array(*[struct(*map(lit, row)) for row in rows])
    return inline(row_array.cast(ArrayType(_parse_schema(schema).toNullable())))


def literal_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence[Any]]
) -> DataFrame:
    """Create a DataFrame from a few literal rows.

    Unlike with ``createDataFrame``, reading it does not start a Python worker.
    """
    return single_row_df(spark).select(inline_rows(schema, rows))


def union(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def estimate_partition_count(*dfs: DataFrame) -> int:
    """Estimate a partition count that uses all cores, with up to about ``ROWS_PER_TASK`` rows each.

    Counts the rows because compressed size is a poor estimate of memory usage.
    """
    combined_df = union(df.select() for df in dfs)
    return max(
        combined_df.count() // ROWS_PER_TASK + 1,
        combined_df.sparkSession.sparkContext.defaultParallelism,
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, before any AQE coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that is not used in any of the DataFrames, ignoring case."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def _parse_schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
