"""Call kinds and call log transformations shared across jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    explode,
    lower,
    substring_index,
    transform,
    when,
)

from weirhouse.functions.text import extract_table_references

WAREHOUSE_READS = ("direct_read", "bulk_read")
WAREHOUSE_WRITES = ("direct_write", "bulk_write")
CLOUD_CALLS = ("cloud_read", "cloud_write")
WRITES = (*WAREHOUSE_WRITES, "cloud_write")
TRANSFERS = (*WAREHOUSE_READS, *WAREHOUSE_WRITES, *CLOUD_CALLS, "export")


def transfer_warehouse() -> Column:
    """Return a transfer's ``warehouse``: ``second`` for cloud calls, otherwise ``first``."""
    is_cloud_call = col("call_kind").isin(*CLOUD_CALLS)
    return when(is_cloud_call, "second").otherwise("first").alias("warehouse")


def filter_by_kind(calls: DataFrame, *kinds: str) -> DataFrame:
    """Filter calls to the given kinds."""
    return calls.filter(col("call_kind").isin(*kinds))


def deduplicate_calls(calls: DataFrame, *columns: str | Column) -> DataFrame:
    """Deduplicate calls, selecting only ``call_id`` and ``columns``.

    Duplicates in the log are identical rows, so projecting first yields the same calls,
    and duplicates are dropped before the shuffle.
    """
    return calls.select("call_id", *columns).distinct()


def get_schema_usage(calls: DataFrame) -> DataFrame:
    """Return one row per call on the first warehouse and lower-cased ``schema_key`` it references.

    A call references its own ``schema_name`` and the schemas of the tables in its query text.
    """
    query_schemas = transform(
        coalesce(extract_table_references(col("query_text")), array()),
        lambda table: substring_index(table, ".", 1),
    )
    referenced_schemas = array_distinct(
        array_append(query_schemas, lower("schema_name"))
    )
    return (
        calls.filter(~col("call_kind").isin(*CLOUD_CALLS))
        .select(
            "call_id",
            "session_id",
            "called_at",
            explode(referenced_schemas).alias("schema_key"),
        )
        .filter("schema_key IS NOT NULL")
    )
