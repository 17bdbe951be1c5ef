"""Table lineage inferred from logged reads and writes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, when

from weirhouse.activity.calls import WRITES, deduplicate_calls
from weirhouse.functions.text import extract_table_references
from weirhouse.operators.frames import literal_df
from weirhouse.operators.graph import connected_components, hops_from
from weirhouse.operators.ordered import with_preceding_aggregates


def count_table_references(calls: DataFrame) -> DataFrame:
    """Count the references to each table in each call's query, without shuffling the query text."""
    queries = calls.filter("query_text IS NOT NULL")
    return (
        deduplicate_calls(
            queries, extract_table_references(col("query_text")).alias("tables")
        )
        .select("call_id", explode("tables").alias("mention"))
        .groupBy("call_id", "mention")
        .count()
        .selectExpr(
            "call_id",
            "substring_index(mention, '.', 1) AS schema_name",
            "substring_index(mention, '.', -1) AS table_name",
            "count AS mention_count",
        )
    )


def build_lineage_edges(calls: DataFrame) -> DataFrame:
    """Build distinct ``(source, target)`` edges between lower-cased ``schema.table`` names.

    A write's sources are assumed to be the tables in its session's most recent preceding query.
    """
    is_write = col("call_kind").isin(*WRITES)
    events = deduplicate_calls(
        calls.filter(is_write | col("query_text").isNotNull()),
        "session_id",
        "called_at",
        extract_table_references(col("query_text")).alias("tables"),
        when(is_write, expr("lower(schema_name || '.' || table_name)")).alias("target"),
    )
    events_with_sources = with_preceding_aggregates(
        events,
        ["session_id"],
        ["called_at", "call_id"],
        lasts={"sources": col("tables")},
    )
    writes = events_with_sources.filter("target IS NOT NULL")
    return writes.select(explode("sources").alias("source"), "target").distinct()


def find_downstream_tables(edges: DataFrame, table: str) -> DataFrame:
    """Find every table downstream of ``table``, with its minimum ``hops`` and its predecessor."""
    start_nodes = literal_df(edges.sparkSession, "node string", [(table.lower(),)])
    downstream = hops_from(start_nodes, edges).filter("hops > 0")
    return downstream.selectExpr("node AS table_ref", "hops", "previous AS fed_by")


def find_lineage_components(edges: DataFrame) -> DataFrame:
    """Assign each table to its connected component in the lineage graph, ignoring edge direction."""
    return connected_components(edges).selectExpr(
        "node AS table_ref", "first_node AS family_id", "node_count AS family_size"
    )
