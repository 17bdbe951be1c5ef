"""Locating table and column references in a Spark SQL query using Spark's own parser."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from weirhouse.errors import TableNotFound

# Match quoted text and comments first so they are skipped. A bracket after a value is a subscript.
_SQL_TOKEN_PATTERN = re.compile(
    r"""
    '(?:\\.|[^'\\])*' | "(?:\\.|[^"\\])*" | `[^`]*` | --[^\n]* | /\*.*?\*/
    | (?<![\w)\]`]) \[ (?P<bracketed>[^\W\d]\w*) \] | (?P<marker>\?)
    """,
    re.VERBOSE | re.DOTALL,
)
_THREE_PART_NAME_PATTERN = re.compile(r"\.\s*(\w+|`[^`]*`)\s*\.")
_ALIAS_NODE_TYPES = ("SubqueryAlias", "UnresolvedSubqueryColumnAliases")
# Leaf nodes that produce rows from the query text alone.
_CONSTANT_SOURCE_NODE_TYPES = (
    "LocalRelation",
    "OneRowRelation",
    "ResolvedInlineTable",
    "UnresolvedInlineTable",
    "UnresolvedTableValuedFunction",
)


class TableReference(NamedTuple):
    """A table identifier at ``query[start:end]``; ``aliased`` means no alias may be added."""

    start: int
    end: int
    parts: tuple[str, ...]
    aliased: bool


class ColumnReference(NamedTuple):
    """A column identifier at ``query[start:end]``. For a ``*``, ``parts`` ends in ``None``."""

    start: int
    end: int
    parts: tuple[str | None, ...]


def count_parameters(query: str) -> int:
    """Count the ``?`` parameter markers in a query."""
    return sum(1 for token in _SQL_TOKEN_PATTERN.finditer(query) if token["marker"])


def convert_brackets_to_backticks(query: str) -> str:
    """Convert bracket-quoted identifiers to Spark's backtick quoting."""
    return _SQL_TOKEN_PATTERN.sub(
        lambda token: f"`{token['bracketed']}`" if token["bracketed"] else token[0],
        query,
    )


def find_table_references(spark: SparkSession, query: str) -> list[TableReference]:
    """Return a query's table references in order of appearance, excluding CTE names.

    Raises ``TableNotFound`` if a source's name cannot be determined statically.
    """

    def visit_plan(
        node: JavaObject, cte_names: frozenset[str], aliased: bool
    ) -> Iterator[TableReference]:
        node_type = node.nodeName()
        children = _scala_seq_to_list(node.children())
        if node_type == "UnresolvedRelation":
            parts = tuple(_scala_seq_to_list(node.multipartIdentifier()))
            if len(parts) > 1 or parts[0].lower() not in cte_names:
                start, end = _get_source_span(node)
                follows_table_keyword = (
                    re.search(r"(?i)\bTABLE[\s(]*\Z", query[:start]) is not None
                )
                yield TableReference(
                    start, end, parts, aliased or follows_table_keyword
                )
        elif not children and node_type not in _CONSTANT_SOURCE_NODE_TYPES:
            raise TableNotFound("A query must name its tables plainly")
        for inner_plan in _scala_seq_to_list(node.innerChildren()):
            new_cte_names = (
                {inner_plan.alias().lower()} if node_type == "UnresolvedWith" else set()
            )
            is_recursive = new_cte_names and node.allowRecursion()
            yield from visit_plan(
                inner_plan,
                cte_names | new_cte_names if is_recursive else cte_names,
                False,
            )
            cte_names |= new_cte_names
        for child in children:
            yield from visit_plan(child, cte_names, node_type in _ALIAS_NODE_TYPES)

    return sorted(set(visit_plan(_parse_query(spark, query), frozenset(), False)))


def find_qualified_column_references(
    spark: SparkSession, query: str
) -> set[ColumnReference]:
    """Return column and ``*`` references with three or more parts, which may be schema-qualified."""

    def visit_plan(plan: JavaObject) -> Iterator[ColumnReference]:
        for expression in _scala_seq_to_list(plan.expressions()):
            yield from visit_expression(expression)
        for child in _scala_seq_to_list(plan.children()) + _scala_seq_to_list(
            plan.innerChildren()
        ):
            yield from visit_plan(child)

    def visit_expression(node: JavaObject) -> Iterator[ColumnReference]:
        node_type, parts = node.nodeName(), ()
        if node_type == "UnresolvedAttribute":
            parts = tuple(_scala_seq_to_list(node.nameParts()))
        elif node_type == "UnresolvedStar" and node.target().isDefined():
            parts = (*_scala_seq_to_list(node.target().get()), None)
        if len(parts) > 2:
            yield ColumnReference(*_get_source_span(node), parts)
        for child in _scala_seq_to_list(node.children()):
            yield from visit_expression(child)

    # Check the regex first: each node costs several JVM calls, and most queries have no such name.
    return (
        set(visit_plan(_parse_query(spark, query)))
        if _THREE_PART_NAME_PATTERN.search(query)
        else set()
    )


def _parse_query(spark: SparkSession, query: str) -> JavaObject:
    return spark._jsparkSession.sessionState().sqlParser().parseQuery(query)


def _get_source_span(node: JavaObject) -> tuple[int, int]:
    origin = node.origin()
    return origin.startIndex().get(), origin.stopIndex().get() + 1


def _scala_seq_to_list(sequence: JavaObject) -> list:
    return [sequence.apply(index) for index in range(sequence.size())]
