"""A warehouse of Parquet tables on shared storage, queried with Spark SQL."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from weirhouse.errors import TableNotFound
from weirhouse.functions.text import quoted
from weirhouse.sinks.stored_table import Partitioning, StoredTable
from weirhouse.warehouses.base import (
    PARTITION_ID_COLUMN,
    AtomicWarehouse,
    ReplaceResult,
    as_subquery,
    replace_rows_where,
)
from weirhouse.warehouses.query_text import (
    find_qualified_column_references,
    count_parameters,
    find_table_references,
    convert_brackets_to_backticks,
)
from weirhouse.warehouses.slices import ReadPartitioning
from weirhouse.workspace import Folder, stage_to_parquet, temporary_scratch

DEFAULT_SCHEMA = "dbo"


class ParquetWarehouse(AtomicWarehouse):
    """Tables stored at ``root/<schema>/<table>``, with case-preserving, case-insensitive names.

    The database name is the last path segment of ``root``. Queries can access only this
    database's tables, not other warehouses, session views or files.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str = ""):
        self.spark = spark
        self.root = root
        self.schema = schema or DEFAULT_SCHEMA

    def table(
        self, table: str, partitioning: Partitioning | None = None
    ) -> StoredTable:
        """Resolve a table name to a ``StoredTable``, which may not exist yet."""
        if not re.fullmatch(r"(\w+\.)?\w+", table):
            raise ValueError(f"{table!r} is not a table name")
        schema, _, name = table.rpartition(".")
        path = self.root
        for segment in (schema or self.schema, name):
            path = f"{path}/{self._entries(path).get(segment.lower(), segment)}"
        return StoredTable(self.spark, path, partitioning)

    def definition(self, table: str) -> StructType | None:
        stored_table = self.table(table)
        return stored_table.definition() if stored_table.exists() else None

    def read_table(self, table: str) -> DataFrame:
        return self.table(table).read()

    def read_query(
        self,
        query: str,
        partitioning: ReadPartitioning | None = None,
        parameters: Sequence[Any] = (),
    ) -> DataFrame:
        if (marker_count := count_parameters(query)) != len(parameters):
            raise ValueError(
                f"The query has {marker_count} parameters, but {len(parameters)} are given"
            )
        template, table_dfs = self._with_tables(
            f"SELECT * FROM {as_subquery(convert_brackets_to_backticks(query))}"
        )
        df = self.spark.sql(template, list(parameters) or None, **table_dfs)
        return (
            df if partitioning is None else partitioning.number(df, PARTITION_ID_COLUMN)
        )

    def replace_where(self, df: DataFrame, table: str, condition: str) -> ReplaceResult:
        """Replace matching rows in a single commit, rewriting only partitions with deletes."""
        stored_table = self.table(table)
        to_delete_df = stored_table.read().filter(condition)
        with temporary_scratch(self.spark):
            new_df = stage_to_parquet(df.filter(condition))
            counts = ReplaceResult(to_delete_df.count(), new_df.count())
            if any(counts):
                partitions = (
                    stored_table.parts_of(to_delete_df) if counts.deleted else []
                )
                stored_table.rewrite(
                    partitions,
                    lambda existing_df: replace_rows_where(
                        existing_df, condition, new_df
                    ),
                )
        return counts

    def drop(self, table: str) -> None:
        self.table(table).drop()

    def _with_tables(self, query: str) -> tuple[str, dict[str, DataFrame]]:
        """Return the query with placeholders for its tables, and the DataFrames to bind to them."""

        def escape_braces(text: str) -> str:
            return text.replace("{", "{{").replace("}", "}}")

        names_by_ref = {
            ref: self._own_name(ref.parts)
            for ref in find_table_references(self.spark, query)
        }
        unaliased = {name for ref, name in names_by_ref.items() if not ref.aliased}
        edits, aliases, placeholders = [], {}, {}
        for start, end, name, column in self._columns_with_schema(query, unaliased):
            table = name.partition(".")[2]
            same_name_tables = [
                other for other in unaliased if other.endswith(f".{table}")
            ]
            aliases[name] = table if len(same_name_tables) == 1 else name
            edits.append(
                (start, end, escape_braces(f"{quoted(aliases[name])}.{column}"))
            )
        for (start, end, parts, aliased), name in names_by_ref.items():
            placeholder = placeholders.setdefault(name, f"table_{len(placeholders)}")
            alias = "" if aliased else f" AS {quoted(aliases.get(name, parts[-1]))}"
            edits.append((start, end, f" {{{placeholder}}}{alias} "))

        template, offset = "", 0
        for start, end, replacement in sorted(edits):
            template = template + escape_braces(query[offset:start]) + replacement
            offset = end
        table_dfs = {
            placeholder: self.read_table(name)
            for name, placeholder in placeholders.items()
        }
        return (
            template + escape_braces(query[offset:]) if placeholders else query
        ), table_dfs

    def _columns_with_schema(
        self, query: str, tables: set[str]
    ) -> Iterator[tuple[int, int, str, str]]:
        """Yield ``(start, end, table, column)`` for each schema-qualified column of ``tables``."""
        tables_by_qualifier = {
            (*database, *name.split(".")): name
            for name in tables
            for database in ([], [self._database.lower()])
        }
        for start, end, parts in find_qualified_column_references(self.spark, query):
            for length in range(2, len(parts)):
                if name := tables_by_qualifier.get(
                    tuple(part.lower() for part in parts[:length])
                ):
                    column_parts = (
                        "*" if part is None else quoted(part) for part in parts[length:]
                    )
                    yield start, end, name, ".".join(column_parts)
                    break

    @property
    def _database(self) -> str:
        return self.root.rstrip("/").rpartition("/")[2]

    def _own_name(self, parts: Sequence[str]) -> str:
        """Normalize a ``[[database.]schema.]table`` identifier to lowercase ``schema.table``."""
        database = self._database
        relative_parts = (
            parts[1:]
            if len(parts) == 3 and parts[0].lower() == database.lower()
            else parts
        )
        if len(relative_parts) > 2 or not all(
            re.fullmatch(r"\w+", part) for part in relative_parts
        ):
            raise TableNotFound(f"{'.'.join(parts)} is no table of database {database}")
        return ".".join([self.schema, *relative_parts][-2:]).lower()

    def _entries(self, path: str) -> dict[str, str]:
        return {name.lower(): name for name in Folder(self.spark, path).names()}

    def _create(self, table: str, df: DataFrame, table_schema: StructType) -> None:
        self.table(table).overwrite(df, table_schema)

    def _insert(self, table: str, df: DataFrame, *, keep_rows: bool) -> None:
        if keep_rows:
            self.table(table).append(df)
        else:
            self.table(table).reload(df)
