"""Warehouse base classes and shared save mode handling."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from weirhouse.errors import TableExists
from weirhouse.sinks.column_types import (
    ColumnTypes,
    conform_to_schema,
    build_table_schema,
    conforms_to_schema,
    require_flat_schema,
)
from weirhouse.sinks.stored_table import StoredTable
from weirhouse.warehouses.slices import ReadPartitioning
from weirhouse.workspace import stage_to_parquet, temporary_scratch

DEFAULT_MODE = "overwrite"
SAVE_MODES = ("overwrite", "append", "ignore", "error", "errorifexists")
PARTITION_ID_COLUMN = "_slice_no"


@dataclass(frozen=True)
class Login:
    """The user and session context for a warehouse connection. Never holds a password."""

    name: str
    role: str
    database: str
    schema: str = ""
    compute: str | None = None


class ReplaceResult(NamedTuple):
    """Counts of the rows deleted and inserted by a replace operation."""

    deleted: int
    loaded: int


def replace_rows_where(
    existing_df: DataFrame, condition: str, new_df: DataFrame
) -> DataFrame:
    """Return the existing rows where ``condition`` is false or null, plus all of ``new_df``."""
    retained_df = existing_df.filter(~expr(condition).eqNullSafe(True))
    return retained_df.unionByName(conform_to_schema(new_df, existing_df.schema))


def normalize_save_mode(mode: str) -> str:
    """Validate a save mode and return it in lowercase."""
    if mode.lower() not in SAVE_MODES:
        raise ValueError(
            f"Unknown save mode {mode!r}; use one of {', '.join(SAVE_MODES)}"
        )
    return mode.lower()


def as_subquery(query: str) -> str:
    """Wrap a query as a subquery aliased ``t``, allowing a trailing semicolon or comment."""
    return f"({query.rstrip().removesuffix(';')}\n) t"


class Warehouse(ABC):
    """Base class for a warehouse whose tables are addressed as ``table`` or ``schema.table``."""

    @abstractmethod
    def read_table(self, table: str) -> DataFrame:
        """Read an entire table."""

    @abstractmethod
    def read_query(
        self,
        query: str,
        partitioning: ReadPartitioning | None = None,
        parameters: Sequence[Any] = (),
    ) -> DataFrame:
        """Run a query in the warehouse's dialect; prepend ``PARTITION_ID_COLUMN`` if partitioned."""

    @abstractmethod
    def write(
        self,
        df: DataFrame,
        table: str,
        mode: str = DEFAULT_MODE,
        *,
        column_types: ColumnTypes = (),
        truncate: bool = False,
        misfits: StoredTable | None = None,
    ) -> bool:
        """Write to a table; return False if ``ignore`` mode is known to have skipped the write.

        ``column_types`` apply when the table is created. An overwrite recreates the table
        unless ``truncate`` preserves its schema. A row that violates the schema fails the
        whole write, unless a ``misfits`` table is given to quarantine it.
        """

    def replace_where(self, df: DataFrame, table: str, condition: str) -> ReplaceResult:
        """Replace the table's rows that match ``condition`` with the matching rows of ``df``.

        The operation is idempotent and preserves the table's schema.
        """
        with temporary_scratch(df.sparkSession):
            existing_df = stage_to_parquet(self.read_table(table))
            new_df = stage_to_parquet(df.filter(condition))
            self.write(
                replace_rows_where(existing_df, condition, new_df), table, truncate=True
            )
            return ReplaceResult(existing_df.filter(condition).count(), new_df.count())

    def delete(self, table: str, condition: str) -> int:
        """Delete the rows that match ``condition`` and return the deleted row count."""
        return self.replace_where(
            self.read_table(table).limit(0), table, condition
        ).deleted

    def drop(self, table: str) -> None:
        """Drop a table, so that later reads fail and its name can be reused."""
        self.execute(f"DROP TABLE {table}")

    def execute(self, statement: str, parameters: Sequence[Any] = ()) -> int:
        """Execute a statement that has no result set and return the affected row count."""
        raise NotImplementedError(f"{type(self).__name__} only reads and writes tables")


class AtomicWarehouse(Warehouse):
    """Base class for a warehouse with atomic writes."""

    @abstractmethod
    def definition(self, table: str) -> StructType | None:
        """Return the table's schema, or None if the table does not exist."""

    @abstractmethod
    def _create(self, table: str, df: DataFrame, table_schema: StructType) -> None:
        """Create or replace a table."""

    @abstractmethod
    def _insert(self, table: str, df: DataFrame, *, keep_rows: bool) -> None:
        """Load rows into an existing table, preserving its schema."""

    def write(
        self,
        df: DataFrame,
        table: str,
        mode: str = DEFAULT_MODE,
        *,
        column_types: ColumnTypes = (),
        truncate: bool = False,
        misfits: StoredTable | None = None,
    ) -> bool:
        mode = normalize_save_mode(mode)
        require_flat_schema(df.schema)
        existing_schema = self.definition(table)
        if existing_schema is not None and mode == "ignore":
            return False
        if existing_schema is not None and mode.startswith("error"):
            raise TableExists(f"Table {table} already exists")

        should_create = existing_schema is None or (
            mode == "overwrite" and not truncate
        )
        table_schema = (
            build_table_schema(df.schema, column_types)
            if should_create
            else existing_schema
        )
        if misfits is not None:
            is_valid = conforms_to_schema(df, table_schema)
            misfits.overwrite(df.filter(~is_valid))
            df = df.filter(is_valid)
        if should_create:
            self._create(table, df, table_schema)
        else:
            self._insert(table, df, keep_rows=mode == "append")
        return True
