"""A warehouse accessed through its vendor's Spark connector."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from weirhouse.sinks.column_types import ColumnTypes
from weirhouse.sinks.stored_table import StoredTable
from weirhouse.warehouses.base import (
    DEFAULT_MODE,
    PARTITION_ID_COLUMN,
    Warehouse,
    normalize_save_mode,
)
from weirhouse.warehouses.slices import ReadPartitioning


class ConnectorWarehouse(Warehouse):
    """A warehouse backed by any ``source_format`` with ``dbtable`` and ``query`` options.

    ``options`` holds the login, role, database and so on, keyed by the connector's option
    names. They are passed with each call and never stored in the Spark session config.
    Parallel transfer, column types and write atomicity depend on the connector.
    """

    def __init__(
        self, spark: SparkSession, source_format: str, options: Mapping[str, str]
    ):
        self.spark = spark
        self.source_format = source_format
        self._options = dict(options)

    def read_table(self, table: str) -> DataFrame:
        return self.spark.read.load(
            format=self.source_format, dbtable=table, **self._options
        )

    def read_query(
        self,
        query: str,
        partitioning: ReadPartitioning | None = None,
        parameters: Sequence[Any] = (),
    ) -> DataFrame:
        if parameters:
            raise ValueError("A connector read binds no parameters")
        df = self.spark.read.load(
            format=self.source_format, query=query, **self._options
        )
        return (
            df if partitioning is None else partitioning.number(df, PARTITION_ID_COLUMN)
        )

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
        if column_types or misfits is not None:
            raise ValueError("A connector chooses the column types itself")
        df.write.save(
            format=self.source_format,
            mode=normalize_save_mode(mode),
            dbtable=table,
            truncate=truncate,
            **self._options,
        )
        return True
