"""Governed table transfers on Spark, with jobs for auditing access rules."""

from weirhouse.access.directory import Directory
from weirhouse.access.grants import Catalog
from weirhouse.connection import Connection, Stores
from weirhouse.errors import (
    AccessDenied,
    TableExists,
    TableNotFound,
    ValueDoesNotFit,
    WriteConflict,
)
from weirhouse.settings import Caller, Settings
from weirhouse.sinks.exports import DateWindow
from weirhouse.sinks.parquet_folder import ParquetFolder
from weirhouse.sinks.stored_table import Partitioning, StoredTable
from weirhouse.sources.lake import Lake

__all__ = [
    "AccessDenied",
    "Caller",
    "Catalog",
    "Connection",
    "DateWindow",
    "Directory",
    "Lake",
    "ParquetFolder",
    "Partitioning",
    "Settings",
    "StoredTable",
    "Stores",
    "TableExists",
    "TableNotFound",
    "ValueDoesNotFit",
    "WriteConflict",
]
