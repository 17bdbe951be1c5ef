"""What the jobs start from: a folder of tables, and stores that hold them."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime
from functools import cached_property, wraps
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from weirhouse.access.directory import Directory
from weirhouse.access.grants import Catalog
from weirhouse.access.guard import check_sessions
from weirhouse.activity.calls import filter_by_kind
from weirhouse.connection import Connection, Stores
from weirhouse.errors import AccessDenied
from weirhouse.operators.frames import empty_df
from weirhouse.settings import Caller, Settings
from weirhouse.sinks.stored_table import Partitioning, StoredTable
from weirhouse.sources.tables import read_table, stream_table, table_path
from weirhouse.warehouses.parquet import ParquetWarehouse
from weirhouse.workspace import new_run_folder, stage_to_parquet

log = logging.getLogger(__name__)

Job = Callable[..., DataFrame]

# The callers as whom the jobs run unless they are given another.
ANALYST = Caller("zeli.gomru@corp.example", "APP_CORE", "rg-uat")
LOAD_TESTER = Caller(ANALYST.user_name, "APP_CORE", "rg-nft")
SCHEDULER = Caller("svc-runner", "APP_CORE", "rg-pro", job_type="WORKFLOW")
TRUSTED = Caller("svc-runner", "APP_CORE", "rg-uat", pre_authorized=True)

# By default, audits call use from this time on recent, and models are judged on the calls since.
LAST_QUARTER = datetime(2024, 10, 1)


class Inputs:
    """One run's view of the tables in ``data_dir``. A table is opened only when asked for."""

    def __init__(self, spark: SparkSession, data_dir: str, folder: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.settings = Settings.of(spark)
        self._folder = folder

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def stream(self, name: str) -> DataFrame:
        """A table as a stream."""
        return stream_table(self.spark, self.data_dir, name)

    def path(self, name: str) -> str:
        """Where a table lies."""
        return table_path(self.data_dir, name)

    @cached_property
    def directory(self) -> Directory:
        """The groups and their members."""
        return Directory(self["directory_entries"], self["group_members"])

    @cached_property
    def catalog(self) -> Catalog:
        """The first warehouse's permissions."""
        return Catalog(
            self["db_permissions"], self["db_principals"], self["db_schemas"]
        )

    @cached_property
    def checked_sessions(self) -> DataFrame:
        """Every session with the guard's decision."""
        return check_sessions(self["access_sessions"], self.directory, self.settings)

    def checked_sessions_with(self, *call_kinds: str) -> DataFrame:
        """Like ``checked_sessions``, but only those that made a call of these kinds are judged."""
        callers = (
            filter_by_kind(self["access_calls"], *call_kinds)
            .select("session_id")
            .distinct()
        )
        sessions = self["access_sessions"].join(callers, "session_id", "left_semi")
        return check_sessions(
            stage_to_parquet(sessions, "sessions"), self.directory, self.settings
        )

    @cached_property
    def folder(self) -> str:
        """Where this run writes: the folder it was given, or else a new one."""
        folder = self._folder or new_run_folder(self.spark, "run")
        log.info("This run's folder is %s", folder)
        return folder

    def output(
        self, name: str, partitioning: Partitioning | None = None
    ) -> StoredTable:
        """A table in the run's folder."""
        return StoredTable(self.spark, f"{self.folder}/{name}", partitioning)

    def warehouse(self, *tables: str, database: str | None = None) -> ParquetWarehouse:
        """A database of the run, by default the first warehouse.

        Those of ``tables`` that it does not hold yet are taken in where they lie.
        """
        path = f"{self.folder}/{database or self.settings.database}"
        warehouse = ParquetWarehouse(self.spark, path)
        for table in tables:
            name = table.rpartition(".")[2]
            stored = warehouse.table(table)
            if not stored.exists():
                stored.attach(self.path(name), self[name].schema)
        return warehouse

    def connect(
        self, caller: Caller, *tables: str, catalog: Catalog | None = None
    ) -> Connection:
        """A connection to the run's stores, whose first warehouse holds ``tables``."""
        self.warehouse(*tables)
        directory = None if caller.pre_authorized else self.directory
        stores = Stores.in_folder(self.spark, self.folder)
        return Connection(self.spark, caller, stores, directory, catalog, self.settings)


def empty_if_denied(columns: str) -> Callable[[Job], Job]:
    """Make a job log a refusal and return no rows of ``columns``, instead of failing."""

    def decorate(job: Job) -> Job:
        @wraps(job)
        def guarded(spark: SparkSession, data_dir: str, **options: Any) -> DataFrame:
            try:
                return job(spark, data_dir, **options)
            except AccessDenied as refusal:
                log.warning("%s: %s", job.__name__, refusal)
                return empty_df(spark, columns)

        return guarded

    return decorate
