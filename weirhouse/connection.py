"""Access-controlled entry point for all reads, writes, exports and mounts."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from weirhouse.access.directory import Directory
from weirhouse.access.grants import Catalog
from weirhouse.access.guard import require_admission
from weirhouse.errors import AccessDenied
from weirhouse.settings import Caller, Settings
from weirhouse.sinks.column_types import ColumnTypes
from weirhouse.sinks.exports import DateWindow, ExportReceipt, export_rows
from weirhouse.sinks.stored_table import StoredTable
from weirhouse.sources.lake import Lake
from weirhouse.warehouses.base import (
    DEFAULT_MODE,
    PARTITION_ID_COLUMN,
    Login,
    ReplaceResult,
    Warehouse,
    normalize_save_mode,
)
from weirhouse.warehouses.copy import copy_tables
from weirhouse.warehouses.parquet import ParquetWarehouse
from weirhouse.warehouses.retirement import archive_and_delete_rows
from weirhouse.warehouses.slices import PartitionBound, resolve_read_partitioning
from weirhouse.workspace import Folder, get_scratch_folder, stage_to_parquet

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Stores:
    """The data stores of a deployment.

    ``warehouse`` and ``cloud`` are factories that open the primary and cloud warehouses for a
    login. Fetch passwords inside them, as they are only called for authorised callers.
    ``bulk`` optionally opens the primary warehouse with a faster connector for staged transfers.
    """

    warehouse: Callable[[Login], Warehouse] = field(repr=False)
    cloud: Callable[[Login], Warehouse] = field(repr=False)
    lake: Lake
    bulk: Callable[[Login], Warehouse] | None = field(default=None, repr=False)

    @classmethod
    def in_folder(cls, spark: SparkSession, root: str) -> Stores:
        """Create Parquet-backed warehouses in ``root/<database>`` and a lake in ``root/lake``."""

        def open_database(login: Login) -> Warehouse:
            return ParquetWarehouse(spark, f"{root}/{login.database}", login.schema)

        return cls(open_database, open_database, Lake(spark, f"{root}/lake"))


class Storage(NamedTuple):
    """An environment's storage account and container in the data lake."""

    environment: str
    account: str
    container: str


class Connection:
    """A single caller's connection to the data stores.

    The caller is checked against ``directory`` once, before any data is accessed, and
    ``AccessDenied`` is raised on failure. Without a directory, only pre-authorised callers
    are allowed. Exports also require the grants ``catalog``.
    """

    def __init__(
        self,
        spark: SparkSession,
        caller: Caller,
        stores: Stores,
        directory: Directory | None = None,
        catalog: Catalog | None = None,
        settings: Settings | None = None,
    ):
        self.spark = spark
        self.caller = caller
        self.settings = settings or Settings.of(spark)
        self.environment = self.settings.environment(caller)
        if self.environment is None:
            raise ValueError(
                f"Resource group {caller.resource_group} belongs to no environment"
            )
        self.acting_group = self.settings.acting_group(caller)
        self._unguarded_stores = stores
        self._directory = directory
        self._catalog = catalog

    @cached_property
    def _stores(self) -> Stores:
        """Authorise the caller and return the stores.

        All store access goes through this property, so no operation can skip the check.
        """
        require_admission(self.caller, self._directory, self.settings)
        return self._unguarded_stores

    def storage(self, environment: str | None = None) -> Storage:
        """Return the storage account and container of an environment (default: the caller's)."""
        environment = environment or self.environment
        account = self.settings.storage_account(environment)
        return Storage(environment, account, account)

    def warehouse(self, *, bulk: bool = False) -> Warehouse:
        """Open the primary warehouse for this caller. Also use this to run other statements."""
        stores = self._stores
        login_name = self.settings.login_name(self.caller)
        open_warehouse = stores.bulk if bulk and stores.bulk else stores.warehouse
        return open_warehouse(
            Login(login_name, self.acting_group, self.settings.database)
        )

    def cloud(
        self,
        schema: str = "",
        *,
        database: str | None = None,
        compute: str | None = None,
        role: str | None = None,
    ) -> Warehouse:
        """Open the cloud warehouse in ``schema``. The role defaults to the acting group."""
        login = Login(
            name=self.settings.login_name(self.caller),
            role=self.acting_group if role is None else role,
            database=database or self.settings.cloud_database,
            schema=schema,
            compute=compute or self.settings.cloud_compute,
        )
        return self._stores.cloud(login)

    def lake(self) -> Lake:
        """Return the data lake, for reading, writing and resolving mounted paths."""
        return self._stores.lake

    def read(
        self,
        query: str,
        parameters: Sequence[Any] = (),
        *,
        predicates: Sequence[str] | None = None,
        split_on: str | None = None,
        lower_bound: PartitionBound | None = None,
        upper_bound: PartitionBound | None = None,
        slice_count: int = 1,
        slice_column: str | None = None,
        echo: bool = False,
        bulk: bool = False,
    ) -> DataFrame:
        """Run a query on the primary warehouse, binding ``parameters`` to ``?`` placeholders.

        The read is partitioned by ``predicates``, or into ``slice_count`` ranges of the
        ``split_on`` column. ``slice_column`` names an output column for each row's partition ID.
        ``echo`` prints only the query text. ``bulk`` uses the bulk connector, if configured.
        """
        warehouse = self.warehouse(bulk=bulk)
        partitioning = resolve_read_partitioning(
            predicates, split_on, lower_bound, upper_bound, slice_count
        )
        if echo:
            print(query)
        rows = warehouse.read_query(query, partitioning, parameters)
        return rows.withColumnRenamed(
            PARTITION_ID_COLUMN, slice_column or PARTITION_ID_COLUMN
        ).drop(PARTITION_ID_COLUMN)

    def read_staged(
        self, query: str, parameters: Sequence[Any] = (), **read_options: Any
    ) -> DataFrame:
        """Like ``read``, but eagerly unload the result to its own staging folder and read it back.

        The warehouse is queried only once, however often the result is used.
        """
        return stage_to_parquet(
            self.read(query, parameters, bulk=True, **read_options), "unload"
        )

    def write(
        self,
        rows: DataFrame,
        table: str,
        mode: str = DEFAULT_MODE,
        column_types: ColumnTypes = (),
        misfits: StoredTable | None = None,
    ) -> bool:
        """Write to a table in the primary warehouse; see ``Warehouse.write``."""
        return self.warehouse().write(
            rows, table, mode, column_types=column_types, misfits=misfits
        )

    def write_staged(
        self,
        rows: DataFrame,
        table: str,
        mode: str = DEFAULT_MODE,
        truncate: bool = False,
    ) -> bool:
        """Materialise ``rows`` in a staging folder, then load the table from the staged files.

        This keeps the warehouse busy only for the load, rather than waiting on the computation.
        """
        warehouse = self.warehouse(bulk=True)
        mode = normalize_save_mode(mode)
        with Folder(self.spark, get_scratch_folder(self.spark)).new_child(
            "bulk", keep=False
        ) as staging_path:
            rows.write.parquet(staging_path)
            staged_rows = self.spark.read.schema(rows.schema).parquet(staging_path)
            return warehouse.write(staged_rows, table, mode, truncate=truncate)

    def delete(self, table: str, condition: str) -> int:
        """Delete matching rows from a table in the primary warehouse.

        Use ``cloud(schema).delete`` for the cloud warehouse.
        """
        return self.warehouse().delete(table, condition)

    def replace_where(
        self, rows: DataFrame, table: str, condition: str
    ) -> ReplaceResult:
        """Replace the rows matching ``condition``, e.g. to reload a period; see ``Warehouse``."""
        counts = self.warehouse().replace_where(rows, table, condition)
        log.info("%s where %s: %s", table, condition, counts)
        return counts

    def retire(self, tables: Sequence[str], condition: str, location: str) -> Folder:
        """Move matching rows to an archive in the caller's lake and return the archive folder.

        See ``archive_and_delete_rows``.
        """
        _, account, container = self.storage()
        archive = Folder(
            self.spark, self.lake().folder_address(account, container, location)
        )
        archive_and_delete_rows(self.warehouse(), tables, condition, archive)
        return archive

    def cloud_read(
        self,
        schema: str = "",
        table: str | None = None,
        query: str | None = None,
        **login_options: str,
    ) -> DataFrame:
        """Read a table or query from the cloud warehouse, passing ``login_options`` to ``cloud``."""
        cloud = self.cloud(schema, **login_options)
        if (table is None) == (query is None):
            raise ValueError("Give either a table or a query")
        return cloud.read_query(query) if table is None else cloud.read_table(table)

    def cloud_write(
        self,
        schema: str,
        table: str,
        rows: DataFrame,
        mode: str = DEFAULT_MODE,
        **login_options: str,
    ) -> bool:
        """Write to a table in the cloud warehouse, passing ``login_options`` to ``cloud``."""
        return self.cloud(schema, **login_options).write(rows, table, mode)

    def copy_to_cloud(
        self,
        tables: Sequence[str],
        schema: str,
        checkpoint_path: str,
        **login_options: str,
    ) -> DataFrame:
        """Copy tables from the primary warehouse to the cloud warehouse; see ``copy_tables``."""
        checkpoint_folder = Folder(self.spark, checkpoint_path)
        return copy_tables(
            self.warehouse(),
            self.cloud(schema, **login_options),
            tables,
            checkpoint_folder,
        )

    def export(
        self,
        schema: str,
        table: str,
        location: str,
        environment: str | None = None,
        window: DateWindow | None = None,
        **read_options: Any,
    ) -> ExportReceipt:
        """Export a table, or a date window of it, as Parquet to ``location`` in an environment's lake.

        Three access checks run first, in order: the caller belongs to the group, the acting
        group has a grant on the schema, and the target is the test environment. The admin group
        is exempt from the last two. ``read_options`` are passed to ``read`` to parallelise it.
        """
        lake = self.lake()
        environment = (
            self.settings.test_environment if environment is None else environment
        )
        if self.acting_group != self.settings.admin_group:
            if not self._grants().is_granted(self.acting_group, schema):
                raise AccessDenied(
                    "schema", schema, f"it is not granted to {self.acting_group}"
                )
            if environment != self.settings.test_environment:
                raise AccessDenied(
                    "environment", environment, "only admins may export there"
                )
        if not (schema + table).replace("_", "").isalnum():
            raise ValueError(f"{schema!r} and {table!r} must be plain names")

        qualified_name = f"{schema}.{table}"
        rows = (window or DateWindow()).select(
            self.read(f"SELECT * FROM {qualified_name}", **read_options)
        )
        _, account, container = self.storage(environment)
        output_path = lake.folder_address(account, container, location)
        receipt = export_rows(rows, qualified_name, environment, output_path)
        log.info("%s", receipt)
        return receipt

    def read_granted(self, table: str, objects: DataFrame) -> DataFrame:
        """Read the rows of ``table`` whose ``object_id`` is in a schema granted to the acting group."""
        rows = self.warehouse().read_table(table)
        return self._grants().visible_rows(rows, objects, self.acting_group)

    def mount(
        self,
        account: str,
        container: str,
        lake_path: str,
        mount_path: str | None = None,
    ) -> str:
        """Mount a lake folder and return its mount point, generating one if none is given.

        In the test environment, an explicit ``mount_path`` must start with the managed prefix.
        """
        prefix = self.settings.mount_prefix
        is_test_env = self.environment == self.settings.test_environment
        if is_test_env and not (
            prefix if mount_path is None else mount_path
        ).startswith(prefix):
            raise ValueError(f"Mount path {mount_path} must start with {prefix}")
        return self.lake().mount(account, container, lake_path, mount_path)

    def unmount(self, mount_path: str) -> bool:
        """Unmount a path without deleting its files. Return False if it was not mounted."""
        return self.lake().unmount(mount_path)

    def _grants(self) -> Catalog:
        if self._catalog is None:
            raise ValueError(
                "This operation needs the connection to have a catalog of grants"
            )
        return self._catalog
