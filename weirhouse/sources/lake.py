"""Data lake access by storage account, container and path, or through mount points."""

from __future__ import annotations

import secrets
from collections.abc import Sequence
from datetime import datetime
from string import ascii_lowercase
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, replace, substring, url_decode, when
from pyspark.sql.types import StructType

from weirhouse.operators.frames import empty_df
from weirhouse.settings import Settings
from weirhouse.sinks.parquet_folder import ParquetFolder
from weirhouse.sinks.stored_table import Partitioning
from weirhouse.workspace import Folder, literal_path

MOUNT_SUFFIX_LENGTH = 20


class Lake:
    """Provides access to data lake containers and manages process-local mounts.

    Without a ``root``, containers resolve to ``abfss://`` URIs on the configured host,
    with credentials from the Hadoop configuration. With a ``root``, they resolve to
    ``root/account/container`` on any file system. A mount is only a path alias:
    mounting and unmounting perform no file I/O.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        settings: Settings | None = None,
    ):
        self.spark = spark
        self.root = root
        self.settings = settings or Settings.of(spark)
        self._mounts: dict[tuple[str, ...], tuple[str, str, str]] = {}

    def address(self, account: str, container: str, lake_path: str = "") -> str:
        """Return the URI that Spark uses for a path within a container."""
        if len(_split_path(account)) != 1 or len(_split_path(container)) != 1:
            raise ValueError(f"{account!r} and {container!r} must be plain names")
        if self.root is None:
            base_uri = f"abfss://{container}@{account}.{self.settings.lake_host}"
        else:
            base_uri = f"{self.root}/{account}/{container}"
        return "/".join([base_uri, *_split_path(lake_path)])

    def folder_address(self, account: str, container: str, lake_path: str) -> str:
        """Return the URI of an output directory, which must not be the container root."""
        if not _split_path(lake_path):
            raise ValueError(f"Name a folder within container {container}")
        return self.address(account, container, lake_path)

    def mount(
        self,
        account: str,
        container: str,
        lake_path: str,
        mount_path: str | None = None,
    ) -> str:
        """Mount a directory, replacing any mount at ``mount_path``, and return the mount point."""
        self.address(account, container, lake_path)
        mount_path = self._new_mount_path() if mount_path is None else mount_path
        self._mounts[_split_path(mount_path)] = (account, container, lake_path)
        return mount_path

    def unmount(self, mount_path: str) -> bool:
        """Remove a mount. Return False if nothing was mounted at ``mount_path``."""
        return self._mounts.pop(_split_path(mount_path), None) is not None

    def resolve(self, path: str) -> str:
        """Resolve a path at or under a mount point to a URI for Spark readers and writers."""
        return self.address(*self._locate(path))

    def read(
        self,
        path: str,
        schema: StructType | str | None = None,
        file_format: str = "parquet",
        **options: str,
    ) -> DataFrame:
        """Read a mounted path recursively, adding a container-relative ``folder`` column.

        Object stores have no empty directories, so given a schema, a missing path reads as empty.
        """
        account, container, lake_path = self._locate(path)
        return self.read_at(
            account, container, [lake_path], schema, file_format, **options
        )

    def read_at(
        self,
        account: str,
        container: str,
        lake_paths: Sequence[str],
        schema: StructType | str | None = None,
        file_format: str = "parquet",
        **options: str,
    ) -> DataFrame:
        """Read container paths like ``read``, without requiring a mount."""
        uris = [self.address(account, container, path) for path in lake_paths]
        container_root = Folder(self.spark, self.address(account, container))
        if schema is not None:
            uris = [
                uri
                for uri, path in zip(uris, lake_paths)
                if container_root.exists(path)
            ]
        if not uris:
            return empty_df(self.spark, schema).select(lit("").alias("folder"), "*")
        reader = self.spark.read.options(recursiveFileLookup=True, **options)
        df = reader.load(list(map(literal_path, uris)), file_format, schema)
        return df.select(_relative_folder_column(container_root.uri()), "*")

    def write(
        self,
        df: DataFrame,
        path: str,
        *,
        append: bool = False,
        partitioning: Partitioning | None = None,
    ) -> None:
        """Overwrite or append to a plain Parquet directory at or under a mount point."""
        folder = ParquetFolder(
            self.spark, self.folder_address(*self._locate(path)), partitioning
        )
        if append:
            folder.append(df)
        else:
            folder.overwrite(df)

    def _locate(self, path: str) -> tuple[str, str, str]:
        segments = _split_path(path)
        for prefix_length in range(len(segments), -1, -1):
            if segments[:prefix_length] in self._mounts:
                account, container, lake_path = self._mounts[segments[:prefix_length]]
                return (
                    account,
                    container,
                    "/".join([lake_path, *segments[prefix_length:]]),
                )
        raise FileNotFoundError(f"Nothing is mounted at {path}")

    def _new_mount_path(self) -> str:
        now = datetime.now(ZoneInfo(self.settings.mount_time_zone))
        suffix = "".join(
            secrets.choice(ascii_lowercase) for _ in range(MOUNT_SUFFIX_LENGTH)
        )
        return f"{self.settings.mount_prefix}{now:%Y%m%d%H%M%S}{suffix}/"


def _split_path(path: str) -> tuple[str, ...]:
    segments = tuple(segment for segment in path.split("/") if segment not in ("", "."))
    if ".." in segments:
        raise ValueError(f"A lake path must not lead upwards: {path}")
    return segments


def _relative_folder_column(base_uri: str) -> Column:
    """Return a ``folder`` column with each row's source directory relative to ``base_uri``."""
    path = col("_metadata.file_path")
    folder_length = length(path) - len(base_uri) - length("_metadata.file_name") - 2
    encoded = substring(path, len(base_uri) + 2, folder_length)
    decoded = url_decode(replace(encoded, lit("+"), lit("%2B")))
    return when(encoded.contains("%"), decoded).otherwise(encoded).alias("folder")
