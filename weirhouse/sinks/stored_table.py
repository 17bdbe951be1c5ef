"""Parquet tables with atomic, manifest-based commits.

Spark writes every load to a new directory. A small versioned manifest then lists the
directories that make up the table. Readers see the previous snapshot until the manifest
is committed, so a failed load leaves the table intact and a table can be overwritten from
its own contents. Committed files are immutable. Each table supports one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from weirhouse.errors import TableNotFound, WriteConflict
from weirhouse.functions.text import quoted
from weirhouse.operators.frames import empty_df
from weirhouse.sinks.column_types import (
    conform_to_schema,
    reporting_misfits,
    strip_length_limits,
)
from weirhouse.workspace import Folder

CommitMetadata = Mapping[str, Any]
_ROOT_PARTITION = ""
_LOAD_PREFIX = "load"
_MANIFEST_PREFIX = "_manifest-"


class Partitioning(NamedTuple):
    """Partitions a table into ``name=value`` directories by a SQL expression.

    Nulls map to ``none``. The expression should have bounded cardinality, like those below.
    """

    name: str
    expression: str

    @classmethod
    def by_month(cls, column: str, name: str = "month") -> Partitioning:
        """Partition by calendar month, formatted as ``yyyy-MM``."""
        return cls(name, f"date_format(date({column}), 'yyyy-MM')")

    @classmethod
    def by_day(cls, column: str, name: str = "day") -> Partitioning:
        """Partition by calendar day, formatted as ``yyyy-MM-dd``."""
        return cls(name, f"date({column})")

    @classmethod
    def by_id_block(
        cls, column: str, block_size: int = 1 << 18, num_partitions: int = 4096
    ) -> Partitioning:
        """Partition by ID range, so that updates to recent rows touch few partitions."""
        return cls("block", f"pmod({column} DIV {block_size}, {num_partitions})")

    @property
    def label(self) -> Column:
        """The column expression for a row's partition value."""
        return expr(f"coalesce(nullif(string({self.expression}), ''), 'none')")

    def labels_of(self, df: DataFrame) -> list[str]:
        """Return the sorted, distinct partition values in ``df``."""
        return sorted(value for (value,) in df.select(self.label).distinct().collect())

    def write(
        self, df: DataFrame, path: str, columns: Sequence[str] | None = None
    ) -> None:
        """Write ``df``, or only ``columns``, to a new directory as partitioned Parquet."""
        columns = columns or df.columns
        if self.name.lower() in map(str.lower, columns):
            raise ValueError(
                f"The partitioning needs a name other than that of column {self.name}"
            )
        output_df = df.select(*map(quoted, columns), self.label.alias(self.name))
        # Rebalancing avoids small files while still splitting very large partitions.
        output_df.hint("rebalance", self.name).write.partitionBy(self.name).parquet(
            path
        )

    def subfolders(self, folder: Folder) -> dict[str, str]:
        """Map each partition value to its subdirectory name in ``folder``."""
        entries = (
            entry for entry in folder.names() if entry.startswith(f"{self.name}=")
        )
        return {unquote(entry.partition("=")[2]): entry for entry in entries}


@dataclass(frozen=True)
class _Manifest:
    """A table snapshot. Paths to the table's own data are relative, so the table can be moved."""

    definition: str
    partitioning: Partitioning | None = None
    version: int = 0
    folders: Mapping[str, list[str]] = field(default_factory=dict)
    last_load: list[str] = field(default_factory=list)
    notes: CommitMetadata = field(default_factory=dict)
    dropped: bool = False

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(json.loads(self.definition))

    def folders_of(self, partitions: Collection[str] | None) -> list[str]:
        values = self.folders if partitions is None else set(partitions)
        return [
            folder for value in sorted(values) for folder in self.folders.get(value, [])
        ]

    def in_use(self) -> set[str]:
        """Return the directories this snapshot references and their parent load directories."""
        folders = {*self.folders_of(None), *self.last_load}
        return folders | {name.partition("/")[0] for name in folders}

    def without(self, partitions: Collection[str]) -> _Manifest:
        remaining = self.folders.keys() - set(partitions)
        return replace(
            self, folders={value: self.folders[value] for value in remaining}
        )


class StoredTable:
    """A versioned Parquet table stored at ``path``.

    ``partitioning`` applies when the table is created or overwritten; other writes use
    the stored partitioning. The ``notes`` passed to a write are metadata committed
    atomically with its rows, which makes them safe for checkpointing job progress.
    """

    def __init__(
        self, spark: SparkSession, path: str, partitioning: Partitioning | None = None
    ):
        self.spark = spark
        self.partitioning = partitioning
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def exists(self) -> bool:
        """Return whether the table has been committed, even if empty, and not dropped since."""
        return not self._latest().dropped

    def definition(self) -> StructType:
        """Return the declared schema, including length limits."""
        return self._current().schema

    def notes(self) -> CommitMetadata:
        """Return the accumulated commit metadata."""
        return self._current().notes if self.exists() else {}

    def parts(self) -> list[str]:
        """Return the values of the non-empty partitions."""
        return sorted(self._current().folders)

    def parts_of(self, df: DataFrame) -> list[str]:
        """Return the values of the partitions that ``df`` would be written to."""
        partitioning = self._current_or_new(df).partitioning
        return [_ROOT_PARTITION] if partitioning is None else partitioning.labels_of(df)

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the current snapshot's Parquet directories, for use by external tools."""
        return self._located(self._current().folders_of(partitions))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, or only ``partitions``. Later writes do not affect it."""
        manifest = self._current()
        return self._read(manifest, manifest.folders_of(partitions))

    def read_last_load(self) -> DataFrame:
        """Read only the rows from the latest write."""
        manifest = self._current()
        return self._read(manifest, manifest.last_load)

    def attach(self, parquet_path: str, schema: StructType) -> None:
        """Point the table at existing Parquet data, which is never copied or modified."""
        folders = {_ROOT_PARTITION: [Folder(self.spark, parquet_path).qualified()]}
        self._publish(
            _Manifest(schema.json(), version=self._version(), folders=folders)
        )

    def overwrite(
        self,
        df: DataFrame,
        schema: StructType | None = None,
        notes: CommitMetadata | None = None,
    ) -> None:
        """Replace the data, schema and commit metadata. ``schema`` defaults to ``df.schema``."""
        base = _Manifest(
            (schema or df.schema).json(), self.partitioning, self._version()
        )
        self._publish(self._loaded(base, df), notes)

    def reload(self, df: DataFrame, notes: CommitMetadata | None = None) -> None:
        """Replace the data, preserving the schema."""
        self._publish(
            self._loaded(replace(self._current_or_new(df), folders={}), df), notes
        )

    def append(self, df: DataFrame, notes: CommitMetadata | None = None) -> None:
        """Append rows, matching columns by name. Create the table if it does not exist."""
        self._publish(self._loaded(self._current_or_new(df), df), notes)

    def append_missing(self, df: DataFrame, keys: list[str]) -> None:
        """Append only rows whose key is not already in the table, making reruns idempotent."""
        self.append(df.join(self.read(), keys, "left_anti") if self.exists() else df)

    def rewrite(
        self,
        partitions: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
        notes: CommitMetadata | None = None,
    ) -> None:
        """Rewrite ``partitions`` with ``transform``, leaving other partitions' files untouched.

        Partitions that become empty are removed from the table.
        """
        base = self._current()
        df = transform(self._read(base, base.folders_of(partitions)))
        self._publish(self._loaded(base.without(partitions), df), notes)

    def drop(self) -> None:
        """Drop the table and free its name. Data files remain until their owner expires them."""
        self._publish(_Manifest("", version=self._current().version, dropped=True))

    def compact(self) -> None:
        """Compact each fragmented partition into one directory without changing its rows."""
        base = self._current()
        if fragmented := [
            value for value, paths in base.folders.items() if len(paths) > 1
        ]:
            df = self._read(base, base.folders_of(fragmented))
            compacted = self._loaded(base.without(fragmented), df)
            self._publish(replace(compacted, last_load=base.last_load))

    def superseded_loads(self) -> list[str]:
        """Return unreferenced load directories. Call only when no write is in progress."""
        in_use = self._latest().in_use()
        load_dirs = [
            name for name in self._folder.names() if name.startswith(f"{_LOAD_PREFIX}-")
        ]
        return self._located([name for name in load_dirs if name not in in_use])

    def _loaded(
        self, base: _Manifest, df: DataFrame, prefix: str = _LOAD_PREFIX
    ) -> _Manifest:
        """Write ``df`` to a new directory and return ``base`` with it added, without committing."""
        with self._folder.new_child(
            prefix, keep=True
        ) as load_path, reporting_misfits():
            load_name, df = load_path.rpartition("/")[2], conform_to_schema(
                df, base.schema
            )
            if base.partitioning is None:
                df.write.parquet(load_path)
                new_dirs = {_ROOT_PARTITION: load_name}
            else:
                base.partitioning.write(df, load_path)
                entries = base.partitioning.subfolders(self._folder.child(load_name))
                new_dirs = {
                    value: f"{load_name}/{entry}" for value, entry in entries.items()
                }
        if not new_dirs:
            self._folder.discard(load_name)
        updated = {
            value: [*base.folders.get(value, []), name]
            for value, name in new_dirs.items()
        }
        return replace(
            base, folders={**base.folders, **updated}, last_load=list(new_dirs.values())
        )

    def _publish(
        self, manifest: _Manifest, notes: CommitMetadata | None = None
    ) -> None:
        """Commit ``manifest`` as the version following its base version."""
        manifest = replace(
            manifest,
            version=manifest.version + 1,
            notes={**manifest.notes, **(notes or {})},
        )
        name = _manifest_name(manifest.version)
        text = json.dumps(asdict(manifest))
        if self._version() >= manifest.version or not self._folder.publish_text(
            name, text
        ):
            raise WriteConflict(f"Another writer changed {self.path} during this load")

    def _read(self, manifest: _Manifest, folders: list[str]) -> DataFrame:
        schema = strip_length_limits(manifest.schema)
        if not folders:
            return empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*self._located(folders))

    def _located(self, folders: list[str]) -> list[str]:
        load_prefix = f"{_LOAD_PREFIX}-"
        return [
            f"{self.path}/{name}" if name.startswith(load_prefix) else name
            for name in folders
        ]

    def _version(self) -> int:
        names = self._folder.names(f"{_MANIFEST_PREFIX}*")
        return (
            int(names[-1].removeprefix(_MANIFEST_PREFIX).removesuffix(".json"))
            if names
            else 0
        )

    def _latest(self) -> _Manifest:
        if not (version := self._version()):
            return _Manifest("", dropped=True)
        payload = json.loads(self._folder.read_text(_manifest_name(version)))
        partitioning = payload.pop("partitioning")
        return _Manifest(
            partitioning=partitioning and Partitioning(*partitioning), **payload
        )

    def _current(self) -> _Manifest:
        if (manifest := self._latest()).dropped:
            raise TableNotFound(f"No table is stored at {self.path}")
        return manifest

    def _current_or_new(self, df: DataFrame) -> _Manifest:
        if self.exists():
            return self._current()
        return _Manifest(df.schema.json(), self.partitioning)


class AutoCompactingTable(StoredTable):
    """A table with automatic tiered compaction and snapshot expiration, for frequent writes.

    Before an append, ``merge_at`` or more directories in the same partition and tier are compacted
    into one. After ``n`` appends, a partition has ``O(log n)`` directories and each row has been
    rewritten ``O(log n)`` times. Directories and manifests written by this instance are deleted
    ``kept_versions`` commits after being superseded, so readers must finish within that window.
    Files left by earlier runs are not cleaned up.
    """

    merge_at = 8
    kept_versions = 8

    def __init__(
        self, spark: SparkSession, path: str, partitioning: Partitioning | None = None
    ):
        super().__init__(spark, path, partitioning)
        self._published: list[_Manifest] = []

    def append(self, df: DataFrame, notes: CommitMetadata | None = None) -> None:
        tier = 0
        while self.exists() and self._merge_tier(tier):
            tier += 1
        super().append(df, notes)

    def _merge_tier(self, tier: int) -> bool:
        base = self._current()
        to_compact = []
        retained = {}
        for partition, folders in base.folders.items():
            tier_dirs = [name for name in folders if _get_compaction_tier(name) == tier]
            eligible_dirs = tier_dirs if len(tier_dirs) >= self.merge_at else []
            to_compact += eligible_dirs
            retained[partition] = [
                name for name in folders if name not in eligible_dirs
            ]
        if to_compact:
            df = self._read(base, to_compact)
            df = df.hint("rebalance") if base.partitioning is None else df
            compacted = self._loaded(
                replace(base, folders=retained), df, f"{_LOAD_PREFIX}-{tier + 1}"
            )
            self._publish(replace(compacted, last_load=base.last_load))
        return bool(to_compact)

    def _publish(
        self, manifest: _Manifest, notes: CommitMetadata | None = None
    ) -> None:
        super()._publish(manifest, notes)
        self._published.append(replace(manifest, version=manifest.version + 1))
        if len(self._published) > self.kept_versions + 1:
            expired = self._published.pop(0)
            for name in sorted(expired.in_use() - self._published[0].in_use()):
                self._folder.discard(name)
            self._folder.discard(_manifest_name(expired.version))


def _get_compaction_tier(folder: str) -> int:
    """Parse the compaction tier from ``load-<tier>-<id>``. Return 0 for ``load-<id>``."""
    tokens = folder.partition("/")[0].split("-")
    return int(tokens[1]) if len(tokens) == 3 else 0


def _manifest_name(version: int) -> str:
    return f"{_MANIFEST_PREFIX}{version:010d}.json"
