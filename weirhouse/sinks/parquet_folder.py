"""Plain Parquet directories that can be read without this library.

Data is staged in a hidden work directory next to the target. A numbered write-ahead log entry
(a step) records the change, which is then applied by renames. An interrupted step is completed on
the next access, so data and metadata are committed together or not at all. Replaced files are
archived as ``superseded-<step>`` in the work directory. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from weirhouse.errors import TableNotFound, WriteConflict
from weirhouse.operators.frames import empty_df
from weirhouse.sinks.column_types import conform_to_schema, reporting_misfits
from weirhouse.sinks.stored_table import CommitMetadata, Partitioning
from weirhouse.workspace import Folder, literal_path

_ROOT_PARTITION = ""


class _Step(NamedTuple):
    number: int = 0
    load: str = ""
    replaced: Collection[str] = ()
    definition: str = ""
    notes: CommitMetadata = {}


class ParquetFolder:
    """A Parquet directory at ``path``, optionally partitioned into ``name=value`` directories."""

    def __init__(
        self, spark: SparkSession, path: str, partitioning: Partitioning | None = None
    ):
        self.spark = spark
        self.partitioning = partitioning
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        parent, separator, name = self.path.rpartition("/")
        self._work = Folder(
            spark, f"{parent}{separator}_{name.replace('=', '%3D')}.work"
        )

    def exists(self) -> bool:
        """Return whether the directory has any content, including from external writers."""
        self._settled()
        return bool(self._folder.names())

    def notes(self) -> CommitMetadata:
        """Return the commit metadata accumulated since the last overwrite."""
        return self._settled().notes

    def parts(self) -> list[str]:
        """Return the sorted values of the non-empty partitions."""
        self._settled()
        return sorted(self.partitioning.subfolders(self._folder))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions, or all by default, dropping the partition column."""
        schema, paths = self._schema(), [self.path]
        if partitions is not None:
            paths = [f"{self.path}/{subdir}" for subdir in self._subfolders(partitions)]
        if not paths:
            return empty_df(self.spark, schema)
        df = self.spark.read.schema(schema).parquet(*map(literal_path, paths))
        return df.drop(self.partitioning.name) if self.partitioning else df

    def overwrite(self, df: DataFrame, notes: CommitMetadata | None = None) -> None:
        """Overwrite all data and commit metadata, regardless of the existing layout."""
        self._change(df, [_ROOT_PARTITION] if self.exists() else [], notes or {})

    def append(self, df: DataFrame, notes: CommitMetadata | None = None) -> None:
        """Append rows, matching columns by name, without rewriting existing files."""
        df = conform_to_schema(df, self._schema()) if self.exists() else df
        self._change(df, [], {**self.notes(), **(notes or {})})

    def rewrite(
        self,
        partitions: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
        notes: CommitMetadata | None = None,
    ) -> None:
        """Rewrite ``partitions`` by applying ``transform``. Partitions left empty are dropped."""
        df = conform_to_schema(transform(self.read(partitions)), self._schema())
        self._change(
            df, self._subfolders(partitions), {**self.notes(), **(notes or {})}
        )

    def _subfolders(self, partitions: Collection[str]) -> list[str]:
        partition_dirs = self.partitioning.subfolders(self._folder)
        return [
            partition_dirs[value]
            for value in sorted(partition_dirs.keys() & set(partitions))
        ]

    def _schema(self) -> StructType:
        if not self.exists():
            raise TableNotFound(f"Nothing is stored at {self.path}")
        if schema_json := self._settled().definition:
            return StructType.fromJson(json.loads(schema_json))
        return self.spark.read.parquet(
            literal_path(self.path), recursiveFileLookup=True
        ).schema

    def _change(
        self, df: DataFrame, replaced_dirs: list[str], notes: CommitMetadata
    ) -> None:
        step_number = self._settled().number + 1
        with self._work.new_child(
            "load", keep=True
        ) as staging_path, reporting_misfits():
            if self.partitioning:
                self.partitioning.write(df, staging_path)
            else:
                df.write.parquet(staging_path)
        step = _Step(
            step_number,
            staging_path.rpartition("/")[2],
            replaced_dirs,
            df.schema.json(),
            notes,
        )
        if not self._work.publish_text(
            f"step-{step_number:010d}.json", json.dumps(step._asdict())
        ):
            raise WriteConflict(f"Another writer changed {self.path} during this load")
        self._settled()

    def _settled(self) -> _Step:
        """Return the latest step, rolling it forward first if it is incomplete."""
        names = self._work.names()
        latest_step_file = max(
            (name for name in names if name.startswith("step-")), default=None
        )
        if latest_step_file is None:
            return _Step()
        step = _Step(**json.loads(self._work.read_text(latest_step_file)))
        if f"done-{step.number}" not in names:
            archive_dir = self._work.child(f"superseded-{step.number}")
            for subdir in step.replaced:
                if not archive_dir.exists(subdir):
                    self._folder.child(subdir).move_to(archive_dir.child(subdir))
            self._work.child(step.load).merge_into(self._folder)
            self._work.publish_bytes(f"done-{step.number}", b"")
        return step
