"""Shared storage paths, Parquet staging and file system utilities for Spark jobs.

File operations use the Hadoop FileSystem API, so paths can point to any
storage backend that the session can access.
"""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from copy import copy
from functools import lru_cache
from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scratch_folder_override: ContextVar[str | None] = ContextVar(
    "lent_scratch", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_KEY, None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {SHARED_FOLDER_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="weirhouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def get_scratch_folder(spark: SparkSession) -> str:
    """Return this application's scratch folder, which can be deleted after the application ends."""
    return f"{get_shared_folder(spark)}/weirhouse-{spark.sparkContext.applicationId}"


def new_run_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path for a run under the scratch folder."""
    return f"{get_scratch_folder(spark)}/{label}-{uuid4().hex}"


def stage_to_parquet(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` to Parquet in a new staging folder and read it back.

    The staged data survives executor loss. Unlike a checkpoint, it supports column
    pruning and gives the optimizer accurate size statistics.
    """
    return _write_and_reload(df, _new_staging_folder(df.sparkSession, label))


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Redirect staging to a temporary folder that is deleted when the block exits."""
    with Folder(spark, get_scratch_folder(spark)).new_child(
        "temporary", keep=False
    ) as folder:
        token = _scratch_folder_override.set(folder)
        try:
            yield
        finally:
            _scratch_folder_override.reset(token)


def stage_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Stage the result of ``compute`` and delete any intermediate data it staged."""
    folder = _new_staging_folder(spark, label)
    with temporary_scratch(spark):
        return _write_and_reload(compute(), folder)


class IncrementalStage:
    """An append-only Parquet staging area where each batch is written once."""

    def __init__(self, first: DataFrame, label: str):
        self._spark = first.sparkSession
        self._schema = first.schema
        self._folder = _new_staging_folder(self._spark, label)
        self.add(first)

    def add(self, df: DataFrame) -> DataFrame:
        """Stage ``df`` as a new batch and read back only that batch."""
        return _write_and_reload(
            df.select(*self._schema.names), f"{self._folder}/{uuid4().hex}"
        )

    def rows(self) -> DataFrame:
        """Return all rows staged so far."""
        return self._spark.read.schema(self._schema).parquet(
            self._folder, recursiveFileLookup=True
        )


def _new_staging_folder(spark: SparkSession, label: str) -> str:
    return f"{_scratch_folder_override.get() or get_scratch_folder(spark)}/{label}-{uuid4().hex}"


def _write_and_reload(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to Parquet and reload it, cleaning up the shuffle files it no longer needs."""
    spark = df.sparkSession
    previous_cleanup = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, True)
    try:
        df.write.parquet(folder)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_cleanup)
    return spark.read.schema(df.schema).parquet(folder)


@lru_cache(maxsize=64)
def java_class(spark: SparkSession, name: str) -> JavaClass:
    """Look up a class in the session's JVM by its fully qualified name."""
    return getattr(spark._jvm, name)


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark readers treat ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A folder on shared storage, which need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = java_class(spark, "org.apache.hadoop.fs.Path")
        self._files = self._at().getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._made: set[str] = set()

    def child(self, name: str) -> Folder:
        """Return a ``Folder`` for the child entry ``name``."""
        child = copy(self)
        child.path, child._made = f"{self.path}/{name}".rstrip("/"), set()
        return child

    def exists(self, name: str = "") -> bool:
        """Return whether this folder, or its entry ``name``, exists."""
        return self._files.exists(self._at(name))

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._at()).toString()

    def uri(self) -> str:
        """Return the encoded URI that prefixes ``_metadata.file_path`` for files in this folder."""
        return self._hadoop_path(self.qualified()).toUri().toString().rstrip("/")

    def mounted_path(self) -> str | None:
        """Return the local file system path, or None if the scheme is not ``file``."""
        scheme, _, path = self.qualified().partition(":")
        return path if scheme == "file" else None

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the direct children that match a glob pattern."""
        if not self.exists():
            return []
        glob_filter = java_class(self.spark, "org.apache.hadoop.fs.GlobFilter")(pattern)
        statuses = self._files.listStatus(self._at(), glob_filter)
        # Fetch the paths from the JVM as one string to avoid several Py4J calls per path.
        paths = java_class(self.spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        listing = (
            java_class(self.spark, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
        )
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        return self.read_bytes(name).decode()

    def read_bytes(self, name: str) -> bytes:
        """Read a small file as bytes."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Write a small UTF-8 file using ``publish_bytes``."""
        return self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> bool:
        """Write a small file atomically via a rename. Return False if ``name`` already exists."""
        temp_path = self._at(f"_draft-{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        published = not self.exists(name) and self._files.rename(
            temp_path, self._at(name)
        )
        if published:
            self._made.add(name)
        return published

    def move_to(self, target: Folder) -> None:
        """Move this folder or file within the same file system. ``target`` must not exist."""
        self._files.mkdirs(target._at().getParent())
        if target.exists() or not self._files.rename(self._at(), target._at()):
            raise OSError(f"{self.path} could not be moved to {target.path}")

    def merge_into(self, target: Folder) -> None:
        """Recursively move entries into ``target`` without overwriting existing ones."""
        if self.exists() and not target.exists():
            self.move_to(target)
        elif self._files.isDirectory(self._at()):
            for name in self.names():
                self.child(name).merge_into(target.child(name))

    @contextmanager
    def new_child(self, label: str, *, keep: bool) -> Iterator[str]:
        """Yield a unique subfolder path. Delete it on exit if the block fails or ``keep=False``."""
        name = f"{label}-{uuid4().hex}"
        self._made.add(name)
        should_keep = False
        try:
            yield f"{self.path}/{name}"
            should_keep = keep
        finally:
            if not should_keep:
                self.discard(name)

    def discard(self, name: str) -> None:
        """Delete an entry created by this instance, or a path under one. Ignore other paths.

        This is the only place where the library deletes files.
        """
        if name.partition("/")[0] in self._made and ".." not in name.split("/"):
            self._files.delete(self._at(name), True)
            self._made.discard(name)

    def _at(self, name: str = "") -> JavaObject:
        return self._hadoop_path(f"{self.path}/{name}")
