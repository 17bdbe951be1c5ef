"""Shared building blocks for streaming jobs: checkpoint recovery and exactly-once batch writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from weirhouse.operators.frames import empty_df
from weirhouse.operators.joins import skew_join
from weirhouse.sinks.stored_table import Partitioning, AutoCompactingTable, StoredTable
from weirhouse.workspace import new_run_folder, temporary_scratch

TimePartitioner = Callable[[str], Partitioning]


class StreamJob(ABC):
    """Base class for a streaming job that stores its checkpoint and tables under ``folder``.

    A new job on the same folder resumes from the existing checkpoint.
    ``time_partitioner`` partitions tables by time; use ``Partitioning.by_day`` for high volumes.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        time_partitioner: TimePartitioner = Partitioning.by_month,
    ):
        self.spark = spark
        self.folder = folder
        self.period = time_partitioner

    @abstractmethod
    def narrow(self, stream: DataFrame) -> DataFrame:
        """Select the rows and columns the job needs; this is pushed down to the source scan."""

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the tables. The last batch may be replayed after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result over all batches processed so far."""

    def take(self, batch: DataFrame, batch_id: int) -> None:
        """Process a micro-batch, then clean up its staged data."""
        with temporary_scratch(self.spark):
            self.process(batch, batch_id)

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the streaming query; ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        return (
            self.narrow(stream)
            .writeStream.foreachBatch(self.take)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**(trigger or {"processingTime": "1 minute"}))
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        query = self.start(stream, availableNow=True)
        query.awaitTermination()
        if not any(progress.numInputRows for progress in query.recentProgress):
            # A stream with no files triggers no batch, so run an empty one to create the tables.
            self.take(empty_df(self.spark, self.narrow(stream).schema), -1)
        return self.result()

    def table(
        self, name: str, partitioning: Partitioning | None = None
    ) -> IdempotentBatchTable:
        """Return the named table in the job's folder."""
        return IdempotentBatchTable(self.spark, f"{self.folder}/{name}", partitioning)

    def call_log(self, name: str) -> CallLog:
        """Return the named table of deduplicated calls in the job's folder."""
        return CallLog(self.spark, f"{self.folder}/{name}", self.period("call_day"))


class IdempotentBatchTable(AutoCompactingTable):
    """A table that commits the batch ID with the data, so replayed batches are skipped."""

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this batch, or a later one, has already been committed."""
        return self.exists() and self.notes()["batch_id"] >= batch_id

    def append_batch(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch unless it has already been committed."""
        if not self.has_batch(batch_id):
            self.append(df, {"batch_id": batch_id})

    def merge_batch(
        self,
        df: DataFrame,
        batch_id: int,
        merge_fn: Callable[[DataFrame], DataFrame],
        get_affected_partitions: Callable[[DataFrame], list[str]] | None = None,
    ) -> None:
        """Rewrite the affected partitions by applying ``merge_fn`` to their union with the batch.

        The rows within ``df`` must already be merged. By default, the affected
        partitions are the ones those rows belong to.
        """
        if not self.exists():
            self.append_batch(df, batch_id)
        elif not self.has_batch(batch_id):
            df.persist()
            try:
                partitions = (get_affected_partitions or self.parts_of)(df)
                metadata = {"batch_id": batch_id}
                self.rewrite(
                    partitions,
                    lambda existing_df: merge_fn(existing_df.unionByName(df)),
                    metadata,
                )
            finally:
                df.unpersist()

    def parts_on(self, days: Collection[date]) -> list[str]:
        """Return the daily or monthly partitions that cover any of ``days``."""
        candidates = {
            partition
            for day in map(date.isoformat, days)
            for partition in (day, day[:7])
        }
        return [partition for partition in self.parts() if partition in candidates]

    def parts_from(self, day: date) -> list[str]:
        """Return the daily or monthly partitions that cover ``day`` or any later date."""
        return [
            partition
            for partition in self.parts()
            if partition >= day.isoformat()[: len(partition)]
        ]


class CallLog(IdempotentBatchTable):
    """A table of calls, deduplicated no matter how late a duplicate arrives.

    Duplicates have the same call date, so each batch is checked only against the
    dates it contains rather than the full history.
    """

    def add(
        self,
        calls: DataFrame,
        batch_id: int,
        enrich: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Append the new calls and return them; a replayed batch returns the same calls.

        ``enrich`` adds columns afterwards, so that deduplication runs on narrow rows.
        """
        if not self.has_batch(batch_id):
            new_calls = calls.distinct()
            if self.exists():
                existing_calls = self.on_days(
                    collect_distinct_dates(calls, "called_at")
                )
                new_calls = new_calls.join(existing_calls, "call_id", "left_anti")
            new_calls = enrich(new_calls).withColumn(
                "call_day", col("called_at").cast("date")
            )
            self.append_batch(new_calls, batch_id)
        return self.read_last_load()

    def on_days(self, days: Collection[date]) -> DataFrame:
        """Read the stored calls for the given dates."""
        return self.read(self.parts_on(days)).filter(col("call_day").isin(list(days)))


class SessionLookup:
    """A lookup table of session attributes, materialized once and partitioned by ID range.

    A batch's calls span few ID ranges, so partition pruning avoids joining against all sessions.
    """

    def __init__(self, sessions: DataFrame):
        spark = sessions.sparkSession
        partitioning = Partitioning.by_id_block("session_id")
        self._table = StoredTable(
            spark, new_run_folder(spark, "sessions"), partitioning
        )
        self._table.overwrite(sessions)

    def join(
        self, calls: DataFrame, how: str = "inner", *, batch: DataFrame | None = None
    ) -> DataFrame:
        """Join calls to their session attributes.

        If the ``batch`` that the calls were derived from is given, it determines which
        partitions to read, which avoids computing ``calls`` twice.
        """
        partitions = self._table.parts_of(calls if batch is None else batch)
        return skew_join(calls, self._table.read(partitions), "session_id", how)


def collect_distinct_dates(df: DataFrame, timestamp_column: str) -> list[date]:
    """Collect the distinct dates in a column, in ascending order."""
    return sorted(
        day
        for (day,) in df.select(col(timestamp_column).cast("date")).distinct().collect()
    )
