"""Streaming jobs that load incoming text files and ledger changes into the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.ledger.changes import (
    BY_MOVE_ID,
    get_latest_valid_changes,
    unusable_changes,
)
from weirhouse.operators.merge import latest_by_key
from weirhouse.sinks.stored_table import Partitioning
from weirhouse.sources.delimited import (
    IS_LOADED,
    IS_REJECTED,
    IS_SKIPPED,
    RecordLayout,
    get_valid_records,
    get_rejected_lines,
)
from weirhouse.streaming.job import StreamJob

# Files that arrive together tend to share a folder, and therefore a report partition.
_FOLDER_HASH_PARTITIONING = Partitioning(
    "bucket", "pmod(hash(regexp_extract(file_path, '^.*/', 0)), 1024)"
)


class LakeLoadJob(StreamJob):
    """Loads valid records, quarantines rejected lines, and maintains a per-file load report.

    The report includes a control total: the sum of ``control_field`` over the loaded records.
    """

    def __init__(
        self, spark: SparkSession, folder: str, layout: RecordLayout, control_field: str
    ):
        super().__init__(spark, folder)
        self.layout = layout
        self.control_field = control_field
        self.loaded = self.table("loaded")
        self.quarantine = self.table("quarantine")
        self.report = self.table("report", _FOLDER_HASH_PARTITIONING)

    def narrow(self, stream: DataFrame) -> DataFrame:
        return self.layout.judge(stream)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        line_metrics = batch.persist().selectExpr(
            "file_path",
            f"int({IS_LOADED}) AS loaded_lines",
            f"int({IS_SKIPPED}) AS skipped_lines",
            f"int({IS_REJECTED}) AS rejected_lines",
            f"coalesce({self.control_field}, 0) AS {self.control_field}_total",
            f"IF({IS_REJECTED}, line_no, NULL) AS first_rejected_line",
        )
        try:
            self.loaded.append_batch(get_valid_records(batch), batch_id)
            self.quarantine.append_batch(get_rejected_lines(batch), batch_id)
            self.report.merge_batch(
                self._added_up(line_metrics), batch_id, self._added_up
            )
        finally:
            batch.unpersist()

    def result(self) -> DataFrame:
        return self.report.read()

    def _added_up(self, metrics: DataFrame) -> DataFrame:
        sum_columns = [
            "loaded_lines",
            "skipped_lines",
            "rejected_lines",
            f"{self.control_field}_total",
        ]
        return metrics.groupBy("file_path").agg(
            *[F.sum(name).alias(name) for name in sum_columns],
            F.min("first_rejected_line").alias("first_rejected_line"),
        )


class LedgerUpsertJob(StreamJob):
    """Upserts the latest state of each move from a change stream.

    Deleted moves are kept as tombstones, so that a late-arriving older change
    cannot restore them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.moves = self.table("moves", BY_MOVE_ID)
        self.quarantine = self.table(
            "quarantine", Partitioning.by_id_block("change_id")
        )

    def narrow(self, stream: DataFrame) -> DataFrame:
        return stream

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.quarantine.merge_batch(
            unusable_changes(batch), batch_id, lambda df: df.distinct()
        )
        self.moves.merge_batch(get_latest_valid_changes(batch), batch_id, self._latest)

    def result(self) -> DataFrame:
        return self.moves.read()

    @staticmethod
    def _latest(move_versions: DataFrame) -> DataFrame:
        return latest_by_key(
            move_versions, ["move_id"], ["changed_at", "last_change_id"]
        )
