"""Streaming views of the call log: hourly call counts, open mounts and stale exports."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from weirhouse.activity.calls import WAREHOUSE_WRITES, filter_by_kind
from weirhouse.activity.mounts import get_named_mount_calls
from weirhouse.functions.dates import hour_start
from weirhouse.operators.joins import skew_join
from weirhouse.operators.merge import latest_by_key
from weirhouse.operators.ordered import with_preceding_aggregates
from weirhouse.sinks.stored_table import Partitioning
from weirhouse.streaming.job import TimePartitioner, StreamJob, collect_distinct_dates

_TABLE_KEY = ["schema_name", "table_name"]


class HourlyCallCountJob(StreamJob):
    """Counts calls per hour and kind. Calls with a logging delay over ``late_after`` are late."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        partitioner: TimePartitioner = Partitioning.by_month,
        late_after: timedelta = timedelta(minutes=10),
    ):
        super().__init__(spark, folder, partitioner)
        self.late_after = late_after
        self.calls = self.call_log("calls")
        self.hours = self.table("hours", Partitioning("year", "year(hour_start)"))

    def narrow(self, stream_df: DataFrame) -> DataFrame:
        is_late = col("logged_at") > col("called_at") + self.late_after
        measures = ["timed_out", "input_rows", "duration_ms", is_late.alias("late")]
        return stream_df.select("call_id", "called_at", "call_kind", *measures)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        call_metrics_df = (
            self.calls.add(batch_df, batch_id)
            .withColumn("hour_start", hour_start(col("called_at")))
            .selectExpr(
                "hour_start",
                "call_kind",
                "1 AS call_count",
                "int(timed_out IS TRUE) AS timeout_count",
                "int(late) AS late_count",
                "coalesce(input_rows, 0) AS rows_handed_in",
                "duration_ms AS longest_ms",
            )
        )
        self.hours.merge_batch(
            self._added_up(call_metrics_df), batch_id, self._added_up
        )

    def result(self) -> DataFrame:
        return self.hours.read()

    @staticmethod
    def _added_up(metrics_df: DataFrame) -> DataFrame:
        sum_cols = ["call_count", "timeout_count", "late_count", "rows_handed_in"]
        return metrics_df.groupBy("hour_start", "call_kind").agg(
            *[F.sum(name).alias(name) for name in sum_cols],
            F.max("longest_ms").alias("longest_ms"),
        )


class OpenMountsJob(StreamJob):
    """Tracks the named mounts that each session has requested and not yet unmounted.

    Unmounts are kept as tombstones, so an older mount call that arrives late is not seen as open.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.mounts = self.table("mounts", Partitioning.by_id_block("session_id"))

    def narrow(self, stream_df: DataFrame) -> DataFrame:
        return get_named_mount_calls(stream_df).selectExpr(
            "session_id",
            "mount_args.mount_path",
            "call_id",
            "called_at",
            "mount_args.storage_account",
            "mount_args.container",
            "mount_args.lake_path",
            "call_kind = 'mount' AS is_open",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.mounts.merge_batch(self._deciding(batch_df), batch_id, self._deciding)

    def result(self) -> DataFrame:
        open_mounts_df = self.mounts.read().filter("is_open").drop("is_open")
        return open_mounts_df.withColumnRenamed("called_at", "mounted_at")

    @staticmethod
    def _deciding(calls_df: DataFrame) -> DataFrame:
        return latest_by_key(
            calls_df, ["session_id", "mount_path"], ["called_at", "call_id"]
        )


class StaleExportsJob(StreamJob):
    """Flags exports whose source table was written to at most ``within`` after the export."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        partitioner: TimePartitioner = Partitioning.by_month,
        within: timedelta = timedelta(hours=1),
    ):
        super().__init__(spark, folder, partitioner)
        self.within = within
        self.calls = self.call_log("calls")
        self.flagged = self.table("flagged", partitioner("called_at"))

    def narrow(self, stream_df: DataFrame) -> DataFrame:
        calls_df = filter_by_kind(stream_df, "export", *WAREHOUSE_WRITES).dropna(
            subset=_TABLE_KEY
        )
        is_export = (col("call_kind") == "export").alias("is_export")
        return calls_df.select("call_id", "called_at", *_TABLE_KEY, is_export)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        calls_df = self.calls.add(batch_df, batch_id)
        if self.flagged.exists():
            window_days = self.within.days + 1
            candidates_df = self.calls.on_days(
                {
                    day + timedelta(days=offset)
                    for day in collect_distinct_dates(calls_df, "called_at")
                    for offset in range(-window_days, window_days + 1)
                }
            )
            calls_df = skew_join(
                candidates_df,
                calls_df.select(*_TABLE_KEY).distinct(),
                _TABLE_KEY,
                "left_semi",
            )
        self.flagged.merge_batch(
            find_stale_exports(calls_df, self.within), batch_id, self._fullest
        )

    def result(self) -> DataFrame:
        return self.flagged.read().drop("called_at")

    @staticmethod
    def _fullest(stale_exports_df: DataFrame) -> DataFrame:
        """Deduplicate exports by highest ``write_count``, since the call log is append-only."""
        return latest_by_key(stale_exports_df, ["call_id"], ["write_count"])


def find_stale_exports(calls_df: DataFrame, within: timedelta) -> DataFrame:
    """Return exports with writes at most ``within`` later, with the write count and first write ID.

    Avoids a range join, which would pair every export and write in a busy table's time window.
    Instead, each export adds two markers to its table's write timeline, at the start and end
    of its window. The write count is the writes after the start minus those after the end.
    """
    events_df = calls_df.withColumn(
        "sign", expr("explode(IF(is_export, array(1, -1), array(0)))")
    )
    window_end = when(col("sign") == -1, col("called_at") + within)
    is_write = ~col("is_export")
    running_counts_df = with_preceding_aggregates(
        events_df.withColumn("moment", window_end.otherwise(col("called_at"))),
        _TABLE_KEY,
        ["moment", "is_export", "call_id"],
        sums={"later_writes": is_write.cast("int")},
        lasts={"next_write": when(is_write, col("call_id"))},
        descending=True,
    )
    return (
        running_counts_df.filter("is_export")
        .groupBy("call_id", *_TABLE_KEY, "called_at")
        .agg(
            expr("sum(sign * later_writes) AS write_count"),
            expr("max(next_write) FILTER (WHERE sign = 1) AS first_write_id"),
        )
        .filter("write_count > 0")
    )
