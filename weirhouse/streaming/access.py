"""Streaming jobs that audit access decisions and alert on bursts of denied calls."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from weirhouse.sinks.stored_table import Partitioning
from weirhouse.streaming.job import (
    TimePartitioner,
    SessionLookup,
    StreamJob,
    collect_distinct_dates,
)


class CallAuditJob(StreamJob):
    """Appends each call to an audit table exactly once, with its session's access decision.

    Session decisions are evaluated once when the job is created, not per micro-batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        checked_sessions_df: DataFrame,
        partitioner: TimePartitioner = Partitioning.by_month,
    ):
        super().__init__(spark, folder, partitioner)
        self.audit = self.call_log("audit")
        decisions_df = checked_sessions_df.select(
            "session_id", "user_name", "allowed", "reason"
        )
        # Deduplicate sessions so that the join does not duplicate their calls.
        self._decisions = SessionLookup(decisions_df.distinct())

    def narrow(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("call_id", "session_id", "called_at", "call_kind")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        def join_decisions(calls_df: DataFrame) -> DataFrame:
            joined_df = self._decisions.join(calls_df, "left", batch=batch_df)
            return joined_df.fillna({"allowed": False, "reason": "no_session"})

        self.audit.add(batch_df, batch_id, join_decisions)

    def result(self) -> DataFrame:
        return self.audit.read().drop("session_id", "call_day")


class DenialBurstAlertJob(StreamJob):
    """Alerts on ``min_calls`` or more denied calls by a user, each within ``gap`` of the previous.

    Bursts below the threshold are also stored, since a late call may extend one or merge two.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        checked_sessions_df: DataFrame,
        partitioner: TimePartitioner = Partitioning.by_month,
        gap: timedelta = timedelta(minutes=30),
        min_calls: int = 3,
    ):
        if gap < timedelta(minutes=1):
            raise ValueError("The gap must be a minute or more")
        super().__init__(spark, folder, partitioner)
        self.gap = gap
        self.min_calls = min_calls
        self.refused_calls = self.call_log("refused_calls")
        self.bursts = self.table("bursts", partitioner("last_at"))
        denied_df = checked_sessions_df.filter("NOT allowed AND user_name IS NOT NULL")
        self._refused_sessions = SessionLookup(
            denied_df.select("session_id", "user_name")
        )

    def narrow(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("call_id", "session_id", "called_at")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        denied_df = self._refused_sessions.join(batch_df)
        # Calls in a time bucket no wider than the gap belong to the same burst. Pre-aggregating
        # by bucket bounds each user's row count by elapsed time rather than call volume.
        bucket = f"(hour(called_at) * 60 + minute(called_at)) DIV {self.gap // timedelta(minutes=1)}"
        intervals_df = (
            self.refused_calls.add(denied_df, batch_id)
            .groupBy("user_name", "call_day", expr(bucket))
            .agg(
                F.min("called_at").alias("first_at"),
                F.max("called_at").alias("last_at"),
                count("*").alias("call_count"),
            )
        )
        self.bursts.merge_batch(
            self._joined(intervals_df), batch_id, self._joined, self._within_reach
        )

    def result(self) -> DataFrame:
        return self.bursts.read().filter(col("call_count") >= self.min_calls)

    def _joined(self, intervals_df: DataFrame) -> DataFrame:
        """Merge each user's intervals that overlap or are at most ``gap`` apart."""
        window = Window.partitionBy("user_name").orderBy("first_at", "last_at")
        cutoff = (
            F.max("last_at").over(window.rowsBetween(Window.unboundedPreceding, -1))
            + self.gap
        )
        return (
            intervals_df.withColumn("opens", col("first_at") > cutoff)
            .withColumn("burst_no", count_if("opens").over(window))
            .groupBy("user_name", "burst_no")
            .agg(
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
                F.sum("call_count").alias("call_count"),
            )
            .drop("burst_no")
        )

    def _within_reach(self, intervals_df: DataFrame) -> list[str]:
        """Return the partitions whose bursts may end late enough to merge with ``intervals_df``."""
        days = collect_distinct_dates(intervals_df, "first_at")
        return (
            self.bursts.parts_from(days[0] - timedelta(days=self.gap.days + 1))
            if days
            else []
        )
