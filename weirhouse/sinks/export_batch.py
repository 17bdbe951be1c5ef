"""Process a batch of export requests in one restartable run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from weirhouse.operators.joins import skew_join
from weirhouse.operators.merge import latest_by_key
from weirhouse.sinks.stored_table import StoredTable

_LINEAGE_COLUMNS = ["call_id", "target_env", "target_path"]


class ExportBatch:
    """An export run that writes ``plan``, ``rows`` and ``manifest`` to ``folder``, in that order.

    Each table is committed once. A run restarted in the same directory reuses the
    stored plan and resumes after the last completed step.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.plan = StoredTable(spark, f"{folder}/plan")
        self.rows = StoredTable(spark, f"{folder}/rows")
        self.manifest = StoredTable(spark, f"{folder}/manifest")

    def run(
        self, requests_df: DataFrame, source_df: DataFrame, date_columns: Sequence[str]
    ) -> None:
        """Export rows from ``source_df`` for the latest allowed, valid request per table.

        ``requests_df`` must already have authorization and validation results. All tables share
        one scan and one write, and each row is tagged with its call ID, environment and path.
        """
        if not self.plan.exists():
            self.plan.overwrite(get_latest_runnable_requests(requests_df))
        plan_df = self.plan.read()
        if not self.rows.exists():
            self.rows.overwrite(select_export_rows(plan_df, source_df, date_columns))
        if not self.manifest.exists():
            counts_df = (
                self.rows.read().groupBy("call_id").agg(count("*").alias("row_count"))
            )
            self.manifest.overwrite(
                plan_df.join(counts_df, "call_id", "left").fillna({"row_count": 0})
            )


def get_latest_runnable_requests(requests_df: DataFrame) -> DataFrame:
    """Return the latest allowed, valid request for each table."""
    key_columns = ["schema_name", "table_name", "object_id"]
    runnable_df = requests_df.filter("verdict = 'allowed' AND status = 'ok'").select(
        *_LINEAGE_COLUMNS,
        *key_columns,
        "called_at",
        "date_var",
        "first_day",
        "last_day",
    )
    return latest_by_key(runnable_df, key_columns, ["called_at", "call_id"])


def select_export_rows(
    plan_df: DataFrame, source_df: DataFrame, date_columns: Sequence[str]
) -> DataFrame:
    """Return the source rows for each planned export, tagged with its call ID and target."""
    when_clauses = " ".join(f"WHEN '{name}' THEN date({name})" for name in date_columns)
    date_expr = f"CASE date_var {when_clauses} END"
    date_ranges_df = plan_df.select(
        *_LINEAGE_COLUMNS, "object_id", "date_var", "first_day", "last_day"
    )
    return (
        skew_join(source_df, date_ranges_df, "object_id")
        .filter(f"first_day IS NULL OR {date_expr} >= first_day")
        .filter(f"last_day IS NULL OR {date_expr} <= last_day")
        .select(*_LINEAGE_COLUMNS, *source_df.columns)
        # Sort so that readers filtering on call_id can skip data using Parquet statistics.
        .sortWithinPartitions("call_id")
    )
