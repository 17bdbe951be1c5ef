"""Apply inserts, updates and deletes to stored copies of the ledger.

Each change record holds the move's full new values. Only the latest change per move
in a batch is applied, so duplicates and row order do not affect the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, struct, when

from weirhouse.functions.amounts import exact_total
from weirhouse.ledger.summaries import deduplicate_moves
from weirhouse.operators.frames import literal_df
from weirhouse.operators.merge import latest_by_key
from weirhouse.sinks.parquet_folder import ParquetFolder
from weirhouse.sinks.stored_table import Partitioning, StoredTable
from weirhouse.workspace import stage_to_parquet

VALUE_COLUMNS = ["sku", "move_date", "quantity", "amount"]
CHANGE_ORDER = ["changed_at", "change_id"]
BY_MOVE_ID = Partitioning.by_id_block("move_id")
BY_EXPORT_MONTH = Partitioning.by_month("move_date", "export_month")
VALID_CHANGE_PREDICATE = "move_id IS NOT NULL AND change_kind IN ('I', 'U', 'D')"


def get_current_values(moves: DataFrame) -> DataFrame:
    """Return one row per move, with the columns that changes can update."""
    return deduplicate_moves(moves, *VALUE_COLUMNS)


def unusable_changes(changes: DataFrame) -> DataFrame:
    """Return the distinct invalid changes, with the reason in ``problem``."""
    problem = "IF(move_id IS NULL, 'no_move', 'unknown_kind') AS problem"
    return (
        changes.filter(f"({VALID_CHANGE_PREDICATE}) IS NOT TRUE")
        .distinct()
        .selectExpr("*", problem)
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each move, regardless of change kind."""
    return latest_by_key(
        changes.filter("move_id IS NOT NULL"), ["move_id"], CHANGE_ORDER
    )


def get_latest_valid_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change per move. Deletes have ``is_deleted`` set and null values."""
    return get_latest_changes(
        changes.filter(VALID_CHANGE_PREDICATE).drop("landed_at")
    ).selectExpr(
        "move_id",
        "change_id AS last_change_id",
        "changed_at",
        "change_kind = 'D' AS is_deleted",
        *[f"IF(change_kind = 'D', NULL, {name}) AS {name}" for name in VALUE_COLUMNS],
    )


def apply_changes(moves: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Apply ``latest_changes`` to ``moves``, treating both inserts and updates as upserts."""
    upserts = latest_changes.filter("NOT is_deleted").select(*moves.columns)
    return moves.join(latest_changes, "move_id", "left_anti").unionByName(upserts)


def merge_changes(
    table: StoredTable, changes: DataFrame, quarantine: StoredTable
) -> None:
    """Atomically merge a batch of changes into ``table``, which is partitioned by ``move_id``.

    The batch is deduplicated and staged before the table is modified, and only the affected
    partitions are rewritten. The merge is idempotent. A batch always overwrites the stored
    values; use the stream if changes can arrive out of order.
    """
    latest_changes = stage_to_parquet(get_latest_valid_changes(changes), "changes")
    quarantine.append_missing(unusable_changes(changes), ["change_id"])
    table.rewrite(
        table.parts_of(latest_changes),
        lambda moves: apply_changes(moves, latest_changes),
    )


def refresh_months(export: ParquetFolder, changes: DataFrame) -> DataFrame:
    """Apply changes to an export partitioned ``BY_EXPORT_MONTH`` and return a per-month report.

    Only months whose rows actually change are rewritten. A move whose date changes
    switches partitions in a single commit. Batch metadata is stored with the new rows,
    so a rerun with the same changes skips the rewrite and returns the same report.
    """
    latest_changes = stage_to_parquet(get_latest_valid_changes(changes), "changes")
    (batch_hash,) = latest_changes.selectExpr(
        "coalesce(bit_xor(xxhash64(*)), 0)"
    ).first()
    if export.notes().get("batch") != batch_hash:
        _rewrite_changed_months(export, latest_changes, batch_hash)

    metadata = export.notes()
    counts_before = literal_df(
        export.spark,
        "export_month string, rows_before bigint",
        metadata["rows_before"].items(),
    )
    return (
        counts_before.join(
            _compute_monthly_totals(export.read()), "export_month", "full"
        )
        .fillna(0, ["rows_before", "row_count"])
        .withColumnRenamed("row_count", "rows_after")
        .withColumn("rewritten", col("export_month").isin(metadata["rewritten"]))
    )


def _rewrite_changed_months(
    export: ParquetFolder, latest_changes: DataFrame, batch_hash: int
) -> None:
    stored = export.read()
    values = struct(*VALUE_COLUMNS)
    old_values = stored.join(latest_changes, "move_id", "left_semi").select(
        "move_id", values.alias("old")
    )
    months = BY_EXPORT_MONTH.labels_of(
        latest_changes.withColumn("new", when(~col("is_deleted"), values))
        .join(old_values, "move_id", "left")
        .filter("NOT old <=> new")
        .selectExpr("inline(array_compact(array(old, new)))")
    )
    row_counts = (
        _compute_monthly_totals(stored).select("export_month", "row_count").collect()
    )
    export.rewrite(
        months,
        lambda moves: apply_changes(moves, latest_changes).filter(
            BY_EXPORT_MONTH.label.isin(months)
        ),
        notes={
            "batch": batch_hash,
            "rewritten": months,
            "rows_before": dict(map(tuple, row_counts)),
        },
    )


def _compute_monthly_totals(moves: DataFrame) -> DataFrame:
    """Aggregate to one row per calendar month, regardless of the number of moves."""
    return moves.groupBy(BY_EXPORT_MONTH.label.alias("export_month")).agg(
        count("*").alias("row_count"), exact_total("amount").alias("amount_total")
    )
