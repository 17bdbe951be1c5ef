"""Maintain the version history (SCD Type 2) of each move, handling late-arriving changes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from weirhouse.ledger.changes import (
    CHANGE_ORDER,
    VALID_CHANGE_PREDICATE,
    VALUE_COLUMNS,
    get_current_values,
)
from weirhouse.operators.joins import skew_join
from weirhouse.operators.ordered import with_preceding_aggregates
from weirhouse.sinks.stored_table import StoredTable
from weirhouse.workspace import stage_to_parquet, temporary_scratch

_STATE = f"struct({', '.join(VALUE_COLUMNS)})"


@dataclass(frozen=True)
class MoveHistory:
    """Move ``versions`` and the ``events`` they are derived from, both partitioned by move ID.

    A no-op change creates no version, but may create one if an older change arrives late.
    All events are therefore retained, and each load rebuilds the versions of the affected moves.
    """

    events: StoredTable
    versions: StoredTable

    def start(self, moves: DataFrame) -> None:
        """Seed the history with the ledger's moves as first versions, unless it already exists."""
        if not self.events.exists():
            null_cols = [
                "bigint(NULL) AS change_id",
                "CAST(NULL AS TIMESTAMP_NTZ) AS changed_at",
            ]
            initial_events = get_current_values(moves).selectExpr(
                "move_id", *null_cols, f"{_STATE} AS state"
            )
            self.events.overwrite(initial_events)
        if not self.versions.exists():
            validity_cols = ["changed_at AS valid_from", "changed_at AS valid_to"]
            initial_versions = self.events.read().selectExpr(
                "move_id", "1 AS version_no", *validity_cols, "state.*"
            )
            self.versions.overwrite(initial_versions)

    def load(self, changes: DataFrame) -> None:
        """Load a batch of changes idempotently, rewriting only the affected partitions."""
        state = f"IF(change_kind = 'D', NULL, {_STATE}) AS state"
        with temporary_scratch(changes.sparkSession):
            batch = changes.filter(VALID_CHANGE_PREDICATE).selectExpr(
                "move_id", "change_id", "changed_at", state
            )
            batch = stage_to_parquet(batch.distinct(), "events")
            partitions = self.events.parts_of(batch)
            affected_ids = batch.select("move_id").distinct()
            self.events.append(
                batch.join(self.events.read(partitions), "change_id", "left_anti")
            )
            events = skew_join(
                self.events.read(partitions), affected_ids, "move_id", "left_semi"
            )

            def rebuild_affected_versions(stored: DataFrame) -> DataFrame:
                unaffected = skew_join(stored, affected_ids, "move_id", "left_anti")
                return unaffected.unionByName(build_versions(events))

            self.versions.rewrite(partitions, rebuild_affected_versions)


def build_versions(events: DataFrame) -> DataFrame:
    """Build versions from ``(move_id, changed_at, change_id, state)`` events.

    Each event that changes the state closes the previous version and opens a new one.
    A null state means the move does not exist, so it opens no version.
    """
    previous_state = {"before": struct("state")}
    state_changes = with_preceding_aggregates(
        events, ["move_id"], CHANGE_ORDER, lasts=previous_state
    ).filter("NOT state <=> before.state")
    opened_count = {"opened": col("state").isNotNull().cast("int")}
    boundaries = with_preceding_aggregates(
        state_changes, ["move_id"], CHANGE_ORDER, sums=opened_count
    ).selectExpr(
        "move_id",
        """stack(2,
            IF(state IS NULL, NULL, int(opened + 1)), changed_at, NULL, state,
            IF(before.state IS NULL, NULL, int(opened)), NULL, changed_at, NULL
        ) AS (version_no, valid_from, valid_to, state)""",
    )
    return (
        boundaries.filter("version_no IS NOT NULL")
        .groupBy("move_id", "version_no")
        .agg(*[F.max(name).alias(name) for name in ("valid_from", "valid_to", "state")])
        .select("move_id", "version_no", "valid_from", "valid_to", "state.*")
    )
