"""Jobs that authorize, size and run exports to the data lake."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from weirhouse.activity.export_requests import (
    find_location_conflicts,
    find_coverage_gaps,
    authorize_exports,
    parse_export_requests,
    compute_export_sizes,
    validate_exports,
)
from weirhouse.functions.amounts import exact_total
from weirhouse.ledger import DATE_COLUMNS
from weirhouse.ledger.changes import BY_EXPORT_MONTH, get_current_values, refresh_months
from weirhouse.ledger.summaries import compute_control_totals
from weirhouse.plans.inputs import ANALYST, SCHEDULER, Inputs, empty_if_denied
from weirhouse.settings import Caller
from weirhouse.sinks.delivery import ExportDelivery
from weirhouse.sinks.export_batch import ExportBatch
from weirhouse.sinks.exports import DateWindow, export_increment
from weirhouse.sinks.parquet_folder import ParquetFolder
from weirhouse.sources.lake import Lake

FIRST_HALF_YEAR = DateWindow("move_date", "2024-01-01", "2024-06-30")
CUTOFF_DATES = ("2023-12-01", "2024-06-01", "2024-06-01", "2024-12-01")


def _load_requests(inputs: Inputs) -> DataFrame:
    return parse_export_requests(inputs["access_calls"], inputs.settings)


def _authorize_requests(inputs: Inputs, requests: DataFrame) -> DataFrame:
    sessions = inputs.checked_sessions_with("export")
    return authorize_exports(requests, sessions, inputs.catalog, inputs.settings)


def _validate_requests(inputs: Inputs, requests: DataFrame) -> DataFrame:
    return validate_exports(
        requests, inputs["db_schemas"], inputs["db_objects"], DATE_COLUMNS
    )


def export_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the group, schema and environment authorization checks on each export request."""
    inputs = Inputs(spark, data_dir)
    return _authorize_requests(inputs, _load_requests(inputs)).select(
        "call_id", "acting_group", "group_ok", "schema_ok", "environment_ok", "verdict"
    )


def export_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each export request's table and date window, and count the rows it selects."""
    inputs = Inputs(spark, data_dir)
    return compute_export_sizes(
        _validate_requests(inputs, _load_requests(inputs)),
        inputs["stock_moves"],
        DATE_COLUMNS,
    )


def export_path_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lake locations where one table's export has overwritten another's."""
    inputs = Inputs(spark, data_dir)
    return find_location_conflicts(_authorize_requests(inputs, _load_requests(inputs)))


def export_coverage_gaps(
    spark: SparkSession, data_dir: str, *, date_column: str = "move_date"
) -> DataFrame:
    """Find gaps between each table's exported date windows, so they can be backfilled."""
    return find_coverage_gaps(Inputs(spark, data_dir)["access_calls"], date_column)


@empty_if_denied(
    """move_id bigint, object_id bigint, site_no int, sku string, move_kind string, move_date date,
    booked_at timestamp_ntz, quantity int, amount decimal(18,4), note string, label_hex string"""
)
def export_date_window(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    caller: Caller = ANALYST,
    location: str = "exports/window",
    window: DateWindow = FIRST_HALF_YEAR,
) -> DataFrame:
    """Export a date window of the ledger for an analyst, if authorized, and read it back."""
    inputs = Inputs(spark, data_dir, folder)
    connection = inputs.connect(caller, "core.stock_moves", catalog=inputs.catalog)
    export_result = connection.export("core", "stock_moves", location, window=window)
    exported = ParquetFolder(spark, export_result.location).read()
    return exported.selectExpr(
        "* EXCEPT (label_bytes)", "hex(label_bytes) AS label_hex"
    )


@empty_if_denied(
    """object_id bigint, row_count bigint, undated_rows bigint, first_date date, last_date date,
    amount_total decimal(38,4), note_chars bigint, label_size bigint"""
)
def export_whole_table(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    caller: Caller = SCHEDULER,
    location: str = "exports/ledger",
) -> DataFrame:
    """Export the full ledger as a scheduled job and return control totals for the output."""
    inputs = Inputs(spark, data_dir, folder)
    connection = inputs.connect(caller, "core.stock_moves", catalog=inputs.catalog)
    export_result = connection.export("core", "stock_moves", location)
    return compute_control_totals(ParquetFolder(spark, export_result.location).read())


def export_batch(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    run_name: str = "first",
) -> DataFrame:
    """Run the latest authorized, valid export request for each table in a single batch.

    Returns the exported rows with their call ID. Reusing ``run_name`` resumes an interrupted
    run with the requests it originally selected; a new name selects the requests again.
    """
    inputs = Inputs(spark, data_dir, folder)
    batch = ExportBatch(spark, f"{inputs.folder}/export_batch/{run_name}")
    requests = _authorize_requests(
        inputs, _validate_requests(inputs, _load_requests(inputs))
    )
    batch.run(requests, inputs["stock_moves"], DATE_COLUMNS)
    return batch.rows.read().select(
        "call_id", "target_env", "target_path", "move_id", "move_date", "amount"
    )


def export_delivery(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    lake_root: str | None = None,
    run_name: str = "first",
) -> DataFrame:
    """Write each export in a batch to its target environment and path as a plain Parquet folder.

    Each environment's lake is its storage account under ``lake_root``, which defaults to a
    subfolder of the run folder. Returns each export's status, with totals read back from its
    target location. See ``export_batch`` for ``run_name``.
    """
    inputs = Inputs(spark, data_dir, folder)
    lake = Lake(spark, lake_root or f"{inputs.folder}/lake")
    moves = inputs["stock_moves"]
    delivery = ExportDelivery(
        spark, f"{inputs.folder}/export_delivery/{run_name}", lake
    )
    delivery.run(
        _authorize_requests(inputs, _validate_requests(inputs, _load_requests(inputs))),
        moves,
        DATE_COLUMNS,
    )
    totals = (
        delivery.read(moves.select("amount").schema)
        .groupBy("call_id")
        .agg(count("*").alias("found"), exact_total("amount").alias("amount_total"))
    )
    row_count_expr = "IF(status = 'delivered', coalesce(found, 0), NULL) AS row_count"
    report = delivery.exports().join(totals, "call_id", "left")
    return report.selectExpr(
        "call_id", "target_env", "target_path", "status", row_count_expr, "amount_total"
    )


def export_incremental(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    cut_offs: Sequence[str] = CUTOFF_DATES,
    first_run_no: int = 1,
) -> DataFrame:
    """Export the ledger incrementally, including late-arriving rows without duplicates.

    Runs once per cutoff, skipping run numbers that have already completed.
    """
    inputs = Inputs(spark, data_dir, folder)
    moves = inputs["stock_moves"]
    sink = ParquetFolder(spark, f"{inputs.folder}/incremental_export")
    for run_no, cutoff in enumerate(cut_offs, first_run_no):
        export_increment(
            moves, sink, "booked_at", run_no, datetime.fromisoformat(cutoff)
        )
    return sink.read().select("run_no", "move_id", "move_date", "booked_at", "amount")


def export_month_refresh(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Apply late-arriving changes to a monthly export, rewriting only the affected partitions."""
    inputs = Inputs(spark, data_dir, folder)
    sink = ParquetFolder(spark, f"{inputs.folder}/monthly_export", BY_EXPORT_MONTH)
    if not sink.exists():
        sink.overwrite(get_current_values(inputs["stock_moves"]))
    return refresh_months(sink, inputs["move_changes"])
