"""Jobs that load, merge, copy and profile tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from weirhouse.functions.dates import wall_clock_literal
from weirhouse.ledger import changes
from weirhouse.ledger.counts import COUNT_FILE_LAYOUT, compute_count_variances
from weirhouse.ledger.history import MoveHistory
from weirhouse.operators import profiling
from weirhouse.operators.frames import literal_df
from weirhouse.plans.inputs import TRUSTED, Inputs
from weirhouse.settings import Caller
from weirhouse.sources import delimited
from weirhouse.warehouses.slices import build_range_predicates
from weirhouse.workspace import stage_to_parquet


def _read_count_file_lines(inputs: Inputs, files: str | None) -> DataFrame:
    return (
        inputs["lake_lines"]
        if files is None
        else delimited.read_lines(inputs.spark, files)
    )


def lake_text_load(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Load the lake's count files into a typed table, quarantining invalid lines with a reason.

    Reads the text files under ``files`` if provided, otherwise the ``lake_lines`` table.
    Returns every line with its status. The load is idempotent.
    """
    inputs = Inputs(spark, data_dir, folder)
    table = inputs.warehouse().table("stock_counts")
    quarantine = inputs.output("bad_count_lines")
    return delimited.load_lines(
        _read_count_file_lines(inputs, files), COUNT_FILE_LAYOUT, table, quarantine
    )


def resent_count_files(
    spark: SparkSession, data_dir: str, *, files: str | None = None
) -> DataFrame:
    """Find duplicate count files resent under a new path, which would be double-counted."""
    return delimited.find_duplicate_files(
        _read_count_file_lines(Inputs(spark, data_dir), files)
    )


def stock_count_variances(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    caller: Caller = TRUSTED,
    files: str | None = None,
    schema: str = "marts",
    table: str = "count_variances",
) -> DataFrame:
    """Reconcile stock counts with the ledger and publish the variances to the cloud warehouse."""
    inputs = Inputs(spark, data_dir, folder)
    connection = inputs.connect(caller, "stock_moves")
    moves = connection.read(
        "SELECT move_id, site_no, sku, move_date, quantity FROM stock_moves"
    )
    connection.cloud_write(
        schema,
        table,
        compute_count_variances(_read_count_file_lines(inputs, files), moves),
    )
    return connection.cloud_read(schema, table)


def staged_upsert(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Stage a batch of ledger changes and merge its inserts, updates and deletes into a table.

    The first run initializes the table from the ledger. Returns the merged table, where
    ``last_change_id`` is null for unchanged moves. Invalid changes are quarantined.
    """
    inputs = Inputs(spark, data_dir, folder)
    table = inputs.warehouse().table("current_moves", changes.BY_MOVE_ID)
    if not table.exists():
        null_change_id = lit(None).cast("bigint").alias("last_change_id")
        table.overwrite(
            changes.get_current_values(inputs["stock_moves"]).select(
                "*", null_change_id
            )
        )
    changes.merge_changes(
        table, inputs["move_changes"], inputs.output("unusable_changes")
    )
    return table.read()


def move_history(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    caller: Caller = TRUSTED,
    cut_offs: Sequence[str] = ("2025-01-08",),
) -> DataFrame:
    """Maintain an SCD Type 2 history of moves in the warehouse for point-in-time queries.

    Changes are loaded in batches, split on ``landed_at`` at each of the ``cut_offs``.
    """
    inputs = Inputs(spark, data_dir, folder)
    warehouse = inputs.connect(caller).warehouse()
    pending_changes = inputs["move_changes"]
    tables = (
        warehouse.table(name, changes.BY_MOVE_ID)
        for name in ("move_events", "move_history")
    )
    history = MoveHistory(*tables)
    history.start(inputs["stock_moves"])
    for cut_off in map(datetime.fromisoformat, cut_offs):
        is_before_cut_off = col("landed_at") < wall_clock_literal(cut_off)
        history.load(pending_changes.filter(is_before_cut_off))
        pending_changes = pending_changes.filter(~is_before_cut_off)
    history.load(pending_changes)
    return history.versions.read()


def overwrite_own_source(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    caller: Caller = TRUSTED,
) -> DataFrame:
    """Compact ``move_changes`` to the latest change per move, overwriting the source table."""
    connection = Inputs(spark, data_dir, folder).connect(caller, "move_changes")
    latest_changes = changes.get_latest_changes(
        connection.read("SELECT * FROM move_changes")
    )
    connection.write(latest_changes, "move_changes")
    return connection.read(
        "SELECT move_id, change_id, change_kind, changed_at, quantity, amount FROM move_changes"
    )


def warehouse_copy(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    caller: Caller = TRUSTED,
    tables: Sequence[str] = ("stock_moves", "move_changes", "db_objects"),
    schema: str = "LANDING",
    run_name: str = "first",
) -> DataFrame:
    """Copy tables to the cloud warehouse with uppercase names and return column statistics.

    Reusing a ``run_name`` skips completed tables; a new ``run_name`` copies all of them.
    """
    inputs = Inputs(spark, data_dir, folder)
    connection = inputs.connect(caller, *tables)
    return connection.copy_to_cloud(
        tables, schema, f"{inputs.folder}/copies/{schema}/{run_name}"
    )


def column_type_sizing(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Sequence[str] = ("sku", "note", "quantity", "amount"),
) -> DataFrame:
    """Infer the narrowest lossless column types for each ledger table."""
    return profiling.infer_narrowest_types(
        Inputs(spark, data_dir)["stock_moves"], ["object_id"], columns
    )


def hot_split_values(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Sequence[str] = ("object_id", "site_no", "sku"),
    one_in: int = 100,
) -> DataFrame:
    """Find heavy hitters that would cause skew if their column were used to partition a read."""
    heavy_hitters = profiling.find_heavy_hitters(
        Inputs(spark, data_dir)["stock_moves"], columns, one_in
    )
    return heavy_hitters.withColumnRenamed("row_count", "row_estimate")


def balanced_read_bounds(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    split_on: str = "booked_at",
    slice_count: int = 32,
) -> DataFrame:
    """Compute boundaries for evenly sized ledger partitions and store their read predicates."""
    inputs = Inputs(spark, data_dir, folder)
    boundaries = stage_to_parquet(
        profiling.compute_quantile_boundaries(
            inputs["stock_moves"], split_on, slice_count
        )
    )
    predicates = build_range_predicates(
        split_on, [row.cut_at for row in boundaries.take(slice_count)]
    )
    predicates_df = literal_df(
        spark, "slice_no int, predicate string", enumerate(predicates)
    )
    inputs.output("read_predicates").overwrite(predicates_df)
    return boundaries
