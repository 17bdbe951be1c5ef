"""Jobs that publish tables computed from the ledger.

Each job reads back and returns the table it wrote.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from weirhouse.ledger.summaries import compute_daily_totals, compute_stock_on_hand
from weirhouse.plans.inputs import ANALYST, TRUSTED, Inputs, empty_if_denied
from weirhouse.settings import Caller

TYPED_COLUMNS = ("move_id", "sku", "quantity", "amount", "note")
COLUMN_TYPES = ("BIGINT", "VARCHAR(16)", "SMALLINT", "DECIMAL(9,2)", "VARCHAR(200)")


@empty_if_denied(
    "move_id bigint, sku string, quantity smallint, amount decimal(9,2), note string"
)
def publish_typed_moves(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    caller: Caller = ANALYST,
    table: str = "typed_moves",
    column_types: Sequence[str] = COLUMN_TYPES,
) -> DataFrame:
    """Overwrite a table with the ledger cast to narrower types, quarantining invalid rows.

    ``column_types`` apply to the move ID, SKU, quantity, amount and note, in that order.
    Rows that do not fit these types are written unchanged to ``misfits``.
    """
    inputs = Inputs(spark, data_dir, folder)
    connection = inputs.connect(caller)
    moves_df = inputs["stock_moves"].select(*TYPED_COLUMNS)
    connection.write(
        moves_df, table, column_types=column_types, misfits=inputs.output("misfits")
    )
    return connection.warehouse().read_table(table)


def publish_daily_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    caller: Caller = TRUSTED,
    table: str = "daily_totals",
) -> DataFrame:
    """Bulk-load the totals per site and day, overwriting the table's data and schema."""
    inputs = Inputs(spark, data_dir, folder)
    connection = inputs.connect(caller)
    connection.write_staged(compute_daily_totals(inputs["stock_moves"]), table)
    return connection.warehouse().read_table(table)


def publish_stock_on_hand(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    caller: Caller = TRUSTED,
    schema: str = "marts",
    table: str = "stock_on_hand",
) -> DataFrame:
    """Publish the stock on hand per site and SKU to a schema in the cloud warehouse."""
    inputs = Inputs(spark, data_dir, folder)
    connection = inputs.connect(caller)
    connection.cloud_write(schema, table, compute_stock_on_hand(inputs["stock_moves"]))
    return connection.cloud_read(schema, table)
