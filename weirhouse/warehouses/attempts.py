"""Writes that report their outcome instead of raising, for unattended loads."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, lit

from weirhouse.errors import TableExists, ValueDoesNotFit
from weirhouse.sinks.column_types import ColumnTypes
from weirhouse.warehouses.base import DEFAULT_MODE, AtomicWarehouse

log = logging.getLogger(__name__)


def attempt_write(
    warehouse: AtomicWarehouse,
    df: DataFrame,
    table: str,
    mode: str = DEFAULT_MODE,
    column_types: ColumnTypes = (),
    totals: Sequence[Column] = (),
) -> DataFrame:
    """Try a write and return its ``outcome`` with the table's final ``row_count`` and ``totals``.

    The outcome is ``written`` on success. Otherwise the table is unchanged and the outcome is
    ``skipped`` (ignore mode), ``refused`` (error mode) or ``failed`` (a value did not fit its type).
    """
    try:
        written = warehouse.write(df, table, mode, column_types=column_types)
        outcome = "written" if written else "skipped"
    except (TableExists, ValueDoesNotFit) as error:
        log.warning("%s was not written: %s", table, error)
        outcome = "refused" if isinstance(error, TableExists) else "failed"
    table_df = (
        df.limit(0)
        if warehouse.definition(table) is None
        else warehouse.read_table(table)
    )
    return table_df.select(
        lit(outcome).alias("outcome"), count("*").alias("row_count"), *totals
    )
