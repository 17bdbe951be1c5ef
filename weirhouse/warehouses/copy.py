"""Copying tables from one warehouse to another."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from weirhouse.errors import WriteConflict
from weirhouse.operators.frames import union
from weirhouse.operators.profiling import compute_control_totals
from weirhouse.sinks.column_types import require_flat_schema, uppercase_column_names
from weirhouse.warehouses.base import Warehouse
from weirhouse.workspace import Folder


def copy_tables(
    source: Warehouse,
    target: Warehouse,
    tables: Sequence[str],
    checkpoint_folder: Folder,
) -> DataFrame:
    """Copy tables, uppercasing table and column names, and return the target's control totals.

    All schemas are validated before any table is written. Once a copy's row count matches its
    source, a marker file is written to ``checkpoint_folder`` so a rerun with that folder skips it.
    """
    source_dfs = {
        table.upper(): uppercase_column_names(source.read_table(table))
        for table in tables
    }
    if not tables or len(source_dfs) < len(tables):
        raise ValueError(
            "At least one table is needed, and names must differ in upper case"
        )
    for df in source_dfs.values():
        require_flat_schema(df.schema)

    for name, df in source_dfs.items():
        if checkpoint_folder.exists(f"{name}.copied"):
            continue
        target.write(df, name)
        source_count = df.count()
        target_count = target.read_table(name).count()
        if target_count != source_count:
            raise WriteConflict(
                f"The copy {name} has {target_count} rows, but its source has {source_count}"
            )
        checkpoint_folder.publish_text(f"{name}.copied", str(target_count))

    return union(
        compute_control_totals(target.read_table(name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in source_dfs
    )
