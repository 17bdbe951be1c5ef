"""Archiving old warehouse rows to Parquet and purging them from the source tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64
from pyspark.sql.types import StructType

from weirhouse.errors import WriteConflict
from weirhouse.functions.text import quoted
from weirhouse.operators.frames import literal_df, empty_df, union
from weirhouse.sinks.parquet_folder import ParquetFolder
from weirhouse.warehouses.base import AtomicWarehouse
from weirhouse.workspace import Folder, literal_path


def archive_and_delete_rows(
    warehouse: AtomicWarehouse, tables: Sequence[str], condition: str, archive: Folder
) -> None:
    """Archive the rows that match ``condition``, then delete them and drop any empty tables.

    Rows are written to ``archive/<table>/retired=<fingerprint>`` and deleted only after the
    archive's fingerprint is verified. A retry of an interrupted run resolves to the same path, so
    no rows are archived twice. The tables must have no concurrent writers.
    """
    for table in tables:
        if warehouse.definition(table) is None:
            continue
        to_archive_df = warehouse.read_query(f"SELECT * FROM {table} WHERE {condition}")
        if fingerprint := _compute_fingerprint(to_archive_df):
            folder = ParquetFolder(
                archive.spark, f"{archive.path}/{table}/retired={fingerprint}"
            )
            if not folder.exists():
                folder.overwrite(to_archive_df)
            if _compute_fingerprint(folder.read()) != fingerprint:
                raise WriteConflict(
                    f"The archive at {folder.path} differs from {table}"
                )
            warehouse.delete(table, condition)
        if warehouse.read_table(table).isEmpty():
            warehouse.drop(table)


def build_archival_report(
    warehouse: AtomicWarehouse,
    tables: Sequence[str],
    schema: StructType,
    archive: Folder,
    totals: Mapping[str, Column],
) -> DataFrame:
    """Report each table's ``outcome``, with counts and ``totals`` of archived and retained rows.

    All tables must share ``schema``. The outcome is ``dropped``, ``trimmed`` or ``untouched``.
    """
    spark = archive.spark
    reader = spark.read.schema(schema).option("recursiveFileLookup", True)
    folders = {table: archive.child(table) for table in tables if archive.exists(table)}
    archived_dfs = {
        table: reader.parquet(literal_path(folders[table].path)) for table in folders
    }
    retained_dfs = {
        table: warehouse.read_table(table)
        for table in tables
        if warehouse.definition(table)
    }

    def get_outcome(table: str) -> str:
        return (
            "dropped"
            if table not in retained_dfs
            else "trimmed" if table in archived_dfs else "untouched"
        )

    outcomes = [(table, get_outcome(table)) for table in tables]
    report = literal_df(spark, "table_name string, outcome string", outcomes)
    for prefix, table_dfs in {"archived": archived_dfs, "kept": retained_dfs}.items():
        input_dfs = table_dfs or {"": empty_df(spark, schema)}
        combined_df = union(
            input_dfs[table].withColumn("table_name", lit(table)) for table in input_dfs
        )
        agg_exprs = [total.alias(f"{prefix}_{name}") for name, total in totals.items()]
        summary = combined_df.groupBy("table_name").agg(
            count("*").alias(f"{prefix}_rows"), *agg_exprs
        )
        report = report.join(summary, "table_name", "left").fillna(0, f"{prefix}_rows")
    return report


def _compute_fingerprint(df: DataFrame) -> str | None:
    """Encode the row count and sum of row hashes, including duplicates; return None if empty."""
    columns = [col(quoted(name)) for name in df.columns]
    row_hash = xxhash64(*columns, *[column.isNull() for column in columns])
    row_count, hash_sum = df.agg(
        count("*"), F.sum(row_hash.cast("decimal(28,0)"))
    ).first()
    return f"{row_count}x{int(hash_sum) % (1 << 64):016x}" if row_count else None
