"""Write, commit and read large numbers of small exports on a file system mounted on all nodes.

Spark's writer commits directories serially on the driver, and on such a file system Hadoop may
spawn a subprocess per directory and file. This module distributes exports across tasks, which do
the file I/O with Arrow. Task functions are nested so executors do not need this library installed.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import collect_list, lit, sort_array, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from weirhouse.functions.text import quoted
from weirhouse.operators.frames import union

Batches = Iterator[pa.RecordBatch]

PARTS_SCHEMA = "call_id bigint, part string"
_SPARK_SCHEMA_KEY = "org.apache.spark.sql.parquet.row.metadata"


def write_parts(
    df: DataFrame, columns: Sequence[str], deliveries: DataFrame, staging_dir: str
) -> DataFrame:
    """Lazily write each call's rows, returning the part directories relative to ``staging_dir``.

    A large export has several parts, and an empty one gets a schema-only Parquet file.
    Each task attempt writes to its own directories, so output from failed attempts is never listed.
    """
    packed_df = df.select("call_id", struct(*map(quoted, columns)).alias("row"))
    spark_schema = packed_df.schema["row"].dataType.toNullable()
    arrow_schema = to_arrow_schema(spark_schema)
    footer_metadata = {_SPARK_SCHEMA_KEY: spark_schema.json()}
    placeholders_df = deliveries.select(
        "call_id", lit(None).cast(spark_schema).alias("row")
    )

    def split_by_call_id(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            records = pa.RecordBatch.from_struct_array(batch["row"].drop_null())
            non_null_mask = batch["row"].is_valid().to_numpy(zero_copy_only=False)
            call_ids, starts = np.unique(batch["call_id"].to_numpy(), return_index=True)
            ends = (
                np.add.reduceat(non_null_mask, starts, dtype=np.int64).cumsum().tolist()
            )
            for call_id, start, end in zip(call_ids.tolist(), [0, *ends], ends):
                yield call_id, records[start:end]

    def write_partition(batches: Batches) -> Batches:
        attempt_id = uuid4().hex
        for call_id, slices in groupby(split_by_call_id(batches), itemgetter(0)):
            part_dir = f"{attempt_id}/{call_id}"
            os.makedirs(f"{staging_dir}/{part_dir}")
            with (
                pa.output_stream(
                    f"{staging_dir}/{part_dir}/part-{attempt_id}.parquet", None, 1 << 16
                ) as file,
                pq.ParquetWriter(
                    file,
                    arrow_schema,
                    store_schema=False,
                    store_decimal_as_integer=True,
                ) as writer,
            ):
                writer.add_key_value_metadata(footer_metadata)
                for _, records in slices:
                    if len(records):
                        writer.write_batch(records)
            yield pa.record_batch({"call_id": [call_id], "part": [part_dir]})

    rebalanced_df = union([packed_df, placeholders_df]).hint("rebalance", "call_id")
    return rebalanced_df.sortWithinPartitions("call_id").mapInArrow(
        write_partition, PARTS_SCHEMA
    )


def commit_deliveries(
    parts_df: DataFrame,
    deliveries: DataFrame,
    staging_dir: str,
    root_dir: str,
    archive_dir: str,
) -> None:
    """Merge each pending export's staged part directories and move the result under ``root_dir``.

    Any existing data at the target location is first moved under ``archive_dir``.
    """

    def move(source: Path, target: Path) -> None:
        target.parent.mkdir(parents=True, exist_ok=True)
        if target.exists():
            raise OSError(f"{source} could not be moved to {target}")
        source.rename(target)

    def commit_delivery(export: Row) -> None:
        first_dir, *other_dirs = (Path(staging_dir, part) for part in export.parts)
        if first_dir.exists():
            for file in [
                file for part_dir in other_dirs for file in part_dir.iterdir()
            ]:
                move(file, first_dir / file.name)
            target = Path(root_dir, export.location)
            if target.exists():
                move(target, Path(archive_dir, str(export.call_id)))
            move(first_dir, target)

    exports_df = parts_df.groupBy("call_id").agg(
        sort_array(collect_list("part")).alias("parts")
    )
    _repartition_by_key(
        exports_df.join(_select_distinct_locations(deliveries), "call_id"), "location"
    ).foreach(commit_delivery)


def read_delivered(
    deliveries: DataFrame, root_dir: str, schema: StructType
) -> DataFrame:
    """Read the files under each delivery location with ``schema``, appending ``call_id``."""
    output_schema = StructType(list(schema.toNullable())).add("call_id", "long")
    arrow_schema = to_arrow_schema(output_schema)
    column_names = schema.names

    def walk_data_files(directory: str) -> Iterator[str]:
        with os.scandir(directory) as entries:
            for entry in entries:
                if not entry.name.startswith(("_", ".")):
                    yield from (
                        walk_data_files(entry.path) if entry.is_dir() else [entry.path]
                    )

    def list_files(batches: Batches) -> Batches:
        for batch in batches:
            file_entries = [
                {"call_id": export["call_id"], "file": file}
                for export in batch.to_pylist()
                if Path(directory := f"{root_dir}/{export['location']}").exists()
                for file in walk_data_files(directory)
            ]
            if file_entries:
                yield pa.RecordBatch.from_pylist(file_entries)

    def read_files(batches: Batches) -> Batches:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with pa.OSFile(entry["file"]) as file:
                for records in pq.ParquetFile(file).iter_batches(
                    columns=column_names, use_threads=False
                ):
                    columns_by_name = dict(zip(records.schema.names, records.columns))
                    arrays = [
                        columns_by_name.get(name, pa.nulls(len(records)))
                        for name in column_names
                    ]
                    arrays.append(np.full(len(records), entry["call_id"]))
                    yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    files_df = _repartition_by_key(
        _select_distinct_locations(deliveries), "location"
    ).mapInArrow(list_files, "call_id long, file string")
    return _repartition_by_key(files_df, "file").mapInArrow(read_files, output_schema)


def _select_distinct_locations(deliveries: DataFrame) -> DataFrame:
    return deliveries.select("call_id", "location").distinct()


def _repartition_by_key(paths_df: DataFrame, key: str) -> DataFrame:
    """Repartition explicitly, as path rows are so small that Spark would use too few I/O tasks."""
    return paths_df.repartition(
        paths_df.sparkSession.sparkContext.defaultParallelism, key
    )
