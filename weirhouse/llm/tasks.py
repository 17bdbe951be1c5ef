"""Run Arrow functions on the executors over record batch slices of bounded byte size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from weirhouse.llm.arrays import run_offsets, batch_by_weight
from weirhouse.workspace import Folder, new_run_folder

SLICE_BYTES = 1 << 20
_ROW_BYTES = 32
_ELEMENT_BYTES = 8
_PACKAGE = "weirhouse"
_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20

Columns = Mapping[str, object]


def arrow_column(
    func: Callable[..., pa.Array],
    type_ddl: str,
    *columns: Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF and return a column of type ``type_ddl``.

    ``func`` takes one array per input column and returns one value per row. For struct results,
    fields are matched by position.
    """
    _prepare_session(SparkSession.active())
    result_type = DataType.fromDDL(type_ddl)
    field_names = result_type.names if isinstance(result_type, StructType) else None

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in _slice_batches(
            map(pa.RecordBatch.from_struct_array, batches), slice_bytes
        ):
            result = func(*batch.columns)
            yield (
                pa.StructArray.from_arrays(result.flatten(), field_names)
                if field_names
                else result
            )
        pa.default_memory_pool().release_unused()

    fields = [column.alias(f"argument_{index}") for index, column in enumerate(columns)]
    return arrow_udf(process_batches, result_type)(struct(*fields))


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func``, which returns output columns by name, to each batch slice of ``df``."""
    return map_partitions(
        df, lambda batches: map(func, _slice_batches(batches, slice_bytes)), schema
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Columns],
    schema: str,
    order: Sequence[str] = (),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Like ``map_slices``, but ``func`` receives complete groups along with their offsets.

    Unlike ``applyInArrow``, this batches small groups into one call; set ``slice_bytes`` to 0 for
    one call per group. Keys must be integers, and the caller must ensure that groups are small.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _align_batches_to_groups(batches, keys):
            offsets = _find_group_bounds(batch, keys)
            for group_slice in batch_by_weight(
                np.add.reduceat(_estimate_row_bytes(batch), offsets[:-1]), slice_bytes
            ):
                slice_offsets = offsets[group_slice.start : group_slice.stop + 1]
                yield func(
                    batch[slice_offsets[0] : slice_offsets[-1]],
                    slice_offsets - slice_offsets[0],
                )

    return map_partitions(
        df.repartition(*keys).sortWithinPartitions(*keys, *order),
        process_batches,
        schema,
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column name to array or list."""
    _prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if len(batch)):
            yield pa.RecordBatch.from_pydict(dict(columns), arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_batches, schema)


def to_numpy_columns(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Convert the named columns to NumPy arrays. The columns must not contain nulls."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def struct_array(**fields: object) -> pa.StructArray:
    """Build a struct array from arrays or lists of equal length."""
    return pa.RecordBatch.from_pydict(fields).to_struct_array()


def _slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in batch_by_weight(_estimate_row_bytes(batch), slice_bytes):
            yield batch[row_slice]


def _estimate_row_bytes(batch: pa.RecordBatch) -> np.ndarray:
    sizes = np.full(len(batch), _ROW_BYTES)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.binary(),
            pa.large_string(),
            pa.large_binary(),
        ):
            sizes += pc.binary_length(column).fill_null(0).to_numpy()
        elif pa.types.is_list(column.type):
            sizes += (
                _ELEMENT_BYTES * pc.list_value_length(column).fill_null(0).to_numpy()
            )
    return sizes


def _find_group_bounds(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    return run_offsets(*to_numpy_columns(batch, *keys))


def _align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``keys`` so that no group spans two batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_group_start = _find_group_bounds(combined, keys)[-2]
        if last_group_start:
            yield combined[:last_group_start]
        pending = [combined[last_group_start:]]
    yield from pending


def _prepare_session(spark: SparkSession) -> None:
    """Ship the package to the executors and cap the Arrow batch size unless already configured.

    Each task holds several off-heap copies of a batch, in the JVM and in its Python worker.
    """
    if spark.conf.get(_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_KEY, _BATCH_BYTES)
    _ship_package(spark.sparkContext)


@cache
def _ship_package(context: SparkContext) -> None:
    """Ship this package once per SparkContext so executors do not need it installed."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_source_files(resources.files(_PACKAGE), _PACKAGE):
            archive.writestr(name, source)
    spark = SparkSession.active()
    folder = Folder(spark, new_run_folder(spark, "code"))
    folder.publish_bytes(f"{_PACKAGE}-tasks.zip", buffer.getvalue())
    context.addPyFile(f"{folder.uri()}/{_PACKAGE}-tasks.zip")


def _iter_source_files(folder: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()
