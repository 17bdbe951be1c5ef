"""Parse declared column types and enforce them without silently losing values.

A table schema is a ``StructType`` that may contain ``VARCHAR(n)`` and ``CHAR(n)``.
Lengths are in UTF-8 bytes, matching the warehouse. Numbers are rounded to the
column's scale, half away from zero. Values are never truncated or padded.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import and_

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, raise_error, when
from pyspark.sql.types import (
    ArrayType,
    CharType,
    DataType,
    FractionalType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
    VarcharType,
)

from weirhouse.errors import ValueDoesNotFit
from weirhouse.functions.text import quoted

ColumnTypes = Sequence[str] | Mapping[str, str]
_LENGTH_LIMITED_TYPES = (VarcharType, CharType)
_CHAR_VARCHAR_METADATA_KEY = "__CHAR_VARCHAR_TYPE_STRING"
_TYPE_MISMATCH_MESSAGE = "A value does not fit column"


def build_table_schema(
    schema: StructType, column_types: ColumnTypes = ()
) -> StructType:
    """Build a table schema by applying SQL types to ``schema``, by position or by name.

    A non-empty list must cover every column; extra entries are ignored. Columns keep
    their original types if no types are given or if a mapping omits them.
    """
    if isinstance(column_types, Mapping):
        if unknown_columns := sorted(column_types.keys() - set(schema.names)):
            raise ValueError(
                f"Types are given for unknown columns: {', '.join(unknown_columns)}"
            )
        overrides = column_types
    elif 0 < len(column_types) < len(schema):
        raise ValueError(
            f"{len(column_types)} types are given for {len(schema)} columns"
        )
    else:
        overrides = dict(zip(schema.names, column_types))
    types = {field.name: field.dataType for field in schema}
    types |= {name: _parse_data_type(ddl) for name, ddl in overrides.items()}
    return StructType([StructField(name, types[name]) for name in schema.names])


def _parse_data_type(ddl: str) -> DataType:
    try:
        return DataType.fromDDL(ddl)
    except PySparkException as error:
        raise ValueError(f"{ddl} is not a column type") from error


def strip_length_limits(schema: StructType) -> StructType:
    """Return the read schema, with CHAR and VARCHAR replaced by STRING."""
    return StructType(
        [
            StructField(field.name, _strip_length_limit(field.dataType))
            for field in schema
        ]
    )


def restore_length_limits(schema: StructType) -> StructType:
    """Restore CHAR and VARCHAR types from the field metadata that Spark sets on read."""
    char_fields = [
        field for field in schema if _CHAR_VARCHAR_METADATA_KEY in field.metadata
    ]
    return build_table_schema(
        schema,
        {
            field.name: field.metadata[_CHAR_VARCHAR_METADATA_KEY]
            for field in char_fields
        },
    )


def char_varchar_columns_ddl(schema: StructType) -> str:
    """Return comma-separated DDL for the CHAR and VARCHAR columns."""
    char_fields = [
        field for field in schema if isinstance(field.dataType, _LENGTH_LIMITED_TYPES)
    ]
    return ",".join(
        f"{quoted(field.name)} {field.dataType.simpleString()}" for field in char_fields
    )


def _strip_length_limit(data_type: DataType) -> DataType:
    return StringType() if isinstance(data_type, _LENGTH_LIMITED_TYPES) else data_type


def require_flat_schema(schema: StructType) -> None:
    """Reject array, map and struct columns, which warehouse tables do not support."""
    nested_columns = [
        f.name
        for f in schema
        if isinstance(f.dataType, (ArrayType, MapType, StructType))
    ]
    if nested_columns:
        raise ValueError(
            f"A warehouse table cannot hold nested columns: {', '.join(nested_columns)}"
        )


def uppercase_column_names(df: DataFrame) -> DataFrame:
    """Uppercase all column names, raising ``ValueError`` if this creates duplicates."""
    names = [name.upper() for name in df.columns]
    if duplicates := sorted({name for name in names if names.count(name) > 1}):
        raise ValueError(f"Column names collide in upper case: {', '.join(duplicates)}")
    return df.toDF(*names)


def conforms_to_schema(df: DataFrame, schema: StructType) -> Column:
    """Return a predicate for rows whose values all fit ``schema``. Nulls are valid."""
    conditions = [
        is_valid
        for _, _, is_valid in _build_column_casts(df, schema)
        if is_valid is not None
    ]
    return reduce(and_, conditions, lit(True))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast and reorder columns to match ``schema``, failing the job on an invalid value.

    Columns are matched by name, case-insensitively. Missing columns are filled with
    null, and columns that are not in the schema raise ``ValueError``.
    """
    columns = []
    for field, cast_col, is_valid in _build_column_casts(df, schema):
        if is_valid is not None:
            message = f"{_TYPE_MISMATCH_MESSAGE} {field.name} {field.dataType.simpleString()};"
            cast_col = when(is_valid, cast_col).otherwise(raise_error(message))
        columns.append(cast_col.alias(field.name))
    return df.select(*columns)


def _build_column_casts(
    df: DataFrame, schema: StructType
) -> Iterator[tuple[StructField, Column, Column | None]]:
    """Yield each field, its cast expression and its validity check (``None`` if always valid)."""
    source_fields = {field.name.lower(): field for field in df.schema}
    if unknown_columns := sorted(
        source_fields.keys() - {name.lower() for name in schema.names}
    ):
        raise ValueError(f"The table has no column {', '.join(unknown_columns)}")
    for field in schema:
        source_field = source_fields.get(field.name.lower())
        target_type = _strip_length_limit(field.dataType)
        if source_field is None:
            yield field, lit(None).cast(target_type), None
            continue
        raw_col = col(quoted(source_field.name))
        is_same_type = (
            source_field.dataType.simpleString() == target_type.simpleString()
        )
        needs_rounding = isinstance(
            source_field.dataType, FractionalType
        ) and isinstance(target_type, IntegralType)
        cast_col = (
            raw_col
            if is_same_type
            else (F.round(raw_col) if needs_rounding else raw_col).try_cast(target_type)
        )
        if isinstance(field.dataType, _LENGTH_LIMITED_TYPES):
            yield field, cast_col, raw_col.isNull() | (
                octet_length(cast_col) <= field.dataType.length
            )
        else:
            yield field, cast_col, (
                None if is_same_type else raw_col.isNull() | cast_col.isNotNull()
            )


@contextmanager
def reporting_misfits() -> Iterator[None]:
    """Re-raise Spark job failures caused by ``conform_to_schema`` as ``ValueDoesNotFit``."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        if match := re.search(f"{_TYPE_MISMATCH_MESSAGE} [^;]*", str(error)):
            raise ValueDoesNotFit(match.group()) from error
        raise
