"""Profile a table before or after migration."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, lit, percentile_approx, posexplode
from pyspark.sql.types import DecimalType, IntegralType, StringType, StructField

from weirhouse.functions.text import quoted
from weirhouse.operators.frames import literal_df

# A single task merges all partial sketches, so their number must not grow with the table.
_MAX_SKETCHES = 4096


def compute_control_totals(df: DataFrame) -> DataFrame:
    """Return each column's position and its exact row, null and distinct counts.

    The table is scanned once. Each cell is unpivoted into a narrow row that preserves
    its data type, so values are never compared as strings.
    """
    column_by_type = {
        dtype: f"value_{i}"
        for i, dtype in enumerate({f.dataType: 0 for f in df.schema})
    }

    def build_stack_row(position: int, field: StructField) -> str:
        values = (
            quoted(field.name) if dtype == field.dataType else "NULL"
            for dtype in column_by_type
        )
        return f"{position}, {quoted(field.name)} IS NULL, {', '.join(values)}"

    stack_args = ", ".join(
        build_stack_row(position, field) for position, field in enumerate(df.schema, 1)
    )
    stack_columns = ["column_no", "missing", *column_by_type.values()]
    counts = (
        df.selectExpr(
            f"stack({len(df.columns)}, {stack_args}) AS ({', '.join(stack_columns)})"
        )
        .groupBy(*stack_columns)
        .count()
        .groupBy("column_no")
        .agg(
            expr("sum(count) AS row_count"),
            expr("sum(IF(missing, count, 0)) AS null_count"),
            expr("count_if(NOT missing) AS distinct_count"),
        )
    )
    positions = [(name, position) for position, name in enumerate(df.columns, 1)]
    columns_df = literal_df(
        df.sparkSession, "column_name string, column_no int", positions
    )
    count_columns = ["row_count", "null_count", "distinct_count"]
    return (
        columns_df.join(counts, "column_no", "left")
        .select(*columns_df.columns, *count_columns)
        .fillna(0)
    )


def infer_narrowest_types(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return each column's narrowest lossless SQL type per key, as ``<column>_type``."""
    return df.groupBy(*keys).agg(
        *[
            _infer_narrowest_type(df.schema[name]).alias(f"{name}_type")
            for name in columns
        ]
    )


def _infer_narrowest_type(field: StructField) -> Column:
    column, dtype = quoted(field.name), field.dataType
    if isinstance(dtype, StringType):
        return expr(
            f"format_string('VARCHAR(%d)', greatest(max(octet_length({column})), 1))"
        )
    if isinstance(dtype, IntegralType):
        max_magnitude = f"greatest(max({column}), ~min({column}))"
        return expr(
            f"CASE WHEN {max_magnitude} >= {1 << 31} THEN 'BIGINT'"
            f" WHEN {max_magnitude} >= {1 << 15} THEN 'INT' ELSE 'SMALLINT' END"
        )
    if isinstance(dtype, DecimalType):
        lossy_flags = [
            f"int({column} != round({column}, {digits}))"
            for digits in range(dtype.scale)
        ]
        scale = f"coalesce(max({' + '.join(['0', *lossy_flags])}), 0)"
        integer_digits = f"coalesce(length(string(floor(max(abs({column}))))), 1)"
        return expr(
            f"format_string('DECIMAL(%d,%d)', {integer_digits} + {scale}, {scale})"
        )
    return lit(dtype.simpleString().upper())


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], one_in: int = 100
) -> DataFrame:
    """Return ``(column_name, value_text, row_count)`` for values in at least 1/``one_in`` of rows.

    Counts are exact. Nulls count towards the row total but are not reported.
    """
    string_df = df.select(*[col(quoted(name)).cast("string") for name in columns])
    return (
        string_df.unpivot([], None, "column_name", "value_text")
        .filter("value_text IS NOT NULL")
        .groupBy("column_name", "value_text")
        .agg(count("*").alias("row_count"))
        .filter(col("row_count") * one_in >= df.agg(count("*")).scalar())
    )


def compute_quantile_boundaries(
    df: DataFrame, column: str, num_buckets: int, accuracy: int = 10_000
) -> DataFrame:
    """Return ``(cut_no, cut_at)`` boundaries that split ``column`` into equal-frequency buckets.

    Uses a single pass with a fixed-size sketch. The relative rank error is about 1/``accuracy``.
    """
    if num_buckets < 2:
        raise ValueError("At least two slices are needed for a cut")
    probabilities = [i / num_buckets for i in range(1, num_buckets)]
    quantiles = percentile_approx(quoted(column), probabilities, accuracy).alias("cuts")
    boundaries = df.coalesce(_MAX_SKETCHES).agg(quantiles)
    return boundaries.select(posexplode("cuts")).selectExpr(
        "pos + 1 AS cut_no", "col AS cut_at"
    )
