"""Running aggregates per key that spread hot keys across multiple tasks.

A window processes all rows of a key in one task. This module samples the data to find
keys that are too large for that, and picks split points along their sort order. Each
range is windowed independently, then combined with the aggregates of the preceding
ranges. The choice of split points affects only load balancing, never the results.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    flatten,
    from_json,
    get,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from weirhouse.workspace import stage_to_parquet

MIN_RANGE_ROWS_KEY = "spark.weirhouse.minRangeRows"
NO_SPLIT_POINTS = "[]"

# Binary search strides, and the maximum number of split points they can cover.
SEARCH_STRIDES = [1 << bit for bit in reversed(range(15))]
MAX_SPLIT_POINTS = sum(SEARCH_STRIDES)

_SAMPLES_PER_PARTITION = 16
# A key sampled this many times would fill about half a shuffle partition.
_HOT_KEY_SAMPLES = 8
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def sample_split_points(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> str:
    """Return up to ``MAX_SPLIT_POINTS`` split points for hot keys as a sorted JSON array.

    Each point holds a key and a sort position. As a string, the points can be bound
    to a query and stay the same across task retries.
    """
    conf = rows.sparkSession.conf
    row_count = rows.count()
    sample_size = min(
        row_count // int(conf.get(MIN_RANGE_ROWS_KEY, "1000")),
        _SAMPLES_PER_PARTITION * int(conf.get("spark.sql.shuffle.partitions")),
        MAX_SPLIT_POINTS // 2,
    )
    if sample_size < _HOT_KEY_SAMPLES:
        return NO_SPLIT_POINTS
    (split_points_json,) = (
        rows.select(*keys, *order)
        .sample(sample_size / row_count, seed=1)
        .limit(MAX_SPLIT_POINTS)
        .groupBy(*keys)
        .agg(collect_list(struct(*keys, *order)).alias("points"))
        .filter(size("points") >= _HOT_KEY_SAMPLES)
        .agg(
            to_json(
                sort_array(flatten(collect_list("points"))), _TIMESTAMP_FORMAT_OPTIONS
            )
        )
        .first()
    )
    return split_points_json


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    lasts: Mapping[str, Column] | None = None,
    descending: bool = False,
) -> DataFrame:
    """Add aggregates over the preceding rows of the same key, excluding the current row.

    Each mapping goes from output column name to input expression. ``sums`` computes totals
    (0 if there are no preceding rows), ``maxima`` the maximum values, and ``lasts`` the
    last non-null values. ``order`` should have no ties.
    """
    sums, maxima, lasts = sums or {}, maxima or {}, lasts or {}
    value_exprs = {**sums, **maxima, **lasts}
    direction, last_by = (desc, min_by) if descending else (asc, max_by)

    def build_window_exprs(
        exprs: Mapping[str, Column],
        partition_by: Sequence[str],
        order_by: Sequence[str],
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_by).orderBy(*map(direction, order_by))
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return (
            {
                name: coalesce(F.sum(exprs[name]).over(preceding), lit(0))
                for name in sums
            }
            | {name: F.max(exprs[name]).over(preceding) for name in maxima}
            | {
                name: last(exprs[name], ignorenulls=True).over(preceding)
                for name in lasts
            }
        )

    rows = stage_to_parquet(rows, "ordered")
    split_points_json = sample_split_points(rows, keys, order)
    if split_points_json == NO_SPLIT_POINTS:
        return rows.withColumns(build_window_exprs(value_exprs, keys, order))

    with_ranges = _assign_ranges(rows, keys, order, split_points_json)
    range_aggregates = (
        with_ranges.filter("_position IS NOT NULL")
        .groupBy(*keys, "_range")
        .agg(
            *[F.sum(value).alias(name) for name, value in sums.items()],
            *[F.max(value).alias(name) for name, value in maxima.items()],
            *[
                last_by(value, when(value.isNotNull(), struct(*order))).alias(name)
                for name, value in lasts.items()
            ],
        )
    )
    range_key = struct(*keys, "_range").alias("_piece")
    prefix_aggregates = range_aggregates.withColumns(
        build_window_exprs({name: col(name) for name in value_exprs}, keys, ["_range"])
    ).select(range_key, struct(*value_exprs).alias("_carry"))

    prefix = col("_carry")
    return (
        with_ranges.drop("_position")
        .withColumns(build_window_exprs(value_exprs, [*keys, "_range"], order))
        .select("*", range_key)
        # At most two rows per split point, so the broadcast does not grow with the data.
        .join(broadcast(prefix_aggregates), "_piece", "left")
        .withColumns(
            {name: col(name) + coalesce(prefix[name], lit(0)) for name in sums}
            | {name: greatest(name, prefix[name]) for name in maxima}
            | {name: coalesce(name, prefix[name]) for name in lasts}
        )
        .drop("_range", "_piece", "_carry")
    )


def _assign_ranges(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], split_points_json: str
) -> DataFrame:
    """Add ``_position`` (hot keys only) and ``_range``, the count of split points at or before it."""

    def parse_split_points(*columns: str) -> Column:
        return from_json(
            lit(split_points_json), ArrayType(rows.select(*columns).schema)
        )

    is_hot_key = array_contains(
        array_distinct(parse_split_points(*keys)), struct(*keys)
    )
    position = when(is_hot_key, struct(*keys, *order))
    with_ranges = rows.withColumns({"_position": position, "_range": lit(0)})

    # Binary search with one projection per step, so it stays in generated code.
    split_points = sort_array(parse_split_points(*keys, *order))
    range_index = col("_range")
    for stride in SEARCH_STRIDES[-len(json.loads(split_points_json)).bit_length() :]:
        can_advance = get(split_points, range_index + stride - 1) <= col("_position")
        with_ranges = with_ranges.withColumn(
            "_range", range_index + when(can_advance, stride).otherwise(0)
        )
    return with_ranges
