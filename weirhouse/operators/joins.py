"""Joins that keep work balanced across the cluster when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, lit, pmod, sequence

from weirhouse.operators.frames import (
    ROWS_PER_TASK,
    inline_rows,
    get_shuffle_partitions,
    unique_column_name,
)


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution can always split a hot key.

    Spark splits a skewed partition only if both sides come directly from the join's
    own shuffles and nothing downstream relies on their partitioning. That rules out
    a typical lookup, whose right side was just grouped by the join key. Also joining
    on a hash of the key forces dedicated shuffles and provides a numeric sort key.
    A small side is still broadcast, subject to Spark's size threshold.

    In an outer, semi or anti join only the left side can be split, so the right
    side should be unique on the join key.
    """
    keys = [on] if isinstance(on, str) else list(on)
    for key in keys:
        if (
            left.schema[key].dataType.simpleString()
            != right.schema[key].dataType.simpleString()
        ):
            raise TypeError(f"Join key {key} has a different type on each side")
    hash_column = unique_column_name("_key_digest", left, right)
    key_hash = F.hash(*keys)
    return (
        left.withColumn(hash_column, key_hash)
        .join(right.withColumn(hash_column, key_hash), [hash_column, *keys], how)
        .drop(hash_column)
    )


def hint_hash_join_if_fits(lookup: DataFrame) -> DataFrame:
    """Hint a shuffle hash join on ``lookup`` to avoid sorting the other side.

    A hash join cannot spill, so this counts the rows and skips the hint if a shuffle
    partition would exceed ``ROWS_PER_TASK``. ``lookup`` should have no hot keys.
    """
    fits_in_memory = (
        lookup.count() <= get_shuffle_partitions(lookup.sparkSession) * ROWS_PER_TASK
    )
    return lookup.hint("shuffle_hash") if fits_in_memory else lookup


def filter_two_hop_pairs(
    pairs: DataFrame, first: DataFrame, second: DataFrame
) -> DataFrame:
    """Return the rows of ``pairs`` connected by a two-hop path, once per path.

    ``first`` holds distinct ``(start, middle)`` edges and ``second`` distinct
    ``(middle, end)`` edges; ``pairs`` has the start and end columns. Joining the
    edge sets directly would produce a Cartesian product at each middle node.
    Instead, each pair is expanded from its lower-degree endpoint.
    """
    start, middle = first.columns
    (end,) = set(second.columns) - {middle}
    with_degrees = skew_join(
        pairs, first.groupBy(start).agg(count("*").alias("_ahead")), start
    )
    with_degrees = skew_join(
        with_degrees, second.groupBy(end).agg(count("*").alias("_behind")), end
    )
    forward_paths = skew_join(with_degrees.filter("_ahead <= _behind"), first, start)
    backward_paths = skew_join(with_degrees.filter("_ahead > _behind"), second, end)
    return (
        skew_join(forward_paths, second, [middle, end], "left_semi")
        .unionByName(skew_join(backward_paths, first, [start, middle], "left_semi"))
        .select(*pairs.columns)
    )


def cross_join_rows(
    rows: DataFrame, other: DataFrame, inline_limit: int = 200
) -> DataFrame:
    """Cross join ``rows`` with ``other``, for example to pair every group with each admin.

    If ``other`` has at most ``inline_limit`` rows, it is inlined in the plan to avoid a shuffle.
    Otherwise it is hashed into blocks of about that size and joined on the block number.
    """
    head = other.take(inline_limit + 1)
    if len(head) <= inline_limit:
        return rows.select("*", inline_rows(other.schema, head))
    num_blocks = other.count() // inline_limit
    return skew_join(
        rows.withColumn("_block", explode(sequence(lit(0), lit(num_blocks - 1)))),
        other.withColumn("_block", pmod(F.hash(*other.columns), lit(num_blocks))),
        "_block",
    ).drop("_block")
