"""Aggregate over spans of days or other small integers without a range join."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirhouse.operators.frames import get_shuffle_partitions, union
from weirhouse.operators.joins import skew_join

# Sentinels outside the range of day numbers and ints, for unbounded spans and missing values.
LOWEST, HIGHEST = -(1 << 40), 1 << 40
SENTINEL_POSITION = LOWEST - 1


def aggregate_over_spans(
    spans: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    *,
    per_key: bool = False,
) -> DataFrame:
    """Aggregate the ``points`` that match each span's key and whose ``position`` falls within it.

    A span runs from ``first`` to ``last`` inclusive, and is empty if reversed. Its other
    non-key columns are labels; the result has one row per label, summed over its spans.
    ``aggregates`` maps output names to counts or sums, which are 0 if no points match.
    A null ``first`` means there is no lower bound.

    Joining spans to points would multiply a hot key's rows by its span count. Instead,
    points are reduced to running totals, and a span's value is the total at its end minus
    the total just before its start. Each key's window has one row per distinct position,
    such as a calendar day, regardless of the number of points.

    With ``per_key``, the result has one row per key and label. Span boundaries are then
    unioned into their key's window instead of joined to it, which needs far fewer shuffles.
    Use it when each key has a bounded number of spans, such as one per day.
    """
    label_columns = [
        name for name in spans.columns if name not in (*keys, "first", "last")
    ]
    boundaries = spans.selectExpr(
        *label_columns,
        *keys,
        "stack(2, -1, bigint(first) - 1, 1, greatest(bigint(first) - 1, last)) AS (sign, position)",
    ).filter("sign = 1 OR position IS NOT NULL")
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    window = Window.partitionBy(*keys).orderBy("position")
    running_sum_exprs = {name: F.sum(name).over(window) for name in aggregates}
    if per_key:
        label_columns = [*keys, *label_columns]
        # Drop null keys: unlike a join, a window would treat them as equal.
        position_totals = (
            points.dropna(subset=list(keys)).groupBy(*keys, "position").agg(*agg_exprs)
        )
        # The same task sorts and aggregates these rows, so prevent partition coalescing.
        partitioned = union([position_totals, boundaries]).repartition(
            get_shuffle_partitions(spans.sparkSession), *keys
        )
        boundary_totals = partitioned.withColumns(running_sum_exprs).filter(
            "sign IS NOT NULL"
        )
    else:
        running_totals = (
            union([points, boundaries.selectExpr(*keys, "position", "true AS is_edge")])
            .groupBy(*keys, "position")
            .agg(F.max("is_edge").alias("is_edge"), *agg_exprs)
            .join(spans.select(*keys).distinct(), list(keys), "left_semi")
            .withColumns(running_sum_exprs)
            .filter("is_edge")
        )
        boundary_totals = skew_join(
            boundaries, running_totals, [*keys, "position"], "left"
        )
    return boundary_totals.groupBy(*label_columns).agg(
        *[F.expr(f"coalesce(sum(sign * {name}), 0) AS {name}") for name in aggregates]
    )
