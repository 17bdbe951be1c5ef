"""Deduplicate, upsert and reconcile rows by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, max_by, struct, when

from weirhouse.operators.frames import estimate_partition_count


def latest_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, according to the ``order`` columns.

    Uses an aggregate rather than a window, so hot keys are reduced map-side,
    before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_columns), struct(*order)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*").select(*df.columns)


def replace_by_key(
    existing: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert by key: return all ``updates`` plus the ``existing`` rows with no matching key."""
    unmatched = existing.join(updates.select(*keys).distinct(), list(keys), "left_anti")
    return updates.unionByName(unmatched)


def reconcile(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Return the keys where ``target`` differs from ``source``. Both must be unique on ``keys``.

    ``difference`` is ``missing_in_copy``, ``extra_in_copy`` or ``changed``. For changed
    rows, ``changed_columns`` lists the columns that differ. Comparisons are null-safe.

    Each task sorts its partition of both sides, so ``num_partitions`` must scale with the
    input size. If omitted, it is estimated by counting both sides first.
    """
    num_partitions = num_partitions or estimate_partition_count(source, target)
    source, target = (df.repartition(num_partitions, *keys) for df in (source, target))
    joined = source.select(*keys, struct(*columns).alias("_source")).join(
        target.select(*keys, struct(*columns).alias("_copy")), list(keys), "full"
    )
    expected = col("_source")
    actual = col("_copy")
    changed_columns = [
        when(~expected[name].eqNullSafe(actual[name]), name) for name in columns
    ]
    difference = (
        when(actual.isNull(), "missing_in_copy")
        .when(expected.isNull(), "extra_in_copy")
        .otherwise("changed")
    )
    return joined.filter(~expected.eqNullSafe(actual)).select(
        *keys,
        difference.alias("difference"),
        when(difference == "changed", concat_ws(",", *changed_columns)).alias(
            "changed_columns"
        ),
    )
