"""Detect rows missed or duplicated by the partition predicates of logged parallel reads.

A predicate-partitioned read returns a row once for each predicate it matches. Callers
write these predicates by hand, and neither gaps nor overlaps raise an error.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    count,
    explode_outer,
    forall,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    transform,
    when,
)

from weirhouse.activity.calls import deduplicate_calls, filter_by_kind
from weirhouse.functions.text import extract_table_references
from weirhouse.operators.frames import union
from weirhouse.operators.joins import skew_join
from weirhouse.operators.spans import (
    HIGHEST,
    LOWEST,
    SENTINEL_POSITION,
    aggregate_over_spans,
)
from weirhouse.workspace import stage_to_parquet

_READ_KEY = ["call_id", "table_ref", "status"]
_INTEGER_PATTERN = "[-+]?[0-9]+"


def compute_slice_coverage(
    calls: DataFrame, tables: DataFrame, rows: DataFrame, column: str
) -> DataFrame:
    """Count total, missed and duplicate rows per predicate-partitioned read and referenced table.

    ``tables`` maps each table to its ``object_id`` in ``rows``. The query's own filters are ignored.
    A read has status ``checked`` if its predicates reference only the integer ``column``, using
    comparisons with integer literals, BETWEEN and IS [NOT] NULL, combined as an OR of AND groups.
    Otherwise its status is ``unrecognised`` or ``unknown_table``, and its counts are null.
    """
    reads = deduplicate_calls(
        filter_by_kind(calls, "direct_read").filter("predicates IS NOT NULL"),
        array_distinct(extract_table_references(col("query_text"))).alias("named"),
        transform(
            "predicates", lambda text: _parse_predicate_ranges(text, column)
        ).alias("slices"),
    ).withColumn("table_ref", explode_outer("named"))
    status_expr = """
        CASE WHEN exists(flatten(slices), span -> span IS NULL) IS NOT FALSE THEN 'unrecognised'
             WHEN object_id IS NULL THEN 'unknown_table' ELSE 'checked' END AS status"""
    resolved_reads = skew_join(reads, tables, "table_ref", "left")
    reads = stage_to_parquet(
        resolved_reads.selectExpr(
            "call_id", "table_ref", status_expr, "object_id", "slices"
        )
    )

    points = rows.select(
        "object_id",
        coalesce(column, lit(SENTINEL_POSITION)).alias("position"),
        lit(1).alias("one"),
    )
    ranges = _compute_range_contributions(reads.filter("status = 'checked'"))
    total_rows, fetched_rows, covered_rows = (
        F.sum(when(col("measure") == measure, col("rows")).otherwise(0))
        for measure in ("whole", "fetched", "covered")
    )
    coverage = (
        aggregate_over_spans(ranges, points, ["object_id"], {"rows": count("one")})
        .groupBy(*_READ_KEY)
        .agg(
            total_rows.alias("table_rows"),
            (total_rows - covered_rows).alias("lost_rows"),
            (fetched_rows - covered_rows).alias("surplus_rows"),
        )
    )
    return union([coverage, reads.filter("status != 'checked'").select(*_READ_KEY)])


def _parse_predicate_ranges(predicate: Column, column: str) -> Column:
    """Parse a predicate into one value range per OR branch, with null for unsupported branches."""
    column_pattern = re.escape(column.lower())
    text = F.lower(predicate)
    rewrite_rules = {
        r"\s+": " ",
        rf"\b({column_pattern}) between ({_INTEGER_PATTERN}) and ({_INTEGER_PATTERN})": "$1 >= $2 and $1 <= $3",
        # Parentheses are redundant if they contain no OR or wrap the entire predicate.
        r"\((?![^()]*\bor\b)([^()]*)\)": " $1 ",
        r"\A *\(([^()]*)\) *\z": "$1",
    }
    for pattern, replacement in rewrite_rules.items():
        text = regexp_replace(text, pattern, replacement)

    def intersect_ranges(ranges: Column) -> Column:
        all_parsed = forall(ranges, lambda value_range: value_range.isNotNull())
        return when(
            all_parsed,
            _range_struct(array_max(ranges["first"]), array_min(ranges["last"])),
        )

    def parse_conjunction(conjunction: Column) -> Column:
        return transform(
            split(conjunction, r"\band\b"),
            lambda term: _parse_comparison_range(term, column_pattern),
        )

    return transform(
        transform(split(text, r"\bor\b"), parse_conjunction), intersect_ranges
    )


def _parse_comparison_range(comparison: Column, column_pattern: str) -> Column:
    """Return the inclusive range of values that satisfy a single comparison."""
    comparison_pattern = rf"\A *{column_pattern} *([<>]=?|=) *({_INTEGER_PATTERN}) *\z"
    operator, literal = (
        regexp_extract(comparison, comparison_pattern, group) for group in (1, 2)
    )
    # Clamp out-of-range literals of any length: they select the same rows as the outermost positions.
    bound = least(
        greatest(literal.try_cast("double"), lit(LOWEST + 1)), lit(HIGHEST - 1)
    )
    lower = (
        when(operator == ">", bound + 1)
        .when(operator.isin(">=", "="), bound)
        .otherwise(LOWEST)
    )
    upper = (
        when(operator == "<", bound - 1)
        .when(operator.isin("<=", "="), bound)
        .otherwise(HIGHEST)
    )
    value_range = when(
        comparison.rlike(comparison_pattern), _range_struct(lower, upper)
    )
    for pattern, bounds in {
        f"{column_pattern} is null": (SENTINEL_POSITION, SENTINEL_POSITION),
        f"{column_pattern} is not null": (LOWEST, HIGHEST),
        "1 *= *1": (SENTINEL_POSITION, HIGHEST),
    }.items():
        value_range = value_range.when(
            comparison.rlike(rf"\A *{pattern} *\z"), _range_struct(*map(lit, bounds))
        )
    return value_range


def _range_struct(lower: Column, upper: Column) -> Column:
    return struct(
        lower.cast("bigint").alias("first"), upper.cast("bigint").alias("last")
    )


def _compute_range_contributions(reads: DataFrame) -> DataFrame:
    """Build the ranges to count for each read, labelled by measure.

    ``whole`` is the entire table. ``fetched`` ranges are trimmed to remove overlaps within
    a slice, and ``covered`` ranges to remove overlaps across all slices.
    """
    read_keys = [*_READ_KEY, "object_id"]

    def first_uncovered_position(*partition_cols: str) -> Column:
        # Each window partition holds only the predicates of a single call.
        window = Window.partitionBy(*partition_cols).orderBy("first", "last")
        max_previous_end = F.max("last").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return greatest("first", max_previous_end + 1)

    slice_ranges = (
        reads.select(*read_keys, posexplode("slices").alias("slice_no", "spans"))
        .select(*read_keys, "slice_no", inline("spans"))
        .withColumns(
            {
                "covered": first_uncovered_position(*read_keys),
                "fetched": first_uncovered_position(*read_keys, "slice_no"),
            }
        )
        .unpivot([*read_keys, "last"], ["fetched", "covered"], "measure", "first")
    )
    full_range = {
        "measure": lit("whole"),
        "first": lit(SENTINEL_POSITION),
        "last": lit(HIGHEST),
    }
    return slice_ranges.unionByName(reads.select(*read_keys).withColumns(full_range))
