"""Partitioning strategies for parallel reads."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from weirhouse.functions.dates import wall_clock_literal
from weirhouse.functions.text import quoted

PartitionBound = int | date | datetime


@dataclass(frozen=True)
class PredicatePartitioning:
    """Splits a read into one partition per SQL predicate, numbered from 1.

    A row is returned once per matching predicate, so overlaps duplicate rows and
    gaps drop them. ``build_range_predicates`` generates predicates that avoid both.
    """

    predicates: Sequence[str]

    def __post_init__(self) -> None:
        if isinstance(self.predicates, str) or not self.predicates:
            raise ValueError("Predicates must be a list of at least one text")

    def number(self, df: DataFrame, id_column: str) -> DataFrame:
        """Return every partition's rows with the partition ID prepended, using a single scan."""
        id_exprs = [
            f"IF(({predicate}), {index}, NULL)"
            for index, predicate in enumerate(self.predicates, 1)
        ]
        matched_df = df.filter(
            " OR ".join(f"({predicate})" for predicate in self.predicates)
        )
        return matched_df.selectExpr(
            f"explode(array({', '.join(id_exprs)})) AS {id_column}", "*"
        ).filter(f"{id_column} IS NOT NULL")


@dataclass(frozen=True)
class RangePartitioning:
    """Splits a read into ``count`` equal-width partitions on ``column``, numbered from 0.

    The bounds set the stride and never filter rows: the first partition also includes
    nulls and values below ``lower``, and the last includes values above ``upper``.
    """

    column: str
    lower: PartitionBound
    upper: PartitionBound
    count: int

    def __post_init__(self) -> None:
        if self.count < 1:
            raise ValueError("A read needs at least one slice")
        if self.lower > self.upper:
            raise ValueError(
                f"The lower bound {self.lower} exceeds the upper bound {self.upper}"
            )

    def cuts(self) -> list[PartitionBound]:
        """Return the start of each partition after the first. A narrow range gives fewer partitions."""
        span = self.upper - self.lower
        lower_bounds = {
            self.lower + span * index // self.count for index in range(self.count)
        }
        return sorted(lower_bounds)[1:]

    def number(self, df: DataFrame, id_column: str) -> DataFrame:
        """Return every partition's rows with the partition ID prepended, using a single scan."""
        value = col(quoted(self.column))
        boundaries = self.cuts()

        def build_id_expr(low: int, high: int) -> Column:
            if low == high:
                return lit(low)
            mid = (low + high) // 2
            in_upper_half = value >= wall_clock_literal(boundaries[mid])
            return when(in_upper_half, build_id_expr(mid + 1, high)).otherwise(
                build_id_expr(low, mid)
            )

        return df.select(build_id_expr(0, len(boundaries)).alias(id_column), "*")


ReadPartitioning = PredicatePartitioning | RangePartitioning


def resolve_read_partitioning(
    predicates: Sequence[str] | None,
    column: str | None,
    lower_bound: PartitionBound | None,
    upper_bound: PartitionBound | None,
    num_partitions: int,
) -> ReadPartitioning | None:
    """Build the partitioning specified by the read options, rejecting any that would be ignored."""
    range_args_provided = [
        argument is not None for argument in (column, lower_bound, upper_bound)
    ]
    if predicates is not None:
        if any(range_args_provided) or num_partitions != 1:
            raise ValueError("A read is split by predicates or by bounds, not by both")
        return PredicatePartitioning(predicates)
    if all(range_args_provided):
        return RangePartitioning(column, lower_bound, upper_bound, num_partitions)
    if any(range_args_provided) or num_partitions != 1:
        raise ValueError(
            "A range split needs a column, a lower bound and an upper bound"
        )
    return None


def build_range_predicates(
    column: str, boundaries: Sequence[PartitionBound]
) -> list[str]:
    """Build predicates that split ``column`` at ``boundaries`` and match each row exactly once.

    Nulls match the first predicate. ``column`` must use the warehouse's identifier syntax.
    """
    literals = [
        f"'{bound}'" if isinstance(bound, date) else str(bound)
        for bound in sorted(set(boundaries))
    ]
    if not literals:
        return ["1 = 1"]
    return [
        f"{column} < {literals[0]} OR {column} IS NULL",
        *[
            f"{column} >= {low} AND {column} < {high}"
            for low, high in pairwise(literals)
        ],
        f"{column} >= {literals[-1]}",
    ]
