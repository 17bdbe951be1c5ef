"""Aggregations for monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def exact_total(amount_col: str) -> Column:
    """Sum a column as ``decimal(38,4)``, widening the values first to avoid overflow."""
    return F.sum(col(amount_col).cast("decimal(28,4)"))
