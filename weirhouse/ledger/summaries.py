"""Summary tables derived from the ledger, for publishing or as control totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    length,
    lit,
    octet_length,
)

from weirhouse.functions.amounts import exact_total
from weirhouse.functions.text import non_ascii_byte_count, decode_latin1


def deduplicate_moves(moves: DataFrame, *columns: str) -> DataFrame:
    """Select distinct ``move_id`` and ``columns``. Rows sharing an ID are assumed identical."""
    return moves.select("move_id", *columns).distinct()


def compute_daily_totals(moves: DataFrame) -> DataFrame:
    """Aggregate move count, quantity and amount per site and business day."""
    valid_moves = moves.filter("site_no IS NOT NULL AND move_date IS NOT NULL")
    return (
        deduplicate_moves(valid_moves, "site_no", "move_date", "quantity", "amount")
        .groupBy("site_no", "move_date")
        .agg(
            count("*").alias("move_count"),
            F.sum("quantity").alias("quantity_total"),
            exact_total("amount").alias("amount_total"),
        )
    )


def compute_stock_on_hand(moves: DataFrame) -> DataFrame:
    """Return the quantity on hand and the most recently booked move per site and SKU."""
    valid_moves = moves.filter("site_no IS NOT NULL AND sku IS NOT NULL")
    return (
        deduplicate_moves(valid_moves, "site_no", "sku", "quantity", "booked_at")
        .groupBy("site_no", "sku")
        .agg(
            expr("coalesce(sum(quantity), 0) AS on_hand"),
            expr("max(struct(booked_at, move_id)).move_id AS last_move_id"),
            F.max("booked_at").alias("last_booked_at"),
        )
    )


def compute_control_totals(moves: DataFrame) -> DataFrame:
    """Compute control totals per ledger table, for reconciling a copy against its source."""
    return moves.groupBy("object_id").agg(
        count("*").alias("row_count"),
        expr("count_if(move_date IS NULL) AS undated_rows"),
        F.min("move_date").alias("first_date"),
        F.max("move_date").alias("last_date"),
        exact_total("amount").alias("amount_total"),
        F.sum(length("note")).alias("note_chars"),
        F.sum(octet_length("label_bytes")).alias("label_size"),
    )


def note_totals() -> list[Column]:
    """Return aggregate expressions for detecting missing moves or truncated notes."""
    return [
        count_distinct("move_id").alias("move_count"),
        coalesce(F.sum(octet_length("note")), lit(0)).alias("note_bytes"),
    ]


def decode_labels(moves: DataFrame) -> DataFrame:
    """Decode each move's Latin-1 label and count its non-ASCII bytes."""
    raw = col("label_bytes")
    return deduplicate_moves(moves, "label_bytes").select(
        "move_id",
        decode_latin1(raw).alias("label"),
        non_ascii_byte_count(raw).alias("non_ascii"),
    )
