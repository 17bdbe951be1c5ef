"""Reconcile the stock count files that sites send to the data lake against the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, unix_date

from weirhouse.functions.dates import ISO_DATE
from weirhouse.ledger.summaries import deduplicate_moves
from weirhouse.operators.joins import hint_hash_join_if_fits, skew_join
from weirhouse.operators.merge import latest_by_key
from weirhouse.operators.spans import aggregate_over_spans
from weirhouse.sources.delimited import IS_LOADED, FieldSpec, RecordLayout
from weirhouse.workspace import stage_to_parquet

COUNT_FILE_LAYOUT = RecordLayout(
    [
        FieldSpec("site_no", "int", r"[0-9]{1,9}", "bad_site"),
        FieldSpec("sku", "string", r".+", "bad_sku"),
        FieldSpec("count_date", "date", ISO_DATE, "bad_date"),
        FieldSpec("quantity", "int", r"-?[0-9]{1,9}", "bad_quantity"),
        FieldSpec(
            "unit_cost", "decimal(10,2)", r"([0-9]{1,8}(\.[0-9]{1,2})?)?", "bad_cost"
        ),
    ]
)


def compute_count_variances(lines: DataFrame, moves: DataFrame) -> DataFrame:
    """Return the counted quantity, book quantity and variance per site, SKU and count date.

    Only the latest valid line to arrive is kept for each count, so resent files add no duplicates.
    """
    keys = ["site_no", "sku"]
    valid_lines = (
        COUNT_FILE_LAYOUT.judge(lines, "landed_at")
        .filter(IS_LOADED)
        .drop("line_text", "status")
    )
    latest_lines = latest_by_key(
        valid_lines, [*keys, "count_date"], ["landed_at", "file_path", "line_no"]
    )
    counts = latest_lines.select(
        *keys,
        struct("count_date", "quantity", "unit_cost").alias("line"),
        lit(None).cast("int").alias("first"),
        unix_date("count_date").alias("last"),
    )
    counts = stage_to_parquet(counts, "counts")
    # Filter out moves of uncounted SKUs early to keep them out of later shuffles.
    valid_moves = moves.filter("move_date IS NOT NULL AND quantity IS NOT NULL")
    matched_moves = skew_join(
        valid_moves, hint_hash_join_if_fits(counts.select(*keys)), keys, "left_semi"
    )
    unique_moves = deduplicate_moves(matched_moves, *keys, "move_date", "quantity")
    points = unique_moves.withColumn("position", unix_date("move_date").cast("bigint"))
    aggregations = {"book_quantity": F.sum("quantity")}
    return aggregate_over_spans(
        counts, points, keys, aggregations, per_key=True
    ).selectExpr(
        *keys,
        "line.count_date",
        "line.quantity AS counted_quantity",
        "book_quantity",
        "line.quantity - book_quantity AS variance",
        "CAST(variance * line.unit_cost AS DECIMAL(38, 2)) AS variance_value",
    )
