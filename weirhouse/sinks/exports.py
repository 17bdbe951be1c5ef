"""Full, date-range and incremental Parquet exports of a single table."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from weirhouse.functions.dates import ISO_DATE, wall_clock_literal
from weirhouse.functions.text import quoted
from weirhouse.sinks.parquet_folder import ParquetFolder


@dataclass(frozen=True)
class DateWindow:
    """An inclusive date range on ``column``, from ``first_day`` to ``last_day``.

    Both bounds are optional and use the ``yyyy-MM-dd`` format. Setting either bound
    excludes rows with a null date; with no bounds, every row matches.
    """

    column: str | None = None
    first_day: str | None = None
    last_day: str | None = None

    def __post_init__(self) -> None:
        for bound in (self.first_day, self.last_day):
            if bound is None:
                continue
            if self.column is None:
                raise ValueError("A date bound needs a date column")
            if not re.fullmatch(ISO_DATE, bound):
                raise ValueError(f"{bound!r} is not written yyyy-MM-dd")
            date.fromisoformat(bound)

    def select(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the date range. The predicate is pushed down to the source scan."""
        if self.first_day is not None:
            df = df.filter(f"date({quoted(self.column)}) >= DATE '{self.first_day}'")
        if self.last_day is not None:
            df = df.filter(f"date({quoted(self.column)}) <= DATE '{self.last_day}'")
        return df


@dataclass(frozen=True)
class ExportReceipt:
    """The result of an export. ``location`` contains only the exported Parquet files."""

    table: str
    environment: str
    location: str
    row_count: int


def export_rows(
    df: DataFrame, table: str, environment: str, location: str
) -> ExportReceipt:
    """Overwrite ``location`` with ``df`` and return a receipt with the written row count."""
    sink = ParquetFolder(df.sparkSession, location)
    sink.overwrite(df)
    return ExportReceipt(table, environment, sink.path, sink.read().count())


def export_increment(
    df: DataFrame,
    sink: ParquetFolder,
    watermark_column: str,
    run_no: int,
    cutoff: datetime,
) -> None:
    """Append rows ingested from the previous cutoff (inclusive) to ``cutoff`` (exclusive).

    ``watermark_column`` must hold the ingestion time rather than the business date, so
    that late-arriving rows are included. The rows and cutoff are committed together, so
    an interrupted run is safe to retry and rerunning a completed one is a no-op.
    """
    checkpoint = sink.notes()
    if checkpoint and run_no <= checkpoint["run_no"]:
        return
    ingested_at = col(quoted(watermark_column))
    new_df = df.filter(ingested_at < wall_clock_literal(cutoff))
    if checkpoint:
        watermark = datetime.fromisoformat(checkpoint["cut_off"])
        new_df = (
            new_df.filter(ingested_at >= wall_clock_literal(watermark))
            if watermark < cutoff
            else new_df.limit(0)
        )
        cutoff = max(cutoff, watermark)
    sink.append(
        new_df.select(lit(run_no).alias("run_no"), "*"),
        notes={"run_no": run_no, "cut_off": cutoff.isoformat()},
    )
