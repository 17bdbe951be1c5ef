"""Date and timestamp expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    hour,
    lit,
    make_dt_interval,
    substring_index,
    translate,
    trunc,
    unix_micros,
    when,
)

ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def iso_date(text: Column) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format, returning null for anything else."""
    return when(text.rlike(rf"\A{ISO_DATE}\z"), text.try_cast("date"))


def month_start(timestamp: Column) -> Column:
    """Return the first day of the month."""
    return trunc(timestamp.cast("date"), "month")


def hour_start(timestamp: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def wall_clock_literal(value: int | date | datetime) -> Column:
    """Create a literal, using ``timestamp_ntz`` for a ``datetime`` to avoid time zone conversion."""
    if isinstance(value, datetime):
        return lit(value.isoformat()).cast("timestamp_ntz")
    return lit(value)


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return wall_clock_literal(datetime(1970, 1, 1)) + unix_micros(
        timestamp
    ) * timedelta(microseconds=1)


def format_local_timestamp(utc_timestamp: Column, time_zone: str) -> Column:
    """Convert a UTC ``timestamp_ntz`` to ``time_zone`` and format it as ``yyyyMMddHHmmss``."""
    local_timestamp = convert_timezone(lit("UTC"), lit(time_zone), utc_timestamp)
    return translate(substring_index(local_timestamp.cast("string"), ".", 1), "-: ", "")
