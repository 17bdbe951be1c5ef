"""Column expressions shared by the corpus operators, and helpers for adding result columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    regexp_replace,
    sha2,
    struct,
    substring,
    trim,
    unhex,
)

from weirhouse.operators.frames import unique_column_name
from weirhouse.operators.joins import skew_join

# Word separators, for use inside a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"


def sanitize_text(column: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def content_key(content: Column) -> Column:
    """Return the first 128 bits of the text's SHA-256 hash, for use as a deduplication key."""
    return substring(unhex(sha2(content, 256)), 1, 16)


def single_spaced(text: Column) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    return trim(regexp_replace(text, rf"[{WHITESPACE_CHARS}]{{2,}}|[\x09-\x0D]", " "))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a column, replacing any column of the same name."""
    temp_col = unique_column_name("_result", df)
    # Filters on the fields cannot be pushed below the generator, so the struct is evaluated once.
    df = df.withColumn(temp_col, struct_col).withColumn(
        temp_col, explode(array(temp_col))
    )
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def with_lookup(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    build_result: Callable[[Column], Column],
) -> DataFrame:
    """Left-join ``df`` to ``lookup_df`` and add the fields of ``build_result(match)`` as columns.

    ``match`` is the single ``lookup_df`` row with the same ``key``, or null if there is none.
    """
    key_col = unique_column_name("_key", df)
    match_col = unique_column_name("_found", df)
    entries = lookup_df.select(col("key").alias(key_col), struct("*").alias(match_col))
    joined = skew_join(df.withColumn(key_col, key), entries, key_col, "left")
    return with_struct_fields(joined, build_result(col(match_col))).drop(
        key_col, match_col
    )
