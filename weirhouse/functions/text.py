"""Helpers for strings, character encodings and SQL query text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    decode,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    replace,
    transform,
    trim,
)

# Match FROM or JOIN, except as the suffix of a longer word, and capture the schema.table after it.
_TABLE_REFERENCE_PATTERN = r"(?i)(?:from|join)(?<!\w{5})(?=[ \t\r\n]++(\w++\.\w++))"


def quoted(name: str) -> str:
    """Quote a column name with backticks so Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


def normalize_name(name: Column | str) -> Column:
    """Trim and lowercase a name, since padding and case are the most common inconsistencies."""
    return lower(trim(name))


def decode_latin1(raw_bytes: Column) -> Column:
    """Decode bytes as ISO-8859-1, mapping each byte to the code point with the same value."""
    return decode(raw_bytes, "ISO-8859-1")


def non_ascii_byte_count(raw_bytes: Column) -> Column:
    """Count non-ASCII bytes, using the fact that each takes two UTF-8 bytes once decoded."""
    return octet_length(decode_latin1(raw_bytes)) - octet_length(raw_bytes)


def extract_table_references(query_text: Column) -> Column:
    """Extract each ``schema.table`` after FROM or JOIN in lowercase, keeping duplicates."""
    unbracketed = replace(replace(query_text, lit("[")), lit("]"))
    table_refs = regexp_extract_all(unbracketed, lit(_TABLE_REFERENCE_PATTERN), 1)
    return transform(table_refs, lambda table_ref: lower(table_ref))
