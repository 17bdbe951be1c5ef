"""Strict parsing of JSON string columns."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    reverse,
    size,
    transform,
    when,
)

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Anchored at the end of the previous match. Group 1 captures everything before the next number,
# consuming string literals whole, and group 2 captures the number.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?)(?=\s*[,}\]])"
)


def parse_strict_json(text: Column, fields: str) -> Column:
    """Parse ``fields`` from exactly one complete JSON object, returning null for any other input.

    ``from_json`` stops after the first value and ignores trailing content. Wrapping the
    input in an array, followed by a sentinel object, verifies that there is none.
    The sentinel key is generated randomly for each plan, so the input cannot spoof it.
    """
    sentinel_key = f"end_{uuid4().hex}"
    parsed_array = from_json(
        concat(lit("["), text, lit(f',{{"{sentinel_key}":true}}]')),
        f"array<struct<{fields}, {sentinel_key} boolean>>",
        STRICT_JSON,
    )
    # Bind the array to a lambda variable so it is parsed once, however often it is referenced.
    return transform(
        array(parsed_array),
        lambda items: when(
            (size(items) == 2) & get(items, 1)[sentinel_key], get(items, 0)
        ),
    )[0]


def context_tags(context: Column) -> Column:
    """Extract the ``(key, value)`` entries under ``tags``, keeping the last of any duplicate keys.

    Non-string values are returned as compact JSON. Numbers are encoded as marker-prefixed
    strings during parsing, because the parser would otherwise round them to doubles.
    """
    marker = uuid4().hex

    def restore_numbers(entry: Column) -> Column:
        value = regexp_replace(
            entry["value"], rf'\A{marker}(.*)|"{marker}([^"]*)"', "$1$2"
        )
        return entry.withField("value", value)

    def deduplicate_keys(tags: Column) -> Column:
        keys = reverse(map_keys(tags))
        entries = reverse(map_entries(tags))
        return when(size(array_distinct(keys)) == size(tags), entries).otherwise(
            F.filter(
                entries,
                lambda entry, index: array_position(keys, entry["key"]) == index + 1,
            )
        )

    encoded_json = regexp_replace(context, _NEXT_NUMBER_PATTERN, f'$1"{marker}$2"')
    tags = parse_strict_json(encoded_json, "tags map<string,string>")["tags"]
    return transform(transform(array(tags), deduplicate_keys)[0], restore_numbers)


def job_type(context: Column) -> Column:
    """Return the type of job that opened a session, or null for interactive sessions."""
    return parse_strict_json(context, "tags struct<jobType string>")["tags"]["jobType"]
