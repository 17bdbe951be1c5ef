"""Line-level quality filtering: drop failing lines, then flag documents by the fraction removed.

All logic uses built-in row-level Spark expressions, so there is no shuffle and no Python runs on
the executors.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    exists,
    flatten,
    greatest,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from weirhouse.llm.columns import WHITESPACE_CHARS, sanitize_text, with_struct_fields
from weirhouse.operators.frames import unique_column_name

# Lowercase phrases from legal notices, cookie banners and other page boilerplate.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "skip to content",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)
LINE_RULES = ("boilerplate", "navigation", "punctuation")

_WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"
_SYMBOL_PATTERN = "[#*$%&|<>]"
_MENU_SEPARATOR_PATTERN = "[|»›•·]| > "
_NOISE_PATTERN = "[#*$%&<>!?~^=]{2,}+"
_SENTENCE_END_PATTERN = rf"""[.!?…]["')\]”’»]*+(?:[{WHITESPACE_CHARS}]|\z)|[。！？]"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality filters.

    A line of at most ``boilerplate_chars`` characters is boilerplate if it contains one of the
    phrases. A longer line is boilerplate if sentences with such a phrase make up at least
    ``boilerplate_share`` of its characters. A line is navigation if it has multiple menu
    separators and at least one per ``chars_per_mark`` characters. It fails the punctuation rule if
    it has no sentence terminator, or has runs of symbols (``!!``, ``###``) at that same density.
    """

    boilerplate: tuple[str, ...] = BOILERPLATE_PHRASES
    boilerplate_chars: int = 200
    chars_per_mark: int = 40
    max_lost_share: float = 0.4
    min_words: int = 50
    max_repeat_percent: int = 50
    boilerplate_share: float = 0.5

    def failed_rule(self, line: Column) -> Column:
        """Return the first rule in ``LINE_RULES`` that the line fails, or null if it passes."""

        def is_dense(pattern: str) -> Column:
            min_count = greatest(lit(2), length(line) / self.chars_per_mark)
            return regexp_count(line, lit(pattern)) >= min_count

        def has_phrase(lowered: Column) -> Column:
            return reduce(or_, map(lowered.contains, self.boilerplate), lit(False))

        def is_boilerplate(lowered: Column) -> Column:
            sentences = split(
                regexp_replace(lowered, _SENTENCE_END_PATTERN, "$0\n"), "\n"
            )
            matched_chars = _total_length(F.filter(sentences, has_phrase))
            meets_share = matched_chars >= self.boilerplate_share * length(lowered)
            return has_phrase(lowered) & (
                (length(line) <= self.boilerplate_chars) | meets_share
            )

        return (
            when(exists(array(lower(line)), is_boilerplate), "boilerplate")
            .when(is_dense(_MENU_SEPARATOR_PATTERN), "navigation")
            .when(
                ~line.rlike(_SENTENCE_END_PATTERN) | is_dense(_NOISE_PATTERN),
                "punctuation",
            )
        )


def clean_lines(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_column: str = "text"
) -> DataFrame:
    """Add ``clean_text``, quality metrics for the full text, and a ``kept`` flag to every row.

    ``clean_text`` contains the first occurrence of each non-blank line that passes all rules.
    ``lost_share`` is the fraction of characters in non-blank lines that were dropped, and
    ``n_<rule>_lines`` counts the failures per rule. A document is ``base_failed`` if it has too
    few words or too many words in repeated trigrams. Otherwise it is kept unless ``lost_share``
    exceeds ``rules.max_lost_share``.

    Null and empty texts have no words, have a ``lost_share`` of zero, and are not kept. A text of
    ``n`` words takes ``O(n log n)`` time. Rows are evaluated independently, so duplicate rows get
    the same result.
    """
    base_names = ("_text", "_words", "_phrases", "_lines", "_clean")
    temp_columns = [unique_column_name(name, docs) for name in base_names]
    text, words, trigrams, lines, clean = map(col, temp_columns)
    temp_exprs = [
        sanitize_text(text_column),
        regexp_extract_all(text, lit(_WORD_PATTERN), 0),
        _sorted_trigrams(words),
        transform(
            F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)),
            lambda line: struct(
                line.alias("text"), rules.failed_rule(line).alias("rule")
            ),
        ),
        array_distinct(F.filter(lines, lambda line: line.rule.isNull()).text),
    ]
    for name, expr in zip(temp_columns, temp_exprs):
        docs = docs.withColumn(name, expr)

    def count_failures(rule: str) -> Column:
        return size(F.filter(lines, lambda line: line.rule == rule))

    counts = {
        "n_words": size(words),
        "word_chars": _total_length(words),
        "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
        "n_dup_lines": size(lines) - size(array_distinct(lines.text)),
        "n_repeat_words": _count_repeated_words(trigrams),
        **{f"n_{rule}_lines": count_failures(rule) for rule in LINE_RULES},
    }
    retained = coalesce(
        try_divide(_total_length(clean), _total_length(lines.text)), lit(1.0)
    )
    metrics = struct(
        array_join(clean, "\n").alias("clean_text"),
        *[count.cast("bigint").alias(name) for name, count in counts.items()],
        (1 - retained).alias("lost_share"),
    )
    n_words = col("n_words")
    n_repeated = col("n_repeat_words")
    is_repetitive = 100 * n_repeated > rules.max_repeat_percent * n_words
    return (
        with_struct_fields(docs, metrics)
        .drop(*temp_columns)
        .withColumn("base_failed", (n_words < rules.min_words) | is_repetitive)
        .withColumn(
            "kept", ~col("base_failed") & (col("lost_share") <= rules.max_lost_share)
        )
    )


def _total_length(strings: Column) -> Column:
    return length(concat_ws("", strings))


def _sorted_trigrams(words: Column) -> Column:
    """Return all word trigrams with their positions, sorted so that duplicates are adjacent."""
    count = greatest(size(words) - 2, lit(0))
    shifted = [
        F.slice(words, start, count).alias(f"word{start}") for start in (1, 2, 3)
    ]
    positions = F.slice(sequence(lit(0), count), 1, count).alias("place")
    return sort_array(arrays_zip(*shifted, positions))


def _count_repeated_words(trigrams: Column) -> Column:
    def positions_if_equal(a: Column, b: Column) -> Column:
        is_equal = (a.word3 == b.word3) & (a.word2 == b.word2) & (a.word1 == b.word1)
        positions = [
            trigram.place + offset for trigram in (a, b) for offset in range(3)
        ]
        return when(is_equal, array(*positions))

    repeats = zip_with(
        trigrams, F.slice(trigrams, 2, size(trigrams)), positions_if_equal
    )
    return size(array_distinct(flatten(array_compact(repeats))))
