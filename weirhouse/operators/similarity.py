"""Similarity and substring matching using equi-joins instead of all-pairs comparison."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit

from weirhouse.functions.digests import set_digest
from weirhouse.operators.joins import skew_join
from weirhouse.operators.ordered import with_preceding_aggregates
from weirhouse.workspace import stage_to_parquet


def find_similar_sets(
    items: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Return all pairs of sets whose exact Jaccard similarity is at least ``threshold``.

    ``items`` has ``(set_id, item)`` rows. The result has ``set_a < set_b``, the
    number of ``shared`` items and the ``similarity``.

    Identical sets are deduplicated by a 128-bit digest (``shape``) before the search.
    Candidates come from prefix filtering: with items ordered from rare to common, similar
    sets must share one of their first few items (Xiao et al., "Efficient Similarity Joins
    for Near Duplicate Detection", 2008). Very common items therefore generate no candidates.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must lie above 0 and not above 1")
    min_similarity = Fraction(str(threshold))
    items = stage_to_parquet(items.select("set_id", "item").distinct(), "items")
    sets = stage_to_parquet(
        items.groupBy("set_id")
        .agg(count("*").alias("size"), set_digest("item").alias("shape"))
        .filter(col("size") >= min_size),
        "sets",
    )
    distinct_sets = sets.groupBy("shape", "size").agg(F.min("set_id").alias("set_id"))
    ranked_items = _rank_items_by_rarity(
        skew_join(items, distinct_sets, "set_id").drop("set_id")
    )

    similar_pairs = _compute_overlaps(
        _generate_candidate_pairs(ranked_items, min_similarity), ranked_items
    ).filter(
        f"shared * {min_similarity.denominator} >= combined * {min_similarity.numerator}"
    )
    identical_pairs = distinct_sets.selectExpr(
        "shape", "shape AS other", "size AS shared", "size AS combined"
    )
    pairs = skew_join(
        similar_pairs.unionByName(identical_pairs),
        sets.selectExpr("shape", "set_id AS a"),
        "shape",
    )
    pairs = skew_join(pairs, sets.selectExpr("shape AS other", "set_id AS b"), "other")
    return pairs.filter("shape != other OR a < b").selectExpr(
        "least(a, b) AS set_a",
        "greatest(a, b) AS set_b",
        "shared",
        "shared / combined AS similarity",
    )


def _rank_items_by_rarity(items: DataFrame) -> DataFrame:
    """Rank each set's items from rare to common, keeping only items found in multiple sets.

    ``remain`` is the number of ranked items left in the set, including the current one.
    """
    item_frequencies = items.groupBy("item").agg(count("*").alias("holders"))
    ranked_items = with_preceding_aggregates(
        skew_join(items, item_frequencies.filter("holders > 1"), "item"),
        ["shape"],
        ["holders", "item"],
        sums={"commoner": lit(1)},
        descending=True,
    )
    return stage_to_parquet(
        ranked_items.selectExpr("shape", "size", "item", "commoner + 1 AS remain"),
        "ranked",
    )


def _generate_candidate_pairs(
    ranked_items: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Return pairs of sets that pass the prefix and size filters for ``min_similarity``."""

    def get_prefix_items(min_overlap: Fraction) -> DataFrame:
        return ranked_items.filter(
            f"remain * {min_overlap.denominator} >= size * {min_overlap.numerator}"
        )

    larger_prefixes = get_prefix_items(min_similarity).select("item", "shape", "size")
    smaller_prefixes = get_prefix_items(
        2 * min_similarity / (1 + min_similarity)
    ).selectExpr("item", "shape AS other", "size AS other_size")
    return (
        skew_join(larger_prefixes, smaller_prefixes, "item")
        .filter("other_size < size OR (other_size = size AND other < shape)")
        .filter(
            f"other_size * {min_similarity.denominator} >= size * {min_similarity.numerator}"
        )
        .selectExpr("shape", "other", "size + other_size AS sizes")
        .distinct()
    )


def _compute_overlaps(candidates: DataFrame, ranked_items: DataFrame) -> DataFrame:
    """Compute the exact intersection and union sizes for each candidate pair."""
    candidate_items = skew_join(
        candidates, ranked_items.select("shape", "item"), "shape"
    )
    shared_items = skew_join(
        candidate_items,
        ranked_items.selectExpr("shape AS other", "item"),
        ["other", "item"],
    )
    return (
        shared_items.groupBy("shape", "other", "sizes")
        .agg(count("*").alias("shared"))
        .selectExpr("shape", "other", "shared", "sizes - shared AS combined")
    )


def find_substring_matches(patterns: DataFrame, texts: DataFrame) -> DataFrame:
    """Return every ``(pattern, text)`` pair where the pattern is a substring of the text.

    Both DataFrames have a single string column. Each text is exploded into n-grams
    of every pattern length, which are then joined to the patterns.
    """
    (pattern_column,), (text_column,) = patterns.columns, texts.columns
    patterns = patterns.distinct()
    pattern_lengths = patterns.select(
        length(pattern_column).alias("_length")
    ).distinct()
    candidate_lengths = texts.distinct().selectExpr(
        text_column, f"explode(sequence(0, length({text_column}))) AS _length"
    )
    start_positions = f"sequence(1, length({text_column}) - _length + 1)"
    ngrams = skew_join(
        candidate_lengths, pattern_lengths, "_length", "left_semi"
    ).selectExpr(
        f"explode(array_distinct(transform({start_positions}, at -> substr({text_column}, at, _length)))) {pattern_column}",
        text_column,
    )
    return skew_join(ngrams, patterns, pattern_column, "left_semi")
