"""Synthetic test data and naive reference implementations of the corpus operators."""

from __future__ import annotations

import re
import string
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Sequence
from itertools import combinations
from random import Random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import row_multiset, make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "É\u00a0é\u2003😀 \x00 ſ",
    "a " * 300,
    "x" * 5000,
]
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_words(rng: Random, length: int, vocab_size: int = 5000) -> list[str]:
    """Generate ``length`` random words from a synthetic vocabulary."""
    return [f"w{rng.randrange(vocab_size)}" for _ in range(length)]


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a three-partition DataFrame of documents with sequential IDs starting at 0."""
    return make_df(spark, "doc_id bigint, text string", enumerate(texts)).repartition(3)


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns that collide with the operators' internal columns, each set to its own name."""
    column_names = (
        "key",
        "id",
        "node",
        "_key",
        "_found",
        "_result",
        "_KEY_DIGEST",
        "a.b",
        *extra_names,
    )
    return df.selectExpr("*", *[f"'{name}' AS `{name}`" for name in column_names])


def assert_columns_preserved(
    result_df: DataFrame, input_df: DataFrame, *changed_cols: str
) -> None:
    """Assert that all input rows and columns are preserved, ignoring ``changed_cols``."""
    preserved_cols = [
        f"`{name}`" for name in input_df.columns if name not in changed_cols
    ]
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert row_multiset(result_df.select(preserved_cols)) == row_multiset(
        input_df.select(preserved_cols)
    )


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    """Read all rows of a test table as dictionaries."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def assert_equals_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` matches a DuckDB query's result on the columns the query returns."""
    conn = duckdb.connect()
    for table in ("documents", "embeddings", "pages"):
        conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    expected = conn.sql(sql)
    assert row_multiset(df.select(expected.columns)) == row_multiset(
        expected.fetchall()
    )


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(words: Sequence[str], window_size: int) -> list[tuple[str, ...]]:
    """Return every window of ``window_size`` consecutive words."""
    return [
        tuple(words[start : start + window_size])
        for start in range(len(words) - window_size + 1)
    ]


def unrepeated_words(texts: Sequence[str | None], window_size: int) -> list[list[str]]:
    """Return each text's words, excluding those in any window that occurs more than once in the corpus."""
    tokenized_texts = [split_words(text) for text in texts]
    counts = Counter(
        window
        for words in tokenized_texts
        for window in sliding_windows(words, window_size)
    )
    retained_words = []
    for words in tokenized_texts:
        starts = [
            i
            for i, window in enumerate(sliding_windows(words, window_size))
            if counts[window] > 1
        ]
        removed_indices = {
            start + offset for start in starts for offset in range(window_size)
        }
        retained_words.append(
            [word for i, word in enumerate(words) if i not in removed_indices]
        )
    return retained_words


def get_shingles(text: str | None) -> set[tuple[str, ...]]:
    """Return a text's five-word shingles, or a single shingle if it has one to four words."""
    words = split_words((text or "").translate(_LOWER))
    return set(sliding_windows(words, min(5, len(words)))) if words else set()


def similar_pairs(sets: Sequence[set], threshold_pct: int) -> list[tuple[int, int]]:
    """Return index pairs of sets with a Jaccard similarity of at least ``threshold_pct`` percent."""
    inverted_index = defaultdict(list)
    for set_id, elements in enumerate(sets):
        for element in elements:
            inverted_index[element].append(set_id)
    overlaps = Counter(
        pair for set_ids in inverted_index.values() for pair in combinations(set_ids, 2)
    )
    return [
        (left, right)
        for (left, right), overlap in overlaps.items()
        if 100 * overlap
        >= threshold_pct * (len(sets[left]) + len(sets[right]) - overlap)
    ]


def connected_components(nodes: Iterable[Hashable], edges: Sequence[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    roots = {node: node for node in nodes}
    while unmerged_edges := [
        edge for edge in edges if roots[edge[0]] != roots[edge[1]]
    ]:
        for source, target in unmerged_edges:
            roots[source] = roots[target] = min(roots[source], roots[target])
    return roots
