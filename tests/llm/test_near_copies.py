"""Test near-duplicate clustering against an all-pairs comparison. All texts are synthetic."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents_df,
    random_words,
    get_shingles,
    similar_pairs,
    connected_components,
    with_clashing_columns,
)
from tests.support import row_multiset, make_df
from weirhouse.llm.copies import find_component_roots
from weirhouse.llm.minhash import MinHash
from weirhouse.llm.near_copies import drop_near_duplicates, flag_near_duplicates


def assert_matches_reference(spark, texts, threshold_pct, **options):
    shingle_sets = [get_shingles(text) for text in texts]
    roots = connected_components(
        range(len(texts)), similar_pairs(shingle_sets, threshold_pct)
    )
    result_df = flag_near_duplicates(
        make_documents_df(spark, texts), MinHash(threshold_pct / 100), **options
    ).drop("text")
    assert row_multiset(result_df) == row_multiset(
        (i, len(shingle_sets[i]), roots[i], roots[i] == i) for i in roots
    )
    return roots


def replace_random_words(rng: Random, words: list[str], num_edits: int) -> list[str]:
    edit_indices = set(rng.sample(range(len(words)), num_edits))
    return [
        f"new{rng.random()}" if i in edit_indices else word
        for i, word in enumerate(words)
    ]


def test_borderline_clusters_chains_and_edge_cases_match_reference(spark):
    rng, texts = Random(0), []
    for _ in range(4):
        base = random_words(rng, 150)
        texts += [
            replace_random_words(rng, base, rng.randrange(1, 4)) for _ in range(80)
        ]
    texts.append(random_words(rng, 100))
    for _ in range(30):
        texts.append(replace_random_words(rng, texts[-1], 1))
    rng.shuffle(texts)
    edge_cases = [
        "Two Words",
        "two\nwords",
        "two words more",
        "É a",
        "é a",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    roots = assert_matches_reference(
        spark, [*map(" ".join, texts), *edge_cases], 85, block_documents=8
    )
    assert 20 < len(set(roots.values())) < 250


def test_detects_pairs_at_exact_threshold_and_in_long_documents(spark):
    rng = Random(1)
    at_threshold = random_words(rng, 104)
    below_threshold = random_words(rng, 104)
    long_doc = random_words(rng, 300_000, 10**9)
    texts = [
        at_threshold,
        at_threshold[:84],
        below_threshold,
        below_threshold[:83],
        long_doc,
        long_doc[:250_000],
        long_doc[:100_000],
    ]
    roots = assert_matches_reference(spark, [" ".join(words) for words in texts], 80)
    assert list(roots.values()) == [0, 0, 2, 3, 4, 4, 6]


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    rng = Random(2)
    minhash = MinHash(0.8)
    left_indices = np.arange(0, 4000, 2)

    def count_retained_pairs(shared_shingles: int) -> int:
        base_docs = [random_words(rng, 104, 10**9) for _ in left_indices]
        texts = [
            " ".join(words[:end])
            for words in base_docs
            for end in (104, shared_shingles + 4)
        ]
        signatures = minhash.signatures(*minhash.shingle_sets(pa.array(texts)))
        return len(
            minhash.survivors(
                signatures, np.ones(len(texts)), left_indices, left_indices + 1
            )
        )

    assert (count_retained_pairs(80), count_retained_pairs(45)) == (
        len(left_indices),
        0,
    )
    assert (1 - 0.8**minhash.band_width) ** minhash.bands <= minhash.miss_probability


def test_merges_components_across_partitions(spark):
    rng = Random(3)
    edges = [(rng.randrange(900), rng.randrange(900)) for _ in range(600)]
    roots_df = find_component_roots(
        make_df(spark, "source long, target long", edges).repartition(6), 100
    )
    assert row_multiset(roots_df) == row_multiset(
        connected_components({*sum(edges, ())}, edges).items()
    )


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    rows = [(5, "a b"), (5, "a b"), (7, "A B"), (None, "a b")]
    rows += [(5, "c"), (None, "d"), (8, ""), (9, None)]
    docs = with_clashing_columns(
        make_df(spark, "doc_id bigint, text string", rows), "kept", "_row"
    )
    flagged_df = flag_near_duplicates(docs)
    assert_columns_preserved(flagged_df, docs, "kept")
    dropped_df = flagged_df.filter("NOT kept").select("doc_id", "component_id")
    assert row_multiset(dropped_df) == row_multiset([(7, 5), (None, 5)])
    assert row_multiset(drop_near_duplicates(docs)) == row_multiset(
        docs.filter("doc_id <=> 5 OR NOT lower(text) <=> 'a b'").distinct()
    )


def test_handles_empty_input(spark):
    assert_matches_reference(spark, [], 80)


@pytest.mark.parametrize(
    "options", [{"threshold": 0}, {"hashes": 100}, {"threshold": 0.01}]
)
def test_rejects_invalid_minhash_parameters(options):
    with pytest.raises(ValueError):
        MinHash(**options)
