"""Test repeated-passage removal against brute-force window counts. All texts are synthetic."""

from __future__ import annotations

from random import Random

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents_df,
    random_words,
    unrepeated_words,
    with_clashing_columns,
    split_words,
)
from tests.support import row_multiset, make_df
from weirhouse.llm.repeats import remove_repeated_passages


def assert_matches_reference(spark, texts, window, **options):
    rows = sorted(
        remove_repeated_passages(
            make_documents_df(spark, texts), window, **options
        ).collect()
    )
    expected = unrepeated_words(texts, window)
    assert [split_words(row.text) for row in rows] == expected
    for row, text, retained_words in zip(rows, texts, expected):
        assert (
            row.n_words == len(split_words(text)) == row.n_removed + len(retained_words)
        )
        assert row.n_removed or row.text == text


@pytest.mark.parametrize(("window", "vocabulary"), [(1, 9000), (4, 12), (12, 2)])
def test_random_texts_match_reference(spark, window, vocabulary):
    rng = Random(window)
    texts = [
        " ".join(random_words(rng, rng.randrange(80), vocabulary)) for _ in range(120)
    ]
    assert_matches_reference(spark, texts + EDGE_CASE_TEXTS, window)


def test_injected_passages_of_varying_length_and_position_match_reference(spark):
    rng, texts = Random(0), []
    for length in (34, 35, 36, 80):
        passage = random_words(rng, length)
        texts.append(" ".join(passage + random_words(rng, 9)))
        texts.append("\n\t".join(random_words(rng, 50) + passage))
    repeated_passage = random_words(rng, 35)
    long_doc = random_words(rng, 400_000, 10**9)
    texts += [
        " ".join([*repeated_passage, "between", *repeated_passage]),
        "a b c " * 13,
        " ".join(long_doc),
    ]
    texts += [" ".join(long_doc[-40:]), " ".join(long_doc[1000:1040]).upper()]
    assert_matches_reference(spark, texts + EDGE_CASE_TEXTS, 35)


def test_sharding_skewed_anchor_preserves_all_matches(spark):
    rng = Random(1)
    shared_line = random_words(rng, 30)
    texts = [
        random_words(rng, 20) + shared_line + random_words(rng, 20) for _ in range(1500)
    ]
    texts += [["again", *words[12:52]] for words in texts[:60]]
    assert_matches_reference(
        spark, [" ".join(words) for words in texts], 35, shard_stretches=16
    )


def test_preserves_whitespace_around_removed_passage(spark):
    cleaned_df = remove_repeated_passages(
        make_documents_df(spark, ["a  b x y z c\n", "d\nx\ty z\ne"]), 3
    )
    assert [row.text for row in sorted(cleaned_df.collect())] == ["a  b c\n", "d\n\ne"]


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    rows = [(1, "a b c"), (1, "a b c"), (1, "d e f"), (None, "g a b c"), (None, None)]
    docs = with_clashing_columns(
        make_df(spark, "doc_id long, text string", rows), "n_words", "spans"
    )
    cleaned_df = remove_repeated_passages(docs, 3)
    assert_columns_preserved(cleaned_df, docs, "text", "n_words")
    expected = [
        (1, "", 3),
        (1, "", 3),
        (1, "d e f", 0),
        (None, "g ", 3),
        (None, None, 0),
    ]
    assert row_multiset(
        cleaned_df.select("doc_id", "text", "n_removed")
    ) == row_multiset(expected)


@pytest.mark.parametrize("texts", [[], [None], ["too short"]])
def test_handles_empty_null_and_short_input(spark, texts):
    assert_matches_reference(spark, texts, 35)
