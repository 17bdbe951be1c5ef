"""Test tokenization against the reference tokenizer, and sequence packing against brute force."""

from __future__ import annotations

import struct
import zlib
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents_df,
    random_words,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import row_multiset, make_df
from weirhouse.llm import token_cache
from weirhouse.llm.bins import best_fit_decreasing, bin_count_lower_bound
from weirhouse.llm.packing import pack
from weirhouse.llm.queries import WORD_TOKENIZER_FILE, packed_sequences
from weirhouse.llm.token_cache import TokenCache, get_tokenizer_path
from weirhouse.llm.token_pieces import tokenize_and_chunk


def tokenize_into_chunks(texts, tokenizer_name: str, chunk_size: int):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(tokenizer_name)))
    for doc_id, text in texts:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for start in range(0, len(token_ids), chunk_size):
            chunk = token_ids[start : start + chunk_size]
            yield doc_id, start // chunk_size, start, len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


def validate_and_count_sequences(chunks_df, capacity: int) -> int:
    """Assert that no sequence has gaps or exceeds capacity, and return the sequence count."""
    sequence_lengths = Counter()
    for chunk in chunks_df.orderBy("offset").collect():
        assert (
            chunk.offset
            == sequence_lengths[chunk.sequence_id]
            <= capacity - chunk.length
        )
        sequence_lengths[chunk.sequence_id] += chunk.length
    return len(sequence_lengths)


def optimal_bin_count(
    lengths: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(loads)
    bins = enumerate((*loads, 0))
    candidates = [(*loads[:i], load + lengths[0], *loads[i + 1 :]) for i, load in bins]
    return min(
        optimal_bin_count(lengths[1:], capacity, candidate)
        for candidate in candidates
        if max(candidate) <= capacity
    )


@pytest.mark.parametrize("tokenizer", [WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_chunk_token_ids_match_reference_tokenizer(spark, tokenizer):
    rng = Random(0)
    alphabet = [*"aeΣİ'sll1.  \n\x0b\x1c\x85\u0301", "<|endoftext|>"]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(500)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a " * 15,
        "a " * 16,
        " ".join(random_words(rng, 30_000)),
    ]
    docs = with_clashing_columns(make_documents_df(spark, texts), "piece", "ids")
    result_df = tokenize_and_chunk(
        docs, get_tokenizer_path(tokenizer), end_id=1, max_length=16
    )
    assert row_multiset(result_df) == row_multiset(
        tokenize_into_chunks(enumerate(texts), tokenizer, 16)
    )


@pytest.mark.parametrize("distinct_hashes", [2, 255])
def test_token_cache_handles_overflow_and_hash_collisions(monkeypatch, distinct_hashes):
    monkeypatch.setattr(
        token_cache, "span_hashes", lambda data, *_: data % distinct_hashes
    )
    monkeypatch.setattr(token_cache, "_CACHED_BYTES", 50)
    cache = TokenCache(
        lambda words: pa.array([struct.pack("<I", ord(word)) for word in words])
    )
    for text in (b"abcdefgh", b"ijabhhk", b"hgfedcba"):
        token_ids, _ = cache.ids(
            np.frombuffer(text, np.uint8), np.arange(len(text) + 1)
        )
        assert token_ids.tolist() == list(text)


@settings(deadline=None, database=None)
@given(st.integers(1, 21), st.data())
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(capacity, data):
    lengths = data.draw(st.lists(st.integers(1, capacity), min_size=1, max_size=8))
    loads = np.bincount(best_fit_decreasing(np.array(lengths), capacity), lengths)
    lower_bound = bin_count_lower_bound(np.array(lengths), capacity)
    assert (
        sum(lengths) / capacity
        <= lower_bound
        <= optimal_bin_count(lengths, capacity)
        <= len(loads)
    )
    assert loads.max() <= capacity


def test_lower_bound_is_tighter_than_volume_bound():
    assert bin_count_lower_bound(np.full(10, 34), 100) == 5
    assert bin_count_lower_bound(np.array([80] * 5 + [25] * 4), 100) == 6


def test_cross_partition_exchanges_reduce_sequence_count(spark, monkeypatch):
    rng = Random(1)
    chunks_df = make_df(
        spark, "length int", [(rng.randrange(15, 60),) for _ in range(3000)]
    )
    packing = pack(chunks_df, 100, partition_pieces=100)
    certificates = packing.certificates.collect()
    assert all(row.lower_bound <= row.sequences for row in certificates)
    assert validate_and_count_sequences(packing.pieces, 100) == sum(
        row.sequences for row in certificates
    )

    monkeypatch.setattr("weirhouse.llm.packing._NEIGHBOURHOOD", 1)
    baseline = pack(chunks_df, 100, partition_pieces=100)
    assert validate_and_count_sequences(
        packing.pieces, 100
    ) < validate_and_count_sequences(baseline.pieces, 100)
    assert row_multiset(packing.pieces.select("length")) == row_multiset(chunks_df)


def test_handles_duplicate_rows_null_ids_column_collisions_and_empty_input(spark):
    input_df = make_df(
        spark, "doc_id bigint, length int", [*[(1, 5), (None, 5)] * 2, (2, 10)]
    )
    chunks_df = with_clashing_columns(input_df, "offset", "_piece", "part")
    packed_df = pack(chunks_df, 10).pieces
    assert_columns_preserved(packed_df, chunks_df, "offset")
    assert (
        validate_and_count_sequences(packed_df, 10) == 3
        and pack(chunks_df.limit(0), 10).pieces.isEmpty()
    )


@pytest.mark.parametrize("length", [None, 0])
def test_row_without_tokens_is_not_assigned_to_a_sequence(spark, length):
    packed_df = pack(make_df(spark, "length int", [(length,), (3,)]), 10).pieces
    assert row_multiset(packed_df) == row_multiset([(length, None, None), (3, 0, 0)])


@pytest.mark.parametrize("length", [-1, 11])
def test_rejects_out_of_range_chunk_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces have no length"):
        pack(make_df(spark, "length int", [(length,), (3,)]), 10)


def test_packs_entire_corpus_with_near_optimal_sequence_count(spark, medium_dir):
    texts = [
        (row["doc_id"], row["text"]) for row in read_table_rows(medium_dir, "documents")
    ]
    expected = [
        (*chunk, zlib.crc32(ids))
        for *chunk, ids in tokenize_into_chunks(texts, WORD_TOKENIZER_FILE, 4096)
    ]
    packed_df = packed_sequences(spark, medium_dir)
    assert row_multiset(packed_df.drop("sequence_id", "offset")) == row_multiset(
        expected
    )
    assert (
        validate_and_count_sequences(packed_df, 4096)
        < sum(chunk[3] for chunk in expected) / 4096 + 2
    )
