"""Remove every passage that occurs more than once in a corpus, using Aho-Corasick automata.

A single automaton of all repeated passages would not fit in executor memory, and scanning the
corpus with each of many would take quadratic time. Passages and texts therefore share a shard key:

1. The *anchor* of a word window is its n-gram with the smallest hash (its minimizer), so equal
   windows have equal anchors. Consecutive windows with the same anchor form a *segment*. Anchors
   are counted across all documents; a segment whose anchor occurs only once cannot match.
2. The remaining segments are sharded by anchor. Each shard verifies its repeated passages by
   exact comparison, compiles them into an automaton, and scans its segments with it.
3. Very frequent anchors are salted across multiple shards. These shards also emit a digest for
   each distinct window, to recover the matches that salting split across shards.
4. The matched spans are grouped by text and removed.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, collect_set, count, make_valid_utf8, struct

from weirhouse.llm.arrays import (
    lengths_to_offsets,
    range_mask,
    lookup_sorted,
    hash64,
    offsets_to_segment_ids,
    run_offsets,
)
from weirhouse.llm.columns import content_key, sanitize_text, with_lookup
from weirhouse.llm.passages import AnchorSpans, find_repeated_spans
from weirhouse.llm.tasks import (
    Columns,
    arrow_column,
    map_groups,
    map_slices,
    struct_array,
)
from weirhouse.llm.words import Words, from_byte_buffer, to_byte_buffer
from weirhouse.operators.joins import skew_join
from weirhouse.workspace import stage_to_parquet, stage_with_cleanup

# An automaton uses about 80 bytes per character and is fastest when it fits in the CPU cache.
_AUTOMATON_TEXT_BYTES = 128 << 10


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 35,
    text_column: str = "text",
    shard_stretches: int = 512,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once.

    All occurrences are removed, including repeats within one document. Words are compared
    exactly, ignoring the whitespace between them. The text column is replaced by the remaining
    text with its original whitespace; ``n_words`` is the original word count and ``n_removed`` is
    the number of words removed.

    All rows are returned. Null, empty and short texts are unchanged, and long texts are searched
    in full. Duplicate rows count as repeats of each other. ``shard_stretches`` is the approximate
    number of segments per anchor sent to one task, and does not affect the result.
    """
    if window < 1 or shard_stretches < 1:
        raise ValueError("window and shard_stretches must be positive")
    text = sanitize_text(text_column)
    texts = docs.select(content_key(text).alias("key"), text.alias("text"))
    spans = stage_with_cleanup(
        docs.sparkSession,
        lambda: _find_repeated_spans(texts, window, shard_stretches),
        "spans",
    )
    schema = f"`{text_column}` string, n_words bigint, n_removed bigint"
    return with_lookup(
        docs,
        content_key(text),
        spans,
        lambda match: arrow_column(
            _remove_spans, schema, make_valid_utf8(text_column), match.spans
        ),
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, shard_stretches: int
) -> DataFrame:
    """Return ``(key, spans)`` with the word ranges to remove from each text that has repeats."""
    distinct = texts.groupBy("key").agg(
        F.first("text").alias("text"), count("*").alias("copies")
    )
    segments = map_slices(
        distinct.join(_find_repeated_anchors(texts, window, shard_stretches), "key"),
        partial(_assign_segments_to_shards, window=window),
        "shard bigint, dealt boolean, key binary, first int, copies bigint, words binary",
    )
    shard_spans = map_groups(
        segments,
        ["shard"],
        lambda rows, _: find_repeated_spans(rows, window),
        "key binary, first int, end int, digest binary",
        slice_bytes=_AUTOMATON_TEXT_BYTES,
    )
    shard_spans = stage_to_parquet(shard_spans, "located")
    candidates = shard_spans.filter("digest IS NOT NULL")
    repeated_digests = (
        candidates.groupBy("digest").count().filter("count > 1").select("digest")
    )
    return (
        shard_spans.filter("digest IS NULL")
        .unionByName(skew_join(candidates, repeated_digests, "digest", "left_semi"))
        .groupBy("key")
        .agg(collect_set(struct("first", "end")).alias("spans"))
    )


def _find_repeated_anchors(
    texts: DataFrame, window: int, shard_stretches: int
) -> DataFrame:
    """Return each text's repeated ``anchors``, with the number of ``shards`` for each anchor."""
    anchors = map_slices(
        texts, partial(_extract_anchors, window=window), "key binary, anchor bigint"
    )
    anchors = stage_to_parquet(anchors, "anchors")
    repeated_anchors = (
        anchors.groupBy("anchor")
        .count()
        .filter("count > 1")
        .select("anchor", ceil(col("count") / shard_stretches).alias("shards"))
    )
    anchors_by_text = (
        skew_join(anchors, repeated_anchors, "anchor")
        .groupBy("key")
        .agg(collect_set(struct("anchor", "shards")).alias("anchors"))
    )
    return stage_to_parquet(anchors_by_text, "recurring")


def _extract_anchors(rows: pa.RecordBatch, window: int) -> Columns:
    segments = AnchorSpans.of(Words.of(rows["text"]), window)
    repeat_counts = 1 + segments.periodic
    return {
        "key": rows["key"].take(np.repeat(segments.text, repeat_counts)),
        "anchor": np.repeat(segments.anchor, repeat_counts),
    }


def _assign_segments_to_shards(rows: pa.RecordBatch, window: int) -> Columns:
    words = Words.of(rows["text"])
    segments = AnchorSpans.of(words, window)
    anchors, counts = map(
        np.asarray, rows["anchors"].flatten().sort(by="anchor").flatten()
    )
    n_shards = lookup_sorted(anchors, counts, segments.anchor, 0)
    text_id, first, end, anchor, _ = (field[n_shards > 0] for field in segments)
    n_shards = n_shards[n_shards > 0]

    key_bits = to_byte_buffer(rows["key"])[0].view(np.int64)[::2]
    salt = (hash64(key_bits[text_id] ^ (first - words.bounds[text_id])) >> 1).astype(
        np.int64
    ) % n_shards
    normalized, space_offsets = words.single_spaced()
    byte_ranges = zip((space_offsets[first] + 1).tolist(), space_offsets[end].tolist())
    return {
        "shard": anchor ^ salt,
        "dealt": n_shards > 1,
        "key": rows["key"].take(text_id),
        "first": first - words.bounds[text_id],
        "copies": rows["copies"].take(text_id),
        "words": [normalized[start:stop] for start, stop in byte_ranges],
    }


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = Words.of(texts.fill_null(""))
    base_offsets = np.repeat(
        words.bounds[:-1], pc.list_value_length(spans).fill_null(0)
    )
    span_starts, span_ends = map(np.asarray, spans.flatten().flatten())
    is_removed = range_mask(
        len(words.starts), base_offsets + span_starts, base_offsets + span_ends
    )

    text_ids = offsets_to_segment_ids(words.bounds)
    runs = run_offsets(is_removed, text_ids)
    removed_runs = np.flatnonzero(is_removed[runs[:-1]])
    starts = words.starts[runs[removed_runs]]
    stops = words.ends[runs[removed_runs + 1] - 1]
    # Remove one trailing space with the passage to avoid double spaces. Keep line breaks.
    keep_mask = ~range_mask(
        len(words.data), starts, stops + (words.data[stops] == 0x20)
    )
    keep_mask[words.text_bounds[1:] - 1] = False
    sizes = np.add.reduceat(keep_mask, words.text_bounds[:-1], dtype=np.int64)
    cleaned = from_byte_buffer(words.data[keep_mask], lengths_to_offsets(sizes)).cast(
        texts.type
    )
    return struct_array(
        text=pc.if_else(texts.is_null(), texts, cleaned),
        n_words=words.counts,
        n_removed=np.bincount(text_ids[is_removed], minlength=len(texts)),
    )
