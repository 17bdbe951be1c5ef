"""Toxicity scoring with two Kneser-Ney bigram models, trained on toxic and ordinary text.

Tokens are lowercased words with punctuation removed. Long words are split into a stem and a suffix
so that inflected forms share counts. Each class has an interpolated model::

    P(token | previous) = discounted bigram count / total + context backoff weight * P(token)
    P(token)            = discounted continuation count / total + backoff weight * shared P(token)

Each distinct bigram counts as one continuation, split between the classes by frequency. An n-gram
keeps class-specific counts only if a likelihood-ratio test shows that its usage differs between
classes. All other n-grams, especially rare ones, contribute their counts to the shared backoff
distribution. That is a factor of both likelihoods, so it cancels and is never stored: the full
counts stay distributed, and the broadcast model stays small.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    col,
    desc,
    least,
    lit,
    log,
    rint,
    shiftleft,
    shiftrightunsigned,
    when,
    xxhash64,
)

from weirhouse.llm.arrays import (
    lookup_sorted,
    hash64,
    offsets_to_segment_ids,
    run_offsets,
)
from weirhouse.llm.columns import sanitize_text, with_struct_fields
from weirhouse.llm.tasks import Columns, arrow_column, map_slices, struct_array
from weirhouse.llm.words import Words
from weirhouse.operators.frames import union
from weirhouse.operators.joins import skew_join
from weirhouse.workspace import stage_to_parquet, temporary_scratch

_STEM_BYTES = 5
# Tokens are hashed to 31 bits, and a bigram key is ``previous << 32 | token``.
_TOKEN_MASK = (1 << 31) - 1
_START_OF_TEXT = 1
_CONTEXT_BITS = 32
# Bigrams below this count are too rare to be associated with a class.
_MIN_COUNT = 3
_CLASSES = ("toxic", "ordinary")


@dataclass(frozen=True)
class ToxicityModel:
    """Toxic-to-ordinary log probability ratios, in ``(sorted keys, values)`` lookup tables."""

    bigrams: tuple[np.ndarray, np.ndarray]
    backoffs: tuple[np.ndarray, np.ndarray]
    tokens: tuple[np.ndarray, np.ndarray]
    other_tokens: float
    prior_log_odds: float
    usual_length: float
    toxic_share: float = 1.0

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``log_ratio``, ``score`` and ``predicted`` columns without a shuffle.

        ``log_ratio`` is the toxic minus the ordinary log-likelihood, averaged per token. ``score``
        is the posterior probability of toxicity, with the effective token count capped at
        ``usual_length``. ``predicted`` is 1 when ``score >= 0.5``. Null texts and texts without
        tokens get the prior. Scores depend only on the row's full text, so identical texts get
        identical scores.
        """
        model = docs.sparkSession.sparkContext.broadcast(self)
        schema = "log_ratio double, score double, predicted int"
        scores = arrow_column(
            lambda texts: model.value.judge(texts), schema, sanitize_text(text_column)
        )
        return with_struct_fields(docs, scores)

    def judge(self, texts: pa.Array) -> pa.Array:
        """Score one batch of texts, returning a struct array of the columns ``score`` adds."""
        prev_tokens, tokens, offsets = _tokenize(texts)
        backoff_ratios = lookup_sorted(*self.backoffs, prev_tokens, 0.0)
        backoff_ratios += lookup_sorted(*self.tokens, tokens, self.other_tokens)
        ratios = lookup_sorted(
            *self.bigrams, prev_tokens << 32 | tokens, backoff_ratios
        )
        ratios = np.log1p(self.toxic_share * np.expm1(ratios))
        lengths = np.diff(offsets)
        means = np.bincount(
            offsets_to_segment_ids(offsets), ratios, len(texts)
        ) / np.maximum(lengths, 1)
        log_odds = self.prior_log_odds + means * np.minimum(lengths, self.usual_length)
        scores = np.exp(-np.logaddexp(0, -log_odds))
        return struct_array(
            log_ratio=means, score=scores, predicted=np.int32(scores >= 0.5)
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    max_examples: int = 50_000,
    max_entries: int = 250_000,
    min_evidence: float = 15.0,
    discount: float = 0.75,
    toxic_share: float = 0.25,
) -> ToxicityModel:
    """Fit both models to the documents whose id has a ``toxic`` label of 1 or 0 in ``labels``.

    Samples the ``max_examples`` ids with the smallest hashes per class. The cap allows the ids to
    be broadcast, so no text is shuffled. Tokens whose G statistic reaches ``min_evidence`` keep
    class-specific counts; the threshold is doubled for bigrams because there are many more of
    them. The model keeps the top ``max_entries`` of each. The toxic model is interpolated with the
    ordinary one using weight ``toxic_share``, so a text is still detected when only about that
    fraction of it is toxic.

    Sampling changes the class balance, so the prior and the mean text length use the class
    proportions of all labelled ids in ``docs`` rather than those of the sample.

    Labels with a null id or value are ignored, and an id with conflicting labels is toxic. If
    either class has no examples, every text gets the prior, which is 1/3 when there are no
    examples at all.
    """
    if not (0 < discount < 1 and 0 < toxic_share <= 1):
        raise ValueError("discount and toxic_share must lie between 0 and 1")
    with temporary_scratch(docs.sparkSession):
        examples = docs.select(
            col(id_column).alias("id"), sanitize_text(text_column).alias("text")
        )
        valid_labels = _get_valid_labels(labels, id_column)
        class_sizes = _count_docs_per_class(valid_labels, examples)
        examples = examples.join(
            broadcast(_sample_per_class(valid_labels, max_examples)), "id"
        )
        counts = stage_to_parquet(_count_ngrams(examples.drop("id")), "counts")
        totals = _compute_class_totals(counts)
        tokens, bigrams = (
            df.orderBy(desc("evidence"), "key")
            .limit(max_entries)
            .toArrow()
            .sort_by("key")
            for df in _select_informative_ngrams(counts, totals, min_evidence)
        )
    return replace(
        _build_smoothed_model(tokens, bigrams, totals, class_sizes, discount),
        toxic_share=toxic_share,
    )


def _get_valid_labels(labels: DataFrame, id_column: str) -> DataFrame:
    """Return one ``(id, toxic)`` row for each id with a valid label."""
    return (
        labels.select(col(id_column).alias("id"), col("toxic").cast("int"))
        .filter("id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
    )


def _count_docs_per_class(labels: DataFrame, docs: DataFrame) -> Row:
    """Count the labelled ids in each class that have a matching document."""
    matched_labels = labels.join(docs.select("id").distinct(), "id")
    return matched_labels.selectExpr(
        "count_if(toxic = 1) AS toxic", "count_if(toxic = 0) AS ordinary"
    ).first()


def _sample_per_class(labels: DataFrame, max_examples: int) -> DataFrame:
    """Deterministically sample up to ``max_examples`` ``(id, toxic)`` rows per class."""
    return union(
        labels.filter(col("toxic") == label)
        .orderBy(xxhash64("id"), "id")
        .limit(max_examples)
        for label in (0, 1)
    )


def _is_token_byte(data: np.ndarray) -> np.ndarray:
    """Flag a-z, 0-9 and non-ASCII bytes, excluding U+0080 to U+00BF and U+2000 to U+2FFF."""
    mask = (data >= 0x80) | (data - ord("a") < 26) | (data - ord("0") < 10)
    for lead_byte, width in ((0xC2, 2), (0xE2, 3)):
        mask[np.flatnonzero(data == lead_byte)[:, None] + np.arange(width)] = False
    return mask


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokenize texts into ``(previous token hashes, token hashes, per-text offsets)``."""
    words = Words.of(pc.utf8_lower(texts), _is_token_byte)
    long_indices = np.flatnonzero(words.ends - words.starts > _STEM_BYTES)
    stem_ends = words.starts[long_indices] + _STEM_BYTES
    starts = np.insert(words.starts, long_indices + 1, stem_ends)
    ends = np.insert(words.ends, long_indices, stem_ends)
    subwords = replace(words, starts=starts, ends=ends)
    tokens = (subwords.hashes & _TOKEN_MASK).astype(np.int64)
    suffix_indices = long_indices + 1 + np.arange(len(long_indices))
    tokens[suffix_indices] ^= _TOKEN_MASK
    tokens = np.maximum(tokens, _START_OF_TEXT + 1)
    prev_tokens = np.roll(tokens, 1)
    prev_tokens[subwords.bounds[:-1][subwords.counts > 0]] = _START_OF_TEXT
    return prev_tokens, tokens, subwords.bounds


def _count_bigrams(rows: pa.RecordBatch) -> Columns:
    """Count each bigram per class and build a per-class bitmap of its surrounding contexts."""
    prev_tokens, tokens, offsets = _tokenize(rows["text"])
    is_toxic = np.repeat(rows["toxic"].to_numpy().astype(np.int64), np.diff(offsets))
    is_first = prev_tokens == _START_OF_TEXT
    left_context = np.where(is_first, 0, np.roll(prev_tokens, 1))
    right_context = np.roll(np.where(is_first, 0, tokens), -1)
    context_buckets = (
        hash64(left_context << 32 | right_context) % _CONTEXT_BITS
    ).astype(np.int64)
    keys = prev_tokens << 32 | tokens
    bits = 1 << (context_buckets + is_toxic * _CONTEXT_BITS)
    order = np.argsort(keys)
    group_offsets = run_offsets(keys[order])
    toxic_counts = np.add.reduceat(is_toxic[order], group_offsets[:-1])
    return {
        "key": keys[order[group_offsets[:-1]]],
        "toxic": toxic_counts,
        "ordinary": np.diff(group_offsets) - toxic_counts,
        "settings": np.bitwise_or.reduceat(bits[order], group_offsets[:-1]),
    }


def _count_ngrams(examples: DataFrame) -> DataFrame:
    """Return per-class counts, with one row per token and per bigram that reaches ``_MIN_COUNT``.

    ``uses`` is the count of the bigram, or of the token as a bigram prefix, and ``continuations``
    is the token's continuation count. Uses are capped at the number of distinct surrounding
    contexts, estimated by linear counting, so a heavily duplicated document counts once.
    ``occurrences`` is the uncapped count.
    """
    schema = "key bigint, toxic bigint, ordinary bigint, settings bigint"
    bigrams = (
        map_slices(examples, _count_bigrams, schema, slice_bytes=4 << 20)
        .groupBy("key")
        .agg(
            *[F.sum(name).alias(name) for name in _CLASSES],
            bit_or("settings").alias("bits"),
        )
    )
    class_bitmaps = shiftrightunsigned("bits", _CONTEXT_BITS), shiftleft(
        "bits", _CONTEXT_BITS
    )
    for name, bitmap in zip(_CLASSES, class_bitmaps):
        distinct_contexts = rint(
            -_CONTEXT_BITS * log(1 - bit_count(bitmap) / _CONTEXT_BITS)
        )
        bigrams = bigrams.withColumn(f"{name}_uses", least(name, distinct_contexts))
    partial_counts = bigrams.selectExpr(f"""stack(3,
            key & {_TOKEN_MASK}, 0L, 0L, 0D, 0D,
                toxic_uses / (toxic_uses + ordinary_uses),
                ordinary_uses / (toxic_uses + ordinary_uses),
            shiftright(key, 32), toxic, ordinary, toxic_uses, ordinary_uses, 0D, 0D,
            if(toxic_uses + ordinary_uses >= {_MIN_COUNT}, key, NULL),
                0L, 0L, toxic_uses, ordinary_uses, 0D, 0D
        ) AS (key, toxic_occurrences, ordinary_occurrences, toxic_uses, ordinary_uses,
              toxic_continuations, ordinary_continuations)""")
    sums = [F.sum(name).alias(name) for name in partial_counts.columns[1:]]
    return partial_counts.filter("key IS NOT NULL").groupBy("key").agg(*sums)


def _compute_class_totals(counts: DataFrame) -> Row:
    """Return each class's token count, text count, and continuation count plus one."""
    return counts.selectExpr(
        *[f"nvl(sum({name}_occurrences), 0) AS {name}_tokens" for name in _CLASSES],
        *[f"1 + nvl(sum({name}_continuations), 0) AS {name}" for name in _CLASSES],
        *[
            f"nvl(sum({name}_occurrences) FILTER (WHERE key = {_START_OF_TEXT}), 0) AS {name}_texts"
            for name in _CLASSES
        ],
    ).first()


def _select_informative_ngrams(
    counts: DataFrame, totals: Row, min_evidence: float
) -> tuple[DataFrame, DataFrame]:
    """Select discriminative tokens, and bigrams that add information beyond their tokens."""
    if not (totals.toxic_texts and totals.ordinary_texts):
        counts = counts.limit(0)
    baseline_odds = totals.toxic / totals.ordinary
    tokens = counts.filter(col("key") <= _TOKEN_MASK).withColumn(
        "evidence", _g_statistic("continuations", lit(baseline_odds))
    )
    contexts = tokens.selectExpr(
        "key AS previous", *[f"{name}_uses AS {name}_context" for name in _CLASSES]
    )
    continuations = tokens.selectExpr(
        "key AS token", *[f"{name}_continuations" for name in _CLASSES]
    )
    bigrams = counts.filter(col("key") > _TOKEN_MASK).selectExpr(
        "key",
        "shiftright(key, 32) AS previous",
        f"key & {_TOKEN_MASK} AS token",
        *[f"{name}_uses" for name in _CLASSES],
    )
    bigrams = skew_join(
        skew_join(bigrams, contexts, "previous"), continuations, "token"
    )

    def smoothed_odds(metric: str) -> Column:
        return (col(f"toxic_{metric}") + baseline_odds) / (
            col(f"ordinary_{metric}") + 1
        )

    expected_odds = (
        smoothed_odds("context") * smoothed_odds("continuations") / baseline_odds
    )
    bigrams = bigrams.withColumn("evidence", _g_statistic("uses", expected_odds))
    evidence = col("evidence")
    return tokens.filter(evidence >= min_evidence), bigrams.filter(
        evidence >= 2 * min_evidence
    )


def _g_statistic(metric: str, expected_odds: Column) -> Column:
    """Compute the G-test statistic of the observed class counts against the expected toxic odds."""
    toxic, ordinary = (col(f"{name}_{metric}") for name in _CLASSES)
    expected_ordinary = (toxic + ordinary) / (1 + expected_odds)

    def term(observed: Column, expected: Column) -> Column:
        return when(observed > 0, observed * log(observed / expected)).otherwise(0.0)

    return 2 * (
        term(toxic, expected_ordinary * expected_odds)
        + term(ordinary, expected_ordinary)
    )


def _mean_text_length(totals: Row, class_sizes: Row) -> float:
    """Return the mean token count per text, weighting each class by its size before sampling."""
    means = (
        totals[f"{name}_tokens"] / max(totals[f"{name}_texts"], 1) for name in _CLASSES
    )
    return sum(mean * class_sizes[name] for mean, name in zip(means, _CLASSES)) / max(
        sum(class_sizes), 1
    )


def _build_smoothed_model(
    tokens: pa.Table, bigrams: pa.Table, totals: Row, class_sizes: Row, discount: float
) -> ToxicityModel:
    """Build the interpolated model from the selected counts. Arrays have one row per class."""

    def stack_by_class(rows: pa.Table, metric: str) -> np.ndarray:
        return np.stack([rows[f"{name}_{metric}"].to_numpy() for name in _CLASSES])

    def log_ratio(probabilities: np.ndarray) -> np.ndarray:
        return np.log(probabilities[0] / probabilities[1])

    token_keys = tokens["key"].to_numpy()
    bigram_keys = bigrams["key"].to_numpy()
    total = np.array([[totals.toxic], [totals.ordinary]])
    discounted_counts = np.maximum(
        stack_by_class(tokens, "continuations") - discount, 0
    )
    backoff_mass = total - discounted_counts.sum(axis=1, keepdims=True)

    def unigram_probs(keys: np.ndarray, rows: pa.Table) -> np.ndarray:
        class_counts = np.stack(
            [
                lookup_sorted(token_keys, counts, keys, 0.0)
                for counts in discounted_counts
            ]
        )
        shared_probs = (stack_by_class(rows, "continuations") - class_counts).sum(
            axis=0
        ) / backoff_mass.sum()
        return (class_counts + backoff_mass * shared_probs) / total

    bigram_probs = np.maximum(stack_by_class(bigrams, "uses") - discount, 0)
    bigram_probs /= np.maximum(stack_by_class(bigrams, "context"), 1)
    context_offsets = run_offsets(bigram_keys >> 32)
    backoff_weights = 1 - np.add.reduceat(bigram_probs, context_offsets[:-1], axis=1)
    backoff_probs = backoff_weights[
        :, offsets_to_segment_ids(context_offsets)
    ] * unigram_probs(bigram_keys & _TOKEN_MASK, bigrams)
    return ToxicityModel(
        bigrams=(bigram_keys, log_ratio(bigram_probs + backoff_probs)),
        backoffs=(bigram_keys[context_offsets[:-1]] >> 32, log_ratio(backoff_weights)),
        tokens=(token_keys, log_ratio(unigram_probs(token_keys, tokens))),
        other_tokens=log_ratio(backoff_mass / total).item(),
        prior_log_odds=np.log((class_sizes.toxic + 1) / (class_sizes.ordinary + 2)),
        usual_length=_mean_text_length(totals, class_sizes),
    )
