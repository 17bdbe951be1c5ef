"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve their input columns, regardless of column names. Null and empty texts pass
through the first four unchanged, except for duplicate rows, and empty input yields empty output.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, struct

from weirhouse.llm.minhash import MinHash
from weirhouse.llm.near_copies import drop_near_duplicates
from weirhouse.llm.queries import (
    PASSAGE_WORDS,
    build_packing_plan,
    read_corpus_table,
    train_toxicity_model,
)
from weirhouse.llm.repeats import remove_repeated_passages
from weirhouse.llm.secret_scan import find_common_identifiers, redact_secrets
from weirhouse.workspace import stage_with_cleanup


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``.

    The text itself must provide evidence of toxicity, so the class prior alone never drops a document.
    """
    model = train_toxicity_model(docs, sf_dir)
    return _apply_text_operator(
        docs, lambda df: model.score(df).filter("predicted = 0 OR log_ratio <= 0")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep a single copy of the document with the smallest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs, MinHash(threshold=0.8, shingle_words=5))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all repeated passages and drop documents that consisted entirely of them."""

    def remove_passages(df: DataFrame) -> DataFrame:
        cleaned_df = remove_repeated_passages(df, PASSAGE_WORDS)
        return cleaned_df.filter("n_removed = 0 OR n_removed < n_words")

    return _apply_text_operator(docs, remove_passages)


def black_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact each secret with a placeholder. No documents are dropped."""
    return _apply_text_operator(
        docs, partial(redact_secrets, identifiers=find_common_identifiers(docs))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its placement; an empty text yields only the end token."""
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("secrets", black_out_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is stored as Parquet in the shared folder until the next stage completes.
    """

    def run_stages(stages: list[tuple[str, Callable[..., DataFrame]]]) -> DataFrame:
        if not stages:
            return read_corpus_table(spark, sf_dir, "documents")
        *upstream_stages, (name, stage) = stages
        return stage_with_cleanup(
            spark, lambda: stage(spark, run_stages(upstream_stages), sf_dir), name
        )

    return run_stages(STAGES)


def _apply_text_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator to ``text`` and return the rows it retains, with their updated text.

    The other columns are nested in a struct so the operator's output columns cannot overwrite them.
    If present, ``n_chars`` is adjusted by the change in text length.
    """
    passthrough = struct("*").withField("text", lit(None).cast("string"))
    transformed_df = operator(
        docs.select("text", length("text").alias("before"), passthrough.alias("rest"))
    )
    row = col("rest").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length_delta = coalesce(length("text") - col("before"), lit(0))
        row = row.withField("n_chars", col("rest.n_chars") + length_delta)
    return transformed_df.select(row.alias("row")).select("row.*")
