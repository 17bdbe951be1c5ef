"""Queries that apply the corpus operators to a directory of ``<name>.parquet`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    lit,
    raise_error,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from weirhouse.llm.columns import single_spaced, sanitize_text, with_struct_fields
from weirhouse.llm.minhash import MinHash
from weirhouse.llm.near_copies import flag_near_duplicates
from weirhouse.llm.near_vectors import flag_near_duplicate_vectors
from weirhouse.llm.packing import pack
from weirhouse.llm.quality import LINE_RULES, clean_lines
from weirhouse.llm.repeats import remove_repeated_passages
from weirhouse.llm.secret_scan import (
    KNOWN_SECRET_PATTERNS,
    NOVEL_KIND,
    find_common_identifiers,
    redact_secrets,
)
from weirhouse.llm.sentence_pieces import SentencePieceTokenizer
from weirhouse.llm.token_cache import get_tokenizer_path
from weirhouse.llm.token_pieces import tokenize_and_chunk
from weirhouse.llm.toxicity import ToxicityModel, fit_toxicity
from weirhouse.llm.url_filter import UrlFilter
from weirhouse.llm.warc import (
    ORIGINAL_PAGE_HEADER,
    PAGE_HEADER,
    read_archives,
    write_archives,
)
from weirhouse.operators.frames import literal_df
from weirhouse.sources.tables import table_path
from weirhouse.workspace import new_run_folder

NUM_FOLDS = 5
PASSAGE_WORDS = 35
MAX_SEQUENCE_LENGTH = 4096
EOS_TOKEN_ID = 1
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def held_out() -> Column:
    """Return whether a row's ``doc_id`` is in the holdout fold, which is never used to train."""
    return (crc32(col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(0)


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit a model on the ``docs`` that have labels in ``data_dir``, excluding the holdout fold."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return fit_toxicity(docs, labels.filter(~held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it was held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = train_toxicity_model(docs, data_dir).score(docs)
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted", "log_ratio"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document as 35-word repeats and hash the remaining text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    cleaned = remove_repeated_passages(docs, PASSAGE_WORDS)
    digest = sha2(single_spaced(sanitize_text("text")), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at a shingle similarity of at least 0.85."""
    docs = read_corpus_table(spark, data_dir, "documents")
    flagged = flag_near_duplicates(docs, MinHash(threshold=0.85))
    return flagged.select("doc_id", "n_shingles", "component_id", "kept")


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, *, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece IDs and whether they decode to the original text."""
    model = SentencePieceTokenizer(
        spark, model_path or get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )
    docs = read_corpus_table(spark, data_dir, "documents")
    encoded = with_struct_fields(docs, model.encode_checked("text"))
    n_ids = size("ids").cast("bigint")
    return encoded.select("doc_id", "ids", n_ids.alias("n_ids"), "round_trip")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of known-pattern matches.

    Each span covers the full match, so an assignment starts at the variable name.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    kinds = [kind for kind, _, _ in KNOWN_SECRET_PATTERNS]

    def count_secrets(kind: str) -> Column:
        spans = F.filter("secrets", lambda span: span.kind == kind)
        return size(spans).cast("bigint").alias(f"n_{kind}")

    def to_full_match(span: Column) -> Column:
        rank = array_position(lit([*kinds, NOVEL_KIND]), span.kind)
        fields = {
            "start": span.start - span.lead,
            "rank": rank,
            "kind": span.kind,
            "end": span.end,
        }
        return struct(*[value.alias(name) for name, value in fields.items()])

    def format_spans(secrets: Column) -> Column:
        spans = sort_array(transform(secrets, to_full_match))
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    known_secrets = F.filter("secrets", lambda span: span.kind != NOVEL_KIND)
    return redact_secrets(docs, find_common_identifiers(docs)).select(
        "doc_id",
        *map(count_secrets, kinds),
        sha2(format_spans(known_secrets), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, fraction removed by cleaning, and ``kept`` flag."""
    return clean_lines(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        *("base_failed", "kept", "lost_share"),
        *[f"n_{rule}_lines" for rule in LINE_RULES],
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, and its matching ``URL_RULES`` rule."""
    rules = literal_df(spark, "host string, path string, verdict string", URL_RULES)
    classified = UrlFilter(rules).judge(read_corpus_table(spark, data_dir, "pages"))
    return classified.select("page_id", "host", "path", "rule", "verdict")


def archived_pages(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives in a new folder, then read back the record metadata."""
    folder = folder or new_run_folder(spark, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), folder)
    error = concat_ws(" ", "archive", lit("at"), "offset", "problem")
    checked_type = when(col("problem").isNull(), col("record_type")).otherwise(
        raise_error(error)
    )
    page_id, refers_to = (
        col("headers")[name.lower()].cast("bigint")
        for name in (PAGE_HEADER, ORIGINAL_PAGE_HEADER)
    )
    return read_archives(spark, folder, payloads=False).select(
        page_id.alias("page_id"),
        "payload_bytes",
        "payload_digest",
        checked_type.alias("record_type"),
        refers_to.alias("refers_to"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count and connected component at cosine similarity >= 0.9."""
    flagged = flag_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), 0.9
    )
    return flagged.select("vec_id", "n_links", "component_id", "kept")


def build_packing_plan(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return each document chunk's position in the training sequences and its token ID checksum."""
    resolved_path = tokenizer_path or get_tokenizer_path(WORD_TOKENIZER_FILE)
    chunks = tokenize_and_chunk(docs, resolved_path, EOS_TOKEN_ID, MAX_SEQUENCE_LENGTH)
    return pack(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), MAX_SEQUENCE_LENGTH
    ).pieces


def packed_sequences(
    spark: SparkSession, data_dir: str, *, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack all documents into as few 4,096-token sequences as possible."""
    return build_packing_plan(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_path
    )
