"""Test the corpus queries against reference SQL, and the pipeline on synthetic cases."""

from __future__ import annotations

from hashlib import sha256
from importlib import resources
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_equals_sql,
    random_words,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import row_multiset, get_parquet_mtimes, make_df
from weirhouse.llm import queries, queries_sql
from weirhouse.llm.token_cache import get_tokenizer_path
from weirhouse.workspace import get_scratch_folder, stage_to_parquet

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture(scope="module")
def corpus_dir(small_dir, tmp_path_factory) -> str:
    """Copy the small corpus tables, appending edge-case rows and duplicates with new IDs."""
    output_dir = tmp_path_factory.mktemp("corpus")
    vector = read_table_rows(small_dir, "embeddings")[0]["embedding"]
    vectors = [None, [0.0] * len(vector), vector, [0.0, *vector[1:]]]
    extra_rows = {
        "documents": [{"text": text} for text in EDGE_CASE_TEXTS * 2],
        "pages": [
            {"html": text, "url": text and "x://a.net:1"}
            for text in EDGE_CASE_TEXTS * 2
        ],
        "embeddings": [{"embedding": embedding} for embedding in vectors],
    }
    for name, rows in extra_rows.items():
        table = pq.read_table(f"{small_dir}/{name}.parquet")
        rows_with_ids = [
            row | {table.schema.names[0]: row_id}
            for row_id, row in enumerate(rows, 10**6)
        ]
        extra_table = pa.Table.from_pylist(rows_with_ids, table.schema)
        pq.write_table(
            pa.concat_tables([table, extra_table]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.repeated_passages, queries_sql.REPEATED_PASSAGES),
        (queries.secret_spans, queries_sql.SECRET_COUNTS),
        (queries.line_quality, queries_sql.TEXT_MEASURES),
        (queries.url_verdicts, queries_sql.URL_VERDICTS),
        (queries.archived_pages, queries_sql.ARCHIVED_PAGES),
        (queries.near_duplicate_embeddings, queries_sql.NEAR_DUPLICATE_EMBEDDINGS),
        (queries.near_duplicate_documents, queries_sql.NEAR_DUPLICATE_DOCUMENTS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, corpus_dir, query, sql):
    assert_equals_sql(query(spark, corpus_dir), sql, corpus_dir)


def test_secret_spans_cover_full_matches(spark, tmp_path):
    # These credentials are fake test data.
    hex_token = "0123456789abcdef01234567"
    access_key = "AKIA" + "MADEUP00" * 2
    key = "q7Zx9Kw2Vb5Nm8Jh3Tg6"
    pattern_cases = {
        None: "",
        "secret=short": "",
        f'😀 Token = "{hex_token}"': "assign:2:35,hex:11:35",
        f"{access_key} my_passwd:{access_key}": "access:0:20,assign:24:51,access:31:51",
    }
    cases = [
        *[(text, spans, spans) for text, spans in pattern_cases.items()],
        (f"{key} secret=sixsix", "assign:21:34", "novel:0:20,assign:21:34"),
        (
            f"{hex_token}api_key=sixsix",
            "hex:0:25,assign:24:38",
            "hex:0:25,novel:0:32,assign:24:38",
        ),
    ]
    docs = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text) for doc_id, (text, _, _) in enumerate(cases)],
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    kinds = ("assign", "access", "hex")
    assert row_multiset(queries.secret_spans(spark, str(tmp_path))) == row_multiset(
        (
            doc_id,
            *map(pattern_spans.count, kinds),
            sha256(pattern_spans.encode()).hexdigest(),
            spans,
        )
        for doc_id, (_, pattern_spans, spans) in enumerate(cases)
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = Random(0)

    def make_text(length: int = 100) -> str:
        return " ".join(random_words(rng, length, 900))

    clean = {doc_id: make_text() for doc_id in range(200)}
    passage = make_text(60)
    toxic = {
        doc_id: f"{make_text(50)} turnip turnip {make_text(50)}"
        for doc_id in range(200, 240)
    }
    # Values are (input text, expected text); an Ellipsis marks a dropped document. The password is fake.
    cases = {
        300: (f"{clean[0]} more", ...),
        301: (f"{passage} {(suffix := make_text())}", suffix),
        302: (passage, ...),
        303: ("my password: madeup123 ok", "my password: [REDACTED] ok"),
        304: (f"turnip {make_text(30)}", ...),
        305: ("", ""),
        None: (None, None),
    }
    texts = [
        *(clean | toxic).items(),
        (1, clean[1]),
        *((doc_id, text) for doc_id, (text, _) in cases.items()),
    ]
    rows = [
        (doc_id, text, None, "made up", text and len(text) or 0)
        for doc_id, text in texts
    ]
    labels_df = make_df(
        spark,
        "doc_id bigint, toxic int",
        [(doc_id, int(doc_id in toxic)) for doc_id in range(240)],
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    clashing_cols = (
        "score",
        "predicted",
        "kept",
        "n_words",
        "secrets",
        "rest",
        "length",
        "offset",
    )
    docs = input_df = with_clashing_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows), *clashing_cols
    )

    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage_to_parquet(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == input_df.dtypes
    expected_texts = clean | {
        doc_id: text for doc_id, (_, text) in cases.items() if text is not ...
    }
    extra_values = tuple(input_df.columns[5:])
    expected = [
        (doc_id, text, None, "made up", len(text or ""), *extra_values)
        for doc_id, text in expected_texts.items()
    ]
    assert row_multiset(docs) == row_multiset(expected)
    packed_df = corpus_pipeline.pack_sequences(spark, docs, str(tmp_path))
    assert row_multiset(packed_df.select("doc_id")) == row_multiset(zip(expected_texts))


def test_run_cleans_up_intermediate_outputs(spark, small_dir):
    existing_files = get_parquet_mtimes(get_scratch_folder(spark))
    packed_df = corpus_pipeline.run(spark, small_dir)
    assert 120 < packed_df.select("doc_id").distinct().count() < 190
    assert (
        len(
            {
                file.parent
                for file in get_parquet_mtimes(get_scratch_folder(spark)).keys()
                - existing_files
            }
        )
        == 1
    )


def test_handles_empty_corpus(spark, tmp_path):
    make_df(spark, DOCUMENTS_SCHEMA, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    make_df(spark, "doc_id bigint, toxic int", []).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_readme_example_runs(spark, small_dir):
    readme = resources.files("weirhouse.llm").joinpath("README.md").read_text("utf-8")
    namespace = {
        "documents": queries.read_corpus_table(spark, small_dir, "documents"),
        "tokenizer_path": get_tokenizer_path(queries.WORD_TOKENIZER_FILE),
    }
    exec(readme.partition("```python")[2].partition("```")[0], namespace)
    assert (
        "ids" in namespace["packed"].columns and not namespace["certificates"].isEmpty()
    )
