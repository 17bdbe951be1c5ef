"""Test toxicity scoring on held-out labels and on synthetic corpora with harmless placeholders for insults."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents_df,
    random_words,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import make_df
from weirhouse.llm.queries import toxicity_scores
from weirhouse.llm.toxicity import ToxicityModel, fit_toxicity

LABELS_SCHEMA = "doc_id bigint, toxic int"


def random_text_with_phrases(rng: Random, *phrases: str) -> str:
    words = random_words(rng, 120, 300) + list(phrases) * 2
    return " ".join(rng.sample(words, len(words)))


def predict_labels(model: ToxicityModel, texts: list[str]) -> list[int]:
    return model.judge(pa.array(texts)).field("predicted").to_pylist()


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    """Fit a model where "turnip" and "wet blanket" are toxic, but "wet" and "blanket" alone are not."""
    rng = Random(0)
    benign_texts = [random_text_with_phrases(rng, "wet", "blanket") for _ in range(400)]
    toxic_texts = [random_text_with_phrases(rng, "wet blanket") for _ in range(60)]
    toxic_texts += [
        random_text_with_phrases(rng, "turnip", "wet", "blanket") for _ in range(60)
    ]
    toxic_texts += toxic_texts[-1:] * 300
    labels = [
        (i, int(i >= len(benign_texts)))
        for i in range(len(benign_texts) + len(toxic_texts))
    ]
    labels += [(None, 1), (0, None), (1, 0), (10**6, 1)]
    docs_df = with_clashing_columns(
        make_documents_df(spark, benign_texts + toxic_texts), "toxic"
    )
    return fit_toxicity(docs_df, make_df(spark, LABELS_SCHEMA, labels))


def test_detects_toxic_words_variants_and_phrases(model):
    rng = Random(1)
    phrases = ["turnip", "“TURNIP”!!", "turnips", "wet blanket"]
    assert (
        predict_labels(
            model, [random_text_with_phrases(rng, phrase) for phrase in phrases]
        )
        == [1] * 4
    )


def test_duplicated_toxic_document_does_not_cause_false_positives(model):
    rng = Random(2)
    assert not any(
        predict_labels(
            model, [random_text_with_phrases(rng, "wet w0") for _ in range(200)]
        )
    )


def test_detects_toxicity_at_end_of_long_text(model):
    benign_text = " ".join(random_words(Random(3), 300_000, 300))
    assert predict_labels(model, [benign_text, benign_text + " turnip" * 9000]) == [
        0,
        1,
    ]


def test_detects_toxic_passage_in_mostly_benign_text(model):
    rng = Random(4)
    parts = [
        random_text_with_phrases(rng, "turnip", "wet blanket"),
        *random_words(rng, 240, 300),
    ]
    assert predict_labels(model, [" ".join(parts)]) == [1]


def test_scores_edge_case_and_duplicate_rows(spark, model):
    docs_df = with_clashing_columns(
        make_documents_df(spark, EDGE_CASE_TEXTS * 2), "score"
    )
    scored_df = model.score(docs_df)
    assert_columns_preserved(scored_df, docs_df, "score")
    scores = [row.score for row in scored_df.orderBy("doc_id").collect()]
    assert scores == scores[: len(EDGE_CASE_TEXTS)] * 2 and all(
        0 <= score <= 1 for score in scores
    )
    assert scores[:3] == pytest.approx([421 / 823] * 3)


@pytest.mark.parametrize("max_examples", [5, 30, 1000])
def test_max_examples_does_not_change_threshold(spark, max_examples):
    docs_df = make_documents_df(spark, ["turnip " * 10] * 10 + ["a calm day"] * 90)
    labels = [(i, int(i < 10)) for i in range(100)] * 2 + [
        (0, 0),
        (None, 1),
        (10**6, 1),
    ]
    fitted_model = fit_toxicity(
        docs_df, make_df(spark, LABELS_SCHEMA, labels), max_examples=max_examples
    )
    assert fitted_model.prior_log_odds == pytest.approx(np.log(11 / 92))
    assert fitted_model.usual_length == pytest.approx(0.1 * 20 + 0.9 * 3)


@pytest.mark.parametrize("labels", [[], [(i, 0) for i in range(7)]])
@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS])
def test_predicts_benign_without_toxic_training_examples(spark, texts, labels):
    docs_df = make_documents_df(spark, texts)
    scored_rows = (
        fit_toxicity(docs_df, make_df(spark, LABELS_SCHEMA, labels))
        .score(docs_df)
        .collect()
    )
    assert [(row.log_ratio, row.predicted) for row in scored_rows] == [(0, 0)] * len(
        texts
    )


def test_held_out_recall_and_false_positive_rate(spark, large_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(large_dir, "labels")
    }
    scored_rows = toxicity_scores(spark, large_dir).filter("held_out").collect()
    y_true, y_pred = np.array(
        [(labels[r.doc_id], r.predicted) for r in scored_rows if r.doc_id in labels]
    ).T
    assert y_pred[y_true == 1].mean() > 0.9 and y_pred[y_true == 0].mean() < 0.01


def test_held_out_labels_do_not_leak_into_training(spark, medium_dir, tmp_path):
    scored_rows = sorted(toxicity_scores(spark, medium_dir).collect())
    held_out_ids = {row.doc_id for row in scored_rows if row.held_out}
    labels = read_table_rows(medium_dir, "labels")
    flipped_labels = [
        row | {"toxic": row["toxic"] ^ (row["doc_id"] in held_out_ids)}
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    rescored_rows = sorted(toxicity_scores(spark, str(tmp_path)).collect())
    assert [row.score for row in rescored_rows] == pytest.approx(
        [row.score for row in scored_rows]
    )
