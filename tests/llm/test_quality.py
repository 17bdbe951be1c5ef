"""Test line cleaning and text quality metrics. All texts are synthetic."""

from __future__ import annotations

import re
from random import Random

from pyspark.sql.functions import col

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents_df,
    random_words,
    read_table_rows,
    unrepeated_words,
    with_clashing_columns,
    split_words,
)
from tests.support import get_physical_plan
from weirhouse.llm.quality import QualityRules, clean_lines
from weirhouse.llm.queries import line_quality

LINE_CASES = {
    "A plain sentence, with a 5% rise | and one bar.": None,
    "“Really?” she asked": None,
    "这是一句话。": None,
    "Home | News | Sport | Contact.": "navigation",
    "Shop > Shoes > Red": "navigation",
    "© 2031 Made-up Ltd. ALL RIGHTS RESERVED.": "boilerplate",
    "Read more": "punctuation",
    "BUY!! NOW!! CHEAP!!": "punctuation",
    "some### odd$$$ words.": "punctuation",
}


def test_reports_expected_failed_rule_for_each_line(spark):
    result_df = make_documents_df(spark, LINE_CASES).select(
        "text", QualityRules().failed_rule(col("text"))
    )
    assert dict(result_df.collect()) == LINE_CASES


def test_rejects_document_when_too_much_text_is_removed(spark):
    rng = Random(0)
    valid_lines = [" ".join(random_words(rng, 30)) + "." for _ in range(3)]
    menu = " | ".join(random_words(rng, 80))
    texts = [
        [valid_lines[0], "Read more", "", *valid_lines],
        [*valid_lines, menu],
        valid_lines[:1],
        [" ".join(valid_lines * 2)],
    ]
    rows = sorted(
        clean_lines(make_documents_df(spark, map("\n".join, texts))).collect()
    )
    assert rows[0].clean_text == rows[1].clean_text == "\n".join(valid_lines)
    actual = [(row.n_navigation_lines, row.base_failed, row.kept) for row in rows]
    assert actual == [
        (0, False, True),
        (1, False, False),
        (0, True, False),
        (0, True, False),
    ]


def test_long_line_of_mostly_legal_notices_is_boilerplate(spark):
    rng = Random(2)

    def make_sentence(length: int, phrase: str = "") -> str:
        return " ".join([*random_words(rng, length), phrase]).strip() + "."

    banner = " ".join(
        [
            make_sentence(40, "uses cookies"),
            make_sentence(20),
            make_sentence(40, "Privacy Policy"),
        ]
    )
    article = " ".join(
        [make_sentence(40), make_sentence(10, "terms of use"), make_sentence(40)]
    )
    with_banner, without_banner = sorted(
        clean_lines(
            make_documents_df(spark, [f"{article}\n{banner}", article])
        ).collect()
    )
    assert with_banner.clean_text == without_banner.clean_text == article
    assert [
        (row.n_boilerplate_lines, row.kept) for row in (with_banner, without_banner)
    ] == [(1, False), (0, True)]
    assert with_banner.lost_share == 1 - len(article) / len(article + banner)


def test_metrics_match_reference_for_edge_case_and_random_texts(spark):
    rng = Random(1)
    texts = [
        "".join(rng.choices("ab#é😀  \n\n\r", k=rng.randrange(200))) for _ in range(200)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        " ".join(random_words(rng, 200_000, 200)),
    ]
    docs = with_clashing_columns(
        make_documents_df(spark, texts), "_words", "kept", "n_words"
    )
    metrics_df = clean_lines(docs)
    assert_columns_preserved(metrics_df, docs, "kept", "n_words")
    for row in metrics_df.where("NOT kept").collect():
        words, text = split_words(row.text), row.text or ""
        lines = [line for line in text.split("\n") if split_words(line)]
        assert (row.n_words, row.word_chars) == (len(words), len("".join(words)))
        assert row.n_symbols == len(re.findall("[#*$%&|<>]", text))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == len(words) - len(unrepeated_words([text], 3)[0])
    assert (
        metrics_df.where("kept").isEmpty()
        and clean_lines(make_documents_df(spark, [])).isEmpty()
    )


def test_quality_filter_matches_labels_without_python_udfs_or_shuffle(
    spark, medium_dir
):
    quality_df = line_quality(spark, medium_dir)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(quality_df))
    kept_by_doc_id = dict(
        quality_df.where("NOT base_failed").select("doc_id", "kept").collect()
    )
    labels = [
        row
        for row in read_table_rows(medium_dir, "labels")
        if row["doc_id"] in kept_by_doc_id
    ]
    assert sum(
        kept_by_doc_id[row["doc_id"]] == row["quality"] for row in labels
    ) > 0.98 * len(labels)
