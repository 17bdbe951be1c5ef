"""Test pattern-based and novelty-based secret detection. All credentials are fake test data."""

from __future__ import annotations

import string
from base64 import b64encode
from random import Random

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents_df,
    with_clashing_columns,
)
from weirhouse.llm.secret_scan import (
    NOVEL_KIND,
    find_common_identifiers,
    redact_secrets,
)

CODE_TEMPLATE = """def connect(settings):
    client = open_client(settings.host)
    {}
    return client
"""


def scan_texts(spark, texts, *identifiers):
    """Return the redacted text and the (kind, value) of its detected secrets for each input text."""
    rows = sorted(
        redact_secrets(make_documents_df(spark, texts), identifiers).collect()
    )
    return [
        (row.text, [(span.kind, text[span.start : span.end]) for span in row.secrets])
        for row, text in zip(rows, texts, strict=True)
    ]


def wrap_key(key: str, width: int = 64) -> list[str]:
    return [key[start : start + width] for start in range(0, len(key), width)]


def test_redacts_known_secret_patterns(spark):
    hex_token = "0123456789abcdef01234567"
    access_key = "AKIA" + "MADEUP00" * 2
    cases = {
        f'😀é TOKEN\' = "{hex_token}"': (
            '😀é TOKEN\' = "[REDACTED]"',
            [("assign", hex_token), ("hex", hex_token)],
        ),
        f"x{access_key}y": ("x[REDACTED]y", [("access", access_key)]),
        f"apikey:z{hex_token}z.": (
            "apikey:[REDACTED]",
            [("assign", f"z{hex_token}z."), ("hex", hex_token)],
        ),
        "." * 2_000_000
        + "passwd=sixsix": (
            "." * 2_000_000 + "passwd=[REDACTED]",
            [("assign", "sixsix")],
        ),
    }
    non_secrets = [
        hex_token[1:],
        access_key[:-1],
        "secret=short",
        "token:token: abcdefg",
        "ſecret=abcdefg",
    ]
    cases |= {text: (text, []) for text in [*non_secrets, *EDGE_CASE_TEXTS]}
    assert scan_texts(spark, list(cases)) == list(cases.values())


def test_flags_random_keys_only_near_sensitive_keyword(spark):
    rng = Random(0)
    alphabet = string.ascii_letters + string.digits
    keys = ["".join(rng.choices(alphabet, k=length)) for length in range(20, 70)]
    with_keyword = [
        CODE_TEMPLATE.format(f'header("Bearer {key}", again="{key}")') for key in keys
    ]
    assert [secrets[0] for _, secrets in scan_texts(spark, with_keyword)] == [
        (NOVEL_KIND, key) for key in keys
    ]
    without_keyword = [CODE_TEMPLATE.format(f'picture = "{key}"') for key in keys]
    assert scan_texts(spark, without_keyword) == [
        (text, []) for text in without_keyword
    ]


def test_ignores_identifiers_known_from_dictionary_context_or_corpus(spark):
    benign_lines = [
        "use_token(defaultConnectionFactoryProvider)",
        "load(zwiebelKuchenVerwaltungNeu); use_token(zwiebelKuchenVerwaltung2)",
        "# the token is internationalisation-independent",
    ]
    novel_text = CODE_TEMPLATE.format("use_token(quokkaJuxtapozedFjord)")
    texts = [*map(CODE_TEMPLATE.format, benign_lines), novel_text, novel_text]
    assert [len(secrets) for _, secrets in scan_texts(spark, texts)] == [0, 0, 0, 1, 1]
    identifiers = find_common_identifiers(make_documents_df(spark, texts))
    assert identifiers == ["quokkaJuxtapozedFjord", "use_token", "open_client"]
    assert not any(secrets for _, secrets in scan_texts(spark, texts, *identifiers))


def test_flags_single_case_keys_and_dotted_tokens_as_novel(spark):
    rng = Random(1)
    alphabets = [string.ascii_lowercase, string.ascii_uppercase, "0123456789ABCDEF"]
    keys = [
        "".join(rng.choices(alphabet, k=size))
        for alphabet in alphabets
        for size in (48, 1000)
    ]
    keys.append(
        ".".join("".join(rng.choices(string.ascii_letters, k=k)) for k in (2, 22, 43))
    )
    texts = [CODE_TEMPLATE.format(f'header("Bearer {key}")') for key in keys]
    assert [secrets for _, secrets in scan_texts(spark, texts)] == [
        [(NOVEL_KIND, key)] for key in keys
    ]


@pytest.mark.parametrize("line_break", ["\n", "\r\n", "\n    ", "\\n", '\\n"\n    "'])
def test_redacts_every_line_of_wrapped_key(spark, line_break):
    # The fake keys are random bytes, sized to cover every possible last-line length.
    rng = Random(2)
    keys = [
        wrap_key(b64encode(rng.randbytes(size)).decode()) for size in range(1190, 1238)
    ]
    keys.append([*keys[0][:3], "A" * 64, *keys[0][3:]])
    header = "-----BEGIN PRIVATE KEY-----"
    footer = "-----END PRIVATE KEY-----"
    texts = [line_break.join([header, *lines, footer]) for lines in keys]
    for (redacted, secrets), lines in zip(scan_texts(spark, texts), keys):
        assert secrets[0][1].endswith(lines[0]) and secrets[1:] == [
            (NOVEL_KIND, line) for line in lines[1:]
        ]
        assert redacted.startswith(header) and redacted.endswith(
            f"[REDACTED]{line_break}{footer}"
        )


def test_preserves_word_after_wrapped_key_without_pem_markers(spark):
    # This key is fake test data.
    key = Random(3).randbytes(196)
    keys = [wrap_key(b64encode(key).decode()), wrap_key(key.hex().upper())]
    texts = ["secret: " + "\n".join([*lines, "Thanks"]) for lines in keys]
    texts.append("secret: " + "\n".join([*keys[0][:-1], "Thanks"]))
    expected = [
        "secret: " + "[REDACTED]\n" * text.count("\n") + "Thanks" for text in texts
    ]
    assert [redacted for redacted, _ in scan_texts(spark, texts)] == expected


def test_keyword_before_or_after_list_flags_all_listed_keys(spark):
    # These keys are fake test data.
    rng = Random(4)
    *keys, distant_key = [
        "".join(rng.choices(string.ascii_letters, k=size)) for size in range(40, 50)
    ]
    joined_keys = ", ".join(keys)
    filler = " and so on" * 6
    texts = [
        f"credentials {joined_keys}{filler} {distant_key}",
        f"{distant_key}{filler} {joined_keys} are my credentials",
    ]
    texts.append(f"{joined_keys}: each is an API key")
    assert [secrets for _, secrets in scan_texts(spark, texts)] == [
        [(NOVEL_KIND, key) for key in keys]
    ] * 3


def test_ignores_calls_subscripts_and_short_dotted_names(spark):
    lines = [
        "send(credentials, quokkaJuxtapozedFjord(1))",
        "send(credentials, quokkaJuxtapozedFjord[1])",
        "send(credentials, base64.b64encode)",
        "send(credentials, OpenSSL.SSL.Error)",
    ]
    texts = list(map(CODE_TEMPLATE.format, lines))
    assert scan_texts(spark, texts) == [(text, []) for text in texts]


def test_handles_column_collisions_and_empty_input(spark):
    docs = with_clashing_columns(
        make_documents_df(spark, EDGE_CASE_TEXTS * 2), "secrets"
    )
    assert_columns_preserved(
        redact_secrets(docs, find_common_identifiers(docs)), docs, "secrets"
    )
    assert (
        scan_texts(spark, [])
        == []
        == find_common_identifiers(make_documents_df(spark, []))
    )
