"""Test URL rule matching against a brute-force reference. All hosts are fictitious."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import assert_columns_preserved, with_clashing_columns
from tests.support import row_multiset, make_df, get_physical_plan
from weirhouse.llm.queries import URL_RULES
from weirhouse.llm.url_filter import UrlFilter, find_verified_matches

RULES_SCHEMA = "host string, path string, verdict string"
PARAMETRIZE_LOOKUP_STRATEGY = pytest.mark.parametrize(
    "max_index_bytes", [1 << 30, 0], ids=["mapped", "joined"]
)
URL_CASES = {
    None: ("", "", None, "allow"),
    "example.net/en/": ("", "", None, "allow"),
    "HTTP://A.Example.NET/en/x?y#z": (
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
    "http://É.internet/?u=http://a.net/": ("É.internet", "/", None, "allow"),
    "http://example.com/de": ("example.com", "/de", None, "allow"),
    "http://example.net": ("example.net", "", None, "block"),
    "http://me@example.com.:80/de/": ("me@example.com.:80", "/de/", None, "block"),
    f"x://{'a.' * 50_000}org/fr/\n": (
        f"{'a.' * 50_000}org",
        "/fr/\n",
        "org/fr/",
        "allow",
    ),
}


@PARAMETRIZE_LOOKUP_STRATEGY
def test_handles_edge_case_and_duplicate_urls(spark, max_index_bytes):
    url_filter = UrlFilter(make_df(spark, RULES_SCHEMA, URL_RULES), max_index_bytes)
    pages_df = with_clashing_columns(
        make_df(spark, "url string", zip([*URL_CASES] * 2)), "rule", "_probes"
    )
    result_df = url_filter.judge(pages_df)
    assert_columns_preserved(result_df, pages_df, "rule")
    expected = [(url, *outcome) for url, outcome in URL_CASES.items()] * 2
    assert row_multiset(
        result_df.select("url", "host", "path", "rule", "verdict")
    ) == row_multiset(expected)
    assert url_filter.judge(pages_df.limit(0)).isEmpty()
    assert ("Exchange" in get_physical_plan(result_df)) == (max_index_bytes == 0)


@PARAMETRIZE_LOOKUP_STRATEGY
def test_sharded_rules_match_brute_force(spark, max_index_bytes):
    rng = Random(0)

    def generate_host_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab", "c", "d"], k=rng.randrange(2, 5)))
        return host, "/" + "".join(rng.choices("ab/", k=rng.randrange(5)))

    rules = [
        (*generate_host_path(), rng.choice(["allow", "block"])) for _ in range(400)
    ]
    host_paths = [generate_host_path() for _ in range(500)]

    def find_best_match(host: str, path: str) -> tuple:
        matches = [
            (
                len(rule_host + path_prefix),
                len(rule_host),
                verdict,
                rule_host + path_prefix,
            )
            for rule_host, path_prefix, verdict in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
        ]
        return max(matches)[2:] if matches else ("allow", None)

    pages_df = make_df(
        spark, "url string", [(f"http://{host}{path}",) for host, path in host_paths]
    )
    result_df = UrlFilter(
        make_df(spark, RULES_SCHEMA, rules), max_index_bytes, shard_bytes=2000
    ).judge(pages_df)
    expected = [(*host_path, *find_best_match(*host_path)) for host_path in host_paths]
    assert row_multiset(
        result_df.select("host", "path", "verdict", "rule")
    ) == row_multiset(expected)


def test_resolves_hash_collisions():
    entries = pa.table({"digest": [1, 7, 7], "rule": ["a/", "b/", "c/"]})
    matches = find_verified_matches(
        entries, np.array([7, 7, 1, 9]), pa.array(["c/", "d/", "a/", "a/"])
    )
    assert np.array(matches).tolist() == [[0, 2], [2, 0]]


def test_uses_default_verdict_without_rules(spark):
    pages_df = make_df(spark, "url string", [("http://example.net/",)])
    result_df = UrlFilter(make_df(spark, RULES_SCHEMA, [])).judge(
        pages_df, default="block"
    )
    assert result_df.select("rule", "verdict").collect() == [(None, "block")]


@PARAMETRIZE_LOOKUP_STRATEGY
def test_nulls_in_rules(spark, max_index_bytes):
    rules_df = make_df(
        spark,
        RULES_SCHEMA,
        [(None, "/", "block"), ("a", None, None), ("b", None, "block")],
    )
    pages_df = make_df(spark, "url string", zip(["x:///", "x://a/", "x://b/c"]))
    result_df = (
        UrlFilter(rules_df, max_index_bytes)
        .judge(pages_df)
        .select("host", "rule", "verdict")
    )
    assert row_multiset(result_df) == row_multiset(
        [("", None, "allow"), ("a", None, "allow"), ("b", "b", "block")]
    )


@pytest.mark.parametrize(
    "rule", [("", "/", "block"), ("a", "b", "block"), ("a", None, "maybe")]
)
def test_rejects_invalid_rule(spark, rule):
    with pytest.raises(ValueError, match="needs a host"):
        UrlFilter(make_df(spark, RULES_SCHEMA, [rule]))
