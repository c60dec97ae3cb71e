"""Test URL rule matching against a linear scan of all rules."""

import random

import pytest

from tests.llm.support import assert_matches_sql, count_rows, table
from yearbook.llm import queries, sql
from yearbook.llm.recipes import URL_RULES
from yearbook.llm.url_filter import ALLOW, BLOCK, Rule, RuleTrie, classify_urls

LONG_PATH = "/es" + "/x" * 100_000
CASES = {
    "https://example.com/en/1?x=/de/#y": (
        "example.com",
        "/en/1",
        "example.com/en/",
        BLOCK,
    ),
    "http://a.b.EXAMPLE.com/en/": ("a.b.example.com", "/en/", "example.com/en/", BLOCK),
    "http://m.www.example.com/en/1": (
        "m.www.example.com",
        "/en/1",
        "www.example.com/en/",
        ALLOW,
    ),
    "http://notexample.com/en/1": ("notexample.com", "/en/1", "com/", ALLOW),
    "http://example.com/en": ("example.com", "/en", "com/", ALLOW),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
    "http://example.com?to=/en/": ("example.com", "", None, ALLOW),
    "http://example.com:80/en/": ("example.com:80", "/en/", None, ALLOW),
    "http://É.net/fr/a://b.com/": ("É.net", "/fr/a://b.com/", "net/fr/", BLOCK),
    f"http://net{LONG_PATH}": ("net", LONG_PATH, "net/es/", BLOCK),
    "example.net/es/": ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
}


@pytest.mark.parametrize(
    "block_characters", [1000, 1], ids=["one trie", "a trie per rule"]
)
def test_classifies_edge_case_urls_and_preserves_other_columns(spark, block_characters):
    pages_df = table(
        spark,
        "url STRING",
        [(url,) for url in 2 * list(CASES)],
        clashing=["host", "verdict", "note"],
    )
    classified_df = classify_urls(
        pages_df, reversed(URL_RULES), block_characters=block_characters
    )
    actual = count_rows(classified_df, "url", "note", "host", "path", "rule", "verdict")
    assert actual == {(url, "extra", *expected): 2 for url, expected in CASES.items()}


def test_trie_lookup_matches_linear_scan():
    rng = random.Random(0)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 3)))
        return host, "".join(
            f"/{segment}"
            for segment in rng.choices(["", "x", "xy", "y"], k=rng.randint(0, 3))
        )

    rules = {(rng.choice([ALLOW, BLOCK]), *generate_host_and_path()) for _ in range(80)}
    trie = RuleTrie(Rule(verdict, host + path) for verdict, host, path in rules)
    for host, path in (generate_host_and_path() for _ in range(3000)):
        matches = [
            (len(domain + path_prefix), verdict, domain + path_prefix)
            for verdict, domain, path_prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        ]
        assert trie.longest_match(host, path) == (max(matches)[1:] if matches else None)


def test_empty_rules_use_default_verdict_and_empty_input_returns_no_rows(spark):
    assert count_rows(
        classify_urls(table(spark, "url STRING", [("http://a/",)]), [], BLOCK),
        "verdict",
    ) == {(BLOCK,): 1}
    assert classify_urls(table(spark, "url STRING"), URL_RULES).isEmpty()


def test_rejects_malformed_rules():
    for rule in (Rule("maybe", "com/"), Rule(BLOCK, "/path"), Rule(BLOCK, None)):
        with pytest.raises(ValueError, match="a rule needs"):
            RuleTrie([rule])


def test_query_matches_reference_sql_without_shuffle(spark, data_dir, plan_of):
    verdicts_df = queries.url_verdicts(spark, data_dir)
    plan = plan_of(verdicts_df)
    assert "Exchange" not in plan and "html" not in plan
    assert_matches_sql(verdicts_df, sql.URL_VERDICTS, data_dir)
