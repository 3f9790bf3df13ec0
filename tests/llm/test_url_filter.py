"""Test URL classification against hand-written cases, brute-force rule matching and SQL."""

import random
from itertools import product

import pytest

from hourmill.llm.equivalent_sql import URL_VERDICTS
from hourmill.llm.queries import URL_RULES, url_verdicts
from hourmill.llm.url_filter import UrlRule, classify_urls
from tests.llm.support import documents
from tests.support import assert_matches_sql, data_dir, collect_rows


def collect_url_verdicts(spark, urls, rules, **kwargs):
    pages_df = documents(spark, urls, "url string")
    return collect_rows(classify_urls(pages_df, rules, id_column="doc_id", **kwargs))


def test_parses_and_matches_hosts_and_paths_literally(spark):
    long_path = "/en/" + "a/" * 100_000
    cases = {
        "HTTP://A.Example.NET/en/1?/de/#y": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://example.net/en": ("example.net", "/en", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://example.net?to=http://x.net/": ("example.net", "", None, "allow"),
        "http://Éx.net:80/\n": ("Éx.net:80", "/\n", None, "allow"),
        f"x://example.net{long_path}": (
            "example.net",
            long_path,
            "example.net/en/",
            "allow",
        ),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert [row[1:] for row in collect_url_verdicts(spark, cases, URL_RULES)] == list(
        cases.values()
    )


def test_trie_lookup_matches_brute_force(spark):
    hosts = [
        ".".join(labels) for n in (1, 2, 3) for labels in product(["a", "ba"], repeat=n)
    ]
    paths = [
        "",
        *("/" + "".join(chars) for n in range(4) for chars in product("x/", repeat=n)),
    ]
    all_rules = [UrlRule(*rule) for rule in product(["allow", "block"], hosts, paths)]
    rules = random.Random(1).sample(all_rules, 60)
    urls = [f"s://{host}{path}" for host, path in product(hosts, paths)]
    for _, host, path, rule, verdict in collect_url_verdicts(
        spark, urls, rules, default="block"
    ):
        matching_rules = [
            (len(r.host + r.path), r.verdict, r.host + r.path)
            for r in rules
            if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
        ]
        assert (verdict, rule) == max(matching_rules, default=(0, "block", None))[1:]


def test_block_rule_wins_ties_and_null_and_duplicate_ids_are_preserved(spark):
    rules = [UrlRule("block", "A.b"), UrlRule("allow", "a.b")]
    rows = [(None, "x://a.b"), (1, "x://a.b"), (1, "x://a.b")]
    assert collect_url_verdicts(spark, rows, rules) == [
        (i, "a.b", "", "a.b", "block") for i, _ in rows
    ]
    assert collect_url_verdicts(spark, [], rules) == []


@pytest.mark.parametrize(
    "rule", [("deny", "a"), ("block", ""), ("block", "a", "x"), ("allow", "a/")]
)
def test_rejects_malformed_rule(spark, rule):
    with pytest.raises(ValueError):
        collect_url_verdicts(spark, [], [UrlRule(*rule)])


def test_sample_pages_match_sql(spark):
    assert_matches_sql(
        url_verdicts(spark, data_dir("sf0.1")), URL_VERDICTS, data_dir("sf0.1")
    )
