"""Tests for site rules and the term blocklist, using synthetic URLs."""

import random
import re

from scoopflow.llm import queries
from scoopflow.llm.url_filter import (
    SiteRule,
    TermBlocklist,
    drop_blocked_urls,
    classify_urls,
)
from tests.llm import corpus
from tests.support import assert_same_rows

URL_CASES = {
    "https://A.Example.NET/en/1?x#y": (
        "a.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    "http://casino.example.net/en/": (
        "casino.example.net",
        "/en/",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
    "http://net/": ("net", "/", "net/", "block"),
    "http://example.net?next=/a": ("example.net", "", None, "allow"),
    "http://example.net:80/": ("example.net:80", "/", None, "allow"),
    "x://É.example.com/de/\n://b": (
        "É.example.com",
        "/de/\n://b",
        "example.com/de/",
        "block",
    ),
    "http://example.org/fr/xxx": ("example.org", "/fr/xxx", "org/fr/", "allow"),
    "http://example.org/C%41sino777": ("example.org", "/C%41sino777", None, "block"),
    "http://example.org#buy_followers": ("example.org", "", None, "block"),
    "http://cheap.example/pills": ("cheap.example", "/pills", None, "block"),
    "http://poker.example/poker": ("poker.example", "/poker", None, "allow"),
    "http://free.example/cheap": ("free.example", "/cheap", None, "allow"),
    "http://essex.example/specialist": ("essex.example", "/specialist", None, "allow"),
    f"http://example.org?{'a/' * 100_000}xxx": ("example.org", "", None, "block"),
    "example.net/casino": ("", "", None, "block"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_url_verdicts_returns_host_path_rule_and_verdict(spark, tmp_path):
    folder = corpus.write_data_folder(tmp_path, pages=enumerate(URL_CASES))
    result = queries.url_verdicts(spark, folder)
    assert result.columns[:5] == ["page_id", "host", "path", "rule", "verdict"]
    expected = [(page_id, *fields) for page_id, fields in enumerate(URL_CASES.values())]
    assert_same_rows(result.select(result.columns[:5]), expected)


def test_overlapping_terms_match_per_term_regex_search(spark):
    rng = random.Random(0)
    soft_terms = {"a": 1.0, "ab": 2.0, "a b": 4.0, "b": 0.5}
    urls = ["".join(rng.choices("aab-/1", k=rng.randrange(12))) for _ in range(500)]
    pages = corpus.table(spark, enumerate(urls), "pages")
    result = classify_urls(pages, vocabulary=TermBlocklist(["aba"], soft_terms, 3))

    def compute_expected(url: str) -> tuple:
        matches = [
            term
            for term in sorted([*soft_terms, "aba"])
            if re.search(f"(?<![ab]){term.replace(' ', '[-/]+')}(?![ab])", url)
        ]
        weights = [soft_terms[term] for term in matches if term in soft_terms]
        blocked = "aba" in matches or len(weights) > 1 and sum(weights) >= 3
        return [term for term in matches if term in soft_terms], (
            "block" if blocked else "allow"
        )

    assert_same_rows(
        result.select("page_id", "soft_terms", "verdict"),
        [(page_id, *compute_expected(url)) for page_id, url in enumerate(urls)],
    )


def test_drop_blocked_urls_preserves_allowed_rows(spark):
    allowed = [(1, "http://example.org"), (1, "http://example.org"), (None, None)]
    pages = corpus.table(spark, [*allowed, (1, "http://xxx.example")], "pages")
    assert_same_rows(corpus.unchanged(drop_blocked_urls(pages), pages), allowed)
    assert drop_blocked_urls(pages, vocabulary=TermBlocklist([], {})).count() == 4


def test_first_rule_takes_precedence_when_lengths_are_equal(spark):
    pages = corpus.table(spark, [(1, "https://a.org/b/c")], "pages")
    rules = [SiteRule("block", "a.org", "/"), SiteRule("allow", "org", "/b/")]
    for ordered_rules in (rules, rules[::-1]):
        expected = "block" if ordered_rules is rules else "allow"
        assert_same_rows(
            classify_urls(pages, ordered_rules).select("verdict"), [(expected,)]
        )
