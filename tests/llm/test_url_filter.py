"""Test wildcard matching against regular expressions, and site rules against string comparisons.

All URLs are synthetic test data.
"""

import random
import re

import pyarrow as pa
import pytest

from rollbook.llm import wildcards
from rollbook.llm.queries import SITES
from rollbook.llm.url_filter import (
    ALLOW,
    BLOCK,
    drop_blocked,
    classify_urls,
    build_site_rules,
    build_wildcard_rules,
)
from rollbook.llm.wildcards import WildcardAutomaton, escape_pattern
from rollbook.operators.schema import create_inline_table
from tests.llm.corpus import with_conflicting_columns
from tests.support import rows

PAGE_SCHEMA = "page_id bigint, url string"
GLOB_TO_REGEX = {
    **{letter: letter for letter in "ab/é😀"},
    "?": "[^/]",
    "[a-b*]": "[a-b*]",
    "[!a]": "[^a/]",
    r"[\]-]": r"[\]-]",
    r"\*": r"\*",
    "*a": "[^/]*a",
    "*?": "[^/]+",
    "**/": ".*/",
    "**b": ".*b",
}
URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://net",
    "http://net/",
    "http://example.net?q=/en/",
    "HTTP://WWW.Example.NET/en/Page#/de/",
    "http://example.net/EN/",
    "http://example.net/en",
    "http://notexample.net/en/",
    "http://example.net:80/en/",
    "http://example.net./en/",
    "http://ÉXAMPLE.İ.org/fr/é",
    "http://example.com/x.example.com/de/",
    "http://a.com/?next=http://b.net/",
    "a?b://x\n.org/fr/\n",
    "http://*.org/fr/*",
    f"http://{'a.' * 5_000}example.com/de/{'x' * 10_000}",
]


def test_first_match_agrees_with_regex_reference():
    rng, matched_indices = random.Random(1), set()
    texts = [
        "".join(rng.choices("aab/é😀*]-", k=rng.randrange(9))) for _ in range(1_500)
    ]
    for _ in range(8):
        patterns = [
            rng.choices(list(GLOB_TO_REGEX), k=rng.randrange(7)) for _ in range(60)
        ]
        automaton = WildcardAutomaton(["".join(parts) for parts in patterns])
        regexes = [
            re.compile("".join(map(GLOB_TO_REGEX.get, parts))) for parts in patterns
        ]
        expected = [
            next((n for n, regex in enumerate(regexes) if regex.fullmatch(text)), -1)
            for text in texts
        ]
        assert (
            automaton.words > 3
            and automaton.first_match(pa.array(texts)).tolist() == expected
        )
        matched_indices.update(expected)
    assert len(matched_indices) > 50 and -1 in matched_indices


def test_pattern_spanning_bitset_words_matches_without_backtracking():
    automaton = WildcardAutomaton(
        ["*a" * 100 + "b", escape_pattern("[a]?*\\"), "***c", ""]
    )
    texts = pa.array(
        ["a" * 5_000, "a" * 100 + "b", "a" * 99 + "b", "[a]?*\\", "/c", None]
    )
    assert automaton.first_match(texts).tolist() == [-1, 0, -1, 1, 2, 3]


@pytest.mark.parametrize("pattern", ["[ab", "a\\", "[]", "[!]", "[é]"])
def test_rejects_malformed_patterns(pattern):
    with pytest.raises(ValueError):
        WildcardAutomaton([pattern])


def test_rejects_automaton_too_large_to_broadcast(monkeypatch):
    monkeypatch.setattr(wildcards, "MAX_STATES", 10)
    with pytest.raises(ValueError, match="12 states"):
        WildcardAutomaton(["abcde", "fghij"])


def reference_verdict(url: str | None) -> tuple:
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, relative_path = host_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + relative_path
    matches = [
        (site + prefix, verdict)
        for verdict, site, prefix in SITES
        if (host == site or host.endswith(f".{site}")) and path.startswith(prefix)
    ]
    return (
        host,
        path,
        *max(matches, key=lambda match: len(match[0]), default=(None, ALLOW)),
    )


def test_longest_site_rule_applies_to_edge_case_and_duplicate_urls(spark):
    pages = [*enumerate(URLS), *enumerate(URLS)]
    classified_df = classify_urls(
        create_inline_table(spark, pages, PAGE_SCHEMA), build_site_rules(SITES)
    )
    assert rows(classified_df) == [
        (n, url, *reference_verdict(url)) for n, url in sorted(pages)
    ]
    assert (
        "Exchange" not in classified_df._jdf.queryExecution().executedPlan().toString()
    )


def test_earlier_rules_take_precedence_and_site_ties_resolve_to_block(spark):
    site_rules = build_site_rules(
        [(ALLOW, "a.b", "/"), (BLOCK, "b", "/xy"), (ALLOW, "C.d", "")]
    )
    urls = [
        "//a.b/xy",
        "//a.b/z.exe",
        "//c.d",
        "//w.c.d/e",
        "//c.dd/",
        "//e/f.exe",
        "//e/f.pdf",
    ]
    pages_df = create_inline_table(
        spark, [(n, f"http:{url}") for n, url in enumerate(urls)], PAGE_SCHEMA
    )
    rules = [
        *site_rules,
        *build_wildcard_rules(BLOCK, ["**.exe"]),
        *build_wildcard_rules(ALLOW, ["e/**"]),
    ]
    assert [
        row[-2:] for row in rows(classify_urls(pages_df, rules, default=BLOCK))
    ] == [
        ("b/xy", BLOCK),
        ("a.b/", ALLOW),
        ("c.d", ALLOW),
        ("c.d", ALLOW),
        (None, BLOCK),
        ("**.exe", BLOCK),
        ("e/**", ALLOW),
    ]


def test_preserves_extra_columns_and_handles_empty_pages_or_rules(spark):
    pages_df = create_inline_table(
        spark, [(None, "http://a.net/"), (2, "http://a.org/")], PAGE_SCHEMA
    )
    conflicting_df = with_conflicting_columns(
        pages_df, "host", "verdict", "outcome", "page"
    )
    rules = build_site_rules(SITES)
    classified_df = classify_urls(conflicting_df, rules)
    assert rows(classified_df, "host", "verdict", "outcome") == [
        ("a.net", BLOCK, "mine"),
        ("a.org", ALLOW, "mine"),
    ]
    assert rows(drop_blocked(conflicting_df, rules)) == rows(
        conflicting_df.filter("page_id = 2")
    )
    assert rows(drop_blocked(pages_df, [])) == rows(pages_df)
    assert classify_urls(pages_df.limit(0), rules).isEmpty()
