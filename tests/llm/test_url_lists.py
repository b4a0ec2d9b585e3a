"""Test URL rule tables against regular expressions. All hosts and URLs are synthetic test data."""

import random
import re

import pytest

from rollbook.llm.url_filter import ALLOW, BLOCK, build_wildcard_rules
from rollbook.llm.url_lists import classify_urls_by_list
from rollbook.operators.schema import create_inline_table
from tests.llm.corpus import with_conflicting_columns
from tests.llm.test_url_filter import PAGE_SCHEMA, URLS, reference_verdict
from tests.support import rows

RULE_SCHEMA = "verdict string, host string, path string"
PATH_REGEXES = {
    None: "(/.*)?",
    "": "(/.*)?",
    "/": "/",
    "/en/**": "/en/.*",
    "/??/*": "/[^/]{2}/[^/]*",
    "/**.exe": r"/.*\.exe",
    "/[d-f]?/**": "/[d-f][^/]/.*",
}


def reference_rule_match(url: str | None, rules: list[tuple]) -> tuple:
    host, path, *_ = reference_verdict(url)
    matches = [
        (site.lower() + (pattern or ""), verdict)
        for verdict, site, pattern in rules
        if verdict and site and f".{host}".endswith(f".{site.lower()}")
        if re.fullmatch(PATH_REGEXES[pattern], path, re.DOTALL)
    ]
    matches.sort(key=lambda match: (-len(match[0]), match[1] == ALLOW, match[0]))
    fallback = ("**.exe", BLOCK) if path.endswith(".exe") else (None, ALLOW)
    return host, path, *(matches[0] if matches else fallback)


def test_longest_rule_applies_across_shards_with_skewed_hosts(spark, many_partitions):
    rng = random.Random(4)

    def generate_host(*depths: int) -> str:
        return ".".join(rng.choices(["a", "B", "ab", "*"], k=rng.choice(depths)))

    rules = [
        (rng.choice([ALLOW, BLOCK]), generate_host(2, 3), rng.choice([*PATH_REGEXES]))
        for _ in range(40)
    ]
    rules += [
        (BLOCK, "net", "/"),
        (ALLOW, "example.net", "/en/**"),
        (BLOCK, "com", "/??/*"),
    ]
    rules += [(ALLOW, "org", None), (BLOCK, "org", ""), *rules[:5]]
    rules += [(None, "a", None), (BLOCK, None, "/"), (BLOCK, "", None)]
    paths = ["", "/", "/en/", "/de/x", "/fr/x/y", "/x.exe", "/en/x.exe", "/x.a.a/"]
    urls = [
        *URLS,
        *URLS,
        *[f"http://{generate_host(1, 2, 3, 4)}{rng.choice(paths)}" for _ in range(400)],
    ]
    # Skew the data so that one host has a third of the pages.
    pages = list(enumerate(urls + [f"http://example.net/en/{n}" for n in range(220)]))

    classified_df = classify_urls_by_list(
        create_inline_table(spark, pages, PAGE_SCHEMA),
        create_inline_table(spark, rules, RULE_SCHEMA),
        fallback=build_wildcard_rules(BLOCK, ["**.exe"]),
        shard_rules=3,
        lane_urls=40,
    )
    expected = [(n, url, *reference_rule_match(url, rules)) for n, url in pages]
    assert rows(classified_df) == expected and len({row[-2] for row in expected}) > 20


def test_rule_list_can_exceed_automaton_size_limit(spark):
    rules_df = spark.range(100_000).selectExpr(
        f"'{BLOCK}' AS verdict",
        "'site' || id || '.example' AS host",
        "'/**' AS path",
        "id AS rule",
    )
    urls = [
        (None, "http://www.site99999.example/a"),
        (1, "http://site100000.example/a"),
    ]
    pages_df = with_conflicting_columns(
        create_inline_table(spark, urls, PAGE_SCHEMA), "rule", "choice", "doc"
    )
    assert rows(
        classify_urls_by_list(pages_df, rules_df),
        "page_id",
        "choice",
        "doc",
        "rule",
        "verdict",
    ) == [
        (None, "mine", "mine", "site99999.example/**", BLOCK),
        (1, "mine", "mine", None, ALLOW),
    ]


def test_handles_empty_rules_or_pages(spark):
    pages_df = create_inline_table(spark, [(1, "http://a.net/")], PAGE_SCHEMA)
    rules_df = create_inline_table(spark, [(ALLOW, "net", None)], RULE_SCHEMA)
    assert rows(
        classify_urls_by_list(pages_df, rules_df.limit(0), default=BLOCK), "verdict"
    ) == [(BLOCK,)]
    assert classify_urls_by_list(pages_df.limit(0), rules_df).isEmpty()


def test_rejects_invalid_rules_and_reports_count(spark):
    invalid_rules = [
        ("deny", "a.net", "/"),
        (BLOCK, "a.net/x", ""),
        (BLOCK, "a.net", "x"),
    ]
    with pytest.raises(ValueError, match="3 rules"):
        classify_urls_by_list(
            create_inline_table(spark, [], PAGE_SCHEMA),
            create_inline_table(spark, invalid_rules, RULE_SCHEMA),
        )
