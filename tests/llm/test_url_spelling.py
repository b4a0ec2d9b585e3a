"""Test URL normalization against the standard library. All URLs and credentials are synthetic."""

import posixpath
import random
import re
from urllib.parse import quote, unquote_to_bytes, urlsplit

from rollbook.llm.url_filter import BLOCK, drop_blocked, build_site_rules
from rollbook.llm.url_spelling import normalize_url
from rollbook.operators.schema import create_inline_table
from tests.support import rows

OBFUSCATED_URLS = [
    "HTTP://user:p@ss@Example.COM:8080/de/x",
    "http://allowed.org@example.com./de/",
    "http://ex%61mple.com/%64%65/x",
    "http://example.com/en/%2e%2E//de/./x",
    " http://exam\tple.com\\de\\x\n",
]


def collect_normalized_urls(spark, urls: list[str | None]) -> list[str | None]:
    urls_df = create_inline_table(spark, enumerate(urls), "n int, url string")
    return [url for _, url in rows(urls_df.select("n", normalize_url("url")))]


def plain_normal_url(url: str) -> str:
    parts = urlsplit(url)
    path = re.sub(
        "%[0-9a-fA-F]{2}",
        lambda match: quote(unquote_to_bytes(match[0]), ""),
        parts.path,
    )
    resolved_path = posixpath.normpath("/" + path.lstrip("/")).rstrip("/")
    trailing_slash = "/" if path.rpartition("/")[2] in ("", ".", "..") else ""
    return f"{parts.scheme}://{parts.hostname.rstrip('.')}{resolved_path}{trailing_slash}?{parts.query}"


def test_normalization_matches_standard_library_on_random_urls(spark):
    rng = random.Random(4)
    path_parts = [
        *"////..aB+é%",
        "..",
        "%2e",
        "%2f",
        "%41",
        "%7e",
        "%c3%a9",
        "%25",
        "%zz",
    ]
    netlocs = ["a.org", "A.Org.", "u@a.org:80", "u:p@x@www.a.org..:"]
    paths = [
        "/" + "".join(rng.choices(path_parts, k=rng.randrange(14)))
        for _ in range(1_000)
    ]
    urls = [f"hTTp://{rng.choice(netlocs)}{path}?q=/../%41" for path in ["", *paths]]
    assert collect_normalized_urls(spark, urls) == [*map(plain_normal_url, urls)]


def test_normalizes_edge_case_urls(spark):
    expected = {
        None: None,
        "": "",
        " No/../URL ": " No/../URL ",
        "://": ":///",
        "http://[::1]": "http://[::1]/",
        "http://[::1]:80#a@b": "http://[::1]/#a@b",
        "http://a.org/%2561": "http://a.org/%2561",
        "http://a.org" + "/x" * 20_000 + "/.." * 19_999: "http://a.org/x/",
    }
    assert collect_normalized_urls(spark, [*expected]) == [*expected.values()]
    assert collect_normalized_urls(spark, []) == []


def test_normalization_blocks_obfuscated_urls_and_preserves_allowed_urls(spark):
    allowed_urls = [
        "http://example.com@allowed.org/de/",
        "http://Example.com/de/../en/",
        None,
    ]
    pages_df = create_inline_table(
        spark, enumerate([*allowed_urls, *OBFUSCATED_URLS]), "page int, url string"
    )
    rules = build_site_rules([(BLOCK, "example.com", "/de/")])
    assert rows(drop_blocked(pages_df, rules, normalize=True)) == [
        *enumerate(allowed_urls)
    ]
    assert {url for _, url in rows(drop_blocked(pages_df, rules))} >= set(
        OBFUSCATED_URLS
    )
