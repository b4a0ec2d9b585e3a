"""Allow or block pages using wildcard rules on their canonical URL.

All rules are compiled into one bit-parallel automaton, whose size is checked before it is broadcast.
Classification is map-only: nothing is shuffled, so a hot host causes no skew.
"""

import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.columns import pack_into_struct
from rollbook.llm.sharing import CachedBroadcast
from rollbook.llm.url_spelling import normalize_url
from rollbook.llm.wildcards import WildcardAutomaton, escape_pattern

ALLOW, BLOCK = "allow", "block"
URL_VERDICT_COLUMNS = ("host", "path", "rule", "verdict")

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@dataclass(frozen=True)
class UrlRule:
    """Assigns ``verdict`` to canonical URLs that match any of ``patterns``; see ``wildcards``."""

    name: str
    verdict: str
    patterns: tuple[str, ...]

    def __post_init__(self):
        _validate_verdict(self.verdict)


def build_wildcard_rules(verdict: str, patterns: Iterable[str]) -> list[UrlRule]:
    """Build one rule per pattern, named after that pattern."""
    return [UrlRule(pattern, verdict, (pattern,)) for pattern in patterns]


def build_site_rules(sites: Iterable[tuple[str, str, str]]) -> list[UrlRule]:
    """Build rules from (verdict, host, path) tuples, longest first, with block rules winning ties.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path.
    """
    rules = []
    for verdict, host, path in sites:
        if "/" in host or path[:1] not in ("", "/"):
            raise ValueError(f"{host!r} and {path!r} are not a host and a path")
        name = host.translate(_LOWER_CASE) + path
        patterns = [
            escape_pattern(name) + suffix
            for suffix in (["**"] if path else ["", "/**"])
        ]
        rules.append(
            UrlRule(
                name, verdict, (*patterns, *[f"*.{pattern}" for pattern in patterns])
            )
        )
    return sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], default: str = ALLOW
) -> DataFrame:
    """Add ``URL_VERDICT_COLUMNS`` for each row's ``url``, replacing columns with those names.

    ``host`` runs from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased, and
    ``path`` continues up to ``?`` or ``#``. Together they form the canonical URL. Both are empty
    for a null URL or one without ``://``. ``rule`` and ``verdict`` are the name and verdict of the
    first match in ``rules``, or null and ``default`` if nothing matches.

    URLs are never truncated. Every row is classified independently, including duplicates, and
    empty input gives empty output.
    """
    _validate_verdict(default)
    rule_by_pattern = [rule for rule in rules for _ in rule.patterns]
    automaton = WildcardAutomaton(
        [pattern for rule in rules for pattern in rule.patterns]
    )
    outcomes = pa.array(
        [(None, default), *[(rule.name, rule.verdict) for rule in rule_by_pattern]],
        pa.struct({"rule": pa.string(), "verdict": pa.string()}),
    )
    broadcast = CachedBroadcast(pages.sparkSession, (automaton, outcomes))

    @F.arrow_udf("rule string, verdict string")
    def classify(urls: pa.Array) -> pa.Array:
        automaton, outcomes = broadcast.value
        return outcomes.take(automaton.first_match(urls) + 1)

    extract_part = (
        "coalesce(regexp_extract(doc.url, '://([^/?#]*)([^?#]*)', {}), '')".format
    )
    host = f"translate({extract_part(1)}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    return (
        pack_into_struct(pages, *URL_VERDICT_COLUMNS)
        .selectExpr("doc", f"{host} AS host", f"{extract_part(2)} AS path")
        .withColumn("outcome", classify(F.concat("host", "path")))
        .select("doc.*", "host", "path", "outcome.*")
    )


def drop_blocked(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    default: str = ALLOW,
    normalize: bool = False,
) -> DataFrame:
    """Return the rows that ``classify_urls`` allows, unchanged.

    If ``normalize`` is set, rules are matched against the output of ``normalize_url``.
    """
    url = normalize_url("doc.url") if normalize else F.col("doc.url")
    urls = pack_into_struct(pages).select(F.col("doc").alias("page"), url.alias("url"))
    return (
        classify_urls(urls, rules, default)
        .filter(F.col("verdict") == ALLOW)
        .select("page.*")
    )


def _validate_verdict(verdict: str) -> None:
    if verdict not in (ALLOW, BLOCK):
        raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {verdict!r}")
