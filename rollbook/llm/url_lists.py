"""Classify pages using a table of wildcard rules, for blocklists too large for one automaton.

The rules are neither collected nor broadcast. They are sorted by host and split into shards, and
each shard is compiled into a small Shift-And automaton by the task that needs it. Each distinct URL
is routed only to shards that list its host or a parent domain, so unrelated rules add no cost.
"""

import string
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.columns import pack_into_struct
from rollbook.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from rollbook.llm.wildcards import WildcardAutomaton, escape_pattern
from rollbook.operators.joins import skew_join
from rollbook.operators.ranking import number_rows
from rollbook.sources.scratch import Snapshot, materialize, snapshot

# When several rules match a URL, the one that sorts first by these columns wins.
_PRECEDENCE = ["brevity", "allows", "rule"]
_MATCH_SCHEMA = (
    "host string, path string, brevity int, allows boolean, rule string, verdict string"
)


def classify_urls_by_list(
    pages: DataFrame,
    sites: DataFrame,
    fallback: Sequence[UrlRule] = (),
    default: str = ALLOW,
    shard_rules: int = 128,
    lane_urls: int = 100_000,
) -> DataFrame:
    """Like ``classify_urls``, but rules in ``sites`` (verdict, host, path) override ``fallback``.

    A listed rule matches its host and all subdomains when its ``path``, a wildcard pattern starting
    with ``/``, matches the URL's whole path. A null or empty path matches the whole site. A rule's
    name is its host plus its path. The longest name takes precedence, and block rules win ties.

    Rules without a host or verdict are skipped, duplicates are ignored, and either table may be
    empty. Any other invalid verdict, host or path prefix raises ``ValueError``; a malformed pattern
    fails the task that compiles it. Tasks match ``shard_rules`` rules against about ``lane_urls``
    URLs at a time, regardless of how many rules or URLs a single host has.
    """
    classified = classify_urls(pages, fallback, default)
    all_rules = _prepare_rules(sites)
    urls = materialize(classified.select("host", "path").distinct(), "urls")
    hosts = materialize(_with_domains(urls, all_rules.measures["labels"] or 1), "hosts")
    relevant_rules = skew_join(
        all_rules.table, hosts.select("site").distinct(), ["site"], "left_semi"
    )
    rules = number_rows(
        relevant_rules, ["site", "pattern", "verdict"], "place"
    ).selectExpr("* EXCEPT (place)", f"place div {shard_rules} AS shard")
    routes = skew_join(hosts, rules.select("site", "shard").distinct(), ["site"]).drop(
        "site"
    )
    matches = _match_salted_shards(
        urls, rules, materialize(routes.distinct(), "routes"), lane_urls
    )
    best_rule = F.min(F.struct(*_PRECEDENCE, "verdict"))
    best_matches = matches.groupBy("host", "path").agg(best_rule.alias("choice"))

    page = F.col("doc")
    for name in ("rule", "verdict"):
        page = page.withField(name, F.coalesce(f"choice.{name}", f"doc.{name}"))
    keyed = pack_into_struct(classified).select("doc", "doc.host", "doc.path")
    joined = skew_join(keyed, best_matches, ["host", "path"], "left")
    return joined.select(page.alias("page")).select("page.*")


def _prepare_rules(sites: DataFrame) -> Snapshot:
    """Deduplicate and validate the rules, recording the maximum number of ``labels`` in a host."""
    site = f"translate(host, '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS site"
    complete_rules = sites.filter("host <> '' AND verdict IS NOT NULL")
    rules = snapshot(
        complete_rules.selectExpr("verdict", site, "coalesce(path, '') AS pattern")
        .distinct()
        .selectExpr("*", "site || pattern AS rule")
        .selectExpr("*", "-length(rule) AS brevity", f"verdict = '{ALLOW}' AS allows"),
        "rules",
        labels="max(size(split(site, '[.]')))",
        faulty=f"""count_if(verdict NOT IN ('{ALLOW}', '{BLOCK}') OR contains(site, '/')
                            OR left(pattern, 1) NOT IN ('', '/'))""",
    )
    if num_invalid := rules.measures["faulty"]:
        raise ValueError(f"{num_invalid} rules are not a verdict, a host and a path")
    return rules


def _with_domains(urls: DataFrame, max_labels: int) -> DataFrame:
    """Count URLs per host, with one row per domain suffix (``site``) of up to ``max_labels`` labels."""
    depths = f"sequence(1, least(size(split(host, '[.]')), {max_labels}))"
    sites = f"transform({depths}, depth -> substring_index(host, '.', -depth))"
    return urls.groupBy("host").count().selectExpr("*", f"explode({sites}) AS site")


def _match_salted_shards(
    urls: DataFrame, rules: DataFrame, routes: DataFrame, urls_per_salt: int
) -> DataFrame:
    """Find each URL's best rule in each shard, salting shards with many URLs to avoid skew."""
    salt_counts = routes.groupBy("shard").agg(
        F.expr(f"(sum(count) - 1) div {urls_per_salt} + 1 AS lanes")
    )
    salted_urls = skew_join(
        urls, skew_join(routes, salt_counts, ["shard"]), ["host"]
    ).selectExpr("shard", "pmod(xxhash64(host, path), lanes) AS lane", "host", "path")
    replicated_rules = rules.join(salt_counts, "shard").selectExpr(
        *rules.columns, "explode(sequence(0L, lanes - 1)) AS lane"
    )
    cogrouped = salted_urls.groupBy("shard", "lane").cogroup(
        replicated_rules.groupBy("shard", "lane")
    )
    return cogrouped.applyInArrow(_match_shard, _MATCH_SCHEMA)


def _match_shard(urls: pa.Table, rules: pa.Table) -> pa.Table:
    rules = rules.sort_by([(name, "ascending") for name in _PRECEDENCE])
    patterns, rule_indices = [], []
    for index, rule in enumerate(rules.select(["site", "pattern"]).to_pylist()):
        for path in [rule["pattern"]] if rule["pattern"] else ["", "/**"]:
            patterns += [
                subdomain + escape_pattern(rule["site"]) + path
                for subdomain in ("", "*.")
            ]
            rule_indices += [index, index]
    canonical = pc.binary_join_element_wise(
        urls["host"], urls["path"], ""
    ).combine_chunks()
    matches = WildcardAutomaton(patterns).first_match(canonical)
    matched_urls = urls.select(["host", "path"]).filter(matches >= 0)
    best_rules = (
        rules.select([*_PRECEDENCE, "verdict"])
        .take(rule_indices)
        .take(matches[matches >= 0])
    )
    return pa.table(
        matched_urls.columns + best_rules.columns,
        matched_urls.column_names + best_rules.column_names,
    )
