"""Filter out documents whose text statistics are outliers for their language and source.

Everything here is built from SQL functions; no Python runs on the executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame

from rollbook.llm.columns import (
    WORD_PATTERN,
    pack_into_struct,
    null_safe_join_key,
    split_words,
)
from rollbook.llm.robust_fit import MinimumCovariance, chi_square_quantile
from rollbook.sources.scratch import materialize

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)
VERDICT_COLUMNS = ("base_failed", "kept", "distance")

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOL_PATTERN = "[#*$%&|<>]"


@dataclass(frozen=True)
class Feature:
    """A statistic transformed to be roughly normal, with a floor on its standard deviation."""

    expression: str
    floor: float


# All features are ratios, so length is not penalized. In a zero-variance cohort, the floors put the
# thresholds near words 40% longer than usual, one symbol per eight words, and 40% duplicate lines.
FEATURES = (
    Feature("ln(word_chars / n_words)", 0.08),
    Feature("sqrt(n_symbols / n_words)", 0.08),
    Feature("asin(sqrt(n_dup_lines / n_lines))", 0.16),
    Feature("asin(sqrt(n_repeat_words / n_words))", 0.25),
)


def add_text_statistics(docs: DataFrame) -> DataFrame:
    """Add ``STATISTIC_COLUMNS`` computed over the full ``text``, replacing any that already exist.

    ``word_chars`` counts code points in words. ``n_lines`` counts lines containing a word, and
    ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words`` counts words
    covered by a five-word window that occurs more than once in the text. All are 0 for null text.
    """
    tokenized_df = (
        pack_into_struct(docs, *STATISTIC_COLUMNS)
        .selectExpr("doc", "coalesce(doc.text, '') AS text")
        .selectExpr(
            "doc",
            f"{split_words('text')} AS words",
            rf"filter(split(text, '\n'), line -> line RLIKE r'{WORD_PATTERN}') AS lines",
            f"bigint(regexp_count(text, '{SYMBOL_PATTERN}')) AS n_symbols",
        )
    )
    coverage_sql = f"transform(repeated, (at, i) -> least({REPEAT_WINDOW}, at - get(repeated, i - 1)))"
    return _with_repeated_windows(tokenized_df).selectExpr(
        "doc.*",
        "bigint(size(words)) AS n_words",
        "bigint(length(concat_ws('', words))) AS word_chars",
        "n_symbols",
        "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
        f"aggregate({coverage_sql}, 0L, (total, n) -> total + n) AS n_repeat_words",
        "bigint(size(lines)) AS n_lines",
    )


def flag_outliers(
    stats_df: DataFrame,
    features: Sequence[Feature] = FEATURES,
    confidence: float = 0.999,
    support: float = 0.6,
    half_weight_size: float = 8,
) -> DataFrame:
    """Add ``VERDICT_COLUMNS`` to rows with ``lang``, ``source`` and ``STATISTIC_COLUMNS``.

    Documents with fewer than ten words or over 20% repeated words are marked ``base_failed``. They
    are rejected, get a null ``distance`` and are excluded from the fit. The rest are kept unless
    their robust Mahalanobis ``distance`` from their cohort exceeds the ``confidence`` quantile for
    a normally distributed cohort.

    A cohort is a (language, source) pair, with null treated as a regular value. Every cohort gets
    its own estimate. Because small samples are unreliable, it is shrunk towards the language
    estimate, which is in turn shrunk towards the corpus estimate. The shrinkage weight is 0.5 at
    ``half_weight_size`` documents and decays smoothly with size.

    Every row gets a verdict, including duplicates and null ids; empty input yields empty output.
    The input is materialized once, so drop the text column first.
    """
    base_failed_sql = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    feature_exprs = {
        f"x{axis}": feature.expression for axis, feature in enumerate(features)
    }
    features_df = materialize(
        pack_into_struct(stats_df, *VERDICT_COLUMNS)
        .select("doc", *[f"doc.{name}" for name in STATISTIC_COLUMNS])
        .selectExpr(
            "doc",
            f"{base_failed_sql} AS base_failed",
            f"xxhash64({null_safe_join_key('doc.lang')}) AS language",
            f"xxhash64(language, {null_safe_join_key('doc.source')}) AS cohort",
            *[
                f"IF(base_failed, NULL, {expr}) AS {name}"
                for name, expr in feature_exprs.items()
            ],
        ),
        "statistics",
    )
    points = features_df.filter("NOT base_failed")
    estimator = MinimumCovariance([feature.floor for feature in features], support)
    fits = _fit_cohorts(
        estimator, points.select("language", "cohort", *feature_exprs), half_weight_size
    )
    threshold = chi_square_quantile(confidence, len(features))
    scored_df = estimator.distances(points, fits).selectExpr(
        "doc",
        "base_failed",
        f"distance <= {threshold} AS kept",
        "sqrt(distance) AS distance",
    )
    failed_df = features_df.filter("base_failed").selectExpr(
        "doc", "base_failed", "false", "NULL"
    )
    return (
        materialize(scored_df, "verdicts")
        .union(failed_df)
        .select("doc.*", *VERDICT_COLUMNS)
    )


def drop_outliers(docs: DataFrame, **options) -> DataFrame:
    """Return the rows of ``docs`` that ``flag_outliers`` keeps, unchanged."""
    keyed_df = pack_into_struct(docs).selectExpr(
        "doc",
        f"{null_safe_join_key('doc.doc_id')} AS id",
        f"xxhash64(doc.text, {null_safe_join_key('doc.lang')}, {null_safe_join_key('doc.source')}) AS content",
    )
    texts_df = keyed_df.select("id", "content", "doc.text", "doc.lang", "doc.source")
    rejected_df = flag_outliers(
        add_text_statistics(texts_df).drop("text"), **options
    ).filter("NOT kept")
    return keyed_df.join(rejected_df, ["id", "content"], "left_anti").select("doc.*")


def _with_repeated_windows(tokenized_df: DataFrame) -> DataFrame:
    """Add ``repeated``: the sorted start offsets of windows that occur more than once in ``words``.

    Only windows with matching hashes are compared as strings, so the result is exact and most
    texts need no sorting. Each sort key packs the hash into its high 32 bits and the offset into
    its low 32 bits, because Spark sorts primitives many times faster than structs.
    """
    window_words_sql = ", ".join(
        ["words[at]", *[f"words[at + {n}]" for n in range(1, REPEAT_WINDOW)]]
    )
    sort_keys_sql = f"""
        IF(size(array_distinct(hashes)) = size(hashes), array(),
           sort_array(transform(hashes, (hashed, at) -> coalesce(hashed & -{2**32}, 0) | at)))"""
    candidates_sql = f"""
        transform(filter(keys, (key, i) -> (key >> 32) = (get(keys, i - 1) >> 32)
                                        OR (key >> 32) = (get(keys, i + 1) >> 32)),
                  key -> int(key & {2**32 - 1}))"""
    windows_sql = f"transform({candidates_sql}, at -> struct(concat_ws(' ', {window_words_sql}) AS text, at AS at))"
    repeated_sql = """
        sort_array(filter(windows, (w, i) -> w.text = get(windows, i - 1).text
                                          OR w.text = get(windows, i + 1).text).at)"""
    return (
        _with_window_hashes(tokenized_df)
        .selectExpr("* EXCEPT (hashes)", f"{sort_keys_sql} AS keys")
        .selectExpr("* EXCEPT (keys)", f"sort_array({windows_sql}) AS windows")
        .selectExpr("* EXCEPT (windows)", f"{repeated_sql} AS repeated")
    )


def _with_window_hashes(tokenized_df: DataFrame) -> DataFrame:
    """Add ``hashes``: one hash per window, computed from its first two and last two words."""
    bigram_hashes_sql = (
        "zip_with(singles, slice(singles, 2, size(words)), (a, b) -> a ^ (b << 1))"
    )
    leading_sql, trailing_sql = (
        f"slice(pairs, {start}, greatest(size(words) - {REPEAT_WINDOW - 1}, 0))"
        for start in (1, REPEAT_WINDOW - 1)
    )
    window_hashes_sql = (
        f"zip_with({leading_sql}, {trailing_sql}, (a, b) -> a ^ (b << 2))"
    )
    return (
        tokenized_df.selectExpr(
            "*", "transform(words, word -> xxhash64(word)) AS singles"
        )
        .selectExpr("* EXCEPT (singles)", f"{bigram_hashes_sql} AS pairs")
        .selectExpr("* EXCEPT (pairs)", f"{window_hashes_sql} AS hashes")
    )


def _fit_cohorts(
    estimator: MinimumCovariance, points: DataFrame, half_weight_size: float
) -> DataFrame:
    """Fit the corpus, language and cohort levels together, then shrink each towards its parent."""
    levels = ["0L", "language", "cohort"]
    explode_levels_sql = f"explode(array({', '.join(levels)})) AS cohort"
    fits = shrunk_fits = estimator.fit(
        points.selectExpr("* EXCEPT (language, cohort)", explode_levels_sql)
    )
    for parent, child in pairwise(levels):
        hierarchy_df = points.selectExpr(
            f"{child} AS cohort", f"{parent} AS parent"
        ).distinct()
        shrunk_fits = estimator.shrink(
            fits.join(hierarchy_df, "cohort"), shrunk_fits, half_weight_size
        )
    return shrunk_fits
