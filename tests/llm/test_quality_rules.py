import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from rollbook.llm.quality_rules import (
    STATISTIC_COLUMNS,
    drop_outliers,
    flag_outliers,
    add_text_statistics,
)
from rollbook.llm.queries import quality_rules, read_table
from rollbook.llm.robust_fit import MinimumCovariance, chi_square_quantile
from rollbook.operators.components import ConvergenceError
from rollbook.operators.schema import create_inline_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import rows


def reference_statistics(text: str | None) -> tuple:
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(doc_words[i : i + 5]) for i in range(len(doc_words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(doc_words),
        sum(map(len, doc_words)),
        n_symbols,
        n_duplicate_lines,
        len(repeated_positions),
        len(lines),
    )


@pytest.fixture(scope="module")
def contaminated(spark):
    """Return correlated 2D points, with 25% in an outlier cluster that violates the correlation."""
    rng = np.random.default_rng(0)
    inliers = rng.multivariate_normal([0, 0], [[1, 0.95], [0.95, 1]], 900)
    points = np.vstack([inliers, rng.normal([1, -1], 0.05, (300, 2))])
    records = [(n, 1, *point) for n, point in enumerate(points.tolist())]
    return points, create_inline_table(
        spark, records, "id int, cohort bigint, x0 double, x1 double"
    )


def test_text_statistics_match_reference(spark):
    rng = random.Random(1)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "#\n", " \n"], k=n)) for n in range(0, 120, 3)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        "a a a a a",
        "a a a a a a",
        generate_text(rng, 40_000),
    ]
    stats_df = add_text_statistics(
        with_conflicting_columns(documents(spark, enumerate(texts)), "words", "N_WORDS")
    )
    expected = [
        (n, *reference_statistics(text), "mine") for n, text in enumerate(texts)
    ]
    assert rows(stats_df, "doc_id", *STATISTIC_COLUMNS, "words") == expected


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark):
    """Both documents have collisions: a middle word is not hashed, and about ten pairs in the long text collide by chance."""
    docs_df = documents(
        spark, [(1, "a b c d e a b X d e"), (2, " ".join(map(str, range(300_000))))]
    )
    assert rows(add_text_statistics(docs_df), "n_words", "n_repeat_words") == [
        (10, 0),
        (300_000, 0),
    ]


def test_chi_square_quantiles_match_tabulated_values():
    actual = [
        chi_square_quantile(p, dof) for p, dof in [(0.975, 2), (0.999, 4), (0.5, 5)]
    ]
    assert actual == pytest.approx([7.378, 18.467, 4.351], abs=1e-3)


def test_robust_fit_detects_masked_outliers(contaminated):
    points, points_df = contaminated
    threshold = chi_square_quantile(0.999, 2)
    centred = points - points.mean(axis=0)
    classical_distances = (centred @ np.linalg.inv(np.cov(points.T)) * centred).sum(
        axis=1
    )
    assert classical_distances[900:].max() < threshold

    estimator = MinimumCovariance([0.01, 0.01])
    fits_df = estimator.fit(points_df)
    robust_distances = np.array(
        rows(estimator.distances(points_df, fits_df), "id", "distance")
    )[:, 1]
    assert (
        robust_distances[900:].min() > threshold
        and (robust_distances[:900] > threshold).mean() < 0.01
    )
    fit = fits_df.first()
    cholesky_factor = np.array([[fit.l0_0, 0], [fit.l1_0, fit.l1_1]])
    assert cholesky_factor @ cholesky_factor.T == pytest.approx(
        np.cov(points[:900].T), abs=0.1
    )
    whitened = np.linalg.solve(cholesky_factor, (points - [fit.m0, fit.m1]).T)
    assert robust_distances == pytest.approx((whitened**2).sum(axis=0))


def test_min_determinant_subset_approximates_brute_force(spark):
    rng = np.random.default_rng(3)
    std_floors = [0.1, 0.1]
    cohorts = [
        np.vstack(
            [
                rng.normal(0, 1, (n_inliers, 2)),
                rng.normal(0, 15, (10 - n_inliers, 2)) + shift,
            ]
        )
        for n_inliers, shift in [(7, 0)] * 20 + [(6, 40)] * 10
    ]
    points = [
        (n, *point) for n, cohort in enumerate(cohorts) for point in cohort.tolist()
    ]
    points_df = create_inline_table(
        spark, points, "cohort bigint, x0 double, x1 double"
    )
    actual = rows(
        MinimumCovariance(std_floors).tightest_subsets(points_df), "cohort", "m0", "m1"
    )

    def covariance_determinant(subset: np.ndarray) -> float:
        return np.linalg.det(np.cov(subset.T, bias=True) + np.diag(std_floors) ** 2)

    ranks = []
    for cohort, (_, *mean) in zip(cohorts, actual, strict=True):
        subsets = sorted(
            map(np.array, combinations(cohort, 6)), key=covariance_determinant
        )
        ranks.append(
            np.argmin([np.abs(subset.mean(axis=0) - mean).max() for subset in subsets])
        )
    # Concentration steps are a local search. They find the best of the 210 subsets when there is a
    # clear optimum, but may converge to the second or third best when seven have similar determinants.
    assert ranks[20:] == [0] * 10 and ranks[:20].count(0) >= 12 and max(ranks) < 3


def test_fit_raises_when_not_converged(contaminated):
    with pytest.raises(ConvergenceError):
        MinimumCovariance([0.01, 0.01]).fit(contaminated[1], max_steps=1)


def test_detects_outliers_per_cohort(spark):
    rng = random.Random(2)

    def generate_long_word_text() -> str:
        return " ".join(word * 3 for word in words(generate_text(rng, 80)))

    duplicate_doc = (300, generate_text(rng, 50), "en", "web")
    clean_docs = [
        *[(n, generate_text(rng, 80), "en", "web") for n in range(40)],
        *[(n, generate_long_word_text(), "en", None) for n in range(100, 140)],
        *[(n, generate_text(rng, 80), None, f"site {n}") for n in range(200, 210)],
        *[duplicate_doc, duplicate_doc, (None, generate_text(rng, 50), "en", "web")],
        (301, generate_text(rng, 30_000), "en", "web"),
    ]
    low_quality_docs = [
        (400, generate_long_word_text(), "en", "web"),
        (401, generate_text(rng, 80), "en", None),
        (402, generate_text(rng, 80).replace(" ", " | "), None, "site 402"),
        (None, "buy now " * 50, "en", "web"),
        (300, "too short", "en", "web"),
        (404, None, None, None),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, clean_docs + low_quality_docs),
        "kept",
        "id",
        "cohort",
        "n_words",
    )
    filtered_df = drop_outliers(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert Counter(row[:4] for row in filtered_df.collect()) == Counter(clean_docs)


def test_outlier_distance_decreases_as_atypical_source_grows(spark):
    rng = random.Random(4)
    sizes = [1, 4, 8, 16, 29, 30, 31, 120]
    docs = [(None, generate_text(rng, 80), "en", "web") for _ in range(900)]
    for size in sizes:
        texts = (
            " ".join(word * 3 for word in words(generate_text(rng, 80)))
            for _ in range(size)
        )
        docs += [(size, text, "en", f"long words {size}") for text in texts]
    flagged_df = flag_outliers(
        add_text_statistics(documents(spark, docs)).drop("text")
    ).dropna()
    grouped_by_size = flagged_df.selectExpr("doc_id", "int(kept)", "distance").groupBy(
        "doc_id"
    )
    _, keep_rates, distances = zip(*rows(grouped_by_size.avg("kept", "distance")))
    assert keep_rates[:2] == (0, 0) and keep_rates[4:] == (1, 1, 1, 1)
    assert list(distances[:5]) == sorted(distances[:5], reverse=True)
    assert distances[4:7] == pytest.approx([distances[5]] * 3, abs=0.15)


def test_base_rule_thresholds_are_exact_and_duplicates_are_kept(spark):
    unique_words = [f"w{n:03}" for n in range(40)]
    repeated_words = ["aaaa"] * 10
    texts = [
        unique_words[:9],
        unique_words[:10],
        unique_words[:10],
        unique_words + repeated_words,
        unique_words[:39] + repeated_words,
    ]
    docs_df = documents(spark, [(n, " ".join(text)) for n, text in enumerate(texts)])
    actual = rows(
        flag_outliers(add_text_statistics(docs_df)), "doc_id", "base_failed", "kept"
    )
    expected_failures = [True, False, False, False, True]
    assert actual == [
        (n, failed, not failed) for n, failed in enumerate(expected_failures)
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_outliers(documents(spark, [])).isEmpty()


def test_quality_flags_agree_with_labels(spark, medium_data):
    flagged_df = quality_rules(spark, medium_data).filter("NOT base_failed")
    labelled_df = flagged_df.join(read_table(spark, medium_data, "labels"), "doc_id")
    predictions_df = labelled_df.selectExpr("quality", "int(kept)")
    keep_rates = dict(predictions_df.groupBy("quality").avg("kept").collect())
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.1
