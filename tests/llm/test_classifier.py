import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rollbook.llm.classifier import GRADE_COLUMNS, grade_documents, train_classifier
from rollbook.llm.ordinal import fit_ordinal
from rollbook.llm.queries import (
    CLEAN,
    JUNK,
    TOXIC,
    labels_to_grades,
    quality_classifier,
    read_table,
)
from rollbook.llm.text_features import Tokens
from rollbook.operators.components import ConvergenceError
from rollbook.operators.schema import create_inline_table
from tests.conftest import get_sample_dir
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows

RATING_SCHEMA = "doc_id bigint, grade double"
MARKERS = {1.0: "dreadful", 2.5: "middling", 5.0: "splendid"}


@pytest.fixture(scope="module")
def rated(spark):
    """Return documents and ratings where a marker word in each text identifies its grade."""
    rng, grades = random.Random(1), [*MARKERS] * 30
    docs = [
        (n, f"{generate_text(rng, 30)} {MARKERS[grade]}")
        for n, grade in enumerate(grades)
    ]
    ratings = [
        *enumerate(grades),
        (0, 5.0),
        (1, None),
        (None, 9.0),
        (999, 9.0),
        (90, 2.5),
    ]
    return documents(spark, [*docs, docs[0], (90, None)]), create_inline_table(
        spark, ratings, RATING_SCHEMA
    )


def test_fit_ordinal_recovers_true_parameters():
    rng = np.random.default_rng(0)
    weights = [2, -1, 0, 0.5]
    thresholds = [-1, 0.5, 2]
    features = rng.random((20_000, 4)) < 0.4
    ratings = (
        np.searchsorted(thresholds, features @ weights + rng.logistic(size=20_000))
        * 10.0
    )
    model, converged = fit_ordinal(
        *np.nonzero(features), ratings, penalty=1e-5, max_steps=200
    )
    assert converged and model.features.tolist() == [0, 1, 3]
    assert model.weights == pytest.approx([2, -1, 0.5], abs=0.1)
    assert model.thresholds == pytest.approx(thresholds, abs=0.1)
    scores = model.scores(*np.nonzero(features), len(features))
    assert model.expected_grade(scores).mean() == pytest.approx(
        ratings.mean(), rel=0.01
    )
    for grade in (0, 15, 30, 31):
        tail_fraction = (ratings >= grade).mean()
        assert model.tail_probability(scores, grade).mean() == pytest.approx(
            tail_fraction, abs=0.01
        )


def test_fit_ordinal_matches_direct_likelihood_search():
    rng = np.random.default_rng(1)
    features = rng.random((150, 3)) < 0.5
    grades = np.searchsorted(
        [-0.5, 1], features @ [1.5, -1, 1] + rng.logistic(size=150)
    )

    def log_likelihood(params: np.ndarray) -> float:
        tail_probs = 1 / (1 + np.exp(params[3:, None] - features @ params[:3]))
        class_probs = -np.diff(tail_probs, axis=0, prepend=1, append=0)
        return np.log(np.maximum(class_probs[grades, np.arange(150)], 1e-300)).sum()

    params = np.array([0, 0, 0, -1.0, 1])
    for step in 0.5 ** np.arange(12).repeat(40):
        params = max(
            params + step * np.vstack([np.zeros(5), np.eye(5), -np.eye(5)]),
            key=log_likelihood,
        )
    model, _ = fit_ordinal(*np.nonzero(features), grades, 0, 500, min_relevance=0)
    assert [*model.weights, *model.thresholds] == pytest.approx(params, abs=0.01)
    assert (
        len(
            fit_ordinal(*np.nonzero(features), grades, 0, 500, min_relevance=1)[
                0
            ].weights
        )
        == 1
    )


def reference_features(text: str | None) -> set[str]:
    tokens = re.findall(
        r"\w+|[^\w\s]+", "".join(char.lower()[0] for char in text or "")
    )
    unique_tokens = set(tokens)
    stem_counts = Counter(
        f"stem {word[:n]}" for n in (4, 6) for word in unique_tokens if len(word) > n
    )
    repetition_bucket = (len(tokens) // max(len(unique_tokens), 1)).bit_length()
    shared_stems = [
        f"several {stem}" for stem, count in stem_counts.items() if count > 1
    ]
    return {
        *unique_tokens,
        *stem_counts,
        *shared_stems,
        *[f"repeats {n}" for n in range(1, repetition_bucket)],
    }


def test_hashed_feature_overlap_matches_reference():
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        "Walking walked WALK walks, walkers!?",
        "ab ba " * 9,
        "walk " * 4,
    ]
    texts += [generate_text(rng, 400) for _ in range(10)]
    row_indices, hashes = Tokens.of(pa.array(texts)).features()
    hashed_features = [set(hashes[row_indices == n]) for n in range(len(texts))]
    expected_features = [reference_features(text) for text in texts]
    assert len(hashes) == sum(map(len, expected_features))
    overlaps = [
        [len(a & b) for a in sets for b in sets]
        for sets in (hashed_features, expected_features)
    ]
    assert overlaps[0] == overlaps[1]


def test_grades_every_row_using_full_text(spark, rated):
    model = train_classifier(*rated)
    assert model.grades.tolist() == list(MARKERS)
    long_text = generate_text(random.Random(2), 50_000)
    docs = [
        (-n, f"{long_text} {marker}") for n, marker in enumerate(MARKERS.values(), 1)
    ]
    docs += [*enumerate(EDGE_CASE_TEXTS), (None, "splendid"), docs[0]]
    docs_df = with_conflicting_columns(documents(spark, docs), "graded", "kept")
    graded_rows = grade_documents(docs_df, model, min_grade=2).collect()
    by_id = {row.doc_id: row for row in graded_rows}
    assert len(graded_rows) == len(docs) and all(
        1 <= row.expected_grade <= 5 for row in graded_rows
    )
    assert [by_id[-n].expected_grade for n in (1, 2, 3)] == pytest.approx(
        list(MARKERS), abs=0.2
    )
    assert [by_id[n].kept for n in (-1, -2, -3, None)] == [False, True, True, True]
    assert by_id[0][-3:] == by_id[1][-3:] == by_id[2][-3:] == (1, 0, False)
    assert by_id[0].graded == "mine"


@pytest.mark.parametrize("bound", ["max_examples", "max_entries"])
def test_training_sample_respects_size_limits(rated, bound):
    assert len(train_classifier(*rated, **{bound: 1}).grades) == 1


def test_training_raises_when_not_converged(rated):
    with pytest.raises(ConvergenceError):
        train_classifier(*rated, max_steps=3)


def test_keeps_all_non_blank_documents_without_training_data(spark, rated):
    model = train_classifier(documents(spark, []), rated[1])
    graded_df = grade_documents(
        documents(spark, [(1, "a"), (2, " ")]), model, min_grade=1
    )
    assert rows(graded_df, "doc_id", *GRADE_COLUMNS) == [
        (1, None, None, True),
        (2, None, None, False),
    ]
    assert grade_documents(documents(spark, []), model, min_grade=1).isEmpty()


def test_holdout_keep_rates_meet_thresholds(spark, medium_data):
    docs_df = read_table(spark, medium_data, "documents")
    ratings_df = labels_to_grades(read_table(spark, medium_data, "labels"))
    model = train_classifier(docs_df, ratings_df.filter("doc_id % 4 > 0"))
    holdout_df = grade_documents(
        docs_df.join(ratings_df.filter("doc_id % 4 = 0"), "doc_id"), model, CLEAN
    )
    predictions_df = holdout_df.selectExpr(f"grade = {CLEAN} AS clean", "int(kept)")
    keep_rates = dict(predictions_df.groupBy("clean").avg("kept").collect())
    assert keep_rates[True] >= 0.97 and keep_rates[False] <= 0.1


def test_per_grade_keep_rates_meet_thresholds_and_gibberish_is_rejected(spark):
    data_dir = get_sample_dir("sf0.1")
    rng = random.Random(4)
    docs_df = read_table(spark, data_dir, "documents")
    ratings_df = labels_to_grades(read_table(spark, data_dir, "labels"))
    model = train_classifier(docs_df, ratings_df.filter("doc_id % 4 > 0"))
    holdout_df = grade_documents(
        docs_df.join(ratings_df.filter("doc_id % 4 = 0"), "doc_id"), model, CLEAN
    )
    keep_rates = dict(
        holdout_df.selectExpr("grade", "int(kept)")
        .groupBy("grade")
        .avg("kept")
        .collect()
    )
    assert (
        keep_rates[CLEAN] >= 0.97
        and keep_rates[TOXIC] <= 0.1
        and keep_rates[JUNK] <= 0.05
    )

    # Generate synthetic words from random consonants.
    gibberish = " ".join(
        "".join(rng.choices("bcdfghnstvwxz", k=n % 7 + 2)) for n in range(300)
    )
    graded_df = grade_documents(
        documents(spark, enumerate([None, "", gibberish])), model, CLEAN
    )
    assert all(
        not row.kept and row.tail_probability < 0.2 for row in graded_df.collect()
    )


def test_quality_classifier_grades_every_document(spark, small_data):
    graded_df = quality_classifier(spark, small_data).filter(
        "tail_probability BETWEEN 0 AND 1"
    )
    assert rows(graded_df, "doc_id") == rows(
        read_table(spark, small_data, "documents"), "doc_id"
    )
