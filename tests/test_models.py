"""Test the models on held-out data and against reference calculations."""

import json
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollbook.models.classifier import predict_probabilities
from rollbook.models.earnings import TERMS, earnings_regression, fit_wls_by_year
from rollbook.models.imputation import (
    impute_education_level,
    impute_household_income,
    predict_education,
    predict_household_income,
)
from rollbook.models.moves import address_history, move_propensity
from rollbook.models.typology import MEASURES, assign_clusters, neighbourhood_typology
from rollbook.operators.components import ConvergenceError
from rollbook.operators.schema import create_inline_table
from tests.support import query, rows


def report(folder, name: str) -> list[dict]:
    return json.loads((folder / "reports" / f"{name}.json").read_text())


def test_education_imputation_beats_majority_class_baseline(
    spark, medium_data, tmp_path
):
    actual = rows(impute_education_level(spark, medium_data, output_dir=str(tmp_path)))
    sql = """
        SELECT year, label,
               CASE WHEN educ_level IS NULL THEN 'impute' WHEN label % 5 = 0 THEN 'test'
                    ELSE 'train' END,
               educ_level
        FROM base_nodes
        LEFT JOIN (SELECT * FROM education_nodes WHERE educ_level IN ('1', '2', '3'))
            USING (year, label)
        WHERE active AND year - birth_year >= 25 ORDER BY ALL"""
    assert [row[:4] for row in actual] == query(medium_data, sql)
    assert {row[4] for row in actual} == {"1", "2", "3"}
    ((majority_class, _),) = Counter(
        row[3] for row in actual if row[2] == "train"
    ).most_common(1)
    y_true, y_pred = np.array([row[3:] for row in actual if row[2] == "test"]).T
    accuracy = np.mean(y_true == y_pred)
    baseline = np.mean(y_true == majority_class)
    assert accuracy >= baseline + 0.05
    assert report(tmp_path, "education_imputation") == [
        {"test_rows": len(y_true), "accuracy": accuracy, "baseline_accuracy": baseline}
    ]


def test_held_out_education_levels_do_not_leak_into_predictions(spark):
    rng = random.Random(6)
    records = [
        (
            2015,
            1970,
            1,
            None,
            11,
            percentile,
            rng.choice(["train", "test"]),
            str(1 + percentile // 34),
        )
        for percentile in rng.choices(range(1, 101), k=300)
    ]
    schema = """year int, birth_year int, gender int, migrant_generation int,
        socioeconomic_situation int, individual_income_percentile int, split string,
        known_level string"""
    adults_df = create_inline_table(spark, records, schema)
    altered_df = adults_df.withColumn(
        "known_level", F.expr("IF(split = 'test', '1', known_level)")
    )
    expected, actual = (
        rows(predict_education(df).drop("known_level"))
        for df in (adults_df, altered_df)
    )
    assert expected == actual


@pytest.mark.parametrize(
    "targets, likeliest",
    [([], 1 / 3), ([2, 2], 1.0), ([0, 2, 2, 2], pytest.approx(0.75, abs=0.01))],
)
def test_predicts_probabilities_with_little_or_no_training_data(
    spark, targets, likeliest
):
    train_df = create_inline_table(
        spark, [("a", target) for target in targets], "x string, y int"
    )
    test_df = create_inline_table(spark, [("a",), ("unseen",), (None,)], "x string")
    for row in predict_probabilities(
        train_df, test_df, {"x": "x"}, "y", classes=3
    ).collect():
        assert (
            sum(row.probabilities) == pytest.approx(1)
            and row.probabilities[2] == likeliest
        )


def test_household_income_imputation_beats_median_baseline(
    spark, medium_data, tmp_path
):
    actual = rows(impute_household_income(spark, medium_data, output_dir=str(tmp_path)))
    sql = """
        SELECT year, household,
               CASE WHEN earners = 0 THEN 'impute' WHEN household % 5 = 0 THEN 'test'
                    ELSE 'train' END,
               CASE WHEN earners = 1 THEN household_income END
        FROM household_rollup WHERE earners <= 1 AND household_income IS NOT NULL ORDER BY ALL"""
    assert [row[:4] for row in actual] == query(medium_data, sql)
    assert np.isfinite([row[4] for row in actual]).all()
    train_median = np.median([row[3] for row in actual if row[2] == "train"])
    y_true, y_pred = np.array([row[3:] for row in actual if row[2] == "test"]).T
    median_error = np.median(abs(y_true - y_pred))
    baseline = np.median(abs(y_true - train_median))
    assert median_error <= 0.6 * baseline
    assert report(tmp_path, "income_imputation")[0] == pytest.approx(
        {
            "test_rows": len(y_true),
            "median_error": median_error,
            "baseline_median_error": baseline,
        },
        rel=0.01,
    )


def test_household_income_model_fits_on_training_split_only(spark):
    records = [
        (2015, 4, 200.0, 30, 50.0, "train"),
        (2015, 1, None, 30, 700.0, "train"),
        (2015, 1, 1000.0, None, 9e6, "test"),
        (2016, 2, -5.0, 70, None, "impute"),
    ]
    schema = """year int, size int, pooled_income double, youngest int, known_income double,
        split string"""
    predictions_df = predict_household_income(
        create_inline_table(spark, records, schema)
    )
    actual = dict(
        rows(predictions_df.filter("split <> 'train'"), "split", "predicted_income")
    )
    assert actual == pytest.approx({"test": 500, "impute": 700}, rel=0.002)


def test_uses_group_median_when_group_reaches_min_examples(spark):
    records = [(2015, 1, None, 30, 100.0, "train")] * 5 + [
        (2015, 4, None, 70, 900.0, "train")
    ] * 2
    schema = """year int, size int, pooled_income double, youngest int, known_income double,
        split string"""
    households_df = create_inline_table(
        spark, [*records, (2015, 4, None, 70, None, "impute")], schema
    )
    prediction_dfs = [
        predict_household_income(households_df, min_examples) for min_examples in (2, 3)
    ]
    actual = [
        df.filter("split = 'impute'").first().predicted_income for df in prediction_dfs
    ]
    assert actual == pytest.approx([900, 100], rel=0.002)


@pytest.mark.parametrize("data", ["awkward_data", "medium_data"])
def test_earnings_coefficients_match_numpy_least_squares(spark, request, data):
    data = request.getfixturevalue(data)
    sql = """
        SELECT year, educ_weight, ln(income), 1, (year - birth_year - 45) / 10 AS age, age * age,
               gender = 2, educ_level = '2', educ_level = '3'
        FROM base_nodes JOIN known_personal_incomes USING (year, label)
        JOIN education_nodes USING (year, label)
        WHERE active AND year >= 2011 AND year - birth_year BETWEEN 25 AND 64 AND gender IN (1, 2)
          AND income > 0 AND educ_level IN ('1', '2', '3') AND educ_weight > 0"""
    observations = np.array(query(data, sql), float).reshape(-1, 9)
    expected = {}
    for year in np.unique(observations[:, 0]):
        year_rows = observations[observations[:, 0] == year]
        weighted = year_rows[:, 2:] * np.sqrt(year_rows[:, 1:2])
        coefficients, _, rank, _ = np.linalg.lstsq(
            weighted[:, 1:], weighted[:, 0], rcond=1e-10
        )
        if rank == len(TERMS):
            expected |= {
                (year, term, len(year_rows)): value
                for term, value in zip(TERMS, coefficients)
            }
    actual = earnings_regression(spark, data).collect()
    assert {(r.year, r.term, r.people): r.coefficient for r in actual} == pytest.approx(
        expected
    )


def test_wls_skips_year_with_collinear_terms(spark):
    records = [(1, x, 3 * x, 1.0) for x in range(5)] + [
        (2, x, x * x, 0.2 * x) for x in range(5)
    ]
    observations_df = create_inline_table(
        spark, records, "year int, a int, b int, y double"
    )
    coefficients_df = fit_wls_by_year(
        observations_df, {"a": ("a", 10), "b": ("b", 1)}, "y", "0.1D"
    )
    assert rows(coefficients_df) == [
        (2, "a", pytest.approx(2), 5),
        (2, "b", pytest.approx(0), 5),
    ]


def test_move_propensity_generalises_to_later_years(spark, medium_data, tmp_path):
    actual = rows(move_propensity(spark, medium_data, output_dir=str(tmp_path)))
    sql = "SELECT year - 1, label, moved FROM address_pairs WHERE year > 2021 ORDER BY ALL"
    assert [row[:3] for row in actual] == query(medium_data, sql)
    moved = np.array([row[2] for row in actual])
    probabilities = np.array([row[3] for row in actual])
    auc = (
        np.sign(probabilities[moved][:, None] - probabilities[~moved]).mean() + 1
    ) / 2
    assert auc >= 0.63 and abs(probabilities.mean() - moved.mean()) <= 0.04
    assert report(tmp_path, "move_propensity")[0]["auc"] == pytest.approx(auc, abs=1e-3)


def test_address_history_excludes_future_spells(spark):
    records = [
        (1, "20050301", "W"),
        (1, "20120301", "B"),
        (1, "20150102", "W"),
        (1, "2014", "W"),
    ]
    spells_df = create_inline_table(
        spark, records, "label bigint, valid_from string, address_role string"
    )
    assert rows(address_history(spells_df, [2015])) == [(2015, 1, 3, 1, True)]


def test_neighbourhood_clusters_are_compact(spark, medium_data, tmp_path):
    actual = rows(neighbourhood_typology(spark, medium_data, output_dir=str(tmp_path)))
    sql = f"SELECT year, buurt_code, {', '.join(MEASURES)} FROM neighbourhood_profile"
    profiles = sorted(row for row in query(medium_data, sql) if None not in row)
    assert [row[:2] for row in actual] == [row[:2] for row in profiles]
    features = np.array([row[2:] for row in profiles])
    clusters = np.array([row[2] for row in actual])
    scaled = (features - features.mean(0)) / features.std(0)
    centroids = np.array(
        [scaled[clusters == cluster_id].mean(0) for cluster_id in range(5)]
    )
    squared_distances = ((scaled[:, None] - centroids) ** 2).sum(2)
    assert np.mean(squared_distances.argmin(1) == clusters) >= 0.95
    assert (
        squared_distances[np.arange(len(clusters)), clusters].sum()
        <= 0.65 * (scaled**2).sum()
    )
    first_cluster = report(tmp_path, "neighbourhood_types")[0]
    assert [first_cluster[name] for name in MEASURES] == pytest.approx(
        features[clusters == 0].mean(0)
    )


def test_clustering_handles_constant_feature_and_few_points(spark):
    points = [(0.1, 1.0), (0.1, 1.0), (0.1, 9.0), (None, 2.0)]
    clustered_df = assign_clusters(
        create_inline_table(spark, points, "a double, b double"), ["a", "b"]
    )
    low, low_duplicate, high = rows(clustered_df.selectExpr("int(b)", "area_type"))
    assert low == low_duplicate and low[1] != high[1]


def test_raises_convergence_error_when_max_steps_is_reached(spark):
    df = spark.range(60).selectExpr(
        "id % 7 AS x", "int(id % 7 > 2) AS y", "double(id) AS z"
    )
    with pytest.raises(ConvergenceError):
        predict_probabilities(df, df, {"x": "x"}, "y", classes=2, max_steps=1)
    with pytest.raises(ConvergenceError):
        assign_clusters(df, ["z"], max_steps=1)
