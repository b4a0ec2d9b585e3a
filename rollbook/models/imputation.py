"""Imputation of missing values in the education and household income registers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.analysis.education import ADULT_AGE
from rollbook.models.classifier import predict_probabilities
from rollbook.operators.joins import join_attributes, skew_join
from rollbook.plans.study import Study
from rollbook.plans.workspace import Workspace, resolve_work_dir
from rollbook.sources.scratch import materialize
from rollbook.stages.households import HOUSEHOLD_KEYS, aggregate_households
from rollbook.stages.income import clean_personal_incomes, known_personal_incomes
from rollbook.years import STUDY_YEARS, Years

LEVELS = ("1", "2", "3")
EDUCATION_INPUTS = {
    "year": "year",
    "cohort": "birth_year div 10",
    "gender": "gender",
    "generation": "migrant_generation",
    "situation": "socioeconomic_situation",
    # Interaction feature: an income percentile means different things for pensioners and employees.
    "income": "concat(socioeconomic_situation, ':', individual_income_percentile div 5)",
}

# Imputation classes, finest first. A class with too few training rows falls back to a coarser one.
HOUSEHOLD_CLASSES = [["size_class", "is_retired", "year"], ["size_class"], []]
MIN_EXAMPLES = 20
# Decimal places kept on the log scale before computing a median; rounding error is within 0.05%.
LOG_DECIMALS = 3
RETIREMENT_AGE = 65


def train_test_split_sql(target_col: str, key_col: str) -> str:
    """Build the SQL for ``split``. The 20% of keys held out is stable across years and runs."""
    return f"""CASE WHEN {target_col} IS NULL THEN 'impute' WHEN {key_col} % 5 = 0 THEN 'test'
                    ELSE 'train' END AS split"""


def predict_education(adults: DataFrame) -> DataFrame:
    """Add the most probable ``predicted_level``, using a model fitted on the 'train' split."""
    scored = predict_probabilities(
        adults.filter("split = 'train'"),
        adults,
        EDUCATION_INPUTS,
        target="int(known_level) - 1",
        classes=len(LEVELS),
    )
    argmax_sql = "string(array_position(probabilities, array_max(probabilities)))"
    return scored.selectExpr(*adults.columns, f"{argmax_sql} AS predicted_level")


def education_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the test accuracy of the model and of a majority-class baseline."""
    return (
        predictions.filter("known_level IS NOT NULL")
        .groupBy("known_level")
        .agg(
            F.expr("count_if(split = 'train') AS train"),
            F.expr("count_if(split = 'test') AS test"),
            F.expr(
                "count_if(split = 'test' AND predicted_level = known_level) AS right"
            ),
        )
        .agg(
            F.expr("coalesce(sum(test), 0) AS test_rows"),
            F.expr("try_divide(sum(right), sum(test)) AS accuracy"),
            F.expr("try_divide(max_by(test, train), sum(test)) AS baseline_accuracy"),
        )
    )


def impute_education_level(
    spark: SparkSession,
    data_dir: str,
    years: Years = STUDY_YEARS,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict each adult's education level from demographics and income, and report accuracy."""
    study = Study(spark, data_dir, years)
    known_education = study.education.filter(F.col("educ_level").isin(*LEVELS))
    adults = join_attributes(
        study.residents.filter(f"year - birth_year >= {ADULT_AGE}"),
        [
            known_education.selectExpr("year", "label", "educ_level AS known_level"),
            clean_personal_incomes(study.yearly("personal_incomes")),
        ],
    ).selectExpr("*", train_test_split_sql("known_level", "label"))
    predictions = predict_education(materialize(adults, "adults")).select(
        "year", "label", "split", "known_level", "predicted_level"
    )
    predictions = materialize(predictions, "predictions")
    workspace = Workspace(spark, resolve_work_dir(spark, output_dir))
    workspace.report("education_imputation", education_accuracy(predictions))
    return predictions


def predict_household_income(
    households: DataFrame,
    min_examples: int = MIN_EXAMPLES,
    log_decimals: int = LOG_DECIMALS,
) -> DataFrame:
    """Add ``predicted_income`` using ratio imputation fitted on the 'train' split.

    The estimate is ``pooled_income``, standardised by the square root of household size, times the
    median ratio of ``known_income`` to standardised income in the household's imputation class.
    Households without positive pooled income get the median income of their class. Medians are
    robust to the long upper tail and to households that the data provider defines differently.

    A class with fewer than ``min_examples`` training rows falls back to a coarser one. Median
    inputs are rounded to ``log_decimals`` decimal places on a log scale to limit their cardinality.
    """
    enriched = households.selectExpr(
        "*",
        "least(size, 5) AS size_class",
        f"coalesce(youngest >= {RETIREMENT_AGE}, false) AS is_retired",
        "IF(pooled_income > 0, pooled_income / sqrt(size), NULL) AS standardised",
        "coalesce(pooled_income > 0, false) AS has_income",
    )
    factor_sql = _round_log_scale(
        "IF(has_income, known_income / standardised, known_income)", log_decimals
    )
    factor_counts = materialize(
        enriched.filter("split = 'train' AND known_income > double('-inf')")
        .groupBy("has_income", *HOUSEHOLD_CLASSES[0], F.expr(f"{factor_sql} AS factor"))
        .count(),
        "examples",
    )
    for level, group_cols in enumerate(HOUSEHOLD_CLASSES):
        medians = (
            factor_counts.groupBy("has_income", *group_cols)
            .agg(
                F.expr(f"percentile(factor, 0.5, count) AS factor_{level}"),
                F.expr("sum(count) AS n"),
            )
            .filter(f"n >= {min_examples if group_cols else 1}")
        )
        enriched = skew_join(
            enriched, medians.drop("n"), ["has_income", *group_cols], "left"
        )
    factor_cols_sql = ", ".join(
        f"factor_{level}" for level in range(len(HOUSEHOLD_CLASSES))
    )
    estimate_sql = (
        f"coalesce({factor_cols_sql}, int(has_income)) * coalesce(standardised, 1)"
    )
    return enriched.selectExpr(
        *households.columns, f"{estimate_sql} AS predicted_income"
    )


def income_error(predictions: DataFrame, log_decimals: int = LOG_DECIMALS) -> DataFrame:
    """Return one row with the median absolute test error of the model and of a baseline.

    The baseline always predicts the median training income.
    """

    def approx_median(amount_sql: str) -> Column:
        return F.expr(f"median({_round_log_scale(amount_sql, log_decimals)})")

    train_median = (
        predictions.filter("split = 'train'")
        .agg(approx_median("known_income"))
        .scalar()
    )
    return (
        predictions.filter("split = 'test'")
        .withColumn("typical", train_median)
        .agg(
            F.expr("count(*) AS test_rows"),
            approx_median("abs(predicted_income - known_income)").alias("median_error"),
            approx_median("abs(typical - known_income)").alias("baseline_median_error"),
        )
    )


def impute_household_income(
    spark: SparkSession,
    data_dir: str,
    years: Years = STUDY_YEARS,
    output_dir: str | None = None,
    min_examples: int = MIN_EXAMPLES,
    log_decimals: int = LOG_DECIMALS,
) -> DataFrame:
    """Impute income for households with no earner from single-earner ones, and report the error.

    See ``predict_household_income`` for ``min_examples`` and ``log_decimals``.
    """
    study = Study(spark, data_dir, years)
    members = join_attributes(
        study.earning_members,
        [
            study.person_records,
            known_personal_incomes(study.yearly("personal_incomes")),
        ],
    )
    households = (
        aggregate_households(
            members,
            F.expr("sum(income) AS pooled_income"),
            F.expr("min(year - birth_year) AS youngest"),
        )
        .filter("earners <= 1 AND household_income IS NOT NULL")
        .withColumn("known_income", F.expr("IF(earners = 1, household_income, NULL)"))
        .selectExpr(
            *HOUSEHOLD_KEYS,
            "size",
            "pooled_income",
            "youngest",
            "known_income",
            train_test_split_sql("known_income", "household"),
        )
    )
    households = materialize(households, "households")
    predictions = predict_household_income(
        households, min_examples, log_decimals
    ).select(*HOUSEHOLD_KEYS, "split", "known_income", "predicted_income")
    workspace = Workspace(spark, resolve_work_dir(spark, output_dir))
    workspace.report("income_imputation", income_error(predictions, log_decimals))
    return predictions


def _round_log_scale(amount_sql: str, log_decimals: int) -> str:
    return f"sinh(round(asinh({amount_sql}), {log_decimals}))"
