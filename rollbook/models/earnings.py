"""Per-year regression of personal income on age, gender and education."""

from collections.abc import Mapping
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.joins import join_attributes
from rollbook.operators.schema import create_inline_table
from rollbook.plans.study import Study
from rollbook.stages.income import known_personal_incomes
from rollbook.years import STUDY_YEARS, Years, income_years

# Maps each regression term to an integer SQL expression and its scaling divisor.
TERMS = {
    "intercept": ("1", 1),
    "age": ("age - 45", 10),
    "age_squared": ("(age - 45) * (age - 45)", 100),
    "gender_2": ("int(gender = 2)", 1),
    "level_2": ("int(educ_level = '2')", 1),
    "level_3": ("int(educ_level = '3')", 1),
}


def fit_wls_by_year(
    observations: DataFrame,
    terms: Mapping[str, tuple[str, int]],
    outcome: str,
    weight: str,
) -> DataFrame:
    """Fit weighted least squares per year; return ``year``, ``term``, ``coefficient``, ``people``.

    A single aggregation computes the normal equations for all years, a few dozen sums each.
    Invertibility is checked with exact arithmetic on the unweighted integer Gram matrix. Years
    without a unique solution are omitted.
    """
    regressors = [f"bigint({sql})" for sql, _ in terms.values()]
    products = [f"{a} * {b}" for a in regressors for b in regressors]
    yearly_sums = observations.groupBy("year").agg(
        F.expr("count(*)"),
        F.expr(f"array({', '.join(f'sum({product})' for product in products)})"),
        F.expr(
            f"array({', '.join(f'sum({weight} * ({product}))' for product in products)})"
        ),
        F.expr(
            f"array({', '.join(f'sum({weight} * {x} * {outcome})' for x in regressors)})"
        ),
    )
    shape, rows = (len(terms), len(terms)), []
    for (
        year,
        sample_size,
        unweighted_gram,
        weighted_gram,
        moments,
    ) in yearly_sums.collect():
        if _is_invertible(
            np.reshape([Fraction(total) for total in unweighted_gram], shape)
        ):
            coefficients = np.linalg.solve(np.reshape(weighted_gram, shape), moments)
            for (term, (_, divisor)), coefficient in zip(terms.items(), coefficients):
                rows.append((year, term, float(coefficient * divisor), sample_size))
    schema = "year int, term string, coefficient double, people bigint"
    return create_inline_table(observations.sparkSession, rows, schema)


def earnings_regression(
    spark: SparkSession, data_dir: str, years: Years = STUDY_YEARS
) -> DataFrame:
    """Regress log income on ``TERMS`` for residents aged 25-64, weighted by ``educ_weight``."""
    study = Study(spark, data_dir, income_years(years))
    incomes = known_personal_incomes(study.yearly("personal_incomes"))
    observations = (
        join_attributes(study.residents, [incomes, study.education])
        .selectExpr("*", "year - birth_year AS age")
        .filter("age BETWEEN 25 AND 64 AND gender IN (1, 2) AND income > 0")
        .filter("educ_level IN ('1', '2', '3') AND educ_weight > 0")
    )
    return fit_wls_by_year(
        observations, TERMS, outcome="ln(income)", weight="educ_weight"
    )


def _is_invertible(gram: np.ndarray) -> bool:
    """Check a Gram matrix by exact Gaussian elimination; a zero pivot implies linear dependence."""
    while len(gram) and gram[0, 0]:
        gram = gram[1:, 1:] - np.outer(gram[1:, 0], gram[0, 1:]) / gram[0, 0]
    return len(gram) == 0
