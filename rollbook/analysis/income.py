"""Income distribution, inequality and mobility."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.analysis.tables import (
    count_by,
    expand_to_country_and_municipality,
    share_within,
    with_lagged_columns,
)
from rollbook.network.kinship import parent_ties
from rollbook.operators.joins import join_attributes, skew_join
from rollbook.operators.ranking import rank_first
from rollbook.operators.selection import percentile_bucket
from rollbook.plans.study import Study
from rollbook.sources.scratch import materialize
from rollbook.stages.income import known_personal_incomes
from rollbook.years import END_YEAR, FIRST_INCOME_YEAR, STUDY_YEARS, Years


def percentile_histogram(
    spark: SparkSession, data_dir: str, years: Years = STUDY_YEARS
) -> DataFrame:
    """Return the person count and income range per percentile. Counts should be uniform."""
    return (
        Study(spark, data_dir, years)
        .ranked_income.filter("household_income IS NOT NULL")
        .groupBy("year", "household_income_percentile")
        .agg(
            F.expr("count(*) AS people"),
            F.expr("min(household_income) AS min_income"),
            F.expr("max(household_income) AS max_income"),
        )
    )


def compute_inequality_metrics(incomes: DataFrame, by: list[str]) -> DataFrame:
    """Compute the exact mean, median, Gini coefficient and top-decile share per group.

    Expects positive ``income`` values. Once rows are ranked (ties broken by ``label``), all four
    metrics reduce to sums, so no group has to be sorted in a single partition.
    """
    is_median_rank = "rank IN ((ranked + 1) div 2, ranked div 2 + 1)"
    return (
        rank_first(incomes, "income", ["label"], by)
        .groupBy(*by)
        .agg(
            F.expr("count(*) AS people"),
            F.expr("avg(income) AS mean_income"),
            F.expr(f"avg(IF({is_median_rank}, income, NULL)) AS median_income"),
            F.expr(
                """
                IF(min(income) = max(income), 0,
                   sum((2 * rank - ranked - 1) * income) / (count(*) * sum(income))) AS gini"""
            ),
            F.expr("""
                sum(IF(rank > ranked - (ranked + 9) div 10, income, 0)) / sum(income)
                AS top_tenth_share"""),
        )
    )


def income_inequality(
    spark: SparkSession, data_dir: str, years: Years = STUDY_YEARS
) -> DataFrame:
    """Compute municipal and national inequality metrics for positive household incomes."""
    study = Study(spark, data_dir, years)
    people = join_attributes(
        study.shared_income.filter("household_income > 0"), [study.homes]
    )
    incomes = people.selectExpr(
        "year", "label", "gemeente_code", "household_income AS income"
    )
    return compute_inequality_metrics(
        expand_to_country_and_municipality(incomes), ["year", "area_code"]
    )


def income_mobility(
    spark: SparkSession, data_dir: str, years: Years = STUDY_YEARS, horizon: int = 5
) -> DataFrame:
    """Compute the household income decile transition matrix over ``horizon`` years."""
    deciles = (
        Study(spark, data_dir, years)
        .ranked_income.filter("household_income IS NOT NULL")
        .selectExpr(
            "year", "id", "int(ceil(household_income_percentile / 10)) AS decile"
        )
    )
    transitions = with_lagged_columns(
        deciles, "id", ["decile"], years_back=horizon
    ).selectExpr(
        f"year - {horizon} AS year",
        "earlier_decile AS from_decile",
        "decile AS to_decile",
    )
    counts = count_by(transitions, transitions.columns)
    return counts.withColumn("share", share_within("people", "year", "from_decile"))


def parent_child_income(
    spark: SparkSession,
    data_dir: str,
    child_year: int = END_YEAR,
    parent_year: int = FIRST_INCOME_YEAR,
    cohorts: tuple[int, int] = (1970, 1995),
) -> DataFrame:
    """Cross-tabulate adult children's income quintiles against their parents' earlier quintiles.

    Both quintiles are computed within the child's birth cohort.
    """
    study = Study(spark, data_dir, [child_year])
    incomes = known_personal_incomes(study.register("personal_incomes"))
    parent_incomes = incomes.filter(f"year = {parent_year}").selectExpr(
        "label AS parent", "income"
    )
    mean_parent_incomes = (
        skew_join(
            parent_ties(study.register("network_ties")), parent_incomes, ["parent"]
        )
        .groupBy("label")
        .agg(F.expr("avg(income) AS parental_income"))
    )
    # Unpivot child and parent incomes so a single ranking handles both as separate groups.
    stacked_incomes = materialize(
        study.residents.filter(F.col("birth_year").between(*cohorts))
        .join(incomes.filter(f"year = {child_year}"), ["year", "label"])
        .join(mean_parent_incomes, "label")
        .selectExpr(
            "label",
            "birth_year",
            "stack(2, true, income, false, parental_income) AS (is_child, income)",
        ),
        "incomes",
    )
    quintiles = (
        percentile_bucket(
            stacked_incomes,
            "income",
            ["label"],
            ["is_child", "birth_year"],
            "quintile",
            buckets=5,
        )
        .groupBy("label")
        .agg(
            F.expr("int(max(IF(is_child, NULL, quintile))) AS parent_quintile"),
            F.expr("int(max(IF(is_child, quintile, NULL))) AS child_quintile"),
        )
    )
    counts = count_by(quintiles, ["parent_quintile", "child_quintile"])
    return counts.withColumn("share", share_within("people", "parent_quintile"))
