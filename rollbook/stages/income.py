"""Household income, its percentile rank, and personal income per person and year."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.numbers import nan_to_null
from rollbook.operators.joins import join_attributes, skew_join
from rollbook.operators.schema import mask_inactive
from rollbook.operators.selection import percentile_bucket
from rollbook.sources.scratch import materialize
from rollbook.stages.base import build_roster
from rollbook.stages.households import (
    HOUSEHOLD_KEYS,
    NO_EARNER_INCOME,
    UNKNOWN_INCOME_THRESHOLD,
    aggregate_households,
    with_household,
)
from rollbook.years import Years, contains_year_sql

INCOME_SCHEMA = """
    label bigint, household_income double, household_income_percentile bigint,
    individual_income_gross double, individual_income_percentile int,
    socioeconomic_situation int"""


def assign_household_income(
    person_activity: DataFrame,
    households: DataFrame,
    earners: DataFrame,
    years: Years,
    no_earner_income: float | None = NO_EARNER_INCOME,
    count_earners: bool = False,
) -> DataFrame:
    """Build the roster with ``household`` and, for active people, ``household_income``.

    Households without an active earner get ``no_earner_income``. The default sentinel is ranked
    like any other income; pass ``None`` to exclude these households from the percentiles.
    ``count_earners`` adds the number of ``earners`` in each person's household.
    """
    active_earners = earners.join(person_activity, "label").filter(
        contains_year_sql("active_years")
    )
    incomes = aggregate_households(with_household(active_earners, households)).select(
        *HOUSEHOLD_KEYS, "earners", "household_income"
    )
    roster = build_roster(person_activity, years)
    members = skew_join(
        with_household(roster, households), incomes, HOUSEHOLD_KEYS, "left"
    )
    income = F.when(F.isnull("earners"), no_earner_income).otherwise(
        F.col("household_income")
    )
    members = mask_inactive(
        members.withColumn("household_income", income), ["household_income"]
    )
    return members.fillna(0, "earners") if count_earners else members.drop("earners")


def rank_household_income(members: DataFrame) -> DataFrame:
    """Add each year's ``household_income_percentile``, ranked by person, so housemates may differ.

    The input is materialized so that counting it does not recompute its joins. People without an
    income get null.
    """
    materialized = materialize(members, "incomes")
    return percentile_bucket(
        materialized,
        "household_income",
        ["id"],
        by=["year"],
        name="household_income_percentile",
    )


def clean_personal_incomes(personal_incomes: DataFrame) -> DataFrame:
    """Convert NaN to null and deduplicate by year and label, keeping "unknown" sentinels."""
    gross_col = "individual_income_gross"
    return personal_incomes.withColumn(
        gross_col, nan_to_null(gross_col)
    ).dropDuplicates(["year", "label"])


def known_personal_incomes(personal_incomes: DataFrame) -> DataFrame:
    """Return ``year``, ``label`` and ``income``, excluding missing and unknown amounts."""
    return (
        personal_incomes.selectExpr(
            "year", "label", "individual_income_gross AS income"
        )
        .filter(F.col("income") <= UNKNOWN_INCOME_THRESHOLD)
        .dropDuplicates(["year", "label"])
    )


def build_income(ranked: DataFrame, personal_incomes: DataFrame) -> DataFrame:
    """Join ranked household income with personal income, which inactive people also retain."""
    spine = ranked.select(
        "year", "label", "household_income", "household_income_percentile"
    )
    return join_attributes(spine, [clean_personal_incomes(personal_incomes)])
