"""Intermediate tables for deriving ranked household incomes from ties and income records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.edges import binary_adjacency, encode_edges, symmetrize_edges
from rollbook.operators.joins import join_group_aggregates
from rollbook.operators.keys import get_latest_per_key
from rollbook.operators.ranking import rank_first
from rollbook.operators.schema import cast_matching
from rollbook.operators.selection import percentile_bucket
from rollbook.plans.study import Study
from rollbook.session import small_tasks
from rollbook.sources.registers import read_register
from rollbook.sources.scratch import materialize
from rollbook.stages.households import (
    HOUSEHOLD_KEYS,
    HOUSEHOLD_LAYER,
    drop_income_sentinels,
    build_household_edges,
    aggregate_households,
    select_layers,
)
from rollbook.stages.income import clean_personal_incomes, known_personal_incomes
from rollbook.years import STUDY_YEARS


def household_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported ties within private households."""
    return select_layers(
        read_register(spark, data_dir, "network_ties"), HOUSEHOLD_LAYER
    )


def encoded_household_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the household ties whose endpoints both have an id, including duplicates."""
    study = Study(spark, data_dir)
    return build_household_edges(study.yearly("network_ties"), study.mapping)


def two_way_household_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every encoded household tie in both directions."""
    return symmetrize_edges(encoded_household_ties(spark, data_dir))


def tie_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the symmetric, unweighted adjacency table for the study years, across all layers."""
    study = Study(spark, data_dir)
    ties = study.yearly("network_ties")
    with small_tasks(spark, ties.count()):
        return materialize(
            binary_adjacency(encode_edges(ties, study.mapping)), "adjacency"
        )


def tied_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the household of each person who has a household tie."""
    return Study(spark, data_dir).households(STUDY_YEARS)


def usable_household_incomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop income rows with a sentinel value for unknown income or an institutional household."""
    return drop_income_sentinels(read_register(spark, data_dir, "household_incomes"))


def latest_earner_incomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid income record for each main earner and year."""
    incomes = usable_household_incomes(spark, data_dir).select(
        "year", "label_hkw", "row_no", "income_value", "income_percentile"
    )
    return get_latest_per_key(incomes, ["year", "label_hkw"], ["row_no"])


def household_earner_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each household as having zero, one or multiple active earners."""
    households = aggregate_households(Study(spark, data_dir).earning_members)
    return households.select(*HOUSEHOLD_KEYS, "earners", "earner_class")


def shared_household_incomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's household and its unrounded income, before ranking."""
    return Study(spark, data_dir).shared_income.select(
        *HOUSEHOLD_KEYS, "label", "household_income"
    )


def members_with_household_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active person with the number of active members in their household."""
    members = (
        Study(spark, data_dir).members(STUDY_YEARS).select(*HOUSEHOLD_KEYS, "label")
    )
    return join_group_aggregates(members, HOUSEHOLD_KEYS, F.expr("count(*) AS size"))


def personal_income_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact rank of each known personal income per year, breaking ties by label."""
    incomes = known_personal_incomes(read_register(spark, data_dir, "personal_incomes"))
    return rank_first(incomes, "income", ["label"], by=["year"])


def personal_income_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-frequency percentiles of known personal incomes, replacing the supplier's."""
    incomes = known_personal_incomes(read_register(spark, data_dir, "personal_incomes"))
    materialized = materialize(incomes, "incomes")
    return percentile_bucket(
        materialized, "income", ["label"], by=["year"], name="percentile"
    )


def whole_personal_incomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the personal income columns to bigint to match the node file schema."""
    incomes = clean_personal_incomes(read_register(spark, data_dir, "personal_incomes"))
    return cast_matching(incomes, "income", "bigint")
