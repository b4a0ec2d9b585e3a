"""Network-derived households: composition, agreement with addresses, and changes over time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.analysis.tables import count_by, with_lagged_columns
from rollbook.operators.edges import binary_adjacency
from rollbook.operators.joins import skew_join, join_group_aggregates
from rollbook.plans.study import Study
from rollbook.sources.registers import ADDRESS
from rollbook.sources.scratch import materialize
from rollbook.stages.households import (
    HOUSEHOLD_KEYS,
    count_by_size_and_earners,
    build_household_edges,
    aggregate_households,
    summarize_earner_classes,
    with_household,
)
from rollbook.years import STUDY_YEARS, Years, repeat_per_year


def household_adjacency(
    spark: SparkSession, data_dir: str, years: Years = STUDY_YEARS
) -> DataFrame:
    """Return household ties as a symmetric, unweighted edge list over person ids."""
    study = Study(spark, data_dir, years)
    return binary_adjacency(
        build_household_edges(study.yearly("network_ties"), study.mapping)
    )


def household_components(
    spark: SparkSession, data_dir: str, years: Years = STUDY_YEARS
) -> DataFrame:
    """Return the household id (its lowest member id) and household size per person and year."""
    study = Study(spark, data_dir, years)
    with_sizes = join_group_aggregates(
        study.households(years), HOUSEHOLD_KEYS, F.expr("count(*) AS members")
    )
    return with_household(repeat_per_year(study.mapping, years), with_sizes).selectExpr(
        "year", "label", "id", "household", "coalesce(members, 1L) AS members"
    )


def household_rollup(
    spark: SparkSession, data_dir: str, years: Years = STUDY_YEARS
) -> DataFrame:
    """Aggregate active members, earners and shared income per household.

    This is the only job that collects members into an array, so row size grows with household size.
    ``household_members`` returns the same information without that limitation.
    """
    member_list = F.expr("sort_array(collect_list(label)) AS members")
    return aggregate_households(
        Study(spark, data_dir, years).earning_members, member_list
    )


def household_members(
    spark: SparkSession, data_dir: str, years: Years = STUDY_YEARS
) -> DataFrame:
    """Return the rollup with one row per active member, which scales to any household size."""
    members = materialize(Study(spark, data_dir, years).earning_members, "members")
    member_attributes = members.select(*HOUSEHOLD_KEYS, "label", "is_earner")
    return skew_join(member_attributes, aggregate_households(members), HOUSEHOLD_KEYS)


def size_by_earners(
    spark: SparkSession, data_dir: str, years: Years = STUDY_YEARS
) -> DataFrame:
    """Count households by size and earner count to show where ties and income records disagree."""
    rollup = aggregate_households(Study(spark, data_dir, years).earning_members)
    return count_by_size_and_earners(rollup)


def no_earner_share(
    spark: SparkSession, data_dir: str, years: Years = STUDY_YEARS
) -> DataFrame:
    """Compute the yearly share of households to which no income can be assigned."""
    return summarize_earner_classes(size_by_earners(spark, data_dir, years))


def compare_with_addresses(residents: DataFrame) -> DataFrame:
    """Compare household and address groupings per year, for people who have both."""
    household_addresses = residents.select(*HOUSEHOLD_KEYS, *ADDRESS).distinct()
    address_sql = f"struct({', '.join(ADDRESS)})"
    with_split_flag = join_group_aggregates(
        materialize(household_addresses, "places"),
        HOUSEHOLD_KEYS,
        F.expr("count(*) > 1 AS is_split"),
        F.expr(f"min({address_sql}) AS first_address"),
    )
    # Count each household only at its first address, so one aggregation chain yields all metrics.
    per_address = with_split_flag.groupBy("year", *ADDRESS).agg(
        F.expr("count(*) AS present"),
        F.expr("bool_or(is_split) AS has_split"),
        F.expr(f"count_if({address_sql} = first_address) AS counted"),
        F.expr(
            f"count_if({address_sql} = first_address AND is_split) AS counted_split"
        ),
    )
    return per_address.groupBy("year").agg(
        F.expr("sum(counted) AS households"),
        F.expr("count(*) AS addresses"),
        F.expr("sum(counted_split) AS split_households"),
        F.expr("count_if(present > 1) AS shared_addresses"),
        F.expr("count_if(present = 1 AND NOT has_split) AS exact_matches"),
    )


def household_address_agreement(
    spark: SparkSession, data_dir: str, years: Years = STUDY_YEARS
) -> DataFrame:
    """Measure agreement between network-derived households and registered addresses."""
    study = Study(spark, data_dir, years)
    residents = with_household(study.active_addresses("id"), study.households(years))
    return compare_with_addresses(residents)


def count_common_members(members: DataFrame) -> DataFrame:
    """Count members shared by each ``household`` and each ``next_household`` one year later."""
    lagged = with_lagged_columns(
        members.select("year", "id", "household"), "id", ["household"]
    )
    pairs = lagged.selectExpr(
        "year - 1 AS year",
        "earlier_household AS household",
        "household AS next_household",
    )
    return count_by(pairs, [*HOUSEHOLD_KEYS, "next_household"])


def household_transitions(
    spark: SparkSession, data_dir: str, years: Years = STUDY_YEARS
) -> DataFrame:
    """Classify year-to-year household transitions as continued, split, merge or reshuffle."""
    pairs = materialize(
        count_common_members(Study(spark, data_dir, years).members(years)), "pairs"
    )
    pairs = join_group_aggregates(
        pairs, HOUSEHOLD_KEYS, F.expr("count(*) > 1 AS splits")
    )
    pairs = join_group_aggregates(
        pairs, ["year", "next_household"], F.expr("count(*) > 1 AS merges")
    )
    kind_sql = """
        CASE WHEN splits AND merges THEN 'reshuffle' WHEN splits THEN 'split'
             WHEN merges THEN 'merge' ELSE 'continued' END AS kind"""
    return pairs.selectExpr(*HOUSEHOLD_KEYS, "next_household", "people", kind_sql)


def trace_lineages(members: DataFrame, span: int) -> DataFrame:
    """Trace household lineages over ``span`` years by linking predecessors to successors.

    A household succeeds another if their common members are a majority of both.
    """
    members = materialize(members.select("year", "id", "household"), "members")
    sizes = count_by(members, HOUSEHOLD_KEYS, "size")
    # Only the largest overlap can be a majority, so each household has one candidate predecessor.
    candidates = (
        count_common_members(members)
        .groupBy("year", "next_household")
        .agg(
            F.expr("max_by(household, people) AS household"),
            F.expr("max(people) AS people"),
        )
        .join(sizes, HOUSEHOLD_KEYS)
        .filter("2 * people > size")
        .selectExpr(
            "year + 1 AS year",
            "next_household AS household",
            "household AS before",
            "people",
        )
    )
    origins = sizes.join(candidates, HOUSEHOLD_KEYS, "left").selectExpr(
        *HOUSEHOLD_KEYS,
        "size",
        "IF(2 * people > size, year - 1, year) AS origin_year",
        "IF(2 * people > size, before, household) AS origin_household",
    )
    # Pointer jumping: each self-join doubles the number of years traced back.
    origin_keys = ["origin_year", "origin_household"]
    for _ in range(max(span - 2, 0).bit_length()):
        origins = materialize(origins, "origins")
        ancestors = origins.selectExpr(
            "year AS origin_year",
            "household AS origin_household",
            "struct(origin_year, origin_household) AS further",
        )
        origins = origins.join(ancestors, origin_keys).select(
            *HOUSEHOLD_KEYS, "size", "further.*"
        )
    return origins.withColumn(
        "last_year", F.max("year").over(Window.partitionBy(*origin_keys))
    )


def household_lineages(
    spark: SparkSession, data_dir: str, years: Years = STUDY_YEARS
) -> DataFrame:
    """Assign households a stable identity across years, with its origin and last year."""
    members = Study(spark, data_dir, years).members(years)
    return trace_lineages(members, span=len(years))
