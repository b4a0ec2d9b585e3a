"""Households as connected components of the ties between people who live together."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.numbers import nan_to_null
from rollbook.operators.components import connected_components
from rollbook.operators.edges import encode_edges

# Tie layer for private households. Institutions (layer 402) do not count as households.
HOUSEHOLD_LAYER = 401
# Incomes above this amount are the supplier's sentinel for "unknown".
UNKNOWN_INCOME_THRESHOLD = 9.9999e9
# Sentinel income for households without a main earner.
NO_EARNER_INCOME = -1

HOUSEHOLD_KEYS = ["year", "household"]


def select_layers(ties: DataFrame, *layers: int) -> DataFrame:
    return ties.filter(F.col("layer").isin(*layers))


def build_household_edges(
    ties: DataFrame, mapping: DataFrame, layer: int = HOUSEHOLD_LAYER
) -> DataFrame:
    """Return the household ties between mapped people as (year, i, j) edges."""
    return encode_edges(select_layers(ties, layer), mapping).select("year", "i", "j")


def find_households(
    ties: DataFrame, mapping: DataFrame, layer: int = HOUSEHOLD_LAYER
) -> DataFrame:
    """Return ``year``, ``id`` and ``household`` for everyone with a household tie.

    Inactive people are included, so a deceased person still connects their household members.
    """
    # Household ties are reported in both directions; deduplicate to one undirected edge.
    endpoint_cols = ["source_label", "target_label"]
    sorted_endpoints = {
        "source_label": F.least(*endpoint_cols),
        "target_label": F.greatest(*endpoint_cols),
    }
    undirected_ties = (
        ties.dropna(subset=endpoint_cols).withColumns(sorted_endpoints).distinct()
    )
    components = connected_components(
        build_household_edges(undirected_ties, mapping, layer)
    )
    return components.withColumnRenamed("component", "household")


def with_household(people: DataFrame, households: DataFrame) -> DataFrame:
    """Add ``household`` by year and id. People without ties form single-person households."""
    joined = people.join(households, ["year", "id"], "left")
    return joined.withColumn("household", F.expr("coalesce(household, id)"))


def is_income_sentinel() -> Column:
    """Return whether a household income row is marked unknown or institutional; never null."""
    is_unknown = nan_to_null("income_value") > UNKNOWN_INCOME_THRESHOLD
    return F.coalesce(is_unknown | F.expr("income_percentile < 1"), F.lit(False))


def drop_income_sentinels(household_incomes: DataFrame) -> DataFrame:
    """Drop sentinel rows and convert NaN to null. A missing amount is not a sentinel."""
    valid_incomes = household_incomes.filter(~is_income_sentinel())
    return valid_incomes.withColumn("income_value", nan_to_null("income_value"))


def get_main_earners(household_incomes: DataFrame) -> DataFrame:
    """Return ``is_earner`` and the latest valid ``earner_income`` per year and main earner label."""
    return (
        drop_income_sentinels(household_incomes)
        .groupBy("year", F.col("label_hkw").alias("label"))
        .agg(
            F.expr("true AS is_earner"),
            F.expr("max_by(income_value, row_no) AS earner_income"),
        )
    )


def with_earner(people: DataFrame, earners: DataFrame) -> DataFrame:
    """Add ``is_earner`` and ``earner_income`` by year and label."""
    return people.join(earners, ["year", "label"], "left").fillna(False, "is_earner")


def aggregate_households(members: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute ``size``, ``earners``, ``earner_class`` and ``household_income`` per household.

    ``members`` are active people with the columns of ``with_household`` and ``with_earner``. The
    income is the earners' mean, or null if any earner's is null. ``extra_aggs`` adds aggregates.
    """
    totals = members.groupBy(*HOUSEHOLD_KEYS).agg(
        F.expr("count(*) AS size"),
        *extra_aggs,
        F.expr("count_if(is_earner) AS earners"),
        F.expr("count(earner_income) AS _known"),
        F.expr("avg(earner_income) AS _mean"),
    )
    return totals.selectExpr(
        "* EXCEPT (_known, _mean)",
        "CASE earners WHEN 0 THEN 'none' WHEN 1 THEN 'single' ELSE 'multiple' END AS earner_class",
        f"""CASE WHEN earners = 0 THEN {NO_EARNER_INCOME} WHEN earners = _known THEN _mean END
            AS household_income""",
    )


def count_by_size_and_earners(household_stats: DataFrame) -> DataFrame:
    """Count households per year, size and number of earners, ranked by frequency within a year."""
    frequency_window = Window.partitionBy("year").orderBy(
        F.desc("households"), "size", "earners"
    )
    counts = household_stats.groupBy("year", "size", "earners").agg(
        F.expr("count(*) AS households")
    )
    return counts.withColumn("frequency_rank", F.row_number().over(frequency_window))


def summarize_earner_classes(counts: DataFrame) -> DataFrame:
    """Roll up ``count_by_size_and_earners`` to yearly household counts per earner class."""
    totals = counts.groupBy("year").agg(
        F.expr("sum(households) AS households"),
        F.expr("sum(IF(earners = 0, households, 0)) AS no_earner"),
        F.expr("sum(IF(earners = 1, households, 0)) AS single_earner"),
        F.expr("sum(IF(earners > 1, households, 0)) AS multiple_earner"),
        F.expr("sum(IF(earners = 0, households * size, 0)) AS people_affected"),
    )
    # Round in tenths of a percent, where halfway values are exact in floating point.
    return totals.selectExpr(
        "*", "rint(1000 * no_earner / households) / 10 AS no_earner_percent"
    )
