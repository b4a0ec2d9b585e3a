"""Network mixing patterns by income, geography and demographics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.analysis.tables import count_by, share_within
from rollbook.network.layers import Network
from rollbook.operators.edges import join_node_attributes
from rollbook.operators.joins import join_attributes, skew_join
from rollbook.sources.scratch import materialize
from rollbook.stages.neighbourhoods import NEIGHBOURHOOD_KEYS
from rollbook.years import STUDY_YEARS, Years, filter_years, explode_year_bitmask

DISTANCE_BANDS_KM = (0, 1, 5, 10, 25, 50, 100)
MIXING_ATTRIBUTES = {
    "gender": "gender",
    "migrant_generation": "migrant_generation",
    "educ_level": "educ_level",
    "age_band": "year - birth_year - pmod(year - birth_year, 10)",
}


def contact_income(
    spark: SparkSession,
    data_dir: str,
    years: Years = STUDY_YEARS,
    network_dir: str | None = None,
) -> DataFrame:
    """Aggregate the income percentiles of each active person's contacts outside their household."""
    network = Network(spark, data_dir, years, network_dir)
    people = network.ranked_income.filter("active").selectExpr(
        "year", "id", "label", "household", "household_income_percentile AS percentile"
    )
    contact_stats = (
        join_node_attributes(
            filter_years(network.contacts, network.income_years), people.drop("label")
        )
        .filter("household_i <> household_j")
        .selectExpr(
            "year", "stack(2, i, percentile_j, j, percentile_i) AS (id, theirs)"
        )
        .groupBy("year", "id")
        .agg(
            F.expr("count(theirs) AS contacts"),
            F.expr("avg(theirs) AS mean_percentile"),
            F.expr("avg(int(theirs > 50)) AS upper_half_share"),
        )
    )
    return people.join(contact_stats, ["year", "id"], "left").selectExpr(
        "year",
        "label",
        "percentile AS own_percentile",
        "coalesce(contacts, 0L) AS contacts",
        "mean_percentile",
        "upper_half_share",
    )


def income_assortativity(
    spark: SparkSession,
    data_dir: str,
    years: Years = STUDY_YEARS,
    network_dir: str | None = None,
) -> DataFrame:
    """Compute the correlation of income ranks between edge endpoints, per year and layer group."""
    network = Network(spark, data_dir, years, network_dir)
    # With each edge counted both ways, the correlation is 1 - E[(p_i - p_j)^2] / (2 * variance).
    variance = "(avg(p_i * p_i + p_j * p_j) / 2 - pow(avg(p_i + p_j) / 2, 2))"
    with network.small_tasks():
        ranks = network.ranked_income.selectExpr(
            "year", "id", "household_income_percentile AS p"
        )
        ranks = materialize(ranks.dropna(), "ranks")
        group_stats = (
            join_node_attributes(network.lasting_edges("layer_group"), ranks)
            .groupBy("year", "layer_group")
            .agg(
                F.expr("count(*) AS edges"),
                F.expr("avg(abs(p_i - p_j)) AS mean_gap"),
                F.expr(
                    f"1 - try_divide(avg(pow(p_i - p_j, 2)), 2 * {variance}) AS assortativity"
                ),
            )
        )
        return materialize(group_stats, "assortativity")


def municipality_connectedness(
    spark: SparkSession,
    data_dir: str,
    years: Years = STUDY_YEARS,
    network_dir: str | None = None,
) -> DataFrame:
    """Compute the edge density (actual / possible ties) for each pair of municipalities."""
    network = Network(spark, data_dir, years, network_dir)
    with network.small_tasks():
        residents = materialize(_residents(network, "gemeente_code"), "residents")
        pairs = join_node_attributes(network.lasting_edges(), residents).selectExpr(
            "year",
            "least(gemeente_code_i, gemeente_code_j) AS gemeente_a",
            "greatest(gemeente_code_i, gemeente_code_j) AS gemeente_b",
        )
        counts = materialize(count_by(pairs, pairs.columns, "tied_pairs"), "tied")
    populations = count_by(residents, ["year", "gemeente_code"])
    for side in ("a", "b"):
        counts = counts.join(
            populations.toDF("year", f"gemeente_{side}", side),
            ["year", f"gemeente_{side}"],
        )
    possible_pairs = "IF(gemeente_a = gemeente_b, a / 2 * (a - 1), double(a) * b)"
    connectedness = f"tied_pairs / {possible_pairs} AS connectedness"
    return counts.selectExpr(*pairs.columns, "tied_pairs", connectedness)


def tie_distance_profile(
    spark: SparkSession,
    data_dir: str,
    years: Years = STUDY_YEARS,
    network_dir: str | None = None,
) -> DataFrame:
    """Bin edges by the distance between their endpoints' neighbourhood centroids.

    Also counts the edges whose distance is within the centroids' combined margin of error.
    """
    network = Network(spark, data_dir, years, network_dir)
    centroids = network.neighbourhoods.selectExpr(
        *NEIGHBOURHOOD_KEYS,
        "buurt_centroid_x AS x",
        "buurt_centroid_y AS y",
        "buurt_eff_r AS radius",
    )
    centroids = materialize(centroids.dropna(), "circles")
    bands = " ".join(
        f"WHEN metres >= {km * 1000} THEN {km}" for km in reversed(DISTANCE_BANDS_KM)
    )
    with network.small_tasks():
        residents = materialize(_residents(network, "buurt_code"), "residents")
        # Reduce shuffle size by carrying only neighbourhood codes, not centroids and radii.
        edges = join_node_attributes(
            network.lasting_edges("layer_group"), residents
        ).selectExpr("year", "layer_group", "buurt_code_i AS i", "buurt_code_j AS j")
        profile = (
            join_node_attributes(edges, centroids.withColumnRenamed("buurt_code", "id"))
            .withColumn("metres", F.expr("sqrt(pow(x_i - x_j, 2) + pow(y_i - y_j, 2))"))
            .groupBy("year", "layer_group", F.expr(f"CASE {bands} END AS band_km"))
            .agg(
                F.expr("count(*) AS edges"),
                F.expr("avg(metres) AS mean_distance_m"),
                F.expr("count_if(metres <= radius_i + radius_j) AS within_margin"),
            )
        )
        return materialize(profile, "profile")


def tie_mixing(
    spark: SparkSession,
    data_dir: str,
    years: Years = STUDY_YEARS,
    network_dir: str | None = None,
) -> DataFrame:
    """Compute mixing matrices for gender, origin, education and age, with lift over random mixing.

    Each edge between active people is counted in both directions. ``share`` is the fraction of ties
    from ``from_value`` that go to ``to_value``. ``lift`` divides it by the fraction of all ties
    that go to ``to_value``.
    """
    network = Network(spark, data_dir, years, network_dir)
    active_ids = explode_year_bitmask(network.tracked_ids, "active_years", years)
    people = join_attributes(
        active_ids, [network.person_records, network.education]
    ).selectExpr(
        "year", "id", *[f"{sql} AS {name}" for name, sql in MIXING_ATTRIBUTES.items()]
    )
    to_str = "coalesce(string({}), 'unknown')".format
    stack_args = ", ".join(
        f"'{n}', {to_str(f'{n}_i')}, {to_str(f'{n}_j')}" for n in MIXING_ATTRIBUTES
    )
    group_cols = ["year", "layer_group", "attribute"]
    with network.small_tasks():
        people = materialize(people, "people")
        edges = join_node_attributes(
            network.lasting_edges("layer_group"), people
        ).selectExpr(
            *group_cols[:2],
            f"stack({len(MIXING_ATTRIBUTES)}, {stack_args}) AS (attribute, a, b)",
        )
        edge_counts = materialize(count_by(edges, edges.columns, "edges"), "cells")
    # Aggregate before adding reverse edges, so the windows run over counts, not person-level rows.
    baseline = "sum(ties) OVER (PARTITION BY {0}, to_value) / sum(ties) OVER (PARTITION BY {0})"
    return (
        edge_counts.selectExpr(
            *group_cols, "edges", "stack(2, a, b, b, a) AS (from_value, to_value)"
        )
        .groupBy(*group_cols, "from_value", "to_value")
        .agg(F.expr("sum(edges) AS ties"))
        .withColumn("share", share_within("ties", *group_cols, "from_value"))
        .selectExpr("*", f"share / ({baseline.format(', '.join(group_cols))}) AS lift")
    )


def _residents(network: Network, area_col: str) -> DataFrame:
    """Return ``year``, ``id`` and ``area_col`` for active people with a non-null area code."""
    return network.active_homes("id").select("year", "id", area_col).dropna()
