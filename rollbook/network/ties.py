"""Data quality and year-over-year persistence metrics for network ties."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.network.layers import Network
from rollbook.operators.joins import skew_join
from rollbook.plans.study import Study
from rollbook.years import (
    STUDY_YEARS,
    YEAR_BIT_SQL,
    Years,
    first_year_sql,
    repeat_per_year,
    contains_year_sql,
)


def tie_quality_by_layer(
    spark: SparkSession, data_dir: str, years: Years = STUDY_YEARS
) -> DataFrame:
    """Compute tie quality metrics per year and layer.

    Covers duplicates, unknown endpoints, self-ties, one-way ties and ties to inactive people.
    """
    study = Study(spark, data_dir, years)
    # Group each tie with its reverse to avoid a self-join.
    is_reversed = "target_label < source_label"
    pairs = (
        study.yearly("network_ties")
        .filter("layer IS NOT NULL")
        .groupBy(
            "year",
            "layer",
            F.expr(f"IF({is_reversed}, target_label, source_label) AS a"),
            F.expr(f"IF({is_reversed}, source_label, target_label) AS b"),
        )
        .agg(
            F.expr("count(*) AS rows"),
            F.expr(f"bit_count(bit_or(IF({is_reversed}, 1, 2))) AS ties"),
        )
    )
    for endpoint in ("a", "b"):
        people = study.tracked_people.withColumnRenamed("label", endpoint)
        joined = skew_join(pairs, people, [endpoint], "left")
        pairs = joined.selectExpr(
            "* EXCEPT (active_years)",
            f"{contains_year_sql('active_years')} AS active_{endpoint}",
        )
    kind_expr = """
        CASE WHEN active_a IS NULL OR active_b IS NULL THEN 'unknown_end'
             WHEN a = b THEN 'self_ties' WHEN ties = 2 THEN 'answered' ELSE 'one_way' END AS kind"""
    has_inactive_endpoint = (
        "kind IN ('answered', 'one_way') AND NOT (active_a AND active_b)"
    )
    return (
        pairs.selectExpr("*", kind_expr)
        .groupBy("year", "layer")
        .agg(
            F.expr("sum(rows) AS tie_rows"),
            F.expr("sum(ties) AS distinct_ties"),
            *[
                F.expr(f"sum(IF(kind = '{kind}', ties, 0)) AS {kind}")
                for kind in ("unknown_end", "self_ties", "answered", "one_way")
            ],
            F.expr(f"sum(IF({has_inactive_endpoint}, ties, 0)) AS inactive_end"),
        )
    )


def tie_persistence(
    spark: SparkSession,
    data_dir: str,
    years: Years = STUDY_YEARS,
    network_dir: str | None = None,
) -> DataFrame:
    """Count each layer group's ties kept, lost and gained between successive years with data."""
    # Pairs with the same year bitmask are interchangeable, so pre-aggregate them to a count.
    history_counts = (
        Network(spark, data_dir, years, network_dir)
        .lasting_edges("layer_group")
        .withColumnRenamed("years", "joined")
        .groupBy("layer_group", "joined")
        .count()
        .withColumn(
            "observed", F.bit_or("joined").over(Window.partitionBy("layer_group"))
        )
    )
    return (
        repeat_per_year(history_counts, years)
        .withColumn(
            "later", F.expr(f"observed & ~({YEAR_BIT_SQL} | ({YEAR_BIT_SQL} - 1))")
        )
        .filter(f"observed & {YEAR_BIT_SQL} <> 0 AND later <> 0")
        .selectExpr(
            "*",
            f"{first_year_sql('later')} AS next_year",
            f"joined & {YEAR_BIT_SQL} <> 0 AS before",
            "joined & later & -later <> 0 AS after",
        )
        .groupBy("layer_group", "year", "next_year")
        .agg(
            F.expr("sum(IF(before AND after, count, 0)) AS kept"),
            F.expr("sum(IF(before AND NOT after, count, 0)) AS lost"),
            F.expr("sum(IF(after AND NOT before, count, 0)) AS gained"),
        )
        .selectExpr("*", "kept / (kept + lost + gained) AS jaccard")
    )
