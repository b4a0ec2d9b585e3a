"""Code crosswalks, centroids and demographics for neighbourhoods, districts and municipalities."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.analysis.tables import count_by, share_within
from rollbook.functions.codes import area_code
from rollbook.functions.geometry import effective_radius
from rollbook.operators.joins import join_attributes
from rollbook.plans.study import Study
from rollbook.sources.registers import area_column, read_object_areas
from rollbook.stages.neighbourhoods import NEIGHBOURHOOD_KEYS, measure_neighbourhoods
from rollbook.years import STUDY_YEARS, Years

# A resident counts as a newcomer for this many years after their move-in year.
NEWCOMER_YEARS = 5


def area_code_transitions(
    spark: SparkSession, data_dir: str, years: Years = STUDY_YEARS
) -> DataFrame:
    """Build a year-to-year crosswalk of neighbourhood codes, weighted by address count."""
    stack_rows = [
        f"{y}, {area_column(y - 1)}, {area_column(y)}" for y in years if y - 1 in years
    ]
    transitions = (
        read_object_areas(spark, data_dir, years)
        .distinct()
        .selectExpr(
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (year, before, after)"
        )
        .select(
            "year",
            area_code("before", "buurt_code").alias("from_buurt"),
            area_code("after", "buurt_code").alias("to_buurt"),
        )
        .dropna()
    )
    rank_window = Window.partitionBy("year", "from_buurt").orderBy(
        F.desc("addresses"), "to_buurt"
    )
    return count_by(transitions, transitions.columns, "addresses").select(
        "*",
        share_within("addresses", "year", "from_buurt").alias("share"),
        (F.row_number().over(rank_window) == 1).alias("is_main"),
    )


def district_and_municipality_centres(
    spark: SparkSession, data_dir: str, years: Years = STUDY_YEARS
) -> DataFrame:
    """Compute area, radius and geometric and population centroids per district and municipality."""
    study = Study(spark, data_dir, years)
    parent_codes_sql = "array('WK' || substring(buurt_code, 3, 6), 'GM' || substring(buurt_code, 3, 4))"
    return (
        measure_neighbourhoods(study.register("area_shapes"))
        .filter("area_m2 IS NOT NULL")
        .join(
            count_by(study.active_homes(), NEIGHBOURHOOD_KEYS),
            NEIGHBOURHOOD_KEYS,
            "left",
        )
        .selectExpr("*", f"explode({parent_codes_sql}) AS area_code")
        .groupBy("year", "area_code")
        .agg(
            F.expr("count(*) AS neighbourhoods"),
            F.expr("sum(area_m2) AS area_m2"),
            effective_radius("sum(area_m2)").alias("eff_r"),
            F.expr("sum(area_m2 * centroid_x) / sum(area_m2) AS centroid_x"),
            F.expr("sum(area_m2 * centroid_y) / sum(area_m2) AS centroid_y"),
            F.expr("coalesce(sum(people), 0) AS residents"),
            F.expr("sum(people * centroid_x) / sum(people) AS population_x"),
            F.expr("sum(people * centroid_y) / sum(people) AS population_y"),
        )
    )


def neighbourhood_profile(
    spark: SparkSession, data_dir: str, years: Years = STUDY_YEARS
) -> DataFrame:
    """Aggregate population, age, origin, income rank and turnover per neighbourhood and year."""
    study = Study(spark, data_dir, years)
    return (
        join_attributes(
            study.active_homes(), [study.person_records, study.ranked_income]
        )
        .filter("buurt_code IS NOT NULL")
        .groupBy(*NEIGHBOURHOOD_KEYS)
        .agg(
            F.expr("count(*) AS residents"),
            F.expr("avg(year - birth_year) AS mean_age"),
            F.expr("avg(int(migrant_generation > 0)) AS migrant_share"),
            F.expr("avg(household_income_percentile) AS mean_income_percentile"),
            F.expr(
                f"avg(int(household_change_year >= year - {NEWCOMER_YEARS})) AS newcomer_share"
            ),
        )
    )


def origin_segregation(
    spark: SparkSession, data_dir: str, years: Years = STUDY_YEARS
) -> DataFrame:
    """Compute residential segregation indices by migration background for each municipality.

    ``dissimilarity`` is the share of people with a migration background who would have to move to
    be evenly distributed across neighbourhoods. ``isolation`` is the group's share of the
    neighbourhood population, averaged over its members.
    """
    study = Study(spark, data_dir, years)
    municipality_keys = ["year", "gemeente_code"]
    window = Window.partitionBy(*municipality_keys)
    return (
        study.active_homes()
        .join(study.person_records, ["year", "label"])
        .filter("migrant_generation IS NOT NULL AND buurt_code IS NOT NULL")
        .groupBy(*municipality_keys, "buurt_code")
        .agg(
            F.expr("count_if(migrant_generation > 0) AS migrants"),
            F.expr("count_if(migrant_generation <= 0) AS others"),
        )
        .select(
            "*",
            F.try_divide("migrants", F.sum("migrants").over(window)).alias(
                "of_migrants"
            ),
            F.try_divide("others", F.sum("others").over(window)).alias("of_others"),
        )
        .groupBy(*municipality_keys)
        .agg(
            F.expr("count(*) AS neighbourhoods"),
            F.expr("sum(migrants) AS migrants"),
            F.expr("sum(others) AS others"),
            F.expr("sum(abs(of_migrants - of_others)) / 2 AS dissimilarity"),
            F.expr("sum(of_migrants * migrants / (migrants + others)) AS isolation"),
        )
    )
