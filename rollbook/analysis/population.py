"""Demographics of the active population: attribute history, flows, age structure and mortality."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.analysis.tables import count_by
from rollbook.operators.joins import join_attributes
from rollbook.plans.study import Study
from rollbook.stages.base import build_roster
from rollbook.years import (
    STUDY_YEARS,
    Years,
    first_year_sql,
    repeat_per_year,
    contains_year_sql,
    fill_missing_years,
)

OLDEST_AGE_BAND = 90


def person_attribute_history(
    spark: SparkSession, data_dir: str, years: Years = STUDY_YEARS
) -> DataFrame:
    """Build an SCD Type 2 history of each person's active status, neighbourhood and education."""
    study = Study(spark, data_dir, years)
    roster = build_roster(study.tracked_people, years)
    person_window = Window.partitionBy("label").orderBy("year")
    return (
        join_attributes(roster, [study.homes, study.education])
        .selectExpr("label", "year", "struct(active, buurt_code, educ_level) AS state")
        .withColumn("before", F.lag("state").over(person_window))
        .filter("state IS DISTINCT FROM before")
        .withColumn(
            "to_year",
            F.coalesce(F.lead("year").over(person_window) - 1, F.lit(max(years))),
        )
        .selectExpr("label", "year AS from_year", "to_year", "state.*")
    )


def population_flows(
    spark: SparkSession, data_dir: str, years: Years = STUDY_YEARS
) -> DataFrame:
    """Break down yearly population change into births, arrivals, returns, deaths and departures."""
    study = Study(spark, data_dir, years)
    flow_years = [year for year in years if year - 1 in years]
    flow_sql = f"""
        CASE WHEN was_active AND is_active THEN 'stayed'
             WHEN was_active THEN IF({contains_year_sql('dead_years')}, 'died', 'departed')
             WHEN year > first_year THEN 'returned'
             WHEN birth_year >= year - 1 THEN 'born'
             ELSE 'arrived' END AS flow"""
    # Birth year only matters in a person's first active year, so join one record per person.
    births = study.person_records.filter("birth_year >= year - 1")
    people = (
        study.activity.join(study.people, "label", "left_semi")
        .withColumn("first_year", F.expr(first_year_sql("active_years")))
        .join(
            births.selectExpr("year AS first_year", "label", "birth_year"),
            ["first_year", "label"],
            "left",
        )
    )
    counts = (
        repeat_per_year(people, flow_years)
        .withColumn("was_active", F.expr(contains_year_sql("active_years", "year - 1")))
        .withColumn("is_active", F.expr(contains_year_sql("active_years")))
        .filter("was_active OR is_active")
        .selectExpr("year", "was_active", "is_active", flow_sql)
        .groupBy("year")
        .agg(
            F.expr("count_if(was_active) AS opening"),
            *[
                F.expr(f"count_if(flow = '{flow_type}') AS {flow_type}")
                for flow_type in ("born", "arrived", "returned", "died", "departed")
            ],
            F.expr("count_if(is_active) AS closing"),
        )
    )
    return fill_missing_years(counts, flow_years)


def population_pyramid(
    spark: SparkSession, data_dir: str, years: Years = STUDY_YEARS
) -> DataFrame:
    """Count people by five-year age band and gender at province, macro-region and country level.

    Unknown values are coded as -1 so that all three levels have the same total.
    """
    study = Study(spark, data_dir, years)
    people = join_attributes(study.residents, [study.homes]).selectExpr(
        "year",
        "gemeente_code",
        f"coalesce({_age_band(5)}, -1) AS age_band",
        "coalesce(int(gender), -1) AS gender",
    )
    regions_sql = """
        stack(3, 'provincie', coalesce(provincie, -1), 'landsdeel', coalesce(landsdeel, -1),
                 'country', 0) AS (region_level, region_code)"""
    return (
        count_by(people, people.columns)
        .join(study.municipalities, ["year", "gemeente_code"], "left")
        .selectExpr("*", regions_sql)
        .groupBy("year", "region_level", "region_code", "age_band", "gender")
        .agg(F.expr("sum(people) AS people"))
    )


def mortality_by_income(
    spark: SparkSession, data_dir: str, years: Years = STUDY_YEARS
) -> DataFrame:
    """Compute yearly mortality rates by ten-year age band and household income quintile."""
    study = Study(spark, data_dir, years)
    deaths = (
        study.register("deaths")
        .groupBy("label")
        .agg(F.expr("min(death_date) AS death_date"))
    )
    return (
        study.ranked_income.filter("household_income_percentile IS NOT NULL")
        .join(study.person_records.filter("birth_year <= year"), ["year", "label"])
        .join(deaths, "label", "left")
        .groupBy(
            "year",
            F.expr(f"{_age_band(10)} AS age_band"),
            F.expr("int(ceil(household_income_percentile / 20)) AS quintile"),
        )
        .agg(
            F.expr("count(*) AS people"),
            F.expr("count_if(death_date <= concat(string(year + 1), '0101')) AS died"),
        )
        .selectExpr("*", "1000 * died / people AS rate_per_1000")
    )


def _age_band(width: int) -> str:
    band_sql = (
        f"int(least((year - birth_year) div {width} * {width}, {OLDEST_AGE_BAND}))"
    )
    return f"IF(birth_year <= year, {band_sql}, NULL)"
