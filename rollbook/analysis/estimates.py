"""Approximate quantiles and distinct counts from mergeable sketches, cheaper than exact results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.analysis.tables import expand_to_country_and_municipality
from rollbook.functions.numbers import count_below
from rollbook.operators.joins import join_attributes
from rollbook.plans.study import Study
from rollbook.plans.workspace import resolve_work_dir
from rollbook.sources.exports import read_yearly_table, write_yearly_table
from rollbook.sources.registers import read_register
from rollbook.sources.scratch import materialize
from rollbook.stages.income import known_personal_incomes
from rollbook.years import STUDY_YEARS, Years

PERCENTS = (10, 25, 50, 75, 90, 99)
PERIODS = ((2009, 2013), (2014, 2018), (2019, 2023), (2009, 2023))

# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 2_000
# 2^14 HyperLogLog registers: at most 16 kB per sketch, with a standard error of 0.8%.
RESIDENT_SKETCH_BITS = 14

_SKETCH_SCHEMA = "gemeente_code string, spell_years bigint, sketch binary"


def approx_income_quantiles(
    spark: SparkSession,
    data_dir: str,
    years: Years = STUDY_YEARS,
    percents: Sequence[int] = PERCENTS,
) -> DataFrame:
    """Estimate municipal and national personal income quantiles without a full sort."""
    study = Study(spark, data_dir, years)
    incomes = known_personal_incomes(study.register("personal_incomes"))
    area_incomes = join_attributes(incomes, [study.homes]).select(
        "year", "gemeente_code", "income"
    )
    return (
        expand_to_country_and_municipality(area_incomes)
        .groupBy("year", "area_code")
        .agg(
            F.expr("count(*) AS people"),
            F.expr(f"{_quantiles_sql(percents)} AS incomes"),
        )
        .selectExpr("year", "area_code", "people", "posexplode(incomes) AS (n, income)")
        .select(
            "year",
            "area_code",
            F.lit(list(percents))[F.col("n")].alias("percent"),
            "people",
            "income",
        )
    )


def approx_income_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each person's income percentile to within one, using 99 cut points per year."""
    incomes = known_personal_incomes(read_register(spark, data_dir, "personal_incomes"))
    cut_points = incomes.groupBy("year").agg(
        F.expr(f"{_quantiles_sql(range(1, 100))} AS cuts")
    )
    # Materialize the cut points so all tasks see the same values and Spark knows they are small.
    return incomes.join(materialize(cut_points, "cuts"), "year").select(
        "year",
        "label",
        "income",
        (count_below("cuts", "income", 99) + 1).alias("percentile"),
    )


def write_resident_sketches(locations: DataFrame, folder: str, years: Years) -> None:
    """Write an HLL sketch of residents per year and municipality. More years can be added later."""
    sketches = (
        locations.filter("gemeente_code IS NOT NULL")
        .groupBy("year", "gemeente_code")
        .agg(
            F.expr("count(*) AS spell_years"),
            F.hll_sketch_agg("label", RESIDENT_SKETCH_BITS).alias("sketch"),
        )
    )
    write_yearly_table(sketches, folder, years)


def estimate_residents(
    spark: SparkSession, folder: str, periods: Sequence[tuple[int, int]] = PERIODS
) -> DataFrame:
    """Estimate distinct residents per area and period using only the stored sketches."""
    periods_sql = ", ".join(
        f"struct({from_year}, {to_year})" for from_year, to_year in periods
    )
    return (
        expand_to_country_and_municipality(
            read_yearly_table(spark, folder, None, _SKETCH_SCHEMA)
        )
        .selectExpr("*", f"inline(array({periods_sql})) AS (from_year, to_year)")
        .filter("year BETWEEN from_year AND to_year")
        .groupBy("area_code", "from_year", "to_year")
        .agg(
            F.expr("sum(spell_years) AS spell_years"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS people"),
        )
    )


def approx_distinct_residents(
    spark: SparkSession,
    data_dir: str,
    years: Years = STUDY_YEARS,
    output_dir: str | None = None,
) -> DataFrame:
    """Estimate distinct residents per municipality over multi-year periods."""
    folder = f"{resolve_work_dir(spark, output_dir)}/resident_summaries"
    write_resident_sketches(Study(spark, data_dir, years).locations, folder, years)
    return estimate_residents(spark, folder)


def _quantiles_sql(percents: Sequence[int]) -> str:
    fractions = ", ".join(f"{percent / 100}D" for percent in percents)
    return f"percentile_approx(income, array({fractions}), {QUANTILE_ACCURACY})"
