"""Delivery completeness checks that prevent publishing a year with missing inputs."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.schema import create_inline_table
from rollbook.sources.delimited import MissingDeliveryError
from rollbook.sources.files import exists
from rollbook.sources.registers import lookup_years, read_register
from rollbook.years import (
    END_YEAR,
    FIRST_INCOME_YEAR,
    START_YEAR,
    Years,
    repeat_per_year,
    year_range,
)

INCOME_SOURCES = ("network_ties", "household_incomes", "personal_incomes")
YEARLY_SOURCES = (
    "persons",
    "education_records",
    "object_areas",
    "area_shapes",
    "municipality_sheets",
    *INCOME_SOURCES,
)


def check_year_deliveries(
    spark: SparkSession,
    data_dir: str,
    start_year: int = START_YEAR,
    end_year: int = END_YEAR + 1,
) -> DataFrame:
    """Report delivered rows per year and required source, by default through ``END_YEAR + 1``."""
    counts = count_deliveries(
        spark, data_dir, year_range(start_year, end_year), YEARLY_SOURCES
    )
    year_ready = "bool_and(row_count > 0) OVER (PARTITION BY year) AS year_ready"
    return counts.selectExpr("*", "row_count > 0 AS delivered", year_ready)


def require_deliveries(
    spark: SparkSession,
    data_dir: str,
    years: Years,
    sources: Sequence[str] = YEARLY_SOURCES,
) -> None:
    """Raise ``MissingDeliveryError`` listing every required source and year that has no rows."""
    missing = (
        count_deliveries(spark, data_dir, years, sources)
        .filter("row_count = 0")
        .collect()
    )
    if missing:
        details = ", ".join(f"{source} {year}" for year, source, _ in sorted(missing))
        raise MissingDeliveryError(f"nothing was delivered for {details}")


def count_deliveries(
    spark: SparkSession, data_dir: str, years: Years, sources: Sequence[str]
) -> DataFrame:
    """Count rows per year and source. ``object_areas`` counts only in years it has a column for."""

    def count_source_rows(source: str) -> DataFrame:
        if source == "object_areas":
            counts = read_register(spark, data_dir, source).groupBy().count()
            counts = repeat_per_year(counts, lookup_years(spark, data_dir, years))
        else:
            counts = (
                read_register(spark, data_dir, source, years).groupBy("year").count()
            )
        return counts.select("year", F.lit(source), "count")

    expected = [
        (year, source, 0)
        for year in years
        for source in sources
        if year >= FIRST_INCOME_YEAR or source not in INCOME_SOURCES
    ]
    expected_df = create_inline_table(
        spark, expected, "year int, source_name string, row_count bigint"
    )
    available_sources = [
        source for source in sources if exists(spark, f"{data_dir}/{source}.parquet")
    ]
    return (
        reduce(DataFrame.union, map(count_source_rows, available_sources), expected_df)
        .groupBy("year", "source_name")
        .agg(F.expr("max(row_count) AS row_count"))
        .join(expected_df, ["year", "source_name"], "left_semi")
    )
