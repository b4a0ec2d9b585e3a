"""Intermediate tables for resolving address spells to area codes."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.codes import NO_AREA, area_hierarchy, null_if_token
from rollbook.functions.dates import year_of_ymd
from rollbook.operators.keys import non_null_counts
from rollbook.plans.study import Study
from rollbook.plans.workspace import Output, resolve_work_dir
from rollbook.sources.registers import (
    ADDRESS,
    SCHEMAS,
    read_object_areas,
    read_register,
)
from rollbook.stages.location import (
    area_code_for_year_sql,
    join_spells_to_areas,
    spells_on_new_year,
)
from rollbook.years import STUDY_YEARS, repeat_per_year


def spell_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each spell's validity period, the only part of it that determines active status."""
    spells = read_register(spark, data_dir, "address_spells")
    return spells.selectExpr("label", "valid_from", "valid_to", "row_no AS spell_no")


def exported_address_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the address history as gzip CSV in source order, for tools that can't read Parquet."""
    path = f"{resolve_work_dir(spark, output_dir)}/address_history"
    output = Output(spark, path, SCHEMAS["address_spells"])
    return output.write(
        read_register(spark, data_dir, "address_spells").orderBy("row_no")
    )


def spell_start_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each spell's start year from ``valid_from``, where it can be parsed."""
    spells = read_register(spark, data_dir, "address_spells")
    return spells.select(
        "row_no", "valid_from", year_of_ymd("valid_from").alias("start_year")
    )


def new_year_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spells valid on 1 January of each study year."""
    spells = spells_on_new_year(
        read_register(spark, data_dir, "address_spells"), STUDY_YEARS
    )
    return spells.select("year", "row_no", "label", "valid_from", "valid_to", *ADDRESS)


def looked_up_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the 1 January spells to their raw area codes from the address lookup."""
    study = Study(spark, data_dir)
    spells_with_areas = join_spells_to_areas(
        study.spells, study.object_areas, STUDY_YEARS
    )
    return spells_with_areas.select(
        "year", "label", "valid_from", "row_no", *ADDRESS, "raw_code"
    )


def location_fill_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the 1 January spells and the non-null values in each location column, per year."""
    return non_null_counts(Study(spark, data_dir).locations, by=["year"])


def address_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the address lookup by year, with a null code for addresses outside every area."""
    lookup = repeat_per_year(
        read_object_areas(spark, data_dir, STUDY_YEARS).distinct(), STUDY_YEARS
    )
    yearly_codes = lookup.selectExpr(
        "year", *ADDRESS, f"{area_code_for_year_sql(STUDY_YEARS)} AS code"
    )
    return yearly_codes.withColumn("code", null_if_token("code", NO_AREA))


def address_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the municipality, district and neighbourhood of every mapped address, per year."""
    return (
        address_codes(spark, data_dir)
        .dropna()
        .select("year", *ADDRESS, *area_hierarchy("code"))
    )
