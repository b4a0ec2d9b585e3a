"""Intermediate tables for harmonising three successive coding schemes into one education level."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.codes import leading_digit, zero_pad
from rollbook.sources.registers import read_register
from rollbook.stages.education import (
    COURSE_WIDTH,
    apply_crosswalk,
    build_crosswalk,
    get_course_list,
    select_source_codes,
    is_course_coded,
)


def education_source_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct education records in a common schema, using each year's code column."""
    return select_source_codes(
        read_register(spark, data_dir, "education_records")
    ).distinct()


def padded_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-null course numbers with their leading zeros restored."""
    records = read_register(spark, data_dir, "education_records").filter(
        "legacy_code IS NOT NULL"
    )
    course = zero_pad("legacy_code", COURSE_WIDTH).alias("course")
    return records.select("year", "label", "legacy_code", course)


def levels_by_coding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's level under the 2016 and 2021 schemes, to compare where both exist."""
    return read_register(spark, data_dir, "education_records").select(
        "year",
        "label",
        leading_digit("level_code_2016").alias("level_2016"),
        leading_digit("level_code_2021").alias("level_2021"),
    )


def course_list_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the course list, excluding its header, with the record count for each course."""
    courses = get_course_list(read_register(spark, data_dir, "code_lists"))
    return _with_record_counts(
        spark, data_dir, courses.selectExpr("code AS course", "row_no", "maps_to")
    )


def crosswalk_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the course-to-level crosswalk with the record count for each course."""
    crosswalk = build_crosswalk(read_register(spark, data_dir, "code_lists"))
    return _with_record_counts(spark, data_dir, crosswalk)


def recoded_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct education record with its level and whether the stage retains it."""
    crosswalk = build_crosswalk(read_register(spark, data_dir, "code_lists"))
    return apply_crosswalk(education_source_codes(spark, data_dir), crosswalk)


def _with_record_counts(
    spark: SparkSession, data_dir: str, courses: DataFrame
) -> DataFrame:
    """Add each course's count of distinct records from the years that use course codes."""
    course_records = education_source_codes(spark, data_dir).filter(is_course_coded())
    course = zero_pad("source_code", COURSE_WIDTH).alias("course")
    record_counts = course_records.groupBy(course).agg(F.expr("count(*) AS records"))
    return courses.join(record_counts, "course", "left").fillna({"records": 0})
