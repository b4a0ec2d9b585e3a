"""Education level per person and year, harmonized across coding periods."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.codes import leading_digit, zero_pad
from rollbook.functions.numbers import nan_to_null
from rollbook.operators.joins import skew_join
from rollbook.operators.keys import drop_leading_row, get_latest_per_key

EDUCATION_SCHEMA = "label bigint, educ_weight double, educ_level string"
COURSE_WIDTH = 5


@dataclass(frozen=True)
class CodingPeriod:
    """From ``first_year`` on, ``column`` holds level codes, or course numbers if ``by_course``.

    The earliest period also applies to all preceding years.
    """

    first_year: int
    column: str
    by_course: bool = False


CODING_PERIODS = (
    CodingPeriod(2009, "legacy_code", by_course=True),
    CodingPeriod(2013, "level_code_2016"),
    CodingPeriod(2019, "level_code_2021"),
)


def get_course_list(code_lists: DataFrame) -> DataFrame:
    """Return the course list without its embedded header row."""
    return drop_leading_row(code_lists.filter("list_name = 'course'"), "row_no")


def build_crosswalk(code_lists: DataFrame) -> DataFrame:
    """Map each ``course`` to the ``level_code`` of its class, or null if the class is unknown."""
    courses = get_course_list(code_lists).selectExpr(
        "code AS course", "maps_to AS class", "row_no"
    )
    classes = code_lists.filter("list_name = 'course_class'").selectExpr(
        "code AS class", "maps_to AS level_code", "row_no"
    )
    return (
        get_latest_per_key(courses, ["course"], ["row_no"])
        .join(get_latest_per_key(classes, ["class"], ["row_no"]), "class", "left")
        .filter("course IS NOT NULL")
        .select("course", "level_code")
    )


def select_source_codes(
    records: DataFrame, periods: Sequence[CodingPeriod] = CODING_PERIODS
) -> DataFrame:
    """Select ``source_code`` from the column for each record's coding period, with no fallback."""
    return records.select(
        "year",
        "label",
        nan_to_null("educ_weight").alias("educ_weight"),
        _case_by_period(periods, lambda period: period.column).alias("source_code"),
    )


def is_course_coded(periods: Sequence[CodingPeriod] = CODING_PERIODS) -> Column:
    """Return whether a row's year falls in a period that is coded by course."""
    return _case_by_period(periods, lambda period: str(period.by_course))


def apply_crosswalk(
    df: DataFrame,
    crosswalk: DataFrame,
    periods: Sequence[CodingPeriod] = CODING_PERIODS,
) -> DataFrame:
    """Map ``source_code`` to ``educ_level`` and add ``kept``, which is false for unknown courses."""
    by_course = is_course_coded(periods)
    courses = df.filter(by_course).withColumn(
        "course", zero_pad("source_code", COURSE_WIDTH)
    )
    joined = skew_join(
        courses, crosswalk.selectExpr("*", "true AS listed"), ["course"], "left"
    )
    course_coded = joined.select(
        *df.columns, leading_digit("level_code"), F.isnotnull("listed")
    )
    level_coded = df.filter(~by_course).select(
        "*", leading_digit("source_code"), F.lit(True)
    )
    return course_coded.union(level_coded).toDF(*df.columns, "educ_level", "kept")


def build_education(
    records: DataFrame,
    crosswalk: DataFrame,
    periods: Sequence[CodingPeriod] = CODING_PERIODS,
) -> DataFrame:
    """Build the education stage: weight and level per year and label."""
    recoded = apply_crosswalk(
        select_source_codes(records, periods).distinct(), crosswalk, periods
    )
    return recoded.filter("kept").select("year", "label", "educ_weight", "educ_level")


def _case_by_period(
    periods: Sequence[CodingPeriod], to_sql: Callable[[CodingPeriod], str]
) -> Column:
    earliest, *later_periods = sorted(periods, key=lambda period: period.first_year)
    case_sql = to_sql(earliest)
    for period in later_periods:
        case_sql = f"IF(year >= {period.first_year}, {to_sql(period)}, {case_sql})"
    return F.expr(case_sql)
