"""Disclosure control: enforce a minimum cell size on tables leaving the secure environment."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.joins import join_attributes, skew_join
from rollbook.plans.study import Study
from rollbook.plans.workspace import Output, Workspace, resolve_work_dir
from rollbook.sources.scratch import materialize, snapshot
from rollbook.years import STUDY_YEARS, Years, fill_missing_years

# Area levels from finest to coarsest, each mapped to the SQL expression for its code.
LEVELS = {
    "buurt": "buurt_code",
    "wijk": "wijk_code",
    "gemeente": "gemeente_code",
    "country": "'ALL'",
}
RELEASE_SCHEMA = """
    year int, area_level string, area_code string, migrant_generation tinyint, income_quintile int,
    people bigint"""

_CELL = ["year", "area_code", "migrant_generation", "income_quintile"]


class UnsafeReleaseError(RuntimeError):
    """Raised when a table contains a cell below the minimum size."""


def pool_small_cells(counts: DataFrame, min_size: int) -> tuple[DataFrame, DataFrame]:
    """Return the releasable cells and the rows of ``counts`` suppressed at every area level.

    Each level releases cells with at least ``min_size`` people and rolls the rest up to the next.
    """
    released = []
    for level, code_sql in LEVELS.items():
        pending = materialize(counts, "cells").withColumn("area_code", F.expr(code_sql))
        cells = pending.groupBy(*_CELL).agg(F.expr("sum(people) AS people"))
        safe_cells = cells.filter(f"area_code IS NOT NULL AND people >= {min_size}")
        released.append(
            safe_cells.selectExpr(
                "year", f"'{level}' AS area_level", *_CELL[1:], "people"
            )
        )
        counts = skew_join(pending, safe_cells.select(*_CELL), _CELL, "left_anti")
    return reduce(DataFrame.union, released), counts


def safe_area_counts(
    spark: SparkSession,
    data_dir: str,
    years: Years = STUDY_YEARS,
    min_size: int = 10,
    output_dir: str | None = None,
) -> DataFrame:
    """Count people by area, origin and income quintile, pooling small cells into larger areas.

    Writes the table as CSV and separately reports the number of people suppressed per year.
    """
    study = Study(spark, data_dir, years)
    workspace = Workspace(spark, resolve_work_dir(spark, output_dir))
    active_people = study.ranked_income.filter("active")
    counts = (
        join_attributes(active_people, [study.person_records, study.homes])
        .groupBy(
            "year",
            "buurt_code",
            "wijk_code",
            "gemeente_code",
            F.expr("coalesce(migrant_generation, -1Y) AS migrant_generation"),
            F.expr(
                "coalesce(int(ceil(household_income_percentile / 20)), -1) AS income_quintile"
            ),
        )
        .agg(F.expr("count(*) AS people"))
    )
    safe_cells, suppressed = pool_small_cells(counts, min_size)
    released = snapshot(safe_cells, "release", small=f"count_if(people < {min_size})")
    if released.measures["small"]:
        raise UnsafeReleaseError(
            f"{released.measures['small']} cells have under {min_size} people"
        )
    suppressed_by_year = suppressed.groupBy("year").agg(
        F.expr("sum(people) AS withheld")
    )
    years = study.income_years
    workspace.report_years(
        "withheld", fill_missing_years(suppressed_by_year, years), years
    )
    return Output(spark, f"{workspace.folder}/area_counts", RELEASE_SCHEMA).write(
        released.table
    )
