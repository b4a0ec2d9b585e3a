"""Data quality reports that stages write to a working directory, one file per report and year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.schema import create_inline_table
from rollbook.plans.study import Study
from rollbook.plans.workspace import Workspace
from rollbook.stages.base import audit_population
from rollbook.stages.households import (
    HOUSEHOLD_KEYS,
    count_by_size_and_earners,
    summarize_earner_classes,
)
from rollbook.years import Years, fill_missing_years

_SUMMARY_SCHEMA = """
    year int, file_rows bigint, cumulative_people bigint, removed_as_dead bigint,
    outside_universe bigint, active_people bigint, households bigint, no_earner bigint,
    multiple_earner bigint, no_earner_percent double, spells_read bigint, location_rows bigint,
    located_rows bigint, municipalities bigint"""
_SINGLE_ROW_REPORTS = (
    "universe",
    "population",
    "households_without_earner",
    "spells_read",
)


def report_population(workspace: Workspace, study: Study) -> None:
    """Report people excluded as deceased and residents missing from the id mapping."""
    audit = audit_population(study.activity, study.mapping, study.years)
    workspace.report_years("population", audit, study.years)


def report_households(workspace: Workspace, people: DataFrame, years: Years) -> None:
    """Report household counts by size and number of earners.

    ``people`` must have an ``earners`` column with the earner count of each person's household.
    """
    households = people.filter("active").groupBy(*HOUSEHOLD_KEYS, "earners")
    counts = count_by_size_and_earners(households.agg(F.expr("count(*) AS size")))
    rows = workspace.report_years("households_by_size_and_earners", counts, years)
    report_df = create_inline_table(
        workspace.spark, (row.values() for row in rows), counts.schema.toDDL()
    )
    workspace.report_years(
        "households_without_earner", summarize_earner_classes(report_df), years
    )


def report_locations(
    workspace: Workspace, study: Study, non_null_counts: DataFrame
) -> None:
    """Report the number of spells read and the non-null counts per year and location column."""
    spell_count = study.spells.count()
    rows = [{"year": year, "spells_read": spell_count} for year in study.years]
    workspace.report_years("spells_read", rows, study.years)
    workspace.report_years("locations", non_null_counts, study.years)


def report_municipalities(
    workspace: Workspace, df: DataFrame, years: Years | None
) -> None:
    counts = df.groupBy("year").count()
    report_df = fill_missing_years(counts, years) if years else counts
    workspace.report_years("municipalities", report_df, years)


def summarise_reports(spark: SparkSession, work_dir: str, years: Years) -> DataFrame:
    """Return the key metrics from a run's stored reports, one row per year."""
    workspace, rows = Workspace(spark, work_dir), []
    for year in years:
        metrics = {"location_rows": 0, "located_rows": 0}
        for row in (
            row
            for name in _SINGLE_ROW_REPORTS
            for row in workspace.read_report(name, year)
        ):
            metrics |= row
        for row in workspace.read_report("locations", year):
            if row["column_name"] == "buurt_code":
                metrics |= {
                    "location_rows": row["total_rows"],
                    "located_rows": row["filled_rows"],
                }
        metrics["municipalities"] = workspace.read_report("municipalities", year)[0][
            "count"
        ]
        rows.append(
            [metrics.get(field.split()[0]) for field in _SUMMARY_SCHEMA.split(",")]
        )
    return create_inline_table(spark, rows, _SUMMARY_SCHEMA)
