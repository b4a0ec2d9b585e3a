"""Build each published table end to end from the source registers, over the default year range.

Each function runs a job and its upstream dependencies. Outputs persist in ``work_dir`` if given,
and otherwise last for the lifetime of the application. Unlike the CLI commands, these functions
process the registers as they are and continue when a year's delivery is missing.
"""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans import jobs
from rollbook.plans.panel import run_panel, write_node_files
from rollbook.plans.workspace import NodeFiles, Workspace, resolve_work_dir
from rollbook.session import run_concurrently, task_count
from rollbook.years import END_YEAR, START_YEAR, STUDY_YEARS, Years, income_years

_YEAR_RANGE = (START_YEAR, END_YEAR)


def node_mapping(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Assign contiguous ids to everyone in any person file, stable across years and runs."""
    return _make_job_runner(spark, data_dir, work_dir)(jobs.run_mapping, *_YEAR_RANGE)


def base_nodes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Identify the living residents on 1 January of each year, with their demographics."""
    run = _make_job_runner(spark, data_dir, work_dir)
    run(jobs.run_mapping, *_YEAR_RANGE)
    return run(jobs.run_base, *_YEAR_RANGE, STUDY_YEARS)


def income_nodes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return household income, its percentile and personal income per person and year."""
    run = _make_job_runner(spark, data_dir, work_dir)
    years = income_years(STUDY_YEARS)
    run(jobs.run_mapping, *_YEAR_RANGE)
    run(jobs.run_base, *_YEAR_RANGE, years)
    return run(jobs.run_income, *_YEAR_RANGE, years)


def education_nodes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return one education level per person and year, harmonized across coding schemes."""
    return _make_job_runner(spark, data_dir, work_dir)(jobs.run_education, None)


def location_nodes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the areas and move-in year for every address occupied on 1 January."""
    return _make_job_runner(spark, data_dir, work_dir)(jobs.run_locations, STUDY_YEARS)


def neighbourhood_metadata(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return each neighbourhood's name, centroid in metres and degrees, and effective radius."""
    return _make_job_runner(spark, data_dir, work_dir)(jobs.run_neighbourhoods, None)


def municipality_metadata(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return each municipality's macro-region, province, statistical region and urbanity class."""
    return _make_job_runner(spark, data_dir, work_dir)(jobs.run_municipalities, None)


def municipality_codebook(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the display name of every municipality and region code, per year."""
    return _make_job_runner(spark, data_dir, work_dir)(jobs.run_codebook, None)


def combined_nodes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, year: int = 2015
) -> DataFrame:
    """Build one year's node file by joining that year's stored stage outputs."""
    work_dir = resolve_work_dir(spark, work_dir)
    _run_stages(spark, data_dir, work_dir, [year])
    return jobs.run_combine(spark, *_YEAR_RANGE, year, work_dir)


def nodes_from_buckets(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    years: Years = STUDY_YEARS,
) -> DataFrame:
    """Build the node tables for all years by joining bucketed stage outputs without a shuffle."""
    work_dir = resolve_work_dir(spark, work_dir)
    if not Workspace(spark, work_dir).buckets:
        jobs.keep_buckets(spark, work_dir, task_count(spark))
    _run_stages(spark, data_dir, work_dir, years)
    return jobs.join_stages(spark, *_YEAR_RANGE, years, work_dir)


def node_panel(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build the node files for all years using a shared id mapping, with codebooks and reports."""
    return _make_job_runner(spark, data_dir, work_dir)(run_panel, *_YEAR_RANGE)


def publish_node_files(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    panel_dir: str | None = None,
    years: Years = STUDY_YEARS,
) -> DataFrame:
    """Export each year as one sorted gzip CSV file, then read it back and summarize each record.

    If ``panel_dir`` is set to an earlier run's working directory, export ``years`` from that run.
    """
    work_dir = resolve_work_dir(spark, work_dir)
    if panel_dir:
        files = write_node_files(spark, panel_dir, years, work_dir)
    else:
        run_panel(
            spark,
            data_dir,
            *_YEAR_RANGE,
            work_dir,
            allow_absent=True,
            single_files=True,
        )
        files = Workspace(spark, work_dir, *_YEAR_RANGE).node_files
    return reduce(DataFrame.union, (_describe_records(files, year) for year in years))


def _describe_records(files: NodeFiles, year: int) -> DataFrame:
    """Summarize each record. The reader fails if a record's field count differs from the header."""
    records = files.read(year)
    fields = records.columns[1:]
    non_empty_count = " + ".join(
        f"int(nullif(string({field}), '') IS NOT NULL)" for field in fields
    )
    return records.selectExpr(
        f"{year} AS year",
        f"'{files.name(year)}' AS file_name",
        "record_no",
        f"{len(fields)} AS field_count",
        f"{non_empty_count} AS filled_fields",
        "label",
        "id",
        "active",
        (
            "household_income"
            if "household_income" in fields
            else "bigint(NULL) AS household_income"
        ),
        "educ_level",
        "buurt_code",
    )


def _run_stages(
    spark: SparkSession, data_dir: str, work_dir: str, years: Years
) -> None:
    run = _make_job_runner(spark, data_dir, work_dir)

    def run_base_and_income() -> None:
        run(jobs.run_mapping, *_YEAR_RANGE)
        run(jobs.run_base, *_YEAR_RANGE, years)
        if income_years(years):
            run(jobs.run_income, *_YEAR_RANGE, income_years(years))

    other_jobs = (
        jobs.run_education,
        jobs.run_homes,
        jobs.run_neighbourhoods,
        jobs.run_municipalities,
    )
    run_concurrently(
        spark, [run_base_and_income, *(partial(run, job, years) for job in other_jobs)]
    )


def _make_job_runner(
    spark: SparkSession, data_dir: str, work_dir: str | None
) -> Callable[..., DataFrame]:
    """Return a job runner that passes its arguments between the data and working directories."""
    resolved_dir = resolve_work_dir(spark, work_dir)
    return lambda job, *args: job(
        spark, data_dir, *args, resolved_dir, allow_absent=True
    )
