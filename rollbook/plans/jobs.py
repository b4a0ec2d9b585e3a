"""One batch job per stage. Each writes its output to a working directory and returns it.

All requested years are processed in a single query plan, and rerunning a year overwrites only that
year. Where ``years`` is optional, ``None`` selects every year in the source. A job fails before
writing if a required delivery is missing for any year, unless ``allow_absent`` is set.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators.joins import join_attributes, repartition_for_fan_out
from rollbook.operators.keys import non_null_counts
from rollbook.operators.schema import create_inline_table
from rollbook.plans import reports
from rollbook.plans.study import Edition, Study, read_education
from rollbook.plans.workspace import Workspace, YearlyOutput
from rollbook.quality.deliveries import INCOME_SOURCES, require_deliveries
from rollbook.session import run_concurrently
from rollbook.sources.registers import read_register
from rollbook.sources.scratch import materialize, scratch_scope
from rollbook.stages.base import DEMOGRAPHICS, aggregate_active_years
from rollbook.stages.combine import combine_stages, repartition_by_id_range
from rollbook.stages.education import CODING_PERIODS, CodingPeriod
from rollbook.stages.income import build_income
from rollbook.stages.municipalities import build_codebook, build_municipalities
from rollbook.stages.neighbourhoods import build_neighbourhoods
from rollbook.years import (
    FIRST_INCOME_YEAR,
    Years,
    repeat_per_year,
    income_years,
    year_range,
)


@scratch_scope()
def run_mapping(
    spark: SparkSession,
    data_dir: str,
    start_year: int,
    end_year: int,
    work_dir: str,
    allow_absent: bool = False,
) -> DataFrame:
    """Assign an id to every person registered from ``start_year`` to ``end_year``."""
    study = Study(spark, data_dir, year_range(start_year, end_year))
    _check_deliveries(spark, data_dir, study.years, allow_absent, "persons")
    return Workspace(spark, work_dir, start_year, end_year).mapping.write(study.mapping)


def run_base(
    spark: SparkSession,
    data_dir: str,
    start_year: int,
    end_year: int,
    years: Years,
    input_dir: str,
    output_dir: str | None = None,
    editions: Mapping[int, Edition] | None = None,
    allow_absent: bool = False,
) -> DataFrame:
    """Build the base table: the id mapping in ``input_dir`` plus active flags and demographics.

    Writes a yearly report of people excluded as deceased and residents missing from the mapping.
    """
    _require_years_in_range(years, start_year, end_year)
    mapping = Workspace(spark, input_dir, start_year, end_year).mapping.read()
    _check_deliveries(spark, data_dir, years, allow_absent, "persons")
    workspace = Workspace(spark, output_dir or input_dir, start_year, end_year)
    study = Study(spark, data_dir, years, mapping, editions)
    base, _ = run_concurrently(
        spark,
        [
            lambda: workspace.base.write(study.base, years),
            lambda: reports.report_population(workspace, study),
        ],
    )
    return base


def run_residents(
    spark: SparkSession,
    data_dir: str,
    start_year: int,
    end_year: int,
    years: Years,
    work_dir: str,
    editions: Mapping[int, Edition],
    allow_absent: bool = False,
) -> DataFrame:
    """Write the base table using point-in-time address editions, with homes from the latest one."""
    _require_years_in_range(years, start_year, end_year)
    _check_deliveries(spark, data_dir, years, allow_absent, "persons", "object_areas")
    mapping = Workspace(spark, work_dir, start_year, end_year).mapping.read()
    study = Study(spark, data_dir, years, mapping, editions, allow_absent=allow_absent)
    edition_rows = [(year, edition.year) for year, edition in editions.items()]
    columns = [
        "label",
        "id",
        "edition",
        "active",
        *DEMOGRAPHICS,
        "household_change_year",
    ]
    residents = (
        join_attributes(study.base, [study.homes])
        .join(
            create_inline_table(spark, edition_rows, "year int, edition int"),
            "year",
            "left",
        )
        .select("year", *columns, "buurt_code")
    )
    output_dir = f"{work_dir}/residents_{start_year}_{end_year}"
    output = YearlyOutput(spark, output_dir, residents.drop("year").schema.toDDL())
    return output.write(residents, years)


@scratch_scope()
def run_income(
    spark: SparkSession,
    data_dir: str,
    start_year: int,
    end_year: int,
    years: Years,
    work_dir: str,
    allow_absent: bool = False,
) -> DataFrame:
    """Compute household and personal income for the people in the stored base table.

    Reports household counts by size and number of earners, and the share with no earner.
    """
    _require_years_in_range(years, start_year, end_year)
    if min(years) < FIRST_INCOME_YEAR:
        raise ValueError(
            f"{min(years)} has no incomes: they begin in {FIRST_INCOME_YEAR}"
        )
    _check_deliveries(spark, data_dir, years, allow_absent, *INCOME_SOURCES)
    workspace = Workspace(spark, work_dir, start_year, end_year)
    activity = materialize(
        aggregate_active_years(workspace.base.read_for_joining(years)), "people"
    )
    study = Study(spark, data_dir, years, mapping=activity.select("id", "label"))
    study.tracked_ids = repartition_for_fan_out(activity, "label")
    ranked_income = study.ranked_with_earners()
    income = build_income(ranked_income, study.yearly("personal_incomes"))
    output_df, _ = run_concurrently(
        spark,
        [
            lambda: workspace.income.write(income, years),
            lambda: reports.report_households(workspace, ranked_income, years),
        ],
    )
    return output_df


def run_education(
    spark: SparkSession,
    data_dir: str,
    years: Years | None,
    output_dir: str,
    eras: Sequence[CodingPeriod] = CODING_PERIODS,
    allow_absent: bool = False,
) -> DataFrame:
    """Normalize education codes across coding periods to one level per person and year."""
    _check_deliveries(spark, data_dir, years, allow_absent, "education_records")
    education = read_education(spark, data_dir, years, eras)
    return Workspace(spark, output_dir).education.write(education, years)


def run_locations(
    spark: SparkSession,
    data_dir: str,
    years: Years,
    output_dir: str,
    allow_absent: bool = False,
) -> DataFrame:
    """Map every 1 January address to its area codes, and report spell and non-null counts."""
    _check_deliveries(spark, data_dir, years, allow_absent, "object_areas")
    workspace = Workspace(spark, output_dir)
    study = Study(spark, data_dir, years, allow_absent=allow_absent)
    locations = workspace.locations.write(study.locations, years)
    reports.report_locations(workspace, study, non_null_counts(locations, by=["year"]))
    return locations


def run_homes(
    spark: SparkSession,
    data_dir: str,
    years: Years,
    output_dir: str,
    allow_absent: bool = False,
) -> DataFrame:
    """Select one address per person as of 1 January for the node file."""
    _check_deliveries(spark, data_dir, years, allow_absent, "object_areas")
    homes = Study(spark, data_dir, years, allow_absent=allow_absent).homes
    return Workspace(spark, output_dir).homes.write(homes, years)


def run_neighbourhoods(
    spark: SparkSession,
    data_dir: str,
    years: Years | None,
    output_dir: str,
    allow_absent: bool = False,
) -> DataFrame:
    """Compute neighbourhood geometry metrics from each year's area shapes."""
    _check_deliveries(spark, data_dir, years, allow_absent, "area_shapes")
    neighbourhoods = build_neighbourhoods(
        read_register(spark, data_dir, "area_shapes", years)
    )
    partitioned_df = neighbourhoods.repartitionByRange("year", "buurt_code")
    return Workspace(spark, output_dir).neighbourhoods.write(
        partitioned_df, years, sort_by=["buurt_code"]
    )


def run_municipalities(
    spark: SparkSession,
    data_dir: str,
    years: Years | None,
    output_dir: str,
    allow_absent: bool = False,
) -> DataFrame:
    """Extract each municipality's regions from the sheets and report yearly municipality counts."""
    _check_deliveries(spark, data_dir, years, allow_absent, "municipality_sheets")
    workspace = Workspace(spark, output_dir)
    sheets = read_register(spark, data_dir, "municipality_sheets", years)
    municipalities = workspace.municipalities.write(build_municipalities(sheets), years)
    reports.report_municipalities(workspace, municipalities, years)
    return municipalities


def run_codebook(
    spark: SparkSession,
    data_dir: str,
    years: Years | None,
    output_dir: str,
    allow_absent: bool = False,
) -> DataFrame:
    """Write the codebook that maps municipality and region codes to names."""
    _check_deliveries(spark, data_dir, years, allow_absent, "municipality_sheets")
    sheets = read_register(spark, data_dir, "municipality_sheets", years)
    codebook = build_codebook(
        sheets, read_register(spark, data_dir, "code_lists", years)
    )
    return Workspace(spark, output_dir).codebook.write(codebook, years)


def keep_buckets(spark: SparkSession, work_dir: str, buckets: int) -> None:
    """Enable bucketed copies of a working directory's person tables for shuffle-free joins.

    Subsequent runs of the base, income, education and homes stages bucket their rows by year and
    label. Bucketing replaces the shuffle before the CSV write; the CSV outputs are unchanged. Joins
    run one task per bucket, so use at least as many buckets as the cluster has cores.
    """
    Workspace(spark, work_dir).keep_buckets(buckets)


def join_stages(
    spark: SparkSession, start_year: int, end_year: int, years: Years, work_dir: str
) -> DataFrame:
    """Join the stored stage outputs into the node table for ``years``, with income if available.

    Raises ``MissingOutputError`` if a stage has not been run for one of the years.
    """
    _require_years_in_range(years, start_year, end_year)
    workspace = Workspace(spark, work_dir, start_year, end_year)
    years_with_income = income_years(years)
    return combine_stages(
        workspace.base.read_for_joining(years),
        (
            workspace.income.read_for_joining(years_with_income)
            if years_with_income
            else None
        ),
        workspace.education.read_for_joining(years),
        workspace.homes.read_for_joining(years),
        workspace.neighbourhoods.read(years),
        workspace.municipalities.read(years),
    )


def run_combine(
    spark: SparkSession,
    start_year: int,
    end_year: int,
    year: int,
    work_dir: str,
    single_files: bool = False,
) -> DataFrame:
    """Join one year's stored stage outputs into its node table, ordered by id.

    If ``single_files`` is set, the table is also exported as one file in ``yearly_node_files``. An
    existing export is always refreshed. Raises ``MissingOutputError`` if a stage has not been run
    for that year.
    """
    nodes = join_stages(spark, start_year, end_year, [year], work_dir)
    workspace = Workspace(spark, work_dir, start_year, end_year)
    person_count = workspace.base.read_for_joining([year]).count()
    partitioned_df = repartition_by_id_range(nodes, person_count, [year])
    output_df = workspace.nodes(year).write(
        partitioned_df.drop("year").sortWithinPartitions("id")
    )
    if single_files or workspace.node_files.has(year):
        workspace.node_files.write(
            repeat_per_year(output_df, [year]), person_count, [year]
        )
    return output_df


def _check_deliveries(
    spark: SparkSession,
    data_dir: str,
    years: Years | None,
    allow_absent: bool,
    *sources: str,
) -> None:
    if years and not allow_absent:
        require_deliveries(spark, data_dir, years, sources)


def _require_years_in_range(years: Years, start_year: int, end_year: int) -> None:
    if not years or not set(years) <= set(year_range(start_year, end_year)):
        raise ValueError(
            f"years {list(years)} are not part of the range {start_year}-{end_year}"
        )
