"""End-to-end pipeline that builds a node file and a codebook per year from the registers."""

import logging
from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.joins import repartition_for_fan_out
from rollbook.operators.schema import create_inline_table
from rollbook.plans import reports
from rollbook.plans.jobs import run_mapping
from rollbook.plans.ledger import Attempt, RunLedger
from rollbook.plans.study import Edition, Study
from rollbook.plans.workspace import NodeFiles, Workspace
from rollbook.quality.audits import universe_growth
from rollbook.quality.deliveries import require_deliveries
from rollbook.session import run_concurrently, small_tasks
from rollbook.sources.exports import MissingOutputError
from rollbook.sources.scratch import materialize, scratch_scope, snapshot
from rollbook.stages.combine import (
    validate_one_row_per_person,
    repartition_by_id_range,
    join_people,
    with_areas,
)
from rollbook.stages.income import build_income
from rollbook.stages.location import count_non_null_locations
from rollbook.years import Years, year_range

log = logging.getLogger(__name__)


def run_panel(
    spark: SparkSession,
    data_dir: str,
    start_year: int,
    end_year: int,
    work_dir: str,
    years_per_pass: int | None = None,
    on_published: Callable[[int], None] | None = None,
    redo: Years = (),
    editions: Mapping[int, Edition] | None = None,
    recorded_by: date | None = None,
    allow_absent: bool = False,
    single_files: bool = False,
) -> DataFrame:
    """Build and publish every year not yet published in ``work_dir``, and return the panel.

    Repeating the call resumes an interrupted run: it reuses the stored mapping and published years
    and rebuilds the rest. By default all years share one query plan, which scans each cumulative
    register only once. ``years_per_pass`` processes them in batches, trading extra scans for less
    scratch space and less recomputation after a failure.
    ``on_published`` is called with each year as soon as it is available. Years in ``redo`` are
    rebuilt with the same mapping; their previous output stays readable until the rebuild succeeds.
    If ``single_files`` is set, each year is also exported as one file in ``yearly_node_files``. An
    existing export is always refreshed.

    Unless ``allow_absent`` is set, the run first checks that no year is missing a delivery. Stage
    reports are written per year. See ``Study`` for ``editions`` and ``recorded_by``.
    """
    years = year_range(start_year, end_year)
    workspace = Workspace(spark, work_dir, start_year, end_year)
    ledger = RunLedger(spark, work_dir)
    attempt = ledger.begin_attempt(start_year, end_year)
    if not allow_absent:
        with attempt.stage("deliveries", years):
            require_deliveries(spark, data_dir, years)

    if not ledger.is_finished("mapping"):
        mapping_job = partial(
            run_mapping, spark, data_dir, start_year, end_year, work_dir, True
        )
        with attempt.stage("mapping", years):
            growth = universe_growth(spark, data_dir, years)
            run_concurrently(
                spark,
                [
                    mapping_job,
                    lambda: workspace.report_years("universe", growth, years),
                ],
            )
        ledger.mark_finished("mapping", attempt)
    mapping = workspace.mapping.read()

    reused_years = sorted(ledger.published_years().keys() - set(redo))
    pending_years = [year for year in years if year not in reused_years]
    log.info("%d of %d years are already published", len(reused_years), len(years))
    if single_files and (
        export_years := [
            year for year in reused_years if not workspace.node_files.has(year)
        ]
    ):
        write_node_files(spark, work_dir, export_years, work_dir)
    batch_size = years_per_pass or len(years)
    for offset in range(0, len(pending_years), batch_size):
        batch_years = pending_years[offset : offset + batch_size]
        study = Study(
            spark, data_dir, batch_years, mapping, editions, recorded_by, allow_absent
        )
        with small_tasks(spark, mapping.count() * len(batch_years)):
            _write_years(study, workspace, attempt, single_files)
        for year in study.years:
            ledger.mark_finished(year, attempt)
            if on_published:
                on_published(year)
    return read_panel(spark, start_year, end_year, work_dir)


def read_panel(
    spark: SparkSession, start_year: int, end_year: int, work_dir: str
) -> DataFrame:
    """Read all published years of a run, ignoring files from incomplete years."""
    years = sorted(RunLedger(spark, work_dir).published_years())
    if not years:
        raise MissingOutputError(f"no year has been published in {work_dir}")
    return Workspace(spark, work_dir, start_year, end_year).panel.read(years)


def open_panel(spark: SparkSession, panel_dir: str, years: Years) -> DataFrame:
    """Read ``years`` from a stored panel. Raises ``MissingOutputError`` if any is unpublished."""
    ledger = RunLedger(spark, panel_dir)
    if missing := sorted(set(years) - ledger.published_years().keys()):
        raise MissingOutputError(
            f"{panel_dir} has not published {', '.join(map(str, missing))}"
        )
    return Workspace(spark, panel_dir, *ledger.year_range()).panel.read(years)


def write_node_files(
    spark: SparkSession, panel_dir: str, years: Years, output_dir: str
) -> NodeFiles:
    """Export ``years`` from a stored panel as one sorted, gzipped CSV file per year."""
    panel = open_panel(spark, panel_dir, years)
    year_bounds = RunLedger(spark, panel_dir).year_range()
    node_files = Workspace(spark, output_dir, *year_bounds).node_files
    node_files.write(
        panel, Workspace(spark, panel_dir, *year_bounds).mapping.read().count(), years
    )
    return node_files


def panel_totals(
    spark: SparkSession, start_year: int, end_year: int, work_dir: str
) -> DataFrame:
    """Compute control totals per published year, with the number of the attempt that wrote it."""
    attempt_by_year = RunLedger(spark, work_dir).published_years()
    totals = (
        read_panel(spark, start_year, end_year, work_dir)
        .groupBy("year")
        .agg(
            F.expr("count(*) AS people"),
            F.expr("count_if(active) AS active_people"),
            F.expr("count(buurt_centroid_x, provincie) AS located_people"),
            F.expr("count(educ_level) AS educated_people"),
            F.expr("sum(household_income) AS income_total"),
        )
    )
    attempts_df = create_inline_table(
        spark, attempt_by_year.items(), "year int, written_by int"
    )
    return attempts_df.join(totals, "year", "left").fillna(
        0, totals.drop("income_total").columns
    )


@scratch_scope()
def _write_years(
    study: Study, workspace: Workspace, attempt: Attempt, single_files: bool
) -> None:
    """Run all stages for the years of ``study``, writing node files only if validation passes.

    Only tables with multiple consumers are materialized. Base, education and homes feed directly
    into the join and are logged as part of the combine stage.
    """
    years = study.years

    def run_stage(name: str, func: Callable, stage_years: Years = years):
        with attempt.stage(name, stage_years):
            return func()

    def make_materialize_task(name: str) -> Callable[[], DataFrame]:
        return partial(run_stage, name, lambda: materialize(getattr(study, name), name))

    def report_sources() -> None:
        reports.report_population(workspace, study)
        non_null_counts = count_non_null_locations(
            study.spells, study.object_areas, years
        )
        reports.report_locations(workspace, study, non_null_counts)

    activity_snapshot = run_stage(
        "activity", lambda: snapshot(study.tracked_ids, "people")
    )
    study.tracked_ids = repartition_for_fan_out(activity_snapshot.table, "label")
    ranked_income, neighbourhoods, municipalities, codebook, _ = run_concurrently(
        study.spark,
        [
            partial(run_stage, "income", study.ranked_with_earners, study.income_years),
            *map(
                make_materialize_task, ["neighbourhoods", "municipalities", "codebook"]
            ),
            partial(run_stage, "source reports", report_sources),
        ],
    )

    def combine() -> DataFrame:
        income = build_income(ranked_income, study.yearly("personal_incomes"))
        return materialize(
            join_people(study.base, income, study.education, study.homes), "combine"
        )

    def report_results() -> None:
        reports.report_households(workspace, ranked_income, years)
        reports.report_municipalities(workspace, municipalities, years)

    people, _ = run_concurrently(
        study.spark,
        [
            partial(run_stage, "combine", combine),
            partial(run_stage, "stage reports", report_results),
        ],
    )
    run_stage(
        "check",
        lambda: validate_one_row_per_person(people, activity_snapshot.rows, years),
    )
    panel = with_areas(people, neighbourhoods, municipalities)
    partitioned_df = repartition_by_id_range(panel, activity_snapshot.rows, years)
    export_years = [
        year for year in years if single_files or workspace.node_files.has(year)
    ]
    with attempt.stage("write", years):
        run_concurrently(
            study.spark,
            [
                lambda: workspace.panel.write(partitioned_df, years, ["id"]),
                lambda: workspace.node_files.write(
                    panel, activity_snapshot.rows, export_years
                ),
                lambda: workspace.codebook.write(codebook, years),
            ],
        )
