"""Tests for job outputs in the working directory, including after reruns and failures."""

import json
import re
import shutil
from pathlib import Path

import pytest

from rollbook import cli
from rollbook.operators.schema import MissingColumnError
from rollbook.plans import jobs
from rollbook.plans.ledger import RunLedger, RangeMismatchError
from rollbook.plans.panel import panel_totals, read_panel, run_panel
from rollbook.plans.releases import compare_releases, publish_release, release_folder
from rollbook.plans.reports import summarise_reports
from rollbook.plans.study import Study
from rollbook.plans.workspace import Workspace
from rollbook.quality.audits import active_completeness
from rollbook.sources import scratch
from rollbook.sources.delimited import MissingDeliveryError
from rollbook.sources.exports import MissingOutputError
from rollbook.stages.combine import (
    INCOME_COLUMNS,
    NODE_COLUMNS,
    InvalidPanelError,
    join_people,
)
from tests.registers import make_small_population, write_registers, write_rows
from tests.support import get_file_mtimes, read_parts, rows


def report(work_dir: Path, name: str, year: int = 2015) -> list[dict]:
    return json.loads((work_dir / "reports" / name / f"{year}.json").read_text())


def read_run_log(work_dir: Path, attempt: int) -> dict[str, dict]:
    lines = (
        (work_dir / f"run/logs/attempt-{attempt:04d}.jsonl").read_text().splitlines()
    )
    return {entry["stage"]: entry for entry in map(json.loads, lines)}


@pytest.fixture(scope="module")
def staged(spark, population, tmp_path_factory):
    """Run every stage through the CLI and return the working directory."""
    work_dir = tmp_path_factory.mktemp("stages")
    data_args = f"--data-dir {population} --allow-absent"
    range_args = "--start-year 2010 --end-year 2015"
    stages = [
        "education",
        "locations",
        "homes",
        "neighbourhoods",
        "municipalities",
        "codebook",
    ]
    for command in [
        f"mapping {data_args} {range_args} --work-dir {work_dir}",
        f"base {data_args} {range_args} --years 2010,2014-2015 --input-dir {work_dir}",
        f"income {data_args} {range_args} --years 2015 --work-dir {work_dir}",
        *[
            f"{stage} {data_args} --years 2010,2015 --output-dir {work_dir}"
            for stage in stages
        ],
        f"combine {range_args} --year 2010 --work-dir {work_dir}",
        f"combine {range_args} --year 2015 --work-dir {work_dir}",
    ]:
        cli.main(command.split())
    return work_dir


def test_node_files_are_sorted_by_id_and_omit_income_before_2011(staged):
    nodes_2010, nodes_2015 = (
        read_parts(staged / f"nodes_2010_2015_year_{year}") for year in (2010, 2015)
    )
    assert [row["id"] for row in nodes_2015] == [str(n) for n in range(10)]
    assert list(nodes_2015[0]) == list(NODE_COLUMNS)
    assert list(nodes_2010[0]) == [
        column for column in NODE_COLUMNS if column not in INCOME_COLUMNS
    ]
    assert (nodes_2015[0]["household_income"], nodes_2015[2]["household_income"]) == (
        "37500",
        "",
    )


def test_neighbourhood_output_is_sorted_and_preserves_names(staged):
    actual = read_parts(staged / "stages/neighbourhoods/year=2015")
    assert [row["buurt_name"] for row in actual] == [
        "Vijverhof",
        "Midden",
        'Dé "Pijp", zuid',
    ]


def test_codebook_is_one_json_document_per_year(staged):
    (codebook_path,) = (staged / "codebook/year=2015").glob("*.json")
    assert json.loads(codebook_path.read_text()) == {
        "gemeente_code": {"GM0363": "Waterdam"},
        "landsdeel": {"3": None},
        "provincie": {"27": "Noordrand"},
        "coropgebied": {"23": None},
        "stedgem": {"1": None},
    }


def test_stages_write_reports(staged):
    audit = report(staged, "population")[-1]
    assert (audit["year"], audit["removed_as_dead"], audit["outside_universe"]) == (
        2015,
        1,
        1,
    )
    assert report(staged, "households_without_earner")[0]["no_earner_percent"] == 40.0
    assert len(report(staged, "households_by_size_and_earners")) == 4
    assert report(staged, "municipalities") == [{"year": 2015, "count": 1}]
    expected_counts = {
        "year": 2015,
        "column_name": "buurt_code",
        "total_rows": 9,
        "filled_rows": 7,
    }
    assert expected_counts in report(staged, "locations")
    assert report(staged, "spells_read") == [{"year": 2015, "spells_read": 12}]


def test_rerun_overwrites_only_requested_year_partition(
    spark, population, no_data, tmp_path
):
    jobs.run_education(spark, population, [2012, 2015, 2020], str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path / "stages/education/year=2012")
    jobs.run_education(spark, population, [2015], str(tmp_path))
    jobs.run_education(spark, no_data, [2020], str(tmp_path), allow_absent=True)
    assert get_file_mtimes(tmp_path / "stages/education/year=2012") == mtimes_before
    assert len(read_parts(tmp_path / "stages/education/year=2015")) == 1
    assert read_parts(tmp_path / "stages/education/year=2020") == []


def test_bucketed_person_tables_join_without_shuffle(spark, staged, tmp_path, settings):
    work_dir = shutil.copytree(staged, tmp_path / "it's work")
    cli.main(["keep-buckets", "--work-dir", str(work_dir), "--buckets", "4"])
    table_names = ["base", "income", "education", "homes"]
    years = [2015]
    unbucketed, bucketed = (
        Workspace(spark, str(folder), 2010, 2015) for folder in (staged, work_dir)
    )
    for name in table_names:
        expected = getattr(unbucketed, name).read(years)
        assert rows(getattr(bucketed, name).write(expected, years)) == rows(expected)

    # Drop the catalog entries to check that a new session can re-register the tables from the files.
    for table in spark.catalog.listTables(pattern="rollbook_*"):
        spark.sql(f"DROP TABLE {table.name}")
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    operator_counts = []
    for workspace in (unbucketed, bucketed):
        people_df = join_people(
            *(getattr(workspace, name).read_for_joining(years) for name in table_names)
        )
        plan = people_df._jdf.queryExecution().executedPlan().toString()
        operator_counts.append(
            (plan.count("SortMergeJoin"), len(re.findall("Exchange", plan)))
        )
    assert operator_counts == [(3, 4), (3, 0)]

    jobs.run_combine(spark, 2010, 2015, 2015, str(work_dir), single_files=True)
    expected = read_parts(staged / "nodes_2010_2015_year_2015")
    assert read_parts(work_dir / "nodes_2010_2015_year_2015") == expected
    assert read_parts(work_dir / "yearly_node_files") == expected
    with pytest.raises(ValueError, match="it has 4"):
        jobs.keep_buckets(spark, str(work_dir), 8)


def test_bucketed_tables_stay_in_sync_with_csv_across_reruns(
    spark, population, no_data, tmp_path
):
    jobs.run_education(spark, population, [2020], str(tmp_path))
    jobs.keep_buckets(spark, str(tmp_path), 2)
    education = Workspace(spark, str(tmp_path)).education
    row_counts = []
    for data_dir, years in [
        (population, [2012, 2015]),
        (no_data, [2015]),
        (population, None),
    ]:
        jobs.run_education(spark, data_dir, years, str(tmp_path), allow_absent=True)
        for read_years in ([2012, 2015], [2020]):
            assert rows(education.read_for_joining(read_years)) == rows(
                education.read(read_years)
            )
        row_counts.append(education.read_for_joining([2012, 2015]).count())
    assert row_counts == [3, 2, 3]


def test_base_job_supports_separate_output_dir(spark, population, staged, tmp_path):
    mtimes_before = get_file_mtimes(staged)
    jobs.run_base(spark, population, 2010, 2015, [2015], str(staged), str(tmp_path))
    assert len(read_parts(tmp_path / "stages/base_2010_2015/year=2015")) == 10
    assert get_file_mtimes(staged) == mtimes_before


def test_jobs_reject_invalid_years_and_missing_upstream_outputs(
    spark, population, staged
):
    with pytest.raises(ValueError, match="2010 has no incomes"):
        jobs.run_income(spark, population, 2010, 2015, [2010], str(staged))
    with pytest.raises(ValueError, match="not part of the range"):
        jobs.run_base(spark, population, 2010, 2015, [2016], str(staged))
    with pytest.raises(MissingOutputError, match="mapping_2014_2015"):
        jobs.run_base(spark, population, 2014, 2015, [2015], str(staged))
    with pytest.raises(
        MissingOutputError, match="income_2010_2015 has no output for 2014"
    ):
        jobs.run_combine(spark, 2010, 2015, 2014, str(staged))


def test_cli_lists_and_runs_queries(spark, population, tmp_path, capsys):
    cli.main(["list"])
    assert "universe_growth" in capsys.readouterr().out
    dir_args = ["--data-dir", population, "--output-dir", str(tmp_path)]
    cli.main(["query", "--name", "universe_growth", *dir_args])
    with pytest.raises(FileExistsError):
        cli.main(["query", "--name", "universe_growth", *dir_args])
    assert (2015, 9, 9, 2, 10) in rows(
        spark.read.parquet(f"{tmp_path}/universe_growth")
    )


def test_resumes_interrupted_run(spark, population, staged, tmp_path, monkeypatch):
    def interrupt(year):
        raise KeyboardInterrupt

    work_dir = str(tmp_path)
    monkeypatch.setattr(scratch, "shared_folder", lambda spark: f"{work_dir}/scratch")
    with pytest.raises(KeyboardInterrupt):
        run_panel(
            spark,
            population,
            2014,
            2015,
            work_dir,
            on_published=interrupt,
            allow_absent=True,
        )
    assert (tmp_path / "panel_2014_2015/year=2015").exists()
    assert rows(read_panel(spark, 2014, 2015, work_dir).select("year").distinct()) == [
        (2014,)
    ]
    completed_dirs = [
        "mapping_2014_2015",
        "panel_2014_2015/year=2014",
        "codebook/year=2014",
    ]
    mtimes_before = [get_file_mtimes(tmp_path / folder) for folder in completed_dirs]

    with pytest.raises(RangeMismatchError):
        run_panel(spark, population, 2013, 2015, work_dir)
    run_panel(spark, population, 2014, 2015, work_dir, allow_absent=True)

    assert [
        get_file_mtimes(tmp_path / folder) for folder in completed_dirs
    ] == mtimes_before
    totals_df = panel_totals(spark, 2014, 2015, work_dir)
    assert rows(totals_df, "year", "written_by", "people") == [
        (2014, 1, 10),
        (2015, 2, 10),
    ]
    published_rows = read_parts(tmp_path / "panel_2014_2015/year=2015")
    assert published_rows == read_parts(staged / "nodes_2010_2015_year_2015")
    assert "mapping" in read_run_log(tmp_path, 1) and "mapping" not in read_run_log(
        tmp_path, 2
    )
    assert read_run_log(tmp_path, 2)["income"]["years"] == [2015]
    assert rows(summarise_reports(spark, work_dir, [2014, 2015])) == [
        (2014, 8, 8, 0, 1, 7, 7, 7, 0, 100.0, 12, 8, 6, 0),
        (2015, 9, 10, 1, 1, 7, 5, 2, 1, 40.0, 12, 9, 7, 1),
    ]
    assert list((tmp_path / "scratch").iterdir()) == []


def test_failed_stage_is_logged_and_publishes_nothing(spark, tmp_path):
    data_dir = write_registers(tmp_path / "data", **make_small_population())
    # Simulate a corrupt register file.
    (tmp_path / "data/education_records.parquet").write_text("not Parquet")
    with pytest.raises(Exception, match="education_records"):
        run_panel(spark, data_dir, 2015, 2015, str(tmp_path), allow_absent=True)
    assert read_run_log(tmp_path, 1)["combine"]["status"] == "failed"
    assert RunLedger(spark, str(tmp_path)).published_years() == {}
    assert not (tmp_path / "panel_2015_2015").exists()


def test_duplicate_person_fails_run_before_panel_is_written(spark, tmp_path):
    tables = make_small_population()
    tables["education_records"].append((10, 2015, None, "1111", None, 1.0))
    with pytest.raises(InvalidPanelError, match="2015 has 10 rows for 9 of 9 people"):
        run_panel(
            spark,
            write_registers(tmp_path / "data", **tables),
            2015,
            2015,
            str(tmp_path),
        )
    assert not (tmp_path / "panel_2015_2015").exists()


def test_rejects_year_with_missing_deliveries(spark, small_data, tmp_path):
    with pytest.raises(
        MissingDeliveryError, match="household_incomes 2024.*object_areas 2024"
    ) as exc_info:
        run_panel(spark, small_data, 2023, 2024, str(tmp_path))
    assert "2023" not in str(exc_info.value) and [
        path.name for path in tmp_path.iterdir()
    ] == ["run"]
    with pytest.raises(
        MissingDeliveryError, match="for household_incomes 2024, network_ties 2024, per"
    ):
        jobs.run_income(spark, small_data, 2023, 2024, [2024], str(tmp_path))
    with pytest.raises(MissingColumnError, match="bc2024"):
        Study(spark, small_data, [2024]).homes.count()


def test_address_edition_override_determines_active_status(
    population, staged, tmp_path
):
    editions = {"2015": {"year": 2014, "path": f"{tmp_path}/old.parquet"}}
    (tmp_path / "editions.json").write_text(json.dumps(editions))
    command = f"""base --data-dir {population} --start-year 2010 --end-year 2015
        --input-dir {staged} --output-dir {tmp_path} --editions {tmp_path}/editions.json --years"""
    with pytest.raises(MissingDeliveryError, match="edition for 2015"):
        cli.main([*command.split(), "2015"])
    write_rows(
        tmp_path / "old.parquet", "address_spells", [(1, 70, "20010101", "88881231")]
    )
    for years in ("2014-2015", "2015"):
        cli.main([*command.split(), years])
    active_counts = [
        report(tmp_path, "population", year)[0]["active_people"]
        for year in (2014, 2015)
    ]
    assert active_counts == [7, 1]


def test_release_reports_changes_from_late_arriving_rows(spark, tmp_path):
    tables = {
        "persons": [(1, 2009, "1"), (2, 2009, "2"), (3, 2010, "1")],
        "address_spells": [(n, n, "20000101", "88881231") for n in (1, 2)],
    }
    previous_release_dir = release_folder(str(tmp_path), 2009, 2009)
    initial_data_dir = write_registers(tmp_path / "early", **tables)
    previous_df = run_panel(
        spark, initial_data_dir, 2009, 2009, previous_release_dir, allow_absent=True
    )
    mtimes_before = get_file_mtimes(previous_release_dir)
    updated_data_dir = write_registers(
        tmp_path / "late", **tables, deaths=[(2, "20080808")]
    )
    changes_df = publish_release(
        spark, updated_data_dir, 2009, 2010, str(tmp_path), allow_absent=True
    )
    assert rows(changes_df) == [
        (
            2009,
            2,
            1,
            "changed",
            ["active", "gender", "missing_father", "missing_mother"],
        ),
        (2009, 3, 2, "added", []),
        *[(2010, label, label - 1, "added", []) for label in (1, 2, 3)],
    ]
    assert get_file_mtimes(previous_release_dir) == mtimes_before
    with pytest.raises(InvalidPanelError, match="2 rows"):
        compare_releases(
            previous_df,
            previous_df.filter("id = 0").withColumn("id", previous_df.id + 7),
        )


def test_completeness_audit_detects_invalid_base_table(spark, population, monkeypatch):
    invalid_df = spark.sql("SELECT 2015 AS year, false AS active, 1980 AS birth_year")
    monkeypatch.setattr(Study, "base", invalid_df)
    assert (2015, False, True, 1) in rows(
        active_completeness(spark, population, [2015])
    )
