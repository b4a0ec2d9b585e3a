"""CLI tests for the incremental and streaming update jobs."""

import json

from rollbook import cli
from rollbook.incremental.earners import EARNER_INCOMES
from rollbook.incremental.mapping import MAPPING
from rollbook.incremental.spells import ADDRESS_HISTORY
from rollbook.sources.store import Store
from rollbook.streaming import addresses, persons, ties
from tests.registers import make_small_population, write_registers, write_rows


def test_incremental_updates_merge_into_shared_store(spark, population, tmp_path):
    store = Store(spark, str(tmp_path))
    for update in ("mapping --years 2015", "earner-incomes", "address-history"):
        cli.main(
            f"update-{update} --data-dir {population} --store-dir {store.folder}".split()
        )
    row_counts = [
        store.read(table).count()
        for table in (MAPPING, EARNER_INCOMES, ADDRESS_HISTORY)
    ]
    assert row_counts == [9, 5, 12]


def test_restate_base_applies_late_arriving_deaths(spark, population, tmp_path):
    year_args = "--start-year 2015 --end-year 2015"
    work_dir = tmp_path / "work"
    late_dir = write_registers(tmp_path / "late", deaths=[(10, "20140601")])
    cli.main(
        f"mapping {year_args} --data-dir {population} --work-dir {work_dir}".split()
    )
    cli.main(
        f"base {year_args} --years 2015 --data-dir {population} --input-dir {work_dir}".split()
    )
    cli.main(
        f"restate-base {year_args} --years 2015 --data-dir {late_dir} --work-dir {work_dir}".split()
    )
    report = json.loads((work_dir / "reports/late_deaths/2015.json").read_text())
    assert report == [{"year": 2015, "count": 1}]


def test_streams_ingest_from_landing_directories(spark, tmp_path):
    tables = make_small_population()
    write_rows(
        tmp_path / "object_areas.parquet", "object_areas", tables["object_areas"]
    )
    for register in ("persons", "address_spells", "deaths", "network_ties"):
        write_rows(tmp_path / register / "first.parquet", register, tables[register])
    for stream, table, expected_count in [
        ("universe", persons.LISTINGS, 10),
        ("latest-addresses", addresses.LATEST_ADDRESSES, 11),
        ("monthly-arrivals", addresses.MONTHLY_ARRIVALS, 11),
        ("after-death", addresses.ALERTS, 1),
        ("edges", ties.EDGES, 6),
    ]:
        store = Store(spark, f"{tmp_path}/stores/{stream}")
        dir_args = ["--landing-dir", str(tmp_path), "--store-dir", store.folder]
        cli.main(["follow", "--stream", stream, *dir_args])
        assert store.read(table).count() == expected_count
