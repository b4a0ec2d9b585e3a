"""Test stored tables under replays, out-of-order batches and failures. All data is synthetic."""

from datetime import date

import pytest

from rollbook.incremental.deaths import apply_late_deaths
from rollbook.incremental.earners import (
    EARNER_INCOMES,
    REJECTED_INCOMES,
    merge_earner_incomes,
)
from rollbook.incremental.mapping import MAPPING, extend_mapping
from rollbook.incremental.spells import (
    ADDRESS_HISTORY,
    REJECTED_SPELLS,
    MergeReport,
    merge_address_spells,
)
from rollbook.operators.schema import create_inline_table
from rollbook.plans.study import Study
from rollbook.plans.workspace import Workspace
from rollbook.sources.registers import SCHEMAS
from rollbook.sources.store import Store, Table
from tests.registers import NAN, make_small_population, write_registers
from tests.support import get_file_mtimes, rows

PRICES = Table("prices", "item int, price int", keys=("item",))
SALES = Table("sales", "item int")


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def commit(store, prices, sales, tag=None):
    changes = {PRICES: prices, SALES: sales}
    store.commit(
        {
            t: create_inline_table(store.spark, batch, t.schema)
            for t, batch in changes.items()
        },
        tag,
    )


def test_failed_commit_preserves_previous_state(spark, store):
    commit(store, [(1, 10), (2, 20)], [(1,)])
    updates_df = create_inline_table(spark, [(1, 99), (3, 99)], PRICES.schema)
    failing_df = spark.range(1).selectExpr("int(raise_error('stopped')) AS item")
    with pytest.raises(Exception, match="stopped"):
        store.commit({PRICES: updates_df, SALES: failing_df})
    assert rows(store.read(PRICES)) == [(1, 10), (2, 20)]

    commit(store, [(1, None)], [(1,)])
    assert rows(store.read(PRICES)) == [(1, None), (2, 20)]
    assert rows(store.read(SALES)) == [(1,), (1,)]


def test_compaction_rewrites_files_without_changing_data(spark, tmp_path):
    store = Store(spark, str(tmp_path), compact_after=1)
    commit(store, [(1, 10), (2, 20)], [(1,)])
    commit(store, [(1, 11)], [(2,)], tag="second")
    assert store.last_commit().tag == "second"
    assert all("commit_no=3" in path for path in store.read(PRICES).inputFiles())
    commit(store, [(2, 21)], [])
    assert rows(store.read(PRICES)) == [(1, 11), (2, 21)]
    assert rows(store.read(SALES)) == [(1,), (2,)]


def test_compaction_preserves_independently_updated_tables(spark, tmp_path):
    store = Store(spark, str(tmp_path), compact_after=1)
    store.commit({SALES: create_inline_table(spark, [(7,)], SALES.schema)}, tag="first")
    for price in (10, 11):
        store.commit({PRICES: create_inline_table(spark, [(1, price)], PRICES.schema)})
    assert (rows(store.read(SALES)), rows(store.read(PRICES))) == ([(7,)], [(1, 11)])
    assert store.last_commit().tag == "first"


def test_single_key_lookup_reads_one_bucket(spark, tmp_path):
    store = Store(spark, str(tmp_path), buckets=4)
    for price in (1, 2):
        commit(store, [(item, price) for item in range(40)], [])
    target_bucket = (
        spark.read.parquet(f"{tmp_path}/prices").filter("item = 5").first().bucket
    )
    # Corrupt the other buckets so that reading any of them fails.
    for file in tmp_path.glob(f"prices/*/bucket=[!{target_bucket}]/*.parquet"):
        file.write_text("not Parquet")
    keys_df = create_inline_table(spark, [(5,)], "item bigint")
    assert rows(Store(spark, str(tmp_path)).read(PRICES, keys_df)) == [(5, 2)]


def count_scanned_rows(df) -> int:
    """Return the number of rows decoded by Parquet scans. The plan must already have run."""
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(n) for n in range(leaves.size()))
    scan_metrics = (
        scan.metrics() for scan in scans if scan.nodeName().startswith("Scan parquet")
    )
    return sum(metrics.apply("numOutputRows").value() for metrics in scan_metrics)


def test_sparse_key_lookup_scans_small_fraction_of_store(spark, store, settings):
    mapping_df = spark.range(5_000_000).selectExpr(
        "id", "id * 7 AS label", "2009 AS added_by_year"
    )
    store.commit({MAPPING: mapping_df})
    # Every other label is new.
    batch_df = spark.range(1_000).selectExpr(
        "2010 AS year", "id * 35000 + id % 2 AS label"
    )
    settings({"spark.sql.adaptive.enabled": "false"})
    existing_df = store.read(MAPPING, batch_df)
    assert rows(existing_df) == [
        (n * 5_000, n * 35_000, 2009) for n in range(0, 1_000, 2)
    ]
    assert 500 <= count_scanned_rows(existing_df) < 0.06 * 5_000_000

    extend_mapping(store, batch_df)
    added_df = store.read(MAPPING, batch_df).filter("added_by_year = 2010")
    assert rows(added_df, "id") == [(5_000_000 + n,) for n in range(500)]


def test_assigned_ids_are_stable_across_backfills_and_replays(spark, store):
    initial = [(2013, 5), (2012, 9), (2013, 9)]
    backfill = [(2009, 7), (2009, 5), (2009, 1), (2009, 1)]
    for batch in (initial, backfill, backfill, []):
        extend_mapping(
            store, create_inline_table(spark, batch, "year int, label bigint")
        )
    assert rows(store.read(MAPPING)) == [
        (0, 9, 2012),
        (1, 5, 2013),
        (2, 1, 2009),
        (3, 7, 2009),
    ]


@pytest.mark.parametrize("order", [(0, 1, 0), (1, 0, 1)])
def test_income_merge_keeps_highest_valid_row_no_in_any_batch_order(
    spark, store, order
):
    batches = [
        [(2015, 1, 1, 100.0, 5), (2015, 2, 5, NAN, None), (2015, 3, 6, 50.0, 0)],
        [(2015, 1, 2, 200.0, 6), (2015, 1, 3, 9999999999.0, 7), (2015, 2, 4, 300.0, 8)],
    ]
    for index in order:
        merge_earner_incomes(
            store, create_inline_table(spark, batches[index], EARNER_INCOMES.schema)
        )
    assert rows(store.read(EARNER_INCOMES)) == [
        (2015, 1, 2, 200.0, 6),
        (2015, 2, 5, None, None),
    ]
    assert rows(store.read(REJECTED_INCOMES), "row_no") == [(3,), (6,)]


def test_spell_versions_count_each_row_once(spark, store):
    early, late = date(2020, 1, 1), date(2022, 1, 1)
    original = (9, 1, "20190101", "88881231", "B", "a", "W", early)
    correction = (2, 1, "20190101", None, "B", "b", "W", late)
    stale_update = (5, 1, "20190101", "20190505", "B", "c", "W", early)
    other = (3, 2, "2019", "", None, None, None, late)
    undated = (4, 2, None, "", "B", "a", "W", late)
    batches = [
        [original, undated],
        [correction, other, original],
        [stale_update],
        [other, undated],
    ]
    reports = [
        merge_address_spells(
            store, create_inline_table(spark, batch, SCHEMAS["address_spells"])
        )
        for batch in batches
    ]
    assert reports == [
        MergeReport(1, 0),
        MergeReport(1, 1),
        MergeReport(0, 1),
        MergeReport(0, 0),
    ]
    assert rows(store.read(ADDRESS_HISTORY)) == [
        (1, "20190101", None, "B", "b", late, 2, 3),
        (2, "2019", "", None, None, late, 3, 1),
    ]
    assert rows(store.read(REJECTED_SPELLS)) == [undated]


def test_late_deaths_rewrite_only_affected_year_partitions(spark, population, tmp_path):
    years = [2014, 2015]
    no_deaths_dir = write_registers(
        tmp_path / "data", **(make_small_population() | {"deaths": []})
    )
    base_table = Workspace(spark, str(tmp_path), *years).base
    full_study = Study(spark, population, years)
    base_table.write(Study(spark, no_deaths_dir, years).base, years)
    mtimes_2014 = get_file_mtimes(f"{base_table.path}/year=2014")

    changes_df = apply_late_deaths(base_table, full_study.register("deaths"), years)
    assert rows(changes_df) == [(2015, 30, 2, "20150101")]
    assert rows(base_table.read(years)) == rows(full_study.base)
    assert get_file_mtimes(f"{base_table.path}/year=2014") == mtimes_2014

    mtimes_before_replay = get_file_mtimes(base_table.path)
    assert apply_late_deaths(base_table, full_study.register("deaths"), years).isEmpty()
    assert get_file_mtimes(base_table.path) == mtimes_before_replay
