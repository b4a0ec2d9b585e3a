"""Tests for streams that restart after each batch of synthetic files, including batch replay."""

from datetime import date
from itertools import zip_longest

import pytest

from rollbook.operators.schema import create_inline_table
from rollbook.sources.store import Store
from rollbook.streaming import addresses, persons, ties
from rollbook.streaming.follow import read_register_stream
from tests.registers import write_rows
from tests.support import rows

DAY = date(2024, 1, 1)


class FailAfterCommitStore(Store):
    """A store that fails right after committing, before the stream can checkpoint the batch."""

    def commit(self, *args):
        super().commit(*args)
        raise RuntimeError("stopped after the commit")


@pytest.fixture
def deliver(spark, tmp_path):
    def run_batches(start_query, **batches_by_register: list[list[tuple]]) -> Store:
        for batch_index, batch in enumerate(
            zip_longest(*batches_by_register.values(), fillvalue=[])
        ):
            for register, records in zip(batches_by_register, batch):
                write_rows(
                    tmp_path / register / f"{batch_index}.parquet", register, records
                )
            streams = [
                read_register_stream(spark, f"{tmp_path}/{name}", name)
                for name in batches_by_register
            ]
            if batch_index == 0:
                with pytest.raises(Exception, match="stopped after the commit"):
                    start_query(
                        *streams, FailAfterCommitStore(spark, f"{tmp_path}/store")
                    ).awaitTermination()
            else:
                start_query(
                    *streams, Store(spark, f"{tmp_path}/store")
                ).awaitTermination()
        store = Store(spark, f"{tmp_path}/store")
        assert store.last_commit().number == batch_index + 1
        return store

    return run_batches


@pytest.fixture
def lookup(spark):
    records = [("B", "a", "3630102"), ("B", "a", "3630102"), ("B", "b", "NA")]
    return create_inline_table(
        spark, records, "object_type string, object_id string, bc2023 string"
    )


def test_universe_handles_out_of_order_years(deliver):
    batches = [[(1, 2020), (1, 2020), (2, 2020)], [(1, 2009), (1, 2020), (3, 2015)]]
    store = deliver(persons.track_universe, persons=batches)
    expected = [(1, 2009, 2020, 2), (2, 2020, 2020, 1), (3, 2015, 2015, 1)]
    assert rows(persons.read_universe(store)) == expected


def test_running_stream_picks_up_new_files(spark, tmp_path):
    write_rows(tmp_path / "landing/0.parquet", "persons", [(1, 2020)])
    store = Store(spark, str(tmp_path))
    landing_dir = f"{tmp_path}/landing"
    stream_df = read_register_stream(spark, landing_dir, "persons")
    query = persons.track_universe(stream_df, store, every="200 milliseconds")
    try:
        query.processAllAvailable()
        spark.sql("SELECT 1L AS label, 2021 AS file_year").write.parquet(
            landing_dir, "append"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(persons.read_universe(store)) == [(1, 2020, 2021, 2)]


def test_late_arriving_older_spell_does_not_overwrite_latest_address(deliver, lookup):
    batches = [
        [(1, 1, "20200101", "20200202", "B", "a"), (2, 2, "20100101", None, "B", "a")],
        [
            (3, 1, "20190101", None, "B", "b"),
            (4, 2, "20100101", None, "B", None),
            (5, 1, "2021"),
        ],
    ]
    store = deliver(
        lambda spells_df, store: addresses.track_latest_addresses(
            spells_df, lookup, store
        ),
        address_spells=batches,
    )
    assert rows(store.read(addresses.LATEST_ADDRESSES)) == [
        (1, 1, "20200101", "20200202", "B", "a", "GM0363"),
        (2, 4, "20100101", None, "B", None, None),
    ]


def test_monthly_arrivals_include_late_records_and_ignore_duplicates(deliver, lookup):
    batches = [
        [
            (1, 1, "20100105", "88881231", "B", "a"),
            (2, 2, "20230301", "99999999", "B", "b"),
        ],
        [
            (3, 1, "20100105", "20120101", "B", "a"),
            (4, 3, "20100131", "88881231", "B", "a"),
            (5, 4, "20100110", "20090101", "B", "a"),
        ],
    ]
    store = deliver(
        lambda spells_df, store: addresses.track_monthly_arrivals(
            spells_df, lookup, store
        ),
        address_spells=batches,
    )
    expected = [(date(2010, 1, 1), "GM0363", 2), (date(2023, 3, 1), "unknown", 1)]
    assert rows(store.read(addresses.MONTHLY_ARRIVALS)) == expected


def test_emits_alert_whether_spell_or_death_arrives_first(deliver):
    store = deliver(
        addresses.track_registrations_after_death,
        address_spells=[
            [(1, 1, None, "88881231"), (2, 3, "20000101", "20150102")],
            [
                (3, 2, "20160101", "20170101"),
                (4, 2, "20000101", "20150101"),
                (5, 2, "2000", None),
            ],
        ],
        deaths=[
            [(2, "20150101", DAY), (3, "20150101", DAY), (3, "20150101", DAY)],
            [
                (1, "20150101", DAY),
                (1, "20150100", DAY),
                (3, "20150101", DAY),
                (1, None, DAY),
            ],
        ],
    )
    assert rows(store.read(addresses.ALERTS)) == [
        (1, 1, "20150100", "88881231", False),
        (1, 1, "20150101", "88881231", False),
        (2, 3, "20150101", "20150102", False),
        (3, 2, "20150101", "20170101", True),
    ]


def test_deduplicates_edges_within_and_across_batches(deliver):
    batches = [
        [(2, 1, 401, 2015), (1, 2, 401, 2015), (3, 3, 401, 2015), (4, None, 401, 2015)],
        [(1, 2, 401, 2015), (2, 1, 401, 2016), (1, 2, None, 2016)],
        [],
    ]
    store = deliver(ties.track_edges, network_ties=batches)
    assert rows(store.read(ties.EDGES)) == [
        (401, 1, 2, 2015),
        (401, 1, 2, 2016),
        (401, 3, 3, 2015),
    ]
    assert rows(ties.compute_edge_totals(store)) == [
        (2015, 401, 2, 1, 3),
        (2016, 401, 1, 0, 2),
    ]
