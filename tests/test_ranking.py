"""Tests for distributed ranking and running aggregates against plain Python references."""

import math
import random
from itertools import groupby

import pytest

from rollbook.operators.ranking import add_preceding_max, number_rows, rank_first
from rollbook.operators.schema import create_inline_table
from rollbook.operators.selection import percentile_bucket
from rollbook.sources.scratch import ScratchFolder
from tests.support import rows

pytestmark = pytest.mark.usefixtures("many_partitions")

SCHEMA = "id int, g int, v double"
_rng = random.Random(5)
# Skewed data: one group holds most rows and is dominated by one value. Another group is all null.
VALUES = [
    (
        n,
        _rng.choice([0, 1, 1, 1, 1, 2]),
        _rng.choice([None, -1.0, -1.0, -1.0, _rng.random()]),
    )
    for n in range(600)
] + [(600, 3, None), (601, 4, 7.0)]


def test_row_numbers_are_consecutive_across_partitions(spark):
    numbered_df = number_rows(
        create_inline_table(spark, VALUES, SCHEMA), ["g", "id"], "n", start=2**40
    )
    expected = enumerate(sorted(VALUES, key=lambda row: (row[1], row[0])), start=2**40)
    assert rows(numbered_df, "n", "id") == [(n, row[0]) for n, row in expected]


def test_number_rows_handles_empty_input(spark):
    assert number_rows(create_inline_table(spark, [], SCHEMA), ["id"], "n").isEmpty()


def test_ranks_and_buckets_skip_nulls_and_break_ties(spark):
    ranks, buckets = {}, {}
    non_null_rows = sorted((g, v, n) for n, g, v in VALUES if v is not None)
    for group_rows in (
        list(group) for _, group in groupby(non_null_rows, key=lambda row: row[0])
    ):
        for position, (_, _, n) in enumerate(group_rows):
            ranks[n], buckets[n] = position + 1, 100 * position // len(group_rows) + 1
    df = create_inline_table(spark, VALUES, SCHEMA)
    ranked_df = rank_first(df, "v", ["id"], ["g"])
    assert rows(ranked_df, "id", "rank") == [(n, ranks.get(n)) for n, _, _ in VALUES]
    bucketed_df = percentile_bucket(df, "v", ["id"], ["g"], "p")
    assert rows(bucketed_df, "id", "p") == [(n, buckets.get(n)) for n, _, _ in VALUES]


@pytest.mark.parametrize("buckets", [1, 7, 1_000])
def test_percentile_refinement_handles_ties_and_extreme_values(spark, buckets):
    values = [
        -math.inf,
        -1e300,
        -1.0,
        -0.0,
        0.0,
        1.0,
        1.0 + 2**-52,
        1.0001,
        math.inf,
        math.nan,
    ]
    tiebreakers = [-(2**63), 2**63 - 1, *range(2**62, 2**62 + 10), *range(-5, 5)]
    sort_keys = sorted(
        (math.isnan(v), 0 if math.isnan(v) else v, n)
        for v in values
        for n in tiebreakers
    )
    sort_keys = list(dict.fromkeys(sort_keys))
    records = [
        (position, 1, math.nan if is_nan else v, n)
        for position, (is_nan, v, n) in enumerate(sort_keys)
    ]
    df = create_inline_table(
        spark, records[::-1], "place int, g int, v double, n bigint"
    )
    bucketed_df = percentile_bucket(
        df, "v", ["n"], ["g"], "p", buckets, sortable_rows=2
    )
    expected = [
        (position, buckets * position // len(sort_keys) + 1)
        for position in range(len(sort_keys))
    ]
    assert rows(bucketed_df, "place", "p") == expected


def test_percentile_bucket_does_not_materialize_or_sort_full_input(spark, monkeypatch):
    stored_dfs = []
    original_store = ScratchFolder.store

    def spy_store(self, df):
        stored_dfs.append(original_store(self, df))
        return stored_dfs[-1]

    monkeypatch.setattr(ScratchFolder, "store", spy_store)
    income_expr = (
        "IF(id % 3 = 0, -1D, floor(exp(9 + pmod(hash(id), 3000) / 1000))) AS income"
    )
    people_df = spark.range(600_000).selectExpr(
        "int(id % 2) AS year", "id", income_expr
    )
    bucketed_df = percentile_bucket(
        people_df, "income", ["id"], ["year"], "p", sortable_rows=1_000
    )
    plan = bucketed_df._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan and "Exchange hashpartitioning" not in plan
    assert len(stored_dfs) == 3 and max(df.count() for df in stored_dfs) <= 2 * 99
    assert stored_dfs[-2].selectExpr("sum(size)").first()[0] < 600_000 / 20
    assert rows(bucketed_df.groupBy("year", "p").count(), "count") == [(3_000,)] * 200


def test_preceding_max_propagates_across_range_partitions(spark):
    expected = [
        (
            n,
            max(
                (
                    v
                    for other_n, other_g, v in VALUES
                    if other_g == g and other_n < n and v is not None
                ),
                default=None,
            ),
        )
        for n, g, _ in VALUES
    ]
    result_df = add_preceding_max(
        create_inline_table(spark, VALUES, SCHEMA), "v", ["id"], ["g"], "top"
    )
    assert rows(result_df, "id", "top") == expected
