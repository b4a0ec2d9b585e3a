"""Test interval operators against a brute-force, day-by-day reference."""

import random
from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations

import pytest

from rollbook.operators.schema import create_inline_table
from rollbook.operators.temporal import merge_intervals, overlapping_pairs
from tests.support import rows

SCHEMA = "who int, place int, first_day date, last_day date"


def days(start: date, end: date) -> set[date]:
    return {start + timedelta(n) for n in range((end - start).days + 1)}


@pytest.fixture(scope="module")
def stays():
    rng, records = random.Random(2), []
    for _ in range(150):
        start = date(1969, 10, 1) + timedelta(rng.randrange(200))
        end = start + timedelta(rng.choice([0, 0, 1, 5, 20, 150]))
        records.append((rng.randrange(20), rng.choice([0, 0, 0, 1, 2]), start, end))
    return records + records[:10]


def expand_stays_to_days(stays) -> dict[tuple, set[date]]:
    days_by_key = defaultdict(set)
    for *key, start, end in stays:
        days_by_key[tuple(key)] |= days(start, end)
    return days_by_key


def test_merged_intervals_preserve_coverage_without_overlap_or_adjacency(spark, stays):
    merged = rows(
        merge_intervals(create_inline_table(spark, stays, SCHEMA), ["who", "place"])
    )
    assert expand_stays_to_days(merged) == expand_stays_to_days(stays)
    for previous, current in zip(merged, merged[1:]):
        assert previous[:2] != current[:2] or (current[2] - previous[3]).days > 1


@pytest.mark.parametrize("lane_size", [7, 1_000])
def test_overlapping_pairs_returns_each_overlap_once(spark, stays, lane_size):
    merged_df = merge_intervals(
        create_inline_table(spark, stays, SCHEMA), ["who", "place"]
    )
    expected = [
        (a[0], b[0], max(a[2], b[2]), min(a[3], b[3]))
        for a, b in combinations(rows(merged_df), 2)
        if a[1] == b[1] and days(*a[2:]) & days(*b[2:])
    ]
    assert rows(overlapping_pairs(merged_df, ["place"], "who", lane_size)) == sorted(
        expected
    )
