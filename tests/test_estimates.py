"""Test sketch-based approximations against exact results."""

from bisect import bisect_left, bisect_right

import pytest

from rollbook.analysis import estimates
from tests.support import query, rows


@pytest.fixture(params=["awkward_data", "medium_data"])
def data(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_within_rank_tolerance(spark, data):
    sql = """
        SELECT year, area, list(income ORDER BY income)
        FROM (SELECT year, unnest(['country', gemeente_code]) AS area, income
              FROM known_personal_incomes LEFT JOIN home_locations USING (year, label))
        WHERE area IS NOT NULL GROUP BY ALL"""
    groups = {(year, area): incomes for year, area, incomes in query(data, sql)}
    actual = rows(estimates.approx_income_quantiles(spark, data))
    keys = [
        (*group, percent) for group in sorted(groups) for percent in estimates.PERCENTS
    ]
    assert [row[:3] for row in actual] == keys
    for year, area, percent, num_people, income in actual:
        incomes, tolerance = groups[year, area], 0.005 * num_people + 1
        min_rank = bisect_left(incomes, income) + 1
        max_rank = bisect_right(incomes, income)
        assert num_people == len(incomes) and min_rank <= max_rank
        assert (
            min_rank - tolerance <= num_people * percent / 100 <= max_rank + tolerance
        )


def test_approx_percentiles_are_within_one_and_monotonic_in_income(spark, data):
    sql = """
        SELECT year, label, 100 * (rank() OVER (PARTITION BY year ORDER BY income) - 1)
                            // count(*) OVER (PARTITION BY year) + 1
        FROM known_personal_incomes ORDER BY ALL"""
    actual = rows(estimates.approx_income_percentiles(spark, data))
    for (year, label, _, percentile), exact in zip(
        actual, query(data, sql), strict=True
    ):
        assert (year, label) == exact[:2] and abs(percentile - exact[2]) <= 1
    sorted_rows = sorted(
        {(year, income, percentile) for year, _, income, percentile in actual}
    )
    for lower, higher in zip(sorted_rows, sorted_rows[1:]):
        assert lower[0] < higher[0] or lower[1] < higher[1] and lower[2] <= higher[2]


def test_approx_distinct_residents_are_within_five_percent(spark, data):
    sql = f"""
        SELECT area, first, last, count(*), count(DISTINCT label)
        FROM (SELECT year, label, unnest(['country', gemeente_code]) AS area
              FROM location_nodes WHERE gemeente_code IS NOT NULL)
        JOIN (VALUES {", ".join(map(str, estimates.PERIODS))}) AS periods(first, last)
            ON year BETWEEN first AND last
        GROUP BY ALL"""
    actual = rows(estimates.approx_distinct_residents(spark, data))
    for row, exact in zip(actual, sorted(query(data, sql)), strict=True):
        assert row[:4] == exact[:4] and row[4] == pytest.approx(
            exact[4], rel=0.05, abs=2
        )
