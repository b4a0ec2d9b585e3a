"""Tests for the pipeline stages on a small population with hand-calculated expected results."""

import math

import pytest

from rollbook.analysis.households import no_earner_share
from rollbook.plans.study import Study, read_education
from rollbook.quality.audits import population_audit
from rollbook.stages.education import CodingPeriod
from rollbook.stages.income import rank_household_income, assign_household_income
from tests.registers import NAN, make_small_population, write_registers
from tests.support import rows

YEARS = [2014, 2015]


@pytest.fixture(scope="module")
def study(spark, population):
    return Study(spark, population, YEARS)


@pytest.fixture(scope="module")
def nodes(study):
    return {row.label: row for row in study.panel.filter("year = 2015").collect()}


def column(nodes, *column_names):
    return {
        label: tuple(row[name] for name in column_names) for label, row in nodes.items()
    }


def test_later_arrivals_get_highest_ids(nodes):
    assert sorted(nodes, key=lambda label: nodes[label].id) == [
        *range(10, 90, 10),
        5,
        90,
    ]
    assert sorted(row.id for row in nodes.values()) == list(range(10))


def test_active_flag_uses_december_31_and_accounts_for_january_1_deaths(nodes):
    assert {label for label, row in nodes.items() if not row.active} == {30, 70, 90}


def test_demographics_require_active_status_and_person_record(nodes):
    demographics = column(nodes, "birth_year", "missing_mother", "missing_father")
    assert {
        label: values for label, values in demographics.items() if values != (None,) * 3
    } == {
        10: (1910, 0, 1),
        20: (1920, 1, 0),
        40: (1940, 0, 0),
        50: (1950, 0, 1),
        60: (1960, 0, 0),
        5: (1905, 0, 0),
    }


def test_household_income_propagates_via_deceased_members_and_is_ranked_per_person(
    nodes,
):
    assert column(nodes, "household_income", "household_income_percentile") == {
        80: (-500, 1),
        50: (-1, 15),
        60: (-1, 29),
        40: (25000, 43),
        5: (25000, 58),
        10: (37500, 72),
        20: (37500, 86),
    } | dict.fromkeys([30, 70, 90], (None, None))


def test_personal_income_is_retained_for_inactive_people_and_truncated(nodes):
    assert nodes[70].individual_income_gross == 9999999999
    assert nodes[10].individual_income_gross == 1234


def test_location_uses_january_1_regardless_of_active_status(nodes):
    assert column(nodes, "household_change_year", "buurt_code") == {
        10: (2010, "BU03630102"),
        20: (2012, "BU03630102"),
        30: (2005, "BU03630102"),
        40: (2015, "BU00140003"),
        50: (None, None),
        60: (2011, None),
        70: (None, None),
        80: (2013, None),
        5: (2014, "BU00140003"),
        90: (2015, "BU00140003"),
    }
    regions = column(nodes, "gemeente_code", "wijk_code", "provincie")
    assert regions[10] == ("GM0363", "WK036301", 27)
    assert nodes[40].provincie is None


def test_household_income_is_unknown_if_any_earner_income_is_unknown(spark, tmp_path):
    tables = make_small_population()
    tables["household_incomes"].append((99, 2015, 10, NAN, 40))
    ranked_df = Study(spark, write_registers(tmp_path, **tables), YEARS).ranked_income
    actual = rows(
        ranked_df.filter("year = 2015 AND active"),
        "label",
        "household_income_percentile",
    )
    assert actual == [
        (5, 81),
        (10, None),
        (20, None),
        (40, 61),
        (50, 21),
        (60, 41),
        (80, 1),
    ]


def test_households_without_an_earner_can_be_left_unranked(study):
    income_df = assign_household_income(
        study.tracked_ids,
        study.households([2015]),
        study.earners,
        [2015],
        no_earner_income=None,
    )
    ranked_df = rank_household_income(income_df).select(
        "label", "household_income_percentile"
    )
    assert rows(ranked_df.dropna()) == [(5, 41), (10, 61), (20, 81), (40, 21), (80, 1)]


def test_audits(spark, population):
    assert rows(population_audit(spark, population, YEARS))[-1] == (2015, 9, 1, 1, 7)
    assert rows(no_earner_share(spark, population, YEARS))[-1] == (
        2015,
        5,
        2,
        2,
        1,
        2,
        40.0,
    )


def test_education_source_column_depends_on_coding_period(spark, population):
    assert rows(read_education(spark, population, None)) == [
        (2012, 10, 1.5, "2"),
        (2012, 20, 2.0, None),
        (2015, 10, None, "3"),
        (2020, 10, 1.0, "1"),
    ]


def test_education_coding_periods_are_configurable(spark, population):
    periods = [
        CodingPeriod(2009, "level_code_2016"),
        CodingPeriod(2015, "legacy_code", by_course=True),
    ]
    education_df = read_education(spark, population, [2012, 2015], periods).dropna(
        subset="educ_level"
    )
    assert rows(education_df, "year", "label", "educ_level") == [
        (2012, 30, "3"),
        (2015, 10, "2"),
    ]


def test_neighbourhood_geometry_handles_multipolygons_holes_and_unclosed_rings(study):
    actual = rows(
        study.neighbourhoods.drop("year", "buurt_centroid_lat", "buurt_centroid_lon")
    )
    assert [row[:2] for row in actual] == [
        ("BU00140003", "Vijverhof"),
        ("BU00140004", "Midden"),
        ("BU03630102", 'Dé "Pijp", zuid'),
    ]
    expected = [
        (200055, 400055, 7_500),
        (155000, 463000, 10_000),
        (121100, 487050, 20_000),
    ]
    for row, (x, y, area) in zip(actual, expected):
        assert row[2:] == pytest.approx((x, y, math.sqrt(area / math.pi)), abs=1e-6)
