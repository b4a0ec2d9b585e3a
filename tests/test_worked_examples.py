"""Query tests on synthetic registers small enough to compute every expected row by hand."""

import json

import pytest

from rollbook.analysis import disclosure
from rollbook.analysis.disclosure import (
    UnsafeReleaseError,
    pool_small_cells,
    safe_area_counts,
)
from rollbook.network.layers import layered_network
from rollbook.operators.schema import create_inline_table
from rollbook.queries import available_queries
from rollbook.session import run_concurrently
from tests.registers import YEARS, add_row_numbers, rectangle, write_registers
from tests.support import read_parts, rows

OPEN_END_DATE = "88881231"


def village() -> dict[str, list[tuple]]:
    """Build synthetic registers for six people.

    Persons 1 to 4 live in one municipality in 2014-2016; person 4 dies in 2015. Person 5 is born
    in another municipality in 2014. Person 6 has no address on 1 January 2015. Person 3 leaves
    household {1, 2, 3} to join person 4 in 2015 and returns in 2016.
    """
    spells = [(label, "20130601", "20160630", "B", "a") for label in (1, 2, 3, 4)]
    spells += [(5, "20141115", "20160630", "B", "b")]
    spells += [
        (6, "20130601", "20140630", "B", "x"),
        (6, "20150601", "20160630", "B", "x"),
    ]
    housemates = {
        2014: [(1, 2), (2, 3)],
        2015: [(1, 2), (3, 4)],
        2016: [(1, 2), (2, 1), (1, 3)],
    }
    ties = [(i, j, 401, year) for year, pairs in housemates.items() for i, j in pairs]
    ties += [(i, j, 401, 2016) for i, j in [(1, 2), (3, 4), (5, 5), (5, None), (5, 99)]]
    birth_years = {label: "2014" if label == 5 else "1980" for label in range(1, 7)}
    incomes = [(2015, 1, 10.0, 5), (2015, 3, 30.0, 5), (2015, 5, 70.0, 5)]
    area_codes = {"a": "10101", "b": "20101"}
    education_record = (1, 2012, "42", None, None, 1.0)
    course_codes = ["00000", "00042"]
    return {
        "persons": [
            (label, year, "1", birth_year)
            for label, birth_year in birth_years.items()
            for year in (2014, 2015)
        ],
        "address_spells": add_row_numbers(spells),
        "deaths": [(4, "20150815")],
        "network_ties": ties,
        "household_incomes": add_row_numbers(incomes),
        "object_areas": [
            (address, "B", *[code] * len(YEARS)) for address, code in area_codes.items()
        ],
        "education_records": [
            education_record,
            education_record,
            (2, *education_record[1:]),
            (1, 2015, "42", "3112"),
        ],
        "code_lists": add_row_numbers(
            [
                *[("course", None, code, "C1") for code in course_codes],
                ("course_class", None, "C1", "2111"),
                ("layer", None, "401", "household", "housemate", 2),
            ]
        ),
    }


EXPECTED = {
    "household_transitions": [
        (2014, 0, 0, 2, "split"),
        (2014, 0, 2, 1, "reshuffle"),
        (2014, 3, 2, 1, "merge"),
        (2015, 0, 0, 2, "merge"),
        (2015, 2, 0, 1, "merge"),
        (2015, 4, 4, 1, "continued"),
    ],
    "household_lineages": [
        (2014, 0, 3, 2014, 0, 2016),
        (2014, 3, 1, 2014, 3, 2014),
        (2014, 5, 1, 2014, 5, 2014),
        (2015, 0, 2, 2014, 0, 2016),
        (2015, 2, 2, 2015, 2, 2015),
        (2015, 4, 1, 2015, 4, 2016),
        (2016, 0, 3, 2014, 0, 2016),
        (2016, 4, 1, 2015, 4, 2016),
        (2016, 5, 1, 2016, 5, 2016),
    ],
    "income_inequality": [
        (2015, "GM0001", 4, 20.0, 20.0, 160 / (2 * 16 * 20), 30 / 80),
        (2015, "GM0002", 1, 70.0, 70.0, 0.0, 1.0),
        (2015, "country", 5, 30.0, 30.0, 560 / (2 * 25 * 30), 70 / 150),
    ],
    "population_flows": [
        *[(year, 0, 0, 0, 0, 0, 0, 0) for year in range(2010, 2014)],
        (2014, 0, 0, 5, 0, 0, 0, 5),
        (2015, 5, 1, 0, 0, 0, 1, 5),
        (2016, 5, 0, 0, 1, 1, 0, 5),
        (2017, 5, 0, 0, 0, 0, 5, 0),
        *[(year, 0, 0, 0, 0, 0, 0, 0) for year in range(2018, 2024)],
    ],
    "tie_persistence": [
        ("household", 2014, 2015, 1, 1, 1, 1 / 3),
        ("household", 2015, 2016, 2, 0, 1, 2 / 3),
    ],
    "tie_quality_by_layer": [
        (2014, 401, 2, 2, 0, 0, 0, 2, 0),
        (2015, 401, 2, 2, 0, 0, 0, 2, 0),
        (2016, 401, 8, 7, 2, 1, 2, 2, 1),
    ],
    "crosswalk_usage": [("00042", "2111", 2)],
}


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    return write_registers(tmp_path_factory.mktemp("village"), **village())


def test_ranks_child_income_against_mean_parent_income(spark, tmp_path):
    child_parent_pairs = [(1, 11), (1, 12), (1, 12), (2, 13), (2, 2), (3, 14), (4, 15)]
    incomes = {
        2023: {1: 30, 2: 20, 3: 10, 4: 40},
        2011: {11: 10, 12: 90, 13: 60, 14: 5, 2: 0},
    }
    data_dir = write_registers(
        tmp_path,
        persons=[(label, 2023, "1", "1980") for label in (1, 2, 3, 4)],
        address_spells=add_row_numbers(
            [(label, "20000101", OPEN_END_DATE) for label in (1, 2, 3, 4)]
        ),
        network_ties=[(*pair, 301, 2009) for pair in child_parent_pairs],
        personal_incomes=[
            *[
                (label, year, float(income))
                for year, by_label in incomes.items()
                for label, income in by_label.items()
            ],
            (15, 2011, 9999999999.0),
        ],
    )
    result_df = available_queries()["parent_child_income"](spark, data_dir)
    assert rows(result_df) == [(1, 1, 1, 1.0), (2, 4, 1, 1.0), (4, 2, 1, 1.0)]


def test_rolls_up_small_cells_until_min_size_is_met(spark):
    cells = [
        ("B1", "W1", 0, 3),
        ("B2", "W1", 0, 2),
        ("B3", "W1", 0, 1),
        ("B4", "W2", 0, 2),
    ]
    cells += [(None, None, 0, 1), ("B1", "W1", 1, 2)]
    schema = (
        "buurt_code string, wijk_code string, migrant_generation int, people bigint"
    )
    counts_df = create_inline_table(spark, cells, schema).selectExpr(
        "*",
        "2015 AS year",
        "left(wijk_code, 1) AS gemeente_code",
        "5 AS income_quintile",
    )
    released_df, withheld_df = pool_small_cells(counts_df, min_size=3)
    assert rows(released_df, "area_code", "people") == [
        ("ALL", 3),
        ("B1", 3),
        ("W1", 3),
    ]
    assert rows(withheld_df, "migrant_generation", "people") == [(1, 2)]


def test_release_reports_withheld_count_and_rejects_small_cells(
    spark, data, tmp_path, monkeypatch
):
    safe_area_counts(spark, data, [2015], min_size=2, output_dir=str(tmp_path))
    assert read_parts(tmp_path / "area_counts") == []
    report = json.loads((tmp_path / "reports/withheld/2015.json").read_text())
    assert report == [{"year": 2015, "withheld": 5}]

    monkeypatch.setattr(
        disclosure, "pool_small_cells", lambda cells, _: pool_small_cells(cells, 1)
    )
    with pytest.raises(UnsafeReleaseError, match="5 cells"):
        safe_area_counts(
            spark, data, [2015], min_size=2, output_dir=f"{tmp_path}/faulty"
        )
    assert not (tmp_path / "faulty").exists()


def make_town_registers() -> dict[str, list[tuple]]:
    """Build synthetic registers for four single-person households.

    On 1 January 2015, persons 3 and 4 live 6 km east of persons 1 and 2; person 4 moved there in
    2014. Persons 1, 2 and 3 are migrants. Income increases with the person's label.
    """
    spells = [(1, "a"), (2, "a"), (3, "b")]
    spells = [
        (label, "20130601", "20150630", "B", address) for label, address in spells
    ]
    spells += [
        (4, "20130601", "20140630", "B", "c"),
        (4, "20140701", "20150630", "B", "b"),
    ]
    people = {1: ("1", "1980", "1"), 2: ("1", "1981", "2"), 3: ("2", "1985", "1")}
    people[4] = (None, "2016", "0")
    area_codes = {"a": "10101", "b": "10102", "c": "20101"}
    return {
        "persons": [
            (label, year, *record)
            for label, record in people.items()
            for year in (2014, 2015)
        ],
        "address_spells": add_row_numbers(spells),
        "network_ties": [
            (*pair, 201, 2015) for pair in [(1, 2), (2, 1), (1, 3), (1, 4)]
        ],
        "household_incomes": add_row_numbers(
            [(2015, label, 10.0 * label, 5) for label in people]
        ),
        "object_areas": [
            (address, "B", *[code] * len(YEARS)) for address, code in area_codes.items()
        ],
        "area_shapes": [
            (n, 2015, f"BU0001010{n}", None, "named", [[rectangle(x, 0, x + 100, 100)]])
            for n, x in [(1, 0), (2, 6_000)]
        ],
        "code_lists": [(1, "layer", None, "201", "work", "colleague", 2)],
    }


TOWN_EXPECTED = {
    "municipality_migration": [(2015, "GM0002", "GM0001", 1, 1.0)],
    "origin_segregation": [
        (2014, "GM0001", 2, 3, 0, None, 1.0),
        (2014, "GM0002", 1, 0, 1, None, None),
        (2015, "GM0001", 2, 3, 1, 2 / 3, 2 / 3 + 1 / 6),
    ],
    "contact_income": [
        *[(2014, label, 25 * label - 24, 0, None, None) for label in (1, 2, 3, 4)],
        (2015, 1, 1, 3, 51.0, 2 / 3),
        *[(2015, label, 25 * label - 24, 1, 1.0, 0.0) for label in (2, 3, 4)],
    ],
    "tie_distance_profile": [
        (2015, "work", 0, 1, 0.0, 1),
        (2015, "work", 5, 2, 6_000.0, 0),
    ],
    "tie_mixing": [
        (2015, "work", *cell)
        for cell in [
            ("age_band", "-10", "30", 1, 1.0, 1.2),
            ("age_band", "30", "-10", 1, 0.2, 1.2),
            ("age_band", "30", "30", 4, 0.8, 0.96),
            ("educ_level", "unknown", "unknown", 6, 1.0, 1.0),
            ("gender", "1", "1", 2, 0.5, 0.75),
            ("gender", "1", "2", 1, 0.25, 1.5),
            ("gender", "1", "unknown", 1, 0.25, 1.5),
            ("gender", "2", "1", 1, 1.0, 1.5),
            ("gender", "unknown", "1", 1, 1.0, 1.5),
            ("migrant_generation", "0", "1", 1, 1.0, 1.5),
            ("migrant_generation", "1", "0", 1, 0.25, 1.5),
            ("migrant_generation", "1", "1", 2, 0.5, 0.75),
            ("migrant_generation", "1", "2", 1, 0.25, 1.5),
            ("migrant_generation", "2", "1", 1, 1.0, 1.5),
        ]
    ],
}


def test_mixing_and_migration_queries_match_expected_rows(spark, tmp_path):
    data_dir = write_registers(tmp_path, **make_town_registers())
    queries = available_queries()
    actions = [
        lambda name=name: rows(queries[name](spark, data_dir)) for name in TOWN_EXPECTED
    ]
    for name, actual in zip(TOWN_EXPECTED, run_concurrently(spark, actions)):
        assert actual == [pytest.approx(row) for row in TOWN_EXPECTED[name]], name
