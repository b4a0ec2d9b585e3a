"""Synthetic register tables for tests. All people, addresses and amounts are fictional."""

import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

YEARS = range(2009, 2024)
NAN = float("nan")

_LONG = pa.int64()
_INT = pa.int32()
_TEXT = pa.string()
_DOUBLE = pa.float64()
COLUMNS = {
    "persons": {
        "label": _LONG,
        "file_year": _INT,
        "gender": _TEXT,
        "birth_year": _TEXT,
        "migrant_generation": _TEXT,
        "number_of_parents_from_abroad": _TEXT,
    },
    "address_spells": {
        "row_no": _LONG,
        "label": _LONG,
        "valid_from": _TEXT,
        "valid_to": _TEXT,
        "object_type": _TEXT,
        "object_id": _TEXT,
        "address_role": _TEXT,
        "recorded_on": pa.date32(),
    },
    "deaths": {"label": _LONG, "death_date": _TEXT, "recorded_on": pa.date32()},
    "parent_links": {
        "label": _LONG,
        "id_source": _TEXT,
        "mother_source": _TEXT,
        "father_source": _TEXT,
    },
    "network_ties": {
        "source_label": _LONG,
        "target_label": _LONG,
        "layer": _INT,
        "file_year": _INT,
    },
    "household_incomes": {
        "row_no": _LONG,
        "file_year": _INT,
        "label_hkw": _LONG,
        "income_value": _DOUBLE,
        "income_percentile": _INT,
    },
    "personal_incomes": {
        "label": _LONG,
        "file_year": _INT,
        "individual_income_gross": _DOUBLE,
        "individual_income_percentile": _INT,
        "socioeconomic_situation": _INT,
    },
    "education_records": {
        "label": _LONG,
        "file_year": _INT,
        "legacy_code": _TEXT,
        "level_code_2016": _TEXT,
        "level_code_2021": _TEXT,
        "educ_weight": _DOUBLE,
    },
    "object_areas": {"object_id": _TEXT, "object_type": _TEXT}
    | {f"bc{y}": _TEXT for y in YEARS},
    "area_shapes": {
        "row_no": _LONG,
        "file_year": _INT,
        "statcode": _TEXT,
        "bu_code": _TEXT,
        "buurt_name": _TEXT,
        "shape": pa.list_(pa.list_(pa.list_(pa.list_(_DOUBLE)))),
    },
    "area_patches": {
        "row_no": _LONG,
        "file_year": _INT,
        "buurt_code": _TEXT,
        "shape": pa.list_(pa.list_(pa.list_(pa.list_(_DOUBLE)))),
    },
    "municipality_sheets": {
        "row_no": _LONG,
        "file_year": _INT,
        "cells": pa.list_(pa.struct({"heading": _TEXT, "cell": _TEXT})),
    },
    "code_lists": {
        "row_no": _LONG,
        "list_name": _TEXT,
        "file_year": _INT,
        "code": _TEXT,
        "maps_to": _TEXT,
        "caption": _TEXT,
        "bit_no": _INT,
    },
}


def write_registers(folder: Path, **tables: list[tuple]) -> str:
    """Write every register to Parquet, empty by default. Missing trailing columns are null."""
    for name in COLUMNS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def write_rows(path: Path, register: str, rows: list[tuple]) -> None:
    columns = COLUMNS[register]
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(columns, row)) for row in rows]
    table = pa.Table.from_pylist(records, pa.schema(columns))
    pq.write_table(table, path, write_statistics=False)


def rectangle(x0: float, y0: float, x1: float, y1: float) -> list[list[float]]:
    """Return a rectangle as a closed, counter-clockwise ring."""
    return [
        [float(x), float(y)]
        for x, y in [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]
    ]


def add_row_numbers(rows: list[tuple]) -> list[tuple]:
    return [(row_no, *row) for row_no, row in enumerate(rows)]


def make_small_population() -> dict[str, list[tuple]]:
    """Build registers for ten people in 2014 and 2015, small enough to verify results by hand."""
    by_year = {
        2014: (10, 20, 30, 40, 50, 60, 70, 80),
        2015: (5, 10, 20, 30, 40, 50, 60, 70, 90),
    }
    recorded_on = date(2015, 1, 5)
    open_end_date = "88881231"
    spells = [
        (10, "20100301", open_end_date, "B", "A1"),
        (20, "20120615", open_end_date, "B", "A1"),
        (30, "20050101", "20150101", "B", "A1"),
        (40, "20000101", "20141231", "B", "A1"),
        (40, "20150101", open_end_date, "B", "A2"),
        (50, "20080101", "20141231", "B", "A2"),
        (60, "20110101", open_end_date, "H", "A1"),
        (70, "20010101", "20130630", "B", "A2"),
        (80, "20130101", open_end_date, "B", "A9"),
        (5, "20141231", open_end_date, "B", "A2"),
        (90, "20150101", open_end_date, "B", "A2"),
        (99, "20100101", open_end_date, "B", "A2"),
    ]
    ties = [(10, 30), (30, 20), (20, 30), (40, 5), (60, 99), (99, 80)]
    incomes = [
        (10, 30000, 40),
        (20, 45001, 60),
        (30, 90000, 95),
        (40, 20000, 20),
        (40, 25000, 30),
        (50, 9999999999, 50),
        (60, 15000, -2),
        (80, -500, 1),
    ]
    lookup = [("A1", "B", "3630102"), ("A2", "B", "140003"), ("A1", "H", "NA")]
    polygon_with_hole = [
        rectangle(200000, 400000, 200100, 400100),
        rectangle(200010, 400010, 200060, 400060),
    ]
    shapes = [
        ("BU03630102", None, None, [[rectangle(121000, 487000, 121100, 487100)]]),
        (
            None,
            "BU03630102",
            'Dé "Pijp", zuid',
            [[rectangle(121100, 487000, 121200, 487100)]],
        ),
        ("BU00140003", None, "Vijverhof", [polygon_with_hole]),
        (
            "BU00140004",
            None,
            "Midden",
            [[rectangle(154950, 462950, 155050, 463050)[:0:-1]]],
        ),
        ("BU00140005", None, "Buitenland", [[rectangle(0, 0, 9, 9)]]),
        ("BU00140006", None, None, [[rectangle(0, 0, 9, 9)]]),
    ]
    headings = ("gemeente", "landsdeel", "provincie", "coropgebied", "stedgem")
    return {
        "persons": [
            (label, year, "1", str(1900 + label), "0", "0")
            for year, labels in by_year.items()
            for label in labels
        ],
        "address_spells": add_row_numbers(
            [(*spell, "W", recorded_on) for spell in spells]
        ),
        "deaths": [(30, "20150101", recorded_on), (20, "20150102", recorded_on)],
        "parent_links": [
            (10, "R", "R", "G"),
            (20, "R", "G", "R"),
            (30, "R", "G", "G"),
            (40, "F", "G", "G"),
            (50, "R", None, "G"),
        ],
        "network_ties": [(*tie, 401, 2015) for tie in ties] + [(50, 60, 402, 2015)],
        "household_incomes": add_row_numbers([(2015, *income) for income in incomes]),
        "personal_incomes": [(70, 2015, 9999999999, -1, 99), (10, 2015, 1234.9, 3, 11)],
        "education_records": [
            (10, 2012, "42", None, None, 1.5),
            (20, 2012, "43", None, None, 2.0),
            (30, 2012, "44", "3112", None, 1.0),
            (40, 2012, "0", None, None, 1.0),
            (10, 2015, "42", "3112", None, NAN),
            (10, 2020, None, "3112", "1211", 1.0),
        ],
        "object_areas": [
            (obj_id, obj_type, *[code] * len(YEARS))
            for obj_id, obj_type, code in lookup
        ],
        "area_shapes": add_row_numbers([(2015, *shape) for shape in shapes]),
        "municipality_sheets": [
            (1, 2015, list(zip(headings, ("363", "3", "27", "23", "1"))))
        ],
        "code_lists": add_row_numbers(
            [
                ("course", None, "00000", "C1"),
                ("course", None, "00042", "C1"),
                ("course", None, "00043", "C9"),
                ("course_class", None, "C1", "2111"),
                ("gemeente_code", 2015, "0363", None, "Waterdam"),
                ("provincie", 2015, "27", None, "Noordrand"),
            ]
        ),
    }


def make_dirty_registers(seed: int) -> dict[str, list[tuple]]:
    """Generate random registers with every data quality issue their key constraints allow."""
    rng = random.Random(seed)
    pick = rng.choice
    years = range(2008, 2025)
    registered = [-7, 0, 2**62, *rng.sample(range(10**9, 10**10), 37)]
    labels = [*registered, 11, 12, -13]
    addresses = [
        (obj_type, obj_id)
        for obj_type in ("B", "H", "")
        for obj_id in ("1", "01", " 1", "x", "")
    ]
    bad_strings = [
        None,
        "",
        " ",
        "-",
        "x",
        "+1",
        "-1",
        "1.0",
        "1\n",
        "\t1",
        "١",
        "9" * 30,
        'é;",\\',
        "Ω",
    ]
    names = [
        None,
        "",
        " Aa ",
        'B"b, c',
        "Ørë\n€",
        "#d",
        "Buitenland",
        "buitenland",
        "NA",
    ]
    areas = ["00010101", "10102", "00020101", "00020201", "00030101", "000301019"]

    def corrupt(value, rate=0.12, bad_values=bad_strings):
        return pick(bad_values) if rng.random() < rate else value

    def add_duplicates(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 8)
        return rng.sample(rows, len(rows))

    def add_random_row_numbers(rows):
        row_nos = rng.sample(range(-len(rows), 4 * len(rows)), len(rows))
        return [(row_no, *row) for row_no, row in zip(row_nos, rows)]

    def random_ymd(year):
        text = f"{year}{pick(['0101', '0101', '0102', '1231', '1230', '0228', '0301', '0615'])}"
        invalid = [
            f"{year}0000",
            f"{year}0230",
            f"{year}-01-01",
            f"{year}",
            f" {text}",
            "17990101",
        ]
        return corrupt(
            text, bad_values=[None, "", "--------", f"{text}0", "x", *invalid]
        )

    def random_date():
        return date(2005, 12, 31) + timedelta(rng.randrange(7200))

    def random_income():
        bad_values = [None, NAN, 0.0, -1.0, -2500.5, 9999999999.0, 9.9999e9, 1e19]
        return corrupt(float(rng.randrange(1, 30) * 1001), 0.2, bad_values)

    def sample(items, fraction):
        return [item for item in items if rng.random() < fraction]

    def random_spell(label):
        start = rng.randrange(2000, 2026)
        end = pick(
            [
                random_ymd(start + rng.randrange(9)),
                random_ymd(start),
                "88881231",
                "99999999",
            ]
        )
        obj_type, obj_id = (
            corrupt(part, 0.05, [None, "?"]) for part in pick(addresses)
        )
        return (
            label,
            random_ymd(start),
            end,
            obj_type,
            obj_id,
            pick([*"WWWWBw", None]),
            random_date(),
        )

    def random_ring(x, y, size):
        points = rectangle(x, y, x + size, y + size * pick([0.5, 1, 1]))
        points.insert(
            1, pick([points[0], [x + size / 2, float(y)], [x + size / 4, y - 8.0]])
        )
        degenerate = [[], points[:1], points[:2], [points[0], points[2], points[0]]]
        return corrupt(
            pick([points, points[::-1], points[:-1], points + points[-1:]]),
            0.15,
            degenerate,
        )

    def random_shape():
        x = 100_000 + 4_000 * rng.randrange(25)
        y = 400_000 + 4_000 * rng.randrange(25)
        polygon = [
            random_ring(x, y, 3_000),
            *sample([random_ring(x + 50, y + 50, 400)], 0.4),
        ]
        parts = [polygon, *sample([polygon, [random_ring(x + 3_500, y, 200)], []], 0.3)]
        return corrupt(parts, 0.1, [None, []])

    def random_sheet_row(year, municipality_code):
        cells = [("waterkring", "1"), (None, "2"), None]
        headings = [
            "gemeenten",
            "Landsdelen",
            "PROVINCIE",
            " COROP-gebieden",
            "stedelijkheid",
        ]
        prefixes = ["", "LD", "PV", "CR", ""]
        for heading, prefix, code in zip(
            headings, prefixes, [municipality_code, 0, 0, 0, 0]
        ):
            code = code or rng.randrange(4)
            text = pick(
                [f"{prefix}{code:02d}", f" {code} ", f"{code}.0", f"{code:04d}"]
            )
            cells += sample(
                [(f"{heading}|Code ", corrupt(text)), (heading, f"{code + 1}")], 0.7
            )
            cells += sample(
                [(heading + pick(["|Naam  ", "omschrijving"]), pick(names))], 0.9
            )
        return year, rng.sample(cells, len(cells))

    layers = {
        401: "household",
        402: "household",
        301: "family",
        304: "family",
        101: "neighbour",
    }
    layers |= {201: "work", 501: "school", 502: "School", 777: None}
    groups = list(layers.values())
    code_lists = [
        ("layer", None, str(code), pick(groups), None, 63) for code in (401, 502)
    ]
    code_lists += [
        ("layer", None, f"0{code}", "work", "padded", 5) for code in (101, 999)
    ]
    for code, group in layers.items():
        code_lists += 2 * [
            ("layer", None, str(code), group, pick(names), pick([0, 1, 2, 31, 32, 62]))
        ]
    code_lists += [
        ("course", None, corrupt(f"{n % 9:05d}"), corrupt(f"K{n % 5}"))
        for n in range(16)
    ]
    code_lists += [
        ("course_class", None, corrupt(f"K{n % 4}"), corrupt(f"{n % 4}11"))
        for n in range(7)
    ]
    code_lists += [
        (name, year, corrupt(pick([f"{n}", f" 0{n}.0", f"PV{n}"])), None, pick(names))
        for name in (
            "gemeente_code",
            "landsdeel",
            "provincie",
            "coropgebied",
            "stedgem",
        )
        for year in years
        for n in rng.choices(range(4), k=4)
    ]
    person_years = [(label, year) for label in labels for year in years]
    return {
        "persons": add_duplicates(
            [
                (
                    label,
                    year,
                    corrupt(pick(["1", "2", " 02 ", "127", "128"])),
                    corrupt(
                        str(
                            pick(
                                [
                                    1900,
                                    1960,
                                    1980,
                                    1980,
                                    1981,
                                    year - 1,
                                    year + 1,
                                    32768,
                                ]
                            )
                        )
                    ),
                    corrupt(pick("012")),
                    corrupt(pick("0123")),
                )
                for label, year in sample(person_years, 0.7)
                if label in registered
                and year != 2010
                and year >= 2005 + label % 13
                or year == 2024
            ]
        ),
        "address_spells": add_random_row_numbers(
            add_duplicates([random_spell(pick(labels)) for _ in range(260)])
        ),
        "deaths": add_duplicates(
            [
                (pick(labels), random_ymd(rng.randrange(2012, 2025)), random_date())
                for _ in range(16)
            ]
            + [(label, "20200101", date(2023, 1, 1)) for label in labels[5:8]]
        ),
        "parent_links": add_duplicates(
            [
                (label, source, *rng.choices(["R", "R", "G", "r", "R ", "", None], k=2))
                for source in ("R", "F", "r")
                for label in sample(labels, 0.7)
            ]
        ),
        "network_ties": add_duplicates(
            [
                (pick(labels), corrupt(pick(labels), 0.05, [None]), layer, year)
                for year in years
                for layer in [401] * 22
                + sample([*layers, 999, None] * 9, 0.9 * (year % 4 == 2))
            ]
        ),
        "household_incomes": add_random_row_numbers(
            [
                (year, label, random_income(), pick([None, -2, 0, 1, 30, 60, 100]))
                for label, year in sample(person_years * 2, 0.3)
            ]
        ),
        "personal_incomes": add_duplicates(
            [
                (
                    *key,
                    random_income(),
                    pick([None, -1, 5, 40, 60, 90, 91, 101]),
                    pick([None, 11, 41, 99]),
                )
                for key in sample(person_years, 0.8)
            ]
        ),
        "education_records": add_duplicates(
            [
                (
                    *key,
                    corrupt(pick(["0", "1", "02", "00003", "000004", "8", "77"])),
                    *(corrupt(pick(["1111", "2", "3210", "9999"])) for _ in range(2)),
                    pick([None, NAN, 0.0, -1.0, 1.0, 1.0, 2.5, 30.0]),
                )
                for key in sample(person_years, 0.8)
            ]
        ),
        "object_areas": add_duplicates(
            [
                (
                    obj_id,
                    obj_type,
                    *(corrupt(pick([*areas, "NA", " NA"])) for _ in YEARS),
                )
                for obj_type, obj_id in addresses[1:]
            ]
        ),
        "area_shapes": add_random_row_numbers(
            add_duplicates(
                [
                    (
                        year,
                        *pick([(code, None), (None, code), (code, "BU"), (None, None)]),
                        name,
                        random_shape(),
                    )
                    for year in years
                    for code in [f"BU{area:0>8}" for area in areas] + ["", "BU1"]
                    for name in rng.choices(names, k=2)
                ]
            )
        ),
        "municipality_sheets": add_random_row_numbers(
            [
                random_sheet_row(year, code)
                for year in years
                for code in (1, 1, 2, 3, 12345)
            ]
            + [(2015, [])]
        ),
        "code_lists": add_random_row_numbers(code_lists),
        "area_patches": add_random_row_numbers(
            add_duplicates(
                [
                    (
                        year,
                        corrupt(f"BU{pick(areas):0>8}"),
                        corrupt(random_shape(), 0.1, [[[random_ring(0, 0, 9)]]]),
                    )
                    for year in [*years] * 2
                ]
            )
        ),
    }
