import math
from datetime import date
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollbook.functions import codes, dates, numbers, projection
from rollbook.operators.schema import cast_columns, cast_matching, create_inline_table


def check(spark, expression, cases, dtype="string"):
    df = create_inline_table(spark, [(value,) for value in cases], f"v {dtype}")
    assert dict(df.select("v", expression).collect()) == cases


def test_zero_pad_does_not_truncate(spark):
    check(
        spark,
        codes.zero_pad("v", 4),
        {"7": "0007", "": "0000", "12345": "12345", None: None},
    )


def test_area_hierarchy(spark):
    cases = {
        "3630102": ("GM0363", "WK036301", "BU03630102"),
        "123456789": ("GM1234", "WK123456", "BU12345678"),
        "NA": (None, None, None),
        None: (None, None, None),
    }
    check(spark, F.struct(*codes.area_hierarchy("v")), cases)


def test_strip_code_prefix(spark):
    invalid = dict.fromkeys(
        [".", "", "pv27", "GM0363", "4.5", "1234567890", "7\n", None]
    )
    check(
        spark,
        codes.strip_code_prefix("v"),
        {"PV27": 27, " 0363 ": 363, "4.0": 4} | invalid,
    )


def test_parse_digits_rejects_non_digits_and_overflow(spark):
    alphabet = ["1", "0", " ", "\t", "+", "-", ".", ":", "e", "\x7f", "١"]
    texts = [
        "".join(chars) for size in range(4) for chars in product(alphabet, repeat=size)
    ]
    expected = {
        text: int(text) if text.strip(" ").isdigit() and text.isascii() else None
        for text in texts
    }
    edge_cases = {"127": 127, "128": None, "0" * 30 + "5": 5, None: None}
    check(spark, numbers.parse_digits("v", "tinyint"), expected | edge_cases)


def test_parse_ymd_rejects_invalid_dates(spark):
    invalid = [
        "20150229",
        "20150000",
        "17991231",
        "88881231",
        " 20150101",
        "2015-1-1",
        "",
        None,
    ]
    check(
        spark,
        dates.parse_ymd("v"),
        {"20160229": date(2016, 2, 29)} | dict.fromkeys(invalid),
    )


@pytest.mark.parametrize("or_equal", [False, True])
def test_count_below(spark, or_equal):
    items = (1, 3, 3, 4, 8)
    cases = {v: sum(item < v + or_equal for item in items) for v in range(10)}
    check(
        spark,
        numbers.count_below(f"array{items}", "v", len(items), or_equal),
        cases,
        "int",
    )


def test_cast_matching_truncates_toward_zero(spark):
    schema = "income double, a_income double, incomes double, weight double"
    df = create_inline_table(spark, [(2.7, -2.7, 1e19, 0.5)], schema)
    assert cast_matching(df, "income", "bigint").first() == (2, -2, None, 0.5)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_cast_columns_is_strict(spark, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    with pytest.raises(Exception, match="v is not a valid int: 4x"):
        cast_columns(
            create_inline_table(spark, [("4x",)], "v string"), {"v": "int"}
        ).collect()


def reference_rd_to_wgs84(x: float, y: float) -> tuple[float, float]:
    """Invert the double stereographic projection, then apply a seven-parameter shift to WGS84."""
    a, e2 = 6377397.155, 0.006674372230614
    e = math.sqrt(e2)
    lat0 = math.radians(52.15616055555555)
    lon0 = math.radians(5.38763888888889)

    def isometric_lat(lat):
        return math.atanh(math.sin(lat)) - e * math.atanh(e * math.sin(lat))

    n = math.sqrt(1 + e2 * math.cos(lat0) ** 4 / (1 - e2))
    radius = a * math.sqrt(1 - e2) / (1 - e2 * math.sin(lat0) ** 2)
    b0 = math.asin(math.sin(lat0) / n)
    bearing = math.atan2(x - 155000, y - 463000)
    arc = 2 * math.atan(math.hypot(x - 155000, y - 463000) / (2 * 0.9999079 * radius))
    b = math.asin(
        math.cos(bearing) * math.cos(b0) * math.sin(arc) + math.sin(b0) * math.cos(arc)
    )
    lon = lon0 + math.asin(math.sin(bearing) * math.sin(arc) / math.cos(b)) / n
    q, lat = (
        isometric_lat(lat0) + (math.atanh(math.sin(b)) - math.atanh(math.sin(b0))) / n,
        b,
    )
    for _ in range(10):
        lat = math.asin(math.tanh(q + e * math.atanh(e * math.sin(lat))))

    normal = a / math.sqrt(1 - e2 * math.sin(lat) ** 2)
    point = normal * np.array(
        [
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            (1 - e2) * math.sin(lat),
        ]
    )
    rotation = np.radians(np.array([-0.398957, 0.343988, -1.8774]) / 3600)
    px, py, pz = [565.417, 50.3319, 465.552] + (1 + 4.0725e-6) * (
        point + np.cross(rotation, point)
    )
    for _ in range(10):
        normal = 6378137 / math.sqrt(1 - 0.00669437999014 * math.sin(lat) ** 2)
        lat = math.atan2(
            pz + 0.00669437999014 * normal * math.sin(lat), math.hypot(px, py)
        )
    return math.degrees(lat), math.degrees(math.atan2(py, px))


def test_lat_lon_match_reference_projection_across_the_country(spark):
    grid = product(np.arange(10e3, 281e3, 30e3), np.arange(300e3, 621e3, 40e3))
    rd_df = create_inline_table(spark, grid, "x double, y double")
    wgs84_df = rd_df.select(
        "*", projection.latitude("x", "y"), projection.longitude("x", "y")
    )
    for x, y, lat, lon in wgs84_df.collect():
        assert (lat, lon) == pytest.approx(reference_rd_to_wgs84(x, y), abs=1e-8)
