"""Tests for coordinate conversion against reference points and for exporting outlines in degrees."""

import json

import pytest

from rollbook.analysis.shapes import area_outlines_in_degrees
from rollbook.functions.projection import latitude, longitude
from rollbook.operators.schema import create_inline_table
from tests.registers import NAN, rectangle, write_registers
from tests.support import read_parts, rows

# Three church towers from the national triangulation: (x, y) in metres and (lat, lon) in degrees.
REFERENCE_POINTS = {
    "Amersfoort": ((155000.0, 463000.0), (52.15517440, 5.38720621)),
    "Amsterdam": ((120700.723, 487525.501), (52.37453253, 4.88352559)),
    "Groningen": ((233883.131, 582065.167), (53.21938317, 6.56820053)),
}


def degrees(spark, points, **options) -> list[tuple]:
    df = create_inline_table(spark, points, "x double, y double")
    converted_df = df.select(
        latitude("x", "y", **options), longitude("x", "y", **options)
    )
    return [tuple(row) for row in converted_df.collect()]


def test_reference_points_match_within_datum_shift_tolerance(spark):
    actual = degrees(spark, [metres for metres, _ in REFERENCE_POINTS.values()])
    assert actual == [
        pytest.approx(expected, abs=3e-6) for _, expected in REFERENCE_POINTS.values()
    ]


def test_converts_only_points_inside_bounding_box(spark):
    inside = [(-7000.0, 289000.0), (300000.0, 629000.0)]
    outside = [(-7000.01, 4e5), (1e5, 629000.01), (NAN, 4e5), (1e5, None), (5e6, -9e7)]
    actual = degrees(spark, inside + outside)
    assert all(50 < lat < 54 and 3 < lon < 8 for lat, lon in actual[:2])
    assert actual[2:] == [(None, None)] * len(outside)


def test_extrapolated_coordinates_are_within_valid_range(spark):
    origin, distant_point = degrees(spark, [(0.0, 0.0), (5e6, -9e7)], extrapolate=True)
    assert origin == pytest.approx((47.9748, 3.3136), abs=1e-4)
    assert abs(distant_point[0]) <= 90 and abs(distant_point[1]) <= 180


def test_writes_outlines_longitude_first_and_reports_out_of_domain_vertices(
    spark, tmp_path
):
    square = rectangle(155_000, 463_000, 155_100, 463_100)
    data_dir = write_registers(
        tmp_path,
        area_shapes=[
            (1, 2015, None, "BU1", "A", [[square]]),
            (2, 2016, None, None, None, None),
        ],
        area_patches=[(1, 2015, "BU1", [[[square[0], [0.0, 0.0], square[2]]]])],
    )
    vertices = rows(
        area_outlines_in_degrees(spark, data_dir, output_dir=data_dir),
        "source_name",
        "lat",
    )
    patch_lats, outline_lats = (
        [lat for name, lat in vertices if name.endswith(suffix)]
        for suffix in ("hes", "pes")
    )
    assert (
        patch_lats[0] is None
        and set(patch_lats[1:]) < set(outline_lats)
        and len(outline_lats) == 5
    )

    def read_features(year: int) -> list[dict]:
        part_files = (tmp_path / f"outlines/year={year}").glob("part-*")
        return [
            json.loads(line)
            for path in part_files
            for line in path.read_text().splitlines()
        ]

    (feature,), (empty_feature,) = read_features(2015), read_features(2016)
    properties = {
        "source_name": "area_shapes",
        "year": 2015,
        "row_no": 1,
        "buurt_code": "BU1",
    }
    assert (feature["type"], feature["properties"]) == ("Feature", properties)
    assert (feature["geometry"]["type"], empty_feature["geometry"]) == (
        "MultiPolygon",
        None,
    )
    assert feature["geometry"]["coordinates"][0][0][0] == pytest.approx(
        [5.3872, 52.1552], abs=1e-4
    )
    assert read_parts(tmp_path / "outside_domain/year=2015") == [
        {
            "source_name": "area_patches",
            "row_no": "1",
            "buurt_code": "BU1",
            "vertices": "1",
        }
    ]
    with pytest.raises(FileExistsError):
        area_outlines_in_degrees(spark, data_dir, output_dir=data_dir)
