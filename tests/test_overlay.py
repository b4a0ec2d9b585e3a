"""Test polygon unions on hand-written cases and against point-in-polygon checks."""

import math
import random
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest

from rollbook.analysis.shapes import dissolve_patched_areas, repair_overlapping_shapes
from rollbook.operators.overlay import union_polygons
from rollbook.operators.schema import create_inline_table
from tests.registers import rectangle, write_registers
from tests.support import query, rows

POLYGON_CASES = {
    "shared border": [[rectangle(0, 0, 1, 1)], [rectangle(1, 0, 2, 1)[::-1]]],
    "one within another": [[rectangle(0, 0, 3, 3)[:-1]], [rectangle(1, 1, 2, 2)]],
    "filled hole": [
        [rectangle(0, 0, 3, 3), rectangle(1, 1, 2, 2)],
        [rectangle(1, 1, 2, 2)],
    ],
    "frame": [
        [rectangle(*box)]
        for box in [(0, 0, 3, 1), (0, 2, 3, 3), (0, 0, 1, 3), (2, 0, 3, 3)]
    ],
    "touching corners": [[rectangle(0, 0, 1, 1)], [rectangle(1, 1, 2, 2)]],
    "bow tie": [[[[0.0, 0.0], [2.0, 2.0], [2.0, 0.0], [0.0, 2.0]]]],
    "hole at the edge": [[rectangle(0, 0, 4, 4), [[0.0, 2.0], [2.0, 1.0], [2.0, 3.0]]]],
    "pinched off": [
        [[[0.0, 0.0], [4.0, 0.0], [0.0, 2.0]]],
        [[[0.0, 2.0], [4.0, 4.0], [0.0, 4.0]]],
    ],
    "hole across": [
        [rectangle(0, 0, 4, 4), [[2.0, 0.0], [3.0, 2.0], [2.0, 4.0], [1.0, 2.0]]]
    ],
    "lake on an island in a lake": [
        [rectangle(0, 0, 9, 9), rectangle(1, 1, 8, 8)[::-1]],
        [
            rectangle(2, 2, 7, 7),
            rectangle(3, 3, 4, 4)[::-1],
            rectangle(4, 4, 6, 6)[::-1],
        ],
    ],
    "flat": [[[[0.0, 0.0], [1.0, 1.0], [0.0, 0.0]]], [[]], []],
}


def make_random_polygons() -> dict[str, list]:
    """Generate random self-intersecting polygons. Near-grid cases have many near-coincident edges."""
    rng = random.Random(8)

    def make_ring(sample_coordinate):
        num_vertices = rng.randint(3, 7)
        return [
            [155_000.0 + sample_coordinate(), 463_000.0 + sample_coordinate()]
            for _ in range(num_vertices)
        ]

    samplers = {
        "grid": lambda: rng.randrange(0, 101, 25),
        "free": lambda: rng.uniform(0, 100),
        "near grid": lambda: rng.randrange(0, 101, 50)
        + rng.choice([0, 0, 1e-3, -1e-3]),
    }
    return {
        f"{kind} {index}": [
            [make_ring(sample_coordinate) for _ in range(rng.randint(1, 2))]
            for _ in range(3)
        ]
        for kind, sample_coordinate in samplers.items()
        for index in range(40)
    }


RANDOM_POLYGONS = make_random_polygons()


@pytest.fixture(scope="module")
def unions(spark):
    records = [
        (name, part)
        for name, shape in (POLYGON_CASES | RANDOM_POLYGONS).items()
        for part in shape
    ]
    polygons_df = create_inline_table(
        spark, records, "name string, polygon array<array<array<double>>>"
    )
    return dict(union_polygons(polygons_df, ["name"]).collect())


def test_union_matches_expected_geometries(unions):
    assert unions["shared border"] == [[rectangle(0, 0, 2, 1)]]
    assert (
        unions["one within another"]
        == unions["filled hole"]
        == [[rectangle(0, 0, 3, 3)]]
    )
    assert unions["frame"] == [[rectangle(0, 0, 3, 3), rectangle(1, 1, 2, 2)[::-1]]]
    assert unions["touching corners"] == POLYGON_CASES["touching corners"]
    triangles = [[[0, 0], [1, 1], [0, 2], [0, 0]]], [[[1, 1], [2, 0], [2, 2], [1, 1]]]
    assert tuple(unions["bow tie"]) == triangles
    assert [
        [len(ring) for ring in polygon] for polygon in unions["hole at the edge"]
    ] == [[5, 4]]
    assert [[len(ring) for ring in polygon] for polygon in unions["pinched off"]] == [
        [4],
        [4],
    ]
    assert [[len(ring) for ring in polygon] for polygon in unions["hole across"]] == [
        [6],
        [6],
    ]
    assert (
        unions["lake on an island in a lake"]
        == POLYGON_CASES["lake on an island in a lake"]
    )
    assert "flat" not in unions


def compute_winding_numbers(ring, points: np.ndarray) -> np.ndarray:
    """Return the ring's winding number around each point (counter-clockwise is positive)."""
    vectors = np.array([complex(*vertex) for vertex in ring])[:, None] - points
    return np.rint(np.angle(np.roll(vectors, -1, 0) / vectors).sum(0) / (2 * np.pi))


def assert_covers_once(
    union: list, polygons: list, points: np.ndarray, name, fill_rule
) -> None:
    inside = [
        [fill_rule(compute_winding_numbers(ring, points)) for ring in polygon]
        for polygon in polygons
        if polygon
    ]
    covered = np.any([exterior & ~np.any(holes, 0) for exterior, *holes in inside], 0)
    winding_numbers = [
        sum(compute_winding_numbers(ring, points) for ring in polygon)
        for polygon in union
    ]
    assert (
        np.isin(winding_numbers, [0, 1]).all()
        and (sum(winding_numbers) == covered).all()
    ), name


def test_union_covers_input_area_exactly_once(unions):
    x, y = np.random.default_rng(1).uniform(-5, 105, (2, 4_000))
    points = (155_000 + x) + 1j * (463_000 + y)
    for name, shape in RANDOM_POLYGONS.items():
        assert_covers_once(
            unions[name], shape, points, name, lambda winding: winding % 2 == 1
        )


def test_union_has_no_crossing_edges(unions):
    for name in RANDOM_POLYGONS:
        rings = [
            [complex(*vertex) for vertex in ring]
            for part in unions[name]
            for ring in part
        ]
        assert all(
            ring[0] == ring[-1] and len(set(ring)) == len(ring) - 1 for ring in rings
        ), name
        start, end = np.array([edge for ring in rings for edge in pairwise(ring)]).T
        directions = ((end - start) / abs(end - start))[:, None]
        start_dist, end_dist = (
            ((points - start[:, None]) / directions).imag for points in (start, end)
        )
        straddles = (np.minimum(start_dist, end_dist) < -1e-5) & (
            np.maximum(start_dist, end_dist) > 1e-5
        )
        assert not (straddles & straddles.T).any(), name


def test_repaired_neighbourhood_counts_overlapping_area_once(spark, tmp_path):
    shapes = [
        (1, 2015, "BU1", None, "Twee", [[rectangle(0, 0, 20, 10)]]),
        (
            2,
            2015,
            None,
            "BU1",
            None,
            [[rectangle(10, 0, 40, 10)], [rectangle(10, 0, 40, 10)]],
        ),
        (3, 2015, "BU1", None, "Buitenland", [[rectangle(0, 0, 99, 99)]]),
        (4, 2015, "BU2", None, "Leeg", None),
        (
            5,
            2016,
            "BU1",
            None,
            "Zelfde",
            [[rectangle(10, 0, 40, 10)], [rectangle(0, 0, 20, 10)]],
        ),
        (6, 2017, "BU1", None, "Kleiner", [[rectangle(0, 0, 20, 10)]]),
    ]
    repaired_df = repair_overlapping_shapes(
        spark, write_registers(tmp_path, area_shapes=shapes)
    )
    assert rows(repaired_df) == [
        (2015, "BU1", "Twee", 1, 0, 400, 500, 20, 5, [[rectangle(0, 0, 40, 10)]]),
        (2015, "BU2", "Leeg", 0, 0, None, None, None, None, []),
        (2016, "BU1", "Zelfde", 1, 0, 400, 500, 20, 5, [[rectangle(0, 0, 40, 10)]]),
        (2017, "BU1", "Kleiner", 1, 0, 200, 200, 10, 5, [[rectangle(0, 0, 20, 10)]]),
    ]


def test_patched_neighbourhoods_match_input_polygon_coverage(spark, medium_data):
    polygons_by_area = defaultdict(list)
    rng = np.random.default_rng(2)
    polygons_sql = """SELECT year, buurt_code, unnest(shape) FROM domestic_shapes
              UNION SELECT file_year, buurt_code, unnest(shape) FROM area_patches"""
    for year, code, polygon in query(medium_data, polygons_sql):
        polygons_by_area[year, code].append(polygon)
    areas = {
        row[:2]: row for row in dissolve_patched_areas(spark, medium_data).collect()
    }
    assert areas.keys() == {
        row[:2] for row in query(medium_data, "FROM neighbourhood_measures")
    }

    vertices_sql = """SELECT file_year, buurt_code, flatten(list(flatten(flatten(shape))))
                  FROM area_patches WHERE len(flatten(flatten(shape))) > 0 GROUP BY ALL"""
    patched_areas = [
        (areas[row[:2]], row[2])
        for row in query(medium_data, vertices_sql)
        if row[:2] in areas
    ]
    assert len(patched_areas) > 100 and any(area.holes for area, _ in patched_areas)
    for area, vertices in patched_areas:
        x, y = rng.uniform(
            np.min(vertices, 0) - 20, np.max(vertices, 0) + 20, (400, 2)
        ).T
        assert_covers_once(
            area.shape,
            polygons_by_area[area[:2]],
            x + 1j * y,
            area[:2],
            lambda n: n != 0,
        )
        origin = complex(area.centroid_x, area.centroid_y)
        rings = [
            np.array(ring) @ [1, 1j] - origin for part in area.shape for ring in part
        ]
        start, end = (
            np.concatenate([ring[indexer] for ring in rings])
            for indexer in np.s_[:-1, 1:]
        )
        signed_areas = (start.conj() * end).imag / 2
        assert (
            signed_areas.sum()
            == pytest.approx(area.area_m2)
            == math.pi * area.radius_m**2
        )
        assert abs(signed_areas @ (start + end)) / area.area_m2 < 1e-3


def test_doubly_wound_patch_area_is_counted_once(spark, tmp_path):
    data_dir = write_registers(
        tmp_path,
        area_shapes=[(1, 2015, "BU1", None, "Een", [[rectangle(0, 0, 20, 10)]])],
        area_patches=[
            (n, 2015, f"BU{n}", [[rectangle(10, 0, 40, 10) * 2]]) for n in (1, 2)
        ],
    )
    assert rows(
        dissolve_patched_areas(spark, data_dir), "area_m2", "centroid_lat", "shape"
    ) == [(400, None, [[rectangle(0, 0, 40, 10)]])]


def test_dissolve_returns_no_rows_for_empty_input(spark, no_data):
    assert dissolve_patched_areas(spark, no_data).isEmpty()
