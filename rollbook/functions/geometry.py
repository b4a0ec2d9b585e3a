"""Planar geometry on rings of [x, y] vertices in national grid coordinates (EPSG:28992, metres)."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def ring_measures(ring: str) -> Column:
    """Compute a ring's signed ``area`` (positive if counter-clockwise) and centroid ``x``, ``y``.

    Uses the shoelace formula with the first vertex as the origin. This keeps the products small
    enough to preserve precision and makes a closing vertex unnecessary. A zero-area ring has a
    null centroid.
    """
    return F.expr(f"""
        aggregate(
            transform({ring}, v -> struct(v[0] - {ring}[0][0] AS x, v[1] - {ring}[0][1] AS y)),
            struct(0D AS x, 0D AS y, 0D AS twice_area, 0D AS moment_x, 0D AS moment_y),
            (s, v) -> struct(
                v.x AS x,
                v.y AS y,
                s.twice_area + (s.x * v.y - v.x * s.y) AS twice_area,
                s.moment_x + (s.x * v.y - v.x * s.y) * (s.x + v.x) AS moment_x,
                s.moment_y + (s.x * v.y - v.x * s.y) * (s.y + v.y) AS moment_y),
            s -> struct(
                s.twice_area / 2 AS area,
                get({ring}, 0)[0] + try_divide(s.moment_x, 3 * s.twice_area) AS x,
                get({ring}, 0)[1] + try_divide(s.moment_y, 3 * s.twice_area) AS y))""")


def effective_radius(area: str) -> Column:
    """Return the equal-area circle radius, a proxy for a resident's distance from the centroid."""
    return F.expr(f"sqrt({area} / pi())")
