"""Closed-form reprojection from the national grid (EPSG:28992) to WGS 84 (EPSG:4326).

The grid maps the Bessel ellipsoid conformally onto a sphere, then applies a stereographic
projection. This module inverts both steps and applies the datum transformation in geocentric
coordinates. Input is in metres and output in degrees. See IOGP Guidance Note 7-2 for the methods.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Ellipsoid:
    radius: float
    inverse_flattening: float

    @property
    def e2(self) -> float:
        """The square of the eccentricity."""
        return (2 - 1 / self.inverse_flattening) / self.inverse_flattening


BESSEL = Ellipsoid(6377397.155, 299.1528128)
WGS84 = Ellipsoid(6378137.0, 298.257223563)

# Projection parameters: the origin in degrees (Bessel) and in metres, and its scale factor.
ORIGIN_LATITUDE = 52.15616055556
ORIGIN_LONGITUDE = 5.38763888889
ORIGIN_X, ORIGIN_Y = 155_000, 463_000
SCALE = 0.9999079
# Bounding box in which the grid is defined (inclusive).
X_RANGE = (-7_000, 300_000)
Y_RANGE = (289_000, 629_000)

# Helmert parameters to WGS 84 (coordinate-frame convention): metres, radians and a scale factor.
TRANSLATION = (565.4171, 50.3319, 465.5524)
ROTATION = (1.9342e-6, -1.6677e-6, 9.1019e-6)
DATUM_SCALE = 1 + 4.0725e-6


def in_domain(x: str, y: str) -> str:
    """Build SQL that checks if a point is in the grid's bounding box; false for null and NaN."""
    format_between = "{} BETWEEN {} AND {}".format
    return f"coalesce({format_between(x, *X_RANGE)} AND {format_between(y, *Y_RANGE)}, false)"


def to_degrees(x: str, y: str, extrapolate: bool = False) -> str:
    """Build SQL that reprojects a point at height 0 to [longitude, latitude].

    Points outside the grid's bounding box yield null unless ``extrapolate`` is set. The formulas
    give coordinates for any finite point, but the datum shift was only surveyed within the box.
    """
    # Bind each step's result to a lambda variable so that it is planned and evaluated only once.
    input_sql = f"array(struct(double({x}) AS x, double({y}) AS y))"
    steps = [*_to_bessel(), *_to_wgs84()]
    point_sql = (
        reduce(lambda acc, step: f"transform({acc}, p -> {step})", steps, input_sql)
        + "[0]"
    )
    return point_sql if extrapolate else f"IF({in_domain(x, y)}, {point_sql}, NULL)"


def latitude(x: str, y: str, extrapolate: bool = False) -> Column:
    """Return the WGS 84 latitude in degrees north; see ``to_degrees``."""
    return F.expr(to_degrees(x, y, extrapolate))[1]


def longitude(x: str, y: str, extrapolate: bool = False) -> Column:
    """Return the WGS 84 longitude in degrees east; see ``to_degrees``."""
    return F.expr(to_degrees(x, y, extrapolate))[0]


def _to_bessel() -> list[str]:
    """Build the SQL steps that convert ``x`` and ``y`` to Bessel ``lat`` and ``lon`` in radians."""
    e2 = BESSEL.e2
    origin_lat = math.radians(ORIGIN_LATITUDE)
    e = math.sqrt(e2)
    sin_origin = math.sin(origin_lat)
    diameter = 2 * SCALE * BESSEL.radius * math.sqrt(1 - e2) / (1 - e2 * sin_origin**2)
    # Scale factor for longitudes and isometric latitudes on the conformal sphere.
    n = math.sqrt(1 + e2 * math.cos(origin_lat) ** 4 / (1 - e2))
    sin0 = sin_origin / n
    cos0 = math.sqrt(1 - (sin_origin / n) ** 2)
    offset = math.atanh(sin0) - n * (
        math.atanh(sin_origin) - e * math.atanh(e * sin_origin)
    )
    # Series expansion from conformal to geodetic latitude (Snyder 1987, equation 3-5).
    coefficients = [
        e2 / 2 + 5 * e2**2 / 24 + e2**3 / 12 + 13 * e2**4 / 360,
        7 * e2**2 / 48 + 29 * e2**3 / 240 + 811 * e2**4 / 11520,
        7 * e2**3 / 120 + 81 * e2**4 / 1120,
        4279 * e2**4 / 161280,
    ]
    terms = " + ".join(
        f"{k!r}D * sin({2 * m} * p.lat)" for m, k in enumerate(coefficients, start=1)
    )
    squared_norm = "(p.u * p.u + p.v * p.v)"
    sin_sphere_lat = f"((1 - {squared_norm}) * {sin0!r}D + 2 * p.v * {cos0!r}D) / (1 + {squared_norm})"
    delta_lon = (
        f"atan2(2 * p.u, (1 - {squared_norm}) * {cos0!r}D - 2 * p.v * {sin0!r}D)"
    )
    return [
        f"struct((p.x - {ORIGIN_X}) / {diameter!r}D AS u, (p.y - {ORIGIN_Y}) / {diameter!r}D AS v)",
        f"""struct(atan(sinh((atanh({sin_sphere_lat}) - {offset!r}D) / {n!r}D)) AS lat,
                   radians({ORIGIN_LONGITUDE}D) + {delta_lon} / {n!r}D AS lon)""",
        f"struct(p.lat + {terms} AS lat, p.lon AS lon)",
    ]


def _to_wgs84() -> list[str]:
    """Build the SQL steps for the datum transformation from Bessel to WGS 84.

    The shift is applied in geocentric coordinates, which are converted back to geodetic
    coordinates with Bowring's formula (1976).
    """
    (tx, ty, tz), (rx, ry, rz) = TRANSLATION, ROTATION
    normal_radius = f"{DATUM_SCALE * BESSEL.radius!r}D / sqrt(1 - {BESSEL.e2!r}D * pow(sin(p.lat), 2))"
    a, e2 = WGS84.radius, WGS84.e2
    axis_ratio = math.sqrt(1 - e2)
    return [
        f"""struct(cos(p.lat) * cos(p.lon) AS x, cos(p.lat) * sin(p.lon) AS y,
                   sin(p.lat) * {1 - BESSEL.e2!r}D AS z, {normal_radius} AS size)""",
        f"""struct({tx}D + p.size * (p.x + {rz}D * p.y - {ry}D * p.z) AS x,
                   {ty}D + p.size * (p.y + {rx}D * p.z - {rz}D * p.x) AS y,
                   {tz}D + p.size * (p.z + {ry}D * p.x - {rx}D * p.y) AS z)""",
        f"""struct(atan2(p.y, p.x) AS lon, hypot(p.x, p.y) AS r, p.z AS z,
                   atan2(p.z, hypot(p.x, p.y) * {axis_ratio!r}D) AS reduced)""",
        f"""array(degrees(p.lon),
                  degrees(atan2(p.z + {e2 * a / axis_ratio!r}D * pow(sin(p.reduced), 3),
                                p.r - {e2 * a!r}D * pow(cos(p.reduced), 3))))""",
    ]
