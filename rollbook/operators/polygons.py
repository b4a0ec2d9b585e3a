"""Shape operators. A shape is a list of polygons, each an exterior ring followed by its holes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.geometry import ring_measures


def dissolve_polygons(shapes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode shapes into one row per ``polygon``, deduplicated across all rows of each key."""
    return shapes.selectExpr(*keys, "explode(shape) AS polygon").distinct()


def measure_polygons(polygons: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``area_m2``, ``centroid_x`` and ``centroid_y`` per key, subtracting holes.

    Keys without a positive area are omitted. Ring orientation is ignored.
    """
    rings = (
        polygons.selectExpr(*keys, "posexplode(polygon) AS (ring_no, ring)")
        .select(*keys, "ring_no", F.inline(F.array(ring_measures("ring"))))
        .selectExpr(*keys, "IF(ring_no = 0, abs(area), -abs(area)) AS area", "x", "y")
    )
    # Decimal sums don't depend on ring order, so results are exactly reproducible.
    exact_sum = "double(sum(try_cast({} AS decimal(38, 15))))"
    return (
        rings.groupBy(*keys)
        .agg(
            F.expr(exact_sum.format("area")).alias("area_m2"),
            F.expr(exact_sum.format("area * x")).alias("moment_x"),
            F.expr(exact_sum.format("area * y")).alias("moment_y"),
        )
        .filter("area_m2 > 0")
        .selectExpr(
            *keys,
            "area_m2",
            "try_divide(moment_x, area_m2) AS centroid_x",
            "try_divide(moment_y, area_m2) AS centroid_y",
        )
    )


def normalize_rings(shapes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per ring, closed and with consecutive duplicate vertices removed.

    Exterior rings are oriented counter-clockwise and holes clockwise. Zero-area rings are dropped,
    as are the holes of a zero-area exterior ring. The output has ``polygon_no``, ``ring_no``,
    ``was_reversed``, ``ring`` and ``area_m2``.
    """
    closed_ring = "concat(ring, slice(ring, 1, 1))"
    return (
        shapes.selectExpr(*keys, "posexplode(shape) AS (polygon_no, polygon)")
        .filter(ring_measures("get(polygon, 0)")["area"] != 0)
        .selectExpr(*keys, "polygon_no", "posexplode(polygon) AS (ring_no, ring)")
        .select("*", F.inline(F.array(ring_measures("ring"))))
        .filter("area <> 0")
        .withColumn("was_reversed", F.expr("(area > 0) <> (ring_no = 0)"))
        .withColumn(
            "ring",
            F.expr(f"filter({closed_ring}, (v, n) -> n = 0 OR v <> ring[n - 1])"),
        )
        .selectExpr(
            *keys,
            "polygon_no",
            "ring_no",
            "was_reversed",
            "IF(was_reversed, reverse(ring), ring) AS ring",
            "abs(area) AS area_m2",
        )
    )
