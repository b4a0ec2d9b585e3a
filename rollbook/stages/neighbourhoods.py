"""Compute the name, centroid and effective radius of every neighbourhood, per year."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.geometry import effective_radius
from rollbook.functions.projection import to_degrees
from rollbook.operators.polygons import dissolve_polygons, measure_polygons

NEIGHBOURHOOD_KEYS = ["year", "buurt_code"]
NEIGHBOURHOOD_SCHEMA = """
    buurt_code string, buurt_name string, buurt_centroid_x double, buurt_centroid_y double,
    buurt_centroid_lat double, buurt_centroid_lon double, buurt_eff_r double"""

# Neighbourhood name that the source maps use for foreign territory.
ABROAD = "Buitenland"


def drop_invalid_areas(area_shapes: DataFrame) -> DataFrame:
    """Coalesce the two code columns and drop shapes that have no code or lie abroad."""
    return area_shapes.selectExpr(
        "row_no",
        "year",
        "coalesce(statcode, bu_code) AS buurt_code",
        "buurt_name",
        "shape",
    ).filter(f"buurt_code IS NOT NULL AND buurt_name IS DISTINCT FROM '{ABROAD}'")


def get_first_area_names(shapes: DataFrame) -> DataFrame:
    """Return the first non-null name per neighbourhood, omitting unnamed neighbourhoods."""
    named_shapes = shapes.filter("buurt_name IS NOT NULL")
    return named_shapes.groupBy(*NEIGHBOURHOOD_KEYS).agg(
        F.expr("min_by(buurt_name, row_no) AS buurt_name")
    )


def measure_neighbourhoods(area_shapes: DataFrame) -> DataFrame:
    """Compute ``area_m2``, ``centroid_x`` and ``centroid_y`` for each named neighbourhood.

    The values are null if it has no land. Its geometry includes rows with a null name.
    """
    shapes = drop_invalid_areas(area_shapes)
    measures = measure_polygons(
        dissolve_polygons(shapes, NEIGHBOURHOOD_KEYS), NEIGHBOURHOOD_KEYS
    )
    return get_first_area_names(shapes).join(measures, NEIGHBOURHOOD_KEYS, "left")


def build_neighbourhoods(area_shapes: DataFrame) -> DataFrame:
    """Build the neighbourhood table. Centroid lat/lon are in degrees, other measures in metres."""
    lon_lat = F.expr(to_degrees("centroid_x", "centroid_y", extrapolate=True))
    measures = measure_neighbourhoods(area_shapes).withColumn("degrees", lon_lat)
    return measures.select(
        *NEIGHBOURHOOD_KEYS,
        "buurt_name",
        F.expr("centroid_x AS buurt_centroid_x"),
        F.expr("centroid_y AS buurt_centroid_y"),
        F.expr("degrees[1] AS buurt_centroid_lat"),
        F.expr("degrees[0] AS buurt_centroid_lon"),
        effective_radius("area_m2").alias("buurt_eff_r"),
    )
