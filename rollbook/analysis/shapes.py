"""Clean, repair, patch and reproject neighbourhood geometries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.geometry import effective_radius
from rollbook.functions.projection import latitude, longitude, to_degrees
from rollbook.operators.joins import join_attributes, skew_join
from rollbook.operators.overlay import EVEN_ODD, NONZERO, union_polygons
from rollbook.operators.polygons import (
    dissolve_polygons,
    measure_polygons,
    normalize_rings,
)
from rollbook.plans.workspace import resolve_work_dir
from rollbook.session import run_concurrently
from rollbook.sources.exports import write_yearly_csv
from rollbook.sources.files import require_absent
from rollbook.sources.geojson import write_features
from rollbook.sources.registers import read_register
from rollbook.sources.scratch import ScratchFolder, materialize, scratch_scope, snapshot
from rollbook.stages.neighbourhoods import (
    NEIGHBOURHOOD_KEYS,
    drop_invalid_areas,
    get_first_area_names,
)
from rollbook.years import Years


def clean_area_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize all rings: close them, remove repeated vertices and orient them consistently."""
    return normalize_rings(
        read_register(spark, data_dir, "area_shapes"), ["row_no"]
    ).selectExpr(
        "row_no",
        "polygon_no",
        "ring_no",
        "was_reversed",
        "transform(ring, v -> v[0]) AS xs",
        "transform(ring, v -> v[1]) AS ys",
        "area_m2",
    )


def repair_overlapping_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each neighbourhood as one valid shape, without shared borders, overlaps or self-crossings.

    ``drawn_area_m2`` is the area before repair, which the neighbourhood stage uses. If it differs
    from ``area_m2``, the map has an overlap or a crossing.
    """
    shapes = drop_invalid_areas(read_register(spark, data_dir, "area_shapes"))
    return dissolve_areas(get_first_area_names(shapes), shapes, EVEN_ODD)


def dissolve_patched_areas(
    spark: SparkSession, data_dir: str, years: Years | None = None
) -> DataFrame:
    """Dissolve each neighbourhood and its patches into a valid geometry with centroid and radius.

    Overlapping regions count once, including where a single ring winds around them twice. Patches
    whose code matches no named neighbourhood in that year are dropped.
    """
    shapes = drop_invalid_areas(read_register(spark, data_dir, "area_shapes", years))
    patches = read_register(spark, data_dir, "area_patches", years)
    source_shapes = shapes.select(*patches.columns).union(patches)
    return dissolve_areas(get_first_area_names(shapes), source_shapes, NONZERO).select(
        F.expr("* EXCEPT (shape)"),
        latitude("centroid_x", "centroid_y").alias("centroid_lat"),
        longitude("centroid_x", "centroid_y").alias("centroid_lon"),
        effective_radius("area_m2").alias("radius_m"),
        "shape",
    )


def dissolve_areas(areas: DataFrame, shapes: DataFrame, fill_rule: str) -> DataFrame:
    """Join each row of ``areas`` to the geometric union of its ``shapes`` and its measurements.

    Boundaries rarely change, so a geometry that repeats across years is dissolved only once, for
    its earliest year.
    """
    shapes = skew_join(shapes, areas, NEIGHBOURHOOD_KEYS, "left_semi")
    polygons = materialize(dissolve_polygons(shapes, NEIGHBOURHOOD_KEYS), "polygons")
    polygon_sets = materialize(_distinct_polygon_sets(polygons), "drawings")
    polygons = skew_join(polygons, polygon_sets, NEIGHBOURHOOD_KEYS, "left_semi")
    scratch_folder = ScratchFolder(shapes.sparkSession, "shapes")
    with scratch_scope():
        dissolved = scratch_folder.store(
            union_polygons(polygons, NEIGHBOURHOOD_KEYS, fill_rule)
        )
    parts = dissolved.selectExpr(*NEIGHBOURHOOD_KEYS, "explode(shape) AS polygon")
    original_areas = measure_polygons(polygons, NEIGHBOURHOOD_KEYS).selectExpr(
        *NEIGHBOURHOOD_KEYS, "area_m2 AS drawn_area_m2"
    )
    results = join_attributes(
        polygon_sets,
        [dissolved, measure_polygons(parts, NEIGHBOURHOOD_KEYS), original_areas],
        on=NEIGHBOURHOOD_KEYS,
    ).withColumn("year", F.explode("years"))
    return (
        join_attributes(areas, [results], on=NEIGHBOURHOOD_KEYS)
        .withColumn("shape", F.expr("coalesce(shape, array())"))
        .selectExpr(
            *areas.columns,
            "size(shape) AS polygons",
            "size(flatten(shape)) - size(shape) AS holes",
            "area_m2",
            "drawn_area_m2",
            "centroid_x",
            "centroid_y",
            "shape",
        )
    )


def area_outlines_in_degrees(
    spark: SparkSession,
    data_dir: str,
    years: Years | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Export all outlines and patches as WGS 84 GeoJSON and return the reprojected vertices.

    Geometries are not repaired, and identical vertices remain identical. A vertex outside the
    grid's bounding box gets null coordinates, and its shape is reported in ``outside_domain``
    instead of being written to ``outlines``. Raises ``FileExistsError`` if either output exists.
    """
    work_dir = resolve_work_dir(spark, output_dir)
    require_absent(spark, work_dir, ["outlines", "outside_domain"])
    columns = ["year", "row_no", "buurt_code", "shape"]
    outlines = read_register(spark, data_dir, "area_shapes", years).selectExpr(
        "'area_shapes' AS source_name", "*", "coalesce(statcode, bu_code) AS buurt_code"
    )
    patches = read_register(spark, data_dir, "area_patches", years)
    source_shapes = outlines.select("source_name", *columns).union(
        patches.selectExpr("'area_patches'", *columns)
    )
    ring_sql = f"transform(ring, v -> {to_degrees('get(v, 0)', 'get(v, 1)')})"
    reproject_sql = (
        f"transform(shape, polygon -> transform(polygon, ring -> {ring_sql}))"
    )
    null_count_sql = (
        "size(filter(coalesce(flatten(flatten(shape)), array()), v -> v IS NULL))"
    )
    reprojected = snapshot(
        source_shapes.withColumn("shape", F.expr(reproject_sql)).selectExpr(
            "*", f"{null_count_sql} AS outside"
        ),
        "outlines",
        years="collect_set(year)",
    )
    shapes, years = reprojected.table, years or reprojected.measures["years"]
    in_bounds = shapes.filter("outside = 0").drop("outside")
    out_of_bounds = (
        shapes.filter("outside > 0")
        .drop("shape")
        .withColumnRenamed("outside", "vertices")
    )
    run_concurrently(
        spark,
        [
            lambda: write_features(in_bounds, f"{work_dir}/outlines", years),
            lambda: write_yearly_csv(
                out_of_bounds, f"{work_dir}/outside_domain", years
            ),
        ],
    )
    keys = ["source_name", "row_no", "year"]
    return (
        shapes.selectExpr(*keys, "posexplode(shape) AS (polygon_no, polygon)")
        .selectExpr(*keys, "polygon_no", "posexplode(polygon) AS (ring_no, ring)")
        .selectExpr(
            *keys, "polygon_no", "ring_no", "posexplode(ring) AS (vertex_no, vertex)"
        )
        .selectExpr("* EXCEPT (vertex)", "vertex[1] AS lat", "vertex[0] AS lon")
    )


def _distinct_polygon_sets(polygons: DataFrame) -> DataFrame:
    """Return the ``years`` and earliest ``year`` of each distinct polygon set per neighbourhood.

    Sets are compared by a 128-bit fingerprint that is independent of polygon order.
    """
    hash_exprs = [
        F.expr(
            f"bit_xor(xxhash64(transform(polygon, ring -> xxhash64({salt}, ring)))) AS mark_{salt}"
        )
        for salt in (0, 1)
    ]
    return (
        polygons.groupBy(*NEIGHBOURHOOD_KEYS)
        .agg(*hash_exprs)
        .groupBy("buurt_code", "mark_0", "mark_1")
        .agg(F.expr("min(year) AS year"), F.expr("collect_list(year) AS years"))
        .select(*NEIGHBOURHOOD_KEYS, "years")
    )
