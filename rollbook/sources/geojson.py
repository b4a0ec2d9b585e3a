"""Read and write neighbourhood boundaries as line-delimited GeoJSON."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators.schema import create_inline_table
from rollbook.sources.delimited import add_file_order, with_row_no
from rollbook.sources.exports import write_yearly_lines
from rollbook.years import Years

# Read coordinates as a string first, because their nesting depth depends on the geometry type.
_FEATURE_SCHEMA = """
    properties struct<ROW_NO: bigint, STATCODE: string, BU_CODE: string, BU_NAAM: string>,
    geometry struct<type: string, coordinates: string>"""
_SHAPE_SQL = """
    from_json(
        CASE WHEN geometry IS NULL THEN NULL
             WHEN geometry.type = 'MultiPolygon' THEN geometry.coordinates
             WHEN geometry.type = 'Polygon' THEN concat('[', geometry.coordinates, ']')
             ELSE raise_error(concat('not a polygon: ', to_json(properties))) END,
        'array<array<array<array<double>>>>', map('mode', 'FAILFAST'))"""


def scan_polygons(spark: SparkSession, deliveries: Mapping[int, str]) -> DataFrame:
    """Read each year's features into the ``area_shapes`` schema, without filtering or repair.

    Features without a ``ROW_NO`` are numbered in file order, after those that have one.
    A malformed line, or a geometry other than Polygon or MultiPolygon, fails the job.
    """
    reader = spark.read.schema(_FEATURE_SCHEMA).option("mode", "FAILFAST")
    yearly_dfs = (
        add_file_order(reader.json(path)).selectExpr(f"{year} AS year", "*")
        for year, path in deliveries.items()
    )
    empty_df = create_inline_table(
        spark, [], f"year int, {_FEATURE_SCHEMA}, _file string, _block long, _line long"
    )
    return with_row_no(reduce(DataFrame.union, yearly_dfs, empty_df)).selectExpr(
        "coalesce(properties.ROW_NO, row_no) AS row_no",
        "year",
        "properties.STATCODE AS statcode",
        "properties.BU_CODE AS bu_code",
        "properties.BU_NAAM AS buurt_name",
        f"{_SHAPE_SQL} AS shape",
    )


def write_features(shapes_df: DataFrame, folder: str, years: Years | None) -> None:
    """Write rows as features per year, with ``shape`` as geometry and the rest as properties."""
    feature_sql = """
        struct('Feature' AS type, struct(* EXCEPT (shape)) AS properties,
               IF(shape IS NULL, NULL, struct('MultiPolygon' AS type, shape AS coordinates))
                   AS geometry)"""
    line_sql = f"to_json({feature_sql}, map('ignoreNullFields', 'false')) AS line"
    write_yearly_lines(shapes_df.selectExpr("year", line_sql), folder, years)
