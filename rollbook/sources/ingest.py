"""Ingest the supplier's deliveries into the register tables."""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.operators.ranking import number_rows
from rollbook.session import run_concurrently
from rollbook.sources.catalog import Catalog, catalog_by_filename, scan_yearly
from rollbook.sources.delimited import (
    FILE_ORDER,
    ROW_NUMBERS_PER_YEAR,
    scan_cells,
    with_row_no,
)
from rollbook.sources.geojson import scan_polygons
from rollbook.sources.layouts import (
    CODE_LIST_LAYOUTS,
    LAYOUTS,
    Layout,
    object_areas_layout,
)
from rollbook.sources.registers import SCHEMAS, has_column, write_register
from rollbook.sources.statfiles import scan_sheets, find_stat_deliveries
from rollbook.sources.totals import INCOME_TOKENS
from rollbook.stages.municipalities import HEADER_PREFIXES
from rollbook.years import STUDY_YEARS, Years


def load_yearly(
    spark: SparkSession, register: str, catalog: Catalog, years: Years, data_dir: str
) -> DataFrame:
    """Load yearly CSV or Stata deliveries into ``register``, overwriting only ``years``."""
    ordered = has_column(register, "row_no")
    df = scan_yearly(spark, catalog, LAYOUTS[register], years, with_file_order=ordered)
    return write_register(with_row_no(df) if ordered else df, data_dir, register, years)


def load_shapes(
    spark: SparkSession, catalog: Catalog, years: Years, data_dir: str
) -> DataFrame:
    """Load yearly GeoJSON boundaries into ``area_shapes``."""
    shapes_df = scan_polygons(spark, _get_delivery_paths(spark, catalog, years))
    return write_register(shapes_df, data_dir, "area_shapes", years)


def load_cumulative(
    spark: SparkSession,
    register: str,
    catalog: Catalog,
    edition: date,
    data_dir: str,
    years: Years = STUDY_YEARS,
) -> DataFrame:
    """Load a register whose latest delivery contains the full history, such as deaths.

    Reads the catalog's delivery for the year of ``edition`` and treats its rows as recorded on
    that date. ``years`` selects the code columns of the address lookup. If ``data_dir`` already
    holds an edition, the load fails without overwriting it.
    """
    layout = (
        object_areas_layout(years) if register == "object_areas" else LAYOUTS[register]
    )
    df = _scan_edition(spark, catalog, edition, layout, has_column(register, "row_no"))
    if has_column(register, "recorded_on"):
        df = df.withColumn("recorded_on", F.lit(edition))
    return write_register(df, data_dir, register, None)


def load_region_sheets(
    spark: SparkSession, catalog: Catalog, years: Years, data_dir: str
) -> DataFrame:
    """Load yearly CSV or Stata region sheets into ``municipality_sheets``.

    Each cell is stored as a string with its column header. Stata value labels become code lists.
    """
    deliveries = catalog.deliveries(spark, years)
    stat_deliveries = find_stat_deliveries(spark, deliveries)
    csv_dfs = [
        scan_cells(spark, delivery).selectExpr(f"{year} AS year", "*")
        for year, delivery in deliveries.items()
        if year not in stat_deliveries
    ]
    source_dfs = [with_row_no(reduce(DataFrame.union, csv_dfs))] if csv_dfs else []
    if stat_deliveries:
        labelled_df = with_row_no(scan_sheets(spark, stat_deliveries))
        _replace_code_lists(_extract_captions(labelled_df), data_dir)
        unlabelled_cells = F.expr("transform(cells, c -> struct(c.heading, c.cell))")
        source_dfs.append(labelled_df.withColumn("cells", unlabelled_cells))
    sheets_df = reduce(DataFrame.unionByName, source_dfs)
    return write_register(sheets_df, data_dir, "municipality_sheets", years)


def load_incomes(
    spark: SparkSession,
    delivery_dir: str,
    years: Years,
    data_dir: str,
    datasets: Sequence[str] = tuple(INCOME_TOKENS),
) -> None:
    """Find household and personal income deliveries for ``years`` by file name and load them.

    Fails without writing anything unless each dataset and year has exactly one delivery.
    """
    catalogs = {
        token: catalog_by_filename(spark, delivery_dir, token, years)
        for token in datasets
    }
    load_jobs = [
        partial(load_yearly, spark, INCOME_TOKENS[token], catalog, years, data_dir)
        for token, catalog in catalogs.items()
    ]
    run_concurrently(spark, load_jobs)


def load_code_list(
    spark: SparkSession, list_name: str, catalog: Catalog, edition: date, data_dir: str
) -> None:
    """Overwrite one of the year-independent code lists: course, course_class or layer."""
    df = _scan_edition(
        spark, catalog, edition, CODE_LIST_LAYOUTS[list_name], ordered=True
    )
    row_offset = list(CODE_LIST_LAYOUTS).index(list_name) * ROW_NUMBERS_PER_YEAR
    codes_df = df.withColumns(
        {"list_name": F.lit(list_name), "row_no": df.row_no + row_offset}
    )
    _replace_code_lists(codes_df, data_dir)


def _extract_captions(sheets_df: DataFrame) -> DataFrame:
    when_clauses = " ".join(
        f"WHEN heading RLIKE '(?i)^ *{prefix}' THEN '{name}'"
        for name, prefix in HEADER_PREFIXES.items()
    )
    captions_df = (
        sheets_df.selectExpr("year", "row_no", "posexplode(cells) AS (place, c)")
        .select("year", "row_no", "place", "c.*")
        .selectExpr("*", f"CASE {when_clauses} END AS list_name", "cell AS code")
        .dropna(subset=["list_name", "caption"])
        .withColumnRenamed("row_no", "sheet_row")
    )
    return with_row_no(captions_df, ["sheet_row", "place"])


def _get_delivery_paths(
    spark: SparkSession, catalog: Catalog, years: Years
) -> dict[int, str]:
    return {
        year: delivery.path
        for year, delivery in catalog.deliveries(spark, years).items()
    }


def _scan_edition(
    spark: SparkSession, catalog: Catalog, edition: date, layout: Layout, ordered: bool
) -> DataFrame:
    df = scan_yearly(spark, catalog, layout, [edition.year], ordered).drop("year")
    return number_rows(df, FILE_ORDER, "row_no").drop(*FILE_ORDER) if ordered else df


def _replace_code_lists(df: DataFrame, data_dir: str) -> None:
    """Write to ``code_lists``, overwriting only the (list, year) partitions present in ``df``."""
    schema = StructType.fromDDL(SCHEMAS["code_lists"])
    conformed_df = df.withColumnRenamed("year", "file_year").to(schema)
    writer = conformed_df.write.partitionBy("list_name", "file_year").mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").parquet(
        f"{data_dir}/code_lists.parquet"
    )
