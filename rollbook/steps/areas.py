"""Intermediate tables for area attributes from maps and region sheets, joined to addresses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.analysis.tables import count_by
from rollbook.functions.codes import AREA_LEVELS, prefix_code
from rollbook.functions.geometry import effective_radius
from rollbook.functions.projection import latitude, longitude
from rollbook.operators.joins import enrich_dimensions
from rollbook.operators.polygons import dissolve_polygons, normalize_rings
from rollbook.plans.study import Study
from rollbook.plans.workspace import Workspace, resolve_work_dir
from rollbook.sources.registers import ADDRESS, read_register
from rollbook.stages.municipalities import VARIABLES, decode_labels, read_sheet_rows
from rollbook.stages.neighbourhoods import (
    NEIGHBOURHOOD_KEYS,
    drop_invalid_areas,
    measure_neighbourhoods,
)
from rollbook.steps.addresses import address_areas
from rollbook.years import STUDY_YEARS


def usable_shape_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid shape rows with the address count of their neighbourhood."""
    return _with_address_counts(
        spark, data_dir, _read_valid_shapes(spark, data_dir).drop("shape"), "buurt_code"
    )


def neighbourhood_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct polygons and the addresses in each neighbourhood."""
    polygons = dissolve_polygons(
        _read_valid_shapes(spark, data_dir), NEIGHBOURHOOD_KEYS
    )
    polygon_counts = polygons.groupBy(*NEIGHBOURHOOD_KEYS).agg(
        F.expr("count(*) AS polygons")
    )
    return _with_address_counts(spark, data_dir, polygon_counts, "buurt_code")


def neighbourhood_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each neighbourhood's rings after normalization, and how many were reversed."""
    ring_counts = (
        normalize_rings(_read_valid_shapes(spark, data_dir), NEIGHBOURHOOD_KEYS)
        .groupBy(*NEIGHBOURHOOD_KEYS)
        .agg(
            F.expr("count(*) AS rings"),
            F.expr("count_if(was_reversed) AS reversed_rings"),
        )
    )
    return _with_address_counts(spark, data_dir, ring_counts, "buurt_code")


def address_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each neighbourhood's area and addresses per square kilometre."""
    measures = measure_neighbourhoods(read_register(spark, data_dir, "area_shapes"))
    areas = measures.select(*NEIGHBOURHOOD_KEYS, "area_m2")
    areas_with_counts = _with_address_counts(spark, data_dir, areas, "buurt_code")
    return areas_with_counts.selectExpr(
        "*", "1e6 * addresses / area_m2 AS addresses_per_km2"
    )


def address_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode each address to its neighbourhood centroid, in metres."""
    return _load_addresses_with_measures(spark, data_dir).select(
        "year", *ADDRESS, "centroid_x", "centroid_y"
    )


def address_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode each address to its neighbourhood centroid, in degrees (null outside the grid)."""
    centroids = measure_neighbourhoods(
        read_register(spark, data_dir, "area_shapes")
    ).select(
        *NEIGHBOURHOOD_KEYS,
        latitude("centroid_x", "centroid_y").alias("lat"),
        longitude("centroid_x", "centroid_y").alias("lon"),
    )
    geocoded = enrich_dimensions(
        address_areas(spark, data_dir), {"buurt_code": centroids}
    )
    return geocoded.select("year", *ADDRESS, "lat", "lon")


def address_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each address's geocoding error as the effective radius of its neighbourhood."""
    margin = effective_radius("area_m2").alias("margin_m")
    return _load_addresses_with_measures(spark, data_dir).select(
        "year", *ADDRESS, margin
    )


def sheet_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sheet row's municipality code in its published format, with its address count."""
    sheet_rows = read_sheet_rows(read_register(spark, data_dir, "municipality_sheets"))
    prefixed_code = prefix_code(F.col("gemeente_code"), *AREA_LEVELS["gemeente_code"])
    municipalities = sheet_rows.select(
        "year", prefixed_code.alias("gemeente_code"), "row_no"
    )
    return _with_address_counts(spark, data_dir, municipalities, "gemeente_code")


def region_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count addresses per region, treating prefixed and unprefixed region codes as equal."""
    municipalities = Study(spark, data_dir).municipalities
    municipality_counts = _with_address_counts(
        spark, data_dir, municipalities, "gemeente_code"
    )
    return municipality_counts.groupBy(
        "year", "landsdeel", "provincie", "coropgebied"
    ).agg(F.expr("sum(addresses) AS addresses"))


def homes_with_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each person's home with its neighbourhood and municipality attributes."""
    study = Study(spark, data_dir)
    homes = study.homes.select("year", "label", "gemeente_code", "buurt_code")
    dimensions = {
        "buurt_code": study.neighbourhoods,
        "gemeente_code": study.municipalities,
    }
    return enrich_dimensions(homes, dimensions).selectExpr(
        *homes.columns, f"* EXCEPT ({', '.join(homes.columns)})"
    )


def named_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the code and name of each person's home municipality and province."""
    study = Study(spark, data_dir)
    homes = enrich_dimensions(study.homes, {"gemeente_code": study.municipalities})
    variables = ["gemeente_code", "provincie"]
    return decode_labels(
        homes.select("year", "label", *variables), study.codebook, variables
    )


def codebook_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the codebook with the address count for each code."""
    study = Study(spark, data_dir)
    stack_args = ", ".join(
        f"'{variable}', string({variable})" for variable in VARIABLES
    )
    join_keys = ["year", "variable", "code"]
    address_counts = (
        _with_address_counts(spark, data_dir, study.municipalities, "gemeente_code")
        .selectExpr(
            "year",
            "addresses",
            f"stack({len(VARIABLES)}, {stack_args}) AS (variable, code)",
        )
        .groupBy(*join_keys)
        .agg(F.expr("sum(addresses) AS addresses"))
    )
    return study.codebook.join(address_counts, join_keys, "left").fillna(
        {"addresses": 0}
    )


def inhabited_codebook(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a JSON codebook containing only the codes with at least one address."""
    used_codes = codebook_usage(spark, data_dir).filter("addresses > 0")
    return Workspace(spark, resolve_work_dir(spark, output_dir)).codebook.write(
        used_codes, STUDY_YEARS
    )


def _read_valid_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_invalid_areas(read_register(spark, data_dir, "area_shapes"))


def _with_address_counts(
    spark: SparkSession, data_dir: str, areas: DataFrame, code_col: str
) -> DataFrame:
    counts = count_by(address_areas(spark, data_dir), ["year", code_col], "addresses")
    return areas.join(counts, ["year", code_col], "left").fillna({"addresses": 0})


def _load_addresses_with_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    measures = measure_neighbourhoods(read_register(spark, data_dir, "area_shapes"))
    return enrich_dimensions(address_areas(spark, data_dir), {"buurt_code": measures})
