"""Residential moves between consecutive 1 January snapshots, and monthly municipal population."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.analysis.tables import count_by, share_within, with_lagged_columns
from rollbook.functions.codes import area_code
from rollbook.functions.numbers import count_below
from rollbook.operators.joins import enrich_dimensions, repartition_for_fan_out
from rollbook.operators.keys import get_latest_per_key
from rollbook.plans.study import Study
from rollbook.sources.registers import ADDRESS
from rollbook.stages.location import (
    UNKNOWN_MUNICIPALITY,
    area_code_for_year_sql,
    with_area_columns,
    with_municipality,
)
from rollbook.years import STUDY_YEARS, Years, year_array_sql

PREVIOUS_ADDRESS = [f"earlier_{column}" for column in ADDRESS]
HAS_MOVED = "object_type <> earlier_object_type OR object_id <> earlier_object_id"


def with_previous_address(study: Study) -> DataFrame:
    """Return current and prior-year addresses for people active with an address in both years."""
    return with_lagged_columns(study.active_addresses(), "label", ADDRESS)


def municipality_migration(
    spark: SparkSession, data_dir: str, years: Years = STUDY_YEARS
) -> DataFrame:
    """Count moves by origin and destination municipality.

    Uses the final year's boundaries so that municipal mergers do not count as migration.
    """
    study = Study(spark, data_dir, years)
    moves = with_previous_address(study).filter(HAS_MOVED)
    for code_col in ("to_gemeente", "from_gemeente"):
        with_areas = with_municipality(moves, study.object_areas, borders_of=max(years))
        moves = _shift_to_previous_address(
            with_areas.withColumnRenamed("gemeente_code", code_col)
        )
    flow_keys = ["from_gemeente", "to_gemeente"]
    flows = count_by(
        moves.fillna(UNKNOWN_MUNICIPALITY, flow_keys), ["year", *flow_keys], "movers"
    )
    return flows.withColumn(
        "share_of_origin", share_within("movers", "year", "from_gemeente")
    )


def move_distances(
    spark: SparkSession, data_dir: str, years: Years = STUDY_YEARS
) -> DataFrame:
    """Compute the distance between neighbourhood centroids for each move.

    The margin of error is the sum of the two neighbourhoods' effective radii.
    """
    study = Study(spark, data_dir, years)
    moves = with_previous_address(study).filter(HAS_MOVED)
    neighbourhood = area_code(F.expr(area_code_for_year_sql(years)), "buurt_code")
    for code_col in ("to_buurt", "from_buurt"):
        with_areas = with_area_columns(moves, study.object_areas)
        moves = _shift_to_previous_address(
            with_areas.select(*moves.columns, neighbourhood.alias(code_col))
        )
    geometry_sql = (
        "struct(buurt_centroid_x AS x, buurt_centroid_y AS y, buurt_eff_r AS radius)"
    )
    dimensions = {
        key: study.neighbourhoods.selectExpr("year", "buurt_code", geometry_sql).toDF(
            "year", key, alias
        )
        for key, alias in (("from_buurt", "old"), ("to_buurt", "new"))
    }
    return enrich_dimensions(moves, dimensions).selectExpr(
        "year",
        "label",
        "from_buurt",
        "to_buurt",
        "hypot(new.x - old.x, new.y - old.y) AS distance_m",
        "old.radius + new.radius AS margin_m",
    )


def compute_residence_months(
    spells: DataFrame, deaths: DataFrame, years: Years
) -> DataFrame:
    """Compute a ``months`` residence bitmask (bit 0 is January) per spell and year.

    A bit is set if, on the first of that month, the person is alive and this is their most recently
    started spell covering that date. Spells are shuffled as month ranges and exploded into years
    only within a task, never into months.
    """
    month_starts = [
        f"'{year}{month:02d}01'" for year in sorted(years) for month in range(1, 13)
    ]
    month_starts_sql = f"array({', '.join(month_starts)})"
    month_ranges = spells.filter("valid_from <= valid_to").select(
        "label",
        count_below(month_starts_sql, "valid_from", len(month_starts)).alias("start"),
        count_below(
            month_starts_sql, "valid_to", len(month_starts), or_equal=True
        ).alias("stop"),
        "valid_from",
        "row_no",
        *ADDRESS,
    )
    # Only the latest spell per month range can apply, so deduplicate to bound the rows per person.
    latest_spells = get_latest_per_key(
        month_ranges.filter("start < stop"),
        ["label", "start", "stop"],
        ["valid_from", "row_no"],
    )
    death_months = (
        deaths.filter("death_date IS NOT NULL")
        .groupBy("label")
        .agg(
            F.min(count_below(month_starts_sql, "death_date", len(month_starts))).alias(
                "death"
            )
        )
    )
    later_spells_window = (
        Window.partitionBy("label", "year_no")
        .orderBy(F.desc("valid_from"), F.desc("row_no"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    coverage_mask_sql = """
        shiftleft(1, least(stop - 12 * year_no, 12))
        - shiftleft(1, greatest(start - 12 * year_no, 0))
        """
    return (
        repartition_for_fan_out(latest_spells, "label")
        .join(death_months, "label", "left")
        .withColumn("stop", F.least("stop", "death"))
        .filter("start < stop")
        .selectExpr(
            "*", "explode(sequence(int(start / 12), int((stop - 1) / 12))) AS year_no"
        )
        .withColumn("covered", F.expr(coverage_mask_sql))
        .withColumn("taken", F.bit_or("covered").over(later_spells_window))
        .selectExpr(
            f"{year_array_sql(sorted(years))}[year_no] AS year",
            *ADDRESS,
            "covered & ~coalesce(taken, 0) AS months",
        )
    )


def monthly_population(
    spark: SparkSession, data_dir: str, years: Years = STUDY_YEARS
) -> DataFrame:
    """Count living registered residents per municipality on the first day of each month."""
    study = Study(spark, data_dir, years)
    residence_months = compute_residence_months(
        study.spells, study.register("deaths"), years
    )
    municipality = area_code(F.expr(area_code_for_year_sql(years)), "gemeente_code")
    monthly_counts_sql = ", ".join(
        f"sum(bit_get(months, {month}))" for month in range(12)
    )
    return (
        with_area_columns(residence_months, study.object_areas)
        .withColumn(
            "gemeente_code", F.coalesce(municipality, F.lit(UNKNOWN_MUNICIPALITY))
        )
        .groupBy("year", "gemeente_code")
        .agg(F.expr(f"array({monthly_counts_sql}) AS counts"))
        .selectExpr("year", "gemeente_code", "posexplode(counts) AS (month, people)")
        .filter("people > 0")
        .selectExpr(
            "make_date(year, month + 1, 1) AS snapshot_date", "gemeente_code", "people"
        )
    )


def _shift_to_previous_address(moves: DataFrame) -> DataFrame:
    """Replace the address columns with the previous address, ready for the next area lookup."""
    return moves.drop(*ADDRESS).withColumnsRenamed(dict(zip(PREVIOUS_ADDRESS, ADDRESS)))
