"""Place of residence on 1 January, using that year's area codes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.codes import AREA_LEVELS, NO_AREA, area_code, area_hierarchy
from rollbook.functions.dates import year_start, year_of_ymd
from rollbook.operators.joins import repartition_for_fan_out, skew_join
from rollbook.operators.keys import get_latest_per_key
from rollbook.operators.temporal import covered_years, spells_at
from rollbook.sources.registers import ADDRESS, area_column
from rollbook.years import Years, contains_year_sql, explode_year_bitmask

_LOCATION_FIELDS = "household_change_year smallint, gemeente_code string, wijk_code string, buurt_code string"
LOCATION_SCHEMA = f"label bigint, {_LOCATION_FIELDS}"
HOME_SCHEMA = f"""
    label bigint, covering_spells bigint, object_type string, object_id string, {_LOCATION_FIELDS}"""

UNKNOWN_MUNICIPALITY = "unknown"


def with_area_columns(df: DataFrame, object_areas: DataFrame) -> DataFrame:
    """Join the yearly area code columns by address. Postal addresses can skew the join key."""
    return skew_join(df, object_areas.distinct(), ADDRESS, "left")


def area_code_for_year_sql(years: Years) -> str:
    """Return SQL that selects the area code column for the row's ``year``."""
    return f"CASE year {' '.join(f'WHEN {year} THEN {area_column(year)}' for year in years)} END"


def with_municipality(
    df: DataFrame, object_areas: DataFrame, borders_of: int
) -> DataFrame:
    """Add ``gemeente_code`` using the boundaries of year ``borders_of``; null if unmapped."""
    municipality = area_code(area_column(borders_of), "gemeente_code").alias(
        "gemeente_code"
    )
    return skew_join(
        df, object_areas.select(*ADDRESS, municipality).distinct(), ADDRESS, "left"
    )


def spells_on_new_year(spells: DataFrame, years: Years) -> DataFrame:
    return spells_at(spells, {year: year_start(year) for year in years})


def join_spells_to_areas(
    spells: DataFrame, object_areas: DataFrame, years: Years
) -> DataFrame:
    """Return one row per year and spell covering its 1 January, with that year's ``raw_code``.

    The lookup is joined before spells are exploded by year, so each spell is joined only once.
    """
    yearly_spells = spells_on_new_year(
        with_area_columns(_with_change_year(spells), object_areas), years
    )
    return yearly_spells.withColumn("raw_code", F.expr(area_code_for_year_sql(years)))


def build_locations(
    spells: DataFrame, object_areas: DataFrame, years: Years
) -> DataFrame:
    """Return each person's locations on 1 January. Overlapping spells each produce a row."""
    locations = join_spells_to_areas(spells, object_areas, years)
    return locations.select(
        "year", "label", "household_change_year", *area_hierarchy("raw_code")
    )


def count_non_null_locations(
    spells: DataFrame, object_areas: DataFrame, years: Years
) -> DataFrame:
    """Compute the yearly ``non_null_counts`` of ``build_locations`` without building its rows.

    Spells are pre-aggregated by address and year bitmask, reducing skewed join keys to a few rows.
    """
    covered_sql = covered_years({year: year_start(year) for year in years})
    spell_cols = ["label", "household_change_year"]
    spell_counts = (
        _with_change_year(spells)
        .selectExpr(*ADDRESS, *spell_cols, f"{covered_sql} AS covered")
        .filter("covered <> 0")
        .groupBy(*ADDRESS, "covered")
        .agg(
            F.expr("count(*) AS spells"),
            *[F.count(name).alias(name) for name in spell_cols],
        )
    )
    area_count_sql = f"IF({area_code_for_year_sql(years)} <> '{NO_AREA}', spells, 0)"
    count_exprs = {name: name for name in spell_cols} | dict.fromkeys(
        AREA_LEVELS, area_count_sql
    )
    sums_sql = ", ".join(f"'{name}', sum({expr})" for name, expr in count_exprs.items())
    return (
        explode_year_bitmask(
            with_area_columns(spell_counts, object_areas), "covered", years
        )
        .groupBy("year")
        .agg(F.expr("sum(spells) AS total_rows"), F.expr(f"map({sums_sql}) AS filled"))
        .selectExpr(
            "year", "total_rows", "explode(filled) AS (column_name, filled_rows)"
        )
        .select("year", "column_name", "total_rows", "filled_rows")
    )


def find_home_spells(spells: DataFrame, years: Years) -> DataFrame:
    """Return the spells that are a person's home on any 1 January, with a ``home_years`` bitmask.

    When spells overlap, the latest ``valid_from`` is chosen, with ties going to the last row.
    ``covering`` counts the person's covering spells for each year of the range.
    """
    covered_sql = covered_years({year: year_start(year) for year in years})
    candidates = spells.selectExpr(
        "label", f"{covered_sql} AS covered", "valid_from", "row_no", *ADDRESS
    )
    # Only one spell per year bitmask can be chosen, so deduplicate to bound each person's window.
    latest_spells = get_latest_per_key(
        candidates, ["label", "covered"], ["valid_from", "row_no"], "spells"
    )
    window_sql = "PARTITION BY label ORDER BY valid_from DESC, row_no DESC ROWS BETWEEN"
    superseded_sql = (
        f"bit_or(covered) OVER ({window_sql} UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    count_exprs = [
        f"sum(IF({contains_year_sql('covered', str(year))}, spells, 0))"
        f" OVER ({window_sql} UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
        for year in range(min(years), max(years) + 1)
    ]
    return (
        _with_change_year(repartition_for_fan_out(latest_spells, "label"))
        .selectExpr(
            "label",
            *ADDRESS,
            "household_change_year",
            f"covered & ~coalesce({superseded_sql}, 0) AS home_years",
            f"array({', '.join(count_exprs)}) AS covering",
        )
        .filter("home_years <> 0")
    )


def restrict_to_active_years(
    home_spells: DataFrame, person_activity: DataFrame
) -> DataFrame:
    """Restrict home spells to the people in ``person_activity`` and their active years."""
    return (
        home_spells.join(person_activity, "label")
        .withColumn("home_years", F.expr("home_years & active_years"))
        .filter("home_years <> 0")
        .drop("active_years")
    )


def build_homes(
    home_spells: DataFrame,
    object_areas: DataFrame,
    years: Years,
    person_col: str = "label",
) -> DataFrame:
    """Return one address per person and year, so overlapping spells can't duplicate people."""
    homes = explode_year_bitmask(
        with_area_columns(home_spells, object_areas), "home_years", years
    )
    return homes.withColumn("raw_code", F.expr(area_code_for_year_sql(years))).select(
        "year",
        person_col,
        F.expr(f"covering[year - {min(years)}] AS covering_spells"),
        *ADDRESS,
        "household_change_year",
        *area_hierarchy("raw_code"),
    )


def _with_change_year(spells: DataFrame) -> DataFrame:
    return spells.withColumn("household_change_year", year_of_ymd("valid_from"))
