"""Base population: living registered residents on 1 January and their demographics."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.dates import previous_year_end, year_start
from rollbook.functions.numbers import parse_digits
from rollbook.operators.joins import repartition_for_fan_out
from rollbook.operators.temporal import covered_years
from rollbook.years import (
    YEAR_BIT_SQL,
    Years,
    repeat_per_year,
    contains_year_sql,
    explode_year_bitmask,
    fill_missing_years,
    year_bitmask_sql,
)

PERSON_FIELD_TYPES = {
    "gender": "tinyint",
    "birth_year": "smallint",
    "migrant_generation": "tinyint",
    "number_of_parents_from_abroad": "tinyint",
}
PARENT_FLAGS = ["missing_mother", "missing_father"]
DEMOGRAPHICS = [*PERSON_FIELD_TYPES, *PARENT_FLAGS]
BASE_SCHEMA = """
    label bigint, id bigint, active boolean, gender tinyint, birth_year smallint,
    migrant_generation tinyint, number_of_parents_from_abroad tinyint, missing_mother tinyint,
    missing_father tinyint"""

# Id source code of the population register. Ids from other sources look like labels but are not.
REGISTER_KEYS = "R"


def compute_activity_years(
    spells: DataFrame,
    deaths: DataFrame,
    years: Years,
    editions: Sequence[tuple[DataFrame, Years]] = (),
) -> DataFrame:
    """Compute the ``registered_years``, ``dead_years`` and ``active_years`` bitmasks per label.

    A person is registered in a year if they had an address on the day before it began, dead if
    they died on or before its 1 January, and active if registered and not dead. Both registers
    are partially aggregated per person before the only shuffle. Each entry in ``editions``
    overrides ``spells`` for its associated years.
    """
    default_years = set(years).difference(
        *(edition_years for _, edition_years in editions)
    )
    registrations = [
        df.selectExpr(
            "label",
            covered_years({year: previous_year_end(year) for year in edition_years}),
            "0L",
        )
        for df, edition_years in [*editions, (spells, sorted(default_years))]
        if edition_years
    ]
    dead_sql = year_bitmask_sql(
        {year: f"death_date <= '{year_start(year)}'" for year in years}
    )
    death_masks = deaths.selectExpr("label", "0L AS registered", f"{dead_sql} AS dead")
    return (
        reduce(DataFrame.union, registrations, death_masks)
        .groupBy("label")
        .agg(
            F.expr("bit_or(registered) AS registered_years"),
            F.expr("bit_or(dead) AS dead_years"),
        )
        .selectExpr("*", "registered_years & ~dead_years AS active_years")
    )


def with_active_years(people: DataFrame, activity: DataFrame) -> DataFrame:
    """Add the ``active_years`` bitmask to a table with one row per label."""
    active_years = activity.select("label", "active_years")
    joined = repartition_for_fan_out(people, "label").join(
        active_years, "label", "left"
    )
    return joined.fillna(0, "active_years")


def build_roster(person_activity: DataFrame, years: Years) -> DataFrame:
    """Expand to one row per year and person, replacing ``active_years`` with an ``active`` flag."""
    return repeat_per_year(person_activity, years).selectExpr(
        "* EXCEPT (active_years)", f"{contains_year_sql('active_years')} AS active"
    )


def aggregate_active_years(roster: DataFrame) -> DataFrame:
    """Aggregate a roster to one ``active_years`` bitmask per ``label`` and ``id``."""
    active_years = F.expr(f"bit_or(IF(active, {YEAR_BIT_SQL}, 0L)) AS active_years")
    return roster.groupBy("label", "id").agg(active_years)


def parse_persons(persons: DataFrame) -> DataFrame:
    """Parse person fields as numbers (null if non-numeric) and deduplicate by year and label."""
    fields = [
        parse_digits(name, data_type).alias(name)
        for name, data_type in PERSON_FIELD_TYPES.items()
    ]
    return persons.select("year", "label", *fields).dropDuplicates(["year", "label"])


def filter_registered(parent_links: DataFrame) -> DataFrame:
    """Keep the parent records of children identified by a population register id."""
    return parent_links.filter(f"id_source = '{REGISTER_KEYS}'")


def missing_parent_flags(parent_links: DataFrame) -> DataFrame:
    """Flag each child's parents: 1 if outside the register, 0 if in it, null if unspecified."""
    flags = [
        f"tinyint({parent}_source <> '{REGISTER_KEYS}') AS missing_{parent}"
        for parent in ("mother", "father")
    ]
    return (
        filter_registered(parent_links)
        .selectExpr("label", *flags)
        .dropDuplicates(["label"])
    )


def with_parent_flags(people: DataFrame, parent_links: DataFrame) -> DataFrame:
    """Add the missing-parent flags, defaulting to 0 (not missing) for unspecified parents."""
    flagged = people.join(missing_parent_flags(parent_links), "label", "left")
    return flagged.fillna(0, PARENT_FLAGS)


def build_base(
    person_activity: DataFrame,
    persons: DataFrame,
    parent_links: DataFrame,
    years: Years,
) -> DataFrame:
    """Build one row per year and mapped person, with demographics if active and in ``persons``."""
    roster = build_roster(with_parent_flags(person_activity, parent_links), years)
    records = parse_persons(persons).withColumn("listed", F.lit(True))
    return roster.join(records, ["year", "label"], "left").selectExpr(
        "year",
        "label",
        "id",
        "active",
        *[
            f"IF(active AND listed, {column}, NULL) AS {column}"
            for column in DEMOGRAPHICS
        ],
    )


def audit_population(activity: DataFrame, people: DataFrame, years: Years) -> DataFrame:
    """Count registered people per year, split into dead, missing from ``people``, and active."""
    known_labels = people.selectExpr("label", "true AS listed")
    counts = (
        explode_year_bitmask(
            activity.join(known_labels, "label", "left"), "registered_years", years
        )
        .withColumn("dead", F.expr(contains_year_sql("dead_years")))
        .groupBy("year")
        .agg(
            F.expr("count(*) AS registered"),
            F.expr("count_if(dead) AS removed_as_dead"),
            F.expr("count_if(NOT dead AND listed IS NULL) AS outside_universe"),
            F.expr("count_if(NOT dead AND listed) AS active_people"),
        )
    )
    return fill_missing_years(counts, years)
