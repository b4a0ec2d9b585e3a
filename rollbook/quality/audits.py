"""Audits that detect missing sources, invalid keys and lossy recoding before downstream use."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.dates import previous_year_end
from rollbook.operators.keys import key_stats, non_null_counts
from rollbook.operators.schema import create_inline_table
from rollbook.operators.temporal import spells_at
from rollbook.plans.study import Study
from rollbook.sources.registers import ADDRESS, read_register
from rollbook.stages.base import (
    audit_population,
    build_base,
    compute_activity_years,
    with_active_years,
)
from rollbook.stages.combine import NODE_COLUMNS
from rollbook.stages.education import (
    apply_crosswalk,
    build_crosswalk,
    select_source_codes,
)
from rollbook.stages.location import spells_on_new_year
from rollbook.stages.mapping import MAPPING_SCHEMA, build_key_universe
from rollbook.years import (
    STUDY_YEARS,
    YEAR_BIT_SQL,
    Years,
    repeat_per_year,
    fill_missing_years,
)

# Foreign keys that reference a person, as (register, column).
PERSON_KEYS = [
    ("address_spells", "label"),
    ("deaths", "label"),
    ("parent_links", "label"),
    ("network_ties", "source_label"),
    ("network_ties", "target_label"),
    ("household_incomes", "label_hkw"),
    ("personal_incomes", "label"),
    ("education_records", "label"),
]
# The person key on which each yearly register is joined.
JOIN_KEYS = {
    "persons": "label",
    "personal_incomes": "label",
    "education_records": "label",
    "household_incomes": "label_hkw",
    "network_ties": "target_label",
}


def count_orphans(foreign_keys: DataFrame, reference_keys: DataFrame) -> DataFrame:
    """Count null and orphan keys per ``check_name``, against the distinct ``reference_keys``.

    Keys are aggregated before the join, so even a heavily skewed key is looked up only once.
    """
    key_columns = reference_keys.columns
    is_null = " OR ".join(f"{column} IS NULL" for column in key_columns)
    is_orphan = f"NOT ({is_null}) AND known IS NULL"
    return (
        foreign_keys.groupBy("check_name", *key_columns)
        .count()
        .join(reference_keys.withColumn("known", F.lit(True)), key_columns, "left")
        .groupBy("check_name")
        .agg(
            F.expr("sum(count) AS total_rows"),
            F.expr(f"sum(IF({is_null}, count, 0)) AS null_rows"),
            F.expr(f"sum(IF({is_orphan}, count, 0)) AS orphan_rows"),
            F.expr(f"count_if({is_orphan}) AS orphan_keys"),
        )
    )


def orphan_key_audit(
    spark: SparkSession, data_dir: str, years: Years = STUDY_YEARS
) -> DataFrame:
    """Count rows that reference an unknown person or address, which joins would silently drop."""
    study = Study(spark, data_dir, years)
    labels = {
        f"{name}.{column}": study.register(name).selectExpr(f"{column} AS label")
        for name, column in PERSON_KEYS
    }
    addresses = {"address_spells.address": study.spells.select(*ADDRESS)}
    counts = count_orphans(
        _union_named_tables(labels, "check_name"), study.people
    ).union(
        count_orphans(
            _union_named_tables(addresses, "check_name"),
            study.object_areas.select(*ADDRESS).distinct(),
        )
    )
    checks = _names_to_df(spark, "check_name", [*labels, *addresses])
    return checks.join(counts, "check_name", "left").fillna(0)


def source_key_stats(
    spark: SparkSession, data_dir: str, years: Years = STUDY_YEARS
) -> DataFrame:
    """Report person key uniqueness per source and year, to detect join fan-out in advance."""
    study = Study(spark, data_dir, years)
    keys = {
        name: study.register(name).selectExpr("year", f"{column} AS label")
        for name, column in JOIN_KEYS.items()
    }
    keys["location_nodes"] = spells_on_new_year(study.spells, years).select(
        "year", "label"
    )
    return key_stats(
        _union_named_tables(keys, "source_name"), "label", by=["source_name", "year"]
    )


def universe_growth(
    spark: SparkSession, data_dir: str, years: Years = STUDY_YEARS
) -> DataFrame:
    """Count rows and distinct, new and cumulative people for each yearly person file."""
    persons = read_register(spark, data_dir, "persons", years)
    year_masks = persons.groupBy("label").agg(
        F.expr(f"bit_or({YEAR_BIT_SQL}) AS listed")
    )
    # The lowest set bit of a person's year bitmask is the first year in which they appear.
    person_counts = (
        repeat_per_year(year_masks.groupBy("listed").count(), years)
        .groupBy("year")
        .agg(
            F.expr(f"sum(IF(listed & {YEAR_BIT_SQL} <> 0, count, 0)) AS people"),
            F.expr(
                f"sum(IF(listed & -listed = {YEAR_BIT_SQL}, count, 0)) AS new_people"
            ),
            F.expr(
                f"sum(IF(listed & -listed <= {YEAR_BIT_SQL}, count, 0)) AS cumulative_people"
            ),
        )
    )
    row_counts = persons.groupBy("year").agg(F.expr("count(*) AS file_rows"))
    return (
        fill_missing_years(row_counts, years)
        .join(person_counts, "year", "left")
        .fillna(0)
    )


def population_audit(
    spark: SparkSession, data_dir: str, years: Years = STUDY_YEARS
) -> DataFrame:
    """Reconcile registered and active people, counting the deceased and those in no person file."""
    study = Study(spark, data_dir, years)
    return audit_population(study.activity, study.people, years)


def active_completeness(
    spark: SparkSession, data_dir: str, years: Years = STUDY_YEARS
) -> DataFrame:
    """Cross-tabulate ``active`` and ``has_birth_year``, with all four combinations per year."""
    study = Study(spark, data_dir, years)
    group_columns = ["year", "active", "has_birth_year"]
    flagged_df = study.base.withColumn("has_birth_year", F.isnotnull("birth_year"))
    counts = flagged_df.groupBy(*group_columns).agg(F.expr("count(*) AS people"))
    combinations = spark.sql(
        "VALUES (true, true), (true, false), (false, true), (false, false)"
        " AS cells(active, has_birth_year)"
    )
    return (
        repeat_per_year(combinations, years)
        .join(counts, group_columns, "left")
        .fillna(0)
    )


def panel_fill_counts(
    spark: SparkSession, data_dir: str, years: Years = STUDY_YEARS
) -> DataFrame:
    """Count non-null values per panel column and year, to detect missing sources."""
    counts = (
        non_null_counts(
            Study(spark, data_dir, years).panel.selectExpr("*", "active AS is_active"),
            by=["year", "is_active"],
        )
        .groupBy("year", "column_name")
        .agg(
            F.expr("sum(total_rows) AS total_rows"),
            F.expr("sum(IF(is_active, total_rows, 0)) AS active_rows"),
            F.expr("sum(filled_rows) AS filled_rows"),
            F.expr("sum(IF(is_active, filled_rows, 0)) AS filled_active_rows"),
        )
    )
    combinations = repeat_per_year(
        _names_to_df(spark, "column_name", list(NODE_COLUMNS)), years
    )
    return combinations.join(counts, ["year", "column_name"], "left").fillna(0)


def stage_preview(
    spark: SparkSession, data_dir: str, years: Years = STUDY_YEARS, rows: int = 5
) -> DataFrame:
    """Return the first ``rows`` rows by id of each year's base table, for the run log."""
    study = Study(spark, data_dir, years)
    # Ids are ordered by first year and label, so the lowest ids don't require the full mapping.
    sample = (
        build_key_universe(study.yearly("persons"))
        .orderBy("first_year", "label")
        .take(rows)
    )
    mapping = create_inline_table(
        spark, enumerate(person.label for person in sample), MAPPING_SCHEMA
    )
    in_sample = F.col("label").isin([person.label for person in sample])
    persons, spells, deaths, parent_links = (
        study.register(name).filter(in_sample)
        for name in ("persons", "address_spells", "deaths", "parent_links")
    )
    mapping_with_activity = with_active_years(
        mapping, compute_activity_years(spells, deaths, years)
    )
    return build_base(mapping_with_activity, persons, parent_links, years)


def education_recode_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the recoding outcome, record count and total weight per year and source code."""
    codes = (
        select_source_codes(read_register(spark, data_dir, "education_records"))
        .distinct()
        .groupBy("year", "source_code")
        .agg(
            F.expr("count(*) AS records"),
            F.expr("coalesce(sum(educ_weight), 0) AS total_weight"),
        )
    )
    crosswalk = build_crosswalk(read_register(spark, data_dir, "code_lists"))
    outcome = """
        CASE WHEN NOT kept THEN 'dropped' WHEN educ_level IS NULL THEN 'no_level'
             ELSE 'recoded' END AS outcome"""
    return apply_crosswalk(codes, crosswalk).selectExpr(
        "year", "source_code", outcome, "educ_level", "records", "total_weight"
    )


def address_edition_effect(
    spark: SparkSession, data_dir: str, years: Years = STUDY_YEARS
) -> DataFrame:
    """Count active people a point-in-time address file would miss due to late-arriving records."""
    study = Study(spark, data_dir, years)
    counts = (
        spells_at(study.spells, {year: previous_year_end(year) for year in years})
        .groupBy("year", "label")
        .agg(F.expr("min(recorded_on) AS known_on"))
        .join(study.active, ["year", "label"], "left_semi")
        .groupBy("year")
        .agg(
            F.expr("count(*) AS active_people"),
            F.expr("count_if(year(known_on) < year) AS known_in_time"),
            F.expr("count_if(year(known_on) = year) AS known_within_a_year"),
            F.expr("count_if(year(known_on) > year) AS known_later"),
            F.expr(
                "greatest(datediff(max(known_on), make_date(year - 1, 12, 31)), 0)"
                " AS max_delay_days"
            ),
        )
    )
    return fill_missing_years(counts, years)


def _union_named_tables(tables: dict[str, DataFrame], name_column: str) -> DataFrame:
    tagged_dfs = (
        table.selectExpr(f"'{name}' AS {name_column}", "*")
        for name, table in tables.items()
    )
    return reduce(DataFrame.union, tagged_dfs)


def _names_to_df(spark: SparkSession, column: str, names: list[str]) -> DataFrame:
    return spark.sql(
        f"SELECT explode(array({', '.join(map(repr, names))})) AS {column}"
    )
