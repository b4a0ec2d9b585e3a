"""Intermediate tables for building the id mapping and the base table."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.dates import previous_year_end, year_start
from rollbook.operators.joins import join_attributes, flag_membership
from rollbook.operators.keys import key_stats
from rollbook.operators.schema import mask_inactive
from rollbook.operators.temporal import events_until, spells_at
from rollbook.plans.study import Study
from rollbook.quality.validation import split_person_records
from rollbook.sources.registers import read_register
from rollbook.stages import base
from rollbook.stages.income import clean_personal_incomes
from rollbook.stages.mapping import assign_dense_ids, build_key_universe
from rollbook.years import STUDY_YEARS


def first_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each label in the study years' person files with the first year it appears."""
    return build_key_universe(read_register(spark, data_dir, "persons", STUDY_YEARS))


def numbered_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's dense id with the first year used to assign it."""
    return assign_dense_ids(first_listings(spark, data_dir))


def first_five_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the id mapping without computing the full mapping."""
    first_five = first_listings(spark, data_dir).orderBy("first_year", "label").limit(5)
    return assign_dense_ids(first_five)


def registered_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per year, the labels that had an address on 31 December of the previous year."""
    spells = read_register(spark, data_dir, "address_spells")
    year_end_spells = spells_at(
        spells, {year: previous_year_end(year) for year in STUDY_YEARS}
    )
    return year_end_spells.select("year", "label").distinct()


def deaths_by_new_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the death records dated on or before 1 January of each study year."""
    cutoff_dates = {year: year_start(year) for year in STUDY_YEARS}
    deaths = events_until(
        read_register(spark, data_dir, "deaths"), "death_date", cutoff_dates
    )
    return deaths.select("year", "label", "death_date")


def unlisted_residents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return living residents missing from every person file, and therefore from the panel."""
    deceased = deaths_by_new_year(spark, data_dir).select("year", "label").distinct()
    living = registered_labels(spark, data_dir).join(
        deceased, ["year", "label"], "left_anti"
    )
    return living.join(Study(spark, data_dir).people, "label", "left_anti").select(
        "year", "label"
    )


def flagged_person_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed person records, flagging whether the person was active that year."""
    study = Study(spark, data_dir)
    return flag_membership(study.person_records, study.active, "active")


def masked_person_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all person records, masking fields of people still listed after leaving or dying."""
    return mask_inactive(
        flagged_person_records(spark, data_dir), list(base.PERSON_FIELD_TYPES)
    )


def strictly_typed_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the person records whose fields all pass a strict cast."""
    valid_records, _ = split_person_records(read_register(spark, data_dir, "persons"))
    return valid_records


def register_parent_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parent records whose child identifier is a register label."""
    return base.filter_registered(read_register(spark, data_dir, "parent_links"))


def stated_parent_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing-parent flags from the parent records, null where unspecified."""
    return base.missing_parent_flags(read_register(spark, data_dir, "parent_links"))


def completed_parent_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing-parent flags for every listed person, defaulting to 0."""
    study = Study(spark, data_dir)
    return base.with_parent_flags(study.people, study.register("parent_links"))


def resident_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the person records of active residents to their income and education records."""
    study = Study(spark, data_dir)
    incomes = clean_personal_incomes(study.yearly("personal_incomes"))
    return join_attributes(study.residents, [incomes, study.education])


def ordered_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's active status per year, in the row order of the node files."""
    roster = base.build_roster(Study(spark, data_dir).tracked_ids, STUDY_YEARS)
    return roster.select("year", "id", "label", "active").orderBy("year", "id")


def cumulative_key_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute duplicate-label statistics for the cumulative registers, which have no year."""
    label_dfs = (
        read_register(spark, data_dir, name).selectExpr(
            f"'{name}' AS source_name", "label"
        )
        for name in ("address_spells", "deaths", "parent_links")
    )
    return key_stats(reduce(DataFrame.union, label_dfs), "label", by=["source_name"])
