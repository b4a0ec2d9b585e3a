"""Validate raw records and split them into a clean, typed table and a quarantine table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.dates import OPEN_END_DATES, parse_ymd
from rollbook.functions.numbers import is_digits
from rollbook.operators.schema import cast_columns
from rollbook.plans.workspace import Workspace, resolve_work_dir
from rollbook.session import run_concurrently
from rollbook.sources.registers import ADDRESS, read_register
from rollbook.stages.base import PERSON_FIELD_TYPES

# Maximum allowed value for each field of a person record.
FIELD_LIMITS = {
    "gender": 127,
    "birth_year": 32767,
    "migrant_generation": 127,
    "number_of_parents_from_abroad": 2,
}


def split_person_records(persons: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return typed valid records and raw invalid records with ``failures``, both deduplicated."""
    reasons = {
        field: _failure_reason(field, limit) for field, limit in FIELD_LIMITS.items()
    }
    is_valid = F.coalesce(*reasons.values()).isNull()
    field_checks = [
        F.struct(
            F.lit(field).alias("field"),
            F.col(field).alias("raw_value"),
            reason.alias("reason"),
        )
        for field, reason in reasons.items()
    ]
    failures = F.filter(
        F.array(*field_checks), lambda check: check["reason"].isNotNull()
    )
    records = persons.select("year", "label", *PERSON_FIELD_TYPES)
    valid_df = cast_columns(records.filter(is_valid), PERSON_FIELD_TYPES).distinct()
    return valid_df, records.filter(~is_valid).distinct().withColumn(
        "failures", failures
    )


def validate_person_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine person records that would fail a strict load and return their invalid fields."""
    work_dir = resolve_work_dir(spark, output_dir)
    valid_df, invalid_df = split_person_records(
        read_register(spark, data_dir, "persons")
    )
    run_concurrently(
        spark,
        [
            lambda: valid_df.write.parquet(f"{work_dir}/clean/persons"),
            lambda: invalid_df.write.parquet(f"{work_dir}/quarantine/persons"),
        ],
    )
    quarantine_df = spark.read.schema(invalid_df.schema).parquet(
        f"{work_dir}/quarantine/persons"
    )
    return quarantine_df.selectExpr("year", "label", "inline(failures)")


def classify_spells(spells: DataFrame) -> DataFrame:
    """Add ``start_date``, ``end_date``, ``is_open`` and ``status`` ('ok' or the failure reason)."""
    status = """
        CASE WHEN start_date IS NULL THEN 'bad_start'
             WHEN end_date IS NULL AND NOT is_open THEN 'bad_end'
             WHEN end_date < start_date THEN 'reversed'
             WHEN object_type IS NULL OR object_id IS NULL THEN 'no_address'
             ELSE 'ok' END AS status"""
    return spells.select(
        "*",
        parse_ymd("valid_from").alias("start_date"),
        parse_ymd("valid_to").alias("end_date"),
        F.coalesce(F.col("valid_to").isin(*OPEN_END_DATES), F.lit(False)).alias(
            "is_open"
        ),
    ).selectExpr("*", status)


def filter_valid_spells(spells: DataFrame) -> DataFrame:
    """Return the spells that have a valid date range and a complete address."""
    return classify_spells(spells).filter("status = 'ok'").drop("status")


def validate_address_spells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse each spell's dates, assign a validation status and quarantine invalid spells."""
    work_dir = resolve_work_dir(spark, output_dir)
    spells = read_register(spark, data_dir, "address_spells")
    classified_df = classify_spells(spells)
    spell_columns = ["row_no", "label", "start_date", "end_date", "is_open"]
    valid_df = classified_df.filter("status = 'ok'").select(
        *spell_columns, *ADDRESS, "address_role", "recorded_on"
    )
    invalid_df = classified_df.filter("status <> 'ok'").select(
        *spells.columns, "status"
    )
    run_concurrently(
        spark,
        [
            lambda: valid_df.write.parquet(f"{work_dir}/clean/address_spells"),
            lambda: invalid_df.write.parquet(f"{work_dir}/quarantine/address_spells"),
            lambda: Workspace(spark, work_dir).report(
                "spells", classified_df.groupBy("status").count()
            ),
        ],
    )
    return classified_df.select(*spell_columns, "status")


def _failure_reason(field: str, limit: int) -> Column:
    trimmed = F.trim(field)
    return (
        F.when(trimmed == "", "blank")
        .when(~is_digits(trimmed), "not_a_number")
        .when(trimmed.try_cast("double") > limit, "out_of_range")
    )
