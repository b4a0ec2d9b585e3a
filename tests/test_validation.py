"""Tests for validation outputs, using synthetic, deliberately corrupted registers."""

import json

import pytest
from pyspark.errors import AnalysisException

from rollbook.quality.validation import validate_address_spells, validate_person_records
from tests.support import query, rows


def test_splits_person_records_into_clean_and_quarantine(spark, awkward_data, tmp_path):
    failures_df = validate_person_records(spark, awkward_data, str(tmp_path))
    clean_df = spark.read.parquet(f"{tmp_path}/clean/persons")
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine/persons")
    assert ("gender", "tinyint") in clean_df.dtypes and (
        "gender",
        "string",
    ) in quarantine_df.dtypes
    assert rows(quarantine_df, "year", "label") == rows(
        failures_df.select("year", "label").distinct()
    )
    source_keys = query(
        awkward_data, "SELECT DISTINCT file_year, label FROM persons ORDER BY ALL"
    )
    assert (
        sorted(rows(clean_df, "year", "label") + rows(quarantine_df, "year", "label"))
        == source_keys
    )


def test_splits_address_spells_into_clean_and_quarantine(spark, awkward_data, tmp_path):
    validated_df = validate_address_spells(spark, awkward_data, str(tmp_path))
    clean_df = spark.read.parquet(f"{tmp_path}/clean/address_spells")
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine/address_spells")
    valid_df = validated_df.filter("status = 'ok'")
    invalid_df = validated_df.filter("status <> 'ok'")
    assert rows(clean_df, "row_no", "start_date") == rows(
        valid_df, "row_no", "start_date"
    )
    assert rows(quarantine_df, "row_no", "status") == rows(
        invalid_df, "row_no", "status"
    )
    assert "valid_from" in quarantine_df.columns
    report = json.loads((tmp_path / "reports/spells.json").read_text())
    assert (
        len(report) == 5
        and sum(entry["count"] for entry in report) == validated_df.count()
    )


def test_does_not_overwrite_existing_quarantine(spark, awkward_data, tmp_path):
    (quarantine_dir := tmp_path / "quarantine/persons").mkdir(parents=True)
    (quarantine_dir / "notes.txt").write_text("still to be looked at")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        validate_person_records(spark, awkward_data, str(tmp_path))
    assert [file.name for file in quarantine_dir.iterdir()] == ["notes.txt"]
