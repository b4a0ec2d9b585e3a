"""Schemas, readers and writers for the register tables.

Each table is a Parquet file or directory named ``<name>.parquet``. ``label`` is the pseudonymous
person ID, ``file_year`` the delivery's reference year and ``row_no`` the row order within a file.
Codes and dates are kept as the supplier's raw strings.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators.schema import MissingColumnError
from rollbook.sources.exports import write_yearly_table
from rollbook.years import Years, filter_years

ADDRESS = ["object_type", "object_id"]

SCHEMAS = {
    "persons": """
        label bigint, file_year int, gender string, birth_year string, migrant_generation string,
        number_of_parents_from_abroad string""",
    "address_spells": """
        row_no bigint, label bigint, valid_from string, valid_to string, object_type string,
        object_id string, address_role string, recorded_on date""",
    "deaths": "label bigint, death_date string, recorded_on date",
    "parent_links": "label bigint, id_source string, mother_source string, father_source string",
    "network_ties": "source_label bigint, target_label bigint, layer int, file_year int",
    "household_incomes": """
        row_no bigint, file_year int, label_hkw bigint, income_value double,
        income_percentile int""",
    "personal_incomes": """
        label bigint, file_year int, individual_income_gross double,
        individual_income_percentile int, socioeconomic_situation int""",
    "education_records": """
        label bigint, file_year int, legacy_code string, level_code_2016 string,
        level_code_2021 string, educ_weight double""",
    "object_areas": "object_id string, object_type string",
    "area_shapes": """
        row_no bigint, file_year int, statcode string, bu_code string, buurt_name string,
        shape array<array<array<array<double>>>>""",
    "area_patches": """
        row_no bigint, file_year int, buurt_code string,
        shape array<array<array<array<double>>>>""",
    "municipality_sheets": """
        row_no bigint, file_year int, cells array<struct<heading: string, cell: string>>""",
    "code_lists": """
        row_no bigint, list_name string, file_year int, code string, maps_to string,
        caption string, bit_no int""",
}


def has_column(name: str, column: str) -> bool:
    """Return whether the register's declared schema contains ``column``."""
    return any(field.split()[0] == column for field in SCHEMAS[name].split(","))


def read_register(
    spark: SparkSession,
    data_dir: str,
    name: str,
    years: Years | None = None,
    text_columns: Sequence[str] = (),
) -> DataFrame:
    """Read a register, renaming ``file_year`` to ``year`` and filtering to ``years``.

    ``text_columns`` declares extra string columns, for registers that add one per year or period.
    """
    extra_fields = [
        f"{column} string" for column in text_columns if not has_column(name, column)
    ]
    schema = ", ".join([SCHEMAS[name], *extra_fields])
    df = spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")
    return filter_years(df.withColumnRenamed("file_year", "year"), years)


def write_register(
    df: DataFrame, data_dir: str, name: str, years: Years | None
) -> DataFrame:
    """Write a register and return a DataFrame backed by the written data.

    Yearly registers are partitioned by year, and only ``years`` are overwritten. Cumulative
    registers (``years=None``) are never overwritten, so each edition needs its own directory.
    """
    path = f"{data_dir}/{name}.parquet"
    if years is None:
        df.write.parquet(path)
    else:
        write_yearly_table(df, path, years, stored_as="file_year")
    data_columns = [column for column in df.columns if column != "year"]
    return read_register(df.sparkSession, data_dir, name, years, data_columns).select(
        *df.columns
    )


def area_column(year: int) -> str:
    """Return the name of the ``object_areas`` column holding the area codes for ``year``."""
    return f"bc{year}"


def lookup_years(spark: SparkSession, data_dir: str, years: Years) -> list[int]:
    """Return the subset of ``years`` that have a column in the stored address lookup."""
    stored_columns = spark.read.parquet(f"{data_dir}/object_areas.parquet").columns
    return [
        year for year in years if area_column(year) in map(str.lower, stored_columns)
    ]


def read_object_areas(
    spark: SparkSession, data_dir: str, years: Years, allow_missing: bool = False
) -> DataFrame:
    """Read the address lookup for ``years``. Missing code columns, if allowed, are null."""
    if not allow_missing and (
        missing := set(years) - set(lookup_years(spark, data_dir, years))
    ):
        raise MissingColumnError(
            f"object_areas has no column {area_column(min(missing))}"
        )
    columns = [area_column(year) for year in years]
    return read_register(spark, data_dir, "object_areas", text_columns=columns)
