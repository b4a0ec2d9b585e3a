"""Readers and writers for the published formats: gzip CSV with a header, and JSON codebooks.

Each output is a directory of part files, so it can be written and read in parallel. Sort order is
preserved when the parts are read in file name order. Strings round-trip unchanged, and an empty
string (``""``) stays distinct from null (an empty field). See ``single_files`` for writing the
same format as a single file.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import (
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    Observation,
    SparkSession,
)
from pyspark.sql import functions as F

from rollbook.sources.files import exists, list_names
from rollbook.years import Years, filter_years

CSV_WRITE_OPTIONS = {
    "header": True,
    "compression": "gzip",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
CSV_READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
    # Use a noncharacter as the null marker so that only unquoted empty fields are read as null.
    "nullValue": "￿",
}


class MissingOutputError(FileNotFoundError):
    """Raised when a job needs the output of an upstream job that has not been run."""


def write_csv_gz(df: DataFrame, path: str) -> None:
    """Write ``df`` as gzip CSV, overwriting any existing output."""
    _csv_writer(df).save(path)


def read_csv_gz(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a gzip CSV output. Its header must match ``schema``."""
    if not list_names(spark, path):
        raise MissingOutputError(f"no stored output at {path}")
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def write_yearly_csv(
    df: DataFrame, folder: str, years: Years | None, sort_by: Sequence[str] = ()
) -> None:
    """Write CSV partitioned by year in a single job, preserving other years in ``folder``.

    For sorted output, pass ``sort_by`` and range-partition ``df`` by year and those columns.
    Otherwise rows are rebalanced by year to avoid one small file per task and year.
    """
    output_df = df if sort_by else df.hint("rebalance", "year")
    _overwrite_year_partitions(output_df, folder, years, _csv_writer, sort_by=sort_by)


def read_yearly_csv(
    spark: SparkSession, folder: str, years: Years | None, schema: str
) -> DataFrame:
    """Read CSV partitioned by year, returning ``year`` followed by the ``schema`` columns."""
    reader = (
        spark.read.format("csv")
        .schema(f"{schema}, year int")
        .options(**CSV_READ_OPTIONS)
    )
    return _read_year_partitions(spark, reader, folder, years)


def write_yearly_table(
    df: DataFrame,
    folder: str,
    years: Years | None,
    stored_as: str = "year",
    sort_by: Sequence[str] = (),
) -> None:
    """Write Parquet partitioned by year, preserving other years in ``folder``."""
    _overwrite_year_partitions(df, folder, years, _parquet_writer, stored_as, sort_by)


def read_yearly_table(
    spark: SparkSession, folder: str, years: Years | None, schema: str
) -> DataFrame:
    """Read Parquet partitioned by year, returning ``year`` followed by the ``schema`` columns."""
    reader = spark.read.format("parquet").schema(f"{schema}, year int")
    return _read_year_partitions(spark, reader, folder, years)


def write_yearly_lines(df: DataFrame, folder: str, years: Years | None) -> None:
    """Write a single string column as text partitioned by ``year``, preserving other years."""
    _overwrite_year_partitions(
        df.hint("rebalance", "year"), folder, years, _text_writer
    )


def write_codebook(
    codebook: DataFrame, folder: str, years: Years | None, variables: Sequence[str]
) -> None:
    """Write (year, variable, code, caption) rows as ``{variable: {code: caption}}`` per year."""
    entries_sql = "nullif(sort_array(collect_list(struct(code, caption)) FILTER (WHERE {})), array())"
    documents_df = codebook.groupBy("year").agg(
        *[
            F.map_from_entries(
                F.expr(entries_sql.format(f"variable = '{variable}'"))
            ).alias(variable)
            for variable in variables
        ]
    )
    _overwrite_year_partitions(documents_df, folder, years, _json_writer)


def read_codebook(
    spark: SparkSession, folder: str, years: Years | None, variables: Sequence[str]
) -> DataFrame:
    """Read JSON codebooks as (year, variable, code, caption) rows."""
    schema = ", ".join(f"{variable} map<string, string>" for variable in variables)
    reader = (
        spark.read.format("json")
        .schema(f"{schema}, year int")
        .option("mode", "FAILFAST")
    )
    return (
        _read_year_partitions(spark, reader, folder, years)
        .unpivot("year", list(variables), "variable", "captions")
        .selectExpr("year", "variable", "explode(captions) AS (code, caption)")
    )


def _csv_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.format("csv").mode("overwrite").options(**CSV_WRITE_OPTIONS)


def _parquet_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.format("parquet").mode("overwrite")


def _json_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.format("json").mode("overwrite")


def _text_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.format("text").mode("overwrite")


def _overwrite_year_partitions(
    df: DataFrame,
    folder: str,
    years: Years | None,
    make_writer: Callable[[DataFrame], DataFrameWriter],
    stored_as: str = "year",
    sort_by: Sequence[str] = (),
) -> None:
    observation = Observation()
    observed_df = filter_years(df, years).observe(
        observation, F.expr("collect_set(year) AS years")
    )
    sorted_df = observed_df.withColumnRenamed("year", stored_as).sortWithinPartitions(
        stored_as, *sort_by
    )
    make_writer(sorted_df).partitionBy(stored_as).option(
        "partitionOverwriteMode", "dynamic"
    ).save(folder)
    # Dynamic overwrite skips years with no rows, so write empty partitions to clear stale data.
    for year in set(years or ()) - set(observation.get["years"]):
        make_writer(df.drop("year").limit(0)).save(f"{folder}/{stored_as}={year}")


def _read_year_partitions(
    spark: SparkSession, reader: DataFrameReader, folder: str, years: Years | None
) -> DataFrame:
    if not exists(spark, folder):
        raise MissingOutputError(f"no stored output at {folder}")
    if years:
        partitions = set(list_names(spark, folder))
        if missing := [year for year in years if f"year={year}" not in partitions]:
            raise MissingOutputError(
                f"{folder} has no output for {', '.join(map(str, missing))}"
            )
    paths = [f"{folder}/year={year}" for year in years] if years else [folder]
    df = reader.option("basePath", folder).load(paths)
    return df.selectExpr("year", "* EXCEPT (year)")
