"""Working directory layout, used by jobs to locate each other's outputs."""

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rollbook.sources.bucketed import BucketedTable
from rollbook.sources.exports import (
    read_codebook,
    read_csv_gz,
    read_yearly_csv,
    write_codebook,
    write_csv_gz,
    write_yearly_csv,
)
from rollbook.sources.files import exists, publish_text, read_text, write_text
from rollbook.sources.scratch import ScratchFolder
from rollbook.sources.single_files import read_csv_file, write_yearly_files
from rollbook.stages.base import BASE_SCHEMA
from rollbook.stages.combine import repartition_by_id_range, node_columns, node_schema
from rollbook.stages.education import EDUCATION_SCHEMA
from rollbook.stages.income import INCOME_SCHEMA
from rollbook.stages.location import HOME_SCHEMA, LOCATION_SCHEMA
from rollbook.stages.mapping import MAPPING_SCHEMA
from rollbook.stages.municipalities import MUNICIPALITY_SCHEMA, VARIABLES
from rollbook.stages.neighbourhoods import NEIGHBOURHOOD_SCHEMA
from rollbook.years import END_YEAR, FIRST_INCOME_YEAR, START_YEAR, Years, filter_years

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Output:
    """A gzip CSV output with an explicit schema. ``write`` reads back and returns the data."""

    spark: SparkSession
    path: str
    schema: str

    def write(self, df: DataFrame) -> DataFrame:
        write_csv_gz(df, self.path)
        return self.read()

    def read(self) -> DataFrame:
        return read_csv_gz(self.spark, self.path, self.schema)


@dataclass(frozen=True)
class YearlyOutput:
    """A gzip CSV output partitioned by year. ``years=None`` selects all available years."""

    spark: SparkSession
    path: str
    schema: str

    def write(
        self, df: DataFrame, years: Years | None, sort_by: Sequence[str] = ()
    ) -> DataFrame:
        write_yearly_csv(df, self.path, years, sort_by)
        return self.read(years)

    def read(self, years: Years | None) -> DataFrame:
        return read_yearly_csv(self.spark, self.path, years, self.schema)


@dataclass(frozen=True)
class PersonOutput(YearlyOutput):
    """A yearly output keyed by label. Set ``buckets`` to also store a bucketed copy for joins."""

    buckets: int | None = None

    def write(
        self, df: DataFrame, years: Years | None, sort_by: Sequence[str] = ()
    ) -> DataFrame:
        if not self.buckets:
            return super().write(df, years, sort_by)
        # The buckets are already well-sized partitions, so the CSV write needs no extra shuffle.
        return super().write(self._bucketed().write(df, years), years, ["label"])

    def read_for_joining(self, years: Years) -> DataFrame:
        """Return the same rows as ``read``, using the bucketed copy if it covers all ``years``."""
        if self.buckets and self._bucketed().has(years):
            return self._bucketed().read(years)
        return self.read(years)

    def _bucketed(self) -> BucketedTable:
        return BucketedTable(
            self.spark, f"{self.path}_buckets", self.schema, self.buckets
        )


@dataclass(frozen=True)
class NodeFiles:
    """One sorted gzip CSV file per year, with no income columns before ``FIRST_INCOME_YEAR``."""

    spark: SparkSession
    path: str
    start_year: int
    end_year: int

    def name(self, year: int) -> str:
        return f"nodes_start_{self.start_year}_end_{self.end_year}_year_{year}.csv.gz"

    def has(self, year: int) -> bool:
        return exists(self.spark, f"{self.path}/{self.name(year)}")

    def write(self, panel: DataFrame, num_people: int, years: Years) -> None:
        """Write or overwrite the files for ``years``. ``panel`` has ``num_people`` rows per year."""
        for with_income in (False, True):
            if batch_years := [
                year for year in years if (year >= FIRST_INCOME_YEAR) == with_income
            ]:
                nodes_df = filter_years(panel, batch_years).select(
                    "year", *node_columns(with_income)
                )
                filenames = {year: self.name(year) for year in batch_years}
                write_yearly_files(
                    repartition_by_id_range(nodes_df, num_people, batch_years),
                    self.path,
                    filenames,
                    ["id"],
                )

    def read(self, year: int) -> DataFrame:
        """Read one year's file, with ``record_no`` as the first column."""
        schema = node_schema(with_income=year >= FIRST_INCOME_YEAR)
        return read_csv_file(self.spark, f"{self.path}/{self.name(year)}", schema)


@dataclass(frozen=True)
class CodebookOutput:
    """One JSON codebook per year."""

    spark: SparkSession
    path: str

    def write(self, df: DataFrame, years: Years | None) -> DataFrame:
        write_codebook(df, self.path, years, VARIABLES)
        return self.read(years)

    def read(self, years: Years | None) -> DataFrame:
        return read_codebook(self.spark, self.path, years, VARIABLES)


class Workspace:
    """A working directory. Outputs with person ids are named after the id mapping's year range."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        start_year: int = START_YEAR,
        end_year: int = END_YEAR,
    ):
        self.spark = spark
        self.folder = folder
        self._span = span = f"{start_year}_{end_year}"
        stages = f"{folder}/stages"
        self._settings = f"{folder}/buckets.json"
        is_bucketed = exists(spark, self._settings)
        self.buckets = buckets = (
            int(read_text(spark, self._settings)) if is_bucketed else None
        )
        self.mapping = Output(spark, f"{folder}/mapping_{span}", MAPPING_SCHEMA)
        self.base = PersonOutput(spark, f"{stages}/base_{span}", BASE_SCHEMA, buckets)
        self.income = PersonOutput(
            spark, f"{stages}/income_{span}", INCOME_SCHEMA, buckets
        )
        self.education = PersonOutput(
            spark, f"{stages}/education", EDUCATION_SCHEMA, buckets
        )
        self.locations = YearlyOutput(spark, f"{stages}/locations", LOCATION_SCHEMA)
        self.homes = PersonOutput(spark, f"{stages}/homes", HOME_SCHEMA, buckets)
        self.neighbourhoods = YearlyOutput(
            spark, f"{stages}/neighbourhoods", NEIGHBOURHOOD_SCHEMA
        )
        self.municipalities = YearlyOutput(
            spark, f"{stages}/municipalities", MUNICIPALITY_SCHEMA
        )
        self.codebook = CodebookOutput(spark, f"{folder}/codebook")
        self.panel = YearlyOutput(spark, f"{folder}/panel_{span}", node_schema())
        self.node_files = NodeFiles(
            spark, f"{folder}/yearly_node_files", start_year, end_year
        )

    def keep_buckets(self, buckets: int) -> None:
        """Save the bucket count that later jobs use for person tables. It can't change once set."""
        if buckets < 1 or self.buckets not in (None, buckets):
            raise ValueError(
                f"{self.folder} can't have {buckets} buckets; it has {self.buckets}"
            )
        if not self.buckets:
            publish_text(self.spark, self._settings, json.dumps(buckets))

    def nodes(self, year: int) -> Output:
        """Return the combine job's output for ``year``. Pre-income years omit income columns."""
        schema = node_schema(with_income=year >= FIRST_INCOME_YEAR)
        return Output(
            self.spark, f"{self.folder}/nodes_{self._span}_year_{year}", schema
        )

    def report(self, name: str, rows: DataFrame | list[dict]) -> list[dict]:
        """Log a small summary table and write it to ``reports/<name>.json``."""
        if isinstance(rows, DataFrame):
            rows = [row.asDict() for row in sorted(rows.collect())]
        log.info("%s:\n%s", name, "\n".join(json.dumps(row) for row in rows))
        write_text(
            self.spark, f"{self.folder}/reports/{name}.json", json.dumps(rows, indent=1)
        )
        return rows

    def report_years(
        self, name: str, rows: DataFrame | list[dict], years: Years | None
    ) -> list[dict]:
        """Write a report to ``reports/<name>/<year>.json``, leaving other years unchanged."""
        if isinstance(rows, DataFrame):
            rows = [row.asDict() for row in sorted(rows.collect())]
        for year in years or sorted({row["year"] for row in rows}):
            self.report(f"{name}/{year}", [row for row in rows if row["year"] == year])
        return rows

    def read_report(self, name: str, year: int) -> list[dict]:
        return json.loads(
            read_text(self.spark, f"{self.folder}/reports/{name}/{year}.json")
        )


def resolve_work_dir(spark: SparkSession, folder: str | None) -> str:
    """Return ``folder`` if given, or a new temporary directory scoped to the application."""
    return folder or ScratchFolder(spark, "work").path
