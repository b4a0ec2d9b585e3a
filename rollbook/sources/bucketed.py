"""Hash-bucketed yearly person tables that Spark can join to each other without a shuffle.

Spark only uses bucketing for tables registered in a catalog. Only the data files are persisted,
so each session that needs a table registers it again as an external table. The in-memory catalog
is sufficient.
"""

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rollbook.sources.files import list_names, qualify_path
from rollbook.years import Years, filter_years

_KEYS = ("year", "label")
# A column can't be both a partition column and a bucket column, so partition by a copy of year.
_PARTITION_COLUMN = "file_year"


@dataclass(frozen=True)
class BucketedTable:
    """A table of ``year`` plus the ``schema`` columns, in one Parquet file per year and bucket."""

    spark: SparkSession
    path: str
    schema: str
    buckets: int

    def write(self, df: DataFrame, years: Years | None) -> DataFrame:
        """Overwrite ``years`` (or the years in ``df`` if None) and return the written data."""
        table_name = self._declare()
        observation = Observation()
        output_df = filter_years(df, years).withColumn(_PARTITION_COLUMN, F.col("year"))
        output_df = output_df.select(*self.spark.table(table_name).columns).repartition(
            self.buckets, *_KEYS
        )
        output_df.observe(
            observation, F.expr("collect_set(year) AS years")
        ).write.insertInto(table_name, True)
        for year in set(years or ()) - set(observation.get["years"]):
            self.spark.sql(
                f"INSERT OVERWRITE {table_name} PARTITION ({_PARTITION_COLUMN} = {year}) SELECT * FROM {{none}}",
                none=output_df.drop(_PARTITION_COLUMN).limit(0),
            )
        return self.read(observation.get["years"])

    def has(self, years: Years) -> bool:
        return {f"{_PARTITION_COLUMN}={year}" for year in years} <= set(
            list_names(self.spark, self.path)
        )

    def read(self, years: Years) -> DataFrame:
        table_name = self._declare()
        if years:
            partition_specs = " ".join(
                f"PARTITION ({_PARTITION_COLUMN} = {year})" for year in years
            )
            self.spark.sql(
                f"ALTER TABLE {table_name} ADD IF NOT EXISTS {partition_specs}"
            )
        return (
            self.spark.table(table_name)
            .filter(F.col(_PARTITION_COLUMN).isin(list(years)))
            .drop(_PARTITION_COLUMN)
        )

    def _declare(self) -> str:
        location = qualify_path(self.spark, self.path)
        table_hash = hashlib.sha256(
            repr((location, self.schema, self.buckets)).encode()
        )
        table_name = f"rollbook_{table_hash.hexdigest()[:24]}"
        keys = ", ".join(_KEYS)
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {table_name} (year int, {self.schema}, {_PARTITION_COLUMN} int)
            USING parquet OPTIONS (partitionOverwriteMode 'dynamic')
            PARTITIONED BY ({_PARTITION_COLUMN})
            CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {self.buckets} BUCKETS
            LOCATION '{escaped_location}'""")
        return table_name
