"""Helpers for building cross-tabulations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COUNTRY = "country"


def count_by(
    df: DataFrame, group_columns: Sequence[str], count_column: str = "people"
) -> DataFrame:
    return df.groupBy(*group_columns).agg(F.expr(f"count(*) AS {count_column}"))


def share_within(value_column: str, *group_columns: str) -> Column:
    """Return a value's share of its group total. Use on aggregated data, not person-level data."""
    return F.col(value_column) / F.sum(value_column).over(
        Window.partitionBy(*group_columns)
    )


def expand_to_country_and_municipality(df: DataFrame) -> DataFrame:
    """Explode into national and municipal rows, replacing ``gemeente_code`` with ``area_code``."""
    area_code_sql = f"explode(array('{COUNTRY}', gemeente_code)) AS area_code"
    return df.selectExpr("* EXCEPT (gemeente_code)", area_code_sql).filter(
        "area_code IS NOT NULL"
    )


def with_lagged_columns(
    df: DataFrame, person_key: str, columns: Sequence[str], years_back: int = 1
) -> DataFrame:
    """Add ``earlier_<column>`` values lagged by ``years_back`` years, dropping unmatched rows.

    The input has one row per person and year, so window partitions are small. The window needs
    one shuffle, whereas a self-join would need two.
    """
    lag_window = (
        Window.partitionBy(person_key)
        .orderBy("year")
        .rangeBetween(-years_back, -years_back)
    )
    return (
        df.withColumn("_then", F.first(F.struct(*columns)).over(lag_window))
        .filter("_then IS NOT NULL")
        .selectExpr("* EXCEPT (_then)", *[f"_then.{c} AS earlier_{c}" for c in columns])
    )
