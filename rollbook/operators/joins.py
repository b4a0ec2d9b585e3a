"""Join helpers for data with skewed keys.

None of these force a broadcast. Spark broadcasts a side that is below its size threshold and
shuffles it otherwise, so the same plan works for a lookup of a hundred rows or a billion.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.session import task_count


def skew_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split a hot key in ``rows``.

    Spark only splits a skewed partition if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. Aggregating the lookup by the join key just before,
    or a ``groupBy`` on the key afterwards, silently disables this. Adding a hash of the key to the
    join keys gives the join its own partitioning without changing the result. The hash is reduced
    to a flag that is almost always false, so it takes no space in a compressed shuffle.
    """
    key_hash = f"hash({', '.join(on)}) = 0 AS _key_hash"
    return (
        rows.selectExpr("*", key_hash)
        .join(lookup.selectExpr("*", key_hash), [*on, "_key_hash"], how)
        .drop("_key_hash")
    )


def repartition_for_fan_out(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all tasks before an operation that multiplies the row count.

    Without an explicit count, Spark would coalesce the partitions based on their pre-fan-out size.
    """
    return df.repartition(task_count(df.sparkSession), *keys)


def join_attributes(
    spine: DataFrame, tables: Iterable[DataFrame], on: Sequence[str] = ("year", "label")
) -> DataFrame:
    """Left-join tables with one row per key to ``spine``, which is shuffled only once."""
    return reduce(lambda acc, df: acc.join(df, list(on), "left"), tables, spine)


def enrich_dimensions(df: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Left-join yearly dimension tables, given as a mapping from join key to table."""
    for join_key, dimension in dimensions.items():
        df = skew_join(df, dimension, ["year", join_key], "left")
    return df


def flag_membership(df: DataFrame, keys: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean column for whether each row's key is in ``keys``, which may have duplicates."""
    members = keys.distinct().withColumn(flag_col, F.lit(True))
    return skew_join(df, members, keys.columns, "left").fillna({flag_col: False})


def join_group_aggregates(
    df: DataFrame, group_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Join group-level aggregates back to each row.

    A window function would give the same result, but would process each group in a single task.
    """
    return skew_join(df, df.groupBy(*group_cols).agg(*aggregates), group_cols)
