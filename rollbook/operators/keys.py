"""Deduplication by key and data quality statistics for keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the latest row for each key, ordered by ``order_by``.

    Uses an aggregate instead of a window, so hot keys are partially aggregated before the
    shuffle. If set, ``count_as`` names an extra column with the key's input row count.
    """
    value_cols = [column for column in df.columns if column not in keys]
    latest_expr = f"max_by(struct({', '.join(value_cols)}), struct({', '.join(order_by)})) AS _last"
    count_cols = [count_as] if count_as else []
    return (
        df.groupBy(*keys)
        .agg(
            F.expr(latest_expr), *[F.expr(f"count(*) AS {name}") for name in count_cols]
        )
        .selectExpr(
            *[c if c in keys else f"_last.{c} AS {c}" for c in df.columns], *count_cols
        )
    )


def get_rows_to_upsert(
    incoming: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return the latest incoming row for each key that is missing or older in ``existing``."""
    version = f"struct({', '.join(order_by)})"
    return (
        get_latest_per_key(incoming, keys, order_by)
        .join(existing.selectExpr(*keys, f"{version} AS _stored"), list(keys), "left")
        .filter(f"_stored IS NULL OR {version} > _stored")
        .drop("_stored")
    )


def get_rows_to_insert(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one incoming row for each key missing from ``existing``. Assumes non-null keys."""
    return incoming.dropDuplicates(list(keys)).join(existing, list(keys), "left_anti")


def drop_leading_row(df: DataFrame, order_by: str) -> DataFrame:
    """Drop the first row by a unique column, for files that repeat their header as data."""
    return df.filter(F.col(order_by) > df.agg(F.min(order_by)).scalar())


def key_stats(df: DataFrame, key: str, by: Sequence[str] = ()) -> DataFrame:
    """Count rows, distinct and duplicate keys, and find the most frequent key (lowest if tied)."""
    key_counts = df.filter(f"{key} IS NOT NULL").groupBy(*by, key).count()
    return key_counts.groupBy(*by).agg(
        F.expr("sum(count) AS row_count"),
        F.expr("count(*) AS distinct_keys"),
        F.expr("count_if(count > 1) AS repeated_keys"),
        F.expr("max(count) AS max_rows"),
        F.expr(f"min_by({key}, struct(-count, {key})) AS top_key"),
    )


def non_null_counts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``total_rows`` and non-null ``filled_rows`` per group and ``column_name`` in one pass."""
    map_entries = ", ".join(
        f"'{column}', count({column})" for column in df.columns if column not in by
    )
    return (
        df.groupBy(*by)
        .agg(F.expr("count(*) AS total_rows"), F.expr(f"map({map_entries}) AS filled"))
        .selectExpr(*by, "total_rows", "explode(filled) AS (column_name, filled_rows)")
        .select(*by, "column_name", "total_rows", "filled_rows")
    )
