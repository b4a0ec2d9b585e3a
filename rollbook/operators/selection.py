"""Exact percentiles by histogram selection, without shuffling, sorting or copying the full input.

Only the keys at bucket boundaries are needed. A histogram identifies the bins that contain a
boundary and the number of rows preceding them. Those bins are subdivided until each is small
enough to sort, moving on to the next key column once all values in a bin are equal. Each row is
then assigned a bucket by searching its group's boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.numbers import count_below
from rollbook.operators.joins import skew_join
from rollbook.sources.scratch import materialize, snapshot

MAX_SORT_ROWS = 50_000

# Subdivisions per bin in each pass. The first pass is log-scaled, with this many per factor of e.
_HISTOGRAM_BINS = 1024


def percentile_bucket(
    df: DataFrame,
    value_col: str,
    tiebreak_cols: Sequence[str],
    by: Sequence[str],
    name: str,
    buckets: int = 100,
    sortable_rows: int = MAX_SORT_ROWS,
) -> DataFrame:
    """Split each group into equal-frequency buckets numbered from 1; null values get a null bucket.

    Unlike ``ntile``, this spreads the remainder over all buckets instead of the first ones. Ties
    are broken by ``tiebreak_cols``, which must be numeric and non-null. The key columns of ``df``
    are scanned several times, so materialize it first if it is expensive to compute.
    """
    boundaries = (
        find_bucket_boundaries(
            df, [value_col, *tiebreak_cols], by, buckets, sortable_rows
        )
        .groupBy(*by)
        .agg(F.expr("sort_array(collect_list(struct(bucket, key))) AS cuts"))
        .selectExpr(
            *by, "cuts.key AS _keys", "array_prepend(cuts.bucket, 1L) AS _buckets"
        )
    )
    key = f"struct({', '.join(_alias_key_columns([value_col, *tiebreak_cols]))})"
    bucket = F.get("_buckets", count_below("_keys", key, buckets, or_equal=True))
    return skew_join(df, materialize(boundaries, "cuts"), by, "left").select(
        *df.columns,
        F.when(F.isnotnull(value_col), F.coalesce(bucket, F.lit(1))).alias(name),
    )


def find_bucket_boundaries(
    df: DataFrame,
    order_by: Sequence[str],
    by: Sequence[str],
    buckets: int = 100,
    sortable_rows: int = MAX_SORT_ROWS,
) -> DataFrame:
    """Return the minimum ``key`` struct of each non-empty ``bucket`` after the first, per group.

    Rows with a null in the first ``order_by`` column are ignored. At most ``sortable_rows`` rows
    are sorted around each boundary.
    """
    keys = [f"key{n}" for n in range(len(order_by))]
    bucket_sql = f"greatest({{}}, 0) * {buckets} div total + 1".format
    rows = df.filter(f"{order_by[0]} IS NOT NULL").selectExpr(
        *by, *_alias_key_columns(order_by), "0L AS before", "bigint(NULL) AS total"
    )
    scaled_key = "signum(key0) * log1p(abs(double(key0)))"
    can_split = " OR ".join(f"min_{key} < max_{key}" for key in keys)
    while True:
        binned = rows.selectExpr(
            *by,
            *keys,
            "total",
            "before AS cell",
            f"rint({scaled_key} * {_HISTOGRAM_BINS}) AS slot",
        )
        has_boundary = f"{bucket_sql('before + size - 1')} > {bucket_sql('before - 1')}"
        boundary_bins = snapshot(
            _histogram(binned, keys, by).filter(has_boundary),
            "cells",
            crowded=f"count_if(size > {sortable_rows} AND ({can_split}))",
        )
        rows = skew_join(
            binned.drop("total"), boundary_bins.table, [*by, "cell", "slot"]
        )
        if not boundary_bins.measures["crowded"]:
            break
        scaled_key = f"CASE {' '.join(map(_relative_position_sql, keys))} ELSE 0 END"

    window = f"OVER (PARTITION BY {', '.join(by)}, before ORDER BY {', '.join(keys)})"
    return (
        rows.selectExpr(
            *by, *keys, "total", f"before + row_number() {window} - 1 AS position"
        )
        .filter(f"{bucket_sql('position')} > {bucket_sql('position - 1')}")
        .selectExpr(
            *by,
            f"{bucket_sql('position')} AS bucket",
            f"struct({', '.join(keys)}) AS key",
        )
    )


def _alias_key_columns(columns: Sequence[str]) -> list[str]:
    return [f"{column} AS key{n}" for n, column in enumerate(columns)]


def _histogram(binned: DataFrame, keys: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Compute each bin's row count (``size``), offset in its group (``before``) and key ranges."""
    key_ranges = [
        F.expr(f"{agg}({key}) AS {agg}_{key}") for key in keys for agg in ("min", "max")
    ]
    partition_sql = f"PARTITION BY {', '.join(by)}, cell"
    return (
        binned.groupBy(*by, "total", "cell", "slot")
        .agg(F.expr("count(*) AS size"), *key_ranges)
        .selectExpr(
            "* EXCEPT (total)",
            f"coalesce(total, sum(size) OVER ({partition_sql})) AS total",
            f"cell + sum(size) OVER ({partition_sql} ORDER BY slot) - size AS before",
        )
    )


def _relative_position_sql(key: str) -> str:
    """Build a WHEN clause scaling ``key`` to [0, 1]. Differences are exact unless they overflow."""
    exact = f"try_subtract({key}, min_{key}) / try_subtract(max_{key}, min_{key})"
    fallback = f"try_divide({key} / 2 - min_{key} / 2, max_{key} / 2 - min_{key} / 2)"
    return f"WHEN min_{key} < max_{key} THEN double(coalesce({exact}, {fallback}))"
