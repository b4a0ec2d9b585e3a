"""Exact distributed ranking that never moves a whole population into one task.

A window such as ``row_number() OVER (PARTITION BY year ...)`` sorts a whole year on one core.
These operators range-partition on the full sort key, so even a run of equal values is distributed.
Each partition is numbered independently, then offset by the sizes of the preceding partitions.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.operators.joins import skew_join
from rollbook.sources.scratch import Snapshot, snapshot

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_ROW_BITS = 33
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def number_rows(
    df: DataFrame, order_by: Sequence[str], name: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers from ``start``. ``order_by`` must uniquely identify each row."""
    partitioned = _snapshot_sorted_partitions(df, order_by)
    last_partition = partitioned.measures["last_range"] or 0
    # Only one count per partition is collected to the driver, regardless of data size.
    sizes = (
        dict(partitioned.table.groupBy("_range").count().collect())
        if last_partition
        else {}
    )
    offsets = accumulate(
        (sizes.get(partition, 0) for partition in range(last_partition)), initial=start
    )
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    return partitioned.table.selectExpr(
        "* EXCEPT (_range, _row)", f"{offset_expr} + _row AS {name}"
    )


def rank_first(
    df: DataFrame, value_col: str, tiebreak: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Add a 1-based ``rank`` by ascending ``value_col`` and the ``ranked`` row count, per group.

    Ties are broken by ``tiebreak``. Rows with a null value are kept, but not ranked or counted.
    """
    sorted_df = _snapshot_sorted_partitions(df, [*by, value_col, *tiebreak]).table
    group_window = f"PARTITION BY {', '.join(by)} ORDER BY _range"
    offsets = (
        sorted_df.groupBy(*by, "_range")
        .agg(F.expr(f"count({value_col}) AS size"), F.expr("max(_row) AS last_row"))
        .selectExpr(
            *by,
            "_range",
            f"sum(size) OVER ({group_window}) - last_row AS _offset",
            f"sum(size) OVER ({group_window} {_UNBOUNDED_FRAME}) AS ranked",
        )
    )
    rank_expr = f"IF({value_col} IS NULL, NULL, _row + _offset) AS rank"
    return skew_join(sorted_df, offsets, [*by, "_range"]).selectExpr(
        *df.columns, rank_expr, "ranked"
    )


def add_preceding_max(
    df: DataFrame, value_col: str, order_by: Sequence[str], by: Sequence[str], name: str
) -> DataFrame:
    """Add the maximum of ``value_col`` over the preceding rows in the same group."""
    sorted_df = _snapshot_sorted_partitions(df, [*by, *order_by]).table
    frame = (Window.unboundedPreceding, -1)
    preceding_partitions = Window.partitionBy(*by).orderBy("_range").rowsBetween(*frame)
    preceding_rows = (
        Window.partitionBy(*by, "_range").orderBy("_row").rowsBetween(*frame)
    )
    # Only groups that cross a partition boundary carry over a value: at most one row per partition.
    carryover = (
        sorted_df.groupBy(*by, "_range")
        .agg(F.max(value_col).alias("_highest"))
        .select(
            *by,
            "_range",
            F.max("_highest").over(preceding_partitions).alias("_carried"),
        )
        .filter("_carried IS NOT NULL")
    )
    return sorted_df.join(carryover, [*by, "_range"], "left").select(
        *df.columns,
        F.greatest(F.max(value_col).over(preceding_rows), "_carried").alias(name),
    )


def _snapshot_sorted_partitions(df: DataFrame, order_by: Sequence[str]) -> Snapshot:
    """Range-partition and sort, adding the partition id ``_range`` and local row index ``_row``.

    Range boundaries are sampled, so the result is materialized to keep them consistent for all readers.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered_df = sorted_df.selectExpr(
        "*",
        "spark_partition_id() AS _range",
        f"monotonically_increasing_id() & {2**_ROW_BITS - 1} AS _row",
    )
    return snapshot(numbered_df, "ranges", last_range="max(_range)")
