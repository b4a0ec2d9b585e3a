"""Point-in-interval range joins, implemented as an equi-join on bins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.numbers import count_below
from rollbook.operators.joins import skew_join

BINS = 1_024


def range_join(
    intervals: DataFrame,
    points: DataFrame,
    start_col: str,
    end_col: str,
    point_col: str,
    by: Sequence[str] = (),
    bins: int = BINS,
) -> DataFrame:
    """Join intervals to points on ``by`` where ``start_col <= point_col <= end_col``.

    The three columns must have the same orderable type. Nulls never match. ``points`` is scanned
    twice.
    """
    candidates = join_candidate_pairs(
        intervals, points, start_col, end_col, point_col, by, bins
    )
    return candidates.filter(F.col(point_col).between(F.col(start_col), F.col(end_col)))


def join_candidate_pairs(
    intervals: DataFrame,
    points: DataFrame,
    start_col: str,
    end_col: str,
    point_col: str,
    by: Sequence[str] = (),
    bins: int = BINS,
) -> DataFrame:
    """Pair each interval with the points in the bins it overlaps, as ``range_join`` candidates.

    Bin boundaries are sampled from the point values, so bins are roughly balanced and non-empty
    regardless of the point distribution or open-ended intervals. False positives occur only in an
    interval's first and last bin, so the cost scales with the number of matches.
    """
    values = points.select(point_col).dropna().distinct()
    splits = sorted(
        value
        for (value,) in values.orderBy(F.xxhash64(point_col)).limit(bins).collect()
    )
    bounds = F.lit(splits).cast(
        f"array<{points.schema[point_col].dataType.simpleString()}>"
    )
    first_bin, last_bin, point_bin = (
        count_below("_bounds", c, bins) for c in (start_col, end_col, point_col)
    )
    binned_intervals = intervals.filter(f"{start_col} <= {end_col}").withColumn(
        "_bounds", bounds
    )
    binned_intervals = binned_intervals.select(
        *intervals.columns, F.explode(F.sequence(first_bin, last_bin)).alias("_bin")
    )
    binned_points = points.withColumn("_bounds", bounds).select(
        *points.columns, point_bin.alias("_bin")
    )
    return skew_join(binned_intervals, binned_points, [*by, "_bin"]).drop("_bin")
