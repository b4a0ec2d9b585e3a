"""Stabbing-max queries: find the top interval containing each point without enumerating matches.

Many overlapping intervals and many points under one key produce a quadratic number of matches. To
avoid this, the key's values are ranked and used as the leaves of a segment tree (Bentley, 1977).
Each interval decomposes into a few tree blocks, each block keeps only its maximum, and each point
looks up its ancestor blocks. Every step is an aggregation or a many-to-one join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.joins import skew_join
from rollbook.operators.ranking import number_rows
from rollbook.sources.scratch import materialize


def max_over_containing_intervals(
    intervals: DataFrame,
    points: DataFrame,
    low: str,
    high: str,
    at: str,
    score_col: str,
    by: Sequence[str],
) -> DataFrame:
    """For each distinct ``by`` and ``at`` in ``points``, return the maximum ``score_col`` over
    intervals with the same ``by`` and ``low <= at <= high``. Unmatched points are omitted.

    ``low``, ``high`` and ``at`` share any orderable type; a null bound is unbounded. Null keys and
    points never match. ``score_col`` may be a struct, to carry additional columns. The cost per row
    is at most logarithmic in the number of values for its key. ``points`` is scanned twice.
    """
    keys = [f"key{n}" for n in range(len(by))]
    points = points.select(*by, at).toDF(*keys, "value")
    points = points.filter(
        " AND ".join(f"{column} IS NOT NULL" for column in points.columns)
    )
    ranges = intervals.select(*by, low, high, score_col).toDF(
        *keys, "low", "high", "merit"
    )
    ranges = materialize(_clip_intervals(ranges, points, keys), "spans")
    coordinates = _compress_coordinates(ranges, points, keys)
    for bound_col, rank_col in (("low", "first"), ("high", "last")):
        bound_ranks = coordinates.selectExpr(
            *keys, f"value AS {bound_col}", f"place AS {rank_col}"
        )
        ranges = skew_join(ranges, bound_ranks, [*keys, bound_col])
    blocks = materialize(_max_per_block(ranges, keys), "blocks")
    levels = blocks.groupBy(*keys).agg(F.expr("collect_set(level) AS levels"))
    return (
        skew_join(coordinates.filter("is_point"), levels, keys)
        .selectExpr(*keys, "value", "place", "explode(levels) AS level")
        .withColumn("block", F.expr("place >> level"))
        .transform(skew_join, blocks.drop(*keys), ["level", "block"])
        .groupBy(*keys, "value")
        .agg(F.max("merit"))
        .toDF(*by, at, score_col)
    )


def _clip_intervals(
    ranges: DataFrame, points: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Clip intervals to their key's point range. A single-point key keeps at most one interval."""
    extents = points.groupBy(*keys).agg(
        F.expr("min(value) AS bottom"), F.expr("max(value) AS top")
    )
    return (
        skew_join(ranges, extents, keys)
        .selectExpr(
            *keys, "greatest(low, bottom) AS low", "least(high, top) AS high", "merit"
        )
        .filter("low <= high")
        .groupBy(*keys, "low", "high")
        .agg(F.expr("max(merit) AS merit"))
    )


def _compress_coordinates(
    ranges: DataFrame, points: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Rank bounds and points globally, so a block within an interval belongs to only one key."""
    values = (
        ranges.selectExpr(
            *keys, "explode(array(low, high)) AS value", "false AS is_point"
        )
        .union(points.selectExpr("*", "true"))
        .groupBy(*keys, "value")
        .agg(F.expr("bool_or(is_point) AS is_point"))
    )
    return number_rows(values, [*keys, "value"], "place")


def _max_per_block(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Decompose intervals into maximal tree blocks and keep the highest ``merit`` per block. At
    each level, only an interval's two outermost blocks can have a parent that extends beyond it.
    """
    return (
        ranges.selectExpr(
            "*", "explode(sequence(0, length(bin(last - first + 1)) - 1)) AS level"
        )
        .selectExpr(
            "*", "((first - 1) >> level) + 1 AS start", "(last + 1) >> level AS stop"
        )
        .filter("start < stop")
        .selectExpr(
            "*", "stack(2, start, start % 2, stop - 1, stop % 2) AS (block, unpaired)"
        )
        .filter("unpaired = 1")
        .groupBy(*keys, "level", "block")
        .agg(F.expr("max(merit) AS merit"))
    )
