"""Temporal operators for spells (validity intervals) and events."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.operators.joins import join_group_aggregates
from rollbook.operators.ranges import range_join
from rollbook.sources.scratch import materialize
from rollbook.years import year_bitmask_sql

# Target number of intervals per salt bucket. The number of buckets per join key is capped at a
# level that still saturates a large cluster.
_SALT_BUCKET_SIZE = 2_000
_MAX_SALT_BUCKETS = 1_024


def spells_at(spells: DataFrame, days: Mapping[int, str]) -> DataFrame:
    """Return a row per spell and ``year`` whose ``day`` is between ``valid_from`` and ``valid_to``.

    Bounds are inclusive and compared as yyyyMMdd strings, so open-ended spells need no special
    case. Each spell is checked against every year without a join; for many days, use ``spells_on``.
    """
    in_range = (
        f"valid_from <= '{max(days.values())}' AND valid_to >= '{min(days.values())}'"
    )
    return _explode_days(spells.filter(in_range), days).filter(
        "day BETWEEN valid_from AND valid_to"
    )


def spells_on(spells: DataFrame, days: DataFrame) -> DataFrame:
    """Range-join each spell to the rows of ``days`` whose ``day`` it covers, as in ``spells_at``.

    ``days`` can be arbitrarily large: the cost scales with the number of output rows.
    """
    return range_join(spells, days, "valid_from", "valid_to", "day")


def calendar_days(
    spark: SparkSession, start: date, end: date, interval: str
) -> DataFrame:
    """Generate yyyyMMdd ``day`` strings from ``start`` to ``end``, in steps such as "1 day"."""
    days = F.sequence(F.lit(start), F.lit(end), F.expr(f"INTERVAL '{interval}'"))
    calendar = spark.range(1, numPartitions=1).select(F.explode(days).alias("day"))
    return calendar.select(F.date_format("day", "yyyyMMdd").alias("day"))


def covered_years(days: Mapping[int, str]) -> str:
    """Build SQL for a bitmask of the years ``spells_at`` would return, without exploding rows."""
    predicate = "valid_from <= '{0}' AND valid_to >= '{0}'"
    return year_bitmask_sql({year: predicate.format(day) for year, day in days.items()})


def events_until(
    events: DataFrame, date_col: str, days: Mapping[int, str]
) -> DataFrame:
    """Return a row per event and ``year`` whose ``day`` (yyyyMMdd) is on or after the event."""
    filtered_events = events.filter(f"{date_col} <= '{max(days.values())}'")
    return _explode_days(filtered_events, days).filter(f"{date_col} <= day")


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], sums: Sequence[str] = ()
) -> DataFrame:
    """Merge each key's overlapping and adjacent intervals (``first_day`` to ``last_day``).

    The columns in ``sums`` are summed per merged interval. Intervals are pre-aggregated by start
    day, so window size is bounded by the number of calendar days however many rows a key has.
    """
    aggs = [
        F.expr("max(last_day) AS last_day"),
        *[F.expr(f"sum({c}) AS {c}") for c in sums],
    ]
    window = Window.partitionBy(*keys).orderBy("first_day")
    prev_max_end = F.max("last_day").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_run_start = F.coalesce(F.datediff("first_day", prev_max_end) > 1, F.lit(True))
    return (
        intervals.groupBy(*keys, "first_day")
        .agg(*aggs)
        .withColumn("_run_start", F.when(is_run_start, F.col("first_day")))
        .withColumn("first_day", F.max("_run_start").over(window))
        .groupBy(*keys, "first_day")
        .agg(*aggs)
    )


def overlapping_pairs(
    intervals: DataFrame,
    keys: Sequence[str],
    id_col: str,
    bucket_size: int = _SALT_BUCKET_SIZE,
) -> DataFrame:
    """Return the periods in which the intervals of two members with the same ``keys`` overlap.

    The result has ``<id_col>_a`` < ``<id_col>_b``, ``first_day`` and ``last_day``. Two intervals
    overlap if and only if one starts within the other, so time is binned by the key's mean interval
    length and each start is joined only to intervals that touch its bin. The cost scales with the
    number of overlaps rather than quadratically with the number of members. Hot keys are salted.
    """
    with_stats = join_group_aggregates(
        materialize(
            intervals.select(*keys, id_col, "first_day", "last_day"), "intervals"
        ),
        keys,
        F.expr("ceil(avg(datediff(last_day, first_day) + 1)) AS slot_days"),
        F.expr(
            f"int(least(ceil(count(*) / {bucket_size}), {_MAX_SALT_BUCKETS})) AS lanes"
        ),
    )
    first_bin, last_bin = (
        f"unix_date({day}) div slot_days" for day in ("first_day", "last_day")
    )
    interval = f"struct(first_day, {id_col} AS member, last_day)"
    start_bins = with_stats.selectExpr(
        *keys,
        f"{first_bin} AS slot",
        f"pmod(hash({id_col}), lanes) AS lane",
        f"{interval} AS b",
    )
    covered_bins = with_stats.selectExpr(
        "*", f"explode(sequence({first_bin}, {last_bin})) AS slot"
    ).selectExpr(
        *keys, "slot", "explode(sequence(0, lanes - 1)) AS lane", f"{interval} AS a"
    )
    return (
        covered_bins.join(start_bins, [*keys, "slot", "lane"])
        .filter("a < b AND b.first_day <= a.last_day AND a.member <> b.member")
        .selectExpr(
            f"least(a.member, b.member) AS {id_col}_a",
            f"greatest(a.member, b.member) AS {id_col}_b",
            "b.first_day AS first_day",
            "least(a.last_day, b.last_day) AS last_day",
        )
    )


def _explode_days(df: DataFrame, days: Mapping[int, str]) -> DataFrame:
    calendar_sql = ", ".join(f"struct({year}, '{day}')" for year, day in days.items())
    return df.selectExpr(f"inline(array({calendar_sql})) AS (year, day)", "*")
