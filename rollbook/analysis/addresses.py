"""Address history analysis: home locations, episodes, gaps, occupancy and co-residence."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.operators.ranking import add_preceding_max
from rollbook.operators.temporal import merge_intervals, overlapping_pairs
from rollbook.plans.study import Study
from rollbook.quality.validation import filter_valid_spells
from rollbook.sources.registers import ADDRESS, read_register
from rollbook.years import STUDY_YEARS, Years

# Last date covered by the address register, used as the end date for open spells.
REGISTER_END = date(2024, 12, 31)


def home_locations(
    spark: SparkSession, data_dir: str, years: Years = STUDY_YEARS
) -> DataFrame:
    """Return one address per person and year, as of 1 January, with its area codes."""
    return Study(spark, data_dir, years).homes


def spells_with_date_ranges(spells: DataFrame, until: date = REGISTER_END) -> DataFrame:
    """Return valid spells with ``first_day`` and ``last_day``, ending open spells at ``until``."""
    return filter_valid_spells(spells).selectExpr(
        "*",
        "start_date AS first_day",
        f"IF(is_open, greatest(start_date, DATE '{until}'), end_date) AS last_day",
    )


def spell_overlaps_and_gaps(
    spark: SparkSession, data_dir: str, until: date = REGISTER_END
) -> DataFrame:
    """Find spells that overlap an earlier spell or follow a gap in a person's address history."""
    spells = spells_with_date_ranges(
        read_register(spark, data_dir, "address_spells"), until
    )
    with_coverage = add_preceding_max(
        spells.select("row_no", "label", "start_date", "last_day"),
        "last_day",
        order_by=["start_date", "row_no"],
        by=["label"],
        name="covered_to",
    )
    return with_coverage.filter("datediff(start_date, covered_to) <> 1").selectExpr(
        "row_no",
        "label",
        "start_date",
        "covered_to",
        "IF(start_date <= covered_to, 'overlap', 'gap') AS kind",
        """IF(start_date <= covered_to,
              datediff(least(last_day, covered_to), start_date) + 1,
              datediff(start_date, covered_to) - 1) AS days""",
    )


def merge_episodes(spells: DataFrame) -> DataFrame:
    """Merge spells into contiguous episodes per person and address."""
    with_counts = spells.selectExpr(
        "*", "1L AS spells", "bigint(is_open) AS open_spells"
    )
    return merge_intervals(
        with_counts, ["label", *ADDRESS], sums=["spells", "open_spells"]
    ).selectExpr(
        "label",
        *ADDRESS,
        "first_day",
        "last_day",
        "datediff(last_day, first_day) + 1 AS days",
        "spells",
        "open_spells > 0 AS is_open",
    )


def residence_episodes(
    spark: SparkSession, data_dir: str, until: date = REGISTER_END
) -> DataFrame:
    """Merge the register's duplicate, overlapping and adjacent spells into residence episodes."""
    return merge_episodes(
        spells_with_date_ranges(read_register(spark, data_dir, "address_spells"), until)
    )


def address_peak_occupancy(
    spark: SparkSession, data_dir: str, until: date = REGISTER_END
) -> DataFrame:
    """Compute peak occupancy per address, which helps identify institutions and postal addresses.

    Arrivals and departures are pre-aggregated to a daily net change, so the running total's window
    partition has at most one row per day, even for the largest address.
    """
    episode_number = F.row_number().over(
        Window.partitionBy("label", *ADDRESS).orderBy("first_day")
    )
    events_sql = (
        "stack(2, first_day, 1, newcomer, days, date_add(last_day, 1), -1, 0, 0)"
    )
    return (
        residence_episodes(spark, data_dir, until)
        .withColumn("newcomer", (episode_number == 1).cast("int"))
        .selectExpr(*ADDRESS, f"{events_sql} AS (day, change, newcomers, days)")
        .groupBy(*ADDRESS, "day")
        .agg(*[F.expr(f"sum({c}) AS {c}") for c in ("change", "newcomers", "days")])
        .withColumn(
            "present", F.sum("change").over(Window.partitionBy(*ADDRESS).orderBy("day"))
        )
        .groupBy(*ADDRESS)
        .agg(
            F.expr("sum(newcomers) AS people"),
            F.expr("sum(days) AS person_days"),
            F.expr("max(present) AS peak_people"),
            F.expr("min_by(day, struct(-present, day)) AS peak_date"),
        )
    )


def co_residence_pairs(
    spark: SparkSession, data_dir: str, until: date = REGISTER_END
) -> DataFrame:
    """Count the days each pair of people lived together, excluding postal registrations."""
    spells = read_register(spark, data_dir, "address_spells").filter(
        "address_role = 'W'"
    )
    episodes = merge_intervals(
        spells_with_date_ranges(spells, until), ["label", *ADDRESS]
    )
    overlaps = overlapping_pairs(episodes, ADDRESS, "label")
    merged_overlaps = merge_intervals(overlaps, ["label_a", "label_b"])
    return merged_overlaps.groupBy("label_a", "label_b").agg(
        F.expr("int(sum(datediff(last_day, first_day) + 1)) AS shared_days"),
        F.expr("min(first_day) AS first_day"),
        F.expr("max(last_day) AS last_day"),
    )
