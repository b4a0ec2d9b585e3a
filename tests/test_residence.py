"""Tests for point-in-time residence lookups against brute-force checks. All data is synthetic."""

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from rollbook import cli
from rollbook.analysis.residence import home_snapshots, get_residences_at_events
from rollbook.operators import stabbing
from rollbook.operators.ranges import join_candidate_pairs, range_join
from rollbook.operators.schema import create_inline_table
from rollbook.operators.stabbing import max_over_containing_intervals
from rollbook.operators.temporal import calendar_days, spells_on
from rollbook.plain_sql import statement
from rollbook.plans.study import Study
from tests.support import assert_matches_sql, query, rows


@pytest.mark.parametrize("bins", [1, 7, 1_024])
def test_range_join_returns_each_match_once_for_arbitrary_strings(spark, bins):
    rng = random.Random(bins)

    def random_date_string() -> str | None:
        day = f"20{rng.randrange(10, 14)}{rng.randrange(14):02d}01"
        return rng.choice(
            [day] * 12 + [None, "", "--------", "2012", "99999999", "é", "😀", "￮"]
        )

    intervals = [
        (n % 3, n, random_date_string(), random_date_string()) for n in range(300)
    ]
    points = [(n % 2, n, random_date_string()) for n in range(200)]
    joined_df = range_join(
        create_inline_table(
            spark, intervals, "key int, interval int, low string, high string"
        ),
        create_inline_table(spark, points, "key int, point int, at string"),
        "low",
        "high",
        "at",
        by=["key"],
        bins=bins,
    )
    assert rows(joined_df, "interval", "point") == [
        (interval_id, point_id)
        for interval_key, interval_id, low, high in intervals
        for point_key, point_id, value in points
        if interval_key == point_key
        and None not in (low, high, value)
        and low <= value <= high
    ]


def test_daily_snapshot_candidate_count_is_close_to_output_size(spark):
    """Join month-long spells and some late-starting, open-ended ones to every day of 15 years."""
    start_expr = "date_add(DATE '2009-01-01', int(IF(id % 10 = 0, 5450, id)))"
    spells_df = spark.range(5_000).selectExpr(
        f"date_format({start_expr}, 'yyyyMMdd') AS valid_from",
        f"IF(id % 10 = 0, '88881231', date_format({start_expr} + 27, 'yyyyMMdd')) AS valid_to",
    )
    days_df = calendar_days(spark, date(2009, 1, 1), date(2023, 12, 31), "1 day")
    snapshots_df = spells_on(spells_df, days_df)
    assert (
        "NestedLoop" not in snapshots_df._jdf.queryExecution().executedPlan().toString()
    )
    assert snapshots_df.count() == 5_000 * 28
    assert (
        join_candidate_pairs(
            spells_df, days_df, "valid_from", "valid_to", "day"
        ).count()
        < 5_000 * 28 * 1.5
    )
    assert spells_on(spells_df, days_df.limit(0)).isEmpty()


def test_daily_snapshots_match_yearly_snapshots_on_january_1(spark, awkward_data):
    daily_df = home_snapshots(spark, awkward_data, [2012, 2015], "1 day").filter(
        "day LIKE '%0101'"
    )
    columns = "label, object_type, object_id, gemeente_code, buurt_code"
    yearly_sql = f"SELECT year || '0101', {columns} FROM home_locations WHERE year IN (2012, 2015)"
    assert rows(daily_df, "day", *columns.split(", ")) == sorted(
        query(awkward_data, yearly_sql)
    )


def test_residence_lookup_accepts_any_table_of_labels_and_dates(spark, population):
    study = Study(spark, population)
    day = date(2015, 1, 1)
    events = [(40, date(2014, 12, 31)), (40, day), (40, day), (70, day), (70, None)]
    events += [(10, date(2030, 1, 1)), (90, date(2014, 1, 1)), (None, day)]
    events_df = create_inline_table(spark, events, "label bigint, hired date")
    assert rows(
        get_residences_at_events(
            study.spells, study.object_areas, events_df, "hired", study.years
        )
    ) == [
        (None, "20150101", "none", None, None, None, None, None),
        (10, "20300101", "covering", 0, "B", "A1", None, None),
        (40, "20141231", "covering", 3, "B", "A1", "GM0363", "BU03630102"),
        (40, "20150101", "covering", 4, "B", "A2", "GM0014", "BU00140003"),
        (70, "20150101", "earlier", 7, "B", "A2", "GM0014", "BU00140003"),
        (90, "20140101", "none", None, None, None, None, None),
    ]


def test_max_over_containing_intervals_matches_brute_force(spark, many_partitions):
    rng = random.Random(8)

    def random_key() -> int | None:
        return rng.choice([None, 0, 0, 0, rng.randrange(1, 60), rng.randrange(1, 60)])

    def maybe_null(value: int) -> int | None:
        return None if rng.random() < 0.03 else value

    starts = [rng.randrange(400) for _ in range(600)]
    lengths = [int(2 ** rng.uniform(0, 8)) - 2 for _ in starts]
    # Shorter intervals score higher, so every block level supplies the maximum for some point.
    intervals = [
        (random_key(), low, low + length, -length)
        for low, length in zip(starts, lengths)
    ]
    intervals += [(random_key(), None, n, -900 - n) for n in range(0, 400, 20)]
    intervals += [
        (random_key(), n, None, n - 1300) for n in range(0, 400, 20)
    ] + intervals[:20]
    points = [(random_key(), maybe_null(rng.randrange(-20, 680))) for _ in range(500)]
    scores_by_point = {
        (point_key, value): [
            score
            for interval_key, low, high, score in intervals
            if point_key == interval_key
            and (low is None or low <= value)
            and (high is None or value <= high)
        ]
        for point_key, value in points
        if None not in (point_key, value)
    }
    # The column names deliberately collide with those the operator uses internally.
    intervals_df = create_inline_table(
        spark, intervals, "level int, high int, low int, place int"
    )
    points_df = create_inline_table(spark, points, "level int, block int")
    result_df = max_over_containing_intervals(
        intervals_df, points_df, "high", "low", "block", "place", ["level"]
    )
    assert result_df.columns == ["level", "block", "place"]
    assert rows(result_df) == sorted(
        (*point, max(scores)) for point, scores in scores_by_point.items() if scores
    )


def test_nested_intervals_on_single_key_avoid_join_explosion(spark, monkeypatch):
    """Enumerating all interval-point matches would produce 2.5 billion rows."""
    size = 50_000
    materialized_dfs = {}
    original_materialize = stabbing.materialize

    def spy_materialize(df, purpose):
        materialized_dfs[purpose] = original_materialize(df, purpose)
        return materialized_dfs[purpose]

    monkeypatch.setattr(stabbing, "materialize", spy_materialize)
    intervals_df = spark.range(size).selectExpr(
        "1 AS key", "-id AS low", "id AS high", "-id AS merit"
    )
    points_df = spark.range(1 - size, size).selectExpr("1 AS key", "id AS at")
    result_df = max_over_containing_intervals(
        intervals_df, points_df, "low", "high", "at", "merit", ["key"]
    )
    assert rows(result_df.groupBy(result_df.merit == -F.abs("at")).count()) == [
        (True, 2 * size - 1)
    ]
    assert materialized_dfs["blocks"].count() < 4 * size


def test_event_homes_command_writes_residences_for_events(
    spark, awkward_data, tmp_path
):
    command = ["event-homes", "--data-dir", awkward_data, "--output-dir", str(tmp_path)]
    command += [
        "--events",
        f"{awkward_data}/deaths.parquet",
        "--day-column",
        "death_date",
    ]
    cli.main(command)
    output_df = spark.read.parquet(f"{tmp_path}/event_homes")
    assert_matches_sql(output_df, awkward_data, statement("residence_at_death"))
    with pytest.raises(FileExistsError):
        cli.main(command)


def test_reversed_spell_has_earlier_status_only_after_both_dates(spark, population):
    study = Study(spark, population)
    spell_df = study.spells.filter("row_no = 0").withColumns(
        {"valid_from": F.lit("20150301"), "valid_to": F.lit("20150101")}
    )
    events = [
        (10, day)
        for day in ("20150101", "20150201", "20150301", "20150301 ", "20150302")
    ]
    events_df = create_inline_table(spark, events, "label bigint, day string")
    residences_df = get_residences_at_events(
        spell_df, study.object_areas, events_df, "day", study.years
    )
    assert [status for _, status in rows(residences_df, "day", "status")] == [
        "none"
    ] * 3 + ["earlier"] * 2
