"""Point-in-time residence lookups, for shared snapshot dates or per-person event dates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.codes import area_code
from rollbook.functions.dates import year_of_ymd
from rollbook.operators.joins import repartition_for_fan_out, skew_join
from rollbook.operators.keys import get_latest_per_key
from rollbook.operators.stabbing import max_over_containing_intervals
from rollbook.operators.temporal import calendar_days, spells_on
from rollbook.plans.study import Study
from rollbook.session import small_tasks
from rollbook.sources.files import require_absent
from rollbook.sources.registers import ADDRESS
from rollbook.sources.scratch import materialize, scratch_scope
from rollbook.stages.location import area_code_for_year_sql, with_area_columns
from rollbook.years import STUDY_YEARS, Years

_RESIDENCE_COLUMNS = ["spell_row_no", *ADDRESS, "gemeente_code", "buurt_code"]


def get_residences_as_of(
    spells: DataFrame, object_areas: DataFrame, days: DataFrame, years: Years
) -> DataFrame:
    """Return the residence, if any, per ``label`` and distinct ``day`` (a yyyyMMdd string).

    If several spells cover a day, the latest start date wins, with ties broken by highest row
    number. Area codes are those of the day's year, and are null outside ``years``.

    Residences are resolved and joined to areas per interval, so daily rows are never shuffled.
    """
    # A spell with its strings and area codes is several times the size of an id-only row.
    with small_tasks(spells.sparkSession, 4 * spells.count()):
        intervals = materialize(
            with_area_columns(_residence_intervals(spells), object_areas), "stays"
        )
        intervals = repartition_for_fan_out(intervals, "spell_row_no")
    days_with_year = days.select("day", year_of_ymd("day").alias("year"))
    residences = spells_on(intervals, days_with_year).filter(
        "day IS DISTINCT FROM ousted_on"
    )
    return _with_area_codes(residences, years).select(
        "label", "day", *_RESIDENCE_COLUMNS
    )


def get_residences_at_events(
    spells: DataFrame,
    object_areas: DataFrame,
    events: DataFrame,
    day_column: str,
    years: Years,
) -> DataFrame:
    """Return the residence and match ``status`` per distinct ``label`` and non-null event date.

    ``day_column`` holds dates or yyyyMMdd strings. The status is 'covering' if a spell covers the
    date, as in ``get_residences_as_of``. Otherwise it is 'earlier' if a spell lies entirely before
    the date, and the most recently ended spell is used. Otherwise it is 'none', and the residence
    columns are null.

    Avoids a many-to-many join of spells and events, so a person may have any number of both.
    """
    is_string = events.schema[day_column].dataType.typeName() == "string"
    day_string = (
        F.col(day_column) if is_string else F.date_format(day_column, "yyyyMMdd")
    )
    events = (
        events.select("label", day_string.alias("day"))
        .filter("day IS NOT NULL")
        .distinct()
    )
    matches = max_over_containing_intervals(
        _candidate_intervals(spells), events, "first", "last", "day", "home", ["label"]
    )
    status = "CASE WHEN covers THEN 'covering' WHEN NOT covers THEN 'earlier' ELSE 'none' END"
    residences = _with_areas(
        matches.select(*events.columns, "home.*"), object_areas, "day", years
    )
    return events.join(residences, events.columns, "left").select(
        "label",
        F.col("day").alias(day_column),
        F.expr(f"{status} AS status"),
        *_RESIDENCE_COLUMNS,
    )


def home_snapshots(
    spark: SparkSession,
    data_dir: str,
    years: Years = STUDY_YEARS,
    interval: str = "1 month",
) -> DataFrame:
    """Return each person's residence on the first of every month, or at a custom ``interval``."""
    study = Study(spark, data_dir, years)
    days = calendar_days(
        spark, date(min(years), 1, 1), date(max(years), 12, 31), interval
    )
    snapshot_days = days.filter(year_of_ymd("day").isin(study.years))
    return get_residences_as_of(study.spells, study.object_areas, snapshot_days, years)


def residence_at_death(
    spark: SparkSession, data_dir: str, years: Years = STUDY_YEARS
) -> DataFrame:
    """Return the residence on each reported death date, falling back to the last prior one."""
    study = Study(spark, data_dir, years)
    deaths = study.register("deaths")
    return get_residences_at_events(
        study.spells, study.object_areas, deaths, "death_date", years
    )


@scratch_scope()
def write_event_homes(
    spark: SparkSession,
    data_dir: str,
    events: str,
    day_column: str,
    output_dir: str,
    years: Years = STUDY_YEARS,
) -> None:
    """Write each person's residence as of their event dates, such as hire or admission dates.

    ``events`` is the path of a Parquet table with ``label`` and ``day_column``. The result of
    ``get_residences_at_events`` is written to ``event_homes`` in ``output_dir``. Existing output
    is never overwritten.
    """
    require_absent(spark, output_dir, ["event_homes"])
    study = Study(spark, data_dir, years)
    events_df = spark.read.parquet(events)
    residences = get_residences_at_events(
        study.spells, study.object_areas, events_df, day_column, years
    )
    residences.write.parquet(f"{output_dir}/event_homes")


def _candidate_intervals(spells: DataFrame) -> DataFrame:
    """Build candidate residence intervals (``first`` to ``last``), ranked by the ``home`` struct.

    Each spell yields its own date range and a lower-priority, open-ended fallback that starts
    after both of its dates. Appending a zero byte to a string gives its lexicographic successor.
    """
    fields = f"row_no AS spell_row_no, {', '.join(ADDRESS)}"
    format_residence = f"struct({{}} AS covers, {{}} AS nearest, {fields})".format
    covering_sql = f"valid_from, valid_to, {format_residence('true', 'valid_from')}"
    fallback_sql = f"greatest(valid_from, valid_to) || chr(0), NULL, {format_residence('false', 'valid_to')}"
    dated_spells = spells.dropna(subset=["valid_from", "valid_to"])
    return dated_spells.selectExpr(
        "label", f"stack(2, {covering_sql}, {fallback_sql}) AS (first, last, home)"
    )


def _deduplicate_spells(spells: DataFrame) -> DataFrame:
    """Keep the latest row per person and date range, since only it can be the residence."""
    keys = ["label", "valid_from", "valid_to"]
    dated_spells = spells.selectExpr(*keys, "row_no AS spell_row_no", *ADDRESS).dropna(
        subset=keys
    )
    return get_latest_per_key(dated_spells, keys, ["spell_row_no"])


def _residence_intervals(spells: DataFrame) -> DataFrame:
    """Resolve overlapping spells into the intervals in which each is the effective residence.

    A spell takes effect on its start date and may resume after an overlapping spell ends. An
    interval's end is exclusive when it equals ``ousted_on``, the start of the next interval.
    """
    valid_spells = materialize(
        _deduplicate_spells(spells).filter("valid_from <= valid_to"), "periods"
    )
    residence_sql = (
        f"struct(valid_from, spell_row_no, valid_to, {', '.join(ADDRESS)}) AS home"
    )
    candidates = valid_spells.selectExpr(
        "label", "valid_from", "valid_to", residence_sql
    )
    max_end_sql = (
        "max(valid_to) OVER (PARTITION BY label ORDER BY valid_from) AS reached"
    )
    resume_points = (
        valid_spells.selectExpr("label", "valid_to", max_end_sql)
        .filter("valid_to < reached")
        .selectExpr("label", "valid_to || chr(0) AS day")
    )
    resume_points = materialize(resume_points, "returns")
    resumed = max_over_containing_intervals(
        candidates, resume_points, "valid_from", "valid_to", "day", "home", ["label"]
    )
    next_start_sql = (
        "lead(day) OVER (PARTITION BY label ORDER BY day, home) AS ousted_on"
    )
    return (
        candidates.selectExpr("label", "valid_from AS day", "home")
        .unionByName(resumed)
        .selectExpr("label", "day", "home.*", next_start_sql)
        .withColumns(
            {"valid_from": F.col("day"), "valid_to": F.least("valid_to", "ousted_on")}
        )
        .drop("day")
    )


def _with_areas(
    residences: DataFrame, object_areas: DataFrame, day_column: str, years: Years
) -> DataFrame:
    enriched = with_area_columns(residences, object_areas).withColumn(
        "year", year_of_ymd(day_column)
    )
    return _with_area_codes(enriched, years)


def _with_area_codes(df: DataFrame, years: Years) -> DataFrame:
    code = F.expr(area_code_for_year_sql(years))
    return df.withColumns(
        {level: area_code(code, level) for level in _RESIDENCE_COLUMNS[-2:]}
    )
