"""Apply late-arriving death records to stored base tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.dates import year_start
from rollbook.operators.joins import flag_membership
from rollbook.operators.schema import mask_inactive
from rollbook.operators.temporal import events_until
from rollbook.plans.workspace import YearlyOutput
from rollbook.sources.scratch import snapshot
from rollbook.stages.base import DEMOGRAPHICS
from rollbook.years import Years


def apply_late_deaths(
    stored_base: YearlyOutput, deaths: DataFrame, years: Years
) -> DataFrame:
    """Mark people as inactive in years that start after their death, and return the changes.

    The result has ``year``, ``label``, ``id`` and ``death_date``. Only affected years are
    rewritten, so the update is idempotent and safe to rerun after an interruption.
    """
    earliest_deaths = deaths.groupBy("label").agg(
        F.expr("min(death_date) AS death_date")
    )
    deceased = events_until(
        earliest_deaths, "death_date", {year: year_start(year) for year in years}
    )
    rows_to_deactivate = (
        stored_base.read(years).filter("active").join(deceased, ["year", "label"])
    )
    changes = snapshot(
        rows_to_deactivate.select("year", "label", "id", "death_date"),
        "late-deaths",
        years="collect_set(year)",
    )
    if changed_years := sorted(changes.measures["years"]):
        base = stored_base.read(changed_years)
        flagged = flag_membership(
            base, changes.table.select("year", "label"), "has_died"
        )
        updated = flagged.withColumn("active", F.expr("active AND NOT has_died"))
        masked = mask_inactive(updated, DEMOGRAPHICS)
        stored_base.write(masked.select(*base.columns), changed_years)
    return changes.table
