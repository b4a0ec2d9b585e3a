"""Propensity model for changing address within a year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.analysis.migration import HAS_MOVED, with_previous_address
from rollbook.functions.dates import year_start
from rollbook.functions.numbers import is_digits
from rollbook.models.classifier import area_under_roc, predict_probabilities
from rollbook.operators.joins import join_attributes
from rollbook.operators.temporal import events_until
from rollbook.plans.study import Study
from rollbook.plans.workspace import Workspace, resolve_work_dir
from rollbook.sources.scratch import materialize
from rollbook.stages.income import clean_personal_incomes
from rollbook.years import STUDY_YEARS, Years

MOVE_INPUTS = {
    "age": "IF(year - birth_year > 90, 90, year - birth_year) div 3",
    "generation": "migrant_generation",
    "situation": "socioeconomic_situation",
    "tenure": "least(years_at_address, 12)",
    "recent_moves": "least(recent_moves, 4)",
    "postal": "is_postal",
}
RECENT_YEARS = 5


def address_history(spells: DataFrame, years: Years) -> DataFrame:
    """Compute address history features per year and label, as of 1 January.

    Spell end dates are ignored because they are backfilled and would leak the target.
    """
    spell_starts = spells.filter(
        is_digits("valid_from") & (F.length("valid_from") == 8)
    ).selectExpr(
        "label",
        "valid_from",
        "int(valid_from) AS start",
        "address_role = 'B' AS postal",
    )
    return (
        events_until(
            spell_starts, "valid_from", {year: year_start(year) for year in years}
        )
        .groupBy("year", "label")
        .agg(
            F.expr("year - max(start) div 10000 AS years_at_address"),
            F.expr(
                f"count_if(start div 10000 >= year - {RECENT_YEARS}) AS recent_moves"
            ),
            F.expr("max(IF(postal, start, 0)) = max(start) AS is_postal"),
        )
    )


def move_propensity(
    spark: SparkSession,
    data_dir: str,
    years: Years = STUDY_YEARS,
    last_training_year: int = 2020,
    output_dir: str | None = None,
) -> DataFrame:
    """Train on data through ``last_training_year`` and predict move probabilities for later years.

    Reports the area under the ROC curve on those later years.
    """
    study = Study(spark, data_dir, years)
    outcomes = with_previous_address(study).selectExpr(
        "year - 1 AS year", "label", f"{HAS_MOVED} AS moved"
    )
    feature_tables = [
        study.person_records,
        clean_personal_incomes(study.yearly("personal_incomes")),
        address_history(study.spells, years),
    ]
    features = [f"{sql} AS {name}" for name, sql in MOVE_INPUTS.items()]
    dataset = materialize(
        join_attributes(outcomes, feature_tables).selectExpr(
            *outcomes.columns, *features
        ),
        "cases",
    )
    predictions = predict_probabilities(
        dataset.filter(f"year <= {last_training_year}"),
        dataset.filter(f"year > {last_training_year}"),
        {name: name for name in MOVE_INPUTS},
        target="int(moved)",
        classes=2,
    ).selectExpr("year", "label", "moved", "probabilities[1] AS probability")
    workspace = Workspace(spark, resolve_work_dir(spark, output_dir))
    workspace.report(
        "move_propensity", area_under_roc(predictions, "probability", "moved")
    )
    return predictions
