"""Education level distribution and year-to-year transitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.analysis.tables import count_by, share_within, with_lagged_columns
from rollbook.operators.joins import join_attributes
from rollbook.plans.study import Study, read_education
from rollbook.stages.education import CODING_PERIODS
from rollbook.years import STUDY_YEARS, Years

# Minimum age at which education is assumed to be complete.
ADULT_AGE = 25


def education_shares(
    spark: SparkSession, data_dir: str, years: Years = STUDY_YEARS
) -> DataFrame:
    """Compute weighted education level shares for adults by urbanity class (-1 if unknown)."""
    study = Study(spark, data_dir, years)
    sum_exprs = [
        F.expr(f"sum({column}) AS {column}")
        for column in ("records", "weighted_people")
    ]
    return (
        join_attributes(study.residents, [study.education, study.homes])
        .filter(
            f"year - birth_year >= {ADULT_AGE} AND educ_level IS NOT NULL AND educ_weight > 0"
        )
        .groupBy("year", "gemeente_code", "educ_level")
        .agg(
            F.expr("count(*) AS records"), F.expr("sum(educ_weight) AS weighted_people")
        )
        .join(study.municipalities, ["year", "gemeente_code"], "left")
        .groupBy("year", F.expr("coalesce(stedgem, -1) AS stedgem"), "educ_level")
        .agg(*sum_exprs)
        .withColumn("share", share_within("weighted_people", "year", "stedgem"))
    )


def education_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count yearly level transitions, flagging coding changes to distinguish them from progress."""
    levels = read_education(spark, data_dir, years=None).selectExpr(
        "year", "label", "coalesce(educ_level, 'none') AS level"
    )
    transitions = with_lagged_columns(levels, "label", ["level"]).selectExpr(
        "year", "earlier_level AS from_level", "level AS to_level"
    )
    return count_by(transitions, transitions.columns).select(
        "*",
        share_within("people", "year", "from_level").alias("share"),
        F.col("year")
        .isin([period.first_year for period in CODING_PERIODS[1:]])
        .alias("era_break"),
    )
