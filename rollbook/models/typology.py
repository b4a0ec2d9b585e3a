"""Clustering of neighbourhoods by resident characteristics, with one model for all years."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.analysis.areas import neighbourhood_profile
from rollbook.operators.components import ConvergenceError
from rollbook.plans.workspace import Workspace, resolve_work_dir
from rollbook.sources.scratch import snapshot
from rollbook.stages.neighbourhoods import NEIGHBOURHOOD_KEYS
from rollbook.years import STUDY_YEARS, Years

MEASURES = ("mean_age", "migrant_share", "mean_income_percentile", "newcomer_share")


def assign_clusters(
    profiles: DataFrame,
    feature_cols: Sequence[str] = MEASURES,
    k: int = 5,
    seed: int = 1,
    max_steps: int = 500,
) -> DataFrame:
    """Add ``area_type`` by running k-means on the z-scores of ``feature_cols``.

    Rows with missing features are dropped. Raises ``ConvergenceError`` if k-means reaches
    ``max_steps`` iterations.
    """
    stat_exprs = {}
    for name in feature_cols:
        stat_exprs[f"mean_{name}"] = f"avg({name})"
        stat_exprs[f"spread_{name}"] = (
            f"IF(min({name}) < max({name}), stddev_pop({name}), 0)"
        )
    materialized = snapshot(
        profiles.dropna(subset=list(feature_cols)), "profiles", **stat_exprs
    )
    if materialized.rows == 0:
        return materialized.table.withColumn("area_type", F.lit(0))

    z_scores = []
    for name in feature_cols:
        mean = materialized.measures[f"mean_{name}"]
        std = materialized.measures[f"spread_{name}"]
        z_scores.append((F.col(name) - mean) / std if std else F.lit(0.0))
    features_df = materialized.table.withColumn(
        "features", array_to_vector(F.array(*z_scores))
    )
    kmeans = KMeans(
        k=k, seed=seed, maxIter=max_steps, tol=0.01, predictionCol="area_type"
    )
    model = kmeans.fit(features_df)
    if model.summary.numIter >= max_steps:
        raise ConvergenceError(f"the centres still move after {max_steps} steps")
    return model.transform(features_df).drop("features")


def neighbourhood_typology(
    spark: SparkSession,
    data_dir: str,
    years: Years = STUDY_YEARS,
    output_dir: str | None = None,
) -> DataFrame:
    """Assign each neighbourhood-year to one of five clusters; report their sizes and centroids."""
    clustered = assign_clusters(neighbourhood_profile(spark, data_dir, years))
    centroids = clustered.groupBy("area_type").agg(
        F.expr("count(*) AS size"),
        *[F.expr(f"avg({name}) AS {name}") for name in MEASURES],
    )
    Workspace(spark, resolve_work_dir(spark, output_dir)).report(
        "neighbourhood_types", centroids
    )
    return clustered.select(*NEIGHBOURHOOD_KEYS, "area_type")
