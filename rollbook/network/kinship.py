"""Extended family components and ancestor relationships."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.network.layers import Network
from rollbook.operators.components import connected_components
from rollbook.operators.joins import join_group_aggregates
from rollbook.operators.paths import transitive_closure
from rollbook.sources.registers import read_register
from rollbook.stages.households import select_layers
from rollbook.years import STUDY_YEARS, Years

# In this tie layer the target is a parent of the source.
PARENT_LAYER = 301


def parent_ties(ties: DataFrame) -> DataFrame:
    """Return distinct (``label``, ``parent``) pairs across all years, excluding self-loops."""
    valid_ties = select_layers(ties, PARENT_LAYER).filter(
        "source_label <> target_label"
    )
    return valid_ties.selectExpr(
        "source_label AS label", "target_label AS parent"
    ).distinct()


def family_components(
    spark: SparkSession,
    data_dir: str,
    years: Years = STUDY_YEARS,
    network_dir: str | None = None,
) -> DataFrame:
    """Find connected components of family ties per year, each identified by its minimum id."""
    network = Network(spark, data_dir, years, network_dir)
    ties = network.ties.filter("layer_group = 'family' AND i <> j")
    families = connected_components(ties).withColumnRenamed("component", "family")
    with_sizes = join_group_aggregates(
        families, ["year", "family"], F.expr("count(*) AS members")
    )
    return with_sizes.select("year", "id", "family", "members")


def ancestor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's known ancestors, with the shortest distance to each in generations."""
    parents = parent_ties(read_register(spark, data_dir, "network_ties"))
    return transitive_closure(parents.toDF("i", "j")).toDF(
        "label", "ancestor_label", "generations"
    )
