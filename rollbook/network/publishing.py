"""Publishing and verification of yearly networks and their node attributes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.network.layers import Network
from rollbook.network.storage import StoredNetwork
from rollbook.operators.joins import join_attributes, skew_join
from rollbook.plans.workspace import resolve_work_dir
from rollbook.session import small_tasks
from rollbook.sources.scratch import materialize, scratch_scope
from rollbook.years import STUDY_YEARS, Years


@scratch_scope()
def publish_network(
    spark: SparkSession,
    data_dir: str,
    years: Years,
    output_dir: str,
    panel_dir: str | None = None,
) -> StoredNetwork:
    """Publish the yearly nodes and edges, layer catalog and id mapping as a single dataset.

    If ``panel_dir`` points to a run's working directory, its ids and node tables are reused.
    Otherwise, ids are assigned over ``years`` and the nodes are built from the registers.
    """
    network = Network(spark, data_dir, years, panel_dir=panel_dir)
    with network.small_tasks():
        return network.store(output_dir, network.panel)


def verify_network(
    spark: SparkSession, network_dir: str, years: Years | None = None
) -> None:
    """Verify a stored network against its manifest, raising an error that lists any mismatches.

    Use this to check a copy after transfer. If ``years`` is given, only those years are required.
    """
    network = StoredNetwork(spark, network_dir)
    network.require_intact(years or network.manifest.years)


def describe_nodes(network: StoredNetwork, years: Years) -> DataFrame:
    """Return each stored node with its in- and out-degree, counting a tie once per layer."""
    nodes = network.nodes(years).select("year", "id", "label", "active")
    edges = network.edges(years)
    outgoing = (
        skew_join(edges, nodes.withColumnRenamed("id", "j"), ["year", "j"])
        .groupBy("year", F.expr("i AS id"))
        .agg(
            F.expr("count(*) AS ties_out"),
            F.expr("count_if(active) AS ties_to_active"),
            F.expr("min(label) AS lowest_target_label"),
        )
    )
    incoming = edges.groupBy("year", F.expr("j AS id")).agg(
        F.expr("count(*) AS ties_in")
    )
    count_cols = ["ties_out", "ties_in", "ties_to_active"]
    stats = join_attributes(nodes, [outgoing, incoming], on=["year", "id"]).fillna(
        0, count_cols
    )
    return stats.select(*nodes.columns, *count_cols, "lowest_target_label")


def stored_network(
    spark: SparkSession,
    data_dir: str,
    years: Years = STUDY_YEARS,
    network_dir: str | None = None,
    panel_dir: str | None = None,
) -> DataFrame:
    """Count each person's ties in ``years`` using only a published network.

    If ``network_dir`` is omitted, the network is first published for all ``STUDY_YEARS``.
    """
    if not network_dir:
        network_dir = resolve_work_dir(spark, None)
        publish_network(spark, data_dir, STUDY_YEARS, network_dir, panel_dir)
    network = StoredNetwork(spark, network_dir)
    with small_tasks(spark, network.edges(years).count()):
        return materialize(describe_nodes(network, years), "nodes")
