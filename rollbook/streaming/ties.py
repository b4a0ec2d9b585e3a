"""Maintain a deduplicated, undirected edge table from a stream of tie files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollbook.operators.keys import get_rows_to_insert
from rollbook.sources.store import Store, Table
from rollbook.streaming.follow import follow

EDGES = Table(
    "edges",
    "layer int, label_a bigint, label_b bigint, year int",
    found_by=("layer", "label_a", "label_b", "year"),
    partition_by=("year",),
)


def track_edges(
    ties: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append new edges to ``EDGES``, deduplicated and with the lower label first."""
    edges = ties.filter("target_label IS NOT NULL AND layer IS NOT NULL").selectExpr(
        "layer",
        "least(source_label, target_label) AS label_a",
        "greatest(source_label, target_label) AS label_b",
        "year",
    )

    def compute_changes(batch: DataFrame) -> dict[Table, DataFrame]:
        return {
            EDGES: get_rows_to_insert(batch, store.read(EDGES, batch), batch.columns)
        }

    return follow(edges, store, compute_changes, every)


def compute_edge_totals(store: Store) -> DataFrame:
    """Count the stored edges, self-ties and distinct people per year and layer."""
    return (
        store.read(EDGES)
        .selectExpr("*", "posexplode(array(label_a, label_b)) AS (side, label)")
        .groupBy("year", "layer", "label")
        .agg(
            F.expr("count_if(side = 0) AS edges"),
            F.expr("count_if(side = 0 AND label_a = label_b) AS self_ties"),
        )
        .groupBy("year", "layer")
        .agg(
            F.expr("sum(edges) AS edges"),
            F.expr("sum(self_ties) AS self_ties"),
            F.expr("count(*) AS people"),
        )
    )
