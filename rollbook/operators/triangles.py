"""Exact triangle counts per node."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.adjacency import count_contacts
from rollbook.operators.edges import join_node_attributes
from rollbook.operators.joins import skew_join
from rollbook.sources.scratch import materialize

HIGH_DEGREE_THRESHOLD = 128


def count_triangles(
    pairs: DataFrame, busy_contacts: int = HIGH_DEGREE_THRESHOLD
) -> DataFrame:
    """Count ``contacts`` and ``triangles`` per ``year`` and ``id``.

    ``pairs`` holds distinct undirected edges (year, i, j). Each edge is oriented towards its
    higher-degree endpoint, so hubs have few outgoing edges and no out-degree exceeds sqrt(2m) for
    m edges. Nodes with a degree below ``busy_contacts`` are ordered by id instead, which keeps the
    lookup table small. Each triangle is found once, by intersecting the outgoing adjacency lists
    of an edge's endpoints; pairs of neighbours are never enumerated.
    """
    pairs = materialize(pairs, "pairs")
    nodes = materialize(count_contacts(pairs), "nodes")
    high_degree_nodes = materialize(
        nodes.filter(f"contacts >= {busy_contacts}"), "busy"
    )
    is_forward = "array(coalesce(contacts_i, 0), i) < array(coalesce(contacts_j, 0), j)"
    adjacency = materialize(
        join_node_attributes(pairs, high_degree_nodes, "left")
        .selectExpr(
            "year", f"IF({is_forward}, i, j) AS low", f"IF({is_forward}, j, i) AS high"
        )
        .groupBy("year", "low")
        .agg(F.expr("collect_list(high) AS above")),
        "outgoing",
    )
    candidates = skew_join(
        adjacency.filter("size(above) > 1").selectExpr("*", "explode(above) AS middle"),
        adjacency.selectExpr("year", "low AS middle", "above AS above_middle"),
        ["year", "middle"],
    ).selectExpr("*", "explode_outer(array_intersect(above, above_middle)) AS top")
    triangle_counts = (
        candidates.filter("top IS NOT NULL")
        .selectExpr("year", "explode(array(low, middle, top)) AS id")
        .groupBy("year", "id")
        .agg(F.expr("count(*) AS triangles"))
    )
    return nodes.join(triangle_counts, ["year", "id"], "left").fillna({"triangles": 0})
