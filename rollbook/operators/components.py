"""Connected components implemented with joins and aggregations.

Each node is first labelled with the minimum id among itself and its neighbours. A label with no edge
to another label is a complete component, so every clique, and therefore nearly every household, is
resolved in one step.

The remaining edges between different labels are contracted iteratively. In each pass, nodes get a
random priority and are labelled with a nearby node that has a low priority value. Nodes with the
same label are then merged. Stars collapse in one pass, and a chain shrinks by about three quarters
regardless of id order. See Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local
Contractions" (2018).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.edges import lower_end_first, symmetrize_edges
from rollbook.operators.joins import skew_join, join_group_aggregates
from rollbook.sources.scratch import ScratchFolder, materialize, scratch_scope, snapshot


class ConvergenceError(RuntimeError):
    """Raised when an algorithm does not converge within its iteration limit."""


def connected_components(
    edges: DataFrame, by: Sequence[str] = ("year",), max_passes: int = 60
) -> DataFrame:
    """Return ``by``, ``id`` and ``component`` for every node in ``edges`` (``by``, i, j).

    A component is identified by its minimum node id. Edge direction and duplicates are ignored,
    and each ``by`` group is a separate graph. Raises ``ConvergenceError`` if components could
    still merge after ``max_passes`` contractions.
    """
    output_folder = ScratchFolder(edges.sparkSession, "components")
    with scratch_scope():
        graph = materialize(edges.selectExpr(*by, "bigint(i)", "bigint(j)"), "edges")
        labels = materialize(
            _label_by_neighbours(graph, by, "min(least(i, j))"), "names"
        )
        cross_edges = snapshot(
            _contract_edges(_join_endpoint_labels(graph, labels, by), by).distinct(),
            "edges",
        )
        if cross_edges.rows:
            merged_labels = _contract(cross_edges.table, by, max_passes)
            labels = _propagate_labels(
                labels, merged_labels, by, "coalesce(next, name)"
            )
        return output_folder.store(labels.selectExpr(*by, "id", "name AS component"))


def _contract(graph: DataFrame, by: Sequence[str], max_passes: int) -> DataFrame:
    """Contract the graph and return each ``id`` with its component's minimum id as ``name``."""
    endpoints_expr = "stack(2, i, name_i, j, name_j) AS (id, name)"
    levels = []
    for seed in range(max_passes):
        labelled_edges = snapshot(
            _join_endpoint_labels(
                graph.distinct(), _assign_random_labels(graph, by, seed), by
            ),
            "edges",
            leaving="count_if(name_i <> name_j)",
        )
        levels.append(labelled_edges.table.selectExpr(*by, endpoints_expr).distinct())
        if not labelled_edges.measures["leaving"]:
            break
        graph = _contract_edges(labelled_edges.table, by)
    else:
        raise ConvergenceError(f"components still merge after {max_passes} passes")

    labels = levels.pop()
    while levels:
        labels = _propagate_labels(levels.pop(), labels, by, "coalesce(next, name)")
    with_min_id = join_group_aggregates(
        labels, [*by, "name"], F.expr("min(id) AS lowest")
    )
    return with_min_id.selectExpr(*by, "id", "lowest AS name")


def _label_by_neighbours(
    edges: DataFrame, by: Sequence[str], agg_expr: str
) -> DataFrame:
    arcs = symmetrize_edges(edges)
    return arcs.groupBy(*by, F.expr("i AS id")).agg(F.expr(f"{agg_expr} AS name"))


def _assign_random_labels(edges: DataFrame, by: Sequence[str], seed: int) -> DataFrame:
    """Return each ``id`` with a label ``name``, the id of a node at most four hops away."""
    # A string seed is not inlined by codegen, so all passes can reuse the same generated code.
    priority_sql = f"xxhash64('{seed}', {{}})".format
    min_neighbours = _label_by_neighbours(edges, by, f"min_by(j, {priority_sql('j')})")
    # When two nodes point at each other, both take the one with the lower priority value.
    label_expr = f"IF({priority_sql('next')} < {priority_sql('name')}, next, name)"
    labels = _propagate_labels(min_neighbours, min_neighbours, by, label_expr)
    return _propagate_labels(labels, labels, by, "next")


def _propagate_labels(
    names: DataFrame, mapping: DataFrame, by: Sequence[str], label_expr: str
) -> DataFrame:
    """Relabel nodes with ``label_expr``, where ``next`` is ``name`` looked up in ``mapping``."""
    lookup = mapping.selectExpr(*by, "id AS name", "name AS next")
    return skew_join(names, lookup, [*by, "name"], "left").selectExpr(
        *by, "id", f"{label_expr} AS name"
    )


def _join_endpoint_labels(
    edges: DataFrame, names: DataFrame, by: Sequence[str]
) -> DataFrame:
    for endpoint in ("i", "j"):
        edges = skew_join(
            edges, names.toDF(*by, endpoint, f"name_{endpoint}"), [*by, endpoint]
        )
    return edges


def _contract_edges(labelled_edges: DataFrame, by: Sequence[str]) -> DataFrame:
    cross_edges = labelled_edges.filter("name_i <> name_j").selectExpr(
        *by, "name_i AS i", "name_j AS j"
    )
    return lower_end_first(cross_edges)
