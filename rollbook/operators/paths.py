"""Shortest paths in unweighted graphs, with no limit on path length."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.adjacency import SHARD_SIZE, Adjacency, count_contacts
from rollbook.operators.components import connected_components
from rollbook.operators.edges import symmetrize_edges
from rollbook.operators.joins import skew_join
from rollbook.sources.scratch import Snapshot, materialize, snapshot

# A search that reaches this depth is traversing chains in a small part of the graph.
_CHAIN_LEVEL = 16


def find_nearest_source(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``year``, ``id``, ``steps`` and ``origin`` for each node reachable from ``sources``.

    ``edges`` (year, i, j) are undirected and ``sources`` (year, id) must be distinct. ``origin`` is
    the minimum id among the nearest sources. The breadth-first search advances one level per join
    until the frontier is empty. The first levels, which reach most nodes, reuse one partitioning of
    the arcs. After those, and whenever the depth doubles, arcs that are no longer needed are pruned.
    """
    edges = materialize(edges.select("year", "i", "j"), "edges")
    hubs = materialize(count_contacts(edges).filter(f"contacts > {SHARD_SIZE}"), "hubs")
    frontier = snapshot(
        sources.selectExpr("year", "id", "0 AS steps", "id AS origin"), "level"
    )
    levels = [frontier.table]
    with Adjacency(symmetrize_edges(edges), hubs) as graph:
        while frontier.rows and len(levels) < _CHAIN_LEVEL:
            senders = frontier.table.join(hubs, ["year", "id"], "left").fillna(
                1, "contacts"
            )
            frontier = _expand_frontier(graph.send(senders, "origin"), levels)
            levels.append(frontier.table)
    if not frontier.rows:
        return _union_levels(levels)

    # If one endpoint is in an earlier level, the other is in an earlier level or the frontier.
    remaining_edges = _drop_arcs_into(edges, _union_levels(levels[:-1]))
    arcs = snapshot(
        symmetrize_edges(
            _prune_unreachable_components(remaining_edges, frontier.table)
        ),
        "arcs",
    )
    while frontier.rows:
        level = len(levels)
        if level > _CHAIN_LEVEL and level.bit_count() == 1:
            remaining_arcs = _drop_arcs_into(
                arcs.table, _union_levels(levels[level // 2 - 1 :])
            )
            previous_arcs = arcs
            arcs = snapshot(remaining_arcs, "arcs")
            previous_arcs.discard()
        origins = frontier.table.selectExpr("year", "id AS i", "origin")
        messages = skew_join(arcs.table, origins, ["year", "i"]).withColumnRenamed(
            "j", "id"
        )
        frontier = _expand_frontier(messages, levels)
        levels.append(frontier.table)
    return _union_levels(levels)


def transitive_closure(arcs: DataFrame) -> DataFrame:
    """Return ``i``, ``j`` and the minimum ``steps`` for each other node ``j`` reachable from ``i``.

    Each pass extends the longest known paths with all known paths, so the depth doubles and no
    path is found twice through different split points. Cycles need no special handling.
    """
    direct_paths = arcs.filter("i <> j").selectExpr("i", "j", "1 AS steps").distinct()
    new_paths = snapshot(direct_paths, "paths", longest="max(steps)")
    closure, depth = new_paths.table, 1
    while new_paths.measures["longest"] == depth:
        longest_paths = new_paths.table.filter(f"steps = {depth}").selectExpr(
            "i", "j AS via"
        )
        extended_paths = (
            skew_join(longest_paths, closure.withColumnRenamed("i", "via"), ["via"])
            .filter("i <> j")
            .groupBy("i", "j")
            .agg(F.expr(f"min(steps) + {depth} AS steps"))
            .join(closure, ["i", "j"], "left_anti")
        )
        new_paths = snapshot(extended_paths, "paths", longest="max(steps)")
        closure = closure.union(new_paths.table)
        depth = 2 * depth
    return closure


def _expand_frontier(messages: DataFrame, levels: list[DataFrame]) -> Snapshot:
    """Return the next frontier: unvisited nodes that receive an origin in ``messages``."""
    candidates = messages.groupBy("year", "id").agg(F.expr("min(origin) AS origin"))
    # A level's neighbours are in the previous, same or next level, so check only the last two.
    unvisited = candidates.join(
        _union_levels(levels[-2:]).select("year", "id"), ["year", "id"], "left_anti"
    )
    return snapshot(
        unvisited.selectExpr("year", "id", f"{len(levels)} AS steps", "origin"), "level"
    )


def _union_levels(levels: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, levels)


def _drop_arcs_into(arcs: DataFrame, nodes: DataFrame) -> DataFrame:
    return skew_join(
        arcs, nodes.selectExpr("year", "id AS j"), ["year", "j"], "left_anti"
    )


def _prune_unreachable_components(edges: DataFrame, frontier: DataFrame) -> DataFrame:
    """Drop components with no frontier node to avoid scanning them at every later level."""
    edges = materialize(edges, "edges")
    components = connected_components(edges)
    active_components = components.join(frontier, ["year", "id"]).select(
        "year", "component"
    )
    nodes = skew_join(
        components, active_components.distinct(), ["year", "component"], "left_semi"
    )
    return skew_join(
        edges, nodes.selectExpr("year", "id AS j"), ["year", "j"], "left_semi"
    )
