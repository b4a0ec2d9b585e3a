"""Build rings and polygons from unordered boundary edges using joins.

Edges are linked at shared vertices to form cycles, and list ranking orders each cycle. Until the
final vertices are collected into arrays, no step holds more of a shape than the edges incident to
a single vertex.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.cycles import rank_cycles
from rollbook.operators.joins import skew_join, join_group_aggregates
from rollbook.operators.ranges import range_join
from rollbook.operators.ranking import number_rows
from rollbook.sources.scratch import materialize

_ENDPOINT_COLUMNS = ["x0", "y0", "x1", "y1"]


def trace_rings(edges: DataFrame, keys: Sequence[str], tolerance: float) -> DataFrame:
    """Return the vertices of the simple rings formed by ``edges`` (keys, x0, y0, x1, y1).

    Edges must have the interior on their left and meet only at endpoints. The result has ``keys``,
    ``polygon`` and ``ring`` ids (equal for a shell), and each vertex's ``position``, ``x`` and
    ``y``. Each ring starts at its smallest vertex. Rings thinner than ``tolerance`` are dropped,
    as are vertices that are collinear within that tolerance.
    """
    numbered_edges = number_rows(
        materialize(edges, "edges"), [*keys, *_ENDPOINT_COLUMNS], "id"
    )
    ring_edges = materialize(
        _extract_simple_rings(numbered_edges, keys, tolerance), "sides"
    )
    rings = materialize(_measure_rings(ring_edges, keys, tolerance), "rings")
    shells = rings.filter("area > 0").selectExpr("cycle", "cycle AS polygon")
    polygon_ids = shells.union(_assign_holes_to_shells(rings, ring_edges, keys))
    return skew_join(
        ring_edges.filter("turns OR position = 0"), polygon_ids, ["cycle"]
    ).selectExpr(*keys, "polygon", "cycle AS ring", "position", "x0 AS x", "y0 AS y")


def assemble_shapes(vertices: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate ``trace_rings`` output into one ``shape`` per key, sorting polygons and holes."""
    return (
        vertices.groupBy(*keys, "polygon", "ring")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(position, array(x, y) AS xy))).xy AS open"
            )
        )
        .selectExpr(
            "*", "struct(ring <> polygon, open || slice(open, 1, 1) AS closed) AS part"
        )
        .groupBy(*keys, "polygon")
        .agg(F.expr("sort_array(collect_list(part)).closed AS rings"))
        .groupBy(*keys)
        .agg(F.expr("sort_array(collect_list(rings)) AS shape"))
    )


def _extract_simple_rings(
    edges: DataFrame, keys: Sequence[str], tolerance: float
) -> DataFrame:
    """Link edges into simple rings, taking the sharpest left turn to keep touching parts separate.
    Walks that still revisit a vertex (e.g. a hole touching its shell) are split by right turns.
    """
    bounded = join_group_aggregates(edges, keys, F.expr("count(*) AS bound"))
    walks = materialize(
        _link_edges_into_cycles(bounded, keys, tolerance, turn_right=False), "walks"
    )
    self_touching = (
        walks.groupBy("cycle")
        .agg(F.expr("count(*) AS bound"), F.expr("count(DISTINCT x0, y0) AS vertices"))
        .filter("vertices < bound")
        .select("cycle", "bound")
    )
    walks = skew_join(
        walks.drop("bound"), materialize(self_touching, "pinched"), ["cycle"], "left"
    )
    to_split = walks.filter("bound IS NOT NULL").selectExpr(
        *edges.columns, "bound", "cycle AS walk"
    )
    relinked = _link_edges_into_cycles(
        to_split, ["walk"], tolerance, turn_right=True
    ).drop("walk")
    return walks.filter("bound IS NULL").unionByName(relinked).drop("bound")


def _link_edges_into_cycles(
    edges: DataFrame, keys: Sequence[str], tolerance: float, turn_right: bool
) -> DataFrame:
    """Add each edge's ``cycle`` and ``position``, and whether the cycle ``turns`` at its start.

    Incoming and outgoing edges alternate around a vertex. Pairing them by angular rank gives every
    edge exactly one successor, even when rounding makes two directions indistinguishable.
    """
    incident_edges_sql = """
        stack(2, x0, y0, x1 - x0, y1 - y0, true, x1, y1, x0 - x1, y0 - y1, false)
        AS (x, y, dx, dy, leaves)"""
    predecessor_sql = (
        f"ins[pmod(n + IF(spokes[0].leaves, 0, 1) - {int(turn_right)}, size(ins))]"
    )
    length_exprs = "hypot(back.dx, back.dy)", "hypot(ahead.dx, ahead.dy)"
    sine_sql = (
        f"abs(back.dx * ahead.dy - back.dy * ahead.dx) / {' / '.join(length_exprs)}"
    )
    turns_sql = f"""
        back.dx * ahead.dx + back.dy * ahead.dy > 0
        OR {sine_sql} * greatest(1, {", ".join(length_exprs)}) > {tolerance}D AS turns"""
    links = materialize(
        edges.selectExpr(*keys, "bound", "id", incident_edges_sql)
        .groupBy(*keys, "bound", "x", "y")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(atan2(dy, dx), leaves, id, dx, dy))) spokes"
            )
        )
        .selectExpr("bound", "spokes", "filter(spokes, s -> NOT s.leaves) AS ins")
        .selectExpr("*", "posexplode(filter(spokes, s -> s.leaves)) AS (n, ahead)")
        .selectExpr("bound", "ahead", f"{predecessor_sql} AS back")
        .selectExpr("ahead.id AS id", "back.id AS previous", "bound", turns_sql),
        "links",
    )
    return edges.join(links.select("id", "turns"), "id").join(rank_cycles(links), "id")


def _measure_rings(
    edges: DataFrame, keys: Sequence[str], tolerance: float
) -> DataFrame:
    """Compute each ring's ``area`` (negative for holes) and widest edge's midpoint (``probe``)."""
    origins = edges.filter("position = 0").selectExpr("cycle", "y0 AS base")
    midpoint_sql = "struct((x0 + x1) / 2 AS x, (y0 + y1) / 2 AS y)"
    return (
        skew_join(edges, origins, ["cycle"])
        .groupBy(*keys, "cycle")
        .agg(
            F.expr("sum((x0 - x1) * ((y0 - base) + (y1 - base))) / 2 AS area"),
            F.expr("sum(hypot(x1 - x0, y1 - y0)) AS length"),
            F.expr(f"max_by({midpoint_sql}, struct(abs(x1 - x0), id)) AS probe"),
        )
        .filter(f"abs(area) > {tolerance}D * length / 2")
    )


def _assign_holes_to_shells(
    rings: DataFrame, edges: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Assign each hole to the smallest shell that contains it, using even-odd ray casting."""
    holes = rings.filter("area < 0").selectExpr(*keys, "cycle AS hole", "probe.*")
    shells = skew_join(rings.filter("area > 0"), holes, keys, "left_semi").select(
        "cycle", "area"
    )
    shell_edges = skew_join(edges, shells, ["cycle"]).selectExpr(
        *keys,
        "cycle",
        "area",
        *_ENDPOINT_COLUMNS,
        "least(x0, x1) AS west",
        "greatest(x0, x1) AS east",
    )
    return (
        range_join(shell_edges, holes, "west", "east", "x", by=keys)
        .filter("x < east AND y0 + (y1 - y0) * try_divide(x - x0, x1 - x0) < y")
        .groupBy("hole", "cycle", "area")
        .count()
        .filter("count % 2 = 1")
        .groupBy("hole")
        .agg(F.expr("min_by(cycle, area) AS polygon"))
    )
