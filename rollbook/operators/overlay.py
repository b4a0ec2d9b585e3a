"""Union of polygons that may share borders, overlap or self-intersect.

Each shape is split into vertical strips with a bounded number of vertices, which are distributed
across tasks. Within a strip, ``slabs`` finds the segment pieces on the boundary of the union. Window
functions merge these across strips and add the vertical edges between them, and ``rings`` links the
boundary edges using joins. Only segments and the boundary are ever shuffled or materialized.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators import slabs
from rollbook.operators.joins import repartition_for_fan_out, skew_join
from rollbook.operators.ranking import number_rows
from rollbook.operators.rings import assemble_shapes, trace_rings
from rollbook.operators.slabs import FillRule
from rollbook.sources.scratch import materialize, snapshot

# Pickle by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(slabs)

# Differences up to this many metres are treated as rounding error.
_TOLERANCE = 2 / slabs.GRID_SCALE

# Fill rules use the winding number to decide whether a point is inside a ring. Both fill both
# halves of a bow-tie polygon. Only NONZERO fills the centre of a star or a ring traced twice.
EVEN_ODD = lambda winding: winding % 2 != 0
NONZERO = lambda winding: winding != 0

STRIP_VERTICES = 4_096
# Small strips are processed together in batches of about this many segments.
_SEGMENTS_PER_BATCH = 10_000

_ENDPOINT_COLUMNS = ["x0", "y0", "x1", "y1"]
_SEGMENT_COLUMNS = ["polygon_id", "ring_no", "heading", *_ENDPOINT_COLUMNS]


def union_polygons(
    polygons: DataFrame,
    keys: Sequence[str],
    fill_rule: FillRule = EVEN_ODD,
    max_passes: int = 100,
    strip_vertices: int = STRIP_VERTICES,
) -> DataFrame:
    """Union each key's distinct ``polygon`` rows into one valid ``shape``.

    Exterior rings are counter-clockwise and holes clockwise. The result is accurate to a few
    micrometres. Keys with an empty union are omitted.
    """
    return assemble_shapes(
        union_polygon_vertices(polygons, keys, fill_rule, max_passes, strip_vertices),
        keys,
    )


def union_polygon_vertices(
    polygons: DataFrame,
    keys: Sequence[str],
    fill_rule: FillRule = EVEN_ODD,
    max_passes: int = 100,
    strip_vertices: int = STRIP_VERTICES,
) -> DataFrame:
    """Return the union as one row per vertex (see ``trace_rings``), for shapes of any size."""
    segments = snapshot(
        _extract_non_vertical_segments(polygons.dropna(subset=list(keys)), keys),
        "sides",
    )
    pieces = _split_into_strips(segments.table, keys, strip_vertices)
    num_batches = segments.rows // _SEGMENTS_PER_BATCH + 1
    boundary = materialize(
        _extract_boundary(pieces, keys, num_batches, fill_rule, max_passes), "boundary"
    )
    edges = _merge_collinear_pieces(boundary, keys).unionByName(
        _build_vertical_edges(boundary, keys)
    )
    return trace_rings(edges, keys, _TOLERANCE)


def _extract_non_vertical_segments(
    polygons: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Extract ring segments, oriented left to right. Skip vertical ones, which have no area below."""
    endpoints = ["IF(p[0] < q[0], p, q)", "IF(p[0] < q[0], q, p)"]
    segments = (
        polygons.selectExpr(
            "*", "xxhash64(transform(polygon, r -> xxhash64(r))) AS polygon_id"
        )
        .selectExpr(*keys, "polygon_id", "posexplode(polygon) AS (ring_no, ring)")
        .selectExpr("*", "posexplode(ring) AS (n, p)")
        .withColumn("q", F.expr("ring[(n + 1) % size(ring)]"))
        .where("p[0] <> q[0]")
        .withColumn("heading", F.expr("IF(p[0] < q[0], 1, -1)"))
        .selectExpr(
            *keys,
            *_SEGMENT_COLUMNS[:3],
            *[f"{point}[{axis}]" for point in endpoints for axis in (0, 1)],
        )
    )
    return segments.toDF(*keys, *_SEGMENT_COLUMNS)


def _split_into_strips(
    segments: DataFrame, keys: Sequence[str], strip_vertices: int
) -> DataFrame:
    """Split each segment into one piece per ``strip``, spanning ``xa`` to ``xb``.

    Strips are cut every ``strip_vertices`` distinct x coordinates.
    """
    x_coords = segments.selectExpr(*keys, "explode(array(x0, x1)) AS x").distinct()
    cuts = (
        number_rows(x_coords, [*keys, "x"], "place", start=1)
        .where(f"place % {strip_vertices} = 0")
        .groupBy(*keys)
        .agg(F.expr("sort_array(collect_list(x)) AS cuts"))
    )
    first_strip = "size(filter(cuts, x -> x <= x0))"
    last_strip = "size(filter(cuts, x -> x < x1))"
    return (
        skew_join(segments, materialize(cuts, "cuts"), keys, "left")
        .withColumn("cuts", F.expr("coalesce(cuts, array())"))
        .selectExpr("*", f"explode(sequence({first_strip}, {last_strip})) AS n")
        .selectExpr(
            *segments.columns,
            f"xxhash64({', '.join(keys)}, n) AS strip",
            "greatest(x0, get(cuts, n - 1)) AS xa",
            "least(x1, get(cuts, n)) AS xb",
        )
    )


def _extract_boundary(
    pieces: DataFrame,
    keys: Sequence[str],
    num_batches: int,
    fill_rule: FillRule,
    max_passes: int,
) -> DataFrame:
    """Return the pieces on the union's boundary, oriented with the interior on their left.

    ``side`` is a piece's source segment, or the first one if several coincide there.
    """
    ring_keys = ["strip", "polygon_id", "ring_no"]

    def compute_batch_boundary(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by(
            [(name, "ascending") for name in [*_ENDPOINT_COLUMNS, *ring_keys]]
        )
        segments = batch.drop_columns(list(keys)).to_pandas()
        endpoints = segments[_ENDPOINT_COLUMNS].to_numpy()
        ring_ids, polygon_ids, strip_ids = (
            segments.groupby(ring_keys[:n]).ngroup().to_numpy() for n in (3, 2, 1)
        )
        boundary = {x: segments[x].to_numpy() for x in ("xa", "xb")}
        boundary |= {
            "side": np.arange(len(segments)),
            "weight": segments["heading"].to_numpy(np.int64),
        }
        boundary = slabs.compute_boundary(
            boundary, endpoints, ring_ids, fill_rule, max_passes
        )
        # Exterior rings have weight 1 and holes 2, so depth 1 is inside the exterior and in no hole.
        boundary["weight"] *= np.where(segments["ring_no"] == 0, 1, 2)[boundary["side"]]
        boundary = slabs.compute_boundary(
            boundary, endpoints, polygon_ids, lambda depth: depth == 1, max_passes
        )
        boundary = slabs.compute_boundary(
            boundary, endpoints, strip_ids, None, max_passes
        )
        result = batch.select([*keys, *_ENDPOINT_COLUMNS]).take(boundary["side"])
        for name in ("xa", "ya", "xb", "yb", "weight"):
            result = result.append_column(name, pa.array(boundary[name]))
        return result

    boundary_ddl = "xa double, ya double, xb double, yb double, weight bigint"
    edge_expr = "IF(weight > 0, array(xa, ya, xb, yb), array(xb, yb, xa, ya))"
    return (
        repartition_for_fan_out(
            pieces.selectExpr("*", f"pmod(strip, {num_batches}) AS batch"), "batch"
        )
        .groupBy("batch")
        .applyInArrow(
            compute_batch_boundary,
            f"{pieces.select(*keys, *_ENDPOINT_COLUMNS).schema.toDDL()}, {boundary_ddl}",
        )
        .selectExpr(*keys, "struct(x0, y0, x1, y1) AS side", f"{edge_expr} AS edge")
        .selectExpr(
            *keys,
            "side",
            *[f"edge[{n}] AS {name}" for n, name in enumerate(_ENDPOINT_COLUMNS)],
        )
    )


def _merge_collinear_pieces(boundary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge consecutive pieces of a segment, except where other boundary edges touch them."""
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    endpoints_expr = "stack(2, x0, y0, true, x1, y1, false) AS (x, y, leaves)"
    segment_window = (
        f"OVER ({partition_clause}, side, heading ORDER BY heading * x, leaves)"
    )
    return (
        boundary.selectExpr(*keys, "side", "sign(x1 - x0) AS heading", endpoints_expr)
        .selectExpr(
            "*",
            f"collect_list(struct(side, heading)) OVER ({partition_clause}, x, y) AS meeting",
        )
        .where("size(meeting) <> 2 OR get(meeting, 0) <> get(meeting, 1)")
        .selectExpr(
            "*", f"lead(x) {segment_window} AS x1", f"lead(y) {segment_window} AS y1"
        )
        .where("leaves")
        .selectExpr(*keys, "x AS x0", "y AS y0", "x1", "y1")
    )


def _build_vertical_edges(boundary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build the vertical edges that connect incoming to outgoing boundary pieces at each cut."""
    y_window = f"OVER (PARTITION BY {', '.join(keys)}, x ORDER BY y)"
    return (
        boundary.selectExpr(
            *keys, "stack(2, x0, y0, -1, x1, y1, 1) AS (x, y, arrivals)"
        )
        .groupBy(*keys, "x", "y")
        .agg(F.expr("sum(arrivals) AS arrivals"))
        .selectExpr(
            "*", f"sum(arrivals) {y_window} AS flow", f"lead(y) {y_window} AS above"
        )
        .where("flow <> 0")
        .selectExpr(
            *keys,
            "x AS x0",
            "IF(flow > 0, y, above) AS y0",
            "x AS x1",
            "IF(flow > 0, above, y) AS y1",
        )
    )
