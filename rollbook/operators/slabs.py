"""Compute the boundary of a polygon union within narrow strips, using NumPy inside a task.

Each cell of edges is split at horizontal gaps and bisected at a vertex or crossing until it is a
slab, in which edges are vertically ordered and do not intersect. Winding numbers accumulated from
the bottom up then give the interior's boundaries. An edge is thus only split by nearby geometry.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd

# Snap y coordinates to this many steps per metre, so that edges agree on their intersection points.
GRID_SCALE = 1e6

FillRule = Callable[[np.ndarray], np.ndarray]
# Equal-length column arrays. A piece is the part of an edge (``side``) from ``xa`` to ``xb``.
# Crossing it upwards adds ``weight`` to the winding number, which starts at its cell's ``base``.
Pieces = dict[str, np.ndarray]


class UnresolvedCrossingsError(RuntimeError):
    """Raised when the pass limit is reached before all cells are reduced to slabs."""


def compute_boundary(
    pieces: Pieces,
    edges: np.ndarray,
    group_ids: np.ndarray,
    fill_rule: FillRule | None,
    max_passes: int,
) -> Pieces:
    """Return each group's pieces above which the interior starts (weight 1) or ends (weight -1).

    For each edge, ``edges`` has a row (x0, y0, x1, y1) and ``group_ids`` an id. With no fill rule,
    any positive winding number is interior. Coincident edges are deduplicated, keeping the first.
    """
    pieces = {name: pieces[name] for name in ("side", "xa", "xb", "weight")}
    pieces |= {
        "cell": group_ids[pieces["side"]],
        "base": np.zeros_like(pieces["weight"]),
    }
    boundaries = []
    for _ in range(max_passes):
        for x, y in (("xa", "ya"), ("xb", "yb")):
            pieces[y] = (
                np.rint(_interpolate_y(pieces, edges, x) * GRID_SCALE) / GRID_SCALE
            )
        pieces = _split_at_gaps(pieces)
        cell = pieces["cell"]
        if fill_rule is None:
            # Prune cells whose winding number cannot drop to zero; their crossings are irrelevant.
            negative_weight_sum = np.bincount(cell, np.minimum(pieces["weight"], 0))[
                cell
            ]
            pieces = _take(pieces, pieces["base"] + negative_weight_sum <= 0)
        cuts = np.full(len(cell), np.nan)
        is_interior = np.concatenate(_flag_interior_endpoints(pieces))
        endpoint_x = np.concatenate([pieces["xa"], pieces["xb"]])
        _set_median_cuts(
            cuts, np.tile(pieces["cell"], 2)[is_interior], endpoint_x[is_interior]
        )
        slabs = _take(pieces, np.isnan(cuts[pieces["cell"]]))
        _set_median_cuts(cuts, *_find_crossings(slabs, edges))
        slabs = _take(slabs, np.isnan(cuts[slabs["cell"]]))
        boundaries.append(
            _find_fill_transitions(slabs, fill_rule or (lambda winding: winding > 0))
        )
        pieces = _bisect_cells(_take(pieces, ~np.isnan(cuts[pieces["cell"]])), cuts)
        if not len(pieces["cell"]):
            return _merge_collinear_pieces(_concat(boundaries), group_ids)
    raise UnresolvedCrossingsError(f"sides still cross after {max_passes} passes")


def _interpolate_y(pieces: Pieces, edges: np.ndarray, x: str) -> np.ndarray:
    x0, y0, x1, y1 = edges[pieces["side"]].T
    return np.where(
        pieces[x] == x1, y1, y0 + (y1 - y0) * ((pieces[x] - x0) / (x1 - x0))
    )


def _flag_interior_endpoints(pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the start and end points that lie strictly inside their cell's x range."""
    first, run_id = _find_runs(pieces["cell"])
    xa, xb = pieces["xa"], pieces["xb"]
    return (
        xa > np.minimum.reduceat(xa, first)[run_id],
        xb < np.maximum.reduceat(xb, first)[run_id],
    )


def _split_at_gaps(pieces: Pieces) -> Pieces:
    """Split cells along horizontal lines that intersect no edge, including vertical edges."""
    pieces = _sort(pieces, pieces["cell"], np.minimum(pieces["ya"], pieces["yb"]))
    cell, weight, ya, yb = (pieces[name] for name in ("cell", "weight", "ya", "yb"))
    interior_a, interior_b = _flag_interior_endpoints(pieces)
    # A vertical edge appears as an endpoint with no adjoining piece below the line. All other
    # endpoints cancel out in a sum of 64-bit hashes.
    hash_a, hash_b = (
        pd.util.hash_array(pieces[x] + 0.0).view(np.int64) | 1 for x in ("xa", "xb")
    )
    is_closed = (
        _exclusive_cumsum(weight * (hash_a * interior_a - hash_b * interior_b), cell)
        == 0
    )
    has_gap = np.minimum(ya, yb) > np.roll(_running_max(np.maximum(ya, yb), cell), 1)
    first, run_id = _find_runs(cell, np.cumsum(is_closed & has_gap))
    winding_below = pieces["base"] + _exclusive_cumsum(weight * ~interior_a, cell)
    return pieces | {"cell": run_id, "base": winding_below[first][run_id]}


def _find_crossings(slabs: Pieces, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the cell and x where adjacent pieces cross. Any crossing implies an adjacent one."""
    slabs = _sort(slabs, slabs["cell"], slabs["ya"], slabs["yb"])
    inversions = np.flatnonzero(
        (np.diff(slabs["cell"]) == 0) & (np.diff(slabs["yb"]) < 0)
    )
    lower = _take(slabs, inversions)
    upper = _take(slabs, inversions + 1)
    xa, xb = lower["xa"], lower["xb"]
    exact = [
        _interpolate_y(upper, edges, x) - _interpolate_y(lower, edges, x)
        for x in ("xa", "xb")
    ]
    rounded = [upper[y] - lower[y] for y in ("ya", "yb")]
    x, fallback_x = (
        xa + (xb - xa) * left / (left - right) for left, right in (exact, rounded)
    )
    x = np.where((xa < x) & (x < xb), x, fallback_x)
    in_range = (xa < x) & (x < xb)
    return lower["cell"][in_range], x[in_range]


def _set_median_cuts(cuts: np.ndarray, cell: np.ndarray, x: np.ndarray) -> None:
    order = np.lexsort((x, cell))
    first, run_id = _find_runs(cell[order])
    median_idx = order[first + np.bincount(run_id) // 2]
    cuts[cell[median_idx]] = x[median_idx]


def _bisect_cells(pieces: Pieces, cuts: np.ndarray) -> Pieces:
    cell = pieces["cell"]
    xa = pieces["xa"]
    xb = pieces["xb"]
    cut = cuts[cell]
    left = pieces | {"cell": 2 * cell, "xb": np.minimum(xb, cut)}
    right = pieces | {"cell": 2 * cell + 1, "xa": np.maximum(xa, cut)}
    return _concat([_take(left, xa < cut), _take(right, xb > cut)])


def _find_fill_transitions(slabs: Pieces, fill_rule: FillRule) -> Pieces:
    slabs = _sort(slabs, slabs["cell"], slabs["ya"] + slabs["yb"], slabs["ya"])
    # If a slab is too narrow to split, snap any remaining crossings to its boundary.
    slabs |= {y: _running_max(slabs[y], slabs["cell"]) for y in ("ya", "yb")}
    first, _ = _find_runs(slabs["cell"], slabs["ya"], slabs["yb"])
    winding_below = (slabs["base"] + _exclusive_cumsum(slabs["weight"], slabs["cell"]))[
        first
    ]
    winding_above = winding_below + np.add.reduceat(slabs["weight"], first)
    transition = fill_rule(winding_above).astype(np.int64) - fill_rule(winding_below)
    edge_id = np.minimum.reduceat(slabs["side"], first)
    return _take(
        _take(slabs, first) | {"side": edge_id, "weight": transition}, transition != 0
    )


def _merge_collinear_pieces(pieces: Pieces, group_ids: np.ndarray) -> Pieces:
    """Merge consecutive pieces of an edge, except where another piece in the group touches them."""
    pieces = _sort(pieces, pieces["side"], pieces["xa"])
    edge_id = pieces["side"]
    num_pieces = len(pieces["side"])
    x, y = (np.concatenate([pieces[f"{axis}a"], pieces[f"{axis}b"]]) for axis in "xy")
    endpoint_group = np.tile(group_ids[edge_id], 2)
    order = np.lexsort((y, x, endpoint_group))
    vertex_id = np.empty_like(order)
    vertex_id[order] = _find_runs(endpoint_group[order], x[order], y[order])[1]
    start = vertex_id[:num_pieces]
    end = vertex_id[num_pieces:]
    is_continuation = (start == np.roll(end, 1)) & (np.bincount(vertex_id)[start] == 2)
    first, run_id = _find_runs(edge_id, pieces["weight"], np.cumsum(~is_continuation))
    last = first + np.bincount(run_id) - 1
    return _take(pieces, first) | {name: pieces[name][last] for name in ("xb", "yb")}


def _find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index of each run of equal rows, and each row's run id."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(is_run_start), np.cumsum(is_run_start) - 1


def _exclusive_cumsum(values: np.ndarray, cell: np.ndarray) -> np.ndarray:
    first, run_id = _find_runs(cell)
    prefix_sum = np.cumsum(values) - values
    return prefix_sum - prefix_sum[first][run_id]


def _running_max(values: np.ndarray, cell: np.ndarray) -> np.ndarray:
    return pd.Series(values).groupby(cell, sort=False).cummax().to_numpy()


def _take(pieces: Pieces, indexer: np.ndarray) -> Pieces:
    return {name: column[indexer] for name, column in pieces.items()}


def _sort(pieces: Pieces, *by: np.ndarray) -> Pieces:
    return _take(pieces, np.lexsort(by[::-1]))


def _concat(parts: list[Pieces]) -> Pieces:
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}
