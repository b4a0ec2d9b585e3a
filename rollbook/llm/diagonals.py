"""Find the token boundaries shared by two tokenizations of the same bytes, using diagonal search.

While two tokenizations align one to one, their end offset arrays are equal up to a constant index
shift (a diagonal). Such a run is scanned by comparing windows that double in width. At a mismatch,
the misaligned span is scanned to the next shared end offset, which gives the new shift. Whole
windows are compared, because a match further ahead doesn't imply that the offsets in between match.
"""

from collections.abc import Callable

import numpy as np

# Token interval at which an independent scan (lane) may start, so NumPy can vectorize across lanes.
LANE_TOKENS = 64


def find_shared_ends(
    ends_a: np.ndarray, ends_b: np.ndarray, lane_tokens: int = LANE_TOKENS
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask for each side, marking the tokens whose end offset the other side also has.

    Both arrays must be strictly increasing and end at the same offset.
    """
    # +1 at a misaligned span's first token and -1 at its last, so cumulative sums mark its interior.
    deltas_a = np.zeros(len(ends_a), np.int8)
    deltas_b = np.zeros(len(ends_b), np.int8)
    pos, stop, shift = _split_into_lanes(ends_a, ends_b, lane_tokens)

    def is_off_diagonal(lanes: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        return ends_a[tokens] != ends_b.take(tokens + shift[lanes], mode="clip")

    def is_shared(_: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        return ends_b[np.searchsorted(ends_b, ends_a[tokens])] == ends_a[tokens]

    while len(pos):
        pos = galloping_search(is_off_diagonal, pos, stop)
        has_mismatch = pos < stop
        pos, stop, shift = pos[has_mismatch], stop[has_mismatch], shift[has_mismatch]
        last_a = galloping_search(is_shared, pos, stop)
        last_b = np.searchsorted(ends_b, ends_a[last_a])
        for deltas, first, last in (
            (deltas_a, pos, last_a),
            (deltas_b, pos + shift, last_b),
        ):
            deltas[first] += 1
            deltas[last] -= 1
        pos, shift = last_a + 1, last_b - last_a
    return deltas_a.cumsum(dtype=np.int8) == 0, deltas_b.cumsum(dtype=np.int8) == 0


def galloping_search(
    predicate: Callable, start: np.ndarray, stop: np.ndarray
) -> np.ndarray:
    """Return each lane's first index from ``start`` that satisfies ``predicate``, or its ``stop``.

    ``predicate`` receives lane indices and a matrix with one column of token indices per lane.
    """
    result = stop.copy()
    lanes = np.flatnonzero(start < stop)
    offset = 0
    while len(lanes):
        width = offset + 2
        first = start[lanes] + offset
        last = stop[lanes] - 1
        hits = predicate(lanes, np.minimum(first + np.arange(width)[:, None], last))
        has_hit = hits.any(axis=0)
        result[lanes[has_hit]] = (first + hits.argmax(axis=0))[has_hit]
        lanes = lanes[~has_hit & (first + width <= last)]
        offset = offset + width
    return result


def _split_into_lanes(
    ends_a: np.ndarray, ends_b: np.ndarray, lane_tokens: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split at shared end offsets and return each lane's start, exclusive stop and index shift."""
    indices_a = np.arange(lane_tokens - 1, len(ends_a), lane_tokens)
    indices_b = np.searchsorted(ends_b, ends_a[indices_a])
    is_shared = ends_b[indices_b] == ends_a[indices_a]
    boundaries = indices_a[is_shared] + 1
    shifts = (indices_b - indices_a)[is_shared]
    return (
        np.append(0, boundaries),
        np.append(boundaries, len(ends_a)),
        np.append(0, shifts),
    )
