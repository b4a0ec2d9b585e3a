"""Bin packing on a histogram of lengths, so the cost is independent of the number of items.

The reduction from Martello and Toth, "Lower bounds and reduction procedures for the bin packing
problem" (1990), first fixes bins that are guaranteed to appear in some optimal packing. Best fit
decreasing then packs the remaining items. Identical bins are processed together as one pattern.
"""

from collections import Counter
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BinPattern:
    """A layout shared by ``bins`` identical bins, given as ordered (length, count) ``runs``."""

    bins: int
    runs: tuple[tuple[int, int], ...] = ()


def plan_bins(counts: dict[int, int], capacity: int) -> list[BinPattern]:
    """Pack ``counts[length]`` items of each length into O(``capacity``) bin patterns."""
    histogram = np.zeros(capacity + 1, np.int64)
    histogram[list(counts)] = list(counts.values())
    fixed, remaining = fix_dominant_bins(histogram)
    return fixed + best_fit_decreasing(remaining)


def fix_dominant_bins(histogram: np.ndarray) -> tuple[list[BinPattern], np.ndarray]:
    """Return the bins that can be fixed without losing optimality, and the remaining histogram.

    A dominant bin stays dominant as other items are removed, so it is fixed as many times as the
    item counts allow. Fixing a bin can make others dominant, so passes repeat until none is found.
    """
    histogram, fixed, previous_count = histogram.copy(), [], -1
    while len(fixed) > previous_count:
        previous_count = len(fixed)
        for length in np.flatnonzero(histogram)[::-1].tolist():
            while histogram[length] and (
                items := Counter(find_dominant_bin(histogram, length))
            ):
                n_bins = min(
                    int(histogram[item]) // count for item, count in items.items()
                )
                histogram[list(items)] -= n_bins * np.array(list(items.values()))
                fixed.append(BinPattern(n_bins, tuple(items.items())))
    return fixed, histogram


def find_dominant_bin(histogram: np.ndarray, length: int) -> list[int]:
    """Find a bin of up to three items that dominates all others containing an item of ``length``.

    Returns an empty list if none is found. Bin A dominates bin B if B's items can be partitioned
    into groups that each fit within one of A's items. Swapping them then turns any packing into one
    that contains A, without adding bins.
    """
    residual = len(histogram) - 1 - length
    available = histogram.copy()
    available[length] -= 1
    # The checks below never need more than three items of the same length.
    candidates = np.repeat(
        np.arange(residual + 1), np.minimum(available[: residual + 1], 3)
    )
    if not len(candidates):
        return [length]
    largest = int(candidates[-1])
    if largest == residual:
        return [length, largest]
    if len(candidates) >= 3 and candidates[:3].sum() <= residual:
        return []
    # At most two more items fit. A pair is dominated if its smaller item is no larger than the
    # filler paired with the largest item, or if its sum does not exceed the largest item.
    filler = candidates[:-1][candidates[:-1] <= residual - largest][-1:].tolist()
    larger_items = candidates[candidates > sum(filler)]
    pair_idx = np.searchsorted(larger_items, residual - larger_items, side="right") - 1
    pair_sums = (larger_items + larger_items[pair_idx])[
        pair_idx > np.arange(len(larger_items))
    ]
    return [] if (pair_sums > largest).any() else [length, largest, *filler]


def best_fit_decreasing(histogram: np.ndarray) -> list[BinPattern]:
    """Assign each item, longest first, to the fullest bin with enough residual capacity."""
    capacity = len(histogram) - 1
    by_residual: list[list[BinPattern]] = [[] for _ in histogram]
    by_residual[capacity].append(BinPattern(int(histogram.sum())))
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining, residual = int(histogram[length]), length
        while remaining:
            residual = next(r for r in range(residual, capacity + 1) if by_residual[r])
            best_fit = by_residual[residual].pop()
            # After receiving an item, a bin remains the best fit as long as another one fits.
            items_per_bin = min(residual // length, remaining)
            n_bins = min(best_fit.bins, remaining // items_per_bin)
            updated = BinPattern(n_bins, (*best_fit.runs, (length, items_per_bin)))
            by_residual[residual - items_per_bin * length].append(updated)
            if n_bins < best_fit.bins:
                by_residual[residual].append(
                    BinPattern(best_fit.bins - n_bins, best_fit.runs)
                )
            remaining -= n_bins * items_per_bin
    return [pattern for patterns in by_residual[:capacity] for pattern in patterns]
