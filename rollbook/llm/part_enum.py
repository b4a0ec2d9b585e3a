"""PartEnum signatures: sets that meet the similarity threshold always share a signature.

Based on Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins" (2006). The hash space is
split into partitions, and each partition into a few parts. A signature hashes a set's elements in a
combination of one partition's parts, and all such combinations are enumerated. Similar sets of
comparable size differ in few elements, so at least one combination contains no differences.
"""

import math
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import combinations

import numpy as np

from rollbook.llm.words import mix64


@dataclass(frozen=True)
class PartEnum:
    """Generates signatures for a Jaccard ``threshold``; each omits ``spared`` of ``parts`` parts.

    Set sizes are bucketed into geometric bands. A pair is matched in the band of its larger set, so
    a set gets signatures for its own band and sometimes the next. A ``margin`` above 1 uses more
    partitions than needed to guarantee one shared signature, so that similar sets share several.
    """

    threshold: Fraction
    parts: int = 3
    spared: int = 1
    margin: float = 1.15
    _layouts: dict = field(default_factory=dict, init=False, compare=False, repr=False)

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 <= self.spared < self.parts
            and self.margin >= 1
        ):
            raise ValueError(
                "needs 0 < threshold <= 1, 0 <= spared < parts and margin >= 1"
            )

    def bands(self, size: int) -> range:
        """Return the bands in which a set of this size can match a similar, non-identical set."""
        max_match_size = self._largest_partner(size)
        return (
            range(self._band(size), self._band(max_match_size) + 1)
            if max_match_size > size
            else range(0)
        )

    def signatures(self, elements: np.ndarray, band: int) -> np.ndarray:
        """Compute the 64-bit signatures of a set of hashes. ``elements`` must be sorted."""
        boundaries, combination_matrix, salts = self._layout(band)
        prefix_sums = np.concatenate([np.zeros(1, np.uint64), elements.cumsum()])
        part_sums = np.diff(
            prefix_sums[np.searchsorted(elements, boundaries)], append=prefix_sums[-1:]
        )
        return (part_sums.reshape(-1, self.parts) @ combination_matrix).ravel() + salts

    def count(self, band: int) -> int:
        """Return the number of signatures per set in a band."""
        return self._partitions(band) * math.comb(self.parts, self.spared)

    def least_shared(self, size: int, band: int) -> int:
        """Return the minimum number of signatures a set shares with any similar set in a band.

        A partition with d differences still has at least ``spared + 1 - d`` matching signatures.
        """
        max_match_size = min(self._largest_partner(size), self._largest_size(band))
        return self._partitions(band) * (self.spared + 1) - self._most_differences(
            size + max_match_size
        )

    @property
    def _band_ratio(self) -> float:
        return max(float(self.threshold) ** -2, 1.1)

    def _band(self, size: int) -> int:
        return int(math.log(size, self._band_ratio))

    def _largest_size(self, band: int) -> int:
        return math.ceil(self._band_ratio ** (band + 1))

    def _largest_partner(self, size: int) -> int:
        return size * self.threshold.denominator // self.threshold.numerator

    def _most_differences(self, combined_size: int) -> int:
        numerator, denominator = self.threshold.as_integer_ratio()
        return combined_size * (denominator - numerator) // (denominator + numerator)

    def _partitions(self, band: int) -> int:
        max_differences = self._most_differences(2 * self._largest_size(band))
        return math.ceil((self.margin * max_differences + 1) / (self.spared + 1)) + 1

    def _layout(self, band: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a band's part lower bounds, part combination matrix and per-signature salts."""
        if band not in self._layouts:
            num_parts = self._partitions(band) * self.parts
            part_combinations = list(
                combinations(range(self.parts), self.parts - self.spared)
            )
            self._layouts[band] = (
                np.arange(num_parts, dtype=np.uint64) * np.uint64(2**64 // num_parts),
                np.array(
                    [
                        [part in c for c in part_combinations]
                        for part in range(self.parts)
                    ],
                    np.uint64,
                ),
                mix64(
                    np.arange(self.count(band), dtype=np.uint64)
                    + np.uint64(band + 1 << 40)
                ),
            )
        return self._layouts[band]
