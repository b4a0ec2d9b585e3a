"""Feature hashing for batches of texts, vectorized over arrays of code points."""

import re
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rollbook.llm.words import mix64, to_byte_buffer

SLICE_BYTES = 2**18

_STEM_LETTERS = (4, 6)
_BLANK, _WORD, _MARK = range(3)
# Salts added to hashes to distinguish feature types.
_STEM, _SEVERAL_FORMS, _REPEATS = mix64(np.arange(1, 4, dtype=np.uint64))


@dataclass(frozen=True)
class Tokens:
    """Sparse token counts for a batch of size ``texts``.

    The token with hash ``hashes[n]`` occurs ``counts[n]`` times in text ``rows[n]``. A token is a
    lowercased word or run of punctuation. A stem is a token prefix, which the inflected forms of a
    rare word share. ``stems`` has one row of hashes per stem length, with 0 where the token is no
    longer than the stem.
    """

    texts: int
    rows: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray
    stems: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        lowered = pc.utf8_lower(texts).fill_null("")
        joined = to_byte_buffer(lowered, b" ")[0].tobytes().decode()
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        char_types = _classify_code_points(code_points)
        runs = np.flatnonzero(np.diff(char_types, prepend=-1))
        lengths = np.diff(runs, append=len(code_points))
        # A token hash sums its (position, character) hashes, so one cumsum also covers prefixes.
        positions = (np.arange(len(code_points)) - runs.repeat(lengths)).astype(
            np.uint64
        )
        hash_cumsum = np.append(
            np.uint64(0), mix64((positions + 1) << 21 | code_points).cumsum()
        )
        starts, lengths = (
            runs[char_types[runs] != _BLANK],
            lengths[char_types[runs] != _BLANK],
        )
        rows = (
            (pc.utf8_length(lowered).to_numpy() + 1)
            .cumsum()
            .searchsorted(starts, "right")
        )
        hashes = hash_cumsum[starts + lengths] - hash_cumsum[starts]
        unique, counts = _count_distinct_pairs(rows, hashes)
        starts, lengths = starts[unique], lengths[unique]
        stems = [
            (hash_cumsum.take(starts + n, mode="clip") - hash_cumsum[starts] + _STEM)
            * (lengths > n)
            for n in _STEM_LETTERS
        ]
        return cls(
            len(texts),
            rows[unique],
            hashes[unique].view(np.int64),
            counts,
            np.array(stems),
        )

    def per_text(self, values: np.ndarray | None = None) -> np.ndarray:
        """Sum ``values`` over each text's distinct tokens, or count those tokens if omitted."""
        return np.bincount(self.rows, values, self.texts)

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of each feature, including distinct tokens and stems.

        Binary features carry no frequency, so extra features mark each stem with multiple forms in
        the text and each doubling of the ratio of total to distinct tokens.
        """
        stem_rows = np.broadcast_to(self.rows, self.stems.shape)[self.stems != 0]
        unique, n_forms = _count_distinct_pairs(
            stem_rows, stems := self.stems[self.stems != 0]
        )
        multi_form = unique[n_forms > 1]
        ratios = self.per_text(self.counts) // np.maximum(self.per_text(), 1)
        repeat_rows, repeat_levels = np.nonzero(
            ratios[:, None] >= 2.0 ** np.arange(1, 32)
        )
        feature_groups = [
            (self.rows, self.hashes.view(np.uint64)),
            (stem_rows[unique], stems[unique]),
            (stem_rows[multi_form], stems[multi_form] + _SEVERAL_FORMS),
            (repeat_rows, repeat_levels.astype(np.uint64) + _REPEATS),
        ]
        rows, hashes = map(np.concatenate, zip(*feature_groups))
        return rows, hashes.view(np.int64)


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    lookup = np.zeros(sys.maxunicode + 1, np.int8)
    lookup[code_points] = _MARK
    for code_point in np.flatnonzero(lookup).tolist():
        if chr(code_point).isspace():
            lookup[code_point] = _BLANK
        elif re.match(r"\w", chr(code_point)):
            lookup[code_point] = _WORD
    return lookup[code_points]


def _count_distinct_pairs(
    rows: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a representative index and the count for each distinct (row, hash) pair."""
    keys = hashes + mix64(rows.astype(np.uint64) << 42)
    order = keys.argsort()
    group_starts = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
    return order[group_starts], np.diff(group_starts, append=len(keys))
