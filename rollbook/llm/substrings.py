"""Corpus-wide deduplication of repeated substrings.

Most word windows occur only once. A count-min sketch never underestimates, so it rules out nearly
all of them for a few bytes each. Only the remaining candidates go through an exact aggregation to
find their first occurrences. Texts are shuffled once, into bounded-size blocks reused by all passes.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.llm.columns import pack_into_struct
from rollbook.llm.count_min import CountMin
from rollbook.llm.routing import MESSAGE_SCHEMA
from rollbook.llm.words import (
    SLICE_BYTES,
    TokenizedTexts,
    sliding_reduce,
    window_hashes,
)

_OCCURRENCE_SCHEMA = "high bigint, low bigint, doc_id bigint, spot bigint"
_RESULT_SCHEMA = (
    "kept_text string, n_words bigint, n_removed bigint, removed array<array<bigint>>"
)
_BYTES_PER_WORD = 6
_BYTES_PER_ROW = 64
_MAX_DOC_ID = 2**63 - 1


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = 20,
    block_bytes: int = SLICE_BYTES,
    counters_per_item: float = 8,
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that has an earlier occurrence.

    Occurrences are ordered by ``doc_id``, then by start position. Windows are taken from the input
    text and compared by 128-bit fingerprint. Adds or replaces the columns ``n_words``,
    ``n_removed`` and ``removed`` (the removed [start, end) word ranges). Whitespace in the
    remaining text is preserved.

    No rows are dropped. Null texts stay null and have zero words, and texts shorter than a window
    are unchanged. Null IDs sort last. Ties on ID are broken deterministically, so a repeated row
    counts as a later duplicate. A text larger than a block is read in full by one task. Empty input
    gives empty output. ``block_bytes`` and ``counters_per_item`` affect only performance.
    """
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    packed_df = pack_into_struct(docs, *result_schema.names[1:])
    size_expr = (
        f"coalesce(sum(coalesce(octet_length(doc.text), 0) + {_BYTES_PER_ROW}), 1)"
    )
    total_bytes = packed_df.selectExpr(size_expr).first()[0]
    n_anchors = total_bytes / _BYTES_PER_WORD * _DocumentBlock.anchors_per_word(window)
    sketch = CountMin.for_items(
        math.ceil(total_bytes / block_bytes), n_anchors, counters_per_item
    )
    block_expr = f"int(pmod(xxhash64(doc.doc_id, doc.text), {sketch.blocks}))"
    blocks = packed_df.selectExpr(f"{block_expr} AS block", "doc").groupBy("block")

    def sketch_block(block: pa.Table) -> pa.Table:
        return _DocumentBlock(block, window).sketched(sketch)

    def find_candidates(block: pa.Table, singletons: pa.Table) -> pa.Table:
        return _DocumentBlock(block, window).occurrences(sketch, singletons)

    def deduplicate_block(block: pa.Table, dedup_info: pa.Table) -> pa.Table:
        return _DocumentBlock(block, window).cut(sketch, dedup_info)

    singletons_df = sketch.single_counters(
        blocks.applyInArrow(sketch_block, MESSAGE_SCHEMA)
    )
    # Both passes below reuse this shuffle, so the sketch is merged and redistributed only once.
    singletons_df = singletons_df.repartition("block")
    # Only first occurrences are needed, so map-side aggregation reduces even the hottest key.
    first_occurrences_df = (
        blocks.cogroup(singletons_df.groupBy("block"))
        .applyInArrow(find_candidates, _OCCURRENCE_SCHEMA)
        .groupBy("high", "low")
        .agg(F.expr("min(struct(doc_id, spot)).spot AS spot"))
        .selectExpr("int(spot >> 32) AS block", f"int(spot & {2**32 - 1}) AS start")
        .groupBy("block")
        .agg(F.expr("collect_list(start) AS firsts"))
    )
    dedup_info_df = singletons_df.unionByName(
        first_occurrences_df, allowMissingColumns=True
    )
    return (
        blocks.cogroup(dedup_info_df.groupBy("block"))
        .applyInArrow(
            deduplicate_block, StructType([*packed_df.schema, *result_schema])
        )
        .withColumn(
            "doc", F.col("doc").withField("text", F.coalesce("kept_text", "doc.text"))
        )
        .select("doc.*", *result_schema.names[1:])
    )


class _DocumentBlock:
    """The documents in one block, ordered deterministically across passes and task retries.

    A window's sketch key is its anchor (minimizer): its half-length n-gram with the lowest hash.
    Adjacent windows usually share an anchor and are counted together, while two occurrences of the
    same window have equal anchors at different positions and are counted separately. The sketch
    therefore never underestimates and needs only a fraction of the updates.
    """

    def __init__(self, rows: pa.Table, window: int):
        docs = rows["doc"].combine_chunks()
        sort_keys = pa.table({name: docs.field(name) for name in ("doc_id", "text")})
        order = pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
        self.number = rows["block"][0].as_py()
        self.docs = docs.take(order)
        self.words = TokenizedTexts(self.docs.field("text"))
        self.window = window
        self.opens = self.words.opens_window(window)[
            : max(0, len(self.words) - window + 1)
        ]
        self.hashes = self.words.hashes()
        self.choices = window // 2 + 1
        self.stretches = window_hashes(self.hashes[0], window - self.choices + 1)
        self.anchors = (
            sliding_reduce(np.minimum, self.stretches, self.choices) * self.opens
        )

    @staticmethod
    def anchors_per_word(window: int) -> float:
        return 2 / (window // 2 + 2)

    def sketched(self, sketch: CountMin) -> pa.Table:
        """Build a partial sketch of n-grams with the lowest hash in some window, including ties."""
        padded = np.pad(self.anchors, (self.choices - 1, 2 * self.choices))
        max_anchors = sliding_reduce(np.maximum, padded, self.choices)[
            : len(self.stretches)
        ]
        return sketch.partial(
            self.number, self.stretches[max_anchors == self.stretches]
        )

    def suspects(self, sketch: CountMin, singletons: pa.Table) -> np.ndarray:
        """Return the starting word indices of windows the sketch flags as possible duplicates."""
        runs = np.flatnonzero(np.diff(self.anchors, prepend=~self.anchors[:1]))
        repeated = sketch.may_repeat(self.anchors[runs], singletons)
        return np.flatnonzero(
            repeated.repeat(np.diff(runs, append=len(self.opens))) & self.opens
        )

    def occurrences(self, sketch: CountMin, singletons: pa.Table) -> pa.Table:
        """Return each candidate's fingerprint, doc ID and ``spot`` (packed block and start)."""
        starts = self.suspects(sketch, singletons)
        high, low = (
            window_hashes(self.hashes, self.window).take(starts, axis=1).view(np.int64)
        )
        doc_ids = (
            self.docs.field("doc_id").cast(pa.int64()).fill_null(_MAX_DOC_ID).to_numpy()
        )
        window_doc_ids = np.repeat(doc_ids, np.diff(self.words.first))[starts]
        positions = self.number << 32 | starts
        return pa.table(
            {"high": high, "low": low, "doc_id": window_doc_ids, "spot": positions}
        )

    def cut(self, sketch: CountMin, dedup_info: pa.Table) -> pa.Table:
        """Remove candidate windows, except for the first occurrences listed in ``firsts``."""
        first_starts = dedup_info["firsts"]
        candidates = self.suspects(sketch, dedup_info.filter(first_starts.is_null()))
        starts = candidates[
            ~np.isin(candidates, pc.list_flatten(first_starts).to_numpy())
        ]
        starts_by_doc = np.split(
            starts, np.searchsorted(starts, self.words.first[1:-1])
        )
        texts, removed = [], []
        for doc_index, doc_starts in enumerate(starts_by_doc):
            ranges = self._covered(doc_starts) if len(doc_starts) else []
            texts.append(
                self._text_without(doc_index, ranges) if len(doc_starts) else None
            )
            removed.append([(r - self.words.first[doc_index]).tolist() for r in ranges])
        return pa.table(
            {
                "doc": self.docs,
                "kept_text": pa.array(texts, pa.binary()).view(pa.string()),
                "n_words": np.diff(self.words.first),
                "n_removed": [
                    sum(end - start for start, end in ranges) for ranges in removed
                ],
                "removed": pa.array(removed, pa.list_(pa.list_(pa.int64()))),
            }
        )

    def _covered(self, starts: np.ndarray) -> np.ndarray:
        """Merge overlapping or adjacent windows into [start, end) ranges, one per row."""
        breaks = np.flatnonzero(np.diff(starts) > self.window)
        ends = starts[np.append(breaks, -1)] + self.window
        return np.column_stack([starts[np.append(0, breaks + 1)], ends])

    def _text_without(self, doc_index: int, ranges: np.ndarray) -> bytes:
        """Remove each range and the whitespace after it, or before it if it ends the text."""
        words = self.words
        segments = []
        offset = words.bounds[doc_index]
        doc_end = words.first[doc_index + 1]
        for start, end in ranges:
            segments.append(words.data[offset : words.starts[start]].tobytes())
            if end == doc_end:
                return b"".join(segments).rstrip()
            offset = words.starts[end]
        return b"".join(
            [*segments, words.data[offset : words.bounds[doc_index + 1] - 1].tobytes()]
        )
