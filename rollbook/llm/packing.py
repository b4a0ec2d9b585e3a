"""Pack documents into training sequences, splitting only those longer than a sequence.

The bin-packing plan is computed for the whole corpus from a histogram of piece lengths. Pieces are
then numbered in length order, and each row number maps to a slot in the plan. No space is wasted at
partition boundaries, and the result doesn't depend on partitioning.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.bin_plan import BinPattern, plan_bins
from rollbook.llm.columns import pack_into_struct, null_safe_join_key
from rollbook.llm.tokenizer import (
    TOKEN_ID_DTYPE,
    pre_tokenize,
    broadcast_tokenizer,
    sum_per_text,
    get_worker_encoder,
)
from rollbook.llm.words import slice_by_bytes
from rollbook.operators.ranking import number_rows, rank_first
from rollbook.operators.schema import create_inline_table
from rollbook.sources.scratch import snapshot

SEQUENCE_LENGTH = 2048

_PIECE_SCHEMA = "piece int, start bigint, length bigint, ids binary"
_PIECE_TYPES = (pa.int32(), pa.int64(), pa.int64(), pa.binary())
_SLOT_SCHEMA = (
    "length long, first long, last long, first_sequence long, bins long, offset long"
)


def number_duplicate_ids(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and a 0-based ``copy`` index within each id, longest text first.

    Null is treated as a regular id, and empty input returns no rows.
    """
    size_expr = "-coalesce(octet_length(text), 0) AS size"
    rows = docs.selectExpr(
        "doc_id", "text", f"{null_safe_join_key('doc_id')} AS key", size_expr
    )
    ranked = rank_first(
        rows.withColumn("draw", F.xxhash64("text")), "size", ["draw"], ["key"]
    )
    return ranked.selectExpr("doc_id", "text", "rank - 1 AS copy")


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = 0,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split into pieces of up to ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` within the document, ``length``, and ``ids``
    as little-endian uint32 values. The first piece holds the remainder and the others are full.
    Null or empty text produces only ``end_id``. Each row is a separate document: duplicate rows
    produce duplicate pieces, and null ids are preserved. Columns in ``keep`` are passed through
    after ``doc_id``. Empty input returns no rows.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    split_fn = partial(
        _tokenize_and_split_batches,
        tokenizer=tokenizer,
        capacity=capacity,
        end_id=end_id,
    )
    texts = docs.selectExpr("bigint(doc_id)", *keep, "text")
    passthrough_fields = [f"{name} {dtype}" for name, dtype in texts.dtypes[:-1]]
    return texts.mapInArrow(split_fn, ", ".join([*passthrough_fields, _PIECE_SCHEMA]))


def pack(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (doc_id, piece, length, ...).

    Sequences are numbered from 0 and filled from offset 0 without gaps. Pieces of equal length are
    assigned round-robin in id hash order, so results are deterministic and duplicate pieces go to
    different sequences where the plan allows. Existing ``sequence_id`` and ``offset`` columns are
    overwritten, and empty input returns no rows. Raises ``ValueError`` if any length is null or
    outside the range 1 to ``capacity``.
    """
    keyed = pack_into_struct(pieces, "sequence_id", "offset").selectExpr(
        "doc",
        "bigint(doc.length) AS length",
        "xxhash64(doc.doc_id, doc.piece) AS draw",
        "monotonically_increasing_id() AS key",
    )
    checkpoint = snapshot(
        keyed, "pieces", fitting=f"count_if(length BETWEEN 1 AND {capacity})"
    )
    if checkpoint.measures["fitting"] < checkpoint.rows:
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    # Safe to collect: capacity bounds the size of the histogram and plan, regardless of row count.
    length_counts = dict(checkpoint.table.groupBy("length").count().collect())
    slots = create_inline_table(
        pieces.sparkSession,
        _iter_slots(plan_bins(length_counts, capacity)),
        _SLOT_SCHEMA,
    )
    assignments = (
        number_rows(checkpoint.table.drop("doc"), ["length", "draw", "key"], "number")
        .join(F.broadcast(slots), "length")
        .filter("number BETWEEN first AND last")
        .selectExpr(
            "key",
            "first_sequence + (number - first) % bins AS sequence_id",
            "offset + (number - first) div bins * length AS offset",
        )
    )
    return checkpoint.table.join(assignments, "key").select(
        "doc.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    pieces_expr = (
        "sort_array(collect_list(struct(offset, doc_id, length, ids))) AS pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(F.expr(pieces_expr))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (head, ids) -> concat(head, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )


def _iter_slots(patterns: list[BinPattern]) -> Iterator[tuple[int, ...]]:
    """Yield the range of piece row numbers assigned to each run of each pattern."""
    runs, sequence_id = [], 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.runs:
            runs.append((length, sequence_id, pattern.bins, offset, repeats))
            offset += length * repeats
        sequence_id += pattern.bins
    row_number = 0
    for length, sequence_id, bins, offset, repeats in sorted(runs):
        yield length, row_number, row_number + bins * repeats - 1, sequence_id, bins, offset
        row_number += bins * repeats


def _tokenize_and_split_batches(
    batches: Iterator[pa.RecordBatch], tokenizer: Broadcast, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"])
    ):
        tokens, text_offsets = pre_tokenize(docs["text"])
        unique_tokens = tokens.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = pa.array(
            get_worker_encoder(tokenizer).encode(unique_tokens), pa.large_binary()
        )
        sizes = sum_per_text(
            pc.binary_length(encoded).to_numpy() // TOKEN_ID_DTYPE.itemsize,
            tokens,
            text_offsets,
        )
        token_ids = np.frombuffer(
            encoded.take(tokens.indices).buffers()[2], TOKEN_ID_DTYPE, sizes.sum()
        )
        token_ids = np.insert(token_ids, sizes.cumsum(), end_id)
        rows = []
        for doc_index, ids in enumerate(np.split(token_ids, (sizes + 1).cumsum()[:-1])):
            boundaries = [
                0,
                *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity),
            ]
            for piece, (start, end) in enumerate(pairwise(boundaries)):
                rows.append(
                    (doc_index, piece, start, end - start, ids[start:end].tobytes())
                )
        doc_indices, *piece_columns = zip(*rows)
        passthrough = docs.drop_columns("text").take(list(doc_indices))
        names = [*passthrough.column_names, "piece", "start", "length", "ids"]
        yield pa.record_batch(
            [*passthrough.columns, *map(pa.array, piece_columns, _PIECE_TYPES)], names
        )
