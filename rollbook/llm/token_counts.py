"""Exact token counts using a two-tier map-side lookup.

The first tier is a broadcast hash table of token counts for the corpus's most frequent pre-tokens.
Misses fall back to the second tier, the worker's cache and tokenizer. Neither texts nor their
pre-tokens are shuffled; each partition emits only a fixed-size summary.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.tokenizer import (
    TOKEN_ID_DTYPE,
    MAX_CACHED_BYTES,
    CachedEncoder,
    pre_tokenize,
    broadcast_tokenizer,
    sum_per_text,
    get_worker_encoder,
)
from rollbook.llm.words import slice_by_bytes
from rollbook.session import task_count

_SUMMARY_SCHEMA = "token array<binary>, count array<bigint>"
# Hash table slot layout. Key 0 marks an empty slot.
_SLOT_DTYPE = np.dtype([("key", "<u8"), ("length", "<u2")])


def count_tokens(
    docs: DataFrame, tokenizer_file: str, table_entries: int = 2**16
) -> DataFrame:
    """Add an ``n_tokens`` column with the number of token IDs in each ``text``.

    No special tokens are added and nothing is truncated; special token strings in a text get the
    tokenizer's usual handling. Null texts count as 0. An existing ``n_tokens`` column is replaced,
    and all rows and other columns are preserved. Empty input gives empty output. ``table_entries``
    affects only performance; the broadcast table uses at most 40 bytes per entry.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    slots = frequent_pre_tokens(docs, table_entries).mapInArrow(
        partial(_build_hash_table_batch, tokenizer=tokenizer), "slots binary"
    )
    table = docs.sparkSession.sparkContext.broadcast(
        b"".join(row.slots for row in slots.collect())
    )

    @F.arrow_udf("bigint")
    def n_tokens(texts: pa.Array) -> pa.Array:
        tiers = np.frombuffer(table.value, _SLOT_DTYPE), get_worker_encoder(tokenizer)
        counts = [
            _count_text_tokens(texts[chunk], *tiers) for chunk in slice_by_bytes(texts)
        ]
        return pa.chunked_array(counts, pa.int64()).combine_chunks()

    return docs.withColumn("n_tokens", n_tokens("text"))


def frequent_pre_tokens(docs: DataFrame, entries: int) -> DataFrame:
    """Return at most one row with up to ``entries`` pre-tokens and lower bounds on their counts.

    Builds a Misra-Gries summary per partition and merges them in two stages. Any short pre-token
    with a relative frequency above ``1 / entries`` is guaranteed to be included.
    """
    summaries = docs.select("text").mapInArrow(
        partial(_summarise, entries=entries), _SUMMARY_SCHEMA
    )
    for n_partitions in (math.isqrt(task_count(docs.sparkSession)), 1):
        merge = partial(_merge_summaries, entries=entries)
        summaries = summaries.repartition(n_partitions).mapInArrow(
            merge, _SUMMARY_SCHEMA
        )
    return summaries


def build_hash_table(tokens: Sequence[bytes], lengths: Sequence[int]) -> np.ndarray:
    """Build a linear-probing hash table with a load factor of at most 0.5."""
    table = np.zeros(1 << (2 * len(tokens) - 1).bit_length(), _SLOT_DTYPE)
    slot_keys = table["key"]
    for key, length in zip(_keys(tokens).tolist(), lengths):
        slot = (key >> 1) % len(table)
        while slot_keys[slot]:
            slot = (slot + 1) % len(table)
        table[slot] = key, length
    return table


def look_up_lengths(table: np.ndarray, tokens: Sequence[bytes]) -> np.ndarray:
    """Return each pre-token's encoded length, or -1 if it is not in the table."""
    keys = _keys(tokens)
    lengths = np.full(len(tokens), -1)
    pending = np.arange(len(tokens) if len(table) else 0)
    probe = 0
    while len(pending):
        slots = table[((keys[pending] >> 1) + probe) % len(table)]
        hit = slots["key"] == keys[pending]
        lengths[pending[hit]] = slots["length"][hit]
        pending = pending[~hit & (slots["key"] != 0)]
        probe = probe + 1
    return lengths


def _keys(tokens: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens)
    ) | np.uint64(1)


def _encoded_lengths(encoder: CachedEncoder, tokens: Sequence[bytes]) -> list[int]:
    return [len(ids) // TOKEN_ID_DTYPE.itemsize for ids in encoder.encode(tokens)]


def _count_text_tokens(
    texts: pa.Array, table: np.ndarray, encoder: CachedEncoder
) -> np.ndarray:
    tokens, text_offsets = pre_tokenize(texts)
    distinct_tokens = tokens.dictionary.to_numpy(zero_copy_only=False)
    lengths = look_up_lengths(table, distinct_tokens)
    is_miss = lengths < 0
    lengths[is_miss] = _encoded_lengths(encoder, distinct_tokens[is_miss].tolist())
    return sum_per_text(lengths, tokens, text_offsets)


def _summarise(
    batches: Iterator[pa.RecordBatch], entries: int
) -> Iterator[pa.RecordBatch]:
    def count_pre_tokens(texts: pa.Array) -> pa.Table:
        tokens, _ = pre_tokenize(texts)
        counts = np.bincount(tokens.indices.to_numpy())
        is_short = pc.less_equal(pc.binary_length(tokens.dictionary), MAX_CACHED_BYTES)
        return pa.table(
            {"token": tokens.dictionary.cast("binary"), "count": counts}
        ).filter(is_short)

    slices = (
        batch["text"][chunk]
        for batch in batches
        for chunk in slice_by_bytes(batch["text"])
    )
    return _heavy_hitters(map(count_pre_tokens, slices), entries)


def _merge_summaries(
    batches: Iterator[pa.RecordBatch], entries: int
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(batch["token"], batch["count"]))
    tables = (
        pa.table({"token": token.values, "count": count.values})
        for token, count in rows
    )
    return _heavy_hitters(tables, entries)


def _heavy_hitters(
    count_tables: Iterator[pa.Table], entries: int
) -> Iterator[pa.RecordBatch]:
    summary = pa.schema({"token": pa.binary(), "count": pa.int64()}).empty_table()
    for counts in count_tables:
        merged = pa.concat_tables([summary, counts]).group_by(
            "token", use_threads=False
        )
        merged = merged.aggregate([("count", "sum")])
        totals = merged["count_sum"].to_numpy()
        if len(totals) > entries:
            totals = totals - np.partition(totals, -entries - 1)[-entries - 1]
        summary = pa.table({"token": merged["token"], "count": totals}).filter(
            totals > 0
        )
    arrays = [
        pa.ListArray.from_arrays([0, len(c)], c.combine_chunks())
        for c in summary.columns
    ]
    yield pa.record_batch(arrays, summary.column_names)


def _build_hash_table_batch(
    batches: Iterator[pa.RecordBatch], tokenizer: Broadcast
) -> Iterator[pa.RecordBatch]:
    tokens = [
        token for batch in batches for token in batch["token"].flatten().to_pylist()
    ]
    table = build_hash_table(
        tokens, _encoded_lengths(get_worker_encoder(tokenizer), tokens)
    )
    yield pa.record_batch({"slots": [table.tobytes()]})
