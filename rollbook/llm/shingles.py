"""Executor-side steps of the Jaccard join: word shingling, signature generation and comparison."""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from rollbook.llm.part_enum import PartEnum
from rollbook.llm.words import TokenizedTexts, slice_by_bytes, window_hashes

_INT64_LIST_TYPE = pa.list_(pa.int64())
_BAND_TYPE = pa.struct(
    {"band": pa.int32(), "least_shared": pa.int64(), "signatures": _INT64_LIST_TYPE}
)

SIGNATURE_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "band": pa.int32(), "signatures": _INT64_LIST_TYPE}
)
SHINGLE_SET_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "shingles": pa.binary(),
        "bands": pa.list_(_BAND_TYPE),
    }
)
LINK_SCHEMA = pa.schema(
    dict.fromkeys(["i", "j", "intersection_size", "union_size"], pa.int64())
)

_MATRIX_CELLS = 2**22
_SLICE_BYTES = 2**19


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes."""
    words = TokenizedTexts(pc.ascii_lower(texts))
    word_hashes = words.hashes()[0]
    shingles = window_hashes(word_hashes, width)
    for start, end in pairwise(words.first.tolist()):
        if end - start >= width:
            sorted_shingles = np.sort(shingles[start : end - width + 1])
            yield sorted_shingles[
                np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
            ]
        else:
            fallback_shingles = (
                [xxhash.xxh3_64_intdigest(word_hashes[start:end].tobytes())]
                if end > start
                else []
            )
            yield np.array(fallback_shingles, np.uint64)


def sign_texts(
    batches: Iterator[pa.RecordBatch], width: int, scheme: PartEnum
) -> Iterator[pa.RecordBatch]:
    """Compute per-band signatures for (doc_id, text) batches, as ``SIGNATURE_SCHEMA`` rows."""
    for docs in _slice_batches(batches):
        sets = shingle_sets(docs["text"], width)
        rows = [
            (doc_id, band, scheme.signatures(shingles, band).view(np.int64))
            for doc_id, shingles in zip(docs["doc_id"].to_pylist(), sets)
            for band in scheme.bands(len(shingles))
        ]
        yield _as_batch(rows, SIGNATURE_SCHEMA)


def describe_sets(
    batches: Iterator[pa.RecordBatch], width: int, scheme: PartEnum
) -> Iterator[pa.RecordBatch]:
    """Convert (doc_id, text, private) batches to ``SHINGLE_SET_SCHEMA`` rows.

    ``private`` holds the per-band count of signatures unique to the document. Only bands in which
    a match is still possible are emitted; if there are none, ``shingles`` is null.
    """
    for docs in _slice_batches(batches):
        rows = []
        doc_counts = zip(docs["doc_id"].to_pylist(), docs["private"].to_pylist())
        for (doc_id, unique_counts), shingles in zip(
            doc_counts, shingle_sets(docs["text"], width)
        ):
            size = len(shingles)
            unique_counts = dict(unique_counts or ())
            bands = []
            for band in scheme.bands(size):
                min_shared = scheme.least_shared(size, band)
                if scheme.count(band) - unique_counts.get(band, 0) >= min_shared:
                    bands.append(
                        (
                            band,
                            min_shared,
                            scheme.signatures(shingles, band).view(np.int64),
                        )
                    )
            digest = xxhash.xxh3_128_digest(shingles.tobytes())
            rows.append(
                (doc_id, size, digest, shingles.tobytes() if bands else None, bands)
            )
        yield _as_batch(rows, SHINGLE_SET_SCHEMA)


def compare_blocks(
    batches: Iterator[pa.RecordBatch], threshold: Fraction, spanning: bool
) -> Iterator[pa.RecordBatch]:
    """Compare each row's two lists of (id, component, shingles) and yield ``LINK_SCHEMA`` matches.

    If ``spanning`` is set, emit only the links needed to connect the same components.
    """
    for batch in batches:
        for blocks in zip(*batch.columns):
            left, right = (block.values for block in blocks)
            ids = [block.field("id").to_numpy() for block in (left, right)]
            sets = [
                [
                    np.frombuffer(data, np.uint64)
                    for data in block.field("shingles").to_pylist()
                ]
                for block in (left, right)
            ]
            intersections = intersection_sizes(*sets)
            unions = (
                np.add.outer(*([len(s) for s in side] for side in sets)) - intersections
            )
            is_match = (
                intersections * threshold.denominator >= unions * threshold.numerator
            )
            components = [
                block.field("component").to_numpy().copy() for block in (left, right)
            ]
            is_match &= np.not_equal.outer(*components)
            i, j = (
                _spanning_links(is_match, *components)
                if spanning
                else np.nonzero(is_match)
            )
            endpoints = np.sort([ids[0][i], ids[1][j]], axis=0)
            if len(i):
                yield pa.record_batch(
                    [*endpoints, intersections[i, j], unions[i, j]], schema=LINK_SCHEMA
                )


def intersection_sizes(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes of the left and right sets by matrix multiplication."""
    elements, col_indices = np.unique(np.concatenate(left + right), return_inverse=True)
    row_indices = np.repeat(
        np.arange(len(left + right)), [len(s) for s in left + right]
    )
    sizes = np.zeros((len(left), len(right)), np.int64)
    chunk_size = max(1, _MATRIX_CELLS // len(left + right))
    for start in range(0, len(elements), chunk_size):
        incidence = np.zeros(
            (len(left + right), min(chunk_size, len(elements) - start)), np.float32
        )
        in_chunk = (start <= col_indices) & (col_indices < start + chunk_size)
        incidence[row_indices[in_chunk], col_indices[in_chunk] - start] = 1
        sizes += (incidence[: len(left)] @ incidence[len(left) :].T).astype(np.int64)
    return sizes


def _spanning_links(
    is_match: np.ndarray, left_components: np.ndarray, right_components: np.ndarray
) -> np.ndarray:
    """Return the row and column indices of links that form a spanning forest of the components."""
    links = []
    for i in np.flatnonzero(is_match.any(axis=1)):
        matches = np.flatnonzero(is_match[i] & (right_components != left_components[i]))
        if len(matches):
            merged_components, first_indices = np.unique(
                right_components[matches], return_index=True
            )
            links += [(i, j) for j in matches[first_indices]]
            for components in (left_components, right_components):
                components[np.isin(components, merged_components)] = left_components[i]
    return np.array(links, np.int64).reshape(-1, 2).T


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into small slices of whole texts, since a worker retains its peak memory."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"], _SLICE_BYTES)
    )


def _as_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = [[row[i] for row in rows] for i in range(len(schema))]
    return pa.record_batch(list(map(pa.array, columns, schema.types)), schema=schema)
