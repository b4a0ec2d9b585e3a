import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rollbook.llm.bin_plan import (
    best_fit_decreasing,
    find_dominant_bin,
    fix_dominant_bins,
    plan_bins,
)
from rollbook.llm.packing import assemble_sequences, tokenize_and_split, pack
from rollbook.llm.queries import (
    PACKING_TOKENIZER,
    best_fit_packing,
    read_table,
    tokenizer_file,
)
from rollbook.operators.schema import create_inline_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows

CAPACITY = 30
LENGTHS = st.lists(st.integers(1, CAPACITY), max_size=9) | st.lists(
    st.integers(6, 16), max_size=9
)


def count_lengths(lengths) -> np.ndarray:
    return np.bincount(np.array(lengths, int), minlength=CAPACITY + 1)


def expand_patterns(patterns) -> list[list[int]]:
    return [
        [n for n, k in p.runs for _ in range(k)]
        for p in patterns
        for _ in range(p.bins)
    ]


@cache
def fewest_bins(lengths: tuple[int, ...], loads: tuple[int, ...] = ()) -> int:
    if not lengths:
        return len(loads)
    bins = enumerate((*loads, 0))
    options = [(*loads[:n], load + lengths[0], *loads[n + 1 :]) for n, load in bins]
    return min(
        fewest_bins(lengths[1:], tuple(sorted(o)))
        for o in options
        if max(o) <= CAPACITY
    )


def assert_contiguous(pieces, capacity: int) -> int:
    end_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == end_offsets[piece.sequence_id]
        end_offsets[piece.sequence_id] += piece.length
    assert max(end_offsets.values()) <= capacity and sorted(end_offsets) == list(
        range(len(end_offsets))
    )
    return len(end_offsets)


def reference_pieces(docs, capacity: int) -> Counter:
    tokenizer = Tokenizer.from_file(tokenizer_file(PACKING_TOKENIZER))
    pieces = Counter()
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(0, end - capacity)
            pieces[doc_id, piece, start, end - start, ids[start:end].tobytes()] += 1
    return pieces


@settings(database=None, deadline=None, max_examples=400)
@given(LENGTHS)
def test_reduction_preserves_optimal_bin_count(lengths):
    fixed, remaining_counts = fix_dominant_bins(count_lengths(lengths))
    remaining = np.repeat(np.arange(CAPACITY + 1), remaining_counts).tolist()
    assert sorted(sum(expand_patterns(fixed), remaining)) == sorted(lengths)
    assert all(sum(items) <= CAPACITY for items in expand_patterns(fixed))
    assert len(expand_patterns(fixed)) + fewest_bins(tuple(remaining)) == fewest_bins(
        tuple(lengths)
    )


@pytest.mark.parametrize(
    "lengths, dominant",
    [
        ([28, 3], [28]),
        ([20, 10, 1, 1, 1], [20, 10]),
        ([18, 11, 6, 5], [18, 11]),
        ([14, 9, 8, 6], [14, 9, 6]),
        ([14, 10, 8, 8], []),
        ([20, 9, 3, 3, 3], []),
    ],
)
def test_dominant_bins(lengths, dominant):
    assert find_dominant_bin(count_lengths(lengths), lengths[0]) == dominant


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, CAPACITY), max_size=80))
def test_patterns_match_per_item_best_fit(lengths):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= CAPACITY), default=0
        )
        loads = [
            *(Counter(loads) - Counter([best_load])).elements(),
            best_load + length,
        ]
    assert sorted(
        map(sum, expand_patterns(best_fit_decreasing(count_lengths(lengths))))
    ) == sorted(loads)


def test_plan_size_is_bounded_for_large_corpus():
    rng = random.Random(0)
    counts = {length: rng.randrange(10**11 // length) for length in range(1, 2049)}
    patterns = plan_bins(counts, 2048)
    assert len(patterns) < 3 * 2048
    assert (
        sum(p.bins for p in patterns)
        < 1.001 * sum(n * c for n, c in counts.items()) / 2048
    )


def test_packed_sequences_match_tokenizer_ids(spark, many_partitions):
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        *(generate_text(rng, n % 40) for n in range(80)),
    ]
    docs = [
        *enumerate(texts),
        (None, "no id"),
        (5, texts[5]),
        (999, generate_text(rng, 8_000)),
    ]
    docs_df = with_conflicting_columns(documents(spark, docs), "length", "ids")
    pieces_df = tokenize_and_split(docs_df, tokenizer_file(PACKING_TOKENIZER), 64)
    packed_df = pack(with_conflicting_columns(pieces_df, "offset", "key"), 64)
    actual = packed_df.collect()
    assert Counter(tuple(piece[:5]) for piece in actual) == reference_pieces(docs, 64)
    assert_contiguous(actual, 64)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    for piece in actual:
        assert sequences[piece.sequence_id][4 * piece.offset :].startswith(piece.ids)


def test_packing_is_independent_of_partitioning(spark):
    pieces_df = spark.range(500).selectExpr(
        "id AS doc_id", "0 AS piece", "1 + id * id % 23 AS length"
    )
    assert rows(pack(pieces_df.coalesce(1), CAPACITY)) == rows(
        pack(pieces_df.repartition(5), CAPACITY)
    )


@pytest.mark.parametrize("length", [None, 0, CAPACITY + 1])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="length"):
        pack(
            create_inline_table(
                spark, [(1, 0, length)], "doc_id int, piece int, length int"
            ),
            CAPACITY,
        )


def test_empty_input_returns_no_pieces(spark):
    assert pack(
        tokenize_and_split(documents(spark, []), tokenizer_file(PACKING_TOKENIZER))
    ).isEmpty()


def test_packs_corpus_with_minimal_padding(spark, medium_data):
    actual = best_fit_packing(spark, medium_data).collect()
    docs = rows(read_table(spark, medium_data, "documents"), "doc_id", "text")
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in reference_pieces(docs, 2048).elements()
    ]
    assert sorted(tuple(piece[:5]) for piece in actual) == sorted(expected)
    assert (
        assert_contiguous(actual, 2048)
        <= 1.01 * sum(piece.length for piece in actual) / 2048
    )
