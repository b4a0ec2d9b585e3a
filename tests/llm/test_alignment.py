"""Test token alignment against a reference that encodes whole texts and maps bytes to tokens."""

import hashlib
import random
from collections import Counter
from functools import cache
from itertools import accumulate, cycle, pairwise

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rollbook.llm.alignment import ALIGNMENT_COLUMNS, LINK_SCORE_COLUMNS, Aligner
from rollbook.llm.diagonals import galloping_search, find_shared_ends
from rollbook.llm.queries import (
    ALIGNED_TOKENIZERS,
    COUNTING_TOKENIZER,
    read_table,
    token_alignment,
    tokenizer_file,
)
from rollbook.llm.vocabularies import read_vocabulary
from rollbook.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows

_rng = random.Random(2)
_TEXT_FRAGMENTS = [
    *" \n\r\t.,;:!?'#<>0xé日😀\u3000\xa0\x85",
    "  ",
    "the",
    "ing",
    "'s",
    "<s>",
    "<unk>",
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    "a piece's own space \u2581 can't be spelled",
    "<0x41> </s> ",
    "ha" * 3_000,
    generate_text(_rng, 30_000),
    *[
        "".join(_rng.choices(_TEXT_FRAGMENTS, k=_rng.randint(1, 30)))
        for _ in range(400)
    ],
]
# Includes duplicate rows, duplicate IDs and null IDs.
DOCS = [
    *enumerate(TEXTS),
    (3, TEXTS[3]),
    (3, "another"),
    (None, "no id"),
    (None, "no id"),
]


@cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor]:
    path_a, path_b = map(tokenizer_file, ALIGNED_TOKENIZERS)
    byte_tokenizer = Tokenizer.from_file(path_a)
    byte_tokenizer.encode_special_tokens = True
    return byte_tokenizer, SentencePieceProcessor(model_file=path_b)


@cache
def plain_alignment(text: str | None) -> tuple[list, list]:
    """Return the reference alignment groups (start, end, ids_a, ids_b) and linked token ID pairs."""
    if not text:
        return [], []
    byte_tokenizer, sp_tokenizer = libraries()
    encoded = byte_tokenizer.encode(f" {text}", add_special_tokens=False)
    ids_b = sp_tokenizer.encode(text)
    piece_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if sp_tokenizer.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(ids_b, sp_tokenizer.id_to_piece(ids_b))
    ]
    ids_a = encoded.ids
    if (
        b"".join(piece_bytes) != f" {text}".encode()
        or byte_tokenizer.decode(ids_a) != f" {text}"
    ):
        return [], []
    tokenizations = encoded.tokens, piece_bytes
    byte_to_token_maps = [
        [index for index, token in enumerate(tokens) for _ in token]
        for tokens in tokenizations
    ]
    boundaries = sorted(
        set.intersection(
            *({0, *accumulate(map(len, tokens))} for tokens in tokenizations)
        )
    )
    ids_with_maps = list(zip((ids_a, ids_b), byte_to_token_maps))
    groups = [
        (
            start,
            end,
            *(
                ids[byte_to_token[start] : byte_to_token[end - 1] + 1]
                for ids, byte_to_token in ids_with_maps
            ),
        )
        for start, end in pairwise(boundaries)
    ]
    return groups, [(ids_a[a], ids_b[b]) for a, b in set(zip(*byte_to_token_maps))]


def reference_report(docs) -> Counter:
    link_counts = Counter(link for _, text in docs for link in plain_alignment(text)[1])
    max_counts = {
        id_b: count
        for (_, id_b), count in sorted(link_counts.items(), key=lambda item: item[1])
    }
    report = Counter()
    for doc_id, text in docs:
        groups, links = plain_alignment(text)
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in g[2:]) for g in groups
        )
        report[
            doc_id,
            sum(len(group[2]) for group in groups),
            sum(len(group[3]) for group in groups),
            len(groups),
            len(links),
            sum(link_counts[link] == max_counts[link[1]] for link in links),
            sum(link_counts[link] for link in links),
            serialized and hashlib.sha256(serialized.encode()).hexdigest(),
        ] += 1
    return report


@pytest.fixture(scope="module")
def aligner(spark):
    return Aligner(spark, *map(tokenizer_file, ALIGNED_TOKENIZERS))


@pytest.fixture(scope="module")
def aligned(spark, aligner):
    return materialize(aligner.align(documents(spark, DOCS)), "alignment")


@pytest.mark.parametrize("lane_tokens", [1, 7, 10**6])
@pytest.mark.parametrize("disagreement", [0, 0.01, 0.5, 1])
def test_find_shared_ends_marks_only_common_boundaries(lane_tokens, disagreement):
    rng = np.random.default_rng(lane_tokens)
    for size in (1, 2, 9, 3_000):
        mask_a = rng.random(size) < 0.4
        mask_b = mask_a ^ (rng.random(size) < disagreement)
        ends_a, ends_b = (
            np.append(np.flatnonzero(mask), size) + 1 for mask in (mask_a, mask_b)
        )
        is_shared_a, is_shared_b = find_shared_ends(ends_a, ends_b, lane_tokens)
        assert (is_shared_a == np.isin(ends_a, ends_b)).all() and (
            is_shared_b == np.isin(ends_b, ends_a)
        ).all()


def test_galloping_search_bounds_probes_on_long_ranges():
    probe_sizes = []

    def reaches_target(_, tokens):
        probe_sizes.append(tokens.size)
        return tokens >= 100_000

    assert galloping_search(
        reaches_target, np.array([0, 5]), np.array([10**9, 9])
    ).tolist() == [100_000, 9]
    assert len(probe_sizes) < 18 and sum(probe_sizes) < 200_000


def test_groups_match_reference_alignment(aligner, aligned):
    expected = [
        (doc_id, group_index, *group)
        for doc_id, text in DOCS
        if doc_id is not None
        for group_index, group in enumerate(plain_alignment(text)[0])
    ]
    assert rows(aligner.groups(aligned.filter("doc_id IS NOT NULL"))) == sorted(
        expected
    )


@pytest.mark.parametrize("table_entries", [1, 5_000, 2**21])
def test_scores_are_independent_of_broadcast_table_size(
    aligner, aligned, table_entries
):
    hashed_df = aligned.withColumn("digest", aligner.groups_sha256())
    scored_df = aligner.score_links(
        hashed_df, aligner.count_links(aligned), table_entries
    )
    actual = rows(
        scored_df, "doc_id", *ALIGNMENT_COLUMNS[:3], *LINK_SCORE_COLUMNS, "digest"
    )
    assert Counter(actual) == reference_report(DOCS)
    assert [row[0] for row in actual if row[1:] == (0,) * 6 + ("",)] == [
        0,
        1,
        len(EDGE_CASE_TEXTS),
    ]


def test_report_matches_reference_on_sample_data(spark, small_data):
    docs = rows(read_table(spark, small_data, "documents"), "doc_id", "text")
    assert Counter(rows(token_alignment(spark, small_data))) == reference_report(docs)


@pytest.mark.parametrize("docs", [[], [(1, None)], [(1, "one word more")]])
def test_preserves_extra_columns_and_handles_empty_input(spark, aligner, docs):
    extra_columns = ["aligned", "own", "row", "rare", "pair"]
    aligned_df = aligner.align(
        with_conflicting_columns(
            documents(spark, docs), "n_a", "N_BEST", *extra_columns
        )
    )
    scored_df = aligner.score_links(aligned_df, aligner.count_links(aligned_df))
    expected = [
        (*row[:-1], *["mine"] * len(extra_columns)) for row in reference_report(docs)
    ]
    assert (
        rows(
            scored_df,
            "doc_id",
            *ALIGNMENT_COLUMNS[:3],
            *LINK_SCORE_COLUMNS,
            *extra_columns,
        )
        == expected
    )


def test_rejects_lossy_tokenizer():
    with pytest.raises(ValueError, match="exact bytes"):
        read_vocabulary(tokenizer_file(COUNTING_TOKENIZER))


def plain_carry(text: str | None, how: str, onto: str) -> list[float]:
    """Return the expected `Aligner.carry` output for source token values cycling from 0 to 6."""
    byte_tokenizer, sp_tokenizer = libraries()

    def get_piece_length(token_id: int) -> int:
        return (
            1
            if sp_tokenizer.is_byte(token_id)
            else len(sp_tokenizer.id_to_piece(token_id).replace("▁", " ").encode())
        )

    source_values, target_values = cycle(range(7)), []
    for start, end, ids_a, ids_b in plain_alignment(text)[0]:
        token_sizes = [
            len(byte_tokenizer.id_to_token(token_id)) for token_id in ids_a
        ], [*map(get_piece_length, ids_b)]
        source_sizes, target_sizes = token_sizes if onto == "b" else token_sizes[::-1]
        values = [next(source_values) for _ in source_sizes]
        mean = sum(value * size for value, size in zip(values, source_sizes)) / (
            end - start
        )
        target_values += [
            {
                "share": sum(values) * size / (end - start),
                "mean": mean,
                "max": max(values),
            }[how]
            for size in target_sizes
        ]
    return target_values


@pytest.mark.parametrize(("onto", "tokens"), [("b", "n_a"), ("a", "n_b")])
def test_carry_aggregates_values_per_alignment_group(aligner, aligned, onto, tokens):
    values_expr = (
        f"transform(array_repeat(0, int({tokens})), (zero, n) -> n % 7) AS numbers"
    )
    methods = ("share", "mean", "max")
    # Replicate the long texts enough that a batch is unpacked in multiple slices.
    replicate_expr = "explode(sequence(1, IF(n_a > 10000, 12, 1)))"
    result_df = aligned.selectExpr("*", values_expr, replicate_expr).select(
        "text", *[aligner.carry("numbers", how, onto).alias(how) for how in methods]
    )
    get_expected = cache(plain_carry)
    for row in result_df.collect():
        for how in methods:
            np.testing.assert_allclose(row[how], get_expected(row.text, how, onto))


def test_missing_values_do_not_affect_other_groups_or_documents(spark, aligner):
    loss_arrays = [
        [1.0, None, 3.0],
        None,
        [1.0, 2.0],
        [float("nan"), 2.0, float("-inf")],
        [],
    ]
    docs = [(n, "in the end", losses) for n, losses in enumerate(loss_arrays)] + [
        (5, None, []),
        (6, "", [1.0]),
    ]
    schema = "doc_id int, text string, loss array<double>"
    expected = [
        [1.0, None, 3.0],
        None,
        None,
        [None, 2.0, float("-inf")],
        None,
        [],
        None,
    ]
    for row_slice in (slice(None), slice(5, None), slice(0)):
        aligned_df = aligner.align(
            spark.createDataFrame(docs[row_slice], schema).coalesce(1)
        )
        assert (
            rows(aligned_df.select("doc_id", aligner.carry("loss")))
            == [*enumerate(expected)][row_slice]
        )
    with pytest.raises(ValueError, match="median"):
        aligner.carry("loss", "median")
