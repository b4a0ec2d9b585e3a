import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm import jaccard, shingles
from rollbook.llm.jaccard import (
    drop_near_duplicates,
    near_duplicate_classes,
    similar_pairs,
)
from rollbook.llm.part_enum import PartEnum
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import rows


def reference_shingles(text: str | None, width: int) -> frozenset:
    tokens = (text or "").encode().lower().split()
    starts = range(max(len(tokens) - width + 1, 1) if tokens else 0)
    return frozenset(tuple(tokens[start : start + width]) for start in starts)


def reference_similar_pairs(
    shingle_sets: list[frozenset], threshold_pct: int
) -> list[tuple[int, int, int, int]]:
    indexed_pairs = combinations(enumerate(shingle_sets), 2)
    pairs = ((i, j, len(a & b), len(a) + len(b)) for (i, a), (j, b) in indexed_pairs)
    return [
        (i, j, overlap, total - overlap)
        for i, j, overlap, total in pairs
        if overlap and 100 * overlap >= threshold_pct * (total - overlap)
    ]


def make_similar_texts() -> list[str | None]:
    """Generate texts for near-duplicate detection.

    Includes exact duplicates, near duplicates above and below the threshold, a transitive chain
    of overlapping texts, and texts with shared boilerplate.
    """
    rng = random.Random(1)
    base_text, boilerplate, long_text, chain_text = (
        generate_text(rng, n) for n in (120, 60, 20_000, 400)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "two WORDS",
        "É",
        "é",
        long_text,
        mutate_text(rng, long_text, 200),
    ]
    texts += [base_text] * 10 + [mutate_text(rng, base_text, n % 4) for n in range(60)]
    texts += [
        " ".join(words(chain_text)[start : start + 100]) for start in range(0, 300, 6)
    ]
    texts += [" ".join(words(long_text)[:n]) for n in range(1, 30)]
    texts += [f"{boilerplate} {generate_text(rng, n)}" for n in range(1, 40)]
    rng.shuffle(texts)
    return texts


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.sampled_from(
        [Fraction(1, 2), Fraction(4, 5), Fraction(17, 20), Fraction(99, 100)]
    ),
    st.sampled_from([(1, 0), (3, 1), (4, 2)]),
    st.integers(2, 600),
    st.floats(0, 1),
    st.booleans(),
)
def test_sets_at_the_threshold_share_enough_signatures(
    threshold, scheme_params, union_size, split_ratio, evenly_spaced
):
    scheme = PartEnum(threshold, *scheme_params)
    diff_size = int(union_size * (1 - threshold))
    elements = np.random.default_rng(union_size).integers(
        2**64, size=union_size, dtype=np.uint64
    )
    if evenly_spaced:
        elements[:diff_size] = [n * 2**64 // diff_size for n in range(diff_size)]
    b_only_count = int(diff_size * split_ratio)
    a = np.sort(elements[b_only_count:])
    b = np.sort(np.delete(elements, range(b_only_count, diff_size)))
    if diff_size:
        smaller_set_bands = scheme.bands(min(len(a), len(b)))
        common_band = [
            band
            for band in smaller_set_bands
            if band in scheme.bands(max(len(a), len(b)))
        ][0]
        shared_signatures = np.intersect1d(
            scheme.signatures(a, common_band), scheme.signatures(b, common_band)
        )
        assert all(
            len(shared_signatures) >= scheme.least_shared(len(s), common_band) >= 1
            for s in (a, b)
        )


def test_intersection_sizes_accumulate_across_chunks(monkeypatch):
    monkeypatch.setattr(shingles, "_MATRIX_CELLS", 20)
    sets = [np.arange(0, 50, step, dtype=np.uint64) for step in (1, 2, 3, 7)]
    assert shingles.intersection_sizes(sets[:2], sets[2:]).tolist() == [[17, 8], [9, 4]]


@pytest.mark.parametrize(
    "width, percent, block_shingles", [(4, 85, 4_000), (5, 80, 250_000)]
)
def test_near_duplicate_classes_match_brute_force(
    spark, width, percent, block_shingles
):
    texts = make_similar_texts()
    shingle_sets = [reference_shingles(text, width) for text in texts]
    component_ids = list(range(len(shingle_sets)))
    for i, j, *_ in reference_similar_pairs(shingle_sets, percent):
        min_id, max_id = sorted([component_ids[i], component_ids[j]])
        component_ids = [
            min_id if component_id == max_id else component_id
            for component_id in component_ids
        ]
    docs_df = with_conflicting_columns(
        documents(spark, enumerate(texts)), "id", "component_id", "private"
    )
    assert rows(
        near_duplicate_classes(docs_df, width, percent / 100, block_shingles)
    ) == [
        (
            n,
            len(shingle_set),
            component_ids[n],
            shingle_sets.index(shingle_set) if shingle_set else n,
        )
        for n, shingle_set in enumerate(shingle_sets)
    ]


def test_similarity_join_finds_all_similar_pairs_of_distinct_sets(spark):
    texts = make_similar_texts()
    shingle_sets = [reference_shingles(text, 4) for text in texts]
    representative_ids = set(map(shingle_sets.index, shingle_sets))
    expected = [
        pair
        for pair in reference_similar_pairs(shingle_sets, 85)
        if representative_ids.issuperset(pair[:2])
    ]
    assert (17, 20) in {pair[2:] for pair in expected}
    assert (
        rows(similar_pairs(documents(spark, enumerate(texts)), 4, 0.85, 8_000))
        == expected
    )


def test_templated_pages_scale_linearly_without_missing_duplicates(spark, monkeypatch):
    comparison_counts = []
    original_compare = jaccard._SimilarityJoin._compare

    def compare_spy(join, layout, pairs, *args, **kwargs):
        comparison_counts[-1] += pairs.count()
        return original_compare(join, layout, pairs, *args, **kwargs)

    monkeypatch.setattr(jaccard._SimilarityJoin, "_compare", compare_spy)
    rng = random.Random(3)
    template = generate_text(rng, 160)
    for num_pages in (2_000, 8_000):
        pages = [
            (2 * n, f"{template} {generate_text(rng, 25)}") for n in range(num_pages)
        ]
        near_duplicates = [
            (n + 1, mutate_text(rng, text, 2)) for n, text in pages[::50]
        ]
        comparison_counts.append(0)
        classes_df = near_duplicate_classes(
            documents(spark, pages + near_duplicates), 4, 0.85
        )
        expected = sorted((n, n - n % 2) for n, _ in pages + near_duplicates)
        assert rows(classes_df, "doc_id", "component_id") == expected
    assert comparison_counts[1] <= 4.5 * comparison_counts[0] <= 4.5 * 25


def test_drop_near_duplicates_keeps_one_row_per_class(spark):
    rng = random.Random(2)
    a, b, c = (f"{prefix} {generate_text(rng, 200)}" for prefix in "abc")
    docs = [
        (1, a),
        (1, a),
        (2, a + " more"),
        (3, b),
        (3, c),
        (4, c + " more"),
        (None, a),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*docs, (5, None), (6, None)]), "component_id"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df, "doc_id", "text") == [
        (None, a),
        (1, a),
        (3, c),
        (5, None),
        (6, None),
    ]


def test_empty_input_produces_no_classes(spark):
    assert near_duplicate_classes(documents(spark, [])).isEmpty()
