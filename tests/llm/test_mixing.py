import random
from collections import Counter, defaultdict

import pytest

from rollbook.llm.mixing import MIX_COLUMNS, apply_mix, assign_cyclic_weights, plan_mix
from rollbook.llm.queries import read_table, source_mixing
from rollbook.operators.schema import create_inline_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import rows

WEIGHT_SCHEMA = "source string, weight double"


def reference_targets(source_sizes: Counter) -> dict:
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + n % 3 for n, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        words_per_weight = (source_sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if words_per_weight * weight > 3 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * source_sizes[source]
            del weights[source]


def assert_exact_mix(plan_rows) -> None:
    source_sizes = Counter()
    rows_by_source = defaultdict(list)
    for row in plan_rows:
        assert row.size == len(words(row.text))
        source_sizes[row.source] += row.size
        rows_by_source[row.source].append(row)
    for source, target in reference_targets(source_sizes).items():
        source_rows = rows_by_source[source]
        assert all(
            (r.source_size, r.target) == (source_sizes[source], pytest.approx(target))
            for r in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5 + 1e-6
        epochs = [row.taken / row.size for row in source_rows if row.size] or [0]
        assert (
            max(epochs) <= min(3, min(epochs) + 1)
            and sum(e % 1 > 0 for e in epochs) <= 1
        )


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    doc_counts = {
        "web": 300,
        "Zines": 40,
        "": 9,
        "é": 2,
        "😀": 30,
        "￮": 25,
        "~": 1,
        None: 20,
    }
    texts = [
        (generate_text(rng, rng.randrange(30)), source)
        for source, n in doc_counts.items()
        for _ in range(n)
    ]
    texts += [
        *((text, "web") for text in EDGE_CASE_TEXTS),
        (generate_text(rng, 5_000), "web"),
        (None, "void"),
    ]
    return documents(
        spark,
        [(n or None, text, None, source) for n, (text, source) in enumerate(texts)],
    )


def test_each_source_meets_target_word_count(docs, many_partitions):
    docs_df = with_conflicting_columns(docs, "size", "draw", "epoch")
    plan_df = plan_mix(docs_df, assign_cyclic_weights(docs_df))
    plan_rows = plan_df.collect()
    assert len(plan_rows) == docs.count()
    assert_exact_mix(plan_rows)

    texts_by_id = defaultdict(list)
    for row in apply_mix(plan_df).orderBy("epoch").collect():
        texts_by_id[row.doc_id].append(row.text)
    for row in plan_rows:
        assert (
            words(" ".join(texts_by_id[row.doc_id]))
            == (words(row.text) * 3)[: row.taken]
        )
        assert all(row.text.startswith(text) for text in texts_by_id[row.doc_id])


def test_cutoff_matches_sorted_cumulative_sum(docs, many_partitions):
    sorted_rows = (
        docs.selectExpr("xxhash64(5, doc_id, text) AS draw", "*")
        .orderBy("draw")
        .collect()
    )
    source_sizes, expected = Counter(), Counter()
    for row in sorted_rows:
        source_sizes[row.source] += len(words(row.text))
    remaining_budget = {
        source: int(target + 0.5)
        for source, target in reference_targets(source_sizes).items()
    }
    for row in sorted_rows * 3:
        sampled_count = min(len(words(row.text)), remaining_budget[row.source])
        expected[row.doc_id] += sampled_count
        remaining_budget[row.source] -= sampled_count
    plan_df = plan_mix(docs, assign_cyclic_weights(docs), seed=5)
    assert dict(rows(plan_df, "doc_id", "taken")) == dict(expected)


def test_mix_depends_on_seed_but_not_partitioning(docs):
    weights_df = assign_cyclic_weights(docs)
    baseline, repartitioned, reseeded = (
        rows(
            plan_mix(docs.repartition(num_partitions), weights_df, seed=seed),
            "doc_id",
            *MIX_COLUMNS,
        )
        for num_partitions, seed in [(1, 0), (7, 0), (1, 1)]
    )
    assert baseline == repartitioned != reseeded


def test_duplicates_split_allocation_and_unweighted_sources_are_not_sampled(spark):
    docs_df = documents(
        spark, [(1, "a b c d e", "en", "web")] * 2 + [(2, "f g h i", "en", "spam")]
    )
    plan_df = plan_mix(
        docs_df,
        create_inline_table(spark, [("web", 1.0), ("gone", 9.0)], WEIGHT_SCHEMA),
    )
    assert rows(plan_df, "doc_id", *MIX_COLUMNS) == [(1, 5, 10, 14.0, 7)] * 2 + [
        (2, 4, 4, 0.0, 0)
    ]


def test_oversized_budget_is_capped_at_max_epochs(spark):
    docs_df = documents(spark, [(1, "a b")])
    assert rows(
        plan_mix(docs_df, assign_cyclic_weights(docs_df), share=10), *MIX_COLUMNS
    ) == [(2, 2, 6.0, 6)]


def test_empty_input_produces_empty_mix(spark):
    docs_df = documents(spark, [])
    assert apply_mix(plan_mix(docs_df, assign_cyclic_weights(docs_df))).isEmpty()


def test_source_mixing_meets_targets_on_sample_data(spark, small_data):
    docs_df = read_table(spark, small_data, "documents")
    assert_exact_mix(
        source_mixing(spark, small_data).join(docs_df, "doc_id", "full").collect()
    )
