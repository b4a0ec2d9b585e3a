import random
import re

import numpy as np
import pyarrow as pa
import pytest

from rollbook.llm.count_min import CountMin
from rollbook.llm.substrings import remove_duplicate_substrings
from rollbook.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import rows


def reference_removals(texts: list[str | None], window: int) -> list[set[int]]:
    seen, removals = set(), []
    for doc_words in map(words, texts):
        removals.append(set())
        for start in range(len(doc_words) - window + 1):
            if (ngram := tuple(doc_words[start : start + window])) in seen:
                removals[-1].update(range(start, start + window))
            seen.add(ngram)
    return removals


def make_repetitive_texts() -> list[str | None]:
    rng = random.Random(1)
    passage = generate_text(rng, 55)
    long_text = generate_text(rng, 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        mutate_text(rng, long_text, 300),
        "la " * 21,
        "tra la " * 40,
    ]
    texts += [" ".join(words(passage)[:n]) for n in (19, 20, 21)]
    texts += [
        f"{generate_text(rng, n % 7)} {passage}\n{generate_text(rng, n % 5)}"
        for n in range(40)
    ]
    texts += [" ".join(rng.choices("ab", [9, 1], k=60)) for _ in range(30)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "window, counters", [(20, 8), (20, 0.001), (5, 200), (2, 8), (1, 8)]
)
def test_removals_match_reference_regardless_of_sketch_size(spark, window, counters):
    texts = make_repetitive_texts()
    docs_df = with_conflicting_columns(
        documents(spark, enumerate(texts, -50)), "block", "n_words", "kept_text"
    )
    deduped_df = remove_duplicate_substrings(
        docs_df, window, block_bytes=4_000, counters_per_item=counters
    )
    actual = sorted(deduped_df.collect())
    assert len(actual) == len(texts)
    for row, text, removals in zip(actual, texts, reference_removals(texts, window)):
        assert words(row.text) == [
            w for i, w in enumerate(words(text)) if i not in removals
        ]
        assert {i for start, end in row.removed for i in range(start, end)} == removals
        assert (row.n_words, row.n_removed) == (len(words(text)), len(removals))
        assert row.block == row.kept_text == "mine" and (removals or row.text == text)


@pytest.mark.parametrize("partition_bytes", ["1", "40k", "150k"])
def test_removals_are_independent_of_partition_coalescing(
    spark, settings, partition_bytes
):
    settings(
        {
            "spark.sql.shuffle.partitions": "23",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": partition_bytes,
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": partition_bytes,
        }
    )
    texts = make_repetitive_texts()
    deduped_df = remove_duplicate_substrings(
        documents(spark, enumerate(texts)), block_bytes=4_000
    )
    assert rows(deduped_df, "doc_id", "n_removed") == list(
        enumerate(map(len, reference_removals(texts, 20)))
    )


def test_preserves_whitespace_and_treats_duplicate_rows_and_null_ids_as_later_occurrences(
    spark,
):
    docs = [
        (None, "a b c d"),
        (1, "a b c"),
        (2, " x\n\ny a b c\tz\n"),
        (3, "p q r"),
        (3, "p q r"),
    ]
    deduped_df = remove_duplicate_substrings(
        documents(spark, [*docs, (4, "w\na b c\n")]), window=3
    )
    expected = [
        (None, "d"),
        (1, "a b c"),
        (2, " x\n\ny z\n"),
        (3, ""),
        (3, "p q r"),
        (4, "w"),
    ]
    assert rows(deduped_df, "doc_id", "text") == expected


@pytest.mark.parametrize("max_fan_out", [2, 1_024])
def test_merged_sketch_has_no_false_negatives_and_few_false_positives(
    spark, max_fan_out
):
    items = np.random.default_rng(0).integers(2**63, size=6_000).astype(np.uint64)
    blocks = [items[:3_000], np.concatenate([items[3_000:], items[:100], items[-100:]])]
    sketch = CountMin(blocks=7, tiles=6, tile_size=8_000, max_fan_out=max_fan_out)
    partials = pa.concat_tables(map(sketch.partial, (1, 6), blocks))
    singletons_df = sketch.single_counters(spark.createDataFrame(partials))
    block_singletons = [singletons_df.filter(f"block = {n}").toArrow() for n in (1, 6)]
    is_candidate = np.concatenate(
        [sketch.may_repeat(b[:3_000], s) for b, s in zip(blocks, block_singletons)]
    )
    assert (
        is_candidate[:100].all()
        and is_candidate[-100:].all()
        and is_candidate[100:-100].mean() < 0.03
    )


@pytest.mark.parametrize("terabytes, hops", [(0.001, 1), (1, 2), (100, 3)])
def test_shuffle_bytes_per_counter_are_bounded_at_any_scale(terabytes, hops):
    """Trace one sender's values through each hop to its lowest-numbered target."""
    rng = np.random.default_rng(1)
    n_blocks = int(terabytes * 1e12 / 2**21)
    sketch = CountMin.for_items(n_blocks, n_blocks * 50_000, counters_per_item=8)
    for router in (sketch.outward, sketch.homeward):
        targets, values = (
            rng.integers(n, size=100_000) for n in (router.targets, router.values)
        )
        messages = router.send(9_999, targets, values)
        n_values = len(values)
        # Spark uses about 20 more bytes per row than Arrow.
        assert (
            router.hops == hops and messages.nbytes + 20 * len(messages) < 6 * n_values
        )
        for hop in range(1, hops):
            messages = router.relay(hop, messages[:1])
            assert len(messages) <= router.max_fan_out
        senders, received = router.receive(messages[:1])
        assert (
            set(senders) == {9_999} and messages["target"][0].as_py() == targets.min()
        )
        assert sorted(received) == sorted(values[targets == targets.min()])


def test_plan_shuffles_texts_once_and_merges_sketch_once(spark):
    docs_df = materialize(documents(spark, [(1, "a b"), (2, "a b c")]), "docs")
    deduped_df = remove_duplicate_substrings(docs_df, window=1)
    deduped_df.collect()
    final_plan = (
        deduped_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert len(re.findall("FileScan", final_plan)) == 1
    assert len(re.findall(r"FlatMapGroupsInArrow \[tile", final_plan)) == 1
    assert len(re.findall(r"- Exchange hashpartitioning\(block", final_plan)) == 3


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).isEmpty()
