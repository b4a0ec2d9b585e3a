import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from rollbook.llm.queries import PACKING_TOKENIZER, tokenizer_file
from rollbook.session import run_concurrently
from rollbook.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    generate_text,
    with_conflicting_columns,
    words,
)

RNG = random.Random(1)
PASSAGE = generate_text(RNG, 60)
CLEAN_DOCS = [(n, generate_text(RNG, 100), "en", "abc"[n % 3]) for n in range(60)]
CLEAN_DOCS += [
    (60, generate_text(RNG, 3_000), None, None),
    (None, generate_text(RNG, 100), "en", "a"),
]
CLEAN_DOCS += [(61, f"{generate_text(RNG, 100)} {PASSAGE}", "en", "a")]
SHARED_PASSAGE_DOCS = [
    (70, f"{PASSAGE}\n{generate_text(RNG, 100)}", "en", "b"),
    (71, PASSAGE, "en", "c"),
]
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (80, *CLEAN_DOCS[1][1:]),
    (81, mutate_text(RNG, CLEAN_DOCS[2][1], 1), "en", "a"),
]
LOW_QUALITY_DOCS = [
    (90, generate_text(RNG, 100).replace(" ", "### "), "en", "a"),
    (91, "spam " * 99, "en", "b"),
]
LOW_QUALITY_DOCS += [
    (n, text, "en", "c") for n, text in enumerate(EDGE_CASE_TEXTS[:5], 92)
]


@pytest.fixture(scope="module")
def outputs(spark) -> dict[str, list]:
    docs_df = documents(
        spark, CLEAN_DOCS + SHARED_PASSAGE_DOCS + DUPLICATE_DOCS + LOW_QUALITY_DOCS
    )
    docs_df = docs_df.withColumn("n_chars", F.length("text").cast("bigint"))
    docs_df = with_conflicting_columns(
        docs_df, "kept", "n_words", "size", "epoch", "rest", "offset"
    )
    schema, outputs = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == schema
        docs_df = materialize(stage(spark, docs_df, ""), name)
        outputs[name] = docs_df.collect()
    return outputs


def test_filters_low_quality_docs_then_deduplicates(outputs):
    assert Counter(row[:4] for row in outputs["quality_rules"]) == Counter(
        CLEAN_DOCS + SHARED_PASSAGE_DOCS + DUPLICATE_DOCS
    )
    assert Counter(row[:4] for row in outputs["jaccard_join"]) == Counter(
        CLEAN_DOCS + SHARED_PASSAGE_DOCS
    )


def test_substring_dedup_keeps_first_occurrence(outputs):
    deduplicated_doc = (
        70,
        SHARED_PASSAGE_DOCS[0][1].removeprefix(f"{PASSAGE}\n"),
        "en",
        "b",
    )
    assert Counter(row[:4] for row in outputs["substring_dedup"]) == Counter(
        [*CLEAN_DOCS, deduplicated_doc]
    )
    assert all(row.n_chars == len(row.text) for row in outputs["substring_dedup"])


def test_source_mixing_matches_target_weights(outputs):
    total_words = sum(len(words(row.text)) for row in outputs["substring_dedup"])
    words_by_source = Counter()
    for row in outputs["source_mixing"]:
        words_by_source[row.source] += len(words(row.text))
        assert row.n_chars == len(row.text) and set(row[5:]) == {"mine"}
    weights = {"a": 1, "b": 2, "c": 3, None: 1}
    assert words_by_source == {
        source: round(total_words * weight / 7) for source, weight in weights.items()
    }


def test_packing_preserves_tokens_from_source_mixing(outputs):
    tokenizer = Tokenizer.from_file(tokenizer_file(PACKING_TOKENIZER))
    expected = (
        (row.doc_id, token)
        for row in outputs["source_mixing"]
        for token in [*tokenizer.encode(row.text).ids, 0]
    )
    actual = (
        (row.doc_id, token)
        for row in outputs["best_fit_packing"]
        for token in np.frombuffer(row.ids, "<u4").tolist()
    )
    assert Counter(actual) == Counter(expected)


def assert_copies_can_be_rebuilt(pieces: list, docs: list) -> None:
    tokenizer = Tokenizer.from_file(tokenizer_file(PACKING_TOKENIZER))
    copies = defaultdict(list)
    for piece in sorted(pieces, key=lambda row: row.piece):
        assert piece.start == len(copies[piece.doc_id, piece.copy])
        copies[piece.doc_id, piece.copy] += np.frombuffer(piece.ids, "<u4").tolist()
    expected = Counter((doc[0], *tokenizer.encode(doc[1] or "").ids, 0) for doc in docs)
    assert Counter((doc_id, *ids) for (doc_id, _), ids in copies.items()) == expected
    assert all(copy == 0 or (doc_id, copy - 1) in copies for doc_id, copy in copies)


def test_document_copies_can_be_rebuilt_from_pieces(outputs):
    assert_copies_can_be_rebuilt(outputs["best_fit_packing"], outputs["source_mixing"])


def test_each_stage_handles_null_empty_long_and_duplicate_rows(spark):
    blank_docs = [(1, None), (2, ""), (None, " \n")]
    long_doc = (3, generate_text(RNG, 30_000))
    duplicate_doc = (4, generate_text(RNG, 40))
    null_id_doc = (None, generate_text(RNG, 40))
    docs = [*blank_docs, long_doc, duplicate_doc, duplicate_doc, null_id_doc]
    docs_df = materialize(
        documents(spark, [(*doc, None, None) for doc in docs]), "docs"
    )
    jobs = [
        lambda stage=stage: stage(spark, docs_df, "").collect()
        for _, stage in corpus_pipeline.STAGES
    ]
    *stage_outputs, pieces = run_concurrently(spark, jobs)
    non_blank = Counter([long_doc, duplicate_doc, duplicate_doc, null_id_doc])
    deduplicated = Counter(set(docs))
    actual = [Counter(row[:2] for row in rows) for rows in stage_outputs]
    assert actual == [non_blank, deduplicated, deduplicated, non_blank]
    assert_copies_can_be_rebuilt(pieces, docs)


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
