import json
import random
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rollbook.llm import tokenizer
from rollbook.llm.queries import (
    COUNTING_TOKENIZER,
    PACKING_TOKENIZER,
    read_table,
    token_counts,
    tokenizer_file,
)
from rollbook.llm.token_counts import (
    build_hash_table,
    count_tokens,
    frequent_pre_tokens,
    look_up_lengths,
)
from rollbook.llm.tokenizer import TOKEN_ID_DTYPE, CachedEncoder, pre_tokenize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows

WHITESPACE_CHARS = [chr(code) for code in range(0x3001) if chr(code).isspace()]
PARTS = st.sampled_from(
    [" ", "\n", "a", "'s", "<", ">", ".", "́", "Σ", "<|endoftext|>"]
)
TEXTS = st.lists(PARTS | st.sampled_from(WHITESPACE_CHARS) | st.text(max_size=2)).map(
    "".join
)


@cache
def both_ways(name: str) -> tuple[Tokenizer, CachedEncoder]:
    definition = Path(tokenizer_file(name)).read_text()
    return Tokenizer.from_str(definition), CachedEncoder(definition)


def plain_ids(text: str | None, name: str = COUNTING_TOKENIZER) -> list[int]:
    return both_ways(name)[0].encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, PACKING_TOKENIZER])
@settings(database=None, deadline=None, max_examples=400)
@given(texts=st.lists(TEXTS, min_size=1, max_size=3))
def test_pre_token_encoding_matches_full_text_encoding(name, texts):
    tokens, offsets = pre_tokenize(pa.array(texts))
    encoded = both_ways(name)[1].encode(tokens.to_pylist())
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert np.frombuffer(
            b"".join(encoded[start:end]), TOKEN_ID_DTYPE
        ).tolist() == plain_ids(text, name)


def test_encodes_correctly_when_cache_is_full(monkeypatch):
    monkeypatch.setattr(tokenizer, "CACHE_ENTRIES", 5)
    rng = random.Random(1)
    for _ in range(50):
        tokens = [f" word{n}" for n in rng.sample(range(20), 4)]
        encoded = both_ways(COUNTING_TOKENIZER)[1].encode(
            [token.encode() for token in tokens]
        )
        assert [np.frombuffer(ids, TOKEN_ID_DTYPE).tolist() for ids in encoded] == list(
            map(plain_ids, tokens)
        )


def test_rejects_tokenizer_with_add_prefix_space():
    definition = json.loads(Path(tokenizer_file(PACKING_TOKENIZER)).read_text())
    definition["pre_tokenizer"]["add_prefix_space"] = True
    with pytest.raises(ValueError, match="independently"):
        CachedEncoder(json.dumps(definition))


@settings(database=None, deadline=None)
@given(
    st.dictionaries(st.binary(max_size=2), st.integers(0, 99)),
    st.lists(st.binary(max_size=2)),
)
def test_hash_table_lookup_matches_dict(lengths, extra_keys):
    table = build_hash_table(list(lengths), list(lengths.values()))
    lookup_keys = [*lengths, *extra_keys]
    assert look_up_lengths(table, lookup_keys).tolist() == [
        lengths.get(token, -1) for token in lookup_keys
    ]


def test_summary_is_bounded_and_contains_all_frequent_pre_tokens(spark):
    rng = random.Random(2)
    texts = [
        [f" w{int(rng.paretovariate(0.5))}" for _ in range(200)] for _ in range(30)
    ]
    counts = Counter(token.encode() for text in texts for token in text)
    summary = frequent_pre_tokens(
        documents(spark, enumerate(map("".join, texts))), 20
    ).first()
    assert {token for token, n in counts.items() if n > 6_000 / 20} <= set(
        summary.token
    )
    assert len(summary.token) <= 20
    assert all(
        0 < n <= counts[token] for token, n in zip(summary.token, summary["count"])
    )


@pytest.mark.parametrize("table_entries", [1, 2**16])
def test_token_counts_match_reference_tokenizer(spark, table_entries):
    texts = [*EDGE_CASE_TEXTS, generate_text(random.Random(3), 100) * 4_000]
    docs = [*enumerate(texts), (None, "no id"), (3, texts[3])]
    docs_df = with_conflicting_columns(documents(spark, docs), "n_tokens")
    counts_df = count_tokens(docs_df, tokenizer_file(COUNTING_TOKENIZER), table_entries)
    assert counts_df.columns == docs_df.columns
    expected = Counter((doc_id, len(plain_ids(text))) for doc_id, text in docs)
    assert Counter(rows(counts_df, "doc_id", "n_tokens")) == expected


@pytest.mark.parametrize("docs", [[], [(1, None)]])
def test_corpus_without_text_has_zero_tokens(spark, docs):
    counts_df = count_tokens(documents(spark, docs), tokenizer_file(COUNTING_TOKENIZER))
    assert rows(counts_df, "n_tokens") == [(0,)] * len(docs)


def test_counts_tokens_without_shuffle(spark, small_data):
    counts_df = token_counts(spark, small_data)
    docs = rows(read_table(spark, small_data, "documents"), "doc_id", "text")
    expected_sizes = [
        (doc_id, len(text.encode()), len(plain_ids(text))) for doc_id, text in docs
    ]
    assert rows(counts_df) == [(*row, row[2] > 2048) for row in expected_sizes]
    assert "Exchange" not in counts_df._jdf.queryExecution().executedPlan().toString()
